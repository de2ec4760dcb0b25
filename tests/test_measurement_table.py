"""The clean measurement table built from releases that are stored with their own columns."""

import datetime
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coverwise.plans import ingest, measurements
from coverwise.schema import MEASUREMENT_SCHEMA


def landed(spark, members):
    """Lines of made-up releases: {(archive, member): [lines]}."""
    rows = [(a, m, k, line) for (a, m), lines in members.items() for k, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "archive string, member string, line_no long, line string")


RELEASES = {
    ("2020.zip", "a.csv"): ["latitude,longitude,month_year,rnum,sinr_top1_3uk", "51.5,-2.5,2020-01-01,1,7.5", "51.5,-2.5,2020-01-01,1,7.5", "51.5,-2.5,soon,x,-7.5", "", "51.5"],
    # another order, fewer and more columns; Tech and tech differ, and archive is taken
    ("2021.zip", "b.csv"): ["tech,longitude,latitude,Tech,archive", "5,-2.5,51.6,NR,9", "5.5,-2.5,40.0,NR,9"],
    ("2021.zip", "c.CSV"): ["longitude,latitude,rssi_top1_ee", "-2.5,51.7,-80.5"],
    ("2022.zip", "d.csv"): ["latitude,longitude,far", "10,10,1"],
    ("2022.zip", "notes.txt"): ["latitude,longitude", "51.5,-2.5"],
}


def test_releases_keep_their_columns_and_merge_by_name(spark, scratch):
    out = f"{scratch}/t"
    table = ingest.build_measurement_table(spark, landed(spark, RELEASES), out)
    assert table.columns == ["archive", "member", "line_no", *MEASUREMENT_SCHEMA.names, "geom"]
    rows = {(r.archive, r.member, r.line_no): r for r in table.collect()}
    assert sorted(rows) == [("2020.zip", "a.csv", 2), ("2020.zip", "a.csv", 3), ("2020.zip", "a.csv", 4), ("2021.zip", "b.csv", 2), ("2021.zip", "c.CSV", 2)]
    first, third, other, last = (rows[k] for k in [("2020.zip", "a.csv", 2), ("2020.zip", "a.csv", 4), ("2021.zip", "b.csv", 2), ("2021.zip", "c.CSV", 2)])
    assert (first.month_year, first.rnum, first.sinr_top1_3uk, tuple(first.geom)) == (datetime.date(2020, 1, 1), 1, 7.5, (-2.5, 51.5))
    assert (third.month_year, third.rnum, third.sinr_top1_3uk) == (None, None, None)
    assert (other.latitude, other.rnum, last.rssi_top1_ee) == (51.6, None, -80.5)

    stored = {a: spark.read.parquet(f"{out}/releases/archive={a}").columns for a in ("2020.zip", "2021.zip")}
    assert stored["2020.zip"] == ["member", "line_no", "latitude", "longitude", "month_year", "rnum", "sinr_top1_3uk"]
    assert sorted(stored["2021.zip"]) == ["Tech", "archive_2", "latitude", "line_no", "longitude", "member", "rssi_top1_ee", "tech_2"]
    clean = spark.read.parquet(f"{out}/clean").where("archive = '2021.zip' and member = 'b.csv'").first().asDict()
    assert (clean["archive_2"], clean["tech_2"], clean["Tech"], clean["far"]) == (9.0, 5.0, None, None)
    assert spark.read.parquet(f"{out}/parsed").where("reason is not null").count() == 2


def test_one_scan_however_many_releases(spark, scratch):
    plans = []
    for n in (2, 12):
        many = {(f"{k}.zip", "a.csv"): ["latitude,longitude" + f",x{k % 3}", "51.5,-2.5,1"] for k in range(n)}
        ingest.store_releases(lines := landed(spark, many), ingest.all_columns(lines), f"{scratch}/{n}")
        merged = ingest.read_merged(spark, f"{scratch}/{n}/releases", ["archive"])
        assert merged.count() == n
        plans.append(merged._jdf.queryExecution().executedPlan().toString().count("FileScan"))
    assert plans == [1, 1]


def test_text_that_is_no_number_stops_the_job(spark, scratch):
    bad = {("1.zip", "a.csv"): ["latitude,longitude,note", "51.5,-2.5,hello"]}
    with pytest.raises(PySparkException, match="not a number"):
        ingest.build_measurement_table(spark, landed(spark, bad), f"{scratch}/b")


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_same_as_cleaning_the_ingested_rows(spark, data_dir, scratch, table):
    folder = os.path.join(data_dir, table)
    if not os.path.isdir(folder):
        pytest.skip("this copy of the tables is not there")
    built = ingest.run_measurement_table_build(spark, folder)
    rows = ingest.run_ingest_region_archives(spark, folder)
    clean = measurements.clean_measurements(rows, untouched=("archive", "member")).select(built.columns)
    assert built.count() == rows.count() > 0
    assert clean.exceptAll(built).count() == 0


def test_without_lines(spark, scratch):
    none = landed(spark, RELEASES).limit(0)
    assert ingest.build_measurement_table(spark, none, f"{scratch}/e").count() == 0
    assert ingest.merge_releases(none).count() == 0
    assert ingest.ingest_region(spark, none, f"{scratch}/i").agg(F.count("*")).first()[0] == 0
