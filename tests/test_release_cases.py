"""Releases without malformed lines or regional rows, odd quotes, drifting types, seeded samples, split postcodes."""

import csv
import os
import struct

import pytest
from pyspark.sql import functions as F

from coverwise.functions.geo import decode_wkb_hex
from coverwise.operators.rows import sample_rows
from coverwise.plans import grid, premises
from coverwise.plans.ingest import ingest_region, merge_releases, read_regional
from coverwise.schema import MEASUREMENT_SCHEMA
from coverwise.sources.csv import read_csv
from coverwise.sources.landed import parse_members, split_fields
from coverwise.sources.tables import read_table


def test_releases_without_bad_lines_or_regional_rows(spark, sf01, scratch):
    lines = read_table(spark, sf01, "landed_lines")
    member = lines.where("lower(member) like '%.csv' and line_no = 1").orderBy("archive", "member").limit(1)
    header = lines.join(member.select("archive", "member"), ["archive", "member"]).where("line_no = 1")
    for k in range(2):  # the second run finds the release complete
        status = ingest_region(spark, header, os.path.join(scratch, "empty"))
        assert status.agg(F.sum("rows_kept"), F.sum("lines_quarantined")).first() in [(0, 0), (None, None)], k
    assert read_regional(spark, os.path.join(scratch, "empty")).count() == 0


def test_one_seed_gives_one_sample(spark):
    rows = spark.range(20_000).withColumn("x", F.col("id") * 2)
    a, b = ({r.id for r in sample_rows(rows.repartition(n), 0.1, 7).collect()} for n in (3, 5))
    assert a == b and 1_700 < len(a) < 2_300
    assert a != {r.id for r in sample_rows(rows, 0.1, 8).collect()}


def test_split_postcodes_have_one_row_per_district(spark, data_dir):
    for name in ("sf0.01", "odd"):
        keys = premises.run_postcode_rollup_2025_by_district(spark, os.path.join(data_dir, name)).groupBy("postcode", "ladcd").count()
        assert keys.where("count > 1").count() == 0


def test_quotes_decide_fields_and_their_number(spark):
    # made-up lines: a quoted comma, doubled quotes, a quote inside a field, one that is never closed
    lines = ['a,"b,c",,d', '"say ""hi""",x', 'a"b,c"d,e', 'a,"b,c', ""]
    found = [r.f for r in spark.createDataFrame(enumerate(lines), "n int, t string").orderBy("n").select(split_fields(F.col("t")).alias("f")).collect()]
    assert found == [["a", "b,c", None, "d"], ['say "hi"', "x"], ['a"b,c"d', "e"], ["a", '"b,c'], [None]]


def test_all_columns_match_another_csv_parser(spark, sf01):
    lines = read_table(spark, sf01, "landed_lines").where("lower(member) like '%.csv'")
    expected, headers = {}, {}
    for r in lines.orderBy("archive", "member", "line_no").collect():
        fields = next(csv.reader([r.line.removesuffix("\r")]), [])
        if r.line_no == 1:
            headers[r.archive, r.member] = fields
        elif len(fields) == len(names := headers[r.archive, r.member]) and fields != names:
            expected[r.archive, r.member, r.line_no] = dict(zip(names, fields))
    rows, _ = parse_members(lines, MEASUREMENT_SCHEMA)
    kinds = {"string": str, "int": int, "double": float}
    seen = 0
    for r in rows.collect():
        raw = expected[r.archive, r.member, r.line_no]
        for f in MEASUREMENT_SCHEMA.fields:
            text = raw.get(f.name) or None
            assert r[f.name] == (text and kinds[f.dataType.simpleString()](text)), (r.archive, r.line_no, f.name)
        seen += 1
    assert seen == len(expected) > 0


def test_merged_releases_widen_types(spark):
    # made-up members whose columns differ in order and type
    members = {"a.csv": ["latitude,longitude,x,y", "51.5,-2.5,1,7", "10,10,2,7"], "b.csv": ["longitude,y,latitude,x,z", "-2.6,n.a.,51.6,2.5,2020-01-01"]}
    rows = [("r.zip", m, n, line) for m, lines in members.items() for n, line in enumerate(lines, 1)]
    merged = merge_releases(spark.createDataFrame(rows, "archive string, member string, line_no long, line string"))
    assert dict(merged.dtypes) | {"x": "double", "y": "string", "z": "date"} == dict(merged.dtypes)
    assert sorted((r.member, r.x, r.y, str(r.z)) for r in merged.collect()) == [("a.csv", 1.0, "7", "None"), ("b.csv", 2.5, "n.a.", "2020-01-01")]


def test_shapes_with_srid_or_heights(spark):
    ring = [(0.0, 0.0), (0.0, 2.0), (3.0, 2.0), (0.0, 0.0)]
    flat = struct.pack("<II8d", 1, 4, *[v for p in ring for v in p])
    high = struct.pack("<II12d", 1, 4, *[v for p in ring for v in (*p, 9.0)])
    shapes = [struct.pack("<BI", 1, 3) + flat, struct.pack("<BII", 1, 3 | 0x20000000, 27700) + flat, struct.pack("<BI", 1, 3 | 0x80000000) + high, struct.pack("<BI", 1, 1003) + high]
    boxes = spark.createDataFrame([(s.hex(),) for s in shapes], "shape string").select(decode_wkb_hex("shape").alias("g")).select("g.xmax", "g.ymax").collect()
    assert [tuple(b) for b in boxes] == [(3.0, 2.0)] * 4


def test_files_with_other_headers_are_refused(spark, scratch):
    for name, text in (("a", "x,y\n1,2\n"), ("b", "y,x\n2,1\n")):
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.write(text)
    assert read_csv(spark, f"{scratch}/a.csv").count() == 1
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, f"{scratch}/*.csv")


def test_existing_grid_table_is_kept(spark, sf01):
    assert grid.run_grid_table(spark, sf01).count() == grid.run_grid_table(spark, sf01).count() > 0
    assert sum(t.name.startswith("grid_st_") for t in spark.catalog.listTables()) == 1


def test_every_regional_postcode_has_its_connectivity(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")  # smaller tables have no readings near a postcode
    found = grid.run_postcode_connectivity(spark, folder)
    medians = {r.plan_no: r.rssi_top1_ee for r in grid.run_grid_signal_medians(spark, folder).collect()}
    points = read_table(spark, folder, "postcode_points").where("admin_district_code between 'E06000022' and 'E06000025'")
    rows = found.collect()
    assert {r.postcode for r in rows} == {r.postcode for r in points.collect()}
    assert all(r.rssi_top1_ee == medians.get(r.plan_no) for r in rows) and any(r.rssi_top1_ee for r in rows)


def test_whole_rows_are_grouped_once(spark, sf01, scratch):
    results = premises.validate_premises(read_table(spark, sf01, "uprn_release_2025"), read_table(spark, sf01, "districts"), f"{scratch}/groups")
    for df in results[1:]:
        assert not any("uprn_release_2025" in f for f in df.inputFiles())
        assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()
