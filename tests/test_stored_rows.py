"""Operators that tell stored rows apart by position, stores that rewrite only what changes, and odd or empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from coverwise.operators.profile import approx_distinct_all, summarize
from coverwise.operators.rows import first_stored, sample_rows, stored_position
from coverwise.plans import premises, refresh
from coverwise.sources.csv import files_by_header, read_csv_by_name


def test_copies_of_a_row_are_drawn_independently(spark, scratch):
    spark.range(20_000).select(F.lit(1).alias("a"), F.lit("same").alias("b")).repartition(3).write.parquet(f"{scratch}/t")
    table = spark.read.parquet(f"{scratch}/t")
    kept = [sample_rows(table, 0.1, seed, stored_position()).count() for seed in (1, 1, 2)]
    assert kept[0] == kept[1] != kept[2]
    assert all(abs(k - 2000) < 4 * 1800**0.5 for k in kept)


def test_first_stored_keeps_whole_rows(spark, scratch):
    rows = [(k % 7 or None, k, f"x{k}") for k in range(500)]
    spark.createDataFrame(rows, "k int, `odd name.` int, v string").repartition(4).write.parquet(f"{scratch}/t")
    table = spark.read.parquet(f"{scratch}/t")
    for limit in (1 << 20, 0):  # broadcast and shuffled positions
        found = [tuple(r) for r in first_stored(table, ["k"], limit).collect()]
        assert len(found) == 7 and {r[0] for r in found} == {None, *range(1, 7)} and set(found) <= set(rows)
    plan = first_stored(table, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert not any("Aggregate" in line and "odd name" in line for line in plan.splitlines())


def test_profiles_of_many_columns(spark):
    df = spark.range(5000).select(*[(F.col("id") % (k + 1)).alias(f"c'{k}") for k in range(23)], F.when(F.col("id") > 0, F.lit("x")).alias("t"), F.array("id").alias("list"))
    counts = {r.column_name: r.approx_distinct for r in approx_distinct_all(df).collect()}
    assert list(counts) == df.columns and all(counts[f"c'{k}"] == k + 1 for k in range(23)) and counts["t"] == 2
    rows = {r.column_name: r for r in summarize(df).collect()}
    assert (rows["c'9"].min, rows["c'9"].max, rows["c'9"].avg, rows["c'9"].q50) == ("0.0", "9.0", 4.5, 4.0)
    assert (rows["t"].min, rows["t"].avg, rows["t"].null_percentage) == ("x", None, 0.02)
    assert all(r["count"] == 0 for r in summarize(df.limit(0)).collect())


def test_statuses_that_differ_in_case_have_their_own_columns(spark, scratch):
    code, name = premises.CODE, premises.NAME
    rows = [("A", "E06000022", "X", s) for s in ("Gigabit White", "gigabit white", "gigabit white", None)] + [("B", "E06000022", None, None), ("C", "E1", "Y", "postcode")]
    for kept, expected in ((rows, 8 - 2), (rows[4:5], 0), ([], 0)):
        spark.createDataFrame(kept, f"postcode string, {code} string, {name} string, subsidy_control_status string").write.mode("overwrite").parquet(f"{scratch}/uprn_release_2025.parquet")
        found = premises.run_subsidy_status_pivot(spark, scratch, "status_cases").collect()
        assert len(found) == expected
        if kept == rows:
            assert {r.status: r.premises for r in found if r.postcode == "A"} == {"Gigabit White": 1, "gigabit white": 2, "postcode": 0}


def test_small_release_rewrites_only_its_buckets(spark, scratch):
    store = refresh.PremisesStore(spark, scratch)
    columns = "uprn long, postcode string, local_authority_district_ons_code string, subsidy_control_status string, current_gigabit boolean"
    store.merge(spark.range(1000).selectExpr("id AS uprn", "'A'", "'E'", "CAST(NULL AS string)", "true").toDF(*[c.split()[0] for c in columns.split(", ")]), "1")
    store.merge(spark.createDataFrame([(5, "B", "E", None, False), (2000, "B", "E", None, None), (7, "C", "E", None, True), (7, "D", "E", None, True), (None, "Z", "E", None, True)], columns), "2")
    assert len(os.listdir(f"{scratch}/table/version=1")) > 50
    assert len([f for f in os.listdir(f"{scratch}/table/version=2") if f.startswith("_bucket")]) <= 2
    rows = {r.uprn: r for r in store.read().collect()}
    assert len(rows) == 1001 and (rows[5].postcode, rows[2000].postcode, rows[7].postcode) == ("B", "B", "A")
    assert sorted(r.postcode for r in spark.read.parquet(f"{scratch}/quarantine/release=2").collect()) == ["C", "D"]


def test_headers_of_many_files_cost_one_job(spark, scratch):
    for k in range(40):
        with open(f"{scratch}/{k:02}.csv", "w") as f:
            f.write(("a,b\n1,2\n", "b,a\n2,1\n", "a,b,c\n1,2,x\n", "")[k % 4])
    assert sorted(len(r.files) for r in files_by_header(spark, scratch).collect()) == [10, 10, 10]
    table = read_csv_by_name(spark, scratch)
    assert table.groupBy("a", "b").count().collect() == [(1, 2, 30)]
    with pytest.raises(ValueError, match="no file has a header"):
        read_csv_by_name(spark, f"{scratch}/03.csv")


def test_grid_refresh_without_readings(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    for name in ("drive_tests", "grid_squares"):
        spark.read.parquet(f"{source}/{name}.parquet").where(F.lit(name == "grid_squares")).write.parquet(f"{scratch}/{name}.parquet")
    assert refresh.run_grid_medians_release_refresh(spark, scratch).count() == 0
