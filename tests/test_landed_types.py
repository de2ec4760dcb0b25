"""Types of landed lines: inferred per member, or declared and enforced. The lines are made up for the test."""

import os

import pytest
from pyspark.errors import PySparkException

from coverwise.plans import measurements
from coverwise.schema import MEASUREMENT_SCHEMA, REGION_BOX
from coverwise.sources.landed import infer_member_types, parse_members


def landed(spark, *lines):
    return spark.createDataFrame([("a.zip", "x.csv", k, line) for k, line in enumerate(lines, 1)], "archive string, member string, line_no long, line string")


def test_types_follow_from_the_values(spark):
    lines = landed(spark, "a,b,c,d,e,f,g", "1,3000000000,1,true,2020-01-01,,x", "-2,4,1.5,FALSE,2020-02-29,,7", "", "1,2")
    found = {r.column_name: (r.position, r.inferred_type, r["values"], r.nulls) for r in infer_member_types(lines).collect()}
    types = ["int", "bigint", "double", "boolean", "date", "string", "string"]
    assert found == {c: (k, t, 0 if c == "f" else 2, 2 if c == "f" else 0) for k, (c, t) in enumerate(zip("abcdefg", types, strict=True), 1)}


def test_a_value_that_does_not_fit_stops_a_strict_job(spark):
    lines = landed(spark, "latitude,hour_ref", "51.5,3", "51.5,noon")
    rows, _ = parse_members(lines, MEASUREMENT_SCHEMA)
    assert sorted((r.line_no, r.hour_ref) for r in rows.collect()) == [(2, 3), (3, None)]
    with pytest.raises(PySparkException, match="noon.*a.zip/x.csv line 3"):
        parse_members(lines, MEASUREMENT_SCHEMA, strict=True)[0].collect()


def test_preview_shows_two_regional_readings(spark, data_dir):
    rows = measurements.run_preview_rows(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert len(rows) == 2
    assert all(REGION_BOX.lat_min <= r.latitude <= REGION_BOX.lat_max and REGION_BOX.lon_min <= r.longitude <= REGION_BOX.lon_max for r in rows)
