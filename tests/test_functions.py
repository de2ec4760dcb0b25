from pyspark.sql import functions as F

from coverwise.functions.flags import flag_count, flag_percent, parse_flag
from coverwise.functions.text import decimal_or_null, geo_point_label, has_cleaner_token, plain_decimal, string_list


def test_plain_decimal_never_uses_exponents(spark):
    values = [5e-4, -5e-4, 1e7, 1.5e7, -2.5, 51.5, 1.2345e-8, 123456789.125, 0.0, None]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(plain_decimal("x").alias("p")).collect()
    got = [r.p for r in rows]
    assert got == ["0.0005", "-0.0005", "10000000.0", "15000000.0", "-2.5", "51.5", "0.000000012345", "123456789.125", "0.0", None]
    for v, p in zip(values, got):
        if v is not None:
            assert float(p) == v


def test_geo_point_label(spark):
    df = spark.createDataFrame([(51.5, -0.0005), (51.5, -2.5), (None, 1.0)], "lat double, lon double")
    got = [r[0] for r in df.select(geo_point_label("lat", "lon")).collect()]
    assert got == ["{51.5, -0.0005}", "{51.5, -2.5}", None]


def test_string_list_sorted_distinct_and_null_when_empty(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (1, "b"), (2, None)], "g int, s string")
    got = dict(df.groupBy("g").agg(string_list("s").alias("l")).collect())
    assert got == {1: "a\nb", 2: None}


def test_flags(spark):
    words = ["t", "TRUE", " Yes ", "y", "1", "No", "f", "false", "0", "n", "maybe", None]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(parse_flag("w")).collect()]
    assert got == [True] * 5 + [False] * 5 + [None, None]
    flags = spark.createDataFrame([(1, True), (1, False), (1, False), (1, None), (2, None)], "g int, f boolean")
    res = {r.g: (r.c, r.p) for r in flags.groupBy("g").agg(flag_count("f").alias("c"), flag_percent("f").alias("p")).collect()}
    assert res[1][0] == 1 and abs(res[1][1] - 100 / 3) < 1e-12
    assert res[2] == (0, None)


def test_cleaner_tokens_and_decimals(spark):
    values = ["12.5", "-95.5", "-", "n.a.", "3/4", "NSA", "234-15", "abc", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(has_cleaner_token("v").alias("tok"), decimal_or_null("v").alias("num")).collect()
    assert [r.tok for r in rows] == [False, True, True, True, True, True, True, False, None]
    assert [r.num for r in rows] == [12.5, -95.5, None, None, None, None, None, None, None]
