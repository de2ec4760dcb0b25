"""Column profiles from mergeable sketches.

Columns are profiled in groups of ``GROUP`` at a time. Each group is one aggregate without
keys, over a scan that reads only its columns: every task keeps one small buffer per column,
and the buffers are merged. So no row is unfolded, the whole table is read once in all, and
the generated code stays small however many columns there are. Distinct values are counted
with HyperLogLog sketches of 2**``LOG_SLOTS`` slots, whose error is about 1%.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.functions.text import quoted

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_ORDERED_TEXT = (T.StringType, T.DateType, T.TimestampType, T.BooleanType)
GROUP = 10
LOG_SLOTS = 14


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _per_column(df: DataFrame, measures: Callable[[str, T.DataType], dict[str, str]]) -> DataFrame:
    """One row per column of ``df``: ``column_name``, ``column_type`` and the aggregates that
    ``measures(column, type)`` returns as SQL by name, alike for every column."""
    groups = []
    for at in range(0, len(df.schema.fields), GROUP):
        rows = []
        for f in df.schema.fields[at : at + GROUP]:
            values = {"column_name": _literal(f.name), "column_type": _literal(f.dataType.simpleString()), **measures(quoted(f.name), f.dataType)}
            rows.append(f"struct({', '.join(f'{value} AS {name}' for name, value in values.items())})")
        groups.append(df.agg(F.expr(f"array({', '.join(rows)})").alias("found")).select(F.inline("found")))
    return reduce(DataFrame.union, groups)


def _distinct(column: str) -> str:
    """Estimated number of distinct non-NULL values."""
    return f"hll_sketch_estimate(hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {LOG_SLOTS}))"


def approx_distinct_all(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name`` and its approximate distinct count, NULL counted as one value when present."""
    counted = lambda column, _: {"approx_distinct": f"{_distinct(column)} + if(bool_or({column} IS NULL), 1L, 0L)"}
    return _per_column(df, counted).select("column_name", "approx_distinct")


def _stats(df: DataFrame, accuracy: int, distinct: bool = True) -> DataFrame:
    def measures(column: str, dtype: T.DataType) -> dict[str, str]:
        number = f"CAST({column} AS double)" if isinstance(dtype, _NUMERIC) else None
        text = f"CAST({column} AS string)" if isinstance(dtype, _ORDERED_TEXT) else None
        of = lambda function, value, kind="double": function.format(value) if value else f"CAST(NULL AS {kind})"
        return {
            "rows": "count(1)",
            "non_null": f"count({column})",
            "dmin": of("min({})", number),
            "dmax": of("max({})", number),
            "smin": of("min({})", text, "string"),
            "smax": of("max({})", text, "string"),
            "approx_unique": _distinct(column) if distinct else "CAST(NULL AS bigint)",
            "avg": of("avg({})", number),
            "std": of("stddev_samp({})", number),
            "q": of(f"percentile_approx({{}}, array(0.25, 0.5, 0.75), {accuracy})", number, "array<double>"),
        }

    return _per_column(df, measures)


def summarize(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row per column: name, type, min, max, approximate distinct count, mean,
    standard deviation, approximate quartiles, count of all rows and NULL percentage.

    Minimum and maximum are rendered as text so every column fits one schema.
    Struct, array and map columns get only the counts and distinct estimate.
    """
    st = _stats(df, accuracy)
    return st.select(
        "column_name",
        "column_type",
        F.coalesce(F.col("dmin").cast("string"), F.col("smin")).alias("min"),
        F.coalesce(F.col("dmax").cast("string"), F.col("smax")).alias("max"),
        F.col("approx_unique").cast("long").alias("approx_unique"),
        "avg",
        "std",
        F.element_at("q", 1).alias("q25"),
        F.element_at("q", 2).alias("q50"),
        F.element_at("q", 3).alias("q75"),
        F.col("rows").alias("count"),
        F.when(F.col("rows") > 0, (F.col("rows") - F.col("non_null")) * 100.0 / F.col("rows")).alias("null_percentage"),
    )


DESCRIBE_STATISTICS = ("count", "null_count", "mean", "std", "min", "25%", "50%", "75%", "max")


def describe(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per column and statistic (count of non-NULL values, null_count, mean, std,
    min, 25%, 50%, 75%, max): ``column_name``, ``statistic`` and the value as a
    double (``value``) or, for text, dates and booleans, as text (``text``).

    Quartiles are approximate nearest-rank values from mergeable sketches.
    """
    st = _stats(df, accuracy, distinct=False)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("statistic"), value.cast("double").alias("value"), text.alias("text"))
            for name, value, text in (
                ("count", F.col("non_null"), F.lit(None).cast("string")),
                ("null_count", F.col("rows") - F.col("non_null"), F.lit(None).cast("string")),
                ("mean", F.col("avg"), F.lit(None).cast("string")),
                ("std", F.col("std"), F.lit(None).cast("string")),
                ("min", F.col("dmin"), F.col("smin")),
                ("25%", F.element_at("q", 1), F.lit(None).cast("string")),
                ("50%", F.element_at("q", 2), F.lit(None).cast("string")),
                ("75%", F.element_at("q", 3), F.lit(None).cast("string")),
                ("max", F.col("dmax"), F.col("smax")),
            )
        ]
    )
    return st.select("column_name", F.inline(rows))
