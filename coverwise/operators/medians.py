"""Grouped medians that survive hot groups.

A square, month or hour may hold a large share of all readings (a static test
site parks one device in one square). Buffering every value of such a group in one
task, as a plain ``median`` aggregate does, would not scale. The exact median here
is computed from a value histogram instead:

1. every (group, column, value) is counted with a partial aggregate, so repeated
   values collapse on the map side before the shuffle;
2. a running count over each group's sorted distinct values finds the two middle
   ranks; the window holds distinct values, not readings;
3. the two middle values are averaged, one output row per group.

The work per group therefore grows with the number of distinct values, which is
bounded by the instrument's resolution, not with the number of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PRESENT = -1


def value_histogram(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Counts per (keys, column index ``m``, value ``v``), non-NULL values only.

    A marker row with ``m = -1`` per group keeps groups whose columns are all NULL.
    The result is small, mergeable by summing ``cnt``, and is what incremental and
    streaming jobs store.
    """
    entries = [F.struct(F.lit(i).alias("m"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)]
    entries.append(F.struct(F.lit(_PRESENT).alias("m"), F.lit(None).cast("double").alias("v")))
    long = df.select(*keys, F.inline(F.array(*entries))).where(F.col("v").isNotNull() | (F.col("m") == _PRESENT))
    return long.groupBy(*keys, "m", "v").agg(F.count(F.lit(1)).alias("cnt"))


def medians_from_histogram(
    hist: DataFrame, keys: Sequence[str], columns: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Exact medians (mean of the two middle values for even counts) per group.

    With ``count_col`` the group's row count is added under that name.
    """
    if keys:
        # one hash partitioning by the group keys serves both the per-column window
        # and the per-group aggregate below, so the latter needs no second shuffle
        hist = hist.repartition(*keys)
    group = Window.partitionBy(*keys, "m")
    running = group.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("upto", F.sum("cnt").over(running)).withColumn("n", F.sum("cnt").over(group))
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    start = F.col("upto") - F.col("cnt")
    ranked = ranked.select(
        *keys,
        "m",
        "n",
        F.when((start < lo) & (lo <= F.col("upto")), F.col("v")).alias("v_lo"),
        F.when((start < hi) & (hi <= F.col("upto")), F.col("v")).alias("v_hi"),
    )
    aggs = []
    if count_col:
        aggs.append(F.max(F.when(F.col("m") == _PRESENT, F.col("n"))).alias(count_col))
    for i, c in enumerate(columns):
        mine = F.col("m") == i
        v_lo = F.max(F.when(mine, F.col("v_lo")))
        v_hi = F.max(F.when(mine, F.col("v_hi")))
        aggs.append((v_lo + (v_hi - v_lo) / 2.0).alias(c))
    return ranked.groupBy(*keys).agg(*aggs)


def exact_medians(df: DataFrame, keys: Sequence[str], columns: Sequence[str], count_col: str | None = None) -> DataFrame:
    """One row per group present in ``df``: ``keys`` then the median of each column.

    NULLs are ignored; a column with no value in a group gives NULL. NULL keys form
    their own group. Columns are cast to double first. ``count_col`` adds the
    group's row count.
    """
    return medians_from_histogram(value_histogram(df, keys, columns), keys, columns, count_col)


def approx_medians(df: DataFrame, keys: Sequence[str], columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate medians with a mergeable quantile sketch per group.

    Each result is a value of the group whose rank is within ``n / accuracy`` of the
    middle rank. Sketches have a fixed size, so hot groups cost no more memory.
    """
    aggs = [F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)
