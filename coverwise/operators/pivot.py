"""Count pivots as conditional counts in one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_counts(
    df: DataFrame,
    keys: Sequence[str],
    on: str,
    values: Sequence[tuple[str, str]],
    count_col: str | None = None,
) -> DataFrame:
    """One column per listed value of ``on``: rows (or non-NULL ``count_col``) where
    ``on`` equals it, 0 when absent. ``values`` pairs each value with its column name.

    A single hash aggregate with partial counts; NULL values of ``on`` get no column.
    """
    target = F.col(count_col) if count_col else F.lit(1)
    aggs = [F.count(F.when(F.col(on) == v, target)).alias(name) for v, name in values]
    return df.groupBy(*keys).agg(*aggs) if aggs else df.select(*keys).distinct()


def discovered_values(df: DataFrame, on: str) -> list[str]:
    """Distinct non-NULL values of ``on``, sorted; for pivots whose columns follow the
    data. Only the distinct values reach the driver."""
    return [r[0] for r in df.select(on).where(F.col(on).isNotNull()).distinct().orderBy(on).collect()]
