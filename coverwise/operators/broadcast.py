"""Size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in estimated bytes, that is shipped whole to every executor.
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, bytes_per_row: int, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES, measure: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast when its measured size is under ``max_bytes``.

    The size is measured, not assumed: a lookup table that grows past the limit is
    left to the shuffle join (with adaptive skew splitting) instead. ``measure`` may
    name a cheaper table with one row per row of ``df`` (``bytes_per_row`` then
    covers the rows ``df`` derives from each).
    """
    counted = (measure if measure is not None else df).select(F.lit(1))
    if counted.count() * bytes_per_row <= max_bytes:
        return F.broadcast(df)
    return df
