"""Union by column name across tables whose columns and types drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def widen(a: T.DataType, b: T.DataType) -> T.DataType:
    """Common type of two column types: equal types stay, integers widen, an integer
    with a float gives double, anything else (text included) gives string."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    ra, rb = _INTEGRAL_RANK.get(type(a)), _INTEGRAL_RANK.get(type(b))
    if ra and rb:
        return a if ra >= rb else b
    numeric = (T.FloatType, T.DoubleType)
    if (ra or isinstance(a, numeric)) and (rb or isinstance(b, numeric)):
        return T.DoubleType()
    return T.StringType()


def target_schema(schemas: Sequence[T.StructType]) -> T.StructType:
    """Columns in first-seen order with their widened types."""
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for s in schemas:
        for f in s.fields:
            if f.name not in types:
                order.append(f.name)
                types[f.name] = f.dataType
            else:
                types[f.name] = widen(types[f.name], f.dataType)
    return T.StructType([T.StructField(n, types[n]) for n in order])


def union_relaxed(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all rows by column name; missing columns are NULL and conflicting types
    widen (see :func:`widen`). Every input row is kept."""
    if not frames:
        raise ValueError("nothing to union")
    target = target_schema([f.schema for f in frames])
    aligned = []
    for f in frames:
        have = set(f.columns)
        aligned.append(
            f.select(
                *[
                    (F.col(f"`{t.name}`").cast(t.dataType) if t.name in have else F.lit(None).cast(t.dataType)).alias(t.name)
                    for t in target.fields
                ]
            )
        )
    out = aligned[0]
    for f in aligned[1:]:
        out = out.unionByName(f)
    return out
