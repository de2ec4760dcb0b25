"""Column selection and renaming by name, pattern or type."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exclude_rename(df: DataFrame, exclude: Sequence[str] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """All columns except ``exclude``, with ``rename`` applied in place (names may hold
    spaces or slashes)."""
    out = df.drop(*exclude)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Names containing a match of the (unanchored) regular expression."""
    rx = re.compile(pattern)
    return [c for c in df.columns if rx.search(c)]


def apply_to_matching(df: DataFrame, pattern: str, fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to every column whose name matches ``pattern``, keeping names."""
    return df.withColumns({c: fn(F.col(f"`{c}`")) for c in columns_matching(df, pattern)})


def columns_of_type(df: DataFrame, dtype: type[T.DataType]) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, dtype)]


def apply_to_type(df: DataFrame, dtype: type[T.DataType], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to every column of the given type, keeping names (one projection)."""
    return df.withColumns({c: fn(F.col(f"`{c}`")) for c in columns_of_type(df, dtype)})
