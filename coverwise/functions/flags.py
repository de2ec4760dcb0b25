"""Boolean flag helpers for premises rollups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings read as true and as false, compared in lower case after trimming.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flag(c) -> Column:
    """Text flag to boolean: known spellings of true/false, anything else NULL.

    Boolean input is passed through unchanged.
    """
    word = F.lower(F.trim(_col(c).cast("string")))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def flag_count(c) -> Column:
    """Aggregate: rows where the flag is true (NULL and false count 0)."""
    return F.count_if(_col(c)).cast("long")


def flag_percent(c) -> Column:
    """Aggregate: 100 x true rows / non-NULL rows, unrounded; NULL when no row is non-NULL."""
    known = F.count(_col(c))
    return F.when(known > 0, F.count_if(_col(c)).cast("double") * 100.0 / known)
