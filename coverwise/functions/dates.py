"""Strict date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date_or_null(c) -> Column:
    """Text exactly in ``yyyy-MM-dd`` form to a date; anything else, including
    impossible dates such as 2021-02-30, gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))
