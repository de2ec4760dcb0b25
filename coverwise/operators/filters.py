"""Row filters on coordinates and codes; all are plain predicates that reach the scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverwise.schema import Box


def box_predicate(box: Box, lat: str = "latitude", lon: str = "longitude", inclusive: bool = True) -> Column:
    """True for points inside the box; NULL coordinates never match.

    Inclusive boxes keep points on their edges (BETWEEN); strict boxes drop them.
    """
    la, lo = F.col(lat), F.col(lon)
    if inclusive:
        return la.between(box.lat_min, box.lat_max) & lo.between(box.lon_min, box.lon_max)
    return (la > box.lat_min) & (la < box.lat_max) & (lo > box.lon_min) & (lo < box.lon_max)


def within_box(df: DataFrame, box: Box, lat: str = "latitude", lon: str = "longitude", inclusive: bool = True) -> DataFrame:
    """Rows whose point lies in the box (see :func:`box_predicate`)."""
    return df.where(box_predicate(box, lat, lon, inclusive))
