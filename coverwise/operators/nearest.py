"""Nearest places of points, found by descending through cells of ever smaller size.

Comparing every point with every place would be a cross join. Instead each cell that
holds places keeps the box around them. A point starts with the largest cells and drops
those whose box is surely farther than another one's; what is left is split into the next
smaller cells by an equi-join. Only places in the last few cells are compared directly, so
the work per point hardly depends on the number of places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverwise.operators.broadcast import broadcast_if_small
from coverwise.session import stored

# Metres; each size is a multiple of the next.
CELL_SIZES = (51_200, 12_800, 3_200, 800, 200, 50)
# What a cell's row may take when broadcast.
CELL_BYTES = 128


def _cell(k: int) -> list[Column]:
    return [F.floor(F.col(c) / CELL_SIZES[k]).cast("long").alias(f"c{k}_{c}") for c in ("x", "y")]


def _names(k: int) -> list[str]:
    return [f"c{k}_x", f"c{k}_y"]


def _offset(low: str, high: str, at: str, farthest: bool) -> Column:
    """Distance along one axis from a point to the nearest or farthest side of a box."""
    if farthest:
        return F.greatest(F.abs(F.col(at) - F.col(low)), F.abs(F.col(at) - F.col(high)))
    return F.greatest(F.col(low) - F.col(at), F.col(at) - F.col(high), F.lit(0.0))


def nearest_places(points: DataFrame, places: DataFrame, kinds: Sequence[str], folder: str) -> DataFrame:
    """The nearest place of each kind for each point.

    ``points`` has ``id``, ``x``, ``y``; ``places`` has ``kind``, ``x``, ``y`` and any other
    columns, with coordinates in metres. Returns ``id``, ``kind``, ``distance`` and
    ``place`` (all columns of the place) for each point with coordinates and each of
    ``kinds`` that has a place. Of places at the same distance, the one that sorts first is
    taken. ``folder`` takes the cells, one table per size.
    """
    last = len(CELL_SIZES) - 1
    box = lambda low_x, high_x, low_y, high_y: [F.min(low_x).alias("x0"), F.max(high_x).alias("x1"), F.min(low_y).alias("y0"), F.max(high_y).alias("y1")]
    places = places.where("x is not null and y is not null")
    keyed = places.select("kind", F.struct(*places.columns).alias("place"), "x", "y", *_cell(last))
    # Cells hold their parents' numbers too; each size comes from the next smaller one.
    levels = {last: stored(keyed.groupBy("kind", *_names(last)).agg(*box("x", "x", "y", "y")), f"{folder}/cells-{last}")}
    for k in range(last, 0, -1):
        up = [F.floor(F.col(f"c{k}_{c}") / (CELL_SIZES[k - 1] // CELL_SIZES[k])).cast("long").alias(f"c{k - 1}_{c}") for c in ("x", "y")]
        levels[k] = levels[k].select("*", *up)
        levels[k - 1] = stored(levels[k].groupBy("kind", *_names(k - 1)).agg(*box("x0", "x1", "y0", "y1")), f"{folder}/cells-{k - 1}")

    found = points.where("x is not null and y is not null").select("id", F.col("x").alias("at_x"), F.col("y").alias("at_y"), F.explode(F.array(*map(F.lit, kinds))).alias("kind"))
    own = Window.partitionBy("id", "kind")
    for k in range(last + 1):
        cells = broadcast_if_small(levels[k], CELL_BYTES)
        found = found.join(cells, ["kind", *_names(k - 1)] if k else "kind")
        near = F.hypot(_offset("x0", "x1", "at_x", False), _offset("y0", "y1", "at_y", False))
        far = F.hypot(_offset("x0", "x1", "at_x", True), _offset("y0", "y1", "at_y", True))
        found = found.withColumn("near", near).withColumn("within", F.min(far).over(own)).where("near <= within + 0.001")
        found = found.select("id", "at_x", "at_y", "kind", *_names(k))
    distance = F.hypot(F.col("x") - F.col("at_x"), F.col("y") - F.col("at_y"))
    compared = found.join(keyed, ["kind", *_names(last)]).select("id", "kind", F.struct(distance.alias("distance"), "place").alias("best"))
    return compared.groupBy("id", "kind").agg(F.min("best").alias("best")).select("id", "kind", "best.*")
