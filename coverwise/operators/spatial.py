"""Point-in-polygon joins as equi-joins on grid cells.

A non-equi join (``ST_Within`` in a join condition) would plan as a nested loop. Instead
points and shapes get the keys of grid cells, and the join on these is an ordinary hash
join; the exact strict containment test then refines the candidate pairs.

:func:`join_within` is for shapes of about a cell's size: a point has one cell, and a shape
the cells of its envelope. :func:`join_within_areas` is for large shapes, such as districts:
they are covered by cells of several sizes, and only small cells at their edge need a test.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.functions.geo import strictly_within, strictly_within_shape
from coverwise.operators.broadcast import DEFAULT_MAX_BROADCAST_BYTES, broadcast_if_small


def shape_cells(shapes: DataFrame, cell_size: float, shape_col: str = "geom") -> DataFrame:
    """Explode each shape into the cells whose interior can hold points inside it.

    A point strictly inside the shape has ``xmin < x < xmax``, so its cell index lies
    between ``floor(xmin / cell)`` and ``ceil(xmax / cell) - 1``; likewise for y.
    """
    s = F.col(shape_col)
    cx = F.sequence(F.floor(s["xmin"] / cell_size), F.ceil(s["xmax"] / cell_size) - 1)
    cy = F.sequence(F.floor(s["ymin"] / cell_size), F.ceil(s["ymax"] / cell_size) - 1)
    return (
        shapes.where(s["xmin"].isNotNull())
        .withColumn("cell_x", F.explode(cx))
        .withColumn("cell_y", F.explode(cy))
    )


def join_within(
    points: DataFrame,
    shapes: DataFrame,
    x: str = "easting",
    y: str = "northing",
    shape_col: str = "geom",
    cell_size: float = 1000.0,
    bytes_per_shape: int = 2048,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join of points to the shapes that strictly contain them.

    ``shapes`` holds a decoded shape column ``shape_col`` plus any attributes. The
    result has the point columns, the shape's other columns, and no cell keys.
    The shape side is broadcast when its measured size allows; otherwise both sides
    shuffle on the cell key and adaptive execution splits hot cells.
    """
    cells = shape_cells(shapes, cell_size, shape_col)
    # measured on the shapes themselves: counting them needs no decoding
    cells = broadcast_if_small(cells, bytes_per_shape, max_broadcast_bytes, measure=shapes.select(F.lit(1)))
    keyed = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumns(
        {
            "cell_x": F.floor(F.col(x) / cell_size),
            "cell_y": F.floor(F.col(y) / cell_size),
        }
    )
    joined = keyed.join(cells, ["cell_x", "cell_y"], "inner")
    return joined.where(strictly_within_shape(F.col(x), F.col(y), F.col(shape_col))).drop("cell_x", "cell_y", shape_col)


def _touching(edges: np.ndarray, x0: float, y0: float, size: float) -> np.ndarray:
    """Which edges (x1, y1, x2, y2) may touch the closed square; in doubt they do."""
    slack = 1e-9 * (abs(x0) + abs(y0) + size)
    x1, y1, x2, y2 = edges.T
    low_x, low_y, high_x, high_y = x0 - slack, y0 - slack, x0 + size + slack, y0 + size + slack
    near = (np.minimum(x1, x2) <= high_x) & (np.maximum(x1, x2) >= low_x) & (np.minimum(y1, y2) <= high_y) & (np.maximum(y1, y2) >= low_y)
    sides = np.array([(x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) for x in (low_x, high_x) for y in (low_y, high_y)])
    return near & (sides.min(axis=0) <= 0) & (sides.max(axis=0) >= 0)


def _crossed(edges: np.ndarray, x: float, y: float) -> int:
    """Edges that a ray from the point towards larger x crosses."""
    x1, y1, x2, y2 = edges[(edges[:, 1] > y) != (edges[:, 3] > y)].T
    return int((x < (x2 - x1) * (y - y1) / (y2 - y1) + x1).sum())


def cover(parts: list[list[list[float]]], cell_size: float, levels: int) -> list[tuple]:
    """Cells of sizes ``cell_size * 2**level`` that hold all inner points of a shape, each point in one cell.

    Rows (``level``, ``cell_x``, ``cell_y``, ``edges``). Cells that lie wholly inside have no
    ``edges``; the others have the smallest size and those edges, by polygon, that decide
    for their points: all that a ray towards larger x can cross.
    """
    polygons = []
    for rings in parts:
        points = [np.array(ring, np.float64).reshape(-1, 2) for ring in rings]
        polygons.append(np.concatenate([np.hstack([p[:-1], p[1:]]) for p in points]))
    everything = np.concatenate(polygons)
    size = cell_size * 2 ** (levels - 1)
    low, high = (np.floor(f(everything.reshape(-1, 2), axis=0) / size).astype(int) for f in (np.min, np.max))
    open_cells = [(levels - 1, x, y, polygons) for x in range(low[0], high[0] + 1) for y in range(low[1], high[1] + 1)]
    found = []
    while open_cells:
        level, cx, cy, edges = open_cells.pop()
        size = cell_size * 2**level
        x0, y0 = cx * size, cy * size
        slack = 1e-9 * (abs(x0) + abs(y0) + size)
        edges = [e[(np.maximum(e[:, 0], e[:, 2]) >= x0 - slack) & (np.maximum(e[:, 1], e[:, 3]) >= y0 - slack) & (np.minimum(e[:, 1], e[:, 3]) <= y0 + size + slack)] for e in edges]
        edges = [e for e in edges if len(e)]
        if not any(_touching(e, x0, y0, size).any() for e in edges):
            if any(_crossed(e, x0 + size / 2, y0 + size / 2) % 2 for e in edges):
                found.append((level, cx, cy, None))
        elif level:
            open_cells += [(level - 1, 2 * cx + i, 2 * cy + j, edges) for i in (0, 1) for j in (0, 1)]
        else:
            found.append((0, cx, cy, [e.tolist() for e in edges]))
    return found


_CELLS = "array<struct<level:int,cell_x:long,cell_y:long,edges:array<array<array<double>>>>>"
_CELLS_ARROW = pa.list_(pa.struct([("level", pa.int32()), ("cell_x", pa.int64()), ("cell_y", pa.int64()), ("edges", pa.list_(pa.list_(pa.list_(pa.float64()))))]))


def join_within_areas(
    points: DataFrame,
    shapes: DataFrame,
    x: str = "easting",
    y: str = "northing",
    shape_col: str = "geom",
    cell_size: float = 1000.0,
    levels: int = 8,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join of points to the shapes that strictly contain them, for shapes much larger than ``cell_size``.

    Same result as :func:`join_within`. Shapes are covered by cells of ``levels`` sizes, each
    twice the one before (see :func:`cover`). Points in cells that lie wholly inside a shape
    need no test, and the rest are tested against the few edges near their cell, so no
    shape is copied as a whole. Each point is looked up once per size. Shapes without a
    geometry contain nothing.
    """

    @F.arrow_udf(_CELLS)
    def covering(parts: pa.Array) -> pa.Array:
        names = ("level", "cell_x", "cell_y", "edges")
        rows = [[dict(zip(names, cell, strict=True)) for cell in cover(p, cell_size, levels)] for p in parts.to_pylist()]
        return pa.array(rows, _CELLS_ARROW)

    known = shapes.where(F.col(shape_col)["xmin"].isNotNull())
    cells = known.select(*[c for c in shapes.columns if c != shape_col], F.inline(covering(F.col(shape_col)["parts"])))
    cells = cells.withColumnsRenamed({"level": "_level", "cell_x": "_cell_x", "cell_y": "_cell_y", "edges": "_edges"})
    place = lambda value, level: F.floor(F.col(value) / (cell_size * 2**level))
    keys = [F.struct(F.lit(k).alias("_level"), place(x, k).alias("_cell_x"), place(y, k).alias("_cell_y")) for k in range(levels)]
    keyed = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select("*", F.inline(F.array(*keys)))
    joined = keyed.join(broadcast_if_small(cells, 512, max_broadcast_bytes), ["_level", "_cell_x", "_cell_y"])
    inside = F.col("_edges").isNull() | strictly_within(x, y, "_edges")
    return joined.where(inside).drop("_level", "_cell_x", "_cell_y", "_edges")
