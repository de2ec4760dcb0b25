"""Points in large shapes, covered by cells of several sizes, against a direct test of every pair."""

import math
import random
import struct

import pytest

from coverwise.functions.geo import decode_wkb_hex
from coverwise.operators.spatial import cover, join_within, join_within_areas


def wkb(polygons):
    """Multipolygon of rings, each a list of points."""
    out = struct.pack("<BII", 1, 6, len(polygons))
    for rings in polygons:
        out += struct.pack("<BII", 1, 3, len(rings))
        for ring in rings:
            closed = [*ring, ring[0]]
            out += struct.pack("<I", len(closed)) + b"".join(struct.pack("<2d", *p) for p in closed)
    return out.hex()


def star(x, y, radius, corners, seed):
    draw = random.Random(seed)
    return [(x + radius * draw.uniform(0.4, 1) * math.cos(2 * math.pi * k / corners), y + radius * draw.uniform(0.4, 1) * math.sin(2 * math.pi * k / corners)) for k in range(corners)]


SHAPES = {
    "district": [[star(40_000, 40_000, 30_000, 90, 1), star(40_000, 40_000, 6_000, 12, 2)], [[(90_000, 0), (95_000, 0), (95_000, 5_000), (90_000, 5_000)]]],
    "on the grid": [[[(0, 0), (16_000, 0), (16_000, 8_000), (8_000, 8_000), (8_000, 16_000), (0, 16_000)]]],
    "small": [[[(500.5, 500), (600, 500), (550, 700)]]],
}


def contains(polygons, x, y):
    odd = False
    for rings in polygons:
        crossed = 0
        for ring in rings:
            for (x1, y1), (x2, y2) in zip(ring, [*ring[1:], ring[0]]):
                if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                    return False
                crossed += (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1
        odd |= crossed % 2 == 1
    return odd


@pytest.mark.parametrize("limit", [1 << 28, 0])
def test_same_as_testing_every_pair(spark, limit):
    draw = random.Random(7)
    places = [(draw.uniform(-5e3, 1e5), draw.uniform(-5e3, 8e4)) for _ in range(1500)]
    places += [(draw.randint(-1, 17) * 1000.0, draw.randint(-1, 17) * 1000.0) for _ in range(300)]
    places += [(550.0, 600.0), SHAPES["district"][0][0][5]]
    points = spark.createDataFrame([(k, *p, "p") for k, p in enumerate(places)] + [(-1, None, 1.0, "p")], "id int, easting double, northing double, level string")
    shapes = spark.createDataFrame([*((n, wkb(s)) for n, s in SHAPES.items()), ("none", None)], "name string, shape string").select("name", decode_wkb_hex("shape").alias("geom"))
    found = join_within_areas(points, shapes, levels=6, max_broadcast_bytes=limit)
    assert found.columns == ["id", "easting", "northing", "level", "name"]
    pairs = sorted((r.id, r.name) for r in found.collect())
    assert pairs == sorted((k, n) for k, p in enumerate(places) for n, s in SHAPES.items() if contains(s, *p))
    assert pairs == sorted((r.id, r.name) for r in join_within(points, shapes).collect())


def test_large_shapes_need_few_cells():
    corners = [(40_000 + 30_000 * math.cos(math.pi * k / 60), 40_000 + 30_000 * math.sin(math.pi * k / 60)) for k in range(121)]
    cells = cover([[[v for corner in corners for v in corner]]], 1000.0, 8)
    covered = sum(4**level for level, *_ in cells)
    edge = [c for c in cells if c[3]]
    assert len(cells) < covered / 4 and len({c[:3] for c in cells}) == len(cells)
    assert sum(len(e) for c in edge for e in c[3]) / len(edge) < 12  # of 120 edges
