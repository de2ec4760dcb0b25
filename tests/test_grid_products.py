"""The grid products against a plain reader of the shapes, a ray test for every reading and Python's own median."""

import os
import re
import statistics
import struct
from collections import defaultdict
from math import isclose

import pytest

from coverwise.plans import grid
from coverwise.schema import NETWORKS, SIGNAL_COLUMNS
from coverwise.sources.tables import read_table


def polygons(data):
    """Polygons of a little-endian shape, each a list of rings."""

    def take(fmt):
        nonlocal at
        values = struct.unpack_from("<" + fmt, data, at)
        at += struct.calcsize("<" + fmt)
        return values

    def polygon():
        return [[take("2d") for _ in range(take("I")[0])] for _ in range(take("I")[0])]

    at = 0
    _, kind = take("BI")
    if kind == 3:
        return "Polygon", [polygon()]
    assert kind == 6
    return "MultiPolygon", [polygon() for _ in range(take("I")[0]) if take("BI")]


def inside(x, y, rings):
    """Whether a ray from the point crosses the polygon's rings an odd number of times; False on an edge."""
    odd = False
    for ring in rings:
        for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
            if (x1 - x0) * (y - y0) == (x - x0) * (y1 - y0) and min(x0, x1) <= x <= max(x0, x1) and min(y0, y1) <= y <= max(y0, y1):
                return False
            if (y0 > y) != (y1 > y) and x < x0 + (y - y0) * (x1 - x0) / (y1 - y0):
                odd = not odd
    return odd


def area(ring):
    return abs(sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(ring, ring[1:]))) / 2


def number(value):
    if isinstance(value, str):
        return float(value) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", value) else None
    return value


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def known(request, spark, data_dir):
    """The folder, the decoded shapes by square, and the readings in each ST square."""
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip("this copy of the tables is not there")
    shapes = {r.plan_no: r.shape for r in read_table(spark, folder, "grid_squares").collect()}
    decoded = {name: polygons(bytes.fromhex(shape)) for name, shape in shapes.items()}
    near = defaultdict(list)
    for name, (_, parts) in decoded.items():
        if name.startswith("ST"):
            points = [p for rings in parts for p in rings[0]]
            xs, ys = [x for x, _ in points], [y for _, y in points]
            for kx in range(int(min(xs) // 1000), int(max(xs) // 1000) + 1):
                for ky in range(int(min(ys) // 1000), int(max(ys) // 1000) + 1):
                    near[kx, ky].append(name)
    readings = defaultdict(list)
    points = grid.regional_points(read_table(spark, folder, "drive_tests"), columns=["rnum", "source_file", *SIGNAL_COLUMNS])
    for r in points.collect():
        for name in near[int(r.easting // 1000), int(r.northing // 1000)]:
            if any(inside(r.easting, r.northing, rings) for rings in decoded[name][1]):
                readings[name].append(r)
    assert len(readings) > 20
    return folder, shapes, decoded, readings


def median(rows, column):
    values = [v for r in rows if (v := number(r[column])) is not None]
    return statistics.median(values) if values else None


def same(a, b):
    return a == b or (a is not None and b is not None and isclose(a, b, abs_tol=1e-9))


def test_medians_and_layer(spark, known):
    folder, shapes, _, readings = known
    expected = {name: [median(rows, c) for c in SIGNAL_COLUMNS] for name, rows in readings.items()}
    found = {r.plan_no: r for r in grid.run_grid_signal_medians(spark, folder).collect()}
    layer = {r.plan_no: r for r in grid.run_grid_signal_layer_export(spark, folder).collect()}
    assert found.keys() == layer.keys() == expected.keys()
    for name, values in expected.items():
        assert all(same(found[name][c], v) and same(layer[name][c], v) for c, v in zip(SIGNAL_COLUMNS, values, strict=True)), name
        assert found[name].shape == shapes[name] and layer[name].crs == "EPSG:27700"
    complete = {r.plan_no for r in grid.run_grid_medians_complete(spark, folder).collect()}
    of = lambda name, network: expected[name][SIGNAL_COLUMNS.index(f"rssi_top1_{network}")]
    assert complete == {name for name in expected if of(name, "3uk") is not None and of(name, "ee") is not None}


def test_counts_shares_and_places(spark, known):
    folder, _, _, readings = known
    counts = {r.plan_no: r for r in grid.run_grid_measurement_counts(spark, folder).collect()}
    shares = {r.plan_no: r for r in grid.run_network_presence_by_square(spark, folder).collect()}
    assert counts.keys() == shares.keys() == readings.keys()
    for name, rows in readings.items():
        assert counts[name].readings == shares[name].readings == len(rows)
        for network in NETWORKS:
            n = sum(r[f"rssi_top1_{network}"] is not None for r in rows)
            assert counts[name][f"n_rssi_{network}"] == n and isclose(shares[name][f"share_{network}"], n / len(rows))
    places = sorted((r.plan_no, r.rnum, r.source_file, r.latitude, r.longitude) for r in grid.run_points_in_squares(spark, folder).collect())
    assert places == sorted((name, r.rnum, r.source_file, r.latitude, r.longitude) for name, rows in readings.items() for r in rows)


def test_decoded_shapes(spark, known):
    folder, _, decoded, _ = known
    found = {r.plan_no: r for r in grid.run_decode_grid_shapes(spark, folder).collect()}
    assert found.keys() == decoded.keys()
    for name, (kind, parts) in decoded.items():
        r = found[name]
        assert (r.kind.lower(), r.rings, r.points) == (kind.lower(), sum(map(len, parts)), sum(len(ring) for rings in parts for ring in rings)), name
        assert isclose(r.area_m2, sum(area(rings[0]) - sum(map(area, rings[1:])) for rings in parts), rel_tol=1e-9)
