import random
import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from coverwise.functions.geo import decode_wkb_hex
from coverwise.operators.spatial import join_within


def square_wkb(x0, y0, size):
    r = [x0, y0, x0 + size, y0, x0 + size, y0 + size, x0, y0 + size, x0, y0]
    return (struct.pack("<BII", 1, 3, 1) + struct.pack("<I", 5) + struct.pack("<10d", *r)).hex()


def test_join_within_equals_brute_force(spark):
    rng = random.Random(11)
    shapes = []
    for i in range(6):
        for j in range(6):
            shapes.append((f"S{i}{j}", square_wkb(i * 1000.0, j * 1000.0, 1000.0)))
    # a large square spanning several cells
    shapes.append(("BIG", square_wkb(10000.0, 0.0, 2500.0)))
    pts = [(k, rng.choice([rng.uniform(-500, 13000), float(rng.randint(0, 13) * 1000)]), rng.choice([rng.uniform(-500, 6500), float(rng.randint(0, 6) * 500)])) for k in range(800)]
    points = spark.createDataFrame(pts, "id int, easting double, northing double")
    grid = spark.createDataFrame(shapes, "plan_no string, shape string").select("plan_no", decode_wkb_hex("shape").alias("geom"))
    got = sorted((r.id, r.plan_no) for r in join_within(points, grid).collect())
    expected = []
    boxes = [(i * 1000.0, j * 1000.0, 1000.0, f"S{i}{j}") for i in range(6) for j in range(6)] + [(10000.0, 0.0, 2500.0, "BIG")]
    for k, x, y in pts:
        for x0, y0, s, name in boxes:
            if x0 < x < x0 + s and y0 < y < y0 + s:
                expected.append((k, name))
    assert got == sorted(expected)
    plan = join_within(points, grid)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan






def _brute(pts, boxes):
    return sorted((k, name) for k, x, y in pts for x0, y0, s, name in boxes if x0 < x < x0 + s and y0 < y < y0 + s)


@settings(max_examples=6, deadline=None)
@given(cell=st.sampled_from([250.0, 700.0, 1000.0, 3000.0]), seed=st.integers(0, 1000), broadcast=st.booleans())
def test_join_within_any_cell_size_and_join_strategy(spark, cell, seed, broadcast):
    rng = random.Random(seed)
    boxes = [(rng.uniform(0, 5000), rng.uniform(0, 5000), rng.choice([500.0, 1000.0, 2200.0]), f"B{i}") for i in range(8)]
    shapes = [(name, square_wkb(x0, y0, s)) for x0, y0, s, name in boxes]
    pts = [(k, rng.uniform(-100, 7500), rng.uniform(-100, 7500)) for k in range(300)]
    pts += [(1000 + i, boxes[i][0], boxes[i][1] + 1.0) for i in range(8)]  # on west edges
    points = spark.createDataFrame(pts, "id int, easting double, northing double")
    grid = spark.createDataFrame(shapes, "plan_no string, shape string").select("plan_no", decode_wkb_hex("shape").alias("geom"))
    limit = 256 * 1024 * 1024 if broadcast else 0
    got = sorted((r.id, r.plan_no) for r in join_within(points, grid, cell_size=cell, max_broadcast_bytes=limit).collect())
    assert got == _brute(pts, boxes)


def test_flagship_plan_pushes_filters_and_avoids_nested_loops(spark, sf01):
    from coverwise.plans import grid as grid_plan

    q = grid_plan.run_grid_signal_medians(spark, sf01)
    q.collect()
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    scans = [line for line in q._jdf.queryExecution().sparkPlan().toString().splitlines() if "FileScan parquet" in line and "drive_tests" in line]
    assert scans and all("PushedFilters: [IsNotNull(latitude)" in s for s in scans)
    assert all("month_year" not in s and "pci_top1_3uk" not in s for s in scans)
