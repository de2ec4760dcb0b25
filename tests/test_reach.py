"""Connected areas and nearest places, against direct searches."""

import math
import random
from collections import defaultdict

from coverwise.operators.nearest import nearest_places
from coverwise.plans import reach


def test_areas_are_those_of_a_direct_search(spark, scratch):
    draw = random.Random(5)
    squares = {n: {(x, y) for x in range(14) for y in range(14) if draw.random() < 0.6} for n in ("ee", "vf")}
    squares["o2"] = {(x, y) for x in range(99) for y in (4, 5, 6) if y != 5 or x == 98} | {(99, 99), (0, 0)}  # one long bend
    name = lambda p: "ST%02d%02d" % p
    expected = set()
    for network, left in squares.items():
        left = set(left)
        while left:
            area, todo = set(), [left.pop()]
            while todo:
                x, y = todo.pop()
                area.add((x, y))
                near = {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)} & left
                left -= near
                todo += near
            expected |= {(network, name(p), name(min(area)), len(area)) for p in area}
    rows = [(n, name(p)) for n, found in squares.items() for p in found]
    covered = spark.createDataFrame([*rows, ("vf", "SU0000")], "network string, plan_no string")
    found = reach.connected_areas(covered, f"{scratch}/a").collect()
    assert len(found) == len(rows) + 1 and set(map(tuple, found)) == expected | {("vf", "SU0000", "SU0000", 1)}
    assert reach.connected_areas(covered.limit(0), f"{scratch}/b").count() == 0


def test_nearest_places_are_those_of_a_direct_search(spark, scratch):
    draw = random.Random(7)
    places = [("a", 350_000 + draw.gauss(0, 300), 170_000 + draw.gauss(0, 300)) for _ in range(300)]
    places += [(draw.choice("ab"), draw.uniform(300_000, 400_000), draw.uniform(100_000, 200_000)) for _ in range(60)]
    places += [("b", 51_200.0 * 7, 51_200.0 * 3), ("b", None, 1.0)]
    points = [(k, draw.uniform(280_000, 420_000), draw.uniform(90_000, 210_000)) for k in range(80)]
    points += [(k, 350_000 + draw.gauss(0, 900), 170_000 + draw.gauss(0, 900)) for k in range(80, 160)] + [(160, *places[0][1:]), (161, None, 5.0)]
    places_df = spark.createDataFrame(places, "kind string, x double, y double")
    found = nearest_places(spark.createDataFrame(points, "id long, x double, y double"), places_df, ["a", "b", "c"], f"{scratch}/n").collect()
    by_kind = defaultdict(list)
    for kind, x, y in places:
        if x is not None:
            by_kind[kind].append((x, y))
    expected = {(k, kind): min(math.dist((x, y), p) for p in by_kind[kind]) for k, x, y in points if x is not None for kind in "ab"}
    assert len(found) == len(expected) == 2 * 161
    assert all(abs(r.distance - expected[r.id, r.kind]) < 1e-6 for r in found)


def test_every_postcode_has_a_row_per_network(spark, scratch):
    postcodes = spark.createDataFrame(
        [("BS1 1AA", "E06000023", 51.5, -2.5), ("BS1 1AB", "E06000023", None, -2.5), ("SN1 1AA", "E06000030", 51.5, -2.5)],
        "postcode string, admin_district_code string, lat double, lon double",
    )
    readings = [(51.5, -2.51, -80.0, None), (51.5, -2.51, -90.0, None), (51.5, -2.6, -50.0, -60.0), (50.0, -2.5, None, -10.0), (51.5, -2.5, None, None)]
    drive_tests = spark.createDataFrame(readings, "latitude double, longitude double, rssi_top1_ee double, rssi_top1_vf double")
    drive_tests = drive_tests.selectExpr("*", "cast(null as double) rssi_top1_3uk", "cast(null as double) rssi_top1_o2")
    rows = {(r.postcode, r.network): (r.longitude, r.rssi) for r in reach.nearest_signal(postcodes, drive_tests, f"{scratch}/s").collect()}
    assert len(rows) == 8
    assert {k: v for k, v in rows.items() if v != (None, None)} == {("BS1 1AA", "ee"): (-2.51, -85.0), ("BS1 1AA", "vf"): (-2.6, -60.0)}
