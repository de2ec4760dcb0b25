import struct

import numpy as np
from pyspark.sql import functions as F

from coverwise.functions.geo import decode_wkb_hex, point_wkt, shape_area, shape_wkt, strictly_within, to_bng


def bng_reference(lat, lon):
    """Independent numpy version: iterative latitude instead of Bowring's formula."""
    a, b = 6378137.0, 6356752.314245
    e2 = (a * a - b * b) / (a * a)
    phi, lam = np.radians(lat), np.radians(lon)
    nu = a / np.sqrt(1 - e2 * np.sin(phi) ** 2)
    x, y, z = nu * np.cos(phi) * np.cos(lam), nu * np.cos(phi) * np.sin(lam), (1 - e2) * nu * np.sin(phi)
    s = 20.4894e-6
    rx, ry, rz = (np.radians(v / 3600) for v in (-0.1502, -0.2470, -0.8421))
    x2 = -446.448 + (1 + s) * x - rz * y + ry * z
    y2 = 125.157 + rz * x + (1 + s) * y - rx * z
    z2 = -542.060 - ry * x + rx * y + (1 + s) * z
    a, b = 6377563.396, 6356256.909
    e2 = (a * a - b * b) / (a * a)
    p = np.sqrt(x2 * x2 + y2 * y2)
    phi = np.arctan2(z2, p * (1 - e2))
    for _ in range(12):
        nu = a / np.sqrt(1 - e2 * np.sin(phi) ** 2)
        phi = np.arctan2(z2 + e2 * nu * np.sin(phi), p)
    lam = np.arctan2(y2, x2)
    f0, phi0, lam0, n = 0.9996012717, np.radians(49), np.radians(-2), (a - b) / (a + b)
    nu = a * f0 / np.sqrt(1 - e2 * np.sin(phi) ** 2)
    rho = a * f0 * (1 - e2) * (1 - e2 * np.sin(phi) ** 2) ** -1.5
    eta2 = nu / rho - 1
    dp, sp = phi - phi0, phi + phi0
    m = b * f0 * (
        (1 + n + 1.25 * n**2 + 1.25 * n**3) * dp
        - (3 * n + 3 * n**2 + 21 / 8 * n**3) * np.sin(dp) * np.cos(sp)
        + (15 / 8 * n**2 + 15 / 8 * n**3) * np.sin(2 * dp) * np.cos(2 * sp)
        - 35 / 24 * n**3 * np.sin(3 * dp) * np.cos(3 * sp)
    )
    t, c, sn = np.tan(phi), np.cos(phi), np.sin(phi)
    dl = lam - lam0
    north = (m - 100000) + nu / 2 * sn * c * dl**2 + nu / 24 * sn * c**3 * (5 - t**2 + 9 * eta2) * dl**4 + nu / 720 * sn * c**5 * (61 - 58 * t**2 + t**4) * dl**6
    east = 400000 + nu * c * dl + nu / 6 * c**3 * (nu / rho - t**2) * dl**3 + nu / 120 * c**5 * (5 - 18 * t**2 + t**4 + 14 * eta2 - 58 * t**2 * eta2) * dl**5
    return east, north


def test_bng_stated_point_and_worked_example(spark):
    lat_ex = 53 + 36 / 60 + 43.1653 / 3600
    lon_ex = -(1 + 39 / 60 + 51.9920 / 3600)
    df = spark.createDataFrame([(51.4545, -2.5879), (lat_ex, lon_ex)], "latitude double, longitude double")
    rows = to_bng(df).collect()
    assert round(rows[0].easting) == 359247 and round(rows[0].northing) == 173000
    # Ordnance Survey worked example (its 299.8 m height moves the result by millimetres)
    assert abs(rows[1].easting - 422297.792) < 0.02 and abs(rows[1].northing - 412878.741) < 0.02


def test_bng_matches_independent_formula_on_real_points(spark, sf01):
    pts = spark.read.parquet(f"{sf01}/drive_tests.parquet").where("latitude between 49.9 and 58 and longitude between -7 and 1.7")
    rows = to_bng(pts.select("latitude", "longitude")).collect()
    lat = np.array([r.latitude for r in rows])
    lon = np.array([r.longitude for r in rows])
    e, n = bng_reference(lat, lon)
    assert np.max(np.abs(e - np.array([r.easting for r in rows]))) < 0.01
    assert np.max(np.abs(n - np.array([r.northing for r in rows]))) < 0.01


def test_bng_plan_stays_small_with_filter_on_projection(spark):
    df = spark.range(100).select((F.col("id") / 1000 + 51.3).alias("latitude"), F.lit(-2.6).alias("longitude"))
    q = to_bng(df).where((F.col("easting") > 300000) & (F.col("northing") < 200000))
    plan = q._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan) < 40000
    assert q.count() == 100


def wkb_polygon(rings, order="<"):
    out = struct.pack(order.replace("<", "<B").replace(">", ">B") + "I", 1 if order == "<" else 0, 3)
    out += struct.pack(order + "I", len(rings))
    for r in rings:
        out += struct.pack(order + "I", len(r) // 2) + struct.pack(order + "%dd" % len(r), *r)
    return out


def wkb_multi(polys):
    out = struct.pack("<BI", 1, 6) + struct.pack("<I", len(polys))
    for p in polys:
        out += wkb_polygon(p)
    return out


SQUARE = [0.0, 0.0, 10.0, 0.0, 10.0, 10.0, 0.0, 10.0, 0.0, 0.0]
HOLE = [4.0, 4.0, 6.0, 4.0, 6.0, 6.0, 4.0, 6.0, 4.0, 4.0]
FAR = [20.0, 0.0, 30.0, 0.0, 30.0, 10.0, 20.0, 10.0, 20.0, 0.0]


def test_wkb_decode_kinds_cases_and_measures(spark):
    shapes = [
        ("poly", wkb_polygon([SQUARE]).hex().upper()),
        ("holed", wkb_polygon([SQUARE, HOLE]).hex()),
        ("big_endian", wkb_polygon([SQUARE], ">").hex()),
        ("multi", wkb_multi([[SQUARE], [FAR]]).hex().upper()),
    ]
    df = spark.createDataFrame(shapes, "name string, shape string").withColumn("g", decode_wkb_hex("shape"))
    rows = {r.name: r for r in df.select("name", "g.kind", "g.xmin", "g.xmax", shape_area(F.col("g.parts")).alias("area"), shape_wkt("g").alias("wkt")).collect()}
    assert rows["poly"].kind == "POLYGON" and rows["poly"].area == 100.0
    assert rows["holed"].area == 96.0
    assert rows["big_endian"].area == 100.0
    assert rows["multi"].kind == "MULTIPOLYGON" and rows["multi"].area == 200.0 and rows["multi"].xmax == 30.0
    assert rows["poly"].wkt == "POLYGON ((0.0 0.0, 10.0 0.0, 10.0 10.0, 0.0 10.0, 0.0 0.0))"
    assert rows["multi"].wkt.startswith("MULTIPOLYGON (((0.0 0.0, ")


def test_strict_containment_edges_corners_holes(spark):
    shape = wkb_multi([[SQUARE, HOLE], [FAR]]).hex()
    points = [(1.0, 1.0, True), (0.0, 5.0, False), (0.0, 0.0, False), (5.0, 5.0, False), (4.0, 5.0, False), (3.0, 5.0, True), (25.0, 5.0, True), (15.0, 5.0, False), (10.0, 10.0, False)]
    df = spark.createDataFrame([(x, y, e, shape) for x, y, e in points], "x double, y double, expected boolean, shape string")
    df = df.withColumn("g", decode_wkb_hex("shape"))
    got = df.select("expected", strictly_within("x", "y", F.col("g.parts")).alias("inside")).collect()
    assert all(r.expected == r.inside for r in got)


def test_point_wkt_axis_order(spark):
    row = spark.createDataFrame([(-2.5, 51.5)], "lon double, lat double").select(point_wkt("lon", "lat")).first()
    assert row[0] == "POINT (-2.5 51.5)"
