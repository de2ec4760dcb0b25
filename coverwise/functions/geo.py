"""Geometry as plain Spark columns.

Points are ``struct<x double, y double>``. Shapes decoded from WKB are
``struct<kind string, parts array<array<array<double>>>, xmin, ymin, xmax, ymax>``:
``parts`` lists polygons, each polygon lists rings (exterior first), each ring is a
flat ``[x0, y0, x1, y1, ...]`` array whose last vertex repeats the first.

The WGS84 to British National Grid transform is written with native functions, so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import math
import struct

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.functions.text import plain_decimal

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

SHAPE_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
        T.StructField("is_box", T.BooleanType()),
    ]
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------- points


def make_point(x, y) -> Column:
    """Point column with x = first argument (longitude or easting); NULL if either is NULL."""
    x, y = _col(x), _col(y)
    return F.when(x.isNotNull() & y.isNotNull(), F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")))


def point_wkt(x, y) -> Column:
    """``POINT (x y)`` with plain decimals."""
    return F.concat(F.lit("POINT ("), plain_decimal(x), F.lit(" "), plain_decimal(y), F.lit(")"))


# ------------------------------------------------------------ WGS84 -> British National Grid
#
# Constants from Ordnance Survey, "A Guide to Coordinate Systems in Great Britain".
# Ellipsoid semi-axes in metres.
WGS84_A, WGS84_B = 6378137.0, 6356752.314245
AIRY_A, AIRY_B = 6377563.396, 6356256.909
# Helmert transform WGS84 -> OSGB36: translations in metres, rotations in arc-seconds
# (position-vector convention), scale in parts per million.
HELMERT_T = (-446.448, 125.157, -542.060)
HELMERT_R_ARCSEC = (-0.1502, -0.2470, -0.8421)
HELMERT_S_PPM = 20.4894
# National Grid transverse Mercator projection.
NG_F0 = 0.9996012717
NG_LAT0, NG_LON0 = 49.0, -2.0
NG_E0, NG_N0 = 400000.0, -100000.0


class _SparkMath:
    sin = staticmethod(F.sin)
    cos = staticmethod(F.cos)
    tan = staticmethod(F.tan)
    sqrt = staticmethod(F.sqrt)
    atan2 = staticmethod(F.atan2)


def _stage(df: DataFrame, cols: dict) -> DataFrame:
    return df.withColumns(cols)


def _bng_stages(df: DataFrame, lat: str, lon: str, p: str) -> DataFrame:
    """Add ``{p}e`` and ``{p}n`` columns in successive projections.

    Each projection names its intermediate values, so a value used many times is
    computed once and the expression trees stay small.
    """
    m = _SparkMath
    rad = math.pi / 180.0
    e2w = (WGS84_A**2 - WGS84_B**2) / WGS84_A**2
    e2a = (AIRY_A**2 - AIRY_B**2) / AIRY_A**2
    ep2a = (AIRY_A**2 - AIRY_B**2) / AIRY_B**2
    tx, ty, tz = HELMERT_T
    rx, ry, rz = (r / 3600.0 * rad for r in HELMERT_R_ARCSEC)
    s1 = 1.0 + HELMERT_S_PPM * 1e-6

    def c(name):
        return F.col(p + name)

    # geodetic (WGS84, height 0) -> Cartesian
    df = _stage(df, {p + "phi": F.col(lat).cast("double") * rad, p + "lam": F.col(lon).cast("double") * rad})
    df = _stage(df, {p + "sp": m.sin(c("phi")), p + "cp": m.cos(c("phi")), p + "sl": m.sin(c("lam")), p + "cl": m.cos(c("lam"))})
    df = _stage(df, {p + "nu": F.lit(WGS84_A) / m.sqrt(1.0 - e2w * c("sp") * c("sp"))})
    df = _stage(
        df,
        {
            p + "x": c("nu") * c("cp") * c("cl"),
            p + "y": c("nu") * c("cp") * c("sl"),
            p + "z": c("nu") * (1.0 - e2w) * c("sp"),
        },
    )
    # Helmert shift to OSGB36
    df = _stage(
        df,
        {
            p + "x2": tx + s1 * c("x") - rz * c("y") + ry * c("z"),
            p + "y2": ty + rz * c("x") + s1 * c("y") - rx * c("z"),
            p + "z2": tz - ry * c("x") + rx * c("y") + s1 * c("z"),
        },
    )
    # Cartesian -> geodetic on Airy 1830 (Bowring's closed form)
    df = _stage(df, {p + "pp": m.sqrt(c("x2") * c("x2") + c("y2") * c("y2"))})
    df = _stage(df, {p + "th": m.atan2(c("z2") * AIRY_A, c("pp") * AIRY_B)})
    df = _stage(df, {p + "st": m.sin(c("th")), p + "ct": m.cos(c("th"))})
    df = _stage(
        df,
        {
            p + "la": m.atan2(
                c("z2") + ep2a * AIRY_B * c("st") * c("st") * c("st"),
                c("pp") - e2a * AIRY_A * c("ct") * c("ct") * c("ct"),
            ),
            p + "lo": m.atan2(c("y2"), c("x2")),
        },
    )
    # transverse Mercator on the National Grid
    a, b, f0 = AIRY_A, AIRY_B, NG_F0
    n = (a - b) / (a + b)
    lat0, lon0 = NG_LAT0 * rad, NG_LON0 * rad
    df = _stage(df, {p + "s": m.sin(c("la")), p + "co": m.cos(c("la")), p + "dl": c("lo") - lon0, p + "dp": c("la") - lat0, p + "sm": c("la") + lat0})
    df = _stage(
        df,
        {
            p + "t2": (c("s") / c("co")) * (c("s") / c("co")),
            p + "w": 1.0 - e2a * c("s") * c("s"),
        },
    )
    df = _stage(
        df,
        {
            p + "nuA": a * f0 / m.sqrt(c("w")),
            p + "rho": a * f0 * (1.0 - e2a) / (c("w") * m.sqrt(c("w"))),
            p + "M": b
            * f0
            * (
                (1 + n + 1.25 * n**2 + 1.25 * n**3) * c("dp")
                - (3 * n + 3 * n**2 + 21.0 / 8 * n**3) * m.sin(c("dp")) * m.cos(c("sm"))
                + (15.0 / 8 * n**2 + 15.0 / 8 * n**3) * m.sin(2 * c("dp")) * m.cos(2 * c("sm"))
                - 35.0 / 24 * n**3 * m.sin(3 * c("dp")) * m.cos(3 * c("sm"))
            ),
        },
    )
    df = _stage(df, {p + "eta2": c("nuA") / c("rho") - 1.0, p + "c3": c("co") * c("co") * c("co")})
    df = _stage(
        df,
        {
            p + "I": c("M") + NG_N0,
            p + "II": c("nuA") / 2 * c("s") * c("co"),
            p + "III": c("nuA") / 24 * c("s") * c("c3") * (5 - c("t2") + 9 * c("eta2")),
            p + "IIIA": c("nuA") / 720 * c("s") * c("c3") * c("co") * c("co") * (61 - 58 * c("t2") + c("t2") * c("t2")),
            p + "IV": c("nuA") * c("co"),
            p + "V": c("nuA") / 6 * c("c3") * (c("nuA") / c("rho") - c("t2")),
            p + "VI": c("nuA")
            / 120
            * c("c3")
            * c("co")
            * c("co")
            * (5 - 18 * c("t2") + c("t2") * c("t2") + 14 * c("eta2") - 58 * c("t2") * c("eta2")),
        },
    )
    d = c("dl")
    df = _stage(
        df,
        {
            p + "n": c("I") + c("II") * d * d + c("III") * d * d * d * d + c("IIIA") * d * d * d * d * d * d,
            p + "e": NG_E0 + c("IV") * d + c("V") * d * d * d + c("VI") * d * d * d * d * d,
        },
    )
    return df


def to_bng(df: DataFrame, lat: str = "latitude", lon: str = "longitude", easting: str = "easting", northing: str = "northing") -> DataFrame:
    """Add British National Grid ``easting`` and ``northing`` (metres) for WGS84 points.

    Heights are taken as 0. The projection ends in a one-row generator so that
    later filters on the projected coordinates are not substituted back into the
    whole formula by the optimizer (that substitution multiplies the plan size).
    NULL coordinates give NULL easting and northing.
    """
    p = "__bng_"
    cols = list(df.columns)
    staged = _bng_stages(df, lat, lon, p)
    both_known = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    packed = F.struct(
        F.when(both_known, F.col(p + "e")).alias(easting),
        F.when(both_known, F.col(p + "n")).alias(northing),
    )
    return staged.select(*cols, F.inline(F.array(packed)))


# ------------------------------------------------------------------------------ WKB


def _decode_wkb(hex_text: str | None):
    if hex_text is None:
        return None
    try:
        buf = bytes.fromhex(hex_text)
    except ValueError:
        return None
    pos = 0

    def header(pos):
        """Byte order, geometry type, numbers per point, and where the content starts."""
        order = "<" if buf[pos] == 1 else ">"
        (code,) = struct.unpack_from(order + "I", buf, pos + 1)
        # Heights and measures are marked by high bits or by thousands; a high bit marks a leading SRID.
        has_srid, plain = code & 0x20000000, code & 0x0FFFFFFF
        extra = bool(code & 0x80000000) + bool(code & 0x40000000) + (0, 1, 1, 2)[plain // 1000 % 4]
        return order, plain % 1000, 2 + extra, pos + (9 if has_srid else 5)

    def polygon(pos, order, size):
        (nrings,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        rings = []
        for _ in range(nrings):
            (npts,) = struct.unpack_from(order + "I", buf, pos)
            pos += 4
            values = struct.unpack_from(order + "%dd" % (size * npts), buf, pos)
            rings.append([v for k, v in enumerate(values) if k % size < 2])
            pos += 8 * size * npts
        return rings, pos

    order, gtype, size, pos = header(pos)
    if gtype == 3:
        rings, _ = polygon(pos, order, size)
        kind, parts = "POLYGON", [rings]
    elif gtype == 6:
        (nparts,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        parts = []
        for _ in range(nparts):
            porder, ptype, psize, pos = header(pos)
            if ptype != 3:
                return None
            rings, pos = polygon(pos, porder, psize)
            parts.append(rings)
        kind = "MULTIPOLYGON"
    else:
        return None
    xs = [v for rings in parts for ring in rings for v in ring[0::2]]
    ys = [v for rings in parts for ring in rings for v in ring[1::2]]
    if not xs:
        return {"kind": kind, "parts": parts, "xmin": None, "ymin": None, "xmax": None, "ymax": None, "is_box": False}
    return {"kind": kind, "parts": parts, "xmin": min(xs), "ymin": min(ys), "xmax": max(xs), "ymax": max(ys), "is_box": _is_box(parts)}


def _is_box(parts) -> bool:
    """One polygon whose only ring is a closed axis-aligned rectangle."""
    if len(parts) != 1 or len(parts[0]) != 1 or len(parts[0][0]) != 10:
        return False
    r = parts[0][0]
    pts = [(r[i], r[i + 1]) for i in range(0, 10, 2)]
    if pts[0] != pts[4]:
        return False
    xs = {p[0] for p in pts}
    ys = {p[1] for p in pts}
    if len(xs) != 2 or len(ys) != 2:
        return False
    # consecutive corners differ in exactly one coordinate
    return all((a[0] == b[0]) != (a[1] == b[1]) for a, b in zip(pts, pts[1:]))


_SHAPE_ARROW = pa.struct(
    [
        ("kind", pa.string()),
        ("parts", pa.list_(pa.list_(pa.list_(pa.float64())))),
        ("xmin", pa.float64()),
        ("ymin", pa.float64()),
        ("xmax", pa.float64()),
        ("ymax", pa.float64()),
        ("is_box", pa.bool_()),
    ]
)


@F.arrow_udf(SHAPE_TYPE)
def _decode_wkb_batch(hex_values: pa.Array) -> pa.Array:
    return pa.array([_decode_wkb(h) for h in hex_values.to_pylist()], type=_SHAPE_ARROW)


def decode_wkb_hex(c) -> Column:
    """Decode hex WKB (either letter case, either byte order) of a Polygon or
    MultiPolygon into the shape struct; NULL for other geometry kinds or bad hex.

    Runs as an Arrow-batched UDF: the shapes are decoded once per grid table.
    """
    return _decode_wkb_batch(_col(c))


# ---------------------------------------------------------------- shape measures


def _xi(ring, i):
    return F.element_at(ring, i * 2 + 1)


def _yi(ring, i):
    return F.element_at(ring, i * 2 + 2)


def ring_area(ring: Column) -> Column:
    """Absolute area of a flat closed ring (shoelace formula)."""
    twice = F.aggregate(
        F.sequence(F.lit(0), (F.size(ring) / 2 - 2).cast("int")),
        F.lit(0.0),
        lambda acc, i: acc + _xi(ring, i) * _yi(ring, i + 1) - _xi(ring, i + 1) * _yi(ring, i),
    )
    return F.abs(twice) / 2.0


def shape_area(parts) -> Column:
    """Area of a decoded shape: each polygon's exterior minus its holes."""
    return F.aggregate(
        _col(parts),
        F.lit(0.0),
        lambda acc, poly: acc
        + ring_area(F.element_at(poly, 1))
        - F.aggregate(F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0))), F.lit(0.0), lambda a2, r: a2 + ring_area(r)),
    )


def _ring_wkt(ring: Column) -> Column:
    pts = F.transform(
        F.sequence(F.lit(0), (F.size(ring) / 2 - 1).cast("int")),
        lambda i: F.concat(plain_decimal(_xi(ring, i)), F.lit(" "), plain_decimal(_yi(ring, i))),
    )
    return F.concat(F.lit("("), F.array_join(pts, ", "), F.lit(")"))


def _polygon_wkt_body(poly: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(poly, _ring_wkt), ", "), F.lit(")"))


def shape_wkt(shape) -> Column:
    """WKT of a decoded shape, with coordinates as plain decimals."""
    s = _col(shape)
    poly = F.concat(F.lit("POLYGON "), _polygon_wkt_body(F.element_at(s["parts"], 1)))
    multi = F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(s["parts"], _polygon_wkt_body), ", "), F.lit(")"))
    return F.when(s["kind"] == "POLYGON", poly).when(s["kind"] == "MULTIPOLYGON", multi)


# ------------------------------------------------------------- point in polygon


def _ring_crossings(ring: Column, px: Column, py: Column) -> Column:
    """Edges of the ring crossed by a ray from the point towards +x."""

    def step(acc, i):
        x1, y1, x2, y2 = _xi(ring, i), _yi(ring, i), _xi(ring, i + 1), _yi(ring, i + 1)
        straddles = (y1 > py) != (y2 > py)
        crosses = straddles & (px < (x2 - x1) * (py - y1) / (y2 - y1) + x1)
        return acc + F.when(crosses, 1).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), (F.size(ring) / 2 - 2).cast("int")), F.lit(0), step)


def _ring_touches(ring: Column, px: Column, py: Column) -> Column:
    """True when the point lies on an edge or vertex of the ring."""

    def on_edge(i):
        x1, y1, x2, y2 = _xi(ring, i), _yi(ring, i), _xi(ring, i + 1), _yi(ring, i + 1)
        collinear = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0
        within = (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2)) & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
        return collinear & within

    return F.exists(F.sequence(F.lit(0), (F.size(ring) / 2 - 2).cast("int")), on_edge)


def strictly_within_shape(px, py, shape) -> Column:
    """:func:`strictly_within` for a decoded shape, with a fast path for shapes that
    are axis-aligned rectangles (interior = strictly between the bounds)."""
    px, py, s = _col(px), _col(py), _col(shape)
    in_box = (px > s["xmin"]) & (px < s["xmax"]) & (py > s["ymin"]) & (py < s["ymax"])
    return F.when(s["is_box"], in_box).otherwise(in_box & strictly_within(px, py, s["parts"]))


def strictly_within(px, py, parts) -> Column:
    """True when the point is in the interior of the shape: inside some polygon's
    exterior, outside its holes, and on no edge of any ring."""
    px, py, parts = _col(px), _col(py), _col(parts)
    inside = F.exists(
        parts,
        lambda poly: F.aggregate(poly, F.lit(0), lambda acc, ring: acc + _ring_crossings(ring, px, py)) % 2 == 1,
    )
    touches = F.exists(parts, lambda poly: F.exists(poly, lambda ring: _ring_touches(ring, px, py)))
    return inside & ~touches
