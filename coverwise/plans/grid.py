"""The 1 km grid products: readings placed in national grid squares, then summarised.

Pipeline: regional box filter (pushed to the scan) -> WGS84 to British National Grid
-> cell-key join to the decoded squares with a strict containment test -> grouped
statistics per square. Medians use the histogram method of
:mod:`coverwise.operators.medians`, so a square holding a large share of all
readings does not overload one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.functions.dates import iso_date_or_null
from coverwise.functions.geo import decode_wkb_hex, shape_area, shape_wkt, to_bng
from coverwise.functions.text import decimal_or_null
from coverwise.operators.filters import within_box
from coverwise.operators.medians import approx_medians, exact_medians
from coverwise.operators.spatial import join_within
from coverwise.schema import BNG_CRS, NETWORKS, QUALITY_COLUMNS, REGION_BOX, REGION_DISTRICTS, RSSI_COLUMNS, SIGNAL_COLUMNS, Box
from coverwise.sinks.layers import read_layer, write_layer
from coverwise.sinks.tables import save_table, table_path
from coverwise.session import run_dir
from coverwise.sources.tables import read_table

GRID_PREFIX = "ST"


# ----------------------------------------------------------------------- building blocks


def grid_shapes(grid_squares: DataFrame, prefix: str | None = GRID_PREFIX) -> DataFrame:
    """``plan_no`` and decoded ``geom`` of the squares whose name starts with ``prefix``."""
    g = grid_squares.select("plan_no", "shape")
    if prefix:
        g = g.where(F.col("plan_no").startswith(prefix))
    return g.select("plan_no", decode_wkb_hex("shape").alias("geom"))


def numeric_signals(df: DataFrame, columns: Sequence[str]) -> list:
    """Signal columns as doubles: text values count when they read as a signed decimal."""
    types = dict(df.dtypes)
    out = []
    for c in columns:
        if types[c] == "string":
            out.append(decimal_or_null(c).alias(c))
        else:
            out.append(F.col(c).cast("double").alias(c))
    return out


def regional_points(drive_tests: DataFrame, box: Box = REGION_BOX, columns: Sequence[str] = ()) -> DataFrame:
    """Readings in the box, with the chosen columns and BNG ``easting``/``northing``."""
    pts = within_box(drive_tests, box).select("latitude", "longitude", *columns)
    return to_bng(pts)


def readings_in_squares(
    drive_tests: DataFrame,
    grid_squares: DataFrame,
    columns: Sequence[str] = (),
    box: Box = REGION_BOX,
    prefix: str | None = GRID_PREFIX,
) -> DataFrame:
    """One row per regional reading strictly inside a square: ``plan_no`` plus ``columns``."""
    pts = regional_points(drive_tests, box, columns)
    return join_within(pts, grid_shapes(grid_squares, prefix))


def _signal_readings(drive_tests: DataFrame, grid_squares: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    inside = readings_in_squares(drive_tests, grid_squares, [*extra, *SIGNAL_COLUMNS])
    return inside.select("plan_no", *extra, *numeric_signals(drive_tests, SIGNAL_COLUMNS))


def _with_stored_shape(stats: DataFrame, grid_squares: DataFrame) -> DataFrame:
    return stats.join(grid_squares.select("plan_no", "shape"), "plan_no", "inner")


# ------------------------------------------------------------------------------- products


def grid_signal_medians(drive_tests: DataFrame, grid_squares: DataFrame) -> DataFrame:
    """Median rssi and sinr per network for every occupied ST square, with its shape."""
    readings = _signal_readings(drive_tests, grid_squares)
    medians = exact_medians(readings, ["plan_no"], SIGNAL_COLUMNS)
    return _with_stored_shape(medians, grid_squares).select("plan_no", *SIGNAL_COLUMNS, "shape")


def grid_signal_medians_approx(drive_tests: DataFrame, grid_squares: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`grid_signal_medians` with fixed-size quantile sketches per square."""
    readings = _signal_readings(drive_tests, grid_squares)
    medians = approx_medians(readings, ["plan_no"], SIGNAL_COLUMNS, accuracy)
    return _with_stored_shape(medians, grid_squares).select("plan_no", *SIGNAL_COLUMNS, "shape")


def grid_signal_medians_monthly(drive_tests: DataFrame, grid_squares: DataFrame) -> DataFrame:
    """Medians per occupied square and calendar month (readings without a valid month left out)."""
    readings = _signal_readings(drive_tests, grid_squares, extra=["month_year"])
    readings = readings.withColumn("month", iso_date_or_null("month_year")).where(F.col("month").isNotNull())
    return exact_medians(readings, ["plan_no", "month"], SIGNAL_COLUMNS).select("plan_no", "month", *SIGNAL_COLUMNS)


def signal_quality_by_square(drive_tests: DataFrame, grid_squares: DataFrame) -> DataFrame:
    """Median rsrp and rsrq per network for every occupied ST square, with its readings.

    These readings are negative decimals, and several releases store them as text; a
    text value counts when it reads as a signed decimal, so the negative readings that
    the cleaner's token rule would null are kept. Same hot-square-safe medians as
    :func:`grid_signal_medians`.
    """
    inside = readings_in_squares(drive_tests, grid_squares, QUALITY_COLUMNS)
    readings = inside.select("plan_no", *numeric_signals(drive_tests, QUALITY_COLUMNS))
    medians = exact_medians(readings, ["plan_no"], QUALITY_COLUMNS, count_col="readings")
    return medians.select("plan_no", "readings", *QUALITY_COLUMNS)


def grid_medians_complete(medians: DataFrame) -> DataFrame:
    """Squares whose 3uk and ee rssi medians are both known (the preview filter)."""
    return medians.where(F.col("rssi_top1_3uk").isNotNull() & F.col("rssi_top1_ee").isNotNull())


def grid_measurement_counts(drive_tests: DataFrame, grid_squares: DataFrame) -> DataFrame:
    """Readings per occupied square, in total and with an rssi value per network."""
    inside = readings_in_squares(drive_tests, grid_squares, RSSI_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("readings")]
    aggs += [F.count(F.col(f"rssi_top1_{n}")).alias(f"n_rssi_{n}") for n in NETWORKS]
    return inside.groupBy("plan_no").agg(*aggs)


def network_presence_by_square(drive_tests: DataFrame, grid_squares: DataFrame) -> DataFrame:
    """Share of readings per occupied square where each network had an rssi value."""
    counts = grid_measurement_counts(drive_tests, grid_squares)
    shares = [(F.col(f"n_rssi_{n}") / F.col("readings")).alias(f"share_{n}") for n in NETWORKS]
    return counts.select("plan_no", "readings", *shares)


def points_in_squares(drive_tests: DataFrame, grid_squares: DataFrame) -> DataFrame:
    """Each regional reading with the ST square containing it (none if on an edge or outside)."""
    inside = readings_in_squares(drive_tests, grid_squares, ["rnum", "source_file"])
    return inside.select("rnum", "source_file", "latitude", "longitude", "plan_no")


def reproject_to_bng(drive_tests: DataFrame, box: Box = REGION_BOX) -> DataFrame:
    """Regional readings with British National Grid easting and northing."""
    pts = regional_points(drive_tests, box, ["rnum", "source_file"])
    return pts.select("rnum", "source_file", "latitude", "longitude", "easting", "northing")


def box_envelope_bng(spark: SparkSession, box: Box) -> tuple[float, float, float, float]:
    """Envelope (xmin, ymin, xmax, ymax) of the box's four corners on the national grid.

    Four points are projected by the same Spark expressions as the readings; the
    single aggregated row is the only thing brought to the driver.
    """
    corners = spark.createDataFrame(
        [(box.lat_min, box.lon_min), (box.lat_min, box.lon_max), (box.lat_max, box.lon_min), (box.lat_max, box.lon_max)],
        "latitude double, longitude double",
    )
    row = to_bng(corners).agg(F.min("easting"), F.min("northing"), F.max("easting"), F.max("northing")).first()
    return tuple(float(v) for v in row)


def unmeasured_squares(spark: SparkSession, drive_tests: DataFrame, grid_squares: DataFrame, box: Box = REGION_BOX) -> DataFrame:
    """ST squares overlapping the projected box (with positive area) that hold no reading."""
    xmin, ymin, xmax, ymax = box_envelope_bng(spark, box)
    g = F.col("geom")
    candidates = grid_shapes(grid_squares).where(
        (g["xmin"] < xmax) & (g["xmax"] > xmin) & (g["ymin"] < ymax) & (g["ymax"] > ymin)
    )
    occupied = readings_in_squares(drive_tests, grid_squares).select("plan_no").distinct()
    return candidates.select("plan_no").join(occupied, "plan_no", "left_anti")


def grid_table(grid_squares: DataFrame, prefix: str = GRID_PREFIX) -> DataFrame:
    """Squares of one 100 km square with envelope, part and hole counts and WKT."""
    shapes = grid_shapes(grid_squares, prefix)
    g = F.col("geom")
    holes = F.aggregate(g["parts"], F.lit(0), lambda acc, poly: acc + F.size(poly) - 1)
    return shapes.select(
        "plan_no",
        g["xmin"].alias("xmin"),
        g["ymin"].alias("ymin"),
        g["xmax"].alias("xmax"),
        g["ymax"].alias("ymax"),
        F.size(g["parts"]).cast("int").alias("parts"),
        holes.cast("int").alias("holes"),
        shape_wkt("geom").alias("shape_wkt"),
    )


def decode_grid_shapes(grid_squares: DataFrame) -> DataFrame:
    """Kind, ring count, vertex count and area (holes subtracted) of every square."""
    shapes = grid_shapes(grid_squares, prefix=None)
    parts = F.col("geom")["parts"]
    rings = F.aggregate(parts, F.lit(0), lambda acc, poly: acc + F.size(poly))
    points = F.aggregate(
        parts, F.lit(0), lambda acc, poly: acc + F.aggregate(poly, F.lit(0), lambda a2, ring: a2 + (F.size(ring) / 2).cast("int"))
    )
    return shapes.select(
        "plan_no",
        F.col("geom")["kind"].alias("kind"),
        rings.cast("int").alias("rings"),
        points.cast("int").alias("points"),
        shape_area(parts).alias("area_m2"),
    )


# ------------------------------------------------------------------------------ jobs


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "drive_tests"), read_table(spark, folder, "grid_squares")


def run_grid_signal_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Median rssi and sinr per network for every occupied ST square of the region, with the square's stored shape; the main product."""
    return grid_signal_medians(*_tables(spark, folder))


def run_grid_signal_medians_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Grid medians from fixed-size quantile sketches, for squares too large for exact medians."""
    return grid_signal_medians_approx(*_tables(spark, folder))


def run_grid_signal_medians_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Grid medians per square and calendar month, to follow each square over time."""
    return grid_signal_medians_monthly(*_tables(spark, folder))


def run_signal_quality_by_square(spark: SparkSession, folder: str) -> DataFrame:
    """Median rsrp and rsrq per network and occupied ST square, keeping text-held negative readings."""
    return signal_quality_by_square(*_tables(spark, folder))


def run_grid_medians_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Grid medians of the squares where both 3uk and ee rssi are known, the usual preview subset."""
    return grid_medians_complete(grid_signal_medians(*_tables(spark, folder)))


def run_grid_measurement_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per occupied square, in total and with an rssi value per network."""
    return grid_measurement_counts(*_tables(spark, folder))


def run_network_presence_by_square(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each square's readings in which each network had a signal."""
    return network_presence_by_square(*_tables(spark, folder))


def run_points_in_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Each regional reading with the ST square that strictly contains it."""
    return points_in_squares(*_tables(spark, folder))


def run_reproject_to_bng(spark: SparkSession, folder: str) -> DataFrame:
    """Regional readings with British National Grid easting and northing."""
    return reproject_to_bng(read_table(spark, folder, "drive_tests"))


def run_unmeasured_squares(spark: SparkSession, folder: str) -> DataFrame:
    """ST squares inside the regional box that no reading falls in: the gaps in the driving."""
    return unmeasured_squares(spark, *_tables(spark, folder))


def run_decode_grid_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Kind, ring count, vertex count and area of every grid square's decoded shape."""
    return decode_grid_shapes(read_table(spark, folder, "grid_squares"))


def run_grid_table(spark: SparkSession, folder: str, table_name: str | None = None, replace: bool = False) -> DataFrame:
    """Store the ST grid table in the catalog (kept if it exists unless ``replace``).

    Without ``table_name``, each input folder has a table of its own.
    """
    name = table_name or "grid_st_" + hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    table = grid_table(read_table(spark, folder, "grid_squares"))
    return save_table(table, name, mode="replace" if replace else "keep", path=table_path(spark, name))


def save_table_modes(table: DataFrame, replacement: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Store ``table`` under ``name`` in each save mode in turn and report the outcome.

    Steps: ``fail`` on a new name stores it; ``fail`` again is refused; ``replace``
    stores ``replacement``; ``keep`` leaves the replacement in place. One report row
    per step: mode, outcome and the rows the stored table then holds.
    """
    spark = table.sparkSession
    report = []
    for mode, df in (("fail", table), ("fail", table), ("replace", replacement), ("keep", table)):
        try:
            save_table(df, name, mode=mode, path=path)
            outcome = "stored" if mode != "keep" else "kept existing"
        except Exception as err:
            if "already exists" not in str(err) and "ALREADY_EXISTS" not in str(err):
                raise
            outcome = "refused: table exists"
        report.append((mode, outcome, spark.table(name).count()))
    return spark.createDataFrame(report, "mode string, outcome string, rows long")


def run_save_table_modes(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """Square counts per 100 km square stored, refused, replaced by the ST count, kept."""
    name = table_name or "grid_square_counts_" + run_dir(spark, "t").rsplit("-", 1)[-1]
    grid = read_table(spark, folder, "grid_squares")
    per_square = grid.groupBy(F.substring("plan_no", 1, 2).alias("square")).agg(F.count(F.lit(1)).alias("squares"))
    return save_table_modes(per_square, per_square.where(F.col("square") == GRID_PREFIX), name, table_path(spark, name))


def postcode_connectivity(
    postcode_points: DataFrame, grid_squares: DataFrame, drive_tests: DataFrame, fixed_coverage: DataFrame, districts: Sequence[str] = REGION_DISTRICTS
) -> DataFrame:
    """Cellular signal and fixed coverage of every postcode of the region.

    The signal is that of the postcode's ST square. A postcode without a square, readings
    or coverage keeps its row with NULLs; differing coverage rows give one row each.
    """
    region = postcode_points.where(F.col("admin_district_code").isin(list(districts)))
    placed = join_within(to_bng(region.select("postcode", "lat", "lon"), "lat", "lon"), grid_shapes(grid_squares)).select("postcode", "plan_no")
    medians = exact_medians(_signal_readings(drive_tests, grid_squares), ["plan_no"], RSSI_COLUMNS)
    fixed = fixed_coverage.select(F.col("postcode_space").alias("postcode"), "matched_premises", "gigabit_pct").distinct()
    joined = region.join(placed, "postcode", "left").join(medians, "plan_no", "left").join(fixed, "postcode", "left")
    return joined.select("postcode", F.col("admin_district_code").alias("ladcd"), "plan_no", *RSSI_COLUMNS, "matched_premises", "gigabit_pct")


def run_postcode_connectivity(spark: SparkSession, folder: str) -> DataFrame:
    """Median signal per network and fixed-line coverage of every postcode of the region."""
    drive_tests, grid_squares = _tables(spark, folder)
    return postcode_connectivity(read_table(spark, folder, "postcode_points"), grid_squares, drive_tests, read_table(spark, folder, "fixed_coverage"))


LAYER_COLUMNS = ["plan_no", *SIGNAL_COLUMNS, "geometry_wkt", "crs"]


def grid_signal_layer(drive_tests: DataFrame, grid_squares: DataFrame) -> DataFrame:
    """Grid medians with the square's WKT geometry and CRS, ready for a layer file."""
    medians = grid_signal_medians(drive_tests, grid_squares)
    return medians.withColumn("geometry_wkt", shape_wkt(decode_wkb_hex("shape"))).withColumn("crs", F.lit(BNG_CRS))


def run_grid_signal_layer_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the grid medians as a Parquet layer (WKB + WKT + CRS) and read it back."""
    path = out or run_dir(spark, "grid_signal_layer")
    layer = grid_signal_layer(*_tables(spark, folder)).drop("crs")
    write_layer(layer, path, wkt_col="geometry_wkt", crs=BNG_CRS, fmt="parquet", wkb_hex_col="shape")
    return read_layer(spark, path).select(*LAYER_COLUMNS)
