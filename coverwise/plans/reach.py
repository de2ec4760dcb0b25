"""How far each network reaches: connected areas of covered squares, and the nearest signal of a postcode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.functions.geo import to_bng
from coverwise.operators.components import components
from coverwise.operators.filters import within_box
from coverwise.operators.medians import exact_medians
from coverwise.operators.nearest import nearest_places
from coverwise.plans.grid import readings_in_squares
from coverwise.schema import NETWORKS, REGION_BOX, REGION_DISTRICTS, RSSI_COLUMNS, Box
from coverwise.session import run_dir, stored
from coverwise.sources.tables import read_table


def covered_squares(drive_tests: DataFrame, grid_squares: DataFrame) -> DataFrame:
    """ST squares in which a network had a signal: ``network``, ``plan_no``."""
    inside = readings_in_squares(drive_tests, grid_squares, RSSI_COLUMNS)
    seen = inside.groupBy("plan_no").agg(*[F.count(c).alias(n) for n, c in zip(NETWORKS, RSSI_COLUMNS, strict=True)])
    each = F.array(*[F.struct(F.lit(n).alias("network"), F.col(n).alias("n")) for n in NETWORKS])
    return seen.select("plan_no", F.inline(each)).where("n > 0").select("network", "plan_no")


def connected_areas(covered: DataFrame, folder: str) -> DataFrame:
    """Join squares that share an edge into areas, for each network.

    ``covered`` has ``network`` and ``plan_no`` (two letters, then two digits each of easting
    and northing), once each. Adds ``area``, the first ``plan_no`` of the area, and
    ``squares``, their number. Squares of different letters are not joined. ``folder``
    takes intermediate tables.
    """
    covered = stored(covered, f"{folder}/covered")
    key = lambda plan_no: F.concat_ws(" ", "network", plan_no)
    place = lambda dx, dy: F.format_string("%s%02d%02d", F.substring("plan_no", 1, 2), F.substring("plan_no", 3, 2).cast("int") + dx, F.substring("plan_no", 5, 2).cast("int") + dy)
    steps = covered.select(key("plan_no").alias("a"), F.explode(F.array(key(place(1, 0)), key(place(0, 1)))).alias("b"))
    links = steps.join(covered.select(key("plan_no").alias("b")), "b", "left_semi")
    found = components(links, folder)
    first = F.coalesce(F.substring_index("component", " ", -1), "plan_no")
    areas = stored(covered.join(found, key("plan_no") == F.col("id"), "left").select("network", "plan_no", first.alias("area")), f"{folder}/areas")
    return areas.join(areas.groupBy("network", "area").agg(F.count("*").alias("squares")), ["network", "area"]).select("network", "plan_no", "area", "squares")


def nearest_signal(postcode_points: DataFrame, drive_tests: DataFrame, folder: str, districts: Sequence[str] = REGION_DISTRICTS, box: Box = REGION_BOX) -> DataFrame:
    """The nearest place where each network's signal was measured, for every postcode of the districts.

    A place is a pair of coordinates; ``rssi`` is the median of the network's values there.
    A postcode without coordinates, or a network without a place, gives NULLs. ``folder``
    takes intermediate tables.
    """
    region = postcode_points.where(F.col("admin_district_code").isin(list(districts))).select("postcode", "lat", "lon")
    measured = exact_medians(within_box(drive_tests, box).select("latitude", "longitude", *RSSI_COLUMNS), ["latitude", "longitude"], RSSI_COLUMNS)
    each = F.array(*[F.struct(F.lit(n).alias("kind"), F.col(c).alias("rssi")) for n, c in zip(NETWORKS, RSSI_COLUMNS, strict=True)])
    projected = to_bng(measured).select(F.col("easting").alias("x"), F.col("northing").alias("y"), "latitude", "longitude", F.inline(each))
    places = stored(projected.where("rssi is not null"), f"{folder}/places")
    points = to_bng(region, "lat", "lon").select(F.col("postcode").alias("id"), F.col("easting").alias("x"), F.col("northing").alias("y"))
    found = nearest_places(points, places, NETWORKS, folder).select(F.col("id").alias("postcode"), F.col("kind").alias("network"), "place.latitude", "place.longitude", F.col("distance").alias("distance_m"), "place.rssi")
    wanted = region.select("postcode", F.explode(F.array(*map(F.lit, NETWORKS))).alias("network"))
    return wanted.join(found, ["postcode", "network"], "left")


# ---------------------------------------------------------------------------- jobs


def run_continuous_coverage_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Areas of neighbouring ST squares that each network covers without a break."""
    covered = covered_squares(read_table(spark, folder, "drive_tests"), read_table(spark, folder, "grid_squares"))
    return connected_areas(covered, run_dir(spark, "coverage_areas"))


def run_postcode_nearest_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest measured signal of each network for every postcode of the region, with its distance."""
    return nearest_signal(read_table(spark, folder, "postcode_points"), read_table(spark, folder, "drive_tests"), run_dir(spark, "nearest_signal"))
