"""Jobs that start from release archives as they lie on shared storage, one ZIP file per row.

The archives are unpacked once into a stored table of lines. Reading it is cheap and parallel,
and a lost executor costs no second unpacking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.functions.geo import to_bng
from coverwise.functions.text import free_names, quoted
from coverwise.operators.medians import exact_medians
from coverwise.operators.spatial import join_within
from coverwise.plans.grid import grid_shapes, numeric_signals
from coverwise.plans.ingest import ingest_region, read_regional, regional_lines
from coverwise.schema import BNG_CRS, MEASUREMENT_SCHEMA, REGION_BOX, Box
from coverwise.session import run_dir, stored
from coverwise.sinks.layers import write_layer
from coverwise.sources.archives import archive_lines
from coverwise.sources.landed import MEMBER_KEYS, member_headers
from coverwise.sources.tables import read_table

# A column holds a signal when its name contains one of these.
SIGNAL_PARTS = ("rss", "sin")


def unpack(archives: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """The archives' lines, stored under ``out/lines``, and what could not be read (``archive``, ``member``, ``error``)."""
    unpacked = stored(archive_lines(archives), f"{out}/lines")
    return unpacked.where("error is null").drop("error"), unpacked.where("error is not null").select(*MEMBER_KEYS, "error")


def ingest_archives(archives: DataFrame, out: str, box: Box = REGION_BOX) -> DataFrame:
    """Ingest the CSV members of ZIP archives (see :func:`coverwise.plans.ingest.ingest_region`).

    ``out`` gets the regional rows and malformed lines by archive and member, and
    ``out/report`` a row per member: its counts, or the ``error`` that kept it from being
    read. An archive that can't be read has one without a member. Returns the report.
    """
    lines, unreadable = unpack(archives, out)
    counts = ingest_region(archives.sparkSession, lines, out, box)
    return stored(counts.unionByName(unreadable, allowMissingColumns=True), f"{out}/report")


def signal_map(archives: DataFrame, grid_squares: DataFrame, out: str, box: Box = REGION_BOX) -> DataFrame:
    """Map every signal column that the archives have: its median in each occupied ST square.

    Signal columns are the declared ones and those in headers of members with a regional
    reading whose name contains ``rss`` or ``sin``. Text counts where it reads as a signed
    decimal. ``out/layer`` gets one row per square for GIS tools, with a median per column,
    the shape (hex WKB, and binary as ``geometry``) and its reference system; names that
    differ in case only get a number behind them. ``out/unreadable`` names the archives and
    members that were left out. Returns a row per square and column: ``plan_no``,
    ``column_name``, ``readings`` (all in the square), ``median`` (NULL without a number).
    """
    lines, unreadable = unpack(archives, out)
    unreadable.write.parquet(f"{out}/unreadable")
    is_signal = lambda name: any(part in name for part in SIGNAL_PARTS)
    declared = {f.name: f.dataType for f in MEASUREMENT_SCHEMA.fields if is_signal(f.name)}
    named = member_headers(lines).select(*MEMBER_KEYS, F.explode("names").alias("name")).where(F.col("name").rlike("|".join(SIGNAL_PARTS)))
    found = sorted(r["name"] for r in named.select("name").distinct().collect() if r["name"] not in declared)
    types = declared | dict.fromkeys(found, T.StringType())
    columns = {name: f"signal_{k}" for k, name in enumerate(types)}
    schema = T.StructType([MEASUREMENT_SCHEMA["latitude"], MEASUREMENT_SCHEMA["longitude"], *(T.StructField(c, types[name], metadata={"header": name}) for name, c in columns.items())])
    readings = stored(regional_lines(lines, schema, box).where("reason is null").drop("line", "reason"), f"{out}/readings")

    used = named.join(readings.select(*MEMBER_KEYS).distinct(), list(MEMBER_KEYS), "left_semi").select("name").distinct()
    used = declared.keys() | {r["name"] for r in used.collect()}
    columns = {name: c for name, c in columns.items() if name in used}
    numbers = readings.select("latitude", "longitude", *numeric_signals(readings, list(columns.values())))
    inside = join_within(to_bng(numbers), grid_shapes(grid_squares))
    medians = stored(exact_medians(inside, ["plan_no"], list(columns.values()), count_col="readings"), f"{out}/medians")

    own = free_names(columns, ("plan_no", "shape", "geometry", "crs"))
    layer = medians.join(grid_squares.select("plan_no", "shape"), "plan_no").select("plan_no", *[F.col(c).alias(own[name]) for name, c in columns.items()], "shape", F.col("shape").alias("_wkb"))
    write_layer(layer, f"{out}/layer", wkt_col="shape", crs=BNG_CRS, wkb_hex_col="_wkb")
    each = [F.struct(F.lit(name).alias("column_name"), "readings", F.col(quoted(c)).alias("median")) for name, c in columns.items()]
    return medians.select("plan_no", F.inline(F.array(*each)))


# ---------------------------------------------------------------------------- jobs


def run_zip_member_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Regional readings of every CSV member of the release archives, read straight from the ZIP files."""
    root = out or run_dir(spark, "zip_ingest")
    ingest_archives(read_table(spark, folder, "release_archives"), root)
    return read_regional(spark, root)


def run_signal_map_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Median of every signal column per ST square, straight from the release archives, stored as a GIS layer."""
    return signal_map(read_table(spark, folder, "release_archives"), read_table(spark, folder, "grid_squares"), out or run_dir(spark, "signal_map"))
