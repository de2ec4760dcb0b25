"""Regional ingest of landed measurement releases.

The archives' CSV members arrive as a lines table. The ingest parses every data
line with the declared 49-column schema (by header name), keeps readings inside the
regional box and writes Parquet partitioned by archive and member, together with a
quarantine of malformed lines and a status row per member.

Restarts: a member gets its status row only after its partitions are written, and that
row records it as complete.
A rerun skips completed members and rewrites the partitions of the others with
dynamic partition overwrite, which replaces any partial output an interrupted run
left behind. The result after any number of interrupted runs equals one clean run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.functions.text import free_names, quoted
from coverwise.operators.broadcast import broadcast_if_small
from coverwise.operators.filters import box_predicate
from coverwise.plans.measurements import clean_measurements
from coverwise.schema import MEASUREMENT_SCHEMA, REGION_BOX, Box
from coverwise.session import run_dir
from coverwise.sinks.files import write_parquet
from coverwise.sinks.tables import path_exists
from coverwise.sources.landed import (
    MEMBER_KEYS,
    csv_lines,
    infer_member_types,
    is_csv_member,
    member_headers,
    member_line_counts,
    merged_types,
    parse_members,
    parsed_lines,
    release_columns,
)
from coverwise.sources.parquet import read_merged
from coverwise.sources.tables import read_table

REGIONAL_COLUMNS = ["archive", "member", "line_no", *[f.name for f in MEASUREMENT_SCHEMA.fields]]

_FIELDS = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in MEASUREMENT_SCHEMA.fields)
_LANDED = f"line_no long, line string, reason string, {_FIELDS}, kind string, archive string, member string"


def regional_lines(lines: DataFrame, schema: T.StructType = MEASUREMENT_SCHEMA, box: Box = REGION_BOX) -> DataFrame:
    """Parsed rows inside the box and malformed lines, which have a ``reason`` (see :func:`parsed_lines`)."""
    return parsed_lines(lines, schema).where(F.col("reason").isNotNull() | box_predicate(box))


def write_by_member(parsed: DataFrame, out: str) -> None:
    """Write rows and malformed lines under ``out/landed`` in one pass, partitioned by kind
    (``rows`` or ``quarantine``), archive and member, replacing only the partitions present in ``parsed``."""
    kind = F.when(F.col("reason").isNull(), F.lit("rows")).otherwise(F.lit("quarantine"))
    writer = parsed.withColumn("kind", kind).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("kind", *MEMBER_KEYS).parquet(f"{out}/landed")


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """What :func:`write_by_member` wrote."""
    return spark.read.schema(_LANDED).parquet(f"{out}/landed")


def read_regional(spark: SparkSession, out: str) -> DataFrame:
    """The written regional table with columns in declared order."""
    return read_landed(spark, out).where("kind = 'rows'").select(*REGIONAL_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The malformed lines of all ingested members, with the reason."""
    return read_landed(spark, out).where("kind = 'quarantine'").select(*MEMBER_KEYS, "line_no", "line", "reason")


def ingest_region(spark: SparkSession, lines: DataFrame, out: str, box: Box = REGION_BOX, members: DataFrame | None = None) -> DataFrame:
    """Ingest the CSV members of ``lines`` not yet complete under ``out``.

    ``members`` optionally limits this run to some ``(archive, member)`` pairs. One pass
    over the lines writes regional rows and malformed lines (see :func:`write_by_member`).
    Then ``out/status`` gets a row per member: ``lines_read`` (header included),
    ``rows_kept`` and ``lines_quarantined``. A member with a status is complete; one
    interrupted before is rewritten whole on the next run. Returns the status of this run's
    members.
    """
    todo = lines.where(is_csv_member())
    if path_exists(spark, f"{out}/status"):
        done = spark.read.parquet(f"{out}/status").select(*MEMBER_KEYS)
        todo = todo.join(broadcast_if_small(done, bytes_per_row=512), list(MEMBER_KEYS), "left_anti")
    if members is not None:
        todo = todo.join(members.select(*MEMBER_KEYS).distinct(), list(MEMBER_KEYS), "left_semi")
    write_by_member(regional_lines(todo, box=box), out)
    # Both counts read no text: the first only the members' names, the second only names of folders.
    count_of = lambda kind: F.count_if(F.col("kind") == kind)
    written = read_landed(spark, out).groupBy(*MEMBER_KEYS).agg(count_of("rows").alias("rows_kept"), count_of("quarantine").alias("lines_quarantined"))
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("rows_kept", "lines_quarantined")}
    status = member_line_counts(todo).join(written, list(MEMBER_KEYS), "left").withColumns(counts)
    run = uuid.uuid4().hex
    status.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{out}/status")
    return spark.read.schema(status.withColumn("run", F.lit(run)).schema).parquet(f"{out}/status").where(F.col("run") == run).drop("run")


# ------------------------------------------------------------- one table of all releases


def all_columns(lines: DataFrame, taken: tuple[str, ...] = ("archive", "member", "line_no", "line", "reason", "layout", "geom")) -> T.StructType:
    """The declared columns, then as text every other column that some header names.

    A column whose name is taken gets a number behind it (see :func:`free_names`), and its
    own name as ``header`` in the metadata. One row per distinct column name reaches the
    driver.
    """
    declared = {f.name for f in MEASUREMENT_SCHEMA.fields}
    named = release_columns(member_headers(lines)).select(F.explode("columns").alias("name")).distinct().orderBy("name")
    more = free_names([r["name"] for r in named.collect() if r["name"] not in declared], (*declared, *taken))
    return T.StructType([*MEASUREMENT_SCHEMA.fields, *(T.StructField(free, T.StringType(), metadata={"header": name}) for name, free in more.items())])


def store_releases(lines: DataFrame, schema: T.StructType, out: str, box: Box = REGION_BOX) -> None:
    """Write the regional readings of each archive to ``out/releases/archive=...`` with just the columns its headers name.

    Every line is parsed once, into ``out/parsed``, where malformed lines stay with their
    reason. Archives with the same columns are then written together, so the number of
    jobs grows with the number of different layouts, not of archives.
    """
    columns = release_columns(member_headers(lines))
    layouts = [r["columns"] for r in columns.select("columns").distinct().orderBy("columns").collect()]
    number = F.array_position(F.array(*[F.array(*map(F.lit, c)) for c in layouts]), F.col("columns")) if layouts else F.lit(0)
    numbered = columns.select("archive", number.cast("int").alias("layout"))
    parsed = regional_lines(lines, schema, box).join(broadcast_if_small(numbered, 256), "archive")
    layout = F.when(F.col("reason").isNull(), F.col("layout")).otherwise(0)
    parsed = parsed.withColumn("layout", layout)
    parsed.write.partitionBy("layout").parquet(f"{out}/parsed")
    parsed = lines.sparkSession.read.schema(parsed.schema).parquet(f"{out}/parsed")
    for k, names in enumerate(layouts, 1):
        own = [quoted(f.name) for f in sorted(schema.fields, key=lambda f: _place(f, names)) if _place(f, names) < len(names)]
        rows = parsed.where(F.col("layout") == k).select(*MEMBER_KEYS, "line_no", *own)
        rows.write.mode("append").partitionBy("archive").parquet(f"{out}/releases")


def _place(field: T.StructField, names: list[str]) -> int:
    """Where a release's headers name the column; behind all others if they don't."""
    name = field.metadata.get("header", field.name)
    return names.index(name) if name in names else len(names)


def build_measurement_table(spark: SparkSession, lines: DataFrame, out: str, box: Box = REGION_BOX) -> DataFrame:
    """Store every release's regional readings with its own columns, merge the stored releases by name, clean the result.

    ``out/releases`` holds the releases as they came (see :func:`store_releases`) and
    ``out/clean`` the clean table (see :func:`clean_measurements`; text that is neither a
    token nor a number stops the job). One scan reads all stored releases, however many
    there are. Undeclared columns are text, so they are cleaned too and the clean table has
    them. Returns its declared columns, with ``archive``, ``member`` and ``line_no``.
    """
    schema = all_columns(lines)
    store_releases(lines, schema, out, box)
    has_rows = path_exists(spark, f"{out}/releases") and spark.read.schema("archive string, line_no long").parquet(f"{out}/releases").take(1)
    merged = read_merged(spark, f"{out}/releases", ["archive"]) if has_rows else spark.createDataFrame([], "archive string, member string, line_no long")
    have = set(merged.columns)
    column = lambda f: F.col(quoted(f.name)) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
    merged = merged.select(*MEMBER_KEYS, "line_no", *map(column, schema.fields))
    write_parquet(clean_measurements(merged, box=box, untouched=MEMBER_KEYS), f"{out}/clean")
    return spark.read.parquet(f"{out}/clean").select(*REGIONAL_COLUMNS, "geom")


# ------------------------------------------------------------------ header reports


def archive_header_check(lines: DataFrame) -> DataFrame:
    """Per archive: CSV members, distinct headers, and whether all headers agree."""
    heads = member_headers(lines)
    agg = heads.groupBy("archive").agg(F.count(F.lit(1)).alias("members"), F.count_distinct("header").alias("headers"))
    return agg.select("archive", "members", "headers", (F.col("headers") == 1).alias("same_header"))


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Per archive and header column: members carrying it and its first position."""
    heads = csv_lines(lines).where(F.col("line_no") == 1)
    cols = heads.select(*MEMBER_KEYS, F.posexplode(F.split(F.col("text"), ",", -1)).alias("pos", "column_name"))
    return cols.groupBy("archive", "column_name").agg(
        F.count_distinct("member").alias("members"), (F.min("pos") + 1).cast("int").alias("position")
    )


def merge_releases(lines: DataFrame, box: Box = REGION_BOX) -> DataFrame:
    """Regional rows of every member in one table, merged by column name.

    Column types are inferred from the values and widened where members differ. One
    type per column name is all that reaches the driver; then one scan reads all members.
    """
    types = [(r["column_name"], r["type"]) for r in merged_types(infer_member_types(lines)).collect()]
    named = {name for name, _ in types}
    types += [(c, "double") for c in ("latitude", "longitude") if c not in named]  # no header at all names them
    schema = T.StructType([T.StructField(name, T.StringType()) for name, _ in types])
    rows, _ = parse_members(lines, schema)
    merged = rows.select(*MEMBER_KEYS, "line_no", *[F.col(f"`{name}`").try_cast(t).alias(name) for name, t in types])
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    return merged.where(lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max))


# ---------------------------------------------------------------------------- jobs


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_lines")


def run_ingest_region_archives(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest all landed members into a fresh folder and return the regional table."""
    root = out or run_dir(spark, "ingest_region")
    ingest_region(spark, _lines(spark, folder), root)
    return read_regional(spark, root)


def run_ingest_region_restart(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest as a job that was stopped and started again.

    The first run covers only the first archive, as if stopped after it; the
    members of the other archives are then written but not marked complete, as if
    the job died before recording them; the rerun finishes the job, skipping the
    completed members and rewriting the others.
    """
    root = out or run_dir(spark, "ingest_region_restart")
    lines = _lines(spark, folder)
    members = lines.where(is_csv_member()).select(*MEMBER_KEYS).distinct()
    first_archive = members.agg(F.min("archive").alias("archive"))
    ingest_region(spark, lines, root, members=members.join(first_archive, "archive", "left_semi"))
    write_by_member(regional_lines(lines.join(first_archive, "archive", "left_anti")), root)
    ingest_region(spark, lines, root)
    return read_regional(spark, root)


def run_parse_typed_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All well-formed data lines with the declared schema, strictly typed; malformed
    lines are written under ``out/malformed``."""
    rows, bad = parse_members(_lines(spark, folder), MEASUREMENT_SCHEMA, strict=True)
    bad.write.parquet(f"{out or run_dir(spark, 'parse_typed_lines')}/malformed")
    return rows.select(*REGIONAL_COLUMNS)


def run_infer_line_types(spark: SparkSession, folder: str) -> DataFrame:
    """Column types inferred from the values of each landed CSV member, with value and NULL counts."""
    return infer_member_types(_lines(spark, folder))


def run_archive_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the CSV members of each archive share one header."""
    return archive_header_check(_lines(spark, folder))


def run_schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns each release's headers carry, and where, to show schema drift."""
    return schema_drift_report(_lines(spark, folder))


def run_measurement_table_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The clean regional measurement table of all landed releases, merged from releases stored with their own columns."""
    return build_measurement_table(spark, _lines(spark, folder), out or run_dir(spark, "measurement_table"))


def run_merge_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Regional rows of all members, each typed by inference, unioned by name with widened types."""
    return merge_releases(_lines(spark, folder))

