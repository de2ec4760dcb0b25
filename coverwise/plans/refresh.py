"""Incremental jobs: grid medians refreshed per release, premises upserted per release.

Grid refresh keeps the value histogram of every release (one partition per
release, overwritten when the release is rerun) next to the stored medians. A new
release touches some squares; only those squares' medians are recomputed, from the
summed histograms of all applied releases, and the stored table's other rows are
carried over unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.functions.flags import parse_flag
from coverwise.functions.text import quoted
from coverwise.operators.broadcast import broadcast_if_small
from coverwise.operators.medians import medians_from_histogram, value_histogram
from coverwise.plans.grid import _signal_readings, grid_signal_medians
from coverwise.schema import SIGNAL_COLUMNS
from coverwise.session import run_dir, stored
from coverwise.sinks.store import BucketedStore, VersionedStore
from coverwise.sources.tables import read_table


class GridMedianStore:
    """Stored grid medians that can be refreshed one release at a time."""

    def __init__(self, spark: SparkSession, root: str, grid_squares: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.grid = grid_squares
        self.medians = VersionedStore(spark, f"{self.root}/medians")

    def _histograms(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/histograms")

    def add_releases(self, drive_tests: DataFrame, releases: list[str]) -> DataFrame:
        """Apply releases (rows whose ``source_file`` is one of them) as one step.

        A step already applied changes nothing. Each release's histogram is stored
        in its own partition, overwritten if the release is written again; only the
        squares the step touches are recomputed. Returns the stored table.
        """
        step = ",".join(releases)
        if self.medians.applied(step):
            return self.medians.read()
        rows = drive_tests.where(F.col("source_file").isin(releases))
        readings = _signal_readings(rows, self.grid, extra=["source_file"])
        hist = value_histogram(readings, ["source_file", "plan_no"], SIGNAL_COLUMNS).withColumnRenamed("source_file", "release")
        hist.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("release").parquet(f"{self.root}/histograms")
        applied = [r for _, s in self.medians.log() for r in s.split(",")] + list(releases)
        stored = self._histograms().where(F.col("release").isin(applied))
        touched = stored.where(F.col("release").isin(releases)).select("plan_no").distinct()
        summed = stored.join(touched, "plan_no", "left_semi").groupBy("plan_no", "m", "v").agg(F.sum("cnt").alias("cnt"))
        fresh = medians_from_histogram(summed, ["plan_no"], SIGNAL_COLUMNS)
        fresh = fresh.join(self.grid.select("plan_no", "shape"), "plan_no").select("plan_no", *SIGNAL_COLUMNS, "shape")
        current = self.medians.read()
        table = fresh if current is None else current.join(touched, "plan_no", "left_anti").unionByName(fresh)
        return self.medians.commit(table, step)

    def read(self) -> DataFrame | None:
        return self.medians.read()


def releases_in_order(drive_tests: DataFrame) -> list[str]:
    """Distinct release names, sorted; one small row per release reaches the driver."""
    return [r[0] for r in drive_tests.select("source_file").distinct().orderBy("source_file").collect()]


def run_grid_medians_release_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the store from all releases but the last two, add those one at a time,
    then rerun the last one (a no-op); return the stored table."""
    drive_tests = read_table(spark, folder, "drive_tests")
    grid = read_table(spark, folder, "grid_squares")
    store = GridMedianStore(spark, out or run_dir(spark, "grid_refresh"), grid)
    releases = releases_in_order(drive_tests)
    base, later = releases[:-2], releases[-2:]
    if base:
        store.add_releases(drive_tests, base)
    for release in later:
        store.add_releases(drive_tests, [release])
    if later:
        store.add_releases(drive_tests, [later[-1]])
    return store.read() if releases else grid_signal_medians(drive_tests, grid)


# ------------------------------------------------------------------ premises upsert

UPSERT_SCHEMA = "uprn long, postcode string, district_code string, subsidy_control_status string, current_gigabit boolean, release string"


class PremisesStore:
    """Current premises keyed by uprn, merged one release at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = BucketedStore(spark, f"{self.root}/table", "uprn", UPSERT_SCHEMA)

    def merge(self, premises: DataFrame, release: str, text_flags: bool = False) -> DataFrame:
        """Upsert one release. Exact repeats count once; a uprn with several distinct
        rows in the release is quarantined and keeps its earlier row. Rows without a uprn
        take no part. Rerunning an applied release changes nothing, and only the buckets
        that hold premises of the release are rewritten."""
        if self.table.applied(release):
            return self.table.read()
        # The least and the greatest row of a uprn are the same when all are: no group is gathered.
        row = F.struct(*[F.col(quoted(c)) for c in premises.columns if c != "uprn"])
        grouped = premises.where("uprn is not null").groupBy("uprn").agg(F.min(row).alias("row"), F.min(row).eqNullSafe(F.max(row)).alias("same"))
        grouped = stored(grouped, run_dir(self.spark, "premises_by_uprn"))
        conflicts = broadcast_if_small(grouped.where("not same").select("uprn"), 16)
        conflicts = premises.join(conflicts, "uprn", "left_semi").distinct()
        conflicts.withColumn("release", F.lit(release)).write.mode("overwrite").parquet(f"{self.root}/quarantine/release={release}")
        clean = grouped.where("same").select("uprn", "row.*")
        flag = parse_flag("current_gigabit") if text_flags else F.col("current_gigabit")
        code = F.col("local_authority_district_ons_code").alias("district_code")
        clean = clean.select("uprn", "postcode", code, "subsidy_control_status", flag.alias("current_gigabit"), F.lit(release).alias("release"))
        self.table.upsert(clean, release)
        return self.table.read()

    def read(self) -> DataFrame:
        return self.table.read()


def run_premises_release_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the 2024 release, then the 2025 release, then the 2025 release again."""
    store = PremisesStore(spark, out or run_dir(spark, "premises_upsert"))
    store.merge(read_table(spark, folder, "uprn_release_2024"), "2024", text_flags=True)
    r2025 = read_table(spark, folder, "uprn_release_2025")
    store.merge(r2025, "2025")
    store.merge(r2025, "2025")
    return store.read()
