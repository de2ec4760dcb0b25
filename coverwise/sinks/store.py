"""A small versioned Parquet store for jobs that update a table in steps.

Each step writes a complete new version (``version=N``) next to the old ones and
then appends ``(version, step)`` to a log. Readers take the newest logged version,
so a step that dies before logging leaves the previous version current, and a step
already in the log can be recognised and skipped on a rerun.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.sinks.tables import path_exists


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_log"

    def log(self) -> list[tuple[int, str]]:
        """``(version, step)`` pairs applied so far (a few rows, one per step)."""
        if not path_exists(self.spark, self._log_path):
            return []
        rows = self.spark.read.parquet(self._log_path).orderBy("version").collect()
        return [(r["version"], r["step"]) for r in rows]

    def applied(self, step: str) -> bool:
        return any(s == step for _, s in self.log())

    def current_version(self) -> int | None:
        log = self.log()
        return log[-1][0] if log else None

    def read(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(f"{self.root}/version={v}")

    def commit(self, df: DataFrame, step: str) -> DataFrame:
        """Write ``df`` as the next version, then log ``step`` as applied."""
        v = (self.current_version() or 0) + 1
        path = f"{self.root}/version={v}"
        df.write.mode("overwrite").parquet(path)
        entry = self.spark.createDataFrame([(v, step)], "version int, step string")
        entry.write.mode("append").parquet(self._log_path)
        return self.spark.read.parquet(path)


class BucketedStore:
    """A Parquet table kept in buckets by a key, of which a step rewrites only those that it touches.

    A step writes ``version=N/_bucket=B`` for each touched bucket and then logs its name with
    these buckets. The table is the newest logged version of each bucket, so a step that
    dies before logging changes nothing, and a logged one can be skipped on a rerun.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, n_buckets: int = 64):
        self.spark, self.root, self.key, self.schema = spark, root.rstrip("/"), key, schema
        self.n_buckets = n_buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.n_buckets)).cast("int")

    def _log(self) -> list:
        """Version, step and touched buckets of each step, newest last."""
        path = f"{self.root}/_log"
        return self.spark.read.parquet(path).orderBy("version").collect() if path_exists(self.spark, path) else []

    def applied(self, step: str) -> bool:
        return any(r["step"] == step for r in self._log())

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """The current rows, or those of some buckets; at most ``n_buckets`` folders are listed."""
        newest = {b: r["version"] for r in self._log() for b in r["buckets"] if buckets is None or b in buckets}
        paths = [f"{self.root}/version={version}/_bucket={b}" for b, version in sorted(newest.items())]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def upsert(self, rows: DataFrame, step: str) -> None:
        """Put ``rows``, one per key, in the place of the rows that have their keys."""
        keyed = rows.withColumn("_bucket", self.bucket())
        touched = sorted(r[0] for r in keyed.select("_bucket").distinct().collect())
        version = max((r["version"] for r in self._log()), default=0) + 1
        if touched:
            kept = self.read(touched).join(rows.select(self.key), self.key, "left_anti").withColumn("_bucket", self.bucket())
            table = kept.unionByName(keyed).repartition("_bucket")
            table.write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.root}/version={version}")
        entry = self.spark.createDataFrame([(version, step, touched)], "version int, step string, buckets array<int>")
        entry.write.mode("append").parquet(f"{self.root}/_log")


def latest_by_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """For each key, the row with the largest ``order_col`` (one aggregate, no sort)."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
