"""Session helpers: where jobs keep their intermediate and stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that write tables of their own (stores, checkpoints, exports without a
    given path) put them below this folder, so every executor can read them. A
    local session without the setting gets a fresh temporary folder, kept as the
    context's checkpoint folder; on a cluster that is an error, because executors
    cannot see each other's local folders.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="coverwise-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to a new Parquet ``folder`` and read back.

    The plan behind ``df`` then runs once, however often the result is used, and a
    lost executor costs no recomputation.
    """
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
