"""Grid signal medians kept current while drive-test readings stream in.

The stream is reduced to the per-square value histogram with a stateful streaming
aggregation: state holds one count per (square, column, distinct value), bounded by
the value resolution rather than by the number of readings, and is checkpointed so
a restart neither loses nor repeats readings. No watermark is set, so readings that
arrive late for their month still count.

Each micro-batch's updated histogram rows carry absolute counts; ``foreachBatch``
writes them to a partition named after the batch id, overwriting it on a replay, so
the sink is idempotent. The current medians are computed from the newest count of
every histogram key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.operators.medians import medians_from_histogram
from coverwise.plans.grid import _signal_readings
from coverwise.schema import SIGNAL_COLUMNS
from coverwise.session import run_dir
from coverwise.sinks.store import latest_by_key
from coverwise.sinks.tables import path_exists
from coverwise.sources.tables import read_parquet_stream


def _write_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/histogram/batch={batch_id}")

    return write


def start_grid_stream(stream: DataFrame, grid_squares: DataFrame, root: str, trigger: dict | None = None):
    """Start the streaming histogram of ``stream`` (drive-test rows) below ``root``.

    Returns the running ``StreamingQuery``; its checkpoint is ``root/checkpoint``.
    """
    readings = _signal_readings(stream, grid_squares)
    entries = [F.struct(F.lit(i).alias("m"), F.col(c).alias("v")) for i, c in enumerate(SIGNAL_COLUMNS)]
    entries.append(F.struct(F.lit(-1).alias("m"), F.lit(None).cast("double").alias("v")))
    long = readings.select("plan_no", F.inline(F.array(*entries))).where(F.col("v").isNotNull() | (F.col("m") == -1))
    counts = long.groupBy("plan_no", "m", "v").agg(F.count(F.lit(1)).alias("cnt"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_write_batch(root)).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def current_medians(spark: SparkSession, root: str, grid_squares: DataFrame) -> DataFrame:
    """Medians from the newest count of every histogram key written so far."""
    path = f"{root}/histogram"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "plan_no string").select("plan_no", *[F.lit(None).cast("double").alias(c) for c in SIGNAL_COLUMNS], F.lit(None).cast("string").alias("shape"))
    hist = latest_by_key(spark.read.parquet(path), ["plan_no", "m", "v"], "batch").select("plan_no", "m", "v", "cnt")
    medians = medians_from_histogram(hist, ["plan_no"], SIGNAL_COLUMNS)
    return medians.join(grid_squares.select("plan_no", "shape"), "plan_no").select("plan_no", *SIGNAL_COLUMNS, "shape")


def run_stream_measurements_to_grid(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the drive-test table through the job until all of it is processed."""
    root = out or run_dir(spark, "grid_stream")
    source = f"{folder.rstrip('/')}/drive_tests.parquet"
    stream = read_parquet_stream(spark, source)
    grid = spark.read.parquet(f"{folder.rstrip('/')}/grid_squares.parquet")
    query = start_grid_stream(stream, grid, root)
    query.awaitTermination()
    return current_medians(spark, root, grid)
