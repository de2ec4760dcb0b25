"""Regional ingest of landed CSV lines arriving as a stream.

Lines of one member may arrive in any order and in different micro-batches, and a
data line can only be parsed once the member's header (its line 1) is known. Each
micro-batch, in ``foreachBatch``:

1. stores the headers it carries (partition per batch id);
2. takes its data lines plus the lines still waiting from the previous batch;
3. parses those whose member header is now known, with the same parser, box and
   quarantine rules as the batch ingest, and writes rows and quarantine to
   partitions named after the batch id;
4. writes the lines whose header is still unknown as the new waiting set.

Every write of batch ``b`` goes to a ``batch=b`` partition with overwrite, and
inputs are only read from partitions of earlier batches, so a replay of a batch
after a restart writes exactly the same files: nothing is lost or repeated. The
waiting set holds only lines whose header has not arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.operators.filters import box_predicate
from coverwise.plans.ingest import REGIONAL_COLUMNS
from coverwise.schema import MEASUREMENT_SCHEMA, REGION_BOX, Box
from coverwise.session import run_dir
from coverwise.sinks.tables import path_exists
from coverwise.sources.tables import read_parquet_stream
from coverwise.sources.landed import LINES_SCHEMA, MEMBER_KEYS, is_csv_member, parse_members


def _process_batch(root: str, box: Box):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        csv = batch.where(is_csv_member()).select(*[f.name for f in LINES_SCHEMA.fields])
        csv.where(F.col("line_no") == 1).write.mode("overwrite").parquet(f"{root}/headers/batch={batch_id}")
        headers = _headers_upto(spark, root, batch_id)
        waiting_path = f"{root}/waiting/batch={batch_id - 1}"
        lines = csv.where(F.col("line_no") > 1)
        if batch_id > 0 and path_exists(spark, waiting_path):
            lines = lines.unionByName(spark.read.schema(LINES_SCHEMA).parquet(waiting_path))
        known = headers.select(*MEMBER_KEYS).distinct()
        ready = lines.join(known, list(MEMBER_KEYS), "left_semi")
        waiting = lines.join(known, list(MEMBER_KEYS), "left_anti")
        rows, malformed = parse_members(ready.unionByName(headers), MEASUREMENT_SCHEMA)
        rows.where(box_predicate(box)).select(*REGIONAL_COLUMNS).write.mode("overwrite").parquet(f"{root}/rows/batch={batch_id}")
        malformed.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        waiting.write.mode("overwrite").parquet(f"{root}/waiting/batch={batch_id}")

    return process


def _headers_upto(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Header lines stored by batches up to ``batch_id`` (one row per member)."""
    stored = spark.read.schema(LINES_SCHEMA).parquet(f"{root}/headers")
    if "batch" in stored.columns:
        stored = stored.where(F.col("batch") <= batch_id).drop("batch")
    return stored.dropDuplicates(list(MEMBER_KEYS))


def start_ingest_stream(stream: DataFrame, root: str, box: Box = REGION_BOX, trigger: dict | None = None):
    """Start the streaming ingest of ``stream`` (landed lines) below ``root``."""
    writer = stream.writeStream.foreachBatch(_process_batch(root, box)).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_stream_regional(spark: SparkSession, root: str) -> DataFrame:
    """The regional table appended by the stream so far."""
    return spark.read.parquet(f"{root}/rows").select(*REGIONAL_COLUMNS)


def run_stream_ingest_region(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the landed lines table through the ingest until all of it is processed."""
    root = out or run_dir(spark, "ingest_stream")
    source = f"{folder.rstrip('/')}/landed_lines.parquet"
    stream = read_parquet_stream(spark, source, LINES_SCHEMA)
    query = start_ingest_stream(stream, root)
    query.awaitTermination()
    return read_stream_regional(spark, root)
