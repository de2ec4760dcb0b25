"""Access to the coverage tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder; filters and column choices reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_parquet_stream(spark: SparkSession, path: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files as they land at ``path``.

    ``path`` is normally a folder that receives new files. A single file is also
    accepted: its folder is watched, limited to that file name.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)
