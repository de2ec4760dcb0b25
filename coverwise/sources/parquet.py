"""Parquet folders whose files drift in columns and types."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coverwise.operators.union import union_relaxed


def file_schemas(spark: SparkSession, paths: Sequence[str]) -> dict[str, T.StructType]:
    """Schema of each file, from its footer (no data is read)."""
    return {p: spark.read.parquet(p).schema for p in paths}


def read_merged(spark: SparkSession, path: str, partition_columns: Sequence[str] = ()) -> DataFrame:
    """Files below ``path`` whose columns differ in number and order, by one scan that matches them by name.

    Spark reads the footers in tasks and merges them; a column that a file lacks is NULL
    there. ``partition_columns`` (folders named ``column=value``) are read as text. Stops
    when a column has several types; see :func:`read_parquet_relaxed`.
    """
    found = spark.read.option("mergeSchema", "true").parquet(path).schema
    fields = [T.StructField(f.name, T.StringType() if f.name in partition_columns else f.dataType) for f in found]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def read_parquet_relaxed(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Files with differing schemas unioned by column name, types widened.

    Where only the columns differ, one scan reads all files. Where a column has several
    types (a number in one file, text in another), files sharing a schema are read by one
    scan, so the union has one branch per distinct schema, not per file.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths)
    except (PySparkException, Py4JJavaError) as e:
        if "CANNOT_MERGE" not in str(e):
            raise
    groups: dict[str, list[str]] = {}
    schemas = file_schemas(spark, paths)
    for p, s in schemas.items():
        groups.setdefault(s.json(), []).append(p)
    return union_relaxed([spark.read.parquet(*files) for files in groups.values()])


def parquet_schema_report(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per file and column: ``file``, ``column_name``, ``position``, ``type``."""
    rows = [
        (p, f.name, i + 1, f.dataType.simpleString())
        for p, s in file_schemas(spark, paths).items()
        for i, f in enumerate(s.fields)
    ]
    return spark.createDataFrame(rows, "file string, column_name string, position int, type string")
