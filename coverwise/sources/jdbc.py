"""Filtered, projected and parallel reads from a relational database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str] = (),
    where: Column | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """A database table as a DataFrame.

    The column choice and simple filters are sent to the database (``IN`` lists and
    prefix ``LIKE`` included). With ``partition_column`` and bounds the read is split
    into ``num_partitions`` range queries that run in parallel.
    """
    opts = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
            properties=opts,
        )
    else:
        df = spark.read.jdbc(url, table, properties=opts)
    if columns:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return df
