"""CSV readers for landed files.

``read_csv`` reads one file, folder or glob: with a schema the types are declared
(no inference pass, and a value that does not fit stops the job), without one they
are inferred. Files are split across tasks, so a 24 GB file is read in parallel.

``read_csv_by_name`` reads files whose headers differ: a plain multi-file read
aligns columns by position, which silently swaps reordered columns. The files are
grouped by header, each group is read by one scan, and the groups are unioned by
column name with missing columns as NULL.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.functions.text import quoted
from coverwise.operators.union import union_relaxed
from coverwise.sinks.files import read_csv_export


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None, strict: bool = True) -> DataFrame:
    """Comma-separated files with a header.

    With ``schema``: declared types, and the header must name the declared columns
    in order; ``strict`` makes an unparsable value an error rather than NULL.
    Without: types inferred from the values (an extra pass over the data). Several
    files must then have the same header, as columns are matched by position; see
    :func:`read_csv_by_name` for others.
    """
    paths = path if isinstance(path, str) else list(path)
    reader = spark.read.option("header", "true").option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false").option("mode", "FAILFAST" if strict else "PERMISSIVE")
        return reader.csv(paths)
    found = reader.option("inferSchema", "true").csv(paths)
    if len(found.inputFiles()) > 1:
        if len(files_by_header(spark, paths).take(2)) > 1:
            raise ValueError("the files have different headers; read them with read_csv_by_name")
    return found


def files_by_header(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The different header lines of CSV files and the ``files`` that have each, in one job over the files' first blocks.

    Empty files have no header and are left out.
    """
    starts = spark.read.text(paths).where("_metadata.file_block_start = 0")
    first = starts.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("n"))
    headers = first.groupBy("file").agg(F.min_by("value", "n").alias("header"))
    return headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))


def read_exports_by_name(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """CSV exports with differing headers as one table with the columns of ``schema``, wherever a file has them.

    A column that a file lacks is NULL for its rows, and one that ``schema`` lacks is left
    out. A value that does not fit its type stops the job. Files with the same header are
    read by one scan.
    """
    table = spark.createDataFrame([], schema)
    for group in files_by_header(spark, list(paths)).orderBy("header").collect() if paths else []:
        names = next(csv.reader([group["header"]]))
        found = read_csv_export(spark, group["files"], T.StructType([schema[n] if n in schema.names else T.StructField(n, T.StringType()) for n in names]))
        table = table.unionByName(found.select(*[quoted(n) for n in names if n in schema.names]), allowMissingColumns=True)
    return table


def read_csv_by_name(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Files with possibly different headers, unioned by column name.

    One job reads all headers. Files with the same one are then read by one scan, so the
    plan grows with the number of different headers, not of files. The file names, grouped
    by header, reach the driver.
    """
    groups = sorted(r["files"] for r in files_by_header(spark, paths if isinstance(paths, str) else list(paths)).collect())
    if not groups:
        raise ValueError("no file has a header")
    return union_relaxed([read_csv(spark, files) for files in groups])
