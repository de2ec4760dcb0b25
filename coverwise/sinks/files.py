"""File sinks: Parquet and CSV exports that read back unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that make an export survive a round trip: quotes are escaped by
# doubling, spaces are kept, empty strings are quoted ("") while NULL is an empty
# field, and dates use ISO form.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write Parquet; ``partition_by`` folders the files by those columns. An existing
    path is an error unless ``mode`` says otherwise."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Comma-separated export with a header.

    ``single_file`` gathers the rows into one part file for portals that take one
    file. The gather is a final shuffle into one partition, so everything upstream
    still runs in parallel; use it only for bounded outputs such as postcode
    rollups.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


# Stand-in for a quoted empty field while reading: the reader would otherwise turn
# both "" and an empty field into NULL. A NUL character never occurs in exports.
_EMPTY_MARK = "\u0000"


def read_csv_export(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read back a :func:`write_csv` export with its schema.

    Multi-line parsing is needed because fields may hold newlines; it reads each
    file whole, which is fine for exports but not for large landed inputs. NULL (an
    empty field) and the empty string (``""``) stay distinct.
    """
    opts = dict(CSV_OPTIONS)
    opts["multiLine"] = "true"
    opts["mode"] = "FAILFAST"
    opts["emptyValue"] = _EMPTY_MARK
    df = spark.read.schema(schema).options(**opts).csv(path if isinstance(path, str) else list(path))
    fixes = {
        f.name: F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`"))
        for f in schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(fixes) if fixes else df
