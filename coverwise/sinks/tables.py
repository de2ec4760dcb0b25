"""Catalog tables and small versioned stores used by incremental jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_MODES = {"fail": "errorifexists", "error": "errorifexists", "replace": "overwrite", "overwrite": "overwrite", "keep": "ignore", "ignore": "ignore"}


def save_table(df: DataFrame, name: str, mode: str = "fail", path: str | None = None) -> DataFrame:
    """Store ``df`` as a catalog table and return the stored table.

    ``mode`` is ``fail`` (error if the table exists), ``replace`` (overwrite it) or
    ``keep`` (leave an existing table as it is). With ``path`` the table's files live
    there (an external table), otherwise in the warehouse folder.
    """
    try:
        spark_mode = _MODES[mode]
    except KeyError:
        raise ValueError(f"unknown save mode {mode!r}; use fail, replace or keep") from None
    writer = df.write.mode(spark_mode).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def table_path(spark: SparkSession, name: str) -> str:
    """Default location of a stored table below the shared folder."""
    from coverwise.session import shared_dir

    return f"{shared_dir(spark)}/tables/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` on the cluster file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
