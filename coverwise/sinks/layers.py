"""GIS layer export: attributes plus geometry and its coordinate reference system.

Desktop GIS tools read Parquet with a WKB column and CSV with a WKT column. Both are
written in parallel, one file per partition, with the CRS on every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.sinks.files import CSV_OPTIONS, read_csv_export


def write_layer(df: DataFrame, path: str, wkt_col: str, crs: str, fmt: str = "parquet", wkb_hex_col: str | None = None) -> None:
    """Write ``df`` as a layer with ``crs`` recorded per row.

    ``fmt='parquet'`` also stores the geometry as binary WKB (``geometry``) when a
    hex WKB column is given; ``fmt='csv'`` keeps the WKT text.
    """
    out = df.withColumn("crs", F.lit(crs))
    if fmt == "parquet":
        if wkb_hex_col is not None:
            out = out.withColumn("geometry", F.unhex(F.col(wkb_hex_col))).drop(wkb_hex_col)
        out.write.mode("errorifexists").parquet(path)
    elif fmt == "csv":
        if wkb_hex_col is not None:
            out = out.drop(wkb_hex_col)
        out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unknown layer format {fmt!r}")


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_csv_export(spark, path, schema)
