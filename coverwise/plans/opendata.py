"""Open-data extracts for the combined authority: postcodes, coverage and subsidy files.

The authority's postcodes come from the national postcode directory joined to the
district lookup; the extracts join coverage or subsidy rows to them and add the
``{lat, long}`` location label the portal expects. The district lookup is a
dimension table of a few hundred rows, so the join planner broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.functions.text import geo_point_label
from coverwise.operators.pivot import pivot_counts
from coverwise.schema import REGION_AUTHORITY, REGION_POSTCODE_AREAS, STATUSES
from coverwise.session import run_dir
from coverwise.sinks.files import read_csv_export, write_csv
from coverwise.sinks.tables import path_exists, save_table, table_path
from coverwise.sources.csv import read_exports_by_name
from coverwise.sources.tables import read_table


def authority_districts(districts: DataFrame, authority: str = REGION_AUTHORITY) -> DataFrame:
    return districts.where(F.col("cauthnm") == authority).select("ladcd", "ladnm")


def authority_postcodes(directory: DataFrame, districts: DataFrame, authority: str = REGION_AUTHORITY) -> DataFrame:
    """Directory rows (live or terminated) in the authority's districts, with names."""
    ds = authority_districts(districts, authority)
    joined = directory.join(ds, directory["oslaua"] == ds["ladcd"], "inner")
    return joined.select("pcds", "lat", "long", "oslaua", "ladnm")


def postcode_areas(directory: DataFrame, districts: DataFrame, authority: str = REGION_AUTHORITY) -> DataFrame:
    """Distinct first two characters of the authority's postcodes."""
    ds = authority_districts(districts, authority)
    inside = directory.join(ds, directory["oslaua"] == ds["ladcd"], "left_semi")
    return inside.select(F.substring("pcds", 1, 2).alias("area")).distinct()


def coverage_extract(
    coverage: DataFrame,
    directory: DataFrame,
    districts: DataFrame,
    areas=REGION_POSTCODE_AREAS,
    authority: str = REGION_AUTHORITY,
) -> DataFrame:
    """Coverage rows of the chosen areas matched to authority postcodes by the spaced
    postcode, with every coverage column and the location label."""
    cov = coverage.where(F.col("postcode_area").isin(list(areas)))
    pcs = authority_postcodes(directory, districts, authority)
    joined = pcs.join(cov, pcs["pcds"] == cov["postcode_space"], "inner")
    return joined.select(*pcs.columns, *cov.columns, geo_point_label("lat", "long").alias("geo_point_2d"))


def subsidy_extract(readiness: DataFrame, directory: DataFrame, districts: DataFrame, authority: str = REGION_AUTHORITY) -> DataFrame:
    """Premises per subsidy status by postcode, district and lot, with location.

    The status columns are named after the statuses themselves.
    """
    counts = pivot_counts(
        readiness,
        ["Postcode", "Local_Authority_District", "Lot_Name"],
        "subsidy_control_status",
        [(s, s) for s in STATUSES],
        count_col="UPRN",
    )
    pcs = authority_postcodes(directory, districts, authority)
    joined = pcs.join(counts, pcs["pcds"] == counts["Postcode"], "inner")
    return joined.select(*pcs.columns, *counts.columns, geo_point_label("lat", "long").alias("geo_point_2d"))


def load_coverage_files(root: str, areas: DataFrame, schema: T.StructType, table_name: str) -> DataFrame:
    """Load the coverage files of some postcode areas into one table by column name.

    ``root`` has a file or folder per area, named after it; the files' columns may differ in
    order and number. ``areas`` has one column, the areas wanted (a few dozen, read on the
    driver); those without a file are passed over. The rows are stored as ``table_name``,
    replacing an earlier table.
    """
    spark = areas.sparkSession
    paths = [f"{root}/{r[0]}" for r in areas.distinct().collect() if r[0]]
    rows = read_exports_by_name(spark, sorted(p for p in paths if path_exists(spark, p)), schema)
    return save_table(rows, table_name, mode="replace", path=table_path(spark, table_name))


# ------------------------------------------------------------------------------ jobs


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def run_authority_postcodes(spark: SparkSession, folder: str, table_name: str = "authority_postcodes") -> DataFrame:
    """Store the authority's postcodes as a table, replacing an earlier one."""
    pcs = authority_postcodes(_t(spark, folder, "postcode_directory"), _t(spark, folder, "districts"))
    return save_table(pcs, table_name, mode="replace", path=table_path(spark, table_name))


def run_postcode_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Two-letter postcode prefixes of the combined authority, used to choose coverage files."""
    return postcode_areas(_t(spark, folder, "postcode_directory"), _t(spark, folder, "districts"))


def run_coverage_extract(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the coverage extract as one CSV with a header and return it as read back."""
    extract = coverage_extract(_t(spark, folder, "fixed_coverage"), _t(spark, folder, "postcode_directory"), _t(spark, folder, "districts"))
    path = out or run_dir(spark, "coverage_extract")
    write_csv(extract, path, single_file=True)
    return read_csv_export(spark, path, extract.schema)


def run_subsidy_extract(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the subsidy extract as one CSV with a header and return it as read back."""
    extract = subsidy_extract(_t(spark, folder, "gigabit_readiness"), _t(spark, folder, "postcode_directory"), _t(spark, folder, "districts"))
    path = out or run_dir(spark, "subsidy_extract")
    write_csv(extract, path, single_file=True)
    return read_csv_export(spark, path, extract.schema)
