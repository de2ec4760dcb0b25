"""Jobs over the drive-test measurement table.

Scan-and-filter counts, the cleaner that types the text metrics, validation with a
quarantine, repeat detection, profiles and regional signal summaries. Box filters
are plain comparisons, so Parquet scans skip row groups outside the region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverwise.functions.dates import ISO_DATE, iso_date_or_null
from coverwise.functions.geo import make_point, point_wkt
from coverwise.functions.text import MINUS_DECIMAL, SIGNED_DECIMAL, has_cleaner_token, quoted
from coverwise.operators.filters import box_predicate, within_box
from coverwise.operators.medians import exact_medians
from coverwise.operators.profile import approx_distinct_all, describe, summarize
from coverwise.operators.rows import check_rules, copy_groups, duplicate_groups, first_stored, sample_rows, stored_position
from coverwise.schema import EXPLORATORY_BOX, NETWORKS, REGION_BOX, RSSI_COLUMNS, Box
from coverwise.session import run_dir, stored
from coverwise.sinks.files import write_parquet
from coverwise.sources.tables import read_table


def _drive_tests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drive_tests")


def regional(drive_tests: DataFrame, box: Box = REGION_BOX) -> DataFrame:
    """Readings inside the (inclusive) regional box."""
    return within_box(drive_tests, box)


# ----------------------------------------------------------------------- counts


def box_counts(drive_tests: DataFrame, box: Box = REGION_BOX) -> DataFrame:
    """All rows and rows inside the box, in one pass."""
    return drive_tests.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(box_predicate(box)).alias("rows_in_box"),
    )


def open_box_count(drive_tests: DataFrame, box: Box = EXPLORATORY_BOX) -> DataFrame:
    """Rows strictly inside the box, bounds excluded."""
    return drive_tests.where(box_predicate(box, inclusive=False)).agg(F.count(F.lit(1)).alias("rows"))


def rows_in_millions(drive_tests: DataFrame) -> DataFrame:
    """Row count rounded to the nearest million (halves away from zero), in millions."""
    counted = drive_tests.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select((F.round("rows", -6).cast("double") / 1e6).alias("rows_million"), "rows")


def release_row_counts(drive_tests: DataFrame, box: Box = REGION_BOX) -> DataFrame:
    """Rows per release before and after the box filter."""
    return drive_tests.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(box_predicate(box)).alias("rows_in_box")
    )


def latitude_band(drive_tests: DataFrame, lat_min: float = 51.0, lat_max: float = 52.0) -> DataFrame:
    """Rows whose latitude lies in ``[lat_min, lat_max]``."""
    return drive_tests.where(F.col("latitude").between(lat_min, lat_max))


def preview(drive_tests: DataFrame, n: int = 2, box: Box = REGION_BOX) -> DataFrame:
    """A few regional rows for a quick look, in no particular order."""
    return regional(drive_tests, box).limit(n)


def sample_regional(drive_tests: DataFrame, fraction: float = 0.01, seed: int = 42, box: Box = REGION_BOX) -> DataFrame:
    """Random sample of the regional rows of a table read from Parquet files; one seed gives one sample."""
    return sample_rows(regional(drive_tests, box), fraction, seed, stored_position())


def points_as_wkt(drive_tests: DataFrame, box: Box = REGION_BOX) -> DataFrame:
    """Regional readings with their WGS84 point as WKT (x = longitude)."""
    return regional(drive_tests, box).select(
        "rnum", "source_file", "latitude", "longitude", point_wkt("longitude", "latitude").alias("wkt")
    )


def distinct_pci(drive_tests: DataFrame, network: str = "3uk") -> DataFrame:
    col = f"pci_top1_{network}"
    return drive_tests.select(F.col(col).alias(f"distinct_{col}")).where(F.col(f"distinct_{col}").isNotNull()).distinct()


def dedupe_by_pci(drive_tests: DataFrame, network: str = "3uk") -> DataFrame:
    return first_stored(drive_tests, [f"pci_top1_{network}"])


def duplicate_measurements(drive_tests: DataFrame) -> DataFrame:
    """Groups of identical readings with their copy count."""
    return duplicate_groups(drive_tests, ["rnum", "source_file", "month_year", "latitude", "longitude"])


# ---------------------------------------------------------------------- cleaning


def _text_metric_columns(df: DataFrame, untouched: Sequence[str] = ("source_file",)) -> list[str]:
    return [c for c, t in df.dtypes if t == "string" and c != "month_year" and c not in untouched]


def clean_measurements(
    drive_tests: DataFrame, keep_negatives: bool = False, strict: bool = True, box: Box = REGION_BOX, untouched: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Type the regional measurement rows.

    ``month_year`` becomes a date when exactly ``yyyy-MM-dd`` (else NULL); this runs
    first so that the hyphens of dates are not taken as tokens. Every other text
    metric becomes a double:

    - by default a value holding ``-``, ``n.a.``, ``/`` or a capital letter is NULL.
      The hyphen rule also removes every negative number held as text (RSRP and RSRQ
      are negative dBm/dB values), which is the documented behaviour of the
      original cleaner;
    - with ``keep_negatives`` a value that is an optional minus sign and a decimal
      number is read as that number and anything else is NULL.

    With ``strict``, a remaining value that is not a number stops the job; otherwise
    it becomes NULL. Text columns named in ``untouched`` stay as they are. A ``geom`` point
    (x = longitude, y = latitude) is added.
    """
    df = within_box(drive_tests.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()), box)
    text_cols = _text_metric_columns(df, untouched)
    out = {"month_year": iso_date_or_null("month_year")}
    for c in text_cols:
        v = F.col(quoted(c))
        if keep_negatives:
            out[c] = F.when(v.rlike(MINUS_DECIMAL), v.cast("double"))
        else:
            kept = F.when(~has_cleaner_token(v), v)
            number = F.when(kept.isNull(), F.lit(None).cast("double")).when(kept.rlike(SIGNED_DECIMAL), kept.cast("double"))
            if strict:
                bad = F.raise_error(F.concat(F.lit(f"column {c}: not a number: "), kept))
                number = number.otherwise(bad.cast("double"))
            out[c] = number
    cleaned = df.withColumns(out)
    return cleaned.withColumn("geom", make_point("longitude", "latitude"))


def write_clean_measurements(spark: SparkSession, drive_tests: DataFrame, out: str, keep_negatives: bool = False) -> DataFrame:
    """Write the clean table as Parquet and return it as read from the files."""
    write_parquet(clean_measurements(drive_tests, keep_negatives=keep_negatives), out)
    return spark.read.parquet(out)


def cleaner_value_loss(drive_tests: DataFrame, box: Box = REGION_BOX) -> DataFrame:
    """Per text metric column: numeric values, numeric values the token rule nulls,
    and non-numeric values."""
    df = regional(drive_tests, box)
    cols = _text_metric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c)
        numeric = v.rlike(SIGNED_DECIMAL)
        aggs += [
            F.count_if(numeric).alias(f"n{i}"),
            F.count_if(numeric & has_cleaner_token(v)).alias(f"l{i}"),
            F.count_if(v.isNotNull() & ~numeric).alias(f"t{i}"),
        ]
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("numeric"), F.col(f"l{i}").alias("lost"), F.col(f"t{i}").alias("tokens"))
            for i, c in enumerate(cols)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


# -------------------------------------------------------------------- validation

MEASUREMENT_RULES = ("missing_coordinate", "null_island", "coordinate_out_of_range", "bad_month", "bad_hour")


def measurement_rules() -> dict:
    lat, lon = F.col("latitude"), F.col("longitude")
    month = F.col("month_year")
    return {
        "missing_coordinate": lat.isNull() | lon.isNull(),
        "null_island": (lat == 0) & (lon == 0),
        "coordinate_out_of_range": ~lat.between(-90, 90) | ~lon.between(-180, 180),
        "bad_month": month.isNull() | ~month.rlike(ISO_DATE) | iso_date_or_null(month).isNull(),
        "bad_hour": F.col("hour_ref").isNull() | ~F.col("hour_ref").between(0, 23),
    }


def validate_measurements(drive_tests: DataFrame, groups_folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rule counts, valid rows and quarantined rows (see :func:`check_rules`).

    Identical rows are grouped once, into ``groups_folder``; all three results read it.
    """
    groups = stored(copy_groups(drive_tests, "_copies"), groups_folder)
    return check_rules(groups, measurement_rules(), repeat_rule="exact_repeat", copies_col="_copies")


def run_validate_measurements(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write valid and quarantined readings under ``out``; return the rule counts."""
    root = out or run_dir(spark, "validate_measurements")
    counts, valid, quarantine = validate_measurements(_drive_tests(spark, folder), run_dir(spark, "measurement_groups"))
    write_parquet(valid, f"{root}/valid")
    write_parquet(quarantine, f"{root}/quarantine")
    return counts


# ---------------------------------------------------------------------- summaries


def regional_monthly_signal(drive_tests: DataFrame, box: Box = REGION_BOX) -> DataFrame:
    """Median rssi per network and month over the region, with the month's readings."""
    df = regional(drive_tests, box).withColumn("month", iso_date_or_null("month_year")).where(F.col("month").isNotNull())
    med = exact_medians(df, ["month"], RSSI_COLUMNS, count_col="readings")
    return med.select("month", *RSSI_COLUMNS, "readings")


def hourly_signal_profile(drive_tests: DataFrame, box: Box = REGION_BOX) -> DataFrame:
    """Median rssi per network for each hour of the day (NULL hour is its own group)."""
    return exact_medians(regional(drive_tests, box), ["hour_ref"], RSSI_COLUMNS).select("hour_ref", *RSSI_COLUMNS)


def network_mode_mix(drive_tests: DataFrame, box: Box = REGION_BOX) -> DataFrame:
    """Readings per network and 5G mode with each mode's share of the network's
    readings that have a mode."""
    df = regional(drive_tests, box)
    pairs = F.array(*[F.struct(F.lit(n).alias("network"), F.col(f"nr_mode_top1_{n}").alias("nr_mode")) for n in NETWORKS])
    counted = df.select(F.inline(pairs)).groupBy("network", "nr_mode").agg(F.count(F.lit(1)).alias("readings"))
    known = F.sum(F.when(F.col("nr_mode").isNotNull(), F.col("readings"))).over(Window.partitionBy("network"))
    return counted.withColumn("share", F.when(F.col("nr_mode").isNotNull(), F.col("readings") / known))


# ------------------------------------------------------------------------- jobs


def run_box_count_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """All readings and readings inside the regional box, in one scan: the timed workload."""
    return box_counts(_drive_tests(spark, folder))


def run_open_box_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings strictly inside the exploratory box."""
    return open_box_count(_drive_tests(spark, folder))


def run_rows_in_millions(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the measurement table in whole millions of rows."""
    return rows_in_millions(_drive_tests(spark, folder))


def run_release_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per release before and after the regional box, the ingest's check."""
    return release_row_counts(_drive_tests(spark, folder))


def run_latitude_band_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings between 51 and 52 degrees of latitude, bounds included."""
    return latitude_band(_drive_tests(spark, folder))


def run_preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Two regional readings for a quick look."""
    return preview(_drive_tests(spark, folder))


def run_sample_one_percent(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded one-percent Bernoulli sample of the regional readings."""
    return sample_regional(_drive_tests(spark, folder))


def run_points_as_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Regional readings with their WGS84 point as WKT for GIS tools."""
    return points_as_wkt(_drive_tests(spark, folder))


def run_distinct_pci(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct physical cell ids seen for the 3uk network."""
    return distinct_pci(_drive_tests(spark, folder))


def run_dedupe_by_pci(spark: SparkSession, folder: str) -> DataFrame:
    """One whole reading per distinct 3uk physical cell id."""
    return dedupe_by_pci(_drive_tests(spark, folder))


def run_duplicate_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that occur more than once, identical in every column, with their copy count."""
    return duplicate_measurements(_drive_tests(spark, folder))


def run_clean_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Typed regional table written as Parquet: dates parsed, token text nulled, numbers as doubles, a point added."""
    return write_clean_measurements(spark, _drive_tests(spark, folder), run_dir(spark, "clean_measurements"))


def run_clean_measurements_keep_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table keeping negative numbers held as text (RSRP, RSRQ, SINR), written as Parquet."""
    return write_clean_measurements(spark, _drive_tests(spark, folder), run_dir(spark, "clean_measurements"), keep_negatives=True)


def run_cleaner_value_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Per text metric column, how many numeric readings the cleaner's token rule nulls."""
    return cleaner_value_loss(_drive_tests(spark, folder))


def run_approx_distinct_all(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct values of every regional column, NULL counted as a value."""
    return approx_distinct_all(regional(_drive_tests(spark, folder)))


def run_summarize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per regional column: type, range, distinct estimate, mean, spread, quartiles, NULL share."""
    return summarize(regional(_drive_tests(spark, folder)))


def run_describe_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Describe the clean (typed) regional table."""
    return describe(clean_measurements(_drive_tests(spark, folder), strict=False))


def run_regional_monthly_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Median rssi per network and month over the whole region, with the month's readings."""
    return regional_monthly_signal(_drive_tests(spark, folder))


def run_hourly_signal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Median rssi per network for each hour of the day over the region."""
    return hourly_signal_profile(_drive_tests(spark, folder))


def run_network_mode_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per network and 5G mode (standalone or not) with each mode's share."""
    return network_mode_mix(_drive_tests(spark, folder))

