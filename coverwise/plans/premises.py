"""Premises-level broadband releases rolled up to postcodes and districts.

A premises release has one row per premises (UPRN) with gigabit flags, subsidy
status and scheme suppliers. The rollups group by postcode and district code, pivot
the subsidy statuses into counts, attach the postcode location label and export
CSV for open-data portals. Groups are small (a postcode holds few premises); all
aggregates combine partially on the map side, so one very large postcode would not
overload a task either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.functions.flags import flag_count, flag_percent, parse_flag
from coverwise.functions.text import free_names, geo_point_label, quoted, standard_postcode, string_list
from coverwise.operators.broadcast import broadcast_if_small
from coverwise.operators.pivot import discovered_values, pivot_counts
from coverwise.operators.rows import check_rules, copy_groups
from coverwise.schema import REGION_DISTRICTS, ROLLUP_FLAGS, SCHEMES, STATUS_COLUMNS, STATUSES
from coverwise.session import run_dir, stored
from coverwise.sinks.files import read_csv_export, write_csv, write_parquet
from coverwise.sinks.tables import save_table, table_path
from coverwise.sources.tables import read_table

# Latitude that the postcode directory gives a postcode without a location.
NO_LOCATION = 99.999999
CODE = "local_authority_district_ons_code"
NAME = "local_authority_district_ons"

# Release layouts: the coverage date column and the (output, source) string lists.
LAYOUT_2024 = {
    "date": "gis_final_coverage_date",
    "lists": (("suppliers", "supplier"), ("contracts", "contract_name")),
    "text_flags": True,
}
LAYOUT_2025 = {
    "date": "bduk_gis_final_coverage_date",
    "lists": tuple(
        item
        for s in SCHEMES
        for item in ((f"{s}_suppliers", f"bduk_{s}_supplier"), (f"{s}_contracts", f"bduk_{s}_contract_name"))
    ),
    "text_flags": False,
}


# ----------------------------------------------------------------- postcode points


def postcode_points_region(postcode_points: DataFrame, districts=REGION_DISTRICTS) -> DataFrame:
    """Postcodes of the region's districts with district code and location label."""
    return postcode_points.where(F.col("admin_district_code").isin(list(districts))).select(
        "postcode",
        F.col("admin_district_code").alias("ladcd"),
        geo_point_label("lat", "lon").alias("geo_point_2d"),
    )


# ------------------------------------------------------------------------ rollups


def _typed_flags(premises: DataFrame, layout: dict) -> DataFrame:
    if not layout["text_flags"]:
        return premises
    return premises.withColumns({f: parse_flag(f) for f in ROLLUP_FLAGS})


def postcode_groups(premises: DataFrame, layout: dict) -> DataFrame:
    """Per (postcode, district code): coverage dates, flag counts and percentages,
    and newline-joined distinct suppliers and contracts."""
    aggs = [F.max(layout["date"]).alias("max_date"), F.min(layout["date"]).alias("min_date")]
    for f in ROLLUP_FLAGS:
        aggs += [flag_percent(f).alias(f"{f}_prop"), flag_count(f).alias(f"{f}_count")]
    aggs += [string_list(src).alias(out) for out, src in layout["lists"]]
    return premises.groupBy("postcode", CODE).agg(*aggs)


def status_counts(premises: DataFrame) -> DataFrame:
    """Premises per subsidy status for each postcode, district code and name."""
    return pivot_counts(premises, ["postcode", CODE, NAME], "subsidy_control_status", STATUS_COLUMNS)


def postcode_rollup(
    premises: DataFrame,
    postcode_points: DataFrame,
    layout: dict,
    districts=REGION_DISTRICTS,
    match_district: bool = False,
) -> DataFrame:
    """The postcode rollup of one release.

    Keys compare exactly. By default the groups join the location points and the
    status counts on postcode alone, so a postcode recorded under two districts
    gives every combination; ``match_district`` also requires equal district codes.
    """
    region = _typed_flags(premises.where(F.col(CODE).isin(list(districts))), layout)
    groups = postcode_groups(region, layout)
    points = postcode_points_region(postcode_points, districts)
    statuses = status_counts(region)
    if match_district:
        pts = points.withColumnsRenamed({"postcode": "_pc"})
        joined = groups.join(pts, (F.col("postcode") == F.col("_pc")) & (F.col(CODE) == F.col("ladcd"))).drop("_pc")
        # A district's name is missing on some premises; they count with the rest of their district.
        totals = [F.sum(name).alias(name) for _, name in STATUS_COLUMNS]
        statuses = statuses.groupBy("postcode", CODE).agg(F.max(NAME).alias(NAME), *totals)
        sts = statuses.withColumnsRenamed({"postcode": "_pc", CODE: "_code"})
        joined = joined.join(sts, (F.col("postcode") == F.col("_pc")) & (F.col(CODE) == F.col("_code"))).drop("_pc", "_code")
    else:
        joined = groups.join(points, "postcode").join(statuses.drop(CODE), "postcode")
    flag_cols = [c for f in ROLLUP_FLAGS for c in (f"{f}_prop", f"{f}_count")]
    list_cols = [out for out, _ in layout["lists"]]
    status_cols = [name for _, name in STATUS_COLUMNS]
    return joined.select("postcode", "max_date", "min_date", *flag_cols, *list_cols, "ladcd", "geo_point_2d", NAME, *status_cols)


def export_rollup(spark: SparkSession, rollup: DataFrame, out: str) -> DataFrame:
    """Write the rollup as one CSV with a header and return it as read back."""
    write_csv(rollup, out, single_file=True)
    return read_csv_export(spark, out, rollup.schema)


# -------------------------------------------------------------------------- others


def premises_locations(premises: DataFrame, postcode_points: DataFrame, directory: DataFrame, districts=REGION_DISTRICTS) -> DataFrame:
    """A location for every premises of the districts, found by its postcode however that is written.

    One row per premises and standard postcode (see :func:`standard_postcode`): ``lat`` and
    ``lon`` come from the postcode points (``source`` is ``points``) or else from the
    national directory (``directory``); all three are NULL where neither has a location.
    Of several lookup rows for one postcode, the one whose stored text sorts first counts.
    """

    def located(lookup: DataFrame, postcode: str, lat: str, lon: str, source: str) -> DataFrame:
        first = F.min(F.struct(postcode, F.col(lat).alias("lat"), F.col(lon).alias("lon"), F.lit(source).alias("source")))
        known = lookup.where(F.col(lat).isNotNull() & F.col(lon).isNotNull() & (F.col(lat) != NO_LOCATION))
        return known.groupBy(standard_postcode(postcode).alias("postcode")).agg(first.alias(source))

    found = premises.where(F.col(CODE).isin(list(districts))).select("uprn", standard_postcode("postcode").alias("postcode")).distinct()
    found = found.join(located(postcode_points, "postcode", "lat", "lon", "points"), "postcode", "left")
    found = found.join(located(directory, "pcds", "lat", "long", "directory"), "postcode", "left")
    chosen = lambda name: F.when(F.col("points").isNotNull(), F.col(f"points.{name}")).otherwise(F.col(f"directory.{name}")).alias(name)
    return found.select("uprn", "postcode", chosen("lat"), chosen("lon"), chosen("source"))


def release_gigabit_by_postcode(premises: DataFrame, text_flags: bool, districts=REGION_DISTRICTS) -> DataFrame:
    flag = parse_flag("current_gigabit") if text_flags else F.col("current_gigabit")
    return (
        premises.where(F.col(CODE).isin(list(districts)))
        .groupBy("postcode")
        .agg(F.count(F.lit(1)).alias("premises"), F.count_if(flag).alias("gigabit"))
    )


def rollup_release_changes(release_2024: DataFrame, release_2025: DataFrame, districts=REGION_DISTRICTS) -> DataFrame:
    """Premises and gigabit premises per region postcode in both releases."""
    old = release_gigabit_by_postcode(release_2024, True, districts).withColumnsRenamed({"premises": "premises_2024", "gigabit": "gigabit_2024"})
    new = release_gigabit_by_postcode(release_2025, False, districts).withColumnsRenamed({"premises": "premises_2025", "gigabit": "gigabit_2025"})
    both = old.join(new, "postcode", "full_outer")
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("premises_2024", "gigabit_2024", "premises_2025", "gigabit_2025")}
    both = both.withColumns(filled)
    return both.select("postcode", *filled, (F.col("gigabit_2025") - F.col("gigabit_2024")).alias("gigabit_change"))


def district_gigabit_summary(premises: DataFrame, districts: DataFrame) -> DataFrame:
    """Premises, gigabit availability and status counts per known district.

    Premises are aggregated per code first, so the join sees one row per district.
    """
    per_code = premises.groupBy(CODE).agg(
        F.count(F.lit(1)).alias("premises"),
        F.count_if(F.col("current_gigabit")).alias("gigabit"),
        F.count(F.col("current_gigabit")).alias("_known"),
        *[F.count_if(F.col("subsidy_control_status") == s).alias(n) for s, n in zip(STATUSES, ("gb", "ur", "white"))],
    )
    joined = per_code.join(districts, per_code[CODE] == districts["ladcd"], "inner")
    pct = F.when(F.col("_known") > 0, F.col("gigabit") * 100.0 / F.col("_known"))
    return joined.select("ladcd", "ladnm", "cauthnm", "premises", "gigabit", pct.alias("gigabit_pct"), "gb", "ur", "white")


def unlocated_premises(premises: DataFrame, postcode_points: DataFrame, districts=REGION_DISTRICTS) -> DataFrame:
    """Region premises postcodes with no entry in the points lookup (exact match)."""
    region = premises.where(F.col(CODE).isin(list(districts)))
    missing = region.join(postcode_points.select("postcode"), "postcode", "left_anti")
    return missing.groupBy("postcode").agg(F.count(F.lit(1)).alias("premises"))


def multi_district_postcodes(premises: DataFrame) -> DataFrame:
    """Postcodes recorded under two or more district codes."""
    codes = premises.groupBy("postcode").agg(F.sort_array(F.collect_set(CODE)).alias("_codes"))
    return codes.where(F.size("_codes") >= 2).select(
        "postcode", F.size("_codes").cast("long").alias("districts"), F.array_join("_codes", ",").alias("codes")
    )


def subsidy_status_table(premises: DataFrame, columns: dict[str, str], districts=REGION_DISTRICTS) -> DataFrame:
    """Premises per region postcode and district, with a count column for each status; ``columns`` gives their names."""
    region = premises.where(F.col(CODE).isin(list(districts)))
    return pivot_counts(region, ["postcode", CODE, NAME], "subsidy_control_status", list(columns.items()))


def subsidy_contract_progress(premises: DataFrame) -> DataFrame:
    """Premises, those with gigabit, districts and coverage dates of each subsidised contract.

    A premises counts in every scheme that it is in. Only the gis scheme has coverage dates.
    """
    date = F.col("bduk_gis_final_coverage_date")
    schemes = [
        F.struct(
            F.lit(s).alias("scheme"), F.col(f"bduk_{s}_supplier").alias("supplier"), F.col(f"bduk_{s}_contract_name").alias("contract_name"),
            F.col(f"bduk_{s}").alias("included"), (date if s == "gis" else F.lit(None).cast("date")).alias("date"),
        )
        for s in SCHEMES
    ]
    contracts = premises.select("uprn", CODE, "current_gigabit", F.inline(F.array(*schemes))).where("included")
    return contracts.groupBy("scheme", "supplier", "contract_name").agg(
        F.count_distinct("uprn").alias("premises"),
        F.count_distinct(F.when(F.col("current_gigabit"), F.col("uprn"))).alias("gigabit"),
        F.count_distinct(CODE).alias("districts"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


# Postcode in the standard upper-case form: outward code, one space, digit and two letters.
POSTCODE_FORM = r"^[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}$"


def validate_premises(premises: DataFrame, districts: DataFrame, groups_folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rule counts, valid rows and quarantine for a 2025-layout release.

    Identical rows are grouped once, into ``groups_folder``; all three results read it.
    ``unknown_district`` and ``conflicting_uprn`` need other rows: the known district codes
    and the few premises ids with differing rows are joined in, broadcast if small.
    """
    cols = premises.columns
    grouped = stored(copy_groups(premises, "_copies"), groups_folder)
    known = districts.select(F.col("ladcd").alias("_code"), F.lit(True).alias("_known")).distinct()
    conflicts = grouped.groupBy(F.col("uprn").alias("_uprn")).agg(F.count(F.lit(1)).alias("_variants")).where("_variants > 1")
    flagged = (
        grouped.join(broadcast_if_small(known, 64), F.col(CODE) == F.col("_code"), "left")
        .join(broadcast_if_small(conflicts, 32), F.col("uprn") == F.col("_uprn"), "left")
        .select(*cols, "_copies", F.coalesce("_known", F.lit(False)).alias("_known"), F.col("_variants"))
    )
    rules = {
        "bad_postcode": F.col("postcode").isNull() | ~F.col("postcode").rlike(POSTCODE_FORM),
        "unknown_district": ~F.col("_known"),
        "bad_status": F.col("subsidy_control_status").isNull() | ~F.col("subsidy_control_status").isin(list(STATUSES)),
        "conflicting_uprn": F.col("_variants") > 1,
    }
    counts, valid, quarantine = check_rules(flagged, rules, repeat_rule="repeat_row", copies_col="_copies")
    order = ["bad_postcode", "unknown_district", "bad_status", "repeat_row", "conflicting_uprn"]
    counts = counts.where(F.col("reason").isin(order))
    return counts, valid.select(*cols), quarantine.drop("_known", "_variants")


# ------------------------------------------------------------------------------ jobs


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def run_postcode_points_region(spark: SparkSession, folder: str, table_name: str = "postcode_points_region") -> DataFrame:
    """Store the region's postcode points as a table, replacing an earlier one."""
    region = postcode_points_region(_t(spark, folder, "postcode_points"))
    return save_table(region, table_name, mode="replace", path=table_path(spark, table_name))


def run_postcode_rollup_2024(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The 2024 premises release rolled up per postcode and district, exported as one CSV and read back."""
    rollup = postcode_rollup(_t(spark, folder, "uprn_release_2024"), _t(spark, folder, "postcode_points"), LAYOUT_2024)
    return export_rollup(spark, rollup, out or run_dir(spark, "postcode_rollup_2024"))


def run_postcode_rollup_2025(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The 2025 premises release rolled up per postcode and district, exported as one CSV and read back."""
    rollup = postcode_rollup(_t(spark, folder, "uprn_release_2025"), _t(spark, folder, "postcode_points"), LAYOUT_2025)
    return export_rollup(spark, rollup, out or run_dir(spark, "postcode_rollup_2025"))


def run_postcode_rollup_2025_by_district(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The 2025 rollup joining points and status counts on postcode and district, exported as one CSV."""
    rollup = postcode_rollup(
        _t(spark, folder, "uprn_release_2025"), _t(spark, folder, "postcode_points"), LAYOUT_2025, match_district=True
    )
    return export_rollup(spark, rollup, out or run_dir(spark, "postcode_rollup_2025_by_district"))


def run_rollup_release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Premises and gigabit premises per region postcode in the 2024 and 2025 releases, and the change."""
    return rollup_release_changes(_t(spark, folder, "uprn_release_2024"), _t(spark, folder, "uprn_release_2025"))


def run_district_gigabit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Premises, gigabit availability and subsidy status counts per district (2025 release)."""
    return district_gigabit_summary(_t(spark, folder, "uprn_release_2025"), _t(spark, folder, "districts"))


def run_unlocated_premises(spark: SparkSession, folder: str) -> DataFrame:
    """Region premises postcodes missing from the postcode points, which drop out of the rollups."""
    return unlocated_premises(_t(spark, folder, "uprn_release_2025"), _t(spark, folder, "postcode_points"))


def run_multi_district_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Postcodes recorded under two or more districts, the cause of repeated rollup rows."""
    return multi_district_postcodes(_t(spark, folder, "uprn_release_2025"))


def run_validate_premises(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the quarantine (and valid rows) under ``out``; return the rule counts."""
    root = out or run_dir(spark, "validate_premises")
    counts, valid, quarantine = validate_premises(
        _t(spark, folder, "uprn_release_2025"), _t(spark, folder, "districts"), run_dir(spark, "premises_groups")
    )
    write_parquet(quarantine, f"{root}/quarantine")
    write_parquet(valid, f"{root}/valid")
    return counts


def run_subsidy_status_pivot(spark: SparkSession, folder: str, table_name: str = "subsidy_status_counts") -> DataFrame:
    """Store the status counts per region postcode and district, a column for every status found, and list the table's cells.

    Statuses that differ only in case are different, but Spark would take their columns for
    one, so all but the first have a number behind the name.
    """
    premises = _t(spark, folder, "uprn_release_2025")
    columns = free_names(discovered_values(premises, "subsidy_control_status"), ["postcode", CODE, NAME])
    table = save_table(subsidy_status_table(premises, columns), table_name, mode="replace", path=table_path(spark, table_name))
    cells = [F.struct(F.lit(status).alias("status"), F.col(quoted(name)).alias("premises")) for status, name in columns.items()]
    return table.select("postcode", CODE, NAME, F.inline(F.array(*cells) if cells else F.array().cast("array<struct<status:string,premises:bigint>>")))


def run_subsidy_contract_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How far each subsidised broadband contract has come: premises, gigabit, districts, dates."""
    return subsidy_contract_progress(_t(spark, folder, "uprn_release_2025"))


def premises_csv_round_trip(spark: SparkSession, premises: DataFrame, out: str) -> DataFrame:
    """Export a release as CSV with a header (in parallel) and read it back typed."""
    write_csv(premises, out)
    return read_csv_export(spark, out, premises.schema)


def run_premises_csv_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The 2025 release written as CSV and read back unchanged."""
    return premises_csv_round_trip(spark, _t(spark, folder, "uprn_release_2025"), out or run_dir(spark, "premises_csv"))


def run_premises_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Location of every premises of the region, also where its postcode is written loosely or missing from the postcode points."""
    return premises_locations(*(read_table(spark, folder, name) for name in ("uprn_release_2025", "postcode_points", "postcode_directory")))
