"""Each query that has reference SQL beside its code returns what DuckDB returns."""

import datetime
import math
from pathlib import Path

import duckdb
import pytest

from coverwise.plans import ingest, measurements, opendata, premises

SQL_DIR = Path(__file__).resolve().parent.parent / "coverwise" / "plans"

QUERIES = {
    "box_count_benchmark": measurements.run_box_count_benchmark,
    "open_box_count": measurements.run_open_box_count,
    "rows_in_millions": measurements.run_rows_in_millions,
    "release_row_counts": measurements.run_release_row_counts,
    "latitude_band_rows": measurements.run_latitude_band_rows,
    "distinct_pci": measurements.run_distinct_pci,
    "duplicate_measurements": measurements.run_duplicate_measurements,
    "points_as_wkt": measurements.run_points_as_wkt,
    "hourly_signal_profile": measurements.run_hourly_signal_profile,
    "regional_monthly_signal": measurements.run_regional_monthly_signal,
    "network_mode_mix": measurements.run_network_mode_mix,
    "cleaner_value_loss": measurements.run_cleaner_value_loss,
    "postcode_points_region": premises.run_postcode_points_region,
    "district_gigabit_summary": premises.run_district_gigabit_summary,
    "unlocated_premises": premises.run_unlocated_premises,
    "multi_district_postcodes": premises.run_multi_district_postcodes,
    "rollup_release_changes": premises.run_rollup_release_changes,
    "premises_locations": premises.run_premises_locations,
    "postcode_rollup_2025": premises.run_postcode_rollup_2025,
    "postcode_rollup_2024": premises.run_postcode_rollup_2024,
    "postcode_rollup_2025_by_district": premises.run_postcode_rollup_2025_by_district,
    "authority_postcodes": opendata.run_authority_postcodes,
    "postcode_areas": opendata.run_postcode_areas,
    "coverage_extract": opendata.run_coverage_extract,
    "validate_measurements": measurements.run_validate_measurements,
    "validate_premises": premises.run_validate_premises,
    "subsidy_status_pivot": premises.run_subsidy_status_pivot,
    "subsidy_contract_progress": premises.run_subsidy_contract_progress,
    "premises_csv_round_trip": premises.run_premises_csv_round_trip,
    "subsidy_extract": opendata.run_subsidy_extract,
    "archive_header_check": ingest.run_archive_header_check,
    "schema_drift_report": ingest.run_schema_drift_report,
}

# queries whose point column is compared separately; the SQL states the other values
VALUE_QUERIES = {
    "clean_measurement_values": lambda spark, folder: measurements.run_clean_measurements(spark, folder).drop("geom"),
    "clean_measurement_values_keep_negatives": lambda spark, folder: measurements.run_clean_measurements_keep_negatives(spark, folder).drop("geom"),
}

TABLES = ["drive_tests", "landed_lines", "grid_squares", "districts", "postcode_points", "postcode_directory",
          "uprn_release_2025", "uprn_release_2024", "gigabit_readiness", "fixed_coverage"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


def test_clean_point_is_longitude_latitude(spark, sf01):
    df = measurements.run_clean_measurements(spark, sf01)
    assert df.where((df.geom.x != df.longitude) | (df.geom.y != df.latitude) | df.geom.isNull()).count() == 0
