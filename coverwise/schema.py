"""Declared schemas and domain constants shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Cellular networks measured in the drive tests, in column order.
NETWORKS = ("3uk", "ee", "o2", "vf")

# Per-network metric columns, in column order, named <metric>_top1_<network>.
METRICS = ("pci", "rssi", "ssb_idx", "sinr", "rsrp", "rsrq", "arfcn", "add_plmn", "mcc", "mnc", "nr_mode")

# Spark type of each metric for each network. The measurement releases store sinr,
# rsrp and rsrq as text except for ee, and mcc/mnc as text for 3uk and o2.
_METRIC_TYPES = {
    "pci": {"3uk": "int", "ee": "int", "o2": "int", "vf": "int"},
    "rssi": {"3uk": "double", "ee": "double", "o2": "double", "vf": "double"},
    "ssb_idx": {"3uk": "int", "ee": "int", "o2": "int", "vf": "int"},
    "sinr": {"3uk": "string", "ee": "double", "o2": "string", "vf": "string"},
    "rsrp": {"3uk": "string", "ee": "double", "o2": "string", "vf": "string"},
    "rsrq": {"3uk": "string", "ee": "double", "o2": "string", "vf": "string"},
    "arfcn": {"3uk": "int", "ee": "int", "o2": "int", "vf": "int"},
    "add_plmn": {"3uk": "string", "ee": "string", "o2": "string", "vf": "string"},
    "mcc": {"3uk": "string", "ee": "int", "o2": "string", "vf": "int"},
    "mnc": {"3uk": "string", "ee": "int", "o2": "string", "vf": "int"},
    "nr_mode": {"3uk": "string", "ee": "string", "o2": "string", "vf": "string"},
}

_SPARK_TYPES = {"int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}


def metric_column(metric: str, network: str) -> str:
    return f"{metric}_top1_{network}"


def _declared_fields() -> list[T.StructField]:
    fields = [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("month_year", T.StringType()),
        T.StructField("hour_ref", T.IntegerType()),
        T.StructField("rnum", T.IntegerType()),
    ]
    for net in NETWORKS:
        for metric in METRICS:
            fields.append(T.StructField(metric_column(metric, net), _SPARK_TYPES[_METRIC_TYPES[metric][net]]))
    return fields


# The 49 declared measurement columns of a release CSV, in declared order.
MEASUREMENT_SCHEMA = T.StructType(_declared_fields())

# Signal columns whose per-square medians form the grid product.
SIGNAL_COLUMNS = tuple(metric_column(m, n) for n in NETWORKS for m in ("rssi", "sinr"))
RSSI_COLUMNS = tuple(metric_column("rssi", n) for n in NETWORKS)
# Signal quality columns (reference signal received power and quality), negative
# decimals that some releases hold as text.
QUALITY_COLUMNS = tuple(metric_column(m, n) for n in NETWORKS for m in ("rsrp", "rsrq"))


@dataclass(frozen=True)
class Box:
    """A latitude/longitude rectangle in WGS84 degrees."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# The regional box of the West of England used by the production jobs.
REGION_BOX = Box(51.270, 51.9, -3.021, -2.252)
# The wider box used for exploratory scans and timings.
EXPLORATORY_BOX = Box(51.0, 52.0, -3.0, -1.0)

# District codes of the four unitary authorities that make up the region.
REGION_DISTRICTS = ("E06000022", "E06000023", "E06000024", "E06000025")
# The combined authority those districts form.
REGION_AUTHORITY = "West of England"
# Postcode areas whose coverage files the open-data extract loads.
REGION_POSTCODE_AREAS = ("BA", "SN", "BS", "GL")

# Subsidy control statuses and the short column names the rollups give their counts.
STATUS_COLUMNS = (
    ("Gigabit Grey/Black", "gigabit_gb"),
    ("Gigabit Under Review", "gigabit_ur"),
    ("Gigabit White", "gigabit_white"),
)
STATUSES = tuple(s for s, _ in STATUS_COLUMNS)

# Premises flags rolled up per postcode.
ROLLUP_FLAGS = ("current_gigabit", "future_gigabit", "bduk_gis", "bduk_vouchers", "bduk_hubs")
# Subsidy schemes of the 2025 layout, each with a supplier and a contract name column.
SCHEMES = ("gis", "vouchers", "superfast", "hubs")

# Coordinate reference system of the national grid.
BNG_CRS = "EPSG:27700"
