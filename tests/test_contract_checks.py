"""Brute-force checks of jobs whose results no reference SQL states."""

import re
import statistics

import duckdb
import numpy as np
from pyspark.sql import functions as F

from coverwise.plans import grid, measurements, refresh
from coverwise.schema import QUALITY_COLUMNS, RSSI_COLUMNS, SIGNAL_COLUMNS
from tests.test_geo import bng_reference


def _readings(spark, folder):
    """Regional readings with their square, as plain Python rows."""
    drive = spark.read.parquet(f"{folder}/drive_tests.parquet")
    gs = spark.read.parquet(f"{folder}/grid_squares.parquet")
    cols = ["month_year", *SIGNAL_COLUMNS]
    rows = grid.readings_in_squares(drive, gs, cols).select("plan_no", "month_year", *grid.numeric_signals(drive, SIGNAL_COLUMNS))
    return rows.collect()


def test_monthly_medians_brute_force(spark, sf01):
    got = {(r.plan_no, r.month.isoformat()): r for r in grid.run_grid_signal_medians_monthly(spark, sf01).collect()}
    groups = {}
    for r in _readings(spark, sf01):
        m = r.month_year
        if m is None or len(m) != 10:
            continue
        groups.setdefault((r.plan_no, m), []).append(r)
    assert set(got) == set(groups)
    for k, rs in groups.items():
        for c in SIGNAL_COLUMNS:
            xs = [r[c] for r in rs if r[c] is not None]
            exp = statistics.median(xs) if xs else None
            assert (got[k][c] is None and exp is None) or abs(got[k][c] - exp) < 1e-9


def test_approx_medians_within_rank_tolerance(spark, sf01):
    got = {r.plan_no: r for r in grid.run_grid_signal_medians_approx(spark, sf01).collect()}
    groups = {}
    for r in _readings(spark, sf01):
        groups.setdefault(r.plan_no, []).append(r)
    assert set(got) == set(groups)
    for k, rs in groups.items():
        for c in SIGNAL_COLUMNS:
            xs = sorted(r[c] for r in rs if r[c] is not None)
            if not xs:
                assert got[k][c] is None
                continue
            v = got[k][c]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            mid = (len(xs) + 1) / 2
            assert ranks and min(abs(rk - mid) for rk in ranks) <= max(1, 0.01 * len(xs))


def test_unmeasured_squares_brute_force(spark, sf01):
    lat = np.array([51.270, 51.270, 51.9, 51.9])
    lon = np.array([-3.021, -2.252, -3.021, -2.252])
    e, n = bng_reference(lat, lon)
    x0, x1, y0, y1 = e.min(), e.max(), n.min(), n.max()
    gs = spark.read.parquet(f"{sf01}/grid_squares.parquet")
    env = grid.grid_shapes(gs).select("plan_no", "geom.xmin", "geom.ymin", "geom.xmax", "geom.ymax").collect()
    overlapping = {r.plan_no for r in env if r.xmin < x1 and r.xmax > x0 and r.ymin < y1 and r.ymax > y0}
    occupied = {r.plan_no for r in _readings(spark, sf01)}
    got = {r.plan_no for r in grid.run_unmeasured_squares(spark, sf01).collect()}
    assert got == overlapping - occupied


def test_approx_distinct_within_tolerance(spark, sf01):
    got = dict(measurements.run_approx_distinct_all(spark, sf01).collect())
    con = duckdb.connect()
    cols = list(got)
    sel = ", ".join(f'count(DISTINCT "{c}") + max(CASE WHEN "{c}" IS NULL THEN 1 ELSE 0 END)' for c in cols)
    exact = con.sql(f"SELECT {sel} FROM '{sf01}/drive_tests.parquet' WHERE latitude BETWEEN 51.270 AND 51.9 AND longitude BETWEEN -3.021 AND -2.252").fetchall()[0]
    for c, x in zip(cols, exact):
        assert abs(got[c] - x) <= (1 if x < 20 else 0.05 * x), c


def test_dedupe_by_pci_rows_are_input_rows(spark, sf01):
    src = spark.read.parquet(f"{sf01}/drive_tests.parquet")
    out = measurements.run_dedupe_by_pci(spark, sf01)
    assert out.count() == src.select("pci_top1_3uk").distinct().count()
    assert out.select("pci_top1_3uk").distinct().count() == out.count()
    assert out.exceptAll(src).count() == 0


def test_premises_upsert_brute_force(spark, sf01, scratch):
    def flag(v):
        if v is None:
            return None
        w = str(v).strip().lower()
        return True if w in ("true", "t", "yes", "y", "1") else False if w in ("false", "f", "no", "n", "0") else None

    table = {}
    for release, name in (("2024", "uprn_release_2024"), ("2025", "uprn_release_2025")):
        rows = {tuple(r) for r in spark.read.parquet(f"{sf01}/{name}.parquet").collect()}
        cols = spark.read.parquet(f"{sf01}/{name}.parquet").columns
        by_uprn = {}
        for r in rows:
            by_uprn.setdefault(r[0], []).append(dict(zip(cols, r)))
        for uprn, rs in by_uprn.items():
            if len(rs) == 1:
                r = rs[0]
                table[uprn] = (uprn, r["postcode"], r["local_authority_district_ons_code"], r["subsidy_control_status"], flag(r["current_gigabit"]), release)
    got = sorted(tuple(r) for r in refresh.run_premises_release_upsert(spark, sf01, f"{scratch}/upsert").collect())
    assert got == sorted(table.values())


def _signed_decimal(v):
    """A reading as a float: numbers as they are, text only when it is a signed decimal."""
    if v is None or isinstance(v, float):
        return v
    if isinstance(v, int):
        return float(v)
    return float(v) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v) else None


def test_signal_quality_brute_force(spark, sf01):
    got = {r.plan_no: r for r in grid.run_signal_quality_by_square(spark, sf01).collect()}
    drive = spark.read.parquet(f"{sf01}/drive_tests.parquet")
    gs = spark.read.parquet(f"{sf01}/grid_squares.parquet")
    groups = {}
    for r in grid.readings_in_squares(drive, gs, QUALITY_COLUMNS).select("plan_no", *QUALITY_COLUMNS).collect():
        groups.setdefault(r.plan_no, []).append(r)
    assert set(got) == set(groups)
    negative = 0
    for k, rs in groups.items():
        assert got[k].readings == len(rs)
        for c in QUALITY_COLUMNS:
            xs = [x for x in (_signed_decimal(r[c]) for r in rs) if x is not None]
            negative += sum(x < 0 for x in xs)
            exp = statistics.median(xs) if xs else None
            assert (got[k][c] is None and exp is None) or abs(got[k][c] - exp) < 1e-9, (k, c)
    # the point of the job: negative readings held as text are counted
    assert negative > 0
