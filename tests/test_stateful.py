"""Restart, streaming and incremental jobs must end where one clean batch run ends."""

from pyspark.sql import functions as F

from coverwise.plans.grid import grid_signal_medians
from coverwise.plans.ingest import ingest_region, read_quarantine, read_regional, regional_lines, write_by_member
from coverwise.plans.refresh import GridMedianStore, PremisesStore, releases_in_order
from coverwise.sources.landed import MEMBER_KEYS, csv_lines
from coverwise.streaming.grid import current_medians, start_grid_stream
from coverwise.streaming.ingest import read_stream_regional, start_ingest_stream


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def close_medians(a, b):
    ra = {r.plan_no: r for r in a.collect()}
    rb = {r.plan_no: r for r in b.collect()}
    assert set(ra) == set(rb)
    for k in ra:
        for c in a.columns:
            x, y = ra[k][c], rb[k][c]
            if isinstance(x, float) and y is not None:
                assert abs(x - y) < 1e-9
            else:
                assert x == y


def test_ingest_restart_equals_clean_run(spark, sf01, scratch):
    lines = spark.read.parquet(f"{sf01}/landed_lines.parquet")
    clean = f"{scratch}/clean"
    ingest_region(spark, lines, clean)
    resumed = f"{scratch}/resumed"
    members = csv_lines(lines).select(*MEMBER_KEYS).distinct().orderBy(*MEMBER_KEYS).collect()
    first = spark.createDataFrame([members[0]], "archive string, member string")
    ingest_region(spark, lines, resumed, members=first)
    # a run that died part-way through the second member: half its rows written
    second = spark.createDataFrame([members[1]], "archive string, member string")
    parsed = regional_lines(lines.join(second, list(MEMBER_KEYS), "left_semi"))
    write_by_member(parsed.where(F.col("line_no") % 2 == 0), resumed)
    ingest_region(spark, lines, resumed)
    ingest_region(spark, lines, resumed)  # nothing left to do
    assert same_rows(read_regional(spark, clean), read_regional(spark, resumed))
    assert same_rows(read_quarantine(spark, clean), read_quarantine(spark, resumed))
    status = spark.read.parquet(f"{resumed}/status")
    assert status.count() == len(members)
    counts = status.agg(F.sum("lines_read"), F.sum("rows_kept"), F.sum("lines_quarantined")).first()
    assert tuple(counts) == (csv_lines(lines).count(), read_regional(spark, clean).count(), read_quarantine(spark, clean).count())


def test_stream_ingest_out_of_order_equals_batch(spark, sf01, scratch):
    lines = spark.read.parquet(f"{sf01}/landed_lines.parquet")
    # split the table into files that deliver lines in a scrambled order, data
    # lines of a member before its header
    landing = f"{scratch}/landing"
    for i, part in enumerate([F.col("line_no") % 3 == 2, F.col("line_no") % 3 == 0, F.col("line_no") % 3 == 1]):
        lines.where(part).coalesce(1).write.mode("overwrite").parquet(f"{landing}/part={i}")
    import glob
    import shutil

    flat = f"{scratch}/flat"
    import os

    os.makedirs(flat)
    for i, f in enumerate(sorted(glob.glob(f"{landing}/part=*/*.parquet"))):
        shutil.copy(f, f"{flat}/{i:03d}.parquet")
    schema = lines.schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(flat)
    root = f"{scratch}/stream"
    q = start_ingest_stream(stream, root)
    q.awaitTermination()
    batch_root = f"{scratch}/batch"
    ingest_region(spark, lines, batch_root)
    assert same_rows(read_stream_regional(spark, root), read_regional(spark, batch_root))
    # restart from the checkpoint with no new input changes nothing
    q = start_ingest_stream(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(flat), root)
    q.awaitTermination()
    assert same_rows(read_stream_regional(spark, root), read_regional(spark, batch_root))


def test_grid_stream_and_refresh_equal_batch(spark, sf01, scratch):
    drive = spark.read.parquet(f"{sf01}/drive_tests.parquet")
    grid = spark.read.parquet(f"{sf01}/grid_squares.parquet")
    expected = grid_signal_medians(drive, grid)
    # stream the table in several files, releases out of order
    landing = f"{scratch}/drive"
    drive.repartition(4, "source_file").write.parquet(landing)
    root = f"{scratch}/gs"
    stream = spark.readStream.schema(drive.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    start_grid_stream(stream, grid, root).awaitTermination()
    close_medians(current_medians(spark, root, grid).select(*expected.columns), expected)
    store = GridMedianStore(spark, f"{scratch}/refresh", grid)
    releases = releases_in_order(drive)
    store.add_releases(drive, releases[:3])
    for r in releases[3:]:
        store.add_releases(drive, [r])
    store.add_releases(drive, [releases[-1]])
    close_medians(store.read().select(*expected.columns), expected)


def test_premises_upsert(spark):
    r1 = spark.createDataFrame(
        [(1, "A", "E1", "Gigabit White", "yes"), (2, "B", "E1", None, "no"), (2, "B", "E1", None, "no"), (3, "C", "E1", None, "t")],
        "uprn long, postcode string, local_authority_district_ons_code string, subsidy_control_status string, current_gigabit string",
    )
    r2 = spark.createDataFrame(
        [(1, "A2", "E1", None, True), (3, "C", "E1", None, True), (3, "C9", "E1", None, False)],
        "uprn long, postcode string, local_authority_district_ons_code string, subsidy_control_status string, current_gigabit boolean",
    )
    import tempfile

    store = PremisesStore(spark, tempfile.mkdtemp(prefix="run-"))
    store.merge(r1, "2024", text_flags=True)
    store.merge(r2, "2025")
    first = sorted(tuple(r) for r in store.read().collect())
    store.merge(r2, "2025")
    assert sorted(tuple(r) for r in store.read().collect()) == first
    assert first == [(1, "A2", "E1", None, True, "2025"), (2, "B", "E1", None, False, "2024"), (3, "C", "E1", None, True, "2024")]
