"""Readings straight from ZIP archives. All archives and readings here are made up for the tests."""

import csv
import io
import os
import struct
import zipfile
import zlib

import pytest

from coverwise.plans import archives as jobs
from coverwise.schema import REGION_BOX
from coverwise.sources import archives
from coverwise.sources.tables import read_table


def packed(members, damage=None):
    """A ZIP file of (path, text) members; one byte of the member ``damage`` is changed afterwards."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        for path, text in members:
            file.writestr(path, text)
        at = {m.filename: m.header_offset + 30 + len(m.filename) for m in file.infolist()}
    content = bytearray(out.getvalue())
    if damage:
        content[at[damage]] ^= 1
    return bytes(content)


def table(spark, contents):
    return spark.createDataFrame([(name, content, 1) for name, content in contents.items()], "archive string, content binary, line_no int")


GOOD = [("a/x.csv", "latitude\n1\r\n\n2"), ("b/x.CSV", "latitude\n3\n"), ("notes.txt", "no data"), ("c/", ""), ("empty.csv", "")]


def test_lines_and_errors(spark, monkeypatch):
    contents = {
        "good.zip": packed(GOOD),
        "damaged.zip": packed([("1.csv", "h\n1\n"), ("2.csv", "h\n2\n"), ("notes.txt", "x"), ("3.csv", "h\n3\n")], damage="2.csv"),
        "notes.zip": packed([("notes.txt", "x"), ("1.csv", "h\n1\n")], damage="notes.txt"),
        "short.zip": packed(GOOD)[:-30],
        "text.zip": b"not an archive",
        "none.zip": None,
    }
    for block_bytes in (archives.BLOCK_BYTES, 3):
        monkeypatch.setattr(archives, "BLOCK_BYTES", block_bytes)
        rows = archives.archive_lines(table(spark, contents)).collect()
        lines = {(r.archive, r.member, r.line_no): r.line for r in rows if r.error is None}
        assert lines == {
            ("good.zip", "a/x.csv", 1): "latitude", ("good.zip", "a/x.csv", 2): "1\r", ("good.zip", "a/x.csv", 3): "", ("good.zip", "a/x.csv", 4): "2",
            ("good.zip", "b/x.CSV", 1): "latitude", ("good.zip", "b/x.CSV", 2): "3",
            ("damaged.zip", "1.csv", 1): "h", ("damaged.zip", "1.csv", 2): "1",
        }
        assert sorted((r.archive, r.member or "") for r in rows if r.error) == [
            ("damaged.zip", "2.csv"), ("damaged.zip", "3.csv"), ("good.zip", "empty.csv"), ("none.zip", ""),
            ("notes.zip", "1.csv"), ("notes.zip", "notes.txt"), ("short.zip", ""), ("text.zip", ""),
        ]


def test_report_has_counts_or_an_error(spark, scratch):
    text = "latitude,longitude\n51.5,-2.5\n\n51.5,-2.5\n10,10"
    report = jobs.ingest_archives(table(spark, {"a.zip": packed([("x.csv", text)]), "b.zip": b""}), f"{scratch}/i").collect()
    found = {r.archive: (r.member, r.lines_read, r.rows_kept, r.lines_quarantined, r.error is None) for r in report}
    assert found == {"a.zip": ("x.csv", 5, 2, 1, True), "b.zip": (None, None, None, None, False)}
    assert jobs.ingest_archives(table(spark, {"b.zip": b""}).limit(0), f"{scratch}/e").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_rows_as_a_plain_reader(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip("this copy of the tables is not there")
    expected = []
    for row in read_table(spark, folder, "release_archives").collect():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row.content))
            for member in archive.namelist():
                lines = archive.read(member).decode().split("\n") if member.lower().endswith(".csv") else []
                header = lines[0].removesuffix("\r") if lines else ""
                for number, line in enumerate(lines[1:], 2):
                    line = line.removesuffix("\r")
                    fields = next(csv.reader([line]), [])
                    if line == header or not line.strip() or len(fields) != len(header.split(",")):
                        continue
                    values = dict(zip(header.split(","), fields, strict=True))
                    lat, lon = values["latitude"], values["longitude"]
                    if lat and lon and REGION_BOX.lat_min <= float(lat) <= REGION_BOX.lat_max and REGION_BOX.lon_min <= float(lon) <= REGION_BOX.lon_max:
                        expected.append((row.archive, member, number, float(lat), float(lon), values["sinr_top1_vf"] or None))
        except (zipfile.BadZipFile, zlib.error):
            continue
    found = jobs.run_zip_member_ingest(spark, folder).select("archive", "member", "line_no", "latitude", "longitude", "sinr_top1_vf")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str) and expected


def test_signal_map_has_every_signal_column(spark, scratch):
    ring = [(359000.0, 173000.0), (360000.0, 173000.0), (360000.0, 174000.0), (359000.0, 174000.0), (359000.0, 173000.0)]
    shape = (struct.pack("<BIII", 1, 3, 1, 5) + b"".join(struct.pack("<2d", *p) for p in ring)).hex().upper()
    squares = spark.createDataFrame([("ST5973", shape), ("ST5974", None)], "plan_no string, shape string")
    inside = "51.4600,-2.5879"
    contents = {
        "a.zip": packed([("x.csv", f"latitude,longitude,rssi_top1_ee,rssi.new\n{inside},-80,-5\n{inside},-90,n.a.\n{inside},,-8\n{inside},-70,\n")]),
        "b.zip": packed([("y.csv", "longitude,latitude,RSSI.new,rssi.New,tech\n-2.5879,51.46,1,7,5\n"), ("far.csv", "latitude,longitude,sinr_far\n10,10,1\n")]),
        "c.zip": b"broken",
    }
    rows = jobs.signal_map(table(spark, contents), squares, f"{scratch}/m").collect()
    found = {r.column_name: r.median for r in rows}
    assert {(r.plan_no, r.readings) for r in rows} == {("ST5973", 5)} and len(rows) == len(found) == 10
    assert {name: m for name, m in found.items() if m is not None} == {"rssi_top1_ee": -80.0, "rssi.new": -6.5, "rssi.New": 7.0}
    layer = spark.read.parquet(f"{scratch}/m/layer")
    assert {"rssi.New", "rssi.new_2", "shape", "geometry"} < set(layer.columns) and not {"sinr_far", "tech"} & set(layer.columns)
    assert [(r.shape, r.geometry.hex().upper(), r.crs) for r in layer.collect()] == [(shape, shape, "EPSG:27700")]
    assert [r.archive for r in spark.read.parquet(f"{scratch}/m/unreadable").collect()] == ["c.zip"]
