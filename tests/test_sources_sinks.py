import csv
import io

from pyspark.sql import functions as F

from coverwise.plans.premises import premises_csv_round_trip
from coverwise.schema import MEASUREMENT_SCHEMA, REGION_BOX
from coverwise.sinks.files import read_csv_export, write_csv
from coverwise.sinks.store import VersionedStore
from coverwise.sinks.tables import save_table
from coverwise.sources.csv import read_csv, read_csv_by_name
from coverwise.sources.landed import parse_members


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # made-up names for the test, with commas, quotes, newlines and outer spaces
    rows = [(1, 'Acme, "North" Ltd', "  padded  "), (2, "line1\nline2", ""), (3, None, "Zürich")]
    df = spark.createDataFrame(rows, "id int, name string, note string")
    write_csv(df, f"{scratch}/out", single_file=True)
    back = read_csv_export(spark, f"{scratch}/out", df.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_premises_round_trip_equal(spark, sf01, scratch):
    src = spark.read.parquet(f"{sf01}/uprn_release_2025.parquet")
    back = premises_csv_round_trip(spark, src, f"{scratch}/premises")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_read_csv_by_name_aligns_reordered_headers(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write("a,b\n1,2\n")
    with open(f"{scratch}/b.csv", "w") as f:
        f.write("b,a,c\n20,10,x\n")
    out = read_csv_by_name(spark, [f"{scratch}/a.csv", f"{scratch}/b.csv"])
    assert sorted(tuple(r) for r in out.select("a", "b", "c").collect()) == [(1, 2, None), (10, 20, "x")]
    typed = read_csv(spark, f"{scratch}/a.csv", schema=spark.createDataFrame([], "a int, b int").schema)
    assert typed.collect()[0].b == 2


def brute_force_parse(lines):
    """Reference parser with Python's csv module."""
    members = {}
    for r in lines:
        if r.member.lower().endswith(".csv"):
            members.setdefault((r.archive, r.member), []).append(r)
    out, bad = [], []
    names = [f.name for f in MEASUREMENT_SCHEMA.fields]
    for key, rs in members.items():
        rs.sort(key=lambda r: r.line_no)
        def strip(t):
            return t[:-1] if t.endswith("\r") else t

        header = strip(rs[0].line)
        cols = next(csv.reader(io.StringIO(header)))
        for r in rs[1:]:
            text = strip(r.line)
            if text.strip() == "" or text == header:
                bad.append((key, r.line_no))
                continue
            fields = next(csv.reader(io.StringIO(text)))
            if len(fields) != len(cols):
                bad.append((key, r.line_no))
                continue
            rec = dict(zip(cols, fields))
            out.append((key[0], key[1], r.line_no, rec.get("latitude") or None, rec.get("rnum") or None, rec.get("sinr_top1_3uk") or None))
    return out, bad, names


def test_landed_parser_matches_python_csv(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/landed_lines.parquet")
    rows, malformed = parse_members(lines, MEASUREMENT_SCHEMA)
    expected, bad, _ = brute_force_parse(lines.collect())
    got = sorted((r.archive, r.member, r.line_no, r.latitude, r.rnum, r.sinr_top1_3uk) for r in rows.collect())
    exp = sorted((a, m, n, float(lat) if lat else None, int(rn) if rn and rn.strip().lstrip("+-").isdigit() else None, s) for a, m, n, lat, rn, s in expected)
    assert got == exp
    assert sorted((r.archive, r.member, r.line_no) for r in malformed.collect()) == sorted((k[0], k[1], n) for k, n in bad)


def test_landed_parser_edge_lines(spark):
    # made-up member with a reordered header, quoted comma, CR, blank and repeated header
    lines = [
        ("a.zip", "m.CSV", 1, "rnum,latitude,longitude,sinr_top1_3uk\r"),
        ("a.zip", "m.CSV", 2, '7,51.5,-2.5,"1,5"\r'),
        ("a.zip", "m.CSV", 3, ""),
        ("a.zip", "m.CSV", 4, "rnum,latitude,longitude,sinr_top1_3uk"),
        ("a.zip", "m.CSV", 5, "8,51.6"),
        ("a.zip", "m.CSV", 6, 'x,51.6,-2.6,"say ""hi"""'),
        ("a.zip", "notes.txt", 1, "free text"),
    ]
    df = spark.createDataFrame(lines, "archive string, member string, line_no long, line string")
    rows, malformed = parse_members(df, MEASUREMENT_SCHEMA)
    got = sorted((r.line_no, r.rnum, r.latitude, r.sinr_top1_3uk, r.pci_top1_3uk) for r in rows.collect())
    assert got == [(2, 7, 51.5, "1,5", None), (6, None, 51.6, 'say "hi"', None)]
    assert dict((r.line_no, r.reason) for r in malformed.collect()) == {3: "blank_line", 4: "repeated_header", 5: "field_count"}


def test_save_modes_and_versioned_store(spark, scratch):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    save_table(a, "t_modes", "fail", path=f"{scratch}/t")
    try:
        save_table(a, "t_modes", "fail", path=f"{scratch}/t")
        raised = False
    except Exception:
        raised = True
    assert raised
    assert save_table(b, "t_modes", "replace", path=f"{scratch}/t").count() == 2
    assert save_table(a, "t_modes", "keep", path=f"{scratch}/t").count() == 2
    store = VersionedStore(spark, f"{scratch}/store")
    assert store.read() is None
    store.commit(a, "one")
    store.commit(b, "two")
    assert store.applied("one") and store.read().count() == 2 and store.current_version() == 2
