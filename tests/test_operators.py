import random
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.operators.medians import approx_medians, exact_medians
from coverwise.operators import rows
from coverwise.operators.profile import approx_distinct_all, describe, summarize
from coverwise.operators.rows import check_rules, duplicate_groups
from coverwise.operators.union import union_relaxed, widen


def test_exact_medians_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in range(30):
        n = rng.randint(1, 40)
        for _ in range(n):
            a = rng.choice([None, round(rng.uniform(-120, -40), 1)])
            b = rng.choice([None, float(rng.randint(0, 5))])
            rows.append((g, a, b))
    rows += [(100, None, None), (None, 3.0, 1.0), (None, 5.0, None)]
    # a hot group holding most rows, with heavy repeats
    rows += [(200, float(rng.randint(-90, -60)), 1.0) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g int, a double, b double")
    got = {r.g: (r.a, r.b, r.n) for r in exact_medians(df, ["g"], ["a", "b"], count_col="n").collect()}
    groups = {}
    for g, a, b in rows:
        groups.setdefault(g, []).append((a, b))
    assert set(got) == set(groups)
    for g, vals in groups.items():
        for i in (0, 1):
            xs = [v[i] for v in vals if v[i] is not None]
            expected = statistics.median(xs) if xs else None
            if expected is None:
                assert got[g][i] is None
            else:
                assert abs(got[g][i] - expected) < 1e-9
        assert got[g][2] == len(vals)


def test_exact_medians_shuffle_twice(spark):
    # one shuffle to combine the value counts, one to gather each group; the window
    # and the per-group aggregate share the second
    df = spark.createDataFrame([(1, 2.0, None), (1, 4.0, 1.0), (None, 3.0, 3.0)], "g int, a double, b double")
    q = exact_medians(df, ["g"], ["a", "b"], count_col="n")
    assert sorted((r.g is None, r.a, r.b, r.n) for r in q.collect()) == [(False, 3.0, 1.0, 2), (True, 3.0, 3.0, 1)]
    final_plan = q._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final_plan.count("Exchange hashpartitioning") == 2


def test_approx_medians_rank_within_one_percent(spark):
    rng = random.Random(3)
    rows = [(g, rng.uniform(0, 100)) for g in range(3) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.v for r in approx_medians(df, ["g"], ["v"]).collect()}
    for g in range(3):
        xs = sorted(v for gg, v in rows if gg == g)
        rank = xs.index(got[g]) + 1
        assert abs(rank - (len(xs) + 1) / 2) <= max(1, 0.01 * len(xs))


def test_widen_rules():
    assert widen(T.IntegerType(), T.LongType()) == T.LongType()
    assert widen(T.IntegerType(), T.DoubleType()) == T.DoubleType()
    assert widen(T.DoubleType(), T.StringType()) == T.StringType()
    assert widen(T.DateType(), T.IntegerType()) == T.StringType()


def test_union_relaxed_widens_and_fills(spark):
    a = spark.createDataFrame([(1.5, 1)], "x double, only_a int")
    b = spark.createDataFrame([("n.a.", "z")], "x string, only_b string")
    out = union_relaxed([a, b])
    assert dict(out.dtypes) == {"x": "string", "only_a": "int", "only_b": "string"}
    assert sorted(out.collect(), key=str) == sorted([("1.5", 1, None), ("n.a.", None, "z")], key=str)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), min_size=0, max_size=6), min_size=1, max_size=4))
def test_union_relaxed_keeps_every_row(spark, parts):
    frames = [spark.createDataFrame([(v,) for v in p], "v int") if i % 2 == 0 else spark.createDataFrame([(str(v),) for v in p], "v string") for i, p in enumerate(parts)]
    assert union_relaxed(frames).count() == sum(len(p) for p in parts)


def test_rules_count_repeats_once_per_later_copy(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (None, "b"), (2, None), (2, None)]
    df = spark.createDataFrame(rows, "k int, v string")
    counts, valid, quarantine = check_rules(df, {"null_k": F.col("k").isNull(), "null_v": F.col("v").isNull()}, repeat_rule="repeat")
    got = dict(counts.collect())
    assert got == {"null_k": 1, "null_v": 2, "repeat": 3}
    assert sorted(valid.collect()) == [(1, "a")]
    assert quarantine.agg(F.sum("copies")).first()[0] == 5
    assert sorted((r.k, r.v, r.copies) for r in duplicate_groups(df, ["k", "v"]).collect()) == [(1, "a", 3), (2, None, 2)]


def test_profiles(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (None, "x")], "a int, s string")
    ad = dict(approx_distinct_all(df).collect())
    assert ad == {"a": 3, "s": 2}
    summ = {r.column_name: r for r in summarize(df).collect()}
    assert summ["a"].min == "1.0" and summ["a"].max == "2.0" and summ["a"]["count"] == 3
    assert abs(summ["a"].null_percentage - 100 / 3) < 1e-9 and summ["s"].max == "y"
    desc = {(r.column_name, r.statistic): r for r in describe(df).collect()}
    assert desc[("a", "count")].value == 2 and desc[("a", "null_count")].value == 1 and desc[("a", "mean")].value == 1.5


def test_pivot_counts_from_discovered_values(spark):
    from coverwise.operators.pivot import discovered_values, pivot_counts

    df = spark.createDataFrame([("p1", "A", 1), ("p1", "B", 2), ("p1", None, 3), ("p2", "A", None), ("p3", "C", 4)], "k string, s string, id int")
    values = discovered_values(df, "s")
    assert values == ["A", "B", "C"]
    out = {r.k: tuple(r)[1:] for r in pivot_counts(df, ["k"], "s", [(v, v) for v in values], count_col="id").collect()}
    assert out == {"p1": (1, 1, 0), "p2": (0, 0, 0), "p3": (0, 0, 1)}


def test_only_repeated_rows_are_grouped_whole(spark, monkeypatch):
    repeated = [(0.0, "a", None), (-0.0, "a", None), (float("nan"), None, 1), (float("nan"), None, 1), (None, None, None), (None, None, None), (None, None, None)]
    df = spark.createDataFrame([*repeated, *((float(k), "b", k) for k in range(500))], "x double, `the name` string, n int")
    grouped, copy_groups = [], rows.copy_groups
    monkeypatch.setattr(rows, "copy_groups", lambda part, name: grouped.append(part.count()) or copy_groups(part, name))
    for max_bytes in (64 << 20, 0):
        found = rows.duplicate_groups(df, ["the name", "n"], max_bytes=max_bytes).collect()
        assert sorted(map(tuple, found), key=str) == sorted([("a", None, 2), (None, 1, 2), (None, None, 3)], key=str)
    assert grouped == [len(repeated)] * 2
