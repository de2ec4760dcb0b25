"""Each operator on small rows made up for these tests, against brute force, a round trip or known answers."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverwise.llm import decontamination, language, mixing, near_duplicates, neighbours, quality, repeated_passages, shared_lines, token_files, url_filter

VOCABULARY = [f"w{k}" for k in range(400)]


def words(seed, n):
    return random.Random(seed).choices(VOCABULARY, k=n)


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and null, empty, blank and long texts."""
    base, passage = words(1, 200), words(2, 60)
    near = base.copy()
    near[50] = "changed"
    rows = [" ".join(base), " ".join(near), " ".join(base), None, "", " \n ", "one", "one two", " ".join(words(3, 30) + passage + words(4, 30)), " ".join(passage + words(5, 90)), " ".join(words(6, 20_000))]
    return [(i, t, "s", 0) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string, source string, n_words int")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")


def test_token_file_round_trip(spark, docs, texts, scratch):
    tokenizer = token_files.default_tokenizer()
    token_files.write_token_file(docs, f"{scratch}/f", tokenizer, ["doc_id"])
    encode = token_files.Tokenizer.from_file(tokenizer).encode
    start = 0
    for row, (doc_id, text, *_) in zip(token_files.read_token_file(spark, f"{scratch}/f").orderBy("start").collect(), texts, strict=True):
        expected = [*encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, expected)
        start += len(expected)


def test_benchmark_hits(spark, docs, texts):
    item = texts[8][1].split()[35:50]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "one two"), (9, None), (None, "one")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_hits(docs, bench).collect()}
    assert found[8].n_hit == found[9].n_hit == 15 and found[8]["items"] == ["7"]
    assert found[7].n_hit == 2 and found[6].n_hit == 0 and found[3].n_words == 0
    assert decontamination.without_contaminated(docs, bench).columns == docs.columns


def test_near_duplicates(docs, texts, scratch):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, f"{scratch}/n", 2).collect()}
    sets = {i: {*zip(w, w[1:])} or {*w} for i, t, *_ in texts for w in [(t or "").split()]}
    linked = {(a, b) for a, b in combinations(sets, 2) if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])}
    assert linked == {(0, 1), (0, 2), (1, 2)}
    assert {i: r.component_id for i, r in found.items()} == {i: 0 if i in (1, 2) else i for i in sets}
    assert all(r.n_shingles == len(sets[i]) for i, r in found.items())


def test_group_just_below_the_threshold_is_not_compared_in_full(spark, scratch):
    base = [f"b{k}" for k in range(150)]
    rows = []
    for i in range(60):  # made-up variants: seven words of each are its own, so that two of them share 0.7 of their word pairs
        own = set(random.Random(i).sample(range(1, 149), 7))
        rows.append((i, " ".join(f"{w}-{i}" if k in own else w for k, w in enumerate(base))))
    rows.append((60, rows[7][1] + " end"))
    sets = {i: {*zip(t.split(), t.split()[1:])} for i, t in rows}
    assert [(a, b) for a, b in combinations(sets, 2) if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])] == [(7, 60)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/n", 2)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: 7 if i == 60 else i for i in sets}
    compared = spark.read.parquet(f"{scratch}/n/rest-pairs").agg(F.sum(F.size("partners"))).first()[0] or 0
    assert compared < len(rows)


def test_parities_differ_in_no_more_bits_than_sets_in_hashes():
    random_sets = [np.unique(np.random.default_rng(k).integers(0, 5000, 900, np.uint64)) for k in range(20)]
    rows = near_duplicates.parities([np.empty(0, np.uint64), *random_sets])
    assert not rows[0].any()
    for (a, one), (b, two) in combinations(zip(random_sets, rows[1:], strict=True), 2):
        assert 0 < np.bitwise_count((one ^ two).view(np.uint64)).sum() <= len(np.setxor1d(a, b))


def test_repeated_passages(docs, texts, scratch):
    found = {r.doc_id: r for r in repeated_passages.without_repeated(docs, f"{scratch}/r").collect()}
    first = {}
    for i, text, *_ in texts:
        w = (text or "").split()
        gone = set()
        for at in range(len(w) - 49):
            if first.setdefault(tuple(w[at : at + 50]), i) < i:
                gone.update(range(at, at + 50))
        assert (found[i].n_removed, found[i].kept) == (len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_shared_lines(spark, scratch):
    a, b, c = ("x" * 60, "y" * 60, "z" * 60)
    rows = spark.createDataFrame([(1, f"{a}\n{b}\nown"), (2, f"new\n{a}\n{b}\n{c}"), (3, f"{c}\nend"), (4, None)], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in shared_lines.without_shared_lines(rows, f"{scratch}/s").collect()}
    assert kept == {1: f"{a}\n{b}\nown", 2: f"new\n{c}", 3: f"{c}\nend", 4: None}
    assert shared_lines.common_blocks([1, 2, 3, 4], [9, 2, 3, 9, 4]) == [(1, 3), (4, 5)]


def test_shared_block_whose_lines_are_older(spark, scratch):
    a, b, c = ("x" * 60, "y" * 60, "z" * 60)
    rows = spark.createDataFrame([(1, f"{a}\n1"), (2, f"{b}\n2"), (3, f"{c}\n3"), (4, f"4\n{a}\n{b}\n{c}"), (5, f"{a}\n{b}\n{c}\n5"), (6, f"{b}\n{c}\n6\n{a}\n{b}")], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in shared_lines.without_shared_lines(rows, f"{scratch}/s").collect()}
    assert kept == {1: f"{a}\n1", 2: f"{b}\n2", 3: f"{c}\n3", 4: f"4\n{a}\n{b}\n{c}", 5: "5", 6: "6"}


def test_shared_block_of_short_lines(spark, scratch):
    block = "\n".join(f"{k} green bottles" for k in range(10))
    rows = spark.createDataFrame([(1, f"one\n{block}"), (2, f"{block}\ntwo")], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in shared_lines.without_shared_lines(rows, f"{scratch}/s").collect()}
    assert kept == {1: f"one\n{block}", 2: "two"}


def test_alignment_searches_gaps_again():
    assert shared_lines.common_blocks([1, 2, 1, 2], [1, 2, 1, 2]) == [(0, 4)]
    # 5 occurs twice in both, but once on each side of the anchor 3.
    assert shared_lines.common_blocks([8, 5, 8, 3, 8, 5, 8], [9, 5, 9, 3, 9, 5, 9]) == [(1, 2), (3, 4), (5, 6)]
    assert shared_lines.common_blocks([1, 1, 2], []) == []


def test_schedule_stays_within_a_block(spark):
    sizes = spark.createDataFrame([("a", 700), ("b", 200), (None, 90), ("d", 10)], "source string, size long")
    weighed = mixing.source_weights(sizes, {"a": 0.5, "b": 0.3, "": 0.1, "d": 0.1}, 100)
    share = {r.source: r.share for r in weighed.collect()}
    order = [r.source for r in mixing.fair_schedule(weighed).orderBy("slot").collect()]
    assert len(order) == sum(share.values()) == 100
    assert all(abs(order[:n].count(s) - n * share[s] / 100) < 1 for n in range(101) for s in share)


def test_mixing_keeps_all_rows(docs, scratch):
    assert sorted(r.doc_id for r in mixing.mixed_documents(docs, f"{scratch}/m").collect()) == list(range(11))


def test_nearest_is_exact_at_full_reach(spark, scratch):
    vectors = np.random.default_rng(0).normal(size=(600, 8))
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, f"{scratch}/v", 5, reach=1.0).collect()
    for query in range(0, 600, 50):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == np.lexsort((np.arange(600), -scores))[:5].tolist()


def test_url_rules(spark, scratch):
    urls = ["http://a.COM/x", "http://example.com/en/1", "http://www.example.com/en/1?q", "https://b.net/es/", "https://c.org/p#f", "no address", None]
    found = [tuple(r) for r in url_filter.judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string"), f"{scratch}/u").orderBy("page_id").select("host", "path", "rule").collect()]
    assert found == [("a.com", "/x", "com/"), ("example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/1", "www.example.com/en/"), ("b.net", "/es/", "net/es/"), ("c.org", "/p", None), ("", "", None), ("", "", None)]


def test_held_out_language_and_quality(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = language.run_languages(spark, folder).where("held_out").join(documents, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = quality.run_quality(spark, folder).where("held_out").join(labels, "doc_id").select(F.avg((F.col("quality") == F.col("predicted")).cast("int")))
    assert right.first()[0] > 0.95


def test_language_counts_are_exact(spark, scratch, monkeypatch):
    # Made-up words, one per character: 2,000 of them are 4,096 places from those of the other language.
    rows = [(k, chr(0x4E00 + k % 2000 + 4096 * (k // 2000)) * 3, "ab"[k // 2000]) for k in range(4000)]
    docs = spark.createDataFrame([*rows, (4000, None, "a"), (4001, "", "b"), (4002, "12", None)], "doc_id long, text string, lang string")
    counts = language.sequence_counts(docs)
    assert counts.where("lang is not null").count() == 4 * 4000
    found = []
    for limit in (language.MAX_SHARED_BYTES, 0):
        monkeypatch.setattr(language, "MAX_SHARED_BYTES", limit)
        found.append({r.doc_id: r for r in language.identify_languages(docs, F.lit(True), f"{scratch}/{limit}").collect()})
    assert found[0] == found[1] and len(found[0]) == 4003
    assert all(found[0][k].lang_pred == lang for k, _, lang in rows)
    assert {found[0][k].lang_pred for k in (4000, 4001, 4002)} == {"und"}


def test_quality_learns_from_all_lines(spark):
    # Made-up texts: the bad ones begin like the good ones and turn into symbols after 70 lines.
    good, bad = ["plain words in a line"] * 70, ["$$## @@ 00 %% ^^"] * 200
    rows = spark.createDataFrame([(k, "\n".join(good + bad * (k % 2))) for k in range(20)], "doc_id long, text string")
    field = quality.train_quality(rows, rows.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality")))
    assert quality.text_quality(["\n".join(bad).encode()], *field)[0] < quality.MIN_QUALITY


def test_empty_tables(spark, empty, scratch):
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    token_files.write_token_file(empty, f"{scratch}/t", token_files.default_tokenizer(), ["doc_id"])
    for found in (
        token_files.token_digests(spark, f"{scratch}/t"),
        decontamination.benchmark_hits(empty, bench),
        near_duplicates.near_duplicates(empty, f"{scratch}/a"),
        repeated_passages.without_repeated(empty, f"{scratch}/b"),
        shared_lines.without_shared_lines(empty, f"{scratch}/c"),
        mixing.mixed_order(empty, f"{scratch}/d"),
        quality.scored(empty, quality.train_quality(empty, labels)),
        language.identify_languages(empty, F.lit(True), f"{scratch}/e"),
        neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True), f"{scratch}/f"),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), f"{scratch}/g"),
    ):
        assert found.count() == 0
