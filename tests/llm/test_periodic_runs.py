"""Periodic runs against a direct search for every period."""

import hashlib
import random

from coverwise.llm import periodic_runs


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period - at), period)  # the smallest period comes first
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(draw):
    """Random words with stretches that repeat, some of them inside others."""
    letters = draw.choice([1, 2, 3, 50])
    words = [b"%d" % draw.randrange(letters) for _ in range(draw.randint(0, 40))]
    for _ in range(draw.randint(0, 3)):
        root = [b"%d" % draw.randrange(letters) for _ in range(draw.randint(1, 40))]
        if draw.random() < 0.5:
            root = root[: len(root) // 4 + 1] * 4 + [b"z"]
        words += (root * 7)[: int(len(root) * draw.choice([2.9, 3, 3.1, 4, 6]))]
    return words


def test_same_as_direct_search():
    draw = random.Random(5)
    for _ in range(300):
        texts = [repetitive(draw) for _ in range(draw.randint(1, 4))]
        assert [[tuple(r) for r in runs.tolist()] for runs in periodic_runs.find_runs(texts)] == [all_runs(t) for t in texts]


def test_odd_texts(spark):
    long = " ".join(map(str, range(3000)))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b\n" * 12), (4, "a b\n" * 12), (None, f"{long} {long}\t{long} end"), (5, "a " * 23), (6, "x" * 100_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, runs int")
    found = periodic_runs.periodic_runs(docs)
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    assert got == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 24, 2)], "a b"), (4, [(0, 24, 2)], "a b"),
        (None, [(0, 9000, 3000)], f"{long} end"), (5, [], " ".join("a" * 23)), (6, [], "x" * 100_000),
    ]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    text = " ".join(["a b"] * 12 + ["c"] * 24 + ["d e f"] * 16)
    row = periodic_runs.run_digests(periodic_runs.periodic_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))).orderBy("doc_id").collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(row[0]) == (1, 3, 24, 24, 1, 24_000, sha("0,24,2\n24,24,1\n48,48,3\n"), sha("a b c d e f"))
    assert tuple(row[1]) == (2, 0, None, None, None, None, sha(""), sha(""))
