"""Blocks of lines that an earlier document already holds, found by aligning documents in pairs.

A block is found by its runs: from each line on, and up to each line, the shortest run of
adjacent lines that is long enough to be a block. Every line of a block lies in such a run
inside the block, so the earliest holder of each run is all that has to be known, however
many documents share it. Each document is then aligned with these holders, which adds lines
that an earlier document holds in the same order with others between them. A pair is
aligned as patience diff does it: equal lines at the head and tail match, lines that occur
once in both texts, and in the same order, are anchors, and each gap between anchors is
aligned in the same way.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.text import mixed, sliced, text_bytes
from coverwise.session import run_dir, stored
from coverwise.sources.tables import read_table

# Shorter blocks stay.
MIN_BLOCK_BYTES = 100
MAX_LIST_BYTES = 64 << 20

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``hashes`` and ``sizes`` of the lines of each text, without white space around them."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            split = [[line.strip() for line in t.split(b"\n")] for t in text_bytes(batch.column("text"))]
            hashes = [np.array([xxhash.xxh3_64_intdigest(x) for x in s], np.uint64).view(np.int64) for s in split]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(hashes, pa.list_(pa.int64())), pa.array([list(map(len, s)) for s in split], pa.list_(pa.int32()))], names=["doc_id", "hashes", "sizes"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(lines, "doc_id long, hashes array<long>, sizes array<int>")


def shortest_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line, and line after the last, of the shortest runs of a block's size that start or end at each line."""
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    ends = np.searchsorted(total, total + MIN_BLOCK_BYTES)
    starts = np.searchsorted(total, total - MIN_BLOCK_BYTES, side="right") - 1
    here = np.arange(len(total))
    from_here, to_here = ends < len(total), starts >= 0
    spans = np.unique(np.concatenate([here[from_here] << 32 | ends[from_here], starts[to_here] << 32 | here[to_here]]))
    return spans >> 32, spans & 0xFFFFFFFF


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2 to the power of 64, from power 0."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))[:n]


def _runs(lines: DataFrame) -> DataFrame:
    """The :func:`shortest_runs` of each document: ``doc_id``, ``hash`` of the lines, ``span`` (start and end in 32 bits each)."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.empty(0, np.int64),) * 3]
            for doc_id, hashes, sizes in zip(batch.column("doc_id").to_pylist(), batch.column("hashes"), batch.column("sizes"), strict=True):
                starts, ends = shortest_runs(sizes.values.to_numpy())
                # A polynomial in the lines: what is summed up to the end less what is summed before the start, moved to power 0.
                summed = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes.values.to_numpy().view(np.uint64)) * _powers(_ODD, len(hashes)))])
                found = mixed((summed[ends] - summed[starts]) * _powers(_INVERSE, len(hashes))[starts] + (ends - starts).astype(np.uint64))
                parts.append((np.full(len(starts), doc_id), found.view(np.int64), starts << 32 | ends))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], names=["doc_id", "hash", "span"])

    return lines.select("doc_id", "hashes", "sizes").mapInArrow(runs, "doc_id long, hash long, span long")


def _anchors(earlier: list[int], later: list[int]) -> list[tuple[int, int]]:
    """Places of the lines that occur once in both, the longest run of them in the same order."""
    in_earlier, in_later = Counter(earlier), Counter(later)
    place = {x: i for i, x in enumerate(earlier) if in_earlier[x] == 1}
    pairs = [(place[x], j) for j, x in enumerate(later) if in_later[x] == 1 and x in place]
    tops, piles, before = [], [], [-1] * len(pairs)  # patience sorting gives the longest run in the same order
    for n, (i, _) in enumerate(pairs):
        pile = bisect_left(tops, i)
        before[n] = piles[pile - 1] if pile else -1
        tops[pile : pile + 1], piles[pile : pile + 1] = [i], [n]
    chain, n = [], piles[-1] if piles else -1
    while n >= 0:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def common_blocks(earlier: list[int], later: list[int]) -> list[tuple[int, int]]:
    """Ranges of ``later`` that patience diff matches with ``earlier``."""
    matched, gaps = [], [(0, len(earlier), 0, len(later))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and earlier[i] == later[j]:
            matched.append(j)
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and earlier[i_end - 1] == later[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matched.append(j_end)
        if i == i_end or j == j_end:
            continue
        # More lines are unique inside a gap than in the whole texts.
        chain = [(i + a, j + b) for a, b in _anchors(earlier[i:i_end], later[j:j_end])]
        matched += [b for _, b in chain]
        if chain:
            gaps += [(a + 1, c, b + 1, d) for (a, b), (c, d) in zip([(i - 1, j - 1), *chain], [*chain, (i_end, j_end)], strict=True)]
    blocks: list[tuple[int, int]] = []
    for j in sorted(matched):
        start = blocks.pop()[0] if blocks and blocks[-1][1] == j else j
        blocks.append((start, j + 1))
    return blocks


def shared_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Line numbers (from 0) of each document that lie in a block of an earlier one: ``doc_id``, ``lines``.

    Only documents that have any are listed. Earlier means a smaller ``doc_id``; rows
    without an id take no part. Blocks are judged on the input, not on what is left.
    """
    lines = stored(_lines(docs.where("doc_id is not null and text is not null")), f"{folder}/lines")
    runs = _runs(lines)
    first = runs.groupBy("hash").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last")).where("earlier < last")
    pairs = runs.join(first.drop("last"), "hash").where("earlier < doc_id").groupBy("earlier", "doc_id").agg(F.collect_list("span").alias("spans"))
    old = lines.select(F.col("doc_id").alias("earlier"), F.col("hashes").alias("old"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for old, new, sizes, spans in zip(*(batch.column(c).to_pylist() for c in ("old", "hashes", "sizes", "spans")), strict=True):
                blocks = [(a, b) for a, b in common_blocks(old, new) if sum(sizes[a:b]) >= MIN_BLOCK_BYTES]
                edges = np.zeros(len(new) + 1, np.int64)
                for a, b in [*blocks, *((span >> 32, span & 0xFFFFFFFF) for span in spans)]:
                    edges[a] += 1
                    edges[b] -= 1
                found.append(np.flatnonzero(np.cumsum(edges)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int32()))], names=["doc_id", "lines"])

    aligned = pairs.join(lines, "doc_id").join(old, "earlier").select("doc_id", "old", "hashes", "sizes", "spans").mapInArrow(align, "doc_id long, lines array<int>")
    return aligned.select("doc_id", F.explode("lines").alias("line")).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def without_shared_lines(docs: DataFrame, folder: str) -> DataFrame:
    """Every document without its shared blocks: adds ``n_lines``, ``n_removed``, ``kept`` (text).

    See :func:`shared_blocks`. A null text has no lines, an empty one has one. Columns of
    ``docs`` with the new names are replaced.
    """
    shared = stored(shared_blocks(docs, folder), f"{folder}/shared").select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))
    n_bytes = shared.agg(F.sum(F.size("_lines") * 4 + 40)).first()[0] or 0
    base = docs.drop("n_lines", "n_removed", "kept")
    joined = base.join(F.broadcast(shared) if n_bytes <= MAX_LIST_BYTES else shared, F.col("doc_id") == F.col("_id"), "left").select(*base.columns, "_lines")

    own = base.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            n_lines, n_removed, left = [], [], []
            for text, lines in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("_lines").to_pylist(), strict=True):
                split = text.split(b"\n") if text is not None else []
                gone = set(lines or ())
                n_lines.append(len(split))
                n_removed.append(len(gone))
                left.append(b"\n".join(x for k, x in enumerate(split) if k not in gone) if text is not None else None)
            new = [pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), *new], names=[*own, "n_lines", "n_removed", "kept"])

    return joined.mapInArrow(cut, base.withColumns({c: F.lit(None).cast(t) for c, t in (("n_lines", "long"), ("n_removed", "long"), ("kept", "string"))}).schema)


def run_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document lie in blocks that an earlier document holds, and a digest of the rest."""
    left = without_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"), run_dir(spark, "lines"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
