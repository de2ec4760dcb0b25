"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
equal) that no neighbouring word extends. Runs are found by internal pattern matching: the
words are cut into blocks of 8, 16, 32 ... words, and each block asks where it occurs again
in the window next to it. A run of at least three periods holds a whole block of at most
``q`` words together with that block's next copy, so the distance to a copy is the period.
Several copies in one window form an arithmetic progression; then the period follows from
where the shorter repetition behind the progression begins and ends.

"Where does this block occur next?" is a range successor query: in the suffix array, a
block's occurrences are neighbours, and a wavelet tree over the array finds the smallest
position after a given one. Many texts share one suffix array, with a separator that occurs
nowhere else after each, so all queries of a level are answered at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.llm.text import sliced, text_bytes

MIN_WORDS = 24
MIN_PERIODS = 3
# Blocks of 2**3 words are the smallest: runs of MIN_WORDS words with a period below 8 hold one and its next copy.
FIRST_LEVEL = 3
BATCH_BYTES = 2 << 20

RUNS_SCHEMA = "array<struct<start:long,length:long,period:long>>"


class SuffixArray:
    """Positions of a text ordered by the words that follow, as far as any text repeats itself.

    ``ranks[k]`` numbers the stretches of ``2**k`` words that begin at each position; equal
    stretches have equal numbers, namely the place of the first of them in ``order``.
    """

    def __init__(self, words: np.ndarray, owner: np.ndarray, longest: int):
        n = len(words)
        self.order = np.argsort(words, kind="stable")
        self.ranks = [self._numbered(np.arange(n), words[self.order], self.order, np.empty(n, np.int64))]
        while True:
            ranks, half = self.ranks[-1], 1 << (len(self.ranks) - 1)
            placed = ranks[self.order]
            same = placed[1:] == placed[:-1]
            repeats = same & (owner[self.order[1:]] == owner[self.order[:-1]])
            if len(self.ranks) > FIRST_LEVEL and (not repeats.any() or 2 * half > longest // MIN_PERIODS):
                return
            places = np.flatnonzero(np.append(same, False) | np.append(False, same))  # the rest is in order already
            tied = self.order[places]
            keys = ranks[tied] * n + ranks[tied + half]  # the text ends with a separator, which no equal stretches hold
            sort = np.argsort(keys, kind="stable")
            self.order[places] = tied[sort]
            self.ranks.append(self._numbered(places, keys[sort], tied[sort], ranks.copy()))

    @staticmethod
    def _numbered(places: np.ndarray, keys: np.ndarray, at: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        ranks[at] = np.repeat(places[first], np.diff(np.append(first, len(keys))))
        return ranks

    def matching(self, one: np.ndarray, two: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``one`` on equal those from ``two`` on, or, ``back``, how many before them do."""
        total = np.zeros(len(one), np.int64)
        n = len(self.order)
        for level in reversed(range(len(self.ranks))):
            size, ranks = 1 << level, self.ranks[level]
            while True:
                a, b = (one - total - size, two - total - size) if back else (one + total, two + total)
                inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < n)
                equal = inside & (ranks[np.where(inside, a, 0)] == ranks[np.where(inside, b, 0)])
                total += equal * size
                if level < len(self.ranks) - 1 or not equal.any():
                    break
        return total


class WaveletTree:
    """Answers, for many ranges of an array at once, how many values are below a limit and which is the k-th smallest."""

    def __init__(self, values: np.ndarray):
        self.n_bits = max(int(len(values)).bit_length(), 1)
        self.zeros = []  # per bit, zeros before each place
        for bit in reversed(range(self.n_bits)):
            ones = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32))
            values = np.concatenate([values[~ones], values[ones]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        total = np.zeros(len(low), np.int64)
        for bit, zeros in zip(reversed(range(self.n_bits)), self.zeros, strict=True):
            left, right, up = zeros[low], zeros[high], (limit >> bit & 1).astype(bool)
            total += np.where(up, right - left, 0)
            low, high = np.where(up, zeros[-1] + low - left, left), np.where(up, zeros[-1] + high - right, right)
        return total

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        value = np.zeros(len(low), np.int64)
        for zeros in self.zeros:
            left, right = zeros[low], zeros[high]
            up = k >= right - left
            k = np.where(up, k - (right - left), k)
            value = value * 2 + up
            low, high = np.where(up, zeros[-1] + low - left, left), np.where(up, zeros[-1] + high - right, right)
        return value


def candidate_periods(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Positions, and distances at which the words there are repeated, that cover every run."""
    tree, n = WaveletTree(suffixes.order), len(suffixes.order)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for level in range(FIRST_LEVEL, len(suffixes.ranks)):
        size, ranks = 1 << level, suffixes.ranks[level]
        at = np.arange(0, n, size)
        low = ranks[at]
        high = low + np.bincount(ranks, minlength=n)[low]
        at, low, high = (x[high > low + 1] for x in (at, low, high))
        if level == FIRST_LEVEL:  # periods shorter than the block: its first copy gives them
            before = tree.below(low, high, at + 1)
            some = before < high - low
            copy = tree.smallest(low[some], high[some], before[some])
            near = copy < at[some] + size
            found.append((at[some][near], (copy - at[some])[near]))
        limit = lambda position: np.minimum(position, n)
        first, last = tree.below(low, high, limit(at + size)), tree.below(low, high, limit(at + 2 * size)) - 1
        some = first <= last
        at, low, high, first, last = (x[some] for x in (at, low, high, first, last))
        copy, final = tree.smallest(low, high, first), tree.smallest(low, high, last)
        found += [(at, copy - at), (at, final - at)]
        many = last - first >= 2
        at, copy = at[many], copy[many]
        step = tree.smallest(low[many], high[many], first[many] + 1) - copy
        end = lambda position: position + suffixes.matching(position, position + step)
        start = lambda position: position - suffixes.matching(position, position + step, back=True)
        found += [(at, end(copy) - end(at)), (at, start(copy) - start(at))]
    at, period = (np.concatenate(x) for x in zip(*found, strict=True))
    usable = (period > 0) & (at + period < n)
    return at[usable], period[usable]


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Per text, its runs as rows (start, length, period) in the order of start, then period."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    number = defaultdict(count().__next__)
    ends = np.cumsum(sizes + 1)
    words = np.empty(int(ends[-1]) if len(texts) else 0, np.int64)
    is_word = np.ones(len(words), bool)
    is_word[ends - 1] = False
    words[is_word] = np.fromiter((number[w] for text in texts for w in text), np.int64, int(sizes.sum()))
    words[ends - 1] = len(number) + np.arange(len(texts))
    empty = [np.empty((0, 3), np.int64)] * len(texts)
    if not len(texts) or sizes.max() < MIN_WORDS:
        return empty
    suffixes = SuffixArray(words, np.repeat(np.arange(len(texts)), sizes + 1), int(sizes.max()))
    at, period = candidate_periods(suffixes)
    start = at - suffixes.matching(at, at + period, back=True)
    length = at + period + suffixes.matching(at, at + period) - start
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A stretch also has the multiples of its smallest period; that one comes first.
    first = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])) if len(start) else np.empty(0, bool)
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    runs = np.column_stack([start, length, period])[order]
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    runs[:, 0] -= (ends - sizes - 1)[owner]
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [runs[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words outside runs, and the first period of each run unless another run drops it."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each document (``doc_id``, ``text``) and its text without their repeats.

    Returns ``doc_id``, ``runs`` (``start``, ``length``, ``period`` in words, ordered by
    start, then period) of at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods, and
    ``collapsed``: the words that are left, joined by one space. Words are what white space
    separates, numbered from 0. A null or empty text has no words and no runs. Every row is
    judged alone, so repeated ids and rows stay. A text is held whole by the task that reads
    it; other columns are not looked at.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", BATCH_BYTES):
            texts = [t.split() for t in text_bytes(batch.column("text"))]
            found = find_runs(texts)
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            numbers = np.concatenate(found)
            runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c) for c in numbers.T], names=["start", "length", "period"]))
            left = pa.array([b" ".join(without_repeats(t, r)) for t, r in zip(texts, found, strict=True)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, left], names=["doc_id", "runs", "collapsed"])

    chosen = docs.select("doc_id", "text")
    schema = chosen.select("doc_id", F.lit(None).cast(RUNS_SCHEMA).alias("runs"), F.lit("").alias("collapsed")).schema
    return chosen.mapInArrow(find, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """One line about each document of :func:`periodic_runs`, to compare results or spot the worst texts.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of
    length over period, rounded down) of the run with the most periods, the earliest and
    then shortest-period one among equals, null without runs; ``runs_sha256`` of all runs as
    lines ``start,length,period``; ``collapsed_sha256`` of the text that is left.
    """
    most = F.reduce(
        "runs",
        F.lit(None).cast("struct<start:long,length:long,period:long>"),
        lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n")))
    best = found.select("doc_id", "runs", "collapsed", most.alias("best"))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
