"""Benchmark passages inside documents, found with the Wu-Manber search for many patterns.

A pattern is a window of consecutive words of a benchmark item. The search reads a
document from left to right and looks at the last two words of the span where a pattern
could lie. A shift table tells how far to move on when no pattern can end there; when
one may, the patterns with those last two words are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.text import sliced, text_bytes
from coverwise.sources.tables import read_table

WINDOW_WORDS = 10
# Benchmark text searched for in one pass over the documents. A larger benchmark takes more passes.
MAX_PATTERN_BYTES = 32 << 20

# Letters a-z and digits are words together with all bytes of non-ASCII characters; the rest separates.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


class PatternSearch:
    """Wu-Manber tables for patterns that all have the same number of words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length = length = len(next(iter(patterns)))
        self.block = min(2, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for words, items in patterns.items():
            for at in range(self.farthest):
                block = words[at : at + self.block]
                self.shift[block] = min(self.shift.get(block, self.farthest), self.farthest - 1 - at)
            self.buckets[words[-self.block :]][words] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start of each occurrence, and the items that hold the pattern."""
        shift, farthest, block, length = self.shift.get, self.farthest, self.block, self.length
        at, last = length - block, len(words) - block
        while at <= last:
            suffix = tuple(words[at : at + block])
            move = shift(suffix, farthest)
            if not move:
                start = at + block - length
                items = self.buckets[suffix].get(tuple(words[start : start + length]))
                if items:
                    yield start, items
                move = 1
            at += move


def pattern_searches(items: Iterable[tuple[str, bytes]], window: int = WINDOW_WORDS) -> list[PatternSearch]:
    """Searches for every window of the items; an item shorter than a window is one pattern of its own length."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = plain_words(text)
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[at : at + length])].add(item)
    return [PatternSearch(patterns) for patterns in by_length.values()]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add to each document how much of it comes from ``benchmark`` (``item_id``, ``text``).

    ``n_words``   words of the text (none if it is null)
    ``n_hit``     words that lie inside an occurrence of a benchmark window
    ``items``     sorted ids (as text) of the items with an occurring window

    Repeated item ids count once; an item without an id or text takes no part. Columns of
    ``docs`` with these names are replaced.
    """
    known = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), F.col("text"))
    n_bytes = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = n_bytes // MAX_PATTERN_BYTES + 1
    out = docs.drop("n_words", "n_hit", "items").withColumns({"n_words": F.lit(0).cast("long"), "_hit": F.lit(b""), "items": F.array().cast("array<string>")})
    for k in range(passes):
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toPandas()
        searches = docs.sparkSession.sparkContext.broadcast(pattern_searches((i, t.encode()) for i, t in zip(part["item_id"], part["text"], strict=True)))
        out = out.mapInArrow(_marker(searches), out.schema)
    return out.withColumn("n_hit", F.length(F.translate(F.decode("_hit", "UTF-8"), "0", "")).cast("long")).drop("_hit")


def _marker(searches):
    """Marks words (one digit each) and items found by ``searches`` on top of what earlier passes marked."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            n_words, hits, items = [], [], []
            for text, before, found in zip(text_bytes(batch.column("text")), batch.column("_hit").to_pylist(), batch.column("items").to_pylist(), strict=True):
                words = plain_words(text)
                marks = np.frombuffer(before, np.uint8).copy() if before else None
                for search in searches.value:
                    for start, names in search.find(words):
                        marks = np.full(len(words), ord("0"), np.uint8) if marks is None else marks
                        marks[start : start + search.length] = ord("1")
                        found = sorted({*found, *names})
                n_words.append(len(words))
                hits.append(b"" if marks is None else marks.tobytes())
                items.append(found)
            new = {"n_words": pa.array(n_words, pa.int64()), "_hit": pa.array(hits, pa.binary()), "items": pa.array(items, pa.list_(pa.string()))}
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names], names=names)

    return mark


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged."""
    return benchmark_hits(docs, benchmark).where("n_hit = 0").select(*docs.columns)


def run_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of how many items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
