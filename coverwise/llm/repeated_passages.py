"""Long passages that an earlier document already holds, found through difference-cover anchors.

Comparing every window of every document would need one row per word. Instead, short
windows (anchors) are hashed only at positions whose remainder modulo ``PERIOD`` is in
``COVER``. The cover is chosen so that, wherever two copies of a passage start, some
offset below the period brings both to a position in the cover. So two equal windows of
``window`` words always share an anchor of ``window - PERIOD + 1`` words. Only around
anchors that several documents hold are the matches extended to whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.text import sliced, text_bytes, window_hashes, word_hashes
from coverwise.operators.broadcast import broadcast_if_small
from coverwise.session import run_dir, stored
from coverwise.sources.tables import read_table

WINDOW_WORDS = 50
PERIOD = 31
# Every remainder modulo 31 is a difference of two of these.
COVER = (1, 5, 11, 24, 25, 27)
MAX_LIST_BYTES = 64 << 20


def _positions(docs: DataFrame, hashes_of, extra: list[str]) -> DataFrame:
    """One row (``doc_id``, ``at``, ``hash``) per position that ``hashes_of(words, *extra values)`` returns."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_hashes()
        for batch in sliced(batches, "text"):
            more = [batch.column(c).to_pylist() for c in extra]
            found = [hashes_of(known.of(t.split()), *values) for t, *values in zip(text_bytes(batch.column("text")), *more, strict=True)]
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, [len(at) for at, _ in found])), pa.array(np.concatenate([at for at, _ in found]).astype(np.int32)), pa.array(np.concatenate([h for _, h in found]).view(np.int64))],
                names=["doc_id", "at", "hash"],
            )

    return docs.select("doc_id", "text", *extra).mapInArrow(emit, "doc_id long, at int, hash long")


def repeated_words(docs: DataFrame, folder: str, window: int = WINDOW_WORDS) -> DataFrame:
    """The starts of windows in each document that also start in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``starts`` (array of word positions) for the documents that have
    any. A document whose whole text an earlier one has is listed with null ``starts``:
    all of its windows are repeated. Words are what white space separates. Null texts
    and ids take no part; rows with the same id count as one document, so nothing is
    repeated between them. ``folder`` takes intermediate tables.
    """
    anchor = window - PERIOD + 1
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")

    # Later copies of a whole text need no search, and are no source of windows that the first copy lacks.
    digest = texts.select("doc_id", F.md5("text").alias("digest"))
    first = digest.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = stored(digest.join(first, "digest").where("doc_id > first").select("doc_id").distinct(), f"{folder}/copies")
    distinct = texts.join(broadcast_if_small(copies, 16, MAX_LIST_BYTES), "doc_id", "left_anti")

    def at_cover(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = window_hashes(words, anchor)
        at = np.flatnonzero(np.isin(np.arange(len(hashes)) % PERIOD, COVER)) if len(words) >= window else np.empty(0, np.int64)
        return at, hashes[at]

    anchors = stored(_positions(distinct, at_cover, []), f"{folder}/anchors")
    shared = anchors.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    # Around an anchor, windows are to be judged in later documents and are evidence in earlier ones.
    around = anchors.join(shared, "hash").groupBy("doc_id").agg(F.collect_list("at").alias("anchors"))
    around = stored(around, f"{folder}/around")

    def extended(words: np.ndarray, anchors: list[int]) -> tuple[np.ndarray, np.ndarray]:
        hashes = window_hashes(words, window)
        edges = np.zeros(len(words) + PERIOD + 1, np.int64)
        np.add.at(edges, np.maximum(np.asarray(anchors) - PERIOD + 1, 0), 1)
        np.add.at(edges, np.asarray(anchors) + 1, -1)
        at = np.flatnonzero(np.cumsum(edges)[: len(hashes)])
        return at, hashes[at]

    n_bytes = around.agg(F.sum(F.size("anchors") * 4 + 40)).first()[0] or 0
    small = n_bytes <= MAX_LIST_BYTES
    windows = stored(_positions(distinct.join(F.broadcast(around) if small else around, "doc_id"), extended, ["anchors"]), f"{folder}/windows")
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = windows.join(earliest, "hash").where("doc_id > first")
    starts = later.groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("starts"))
    return starts.unionByName(copies.withColumn("starts", F.lit(None).cast("array<int>")))


def without_repeated(docs: DataFrame, folder: str, window: int = WINDOW_WORDS) -> DataFrame:
    """Every document with its words outside repeated windows: adds ``n_words``, ``n_removed``, ``kept`` (text).

    See :func:`repeated_words` for what is repeated. Kept words are joined by one space;
    a null text has no words. Columns of ``docs`` with the new names are replaced.
    """
    repeated = stored(repeated_words(docs, folder, window), f"{folder}/repeated")
    n_bytes = repeated.agg(F.sum(F.coalesce(F.size("starts"), F.lit(0)) * 4 + 40)).first()[0] or 0
    flagged = repeated.select(F.col("doc_id").alias("_id"), F.struct("starts").alias("_found"))
    base = docs.drop("n_words", "n_removed", "kept")
    joined = base.join(F.broadcast(flagged) if n_bytes <= MAX_LIST_BYTES else flagged, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    kept = base.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            n_words, n_removed, left = [], [], []
            for text, found in zip(text_bytes(batch.column("text")), batch.column("_found").to_pylist(), strict=True):
                words = text.split()
                n_words.append(len(words))
                if found and found["starts"] is None:
                    words = [] if len(words) >= window else words
                elif found:
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[found["starts"]] += 1
                    edges[np.asarray(found["starts"]) + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                n_removed.append(n_words[-1] - len(words))
                left.append(b" ".join(words))
            new = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], names=[*kept, "n_words", "n_removed", "kept"])

    schema = base.withColumns({"n_words": F.lit(None).cast("long"), "n_removed": F.lit(None).cast("long"), "kept": F.lit(None).cast("string")}).schema
    return joined.mapInArrow(cut, schema)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 50 words that an earlier document holds, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = without_repeated(docs, run_dir(spark, "passages"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
