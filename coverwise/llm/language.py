"""The language of a text, by character language models with interpolated Kneser-Ney smoothing.

One model per language gives the probability of each character after the four before it
in its word. A text goes to the language with the lowest cross-entropy per character.
The models are tables of exact counts, and the smoothing is done by joins, for the
sequences that occur in the texts. No model has to fit into one process.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.text import mixed, sliced
from coverwise.session import run_dir, stored
from coverwise.sources.tables import read_table

ORDER = 5
# Unicode has so many characters; before anything is known, each is as likely as the others.
CHARACTERS = 0x110000
UNKNOWN = "und"
# Share of learnt texts that each language's limit on cross-entropy accepts.
ACCEPTED = 0.999
MAX_REMEMBERED = 500_000
# Up to this size the bits of all sequences go to every executor; larger ones are joined with chunks of the texts.
MAX_SHARED_BYTES = 64 << 20
CHUNK_BYTES = 8 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``ORDER`` characters that end at each character of each word or just after it.

    Returns the hash of each run, how many each word has, and the characters of each run.
    No word holds a space, so spaces stand for what is outside it.
    """
    pad = " " * (ORDER - 1)
    codes = np.frombuffer((pad + pad.join(f"{w} " for w in words)).encode("utf-32-le"), np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
    hashes = np.zeros(len(windows), np.uint64)
    for k in range(ORDER):
        hashes = hashes * _ODD + codes[k : k + len(windows)]
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(sizes + ORDER - 1) - (sizes + ORDER - 1)
    at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return mixed(hashes[at]), sizes, windows[at]


def sequence_counts(docs: DataFrame) -> DataFrame:
    """How often each character sequence occurs in the texts of each ``lang``, null included: ``lang``, ``sequence``, ``hash``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", CHUNK_BYTES):
            words: dict[str | None, Counter] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words.setdefault(lang, Counter()).update(text.lower().split())
            for lang, counted in words.items():
                if counted:
                    found, sizes, characters = _sequences(list(counted))
                    found, first, where = np.unique(found, return_index=True, return_inverse=True)
                    n = np.bincount(where, np.repeat(list(counted.values()), sizes)).astype(np.int64)
                    text = characters[first].tobytes().decode("utf-32-le")
                    sequences = [text[k : k + ORDER] for k in range(0, len(text), ORDER)]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(sequences), pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "sequence", "hash", "n"])

    counted = docs.where("text is not null").select("lang", "text").mapInArrow(count, "lang string, sequence string, hash long, n long")
    return counted.groupBy("lang", "sequence", "hash").agg(F.sum("n").alias("n"))


def sequence_bits(counts: DataFrame, folder: str) -> DataFrame:
    """Bits that each language's model needs for the last character of each sequence: ``hash``, ``bits`` (languages by name).

    ``counts`` is that of :func:`sequence_counts`; rows without a language are not learnt from.
    Orders below the highest count in how many contexts a sequence occurs, not how often.
    """
    level, levels = counts.where("lang is not null").select("lang", "sequence", "n"), {}
    for order in range(ORDER, 0, -1):
        levels[order] = stored(level, f"{folder}/order{order}")
        level = levels[order].groupBy("lang", F.substring("sequence", 2, ORDER).alias("sequence")).agg(F.count("*").alias("n"))
    languages = F.broadcast(levels[1].select("lang").distinct())  # one row per language
    known = languages.select("lang", F.lit("").alias("shorter"), F.lit(1 / CHARACTERS).alias("p"))
    for order in range(1, ORDER + 1):
        level, context = levels[order], F.substring("sequence", 1, order - 1).alias("context")
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discount = level.groupBy("lang").agg(F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5).alias("less"))
        contexts = level.groupBy("lang", context).agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).join(F.broadcast(discount), "lang")
        wanted = counts.select(F.substring("sequence", ORDER - order + 1, order).alias("sequence")).distinct().crossJoin(languages)
        wanted = wanted.select("lang", "sequence", context, F.substring("sequence", 2, ORDER).alias("shorter"))
        found = wanted.join(known, ["lang", "shorter"]).join(contexts, ["lang", "context"], "left").join(level, ["lang", "sequence"], "left")
        smoothed = (F.greatest(F.coalesce("n", F.lit(0)) - F.col("less"), F.lit(0.0)) + F.col("less") * F.col("kinds") * F.col("p")) / F.col("total")
        known = stored(found.select("lang", F.col("sequence").alias("shorter"), F.coalesce(smoothed, "p").alias("p")), f"{folder}/smoothed{order}")
    bits = known.groupBy(F.col("shorter").alias("sequence")).agg(F.sort_array(F.collect_list(F.struct("lang", (-F.log2("p")).alias("bits")))).getField("bits").alias("bits"))
    return counts.select("sequence", "hash").distinct().join(bits, "sequence").select("hash", "bits")


class SequenceBits:
    """Scores texts by the ``hash`` and ``bits`` of all their sequences, as :func:`sequence_bits` gives them."""

    def __init__(self, languages: list[str], table: pa.Table):
        hashes = table.column("hash").to_numpy().view(np.uint64)
        self.languages = languages
        self.hashes, first = np.unique(hashes, return_index=True)
        self.bits = table.column("bits").combine_chunks().flatten().to_numpy().reshape(len(hashes), len(languages))[first] if len(hashes) else np.empty((0, len(languages)))
        self.words: dict[str, np.ndarray] = {}

    def learn(self, words: list[str]) -> None:
        """Remember the bits and length of each word."""
        hashes, sizes, _ = _sequences(words)
        bits = self.bits[np.searchsorted(self.hashes, hashes)]
        summed = np.add.reduceat(bits, np.cumsum(sizes) - sizes)
        self.words.update(zip(words, np.column_stack([summed, sizes]), strict=True))

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Bits per character of each text under each language, and in the last column its characters."""
        out = np.zeros((len(texts), len(self.languages) + 1))
        if len(self.words) > MAX_REMEMBERED:
            self.words.clear()
        counted = [Counter(t.lower().split()) if t else {} for t in texts]
        new = list(set().union(*counted).difference(self.words))
        for at in range(0, len(new), 50_000):
            self.learn(new[at : at + 50_000])
        for row, words in enumerate(counted):
            if words:
                out[row] = np.fromiter(words.values(), float, len(words)) @ np.array([*map(self.words.__getitem__, words)])
        out[:, :-1] /= np.maximum(out[:, -1:], 1)
        return out

    def predicted(self, batch: pa.RecordBatch) -> list[pa.Array]:
        """``lang_pred``, ``score`` and ``entropy`` of each ``text``."""
        texts = batch.column("text").to_pylist()
        names, scores, best = [None] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        if self.languages:
            found = self.entropies(texts)
            bits, size = found[:, :-1], found[:, -1:]
            best = bits.min(axis=1)
            scores = 1 / np.exp2(-(bits - best[:, None]) * np.minimum(size, 20)).sum(axis=1)
            names = [self.languages[k] for k in bits.argmin(axis=1)]
        sure = [bool(self.languages and t and any(map(str.isalpha, t))) for t in texts]
        return [pa.array([n if s else UNKNOWN for n, s in zip(names, sure, strict=True)], pa.string()), pa.array(np.where(sure, scores, 0.0)), pa.array(np.where(sure, best, 0.0))]


def _in_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of a ``chunk`` of about ``CHUNK_BYTES`` of text."""
    names = [*docs.columns, "chunk"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for k, batch in enumerate(sliced(batches, "text", CHUNK_BYTES)):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(batch.num_rows, task + k))], names=names)

    return docs.mapInArrow(number, docs.withColumn("chunk", F.lit(0).cast("long")).schema)


def _chunk_sequences(chunks: DataFrame) -> DataFrame:
    """The sequences that occur in each chunk: ``chunk``, ``hash``."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", CHUNK_BYTES):
            words: dict[int, set] = {}
            for chunk, text in zip(batch.column("chunk").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words.setdefault(chunk, set()).update((text or "").lower().split())
            for chunk, found in words.items():
                if found:
                    found = np.unique(_sequences(list(found))[0])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), chunk)), pa.array(found.view(np.int64))], names=["chunk", "hash"])

    return chunks.select("chunk", "text").mapInArrow(hashes, "chunk long, hash long")


def identified(docs: DataFrame, languages: list[str], bits: DataFrame, folder: str) -> DataFrame:
    """The language of each text in place of the text: ``lang_pred``, ``score``, ``entropy`` (bits per character).

    ``bits`` has every sequence of the texts (see :func:`sequence_bits`). ``score`` is the
    share of the best language when likelihoods of up to 20 characters are compared. A null
    text, or one without a letter, is ``und`` with score 0; so is every text if nothing was
    learnt. Equally good languages: the first by name.
    """
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "entropy")]
    names = [*kept, "lang_pred", "score", "entropy"]
    schema = docs.select(*kept).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "entropy": F.lit(0.0)}).schema
    if bits.count() * 8 * (len(languages) + 1) <= MAX_SHARED_BYTES:
        shared = docs.sparkSession.sparkContext.broadcast(SequenceBits(languages, bits.toArrow()))

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches, "text"):
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *shared.value.predicted(batch)], names=names)

        return docs.select(*kept, "text").mapInArrow(predict, schema)

    def predict_chunk(texts: pa.Table, found: pa.Table) -> pa.Table:
        known = SequenceBits(languages, found)
        done = [pa.RecordBatch.from_arrays([*(b.column(c) for c in kept), *known.predicted(b)], names=names) for b in sliced(texts.to_batches(), "text")]
        return pa.Table.from_batches(done)

    chunks = stored(_in_chunks(docs.select(*kept, "text")), f"{folder}/chunks")
    found = _chunk_sequences(chunks).join(bits, "hash")
    return chunks.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(predict_chunk, schema)


def identify_languages(docs: DataFrame, learn: Column, folder: str) -> DataFrame:
    """Learn from the rows where ``learn`` holds and ``lang`` is known, and predict for all (see :func:`identified`).

    Adds ``accepted``: whether the text is no stranger to its language than all but one in
    a thousand of the texts learnt from. Returns no text.
    """
    docs = docs.select("doc_id", "text", F.when(learn, F.col("lang")).alias("_lang"), learn.alias("learnt"))
    counts = stored(sequence_counts(docs.select("text", F.col("_lang").alias("lang"))), f"{folder}/sequences")
    languages = sorted(r["lang"] for r in counts.where("lang is not null").select("lang").distinct().collect())
    bits = stored(sequence_bits(counts, folder), f"{folder}/bits")
    found = stored(identified(docs, languages, bits, folder), f"{folder}/predicted")
    limits = found.where("_lang = lang_pred").groupBy("lang_pred").agg(F.percentile_approx("entropy", ACCEPTED, 10_000).alias("limit"))
    # One row per language.
    return found.join(F.broadcast(limits), "lang_pred", "left").withColumn("accepted", F.coalesce(F.col("entropy") <= F.col("limit"), F.lit(False))).drop("_lang", "limit")


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the documents and their given languages."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, F.coalesce(~held_out, F.lit(False)), run_dir(spark, "languages"))
    return found.select("doc_id", (~F.col("learnt")).alias("held_out"), "lang_pred", "score", "entropy", "accepted")
