"""Toxicity of a text, from a linear classifier over character n-grams.

A text is described by the n-grams inside its distinct words (with a space at both ends),
so a single insult in a long text shows as clearly as in a short one, and spellings that
share most of their characters count as similar. Each n-gram is scaled by its naive Bayes
log-count ratio: the logarithm of how much more often toxic texts hold it than others do.
A logistic regression over the scaled n-grams then decides. N-grams are hashed into
``BUCKETS`` slots, so the model has a fixed size.

Because the classifier is linear, a word's n-grams add up to one number. Workers remember
it, and a text costs one lookup per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.text import sliced
from coverwise.sources.tables import read_table

LENGTHS = (3, 4, 5)
BUCKETS = 1 << 18
# Labelled documents that the classifier is fitted on, at most.
TRAINING_DOCUMENTS = 4_000
# N-grams that fewer of these documents hold say nothing reliable and count nothing.
MIN_HOLDERS = 3
STEPS = 40
PENALTY = 1e-3
# Weight of all toxic documents together against that of the others. Some labels are wrong, so toxic is not the first guess.
TOXIC_SHARE = 0.25
MIN_TOXICITY = 0.7
# Word scores remembered per Python worker.
MAX_REMEMBERED_WORDS = 300_000


class ToxicityModel(NamedTuple):
    """``weights`` of the hashed n-grams, with the log-count ratios multiplied in, and a constant."""

    weights: np.ndarray
    constant: float


def distinct_words(text: str | None) -> list[str]:
    """Lower-cased words between white space, each once, in order of appearance."""
    return list(dict.fromkeys(text.lower().split())) if text else []


def word_ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram in ``words`` and the index of the word it lies in."""
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))  # letters of the word from here on
    buckets, owners = [], []
    rolling = np.zeros(len(letters), np.uint64)
    for n in range(1, LENGTHS[-1] + 1):
        rolling = rolling[: len(letters) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + letters[n - 1 :] + np.uint64(n)
        if n in LENGTHS:
            inside = left[: len(rolling)] >= n
            mixed = rolling[inside]
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            buckets.append((mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64))
            owners.append(owner[: len(rolling)][inside])
    return np.concatenate(buckets), np.concatenate(owners)


class WordScores(dict):
    """Remembers the sum of the weights of each word's n-grams."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def of(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each text to be toxic."""
        if len(self) > MAX_REMEMBERED_WORDS:
            self.clear()
        held = [set(text.lower().split()) if text else () for text in texts]
        new = list(set().union(*held).difference(self))
        buckets, owners = word_ngrams(new)
        self.update(zip(new, np.bincount(owners, self.model.weights[buckets], len(new)).tolist(), strict=True))
        odds = np.array([sum(sorted(map(self.__getitem__, words))) for words in held]) + self.model.constant
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def log_count_ratios(buckets: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Per bucket, the log ratio of its share among toxic texts and among others; 0 for rare ones."""
    holders = np.zeros((2, BUCKETS))
    for held, label in zip(buckets, toxic, strict=True):
        holders[int(label), held] += 1
    known = holders.sum(axis=0) >= MIN_HOLDERS
    shares = (holders + 1) / (holders + 1).sum(axis=1, keepdims=True)
    return np.where(known, np.log(shares[1] / shares[0]), 0)


def fit_regression(buckets: list[np.ndarray], counts: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """Logistic regression on the counts of each text's distinct buckets, scaled by their log-count ratios."""
    ratios = log_count_ratios(buckets, toxic)
    scaled = [(ratios[held] * n).astype(np.float32) for held, n in zip(buckets, counts, strict=True)]
    share = np.where(toxic, TOXIC_SHARE / toxic.sum(), (1 - TOXIC_SHARE) / (~toxic).sum())
    weights, moment, spread = np.zeros((3, BUCKETS + 1))
    weights[-1] = np.log(TOXIC_SHARE / (1 - TOXIC_SHARE))
    for step in range(1, STEPS + 1):
        up = -PENALTY * weights
        up[-1] = 0
        for held, values, label, weight in zip(buckets, scaled, toxic, share, strict=True):
            odds = values @ weights[held] + weights[-1]
            error = weight * (label - 1 / (1 + np.exp(-np.clip(odds, -50, 50))))
            up[held] += error * values
            up[-1] += error
        moment, spread = 0.9 * moment + 0.1 * up, 0.99 * spread + 0.01 * up**2
        weights = weights + 0.02 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return ToxicityModel(weights[:-1] * ratios, float(weights[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from documents that have a ``toxic`` of 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    It takes ``TRAINING_DOCUMENTS`` of them at most, half of each label, chosen by a hash of
    ``doc_id``, and the whole text of each. A document labelled both ways counts once for
    each. Without documents of both labels every text scores 0.5.
    """
    usable = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    half = TRAINING_DOCUMENTS // 2
    chosen = [usable.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(half) for t in (0, 1)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found = [np.unique(word_ngrams(distinct_words(t))[0], return_counts=True) for t in batch.column("text").to_pylist()]
            arrays = [pa.array([x[k].astype(np.int32).tobytes() for x in found], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *arrays], names=["toxic", "buckets", "counts"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("toxic", "text")
    rows = texts.mapInArrow(describe, "toxic int, buckets binary, counts binary").toPandas()
    toxic = rows["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(BUCKETS), 0.0)
    return fit_regression(*([np.frombuffer(x, np.int32) for x in rows[c]] for c in ("buckets", "counts")), toxic)


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``: the probability of its whole text to be toxic.

    A null text counts as empty. Rows keep their number, repeated ids included; other
    columns are not looked at.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model)
        for batch in sliced(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(known.of(batch.column("text").to_pylist()), pa.float64())], names=["doc_id", "score"])

    chosen = docs.select("doc_id", "text")
    return chosen.mapInArrow(score, chosen.select("doc_id", F.lit(0.0).alias("score")).schema)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    found = toxicity(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= MIN_TOXICITY).cast("int").alias("predicted"))
