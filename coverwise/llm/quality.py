"""Quality of a text, from a linear-chain conditional random field over its lines.

Every line is good or bad. What counts is how it looks (length, word length, shares of
capitals, digits and symbols, repeated words and characters), how its neighbours look, and whether
they are good. The document's quality is the mean probability of its lines to be good,
weighted by their length.

The field has two states, so the odds of a line against its state follow from the odds
of the line before by one formula; forward and backward passes work on these log odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.text import sliced, text_bytes
from coverwise.sources.tables import read_table

# Labelled documents that the field is fitted on, at most.
TRAINING_DOCUMENTS = 6_000
STEPS = 300
PENALTY = 1e-5
# A text is rejected below this score.
MIN_QUALITY = 0.3
# Log odds that a neighbouring line is in the same state are held below this, so that no line decides for all.
MAX_TIE = 1.5

_KINDS = np.full(256, 5, np.uint8)  # 0 lower case, 1 capital, 2 digit, 3 white space, 4 sentence mark, 5 other symbol, 6 not ASCII
for _kind, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), (9, 11, 12, 13, 32), b".,;:'\"?!-()"]):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 6
N_LOOKS = 10


def line_looks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers that describe each line, the length of each line in bytes, and the lines of each text (one at least)."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    per_text = np.fromiter((t.count(b"\n") + 1 for t in texts), np.int64, len(texts))
    kinds = _KINDS[data]
    kinds[ends] = 3
    total = lambda marks: np.add.reduceat(marks, starts, dtype=np.int32).astype(np.float64)
    size = (ends - starts).astype(np.float64)
    shares = [total(kinds == k) / np.maximum(size, 1) for k in (1, 2, 4, 5, 6)]
    words = total((kinds != 3) & (np.concatenate([[3], kinds[:-1]]) == 3))
    doubled = total((data == np.concatenate([[0], data[:-1]])) & (kinds > 3)) / np.maximum(size, 1)
    split = [line.split() for text in texts for line in text.split(b"\n")]
    repeated = [1 - len(set(w)) / len(w) if w else 0.0 for w in split]
    looks = [np.log1p(size) / 5, *shares, np.minimum(size / np.maximum(words, 1), 30) / 10, doubled, repeated, size == 0]
    return np.column_stack(looks), size, per_text


def with_neighbours(looks: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """The looks of each line, of the line before and of the line after it in the same text, and a constant."""
    first = np.cumsum(per_text) - per_text
    before, after = np.roll(looks, 1, axis=0), np.roll(looks, -1, axis=0)
    before[first], after[first + per_text - 1] = 0, 0
    return np.column_stack([looks, before, after, np.ones(len(looks))])


def _passed(odds: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Log odds of the next line's state that follow from the log odds of this one."""
    return np.logaddexp(ties[0, 1], ties[1, 1] + odds) - np.logaddexp(ties[0, 0], ties[1, 0] + odds)


def marginals(odds: np.ndarray, per_text: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of every line to be good given its whole text, and their forward and backward parts.

    All texts advance together, one line per step.
    """
    forward, backward = odds.copy(), np.zeros(len(odds))
    order = np.argsort(-per_text, kind="stable")
    first, size = (np.cumsum(per_text) - per_text)[order], per_text[order]
    longest = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(longest), side="left")  # texts with more lines than the step's number
    for step in range(1, longest):
        at = first[: active[step]] + step
        forward[at] += _passed(forward[at - 1], ties)
    for step in range(longest - 2, -1, -1):
        at = first[: active[step + 1]] + step
        backward[at] = _passed(odds[at + 1] + backward[at + 1], ties.T)
    return forward + backward, forward, backward


def fit_field(lines: np.ndarray, per_text: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the looks and ties between neighbouring states, by gradient ascent on the likelihood.

    All lines of a text carry its label. Both labels and all texts weigh the same.
    """
    weights, ties = np.zeros(lines.shape[1]), np.zeros((2, 2))
    label = np.repeat(good, per_text)
    balance = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1)) / per_text
    share = np.repeat(balance, per_text)
    linked = np.ones(len(lines), bool)
    linked[np.cumsum(per_text) - 1] = False  # the last line of a text has no next one
    here = np.flatnonzero(linked)
    moment, spread = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for step in range(1, STEPS + 1):
        odds = lines @ weights
        whole, forward, backward = marginals(odds, per_text, ties)
        up = lines.T @ (share * (label - 1 / (1 + np.exp(-whole)))) - PENALTY * weights
        states = np.array([[ties[i, j] + i * forward[here] + j * (odds + backward)[here + 1] for j in (0, 1)] for i in (0, 1)])
        states = np.exp(states - states.max(axis=(0, 1)))
        states /= states.sum(axis=(0, 1))
        observed = np.array([[(~label[here]), np.zeros(len(here))], [np.zeros(len(here)), label[here]]])
        change = np.concatenate([up, ((observed - states) @ share[here]).ravel() - PENALTY * ties.ravel()])
        moment, spread = 0.9 * moment + 0.1 * change, 0.99 * spread + 0.01 * change**2
        change = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights = weights + change[:-4]
        ties = np.clip(ties + change[-4:].reshape(2, 2), -MAX_TIE / 2, MAX_TIE / 2)
    return weights, ties


def text_quality(texts: list[bytes], weights: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Mean probability of a text's lines to be good, weighted by length."""
    if not texts:
        return np.empty(0)
    looks, size, per_text = line_looks(texts)
    whole = marginals(with_neighbours(looks, per_text) @ weights, per_text, ties)[0]
    first = np.cumsum(per_text) - per_text
    size = size + 1e-3  # empty lines count only where there is nothing else
    return np.add.reduceat(size / (1 + np.exp(-np.clip(whole, -50, 50))), first) / np.add.reduceat(size, first)


def train_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field on documents with a ``quality`` of 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    It takes ``TRAINING_DOCUMENTS`` of them at most, half of each label, chosen by a hash
    of ``doc_id``, and all lines of each. With no labelled document, every text scores 0.5.
    """
    usable = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    half = TRAINING_DOCUMENTS // 2
    chosen = [usable.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(half) for q in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            looks, _, per_text = line_looks(text_bytes(batch.column("text")))
            ends = np.cumsum(per_text)
            rows = [looks[e - n : e].astype(np.float32).tobytes() for e, n in zip(ends, per_text, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())], names=["quality", "looks"])

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", F.col("quality").cast("int").alias("quality")).mapInArrow(describe, "quality int, looks binary").toPandas()
    if not len(rows):
        return np.zeros(3 * N_LOOKS + 1), np.zeros((2, 2))
    looks = [np.frombuffer(r, np.float32).reshape(-1, N_LOOKS) for r in rows["looks"]]
    per_text = np.array([len(x) for x in looks])
    return fit_field(with_neighbours(np.concatenate(looks).astype(np.float64), per_text), per_text, rows["quality"].to_numpy() == 1)


def scored(docs: DataFrame, field: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Add ``score`` to ``docs``: the quality of each whole text, from 0 to 1. A null text counts as one empty line."""
    base = docs.drop("score")
    names = [*base.columns, "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text_quality(text_bytes(batch.column("text")), *field))], names=names)

    return base.mapInArrow(score, base.withColumn("score", F.lit(0.0)).schema)


def accepted(docs: DataFrame, field: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The documents whose score is high enough, unchanged."""
    rated = docs.withColumn("_doc", F.struct(*docs.columns)).select("_doc", "text") if "score" in docs.columns else docs
    kept = scored(rated, field).where(F.col("score") >= MIN_QUALITY)
    return kept.select("_doc.*") if "score" in docs.columns else kept.drop("score")


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    field = train_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    found = scored(docs, field)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))
