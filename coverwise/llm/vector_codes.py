"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are learnt in rounds over all vectors: assign every part to its nearest entry,
then move each entry to the mean of its parts. Most parts keep their entry from round to
round, and a bound shows it without looking at the other entries. When a part is compared
with all entries, the distance to the second nearest is kept together with the number of
the round (its stamp). In a later round no other entry can be nearer than that distance less
the farthest that any of them has moved since. The codebooks of all rounds are kept, so this
is the true net way between then and now (the norm of the sum of the moves), not the sum of
all ways, which grows even when entries move to and fro. Only parts that the bound doesn't
settle are compared with all entries again.

Vectors are rounded down to multiples of 1/256 and all sums are whole numbers, so the result
does not depend on how Spark deals out the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.operators.broadcast import broadcast_if_small
from coverwise.session import run_dir, stored
from coverwise.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Components from here on (in size) are left out: their squared distances would not fit 64 bits.
MAX_COMPONENT = 1 << 20
BATCH_ROWS = 2_000
MAX_LABEL_BYTES = 64 << 20
# Rounding errors of the bounds stay far below this share of a distance.
SLACK = 1e-9


class Coded(NamedTuple):
    """``vectors`` (``vec_id``, ``label``, ``code`` as bytes, ``error``) and the ``codebooks`` [part, entry, component]."""

    vectors: DataFrame
    codebooks: np.ndarray


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``parts`` to each of ``entries``."""
    peak = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * float(peak) ** 2 * parts.shape[1] < 1 << 52:  # whole numbers of this size are exact as floats too
        a, b = parts.astype(np.float64), entries.astype(np.float64)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    apart = parts[:, None] - entries
    return (apart * apart).sum(axis=2)


def farthest_others(history: list[np.ndarray]) -> np.ndarray:
    """How far any entry but a given one has moved since each round's codebooks: [round, part, entry]."""
    moved = np.array([np.sqrt(((history[-1] - then).astype(np.float64) ** 2).sum(axis=2)) for then in history])
    if moved.shape[2] < 2:
        return np.zeros_like(moved)
    ranked = np.argsort(moved, axis=2)
    most, second = (np.take_along_axis(moved, ranked[:, :, [-k]], axis=2) for k in (1, 2))
    return np.where(np.arange(moved.shape[2]) == ranked[:, :, [-1]], second, most)


def reassigned(parts: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray, history: list[np.ndarray], moved: np.ndarray) -> np.ndarray:
    """Give each part its nearest entry and return the squared distances; changes ``codes``, ``bounds`` and ``stamps``.

    ``parts`` is [row, part, component], the others [row, part]. ``bounds`` are distances to
    the second nearest entry when they were taken; a negative one settles nothing.
    """
    books, errors = history[-1], np.empty(codes.shape, np.int64)
    for part in range(codes.shape[1]):
        apart = parts[:, part] - books[part][codes[:, part]]
        errors[:, part] = (apart * apart).sum(axis=1)
        nearest_other = bounds[:, part] - moved[stamps[:, part], part, codes[:, part]]
        open_rows = np.flatnonzero(np.sqrt(errors[:, part]) * (1 + SLACK) + SLACK >= nearest_other)
        if not len(open_rows):
            continue
        distances = squared_distances(parts[open_rows, part], books[part])
        best = distances.argmin(axis=1)  # the first of equals
        rows = np.arange(len(open_rows))
        errors[open_rows, part], codes[open_rows, part], stamps[open_rows, part] = distances[rows, best], best, len(history) - 1
        if distances.shape[1] > 1:
            distances[rows, best] = np.iinfo(np.int64).max
            bounds[open_rows, part] = np.sqrt(distances.min(axis=1))
    return errors


STATE_SCHEMA = "parts binary, codes binary, bounds binary, stamps binary, error long"


def _next_round(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """Every vector with its nearest entries in the latest codebooks of ``history``."""
    n_parts, _, width = history[-1].shape
    moved = farthest_others(history)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, BATCH_ROWS) for whole in batches for at in range(0, whole.num_rows, BATCH_ROWS)):
            unpack = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(batch.num_rows, n_parts, -1)
            codes, bounds, stamps = (unpack(c, k)[:, :, 0].copy() for c, k in (("codes", np.uint8), ("bounds", np.float64), ("stamps", np.uint8)))
            errors = reassigned(unpack("parts", np.int64), codes, bounds, stamps, history, moved)
            pack = lambda rows: pa.array([row.tobytes() for row in rows], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("parts"), pack(codes), pack(bounds), pack(stamps), pa.array(errors.sum(axis=1))],
                names=["vec_id", "label", "parts", "codes", "bounds", "stamps", "error"],
            )

    return state.mapInArrow(assign, state.schema)


def _moved_entries(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; unused entries stay."""
    n_parts, n_entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            parts = np.frombuffer(b"".join(batch.column("parts").to_pylist()), np.int64).reshape(-1, n_parts, width)
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, n_parts)
            for part in range(n_parts):
                np.add.at(sums[part, :, :width], codes[:, part], parts[:, part])
                sums[part, :, width] += np.bincount(codes[:, part], minlength=n_entries)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], names=["cell", "value"])

    cells = state.select("parts", "codes").mapInArrow(add, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    sums = np.zeros(n_parts * n_entries * (width + 1), np.int64)  # as large as the codebooks, whatever the table
    sums[cells["cell"]] = cells["value"]
    sums = sums.reshape(n_parts, n_entries, width + 1)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), books)


def compress(vectors: DataFrame, folder: str, n_parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS) -> Coded:
    """Learn codebooks from ``vectors`` (``vec_id``, ``embedding``, ``label``) and encode them.

    Codebooks start from the vectors with the smallest ids (equal ids in the order of their
    components; null ids last) and improve in ``rounds`` rounds. Ties go to the entry with
    the lower number. Vectors that are null, empty, or hold a null, non-finite or very large
    component (``MAX_COMPONENT``) take no part, nor do those of another length than the
    first one. A length that the parts don't divide is filled up with zeros. Without
    vectors there are no entries and no rows. ``folder`` takes one table per round, so a lost
    executor costs no earlier round. Other columns are not looked at.
    """
    whole = F.col("embedding").cast("array<double>")
    usable = (F.size(whole) > 0) & F.forall(whole, lambda x: F.coalesce(F.abs(x) < MAX_COMPONENT, F.lit(False)))
    kept = vectors.where(usable).select("vec_id", "label", whole.alias("embedding"))
    by_id = [F.col("vec_id").asc_nulls_last(), "embedding"]
    first = kept.orderBy(*by_id).select("embedding").first()
    if first is None:
        return Coded(kept.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((n_parts, 0, 0), np.int64))
    length = len(first[0])
    width = -(-length // n_parts)
    kept = kept.where(F.size("embedding") == length)
    first = kept.orderBy(*by_id).select("embedding").limit(n_entries).toPandas()["embedding"]

    def whole_parts(embeddings: np.ndarray) -> np.ndarray:
        out = np.zeros((len(embeddings), n_parts * width), np.int64)
        out[:, :length] = np.floor(SCALE * embeddings)
        return out

    history = [whole_parts(np.stack(first.to_list())).reshape(-1, n_parts, width).transpose(1, 0, 2)]

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_parts(batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
            same = lambda value: pa.array([value] * batch.num_rows, pa.binary())
            new = [pa.array([r.tobytes() for r in rows], pa.binary()), same(bytes(n_parts)), same(np.full(n_parts, -1.0).tobytes()), same(bytes(n_parts)), pa.array([0] * batch.num_rows, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *new], names=["vec_id", "label", "parts", "codes", "bounds", "stamps", "error"])

    empty = vectors.sparkSession.createDataFrame([], STATE_SCHEMA)
    names = {f.name: F.lit(None).cast(f.dataType) for f in empty.schema}
    schema = kept.select("vec_id", "label").withColumns(names).schema
    state = kept.mapInArrow(prepare, schema)
    for step in range(rounds + 1):
        state = stored(_next_round(state, history), f"{folder}/round-{step}")
        if step < rounds:
            history.append(_moved_entries(state, history[-1]))
    return Coded(state.select("vec_id", "label", F.col("codes").alias("code"), "error"), history[-1])


def label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: the errors of all vectors with the same label (null being one), added up."""
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(broadcast_if_small(totals, 32, MAX_LABEL_BYTES), F.col("label").eqNullSafe(F.col("_label")))
    return joined.drop("_label")


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors, their errors alone and by label, and a digest of the codebooks."""
    coded = compress(read_table(spark, folder, "embeddings"), run_dir(spark, "codes"))
    digest = hashlib.sha256(",".join(map(str, coded.codebooks.ravel().tolist())).encode()).hexdigest()
    return label_errors(coded.vectors).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
