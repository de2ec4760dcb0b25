"""Groups of near-duplicate documents, found with bottom-k sketches of one hash function.

A document's set is its distinct word shingles, hashed. Its sketch is the ``SKETCH``
smallest hashes. Two sets with a similarity of 0.8 share most of their sketches, so
documents are gathered in inverted lists of the retained values; only the rarest values
of a sketch need a list, because similar sketches cannot differ in all of them. The
similarity estimated from the union of two sketches drops unlikely pairs, and the full
sets decide.

Only groups are wanted, not every pair. Documents with equal sets count once. Each
document is first compared with the most typical member of its lists, then with a few
random members of other groups. A large group of copies thus costs a few comparisons
per member. What is still apart is compared with all others, first by parities: every
shingle flips one bit, so two documents differ in at least as many shingles as bits. That
rules out most members of a group that resemble each other a little too little, and no
similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverwise.llm.text import mixed, sliced, text_bytes, window_hashes, word_hashes
from coverwise.operators.broadcast import broadcast_if_small
from coverwise.operators.components import components
from coverwise.session import run_dir, stored
from coverwise.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
SKETCH = 32
# Sketches of sets with a similarity of just 0.8 show less than this in 1 of 10,000 cases.
MIN_SHARED = 0.375
MIN_ESTIMATE = 0.5
RANDOM_PARTNERS = 3
# Every value of a sketch sets one bit of so many 64-bit masks.
MASKS = [f"mask_{k}" for k in range(4)]
# Bits that the shingles of a set flip, in 64-bit numbers; sets of over 1,400 shingles or so need more to differ visibly.
PARITY_BITS = 1024
LISTED = ["id", "size", "kept", *MASKS]
MAX_LIST_BYTES = 64 << 20
# Full sets that are sent on or compared at a time, one at least.
BATCH_BYTES = 1 << 20


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a shorter text is one shingle."""
    words = word_hashes().of(text.lower().split())
    if 0 < len(words) < length:
        return mixed(window_hashes(words, len(words)) + np.uint64(len(words)))
    return np.unique(window_hashes(words, length))


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``PARITY_BITS`` bits for each set, as 64-bit numbers: whether an odd number of its hashes falls on the bit."""
    bits = np.zeros((len(sets), PARITY_BITS), np.uint8)
    for row, hashes in zip(bits, sets, strict=True):
        row[:] = np.bincount((hashes % np.uint64(PARITY_BITS)).view(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(bits, axis=1).view(np.int64)


def _sketches(docs: DataFrame, length: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            sets = [shingle_hashes(t, length) for t in text_bytes(batch.column("text"))]
            low = [s[:SKETCH] for s in sets]
            offsets = np.cumsum([0, *map(len, low)]).astype(np.int32)
            values = (np.concatenate(low) ^ np.uint64(1 << 63)).view(np.int64)  # signed numbers in the same order
            parity = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * (PARITY_BITS // 64), parities(sets).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.ListArray.from_arrays(offsets, values), parity],
                names=["doc_id", "n_shingles", "digest", "sketch", "parity"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, sketch array<long>, parity array<long>")


def inverted_lists(sketches: DataFrame) -> DataFrame:
    """Rows (``value``, ``id``) for the rarest retained values of each sketch that another document shares.

    ``typical`` is higher the more documents share the sketch's values; The masks have a
    bit for each value of the sketch, so that those of similar sketches overlap.
    """
    entries = sketches.select("id", "size", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    common = entries.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    own = Window.partitionBy("id")
    bit = F.pmod("value", F.lit(64 * len(MASKS)))
    masks = [F.bit_or(F.when(F.floor(bit / 64) == k, F.expr("shiftleft(1L, int(pmod(value, 64)))")).otherwise(F.lit(0).cast("long"))).over(own).alias(m) for k, m in enumerate(MASKS)]
    ranked = entries.join(common, "value").select(
        "value", "id", "size", "kept",
        F.row_number().over(own.orderBy("holders", "value")).alias("rank"),
        F.count("*").over(own).alias("shared"), F.sum("holders").over(own).alias("typical"),
        *masks,
    )
    needed = F.col("kept") - F.ceil(F.col("kept") * MIN_SHARED) + 1
    return ranked.where(F.col("rank") + F.col("kept") - F.col("shared") <= needed).drop("rank", "shared")


def _common_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}.{m}").bitwiseAND(F.col(f"{b}.{m}"))) for m in MASKS), F.lit(0))


def _plausible(a: str, b: str) -> Column:
    """Whether sizes and masks of two list rows allow a similar pair."""
    of = lambda choose, name: choose(F.col(f"{a}.{name}"), F.col(f"{b}.{name}"))
    sizes = of(F.least, "size") * 100 >= of(F.greatest, "size") * SIMILAR_PERCENT
    return sizes & (_common_bits(a, b) >= F.ceil(of(F.least, "kept") * (MIN_SHARED - 0.035)))


def _close(a: str, b: str) -> Column:
    """Whether the parities of two rows differ in no more bits than similar sets of their sizes differ in shingles."""
    differ = sum((F.bit_count(F.col(f"{a}.parity")[k].bitwiseXOR(F.col(f"{b}.parity")[k])) for k in range(PARITY_BITS // 64)), F.lit(0))
    return differ * (100 + SIMILAR_PERCENT) <= (F.col(f"{a}.size") + F.col(f"{b}.size")) * (100 - SIMILAR_PERCENT)


def _estimated(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs with the similarity that the union of their sketches shows, if it is high enough."""
    one = sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a"))
    two = sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"))
    low = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(low, F.array_intersect("sketch_a", "sketch_b")))
    joined = pairs.join(one, "a").join(two, "b")
    return joined.select("a", "b", (shared / F.size(low)).alias("estimate")).where(F.col("estimate") >= MIN_ESTIMATE)


def _confirmed(pairs: DataFrame, docs: DataFrame, length: int, folder: str) -> DataFrame:
    """The pairs whose full sets are similar. Only texts in pairs are read for it."""
    pairs = stored(pairs.groupBy("a").agg(F.collect_list("b").alias("partners")), f"{folder}-pairs")
    n_bytes = pairs.agg(F.sum(F.size("partners") * 8 + 40)).first()[0] or 0
    partners = stored(pairs.select(F.explode("partners").alias("b")).distinct(), f"{folder}-partners")
    one = docs.join(F.broadcast(pairs) if n_bytes <= MAX_LIST_BYTES else pairs, docs["doc_id"] == pairs["a"]).select("a", "partners", "text").dropDuplicates(["a"])
    two = docs.join(broadcast_if_small(partners, 16, MAX_LIST_BYTES), docs["doc_id"] == partners["b"]).select("b", "text").dropDuplicates(["b"])

    def with_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            for a, others, text in zip(batch.column("a").to_pylist(), batch.column("partners").to_pylist(), text_bytes(batch.column("text")), strict=True):
                found = shingle_hashes(text, length).tobytes()
                step = BATCH_BYTES // (len(found) + 1) + 1
                for at in range(0, len(others), step):
                    some = others[at : at + step]
                    yield pa.RecordBatch.from_arrays([pa.array([a] * len(some)), pa.array(some), pa.array([found] * len(some), pa.binary())], names=["a", "b", "set_a"])

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", BATCH_BYTES):
            sets = [shingle_hashes(t, length).tobytes() for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("b"), pa.array(sets, pa.binary())], names=["b", "set_b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "set_a", BATCH_BYTES):
            same = []
            for one, two in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist(), strict=True):
                one, two = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
                both = len(np.intersect1d(one, two, assume_unique=True))
                same.append(100 * both >= SIMILAR_PERCENT * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    sets = one.mapInArrow(with_partners, "a long, b long, set_a binary").join(two.mapInArrow(full, "b long, set_b binary"), "b")
    return stored(sets.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long"), folder)


def near_duplicates(docs: DataFrame, folder: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose shingle sets have a similarity of at least 0.8, directly or through others.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest ``doc_id`` of its group), ``kept`` (whether it is that
    one). Words are lower-cased (A-Z) and separated by white space; a text with fewer
    words than a shingle is one shingle, and one without words, or null, is a group of
    its own. Rows with a null id are kept and take no part. ``folder`` takes intermediate
    tables.
    """
    sketches = stored(_sketches(docs, shingle_words), f"{folder}/sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(usable.groupBy("digest").agg(F.min("doc_id").alias("id")), f"{folder}/classes")
    distinct = usable.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
    distinct = distinct.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "sketch", "parity").dropDuplicates(["id"])

    lists = stored(inverted_lists(distinct), f"{folder}/lists")
    docs = docs.select("doc_id", "text")

    # Each document with the most typical member of one of its lists.
    leader = lists.groupBy("value").agg(F.max(F.struct("typical", *LISTED)).alias("leader")).select("value", "leader.*")
    pairs = lists.alias("l").join(leader.alias("m"), "value").where((F.col("l.id") != F.col("m.id")) & _plausible("l", "m"))
    best = pairs.groupBy(F.col("l.id").alias("a")).agg(F.max(F.struct(_common_bits("l", "m").alias("bits"), F.col("m.typical"), F.col("m.id").alias("b"))).alias("best"))
    links = _confirmed(_estimated(best.select("a", "best.b"), distinct).select("a", "b"), docs, shingle_words, f"{folder}/leaders")
    lists = stored(_grouped(lists, links), f"{folder}/grouped")

    # Each document with random members of its lists that are in other groups.
    drawn = [F.min(F.struct(F.xxhash64("id", "value", F.lit(k)).alias("draw"), *LISTED, "in_group")).alias(f"m{k}") for k in range(RANDOM_PARTNERS)]
    drawn = lists.groupBy("value").agg(*drawn, F.min("in_group").alias("low"), F.max("in_group").alias("high")).where("low < high")
    drawn = drawn.select("value", F.explode(F.array(*[f"m{k}" for k in range(RANDOM_PARTNERS)])).alias("m")).select("value", "m.*")
    pairs = lists.alias("l").join(drawn.alias("m"), "value").where((F.col("l.in_group") != F.col("m.in_group")) & _plausible("l", "m"))
    best = pairs.groupBy(F.col("l.id").alias("a")).agg(F.slice(F.sort_array(F.collect_set(F.struct(_common_bits("l", "m").alias("bits"), F.col("m.id").alias("b"))), False), 1, RANDOM_PARTNERS).alias("best"))
    likely = _estimated(best.select("a", F.explode("best.b").alias("b")), distinct).where(F.col("estimate") * 100 >= SIMILAR_PERCENT - 10)
    links = links.union(_confirmed(likely.select("a", "b"), docs, shingle_words, f"{folder}/random"))
    joined = stored(components(links, f"{folder}/known"), f"{folder}/known-groups")

    # All pairs that are still in different groups.
    lists = lists.drop("in_group").join(joined.withColumnRenamed("component", "in_group"), "id", "left").withColumn("in_group", F.coalesce("in_group", "id"))
    mixed_lists = lists.groupBy("value").agg(F.min("in_group").alias("low"), F.max("in_group").alias("high")).where("low < high").select("value")
    apart = lists.join(mixed_lists, "value").groupBy(*LISTED, "in_group").agg(F.collect_set("value").alias("values"))
    apart = stored(apart.join(distinct.select("id", "parity"), "id"), f"{folder}/apart").withColumn("value", F.explode("values"))
    both = F.array_min(F.array_intersect("l.values", "m.values")) == F.col("l.value")  # a pair is made in one of its lists only
    pairs = apart.alias("l").join(apart.alias("m"), (F.col("l.value") == F.col("m.value")) & (F.col("l.id") < F.col("m.id")) & (F.col("l.in_group") != F.col("m.in_group")) & _plausible("l", "m") & _close("l", "m") & both)
    pairs = _estimated(pairs.select(F.col("l.id").alias("a"), F.col("m.id").alias("b")).distinct(), distinct)
    links = joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(_confirmed(pairs.select("a", "b"), docs, shingle_words, f"{folder}/rest"))

    found = components(links, f"{folder}/all")
    by_set = stored(classes.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component")), f"{folder}/components")
    out = sketches.drop("sketch", "parity").join(by_set, "digest", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _grouped(lists: DataFrame, links: DataFrame) -> DataFrame:
    """List rows with the leader that each document is linked to, or the leader's own, as ``in_group``."""
    one = links.select(F.col("a").alias("id"), F.col("b").alias("in_group"))
    two = links.select(F.col("a").alias("in_group"), F.col("b").alias("above"))
    up = one.join(two, "in_group", "left").select("id", F.coalesce("above", "in_group").alias("in_group"))
    return lists.join(up, "id", "left").withColumn("in_group", F.coalesce("in_group", "id"))


def without_near_duplicates(docs: DataFrame, folder: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, unchanged."""
    gone = near_duplicates(docs, folder, shingle_words).where("not kept").select("doc_id").distinct()
    return docs.join(broadcast_if_small(stored(gone, f"{folder}/gone"), 16, MAX_LIST_BYTES), "doc_id", "left_anti").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their distinct word pairs."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(docs, run_dir(spark, "near"), shingle_words=2)
