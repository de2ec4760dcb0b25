"""Token ids of documents in a compact file format.

The format is a folder with two Parquet tables, so that any storage Spark writes to
will do and a lost executor's part is simply written again:

``codebook``  ``id``, ``n_bits``: the length of each id's code. The codes are canonical
              (numbered by length, then id), so the lengths say it all.
``blocks``    independent runs of whole documents in file order. ``part`` and ``block``
              order them; ``first`` counts the ids of the same part that come before;
              ``doc_ids`` and ``n_ids`` list the documents; ``marks`` holds the bit at
              which every ``MARK_EVERY``-th id starts (little-endian unsigned 32-bit),
              ``bits`` the coded ids.

Code lengths are limited, so one table lookup decodes an id, and the marks let a block
be decoded at many places at once. A block closes when it has ``BLOCK_IDS`` ids; a
longer document has a block of its own.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coverwise.llm.text import remembered, sliced, table_batch
from coverwise.session import run_dir, stored
from coverwise.sources.tables import read_table

MAX_CODE_BITS = 18
MARK_EVERY = 128
BLOCK_IDS = 1 << 17
# Pieces remembered per Python worker before older ones are forgotten: some 100 MB in all.
MAX_REMEMBERED_PIECES = 250_000

BLOCK_SCHEMA = "part int, block int, first long, doc_ids array<long>, n_ids array<long>, marks binary, bits binary"


def id_type(n_ids: int) -> str:
    """The narrowest little-endian type for ids below ``n_ids``."""
    return "<u2" if n_ids <= 1 << 16 else "<u4"


def _split_patterns() -> tuple[re.Pattern, re.Pattern]:
    """How byte-level BPE splits a text into pieces, and the characters for which it may split otherwise.

    Letters, numbers and white space are told apart by Unicode's tables, of which a
    tokenizer may use another version than Python. Only characters that kept their kind
    since an old version are certain, and pictographs, the only ones beyond the first
    65,536 that are told apart here.
    """
    kinds, uncertain = {"L": [], "N": [], "Z": list("\t\n\v\f\r\x85")}, []
    for char in map(chr, range(0x10000)):
        now, before = unicodedata.category(char)[0], unicodedata.ucd_3_2_0.category(char)[0]
        if now in kinds:
            kinds[now].append(char)
        if now != before and (now in kinds or before in kinds):
            uncertain.append(char)
    letter, number, space = (re.escape("".join(k)) for k in kinds.values())
    pieces = f" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    return re.compile(pieces), re.compile(f"[{re.escape(''.join(uncertain))}\U00010000-\U0001f1ff\U0001fb00-\U0010ffff]")


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level BPE writes for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class PieceIds(dict):
    """Remembers the packed ids of each piece. A piece not met since the table was last full is forgotten when it is full again."""

    def __init__(self, tokenizer: Tokenizer):
        self.model, self.characters, self.before = tokenizer.model, _byte_characters(), {}
        self.number = "H" if id_type(tokenizer.get_vocab_size()) == "<u2" else "I"

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_REMEMBERED_PIECES:
            self.before = dict(self)
            self.clear()
        ids = self.before.get(piece)
        if ids is None:
            written = piece.encode().decode("latin-1").translate(self.characters)
            tokens = [token.id for token in self.model.tokenize(written)]
            ids = struct.pack(f"<{len(tokens)}{self.number}", *tokens)
        self[piece] = ids
        return ids


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of each piece.

    Pieces are those that the tokenizer itself splits a text into: a word, a number, a run
    of punctuation or white space. A text that it may split otherwise is encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.type = id_type(self.tokenizer.get_vocab_size())
        self.pieces, self.uncertain = _split_patterns()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = PieceIds(self.tokenizer)
        parts = json.loads(self.tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        self.splits = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
            and parts["normalizer"] is None and parts["model"]["type"] == "BPE" and not parts["model"]["dropout"]
        )

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return [self._encoded(text) if text else b"" for text in texts]

    def _encoded(self, text: str) -> bytes:
        if not self.splits or any(mark in text for mark in self.special) or not text.isascii() and self.uncertain.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type).tobytes()
        return b"".join(map(self.known.__getitem__, self.pieces.findall(text)))


def encode_texts(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Replace ``text`` by ``ids``: its token ids and the end id, as numbers of the type :func:`id_type` names.

    A null text counts as empty. The string of a special token in a text becomes that token.
    With byte-level BPE, each piece of text is encoded once per worker and then looked up;
    other tokenizers encode whole texts.
    """
    kept = [c for c in docs.columns if c != "text"]
    schema = docs.select(*kept, F.lit(b"").alias("ids")).schema
    names = [*kept, "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = remembered(PieceEncoder, tokenizer_file)
        end = np.array(end_id, pieces.type).tobytes()
        for batch in sliced(batches, "text"):
            ids = [i + end for i in pieces.encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(ids, pa.binary())], names=names)

    return docs.select(*kept, "text").mapInArrow(encode, schema)


def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """Bits per symbol of an optimal prefix code with no code longer than ``max_bits`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    max_bits = max(max_bits, int(n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    weights = np.asarray(counts, np.float64)[order]
    packages, is_symbol = np.empty(0), []
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        is_symbol.append(rank < n)
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for symbols in reversed(is_symbol):
        own = int(symbols[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes for ids, from the length of each id's code."""

    def __init__(self, ids: np.ndarray, n_bits: np.ndarray):
        order = np.lexsort((ids, n_bits))
        self.ids, self.n_bits = np.asarray(ids, np.int64)[order], np.asarray(n_bits, np.int64)[order]
        self.width = int(self.n_bits[-1]) if len(order) else 1
        share = np.left_shift(1, self.width - self.n_bits)  # of all bit strings of full width, those that begin with the code
        self.codes = (np.cumsum(share) - share) >> (self.width - self.n_bits)
        self.share = share

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The coded ids and the bit at which every ``MARK_EVERY``-th starts."""
        if self.by_id is None:
            self.by_id = np.zeros((2, int(self.ids.max()) + 1), np.int64)
            self.by_id[:, self.ids] = self.codes, self.n_bits
        codes, n_bits = self.by_id[:, ids]
        ends = np.cumsum(n_bits)
        starts = ends - n_bits
        word, offset = starts >> 5, starts & 31
        both = (codes.astype(np.uint64) << (64 - offset - n_bits).astype(np.uint64))  # a code touches two 32-bit words at most
        first = np.flatnonzero(np.diff(word, prepend=-1))
        summed = np.bitwise_or.reduceat(both, first)
        out = np.zeros(int(ends[-1] >> 5) + 2, np.uint32)
        out[word[first]] |= (summed >> np.uint64(32)).astype(np.uint32)
        out[word[first] + 1] |= (summed & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return out.astype(">u4").tobytes()[: int(ends[-1] + 7) // 8], starts[::MARK_EVERY].astype("<u4").tobytes()

    by_id = None
    table = None

    def decode(self, bits: bytes, marks: bytes, n_ids: int) -> np.ndarray:
        """All ids of a block: from every mark on at once, one id of each run per step."""
        if self.table is None:
            self.table = np.repeat(self.ids, self.share).astype(np.uint32), np.repeat(self.n_bits, self.share)
        symbols, lengths = self.table
        data = np.frombuffer(bits + bytes(8), np.uint8)
        at = np.frombuffer(marks, "<u4").astype(np.int64)
        words = np.zeros(len(data) - 3, np.int64)  # the 32 bits from each byte on
        for k in range(4):
            words |= data[k : len(data) - 3 + k].astype(np.int64) << (24 - 8 * k)
        last = len(words) - 1
        out = np.empty((min(MARK_EVERY, n_ids), len(at)), np.uint32)
        for step in out:
            window = words[np.minimum(at >> 3, last)] >> (32 - self.width - (at & 7)) & ((1 << self.width) - 1)
            step[:] = symbols[window]
            at += lengths[window]
        return out.T.reshape(-1)[:n_ids]


def write_token_file(docs: DataFrame, folder: str, tokenizer_file: str, order_by: list[str], end_id: int = 0) -> None:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) to a new ``folder``, in the order of the columns ``order_by``.

    Every document ends with ``end_id``; see :func:`encode_texts` for its other ids. Codes
    come from the counts of all ids. Documents with equal sort keys are ordered by their
    ids.
    """
    spark = docs.sparkSession
    texts = docs.select(*dict.fromkeys(["doc_id", *order_by]), "text")
    encoded = stored(encode_texts(texts, tokenizer_file, end_id), run_dir(spark, "encoded"))
    kind = id_type(Tokenizer.from_file(tokenizer_file).get_vocab_size())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in sliced(batches, "ids"):
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counted = counts.orderBy("id").toPandas()  # as many rows as the vocabulary has ids, whatever the corpus
    n_bits = code_lengths(counted["n"].to_numpy())
    book = Codebook(counted["id"].to_numpy(), n_bits)
    rows = [(int(i), int(b)) for i, b in zip(counted["id"], n_bits, strict=True)]
    spark.createDataFrame(rows, "id int, n_bits int").coalesce(1).write.parquet(f"{folder}/codebook")

    schema = spark.createDataFrame([], BLOCK_SCHEMA)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[int, np.ndarray]] = []
        waiting = 0

        def packed() -> pa.RecordBatch:
            bits, marks = book.encode(np.concatenate([ids for _, ids in held]))
            return table_batch(arrow, [[part], [block], [first], [[d for d, _ in held]], [[len(i) for _, i in held]], [marks], [bits]])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.append((doc_id, np.frombuffer(ids, kind)))
                waiting += len(held[-1][1])
                if waiting >= BLOCK_IDS:
                    yield packed()
                    block, first, held, waiting = block + 1, first + waiting, [], 0
        if held:
            yield packed()

    arrow = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.list_(pa.int64())), ("marks", pa.binary()), ("bits", pa.binary())])
    keys = [*order_by, "ids"]
    ordered = encoded.repartitionByRange(*order_by).sortWithinPartitions(*keys).select("doc_id", "ids")
    ordered.mapInArrow(pack, schema.schema).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token file: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers, as they went in.
    """
    codes = spark.read.parquet(f"{folder}/codebook").toPandas()
    book = Codebook(codes["id"].to_numpy(), codes["n_bits"].to_numpy())
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    length = F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.sum(length).alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    # One row per written part, so the table is small however large the file is.
    located = blocks.join(F.broadcast(before), "part").select((F.col("before") + F.col("first")).alias("first"), "doc_ids", "n_ids", "marks", "bits")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, doc_ids, n_ids, marks, bits = (c[0].as_py() for c in batch.slice(row, 1).columns)
                ends = np.cumsum(n_ids)
                data = book.decode(bits, marks, int(ends[-1])).astype("<u4").tobytes()
                ids = [data[4 * (e - n) : 4 * e] for e, n in zip(ends, n_ids, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(first + ends - n_ids), pa.array(n_ids, pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return located.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in a token file and a checksum of its ids, to compare files or check a copy."""
    return read_token_file(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token file in ascending ``doc_id`` order and report what it holds."""
    out = run_dir(spark, "tokens")
    write_token_file(read_table(spark, folder, "documents"), out, default_tokenizer(), ["doc_id"])
    return token_digests(spark, out)
