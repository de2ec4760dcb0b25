"""Words of a text as 64-bit hashes, and Arrow plumbing shared by the operators."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words remembered per Python worker, which bounds the table's memory.
MAX_REMEMBERED_WORDS = 200_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Remembers the 64-bit hash of each word, so that a repeated word costs one lookup."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@functools.lru_cache(maxsize=1)
def remembered(make: Callable, *args):
    """``make(*args)``, kept in the Python worker so that later tasks find what earlier ones learnt.

    A worker keeps one such table: a stage that needs another releases it.
    """
    return make(*args)


def word_hashes() -> WordHashes:
    return remembered(WordHashes)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by position of its first word."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length.bit_length()):  # runs of 1, 2, 4 ... words, joined to the length asked for
        if length >> k & 1:
            done = length & ((1 << k) - 1)
            total = total * _ODD + words[done : done + len(total)]
        words = mixed(words[: len(words) - (1 << k)] * _ODD + words[1 << k :]) if length >> (k + 1) else words
    return mixed(total)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def table_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def sliced(batches: Iterator[pa.RecordBatch], text_column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text at most (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = (np.cumsum(lengths) - lengths) // max_bytes
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)
