"""Lines of the CSV members of ZIP archives, read on the executors.

A ZIP member can only be decompressed from its start, so one task reads an archive. It
holds the compressed bytes and one block of text. The lines are an ordinary table after
that (see :mod:`coverwise.sources.landed`), so parsing a large member spreads over all tasks.
"""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 4 << 20
_UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, OSError, ValueError)

_LINES = pa.schema([("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), ("line", pa.string()), ("error", pa.string())])


def _blocks(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[bytes]:
    with archive.open(member) as file:
        while block := file.read(BLOCK_BYTES):
            yield block


def _texts(blocks: Iterator[bytes]) -> Iterator[list[str]]:
    """The lines of a text in blocks; a final line feed starts no further line."""
    rest = b""
    for block in blocks:
        whole, feed, tail = block.rpartition(b"\n")
        if feed:
            yield (rest + whole).decode("utf-8", "replace").split("\n")
            rest = tail
        else:
            rest += block
    if rest:
        yield [rest.decode("utf-8", "replace")]


def _member_lines(content: pa.Buffer) -> Iterator[tuple[str | None, int | None, list[str | None], str | None]]:
    """Member, number of the first line, lines and error of each block of text in an archive."""
    try:
        archive = zipfile.ZipFile(pa.BufferReader(content))
    except _UNREADABLE as err:
        yield None, None, [None], f"not a readable archive: {err}"
        return
    damaged = None
    for member in archive.infolist():
        is_csv = member.filename.lower().endswith(".csv")
        if damaged is None:
            try:
                for _ in _blocks(archive, member):  # the checksum is known at the end only
                    pass
            except _UNREADABLE as err:
                damaged = member.filename
                yield member.filename, None, [None], f"damaged member: {err}"
                continue
        elif is_csv:
            yield member.filename, None, [None], f"behind the damaged member {damaged}"
        if damaged is None and is_csv:
            line_no = 1
            for lines in _texts(_blocks(archive, member)):
                yield member.filename, line_no, lines, None
                line_no += len(lines)
            if line_no == 1:
                yield member.filename, None, [None], "empty member"


def archive_lines(archives: DataFrame) -> DataFrame:
    """Lines of all CSV members (``*.csv`` in any letter case) of ZIP files in ``archive`` (name) and ``content`` (bytes).

    Returns ``archive``, ``member`` (full path in the archive), ``line_no`` (from 1, the
    header), ``line`` and ``error``. What can't be read gives one row without a line that
    names the error: an archive that is no whole ZIP file, a member whose data don't match
    their checksum, the CSV members listed behind it, and empty members. Bytes that are not
    UTF-8 become replacement characters.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("archive").to_pylist(), batch.column("content"), strict=True):
                for member, first, lines, error in _member_lines(content.as_buffer() or pa.py_buffer(b"")):
                    n = len(lines)
                    numbers = range(first, first + n) if first else [None]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(([name] * n, [member] * n, numbers, lines, [error] * n), _LINES, strict=True)], schema=_LINES)

    return archives.select("archive", "content").mapInArrow(read, "archive string, member string, line_no long, line string, error string")
