"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each record has three binary columns: ``warc_header`` and ``http_header``, each including its trailing blank
line, and ``payload``. Concatenating them and appending two CRLFs reproduces the record's exact bytes.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from functools import partial
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
)

from chartsift.llm.frames import lean_settings
from chartsift.sources.trees import METADATA_FILE_PATTERNS, FileTree

RECORD_PARTS = ("warc_header", "http_header", "payload")

_CRLF = "\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(rb"WARC/\d+\.\d+\r?\n")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_LINE_ENDS = re.compile(rb"[\r\n]*")
_BLOCK_BYTES = 2**16
_MAX_HEADER_BYTES = 2**22
_RECORD_SCHEMA = pa.schema(
    {
        "position": pa.int64(),
        **dict.fromkeys(RECORD_PARTS, pa.binary()),
        "damage": pa.string(),
    }
)


def build_header_block(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header block as a binary column, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF)).cast("binary")


def header_field(name: str) -> Column:
    """Extract a ``warc_header`` field by case-insensitive name, or null if it is missing or empty."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(
        regexp_extract(col("warc_header").cast("string"), pattern, 1), lit("")
    )


def write_warc(
    records: DataFrame,
    path: str,
    compression: str = "gzip",
    records_per_file: int = 20_000,
) -> None:
    """Write records to a new directory of WARC files, with file-level compression of ``gzip`` or ``none``.

    Files go through Spark's commit protocol, so task retries do not create duplicates. Null parts are
    written as empty bytes, and an empty DataFrame produces a directory with no records.
    """
    if compression not in ("gzip", "none"):
        raise ValueError(f"the compression must be gzip or none, not {compression!r}")
    serialized = concat(*[coalesce(part, lit(b"")) for part in RECORD_PARTS]).cast(
        "string"
    )
    writer = records.select(serialized).write.option(
        "maxRecordsPerFile", records_per_file
    )
    with lean_settings(records.sparkSession):
        writer.text(path, compression=compression, lineSep=2 * _CRLF)


def _find_next_gzip_member(file: BinaryIO, after_offset: int) -> int | None:
    offset = file.seek(after_offset + 1)
    while len(block := file.read(_BLOCK_BYTES)) >= len(_GZIP_MAGIC):
        if (idx := block.find(_GZIP_MAGIC)) >= 0:
            return offset + idx
        offset = file.seek(offset + len(block) - len(_GZIP_MAGIC) + 1)
    return None


def _decompress_blocks(file: BinaryIO) -> Iterator[bytes | None]:
    """Yield decompressed blocks from each gzip member, with ``None`` marking data lost to corruption or truncation."""
    start = 0
    while start is not None:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        file.seek(start)
        with suppress(zlib.error):
            while not decompressor.eof and (
                compressed := decompressor.unconsumed_tail or file.read(_BLOCK_BYTES)
            ):
                yield decompressor.decompress(compressed, _MAX_HEADER_BYTES)
        if not decompressor.eof:
            yield None
            start = _find_next_gzip_member(file, start)
        else:
            start = file.tell() - len(decompressor.unused_data)
            start = start if decompressor.unused_data or file.read(1) else None


def _parse_next_record(
    buffer: bytearray, fill_buffer: Callable[[int], None]
) -> tuple[bytes, bytes, bytes]:
    if not _RECORD_START.match(buffer):
        raise ValueError("a record does not start with a WARC version")
    header = bytes(
        buffer[: blank_line.end()]
        if (blank_line := _BLANK_LINE.search(buffer, 0, _MAX_HEADER_BYTES))
        else b""
    )
    length_match = re.search(rb"(?i)\ncontent-length:[ \t]*(\d{1,10})\s", header)
    if not length_match or _RECORD_START.search(header, 1):
        raise ValueError("a record has no whole header with a Content-Length")
    fill_buffer((end := len(header) + int(length_match[1])) + 4)
    if buffer[end : end + 4] != b"\r\n\r\n":
        raise ValueError("a record is cut short or has a wrong Content-Length")
    block = bytes(buffer[len(header) : end])
    blank_line = re.search(
        rb"(?i)\ncontent-type:[ \t]*application/http", header
    ) and _BLANK_LINE.search(block)
    payload_start = blank_line.end() if blank_line else 0
    return header, block[:payload_start], block[payload_start:]


def _records(blocks: Iterator[bytes]) -> Iterator[tuple[bytes, bytes, bytes] | str]:
    """Yield the records parsed from byte blocks, and an error message wherever malformed bytes are skipped."""
    buffer = bytearray()

    def fill_buffer(size: int) -> None:
        while len(buffer) < size and (block := next(blocks, None)) is not None:
            buffer.extend(block)

    fill_buffer(_MAX_HEADER_BYTES)
    while buffer:
        try:
            if not (consumed := _LINE_ENDS.match(buffer).end()):
                yield (record := _parse_next_record(buffer, fill_buffer))
                consumed = sum(map(len, record)) + 4
        except ValueError as error:
            yield str(error)
            consumed = (
                next_start
                if (next_start := buffer.find(b"WARC/", 1)) > 0
                else max(len(buffer) - len(b"WARC"), 1)
            )
        del buffer[:consumed]
        fill_buffer(_MAX_HEADER_BYTES)


def _iter_file_records(file: BinaryIO) -> Iterator[tuple]:
    file = io.BufferedReader(file, 2**22)
    position = 0
    is_corrupt = False
    blocks = (
        _decompress_blocks(file)
        if file.peek().startswith(_GZIP_MAGIC)
        else iter(partial(file.read, _BLOCK_BYTES), b"")
    )
    for is_gzip_error, group in groupby(blocks, lambda block: block is None):
        for result in (
            ["a gzip member is damaged or cut short"]
            if is_gzip_error
            else _records(group)
        ):
            was_corrupt = is_corrupt
            is_corrupt = isinstance(result, str)
            if not (is_corrupt and was_corrupt):
                yield (
                    (position, None, None, None, result)
                    if is_corrupt
                    else (position, *result, None)
                )
                position += 1


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a WARC file or all files under a directory, with their source ``file`` and ``position``.

    Files may have any name and size, and be uncompressed or gzipped per file or per record. Tasks stream each
    file one record at a time. Each corrupt region produces one row with null parts and the error in ``damage``,
    and reading resumes at the next record or gzip member. Empty files and directories produce no rows.
    """
    records = FileTree.in_folder(spark, path, ignore=METADATA_FILE_PATTERNS).scan(
        _iter_file_records, _RECORD_SCHEMA
    )
    return records.withColumnRenamed("path", "file")
