"""Split text files of any size into byte ranges, so that multiple tasks can read one file in parallel.

Python only fetches the bytes and never holds a range as a string, which takes up to four bytes per character.
A file that is not splittable, because it is compressed or uses an encoding such as UTF-16, is
streamed by a single task in chunks of the same size.
"""

from __future__ import annotations

import codecs
import io
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from chartsift.sources.trees import FileTree

# Executors receive this module's code with the task, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 2**22

_CODECS_BY_SUFFIX = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}
_LINE_END = re.compile(rb"[\r\n]")
_UNBOUNDED_OFFSET = 2**62
_BLOCK_BYTES = 2**16

_LINES_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "start": pa.int64(),
        "content": pa.binary(),
        "readable": pa.bool_(),
    }
)
_CHUNK_SCHEMA = pa.schema({"label": pa.int64(), "text": pa.string()})


def _is_splittable_encoding(encoding: str) -> bool:
    """Return whether line endings, quotes and separators are ASCII bytes, regardless of the starting offset."""
    delimiters = '\r\n",;'
    return delimiters.encode().decode(
        encoding, "replace"
    ) == delimiters and not encoding.startswith(("iso2022", "utf-7", "hz"))


def _open_buffered_stream(
    file: BinaryIO, codec: str | None, encoding: str
) -> io.BufferedReader:
    file = pa.CompressedInputStream(file, codec) if codec else file
    file = (
        file
        if _is_splittable_encoding(encoding)
        else pa.transcoding_input_stream(file, encoding, "utf-8")
    )
    return io.BufferedReader(file, _BLOCK_BYTES)


def _as_utf8(content: bytes, encoding: str) -> bytes | None:
    """Transcode bytes from an opened stream to UTF-8, or return None if they cannot be decoded.

    UTF-8 input is only validated, not copied.
    """
    encoding = encoding if _is_splittable_encoding(encoding) else "utf-8"
    decoder = codecs.getincrementaldecoder(encoding)()
    utf8_buffer = io.BytesIO()
    try:
        for start in range(0, len(content), _BLOCK_BYTES):
            text = decoder.decode(
                content[start : start + _BLOCK_BYTES],
                start + _BLOCK_BYTES >= len(content),
            )
            if encoding != "utf-8":
                utf8_buffer.write(text.encode())
    except UnicodeError:
        return None
    # A truncated byte order mark raises no error, but remains in the decoder's buffer.
    if decoder.getstate()[0]:
        return None
    return content if encoding == "utf-8" else utf8_buffer.getvalue()


def _read_rest_of_line(stream: io.BufferedReader) -> Iterator[bytes]:
    line_end = None
    while not line_end and (lookahead := stream.peek()):
        line_end = _LINE_END.search(lookahead)
        yield stream.read(line_end.end() if line_end else len(lookahead))


def _read_range_lines(
    file: BinaryIO, entry: dict, encoding: str, range_bytes: int
) -> Iterator[tuple]:
    """Yield chunks of the lines that start in a byte range, reading past its end to complete the last line."""
    stream = _open_buffered_stream(file, entry["codec"], encoding)
    offset = 0
    if entry["part"]:
        offset = stream.seek(entry["part"] - 1)
        for skipped in _read_rest_of_line(stream):
            if (offset := offset + len(skipped)) >= entry["stop"]:
                return
    try:
        while offset < entry["stop"] and (
            content := stream.read(min(range_bytes, entry["stop"] - offset))
        ):
            if not content.endswith((b"\r", b"\n")):
                content += b"".join(_read_rest_of_line(stream))
            yield entry["part"], offset, content, _as_utf8(
                content, encoding
            ) is not None
            offset += len(content)
        if not offset:
            yield 0, 0, b"", True
    except UnicodeError:
        yield entry["part"], offset, b"", False


def _check_range_decodable(
    file: BinaryIO, entry: dict, encoding: str, range_bytes: int
) -> Iterator[tuple]:
    yield (
        all(
            readable
            for *_, readable in _read_range_lines(file, entry, encoding, range_bytes)
        ),
    )


def _read_spans(file: BinaryIO, entry: dict, encoding: str) -> Iterator[tuple]:
    stream = _open_buffered_stream(file, entry["codec"], encoding)
    header = stream.read(offset := entry["opening"])
    for span in entry["spans"]:
        if span["start"] > offset:
            offset = stream.seek(span["start"])
        content = stream.read(max(span["stop"] - offset, 0))
        offset += len(content)
        yield span["label"], _as_utf8(
            b"\n".join(filter(None, (header, content))), encoding
        )


@dataclass(frozen=True)
class TextRanges:
    """A byte-range reader for a file system folder. ``decompress`` enables decompression of .gz, .bz2 and .zst files."""

    tree: FileTree
    range_bytes: int = RANGE_BYTES
    decompress: bool = False

    def _with_codec(self, entries_df: DataFrame) -> DataFrame:
        codec_cases = [
            when(col("path").endswith(suffix), codec)
            for suffix, codec in _CODECS_BY_SUFFIX.items()
        ]
        return entries_df.withColumn(
            "codec", when(lit(self.decompress), coalesce(*codec_cases))
        )

    def files(self) -> DataFrame:
        """Return each ``path``, its ``size``, whether it is ``seekable`` and whether it fits one range (``is_short``)."""
        seekable = f"codec IS NULL AND {_is_splittable_encoding(self.tree.encoding)}"
        flag_exprs = (
            f"{seekable} AS seekable",
            f"{seekable} AND size <= {self.range_bytes} AS is_short",
        )
        return self._with_codec(self.tree.entries).selectExpr(
            "path", "size", *flag_exprs
        )

    def _ranges(self, files_df: DataFrame) -> DataFrame:
        step = f"IF(seekable, {self.range_bytes}L, {_UNBOUNDED_OFFSET})"
        start_offsets = f"explode(sequence(0L, IF(seekable, greatest(size - 1, 0), 0), {self.range_bytes}L)) AS part"
        return self._with_codec(
            files_df.selectExpr("*", start_offsets).selectExpr(
                "path", "part", f"part + {step} AS stop"
            )
        )

    def lines(self, files_df: DataFrame | None = None) -> DataFrame:
        """Split the given files, or all files by default, into line-aligned ``content`` chunks at byte offset ``start``.

        ``readable`` indicates whether a chunk is valid in the tree's encoding. Chunks that must be
        read sequentially share a ``part``. An empty file yields one empty chunk.
        """
        read_fn = partial(
            _read_range_lines, encoding=self.tree.encoding, range_bytes=self.range_bytes
        )
        return self.tree.scan_parts(
            self._ranges(self.files() if files_df is None else files_df),
            read_fn,
            _LINES_SCHEMA,
        )

    def readability(self) -> DataFrame:
        """Return whether each ``path`` is ``readable`` in the tree's encoding. Ranges yield only this flag, no content."""
        read_fn = partial(
            _check_range_decodable,
            encoding=self.tree.encoding,
            range_bytes=self.range_bytes,
        )
        ranges_df = self.tree.scan_parts(
            self._ranges(self.files()), read_fn, pa.schema({"readable": pa.bool_()})
        )
        return ranges_df.groupBy("path").agg(bool_and("readable").alias("readable"))

    def pieces(self, spans_df: DataFrame) -> DataFrame:
        """Read the ``text`` of each span from ``start`` to ``stop``, with its ``label``. Undecodable text is null.

        The file's first ``opening`` bytes, such as a header, are prepended to every chunk.
        """
        sorted_spans = sort_array(collect_list(struct("start", "stop", "label"))).alias(
            "spans"
        )
        parts_df = self._with_codec(
            spans_df.groupBy("path", "part", "opening").agg(sorted_spans)
        )
        return self.tree.scan_parts(
            parts_df, partial(_read_spans, encoding=self.tree.encoding), _CHUNK_SCHEMA
        )

    def digests(self) -> DataFrame:
        """Compute each file's ``digest`` from hashes of its byte ranges, or null if the file cannot be decoded."""
        ranges_df = self.lines().selectExpr(
            "path", "readable", "struct(start, sha2(content, 256) AS digest) AS range"
        )
        digest = "IF(bool_and(readable), sha2(concat_ws('', sort_array(collect_list(range)).digest), 256), NULL)"
        return ranges_df.groupBy("path").agg(expr(digest).alias("digest"))
