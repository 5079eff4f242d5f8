"""File trees, backed by a table or a file system, that are listed and read on executors.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, so validation
based on them would not detect that such files are missing from a delivery. File systems are therefore
accessed through PyArrow, which supports shared local paths, HDFS, S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

import codecs
import hashlib
import io
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import partial, reduce
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr
from pyspark.sql.pandas.types import from_arrow_schema

from chartsift.functions.text import decode_text
from chartsift.operators.joins import join_lookup
from chartsift.operators.shaping import (
    with_columns_no_inline,
    repartition_for_fan_out,
    prevent_auto_broadcast,
    spread,
)
from chartsift.runtime import checkpoint
from chartsift.sources import filesystem

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Metadata and staging files that Spark and Hadoop write alongside their output.
METADATA_FILE_PATTERNS = (
    "_SUCCESS",
    ".*.crc",
    "_temporary",
    "_spark_metadata",
    ".spark-staging-*",
)

# Callbacks that parse an open file into rows. A PartReader also receives a row describing the part to read.
Reader = Callable[[BinaryIO], Iterable[tuple]]
PartReader = Callable[[BinaryIO, dict], Iterable[tuple]]

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "size": pa.int64()}
)
_TEXT_SCHEMA = pa.schema({"text": pa.string()})
_DIGEST_SCHEMA = pa.schema({"digest": pa.string(), "chars": pa.int64()})
_BATCH_CHARS = 2**22
_LONG_ROW_CHARS = 2**17


def _to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    if (
        len(values) == 1
        and isinstance(values[0], bytes)
        and dtype in (pa.binary(), pa.string())
    ):
        offsets = pa.array([0, len(values[0])], pa.int32()).buffers()[1]
        return pa.Array.from_buffers(dtype, 1, [None, offsets, pa.py_buffer(values[0])])
    return pa.array(values, dtype)


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        _to_arrow_array(values, dtype)
        for values, dtype in zip(zip(*rows), schema.types, strict=True)
    ]
    return pa.record_batch(columns, schema=schema)


def iter_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield rows, in order, as Arrow batches of bounded size. Strings may be passed as valid UTF-8 ``bytes``.

    A long row is emitted immediately in its own batch to avoid copying its ``bytes``. Arrow's allocator is
    slow to release large allocations, so worker memory would otherwise grow with each copy.
    """
    pending_rows, batch_size = [], 0
    for row in rows:
        row_size = sum(
            len(value) if isinstance(value, (str, bytes)) else 8 for value in row
        )
        is_long = row_size >= _LONG_ROW_CHARS
        if not is_long:
            pending_rows.append(row)
            batch_size += row_size
        if pending_rows and (is_long or batch_size >= _BATCH_CHARS):
            yield _to_record_batch(pending_rows, schema)
            pending_rows, batch_size = [], 0
        if is_long:
            yield _to_record_batch([row], schema)
    if pending_rows:
        yield _to_record_batch(pending_rows, schema)


def flat_map_entries(
    entries: DataFrame,
    func: Callable[..., Iterable[tuple]],
    root: str | None,
    schema: pa.Schema,
) -> DataFrame:
    """Flat-map entries on executors. ``func`` receives the entry as a dict, the file system and the root path."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(root) if root else (None, "")
        records = (entry for batch in batches for entry in batch.to_pylist())
        return iter_record_batches(
            (
                row
                for entry in records
                for row in func(entry, store, folder.rstrip("/"))
            ),
            schema,
        )

    return entries.mapInArrow(map_partition, from_arrow_schema(schema))


def _list_children(
    entry: dict, store: FileSystem, folder: str, ignore: Sequence[str]
) -> Iterator[tuple]:
    for child in store.get_file_info(FileSelector(f"{folder}/{entry['path']}")):
        if not any(fnmatchcase(child.base_name, pattern) for pattern in ignore):
            yield f"{entry['path']}/{child.base_name}".lstrip(
                "/"
            ), child.type == FileType.Directory, child.size


def _read_entry(
    entry: dict, store: FileSystem | None, folder: str, read: PartReader
) -> Iterator[tuple]:
    with (
        store.open_input_file(f"{folder}/{entry['path']}")
        if store
        else io.BytesIO(entry["content"])
    ) as file:
        for row in read(file, entry):
            yield entry["path"], *row


def _read_full_text(file: BinaryIO, encoding: str) -> Iterator[tuple]:
    try:
        yield (io.TextIOWrapper(file, encoding).read(),)
    except UnicodeError:
        yield (None,)


def _compute_text_digest(file: BinaryIO, encoding: str) -> Iterator[tuple]:
    stream = io.TextIOWrapper(file, encoding)
    digest = hashlib.sha256()
    char_count = 0
    try:
        while chunk := stream.read(_BATCH_CHARS):
            digest.update(chunk.encode())
            char_count += len(chunk)
        yield digest.hexdigest(), char_count
    except UnicodeError:
        yield None, None


@dataclass(frozen=True)
class FileTree:
    """Files keyed by ``path`` relative to the tree root. Files on a file system are opened lazily."""

    entries: DataFrame
    root: str | None = None
    encoding: str = "utf-8"

    @classmethod
    def stored(cls, files: DataFrame, prefix: str) -> FileTree:
        """Build a tree from rows of ``file_path``, ``charset`` and ``content`` whose path starts with ``prefix``."""
        path = substr("file_path", lit(len(prefix) + 1)).alias("path")
        return cls(
            files.where(col("file_path").startswith(prefix)).select(
                path, "charset", "content"
            )
        )

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        encoding: str | None = None,
        ignore: Sequence[str] = (),
    ) -> FileTree:
        """List a folder recursively, skipping files and subfolders whose name matches a pattern in ``ignore``.

        Each level's subfolders are distributed across executors, and the listing is never collected to the driver.
        ``folder`` may also point to a single file.
        """
        if not filesystem.exists(spark, folder):
            raise ValueError(f"there is no folder {folder}")
        root = filesystem.to_portable_uri(spark, folder)
        list_children = partial(_list_children, ignore=tuple(ignore))
        single_row_df = spark.range(1, numPartitions=1)
        encoding = codecs.lookup(encoding or "utf-8").name
        if (size := filesystem.get_size_if_file(spark, folder)) is not None:
            parent, _, name = root.rpartition("/")
            entry_cols = lit(unquote(name)).alias("path"), lit(size).cast("long").alias(
                "size"
            )
            return cls(single_row_df.select(*entry_cols), f"{parent}/", encoding)
        folders_df = single_row_df.select(lit("").alias("path"))
        file_dfs = []
        while not folders_df.isEmpty():
            listing_df = checkpoint(
                flat_map_entries(folders_df, list_children, root, _LISTING_SCHEMA)
            )
            file_dfs.append(listing_df.where("NOT is_folder").select("path", "size"))
            folders_df = repartition_for_fan_out(
                listing_df.where("is_folder").select("path"), "path"
            )
        return cls(reduce(DataFrame.union, file_dfs), root, encoding)

    def where(self, condition: Column) -> FileTree:
        return replace(self, entries=self.entries.where(condition))

    def only(self, paths: DataFrame, small: bool | None = None) -> FileTree:
        """Filter to files whose ``path`` is in ``paths``. Pass ``small`` if the size of ``paths`` is already known."""
        matched_df = join_lookup(
            self.entries, paths, "path", "left_semi", spread_by="path", small=small
        )
        return replace(self, entries=matched_df)

    def scan(self, read: Reader, schema: pa.Schema) -> DataFrame:
        """Apply ``read`` to each file and prepend ``path`` to its rows. Rows are emitted in batches of bounded size."""
        entries = (
            repartition_for_fan_out(self.entries, "path")
            if self.root
            else spread(self.entries, "path")
        )
        return self._read(entries, lambda file, _: read(file), schema)

    def scan_parts(
        self, parts: DataFrame, read: PartReader, schema: pa.Schema
    ) -> DataFrame:
        """Like ``scan``, but call ``read`` per row of ``parts`` (``path``, ``part`` number and any reader inputs)."""
        return self._read(repartition_for_fan_out(parts, "path", "part"), read, schema)

    def _read(
        self, entries: DataFrame, read: PartReader, schema: pa.Schema
    ) -> DataFrame:
        schema = schema.insert(0, pa.field("path", pa.string()))
        df = flat_map_entries(
            entries, partial(_read_entry, read=read), self.root, schema
        )
        # File system entries hold no content, so Spark's size estimate does not reflect the data read.
        return prevent_auto_broadcast(df) if self.root else df

    def texts(self) -> DataFrame:
        """Return each file's ``text`` with LF line endings, or null if it cannot be decoded."""
        if self.root:
            return self.scan(
                partial(_read_full_text, encoding=self.encoding), _TEXT_SCHEMA
            )
        return with_columns_no_inline(
            self.entries, text=decode_text(col("content"), col("charset"))
        ).select("path", "text")

    def text_digests(self) -> DataFrame:
        """Return the ``digest`` and ``chars`` of each decoded text. Files on a file system are streamed in chunks."""
        if self.root:
            return self.scan(
                partial(_compute_text_digest, encoding=self.encoding), _DIGEST_SCHEMA
            )
        return self.texts().selectExpr(
            "path", "sha2(text, 256) AS digest", "length(text) AS chars"
        )


def read_text_tree(
    spark: SparkSession,
    folder: str,
    encoding: str | None = None,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Read all files under a folder with one encoding into ``file_path``, ``readable``, ``text`` and ``chars``."""
    texts = FileTree.in_folder(spark, folder, encoding, ignore).texts()
    return texts.selectExpr(
        "path AS file_path",
        "text IS NOT NULL AS readable",
        "text",
        "length(text) AS chars",
    )
