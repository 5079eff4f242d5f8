"""Write a DataFrame of texts to a directory tree from the executors, one file per row.

Texts are streamed to Python in small chunks, so worker memory is independent of file size and count.
"""

from __future__ import annotations

import codecs
import errno
import hashlib
import posixpath
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, lit, regexp_extract_all, validate_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from chartsift.operators.shaping import spread
from chartsift.operators.table_diff import require_unique_keys
from chartsift.runtime import checkpoint
from chartsift.schemas import require_columns
from chartsift.sources import filesystem
from chartsift.sources.files import require_write_mode
from chartsift.sources.trees import flat_map_entries, iter_record_batches

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATUS_WRITTEN = "written"

_BLOCK_BYTES = 2**20
# Spark's default Arrow batch size is 10,000 rows, which gives about 5 MB per batch.
_CHUNK_CHARS = 512
# Error codes for paths the file system rejects. Any other error fails the task, which is then retried.
_INVALID_PATH_ERRNOS = (errno.EEXIST, errno.EISDIR, errno.ENAMETOOLONG, errno.ENOTDIR)

_FILE_SIZE_SCHEMA = pa.schema({"file_path": pa.string(), "size": pa.int64()})
_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "status": pa.string(),
        "byte_count": pa.int64(),
        "sha256": pa.string(),
    }
)


def _is_invalid_path_error(error: Exception) -> bool:
    return isinstance(error, pa.ArrowInvalid) or error.errno in _INVALID_PATH_ERRNOS


def _get_existing_file_size(
    entry: dict, store: FileSystem, folder: str
) -> Iterator[tuple]:
    try:
        yield entry["file_path"], store.get_file_info(
            f"{folder}/{entry['file_path']}"
        ).size
    except (OSError, pa.ArrowInvalid) as error:
        if not _is_invalid_path_error(error):
            raise


def _write_at_offset(
    store: FileSystem, path: str, offset: int, content: BinaryIO
) -> None:
    """Rewrite a file as its first ``offset`` bytes followed by ``content``. The operation is idempotent."""
    store.create_dir(posixpath.dirname(path))
    temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    file = store.open_output_stream(temp_path, compression=None)
    try:
        with file:
            if offset:
                with store.open_input_file(path) as existing_file:
                    for start in range(0, offset, _BLOCK_BYTES):
                        file.write(
                            existing_file.read(min(_BLOCK_BYTES, offset - start))
                        )
            shutil.copyfileobj(content, file, _BLOCK_BYTES)
        store.move(temp_path, path)
    except (OSError, pa.ArrowInvalid):
        store.delete_file(temp_path)
        raise


def _encode_chunks(
    chunks: Iterable[str], encoding: str, buffer: BinaryIO, starts_file: bool
) -> bool:
    """Encode text chunks into ``buffer`` and return whether they round-trip losslessly."""
    encoder = codecs.getincrementalencoder(encoding)()
    decoder = codecs.getincrementaldecoder(encoding)()
    bom = encoder.encode("")
    expected = decoder.decode(bom)
    try:
        # The final empty chunk flushes the codec.
        for chunk in chain(filter(None, chunks), [""]):
            if starts_file and chunk and not buffer.tell():
                buffer.write(bom)
            buffer.write(encoded := encoder.encode(chunk, not chunk))
            expected, decoded = expected + chunk, decoder.decode(encoded, not chunk)
            # Some encodings silently replace an unsupported character with a similar one.
            if not expected.startswith(decoded):
                return False
            expected = expected[len(decoded) :]
    except UnicodeError:
        return False
    return not expected


def _write(
    entry: dict, store: FileSystem, folder: str, encoding: str, mode: str
) -> tuple:
    if entry["status"]:
        return entry["status"], None, None
    # Spool on the executor, since the destination must not be modified until all content is validated.
    with SpooledTemporaryFile(_BLOCK_BYTES) as buffer:
        if not _encode_chunks(
            entry["text"], encoding, buffer, starts_file=not entry["size"]
        ):
            return "unencodable", None, None
        if mode == "create" and entry["size"] is not None:
            return "exists", None, None
        buffer.seek(0)
        try:
            _write_at_offset(
                store,
                path := f"{folder}/{entry['file_path']}",
                entry["size"] or 0,
                buffer,
            )
        except (OSError, pa.ArrowInvalid) as error:
            if not _is_invalid_path_error(error):
                raise
            return "unwritable", None, None
    with store.open_input_file(path) as file:
        return (
            STATUS_WRITTEN,
            file.size(),
            hashlib.file_digest(file, "sha256").hexdigest(),
        )


def _write_files(
    batches: Iterable[pa.RecordBatch], root: str, **options: str
) -> Iterator[pa.RecordBatch]:
    """Write each group of consecutive rows with the same ``file_path`` as a file. A group may span many batches."""
    store, folder = FileSystem.from_uri(root)

    def write_group(group: Iterator[dict]) -> tuple:
        first_row = next(group)
        entry = {
            **first_row,
            "text": (row["text"] for row in chain([first_row], group)),
        }
        return entry["file_path"], *_write(entry, store, folder.rstrip("/"), **options)

    rows = (row for batch in batches for row in batch.to_pylist())
    return iter_record_batches(
        (write_group(group) for _, group in groupby(rows, itemgetter("file_path"))),
        _WRITE_RESULT_SCHEMA,
    )


def write_text_tree(
    texts: DataFrame, folder: str, encoding: str = "utf-8", mode: str = "overwrite"
) -> DataFrame:
    """Write each ``text`` to its unique ``file_path`` under a folder and return one result row per file.

    The ``status`` is ``bad_path`` (a path segment is empty, ``.`` or ``..``), ``unreadable`` (the text
    is null), ``unencodable`` (encoding would be lossy), ``exists`` (in ``create`` mode),
    ``unwritable`` (the file system rejects the path) or ``written``. A file is written only in the
    last case, and its ``byte_count`` and ``sha256`` are computed by reading it back.

    Missing folders are created, and other files are left untouched. Each file is written atomically.
    Existing file sizes are checkpointed before any task writes, so task retries are idempotent in ``append`` mode.
    """
    require_write_mode(mode)
    require_columns(texts, ["file_path", "text"], "the texts")
    require_unique_keys(texts, ["file_path"], "the table of texts")
    root = filesystem.to_portable_uri(texts.sparkSession, folder)
    write_partition = partial(
        _write_files, root=root, encoding=codecs.lookup(encoding).name, mode=mode
    )
    is_bad_path = (
        "(arrays_overlap(split(file_path, '/'), array('', '.', '..'))) IS NOT FALSE"
    )
    status_expr = f"CASE WHEN {is_bad_path} THEN 'bad_path' WHEN text IS NULL THEN 'unreadable' END AS status"
    entries = spread(texts, "file_path").selectExpr("file_path", "text", status_expr)
    if mode == "overwrite":
        entries = entries.withColumn("size", lit(None).cast("long"))
    else:
        sizes_df = flat_map_entries(
            entries.select("file_path").where(f"NOT {is_bad_path}"),
            _get_existing_file_size,
            root,
            _FILE_SIZE_SCHEMA,
        )
        entries = entries.join(checkpoint(sizes_df), "file_path", "left")
    chunks = regexp_extract_all(
        validate_utf8("text"), lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0
    )
    # Do not shuffle after this point: chunks stay ordered because the same task splits and writes them.
    entries = entries.withColumn("text", explode_outer(chunks))
    return checkpoint(
        entries.mapInArrow(write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA))
    )
