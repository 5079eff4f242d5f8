"""Path and file utilities backed by the same Hadoop file system that Spark uses."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def _get_qualified_uri(spark: SparkSession, path: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri()


def to_portable_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI for non-Hadoop tools, mapping the Hadoop-specific ``s3a`` scheme to ``s3``."""
    uri = _get_qualified_uri(spark, path)
    scheme = {"s3a": "s3"}.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"


def get_size_if_file(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or ``None`` if the path is a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_file_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a file unless it already exists, and return whether it was created.

    On file systems where a rename never overwrites, such as HDFS, only one concurrent writer succeeds.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return True
    fs.delete(temp_path, False)
    return False


def list_input_files(df: DataFrame) -> Sequence[str]:
    """Return a DataFrame's input file URIs, fetched lazily from the JVM so that counting even a million is cheap."""
    return df._jdf.inputFiles()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the file size in bytes for a URI from ``list_input_files``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, spark._jvm.java.net.URI(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary folder written by this run for deletion when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def literal(path: str) -> str:
    """Escape glob metacharacters, such as brackets and asterisks, so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def has_glob_chars(spark: SparkSession, path: str) -> bool:
    """Return whether the fully qualified path contains a glob metacharacter."""
    qualified_path = _get_qualified_uri(spark, path).getPath()
    return literal(qualified_path) != qualified_path


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in a folder that match a glob pattern, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{literal(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )
