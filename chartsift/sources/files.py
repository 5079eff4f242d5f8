"""Readers and writers for delimited files, text files and stored results."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    nullif,
    regexp_replace,
    sha2,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from chartsift.functions.text import decode_text
from chartsift.operators.dictionary import Dictionary
from chartsift.operators.shaping import with_columns_no_inline
from chartsift.runtime import checkpoint, resolve_output_dir
from chartsift.schemas import require_columns
from chartsift.sources import filesystem
from chartsift.sources.delimited_files import DelimitedFiles
from chartsift.sources.ranges import RANGE_BYTES, TextRanges
from chartsift.sources.sheets import WORKBOOK_SUFFIX, read_workbooks
from chartsift.sources.trees import METADATA_FILE_PATTERNS, FileTree

# Maps each supported write mode to its Spark save mode.
WRITE_MODES = {"overwrite": "overwrite", "append": "append", "create": "errorifexists"}

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, path: str, separator: str = ";") -> None:
    """Write delimited files with a header, overwriting existing output. Empty strings are quoted; nulls are not."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, sep=separator, lineSep="\n").csv(
        path
    )


def read_export(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = ";"
) -> DataFrame:
    """Read ``write_delimited`` output losslessly, failing if a file's header does not match the schema."""
    # Spark reads a quoted empty cell as null unless nullValue is a sentinel that no cell can match.
    round_trip_options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
    }
    reader = spark.read.options(
        **_CSV_OPTIONS, **round_trip_options, sep=separator, mode="FAILFAST"
    )
    return reader.csv(filesystem.literal(path), schema=schema)


def _build_text_ranges(
    spark: SparkSession, path: str, encoding: str, range_bytes: int
) -> TextRanges:
    return TextRanges(
        FileTree.in_folder(spark, path, encoding, METADATA_FILE_PATTERNS),
        range_bytes,
        decompress=True,
    )


def read_columns(
    spark: SparkSession,
    path: str,
    required: Sequence[str | tuple[str, ...]],
    optional: Sequence[str] = (),
    *,
    separator: str = ";",
    encoding: str = "utf-8",
    numbered: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read selected columns as strings from a delimited file or all files under a folder, using each file's header.

    A tuple lists aliases: the first one present in a file is read, and the column takes the tuple's
    first name. A missing ``required`` column raises an error; a missing ``optional`` column is null for
    that file. Files may differ in column order, extra or unnamed columns, and line endings.
    See ``DelimitedFiles.columns``.
    """
    files = DelimitedFiles.split(
        _build_text_ranges(spark, path, encoding, range_bytes), separator
    )
    required_aliases = [
        (names,) if isinstance(names, str) else names for names in required
    ]
    missing_columns = [
        when(~arrays_overlap("names", lit(list(names))), names[0])
        for names in required_aliases
    ]
    headers_df = (
        files.headers()
        .where(size("names") > 0)
        .withColumn("lacking", concat_ws(", ", *missing_columns))
    )
    header_check = headers_df.orderBy(desc("lacking"), "path").first()
    if header_check is None:
        raise ValueError(f"there is no header in {path}")
    if header_check.lacking:
        raise ValueError(
            f"missing column(s) in {header_check.path} of {path}: {header_check.lacking}"
        )
    return files.columns(
        {names[0]: names for names in [*required_aliases, *zip(optional)]}, numbered
    )


def read_delimited(
    spark: SparkSession, path: str, separator: str = ",", encoding: str = "utf-8"
) -> DataFrame:
    """Read the union of the delimited files' columns, as strings to preserve leading zeros in IDs.

    Each file is parsed with its own header. Empty cells and columns missing from a file are null.
    """
    files = DelimitedFiles.split(
        _build_text_ranges(spark, path, encoding, RANGE_BYTES), separator
    )
    positions_by_name = (
        files.layouts()
        .selectExpr("path", "posexplode(names) AS (place, name)")
        .groupBy("name")
    )
    names = [
        name
        for name, _ in positions_by_name.agg(expr("min(struct(path, place)) AS seen"))
        .orderBy("seen")
        .collect()
    ]
    if not names:
        raise ValueError(f"there is no header in {path}")
    df = files.columns({f"column{i}": [name] for i, name in enumerate(names)})
    return df.select(*[nullif(column, lit("")) for column in df.columns]).toDF(*names)


def read_first_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a workbook's first sheet as string columns, using its first row as the header."""
    (workbook,) = read_workbooks(FileTree.in_folder(spark, path))
    if workbook.digests().dropna().isEmpty():
        raise ValueError(f"{path} is not a workbook")
    cells_df = checkpoint(
        workbook.cells().where("sheet_number = 0 AND column_name IS NOT NULL")
    )
    names = [
        cell.column_name
        for cell in cells_df.where("row_number = 0").orderBy("column_number").collect()
    ]
    value = coalesce("text", regexp_replace(col("number").cast("string"), r"\.0$", ""))
    pivoted = (
        cells_df.where("row_number > 0")
        .groupBy(col("row_number").alias("_row"))
        .pivot("column_name", names)
    )
    return pivoted.agg(F.max(value)).drop("_row")


def read_dictionary(
    spark: SparkSession, path: str, separator: str = ",", encoding: str = "utf-8"
) -> Dictionary:
    """Read a dictionary from a ``.xlsx``, ``.parquet`` or delimited file and name it after the file."""
    file_path = PurePosixPath(path)
    if file_path.suffix == WORKBOOK_SUFFIX:
        return Dictionary(read_first_sheet(spark, path), file_path.stem)
    if file_path.suffix == ".parquet":
        return Dictionary(spark.read.parquet(filesystem.literal(path)), file_path.stem)
    return Dictionary(
        checkpoint(read_delimited(spark, path, separator, encoding)), file_path.stem
    )


def store(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write a DataFrame as ``parquet`` or ``csv``, overwriting existing output, and return the stored copy."""
    if file_format == "csv":
        # People open these files by hand, so rebalance to write a few files rather than one per task.
        write_delimited(df.hint("rebalance"), path)
        return read_export(df.sparkSession, path, df.schema)
    if file_format != "parquet":
        raise ValueError(f"the format must be parquet or csv, not {file_format!r}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.literal(path))


def append_new_rows(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows whose unique ``key`` is not stored yet, and return the full stored table."""
    reader = df.sparkSession.read.schema(df.schema)
    if filesystem.exists(df.sparkSession, path):
        df = df.join(
            reader.parquet(filesystem.literal(path)).select(key), key, "left_anti"
        )
    df.write.mode("append").parquet(path)
    return reader.parquet(filesystem.literal(path))


def require_write_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(
            f"the mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}"
        )


def write_lines(
    df: DataFrame, path: str, mode: str = "overwrite", folder_by: str | None = None
) -> None:
    """Write a single string column as UTF-8 lines, optionally partitioned into a subfolder per ``folder_by`` value.

    Missing parent folders are created. ``mode`` is ``overwrite``, ``append`` or ``create``, which fails
    if the target exists. Each subfolder is a separate write, so ``folder_by`` should have low cardinality.
    """
    require_write_mode(mode)
    if folder_by is None:
        df.write.mode(WRITE_MODES[mode]).text(path, lineSep="\n")
        return
    # Spark would name the folders "column=value". Stage the rows to compute them once, then write each partition.
    spark = df.sparkSession
    staging_dir = resolve_output_dir(df.sparkSession, "lines")
    df.write.partitionBy(folder_by).parquet(staging_dir)
    filesystem.delete_on_exit(spark, staging_dir)
    partitions = {
        partition_dir.rpartition("=")[2]: partition_dir
        for partition_dir in filesystem.glob_paths(spark, staging_dir, "*=*")
    }
    if invalid_names := [
        name for name in partitions if not re.fullmatch(r"[^\W_][\w-]*", name)
    ]:
        raise ValueError(
            f"{invalid_names[0]!r} cannot name a folder: use letters, digits, - and _"
        )
    df.limit(0).write.mode(WRITE_MODES[mode]).partitionBy(folder_by).text(path)
    for name, partition_dir in partitions.items():
        spark.read.parquet(filesystem.literal(partition_dir)).write.mode("append").text(
            f"{path}/{name}", lineSep="\n"
        )


def decode_files(files_df: DataFrame) -> DataFrame:
    """Convert ``file_path``, ``charset`` and ``content`` into ``file_path``, ``readable``, ``text`` and ``chars``.

    A file that cannot be decoded gets a null ``text`` instead of failing the job.
    """
    require_columns(files_df, ["file_path", "charset", "content"], "the files")
    decoded_df = with_columns_no_inline(
        files_df, text=decode_text(col("content"), col("charset"))
    )
    return decoded_df.select(
        "file_path",
        isnotnull("text").alias("readable"),
        "text",
        length("text").alias("chars"),
    )


def read_json_lines(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read each non-blank line as a ``payload`` with its ``digest``, from all files under a folder regardless of name."""
    chunks_df = _build_text_ranges(spark, folder, "utf-8", range_bytes).lines()
    text = regexp_replace(col("content").cast("string"), r"\A\uFEFF", "")
    lines_df = chunks_df.select(explode(split(text, r"[\r\n]")).alias("payload")).where(
        col("payload").rlike(r"\S")
    )
    return lines_df.select(sha2("payload", 256).alias("digest"), "payload")
