"""Ingest delimited files from many sources into one typed table, without failing on invalid rows.

``files.read_columns`` fails on the first error, which suits an extract that must be complete. This
module instead accounts for every file and row: each is either loaded or quarantined with its errors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    count_if,
    element_at,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    size,
    struct,
    when,
)
from pyspark.sql.types import DateType, StructField, StructType

from chartsift.functions import delimited
from chartsift.functions.dates import parse_iso_date
from chartsift.operators.shaping import with_columns_no_inline
from chartsift.runtime import checkpoint, resolve_output_dir
from chartsift.sources import filesystem
from chartsift.sources.delimited_files import DelimitedFiles
from chartsift.sources.files import store
from chartsift.sources.ranges import RANGE_BYTES, TextRanges
from chartsift.sources.trees import METADATA_FILE_PATTERNS, FileTree

_RESERVED_COLUMNS = ("path", "row_number", "faults", "record", "accepted")


class IngestionResult(NamedTuple):
    """The stored outputs of an ingestion run.

    ``rows`` holds the typed rows with their ``path`` and ``row_number``. ``rejected`` holds each invalid
    row's raw ``record`` and validation errors (``faults``). ``files`` has one summary row per file.
    """

    rows: DataFrame
    rejected: DataFrame
    files: DataFrame


def _validation_error_when(
    condition: Column, reason: str, column: str | None = None
) -> Column:
    error = struct(
        lit(reason).alias("reason"), lit(column).cast("string").alias("column_name")
    )
    return when(condition, error)


def _cast_to_field_type(column: str, field: StructField) -> Column:
    return (
        parse_iso_date(column)
        if isinstance(field.dataType, DateType)
        else col(column).try_cast(field.dataType)
    )


@dataclass(frozen=True)
class TableLayout:
    """The expected schema of input files. A ``NOT NULL`` column must exist in every file and have a value in every row.

    ``aliases`` lists alternative names for a column, in order of preference. Dates are parsed as
    yyyy-MM-dd from the first ten characters of a cell; other types use Spark's casting rules.
    """

    schema: StructType
    aliases: Mapping[str, Sequence[str]]

    @classmethod
    def of(
        cls,
        schema: StructType | str,
        aliases: Mapping[str, Sequence[str]] | None = None,
    ) -> TableLayout:
        schema, aliases = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ), aliases or {}
        if reserved_names := [
            name for name in schema.names if name.lower() in _RESERVED_COLUMNS
        ]:
            raise ValueError(
                f"the load adds a column {reserved_names[0]!r} itself: rename yours and keep that as its alias"
            )
        if unknown_names := [name for name in aliases if name not in schema.names]:
            raise ValueError(
                f"there are aliases for {unknown_names[0]!r}, which is not in the schema"
            )
        return cls(schema, aliases)

    def _places(self) -> Column:
        """Return each schema column's 1-based position in a file's ``names``, or null if it is missing."""
        candidate_names = [
            [name, *self.aliases.get(name, ())] for name in self.schema.names
        ]
        return array(
            *[
                delimited.find_column_position("names", names)
                for names in candidate_names
            ]
        )

    def check_headers(self, files: DelimitedFiles) -> DataFrame:
        """Return ``missing_columns``, ``extra_columns`` and any file-level error (``fault``) for each ``path``."""
        headers_df = with_columns_no_inline(files.headers(), places=self._places())
        missing_flags = [col("places")[i].isNull() for i in range(len(self.schema))]
        missing_columns = [
            when(is_missing, field.name)
            for is_missing, field in zip(missing_flags, self.schema)
        ]
        missing_required = [
            is_missing
            for is_missing, field in zip(missing_flags, self.schema)
            if not field.nullable
        ]
        extra_columns = F.filter(
            "names", lambda _, i: ~array_contains(array_compact("places"), i + 1)
        )
        is_incomplete = array_contains(array(lit(False), *missing_required), True)
        return headers_df.select(
            "path",
            when(size("names") == 0, "empty")
            .when(is_incomplete, "missing_columns")
            .alias("fault"),
            array_compact(array(*missing_columns)).alias("missing_columns"),
            extra_columns.alias("extra_columns"),
        )

    def check_rows(self, files: DelimitedFiles) -> DataFrame:
        """Return each row's typed values, errors (``faults``) and, unless it is ``accepted``, its raw ``record``.

        A row with ``open_quote``, ``too_few_cells`` or ``too_many_cells`` reports only that error, since
        its cells may be misaligned with the header. Other rows report one error per ``missing_column``,
        ``missing_value`` and ``bad_value``. An empty cell is null, quoted or not. No shuffle is required.
        """
        fields = list(enumerate(self.schema))
        rows_df = files.rows(places=self._places(), width=size("names"))
        text_columns = {
            f"text{i}": delimited.cell_value(get("cells", col("places")[i] - 1))
            for i, _ in fields
        }
        rows_df = with_columns_no_inline(rows_df, **text_columns)
        rows_df = with_columns_no_inline(
            rows_df,
            **{
                f"value{i}": _cast_to_field_type(f"text{i}", field)
                for i, field in fields
            },
        )

        def validate_cell(i: int, field: StructField) -> Column:
            required_checks = {
                "missing_column": col("places")[i].isNull(),
                "missing_value": isnull(f"text{i}"),
            }
            cast_failed = isnotnull(f"text{i}") & isnull(f"value{i}")
            checks = ({} if field.nullable else required_checks) | {
                "bad_value": cast_failed
            }
            return coalesce(
                *[
                    _validation_error_when(check, reason, field.name)
                    for reason, check in checks.items()
                ]
            )

        row_error = coalesce(
            _validation_error_when(
                delimited.has_unclosed_quote(element_at("cells", -1)), "open_quote"
            ),
            _validation_error_when(size("cells") < col("width"), "too_few_cells"),
            _validation_error_when(size("cells") > col("width"), "too_many_cells"),
        )
        cell_errors = array_compact(
            array(*[validate_cell(i, field) for i, field in fields])
        )
        rows_df = with_columns_no_inline(
            rows_df,
            faults=when(row_error.isNotNull(), array(row_error)).otherwise(cell_errors),
        )
        is_accepted = size("faults") == 0
        return rows_df.select(
            "path",
            "row_number",
            *[col(f"value{i}").alias(field.name) for i, field in fields],
            "faults",
            when(~is_accepted, array_join("cells", files.separator)).alias("record"),
            is_accepted.alias("accepted"),
        )


def _open_delimited_files(
    tree: FileTree, separator: str, range_bytes: int
) -> tuple[DelimitedFiles, DataFrame]:
    """Return a reader for the decodable files, and the ``path`` of each file that cannot be decoded."""
    if not tree.root:
        texts_df = tree.texts().withColumn(
            "text", regexp_replace("text", r"\A\uFEFF", "")
        )
        return DelimitedFiles.whole(texts_df.dropna(), separator), texts_df.where(
            "text IS NULL"
        ).select("path")
    ranges = TextRanges(tree, range_bytes, decompress=True)
    readability_df = checkpoint(ranges.readability())
    readable_ranges = replace(
        ranges, tree=tree.only(readability_df.where("readable").select("path"))
    )
    return DelimitedFiles.split(readable_ranges, separator), readability_df.where(
        "NOT readable"
    ).select("path")


def load_tree(
    tree: FileTree,
    layout: TableLayout,
    output_dir: str,
    separator: str = ",",
    range_bytes: int = RANGE_BYTES,
) -> IngestionResult:
    """Load a stored or file system tree into ``rows`` and ``files`` under ``output_dir``. See ``load_delimited``."""
    files, unreadable_df = _open_delimited_files(tree, separator, range_bytes)
    validated_df = layout.check_rows(files)
    validated_df.write.mode("overwrite").partitionBy("accepted").parquet(
        f"{output_dir}/rows"
    )
    stored_df = validated_df.sparkSession.read.schema(validated_df.schema).parquet(
        filesystem.literal(f"{output_dir}/rows")
    )

    counts_df = stored_df.groupBy("path").agg(
        count_if("accepted").alias("good"), expr("count_if(NOT accepted) AS bad")
    )
    file_checks_df = layout.check_headers(files).union(
        unreadable_df.selectExpr("path", "'unreadable'", "NULL", "NULL")
    )
    summary_df = file_checks_df.join(counts_df, "path", "left").selectExpr(
        "path",
        "coalesce(fault, IF(bad > 0, 'rows_rejected', 'loaded')) AS status",
        "zeroifnull(good) AS loaded_rows",
        "zeroifnull(bad) AS rejected_rows",
        "missing_columns",
        "extra_columns",
    )
    return IngestionResult(
        stored_df.where("accepted").drop("faults", "record", "accepted"),
        stored_df.where("NOT accepted").select(
            "path", "row_number", "faults", "record"
        ),
        store(summary_df, f"{output_dir}/files"),
    )


def load_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    output_dir: str | None = None,
    *,
    aliases: Mapping[str, Sequence[str]] | None = None,
    separator: str = ",",
    encoding: str = "utf-8",
    range_bytes: int = RANGE_BYTES,
) -> IngestionResult:
    """Load a delimited file or all files under a folder, using each file's header. See ``TableLayout`` for the schema.

    Rows are parsed and written once, to ``rows/accepted=true`` or ``rows/accepted=false``, and large
    files are split across tasks. A file's ``status`` is ``loaded``, ``rows_rejected``, ``missing_columns``,
    ``empty`` or ``unreadable``. A single invalid byte marks the whole file unreadable, since its
    encoding may be wrong. A file that cannot be decompressed fails the job.
    """
    layout = TableLayout.of(schema, aliases)
    tree = FileTree.in_folder(spark, path, encoding, METADATA_FILE_PATTERNS)
    return load_tree(
        tree,
        layout,
        resolve_output_dir(spark, "intake", output_dir),
        separator,
        range_bytes,
    )
