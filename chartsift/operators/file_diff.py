"""Diff expected and actual files, given as DataFrames of ``path`` and ``text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    arrays_zip,
    coalesce,
    col,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from chartsift.functions import delimited
from chartsift.functions.spans import DELETED, diff_spans
from chartsift.operators.long_texts import LONG_TEXT_CHARS, split_long_pairs
from chartsift.operators.shaping import with_columns_no_inline, spread

_SIDES = ("expected", "actual")


def is_table(path: str = "path") -> Column:
    """Return whether a file is compared as a table rather than as text."""
    return col(path).contains(".csv")


def is_workbook() -> Column:
    """Return whether a file is compared sheet by sheet."""
    return col("path").contains(".xlsx") & ~is_table()


def compare_digests(
    expected: DataFrame, actual: DataFrame, fallback_status: Column | None = None
) -> DataFrame:
    """Add a digest-based ``status`` to each expected ``path``: ``missing``, ``unreadable`` or ``same``.

    A null digest means the file could not be read. If the digests differ, the status is ``fallback_status``
    (null by default), which may reference ``digest`` and ``delivered.digest``.
    """
    actual_digests = actual.selectExpr("path", "struct(digest) AS delivered")
    status = """
        CASE WHEN delivered IS NULL THEN 'missing' WHEN digest = delivered.digest THEN 'same'
        WHEN digest IS NULL OR delivered.digest IS NULL THEN 'unreadable' END
    """
    joined = expected.join(actual_digests, "path", "left")
    return joined.withColumn(
        "status", coalesce(expr(status), lit(fallback_status))
    ).drop("digest", "delivered")


def pair_texts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Join the ``expected`` and ``actual`` texts on ``path``. The functions below expect pairs that differ."""
    pairs = expected.withColumnRenamed("text", "expected").join(
        actual.withColumnRenamed("text", "actual"), "path"
    )
    return spread(pairs, "path")


def diff_text_spans(
    pairs: DataFrame, long_text_chars: int = LONG_TEXT_CHARS
) -> DataFrame:
    """Return one row per character span deleted from (``-``) or inserted into (``+``) an expected text.

    Text pairs longer than ``long_text_chars`` are split across tasks.
    """
    spans = split_long_pairs(pairs, long_text_chars).select(
        "*", inline(diff_spans(*_SIDES))
    )
    offset = when(col("diff_type") == DELETED, col("expected_at")).otherwise(
        col("actual_at")
    )
    bounds = [(col(name) + offset).alias(name) for name in ("startidx", "endidx")]
    return spans.select("path", "diff_type", *bounds, "span_text")


def _count_changed_chars(pairs: DataFrame, lengths: DataFrame) -> DataFrame:
    """Compute ``changed_chars`` from ``pairs`` and ``expected_chars`` from ``lengths.chars`` for each ``path``."""
    changes = diff_text_spans(pairs).selectExpr(
        "path", "NULL AS chars", "endidx - startidx AS changed"
    )
    aggregates = expr("int(max(chars)) AS expected_chars"), expr(
        "int(sum(changed)) AS changed_chars"
    )
    return (
        changes.union(lengths.selectExpr("path", "chars", "0"))
        .groupBy("path")
        .agg(*aggregates)
    )


def _rated(char_counts: DataFrame, threshold: float) -> DataFrame:
    percent = try_divide(col("changed_chars") * 100.0, col("expected_chars"))
    failed = coalesce(percent > threshold, col("changed_chars") > 0)
    return char_counts.withColumns({"percent_diff": percent, "failed": failed})


def compute_change_ratios(
    pairs: DataFrame, lengths: DataFrame, threshold: float
) -> DataFrame:
    """Compute changed characters as a percentage of the expected ``chars``. ``lengths`` also covers unchanged paths.

    A pair is marked ``failed`` if the percentage exceeds ``threshold``, or if anything was added to an empty text.
    """
    return _rated(_count_changed_chars(pairs, lengths), threshold)


def _with_parsed_tables(pairs: DataFrame, separator: str) -> DataFrame:
    """Add the header (``<side>_names``) and raw rows (``<side>_rows``) for both sides."""
    with_records = with_columns_no_inline(
        pairs,
        **{f"{side}_records": delimited.records(side, separator) for side in _SIDES},
    )
    return with_columns_no_inline(
        with_records,
        **{
            f"{side}_names": delimited.header(f"{side}_records", separator)
            for side in _SIDES
        },
        **{f"{side}_rows": delimited.body(f"{side}_records") for side in _SIDES},
    )


def _diff_row_cells(expected_row: Column, actual_row: Column, separator: str) -> Column:
    """Return the cells that differ between two raw rows, comparing only shared columns."""

    def compare_cells(expected_cells: Column, actual_cells: Column) -> Column:
        cell_pairs = transform(
            array_intersect("expected_names", "actual_names"),
            lambda name: struct(
                name.alias("column_name"),
                delimited.get_cell_by_name(
                    expected_cells, "expected_names", name
                ).alias("expected_value"),
                delimited.get_cell_by_name(actual_cells, "actual_names", name).alias(
                    "actual_value"
                ),
            ),
        )
        return F.filter(
            cell_pairs,
            lambda cell: ~cell["expected_value"].eqNullSafe(cell["actual_value"]),
        )

    # Zip two single-element arrays so each row is parsed once, not once per column.
    parsed_rows = [
        array(delimited.cells(row, separator)) for row in (expected_row, actual_row)
    ]
    is_identical = expected_row.eqNullSafe(actual_row) & (
        col("expected_names") == col("actual_names")
    )
    return when(is_identical, array()).otherwise(
        flatten(zip_with(*parsed_rows, compare_cells))
    )


def diff_cells(pairs: DataFrame, separator: str = ",") -> DataFrame:
    """Return one row per differing cell of two delimited files, compared as strings by row number and column name."""
    tables = _with_parsed_tables(pairs, separator)
    rows = tables.select(
        "path",
        "expected_names",
        "actual_names",
        posexplode(arrays_zip("expected_rows", "actual_rows")),
    )
    cell_diffs = _diff_row_cells(
        col("col.expected_rows"), col("col.actual_rows"), separator
    )
    return rows.select("path", (col("pos") + 1).alias("row_number"), inline(cell_diffs))


def table_statuses(pairs: DataFrame, separator: str = ",") -> DataFrame:
    """Return the ``status`` of each pair of delimited texts: ``columns_differ``, ``values_differ`` or ``same``."""
    column_sets = [sort_array(array_distinct(f"{side}_names")) for side in _SIDES]
    diff_counts = zip_with(
        "expected_rows",
        "actual_rows",
        lambda expected, actual: size(_diff_row_cells(expected, actual, separator)),
    )
    status = (
        when(column_sets[0] != column_sets[1], "columns_differ")
        .when(
            (size("expected_rows") != size("actual_rows"))
            | (array_max(diff_counts) > 0),
            "values_differ",
        )
        .otherwise("same")
    )
    return _with_parsed_tables(pairs, separator).select("path", status.alias("status"))
