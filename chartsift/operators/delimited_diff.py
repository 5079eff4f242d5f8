"""Diff expected and actual delimited files of any size, by row number or by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    expr,
    get,
    sort_array,
    transform,
)

from chartsift.functions import delimited
from chartsift.operators.checksums import find_diff_candidates
from chartsift.operators.joins import fits_broadcast, join_lookup, apply_bloom_filter
from chartsift.operators.sheet_diff import union_by_name
from chartsift.runtime import checkpoint
from chartsift.sources.delimited_files import DelimitedFiles


def _read_row_values(
    files: DelimitedFiles, selected_columns: Column | str = "names"
) -> DataFrame:
    """Read each row's ``values`` in the order of its file's sorted, distinct ``columns``. Empty cells become null."""
    columns = sort_array(array_distinct(selected_columns))
    rows = files.rows(
        columns=columns,
        places=transform(columns, lambda name: array_position("names", name)),
    )
    values = transform(
        "places",
        lambda position: delimited.cell_value(get("cells", position.cast("int") - 1)),
    )
    return rows.select("path", "row_number", "columns", values.alias("values"))


def _join_headers(expected: DelimitedFiles, actual: DelimitedFiles) -> DataFrame:
    return (
        expected.headers()
        .toDF("path", "expected")
        .join(actual.headers().toDF("path", "actual"), "path")
    )


def table_statuses(expected: DelimitedFiles, actual: DelimitedFiles) -> DataFrame:
    """Classify each shared ``path`` as ``columns_differ``, ``values_differ`` or ``same``. Only checksums are shuffled."""
    row_hash = "xxhash64(row_number, transform(values, value -> coalesce(value, '')))"
    checksums = (
        _read_row_values(expected)
        .union(_read_row_values(actual))
        .groupBy("path")
        .agg(expr(f"bit_xor({row_hash}) AS checksum"))
    )
    status = """
        CASE WHEN sort_array(array_distinct(expected)) != sort_array(array_distinct(actual)) THEN 'columns_differ'
        WHEN checksum != 0 THEN 'values_differ' ELSE 'same' END AS status
    """
    return (
        _join_headers(expected, actual)
        .join(checksums, "path", "left")
        .selectExpr("path", status)
    )


def cell_differences(expected: DelimitedFiles, actual: DelimitedFiles) -> DataFrame:
    """Return one row per ``path``, ``row_number`` and shared ``column_name`` whose values differ.

    A row missing from one file is treated as all nulls. Only rows flagged by the checksums are joined.
    """
    cells = "map_filter(map_from_arrays(columns, values), (name, value) -> value IS NOT NULL) AS cells"
    keys = ["path", "row_number"]
    expected_rows, actual_rows = find_diff_candidates(
        *[
            _read_row_values(files).selectExpr(*keys, cells)
            for files in (expected, actual)
        ],
        keys,
    )
    joined = expected_rows.toDF(*keys, "old").join(
        actual_rows.toDF(*keys, "new"), keys, "full"
    )
    cell_pairs = "map_zip_with(coalesce(old, map()), coalesce(new, map()), (name, old, new) -> array(old, new))"
    mismatches = joined.selectExpr(
        *keys, f"explode({cell_pairs}) AS (column_name, pair)"
    ).where("NOT pair[0] <=> pair[1]")
    shared_columns = checkpoint(
        _join_headers(expected, actual).selectExpr(
            "path", "array_intersect(expected, actual) AS shared"
        )
    )
    return (
        join_lookup(mismatches, shared_columns, "path", "inner", spread_by="row_number")
        .where("array_contains(shared, column_name)")
        .selectExpr(
            *keys, "column_name", "pair[0] AS expected_value", "pair[1] AS actual_value"
        )
    )


def _find_surplus_rows(
    expected: DelimitedFiles, actual: DelimitedFiles, shared_columns: DataFrame
) -> DataFrame:
    """Return rows whose counts differ, with the excess ``copies``, their side (``is_expected``) and first row number.

    Rows are counted by hash first, so only those with mismatched counts are shuffled in full.
    """
    can_broadcast = fits_broadcast(shared_columns)

    def read_signed_rows(files: DelimitedFiles, sign: int) -> DataFrame:
        splits = join_lookup(
            files.pieces,
            shared_columns,
            "path",
            "left",
            spread_by="label",
            small=can_broadcast,
        )
        rows = _read_row_values(
            replace(files, pieces=splits), coalesce("shared", "names")
        )
        row_hash = "xxhash64(path, transform(values, value -> coalesce(value, ''))) AS row_hash"
        return rows.selectExpr("*", f"{sign} AS sign", row_hash)

    rows = read_signed_rows(expected, 1).union(read_signed_rows(actual, -1))
    mismatched_hashes = (
        rows.groupBy("row_hash")
        .agg(F.sum("sign").alias("balance"))
        .where("balance != 0")
    )
    count_diffs = (
        apply_bloom_filter(rows, mismatched_hashes, "row_hash")
        .groupBy("path", "columns", "values")
        .agg(
            expr("abs(sum(sign)) AS copies"),
            expr("sum(sign) > 0 AS is_expected"),
            expr(
                "IF(sum(sign) > 0, min(row_number) FILTER (WHERE sign > 0), NULL) AS expected_row"
            ),
            expr(
                "IF(sum(sign) < 0, min(row_number) FILTER (WHERE sign < 0), NULL) AS actual_row"
            ),
        )
    )
    return checkpoint(count_diffs.where("copies > 0"))


def row_differences(
    expected: DelimitedFiles, actual: DelimitedFiles, keys: Sequence[str]
) -> DataFrame:
    """Diff files with the same path regardless of row order, so a missing row does not misalign the rest.

    Rows that are equal in the shared columns are matched one-to-one and dropped. If a ``key`` (the values
    of the ``keys`` columns) then has exactly one row per side, each differing cell is reported with ``kind``
    ``cell``. Every other remaining row is reported once as a ``missing_row`` or ``extra_row``, with its
    number of ``copies`` and its first row number; rows with ambiguous keys are not paired. A column on only
    one side is reported as an ``expected_column`` or ``actual_column``. Such columns and empty cells are
    null in a key, and key comparison is null-safe. Rows are never collected per key, however skewed it is.
    """
    column_diff_exprs = (
        "array_except(expected, actual) AS expected_column",
        "array_except(actual, expected) AS actual_column",
    )
    schema_drift = _join_headers(expected, actual).selectExpr(
        "path", "array_intersect(expected, actual) AS shared", *column_diff_exprs
    )
    schema_drift = checkpoint(
        schema_drift.where("size(expected_column) + size(actual_column) > 0")
    )
    column_diffs = schema_drift.unpivot(
        "path", ["expected_column", "actual_column"], "kind", "names"
    )

    key = array(
        *[
            get("values", delimited.find_column_position("columns", [name]) - 1)
            for name in keys
        ]
    )
    surplus = _find_surplus_rows(
        expected, actual, schema_drift.select("path", "shared")
    ).withColumn("key", key.cast("array<string>"))
    changed = surplus.groupBy("path", "columns", "key").agg(
        expr(
            "sum(copies) = 2 AND count_if(is_expected) = 1 AND count(*) = 2 AS is_pair"
        ),
        expr("max(values) FILTER (WHERE is_expected) AS expected_value"),
        expr("max(values) FILTER (WHERE NOT is_expected) AS actual_value"),
        *[F.max(name).alias(name) for name in ("expected_row", "actual_row")],
    )
    changed = changed.where("is_pair").withColumnRenamed("columns", "column_name")
    matched = changed.selectExpr(
        "path", "explode(array(expected_value, actual_value)) AS values"
    )

    location_columns = "key", "expected_row", "actual_row"
    unmatched = surplus.join(matched, ["path", "values"], "left_anti")
    explode_cells_expr = "inline(arrays_zip(column_name, expected_value, actual_value))"
    cells = changed.selectExpr(
        "path", "'cell' AS kind", *location_columns, "1L AS copies", explode_cells_expr
    )
    return union_by_name(
        unmatched.selectExpr(
            "path",
            "IF(is_expected, 'missing_row', 'extra_row') AS kind",
            *location_columns,
            "copies",
        ),
        cells.where("NOT expected_value <=> actual_value"),
        column_diffs.selectExpr("path", "kind", "explode(names) AS column_name"),
    )
