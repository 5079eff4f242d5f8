"""Diff the sheets of expected and actual files, using the cell rows produced by ``sources.sheets``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    element_at,
    expr,
    from_json,
    lit,
    map_values,
    map_zip_with,
)

from chartsift.runtime import checkpoint

DIFFERENCE_COLUMNS = (
    "path",
    "kind",
    "sheet",
    "row_number",
    "column_name",
    "expected_text",
    "actual_text",
    "expected_number",
    "actual_number",
)

_SIDES = ("expected", "actual")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def diff_sheets(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return one row per ``missing_sheet``, ``expected_column``, ``actual_column``, ``row_count`` or ``cell`` difference.

    Cells are grouped by address, so a large sheet is compared across many tasks. Only columns present on
    both sides are compared, a missing cell is treated as null, and extra sheets in ``actual`` are ignored.
    """
    combined = expected.withColumn("side", lit(_SIDES[0])).union(
        actual.withColumn("side", lit(_SIDES[1]))
    )

    def aggregate_per_side(**templates: str) -> list[Column]:
        return [
            expr(f"{sql.format(side)} AS {side}_{name}")
            for side in _SIDES
            for name, sql in templates.items()
        ]

    cell_aggs = aggregate_per_side(
        has="bool_or(side = '{}')",
        text="max(IF(side = '{}', text, NULL))",
        number="max(IF(side = '{}', number, NULL))",
    )
    is_metadata = "row_number = 0 OR column_name IS NULL"
    is_equal = "expected_text <=> actual_text AND expected_number <=> actual_number"
    paired = combined.groupBy("path", "sheet", "row_number", "column_name").agg(
        *cell_aggs
    )
    paired = checkpoint(paired.where(f"{is_metadata} OR NOT ({is_equal})"))

    sheet_aggs = aggregate_per_side(
        rows="max(IF({}_has, row_number, NULL))",
        names="collect_set(IF({}_has, column_name, NULL))",
    )
    sheets = (
        paired.where(is_metadata)
        .groupBy("path", "sheet")
        .agg(*sheet_aggs)
        .where("expected_rows IS NOT NULL")
    )
    column_diff_exprs = [
        f"transform(array_except({side}_names, {other_side}_names), name -> ('{side}_column', name))"
        for side, other_side in (_SIDES, _SIDES[::-1])
    ]
    row_count_sql = "IF(expected_rows = actual_rows, array(), array(('row_count', string(NULL) AS name)))"
    missing_sheet_sql = "array(('missing_sheet', string(NULL) AS name))"
    diffs_sql = f"IF(actual_rows IS NULL, {missing_sheet_sql}, concat({', '.join(column_diff_exprs)}, {row_count_sql}))"
    common_columns = sheets.selectExpr(
        "path",
        "sheet",
        "explode(array_intersect(expected_names, actual_names)) AS column_name",
    )
    cell_diffs = paired.where(f"NOT ({is_metadata})").join(
        common_columns, ["path", "sheet", "column_name"], "left_semi"
    )
    structure_diffs = sheets.selectExpr(
        "path", "sheet", f"inline({diffs_sql}) AS (kind, column_name)"
    )
    return union_by_name(
        cell_diffs.withColumn("kind", lit("cell")), structure_diffs
    ).select(*DIFFERENCE_COLUMNS)


def sheet_status(expected_col: str, actual_col: str) -> Column:
    """Compare two workbook digests and return the most severe status across their sheets.

    In decreasing severity: ``missing_sheet``, ``columns_differ``, ``values_differ``, ``same``.
    """
    sheets = [
        from_json(digest, "map<string,struct<columns:string,values:string>>")
        for digest in (expected_col, actual_col)
    ]

    def get_severity_rank(_: Column, expected: Column, actual: Column) -> Column:
        conditions = [
            expected.isNotNull() & actual.isNull(),
            expected["columns"] != actual["columns"],
            expected != actual,
            lit(True),
        ]
        return array_position(array(*conditions), True).cast("int")

    most_severe_rank = array_min(map_values(map_zip_with(*sheets, get_severity_rank)))
    return element_at(
        lit(["missing_sheet", "columns_differ", "values_differ", "same"]),
        most_severe_rank,
    )
