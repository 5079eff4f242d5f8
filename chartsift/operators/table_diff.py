"""Differences between two tables of any schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when
from pyspark.sql.types import DataType, NumericType, StringType

from chartsift.operators.checksums import (
    as_text,
    to_comparable,
    find_diff_candidates,
    find_duplicate_candidates,
)
from chartsift.schemas import quoted, require_columns

_DIFFERENCE_TYPE = (
    "struct<kind:string,column_name:string,left_value:string,right_value:string>"
)


def _null_safe_equal(
    left: Column, left_type: DataType, right: Column, right_type: DataType
) -> Column:
    if left_type.simpleString() == right_type.simpleString():
        return to_comparable(left, left_type).eqNullSafe(
            to_comparable(right, right_type)
        )
    if isinstance(left_type, NumericType) and isinstance(right_type, NumericType):
        return left.eqNullSafe(right)
    return as_text(left, left_type).eqNullSafe(as_text(right, right_type))


def _difference_struct(
    kind: str, column: str | None = None, values: Sequence[Column | None] = (None, None)
) -> Column:
    return struct(*map(lit, (kind, column, *values))).cast(_DIFFERENCE_TYPE)


def require_unique_keys(df: DataFrame, keys: Sequence[str], table_label: str) -> None:
    """Raise ``ValueError`` on duplicate keys, since they prevent matching rows one-to-one."""
    key_counts = (
        find_duplicate_candidates(df, keys)
        .groupBy(struct(*map(quoted, keys)).alias("key"))
        .count()
    )
    if duplicate := key_counts.where(col("count") > 1).first():
        raise ValueError(
            f"{table_label} has {duplicate['count']} rows with the key {duplicate['key'].asDict()}"
        )


def diff_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per ``column_name`` found on only one side, with ``kind`` ``left_column`` or ``right_column``."""
    diffs = [
        _difference_struct("left_column", name)
        for name in left.columns
        if name not in right.columns
    ]
    diffs += [
        _difference_struct("right_column", name)
        for name in right.columns
        if name not in left.columns
    ]
    return left.sparkSession.range(1, numPartitions=1).select(
        inline(array(*diffs).cast(f"array<{_DIFFERENCE_TYPE}>"))
    )


def diff_tables(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    show_all_values: bool = False,
) -> DataFrame:
    """Compare two tables on unique ``keys``, returning a row per unmatched column, unmatched row and differing cell.

    Comparisons are null-safe, including on keys, and nested values are compared in full. A column with
    mismatched types is compared numerically if both are numeric, and as strings otherwise. Left and
    right values are reported for string columns, or for all columns with ``show_all_values``.

    Both tables are scanned twice, and only the candidate rows identified by checksums are joined.
    """
    require_columns(left, keys, "the left table")
    require_columns(right, keys, "the right table")
    common_columns = [
        name for name in left.columns if name in right.columns and name not in keys
    ]

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        values = [
            f"{quoted(name)} AS {side}{index}"
            for index, name in enumerate(common_columns)
        ]
        return df.selectExpr(
            f"struct({', '.join(map(quoted, keys))}) AS key",
            f"true AS in_{side}",
            *values,
        )

    def format_value(value: Column, data_type: DataType) -> Column | None:
        return (
            as_text(value, data_type)
            if show_all_values or isinstance(data_type, StringType)
            else None
        )

    cell_diffs = []
    for index, name in enumerate(common_columns):
        lhs = expr(f"left{index}"), left.schema[name].dataType
        rhs = expr(f"right{index}"), right.schema[name].dataType
        cell_diffs.append(
            when(
                ~_null_safe_equal(*lhs, *rhs),
                _difference_struct(
                    "cell", name, (format_value(*lhs), format_value(*rhs))
                ),
            )
        )
    diffs = (
        when(col("in_right").isNull(), array(_difference_struct("left_row")))
        .when(col("in_left").isNull(), array(_difference_struct("right_row")))
        .otherwise(array(*cell_diffs))
    )
    left_candidates, right_candidates = find_diff_candidates(left, right, keys)
    joined = prepare_join_side(left_candidates, "left").join(
        prepare_join_side(right_candidates, "right"), "key", "full"
    )
    row_diffs = joined.select("key", inline(diffs)).where(col("kind").isNotNull())
    return row_diffs.select(
        "kind", "key.*", "column_name", "left_value", "right_value"
    ).unionByName(diff_columns(left, right), allowMissingColumns=True)


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare tables without a key on their common columns, returning rows whose occurrence counts differ.

    ``left_rows`` and ``right_rows`` hold the number of occurrences on each side.
    """
    common_columns = [quoted(name) for name in left.columns if name in right.columns]
    combined = left.select(*common_columns, lit(True).alias("_is_left")).unionByName(
        right.select(*common_columns, lit(False).alias("_is_left"))
    )
    counts = count_if("_is_left").alias("left_rows"), count_if(~col("_is_left")).alias(
        "right_rows"
    )
    return (
        combined.groupBy(*common_columns)
        .agg(*counts)
        .where(col("left_rows") != col("right_rows"))
    )
