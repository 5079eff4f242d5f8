"""Query plan helpers that evaluate expensive per-row expressions only once and with full parallelism."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from chartsift.sources.filesystem import get_file_size, list_input_files

# Spark's default minimum split size for a file scan.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def with_columns_no_inline(table: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters and joins will reuse instead of recomputing.

    Spark inlines a projected column's expression into every filter on it, which multiplies the cost
    of parsing or tokenizing text. A generator prevents this, even if it emits a single row.
    """
    return table.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )


def filter_without_pushdown(table: DataFrame, condition: Column) -> DataFrame:
    """Filter without pushing an expensive predicate down into upstream joins or their generated code."""
    return (
        with_columns_no_inline(table, _passes=condition)
        .where("_passes")
        .drop("_passes")
    )


def is_small_scan(table: DataFrame) -> bool:
    """Return whether the input files are too small for the scan to produce a task per core."""
    spark = table.sparkSession
    files = list_input_files(table)
    num_cores = spark.sparkContext.defaultParallelism
    cumulative_sizes = accumulate(get_file_size(spark, uri) for uri in files)
    return 0 < len(files) < num_cores and all(
        size < num_cores * _SMALLEST_SPLIT_BYTES for size in cumulative_sizes
    )


def spread(table: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small scan across all cores. Large scans and streams are returned unchanged."""
    if table.isStreaming or not is_small_scan(table):
        return table
    return table.repartition(
        table.sparkSession.sparkContext.defaultParallelism, unique_key
    )


def repartition_for_fan_out(table: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition before a fan-out, since Spark would otherwise coalesce the small input into too few tasks."""
    spark = table.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return table.repartition(num_partitions, *unique_key)


def prevent_auto_broadcast(table: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a DataFrame that is much larger than its size estimate.

    Spark estimates a function's output to be about as large as its input. A union with an empty table that has no
    statistics invalidates that estimate for all downstream joins. Hints and runtime statistics can still trigger a broadcast.
    """
    spark = table.sparkSession
    return table.union(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), table.schema)
    )
