"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    split,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from chartsift.operators.shaping import with_columns_no_inline
from chartsift.runtime import materialize_to_storage
from chartsift.schemas import require_columns

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

LOW_RESOURCE_SETTINGS = {
    # Delete a write's shuffle files when it finishes, rather than at a later garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of a batch are held off-heap, and Spark's default suits narrow rows, not documents.
    _ARROW_BATCH_BYTES: str(4 * 2**20),
}


def set_aside(table: DataFrame, **inputs: str) -> DataFrame:
    """Rename the caller's columns to avoid name collisions, and copy those in ``inputs`` to working names."""
    require_columns(table, inputs.values(), "the input")
    renamed = table.toDF(*[f"_given{i}" for i in range(len(table.columns))])
    return renamed.withColumns(
        {
            name: col(f"_given{table.columns.index(source)}")
            for name, source in inputs.items()
        }
    )


def restore_columns(
    work_df: DataFrame, table: DataFrame, /, *results: str, **computed: Column
) -> DataFrame:
    """Restore the columns renamed by ``set_aside`` and append the results, replacing any of the same name."""
    outputs = {name: col(name) for name in results} | computed
    reserved = {name.lower() for name in outputs}
    restored = [
        col(f"_given{i}").alias(name)
        for i, name in enumerate(table.columns)
        if name.lower() not in reserved
    ]
    return work_df.select(
        *restored, *[value.alias(name) for name, value in outputs.items()]
    )


def with_computed_columns(work_df: DataFrame, **expressions: str) -> DataFrame:
    """Add SQL expressions as columns that are evaluated once per row, even if a lambda references them."""
    return with_columns_no_inline(
        work_df, **{name: expr(expression) for name, expression in expressions.items()}
    )


def numbers(values: Iterable[float]) -> Column:
    """Build a literal array from one or more numbers, passed to Spark in a single call regardless of length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<double>")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def lean_settings(spark: SparkSession) -> Iterator[None]:
    """Apply, for the duration of a write, any ``LOW_RESOURCE_SETTINGS`` not already set on the session."""
    unset_keys = [
        key for key in LOW_RESOURCE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, LOW_RESOURCE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. The setting persists because the caller runs the plan later."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, LOW_RESOURCE_SETTINGS[_ARROW_BATCH_BYTES])


def checkpoint(table: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to shared storage and read it back, truncating its lineage."""
    with lean_settings(table.sparkSession):
        return materialize_to_storage(table, name)


def checkpoint_sparse(table: DataFrame, name: str) -> DataFrame:
    """Rebalance and ``checkpoint`` a result with many near-empty partitions, to avoid writing small files."""
    return checkpoint(table.hint("rebalance"), name)


def has_unique_ids(work_df: DataFrame) -> bool:
    """Return whether ``id`` is non-null and unique. Only that column is read."""
    return work_df.groupBy("id").count().where("id IS NULL OR count > 1").count() == 0


def with_row_key(work_df: DataFrame) -> DataFrame:
    """Add a unique ``row_key``: ``id`` if it is a unique, non-null integer, else a checkpointed surrogate key."""
    if isinstance(work_df.schema["id"].dataType, IntegralType) and has_unique_ids(
        work_df
    ):
        return work_df.withColumn("row_key", col("id").cast("long"))
    return checkpoint(
        work_df.withColumn("row_key", monotonically_increasing_id()), "keyed"
    )


def join_on_row_key(
    work_df: DataFrame, attributes_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a narrow table on ``row_key``. The key is not skewed, and a shuffle hash join avoids sorting the texts."""
    return work_df.join(attributes_df.hint("shuffle_hash"), "row_key", how)


def bounded_sample(table: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by content hash and checkpoint them in hash order.

    Rows are filtered before the shuffle, so the final step sees only about twice ``max_rows``.
    """
    row_hash = pmod(xxhash64(*table.columns), lit(2**62))
    fraction = min(1.0, 2 * max_rows / max(table.count(), 1))
    return checkpoint(
        table.where(row_hash < fraction * 2**62)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows),
        "sample",
    )
