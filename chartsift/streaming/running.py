"""Helpers for starting streaming queries that can be restarted without data loss or duplicates."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chartsift.runtime import is_local_mode
from chartsift.sources.keyed_table import KeyedTable

# Keep state on disk rather than on the heap, and checkpoint changelogs rather than full snapshots.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BATCHES_PER_COMPACTION = 50

_STREAM_START_LOCK = threading.Lock()


@contextmanager
def _default_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for unset session configs. A query copies them at startup."""
    settings = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition opens its own state stores, and Spark's default of 200 is meant for a cluster.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``<folder>/progress``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped.
    Otherwise it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _STREAM_START_LOCK, _default_state_store_settings(spark):
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )


def upsert_batch(table: KeyedTable, changes: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch into a table, compacting periodically to keep reads fast."""
    table.apply(changes, batch_id)
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        table.compact()
