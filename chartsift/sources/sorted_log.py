"""Store a stream's accumulated rows in sorted runs so each micro-batch reads only the relevant key ranges."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chartsift.operators.layout import prune_by_range
from chartsift.sources import filesystem

RUNS_PER_MERGE = 8

_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 2**23,
    "parquet.page.row.count.limit": 500,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


class _SortedRun(NamedTuple):
    first: int
    batches: int
    path: str


class SortedLog:
    """An append-only table with one Parquet *run* per batch, sorted by the 64-bit integer column ``order``.

    Eight runs with the same batch count are compacted into one. This keeps the run count low for
    long-running streams, and a row is rewritten once per eightfold growth. A run becomes visible once
    Spark writes its success marker. Runs superseded by compaction are no longer read and may be expired.
    """

    def __init__(self, spark: SparkSession, path: str, order: str) -> None:
        self.spark = spark
        self.path = path
        self.order = order

    def _runs(self) -> list[_SortedRun]:
        """Return the longest committed runs that cover each batch exactly once."""
        committed_runs, runs = [], []
        for marker in filesystem.glob_paths(self.spark, self.path, "run-*/_SUCCESS"):
            folder = marker.rpartition("/")[0]
            _, first_batch_id, batch_count, _ = folder.rpartition("/")[2].split("-")
            committed_runs.append(
                _SortedRun(
                    int(first_batch_id), int(batch_count), filesystem.literal(folder)
                )
            )
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.batches)):
            if run.first == sum(previous.batches for previous in runs):
                runs.append(run)
        return runs

    def _write(
        self, rows: DataFrame, first_batch_id: int, batch_count: int
    ) -> _SortedRun:
        path = f"{self.path}/run-{first_batch_id:012d}-{batch_count}-{uuid.uuid4().hex}"
        # Partition on the remaining columns too, so a skewed key can span several tasks.
        range_cols = self.order, *[name for name in rows.columns if name != self.order]
        rows.repartitionByRange(*range_cols).sortWithinPartitions(
            self.order
        ).write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
        return _SortedRun(first_batch_id, batch_count, filesystem.literal(path))

    def _read(self, runs: list[_SortedRun]) -> DataFrame:
        if not runs:
            raise ValueError(f"there is no table at {self.path}")
        return self.spark.read.parquet(*[run.path for run in runs])

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch (IDs start at 0). Replaying a batch is idempotent. ``rows`` is evaluated twice."""
        runs = self._runs()
        next_batch_id = sum(run.batches for run in runs)
        if batch_id > next_batch_id:
            raise ValueError(
                f"{self.path} lacks batch {next_batch_id} of its stream: start the stream in a new folder"
            )
        if batch_id == next_batch_id:
            runs.append(self._write(rows, batch_id, 1))
        while (
            len(tail := runs[-RUNS_PER_MERGE:]) == RUNS_PER_MERGE
            and tail[0].batches <= tail[-1].batches
        ):
            runs[-RUNS_PER_MERGE:] = [
                self._write(
                    self._read(tail), tail[0].first, sum(run.batches for run in tail)
                )
            ]

    def read(self) -> DataFrame:
        return self._read(self._runs())

    def near(self, listed: DataFrame) -> DataFrame:
        """Return all rows whose ``order`` key is in ``listed``. Rows with nearby keys may also be included."""
        return prune_by_range(self.read(), self.order, listed)
