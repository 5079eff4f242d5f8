"""Upserts and deletes on plain Parquet, with write cost proportional to the changes rather than the table size."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from chartsift.operators.joins import join_lookup
from chartsift.schemas import DELETED_COLUMN
from chartsift.sources import filesystem


class _Version(NamedTuple):
    number: int
    path: str


class KeyedTable:
    """A merge-on-read table stored as versioned Parquet writes: a full snapshot followed by change sets.

    A change set replaces all rows for the keys it contains, or deletes them where its ``_deleted``
    column is true. A write is committed once Spark adds its ``_SUCCESS`` marker and no files are ever
    removed, so an interrupted job leaves the previous version readable. Concurrent writers are not
    supported. If a key can have many rows, ``spread_by`` names a column that varies within the key,
    used to mitigate join skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        spread_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.spread_by = spread_by

    def _versions(self) -> list[_Version]:
        """List the committed versions, starting at the latest snapshot."""
        versions: list[_Version] = []
        for marker in filesystem.glob_paths(
            self.spark, self.path, "*-{full,changes}-*/_SUCCESS"
        ):
            version_dir = marker.rpartition("/")[0]
            number, kind, _ = version_dir.rpartition("/")[2].split("-")
            if kind == "full":
                versions.clear()
            versions.append(_Version(int(number), filesystem.literal(version_dir)))
        return versions

    @property
    def version(self) -> int:
        """The latest committed version number, or -1 if there is none."""
        return max((version.number for version in self._versions()), default=-1)

    def exists(self) -> bool:
        return self.version >= 0

    def _write(self, rows: DataFrame, number: int, kind: str) -> None:
        if DELETED_COLUMN not in rows.columns:
            rows = rows.withColumn(DELETED_COLUMN, lit(False))
        writer = rows.withColumn("_version", lit(number).cast("long")).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{number:012d}-{kind}-{uuid.uuid4().hex}")

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents by writing ``rows`` as a new snapshot."""
        self._write(rows, self.version + 1, "full")

    def apply(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Apply upserts and deletes. Streaming callers pass ``batch_id`` to make batch replays idempotent."""
        self._write(
            changes_df, self.version + 1 if batch_id is None else batch_id, "changes"
        )

    def compact(self) -> None:
        """Merge the change sets into a new snapshot. Older folders are then no longer read and may be expired."""
        self._write(self.read(with_deleted=True), self.version, "full")

    def read(self, with_deleted: bool = False, with_changes: bool = True) -> DataFrame:
        """Return the current rows, or only the latest snapshot if ``with_changes`` is false.

        ``with_deleted`` includes the ``_deleted`` column and tombstone rows.
        """
        # Deduplicate by version number, since a replayed batch writes the same version twice.
        paths = list(
            {
                version.number: version.path for version in reversed(self._versions())
            }.values()
        )
        if not paths:
            raise ValueError(f"there is no table at {self.path}")
        *change_paths, base_path = paths
        df = self.spark.read.parquet(base_path)
        if change_paths and with_changes:
            df = self._overlay(
                df, self.spark.read.parquet(*change_paths, mergeSchema=True)
            )
        df = df.drop("_version")
        return (
            df if with_deleted else df.where(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        )

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        # Struct equality treats null fields as equal, so the join is null-safe.
        join_key = struct(*self.keys).alias("_key")
        combined_df = base_df.unionByName(changes_df, allowMissingColumns=True).select(
            "*", join_key
        )
        latest_versions_df = changes_df.groupBy(join_key).agg(
            F.max("_version").alias("_latest")
        )
        joined_df = join_lookup(
            combined_df,
            latest_versions_df,
            "_key",
            "left",
            spread_by=self.spread_by or "_key",
        )
        return joined_df.where("_latest IS NULL OR _version = _latest").drop(
            "_key", "_latest"
        )
