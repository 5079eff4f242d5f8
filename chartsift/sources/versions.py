"""Versioned snapshots with atomic commits: each version has its own folder, and a commit file marks it current.

A writer first writes a new folder and then creates the next numbered commit file, which references it.
Readers use the latest commit. They therefore only see complete versions, an interrupted write has no
effect, and a running job stays pinned to the version it started with. A version that changes only some
patients stores just their buckets and references existing folders for the rest.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, substring
from pyspark.sql.types import LongType, StructField, StructType

from chartsift.operators import layout
from chartsift.operators.joins import join_lookup
from chartsift.sources import filesystem

_ROWS_PER_FILE = 100_000
_MIN_BUCKETS = 16
_LEDGER_SCHEMA = StructType(
    [StructField("store_id", LongType()), StructField("seq", LongType())]
)

# Small pages and row groups improve data skipping with min/max statistics and Bloom filters.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 2**25,
    "parquet.page.row.count.limit": 1000,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.enabled#ipp": True,
    "parquet.bloom.filter.enabled#id": True,
}


class ConcurrentCommitError(RuntimeError):
    """Another writer committed a new version after this writer read the snapshot."""


@dataclass(frozen=True)
class Version:
    """Commit file metadata. After a partial replacement, ``bucket_folders`` gives the folder of each bucket.

    The folders in ``ledgers`` record the change feed entries applied to this version.
    """

    number: int
    folder: str
    rows: int
    buckets: int
    schema: dict
    bucket_folders: list[str] | None = None
    ledgers: list[str] | None = None

    def folders(self) -> list[str]:
        """Return the folder of each patient bucket."""
        return self.bucket_folders or [self.folder] * self.buckets


def _write_buckets(
    rows: DataFrame,
    path: str,
    key: str,
    num_buckets: int,
    partition_by_year: bool = False,
) -> None:
    partition_cols = {layout.BUCKET_COLUMN: layout.bucket_of(key, num_buckets)}
    sort_cols = [key, "ipp"]
    if partition_by_year:
        partition_cols[layout.YEAR_COLUMN] = layout.year_of("dateDebut")
        sort_cols = ["source", substring("dateDebut", 1, 7), key, "store_id"]
    # Use range rather than hash partitioning so a bucket skewed by one patient is written by many tasks.
    sorted_df = (
        rows.withColumns(partition_cols)
        .repartitionByRange(*partition_cols, *sort_cols)
        .sortWithinPartitions(*partition_cols, *sort_cols)
    )
    sorted_df.write.options(**_PARQUET_WRITE_OPTIONS).partitionBy(
        *partition_cols
    ).parquet(path)


class VersionStore:
    """The published versions of one table snapshot. Versions are immutable and never deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def _commits(self) -> list[str]:
        return filesystem.glob_paths(self.spark, self.path, "commit-*.json")

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/commit-{number:09d}.json"

    def _load(self, commit_path: str) -> Version:
        return Version(
            **json.loads(filesystem.read_small_file(self.spark, commit_path))
        )

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return list(map(self._load, self._commits()))

    def latest(self) -> Version | None:
        return next(map(self._load, self._commits()[-1:]), None)

    def numbered(self, number: int) -> Version:
        """Return the version with the given number, or raise ``ValueError`` if it was never published."""
        if not filesystem.exists(self.spark, self._commit_path(number)):
            raise ValueError(f"there is no version {number} in {self.path}")
        return self._load(self._commit_path(number))

    def folder_of(self, version: Version, dataset: str = "rows") -> str:
        return f"{self.path}/{version.folder}/{dataset}"

    def pattern_of(self, version: Version) -> str:
        """Return a glob pattern matching the folders that contain a version's rows."""
        if not version.bucket_folders:
            return filesystem.literal(self.folder_of(version))
        bucket_paths = [
            f"{folder}/rows/{layout.BUCKET_COLUMN}={bucket}"
            for bucket, folder in enumerate(version.folders())
        ]
        return f"{filesystem.literal(self.path)}/{{{','.join(bucket_paths)}}}"

    def commit(self, version: Version, after: Version | None) -> Version:
        """Commit a version as the successor of ``after``. Raise ``ConcurrentCommitError`` if one already exists."""
        version = replace(version, number=after.number + 1 if after else 1)
        if not filesystem.create_file_if_absent(
            self.spark, self._commit_path(version.number), json.dumps(asdict(version))
        ):
            raise ConcurrentCommitError(
                f"version {version.number} of {self.path} was published by someone else"
            )
        return version

    def prepare(self, rows: DataFrame, are_documents: bool) -> Version:
        """Stage an uncommitted version bucketed by patient. Documents are also partitioned by year and indexed by ID.

        The bucket count grows with the square root of the file count, so patient and date filters prune about equally.
        """
        row_count = rows.count()
        folder = f"data-{uuid.uuid4().hex}"
        num_buckets = max(math.isqrt(row_count // _ROWS_PER_FILE), _MIN_BUCKETS)
        schema = StructType(
            [StructField(field.name, field.dataType) for field in rows.schema]
        )
        return self._write(
            Version(0, folder, row_count, num_buckets, schema.jsonValue()),
            rows,
            are_documents,
        )

    def _write(self, version: Version, rows: DataFrame, are_documents: bool) -> Version:
        _write_buckets(
            rows, self.folder_of(version), "ipp", version.buckets, are_documents
        )
        if are_documents:
            id_index_df = (
                self.read(version).select("id", "ipp").where(isnotnull("id")).distinct()
            )
            _write_buckets(
                id_index_df, self.folder_of(version, "ids"), "id", version.buckets
            )
        return version

    def prepare_replacement(
        self,
        base: Version,
        delete_keys: DataFrame,
        rows: DataFrame | None,
        are_documents: bool,
        key: str = "ipp",
    ) -> Version:
        """Stage a version that deletes the ``base`` rows whose ``key`` is in ``delete_keys`` and inserts ``rows``.

        Both inputs identify patients by ``ipp``, and only those buckets are read and rewritten. Each folder keeps
        an index of the IDs written to it; a stale entry only causes a lookup to read an extra bucket.
        """
        schema = StructType.fromJson(base.schema)
        rows = self._scan(base, "rows", schema, []) if rows is None else rows
        if set(rows.columns) != set(schema.names):
            raise ValueError(
                "the new rows must have the columns of the snapshot; publish it anew to change those"
            )
        key_cols = [
            col(name).cast(schema[name].dataType)
            for name in dict.fromkeys(("ipp", key))
        ]
        rows = rows.to(schema)
        delete_keys = delete_keys.select(*key_cols).dropna(subset=key).distinct()
        affected_buckets = layout.collect_bucket_ids(
            delete_keys.select("ipp").union(rows.select("ipp")), "ipp", base.buckets
        )
        existing_df = self._scan(base, "rows", schema, affected_buckets)
        unique_key = "store_id" if are_documents else "ipp"
        retained_df = join_lookup(
            existing_df, delete_keys.select(key), key, "left_anti", spread_by=unique_key
        )
        partial_version = replace(
            base, folder=f"data-{uuid.uuid4().hex}", bucket_folders=None
        )
        written_df = self.read(
            self._write(partial_version, rows.unionByName(retained_df), are_documents)
        )
        folders = dict(enumerate(base.folders())) | dict.fromkeys(
            affected_buckets, partial_version.folder
        )
        return replace(
            base,
            rows=base.rows - existing_df.count() + written_df.count(),
            bucket_folders=list(folders.values()),
        )

    def with_applied(self, version: Version, changes: DataFrame) -> Version:
        """Record each change's ``store_id`` and ``seq`` in a staged version. They count as applied after commit."""
        folder = f"applied-{uuid.uuid4().hex}"
        changes.to(_LEDGER_SCHEMA).write.parquet(f"{self.path}/{folder}")
        return replace(version, ledgers=[*(version.ledgers or []), folder])

    def applied_changes(self, version: Version) -> DataFrame:
        """Return all changes recorded by ``with_applied`` since the snapshot was last published in full."""
        paths = [
            filesystem.literal(f"{self.path}/{folder}")
            for folder in version.ledgers or []
        ]
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def _paths(
        self, version: Version, dataset: str, buckets: Sequence[int]
    ) -> list[str]:
        paths, folders = [], version.folders()
        for folder in sorted(set(folders)):
            bucket_ids = [
                str(bucket)
                for bucket in buckets
                if dataset == "ids" or folders[bucket] == folder
            ]
            path = f"{self.path}/{folder}/{dataset}"
            pattern = f"{layout.BUCKET_COLUMN}={{{','.join(bucket_ids)}}}"
            paths += (
                [path]
                if len(bucket_ids) == version.buckets
                else filesystem.glob_paths(self.spark, path, pattern)
            )
        return paths

    def _scan(
        self,
        version: Version,
        dataset: str,
        schema: StructType,
        buckets: Sequence[int] | None,
    ) -> DataFrame:
        paths = self._paths(
            version, dataset, range(version.buckets) if buckets is None else buckets
        )
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(filesystem.literal, paths))

    def _buckets(
        self, version: Version, column: str, keys: DataFrame | None
    ) -> list[int] | None:
        # Skip pruning on a type mismatch: a number and a string can compare equal but hash differently.
        if (
            keys is None
            or keys.schema[column].dataType
            != StructType.fromJson(version.schema)[column].dataType
        ):
            return None
        return layout.collect_bucket_ids(keys, column, version.buckets)

    def read(
        self,
        version: Version,
        schema: StructType | None = None,
        patients: DataFrame | None = None,
    ) -> DataFrame:
        """Read a version's rows. If ``patients`` is given, all other buckets are pruned before file listing."""
        buckets = self._buckets(version, "ipp", patients)
        column_metadata = {"dateDebut": {layout.YEARS_METADATA_KEY: True}}
        if buckets is None:
            column_metadata["ipp"] = {layout.BUCKETS_METADATA_KEY: version.buckets}
        fields = StructType.fromJson(version.schema) if schema is None else schema
        annotated_fields = [
            StructField(
                field.name, field.dataType, metadata=column_metadata.get(field.name)
            )
            for field in fields
        ]
        return self._scan(version, "rows", StructType(annotated_fields), buckets)

    def read_unshared(self, left: Version, right: Version) -> list[DataFrame]:
        """Read two versions, skipping buckets that reference the same files in both."""
        buckets = None
        if left.buckets == right.buckets:
            buckets = [
                i
                for i, (left_folder, right_folder) in enumerate(
                    zip(left.folders(), right.folders())
                )
                if left_folder != right_folder
            ]
        return [
            self._scan(version, "rows", StructType.fromJson(version.schema), buckets)
            for version in (left, right)
        ]

    def owners(self, version: Version, ids: DataFrame) -> DataFrame:
        """Read the buckets of the ``id``-to-``ipp`` index that could contain the given IDs."""
        schema = StructType.fromJson(version.schema)
        return self._scan(
            version,
            "ids",
            StructType([schema["id"], schema["ipp"]]),
            self._buckets(version, "id", ids),
        )
