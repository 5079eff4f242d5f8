"""Access to a data directory of Parquet tables, with named snapshots of the document and patient collections."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartsift.operators.dictionary import Dictionary
from chartsift.operators.documents import ValueList, as_table, filter_by_values
from chartsift.operators.projection import Patterns, prune_schema
from chartsift.operators.shaping import is_small_scan
from chartsift.schemas import require_columns
from chartsift.sources import filesystem
from chartsift.sources.versions import Version, VersionStore

DOCUMENTS = "clinical_docs"
PATIENTS = "patient_records"
FEED = "doc_feed"
BILLING = "billing_rows"
COHORTS = "cohort_patients"
REQUESTS = "requested_docs"
FILES = "report_files"
WORKBOOKS = "workbook_files"
DICTIONARY = "keyword_codes"
RULES = "keyword_rules"
SYNONYMS = "term_synonyms"

# The production snapshot, and the candidate being validated to replace it.
CURRENT = "current"
NEXT = "next"

_FILES_PER_SMALL_BATCH = 16


class Warehouse:
    """A directory of tables, each stored as a file or directory named ``<name>.parquet``.

    That path holds the ``current`` snapshot; other snapshots use ``<name>_<snapshot>.parquet``. Published
    versions are stored at the same path with a ``.versions`` suffix and take precedence on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._latest = lambda name, snapshot: self.versions(name, snapshot).latest()

    def pinned(self) -> Warehouse:
        """Return a view that pins each table's version on first read, for consistency across lookups."""
        view = Warehouse(self.spark, self.folder)
        view._latest = cache(self._latest)
        return view

    def _path(self, name: str, snapshot: str = CURRENT) -> str:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", snapshot):
            raise ValueError(
                f"{snapshot!r} is not a snapshot name: use letters, digits, - and _"
            )
        return f"{self.folder}/{name if snapshot == CURRENT else f'{name}_{snapshot}'}.parquet"

    def versions(self, name: str = DOCUMENTS, snapshot: str = CURRENT) -> VersionStore:
        """Return the store of a snapshot's published versions."""
        return VersionStore(self.spark, f"{self._path(name, snapshot)}.versions")

    def _unpublished(
        self, name: str, snapshot: str, schema: StructType | None = None
    ) -> DataFrame:
        path = self._path(name, snapshot)
        if not filesystem.exists(self.spark, path):
            raise ValueError(
                f"there is no snapshot {snapshot!r} of {name} in {self.folder}"
            )
        return self.spark.read.load(filesystem.literal(path), "parquet", schema)

    def has(self, name: str, snapshot: str = CURRENT) -> bool:
        return bool(self._latest(name, snapshot)) or filesystem.exists(
            self.spark, self._path(name, snapshot)
        )

    def table(self, name: str, snapshot: str = CURRENT) -> DataFrame:
        """Read a table's latest version, isolated from later publishes. Raise ``ValueError`` if it is missing."""
        return self.fields_of(name, snapshot, None, None)

    def fields_of(
        self,
        name: str,
        snapshot: str,
        include: Patterns,
        exclude: Patterns,
        extra_columns: Iterable[str] = (),
        *,
        patients: ValueList | None = None,
        ids: ValueList | None = None,
    ) -> DataFrame:
        """Read a table with its schema pruned to the selected nested fields plus ``extra_columns``.

        ``patients`` and document ``ids`` are optional partition pruning hints: a published snapshot
        skips the partitions that contain none of them. The caller must still filter the rows.
        """
        version_store = self.versions(name, snapshot)
        version = self._latest(name, snapshot)
        unpruned_df = None if version else self._unpublished(name, snapshot)
        schema = StructType.fromJson(version.schema) if version else unpruned_df.schema
        if include or exclude:
            selected_fields = {
                field.name: field for field in prune_schema(schema, include, exclude)
            }
            selected_fields.update(
                {field.name: field for field in schema if field.name in extra_columns}
            )
            schema = StructType(
                [
                    selected_fields[column]
                    for column in schema.names
                    if column in selected_fields
                ]
            )
        if not version:
            return (
                self._unpublished(name, snapshot, schema)
                if include or exclude
                else unpruned_df
            )
        if ids is not None:
            patients = filter_by_values(
                version_store.owners(version, as_table(self.spark, "id", ids)),
                "id",
                ids,
            )
        return version_store.read(
            version,
            schema,
            None if patients is None else as_table(self.spark, "ipp", patients),
        )

    def stream(self, name: str, bytes_per_batch: int = 2**40) -> DataFrame:
        """Stream a table's existing and newly added files. Any backlog is processed in micro-batches.

        A published version is immutable, so each new version needs its own stream. If the warehouse
        path contains glob characters (brackets, braces or asterisks), a batch is limited to a few files.
        """
        view = self.pinned()
        static_df = view.table(name)
        version_store = view.versions(name)
        version = view._latest(name, CURRENT)
        if filesystem.has_glob_chars(self.spark, self.folder):
            # On such paths Spark lists each of a batch's n files n times; only a recursive lookup deduplicates them.
            rate_limit = {
                "maxFilesPerTrigger": _FILES_PER_SMALL_BATCH if version else 1
            }
        else:
            rate_limit = {"maxBytesPerTrigger": bytes_per_batch}
        # Use a large maxFileAge so that files copied in with an old modification time are not skipped.
        reader = self.spark.readStream.schema(static_df.schema).options(
            maxFileAge="36500d", **rate_limit
        )
        if version:
            stream_df = reader.parquet(
                version_store.pattern_of(version), recursiveFileLookup=True
            )
        else:
            # The braces turn the name into a glob pattern, so single-file tables work too.
            stream_df = reader.parquet(
                f"{filesystem.literal(self.folder)}/{{{name}.parquet}}"
            )
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            stream_df.repartition(parallelism, static_df.columns[0])
            if is_small_scan(static_df)
            else stream_df
        )

    def documents(self, snapshot: str = CURRENT) -> DataFrame:
        """Read the document collection."""
        return self.table(DOCUMENTS, snapshot)

    def dictionary(self) -> Dictionary:
        """Load the keyword dictionary."""
        return Dictionary(self.table(DICTIONARY), DICTIONARY)

    def publish(self, documents: DataFrame, snapshot: str = CURRENT) -> Version:
        """Atomically replace a snapshot of the document collection, leaving other snapshots unchanged.

        The file layout lets filters on patient, id, source or period skip most files.
        """
        require_columns(
            documents, ["store_id", "id", "ipp", "source", "dateDebut"], "the documents"
        )
        return self._publish(DOCUMENTS, snapshot, documents)

    def publish_patients(self, records: DataFrame, snapshot: str = CURRENT) -> Version:
        """Publish patient records, as ``publish`` does for documents. Any schema with ``ipp`` is accepted."""
        require_columns(records, ["ipp"], "the patient records")
        return self._publish(PATIENTS, snapshot, records)

    def _publish(self, name: str, snapshot: str, df: DataFrame) -> Version:
        version_store = self.versions(name, snapshot)
        previous_version = version_store.latest()
        return version_store.commit(
            version_store.prepare(df, are_documents=name == DOCUMENTS),
            after=previous_version,
        )

    def replace_patients(
        self,
        patients: ValueList,
        new_df: DataFrame | None = None,
        snapshot: str = CURRENT,
        name: str = DOCUMENTS,
    ) -> Version:
        """Atomically delete the given patients' rows from a published snapshot and insert ``new_df``, if given.

        Only those patients' buckets are rewritten. To reassign a document, also list its previous
        patient. Rows without a patient are never deleted, and earlier versions retain all their rows.
        """
        version_store = self.versions(name, snapshot)
        if not (base := version_store.latest()):
            raise ValueError(
                f"snapshot {snapshot!r} of {name} in {self.folder} must be published first"
            )
        patients_df = as_table(self.spark, "ipp", patients)
        return version_store.commit(
            version_store.prepare_replacement(
                base, patients_df, new_df, name == DOCUMENTS
            ),
            after=base,
        )

    def restore(
        self, version_number: int, snapshot: str = CURRENT, name: str = DOCUMENTS
    ) -> Version:
        """Republish an earlier version of a snapshot without copying any data."""
        version_store = self.versions(name, snapshot)
        return version_store.commit(
            version_store.numbered(version_number), after=version_store.latest()
        )
