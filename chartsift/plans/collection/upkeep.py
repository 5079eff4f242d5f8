"""Document ingestion, incremental updates and data quality checks for the collection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from chartsift.functions.codes import DIAGNOSIS_NAMESPACE, list_length
from chartsift.functions.dates import parse_iso_date
from chartsift.operators.changes import (
    INDEX,
    get_latest_changes,
    is_valid,
    parse_changes,
    parse_documents,
)
from chartsift.operators.joins import join_lookup
from chartsift.operators.shaping import with_columns_no_inline, spread
from chartsift.runtime import checkpoint, resolve_output_dir, run_concurrently
from chartsift.sources.files import append_new_rows, read_json_lines, store
from chartsift.sources.keyed_table import KeyedTable
from chartsift.sources.warehouse import CURRENT, DOCUMENTS, FEED, NEXT, Warehouse

FAULTS = (
    "no_id",
    "no_patient",
    "bad_start",
    "reversed",
    "no_type",
    "repeated_id",
    "untagged",
    "bad_code",
)

_DIAGNOSIS_PATTERN = rf"\A{DIAGNOSIS_NAMESPACE}[A-Z][0-9]{{2}}[0-9.]*\z"


def _list_lengths() -> list[Column]:
    return [
        list_length("phrases.ordre").alias("sentence_count"),
        list_length("diagnostics.uri").alias("diagnosis_count"),
    ]


def ingest_documents(
    raw: DataFrame, key: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Parse each ``payload``, append valid rows to ``documents`` and the rest to ``quarantine``, and return both.

    Rows are deduplicated by ``key``, and rows written by an earlier run are skipped.
    """
    parsed = checkpoint(parse_documents(spread(raw, key).dropDuplicates([key])))
    valid_rows = parsed.where(is_valid()).select(
        *raw.drop("payload").columns, "document.*"
    )
    documents, quarantine = run_concurrently(
        raw.sparkSession,
        lambda: append_new_rows(valid_rows, f"{folder}/documents", key),
        lambda: append_new_rows(
            parsed.where(~is_valid()).drop("document"), f"{folder}/quarantine", key
        ),
    )
    return documents, quarantine


def ingest_json_lines(
    spark: SparkSession, source_dir: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Run ``ingest_documents`` on a directory of JSON Lines files."""
    return ingest_documents(read_json_lines(spark, source_dir), "digest", folder)


def ingest_document_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the documents from the feed's index operations and report the status of each."""
    raw = (
        Warehouse(spark, data_dir)
        .table(FEED)
        .where(col("op") == INDEX)
        .select("seq", "store_id", "payload")
    )
    documents, quarantine = ingest_documents(
        raw, "seq", resolve_output_dir(spark, "ingest", output_dir)
    )
    summary = documents.select(
        "seq",
        "store_id",
        lit("ok").alias("status"),
        "id",
        "ipp",
        "source",
        col("type.libelle").alias("type"),
        parse_iso_date("dateDebut").alias("doc_day"),
        *_list_lengths(),
    )
    return summary.unionByName(quarantine.drop("payload"), allowMissingColumns=True)


class LiveCollection:
    """A copy of the collection, stored in ``documents`` and updated incrementally from a change feed.

    Each row and tombstone records the ``seq`` of its last change, so a feed can be replayed
    or applied in out-of-order batches. Rows that cannot be applied are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, f"{folder}/documents", ["store_id"])
        self.quarantine_path = f"{folder}/quarantine"

    def start_from(self, documents: DataFrame) -> None:
        """Initialize the collection from a snapshot if its table does not exist yet."""
        if not self.table.exists():
            self.table.replace(
                spread(documents, "store_id").withColumn("seq", lit(None).cast("long"))
            )

    def apply(self, feed: DataFrame) -> None:
        """Apply each document's latest change only if it is newer than the stored ``seq``."""
        changes = checkpoint(parse_changes(spread(feed, "seq")))
        applied_seqs = (
            self.table.read(with_deleted=True)
            .select("store_id", col("seq").alias("applied"))
            .dropna()
        )
        latest_changes = get_latest_changes(changes).join(
            applied_seqs, "store_id", "left"
        )
        new_changes = checkpoint(
            latest_changes.where("applied IS NULL OR seq > applied").drop("applied")
        )
        append_new_rows(
            changes.where(~is_valid()).drop("document").dropDuplicates(["seq"]),
            self.quarantine_path,
            "seq",
        )
        if not new_changes.isEmpty():
            self.table.apply(new_changes)

    def read(self) -> DataFrame:
        """Return the documents with the ``seq`` of their last change, or null if they have never changed."""
        return self.table.read()


def merge_document_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed to a ``LiveCollection`` and label each document as kept, updated or inserted."""
    warehouse = Warehouse(spark, data_dir)
    snapshot = warehouse.documents()
    collection = LiveCollection(
        spark, resolve_output_dir(spark, "collection", output_dir)
    )
    collection.start_from(snapshot)
    collection.apply(warehouse.table(FEED))
    detail_columns = ("id", "ipp", "source", "dateDebut", "dateFin", "titre", "service")
    merged = collection.read().select(
        "store_id", "seq", *detail_columns, *_list_lengths()
    )
    unchanged = merged.where("seq IS NULL").withColumn("origin", lit("kept"))
    existing_ids = snapshot.select("store_id", lit("updated").alias("origin"))
    upserts = (
        merged.where("seq IS NOT NULL")
        .join(existing_ids, "store_id", "left")
        .fillna({"origin": "inserted"})
    )
    return unchanged.unionByName(upserts).select(
        "store_id", "origin", *detail_columns, "sentence_count", "diagnosis_count"
    )


def describe_snapshot(warehouse: Warehouse, snapshot: str = CURRENT) -> DataFrame:
    """Return a snapshot's document, patient and sentence counts and its date range, per source."""
    documents = warehouse.fields_of(
        DOCUMENTS, snapshot, ["source", "ipp", "dateDebut", "phrases.ordre"], None
    )
    with_dates = documents.withColumns(
        {"snapshot": lit(snapshot), "day": parse_iso_date("dateDebut")}
    )
    return with_dates.groupBy("snapshot", "source").agg(
        count("*").alias("documents"),
        count_distinct("ipp").alias("patients"),
        F.sum(list_length(array_compact("phrases"))).alias("sentences"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def publish_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the production and acceptance snapshots to another data directory and return summary statistics."""
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, resolve_output_dir(spark, "snapshots", output_dir))

    def publish(snapshot: str) -> DataFrame:
        target.publish(source.documents(snapshot), snapshot)
        return describe_snapshot(target, snapshot)

    current_summary, next_summary = run_concurrently(
        spark, partial(publish, CURRENT), partial(publish, NEXT)
    )
    return current_summary.union(next_summary)


def find_faults(documents: DataFrame) -> DataFrame:
    """Return ``store_id``, ``source`` and ``faults`` for documents with quality issues that would distort an audit."""
    id_counts = (
        documents.where(isnotnull("id")).groupBy("id").agg(count("*").alias("copies"))
    )
    joined = join_lookup(
        documents,
        checkpoint(id_counts.where(col("copies") > 1)),
        "id",
        "left",
        spread_by="store_id",
    )

    def is_null_or_empty(column: str) -> Column:
        return coalesce(column, lit("")) == ""

    checks = {
        "no_id": is_null_or_empty("id"),
        "no_patient": is_null_or_empty("ipp"),
        "bad_start": parse_iso_date("dateDebut").isNull(),
        "reversed": parse_iso_date("dateFin") < parse_iso_date("dateDebut"),
        "no_type": isnull("type.libelle"),
        "repeated_id": isnotnull("copies"),
        "untagged": exists(
            "phrases",
            lambda phrase: phrase.isNotNull() & (list_length(phrase["tagSans"]) == 0),
        ),
        "bad_code": exists(
            "diagnostics.uri", lambda uri: uri.isNull() | ~uri.rlike(_DIAGNOSIS_PATTERN)
        ),
    }
    checked = with_columns_no_inline(
        joined,
        faults=array_compact(array(*[when(checks[name], name) for name in FAULTS])),
    )
    return checked.where(size("faults") > 0).select("store_id", "source", "faults")


def document_quality_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents that fail quality checks to ``faults`` and count the failures per source and check."""
    required_fields = [
        "store_id",
        "id",
        "ipp",
        "source",
        "date*",
        "type",
        "phrases.tagSans",
        "diagnostics.uri",
    ]
    documents = Warehouse(spark, data_dir).fields_of(
        DOCUMENTS, CURRENT, required_fields, None
    )
    invalid_docs = store(
        find_faults(documents),
        f"{resolve_output_dir(spark, 'quality', output_dir)}/faults",
    )
    fault_counts = [
        count_if(array_contains("faults", name)).alias(name) for name in FAULTS
    ]
    return (
        documents.select("source")
        .unionByName(invalid_docs, allowMissingColumns=True)
        .groupBy("source")
        .agg(count_if(isnull("faults")).alias("documents"), *fault_counts)
    )
