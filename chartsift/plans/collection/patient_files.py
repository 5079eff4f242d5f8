"""Assemble complete patient files using key lookups in a published collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, bool_or, col

from chartsift.functions.dates import parse_iso_date
from chartsift.operators.documents import ValueList, materialize_iterable
from chartsift.operators.joins import join_lookup
from chartsift.operators.ranking import number_rows
from chartsift.plans.collection.extracts import (
    DEFAULT_SOURCES,
    extract_documents,
    fetch_documents,
    fetch_patients,
)
from chartsift.plans.patients.identity import citations
from chartsift.runtime import checkpoint, resolve_output_dir, run_concurrently
from chartsift.sources.warehouse import COHORTS, CURRENT, PATIENTS, Warehouse

PATIENT_FILE_COLUMNS = (
    "ipp",
    "store_id",
    "position",
    "id",
    "source",
    "doc_day",
    "cited",
    "own",
    "statut",
    "texte",
)

_METADATA_COLUMNS = ("store_id", "id", "ipp", "source", "dateDebut")


def patient_files(
    warehouse: Warehouse, patients: ValueList, snapshot: str = CURRENT
) -> DataFrame:
    """Build each given patient's file, with one row per document, numbered by ``position`` in date order.

    A file contains the patient's ``own`` notes and tumour forms, plus every document whose id is ``cited``
    in their record. Cited documents belonging to another patient are listed without their text. ``statut``
    is the record's follow-up status. If the snapshot has no patient records, production records are used.
    """
    warehouse = warehouse.pinned()
    patients = materialize_iterable(patients)
    records_snapshot = snapshot if warehouse.has(PATIENTS, snapshot) else CURRENT
    projection = {"include": ["ipp", "*.documents", "suivi.statut"], "exclude": []}
    records = checkpoint(
        fetch_patients(warehouse, patients, snapshot=records_snapshot, **projection)
    )
    cited_ids = checkpoint(citations(records).distinct())

    own_docs = extract_documents(
        warehouse,
        patients,
        sources=[],
        snapshot=snapshot,
        include=[*_METADATA_COLUMNS, "texte"],
    ).rows
    cited_docs = fetch_documents(
        warehouse, cited_ids, snapshot=snapshot, include=_METADATA_COLUMNS
    ).withColumnRenamed("ipp", "owner")
    cited_docs = join_lookup(cited_docs, cited_ids, "id", "inner", spread_by="store_id")
    entries = (
        cited_docs.selectExpr(
            *_METADATA_COLUMNS, "true AS cited", "owner <=> ipp AS own"
        )
        .union(
            own_docs.where(col("source").isin(*DEFAULT_SOURCES)).selectExpr(
                *_METADATA_COLUMNS, "false", "true"
            )
        )
        .groupBy(*_METADATA_COLUMNS, "own")
        .agg(bool_or("cited").alias("cited"))
        .withColumn("doc_day", parse_iso_date("dateDebut"))
    )
    # Join the text last to avoid sorting or materializing it with the entries.
    numbered = number_rows(
        entries, [asc_nulls_last("doc_day"), "store_id"], "position", per=["ipp"]
    )
    with_status = join_lookup(
        numbered,
        records.select("ipp", "suivi.statut"),
        "ipp",
        "left",
        spread_by="store_id",
    )
    texts = own_docs.select("ipp", "store_id", "texte").hint("merge")
    return with_status.join(texts, ["ipp", "store_id"], "left").select(
        *PATIENT_FILE_COLUMNS
    )


def assemble_patient_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the documents and patient records for lookups, and assemble the file of every cohort member.

    Tables already published in ``output_dir`` are reused as is.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, resolve_output_dir(spark, "lookups", output_dir))
    run_concurrently(
        spark,
        lambda: target.versions().latest() or target.publish(source.documents()),
        lambda: target.versions(PATIENTS).latest()
        or target.publish_patients(source.table(PATIENTS)),
    )
    return patient_files(target, source.table(COHORTS))
