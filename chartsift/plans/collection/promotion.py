"""Atomically promote the acceptance snapshot into production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chartsift.functions.codes import list_length
from chartsift.operators.joins import join_lookup
from chartsift.runtime import resolve_output_dir
from chartsift.sources.versions import Version
from chartsift.sources.warehouse import NEXT, Warehouse

_REPORTED_ARRAY_COLUMNS = ("diagnostics", "examenBiologie", "examenImagerie")


def merge_promoted_documents(production: DataFrame, acceptance: DataFrame) -> DataFrame:
    """Union acceptance with the production rows whose ``ipp`` and ``store_id`` are not in it, merging the schemas."""
    reprocessed_patients = acceptance.select("ipp").dropna().distinct()
    other_patient_docs = join_lookup(
        production, reprocessed_patients, "ipp", "left_anti", spread_by="store_id"
    )
    retained = join_lookup(
        other_patient_docs,
        acceptance.select("store_id"),
        "store_id",
        "left_anti",
        spread_by="store_id",
    )
    return retained.to(production.schema).unionByName(
        acceptance, allowMissingColumns=True
    )


def promote(
    warehouse: Warehouse, snapshot: str = NEXT, target: Warehouse | None = None
) -> Version:
    """Publish a new production version in which the snapshot replaces its patients' documents.

    The version is written to ``target`` if given, otherwise to ``warehouse``. Readers see the previous
    version until the new one is committed, and ``Warehouse.restore`` rolls it back. Rerunning leaves
    the documents unchanged. The commit fails if another writer publishes production concurrently.
    """
    versions = (target or warehouse).versions()
    base_version = versions.latest()
    documents = merge_promoted_documents(
        warehouse.documents(), warehouse.documents(snapshot)
    )
    return versions.commit(
        versions.prepare(documents, are_documents=True), after=base_version
    )


def promote_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote the acceptance snapshot and label each document as replaced, added, kept or dropped.

    The new production version is published in ``output_dir``, which may be the same as ``data_dir``.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, resolve_output_dir(spark, "promoted", output_dir))
    tagged_ids = source.documents().selectExpr("store_id", "true AS old")
    tagged_ids = tagged_ids.union(
        source.documents(NEXT).selectExpr("store_id", "false")
    )
    change_expr = "CASE WHEN bool_and(old) THEN 'kept' WHEN bool_or(old) THEN 'replaced' ELSE 'added' END AS change"
    published = target.versions().read(promote(source, target=target))
    summary = published.select(
        "store_id",
        "id",
        "ipp",
        "source",
        "dateDebut",
        "titre",
        list_length("phrases.ordre").alias("sentence_count"),
        *[name for name in _REPORTED_ARRAY_COLUMNS if name in published.columns],
    )
    changes = (
        tagged_ids.groupBy("store_id")
        .agg(expr(change_expr))
        .join(summary, "store_id", "left")
    )
    return changes.withColumn(
        "change", expr("IF(sentence_count IS NULL, 'dropped', change)")
    )
