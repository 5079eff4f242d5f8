"""Detect documents that may be filed under the wrong patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    flatten,
    isnotnull,
    lit,
)

from chartsift.functions.codes import array_or_empty
from chartsift.operators.components import components_by_shared_key
from chartsift.operators.joins import join_lookup, with_group_aggregates
from chartsift.sources.warehouse import PATIENTS, Warehouse


def linked_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of patient ids linked, directly or transitively, by shared document ids."""
    components = components_by_shared_key(
        Warehouse(spark, data_dir).documents(), node="ipp", key="id"
    )
    with_sizes = with_group_aggregates(
        components, "component", count("*").alias("group_size"), spread_by="ipp"
    )
    return with_sizes.select("ipp", col("component").alias("group_ipp"), "group_size")


def citations(records: DataFrame) -> DataFrame:
    """Return one (``ipp``, ``id``) row per document citation in the patient records."""
    id_arrays = array_compact(
        array_append(array_or_empty("tumeurs.documents"), col("suivi.documents"))
    )
    return records.select("ipp", explode(flatten(id_arrays)).alias("id")).where(
        isnotnull("id")
    )


def patient_record_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document id cited in a patient record as ``ok``, ``other_patient`` or ``unknown``."""
    warehouse = Warehouse(spark, data_dir)
    document_keys = warehouse.documents().select("id", "ipp")
    citation_counts = (
        citations(warehouse.table(PATIENTS))
        .groupBy("ipp", "id")
        .agg(count("*").alias("citations"))
    )
    known_ids = document_keys.select(
        "id", lit("other_patient").alias("if_known")
    ).distinct()
    document_owners = document_keys.withColumn("if_owned", lit("ok")).distinct()
    return (
        join_lookup(
            citation_counts, known_ids, "id", "left", spread_by="ipp", small=False
        )
        .join(document_owners, ["ipp", "id"], "left")
        .select(
            "ipp",
            "id",
            "citations",
            coalesce("if_owned", "if_known", lit("unknown")).alias("status"),
        )
    )
