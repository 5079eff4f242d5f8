"""Reconcile each patient's tumour diagnoses across data sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    transform,
    when,
)

from chartsift.functions.codes import DIAGNOSIS_NAMESPACE, strip_namespace
from chartsift.functions.dates import parse_iso_date
from chartsift.operators.documents import select_documents
from chartsift.schemas import STAY_SOURCE, TUMOUR_FORM_SOURCE
from chartsift.sources.warehouse import PATIENTS, Warehouse

# Matches the diagnosis categories for malignant tumours.
_TUMOUR_CATEGORY_PATTERN = "^C[0-9]{2}"


def _explode_categories(uris: Column) -> Column:
    codes = transform(uris, lambda uri: strip_namespace(uri, DIAGNOSIS_NAMESPACE))
    categories = transform(
        codes, lambda code: regexp_extract(code, _TUMOUR_CATEGORY_PATTERN, 0)
    )
    return explode(array_except(categories, array(lit(""), lit(None)))).alias(
        "category"
    )


def reconcile_tumours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each of a patient's tumour categories appears in the patient record, tumour forms and billing.

    ``forms`` and ``stays`` count the documents with the category, and ``first_day`` is their earliest
    date. The three sources are unioned and aggregated rather than joined, so patients with very
    many documents are partially aggregated before the shuffle.
    """
    warehouse = Warehouse(spark, data_dir)
    source = col("source")
    uris = when(source == STAY_SOURCE, col("diagnostics.uri")).otherwise(
        col("tumeurs.uri")
    )
    documents = select_documents(
        warehouse.documents(), sources=[TUMOUR_FORM_SOURCE, STAY_SOURCE]
    )
    doc_categories = documents.select(
        "ipp",
        _explode_categories(uris),
        source,
        parse_iso_date("dateDebut").alias("day"),
    )
    record_categories = warehouse.table(PATIENTS).select(
        "ipp", _explode_categories(col("tumeurs.uri"))
    )
    return (
        doc_categories.unionByName(record_categories, allowMissingColumns=True)
        .where("ipp IS NOT NULL")
        .groupBy("ipp", "category")
        .agg(
            bool_or(source.isNull()).alias("in_record"),
            count_if(source == TUMOUR_FORM_SOURCE).alias("forms"),
            count_if(source == STAY_SOURCE).alias("stays"),
            F.min("day").alias("first_day"),
        )
        .withColumn("agreed", expr("in_record AND forms > 0 AND stays > 0"))
    )
