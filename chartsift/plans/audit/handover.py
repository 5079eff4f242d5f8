"""Auditing from two delimited extracts, for auditors without access to the document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, split, to_json

from chartsift.functions.dates import parse_iso_date
from chartsift.operators.audit import FINDING_COLUMNS, find_missing_codes
from chartsift.operators.dictionary import Dictionary
from chartsift.operators.documents import ValueList
from chartsift.operators.stays import DEFAULT_POLICY, StayPolicy, select_eligible_stays
from chartsift.period import AUDIT_YEAR, Period
from chartsift.plans.audit.reports import VIEWER_URL, format_report
from chartsift.plans.search.keywords import search
from chartsift.plans.stays.exchange import pack_stays
from chartsift.runtime import checkpoint, resolve_output_dir, run_concurrently
from chartsift.sources.files import read_columns, store, write_delimited
from chartsift.sources.warehouse import COHORTS, Warehouse

_STAY_COLUMNS = ("patient_ipp", "code_visite", "entreele", "sortie", "diagcodes")
_HIT_COLUMNS = ("keyword", "dateDebut", "type", "sentence")
_HIT_DETAILS = ("store_id", "offset", "id", "titre", "sousType", "providerOrganisation")


def write_extracts(stays: DataFrame, hits: DataFrame, extract_dir: str) -> None:
    """Write ``stays`` and ``hits`` as semicolon-separated files with headers."""
    run_concurrently(
        stays.sparkSession,
        lambda: write_delimited(stays, f"{extract_dir}/stays"),
        lambda: write_delimited(
            hits.withColumn("tagSans", to_json("tagSans")), f"{extract_dir}/hits"
        ),
    )


def audit_extracts(
    spark: SparkSession,
    stays_path: str,
    hits_path: str,
    dictionary: Dictionary,
    policy: StayPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute findings from the stay and hit extracts, each a file or a directory.

    Stays are assumed to be filtered upstream, so all of them are audited. Columns are resolved by
    name and extra columns are ignored. A hit's patient ID comes from ``ipp``, falling back to
    ``patient_ipp``. Storage keys and note metadata are null if missing from the files.
    """
    stays = read_columns(spark, stays_path, _STAY_COLUMNS, ["store_id"]).withColumns(
        {
            "stay_store_id": col("store_id").try_cast("long"),
            "entreele": parse_iso_date("entreele"),
            "sortie": parse_iso_date("sortie"),
            "diagcodes": split("diagcodes", ","),
        }
    )
    hits = read_columns(
        spark, hits_path, [("ipp", "patient_ipp"), *_HIT_COLUMNS], _HIT_DETAILS
    ).withColumns(
        {
            "patient_ipp": col("ipp"),
            "store_id": col("store_id").try_cast("long"),
            "offset": col("offset").try_cast("int"),
            "doc_day": parse_iso_date("dateDebut"),
            "lookback": policy.lookback(col("type")),
        }
    )
    return find_missing_codes(
        stays.drop("store_id"), hits, dictionary.lookup(dictionary.with_codes), policy
    )


def report_from_extracts(
    spark: SparkSession,
    stays_path: str,
    hits_path: str,
    dictionary: Dictionary,
    output_dir: str | None = None,
    viewer_url: str = VIEWER_URL,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the coders' report for two extracts to ``<dictionary name>_output``, overwriting any existing report."""
    report = format_report(
        audit_extracts(spark, stays_path, hits_path, dictionary), dictionary, viewer_url
    )
    return store(
        report,
        f"{resolve_output_dir(spark, 'audit', output_dir)}/{dictionary.name}_output",
        file_format,
    )


def audit_from_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all ``stays`` and ``hits``, run the audit on those files alone and write the ``findings``."""
    warehouse = Warehouse(spark, data_dir)
    extract_dir = resolve_output_dir(spark, "extracts", output_dir)
    documents = warehouse.documents()
    dictionary = warehouse.dictionary()
    write_extracts(
        pack_stays(documents), search(documents, dictionary.table).hits, extract_dir
    )
    findings = audit_extracts(
        spark, f"{extract_dir}/stays", f"{extract_dir}/hits", dictionary
    )
    return store(
        findings.select(*FINDING_COLUMNS, "sentence"), f"{extract_dir}/findings"
    )


def cohort_audit_handover(
    spark: SparkSession,
    data_dir: str,
    patients: ValueList | None = None,
    period: Period = AUDIT_YEAR,
    max_documents: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a cohort's eligible stays and hits without storage keys, and build the report from those files alone.

    ``patients`` defaults to the members of all cohorts. Only patients with an eligible stay are
    searched, optionally limited to ``max_documents`` per keyword.
    """
    warehouse = Warehouse(spark, data_dir)
    extract_dir = resolve_output_dir(spark, "handover", output_dir)
    documents = warehouse.documents()
    dictionary = warehouse.dictionary()
    cohort = warehouse.table(COHORTS) if patients is None else patients
    stays = select_eligible_stays(documents, period, patients=cohort).select(
        *_STAY_COLUMNS
    )
    stays = checkpoint(
        stays.withColumn("diagcodes", concat_ws(",", lit(""), "diagcodes"))
    )
    eligible_patients = stays.selectExpr("patient_ipp AS ipp")
    search_result = search(
        documents,
        dictionary.table,
        patients=eligible_patients,
        max_documents=max_documents,
    )
    write_extracts(
        stays,
        search_result.hits.drop("store_id").withColumn("ipp", col("patient_ipp")),
        extract_dir,
    )
    return report_from_extracts(
        spark, f"{extract_dir}/stays", f"{extract_dir}/hits", dictionary, extract_dir
    )
