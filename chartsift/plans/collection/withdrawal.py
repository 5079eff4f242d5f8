"""Remove patients who opted out of data reuse from the published collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from chartsift.operators.documents import ValueList
from chartsift.runtime import resolve_output_dir
from chartsift.sources.versions import Version
from chartsift.sources.warehouse import COHORTS, CURRENT, DOCUMENTS, PATIENTS, Warehouse


def withdraw(
    warehouse: Warehouse, patients: ValueList, snapshot: str = CURRENT
) -> dict[str, Version]:
    """Remove patients from the documents table and, if present, the patients table. Return the new version of each.

    Only the buckets containing those patients are rewritten. Each table is committed atomically;
    rerun if the job stops between the two commits. This is a logical delete: later jobs no longer see
    the patients, but earlier versions retain their rows and ``Warehouse.restore`` would bring them back.
    """
    table_names = (
        [DOCUMENTS, PATIENTS] if warehouse.has(PATIENTS, snapshot) else [DOCUMENTS]
    )
    if unpublished := [
        name for name in table_names if not warehouse.versions(name, snapshot).latest()
    ]:
        raise ValueError(
            f"snapshot {snapshot!r} of {unpublished[0]} in {warehouse.folder} must be published first"
        )
    return {
        name: warehouse.replace_patients(patients, None, snapshot, name)
        for name in table_names
    }


def withdraw_patients(
    spark: SparkSession,
    data_dir: str,
    cohort: str = "dahlia",
    output_dir: str | None = None,
) -> DataFrame:
    """Withdraw a cohort from production and return each patient's row counts before and after.

    Production is first published to ``output_dir`` if it is not already there. ``output_dir`` may equal ``data_dir``.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, resolve_output_dir(spark, "withdrawn", output_dir))
    for name, publish in (
        (DOCUMENTS, target.publish),
        (PATIENTS, target.publish_patients),
    ):
        if not target.versions(name).latest():
            publish(source.table(name))
    patients = (
        source.table(COHORTS)
        .where(col("cohort") == cohort)
        .select("ipp")
        .dropna()
        .distinct()
    )

    def count_patient_rows(table_name: str, count_col: str) -> DataFrame:
        rows = target.fields_of(table_name, CURRENT, ["ipp"], None, patients=patients)
        return rows.groupBy("ipp").agg(count("*").alias(count_col))

    counts_before = count_patient_rows(DOCUMENTS, "documents"), count_patient_rows(
        PATIENTS, "records"
    )
    withdraw(target, patients)
    report = patients
    for counts in (
        *counts_before,
        count_patient_rows(DOCUMENTS, "documents_left"),
        count_patient_rows(PATIENTS, "records_left"),
    ):
        report = report.join(counts, "ipp", "left")
    return report.fillna(0)
