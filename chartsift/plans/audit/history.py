"""Persisted findings: historical backfill and incremental refresh as documents change."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from chartsift.functions.codes import array_or_empty
from chartsift.functions.dates import parse_iso_date, month_start
from chartsift.operators.audit import FINDING_COLUMNS, Audit, compare_finding_counts
from chartsift.operators.changes import apply_changes, get_latest_changes, parse_changes
from chartsift.operators.dictionary import Dictionary
from chartsift.operators.documents import filter_by_values, select_documents
from chartsift.period import AUDIT_YEAR, Period, parse_date
from chartsift.plans.audit.reports import VIEWER_URL, format_report
from chartsift.runtime import checkpoint, resolve_output_dir
from chartsift.schemas import DELETED_COLUMN, STAY_SOURCE
from chartsift.sources import filesystem
from chartsift.sources.keyed_table import KeyedTable
from chartsift.sources.warehouse import FEED, Warehouse

MONTH = "discharge_month"


class Backfill:
    """A resumable backfill of monthly reports, written to ``reports/discharge_month=<first day>``.

    The ``months`` table tracks completed months. A month is marked complete only after its report
    is fully written, so an interrupted run can be safely restarted.
    """

    def __init__(
        self,
        documents: DataFrame,
        dictionary: Dictionary,
        folder: str,
        viewer_url: str = VIEWER_URL,
    ) -> None:
        self.spark = documents.sparkSession
        self.documents = documents
        self.dictionary = dictionary
        self.viewer_url = viewer_url
        self.reports_path = f"{folder}/reports"
        self.ledger = KeyedTable(self.spark, f"{folder}/months", [MONTH])

    def finished_months(self) -> list[date]:
        return (
            sorted(row[MONTH] for row in self.ledger.read().collect())
            if self.ledger.exists()
            else []
        )

    def unfinished_months(self) -> list[date]:
        """Return the pending discharge months. Only distinct months are collected to the driver, never stays."""
        stays = select_documents(self.documents, sources=STAY_SOURCE)
        months = (
            stays.select(month_start(parse_iso_date("dateFin")).alias(MONTH))
            .dropna()
            .distinct()
        )
        return sorted(
            {row[MONTH] for row in months.collect()} - set(self.finished_months())
        )

    def run(self, months_per_batch: int = 36) -> list[date]:
        """Audit the pending months in batches and return those months.

        Each batch scans its months' notes once, plus the lookback before its earliest admission.
        Smaller batches lose less work when interrupted; larger ones rescan fewer lookback windows.
        """
        pending = self.unfinished_months()
        for start in range(0, len(pending), months_per_batch):
            self.run_months(pending[start : start + months_per_batch])
        return pending

    def run_months(self, months: Iterable[date | str]) -> None:
        """Audit the given months, even if already complete, overwriting only their report partitions."""
        months = sorted({parse_date(month).replace(day=1) for month in months})
        report = self._report(months)
        existing_months = {
            path.rpartition("=")[2]
            for path in filesystem.glob_paths(self.spark, self.reports_path, "*=*")
        }
        if stale_months := [
            month for month in months if month.isoformat() in existing_months
        ]:
            # Dynamic partition overwrite skips months that no longer have findings, so clear them first.
            self._record(stale_months, finished=False)
            for month in stale_months:
                report.drop(MONTH).limit(0).write.mode("overwrite").parquet(
                    f"{self.reports_path}/{MONTH}={month}"
                )
        writer = (
            report.hint("rebalance", MONTH).write.partitionBy(MONTH).mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.reports_path)
        self._record(months, finished=True)

    def read(self) -> DataFrame:
        """Read the stored reports for all completed months."""
        finished = self.finished_months()
        if not (
            finished and filesystem.glob_paths(self.spark, self.reports_path, "*=*")
        ):
            return self._report([])
        reports = self.spark.read.parquet(filesystem.literal(self.reports_path))
        return reports.withColumn(MONTH, col(MONTH).cast("date")).where(
            col(MONTH).isin(finished)
        )

    def _report(self, months: Sequence[date]) -> DataFrame:
        period = (
            Period(months[0], months[-1] + timedelta(days=30)) if months else Period()
        )
        findings = (
            Audit(self.documents, self.dictionary, period)
            .findings()
            .withColumn(MONTH, month_start("sortie"))
        )
        batch_findings = findings.where(col(MONTH).isin(list(months)))
        return format_report(
            batch_findings,
            self.dictionary,
            self.viewer_url,
            "stay_store_id",
            "doc_store_id",
            "offset",
            MONTH,
        )

    def _record(self, months: Sequence[date], finished: bool) -> None:
        months_df = self.spark.range(1, numPartitions=1).select(
            explode(lit(list(months))).alias(MONTH)
        )
        self.ledger.apply(months_df.withColumn(DELETED_COLUMN, lit(not finished)))


def audit_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume the ``Backfill``, and count the stored findings and stays per month and keyword."""
    warehouse = Warehouse(spark, data_dir)
    backfill = Backfill(
        warehouse.documents(),
        warehouse.dictionary(),
        resolve_output_dir(spark, "backfill", output_dir),
    )
    backfill.run()
    counts = count("*").alias("findings"), count_distinct("stay_store_id").alias(
        "stays"
    )
    return backfill.read().groupBy(MONTH, "keyword").agg(*counts)


class StoredFindings:
    """The findings for one period, maintained incrementally from a change feed.

    A finding depends on a single patient's documents, so a refresh only re-audits the affected
    patients and replaces their rows. The latest change for each document is stored alongside the
    findings, so the feed may arrive in batches, out of order or more than once.
    """

    def __init__(
        self, spark: SparkSession, path: str, dictionary: Dictionary, period: Period
    ) -> None:
        self.table = KeyedTable(spark, path, ["patient_ipp"], spread_by="doc_store_id")
        self.changes = KeyedTable(spark, f"{path}_changes", ["store_id"])
        self.dictionary = dictionary
        self.period = period

    def _audit(self, documents: DataFrame) -> DataFrame:
        return (
            Audit(documents, self.dictionary, self.period)
            .findings()
            .select("patient_ipp", *FINDING_COLUMNS)
        )

    def rebuild(self, documents: DataFrame) -> None:
        """Audit the full collection and discard the changes recorded against the previous snapshot."""
        if self.changes.exists():
            self.changes.replace(self.changes.read().limit(0))
        self.table.replace(self._audit(documents))

    def _record(self, feed: DataFrame) -> None:
        """Upsert changes newer than the stored ones, accumulating their patient IDs in each document's ``owners``."""
        new_changes = get_latest_changes(parse_changes(feed))
        owners = array("ipp")
        if self.changes.exists():
            stored_changes = self.changes.read(with_deleted=True).selectExpr(
                "store_id", "seq AS known_seq", "owners"
            )
            new_changes = (
                new_changes.join(stored_changes, "store_id", "left")
                .where("(seq <= known_seq) IS NOT TRUE")
                .drop("known_seq")
            )
            owners = array_union(array_or_empty("owners"), owners)
        next_version = max(self.table.version, self.changes.version) + 1
        new_changes = checkpoint(
            new_changes.withColumns(
                {"owners": owners, "recorded_as": lit(next_version)}
            )
        )
        if not new_changes.isEmpty():
            self.changes.apply(new_changes, next_version)

    def refresh(self, documents: DataFrame, feed: DataFrame) -> None:
        """Apply a change feed to the findings. ``documents`` must be the snapshot used for the last rebuild.

        Changes are committed first, then findings under the same version, so if a refresh is
        interrupted between the two writes, the next one catches up.
        """
        self._record(feed)
        if self.changes.version <= self.table.version:
            return
        changes = checkpoint(self.changes.read(with_deleted=True))
        pending = changes.where(col("recorded_as") > self.table.version)
        original_patients = filter_by_values(
            documents.select("store_id", "ipp"), "store_id", pending
        ).select("ipp")
        affected_patients = checkpoint(
            original_patients.union(pending.select(explode("owners")))
            .dropna()
            .distinct()
        )
        current_documents = apply_changes(
            filter_by_values(documents, "ipp", affected_patients),
            changes.drop("owners", "recorded_as"),
        )
        findings = self._audit(
            filter_by_values(current_documents, "ipp", affected_patients)
        ).withColumn(DELETED_COLUMN, lit(False))
        tombstones = affected_patients.select(
            col("ipp").alias("patient_ipp"), lit(True).alias(DELETED_COLUMN)
        )
        self.table.apply(
            findings.unionByName(tombstones, allowMissingColumns=True),
            self.changes.version,
        )

    def as_rebuilt(self) -> DataFrame:
        """Return the baseline findings, before any changes were applied."""
        return self.table.read(with_changes=False)

    def read(self) -> DataFrame:
        """Return a snapshot of the current findings, unaffected by later refreshes."""
        return self.table.read()


def refresh_findings(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Build ``findings`` if missing, apply the change feed, and report what was opened or resolved since the baseline."""
    warehouse = Warehouse(spark, data_dir)
    documents = warehouse.documents()
    refresh_dir = resolve_output_dir(spark, "refresh", output_dir)
    stored = StoredFindings(
        spark, f"{refresh_dir}/findings", warehouse.dictionary(), period
    )
    if not stored.table.exists():
        stored.rebuild(documents)
    before = stored.as_rebuilt().withColumn("findings", lit(1))
    stored.refresh(documents, warehouse.table(FEED))
    after = stored.read().withColumn("findings", lit(1))
    status = when(col("findings_before") == 0, "opened").when(
        col("findings_after") == 0, "resolved"
    )
    comparison = compare_finding_counts(findings_before=before, findings_after=after)
    return comparison.withColumn("status", status.otherwise("open"))
