"""Streaming jobs over the document collection, where each ``store_id`` arrives exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from chartsift.functions.dates import week_start
from chartsift.functions.tags import is_affirmed
from chartsift.operators.audit import FINDING_COLUMNS, Audit
from chartsift.operators.documents import filter_by_values
from chartsift.operators.joins import broadcast_if_small
from chartsift.operators.matching import match_keywords
from chartsift.operators.sentences import note_sentences
from chartsift.operators.stays import note_cell, stay_cells
from chartsift.period import AUDIT_YEAR, Period
from chartsift.runtime import checkpoint, resolve_output_dir
from chartsift.sources.keyed_table import KeyedTable
from chartsift.sources.sorted_log import SortedLog
from chartsift.sources.warehouse import DICTIONARY, DOCUMENTS, Warehouse
from chartsift.streaming.running import start, upsert_batch

_STAY_STATE_COLUMNS = (
    "stay_store_id",
    "patient_ipp",
    "code_visite",
    "entreele",
    "sortie",
    "diagcodes",
)
_HIT_STATE_COLUMNS = (
    "store_id",
    "offset",
    "patient_ipp",
    "keyword",
    "doc_day",
    "lookback",
)

_WEEKLY_KEY_COLUMNS = ("week_start", "site", "keyword")
_WEEKLY_COUNT_COLUMNS = ("hits", "documents", "affirmed_hits")


def split_busy_patients(
    stays: DataFrame, hits: DataFrame, hits_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Salt ``patient_ipp`` in both DataFrames to limit each join key to roughly ``hits_per_task`` hits."""
    num_salts = ceil(count("*") / hits_per_task).alias("parts")
    hot_keys = broadcast_if_small(
        checkpoint(hits.groupBy("patient_ipp").agg(num_salts).where("parts > 1"))
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        salted_df = (
            df.join(hot_keys, "patient_ipp", "left")
            .fillna({"parts": 1})
            .selectExpr("*", f"{salt_expr} AS part")
        )
        return salted_df.withColumn(
            "patient_ipp", expr("part || ':' || patient_ipp")
        ).drop("part", "parts")

    return add_salt(stays, "explode(sequence(0, parts - 1))"), add_salt(
        hits, "pmod(xxhash64(store_id, offset), parts)"
    )


def findings_table(spark: SparkSession, folder: str) -> SortedLog:
    """Return the output table of ``start_audit``."""
    return SortedLog(spark, f"{folder}/findings", "stay_store_id")


def _read_matching_prior_rows(
    log: SortedLog, new_df: DataFrame, batch_id: int
) -> DataFrame:
    """Read the rows from earlier batches whose ``cell`` key appears in ``new_df``."""
    return filter_by_values(log.near(new_df), "cell", new_df).where(
        col("batch") < batch_id
    )


def start_audit(
    audit: Audit,
    folder: str,
    trigger_interval: str | None = None,
    hits_per_task: int = 500_000,
) -> StreamingQuery:
    """Start a streaming audit that appends each finding to ``findings`` once both its stay and note have arrived.

    The only state is two stored tables: eligible stays and hit positions, without text. Both are
    sorted by ``cell``, a patient-month key, so a batch reads only the data around its own cells,
    regardless of history size. Skew is measured per batch, so a patient who becomes a hot key at
    any point is salted across tasks. Replaying a batch is idempotent.
    """
    spark = audit.documents.sparkSession
    stored_stays, stored_hits = (
        SortedLog(spark, f"{folder}/{name}", "cell") for name in ("stays", "hits")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df.withColumn("batch", lit(batch_id)))
        is_new = col("batch") == batch_id
        cells = explode(stay_cells(audit.policy)).alias("cell")
        stays = new_stays = batch_df.where("keyword IS NULL").select(
            *_STAY_STATE_COLUMNS, "batch", cells
        )
        hits = new_hits = batch_df.where("keyword IS NOT NULL").select(
            *_HIT_STATE_COLUMNS, "batch", note_cell().alias("cell")
        )
        if batch_id:
            stays = stays.union(
                _read_matching_prior_rows(stored_stays, new_hits, batch_id)
            )
            hits = checkpoint(
                hits.union(_read_matching_prior_rows(stored_hits, new_stays, batch_id))
            )
        stays, hits = split_busy_patients(
            stays.drop("cell").distinct(), hits.drop("cell"), hits_per_task
        )
        findings = audit.findings(hits, stays.where(is_new).drop("batch"))
        findings = findings.union(
            audit.findings(hits.where(is_new), stays.where(~is_new).drop("batch"))
        )
        stored_stays.append(new_stays, batch_id)
        stored_hits.append(new_hits, batch_id)
        findings_table(spark, folder).append(
            checkpoint(findings.select(*FINDING_COLUMNS)), batch_id
        )

    stream_df = audit.stays.select(*_STAY_STATE_COLUMNS).unionByName(
        audit.hits.select(*_HIT_STATE_COLUMNS), allowMissingColumns=True
    )
    return start(
        spark,
        stream_df.writeStream.foreachBatch(process_batch),
        folder,
        trigger_interval,
    )


def stream_missing_code_audit(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Process all available documents and return the findings so far. Stays and notes may arrive in any order."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_dir(spark, "audit-stream", output_dir)
    start_audit(
        Audit(warehouse.stream(DOCUMENTS), warehouse.dictionary(), period), folder
    ).awaitTermination()
    return findings_table(spark, folder).read().select(*FINDING_COLUMNS)


def weekly_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_weekly_mentions``."""
    return KeyedTable(spark, f"{folder}/weeks", _WEEKLY_KEY_COLUMNS)


def start_weekly_mentions(
    documents: DataFrame,
    keywords: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts mention counts into ``weeks``, by week of the note date, site and keyword.

    Each note appears in only one batch, so all counts are additive and the output table is the only state.
    """
    table = weekly_table(documents.sparkSession, folder)

    def upsert_counts(hits: DataFrame, batch_id: int) -> None:
        if table.version >= batch_id:
            return
        counts = hits.groupBy(*_WEEKLY_KEY_COLUMNS).agg(
            count("*").alias("hits"),
            count_distinct("store_id").alias("documents"),
            count_if("affirmed").alias("affirmed_hits"),
        )
        if table.exists():
            combined_df = counts.withColumn("touched", lit(True)).unionByName(
                table.read(), allowMissingColumns=True
            )
            sum_exprs = [F.sum(name).alias(name) for name in _WEEKLY_COUNT_COLUMNS]
            totals = combined_df.groupBy(*_WEEKLY_KEY_COLUMNS).agg(
                *sum_exprs, bool_or("touched").alias("touched")
            )
            counts = totals.where("touched").drop("touched")
        upsert_batch(table, counts, batch_id)

    mentions = (
        match_keywords(note_sentences(documents), keywords)
        .where(isnotnull("doc_day"))
        .withColumns(
            {
                "week_start": week_start("doc_day"),
                "site": col("providerOrganisation"),
                "affirmed": is_affirmed(),
            }
        )
        .select(*_WEEKLY_KEY_COLUMNS, "store_id", "affirmed")
    )
    return start(
        documents.sparkSession,
        mentions.writeStream.foreachBatch(upsert_counts),
        folder,
        trigger_interval,
    )


def stream_weekly_mentions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available documents and return weekly mention counts by site and condition."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_dir(spark, "weekly-mentions", output_dir)
    start_weekly_mentions(
        warehouse.stream(DOCUMENTS), warehouse.table(DICTIONARY), folder
    ).awaitTermination()
    return weekly_table(spark, folder).read()
