"""Streaming jobs over the document collection's change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from chartsift.operators.changes import (
    DELETE,
    INDEX,
    is_valid,
    parse_changes,
    parse_documents,
)
from chartsift.operators.joins import fits_broadcast
from chartsift.operators.matching import match_keywords
from chartsift.operators.sentences import note_sentences
from chartsift.operators.stays import DEFAULT_POLICY, StayPolicy, with_stay_columns
from chartsift.period import AUDIT_YEAR, Period
from chartsift.runtime import resolve_output_dir
from chartsift.schemas import DELETED_COLUMN, STAY_SOURCE
from chartsift.sources import filesystem
from chartsift.sources.keyed_table import KeyedTable
from chartsift.sources.warehouse import DICTIONARY, FEED, Warehouse
from chartsift.streaming.running import start, upsert_batch

_SECONDS_PER_HOUR = 3600


def start_keyword_hits(
    feed: DataFrame,
    keywords: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each indexed note's hits to ``hits`` and invalid payloads to ``quarantine``.

    The only state is the ``seq`` of past changes, which is used to deduplicate redeliveries.
    """
    broadcast_keywords = fits_broadcast(keywords)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = (
            parse_documents(batch_df)
            .withColumn("payload", when(~is_valid(), col("payload")))
            .persist()
        )
        try:
            documents = parsed_df.where(is_valid()).select(
                "seq", "store_id", "document.*"
            )
            hits = match_keywords(
                note_sentences(documents), keywords, broadcast_keywords
            )
            outputs = {
                "hits": hits.select(
                    "seq", "keyword", "offset", "store_id", "id", "ipp", "sentence"
                ),
                "quarantine": parsed_df.where(~is_valid()).drop("document"),
            }
            for name, output_df in outputs.items():
                # Overwrite the batch's own partition so that a replay after a restart is idempotent.
                output_df.write.mode("overwrite").parquet(
                    f"{folder}/{name}/batch={batch_id}"
                )
        finally:
            parsed_df.unpersist()

    index_events = (
        feed.where(col("op") == INDEX)
        .select("seq", "store_id", "payload")
        .dropDuplicates(["seq"])
    )
    return start(
        feed.sparkSession,
        index_events.writeStream.foreachBatch(write_batch),
        folder,
        trigger_interval,
    )


def stream_keyword_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available changes and return every dictionary keyword hit so far."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_dir(spark, "keyword-hits", output_dir)
    start_keyword_hits(
        warehouse.stream(FEED), warehouse.table(DICTIONARY), folder
    ).awaitTermination()
    return spark.read.parquet(filesystem.literal(f"{folder}/hits")).drop("batch")


def stay_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_stay_state``."""
    return KeyedTable(spark, f"{folder}/stays", ["store_id"])


def start_stay_state(
    feed: DataFrame,
    period: Period,
    folder: str,
    trigger_interval: str | None = None,
    policy: StayPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Start a stream that upserts the latest coding of each stay into ``stays``.

    The state holds one flat row per document, including tombstones, so that an older write
    arriving out of order cannot restore a deleted stay.
    """
    fields = ("patient_ipp", "code_visite", "entreele", "sortie", "diagcodes")
    stay_struct = struct(*fields, policy.exclusion(period).isNull().alias("eligible"))
    valid_df = (
        parse_changes(feed).where(is_valid()).select("seq", "store_id", "document.*")
    )
    latest_df = (
        with_stay_columns(valid_df)
        .select(
            "seq",
            "store_id",
            when(col("source") == STAY_SOURCE, stay_struct).alias("stay"),
        )
        .dropDuplicates(["seq"])
        .groupBy("store_id")
        .agg(
            F.max("seq").alias("seq"),
            count("*").alias("versions"),
            max_by("stay", "seq").alias("stay"),
            bool_or(isnotnull("stay")).alias("was_stay"),
        )
        .where("was_stay")
        .select(
            "store_id",
            "seq",
            "versions",
            "stay.*",
            isnull("stay").alias(DELETED_COLUMN),
        )
    )
    upsert = partial(upsert_batch, stay_table(feed.sparkSession, folder))
    return start(
        feed.sparkSession,
        latest_df.writeStream.outputMode("update").foreachBatch(upsert),
        folder,
        trigger_interval,
    )


def stream_stay_state(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Process all available changes and return the latest state of each stay."""
    folder = resolve_output_dir(spark, "stay-state", output_dir)
    start_stay_state(
        Warehouse(spark, data_dir).stream(FEED), period, folder
    ).awaitTermination()
    return stay_table(spark, folder).read()


def health_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_feed_health``."""
    return KeyedTable(spark, f"{folder}/hours", ["hour_start"])


def start_feed_health(
    feed: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert counts of deliveries and of distinct changes by outcome into ``hours``, per UTC hour of ``written_at``."""
    epoch_seconds = unix_seconds(col("written_at").cast("timestamp"))
    hour_start = timestamp_seconds(
        epoch_seconds - pmod(epoch_seconds, lit(_SECONDS_PER_HOUR))
    ).alias("hour_start")
    outcome = (
        when(~is_valid(), "rejected")
        .when(col("op") == DELETE, "deleted")
        .otherwise("indexed")
    )
    changes = (
        parse_changes(feed)
        .select("seq", hour_start, outcome.alias("outcome"))
        .dropDuplicates(["seq"])
    )
    counts = (
        changes.unionByName(feed.select(hour_start), allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            count_if(isnull("outcome")).alias("deliveries"),
            count("outcome").alias("changes"),
            *[
                count_if(col("outcome") == name).alias(name)
                for name in ("indexed", "deleted", "rejected")
            ],
        )
    )
    upsert = partial(upsert_batch, health_table(feed.sparkSession, folder))
    return start(
        feed.sparkSession,
        counts.writeStream.outputMode("update").foreachBatch(upsert),
        folder,
        trigger_interval,
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available changes and return hourly metrics on redeliveries, deletes and rejected changes."""
    folder = resolve_output_dir(spark, "feed-health", output_dir)
    start_feed_health(
        Warehouse(spark, data_dir).stream(FEED), folder
    ).awaitTermination()
    return health_table(spark, folder).read()
