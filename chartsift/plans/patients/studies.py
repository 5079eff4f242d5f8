"""Cohort selection and patient counts for clinical studies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    exists,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    substring,
    when,
    xxhash64,
)

from chartsift.functions.dates import month_start
from chartsift.functions.tags import AFFIRMING_TAGS
from chartsift.operators.documents import filter_by_values
from chartsift.operators.joins import broadcast_if_small
from chartsift.operators.matching import match_keywords
from chartsift.operators.sentences import note_sentences
from chartsift.operators.stays import select_stays
from chartsift.period import Period
from chartsift.runtime import checkpoint, resolve_output_dir
from chartsift.sources.files import store
from chartsift.sources.warehouse import COHORTS, DICTIONARY, PATIENTS, Warehouse

# A HyperLogLog sketch with 2^13 registers: at most 8 KB, with a standard error of about 1.2 percent.
_SKETCH_BITS = 13

_KEYWORD_BLOCKS = 256


def select_cohort(
    spark: SparkSession,
    data_dir: str,
    diagnosis_prefix: str = "C1",
    required: str = "anémie",
    forbidden: str = "sepsis",
    window_days: int = 180,
) -> DataFrame:
    """Select patients with a billed diagnosis, then an affirmed ``required`` condition, and no ``forbidden`` one.

    The window starts at the first admission with the diagnosis. The required condition must be
    mentioned within the window; the forbidden one must not be mentioned within or before it.
    """
    warehouse = Warehouse(spark, data_dir)
    documents = warehouse.documents()
    matching_stays = select_stays(documents).where(
        exists("diagcodes", lambda code: code.startswith(diagnosis_prefix))
    )
    index_days = checkpoint(
        matching_stays.groupBy("ipp").agg(F.min("entreele").alias("index_day"))
    )
    conditions = spark.range(1, numPartitions=1).select(
        explode(lit([required, forbidden])).alias("keyword")
    )
    sentences = note_sentences(
        filter_by_values(documents, "ipp", index_days), AFFIRMING_TAGS
    )
    mentions = match_keywords(sentences, conditions, small=True)
    days_since_index = datediff("doc_day", "index_day")
    keyword = col("keyword")
    eligible_patients = (
        mentions.select("ipp", "keyword", "doc_day")
        .distinct()
        .join(index_days, "ipp")
        .where(days_since_index <= window_days)
        .groupBy("ipp", "index_day")
        .agg(
            F.min(
                when((keyword == required) & (days_since_index >= 0), col("doc_day"))
            ).alias("mention_day"),
            bool_or(keyword == forbidden).alias("excluded"),
        )
        .where(isnotnull("mention_day") & ~col("excluded"))
    )
    demographics = warehouse.table(PATIENTS).select(
        "ipp", "identite.sexe", col("identite.anneeNaissance").alias("birth_year")
    )
    return eligible_patients.drop("excluded").join(demographics, "ipp", "left")


def cohort_keyword_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members with the condition in notes, in billing and in both, per cohort and usable keyword."""
    warehouse = Warehouse(spark, data_dir)
    members = warehouse.table(COHORTS).select("ipp", "cohort").dropna().distinct()
    documents = filter_by_values(warehouse.documents(), "ipp", members)
    dictionary = warehouse.dictionary()
    note_hits = match_keywords(
        note_sentences(documents, AFFIRMING_TAGS), dictionary.usable, dictionary.small
    )
    billing_hits = (
        select_stays(documents)
        .withColumn("code", explode_outer("diagcodes"))
        .join(broadcast_if_small(dictionary.keyword_codes), "code")
    )
    counts = (
        note_hits.select("ipp", "keyword", lit(True).alias("is_note"))
        .union(billing_hits.select("ipp", "keyword", lit(False)))
        .groupBy("ipp", "keyword")
        .agg(
            bool_or("is_note").alias("noted"), bool_or(~col("is_note")).alias("billed")
        )
        .join(members, "ipp")
        .groupBy("cohort", "keyword")
        .agg(
            count_if("noted").alias("in_notes"),
            count_if("billed").alias("in_billing"),
            count_if(col("noted") & col("billed")).alias("in_both"),
        )
    )
    # Join each cohort's summary row to every keyword block so that zero counts are reported too.
    keywords = dictionary.usable.selectExpr(
        "keyword", f"pmod(hash(keyword), {_KEYWORD_BLOCKS}) AS block"
    ).distinct()
    cohort_sizes = members.groupBy("cohort").agg(count("*").alias("members"))
    cohort_blocks = cohort_sizes.selectExpr(
        "*", f"explode(sequence(0, {_KEYWORD_BLOCKS - 1})) AS block"
    )
    all_pairs = cohort_blocks.join(dictionary.lookup(keywords), "block").drop("block")
    return all_pairs.join(counts, ["cohort", "keyword"], "left").fillna(0)


def patient_keyword_timeline(
    spark: SparkSession, data_dir: str, gap_days: int = 30
) -> DataFrame:
    """Sessionize affirmed mentions into episodes per patient and condition, splitting on gaps over ``gap_days``.

    Mentions are pre-aggregated by day, so each window partition has at most one row per day.
    """
    warehouse = Warehouse(spark, data_dir)
    hits = match_keywords(
        note_sentences(warehouse.documents(), AFFIRMING_TAGS),
        warehouse.table(DICTIONARY),
    )
    timeline_window = Window.partitionBy("patient_ipp", "keyword").orderBy("doc_day")
    gap = datediff("doc_day", lag("doc_day").over(timeline_window))
    return (
        hits.dropna(subset=["patient_ipp", "doc_day"])
        .groupBy("patient_ipp", "keyword", "doc_day")
        .agg(count("*").alias("hits"), count_distinct("store_id").alias("documents"))
        .withColumn("opens", when(gap <= gap_days, 0).otherwise(1))
        .withColumn("episode", F.sum("opens").over(timeline_window).cast("int"))
        .groupBy("patient_ipp", "keyword", "episode")
        .agg(
            F.min("doc_day").alias("first_day"),
            F.max("doc_day").alias("last_day"),
            F.sum("hits").alias("hits"),
            F.sum("documents").alias("documents"),
        )
    )


def monthly_summaries(hits: DataFrame) -> DataFrame:
    """Aggregate by keyword and ``month`` into a ``hits`` count and a mergeable HyperLogLog ``sketch`` of patients."""
    valid_hits = hits.dropna(subset=["patient_ipp", "doc_day"])
    return valid_hits.groupBy("keyword", month_start("doc_day").alias("month")).agg(
        count("*").alias("hits"),
        hll_sketch_agg(xxhash64("patient_ipp"), _SKETCH_BITS).alias("sketch"),
    )


def _merge_summaries() -> tuple[Column, Column]:
    return F.sum("hits").alias("hits"), hll_sketch_estimate(
        hll_union_agg("sketch")
    ).alias("patients")


def estimate_patients(summaries: DataFrame, period: Period) -> DataFrame:
    """Return exact ``hits`` and approximate distinct ``patients`` per keyword for months starting in ``period``."""
    return (
        summaries.where(period.covers("month"))
        .groupBy("keyword")
        .agg(*_merge_summaries())
    )


def approx_keyword_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly ``summaries`` and roll them up to estimate patients per keyword by month, by year and overall."""
    warehouse = Warehouse(spark, data_dir)
    hits = match_keywords(
        note_sentences(warehouse.documents()), warehouse.table(DICTIONARY)
    )
    summaries = store(
        monthly_summaries(hits),
        f"{resolve_output_dir(spark, 'feasibility', output_dir)}/summaries",
    )
    month = col("month").cast("string")
    periods = array(substring(month, 1, 7), substring(month, 1, 4), lit("all"))
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("keyword", "period")
        .agg(*_merge_summaries())
    )
