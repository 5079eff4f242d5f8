"""Co-occurrence of words and billed diagnosis categories across hospital stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    explode,
    expr,
    split,
)

from chartsift.functions.codes import categories
from chartsift.operators.audit import select_audited_stays
from chartsift.operators.joins import apply_bloom_filter
from chartsift.operators.shaping import repartition_for_fan_out
from chartsift.operators.stays import join_to_stays
from chartsift.period import Period
from chartsift.runtime import checkpoint


def stays_with_categories(documents: DataFrame, period: Period) -> DataFrame:
    """Return the eligible stays in a period, each with its array of ``billed`` categories."""
    stays = select_audited_stays(documents, period).withColumn(
        "billed", categories("diagcodes")
    )
    return checkpoint(
        stays.select("stay_store_id", "patient_ipp", "entreele", "sortie", "billed")
    )


def _collect_packed_words() -> Column:
    # A delimited string adds only one space per word; a row or array element per word is several times larger.
    return array_join(collect_set("word"), " ").alias("words")


def explode_words(df: DataFrame) -> DataFrame:
    """Explode the space-separated ``words`` column into one row per ``word``."""
    return df.withColumn("word", explode(split("words", " "))).drop("words")


def collect_stay_words(
    stays: DataFrame, sentences: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Aggregate the distinct ``words`` of each stay's sentences, omitting stays with none. See ``explode_words``.

    Words are deduplicated per patient and day before the join, so that side does not grow with the
    number of notes. If ``wanted`` is given, a Bloom filter drops most other words early.
    Words are shuffled as one row per day or stay, never one row per word.
    """
    tokens = sentences.selectExpr(
        "patient_ipp", "doc_day", "lookback", "explode_outer(words) AS word"
    ).dropna()
    if wanted is not None:
        tokens = apply_bloom_filter(tokens, wanted, "word")
    daily_words = tokens.groupBy("patient_ipp", "doc_day", "lookback").agg(
        _collect_packed_words()
    )
    stay_words = repartition_for_fan_out(
        join_to_stays(stays, daily_words).select("stay_store_id", "billed", "words"),
        "stay_store_id",
    )
    return (
        explode_words(stay_words)
        .groupBy("stay_store_id", "billed")
        .agg(_collect_packed_words())
    )


def category_counts(stays: DataFrame) -> DataFrame:
    """Count the stays per ``category`` as ``category_stays``."""
    return (
        stays.selectExpr("explode(billed) AS category")
        .groupBy("category")
        .agg(expr("count(*) AS category_stays"))
    )


def word_category_counts(words: DataFrame, min_stays: int) -> DataFrame:
    """Count stays per word-category pair (``both_stays``) and per word (``word_stays``), dropping pairs below ``min_stays``."""
    # A null category represents the total over all categories, so one aggregation yields both counts.
    return (
        words.selectExpr(
            "word", "explode_outer(array_append(billed, string(NULL))) AS category"
        )
        .groupBy("word", "category")
        .agg(count("*").alias("both_stays"))
        .where(col("both_stays") >= min_stays)
        .withColumn("word_stays", F.max("both_stays").over(Window.partitionBy("word")))
        .where("category IS NOT NULL")
    )
