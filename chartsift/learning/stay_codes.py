"""Predict diagnosis categories from a stay's notes to find missing codes without a dictionary.

Cue words for each category are selected from co-occurrence counts. A single classifier then learns
their weights for all categories at once, so training costs the same for 20 categories as for one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_prepend,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    struct,
    transform,
)

from chartsift.functions.codes import list_length, array_or_empty
from chartsift.functions.tags import is_affirmed
from chartsift.learning.classifier import TokenClassifier, area_under_curve, token
from chartsift.operators.audit import select_candidate_notes
from chartsift.operators.joins import join_lookup
from chartsift.operators.sentences import searchable_sentences
from chartsift.operators.shaping import repartition_for_fan_out
from chartsift.operators.stay_words import (
    category_counts,
    explode_words,
    stays_with_categories,
    word_category_counts,
    collect_stay_words,
)
from chartsift.period import Period, split_at
from chartsift.runtime import checkpoint, resolve_output_dir
from chartsift.sources import filesystem
from chartsift.sources.files import store
from chartsift.sources.warehouse import Warehouse

# Minimum log-likelihood ratio (Dunning, 1993) for a word to be a cue for a category.
# About 1 in 1,000 pairs reaches this value by chance.
SIGNIFICANT_ASSOCIATION = 10.8


def _affirmed_or_untagged_sentences(documents: DataFrame, period: Period) -> DataFrame:
    """Return affirmed sentences, plus untagged ones since those are most likely affirmed."""
    return searchable_sentences(select_candidate_notes(documents, period)).where(
        is_affirmed() | (list_length("tagSans") == 0)
    )


def _select_cue_words(
    stays: DataFrame,
    words: DataFrame,
    top_categories: DataFrame,
    min_association: float,
) -> DataFrame:
    """Select every ``word`` that has a significant positive association with one of ``top_categories``."""
    cooccurrences = word_category_counts(explode_words(words), min_stays=1).join(
        broadcast(top_categories), "category"
    )
    base_rate = col("category_stays") / stays.agg(count("*")).scalar()
    coded_term = "both_stays * ln(both_stays / by_chance)"
    uncoded_term = "(word_stays - both_stays) * ln(try_divide(word_stays - both_stays, word_stays - by_chance))"
    return (
        cooccurrences.withColumn("by_chance", col("word_stays") * base_rate)
        .selectExpr(
            "*", f"2 * ({coded_term} + zeroifnull({uncoded_term})) AS association"
        )
        .where(f"both_stays > by_chance AND association >= {min_association}")
        .select("category", "word", "association")
    )


def _build_examples(
    stays: DataFrame, words: DataFrame, cues: DataFrame, top_categories: DataFrame
) -> DataFrame:
    """Build one row per stay and category, with the category's cues found in the stay's notes as ``tokens``.

    A word can be a cue for every category, so the per-category fan-out happens after the last shuffle.
    """
    categories_by_word = cues.groupBy("word").agg(
        collect_set("category").alias("categories")
    )
    stay_words = explode_words(
        repartition_for_fan_out(words.drop("billed"), "stay_store_id")
    )
    stay_words = join_lookup(
        stay_words, categories_by_word, "word", "inner", spread_by="stay_store_id"
    )
    stay_cues = stay_words.groupBy("stay_store_id").agg(
        collect_list(struct("word", "categories")).alias("present")
    )
    category_cues = F.filter(
        "present", lambda cue: array_contains(cue["categories"], col("category"))
    )
    tokens = transform(category_cues, lambda cue: token("cue", "category", cue["word"]))
    return (
        stays.join(stay_cues, "stay_store_id", "left")
        .withColumn("asked", top_categories.agg(collect_list("category")).scalar())
        .withColumn("category", explode("asked"))
        .select(
            "stay_store_id",
            "category",
            array_contains("billed", col("category")).alias("coded"),
            array_prepend(array_or_empty(tokens), token("category", "category")).alias(
                "tokens"
            ),
        )
    )


def train_code_classifier(
    documents: DataFrame,
    period: Period,
    path: str,
    top_n: int = 20,
    min_association: float = SIGNIFICANT_ASSOCIATION,
) -> None:
    """Train and save a model for the ``top_n`` most frequent categories among a period's eligible stays.

    Every word is tested and there is no cap on cues per category, so more stays yield more cues.
    """
    stays = stays_with_categories(documents, period)
    top_categories = (
        category_counts(stays).orderBy(desc("category_stays"), "category").limit(top_n)
    )
    top_categories = store(top_categories, f"{path}/categories")
    stays = stays.withColumn(
        "billed",
        array_intersect(
            "billed", top_categories.agg(collect_list("category")).scalar()
        ),
    )
    words = checkpoint(
        collect_stay_words(stays, _affirmed_or_untagged_sentences(documents, period))
    )
    cues = store(
        _select_cue_words(stays, words, top_categories, min_association), f"{path}/cues"
    )
    examples = _build_examples(stays, words, cues, top_categories)
    TokenClassifier.fit(examples.withColumnRenamed("coded", "label")).save(
        f"{path}/weights"
    )


def predict_codes(documents: DataFrame, period: Period, path: str) -> DataFrame:
    """Return ``probability`` and a ``coded`` flag per eligible stay in the period and category in the saved model."""
    reader = documents.sparkSession.read
    stays = stays_with_categories(documents, period)
    cues, top_categories = (
        reader.parquet(filesystem.literal(f"{path}/{name}"))
        for name in ("cues", "categories")
    )
    examples = _build_examples(
        stays,
        collect_stay_words(
            stays, _affirmed_or_untagged_sentences(documents, period), wanted=cues
        ),
        cues,
        top_categories,
    )
    return (
        TokenClassifier.load(f"{path}/weights")
        .score(examples, "probability")
        .drop("tokens")
    )


def learn_stay_codes(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | str = "2023-07-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Run ``predict_codes`` on stays discharged on or after the cutoff. ``quality`` holds the AUC per category."""
    documents = Warehouse(spark, data_dir).documents()
    output_path = resolve_output_dir(spark, "stay-codes", output_dir)
    train_period, test_period = split_at(cutoff)
    train_code_classifier(documents, train_period, f"{output_path}/model")
    scores = store(
        predict_codes(documents, test_period, f"{output_path}/model"),
        f"{output_path}/scores",
    )
    store(
        area_under_curve(scores, "probability", "coded", "category"),
        f"{output_path}/quality",
    )
    return scores
