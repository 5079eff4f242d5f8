"""Train negation, hypothesis and history classifiers on tagged sentences, so untagged ones can be filtered too."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

from chartsift.functions.tags import (
    NOT_HISTORY,
    NOT_HYPOTHETICAL,
    NOT_NEGATED,
    has_tags,
)
from chartsift.functions.text import word_bigrams
from chartsift.learning.classifier import TokenClassifier, f1_score
from chartsift.operators.documents import select_documents
from chartsift.operators.sentences import note_sentences
from chartsift.operators.shaping import with_columns_no_inline
from chartsift.period import split_at
from chartsift.runtime import checkpoint, resolve_output_dir, run_concurrently
from chartsift.sources.files import store
from chartsift.sources.warehouse import Warehouse

# Maps each context to the tag whose absence from a tagged sentence indicates that context.
CONTEXTS = {
    "negated": NOT_NEGATED,
    "hypothetical": NOT_HYPOTHETICAL,
    "history": NOT_HISTORY,
}


def _labels() -> dict[str, Column]:
    return {
        name: when(array_size("tagSans") > 0, ~has_tags("tagSans", [tag]))
        for name, tag in CONTEXTS.items()
    }


def _normalise_sentence(sentence_col: str) -> Column:
    """Lowercase the text and replace each digit with 0, so a year remains a four-digit number."""
    return regexp_replace(lower(sentence_col), "[1-9]", "0")


def _with_tokens(df: DataFrame) -> DataFrame:
    """Add unigram and bigram ``tokens`` over words, question marks and colons.

    Bigrams are needed because "pas de" is a negation cue but "pas d'amélioration" is not.
    """
    tokenised = with_columns_no_inline(
        df, _cues=regexp_extract_all("wording", lit(r"[\p{L}\p{N}\p{M}]+|[?:]"), 0)
    )
    return with_columns_no_inline(
        tokenised, tokens=concat("_cues", word_bigrams(col("_cues")))
    ).drop("_cues")


def train_tagger(sentences: DataFrame, path: str) -> None:
    """Train and save one classifier per context, using only the tagged sentences."""
    labels = [label.alias(name) for name, label in _labels().items()]
    counts = sentences.groupBy(
        _normalise_sentence("sentence").alias("wording"), *labels
    ).agg(count("*").alias("weight"))
    examples = checkpoint(_with_tokens(counts.dropna()))

    def train(name: str) -> None:
        TokenClassifier.fit(examples.withColumnRenamed(name, "label")).save(
            f"{path}/{name}"
        )

    run_concurrently(
        sentences.sparkSession, *[partial(train, name) for name in CONTEXTS]
    )


def tag_sentences(sentences: DataFrame, path: str) -> DataFrame:
    """Add ``p_negated``, ``p_hypothetical`` and ``p_history``, using only ``sentence`` and the saved models."""
    models = run_concurrently(
        sentences.sparkSession,
        *[partial(TokenClassifier.load, f"{path}/{name}") for name in CONTEXTS],
    )
    scored = _with_tokens(
        sentences.withColumn("wording", _normalise_sentence("sentence"))
    )
    for name, model in zip(CONTEXTS, models):
        scored = model.score(scored, f"p_{name}")
    return scored.drop("wording", "tokens")


def learn_sentence_tags(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | str = "2023-07-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Predict context probabilities for sentences on or after the cutoff. ``quality`` holds the F1 per context."""
    documents = Warehouse(spark, data_dir).documents()
    output_path = resolve_output_dir(spark, "sentence-tags", output_dir)
    train_df, test_df = (
        note_sentences(select_documents(documents, period=split))
        for split in split_at(cutoff)
    )
    train_tagger(train_df, f"{output_path}/model")
    labelled = test_df.withColumns(_labels()).select(
        "store_id", "offset", "sentence", *CONTEXTS
    )
    scores = store(
        tag_sentences(labelled, f"{output_path}/model").drop("sentence"),
        f"{output_path}/scores",
    )
    metrics = scores.agg(
        *[f1_score(f"p_{name}", name).alias(name) for name in CONTEXTS]
    )
    store(
        metrics.unpivot([], list(CONTEXTS), "context", "f1"), f"{output_path}/quality"
    )
    return scores.drop(*CONTEXTS)
