"""Find synonym candidates: words that occur in contexts similar to a keyword's.

Each word is represented by its context words, weighted by shifted positive pointwise mutual
information (Levy and Goldberg, "Neural Word Embedding as Implicit Matrix Factorization", 2014).
This needs only counts and joins, so no single node holds the vocabulary and results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_replace,
    struct,
    when,
)

from chartsift.functions.text import words
from chartsift.operators.dictionary import Dictionary
from chartsift.operators.joins import join_lookup
from chartsift.operators.matching import match_keywords
from chartsift.operators.ranking import top_n_per_group
from chartsift.operators.sentences import note_sentences
from chartsift.operators.shaping import with_columns_no_inline, repartition_for_fan_out
from chartsift.runtime import checkpoint
from chartsift.sources.warehouse import Warehouse

# Context window size, in words on each side.
_WINDOW = 4
# Keep a context only if it co-occurs with the word more than this many times as often as expected by chance.
_MIN_LIFT = 15.0
# Cosine similarity is halved for a word with this many neighbours in total (about three sentences' worth).
_SHRINKAGE_NEIGHBOURS = 15


def _extract_contexts(
    occurrences: DataFrame, subject_col: str, first: Column, last: Column
) -> DataFrame:
    """Return one row per ``context``, prefixed with its side, around the zero-based span ``first`` to ``last``."""
    offset = col("step")
    with_offsets = occurrences.withColumn(
        "step", explode(lit([n for n in range(-_WINDOW, _WINDOW + 1) if n]))
    )
    neighbour = get(
        "words", (when(offset < 0, first).otherwise(last) + offset).cast("int")
    )
    context = concat(when(offset < 0, "<").otherwise(">"), neighbour)
    pairs = with_offsets.select(
        lit(subject_col).alias("kind"),
        col(subject_col).alias("subject"),
        context.alias("context"),
    )
    return pairs.where(isnotnull("context"))


def _locate_occurrences(hits: DataFrame) -> DataFrame:
    """Find the ``first`` and ``last`` position of each occurrence: a keyword term and the nearest of each other term."""
    positions = "transform(terms, term -> array_compact(transform(words, (word, at) -> IF(word = term, at, NULL))))"
    nearest = "transform(places, own -> array_min(transform(own, other -> struct(abs(other - at), other AS at))).at)"
    groups = f"transform(flatten(places), at -> {nearest})"
    spans = f"array_distinct(transform({groups}, near -> struct(array_min(near) AS first, array_max(near) AS last)))"
    return with_columns_no_inline(hits, places=expr(positions)).selectExpr(
        "keyword", "words", f"inline({spans})"
    )


def _build_context_profiles(sentences: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute the shifted positive PMI ``weight`` per ``context`` and ``subject`` (of ``kind`` word or keyword)."""
    # Deduplicate sentences, since repeated template text adds no information about its words.
    normalised = sentences.select(
        regexp_replace(lower("sentence"), r"\b[0-9]+\b", "").alias("sentence")
    )
    deduplicated = repartition_for_fan_out(
        normalised.distinct(), "sentence"
    ).withColumn("words", words("sentence"))
    word_positions = deduplicated.select(
        "words", posexplode_outer("words").alias("at", "word")
    )
    mentions = _locate_occurrences(
        match_keywords(deduplicated, dictionary.usable, dictionary.small)
    )
    counts = checkpoint(
        _extract_contexts(word_positions, "word", col("at"), col("at"))
        .union(_extract_contexts(mentions, "keyword", col("first"), col("last")))
        .groupBy("kind", "subject", "context")
        .agg(count("*").alias("met"))
        .withColumn("owner", struct("kind", "subject"))
    )
    word_counts = counts.where(col("kind") == "word")
    context_totals = word_counts.groupBy("context").agg(
        F.sum("met").alias("context_total")
    )
    subject_totals = counts.groupBy("owner").agg(F.sum("met").alias("owner_total"))
    counts = join_lookup(
        counts, context_totals, "context", "inner", spread_by="subject", small=False
    )
    counts = join_lookup(
        counts, subject_totals, "owner", "inner", spread_by="context", small=False
    )
    lift = (
        col("met")
        / col("owner_total")
        / col("context_total")
        * word_counts.agg(F.sum("met")).scalar()
    )
    weighted = counts.select(
        "kind",
        "subject",
        "context",
        log(lift / _MIN_LIFT).alias("weight"),
        "owner_total",
    )
    return checkpoint(weighted.where(col("weight") > 0))


def find_related_words(
    sentences: DataFrame, dictionary: Dictionary, per_keyword: int
) -> DataFrame:
    """Return the out-of-dictionary words with the most similar contexts for each usable keyword.

    Every word is a candidate. ``similarity`` is cosine similarity, with stronger shrinkage for rarer words.
    """
    profiles = _build_context_profiles(sentences, dictionary)

    def get_weights_and_norms(kind: str) -> tuple[DataFrame, DataFrame]:
        weights = profiles.where(col("kind") == kind).withColumnRenamed("subject", kind)
        agg_exprs = expr(f"sqrt(sum(weight * weight)) AS {kind}_norm"), expr(
            f"max(owner_total) AS {kind}_seen"
        )
        return weights.selectExpr(
            kind, "context", f"weight AS {kind}_weight"
        ), weights.groupBy(kind).agg(*agg_exprs)

    (keyword_weights, keyword_norms), (word_weights, word_norms) = (
        get_weights_and_norms("keyword"),
        get_weights_and_norms("word"),
    )
    candidates = word_weights.join(
        dictionary.lookup(dictionary.known_words), "word", "left_anti"
    )
    cosine = col("product") / col("keyword_norm") / col("word_norm")
    similarity = F.round(
        cosine * col("word_seen") / (col("word_seen") + _SHRINKAGE_NEIGHBOURS), 6
    )
    scored = (
        join_lookup(candidates, keyword_weights, "context", "inner", spread_by="word")
        .groupBy("keyword", "word")
        .agg(
            F.sum(col("keyword_weight") * col("word_weight")).alias("product"),
            count("*").alias("contexts"),
        )
        .join(word_norms, "word")
        .join(dictionary.lookup(keyword_norms), "keyword")
        .select(
            "keyword",
            "word",
            similarity.alias("similarity"),
            col("contexts").alias("shared_contexts"),
        )
    )
    return top_n_per_group(
        scored, ["keyword"], [desc("similarity"), "word"], per_keyword, "word_rank"
    )


def learn_related_words(
    spark: SparkSession, data_dir: str, per_keyword: int = 10
) -> DataFrame:
    """Find the words and abbreviations in the notes whose usage is most similar to each keyword's."""
    warehouse = Warehouse(spark, data_dir)
    return find_related_words(
        note_sentences(warehouse.documents()), warehouse.dictionary(), per_keyword
    )
