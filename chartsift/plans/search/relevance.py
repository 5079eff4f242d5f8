"""BM25 relevance ranking of the notes that match a keyword."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    col,
    explode,
    expr,
    lit,
    size,
)

from chartsift.operators.joins import fits_broadcast, join_lookup, apply_bloom_filter
from chartsift.operators.matching import select_plain_keywords, match_all_terms
from chartsift.operators.ranking import number_rows
from chartsift.operators.sentences import note_sentences
from chartsift.operators.shaping import with_columns_no_inline
from chartsift.runtime import checkpoint
from chartsift.sources.warehouse import DICTIONARY, Warehouse

# Round scores to this many decimals when sorting, so that floating-point summation order cannot break ties.
_SCORE_DECIMALS = 6


def score_hits(
    sentences: DataFrame,
    keywords: DataFrame,
    saturation: float = 1.2,
    length_weight: float = 0.75,
) -> DataFrame:
    """Return the rows of ``match_keywords`` with a BM25 ``score``, using all non-empty sentences as the corpus.

    The first pass computes corpus totals and each term's document frequency. The second pass matches
    keywords with their IDF weights already attached, which avoids joining sentences to the statistics.
    """
    patterns = select_plain_keywords(keywords).withColumn(
        "terms", array_distinct("terms")
    )
    terms = patterns.select("keyword", explode("terms").alias("word"))
    # Append an empty-string sentinel to every sentence; its counts give the corpus totals.
    sentence_words = sentences.selectExpr(
        "words", "explode_outer(array_append(array_distinct(words), '')) AS word"
    )
    query_words = patterns.selectExpr("explode(array_append(terms, '')) AS word")
    agg_exprs = expr("count_if(size(words) > 0) AS holders"), expr(
        "sum(size(words)) AS length"
    )
    word_stats = checkpoint(
        apply_bloom_filter(sentence_words, query_words, "word")
        .groupBy("word")
        .agg(*agg_exprs)
    )
    totals = word_stats.where("word = ''").selectExpr(
        "greatest(max(holders), 1)", "greatest(max(length), 1)"
    )
    total_sentences, total_words = totals.first()

    idf_expr = (
        f"ln(1 + ({total_sentences} - holders + 0.5D) / (holders + 0.5D)) AS weight"
    )
    weighted = join_lookup(
        terms, word_stats, "word", "left", spread_by="keyword"
    ).groupBy("keyword")
    weighted = checkpoint(
        weighted.agg(
            expr(f"sort_array(collect_list(struct(word, {idf_expr}))) AS weights")
        )
    )
    hits = match_all_terms(
        sentences,
        weighted.withColumn("terms", col("weights.word")),
        fits_broadcast(weighted),
    )

    length_norm = saturation * (
        1
        - length_weight
        + length_weight * size("words") / (total_words / total_sentences)
    )

    def add_term_score(score: Column, term: Column) -> Column:
        term_freq = size("words") - size(array_remove("words", term["word"]))
        return score + term["weight"] * (saturation + 1) * term_freq / (
            term_freq + length_norm
        )

    scored = with_columns_no_inline(
        hits, score=aggregate("weights", lit(0.0), add_term_score)
    )
    return scored.select(*sentences.columns, "keyword", "score")


def rank_notes(scored_hits: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank notes per keyword by mean ``score``, with their hit count and the offsets of their ``top_n`` sentences."""
    sorted_offsets_expr = f"sort_array(collect_list(struct(-round(score, {_SCORE_DECIMALS}), offset))).offset"
    notes = scored_hits.groupBy("keyword", "store_id").agg(
        expr("count(*) AS hits"),
        expr("avg(score) AS score"),
        expr(f"slice({sorted_offsets_expr}, 1, {top_n}) AS best_offsets"),
    )
    ranked = number_rows(
        notes,
        [F.round("score", _SCORE_DECIMALS).desc(), "store_id"],
        "note_rank",
        per=["keyword"],
    )
    return ranked.select(
        "keyword", "store_id", "hits", "score", "note_rank", "best_offsets"
    )


def rank_notes_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the notes matching each dictionary keyword by relevance, with the offsets of their top three sentences."""
    warehouse = Warehouse(spark, data_dir)
    return rank_notes(
        score_hits(note_sentences(warehouse.documents()), warehouse.table(DICTIONARY))
    )
