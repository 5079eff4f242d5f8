"""Keyword matching with synonym substitution for any span of words.

A keyword of m words is a lattice whose nodes are its m + 1 word boundaries. Each word is an *edge*
to the next node, and each synonym is an edge across the span it replaces. An end-to-end path is a
*variant* of the keyword. Variants grow combinatorially while edges grow linearly, so variants are
never enumerated: a sentence is tested once per edge, and the minimum-cost matching path is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    element_at,
    expr,
    get,
    lit,
    size,
    transform,
    when,
)

from chartsift.functions import text
from chartsift.functions.query_syntax import has_word
from chartsift.operators.matching import find_candidates, longest, select_plain_keywords
from chartsift.operators.shaping import with_columns_no_inline
from chartsift.runtime import checkpoint
from chartsift.schemas import require_columns


def build_keyword_edges(keywords: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Return the edges of each plain ``keyword``, with ``start``, ``end``, the ``phrase`` to match and its ``cost``."""
    require_columns(synonyms, ["term", "synonym"], "the synonyms")
    valid_synonyms = synonyms.where(has_word("term") & has_word("synonym"))
    valid_synonyms = valid_synonyms.select(
        text.words("term").alias("run"), text.words("synonym").alias("phrase")
    ).distinct()
    max_term_words = valid_synonyms.selectExpr("coalesce(max(size(run)), 1)").first()[0]
    tokens = select_plain_keywords(keywords).selectExpr(
        "*", "posexplode(terms) AS (start, word)"
    )
    spans = tokens.selectExpr(
        "*",
        f"explode(sequence(start + 1, least(start + {max_term_words}, size(terms)))) AS end",
    )
    synonym_edges = spans.withColumn(
        "run", expr("slice(terms, start + 1, end - start)")
    ).join(valid_synonyms, "run")
    word_edges = tokens.selectExpr(
        "keyword", "start", "start + 1 AS end", "array(word) AS phrase", "0 AS cost"
    )
    return word_edges.union(
        synonym_edges.selectExpr("keyword", "start", "end", "phrase", "1")
    )


def _build_lattices(edges: DataFrame) -> DataFrame:
    """Group each keyword's edges by end node into ``steps`` and select its ``anchors``.

    Every path has an edge spanning each word, so the anchors of the edges over any one word suffice.
    Use the word whose shortest anchor is longest.
    """
    spanning_edges = edges.selectExpr("*", "explode(sequence(start + 1, end)) AS place")
    spanning_edges = spanning_edges.withColumn("anchor", longest("phrase")[0])
    nodes = spanning_edges.groupBy("keyword", "place").agg(
        expr(
            "sort_array(collect_list(IF(end = place, struct(start, cost, phrase), NULL))) AS ending"
        ),
        expr(
            "struct(min(length(anchor)), sort_array(collect_set(anchor)) AS anchors) AS cut"
        ),
    )
    steps = expr("sort_array(collect_list(struct(place, ending))).ending AS steps")
    return nodes.groupBy("keyword").agg(steps, expr("max(cut).anchors AS anchors"))


def _min_replacements() -> Column:
    def append_min_cost(costs: Column, incoming_edges: Column) -> Column:
        def compute_path_cost(edge: Column) -> Column:
            cost = get(costs, edge["start"]) + edge["cost"]
            phrase = edge["phrase"]
            is_match = array_contains("words", phrase[0]) & (
                (size(phrase) == 1) | text.has_phrase("words", phrase)
            )
            return when(cost.isNotNull() & is_match, cost)

        return array_append(
            costs, array_min(transform(incoming_edges, compute_path_cost))
        )

    return element_at(
        aggregate("steps", array(lit(0)).cast("array<int>"), append_min_cost), -1
    )


def match_synonym_lattice(
    sentences: DataFrame, keywords: DataFrame, synonyms: DataFrame
) -> DataFrame:
    """Return sentences that match a plain ``keyword``, allowing synonyms for any span of its words.

    A ``synonym`` can replace its ``term`` wherever the term's words are consecutive. Substitution is
    one-way and not transitive. The synonym must occur as a phrase, while the keyword's other words
    may occur anywhere. Adds ``replacements``, the minimum number of substitutions needed.
    """
    candidates = find_candidates(
        sentences, checkpoint(_build_lattices(build_keyword_edges(keywords, synonyms)))
    )
    scored = with_columns_no_inline(candidates, replacements=_min_replacements())
    return scored.where("replacements IS NOT NULL").select(
        *sentences.columns, "keyword", "replacements"
    )
