"""Match keywords that combine terms, phrases, prefixes and fuzzy words with AND, OR and NOT.

Keywords come from a rule table or from query-string syntax. In both cases their predicates are stored
as rows of data, so the Spark plan is the same for ten keywords or ten thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    expr,
    flatten,
    forall,
    get,
    isnotnull,
    posexplode,
    size,
    sort_array,
    startswith,
    struct,
    when,
)

from chartsift.functions import text
from chartsift.functions.query_syntax import parse_query_column, uses_syntax
from chartsift.operators import matching
from chartsift.operators.fuzzy import clamp_edit_distance, fuzzy_expansions
from chartsift.operators.shaping import filter_without_pushdown
from chartsift.runtime import checkpoint
from chartsift.schemas import require_columns

RULE_COLUMNS = ("keyword", "clause", "kind", "value", "distance", "negated")


def _prepare_predicates(predicates: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace the ``terms`` of fuzzy predicates with their expansions and add ``anchors`` to every predicate."""
    predicates = predicates.withColumn("max_edits", clamp_edit_distance("distance"))
    predicates = predicates.selectExpr(
        "*", "if(kind = 'fuzzy', get(terms, 0), NULL) AS fuzzy_word"
    )
    fuzzy_predicates = predicates.where("kind = 'fuzzy'")
    if not fuzzy_predicates.isEmpty():
        predicates = predicates.join(
            fuzzy_expansions(vocabulary, fuzzy_predicates),
            ["fuzzy_word", "max_edits"],
            "left",
        )
        predicates = predicates.withColumn(
            "terms", expr("if(kind = 'fuzzy', coalesce(expansions, array()), terms)")
        )
    anchors = matching.prefix_anchors(
        "if(kind = 'fuzzy', terms, longest)", are_prefixes="kind = 'prefix'"
    )
    return predicates.withColumn("longest", matching.longest("terms")).withColumn(
        "anchors", anchors
    )


def _evaluate_predicate(predicate: Column) -> Column:
    """Evaluate a predicate against the row's ``words``. Cheap checks run first and short-circuit most cases."""
    kind = predicate["kind"]
    terms = predicate["terms"]
    distance = predicate["distance"]
    words = col("words")
    return (
        when(
            kind == "prefix",
            exists(
                terms,
                lambda prefix: exists(words, lambda word: startswith(word, prefix)),
            ),
        )
        .when(kind == "fuzzy", arrays_overlap(terms, words))
        .when(~forall(terms, lambda term: array_contains(words, term)), False)
        .when(kind == "terms", True)
        .when(distance == 0, text.has_phrase(words, terms))
        .otherwise(
            text.has_phrase(words, terms)
            | isnotnull(text.phrase_slop(words, terms, distance))
        )
    )


def _merge_anchors(anchors: Column | str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(anchors))))


def select_valid_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules, with defaults filled in and ``value`` tokenized into ``terms``."""
    require_columns(rules, RULE_COLUMNS, "the rules")
    return (
        rules.withColumn("terms", text.words("value"))
        .where("keyword IS NOT NULL AND clause IS NOT NULL")
        .where(
            "kind IN ('terms', 'phrase') AND size(terms) > 0 OR kind IN ('prefix', 'fuzzy') AND size(terms) = 1"
        )
        .selectExpr(
            "keyword",
            "clause",
            "kind",
            "terms",
            "greatest(int(distance), 0) AS distance",
            "boolean(negated) IS TRUE AS negated",
        )
    )


def match_rule_table(
    sentences: DataFrame, rules: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Find sentences that satisfy every rule in at least one ``clause`` of a ``keyword``. Adds ``keyword``.

    Fuzzy terms are expanded against the words of the ``vocabulary`` sentences, which default to ``sentences``.
    """
    predicates = _prepare_predicates(
        select_valid_rules(rules), sentences if vocabulary is None else vocabulary
    )
    # Anchor each clause on the non-negated predicate with the longest word, preferring whole words to prefixes.
    best_anchors = expr(
        "max(struct(kind != 'prefix', len(longest[0]), anchors)) FILTER (WHERE NOT negated)"
    )["anchors"]
    clauses = predicates.groupBy("keyword", "clause").agg(
        sort_array(collect_set(struct("negated", "kind", "terms", "distance"))).alias(
            "tests"
        ),
        coalesce(best_anchors, matching.match_all_anchors()).alias("anchors"),
    )
    # Each clause is a separate pattern that matches only if no preceding clause does, avoiding duplicate keyword rows.
    window_sql = "PARTITION BY keyword ORDER BY clause ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    preceding_sql = f"collect_list(struct(tests, false AS holds)) OVER ({window_sql})"
    patterns = clauses.selectExpr(
        "keyword",
        "anchors",
        f"array(struct(tests, true AS holds)) || {preceding_sql} AS clauses",
    )

    def has_expected_result(clause: Column) -> Column:
        return (
            forall(
                clause["tests"],
                lambda predicate: _evaluate_predicate(predicate)
                != predicate["negated"],
            )
            == clause["holds"]
        )

    is_match = forall("clauses", has_expected_result)
    candidates = matching.find_candidates_by_prefix(sentences, checkpoint(patterns))
    return filter_without_pushdown(candidates, is_match).select(
        *sentences.columns, "keyword"
    )


def parse_queries(keywords: DataFrame) -> DataFrame:
    """Parse the distinct keywords that use query syntax into ``steps``, or an error ``reason`` if malformed."""
    require_columns(keywords, ["keyword"], "the keywords")
    queries = keywords.where(uses_syntax("keyword")).select("keyword").distinct()
    return checkpoint(
        queries.withColumn("query", parse_query_column("keyword")).select(
            "keyword", "query.*"
        )
    )


def match_queries(
    sentences: DataFrame, queries: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Find sentences that match a query from ``parse_queries``. Adds ``keyword``."""
    steps = (
        queries.select("keyword", posexplode("steps").alias("number", "step"))
        .select("keyword", "number", "step.*")
        .withColumn("terms", text.words("value"))
    )
    query_anchors = when(
        bool_or("leads"), _merge_anchors(when(col("leads"), col("anchors")))
    )
    patterns = (
        _prepare_predicates(steps, sentences if vocabulary is None else vocabulary)
        .groupBy("keyword")
        .agg(
            sort_array(
                collect_list(struct("number", "kind", "terms", "distance"))
            ).alias("steps"),
            query_anchors.otherwise(matching.match_all_anchors()).alias("anchors"),
        )
    )

    def evaluate_step(stack: Column, step: Column) -> Column:
        """Evaluate one postfix step: a predicate pushes its result, and an operator replaces its operands with its own."""
        kind = step["kind"]
        right = get(stack, 0)
        left = get(stack, 1)
        result = (
            when(kind == "and", left & right)
            .when(kind == "or", left | right)
            .when(kind == "not", ~right)
        )
        arity = when(kind.isin("and", "or"), 2).when(kind == "not", 1).otherwise(0)
        return concat(
            array(result.otherwise(_evaluate_predicate(step))),
            F.slice(stack, arity + 1, size(stack)),
        )

    is_match = get(aggregate("steps", array().cast("array<boolean>"), evaluate_step), 0)
    candidates = matching.find_candidates_by_prefix(sentences, checkpoint(patterns))
    return filter_without_pushdown(candidates, is_match).select(
        *sentences.columns, "keyword"
    )
