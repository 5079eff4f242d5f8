"""Fuzzy term matching and clustering of spelling variants by edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from chartsift.functions import spelling, text
from chartsift.operators.components import components_by_shared_key
from chartsift.operators.matching import find_candidates
from chartsift.operators.ranking import top_n_per_group
from chartsift.operators.shaping import with_columns_no_inline
from chartsift.runtime import checkpoint

# A fuzzy term expands to at most this many of its closest words in the searched sentences.
MAX_FUZZY_EXPANSIONS = 50

# The total size of a word's keys is quadratic in its length, which matters for long tokens such as pasted sequences.
_LONG_WORD_CHARS = 64


def _with_deletions(df: DataFrame, word_column: str, max_deletions: str) -> DataFrame:
    """Explode into one row per ``_remainder`` formed by deleting up to ``max_deletions`` characters from ``word_column``."""
    df = df.selectExpr("*", f"{word_column} AS _remainder", "1 AS _at")
    for step in range(spelling.MAX_EDITS):
        # Delete from left to right; the position one past the end is a no-op.
        end = "length(_remainder) + 1"
        positions = (
            f"sequence(if({max_deletions} > {step}, least(_at, {end}), {end}), {end})"
        )
        df = df.withColumn("_at", expr(f"explode_outer({positions})"))
        df = df.withColumn("_remainder", expr("overlay(_remainder, '', _at, 1)"))
    return df.drop("_at")


def fuzzy_expansions(
    sentences: DataFrame, terms: DataFrame, limit: int | None = MAX_FUZZY_EXPANSIONS
) -> DataFrame:
    """Return the ``expansions`` found in the sentences, and their ``edits``, per ``fuzzy_word`` and ``max_edits``.

    Expansions are ranked by edit distance, then alphabetically; ``limit=None`` keeps them all. Uses the
    symmetric delete algorithm: two words within k edits become equal after at most k deletions from each,
    so an equi-join on the deletion variants finds every candidate without a cross join of terms and words.
    """
    terms = terms.select("fuzzy_word", "max_edits").distinct()
    # One row per candidate word length, regardless of the number of terms.
    lengths = (
        terms.selectExpr(
            "explode(sequence(len(fuzzy_word) - max_edits, len(fuzzy_word) + max_edits)) AS size",
            "*",
        )
        .groupBy("size")
        .agg(expr("max(max_edits) AS deletions"))
    )
    vocabulary = (
        sentences.selectExpr("explode_outer(words) AS word")
        .join(broadcast(lengths), expr("len(word) = size"))
        .select("word", "deletions")
        .distinct()
    )
    candidates = (
        _with_deletions(vocabulary, "word", "deletions")
        .join(_with_deletions(terms, "fuzzy_word", "max_edits"), "_remainder")
        .select("fuzzy_word", "max_edits", "word")
        .distinct()
    )
    matches = with_columns_no_inline(
        candidates, edits=spelling.edit_distance(col("fuzzy_word"), col("word"))
    )
    matches = matches.where("edits <= max_edits")
    if limit is not None:
        matches = top_n_per_group(
            matches, ["fuzzy_word", "max_edits"], ["edits", "word"], limit, "_rank"
        )
    return (
        matches.groupBy("fuzzy_word", "max_edits")
        .agg(sort_array(collect_list(struct("edits", "word"))).alias("ranked"))
        .select(
            "fuzzy_word",
            "max_edits",
            col("ranked.word").alias("expansions"),
            "ranked.edits",
        )
    )


def clamp_edit_distance(distance: Column | str) -> Column:
    """Clamp an edit distance to the range that fuzzy matching supports. Null becomes 0."""
    return least(greatest(distance, lit(0)), lit(spelling.MAX_EDITS))


def expand_terms(
    sentences: DataFrame, terms: DataFrame, limit: int | None = MAX_FUZZY_EXPANSIONS
) -> DataFrame:
    """Return ``fuzzy_expansions`` for each distinct single-word ``term`` and its clamped ``max_edits``."""
    single_word_terms = terms.where(size(text.words("term")) == 1).select(
        "term",
        clamp_edit_distance("max_edits").alias("max_edits"),
        get(text.words("term"), 0).alias("fuzzy_word"),
    )
    return single_word_terms.distinct().join(
        fuzzy_expansions(sentences, single_word_terms, limit),
        ["fuzzy_word", "max_edits"],
    )


def match_fuzzy_terms(
    sentences: DataFrame, terms: DataFrame, limit: int | None = MAX_FUZZY_EXPANSIONS
) -> DataFrame:
    """Return sentences containing a word within ``max_edits`` of a single-word ``term``.

    Adds the closest match as ``matched_word`` and its edit distance as ``edits``.
    """
    patterns = expand_terms(sentences, terms, limit)
    matches = find_candidates(
        sentences, checkpoint(patterns.withColumnRenamed("expansions", "anchors"))
    )
    return matches.select(
        *sentences.columns,
        "term",
        "max_edits",
        col("anchor").alias("matched_word"),
        get("edits", col("anchor_rank")).alias("edits"),
    )


def _drop_isolated_long_words(vocabulary: DataFrame) -> DataFrame:
    """Drop long words that share no prefix or suffix with another, since a single edit preserves one of the two."""
    affix_length = _LONG_WORD_CHARS // 2 - 1
    affixes = vocabulary.where(f"len(word) >= {_LONG_WORD_CHARS - 1}").selectExpr(
        "word",
        f"posexplode(array(left(word, {affix_length}), right(word, {affix_length}))) AS (side, letters)",
    )
    shared_affixes = affixes.groupBy("side", "letters").count().where("count > 1")
    candidates = affixes.join(shared_affixes, ["side", "letters"], "left_semi").where(
        f"len(word) >= {_LONG_WORD_CHARS}"
    )
    return (
        vocabulary.where(f"len(word) < {_LONG_WORD_CHARS}")
        .select("word")
        .union(candidates.select("word").distinct())
    )


def cluster_spelling_variants(vocabulary: DataFrame) -> DataFrame:
    """Assign a connected ``component`` to each distinct alphabetic ``word`` that is one edit away from another.

    Words are grouped by the blocking keys from ``one_edit_keys``, which avoids pairwise comparisons.
    """
    positions = _drop_isolated_long_words(vocabulary).selectExpr(
        "word", "explode(sequence(1, len(word) + 1)) AS place"
    )
    keys = explode(spelling.one_edit_keys(col("word"), col("place")))
    return components_by_shared_key(
        positions.select("word", keys.alias("key")), node="word", key="key"
    )
