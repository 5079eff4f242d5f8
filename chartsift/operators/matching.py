"""Match sentences against a table of patterns in a single pass, regardless of the number of patterns.

Each pattern defines anchors: words of which a matching sentence must contain at least one. Sentences are
equi-joined to patterns on the anchors, and the full predicate is evaluated only on the resulting
candidates. As long as the patterns can be broadcast, the sentences are not shuffled.

Every matcher takes rows with ``sentence`` and ``words`` and returns one row per sentence and
matching pattern, with all the sentence's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    element_at,
    exists,
    expr,
    flatten,
    forall,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

from chartsift.functions import french, text
from chartsift.functions.query_syntax import has_word, keyword_rejection_reason
from chartsift.operators.joins import fits, fits_broadcast, join_replicated
from chartsift.operators.shaping import with_columns_no_inline, filter_without_pushdown
from chartsift.runtime import checkpoint
from chartsift.schemas import require_columns

# A prefix anchor has at most this many leading characters, plus a marker to distinguish it from a whole word.
_PREFIX_LENGTH = 4
_PREFIX_MARKER = "*"


def find_candidates(
    sentences: DataFrame,
    patterns: DataFrame,
    on: str = "words",
    small: bool | None = None,
) -> DataFrame:
    """Return one row per sentence and pattern where one of the ``anchors`` occurs in the array column ``on``.

    ``anchor`` is the first of the pattern's distinct anchors that occurs, and ``anchor_rank`` is its
    index. Keeping only that anchor's first occurrence deduplicates the pairs without a shuffle.
    """
    index = patterns.selectExpr(
        "*", "posexplode_outer(anchors) AS (anchor_rank, anchor)"
    )
    # Numeric join keys are much faster than strings. The filters after the join rule out hash collisions.
    index = index.selectExpr("*", "xxhash64(anchor) AS _hash")

    def explode_tokens(array_sql: str) -> DataFrame:
        # For an inner explode Spark infers a filter that would tokenize every sentence two more times.
        exploded = sentences.selectExpr(
            "*", f"posexplode_outer({array_sql}) AS (_at, _token)"
        )
        return exploded.selectExpr("*", "xxhash64(_token) AS _hash")

    if fits_broadcast(index) if small is None else small:
        candidates = (
            explode_tokens(on)
            .join(broadcast(index), "_hash")
            .where(f"array_position({on}, anchor) = _at + 1")
        )
    else:
        salt_cols = [
            name for name in ("store_id", "offset") if name in sentences.columns
        ] or ["sentence"]
        candidates = join_replicated(
            explode_tokens(f"array_distinct({on})"), index, "_hash", salt_cols
        )
        candidates = filter_without_pushdown(candidates, expr("_token = anchor"))
    deduplicated = candidates.where(
        f"anchor_rank = 0 OR NOT arrays_overlap(slice(anchors, 1, anchor_rank), {on})"
    )
    return deduplicated.drop("_hash", "_at", "_token", "anchors")


def prefix_anchors(terms_sql: str, are_prefixes: str) -> Column:
    """Build anchors for ``find_candidates_by_prefix``: words are used as is, prefixes are truncated and marked."""
    anchor_sql = f"if({are_prefixes}, left(start, {_PREFIX_LENGTH}) || '{_PREFIX_MARKER}', start)"
    return expr(f"array_distinct(transform({terms_sql}, start -> {anchor_sql}))")


def match_all_anchors() -> Column:
    """Return the anchors for a pattern that can match by negation alone: the empty prefix, which every sentence has."""
    return array(lit(_PREFIX_MARKER))


def find_candidates_by_prefix(sentences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Run ``find_candidates`` on anchors from ``prefix_anchors``, handling words and prefixes in a single join.

    Join keys are generated only for the anchor types in use: whole words, and prefixes of each length.
    """
    prefix_length_sql = (
        f"if(endswith(anchor, '{_PREFIX_MARKER}'), length(anchor) - 1, -1)"
    )
    index = patterns.selectExpr("*", "explode(anchors) AS anchor")
    can_broadcast, prefix_lengths = index.select(
        fits(index), expr(f"sort_array(collect_set({prefix_length_sql}))")
    ).first()
    prefix_template = (
        f"transform(words, word -> substring(word, 1, {{}}) || '{_PREFIX_MARKER}')"
    )
    key_exprs = [
        {-1: "words", 0: f"array('{_PREFIX_MARKER}')"}.get(
            length, prefix_template.format(length)
        )
        for length in prefix_lengths
    ]
    with_keys = with_columns_no_inline(
        sentences, _heads=expr(f"concat({', '.join(key_exprs or ['words'])})")
    )
    return find_candidates(with_keys, patterns, "_heads", can_broadcast).drop("_heads")


def longest(terms_col: str) -> Column:
    """Return an array containing only the longest term. Long words are rare, which makes them selective anchors."""
    return expr(
        f"array(array_max(transform({terms_col}, term -> struct(length(term), term AS term))).term)"
    )


def select_plain_keywords(keywords: DataFrame) -> DataFrame:
    """Return the distinct keywords that contain a word and no query syntax, with their ``terms``."""
    require_columns(keywords, ["keyword"], "the keywords")
    plain_keywords = keywords.where(isnull(keyword_rejection_reason("keyword")))
    return (
        plain_keywords.select("keyword")
        .distinct()
        .withColumn("terms", text.words("keyword"))
    )


def match_all_terms(
    sentences: DataFrame, patterns: DataFrame, small: bool, on: str = "words"
) -> DataFrame:
    """Join each pattern to the sentences that contain all of its ``terms``."""
    candidates = find_candidates(
        sentences, patterns.withColumn("anchors", longest("terms")), on, small
    )
    return candidates.where(text.has_all_terms(on, "terms")).drop(
        "anchor", "anchor_rank"
    )


def match_keywords(
    sentences: DataFrame, keywords: DataFrame, small: bool | None = None
) -> DataFrame:
    """Find sentences that contain all the words of a plain ``keyword``, in any order. Adds ``keyword`` and ``terms``."""
    patterns = select_plain_keywords(keywords)
    return match_all_terms(
        sentences, patterns, fits_broadcast(keywords) if small is None else small
    )


def match_unaccented(sentences: DataFrame, keywords: DataFrame) -> DataFrame:
    """Match keywords ignoring accents. ``only_folded`` flags the matches that ``match_keywords`` misses."""
    patterns = select_plain_keywords(keywords).select(
        "keyword",
        col("terms").alias("strict_terms"),
        text.words(text.fold_accents("keyword")).alias("terms"),
    )
    folded = sentences.withColumn("_folded", text.words(text.fold_accents("sentence")))
    matched = match_all_terms(folded, patterns, fits_broadcast(keywords), on="_folded")
    # Only the few matching sentences are tokenized again, with accents preserved.
    retokenized = matched.withColumn("words", text.words("sentence"))
    return retokenized.select(
        *sentences.columns,
        "keyword",
        (~text.has_all_terms("words", "strict_terms")).alias("only_folded"),
    )


def match_inflected(sentences: DataFrame, keywords: DataFrame) -> DataFrame:
    """Match keywords ignoring French gender, number and stop words.

    The result includes every match of ``match_keywords``; ``only_inflected`` flags the additional ones.
    """
    unelided = text.words(regexp_replace("keyword", french.ELISION, " "))
    content_words = array_except(unelided, lit(list(french.STOP_WORDS)))
    required_terms = when(size(content_words) > 0, content_words).otherwise(
        col("terms")
    )
    patterns = with_columns_no_inline(
        select_plain_keywords(keywords), needed=required_terms
    )
    patterns = with_columns_no_inline(
        patterns, forms=transform("needed", french.inflections)
    )
    anchor_position = array_position("needed", longest("needed")[0]).cast("int")
    candidates = find_candidates(
        sentences,
        checkpoint(
            patterns.withColumn("anchors", element_at("forms", anchor_position))
        ),
    )
    matched = filter_without_pushdown(
        candidates, forall("forms", lambda forms: arrays_overlap(forms, "words"))
    )
    return matched.select(
        *sentences.columns,
        "keyword",
        (~text.has_all_terms("words", "terms")).alias("only_inflected"),
    )


def match_with_synonyms(
    sentences: DataFrame, keywords: DataFrame, synonyms: DataFrame
) -> DataFrame:
    """Extend ``match_keywords`` to sentences that contain a ``synonym`` of the keyword as a phrase.

    Synonyms are one-way and non-transitive, and apply to keywords with exactly the words of their
    ``term``. ``by_synonym`` flags the rows that the keyword itself does not match.
    """
    require_columns(synonyms, ["term", "synonym"], "the synonyms")
    synonyms_by_term = (
        synonyms.where(has_word("synonym"))
        .withColumn("synonym", text.words("synonym"))
        .groupBy(text.words("term").alias("terms"))
        .agg(
            collect_set("synonym").alias("synonyms"),
            flatten(collect_set(longest("synonym"))).alias("anchors"),
        )
    )
    patterns = (
        select_plain_keywords(keywords)
        .join(synonyms_by_term, "terms", "left")
        .withColumn(
            "anchors", array_union(longest("terms"), coalesce("anchors", array()))
        )
    )
    candidates = with_columns_no_inline(
        find_candidates(sentences, checkpoint(patterns)),
        by_synonym=~text.has_all_terms("words", "terms"),
    )
    has_synonym = exists("synonyms", lambda synonym: text.has_phrase("words", synonym))
    return candidates.where(~col("by_synonym") | has_synonym).select(
        *sentences.columns, "keyword", "by_synonym"
    )


def match_phrases(sentences: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find sentences that contain the words of a ``phrase`` consecutively and in order."""
    patterns = (
        phrases.select("phrase").distinct().withColumn("terms", text.words("phrase"))
    )
    candidates = match_all_terms(sentences, patterns, fits_broadcast(phrases))
    return candidates.where(text.has_phrase("words", "terms")).select(
        *sentences.columns, "phrase"
    )


def match_near(sentences: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find sentences that match a ``phrase`` with a slop of at most ``distance``. Adds the minimum slop as ``moves``."""
    patterns = (
        phrases.select("phrase", "distance")
        .distinct()
        .withColumn("terms", text.words("phrase"))
    )
    candidates = match_all_terms(
        sentences, patterns.where(col("distance") >= 0), fits_broadcast(phrases)
    )
    with_slop = with_columns_no_inline(
        candidates, moves=text.phrase_slop(col("words"), col("terms"), col("distance"))
    )
    return with_slop.where(col("moves").isNotNull()).select(
        *sentences.columns, "phrase", "distance", "moves"
    )


def match_prefixes(sentences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find sentences with a word that starts with a one-word ``prefix``. Adds the first such word as ``matched_word``."""
    patterns = (
        prefixes.select("prefix", text.words("prefix").alias("terms"))
        .where(size("terms") == 1)
        .distinct()
        .withColumn("anchors", prefix_anchors("terms", are_prefixes="true"))
    )
    candidates = find_candidates_by_prefix(sentences, patterns)
    with_match = with_columns_no_inline(
        candidates, matched_word=text.first_with_prefix("words", get("terms", 0))
    )
    return with_match.where(col("matched_word").isNotNull()).select(
        *sentences.columns, "prefix", "matched_word"
    )
