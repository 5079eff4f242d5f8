"""Text tokenization and matching. Keywords and sentences are always tokenized the same way."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    concat,
    concat_ws,
    decode,
    expr,
    flatten,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    reflect,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
    zip_with,
)

WORD_CHARACTER = r"[\p{L}\p{N}]"
OTHER_CHARACTER = r"[^\p{L}\p{N}]"


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving accents. Null text yields an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(WORD_CHARACTER + "+"), 0
    )


def word_bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    count = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, count),
        F.slice(tokens, 2, count),
        lambda a, b: concat_ws(" ", a, b),
    )


def fold_accents(text: Column | str) -> Column:
    """Lowercase text, strip precomposed and combining accents, and expand the ligatures œ and æ."""
    # Spark has no function for canonical decomposition, so call its bundled ICU library.
    decomposed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), lower(text), lit(False)
    )
    unaccented = regexp_replace(when(isnotnull(text), decomposed), r"\p{M}", "")
    return replace(replace(unaccented, lit("œ"), lit("oe")), lit("æ"), lit("ae"))


def has_all_terms(tokens: str, terms: str) -> Column:
    """Return whether the tokens contain every term, in any order. Avoids building a hash set for up to two terms."""
    has_first_and_last = f"array_contains({tokens}, get({terms}, 0)) AND array_contains({tokens}, try_element_at({terms}, -1))"
    return expr(
        f"{has_first_and_last} AND (size({terms}) <= 2 OR size(array_except({terms}, {tokens})) = 0)"
    )


def join_padded(tokens: Column | str) -> Column:
    """Join tokens with spaces and pad both ends, so that substring searches can match whole words."""
    return concat(lit(" "), array_join(tokens, " "), lit(" "))


def has_phrase(tokens: Column | str, terms: Column | str) -> Column:
    """Return whether the terms appear consecutively and in order in the tokens."""
    return join_padded(tokens).contains(join_padded(terms))


def first_with_prefix(tokens: Column | str, prefix: Column) -> Column:
    """Return the first token that starts with ``prefix``, or null if there is none."""
    return get(F.filter(tokens, lambda token: token.startswith(prefix)), 0)


def phrase_slop(tokens: Column, terms: Column, max_slop: Column) -> Column:
    """Return the minimum slop needed to match the terms as a phrase, or null if none is within ``max_slop``.

    Each term matches a separate token. Its offset is its position in the sentence minus its
    position in the phrase, and the slop is the largest offset minus the smallest: an intervening token
    costs 1 and a transposition costs 2. For a fixed minimum offset, the earliest unused occurrence of
    each term is optimal, so only a window of ``max_slop`` tokens is scanned per term and starting point.
    """
    window_size = least(max_slop, size(tokens) + size(terms))

    def get_offsets(term: Column, term_index: Column) -> Column:
        return array_compact(
            transform(tokens, lambda token, i: when(token == term, i + 1 - term_index))
        )

    def get_slop_at_offset(min_offset: Column) -> Column:
        def match_next_term(positions: Column, term: Column) -> Column:
            prev_pos = array_max(
                F.filter(
                    positions, lambda _, term_index: get(terms, term_index) == term
                )
            )
            start = greatest(min_offset + array_size(positions), prev_pos + 1, lit(1))
            candidates = F.filter(
                sequence(start, start + window_size),
                lambda pos: try_element_at(tokens, pos) == term,
            )
            return array_append(positions, get(candidates, 0))

        def compute_slop(positions: Column) -> Column:
            max_offset = array_max(
                transform(positions, lambda pos, term_index: pos - term_index)
            )
            return when(
                forall(positions, lambda pos: isnotnull(pos)), max_offset - min_offset
            )

        return aggregate(
            terms, array().cast("array<int>"), match_next_term, compute_slop
        )

    slops = transform(flatten(transform(terms, get_offsets)), get_slop_at_offset)
    return array_min(F.filter(slops, lambda slop: slop <= max_slop))


def highlight(
    text: Column | str, terms: Column | str, pre_tag: str, post_tag: str
) -> Column:
    """Wrap each word whose lowercase form is in ``terms`` in the given tags, leaving other text unchanged."""
    segments = regexp_extract_all(text, lit(f"{WORD_CHARACTER}+|{OTHER_CHARACTER}+"), 0)

    def highlight_segment(segment: Column) -> Column:
        highlighted = concat(lit(pre_tag), segment, lit(post_tag))
        return when(array_contains(terms, lower(segment)), highlighted).otherwise(
            segment
        )

    return array_join(transform(segments, highlight_segment), "")


def decode_text(content: Column, charset: Column) -> Column:
    """Decode bytes and normalize line endings to LF. Return null for invalid bytes or an unsupported charset.

    The charset is ``utf-8`` or ``iso-8859-1`` (case-insensitive) and defaults to UTF-8 when null.
    """
    charset_name = coalesce(charset, lit("utf-8"))
    text = when(
        charset_name.rlike(r"(?i)\Autf-8\z"), try_validate_utf8(content.cast("string"))
    ).when(charset_name.rlike(r"(?i)\Aiso-8859-1\z"), decode(content, "ISO-8859-1"))
    return regexp_replace(text, r"\r\n?", "\n")
