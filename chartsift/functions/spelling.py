"""Fuzzy matching. An edit is a single-character insertion, deletion or substitution, or an adjacent transposition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    exists,
    least,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    substr,
    transform,
    when,
)

MAX_EDITS = 2


def _places(count: Column) -> Column:
    """Return the positions from 1 to ``count``, or an empty array if ``count`` is less than 1."""
    return when(count >= 1, sequence(lit(1), count)).otherwise(array())


def _transpose_adjacent(word: Column, pos: Column) -> Column:
    return overlay(word, reverse(substr(word, pos, lit(2))), pos, 2)


def edit_distance(term: Column, word: Column) -> Column:
    """Return the optimal string alignment distance if it is at most ``MAX_EDITS``, otherwise a value above that limit.

    This equals the Levenshtein distance unless a transposition is cheaper. Within two edits, a transposition
    occurs alone, with another transposition, or with one Levenshtein edit that leaves the transposed pair intact.
    """
    positions = _places(length(term) - 1)

    def get_distance_with_swap(pos: Column) -> Column:
        swapped = _transpose_adjacent(term, pos)
        same_prefix = word.startswith(left(swapped, pos + 1))
        is_pair_intact = same_prefix | word.endswith(substr(swapped, pos))
        is_double_swap = same_prefix & exists(
            positions,
            lambda i: (i > pos + 1) & (_transpose_adjacent(swapped, i) == word),
        )
        return least(
            when(is_pair_intact, levenshtein(swapped, word) + 1),
            when(is_double_swap, 2),
        )

    return least(
        levenshtein(term, word), array_min(transform(positions, get_distance_with_swap))
    )


def one_edit_keys(word: Column, pos: Column) -> Column:
    """Build join keys that two distinct alphabetic words share exactly when they differ by one edit at ``pos``.

    ``ab*d`` is shared by ``abcd``, ``abxd`` (substitution) and ``abd`` (insertion), and ``a~bcd``
    by ``abcd`` and ``acbd`` (transposition). ``pos`` ranges from 1 to the word length plus one.
    """
    transposition_key = overlay(
        least(word, _transpose_adjacent(word, pos)), lit("~"), pos, 0
    )
    return array(
        overlay(word, lit("*"), pos, 1),
        overlay(word, lit("*"), pos, 0),
        transposition_key,
    )
