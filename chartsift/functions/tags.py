"""Predicates on the context tags that an upstream tagger assigns to each sentence."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, lit

# Values of ``tagSans``: the sentence is not past history, not negated, not hypothetical.
NOT_HISTORY = "SANS_ATCD"
NOT_NEGATED = "SANS_NEGATION"
NOT_HYPOTHETICAL = "SANS_HYPOTHESE"
AFFIRMING_TAGS = (NOT_HISTORY, NOT_NEGATED, NOT_HYPOTHETICAL)


def has_tags(tags: Column | str, required_tags: Iterable[str]) -> Column:
    """Return whether an array contains every required tag. A null array counts as empty; the result is never null."""
    conditions = [array_contains(tags, tag) for tag in required_tags]
    return coalesce(reduce(and_, conditions), lit(False)) if conditions else lit(True)


def is_affirmed(tags: Column | str = "tagSans") -> Column:
    """Return whether a sentence states a current fact rather than past history, a negation or a hypothesis."""
    return has_tags(tags, AFFIRMING_TAGS)
