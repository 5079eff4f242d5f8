"""Parse keywords written in search query syntax, such as ``anémie + (grade | trait*) -livret``.

Operands are ``word``, ``"a phrase"``, ``"a phrase"~slop``, ``prefix*``, ``word~edits`` and
parenthesized groups. A leading ``-`` negates an operand. ``|`` is OR; ``+`` or a space is AND. Operators
apply from left to right, with equal precedence. In ``broncho-pneu*``, only the last word is a prefix.
"""

import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import lit, rlike, udf, when

from chartsift.functions.text import WORD_CHARACTER

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OPERATORS = r'["|*~()+]|(^| )-'
_WORD = re.compile(r"[^\W_]+")
_TOKEN = re.compile(
    r"""\s*(?: (?P<operator>[|+]) | (?P<close>\)) | (?P<minus>-?) (?: (?P<open>\()
      | (?: "(?P<phrase>[^"]*)" | (?P<bare>[^\s"|*~()+-][^\s"|*~()+]*) )
        (?: (?P<star>\*) | ~(?P<distance>[0-9]{1,9}) )? (?=[\s|+)]|\Z) ) )""",
    re.VERBOSE,
)


def has_word(keyword: Column | str) -> Column:
    """Return whether a keyword contains at least one letter or number."""
    return rlike(keyword, lit(WORD_CHARACTER))


def uses_syntax(keyword: Column | str) -> Column:
    """Return whether a keyword contains search operators. Hyphens and apostrophes inside words do not count."""
    return rlike(keyword, lit(_OPERATORS))


def keyword_rejection_reason(keyword: Column | str) -> Column:
    """Return why a plain search rejects a keyword (``no_keyword`` or ``syntax``), or null if it is valid."""
    return when(has_word(keyword), when(uses_syntax(keyword), "syntax")).otherwise(
        "no_keyword"
    )


def _compile_token(token: re.Match) -> list[tuple[str, str | None, int]]:
    """Compile an operand into postfix steps. The first step is a predicate that every match satisfies."""
    value = token["bare"] or token["phrase"]
    distance = int(token["distance"] or 0)
    *leading_words, last_word = _WORD.findall(value) or [None]
    if last_word is None:
        raise ValueError("an operand has no word")
    if token["phrase"] and token["star"]:
        raise ValueError("* cannot follow a quoted phrase")
    if token["phrase"] or not (token["star"] or token["distance"]):
        return [("phrase" if token["phrase"] else "terms", value, distance)]
    inexact_step = ("prefix" if token["star"] else "fuzzy", last_word, distance)
    return (
        [inexact_step, ("terms", " ".join(leading_words), 0), ("and", None, 0)]
        if leading_words
        else [inexact_step]
    )


def _parse_operand(tokens: list[re.Match], steps: list) -> set[int] | None:
    if not tokens or tokens[-1]["operator"] or tokens[-1]["close"]:
        raise ValueError("an operand is missing")
    token = tokens.pop()
    if token["open"]:
        prefilters = _parse_expression(tokens, steps)
        if not tokens:
            raise ValueError("a parenthesis is not closed")
        tokens.pop()
    else:
        prefilters = {len(steps)}
        steps.extend(_compile_token(token))
    if token["minus"]:
        steps.append(("not", None, 0))
        return None
    return prefilters


def _parse_expression(tokens: list[re.Match], steps: list) -> set[int] | None:
    """Append an expression's steps and return its prefilter indices (every match satisfies at least one), or None."""
    prefilters = _parse_operand(tokens, steps)
    while tokens and not tokens[-1]["close"]:
        operator = tokens.pop()["operator"] if tokens[-1]["operator"] else "+"
        right_prefilters = _parse_operand(tokens, steps)
        steps.append(("or" if operator == "|" else "and", None, 0))
        if operator == "|":
            prefilters = (
                prefilters | right_prefilters
                if prefilters and right_prefilters
                else None
            )
        else:
            prefilters = min(
                filter(None, (prefilters, right_prefilters)), key=len, default=None
            )
    return prefilters


def read_query(
    keyword: str,
) -> tuple[list[tuple[str, str | None, int, bool]], str | None]:
    """Parse a keyword into postfix predicates and operators. Return ``(steps, None)``, or ``([], reason)`` on error.

    A step is ``(kind, value, distance, leads)``, where ``leads`` marks a prefilter. Every matching sentence satisfies
    at least one prefilter, so other sentences can be skipped. A keyword that can match by negation alone has none.
    """
    tokens = []
    steps = []
    pos = 0
    end = len(keyword.rstrip())
    try:
        while pos < end:
            if not (token := _TOKEN.match(keyword, pos)):
                raise ValueError(
                    f"unbalanced quote or stray operator after character {pos}"
                )
            tokens.append(token)
            pos = token.end()
        tokens.reverse()
        prefilters = _parse_expression(tokens, steps) or set()
        if tokens:
            raise ValueError("a parenthesis is not opened")
    except (ValueError, RecursionError) as error:
        return [], str(error)
    return [(*step, index in prefilters) for index, step in enumerate(steps)], None


def parse_query_column(keyword: Column | str) -> Column:
    """Apply ``read_query`` as a UDF, returning a struct of ``steps`` and ``reason``."""
    steps_schema = "array<struct<kind:string,value:string,distance:int,leads:boolean>>"
    return udf(
        read_query, f"struct<steps:{steps_schema},reason:string>", useArrow=True
    )(keyword)
