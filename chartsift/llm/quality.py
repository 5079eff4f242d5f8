"""Document quality rules, with failures stored as a bitmask.

Texts are scanned once to compute metrics and evaluate every rule. The results hold the metrics and
one bit per failed rule. A policy is a mask over those bits, so evaluating another policy version or
measuring each rule's impact needs only the stored results and never rescans the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from chartsift.llm.frames import with_computed_columns, restore_columns, set_aside
from chartsift.schemas import quoted
from chartsift.sources.filesystem import literal

REPEAT_WINDOW = 8
_HALF_WINDOW_SIZES = (1, 2, 4)


@dataclass(frozen=True)
class Rule:
    """A SQL failure predicate over the metrics. Stored results depend on ``bit``, so never reuse one."""

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule(4, "mostly_repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(5, "stutter", "100 * n_echo_words > 30 * n_words"),
    Rule(6, "shouting", "100 * n_capitals > 60 * n_letters"),
    Rule(7, "few_letters", "100 * n_letters < 50 * word_chars"),
    Rule(8, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "teasers", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(10, "brief", "n_words < 50"),
    Rule(11, "some_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    def failures(self) -> Column:
        """Return ``failed_rules`` masked to this policy's rules."""
        return col("failed_rules").bitwiseAND(self.mask)


MINIMAL = Policy("minimal-1", RULES[:2])
STANDARD = Policy("standard-1", RULES[:10])
STRICT = Policy("strict-1", RULES[:12])

# To avoid double counting, a repeated window's words count only up to the start of the next one.
_METRIC_EXPRESSIONS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "length(text) - length(regexp_replace(text, '[#*$%&|<>]+', ''))",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": f"""aggregate(
        transform(repeats, (start, k) -> least({REPEAT_WINDOW}, get(repeats, k + 1) - start)), 0, (a, b) -> a + b)""",
    "n_echo_words": "size(filter(words, (word, k) -> word = get(words, k - 1)))",
    "n_letters": r"length(regexp_replace(text, r'[^\p{L}\p{M}]+', ''))",
    "n_capitals": r"length(regexp_replace(text, r'\P{Lu}+', ''))",
    "n_lines": "size(lines)",
    "n_bullet_lines": r"size(filter(lines, line -> line RLIKE r'^\s*[-*•‣◦]'))",
    "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
}
METRIC_COLUMNS = tuple(_METRIC_EXPRESSIONS)


def _duplicate_starts_sql(windows_sql: str) -> str:
    """Build SQL for the sorted start offsets of the ``(content, start)`` pairs with duplicate content."""
    is_duplicate_sql = "own.content = get(ranked, k - 1).content OR own.content = get(ranked, k + 1).content"
    starts_sql = f"sort_array(filter(ranked, (own, k) -> {is_duplicate_sql}).start)"
    return f"transform(array(sort_array({windows_sql})), ranked -> {starts_sql})[0]"


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start offsets of the word windows (n-grams) that occur more than once.

    Each window's hash combines the hashes of its halves. The text is materialized for exact
    comparison only for windows with a duplicate hash, and most documents have none.
    """
    combined_hashes_sql = "transform(slice(prints, half + 1, size(prints)), (later, k) -> xxhash64(prints[k], later))"
    word_hashes_sql = "transform(words, word -> xxhash64(word))"
    df = with_computed_columns(
        df,
        hashes=f"aggregate(array{_HALF_WINDOW_SIZES}, {word_hashes_sql}, (prints, half) -> {combined_hashes_sql})",
    )
    candidate_starts_sql = _duplicate_starts_sql(
        "transform(hashes, (own, k) -> struct(own AS content, k AS start))"
    )
    df = with_computed_columns(
        df,
        suspects=f"IF(size(array_distinct(hashes)) = size(hashes), array(), {candidate_starts_sql})",
    )
    ngram_sql = f"struct(concat_ws(' ', slice(words, k + 1, {REPEAT_WINDOW})) AS content, k AS start)"
    return with_computed_columns(
        df, repeats=_duplicate_starts_sql(f"transform(suspects, k -> {ngram_sql})")
    )


def evaluate_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` for each full text and a ``failed_rules`` bitmask with one bit per failed rule.

    Words are split on ASCII whitespace, and blank lines are ignored. Null text is treated as empty:
    all metrics are zero and it fails as too short. Rows are evaluated independently, so duplicates
    get identical results and no shuffle is needed. A text of n words takes O(n log n) time.
    Other columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) != len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    df = set_aside(documents, text=text).withColumn("text", expr("coalesce(text, '')"))
    df = with_computed_columns(
        df,
        words=r"regexp_extract_all(text, r'\S+', 0)",
        lines=r"filter(split(text, '\n'), line -> line RLIKE r'\S')",
    )
    df = with_computed_columns(
        _with_repeats(df),
        **{
            name: f"bigint({expression})"
            for name, expression in _METRIC_EXPRESSIONS.items()
        },
    )
    bitmask_sql = " | ".join(
        ["0L", *[f"IF({rule.fails_when}, {1 << rule.bit}L, 0L)" for rule in rules]]
    )
    return restore_columns(
        with_computed_columns(df, failed_rules=bitmask_sql),
        documents,
        *METRIC_COLUMNS,
        "failed_rules",
    )


def write_rule_results(
    documents: DataFrame,
    path: str,
    rules: Sequence[Rule] = RULES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write each document's key, metrics and failure bitmask to a new Parquet directory and return the stored results."""
    results_df = evaluate_rules(documents, rules, text).select(
        quoted(key), *METRIC_COLUMNS, "failed_rules"
    )
    results_df.write.parquet(path)
    return documents.sparkSession.read.schema(results_df.schema).parquet(literal(path))


def apply_policy(results_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add a ``kept`` flag and a ``policy`` column with the version of the applied policy."""
    return results_df.withColumns(
        {"kept": policy.failures() == 0, "policy": lit(policy.version)}
    )


def filter_by_policy(
    documents: DataFrame, policy: Policy = STANDARD, text: str = "text"
) -> DataFrame:
    """Return the documents that pass the policy, with their columns unchanged."""
    evaluated_df = apply_policy(
        evaluate_rules(set_aside(documents, text=text), policy.rules), policy
    )
    return restore_columns(evaluated_df.where("kept"), documents)


def _count_by_case(
    results_df: DataFrame, label_col: str, cases: dict[str, dict[str, Column]]
) -> DataFrame:
    """Return one row per case, with document and word counts for each of its bitmask conditions."""
    bitmask_counts_df = results_df.groupBy("failed_rules").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def build_aggregates(conditions: dict[str, Column]) -> list[Column]:
        return [
            zeroifnull(F.sum(when(condition, col(unit)))).alias(f"{name}_{unit}")
            for name, condition in conditions.items()
            for unit in ("documents", "words")
        ]

    case_structs = [
        struct(lit(case).alias(label_col), *build_aggregates(conditions))
        for case, conditions in cases.items()
    ]
    return bitmask_counts_df.agg(array(*case_structs).alias("cases")).select(
        inline("cases")
    )


def ablate_rules(results_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Count the documents and words that fail each policy rule, and those regained by removing only that rule."""
    failures = policy.failures()
    cases = {
        rule.name: {
            "failing": failures.bitwiseAND(1 << rule.bit) != 0,
            "regained": failures == 1 << rule.bit,
        }
        for rule in policy.rules
    }
    return _count_by_case(results_df, "rule", cases)


def compare_policies(
    results_df: DataFrame, current: Policy, candidates: Sequence[Policy]
) -> DataFrame:
    """Count the documents and words each candidate policy keeps, and those gained or lost relative to ``current``."""
    passes_current = current.failures() == 0
    pass_conditions = {policy.version: policy.failures() == 0 for policy in candidates}
    cases = {
        version: {
            "kept": passes,
            "gained": passes & ~passes_current,
            "lost": passes_current & ~passes,
        }
        for version, passes in pass_conditions.items()
    }
    return _count_by_case(results_df, "policy", cases)
