"""Audit filter overlap: what each filter removes in every ordering, and its Shapley share of all removals.

A *coalition* is a set of filters, encoded as a bitmask, that removes the documents failing any of them.
A single aggregation computes the removal counts of all coalitions, and every report is derived from that
table. A pipeline step is the difference between two coalitions. The Shapley values are the best additive
fit to the table under the Shapley kernel, constrained to sum to the total removal count; see Charnes
et al., "Extremal Principle Solutions of Games in Characteristic Function Form" (1988).
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    from_json,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from chartsift.llm.frames import (
    with_computed_columns,
    restore_columns,
    set_aside,
    checkpoint,
)
from chartsift.operators.shaping import with_columns_no_inline, repartition_for_fan_out
from chartsift.schemas import quoted, require_columns

# Eight filters have 40,320 permutations, and counts multiplied by that number still fit in 64 bits.
MAX_FILTERS = 8

# The failure condition of each filter, as a SQL predicate on a document's ``text`` and ``words``.
TEXT_FILTERS = {
    "short": "size(words) < 200",
    "repetitive": "100L * size(array_distinct(words)) < 50L * size(words)",
    "capitals": "100L * regexp_count(text, '[A-Z]') > 2L * length(text)",
    "symbols": "text RLIKE '[#$%&*|]'",
}
DUPLICATE_FILTER = "copy"


def evaluate_filters(
    documents: DataFrame,
    filters: Mapping[str, str] = TEXT_FILTERS,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replace the text column with one boolean per filter, true on failure, and the duplicate flag ``copy``.

    A document is a duplicate if one with a smaller key has a text with the same SHA-256. Rows tied on
    the smallest key are therefore not duplicates, and rows with a null key are excluded from duplicate
    detection. Words are split on ASCII whitespace. A null text is treated as empty, and each text is
    read once, without truncation. Other columns pass through unless an output column has the same
    name. Empty input gives empty output.
    """
    passthrough = documents.drop(text)
    reordered = documents.select(*map(quoted, passthrough.columns), quoted(text))
    work_df = set_aside(reordered, id=key, text=text).withColumn(
        "text", expr("coalesce(text, '')")
    )
    flags = [
        f"({condition}) IS TRUE AS fails{i}"
        for i, condition in enumerate(filters.values())
    ]
    tokenised = with_computed_columns(
        work_df, words=r"regexp_extract_all(text, r'\S+', 0)"
    )
    flagged = tokenised.selectExpr(
        *work_df.columns[: len(passthrough.columns)],
        "id",
        "unhex(sha2(text, 256)) digest",
        *flags,
    )
    flagged = checkpoint(flagged, "verdicts")
    # The join key includes the id, so duplicates of one text spread across tasks instead of causing skew.
    originals = flagged.groupBy("digest").agg(
        F.min("id").alias("id"), lit(True).alias("original")
    )
    results = {name: col(f"fails{i}") for i, name in enumerate(filters)}
    results[DUPLICATE_FILTER] = expr("id IS NOT NULL AND original IS NULL")
    return restore_columns(
        flagged.join(originals.hint("shuffle_hash"), ["digest", "id"], "left"),
        passthrough,
        **results,
    )


def _solve_linear_system(rows: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve a non-singular square system, given as an augmented matrix, by Gauss-Jordan elimination."""
    for i in range(len(rows)):
        pivot = rows.pop(next(j for j in range(i, len(rows)) if rows[j][i]))
        pivot = [value / pivot[i] for value in pivot]
        rows = [
            [value - row[i] * pivot_value for value, pivot_value in zip(row, pivot)]
            for row in rows
        ]
        rows.insert(i, pivot)
    return [row[len(rows) :] for row in rows]


def shapley_coefficients(n_filters: int) -> list[list[Fraction]]:
    """Return, for each filter, the exact coefficient of each coalition's removal count in its Shapley value.

    The coefficients solve the kernel-weighted normal equations, with a Lagrange multiplier for the
    constraint that the values sum to the total. Only the right-hand side depends on the data, so the
    system is solved once, for a unit removal count in each coalition.
    """
    players = range(n_filters)
    coalitions = range(2**n_filters)
    kernel = [
        (
            Fraction(n_filters - 1, comb(n_filters, size) * size * (n_filters - size))
            if 0 < size < n_filters
            else Fraction(0)
        )
        for size in map(int.bit_count, coalitions)
    ]
    system = []
    for player in players:
        weighted = [
            kernel[coalition] * (coalition >> player & 1) for coalition in coalitions
        ]
        normal = [
            sum(
                weighted[coalition] * (coalition >> other & 1)
                for coalition in coalitions
            )
            for other in players
        ]
        system.append([*normal, Fraction(1), *weighted])
    system.append(list(map(Fraction, [1] * n_filters + [0] * len(coalitions) + [1])))
    return _solve_linear_system(system)[:n_filters]


def _literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


@dataclass(frozen=True)
class FilterAudit:
    """Removal counts for all coalitions, per ``part`` of a corpus. Reports never rescan the documents."""

    filters: tuple[str, ...]
    tallies: tuple[str, ...]
    _parts: DataFrame

    def _with_shares(self) -> DataFrame:
        """Add ``shares``, the Shapley values scaled by the number of permutations so that they are integers."""
        n_orders = factorial(len(self.filters))
        factors = [
            [int(factor * n_orders) for factor in row]
            for row in shapley_coefficients(len(self.filters))
        ]
        share_sql = "aggregate(zip_with(row, removals, (factor, removal) -> factor * removal), 0L, (a, b) -> a + b)"
        parts = repartition_for_fan_out(self._parts, "part").withColumn(
            "factors", _literal(factors, "array<array<long>>")
        )
        return with_columns_no_inline(
            parts, shares=expr(f"transform(factors, row -> {share_sql})")
        )

    def _unique_fails(self) -> Column:
        full_mask = 2 ** len(self.filters) - 1
        return expr(
            f"removals[{full_mask}] - removals[{full_mask} - shiftleft(1, player)] AS unique_fails"
        )

    def coalitions(self) -> DataFrame:
        """Return total ``documents``, the ``removed`` count and its tallies, per ``part`` and set of ``filters``."""
        exploded = self._parts.selectExpr(
            "*", "posexplode(removals) AS (coalition, removed)"
        )
        members = F.filter(
            lit(list(self.filters)), lambda _, player: bit_get("coalition", player) == 1
        )
        tallies = [
            expr(f"tally{i}[coalition]").alias(name)
            for i, name in enumerate(self.tallies)
        ]
        return exploded.select(
            "part", members.alias("filters"), "documents", "removed", *tallies
        )

    def shares(self) -> DataFrame:
        """Return ``fails``, ``unique_fails`` and ``shapley_value`` (in documents) per ``part`` and ``filter``."""
        exploded = self._with_shares().selectExpr(
            "*", "posexplode(shares) AS (player, share)"
        )
        return exploded.select(
            "part",
            get(lit(list(self.filters)), "player").alias("filter"),
            expr("removals[shiftleft(1, player)] AS fails"),
            self._unique_fails(),
            (col("share") / factorial(len(self.filters))).alias("shapley_value"),
        )

    def overlaps(self) -> DataFrame:
        """Return the overlap of each ``filter`` with each later ``other_filter``, per ``part``.

        ``both`` counts the documents that fail both. ``lift`` is its ratio to the count expected for
        independent filters, or null if either filter has no failures.
        """
        pair_specs = [
            {"one": i, "other": j} for i, j in combinations(range(len(self.filters)), 2)
        ]
        pairs = self._parts.select(
            "*", inline(_literal(pair_specs, "array<struct<one:int,other:int>>"))
        )
        first_fails, second_fails = (
            expr(f"removals[shiftleft(1, {player})]") for player in ("one", "other")
        )
        overlap = (
            first_fails
            + second_fails
            - expr("removals[shiftleft(1, one) | shiftleft(1, other)]")
        )
        lift = try_divide(
            overlap.cast("double") * col("documents"),
            first_fails.cast("double") * second_fails,
        )
        names = [get(lit(list(self.filters)), player) for player in ("one", "other")]
        return pairs.select("part", *names, overlap, lift).toDF(
            "part", "filter", "other_filter", "both", "lift"
        )

    def cheapest_orders(
        self, costs: Mapping[str, int], separator: str = ">"
    ) -> DataFrame:
        """Return, per ``part``, the ``filter_order`` with the lowest ``cost`` and the ``worst_cost`` of any order.

        ``costs`` gives each filter's integer cost per document evaluated, for example in microseconds.
        All orders keep the same documents. Ties are broken by the name of the order.
        """
        if set(costs) != set(self.filters):
            raise ValueError(
                f"give a cost for each of {', '.join(self.filters)}, and no other"
            )

        def build_order_spec(order: Sequence[str]) -> dict:
            masks = [
                sum(1 << self.filters.index(name) for name in order[:step])
                for step in range(len(order))
            ]
            return {
                "name": separator.join(order),
                "masks": masks,
                "costs": [int(costs[name]) for name in order],
            }

        order_specs = list(map(build_order_spec, permutations(self.filters)))
        orders = inline(
            _literal(
                order_specs,
                "array<struct<name:string,masks:array<int>,costs:array<long>>>",
            )
        )
        step_costs_sql = "zip_with(masks, costs, (before, cost) -> cost * (documents - removals[before]))"
        costs_df = repartition_for_fan_out(self._parts, "part").select("*", orders)
        costs_df = costs_df.selectExpr(
            "part", "name", f"aggregate({step_costs_sql}, 0L, (a, b) -> a + b) AS cost"
        )
        aggregates = (
            "min_by(name, (cost, name)) AS filter_order",
            "min(cost) AS cost",
            "max(cost) AS worst_cost",
        )
        return costs_df.groupBy("part").agg(*map(expr, aggregates))

    def steps(
        self, orders: Iterable[Sequence[str]] | None = None, separator: str = ">"
    ) -> DataFrame:
        """Return metrics per ``part``, ``filter_order`` and 1-based ``step``, by default for every permutation.

        ``kept`` and ``removed`` count the documents the step keeps and drops; tallies cover the dropped
        ones. ``redundant`` counts those that fail its filter but were removed earlier, and ``unique_fails``
        those that fail only its filter. ``shapley`` is the filter's removal count summed over all permutations.
        """
        orders = list(permutations(self.filters) if orders is None else orders)
        if any(len(set(order) & set(self.filters)) < len(order) for order in orders):
            raise ValueError(
                f"an order may name each of {', '.join(self.filters)} once, and nothing else"
            )
        specs = [
            {
                "name": separator.join(order),
                "players": list(map(self.filters.index, order)),
            }
            for order in orders
        ]
        orders_df = self._with_shares().select(
            "*",
            inline(_literal(specs, "array<struct<name:string,players:array<int>>>")),
        )
        steps_df = orders_df.selectExpr("*", "posexplode(players) AS (done, player)")
        steps_df = with_computed_columns(
            steps_df,
            before="aggregate(slice(players, 1, done), 0, (mask, one) -> mask | shiftleft(1, one))",
        )
        return steps_df.selectExpr(
            "*", "before | shiftleft(1, player) AS after"
        ).select(
            "part",
            expr("name AS filter_order"),
            expr("done + 1 AS step"),
            expr("documents - removals[after] AS kept"),
            expr("removals[after] - removals[before] AS removed"),
            expr(
                "removals[shiftleft(1, player)] - removals[after] + removals[before] AS redundant"
            ),
            self._unique_fails(),
            *[
                expr(f"tally{i}[after] - tally{i}[before]").alias(name)
                for i, name in enumerate(self.tallies)
            ],
            expr("shares[player] AS shapley"),
        )


def audit_filters(
    flags_df: DataFrame,
    filters: Sequence[str],
    *,
    part: str | None = None,
    tallies: Sequence[str] = (),
) -> FilterAudit:
    """Compute removal counts for every coalition of ``filters``, boolean columns that are true on failure.

    ``part`` names a column to group the audit by; it is cast to string, with null as the empty string.
    Each of ``tallies`` is a boolean column, such as a label, whose true rows are also counted separately.
    A null filter flag counts as a pass, and a null tally is not counted. Rows are not deduplicated, other
    columns are ignored, and empty input gives no parts. Each task shuffles one row per part and failure
    pattern, regardless of how many documents the part has.
    """
    if not 1 <= len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} different filters")
    require_columns(
        flags_df, [*filters, *tallies, *([part] if part else [])], "the verdicts"
    )
    group_key = coalesce(col(quoted(part)).cast("string"), lit("")) if part else lit("")
    failure_mask = sum(
        when(col(quoted(name)), 1 << player).otherwise(0)
        for player, name in enumerate(filters)
    )
    metrics = {
        "removals": lit(True),
        **{f"tally{i}": col(quoted(name)) for i, name in enumerate(tallies)},
    }
    rows = flags_df.select(group_key, failure_mask, *metrics.values()).toDF(
        "part", "failed", *metrics
    )
    patterns = rows.groupBy("part", "failed").agg(
        *[count_if(name).alias(name) for name in metrics]
    )
    parts = patterns.groupBy("part").agg(
        F.sum("removals").alias("documents"),
        collect_list(struct("failed", *metrics)).alias("patterns"),
    )
    sum_sql = "aggregate(patterns, 0L, (total, pattern) -> total + IF(pattern.failed & coalition = 0, 0, pattern.{0}))"
    metric_template = f"transform(sequence(0, {2 ** len(filters) - 1}), coalition -> {sum_sql}) AS {{0}}"
    table = checkpoint(
        parts.selectExpr("part", "documents", *map(metric_template.format, metrics)),
        "coalitions",
    )
    return FilterAudit(tuple(filters), tuple(tallies), table)
