"""Compare the filter audit with applying every filter order to every document. All test texts are synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import compress, permutations
from math import factorial

import pytest

from chartsift.llm.filter_audit import (
    DUPLICATE_FILTER,
    TEXT_FILTERS,
    audit_filters,
    evaluate_filters,
    shapley_coefficients,
)
from tests.helpers import to_multiset
from tests.llm import corpus

# The filter names deliberately collide with the audit's internal columns.
FILTERS = ("part", "a.b", "failed", "removals")
SCHEMA = "`s.1` string, part boolean, `a.b` boolean, failed boolean, removals boolean, good boolean"


@pytest.mark.parametrize("filters", range(1, 8))
def test_least_squares_solution_matches_mean_marginal_contribution(filters):
    def expected_coefficient(player, coalition):
        num_others = (coalition & ~(1 << player)).bit_count()
        weight = Fraction(
            factorial(num_others) * factorial(filters - 1 - num_others),
            factorial(filters),
        )
        return weight if coalition >> player & 1 else -weight

    # The empty coalition removes nothing, so its coefficient can be ignored.
    expected = [
        [expected_coefficient(player, coalition) for coalition in range(1, 2**filters)]
        for player in range(filters)
    ]
    assert [row[1:] for row in shapley_coefficients(filters)] == expected


def brute_force(rows):
    steps, shapley = [], Counter()
    for part in {row[0] or "" for row in rows}:
        part_docs = [
            (set(compress(FILTERS, row[1:])), row[-1])
            for row in rows
            if (row[0] or "") == part
        ]
        for order in permutations(FILTERS):
            remaining, already_removed = part_docs, []
            for step, name in enumerate(order, 1):
                removed, remaining = [doc for doc in remaining if name in doc[0]], [
                    doc for doc in remaining if name not in doc[0]
                ]
                redundant = sum(name in failures for failures, _ in already_removed)
                unique = sum(failures == {name} for failures, _ in part_docs)
                good_count = sum(bool(label) for _, label in removed)
                steps.append(
                    (
                        name,
                        part,
                        ">".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        good_count,
                    )
                )
                shapley[name, part] += len(removed)
                already_removed += removed
    return [(*step[1:], shapley[step[:2]]) for step in steps]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    flag_values = [True, False, False, None]
    random_rows = [
        (rng.choice(["hot", "hot", "rare", "", None]), *rng.choices(flag_values, k=5))
        for _ in range(300)
    ]
    return [
        *random_rows,
        ("clean", False, False, False, False, True),
        ("bad", True, True, True, True, None),
    ]


@pytest.fixture(scope="module")
def audit(spark, rows):
    return audit_filters(
        spark.createDataFrame(rows, SCHEMA), FILTERS, part="s.1", tallies=["good"]
    )


def test_steps_match_brute_force_for_all_orders(audit, rows):
    assert to_multiset(audit.steps()) == to_multiset(brute_force(rows))


def test_steps_accepts_partial_orders_and_rejects_invalid_orders(audit, rows):
    expected = [
        row[2:]
        for row in brute_force(rows)
        if row[1] == "failed>part>a.b>removals" and row[2] <= 2
    ]
    assert to_multiset(
        audit.steps([["failed", "part"]]).drop("part", "filter_order")
    ) == to_multiset(expected)
    for order in (["part", "part"], ["unknown"]):
        with pytest.raises(ValueError, match="an order"):
            audit.steps([order])


def test_shapley_values_split_each_removal_equally_among_failed_filters(audit, rows):
    expected = Counter()
    for part, *flags, _ in rows:
        expected.update(
            {
                (part or "", name): 1 / flags.count(True)
                for name, failed in zip(FILTERS, flags)
                if failed
            }
        )
    shares = audit.shares().collect()
    assert len(shares) == 5 * len(FILTERS)
    assert all(
        row.shapley_value == pytest.approx(expected[row.part, row["filter"]])
        for row in shares
    )


def test_coalition_removes_documents_failing_any_member_filter(audit, rows):
    coalitions = audit.coalitions().where("part = 'hot'").collect()
    assert len(coalitions) == 16
    for coalition in coalitions:
        failed_rows = [
            row
            for row in rows
            if row[0] == "hot"
            and any(row[1 + FILTERS.index(name)] for name in coalition.filters)
        ]
        assert (coalition.removed, coalition.good) == (
            len(failed_rows),
            sum(bool(row[-1]) for row in failed_rows),
        )


def test_filter_flags_match_brute_force_at_thresholds_and_on_edge_cases(spark):
    rng = random.Random(2)
    boundary_texts = [
        "a a",
        "a a a",
        "A" + "é" * 49,
        "A" + "😀" * 48,
        "a|b",
        corpus.prose(rng, 199),
        corpus.prose(rng, 200),
    ]
    texts = [
        *boundary_texts,
        *corpus.EDGE_CASE_TEXTS,
        corpus.prose(rng, 300_000),
        "A a",
        *boundary_texts[:4],
    ]
    rows = corpus.with_duplicate_and_null_ids(corpus.numbered(texts))

    def compute_expected_flags(doc_id, text):
        words = text.encode().split()
        earlier_texts = [
            other_text or ""
            for other_id, other_text in rows
            if None not in (doc_id, other_id) and other_id < doc_id
        ]
        excess_uppercase, has_symbols = 100 * len(re.findall("[A-Z]", text)) > 2 * len(
            text
        ), bool(set(text) & set("#$%&*|"))
        return (
            doc_id,
            len(words) < 200,
            2 * len(set(words)) < len(words),
            excess_uppercase,
            has_symbols,
            text in earlier_texts,
        )

    evaluated_rows = corpus.collect_and_check_passthrough(
        evaluate_filters(corpus.table(spark, rows))
    )
    actual = [
        [row[name] for name in ("doc_id", *TEXT_FILTERS, DUPLICATE_FILTER)]
        for row in evaluated_rows
    ]
    assert to_multiset(actual) == to_multiset(
        compute_expected_flags(doc_id, text or "") for doc_id, text in rows
    )


def test_empty_table_returns_empty_audit(spark):
    audit = audit_filters(
        evaluate_filters(corpus.table(spark, [])), [*TEXT_FILTERS, DUPLICATE_FILTER]
    )
    assert (
        audit.steps().collect()
        == audit.shares().collect()
        == audit.coalitions().collect()
        == []
    )
