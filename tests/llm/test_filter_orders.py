"""Check filter overlaps and lowest-cost filter orders by running every order on every document."""

import random
from itertools import combinations, permutations

import pytest

from chartsift.llm.filter_audit import audit_filters
from tests.helpers import to_multiset

COSTS = {"model": 90, "copy": 7, "short": 1, "idle": 1}


def test_overlaps_and_cheapest_orders_match_brute_force(spark):
    rng = random.Random(8)
    failure_rates = {
        "web": (0.9, 0.1, 0.3, 0),
        "books": (0.1, 0.6, 0.01, 0),
        "clean": (0, 0, 0, 0),
    }
    rows = [
        (part, *(rng.random() < rate for rate in failure_rates[part]))
        for part in failure_rates
        for _ in range(150)
    ]
    audit = audit_filters(
        spark.createDataFrame(rows, ["source", *COSTS]), list(COSTS), part="source"
    )

    def compute_cost(order, failure_sets):
        return sum(
            COSTS[name]
            for failures in failure_sets
            for i, name in enumerate(order)
            if failures.isdisjoint(order[:i])
        )

    cheapest, overlaps = [], []
    for part in failure_rates:
        failure_sets = [
            {name for name, failed in zip(COSTS, row[1:]) if failed}
            for row in rows
            if row[0] == part
        ]
        order_costs = sorted(
            (compute_cost(order, failure_sets), ">".join(order))
            for order in permutations(COSTS)
        )
        cheapest.append(
            (part, order_costs[0][1], order_costs[0][0], order_costs[-1][0])
        )
        for pair in combinations(COSTS, 2):
            n_first, n_second, n_both = (
                sum(failures >= set(names) for failures in failure_sets)
                for names in (pair[:1], pair[1:], pair)
            )
            overlaps.append(
                (
                    part,
                    *pair,
                    n_both,
                    (
                        n_both * len(failure_sets) / (n_first * n_second)
                        if n_first * n_second
                        else None
                    ),
                )
            )
    assert (
        to_multiset(audit.cheapest_orders(COSTS)) == to_multiset(cheapest)
        and len({row[1] for row in cheapest}) > 1
    )
    assert to_multiset(audit.overlaps()) == to_multiset(overlaps)
    with pytest.raises(ValueError, match="a cost for each"):
        audit.cheapest_orders({"model": 1})
