"""Resample a corpus to target domain weights using soft domain memberships.

A classifier assigns each document a posterior over the domains. A document with t tokens sampled at
rate r contributes r * t * posterior to the expected domain totals. The per-document rates form a
least-squares problem, solved by projected gradient descent to keep them within bounds.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from chartsift.llm.frames import (
    bounded_sample,
    restore_columns,
    join_on_row_key,
    numbers,
    set_aside,
    checkpoint,
    with_row_key,
)
from chartsift.llm.models import HashedClassifier
from chartsift.operators.shaping import with_columns_no_inline

# Fraction of the total token count. Prevents a domain with no documents from dominating the gradient steps.
_DAMPING = 0.01
# Warn when a domain's share deviates from its target weight by more than this.
_SHARE_WARNING_TOLERANCE = 0.01


def _token_hashes() -> Column:
    """Tokenize the text on ASCII whitespace and hash each token."""
    return F.expr(
        r"transform(regexp_extract_all(coalesce(text, ''), r'\S+', 0), token -> hash(token))"
    )


def train_domain_model(
    labelled_df: DataFrame,
    domains: Sequence[str],
    *,
    max_examples: int = 4_000,
    slots: int = 2**13,
    text: str = "text",
    label: str = "domain",
) -> HashedClassifier:
    """Train a domain classifier on the full text of at most ``max_examples`` labelled documents.

    Rows with null text or a label outside ``domains`` are ignored.
    """
    train_df = (
        set_aside(labelled_df, text=text, label=label)
        .selectExpr("text", "string(label) AS label")
        .dropna()
    )
    train_df = bounded_sample(train_df.where(col("label").isin(*domains)), max_examples)
    return HashedClassifier.fit(
        train_df.select("label", _token_hashes().alias("terms")),
        domains,
        slots,
        penalty=1e-6,
    )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token totals for each domain."""

    wanted: dict[str, float]
    expected: dict[str, float]
    steps: int
    _documents: DataFrame
    _rated: DataFrame

    def totals(self) -> DataFrame:
        """Return one row per ``domain`` with its target (``wanted``) and ``expected`` token totals."""
        rows = [
            struct(*map(lit, (name, self.wanted[name], self.expected[name])))
            for name in self.wanted
        ]
        single_row_df = self._rated.sparkSession.range(1, numPartitions=1)
        return single_row_df.select(inline(array(*rows))).toDF(
            "domain", "wanted", "expected"
        )

    def rates(self) -> DataFrame:
        """Return all documents with ``n_tokens``, ``memberships``, ``rate`` and ``copies`` (the stochastically rounded rate)."""
        memberships = map_from_arrays(lit(list(self.wanted)), "posteriors")
        return restore_columns(
            self._rated,
            self._documents,
            "n_tokens",
            "rate",
            "copies",
            memberships=memberships,
        )

    def sample(self) -> DataFrame:
        """Return the resampled corpus, with each document repeated ``copies`` times and its columns unchanged."""
        sampled_df = self._rated.where("copies > 0").withColumn(
            "copy", F.expr("explode(sequence(1, copies))")
        )
        return restore_columns(sampled_df, self._documents)


def _sampling_rate(
    initial_rate: float, steps: Sequence[Sequence[float]], max_rate: float
) -> Column:
    """Compute a document's rate after ``steps``. Each gradient is the dot product of its posteriors and a shared vector."""

    def apply_step(rate: Column, step: Column) -> Column:
        gradient = aggregate(
            zip_with("posteriors", step, lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        return least(greatest(rate - gradient, lit(0.0)), lit(float(max_rate)))

    return (
        aggregate(array(*map(numbers, steps)), lit(initial_rate), apply_step)
        if steps
        else lit(initial_rate)
    )


def _sum_expressions(df: DataFrame, expressions: Sequence[str]) -> np.ndarray:
    return np.array(
        df.selectExpr(*[f"zeroifnull(sum({expr}))" for expr in expressions]).first(),
        float,
    )


def _max_feasible_budget(
    memberships_df: DataFrame, shares: np.ndarray, max_rate: float
) -> float:
    """Return the budget at which the scarcest domain must be sampled at ``max_rate`` to meet the target shares.

    Documents are grouped by predicted domain. Domains with no documents impose no limit, since they
    would force the budget to zero.
    """
    domains = range(len(shares))
    predicted_domain = "array_position(posteriors, array_max(posteriors)) - 1"
    available_tokens = _sum_expressions(
        memberships_df,
        [
            f"IF({predicted_domain} = {b}, n_tokens * posteriors[{a}], 0)"
            for a in domains
            for b in domains
        ],
    )
    required_rates = np.linalg.pinv(available_tokens.reshape(len(shares), -1)) @ (
        available_tokens.sum() * shares
    )
    return max_rate / max(required_rates.max(), 1.0)


def _warn_if_off_target(
    domains: Sequence[str], expected: np.ndarray, target_shares: np.ndarray
) -> None:
    actual_shares = expected / (expected.sum() or 1.0)
    if np.abs(actual_shares - target_shares).max() > _SHARE_WARNING_TOLERANCE:
        details = ", ".join(
            f"{name} {actual:.1%} for {target:.1%}"
            for name, actual, target in zip(domains, actual_shares, target_shares)
        )
        warnings.warn(f"the mixture misses its weights: {details}", stacklevel=3)


def fit_mixture(
    documents: DataFrame,
    model: HashedClassifier,
    weights: Mapping[str, float],
    *,
    budget: float | None = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: float = math.inf,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> Mixture:
    """Fit non-negative sampling rates that allocate ``budget`` times the corpus token count according to ``weights``.

    Gradient descent starts from uniform rates and converges when a step changes no domain total by
    more than ``tolerance`` times the token budget. Rates and steps are unbounded unless ``max_rate`` or
    ``max_steps`` is set, in which case the targets are met as closely as those limits allow. Texts are
    read once, without truncation. Each step computes one sum per domain over a narrow table, so no
    source or domain is ever shuffled into a single partition.

    If ``budget`` is None, use the largest budget that the measured domain totals allow under ``max_rate``.
    If the target weights are missed, for example because a domain has no documents, a warning lists the shares.

    Null and blank texts have no tokens and get rate 0. Identical texts get the same rate, but each row
    is sampled independently. Model domains missing from ``weights`` default to weight 0.
    Other columns pass through unless an output column has the same name. Empty input yields empty output.
    """
    shares = np.array([weights.get(domain, 0.0) for domain in model.classes], float)
    if (
        set(weights) - set(model.classes)
        or shares.min() < 0
        or not 0 < shares.sum() < math.inf
    ):
        raise ValueError(
            f"the weights must be non-negative, not all zero, and among {', '.join(model.classes)}"
        )
    if (budget is not None and budget <= 0) or max_rate <= 0:
        raise ValueError("the budget and the highest rate must be positive")
    if budget is None and max_rate == math.inf:
        raise ValueError("there is no largest budget without a max_rate")
    df = with_row_key(set_aside(documents, id=key, text=text))
    memberships_df = model.with_posteriors(df, _token_hashes()).selectExpr(
        "row_key", "n_terms AS n_tokens", "posteriors"
    )
    memberships_df = checkpoint(memberships_df, "memberships")
    domains = range(len(shares))

    # Preconditioning the residual with the inverse of this matrix makes a step size of 1 stable for every domain.
    overlap = _sum_expressions(
        memberships_df,
        [
            f"n_tokens * posteriors[{a}] * posteriors[{b}]"
            for a in domains
            for b in domains
        ],
    )
    total_tokens = overlap.sum()
    if budget is None:
        budget = _max_feasible_budget(memberships_df, shares / shares.sum(), max_rate)
    is_empty_domain = (
        _sum_expressions(
            memberships_df,
            [
                f"IF(posteriors[{a}] = array_max(posteriors), n_tokens, 0)"
                for a in domains
            ],
        )
        == 0
    )
    preconditioner = np.linalg.pinv(
        overlap.reshape(len(shares), -1)
        + _DAMPING * total_tokens * np.diag(is_empty_domain)
    )
    target = budget * total_tokens * shares / shares.sum()
    initial_rate = float(min(budget, max_rate))
    steps = []
    expected, max_delta = (
        initial_rate * overlap.reshape(len(shares), -1).sum(axis=1),
        math.inf,
    )
    while max_delta > tolerance * target.sum() and len(steps) < max_steps:
        steps.append((preconditioner @ (expected - target)).round(9).tolist())
        rates_df = with_columns_no_inline(
            memberships_df, rate=_sampling_rate(initial_rate, steps, max_rate)
        )
        previous, expected = expected, _sum_expressions(
            rates_df, [f"rate * n_tokens * posteriors[{a}]" for a in domains]
        )
        max_delta = np.abs(expected - previous).max()
    if total_tokens:
        _warn_if_off_target(model.classes, expected, shares / shares.sum())

    rates_df = with_columns_no_inline(
        memberships_df,
        rate=when(
            col("n_tokens") > 0, _sampling_rate(initial_rate, steps, max_rate)
        ).otherwise(0.0),
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit("mixture"), lit(seed), "row_key"), 12) / 2**52
    )
    rates_df = rates_df.withColumn(
        "copies", floor(col("rate") + uniform_draw).cast("int")
    )
    totals = [
        dict(zip(model.classes, values.tolist())) for values in (target, expected)
    ]
    return Mixture(
        *totals, len(steps), documents, join_on_row_key(df, rates_df, "inner")
    )
