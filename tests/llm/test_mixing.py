import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from chartsift.llm import jobs
from chartsift.llm.mixing import fit_mixture, train_domain_model
from tests.llm import corpus

VOCABULARY = {
    name: corpus.prose(random.Random(name), 40).split()
    for name in ("web", "code", "books")
}


def document(rng, domain, n_words=30):
    return " ".join(rng.choices(VOCABULARY[domain], k=n_words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [(document(rng, domain), domain) for domain in VOCABULARY for _ in range(60)]
    labelled_df = spark.createDataFrame(
        [*rows, (None, "web"), ("x", None), ("x", "other")],
        "text string, domain string",
    )
    return train_domain_model(labelled_df, [*VOCABULARY, "unseen"], max_examples=150)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(10)
    domains = ["web"] * 1400 + ["code"] * 400 + ["books"] * 200
    single_domain_texts = [
        document(rng, domain, rng.randint(10, 60)) for domain in domains
    ]
    mixed_text = f"{document(rng, 'web', 1_000)} {document(rng, 'code', 1_000)}"
    return corpus.table(
        spark,
        corpus.with_duplicate_and_null_ids(
            corpus.numbered([*single_domain_texts, mixed_text, *corpus.EDGE_CASE_TEXTS])
        ),
    )


def test_sampling_rates_meet_targets_in_expectation_and_in_sample(model, documents):
    mixture = fit_mixture(documents, model, {"web": 2, "code": 1, "books": 1})
    rows = corpus.collect_and_check_passthrough(mixture.rates())
    total_tokens = sum(row["n_tokens"] for row in rows)
    target_tokens = {
        "web": total_tokens / 2,
        "code": total_tokens / 4,
        "books": total_tokens / 4,
        "unseen": 0,
    }
    contributions = [
        (row["rate"] * row["n_tokens"], dict(row["memberships"])) for row in rows
    ]
    totals = {
        name: sum(count * memberships[name] for count, memberships in contributions)
        for name in target_tokens
    }
    assert totals == pytest.approx(target_tokens, rel=1e-3) and totals == pytest.approx(
        mixture.expected
    )
    assert len(rows) == documents.count()
    assert all(
        0 <= row["rate"] <= 4 and abs(row["copies"] - row["rate"]) < 1 for row in rows
    )
    assert all(row["rate"] == 0 for row in rows if not row["n_tokens"])

    sampled_rows = corpus.collect_and_check_passthrough(mixture.sample())
    word_counts = Counter(word for row in sampled_rows for word in row["text"].split())
    assert (
        len(sampled_rows) == sum(row["copies"] for row in rows)
        and list(sampled_rows[0]) == documents.columns
    )
    for domain, vocabulary in VOCABULARY.items():
        assert sum(word_counts[word] for word in set(vocabulary)) == pytest.approx(
            target_tokens[domain], rel=0.08
        )


def test_infeasible_target_is_approximated_within_rate_bounds(model, documents):
    with pytest.warns(UserWarning, match="misses its weights"):
        mixture = fit_mixture(
            documents,
            model,
            {"web": 1, "books": 1},
            budget=0.6,
            max_rate=1.0,
            max_steps=10,
        )
    rates = {
        row["doc_id"]: row["rate"]
        for row in corpus.collect_and_check_passthrough(mixture.rates())
    }
    assert mixture.expected["web"] == pytest.approx(mixture.wanted["web"], rel=0.02)
    assert mixture.expected["books"] < mixture.wanted["books"] / 2
    assert all(rates[doc_id] == 1 for doc_id in range(1800, 2000))
    assert sum(rates[doc_id] for doc_id in range(1400, 1800)) < 8


def make_corpus(spark, **counts):
    rng = random.Random(11)
    texts = [
        document(rng, domain) for domain, count in counts.items() for _ in range(count)
    ]
    return corpus.table(spark, corpus.numbered(texts))


@pytest.mark.parametrize("books", [1000, 200])
def test_pipeline_samples_up_to_limit_of_scarcest_domain(
    spark, model, monkeypatch, books
):
    monkeypatch.setattr(jobs, "domain_model", lambda spark, data_dir: model)
    monkeypatch.setattr(jobs, "DOMAIN_WEIGHTS", {"web": 2, "code": 1, "books": 1})
    mixed_df = corpus_pipeline.mix(
        spark, make_corpus(spark, web=2000, code=1000, books=books), ""
    )
    sampled_ids = [
        row["doc_id"] for row in corpus.collect_and_check_passthrough(mixed_df)
    ]
    counts = Counter(
        "web" if doc_id < 2000 else "code" if doc_id < 3000 else "books"
        for doc_id in sampled_ids
    )
    assert len(sampled_ids) == len(set(sampled_ids)) and counts["books"] >= 0.99 * books
    assert dict(counts) == pytest.approx(
        {"web": 2 * books, "code": books, "books": books}, abs=50
    )


def test_missing_domain_warns_and_does_not_empty_mixture(spark, model):
    documents_df = make_corpus(spark, web=300, code=100)
    weights = {"web": 2, "code": 1, "books": 1}
    with pytest.warns(UserWarning, match="misses its weights.*books"):
        mixture = fit_mixture(documents_df, model, weights, budget=None, max_rate=1.0)
    assert [mixture.expected["web"], mixture.expected["code"]] == pytest.approx(
        [6000, 3000], rel=0.02
    )


def test_rare_domain_reaches_target_weight_and_rates_match_least_squares(spark, model):
    weights = {"web": 0.6, "code": 0.25, "books": 0.15}
    mixture = fit_mixture(
        make_corpus(spark, web=700, code=290, books=10), model, weights
    )
    achieved_weights = {
        row.domain: row.expected / 30_000 for row in mixture.totals().collect()
    }
    assert achieved_weights == pytest.approx({**weights, "unseen": 0}, abs=1e-4)

    # The minimum-norm solution gives the rates closest to 1 among those that meet the targets.
    rows = corpus.collect_and_check_passthrough(mixture.rates())
    posteriors = np.array(
        [[dict(row["memberships"])[name] for row in rows] for name in weights]
    )
    residuals = len(rows) * np.array(list(weights.values())) - posteriors.sum(axis=1)
    assert [row["rate"] for row in rows] == pytest.approx(
        1 + np.linalg.lstsq(posteriors, residuals)[0], abs=1e-3
    )


def test_counts_all_tokens_in_very_long_text(spark, model):
    long_text_df = corpus.table(
        spark, [(1, document(random.Random(0), "books", 200_000))]
    )
    (row,) = corpus.collect_and_check_passthrough(
        fit_mixture(long_text_df, model, {"books": 1}).rates()
    )
    assert row["n_tokens"] == 200_000 and row["rate"] == pytest.approx(1, abs=0.02)


@pytest.mark.parametrize(
    "weights", [{}, {"web": 0}, {"web": 2, "code": -1}, {"music": 1}]
)
def test_rejects_invalid_weights(model, documents, weights):
    with pytest.raises(ValueError, match="weights"):
        fit_mixture(documents, model, weights)


def test_maximum_budget_requires_max_rate(model, documents):
    with pytest.raises(ValueError, match="max_rate"):
        fit_mixture(documents, model, {"web": 1}, budget=None)
