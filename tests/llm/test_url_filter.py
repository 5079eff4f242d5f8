import math
import random

import pytest
from pyspark.ml.feature import HashingTF

from chartsift.llm import url_filter
from chartsift.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.helpers import to_multiset, get_query_plan
from tests.llm import corpus

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "tie.example"),
    UrlRule(BLOCK, "tie.example"),
]
RULE_SCHEMA = "verdict string, host string, path string"


def make_labelled_urls(spark, seed, count):
    # These URLs are synthetic test data.
    rng, rows = random.Random(seed), []
    for i in range(count):
        host, path = corpus.prose(rng, 2).split()
        spam_term = rng.choice(["casino", "pills", "warez"])
        host, path = [
            (host + spam_term, path),
            (host, f"{path}-{spam_term}"),
            (host, path),
            (host, path),
        ][i % 4]
        rows.append((f"https://{host}.example/{path}?q={spam_term}", i % 4 < 2))
    return spark.createDataFrame(
        [*rows, (None, True), ("http://x.example", None)], "url string, blocked boolean"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(make_labelled_urls(spark, 1, 900), max_examples=600)


def test_classifies_held_out_urls_accurately_without_python_udfs(spark, model):
    classified_df = classify_urls(make_labelled_urls(spark, 2, 400).dropna(), model)
    assert classified_df.where("(verdict = 'block') = blocked").count() >= 390
    assert not any(
        operator in get_query_plan(classified_df)
        for operator in ("EvalPython", "InArrow", "Exchange")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    long_path = "/" + "é" * 100_000
    expected = {
        "HTTP://A.Example.ORG/es/X?y#z": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://casino.org/casino": ("casino.org", "/casino", "org/", ALLOW),
        "http://casino.org#/casino": ("casino.org", "", None, BLOCK),
        "http://Écasino.org:80/casino": ("Écasino.org:80", "/casino", None, BLOCK),
        "x?u=://tie.example/a://b\nc": (
            "tie.example",
            "/a://b\nc",
            "tie.example/",
            BLOCK,
        ),
        f"http://org{long_path}": ("org", long_path, "org/", ALLOW),
    }
    pages_df = corpus.table(
        spark,
        corpus.with_duplicate_and_null_ids(
            corpus.numbered([*expected, None, "", "org/"])
        ),
        ("page_id", "url"),
    )
    result_rows = corpus.collect_and_check_passthrough(
        classify_urls(pages_df, model, RULES)
    )
    assert len(result_rows) == len(expected) + 6
    for row in result_rows:
        actual = (row["host"], row["path"], row["rule"], row["verdict"])
        assert actual == expected.get(row["url"], ("", "", None, ALLOW))


def test_rules_dataframe_gives_same_results_as_rules_list(spark, model, either_join):
    rng = random.Random(4)

    def sample_host_and_path():
        host = ".".join(rng.choices(["a", "B", "ab", "É", ""], k=rng.randint(1, 4)))
        return host, rng.choice(["", "/", "/x", "/X", "/x/", "/x/😀", "/x/😀y"])

    rules = [(rng.choice([ALLOW, BLOCK]), *sample_host_and_path()) for _ in range(60)]
    edge_case_rules = [
        (BLOCK, "c", None),
        (None, "a", "/x/😀y"),
        (BLOCK, None, "/"),
        *rules[:5],
    ]
    urls = [
        *("http://{}{}?q".format(*sample_host_and_path()) for _ in range(400)),
        None,
        "",
        f"http://{'a.' * 20_000}c/",
    ]
    pages_df = corpus.table(
        spark,
        corpus.with_duplicate_and_null_ids(corpus.numbered(urls)),
        ("page_id", "url"),
    )
    classified_df = classify_urls(
        pages_df, model, spark.createDataFrame([*rules, *edge_case_rules], RULE_SCHEMA)
    )
    result_rows = corpus.collect_and_check_passthrough(classified_df)
    assert to_multiset(result_rows) == to_multiset(
        classify_urls(
            pages_df, model, [UrlRule(*rule) for rule in [*rules, (BLOCK, "c")]]
        )
    )
    assert len({row["rule"] for row in result_rows}) > 15 and {None, "c/"} <= {
        row["rule"] for row in result_rows
    }
    assert not any(
        operator in get_query_plan(classified_df)
        for operator in ("EvalPython", "InArrow", "NestedLoop", "Cartesian")
    )


def test_empty_rules_dataframe_falls_back_to_model_and_unknown_verdict_raises(
    spark, model
):
    pages_df = corpus.table(
        spark, [(1, "http://casino.org/casino")], ("page_id", "url")
    )
    rules_df = spark.createDataFrame([("deny", "org", "/")], RULE_SCHEMA)
    assert to_multiset(
        classify_urls(pages_df, model, rules_df.limit(0)).select("rule", "verdict")
    ) == to_multiset([(None, BLOCK)])
    with pytest.raises(ValueError, match="deny"):
        classify_urls(pages_df, model, rules_df)


@pytest.mark.parametrize(
    ("seen", "verdict"), [("false", ALLOW), ("NOT blocked", ALLOW), ("blocked", BLOCK)]
)
def test_model_trained_on_single_class_or_empty_data_still_classifies(
    spark, seen, verdict
):
    labelled_df = make_labelled_urls(spark, 3, 8)
    result_rows = classify_urls(
        labelled_df, train_url_model(labelled_df.where(seen))
    ).collect()
    assert {(row.url is None, row.verdict) for row in result_rows} == {
        (False, verdict),
        (True, ALLOW),
    }


def test_sql_scorer_uses_same_feature_indices_as_hashing_tf(spark):
    rng = random.Random(5)
    model = UrlModel(-0.5, [rng.gauss(0, 1) for _ in range(64)])
    ngrams_df = spark.createDataFrame(
        [(rng.choices(range(-30, 30), k=size),) for size in range(1, 40)],
        "grams array<int>",
    )
    features_df = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=64, binary=True
    ).transform(ngrams_df)
    for row in model.with_probability(features_df).collect():
        assert row.probability == pytest.approx(
            1 / (1 + math.exp(0.5 - row.features.dot(model.weights)))
        )


def test_model_trained_on_seed_urls_generalizes_to_unseen_hosts(spark):
    # These hostnames are synthetic test data.
    blocked_hosts = """gambling sexcams buy-cialis riverboat-casino pokernight-cash spin-roulette betting-odds-daily
        goldenjackpot hdporno xxxfilms private-escorts hentai-manga erotic-massage viagra-sin-receta discountpills
        legal-steroids ads-tagger popunder-cpm spam-relay backlinks-bulk paydaylender replica-shoes warezload
        keygen-archive torrent-index""".split()
    allowed_hosts = """downloads roads alphabets bugtracker pharmacology essex-gardens feather-pillows specialist-care
        better-sleep arrowheads tibet-maps village-bakery chess-openings river-cruises zoo-berlin kunstmuseum
        boulangerie-dupont escuela-de-musica organic-farming violin-lessons tide-tables wool-shop ocean-research
        student-union local-history""".split()
    seed_df = url_filter.load_seed_urls(spark)
    rows = [
        (f"https://{name}.example/", name in blocked_hosts)
        for name in blocked_hosts + allowed_hosts
    ]
    assert not {url.split("/")[2] for url, _ in rows} & {
        row.url.split("/")[2] for row in seed_df.collect()
    }

    model = train_url_model(seed_df)
    unseen_df = spark.createDataFrame(rows, "url string, blocked boolean")
    scores = [
        (row.block_probability, row.blocked)
        for row in classify_urls(unseen_df, model).collect()
    ]
    metrics_by_threshold = {
        metrics.threshold: metrics
        for metrics in url_filter.evaluate_thresholds(unseen_df, model)
    }
    for threshold, metrics in metrics_by_threshold.items():
        flagged_labels = [blocked for score, blocked in scores if score > threshold]
        assert metrics == url_filter.ThresholdMetrics(
            threshold,
            sum(flagged_labels),
            len(blocked_hosts) - sum(flagged_labels),
            flagged_labels.count(False),
        )
    assert (
        min(
            metrics_by_threshold[model.threshold].precision,
            metrics_by_threshold[model.threshold].recall,
        )
        >= 0.9
    )
    assert min(model.held_out.precision, model.held_out.recall) >= 0.8
