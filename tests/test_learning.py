"""Tests for model quality on held-out data and for label leakage."""

import random
import statistics

import pytest

from chartsift.learning import (
    finding_priority,
    related_words,
    sentence_tags,
    severity,
    stay_codes,
)
from chartsift.learning.classifier import TokenClassifier, area_under_curve
from chartsift.period import Period
from tests import made_up, naive
from tests.helpers import to_multiset, collect_with_metric, read_rows, run_sql


def auc(pairs):
    positives, negatives = (
        [score for score, label in pairs if label == target] for target in (True, False)
    )
    comparisons = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    return statistics.fmean(comparisons) if comparisons else None


def quality(spark, output_dir):
    return spark.read.parquet(str(output_dir / "quality")).collect()


def copy_sample_with_transform(sample_dir, output_dir, transform):
    """Write a copy of the sample data, updating each document with the fields returned by ``transform``."""
    tables = {
        name: read_rows(sample_dir, name)
        for name in ("clinical_docs", "keyword_codes", "billing_rows")
    }
    tables["clinical_docs"] = [
        {**row, **transform(row)} for row in tables["clinical_docs"]
    ]
    return made_up.write_warehouse(output_dir, **tables)


def make_stay_code_remover(cutoff_date):
    def remove_codes(row):
        retained_codes = [
            code
            for code in row["diagnostics"] or []
            if code and "Z51" in (code["uri"] or "")
        ]
        return (
            {"diagnostics": retained_codes}
            if (row["dateFin"] or "") >= cutoff_date
            else {}
        )

    return remove_codes


def assert_same_scores(actual_df, expected_rows, num_key_columns):
    scores = {row[:num_key_columns]: row[-1] for row in actual_df.collect()}
    assert scores == pytest.approx(
        {row[:num_key_columns]: row[-1] for row in expected_rows}, abs=1e-4
    )


@pytest.mark.parametrize("examples", [[], [(["a"], True)] * 3, [([], False)]])
def test_classifier_handles_empty_or_single_class_training_data(spark, examples):
    model = TokenClassifier.fit(
        spark.createDataFrame(examples, "tokens array<string>, label boolean")
    )
    scored_df = model.score(
        spark.createDataFrame([(["a"],), ([],)], "tokens array<string>"), "p"
    )
    assert all(0 < row.p < 1 for row in scored_df.collect())


def test_auc_gives_ties_half_weight(spark):
    pairs = [
        (0.9, True),
        (0.5, True),
        (0.5, False),
        (0.5, False),
        (0.1, True),
        (0.0, False),
    ]
    scored_df = spark.createDataFrame(
        [(*pair, "a") for pair in pairs] + [(1.0, True, "b")],
        "p double, y boolean, g string",
    )
    assert to_multiset(area_under_curve(scored_df, "p", "y", "g")) == to_multiset(
        [("a", 6, 3, auc(pairs)), ("b", 1, 1, None)]
    )


def test_auc_is_exact_for_tiny_scores(spark):
    rng = random.Random(1)
    pairs = [
        (rng.randint(0, 50 + 20 * label) * 1e-12, label)
        for label in [True, False] * 100
    ]
    scored_df = spark.createDataFrame(
        [(*pair, None) for pair in pairs], "p double, y boolean, g string"
    )
    assert to_multiset(area_under_curve(scored_df, "p", "y", "g")) == to_multiset(
        [(None, 200, 100, auc(pairs))]
    )


def test_sentence_tags_are_predicted_without_label_leakage(spark, sample_dir, tmp_path):
    scores = sentence_tags.learn_sentence_tags(
        spark, sample_dir, output_dir=tmp_path
    ).collect()
    documents = {row["store_id"]: row for row in read_rows(sample_dir, "clinical_docs")}
    holdout_docs = [
        row
        for row in documents.values()
        if naive.day(row["dateDebut"]) and row["dateDebut"] >= "2023-07-01"
    ]
    assert to_multiset(row[:2] for row in scores) == to_multiset(
        sentence[:2] for sentence in naive.Notes(holdout_docs).sentences
    )
    reported_f1 = dict(quality(spark, tmp_path))
    for context, tag in sentence_tags.CONTEXTS.items():
        scores_with_tags = [
            (row, documents[row.store_id]["phrases"][row.offset]["tagSans"])
            for row in scores
        ]
        outcomes = [
            (row[f"p_{context}"] >= 0.5, tag not in tags)
            for row, tags in scores_with_tags
            if tags
        ]
        f1 = (
            2
            * outcomes.count((True, True))
            / sum(predicted + actual for predicted, actual in outcomes)
        )
        assert f1 >= 0.85 and reported_f1[context] == pytest.approx(f1)

    # These sentences are synthetic test data.
    unseen_df = spark.createDataFrame(
        [("Aucun signe de zorglubite.",), ("Zorglubite traitée.",), ("",)],
        "sentence string",
    )
    negated = [
        row.p_negated >= 0.5
        for row in sentence_tags.tag_sentences(
            unseen_df, str(tmp_path / "model")
        ).collect()
    ]
    assert negated == [True, False, False]

    def corrupt_holdout_tags(row):
        phrases = [
            phrase and {**phrase, "tagSans": ["SANS_TITLE"]}
            for phrase in row["phrases"] or []
        ]
        return {"phrases": phrases} if (row["dateDebut"] or "") >= "2023-07-01" else {}

    assert_same_scores(
        sentence_tags.learn_sentence_tags(
            spark,
            copy_sample_with_transform(
                sample_dir, tmp_path / "data", corrupt_holdout_tags
            ),
        ),
        scores,
        2,
    )


def test_stay_codes_are_predicted_without_label_leakage(spark, sample_dir, tmp_path):
    scores = stay_codes.learn_stay_codes(
        spark, sample_dir, output_dir=tmp_path
    ).collect()
    columns, stays = run_sql(sample_dir, "all_stays")
    holdout_stays = [
        dict(zip(columns, row))
        for row in stays
        if row[-1] is None and str(row[4]) >= "2023-07-01"
    ]
    auc_by_category = {row.category: row.auc for row in quality(spark, tmp_path)}
    assert len(auc_by_category) == 20
    assert to_multiset(row[:3] for row in scores) == to_multiset(
        (s["store_id"], c, c in s["diagcodes"])
        for s in holdout_stays
        for c in auc_by_category
    )
    for category, reported_auc in auc_by_category.items():
        assert reported_auc == pytest.approx(
            auc([(r.probability, r.coded) for r in scores if r.category == category]),
            abs=0.01,
        )
    assert (
        statistics.fmean(
            reported_auc
            for reported_auc in auc_by_category.values()
            if reported_auc is not None
        )
        >= 0.7
    )

    uncoded_dir = copy_sample_with_transform(
        sample_dir, tmp_path / "data", make_stay_code_remover("2023-07-01")
    )
    assert_same_scores(stay_codes.learn_stay_codes(spark, uncoded_dir), scores, 2)


def test_code_classifier_uses_all_predictive_words_for_category(spark, tmp_path):
    predictive_words = [f"signe{i}" for i in range(100)]
    stays = [
        made_up.stay(str(n), "2023-01-01", "2023-01-09", ["K20"] * (n < 6))
        for n in range(40)
    ]
    notes = [
        made_up.note(
            str(n), "2023-01-02", " ".join(["vu", *predictive_words * (n < 6)])
        )
        for n in range(40)
    ]
    stay_codes.train_code_classifier(
        made_up.documents(spark, *stays, *notes), Period(), str(tmp_path)
    )
    holdout_docs = [
        made_up.stay(word, "2024-01-01", "2024-01-09")
        for word in ["vu", *predictive_words]
    ]
    holdout_docs += [
        made_up.note(word, "2024-01-02", word) for word in ["vu", *predictive_words]
    ]
    predictions_df = stay_codes.predict_codes(
        made_up.documents(spark, *holdout_docs), Period(), str(tmp_path)
    )
    baseline_score, *word_scores = [
        row.probability for row in predictions_df.orderBy("stay_store_id").collect()
    ]
    assert len(word_scores) == 100 and min(word_scores) > baseline_score


def test_predict_codes_does_not_shuffle_words_individually_or_per_category(
    spark, tmp_path
):
    patients = range(120)
    categories = [f"K{i}" for i in range(10, 30)]
    predictive_words = [f"signe{i}" for i in range(300)]
    stays = [
        made_up.stay(str(n), "2023-01-01", "2023-01-09", categories * (n % 2))
        for n in patients
    ]
    texts = [" ".join(["vu", *predictive_words * (n % 2)]) for n in patients]
    documents_df = made_up.documents(
        spark, *stays, *[made_up.note(str(n), "2023-01-02", texts[n]) for n in patients]
    )
    stay_codes.train_code_classifier(documents_df, Period(), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "cues")).count() == len(
        predictive_words
    ) * len(categories)

    predictions_df = stay_codes.predict_codes(documents_df, Period(), str(tmp_path))
    rows, shuffle_records = collect_with_metric(predictions_df, "shuffleRecordsWritten")
    assert to_multiset(
        (coded, probability > 0.5) for *_, coded, probability in rows
    ) == {(True,) * 2: 1200, (False,) * 2: 1200}
    assert shuffle_records < sum(len(text.split()) for text in texts) / 4
    assert collect_with_metric(predictions_df, "shuffleBytesWritten")[1] < 3 * sum(
        map(len, texts)
    )


def test_priority_ranks_coded_evidence_higher_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = finding_priority.learn_finding_priority(
        spark, sample_dir, output_dir=tmp_path
    ).collect()
    holdout_ids = {
        row[0]
        for row in run_sql(sample_dir, "eligible_stays")[1]
        if str(row[4]) >= "2023-09-01"
    }
    evidence = run_sql(sample_dir, "stay_evidence")[1]
    assert to_multiset(row[:3] for row in scores) == to_multiset(
        (*row[:2], not row[-1]) for row in evidence if row[0] in holdout_ids
    )
    expected_auc = auc([(row.priority, row.coded) for row in scores])
    auc_by_month = {row.month: row.auc for row in quality(spark, tmp_path)}
    assert (
        expected_auc >= 0.75
        and auc_by_month["all"] == pytest.approx(expected_auc, abs=0.001)
        and "2023-09" in auc_by_month
    )

    uncoded_dir = copy_sample_with_transform(
        sample_dir, tmp_path / "data", make_stay_code_remover("2023-09-01")
    )
    assert_same_scores(
        finding_priority.learn_finding_priority(spark, uncoded_dir), scores, 2
    )


def test_severity_is_predicted_for_billed_and_unbilled_stays(
    spark, sample_dir, tmp_path
):
    scores = severity.learn_stay_severity(
        spark, sample_dir, output_dir=tmp_path
    ).collect()
    stays = [
        row for row in run_sql(sample_dir, "flatten_stays")[1] if row[3] and row[4]
    ]
    holdout_ids = [
        row[0]
        for row in stays
        if (row[4] - row[3]).days > 2 and str(row[4]) >= "2023-07-01"
    ]
    assert sorted(row.store_id for row in scores) == sorted(holdout_ids)
    assert {row.predicted_severity for row in scores} == {1, 2, 3, 4}
    billed, predicted = zip(*[row[1:] for row in scores if row.billed_severity])
    accuracy = statistics.fmean(a == b for a, b in zip(billed, predicted))
    assert statistics.correlation(billed, predicted) >= 0.5
    assert accuracy >= billed.count(statistics.mode(billed)) / len(billed) + 0.1
    assert quality(spark, tmp_path)[0].accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize("codes", ["A41.5,K20", "K20,A41.5"])
def test_only_missing_high_severity_codes_increase_stay_severity(
    spark, tmp_path, codes
):
    # In this synthetic dataset, sepsis (A41) is billed at level 4 and everything else at level 1.
    training_codes = [[code] for code in ("A41", "D50", "K20") for _ in range(40)]
    stays = [
        made_up.stay("0", "2022-01-01", "2022-01-09", codes) for codes in training_codes
    ]
    stays += [made_up.stay(patient, "2023-01-01", "2023-01-09") for patient in "123"]
    mentions = {
        "1": "Sepsis.",
        "2": "Anémie.",
        "3": made_up.sentence("Pas de sepsis.", free_of=["SANS_ATCD"]),
    }
    data_dir = made_up.write_warehouse(
        tmp_path,
        clinical_docs=made_up.numbered(
            stays
            + [made_up.note(ipp, "2023-01-02", text) for ipp, text in mentions.items()]
        ),
        keyword_codes=[("sepsis", codes), ("anémie", "D50")],
        billing_rows=[
            (str(n), "X4" if codes == ["A41"] else "X1")
            for n, codes in enumerate(training_codes, 1)
        ],
    )
    gains_df = severity.estimate_severity_gain(spark, data_dir)
    assert to_multiset(
        gains_df.select("stay_store_id", "added_codes", "recoded_severity", "moves_up")
    ) == to_multiset([(121, ["A41.5"], 4, True), (122, ["D50"], 1, False)])
    sepsis_row = gains_df.where("moves_up").first()
    assert (
        sepsis_row.mildest_codes == ["K20"]
        and sepsis_row.lowest_gain == 0
        and sepsis_row.highest_gain > 1
    )


def test_related_words_recover_most_known_synonyms_in_tuning_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    suggestions = {}
    for row in related_words.learn_related_words(spark, data_dir).collect():
        suggestions.setdefault(row.keyword.lower(), set()).add(row.word)
    known_synonyms = {
        (row["term"], row["synonym"])
        for row in read_rows(data_dir, "term_synonyms")
        if row["term"] in suggestions
    }
    recovered = [
        bool(suggestions[term] & set(naive.words(synonym)) - {"syndrome"})
        for term, synonym in known_synonyms
    ]
    assert len(recovered) > 50 and statistics.fmean(recovered) >= 0.5
    assert "hta" in suggestions["hypertension"]


def test_related_words_find_synthetic_abbreviations_that_occur_once(spark, tmp_path):
    # Each synthetic condition appears twice in a sentence, and its abbreviation shares only the second context.
    rng, texts = random.Random(5), []

    def generate_filler(num_words):
        return " ".join(f"mot{rng.randrange(3_000)}x" for _ in range(num_words))

    for i in range(20):
        left_context, right_context = generate_filler(3), generate_filler(3)
        texts += [
            f"maladie{i}x {generate_filler(6)} {left_context} maladie{i}x {right_context}"
            for _ in range(3)
        ]
        texts += [
            f"{left_context} abr{i}x {right_context}",
            *[generate_filler(12) for _ in range(40)],
        ]
    data_dir = made_up.write_warehouse(
        tmp_path,
        clinical_docs=made_up.numbered([made_up.note("1", "2023-01-01", *texts)]),
        keyword_codes=[(f"maladie{i}x", "K20") for i in range(20)],
    )
    suggestions = {
        row[:2] for row in related_words.learn_related_words(spark, data_dir).collect()
    }
    assert suggestions >= {(f"maladie{i}x", f"abr{i}x") for i in range(20)}
