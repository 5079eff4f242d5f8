"""Tests comparing sketch-based jobs with exact counts, and spelling variant groups with brute-force results."""

import itertools
from collections import Counter
from datetime import date

from chartsift import Period
from chartsift.plans.patients import studies
from chartsift.plans.vocabulary import words
from tests import made_up, naive
from tests.helpers import to_multiset, read_rows, run_sql


def assert_frequent_pairs(pairs_df, folder, one_in):
    exact_counts = {
        (first, second): count
        for first, second, count in run_sql(folder, "exact_word_pairs")[1]
    }
    total = sum(exact_counts.values())
    threshold = total / one_in
    estimates = {(row.first_word, row.second_word): row for row in pairs_df.collect()}
    assert estimates and {
        pair for pair, count in exact_counts.items() if count >= threshold
    } <= set(estimates)
    for pair, row in estimates.items():
        assert (
            exact_counts[pair]
            >= threshold / 2
            >= abs(row.occurrences - exact_counts[pair])
        )
        assert row.total_pairs == total


def test_frequent_word_pairs_are_within_error_bounds(spark, data_dir):
    assert_frequent_pairs(
        words.approx_frequent_word_pairs(spark, data_dir), data_dir, 1000
    )


def test_error_bounds_hold_when_sketch_exceeds_capacity(spark, tmp_path):
    texts = [
        f"{n} {n + 1} {n + 3}" + " souvent vu" * (n % 4 == 0) for n in range(20_000)
    ]
    notes = [
        made_up.note("1", "2023-01-01", *texts[start : start + 50])
        for start in range(0, len(texts), 50)
    ]
    folder = made_up.write_warehouse(tmp_path, clinical_docs=made_up.numbered(notes))
    assert_frequent_pairs(
        words.approx_frequent_word_pairs(spark, folder, one_in=20), folder, 20
    )


def test_estimates_distinct_patients_for_month_range_from_summaries(
    spark, data_dir, tmp_path
):
    exact_counts = {
        row[:2]: row[2:] for row in run_sql(data_dir, "exact_keyword_patients")[1]
    }
    estimates = {
        row[:2]: row[2:]
        for row in studies.approx_keyword_patients(spark, data_dir, tmp_path).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for key, (hits, num_patients) in exact_counts.items():
        assert estimates[key][0] == hits and abs(
            estimates[key][1] - num_patients
        ) <= max(2, 0.05 * num_patients)

    columns, rows = run_sql(data_dir, "keyword_hits")
    hits = [
        hit
        for hit in (dict(zip(columns, row)) for row in rows)
        if hit["keyword"] == "anémie" and hit["doc_day"]
    ]
    spring_patient_ids = [
        hit["ipp"]
        for hit in hits
        if hit["ipp"] is not None
        and date(2023, 3, 1) <= hit["doc_day"] < date(2023, 6, 1)
    ]
    summaries = spark.read.parquet(str(tmp_path / "summaries"))
    row = (
        studies.estimate_patients(summaries, Period("2023-03-01", "2023-05-31"))
        .where("keyword = 'anémie'")
        .first()
    )
    assert (
        row.hits == len(spring_patient_ids)
        and abs(row.patients - len(set(spring_patient_ids))) <= 2
    )


def test_spelling_variant_groups_match_brute_force(spark, tmp_path, either_join):
    edit_chain = ["abcdef", "abcdeg", "abcdegh", "bacdegh", "bacdeh", "bacdéh"]
    other_words = [
        "abcde",
        "abcde1",
        "uvwxyz",
        "vuwxzy",
        "longueur",
        "longeur",
        "x" * 300 + "ab",
        "x" * 300 + "ba",
    ]
    long_words = ["a" * 31 + middle + "b" * 31 for middle in ("cd", "dc")] + [
        "k" * 63,
        "k" * 64,
        "acgt" * 10_000,
    ]
    notes = made_up.numbered(
        [
            made_up.note(
                "1",
                "2023-01-01",
                " ".join(edit_chain + other_words + long_words),
                "BACDEH bacdeh",
            )
        ]
    )
    folder = made_up.write_warehouse(
        tmp_path,
        clinical_docs=made_up.generate_dirty_tables(seed=1)["clinical_docs"][1:]
        + notes,
    )
    texts = [
        text for _, _, text in naive.Notes(read_rows(folder, "clinical_docs")).sentences
    ]
    counts = Counter(
        word
        for text in texts
        for word in naive.words(text)
        if len(word) >= 6 and word.isalpha()
    )
    candidate_pairs = [
        (a, b)
        for a, b in itertools.combinations(counts, 2)
        if abs(len(a) - len(b)) <= 1
    ]
    groups = naive.components(
        pair for pair in candidate_pairs if naive.edit_distance(*pair) == 1
    )
    expected = [
        (word, counts[word], min(group, key=lambda w: (-counts[w], w)), len(group))
        for word, group in groups.items()
    ]
    assert ("abcdef", 1, "bacdeh", 6) in expected
    assert to_multiset(words.spelling_variant_groups(spark, folder)) == to_multiset(
        expected
    )
