"""Tests for word counts, including stored counts checked against a full recount. All notes and changes are synthetic."""

import pytest
from pyspark.sql.functions import expr

from chartsift import Dictionary, run_audit
from chartsift.operators.changes import get_latest_changes, parse_changes
from chartsift.plans.audit.reports import missing_code_audit_with_rules
from chartsift.plans.vocabulary import words
from chartsift.plans.vocabulary.stored import (
    StoredVocabulary,
    audit_with_stored_vocabulary,
    refresh_vocabulary,
)
from tests import made_up, naive
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    collect_with_metric,
    read_rows,
    run_sql,
    values,
)
from tests.made_up import change, note, stay


def get_documents_after_feed(data_dir):
    columns, rows = run_sql(data_dir, "changed_documents")
    return [dict(zip(columns, row)) for row in rows]


def test_counts_and_expansions_match_full_recount(spark, data_dir):
    result = refresh_vocabulary(spark, data_dir).toArrow()
    assert_matches_sql(result.drop("fuzzy_terms"), data_dir, "recounted_words")
    reference = naive.Notes(get_documents_after_feed(data_dir))
    rules = [
        rule for rule in read_rows(data_dir, "keyword_rules") if rule["kind"] == "fuzzy"
    ]
    expected = {
        (word, rule["value"])
        for rule in rules
        if len(naive.words(rule["value"])) == 1
        for _, word in reference.expansions(
            *naive.words(rule["value"]), rule["distance"]
        )
    }
    actual = [
        (row["word"], term) for row in result.to_pylist() for term in row["fuzzy_terms"]
    ]
    assert expected and to_multiset(actual) == to_multiset(expected)


def test_audit_with_stored_vocabulary_matches_full_scan(spark, messy_dir, tmp_path):
    tables = {
        name: read_rows(messy_dir, name) for name in ("keyword_codes", "keyword_rules")
    }
    updated_dir = made_up.write_warehouse(
        tmp_path, clinical_docs=get_documents_after_feed(messy_dir), **tables
    )
    expected = to_multiset(missing_code_audit_with_rules(spark, updated_dir))
    assert (
        expected
        and to_multiset(audit_with_stored_vocabulary(spark, messy_dir)) == expected
    )


def test_vocabulary_handles_replayed_late_and_partially_applied_changes(
    spark, tmp_path, monkeypatch
):
    documents = made_up.documents(
        spark,
        *[note("1", "2023-01-01", *texts) for texts in (["a a", "b"], ["b c"], ["d"])],
    )
    vocabulary = StoredVocabulary(spark, str(tmp_path))
    vocabulary.start_from(documents)

    def apply_changes(*changes):
        vocabulary.apply(
            documents,
            get_latest_changes(
                parse_changes(made_up.table(spark, "doc_feed", changes))
            ),
        )
        return {
            word: tuple(counts) for word, *counts in vocabulary.counts.read().collect()
        }

    first_batch = (
        change(5, 1, note("1", "2023-01-01", "B e e")),
        change(6, 3, op="delete"),
        change(7, 9, note("1", "", "e")),
    )
    with monkeypatch.context() as patch:
        patch.setattr(vocabulary.counts, "apply", lambda *_: None)
        assert apply_changes(*first_batch) == {
            "a": (2, 1),
            "b": (2, 2),
            "c": (1, 1),
            "d": (1, 1),
        }
    assert (
        apply_changes(*first_batch)
        == apply_changes(*first_batch)
        == {"b": (2, 2), "c": (1, 1), "e": (3, 2)}
    )
    assert vocabulary.counts.version == 1
    vocabulary.compact()
    second_batch = change(1, 3, note("1", "", "stale")), change(
        8, 1, note("1", "", "f", source="cr")
    )
    assert apply_changes(*second_batch, change(2, 2, op="delete")) == {"e": (1, 1)}


def test_fuzzy_audit_with_stored_counts_does_not_tokenize_notes_from_other_years(
    spark, tmp_path
):
    notes = note("1", "2023-01-02", "Anéime."), note("1", "2019-01-02", "Anémie.")
    rows = made_up.numbered([stay("1", "2023-01-01", "2023-01-09"), *notes])
    documents = spark.read.parquet(
        f"{made_up.write_warehouse(tmp_path, clinical_docs=rows)}/clinical_docs.parquet"
    )
    vocabulary = StoredVocabulary(spark, str(tmp_path))
    vocabulary.start_from(documents)
    guarded_df = documents.withColumn(
        "phrases", expr("IF(dateDebut < '2020', raise_error('archive read'), phrases)")
    )
    dictionary = Dictionary(
        made_up.table(spark, "keyword_codes", [("anémie~1", "D50")])
    )
    audit_args = guarded_df, dictionary, "2023-01-01", "2023-12-31"
    assert values(
        run_audit(*audit_args, search_syntax=True, vocabulary=vocabulary.known_words()),
        "sentence",
    ) == ["Anéime."]
    with pytest.raises(Exception, match="archive read"):
        run_audit(*audit_args, search_syntax=True)


def test_word_count_avoids_shuffling_one_row_per_word_and_patient(spark, tmp_path):
    tokens = [f"mot{n}" for n in range(100)]
    num_patients = 3000
    notes = [
        note(str(ipp), "2023-01-01", " ".join(tokens)) for ipp in range(num_patients)
    ]
    warehouse_dir = made_up.write_warehouse(
        tmp_path, clinical_docs=made_up.numbered(notes)
    )
    rows, rows_shuffled = collect_with_metric(
        words.note_vocabulary(spark, warehouse_dir), "shuffleRecordsWritten"
    )
    assert rows == to_multiset((word, *[num_patients] * 4, False) for word in tokens)
    assert rows_shuffled < len(tokens) * num_patients / 4


def test_counts_are_exact_for_edge_case_notes_and_skewed_patient_id(
    spark, tmp_path, either_join
):
    day = "2023-01-01"
    edge_cases = [
        note("1", day, "A a", None, "a b", ""),
        note(None, day, "a c"),
        note(None, day, "c"),
        note("", day, "b"),
    ]
    empty_notes = [
        note("2", day),
        note("2", day, None),
        {**note("3", day), "phrases": None},
    ]
    rows = made_up.numbered(
        [
            *edge_cases,
            *empty_notes,
            *(note("4", day, "d d", "a d") for _ in range(1000)),
        ]
    )
    warehouse_dir = made_up.write_warehouse(
        tmp_path, clinical_docs=[*rows, rows[0]], keyword_codes=[("b", "D50")]
    )
    expected = [
        ("a", 1007, 1005, 1003, 2),
        ("b", 3, 3, 3, 2),
        ("c", 2, 2, 2, 0),
        ("d", 3000, 2000, 1000, 1),
    ]
    assert to_multiset(words.note_vocabulary(spark, warehouse_dir)) == to_multiset(
        (*row, row[0] == "b") for row in expected
    )


@pytest.mark.parametrize("ipp", ["1", None])
def test_notes_for_skewed_patient_id_are_split_across_batches(spark, ipp):
    notes = made_up.documents(
        spark, *(note(ipp, "2023-01-01", "a") for _ in range(5000))
    )
    batches = words._batch_notes_by_patient(notes, 8).selectExpr(
        "size(notes)", "whole", "spark_partition_id()"
    )
    sizes, complete_flags, partition_ids = zip(*batches.collect())
    assert (
        sum(sizes) == 5000
        and max(sizes) < 500
        and not any(complete_flags)
        and len(set(partition_ids)) > 4
    )
