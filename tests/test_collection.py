"""Tests for extraction, ingestion and maintenance. All documents and corrupt payloads are synthetic."""

import json
import logging

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from chartsift import (
    Period,
    Warehouse,
    extract_documents,
    fetch_documents,
    fetch_patients,
)
from chartsift.operators.changes import parse_documents
from chartsift.plans.collection import extracts, upkeep
from tests import made_up
from tests.helpers import to_multiset, values
from tests.made_up import change, note, stay


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    documents = [
        note("1", "2023-01-01", "Anémie.", id="twice", texte="a\tb\r\nc"),
        note("2", "2024-01-01", "Sepsis.", id="twice", texte=""),
        note("1", "inconnue", source="Fiche tumeur"),
        stay("1", "2022-12-30", "2023-01-05"),
    ]
    records = [
        {"ipp": "1", "suivi": {"statut": "suivi", "documents": ["twice"]}},
        {"ipp": "2"},
    ]
    tables = {
        "clinical_docs": made_up.numbered(documents),
        "clinical_docs_next": made_up.numbered(documents[:1]),
    }
    return Warehouse(
        spark,
        made_up.write_warehouse(
            tmp_path_factory.mktemp("data"), patient_records=records, **tables
        ),
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [1, 2, 3]),
        ({"patients": "1"}, [1, 3]),
        ({"patients": []}, []),
        ({"sources": []}, [1, 2, 3, 4]),
        ({"period": Period(end="2023-12-31")}, [1]),
        (
            {
                "sources": "PMSI",
                "period": Period(start="2023-01-01"),
                "date_field": "dateFin",
            },
            [4],
        ),
        ({"snapshot": "next"}, [1]),
    ],
)
def test_extract_filters_and_total(warehouse, options, expected):
    extract = extract_documents(warehouse, **options)
    assert (values(extract.rows, "store_id"), extract.total) == (
        expected,
        len(expected),
    )


@pytest.mark.parametrize(
    "options", [{"date_field": "titre"}, {"snapshot": "older"}, {"snapshot": "../x"}]
)
def test_extract_rejects_invalid_date_field_or_snapshot(warehouse, options):
    with pytest.raises(ValueError):
        extract_documents(warehouse, **options)


def test_filters_apply_to_unselected_fields(warehouse):
    df = extract_documents(
        warehouse, ["2"], include=["phrases"], exclude=["*.tag*", "*.ordre", "*.type"]
    ).rows
    assert df.schema.simpleString() == "struct<phrases:array<struct<texte:string>>>"
    assert df.collect() == [([("Sepsis.",)],)]
    assert fetch_patients(warehouse, "1", include="suivi").collect() == [(("suivi",),)]
    assert fetch_patients(warehouse, ["1"], exclude=[]).first().suivi.documents == [
        "twice"
    ]


def test_extract_logs_document_count(spark, warehouse, caplog):
    with caplog.at_level(logging.INFO, "chartsift"):
        extracts.patient_documents(spark, warehouse.folder, "1")
    assert "extracting 2 documents" in caplog.messages


def test_document_field_takes_precedence_over_storage_metadata(
    spark, warehouse, tmp_path
):
    target = Warehouse(spark, tmp_path)
    target.publish(warehouse.documents().withColumn("snapshot", lit("own")))
    row = extract_documents(target, "2", with_storage=True).rows.first()
    assert row.snapshot == "own" and "clinical_docs.parquet" in row.stored_in


def test_fetch_documents_can_limit_rows_to_id_count(warehouse):
    assert values(fetch_documents(warehouse, "twice"), "store_id") == [1, 2]
    assert fetch_documents(
        warehouse, "twice", include="ipp", limit_to_asked=True
    ).collect() == [("1",)]


def test_publish_overwrites_only_the_target_snapshot(spark, warehouse, tmp_path):
    target = Warehouse(spark, tmp_path / "new [1]")
    target.publish(warehouse.documents())
    target.publish(warehouse.documents(), "next")
    target.publish(warehouse.documents("next"), "next")
    assert to_multiset(target.documents()) == to_multiset(warehouse.documents())
    target.publish(target.documents().where("ipp = '1'"))
    assert to_multiset(target.documents()) == to_multiset(
        warehouse.documents().where("ipp = '1'")
    )
    assert to_multiset(target.documents("next")) == to_multiset(
        warehouse.documents("next")
    )


def test_text_export_write_modes(spark, warehouse, tmp_path):
    def export(mode):
        return to_multiset(
            extracts.export_note_texts(
                spark, warehouse.folder, tmp_path / "deep" / "down", mode
            )
        )

    expected = to_multiset([(1, "2023", "a b  c"), (2, "2024", "")])
    assert export("create") == expected
    with pytest.raises(AnalysisException):
        export("create")
    assert export("append") == expected + expected
    assert export("overwrite") == expected
    assert {
        file.parent.name
        for file in (tmp_path / "deep" / "down" / "notes").rglob("*.txt")
    } == {"2023", "2024"}
    with pytest.raises(ValueError):
        export("ignore")


def test_notes_with_invalid_dates_are_exported_to_undated_directory(spark, tmp_path):
    folder = made_up.write_warehouse(
        tmp_path, clinical_docs=made_up.numbered([note("1", "2023-02-30", texte="é")])
    )
    extracts.export_note_texts(spark, folder, tmp_path, "append")
    assert [
        file.read_text() for file in (tmp_path / "notes" / "undated").glob("*.txt")
    ] == ["1\té\n"]


def test_parse_documents_requires_one_complete_json_object(spark):
    malformed = [
        '{"id":"a"} x',
        '{"id":"a"}{"id":"b"}',
        '{"id":"a"},{"id":"b"}',
        '{"id":"a"}]',
        '[{"id":"a"}]',
        '{"id":"a"',
        '{"id":"a"},{"id":"end of payload"}] junk',
    ]
    malformed += [
        "{'id':'a'}",
        '{"id":"a","x":NaN}',
        '{"id":"a","phrases":[{}',
        "null",
        "3",
        '"a"',
        "",
        None,
    ]
    expected_statuses = {
        **dict.fromkeys(malformed, "unreadable"),
        **dict.fromkeys(["{}", '{"ID":"a"}', '{"id":null}'], "no_id"),
        **dict.fromkeys([' {"id":"007",\n"other":[1]} ', '{"id":""}'], "ok"),
    }
    parsed_df = parse_documents(
        spark.createDataFrame(
            [(payload,) for payload in expected_statuses], "payload string"
        )
    )
    assert dict(parsed_df.select("payload", "status").collect()) == expected_statuses
    assert values(parsed_df.where("document is not null"), "document.id") == ["", "007"]


def test_json_lines_ingestion_deduplicates_and_quarantines_invalid_records(
    spark, tmp_path
):
    source_dir = tmp_path / "lines"
    source_dir.mkdir()
    valid_json = json.dumps(note("007", "2023-01-01", "Anémie.", id="1"))
    (source_dir / "a.jsonl").write_text(
        f"{valid_json}\n\n{valid_json}\n{valid_json[:-1]}\n"
    )
    upkeep.ingest_json_lines(spark, str(source_dir), str(tmp_path))
    (source_dir / "b.jsonl").write_text('{"id":"2"}\n{}\n')
    documents, quarantine = upkeep.ingest_json_lines(
        spark, str(source_dir), str(tmp_path)
    )
    assert to_multiset(documents.select("id", "ipp", "phrases.texte")) == to_multiset(
        [("1", "007", ["Anémie."]), ("2", None, None)]
    )
    assert to_multiset(quarantine.select("payload", "status")) == to_multiset(
        [(valid_json[:-1], "unreadable"), ("{}", "no_id")]
    )


def test_change_feed_is_idempotent_and_handles_out_of_order_batches(
    spark, warehouse, tmp_path
):
    later_batch = [
        change(5, 1, op="delete"),
        change(6, 2, {"titre": "new"}),
        change(7, 9, {"titre": "added"}),
        change(8, 3, "{"),
    ]
    earlier_batch = [
        change(1, 1, {"titre": "stale"}),
        change(2, 2, op="delete"),
        change(3, 4, op="noop"),
    ]
    collection = upkeep.LiveCollection(spark, str(tmp_path))
    for batch in (later_batch, earlier_batch, later_batch):
        collection.start_from(warehouse.documents())
        collection.apply(made_up.table(spark, "doc_feed", batch))
        actual = collection.read().select("store_id", "ipp", "titre")
        assert to_multiset(actual) == to_multiset(
            [(2, None, "new"), (3, "1", None), (4, "1", None), (9, None, "added")]
        )
        assert collection.table.version == 1
        collection.table.compact()
    assert to_multiset(
        spark.read.parquet(collection.quarantine_path).select("seq", "status")
    ) == to_multiset([(8, "unreadable"), (3, "unknown_op")])


def test_quality_profile_writes_issues_per_document(spark, warehouse, tmp_path):
    upkeep.document_quality_profile(spark, warehouse.folder, tmp_path)
    issues = dict(
        spark.read.parquet(str(tmp_path / "faults"))
        .select("store_id", "faults")
        .collect()
    )
    assert issues == {
        1: ["repeated_id"],
        2: ["repeated_id"],
        3: ["bad_start"],
        4: ["no_type"],
    }
