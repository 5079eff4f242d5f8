"""Tests for file pruning and reader isolation in published snapshots. All documents are synthetic."""

import random

import pytest
from pyspark.sql.functions import expr, lit

from chartsift import (
    Audit,
    Warehouse,
    extract_documents,
    fetch_documents,
    fetch_patients,
    search,
)
from chartsift.operators.audit import FINDING_COLUMNS, select_candidate_notes
from chartsift.operators.documents import select_documents
from chartsift.period import AUDIT_YEAR, Period
from chartsift.plans.collection.patient_files import patient_files
from chartsift.plans.collection.promotion import promote, promote_snapshot
from chartsift.runtime import checkpoint
from chartsift.sources.versions import ConcurrentCommitError, VersionStore
from chartsift.streaming import running
from tests import made_up
from tests.helpers import to_multiset, collect_with_metric, session_settings, values
from tests.made_up import note, stay


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory):
    rng = random.Random(1)
    days = [f"{year}-06-05" for year in range(2012, 2024)] + [
        "1950-01-01",
        "9999-12-31",
        "inconnue",
    ]
    notes = [
        note(
            rng.choice([str(n % 100), "0", None]),
            rng.choice(days),
            "Anémie.",
            texte="t",
        )
        for n in range(3000)
    ]
    stays = [stay(str(n), "2023-06-01", "2023-06-09") for n in range(20)] + [
        stay("77", "1900-01-01", "2023-06-09")
    ]
    records = [
        {
            "ipp": str(n),
            "suivi": {"statut": "suivi", "documents": ["CR_5", "CR_5", "?"]},
        }
        for n in range(100)
    ]
    tables = {
        "clinical_docs": made_up.numbered(notes + stays),
        "keyword_codes": [("anémie", "D50")],
    }
    warehouse_dir = made_up.write_warehouse(
        tmp_path_factory.mktemp("plain"), patient_records=records, **tables
    )
    return Warehouse(spark, warehouse_dir)


@pytest.fixture(scope="module")
def published(spark, plain, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("published") / "a [1]")
    warehouse.publish(plain.documents())
    warehouse.publish_patients(plain.table("patient_records"))
    return warehouse


LOOKUPS = {
    "one patient": lambda warehouse: extract_documents(warehouse, "42").rows,
    "a table of patients": lambda warehouse: extract_documents(
        warehouse, warehouse.spark.sql("SELECT '7' ipp")
    ).rows,
    "one id": lambda warehouse: fetch_documents(warehouse, iter(["CR_1234"])),
    "a search": lambda warehouse: search(
        warehouse.documents(), "anémie", patients=["42"]
    ).hits,
}


@pytest.mark.parametrize("name", LOOKUPS)
def test_lookup_prunes_files_without_changing_results(plain, published, name):
    rows, files_scanned = collect_with_metric(LOOKUPS[name](published), "numFiles")
    assert rows and rows == to_multiset(LOOKUPS[name](plain))
    assert 0 < files_scanned <= len(published.documents().inputFiles()) / 10


def test_lookup_lists_only_matching_buckets(published):
    assert (
        len(fetch_patients(published, "42").inputFiles())
        == 1
        < len(published.table("patient_records").inputFiles())
    )
    assert (
        fetch_documents(published, "unknown").collect()
        == extract_documents(published, []).rows.collect()
        == []
    )


def test_id_lookup_finds_documents_with_or_without_patient(plain, published):
    documents = plain.documents().where("ipp IS NULL OR ipp = '3'")
    assert to_multiset(fetch_documents(published, documents)) == to_multiset(documents)


def test_stay_admitted_in_1900_scans_history_only_for_its_bucket(plain, published):
    rows, files_scanned = collect_with_metric(
        select_candidate_notes(published.documents(), AUDIT_YEAR),
        "numFiles",
        reading="phrases",
    )
    assert rows == to_multiset(select_candidate_notes(plain.documents(), AUDIT_YEAR))
    assert files_scanned <= len(published.documents().inputFiles()) / 5
    findings = [
        Audit(warehouse.documents(), plain.dictionary(), AUDIT_YEAR).findings()
        for warehouse in (plain, published)
    ]
    assert to_multiset(findings[0].select(*FINDING_COLUMNS)) == to_multiset(
        findings[1].select(*FINDING_COLUMNS)
    )


@pytest.mark.parametrize(
    "period",
    [
        Period(end="1960-01-01"),
        Period("2100-01-01"),
        Period("2015-06-05", "2016-06-04"),
    ],
)
def test_period_filter_handles_placeholder_years(plain, published, period):
    expected = values(select_documents(plain.documents(), period=period), "store_id")
    assert (
        expected
        and values(select_documents(published.documents(), period=period), "store_id")
        == expected
    )


def test_pruning_drops_no_rows_after_patient_ids_are_modified(plain, published):
    documents = published.documents()
    variants = (
        documents.withColumn("ipp", lit("42")),
        documents.fillna("42"),
        documents.replace("0", "42", "ipp"),
    )
    for modified_df in variants:
        assert (
            select_documents(modified_df, patients="42").count()
            == modified_df.where("ipp = '42'").count()
        )


def test_published_snapshot_can_be_streamed_and_checkpointed(
    plain, published, tmp_path
):
    expected = to_multiset(
        select_documents(plain.documents(), patients="0", period=AUDIT_YEAR)
    )
    assert expected == to_multiset(
        select_documents(
            checkpoint(published.documents()), patients="0", period=AUDIT_YEAR
        )
    )
    stream_df = select_documents(
        published.stream("clinical_docs"), patients="0", period=AUDIT_YEAR
    )
    rows = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: rows.extend(batch_df.collect())
    )
    with session_settings(plain.spark, {"spark.sql.streaming.stopTimeout": "10s"}):
        query = running.start(plain.spark, writer, str(tmp_path), None)
        terminated = query.awaitTermination(180)
        query.stop()
    assert terminated, "the stream did not catch up"
    assert expected and to_multiset(rows) == expected


@pytest.mark.parametrize("folder", ["plain", "a [1]"])
def test_stream_emits_each_row_once_regardless_of_directory_name(
    spark, tmp_path, folder
):
    spark.range(0, 30, 1, 3).write.parquet(str(tmp_path / folder / "numbers.parquet"))
    stream_df = Warehouse(spark, tmp_path / folder).stream("numbers")
    ids = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: ids.extend(values(batch_df, "id"))
    )
    assert running.start(spark, writer, str(tmp_path / "job"), None).awaitTermination(
        120
    )
    assert sorted(ids) == list(range(30))


def test_patient_file_is_identical_in_plain_and_published_warehouses(plain, published):
    rows = patient_files(published, "42").orderBy("position").collect()
    assert to_multiset(rows) == to_multiset(patient_files(plain, ["42"]))
    assert [(row.id, row.own, row.texte) for row in rows if row.cited] == [
        ("CR_5", False, None)
    ]
    assert [row.position for row in rows] == list(range(1, len(rows) + 1)) and len(
        rows
    ) > 3


@pytest.fixture
def live(spark, tmp_path):
    current_rows = made_up.numbered(
        note(ipp, "2023-01-01") for ipp in ("1", "1", "2", None, "3")
    )
    next_rows = [
        {**current_rows[0], "titre": "new"},
        {**current_rows[4], "ipp": None},
        {**current_rows[0], "store_id": 9},
    ]
    return Warehouse(
        spark,
        made_up.write_warehouse(
            tmp_path, clinical_docs=current_rows, clinical_docs_next=next_rows
        ),
    )


def test_promotion_is_atomic_idempotent_and_reversible(spark, live):
    first_version = live.publish(live.documents())
    original_df = live.documents()
    changes = promote_snapshot(spark, live.folder, output_dir=live.folder).select(
        "store_id", "change"
    )
    assert dict(changes.collect()) == {
        1: "replaced",
        2: "dropped",
        3: "kept",
        4: "kept",
        5: "replaced",
        9: "added",
    }
    assert values(original_df, "store_id") == [1, 2, 3, 4, 5]
    promoted_rows = to_multiset(live.documents())
    pinned = live.pinned()
    assert to_multiset(pinned.documents()) == promoted_rows
    assert promote(live).number == 3 and to_multiset(live.documents()) == promoted_rows
    live.restore(first_version.number)
    assert (
        to_multiset(live.documents()) == to_multiset(original_df)
        and to_multiset(pinned.documents()) == promoted_rows
    )


def test_interrupted_publish_preserves_previous_snapshot(live, monkeypatch):
    live.publish(live.documents())
    original_rows = to_multiset(live.documents())
    with pytest.raises(Exception, match="stopped"):
        live.publish(
            live.documents().withColumn(
                "titre", expr("IF(store_id = 5, raise_error('stopped'), titre)")
            )
        )
    monkeypatch.setattr(VersionStore, "commit", lambda *_, **__: None)
    promote(live)
    assert (
        to_multiset(live.documents()) == original_rows
        and len(live.versions().history()) == 1
    )


def test_concurrent_commit_from_same_base_version_is_rejected(live):
    version_store = live.versions()
    staged_version = version_store.prepare(live.documents("next"), are_documents=True)
    live.publish(live.documents())
    with pytest.raises(ConcurrentCommitError):
        version_store.commit(staged_version, after=None)
    assert live.documents().count() == 5
