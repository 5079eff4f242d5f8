"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from chartsift import Audit, Dictionary, Warehouse, search
from chartsift.cli import get_builtin_jobs
from chartsift.operators import shaping
from chartsift.period import AUDIT_YEAR
from chartsift.plans.collection import extracts
from chartsift.plans.stays import records
from tests import made_up
from tests.helpers import get_query_plan, run_selected_concurrently, session_settings


@pytest.fixture
def warehouse(spark, sample_dir, monkeypatch):
    """Return the sample warehouse, with queries planned as if the data were large enough to use every core."""
    monkeypatch.setattr(shaping, "_SMALLEST_SPLIT_BYTES", 0)
    return Warehouse(spark, sample_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = made_up.write_warehouse(tmp_path_factory.mktemp("empty"))
    jobs = get_builtin_jobs()

    def run_job(name):
        result_df = jobs[name](spark, data_dir)
        return result_df, result_df.collect()

    return run_selected_concurrently(request, run_job)


def count_plan_nodes(plan, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}", plan, re.MULTILINE))


def get_shuffle_keys(plan):
    return {
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    }


def test_search_tokenizes_sentences_once_without_shuffling_them(warehouse):
    plan = get_query_plan(
        search(warehouse.documents(), warehouse.table("keyword_codes")).hits
    )
    assert len(re.findall(r"regexp_extract_all\(lower\(coalesce\(sentence", plan)) == 1
    assert get_shuffle_keys(plan) == {"keyword"}


def test_audit_prunes_scans_and_avoids_python_udfs(warehouse):
    findings_df = Audit(
        warehouse.documents(), warehouse.dictionary(), AUDIT_YEAR
    ).findings()
    plan = get_query_plan(findings_df.select("stay_store_id", "keyword", "sentence"))
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    for pushed_filter in (
        "EqualTo(source,CR)",
        "GreaterThanOrEqual(dateDebut,2022-",
        "LessThan(dateDebut,2023-12-32)",
    ):
        assert pushed_filter in plan
    assert (
        "EqualTo(source,PMSI)" in plan
        and "GreaterThanOrEqual(dateFin,2023-01-01)" in plan
    )
    assert re.findall(r"phrases:array<struct<([^>]*)", plan) == ["texte:string"]


def test_audit_plan_does_not_grow_with_dictionary_size(spark, warehouse):
    def count_scans_and_joins(num_keywords):
        dictionary = Dictionary(
            spark.range(num_keywords).selectExpr(
                "'mot' || id AS keyword", "'D' || id AS codes"
            )
        )
        plan = get_query_plan(
            Audit(warehouse.documents(), dictionary, AUDIT_YEAR).findings()
        )
        return count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, r"\w+Join")

    assert count_scans_and_joins(5) == count_scans_and_joins(50_000)


def test_audit_does_not_broadcast_tables_over_size_limit(warehouse, nothing_fits):
    plan = get_query_plan(
        Audit(warehouse.documents(), warehouse.dictionary(), AUDIT_YEAR).evidence()
    )
    assert "Broadcast" not in plan
    assert "patient_ipp, _lookback, _slice" in get_shuffle_keys(plan)
    assert not get_shuffle_keys(plan) & {"ipp", "patient_ipp"}


def test_skew_join_splits_single_patient_day_across_tasks(spark, tmp_path):
    # All notes belong to one synthetic patient and share the same date.
    notes = [made_up.note("0", "2023-01-02", f"Anémie {n}.") for n in range(5000)]
    documents = made_up.numbered(
        [made_up.stay("0", "2023-01-01", "2023-01-09"), *notes]
    )
    warehouse = Warehouse(
        spark,
        made_up.write_warehouse(
            tmp_path, clinical_docs=documents, keyword_codes=[("anémie", "D")]
        ),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "5k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, skew_join_conf):
        findings_df = (
            Audit(warehouse.documents(), warehouse.dictionary(), AUDIT_YEAR)
            .findings()
            .select("sentence")
        )
        assert len(set(findings_df.collect())) == 5000
        assert "SortMergeJoin(skew=true)" in get_query_plan(findings_df)


@pytest.mark.parametrize("job", [records.flatten_stays, records.eligible_stays])
def test_stays_are_flattened_without_shuffling_or_reading_text(spark, sample_dir, job):
    plan = get_query_plan(job(spark, sample_dir))
    assert count_plan_nodes(plan, "Exchange") == 0 and "texte" not in plan


def test_excluded_fields_are_pruned_from_scans(spark, sample_dir):
    assert "tagAvec" not in get_query_plan(
        extracts.project_document_fields(spark, sample_dir)
    )
    assert "ecartsExamen" not in get_query_plan(
        extracts.patients_by_id(spark, sample_dir)
    )


@pytest.mark.parametrize("name", get_builtin_jobs())
def test_every_job_handles_empty_tables_and_has_no_cross_join(on_empty_tables, name):
    result_df, rows = on_empty_tables[name].result()
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_query_plan(result_df)
    )
    assert len(rows) == {"tag_filter_impact": 8, "compare_tables": 2}.get(name, 0)
