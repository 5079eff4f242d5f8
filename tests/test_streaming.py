"""Tests that streaming results match batch results regardless of arrival order, restarts and batch replays."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from chartsift import Audit, Warehouse
from chartsift.operators.stays import note_cell
from chartsift.period import AUDIT_YEAR
from chartsift.sources import sorted_log
from chartsift.sources.sorted_log import SortedLog
from chartsift.streaming import documents, feed, running
from tests import made_up
from tests.helpers import (
    assert_matches_sql,
    collect_with_metric,
    read_rows,
    run_sql,
    values,
)

STREAMS = {
    documents.stream_missing_code_audit: "clinical_docs",
    documents.stream_weekly_mentions: "clinical_docs",
    feed.stream_keyword_hits: "doc_feed",
    feed.stream_stay_state: "doc_feed",
    feed.stream_feed_health: "doc_feed",
}


def inject_failure_before_commit(monkeypatch):
    """Make a stream fail after writing a micro-batch but before committing it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError

        return original_foreach_batch(writer, write_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, messy_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(running, "BATCHES_PER_COMPACTION", 2)
    monkeypatch.setattr(sorted_log, "RUNS_PER_MERGE", 2)
    source_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    landing_dir = source_dir / f"{STREAMS[job]}.parquet"
    landing_dir.mkdir(parents=True)
    pq.write_table(
        made_up.as_arrow("keyword_codes", made_up.DICTIONARY),
        source_dir / "keyword_codes.parquet",
    )
    rows = read_rows(messy_dir, STREAMS[job])
    random.Random(4).shuffle(rows)

    for batch_index in range(3):
        pq.write_table(
            made_up.as_arrow(STREAMS[job], rows[batch_index::3]),
            landing_dir / f"{batch_index}.parquet",
        )
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                inject_failure_before_commit(patch)
                job(spark, str(source_dir), output_dir=output_dir)
        result = job(spark, str(source_dir), output_dir=output_dir)

    assert_matches_sql(result, messy_dir, job.__name__)
    if job is feed.stream_keyword_hits:
        invalid_seqs = sorted(
            row[0]
            for row in run_sql(messy_dir, "ingest_document_json")[1]
            if row[2] != "ok"
        )
        assert (
            values(spark.read.parquet(str(output_dir / "quarantine")), "seq")
            == invalid_seqs
        )
    assert all(spark.conf.get(key, None) is None for key in running.STATE_SETTINGS)


def test_splits_patient_key_that_becomes_skewed_after_first_batch(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "clinical_docs.parquet"
    original_split = documents.split_busy_patients
    key_counts = []
    landing_dir.mkdir()
    pq.write_table(
        made_up.as_arrow("keyword_codes", [("anémie", "D50")]),
        tmp_path / "keyword_codes.parquet",
    )
    notes = [made_up.note("0", "2023-01-02", "Anémie.")] * 400
    rows = made_up.numbered([made_up.stay("0", "2023-01-01", "2023-01-09"), *notes])

    def split_spy(*args):
        stays, hits = original_split(*args)
        key_counts.append(Counter(values(hits, "patient_ipp")))
        return stays, hits

    monkeypatch.setattr(documents, "split_busy_patients", split_spy)
    warehouse = Warehouse(spark, tmp_path)
    output_dir = str(tmp_path / "output")
    for batch_index, batch in enumerate([rows[:2], rows[2:]]):
        pq.write_table(
            made_up.as_arrow("clinical_docs", batch),
            landing_dir / f"{batch_index}.parquet",
        )
        audit = Audit(
            warehouse.stream("clinical_docs"), warehouse.dictionary(), AUDIT_YEAR
        )
        documents.start_audit(audit, output_dir, hits_per_task=50).awaitTermination()
    assert [len(counts) for counts in key_counts] == [1, 8] and max(
        key_counts[1].values()
    ) < 80
    assert values(
        documents.findings_table(spark, output_dir).read(), "doc_store_id"
    ) == list(range(2, 402))


@pytest.mark.parametrize(
    ("patients", "months", "touched"), [(100_000, 2, 5), (10_000, 20, 3000)]
)
def test_rows_scanned_per_batch_stay_bounded_when_history_grows_tenfold(
    spark, tmp_path, patients, months, touched
):
    def make_hits(num_patients, num_months):
        day_expr = (
            f"date_sub(DATE '2023-06-01', int(id DIV {num_patients}) * 32) AS doc_day"
        )
        df = spark.range(num_patients * num_months).selectExpr(
            f"string(id % {num_patients}) AS patient_ipp", day_expr
        )
        return df.withColumn("cell", note_cell())

    def count_scanned_rows(name, history_df):
        (log := SortedLog(spark, str(tmp_path / name), "cell")).append(history_df, 0)
        rows, rows_scanned = collect_with_metric(
            log.near(make_hits(touched, 1)), "numOutputRows", reading="cell"
        )
        assert rows.keys() >= set(make_hits(touched, 1).collect())
        return rows_scanned

    assert count_scanned_rows(
        "long", make_hits(patients, months)
    ) <= 1.3 * count_scanned_rows("short", make_hits(10_000, 2))


def test_runs_are_merged_in_tiers_and_batch_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sorted_log, "RUNS_PER_MERGE", 2)
    log = SortedLog(spark, str(tmp_path), "id")
    for batch_id in (0, 0, 1, 1, 2, 3, 3, 4, 5):
        log.append(spark.range(batch_id, 2 * batch_id), batch_id)
    assert values(log.read(), "id") == sorted(
        n for batch_id in range(6) for n in range(batch_id, 2 * batch_id)
    )
    assert sorted(
        {path.split("/")[-2].split("-")[2] for path in log.read().inputFiles()}
    ) == ["2", "4"]
    with pytest.raises(ValueError, match="lacks batch 6"):
        log.append(spark.range(1), 7)
