"""Test the built-in corpus jobs and the pipeline on sample data and empty tables."""

import hashlib
import html
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chartsift.llm import jobs
from chartsift.llm.mixing import fit_mixture
from chartsift.llm.pii import SpanModel, detect_pii
from chartsift.llm.url_filter import BLOCK, UrlModel, classify_urls
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    read_rows,
    run_selected_concurrently,
)
from tests.llm import corpus, test_quality, test_substring_dedup

JOBS = {
    job.__name__: job
    for job in (
        jobs.shard_manifest,
        jobs.repeated_substrings,
        jobs.benchmark_overlap,
        jobs.near_duplicate_groups,
        jobs.deduplicated_lines,
        jobs.quality_verdicts,
        jobs.mixture_rates,
        jobs.archived_pages,
        corpus_pipeline.run,
        jobs.filter_interactions,
        jobs.page_texts,
        jobs.training_triplets,
        jobs.url_verdicts,
    )
}


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_selected_concurrently(
        request, lambda name: JOBS[name](spark, sample_dir).toArrow()
    )


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_overlap",
        "near_duplicate_groups",
        "archived_pages",
        "filter_interactions",
        "training_triplets",
    ],
)
def test_jobs_match_reference_sql(sample_results, sample_dir, name):
    assert assert_matches_sql(sample_results[name].result(), sample_dir, name)


@pytest.mark.parametrize("name", ["page_texts"])
def test_extracts_article_text_from_sample_pages(sample_results, sample_dir, name):
    expected = []
    for page in read_rows(sample_dir, jobs.PAGES):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(words)
            for block in blocks
            if (words := html.unescape(block).split())
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(sample_results[name].result().to_pylist()) == to_multiset(
        expected
    )


@pytest.mark.parametrize("name", ["url_verdicts"])
def test_url_verdicts_use_longest_matching_rule_with_model_fallback(
    sample_results, sample_dir, name
):
    verdicts = {
        row["page_id"]: row for row in sample_results[name].result().to_pylist()
    }
    predictions = []
    for page in read_rows(sample_dir, jobs.PAGES):
        row, (host, path) = (
            verdicts.pop(page["page_id"]),
            re.search("://([^/?#]*)([^?#]*)", page["url"]).groups(),
        )
        host = host.lower()
        matching_rules = [
            rule
            for rule in jobs.URL_RULES
            if re.match(rf"([^/]*\.)?{re.escape(rule.name)}", host + path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        assert (row["host"], row["path"], row["rule"]) == (
            host,
            path,
            rule and rule.name,
        )
        if rule:
            assert row["verdict"] == rule.verdict
        else:
            predictions.append((row["block_probability"], row["verdict"] == BLOCK))
    blocked = [is_blocked for _, is_blocked in sorted(predictions)]
    assert (
        not verdicts
        and blocked == sorted(blocked)
        and 0 < sum(blocked) < len(blocked) / 2
    )


@pytest.mark.parametrize("name", ["shard_manifest"])
def test_manifest_records_sizes_and_checksums_and_moves_rows_only_to_new_shard(
    sample_results, sample_dir, name
):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(sample_dir, jobs.DOCUMENTS)
    }
    manifest = sample_results[name].result().to_pylist()
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"]) for row in manifest
    } == expected
    assert {row["shard"] for row in manifest} == set(range(jobs.NUM_SHARDS))
    assert {
        row["grown_shard"] for row in manifest if row["grown_shard"] != row["shard"]
    } == {jobs.NUM_SHARDS}


@pytest.mark.parametrize("name", ["repeated_substrings"])
def test_deduplicated_text_digests_match_brute_force(sample_results, sample_dir, name):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, jobs.DOCUMENTS)
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (_, text), (doc_id, spans, deduped) in zip(
            rows, test_substring_dedup.brute_force(rows, 200)
        )
    ]
    assert to_multiset(sample_results[name].result().to_pylist()) == to_multiset(
        expected
    )


@pytest.mark.parametrize("name", ["quality_verdicts"])
def test_standard_quality_policy_matches_labels(sample_results, sample_dir, name):
    verdicts = {row["doc_id"]: row for row in sample_results[name].result().to_pylist()}
    for document in read_rows(sample_dir, jobs.DOCUMENTS):
        metrics = num_words, *_, num_repeated = test_quality.brute_force(
            document["text"]
        )
        base_failed = num_words < 20 or 100 * num_repeated > 30 * num_words
        assert tuple(verdicts[document["doc_id"]].values())[1:7] == (
            *metrics,
            base_failed,
        )
    for label in read_rows(sample_dir, jobs.LABELS):
        verdict = verdicts[label["doc_id"]]
        assert verdict["kept"] == (label["quality"] == 1 and not verdict["base_failed"])


@pytest.mark.parametrize("name", ["run"])
def test_pipeline_filters_deduplicates_and_rebalances_documents(
    sample_results, spark, sample_dir, name
):
    output_rows = sample_results[name].result().to_pylist()
    low_quality_ids = {
        row["doc_id"]
        for row in read_rows(sample_dir, jobs.LABELS)
        if row["quality"] == 0
    }
    contaminated_ids = {
        row.doc_id
        for row in jobs.benchmark_overlap(spark, sample_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        low_quality_ids
        and contaminated_ids
        and not {row["doc_id"] for row in output_rows}
        & (low_quality_ids | contaminated_ids)
    )
    assert (
        len({row["text"] for row in output_rows})
        == len({(row["shard"], row["slot"]) for row in output_rows})
        == len(output_rows)
        > 300
    )
    token_counts = Counter(
        row["lang"] for row in output_rows for _ in row["text"].split()
    )
    shares = {
        lang: count / token_counts.total() for lang, count in token_counts.items()
    }
    assert shares == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=0.06)


def test_pipeline_resumes_from_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    def patch_filter_stages(*conditions):
        stages = [
            lambda spark, docs, sf_dir, condition=condition: docs.where(condition)
            for condition in conditions
        ]
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(("first", "second", "third"), stages))
        )

    failing_condition = "IF(doc_id > 500, raise_error('stopped'), true)"
    patch_filter_stages("doc_id % 2 = 0", failing_condition, "doc_id % 5 = 0")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))

    patch_filter_stages(failing_condition, "doc_id % 3 = 0", "doc_id % 5 = 0")
    with pytest.raises(FileExistsError, match="earlier run"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    expected = to_multiset(
        row for row in read_rows(sample_dir, jobs.DOCUMENTS) if row["doc_id"] % 30 == 0
    )
    assert (
        to_multiset(corpus_pipeline.run(spark, sample_dir, str(tmp_path), resume=True))
        == expected
    )

    patch_filter_stages(failing_condition, failing_condition, failing_condition)
    assert (
        to_multiset(corpus_pipeline.run(spark, sample_dir, str(tmp_path), resume=True))
        == expected
    )


@pytest.fixture(scope="module")
def empty_results(request, spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in (
        jobs.DOCUMENTS,
        jobs.BENCHMARK,
        jobs.LABELS,
        jobs.PAGES,
        jobs.EMBEDDINGS,
    ):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            data_dir / f"{table}.parquet",
        )
    return run_selected_concurrently(
        request, lambda name: JOBS[name](spark, str(data_dir)).collect()
    )


@pytest.mark.parametrize("name", JOBS)
def test_jobs_return_no_rows_for_empty_tables(empty_results, name):
    assert empty_results[name].result() == []


def test_row_level_filters_handle_empty_tables(spark):
    empty_df = corpus.table(spark, [], ("doc_id", "text", "url"))
    assert detect_pii(empty_df, SpanModel("0D", {})).collect() == []
    assert classify_urls(empty_df, UrlModel(0.0)).collect() == []


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(12)
    texts = [
        *(corpus.prose(rng, num_words) for num_words in (40, 50, 60, 70, 100_000)),
        None,
        "",
        " ",
    ]
    return corpus.with_duplicate_and_null_ids(corpus.numbered(texts))


@pytest.fixture(scope="module")
def stage_results(request, spark, sample_dir, odd_rows):
    stages = dict(corpus_pipeline.STAGES)
    documents = corpus.table(spark, odd_rows)
    return run_selected_concurrently(
        request,
        lambda name: corpus.collect_and_check_passthrough(
            stages[name](spark, documents, sample_dir)
        ),
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_case_rows_as_documented(
    spark, sample_dir, stage_results, odd_rows, name
):
    output_rows = stage_results[name].result()
    actual = Counter((row["doc_id"], row["text"]) for row in output_rows)
    non_blank_rows = Counter(row for row in odd_rows if (row[1] or "").strip())
    added_columns = ["shard", "slot"] if name == "sharding" else []
    assert list(output_rows[0]) == [
        "doc_id",
        "text",
        *corpus.CONFLICTING_COLUMNS,
        *added_columns,
    ]
    if name == "mixing":
        documents = corpus.table(spark, odd_rows)
        model = jobs.domain_model(spark, sample_dir)
        rate_rows = (
            fit_mixture(
                documents, model, jobs.DOMAIN_WEIGHTS, budget=None, max_rate=1.0
            )
            .rates()
            .collect()
        )
        assert Counter((row.doc_id, row.text) for row in rate_rows) == Counter(odd_rows)
        assert (
            actual
            and actual
            == Counter((row.doc_id, row.text) for row in rate_rows if row.copies)
            <= non_blank_rows
        )
    else:
        expected = {
            "quality_rules": non_blank_rows,
            "near_duplicates": Counter(odd_rows[:-3]),
        }
        assert actual == expected.get(name, Counter(odd_rows))
