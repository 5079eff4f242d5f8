"""Predefined corpus jobs. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from chartsift.llm import quality
from chartsift.llm.archive import Archive, list_pages
from chartsift.llm.decontamination import find_contamination
from chartsift.llm.filter_audit import (
    DUPLICATE_FILTER,
    TEXT_FILTERS,
    audit_filters,
    evaluate_filters,
)
from chartsift.llm.frames import bounded_sample
from chartsift.llm.hard_negatives import mine_hard_negatives
from chartsift.llm.html_extraction import extract_main_text
from chartsift.llm.jaccard_join import group_near_duplicates
from chartsift.llm.line_dedup import remove_repeated_chunks
from chartsift.llm.mixing import fit_mixture, train_domain_model
from chartsift.llm.models import HashedClassifier
from chartsift.llm.sharding import assign_shards, shard_for_key
from chartsift.llm.substring_dedup import remove_repeated_substrings
from chartsift.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    load_seed_urls,
    train_url_model,
)
from chartsift.llm.warc import read_warc, write_warc
from chartsift.operators.shaping import spread
from chartsift.runtime import resolve_output_dir
from chartsift.sources.files import store
from chartsift.sources.warehouse import Warehouse

DOCUMENTS = "documents"
BENCHMARK = "benchmark"
LABELS = "labels"
PAGES = "pages"
EMBEDDINGS = "embeddings"

NUM_SHARDS = 40
ANCHOR_INTERVAL = 50
DOMAIN_WEIGHTS = {"en": 0.45, "fr": 0.2, "de": 0.2, "es": 0.15}
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``text`` of every document."""
    return spread(
        Warehouse(spark, data_dir).table(DOCUMENTS).select("doc_id", "text"), "doc_id"
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its assignment if one more shard were added."""
    content_expr = "binary(coalesce(text, ''))"
    records = Warehouse(spark, data_dir).table(DOCUMENTS)
    records = records.selectExpr(
        "doc_id",
        f"length({content_expr}) + 16L AS size",
        f"crc32({content_expr}) AS text_crc32",
    )
    sharded = assign_shards(records.withColumn("law", lit("key")), shards)
    return sharded.withColumn("grown_shard", shard_for_key(col("doc_id"), shards + 1))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 200-byte substrings, with a hash of the remainder."""
    cleaned = remove_repeated_substrings(read_texts(spark, data_dir))
    removed_bytes_expr = (
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return cleaned.selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes_expr} AS n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words and items, and whether it is contaminated."""
    contamination = find_contamination(
        read_texts(spark, data_dir), Warehouse(spark, data_dir).table(BENCHMARK)
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[UrlRule] | DataFrame = URL_RULES,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Classify each page's URL using ``rules``, falling back to a model trained on ``labelled`` or the seed URLs."""
    model = train_url_model(load_seed_urls(spark) if labelled is None else labelled)
    classified = classify_urls(Warehouse(spark, data_dir).table(PAGES), model, rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 75 percent Jaccard similarity over five-word shingles."""
    grouped = group_near_duplicates(read_texts(spark, data_dir))
    return grouped.select("doc_id", "n_shingles", "component_id", "group_size")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that appear earlier in the corpus."""
    return remove_repeated_chunks(read_texts(spark, data_dir)).drop("text")


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the standard quality policy, writing the rule results to ``ledger`` and the rule ablation to ``ablation``."""
    output_path = resolve_output_dir(spark, "quality", output_dir)
    evaluated = quality.apply_policy(
        quality.write_rule_results(read_texts(spark, data_dir), f"{output_path}/ledger")
    )
    store(quality.ablate_rules(evaluated), f"{output_path}/ablation")
    base_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (quality.MINIMAL.failures() != 0).alias("base_failed")
    return evaluated.select(
        "doc_id", *base_metrics, base_failed, "kept", "failed_rules", "policy"
    )


def domain_model(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = DOMAIN_WEIGHTS,
    domain: str = "lang",
    max_examples: int = 4_000,
) -> HashedClassifier:
    """Train a classifier for the ``domain`` column on up to ``max_examples`` documents labelled good and non-toxic."""
    warehouse = Warehouse(spark, data_dir)
    sampled_ids = bounded_sample(
        warehouse.table(LABELS).where("quality = 1 AND toxic = 0").select("doc_id"),
        max_examples,
    )
    examples = warehouse.table(DOCUMENTS).join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )
    return train_domain_model(
        examples, list(weights), max_examples=max_examples, label=domain
    )


def mixture_rates(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = DOMAIN_WEIGHTS,
    domain: str = "lang",
    output_dir: str | None = None,
) -> DataFrame:
    """Compute per-document sampling rates that match the target weights while preserving the corpus size.

    The target and expected token counts for each domain are written to ``totals``.
    """
    mixture = fit_mixture(
        read_texts(spark, data_dir),
        domain_model(spark, data_dir, weights, domain),
        weights,
    )
    store(
        mixture.totals(), f"{resolve_output_dir(spark, 'mixture', output_dir)}/totals"
    )
    membership_cols = [col("memberships")[name].alias(f"p_{name}") for name in weights]
    return mixture.rates().select(
        "doc_id", "n_tokens", *membership_cols, "rate", "copies"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store pages in a content-addressed archive, export the restored records as WARC files, and list their pages."""
    output_path = resolve_output_dir(spark, "web", output_dir)
    pages = Warehouse(spark, data_dir).table(PAGES)
    archive = Archive(spark, f"{output_path}/archive")
    archive.store_pages(pages, datetime.now(UTC))
    write_warc(archive.records(), f"{output_path}/warc")
    exported_pages = list_pages(read_warc(spark, f"{output_path}/warc"))
    key_type = pages.schema["page_id"].dataType
    return exported_pages.withColumns(
        {name: col(name).cast(key_type) for name in ("page_id", "refers_to")}
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what five filters remove in every ordering and how many labelled documents are dropped.

    Filters A to E remove short, repetitive, uppercase-heavy, symbol-containing and duplicate texts, respectively.
    """
    warehouse = Warehouse(spark, data_dir)
    filter_aliases = dict(zip([*TEXT_FILTERS, DUPLICATE_FILTER], "ABCDE"))
    filter_results = evaluate_filters(
        spread(warehouse.table(DOCUMENTS).select("doc_id", "source", "text"), "doc_id")
    )
    label_aggs = expr("bool_or(quality = 1) AS good_lost"), expr(
        "bool_or(toxic = 1) AS toxic_lost"
    )
    labels = warehouse.table(LABELS).groupBy("doc_id").agg(*label_aggs)
    labelled = filter_results.withColumnsRenamed(filter_aliases).join(
        labels.hint("shuffle_hash"), "doc_id", "left"
    )
    audit = audit_filters(
        labelled,
        list(filter_aliases.values()),
        part="source",
        tallies=["good_lost", "toxic_lost"],
    )
    return audit.steps(separator="")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, along with its character count."""
    extracted = extract_main_text(
        spread(Warehouse(spark, data_dir).table(PAGES), "page_id")
    )
    return extracted.selectExpr(
        "page_id", "url", "main_text AS text", "bigint(length(main_text)) AS n_chars"
    )


def mine_triplets(
    embeddings: DataFrame, anchor_every: int = ANCHOR_INTERVAL
) -> DataFrame:
    """Mine hard negatives from all rows, using rows whose ID is divisible by ``anchor_every`` as anchors."""
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_every == 0).triplets


def training_triplets(
    spark: SparkSession, data_dir: str, anchor_every: int = ANCHOR_INTERVAL
) -> DataFrame:
    """Build triplets from each anchor's five nearest same-label rows, with three hard negatives per positive."""
    return mine_triplets(Warehouse(spark, data_dir).table(EMBEDDINGS), anchor_every)
