"""Find the sentences that mention a keyword."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    length,
    row_number,
)

from chartsift.functions.query_syntax import has_word, keyword_rejection_reason
from chartsift.functions.tags import NOT_HYPOTHETICAL, NOT_NEGATED
from chartsift.functions.text import highlight, words
from chartsift.operators.documents import ValueList, as_list, select_documents
from chartsift.operators.joins import fits_broadcast, join_lookup
from chartsift.operators.matching import match_keywords, select_plain_keywords
from chartsift.operators.ranking import top_n_per_group, number_rows
from chartsift.operators.rules import match_queries, parse_queries
from chartsift.operators.sentences import explode_sentences, searchable_sentences
from chartsift.operators.shaping import with_columns_no_inline
from chartsift.operators.synonym_lattice import match_synonym_lattice
from chartsift.period import Period
from chartsift.runtime import checkpoint, resolve_output_dir
from chartsift.schemas import NOTE_SOURCE, TUMOUR_FORM_SOURCE, require_columns
from chartsift.sources.files import store
from chartsift.sources.warehouse import (
    COHORTS,
    CURRENT,
    DICTIONARY,
    REQUESTS,
    Warehouse,
)

HIT_COLUMNS = (
    "keyword",
    "store_id",
    "offset",
    "id",
    "patient_ipp",
    "source",
    "dateDebut",
    "titre",
    "service",
    "providerOrganisation",
    "type",
    "sousType",
    "sentence",
    "sentence_order",
    "tagSans",
)
BRIEF_COLUMNS = ("keyword", "store_id", "offset", "id", "patient_ipp", "sentence")

DEFAULT_DOCUMENT_LIMIT = 1_000_000


@dataclass(frozen=True)
class SearchResult:
    """``hits`` has one row per keyword and matching sentence; ``set_aside`` has rejected keywords with a ``reason``."""

    hits: DataFrame
    set_aside: DataFrame


def search(
    documents: DataFrame,
    keywords: str | Iterable[str] | DataFrame,
    *,
    patients: ValueList | None = None,
    patient_range: tuple[str | None, str | None] | None = None,
    sources: str | Iterable[str] = NOTE_SOURCE,
    types: str | Iterable[str] | None = None,
    ids: ValueList | None = None,
    period: Period | None = None,
    tags_with: Iterable[str] = (),
    tags_free_of: Iterable[str] = (),
    search_syntax: bool = False,
    synonyms: DataFrame | None = None,
    max_documents: int | None = None,
) -> SearchResult:
    """Filter documents with ``select_documents`` and search them for all keywords at once.

    The keyword and all tag filters must match the same sentence. An empty ``ids`` list disables
    the id filter. Keywords with search operators are rejected unless ``search_syntax`` is enabled.
    Plain keywords containing a ``term`` are expanded with that term's ``synonyms``.
    ``max_documents`` limits hits to the first N documents per keyword, ordered by ``store_id``.
    """
    if not isinstance(keywords, DataFrame):
        keywords = documents.sparkSession.createDataFrame(
            [(text,) for text in as_list(keywords)], "keyword string"
        )
    require_columns(keywords, ["keyword"], "the keywords")
    keywords = keywords.select("keyword")
    filtered_docs = select_documents(
        documents,
        sources=sources,
        types=types,
        ids=ids if isinstance(ids, DataFrame) else as_list(ids) or None,
        patients=patients,
        patient_range=patient_range,
        period=period,
    )
    sentences = searchable_sentences(filtered_docs, tags_with, tags_free_of)
    hits = (
        match_keywords(sentences, keywords)
        if synonyms is None
        else match_synonym_lattice(sentences, keywords, synonyms)
    )
    hits = hits.selectExpr(*HIT_COLUMNS)
    rejected_keywords = keywords.withColumn(
        "reason", keyword_rejection_reason("keyword")
    )
    if search_syntax:
        queries = parse_queries(keywords.where(has_word("keyword")))
        hits = hits.union(match_queries(sentences, queries).selectExpr(*HIT_COLUMNS))
        rejected_keywords = rejected_keywords.where("reason != 'syntax'").union(
            queries.select("keyword", "reason")
        )
    if max_documents:
        hits = limit_documents(hits, max_documents).drop("total_documents")
    return SearchResult(hits, rejected_keywords.where("reason IS NOT NULL"))


def search_snapshot(
    warehouse: Warehouse,
    keywords: str | Iterable[str] | DataFrame | None = None,
    snapshot: str = CURRENT,
    **filters: Any,
) -> SearchResult:
    """Run ``search`` on a warehouse snapshot, using the warehouse dictionary's keywords by default."""
    return search(
        warehouse.documents(snapshot),
        warehouse.table(DICTIONARY) if keywords is None else keywords,
        **filters,
    )


def limit_sentences(hits: DataFrame, per_document: int) -> DataFrame:
    """Keep the first ``per_document`` hits per keyword and document, with ``hit_rank`` and total ``document_hits``."""
    rank_window = Window.partitionBy("keyword", "store_id").orderBy("offset")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = hits.withColumns(
        {
            "hit_rank": row_number().over(rank_window),
            "document_hits": count("*").over(full_window),
        }
    )
    return ranked.where(col("hit_rank") <= per_document)


def limit_hits(hits: DataFrame, per_keyword: int) -> DataFrame:
    """Keep each keyword's first ``per_keyword`` hits in document and sentence order, adding ``hit_rank``."""
    return top_n_per_group(
        hits, ["keyword"], ["store_id", "offset"], per_keyword, "hit_rank"
    )


def limit_documents(
    hits: DataFrame,
    limit: int = DEFAULT_DOCUMENT_LIMIT,
    broadcast_keywords: bool | None = None,
) -> DataFrame:
    """Keep all hits in each keyword's first ``limit`` documents, adding ``total_documents``. Zero means no limit.

    The cutoff is computed from ids only and then applied to the sentence rows as a filter.
    """
    hits = checkpoint(hits)
    documents = hits.select("keyword", "store_id").distinct()
    top_documents = (
        top_n_per_group(documents, ["keyword"], ["store_id"], limit, "rank")
        if limit
        else documents
    )
    totals = documents.groupBy("keyword").agg(count("*").alias("total_documents"))
    cutoffs = totals.join(
        top_documents.groupBy("keyword").agg(F.max("store_id").alias("_last")),
        "keyword",
    )
    joined = join_lookup(
        hits,
        cutoffs,
        "keyword",
        "inner",
        spread_by="store_id",
        small=broadcast_keywords,
    )
    return joined.where(col("store_id") <= col("_last")).select(
        *hits.columns, "total_documents"
    )


def search_sentences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all note sentences matching a plain dictionary keyword, and write rejected keywords to ``set_aside``."""
    result = search_snapshot(Warehouse(spark, data_dir))
    store(
        result.set_aside, f"{resolve_output_dir(spark, 'search', output_dir)}/set_aside"
    )
    return result.hits


def search_by_patients(
    spark: SparkSession,
    data_dir: str,
    cohort: str = "aulne",
    id_range: tuple[str | None, str | None] = ("200000000", "399999999"),
) -> DataFrame:
    """Return hits for patients who are in ``cohort`` or whose id is within ``id_range``."""
    warehouse = Warehouse(spark, data_dir)
    members = warehouse.table(COHORTS).where(col("cohort") == cohort)
    return search_snapshot(
        warehouse, patients=members, patient_range=id_range
    ).hits.select(*BRIEF_COLUMNS)


def search_by_source_and_type(
    spark: SparkSession,
    data_dir: str,
    sources: Iterable[str] = (NOTE_SOURCE, TUMOUR_FORM_SOURCE),
    types: Iterable[str] = ("CR d'imagerie", "Lettre de liaison", "Fiche initiale"),
) -> DataFrame:
    """Return hits in documents of the given sources and types, which need not be notes."""
    result = search_snapshot(Warehouse(spark, data_dir), sources=sources, types=types)
    return result.hits.select(*BRIEF_COLUMNS, "source", "type")


def search_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits in the notes listed in the document requests table."""
    warehouse = Warehouse(spark, data_dir)
    return search_snapshot(warehouse, ids=warehouse.table(REQUESTS)).hits.select(
        *BRIEF_COLUMNS
    )


def search_by_tags(
    spark: SparkSession,
    data_dir: str,
    tags_with: Iterable[str] = ("AVEC_ATCD", "AVEC_FAMILIAL"),
    tags_free_of: Iterable[str] = (NOT_NEGATED, NOT_HYPOTHETICAL),
) -> DataFrame:
    """Return hits filtered by context tags; by default, family history that is neither negated nor hypothetical."""
    result = search_snapshot(
        Warehouse(spark, data_dir), tags_with=tags_with, tags_free_of=tags_free_of
    )
    return result.hits.select(*BRIEF_COLUMNS)


def count_keyword_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching documents, sentences and patients per plain keyword, with zeros for unmatched keywords."""
    warehouse = Warehouse(spark, data_dir)
    keywords = warehouse.table(DICTIONARY)
    counts = (
        search(warehouse.documents(), keywords)
        .hits.groupBy("keyword", "patient_ipp", "store_id")
        .count()
        .groupBy("keyword")
        .agg(
            count("*").alias("documents"),
            F.sum("count").alias("sentences"),
            count_distinct("patient_ipp").alias("patients"),
        )
    )
    return (
        select_plain_keywords(keywords)
        .select("keyword")
        .join(counts, "keyword", "left")
        .fillna(0)
    )


def top_sentences_per_document(
    spark: SparkSession, data_dir: str, per_document: int = 3
) -> DataFrame:
    """Return the first ``per_document`` hits per keyword and note, so long notes do not dominate the results."""
    return limit_sentences(
        search_snapshot(Warehouse(spark, data_dir)).hits.select(*BRIEF_COLUMNS),
        per_document,
    )


def limit_documents_per_keyword(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Preview the search: return the hits in each keyword's first ``limit`` notes and its total matching note count."""
    warehouse = Warehouse(spark, data_dir)
    keywords = warehouse.table(DICTIONARY)
    hits = search(warehouse.documents(), keywords).hits.select(*BRIEF_COLUMNS)
    return limit_documents(hits, limit, fits_broadcast(keywords))


def highlight_hits(
    spark: SparkSession, data_dir: str, before: str = "<em>", after: str = "</em>"
) -> DataFrame:
    """Highlight the keyword's words in each hit so that medical coders can review the evidence quickly."""
    hits = with_columns_no_inline(
        search_snapshot(Warehouse(spark, data_dir)).hits, terms=words("keyword")
    )
    highlighted = with_columns_no_inline(
        hits, sentence_highlighted=highlight("sentence", "terms", before, after)
    )
    highlight_count = (length("sentence_highlighted") - length("sentence")) / len(
        before + after
    )
    return highlighted.select(
        "keyword",
        "store_id",
        "offset",
        "sentence_highlighted",
        highlight_count.cast("int").alias("marked_words"),
    )


def export_sorted_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``sorted_hits``, numbered by patient, keyword and date, to files whose names sort in the same order."""
    sort_keys = ("patient_ipp", "keyword", "dateDebut", "store_id", "offset")
    # Range partitioning takes an extra pass to find its boundaries; checkpoint to avoid recomputing the search.
    hits = checkpoint(
        search_snapshot(Warehouse(spark, data_dir)).hits.select(
            *sort_keys, "id", "sentence"
        )
    )
    numbered = number_rows(
        hits, [asc_nulls_last(key) for key in sort_keys], "sort_position"
    )
    folder = resolve_output_dir(spark, "hits", output_dir)
    return store(
        numbered.select("sort_position", *hits.columns), f"{folder}/sorted_hits"
    )


def unnest_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the whole collection into one row per sentence, with its document metadata, tags and words."""
    return explode_sentences(Warehouse(spark, data_dir).documents()).select(
        "store_id",
        "offset",
        "id",
        "ipp",
        "source",
        "type",
        "doc_day",
        "sentence",
        "sentence_order",
        "tagAvec",
        "tagSans",
        "words",
    )
