"""Lazily evaluated DataFrames for the missing-code audit, shared by all audit jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from chartsift.functions.codes import codes_overlap
from chartsift.functions.dates import parse_iso_date
from chartsift.functions.tags import is_affirmed
from chartsift.operators.dictionary import Dictionary
from chartsift.operators.documents import select_documents
from chartsift.operators.joins import bloom_filter_capacity, apply_bloom_filter
from chartsift.operators.layout import prune_by_bucket
from chartsift.operators.matching import match_keywords
from chartsift.operators.sentences import searchable_sentences
from chartsift.operators.stays import (
    DEFAULT_POLICY,
    StayPolicy,
    in_window,
    join_to_stays,
    select_eligible_stays,
    stay_windows,
    window_keys,
)
from chartsift.period import Period, split_at
from chartsift.schemas import NOTE_SOURCE, require_columns

# Composite key of a finding: the stay, the dictionary entry and the sentence.
FINDING_COLUMNS = (
    "stay_store_id",
    "code_visite",
    "keyword",
    "doc_store_id",
    "offset",
    "codes",
)

_LONG_STAY_DAYS = 366

_DOCUMENT_COLUMNS = (
    "store_id",
    "id",
    "ipp",
    "source",
    "dateDebut",
    "dateFin",
    "titre",
    "service",
    "providerOrganisation",
    "type",
    "sousType",
    "phrases",
    "actes",
    "diagnostics",
)


def select_audited_stays(
    documents: DataFrame, period: Period, policy: StayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Select eligible stays, aliasing columns to avoid name collisions with their notes."""
    return select_eligible_stays(documents, period, policy).selectExpr(
        "store_id AS stay_store_id",
        "patient_ipp",
        "code_visite",
        "entreele",
        "sortie",
        "diagcodes",
        "providerOrganisation AS site",
        "service AS ward",
    )


def _prefilter_notes(notes: DataFrame, windows: DataFrame) -> tuple[DataFrame, int]:
    """Return the notes from the earliest window start onward, using predicate pushdown, and the window count.

    Very long stays, often caused by a placeholder admission date, trigger a second scan for older notes.
    On a published snapshot, that scan is pruned to the buckets of the patients with such stays.
    """
    is_long_stay = f"datediff(sortie, entreele) > {_LONG_STAY_DAYS}"
    min_start_expr = "min(greatest(opens, DATE '0001-01-01'))"
    start_exprs = (
        f"string({min_start_expr})",
        f"string({min_start_expr} FILTER (WHERE NOT {is_long_stay}))",
    )
    earliest_start, regular_start, n_windows = windows.selectExpr(
        *start_exprs, "count(*)"
    ).first()
    recent_notes = (
        select_documents(notes, period=Period(regular_start))
        if regular_start
        else notes.limit(0)
    )
    if regular_start == earliest_start:
        return recent_notes, n_windows
    older_notes = select_documents(
        notes,
        period=Period(earliest_start, regular_start and split_at(regular_start)[0].end),
    )
    return (
        recent_notes.union(
            prune_by_bucket(
                older_notes,
                "ipp",
                windows.where(is_long_stay).selectExpr("patient_ipp ipp"),
            )
        ),
        n_windows,
    )


def select_candidate_notes(
    documents: DataFrame, period: Period, policy: StayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Select notes that may belong to an eligible stay discharged in the period, and add their ``lookback``.

    Text splitting dominates the audit's cost, so notes are prefiltered against the stays. A fixed-size
    Bloom filter drops notes for other patients and weeks without a shuffle. If the stays exceed its
    capacity, raising the false positive rate, the remaining notes are also semi-joined to the stays.
    """
    notes = select_documents(
        documents, sources=NOTE_SOURCE, period=Period(end=period.end)
    )
    notes = notes.withColumns(
        {
            "lookback": policy.lookback(expr("type.libelle")),
            "doc_day": parse_iso_date("dateDebut"),
        }
    )
    if documents.isStreaming:
        return notes
    stays = select_eligible_stays(documents, period, policy).selectExpr(
        "patient_ipp", "entreele", "sortie"
    )
    windows = stay_windows(stays, policy)
    notes, n_windows = _prefilter_notes(notes, windows)
    notes = apply_bloom_filter(notes, windows, *window_keys("ipp"))
    return (
        notes
        if n_windows <= bloom_filter_capacity(notes)
        else notes.join(windows, in_window("ipp"), "left_semi")
    )


def find_missing_codes(
    stays: DataFrame,
    hits: DataFrame,
    entries: DataFrame,
    policy: StayPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per stay, associated hit and dictionary entry where the stay has none of the entry's codes."""
    stay_hits = join_to_stays(
        stays, hits.withColumnRenamed("store_id", "doc_store_id"), policy
    )
    return stay_hits.join(entries, "keyword").where(
        ~codes_overlap("code_list", "diagcodes")
    )


@dataclass(frozen=True)
class Audit:
    """Compares keyword mentions in notes with the billed codes of stays discharged in a period.

    Only sentences that have every tag in ``tags_free_of`` are included.
    """

    documents: DataFrame
    dictionary: Dictionary
    period: Period
    tags_free_of: Sequence[str] = ()
    policy: StayPolicy = DEFAULT_POLICY

    def __post_init__(self) -> None:
        require_columns(self.documents, _DOCUMENT_COLUMNS, "the documents")

    @cached_property
    def stays(self) -> DataFrame:
        """The eligible stays."""
        return select_audited_stays(self.documents, self.period, self.policy)

    @cached_property
    def sentences(self) -> DataFrame:
        """The searchable sentences of notes that may belong to an eligible stay."""
        notes = select_candidate_notes(
            self.documents.selectExpr(*_DOCUMENT_COLUMNS), self.period, self.policy
        )
        return searchable_sentences(notes, tags_free_of=self.tags_free_of)

    @cached_property
    def hits(self) -> DataFrame:
        """The keyword matches, with one row per sentence and usable keyword it matches."""
        return match_keywords(
            self.sentences, self.dictionary.usable, self.dictionary.small
        )

    def findings(
        self, hits: DataFrame | None = None, stays: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per stay, sentence and dictionary entry whose codes are all missing.

        ``hits`` may come from another matcher applied to ``sentences``, and ``stays`` may be enriched.
        """
        entries = self.dictionary.lookup(self.dictionary.with_codes)
        stays = self.stays if stays is None else stays
        hits = self.hits if hits is None else hits
        return find_missing_codes(stays, hits, entries, self.policy)

    def mentions(self, **dimensions: Column) -> DataFrame:
        """Count each stay's hits by keyword, day, lookback and any extra ``dimensions``.

        Hits are aggregated before the join, so the rows per patient are bounded by days times keywords
        regardless of the number of notes. ``uncoded`` counts the keyword's entries with none
        of their codes on the stay, which is the number of findings per hit.
        """
        daily_counts = (
            self.hits.withColumns({"affirmed": is_affirmed(), **dimensions})
            .groupBy("patient_ipp", "doc_day", "lookback", "keyword", *dimensions)
            .agg(
                expr("count(*) AS hits"),
                expr("count_if(affirmed) AS affirmed_hits"),
                expr("count(DISTINCT store_id) AS documents"),
            )
        )
        code_lists = self.dictionary.usable.groupBy("keyword").agg(
            expr("collect_list(code_list) AS code_lists")
        )
        return (
            join_to_stays(self.stays, daily_counts, self.policy)
            .join(self.dictionary.lookup(code_lists), "keyword")
            .selectExpr(
                "*",
                "size(filter(code_lists, listed -> NOT arrays_overlap(listed, diagcodes))) AS uncoded",
            )
        )

    def evidence(self, *stay_columns: str) -> DataFrame:
        """Aggregate mentions to one row per stay and keyword, including the given columns of ``stays``."""
        return (
            self.mentions()
            .groupBy("stay_store_id", "keyword", *stay_columns)
            .agg(
                *[
                    expr(f"sum({metric}) AS {metric}")
                    for metric in ("hits", "affirmed_hits", "documents")
                ],
                expr("min(doc_day) AS first_day"),
                expr("max(doc_day) AS last_day"),
                expr("bool_or(uncoded > 0) AS missing"),
                expr("sum(hits * uncoded) AS findings"),
            )
        )

    def finding_counts(self, *stay_columns: str) -> DataFrame:
        """Return the nonzero ``findings`` counts per stay and keyword, without materializing individual findings."""
        flagged_df = self.evidence(*stay_columns).where("missing")
        return flagged_df.select("stay_store_id", "keyword", *stay_columns, "findings")


def compare_finding_counts(**audit_counts: DataFrame) -> DataFrame:
    """Compare ``findings`` counts per stay and keyword, with one column per audit and missing counts filled with 0."""
    aliased_dfs = [
        df.selectExpr("stay_store_id", "keyword", f"findings AS {name}")
        for name, df in audit_counts.items()
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aliased_dfs
    )
    return union_df.groupBy("stay_store_id", "keyword").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in audit_counts]
    )
