"""Reports of sentences that suggest a diagnosis missing from a stay's billing record."""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from chartsift.functions.dates import format_report_date
from chartsift.functions.tags import AFFIRMING_TAGS
from chartsift.operators.audit import FINDING_COLUMNS, Audit
from chartsift.operators.dictionary import ENTRY_COLUMNS, Dictionary
from chartsift.operators.joins import join_lookup
from chartsift.operators.rules import (
    RULE_COLUMNS,
    match_queries,
    match_rule_table,
    parse_queries,
)
from chartsift.operators.sentences import note_sentences
from chartsift.operators.stays import DEFAULT_POLICY, StayPolicy, billing_groups
from chartsift.operators.synonym_lattice import match_synonym_lattice
from chartsift.period import AUDIT_YEAR, Period
from chartsift.runtime import resolve_output_dir, run_concurrently
from chartsift.schemas import require_columns
from chartsift.sources.files import read_dictionary, store
from chartsift.sources.sql import DatabaseQuery, as_dataframe
from chartsift.sources.warehouse import BILLING, RULES, Warehouse

MAX_PERIOD_DAYS = 365

# Document links are this base URL plus the document id. Each site passes its own viewer URL.
VIEWER_URL = "https://viewer.invalid/group/guest/document/-/contenu/-/"

GROUP_COLUMNS = ("ghm_code", "ghm_lib", "code_severite")
REPORT_COLUMNS = (
    "patient_ipp",
    "code_visite",
    "entreele",
    "sortie",
    *GROUP_COLUMNS,
    "providerOrganisation",
    "date_doc",
    "titre",
    "sousType",
    "id",
    "type",
    "keyword",
    "sentence",
    "codes",
    "document_link",
)


def build_audit(spark: SparkSession, data_dir: str, period: Period) -> Audit:
    """Build an audit from the current documents and the dictionary in ``data_dir``."""
    warehouse = Warehouse(spark, data_dir)
    return Audit(warehouse.documents(), warehouse.dictionary(), period)


def format_report(
    findings: DataFrame,
    dictionary: Dictionary,
    viewer_url: str = VIEWER_URL,
    *extra_columns: str,
) -> DataFrame:
    """Format findings for medical coders, appending the dictionary's additional columns and then ``extra_columns``."""
    display_columns = {
        "entreele": format_report_date("entreele"),
        "sortie": format_report_date("sortie"),
        "date_doc": format_report_date("doc_day"),
        "document_link": concat(lit(viewer_url), "id"),
        **{
            name: lit(None).cast("string")
            for name in GROUP_COLUMNS
            if name not in findings.columns
        },
    }
    reserved_names = {name.lower() for name in (*REPORT_COLUMNS, *extra_columns)}
    dictionary_columns = [
        col(alias).alias(
            f"dictionary_{name}" if name.lower() in reserved_names else name
        )
        for alias, name in dictionary.extras.items()
    ]
    return findings.withColumns(display_columns).select(
        *REPORT_COLUMNS, *dictionary_columns, *extra_columns
    )


def _store_with_rejects(
    result: DataFrame,
    rejected: DataFrame,
    output_dir: str,
    name: str,
    file_format: str = "parquet",
) -> DataFrame:
    stored, _ = run_concurrently(
        result.sparkSession,
        lambda: store(result, f"{output_dir}/{name}_output", file_format),
        lambda: store(rejected, f"{output_dir}/{name}_rejected", file_format),
    )
    return stored


def run_audit(
    documents: DataFrame,
    dictionary: Dictionary | DataFrame | str,
    start: date | str,
    end: date | str,
    output_dir: str | None = None,
    *,
    sans_atcd: bool = False,
    sans_negation: bool = False,
    sans_hypothese: bool = False,
    billing: DataFrame | DatabaseQuery | None = None,
    search_syntax: bool = False,
    vocabulary: DataFrame | None = None,
    synonyms: DataFrame | None = None,
    policy: StayPolicy = DEFAULT_POLICY,
    viewer_url: str = VIEWER_URL,
    file_format: str = "parquet",
) -> DataFrame:
    """Audit the stays discharged from ``start`` to ``end`` (at most one year) and return the stored report.

    The report is written to ``<dictionary name>_output`` and unusable dictionary rows to
    ``<dictionary name>_rejected``, overwriting any previous output. If the dictionary is a file
    path, ``output_dir`` defaults to its parent directory.

    The three ``sans_*`` flags exclude sentences tagged as medical history, negation or hypothesis.
    ``billing`` adds each stay's billing groups. With ``search_syntax``, keywords containing operators
    are run as queries instead of being rejected. Expanding their fuzzy terms scans all notes unless a
    ``vocabulary`` from ``StoredVocabulary.known_words`` is provided. ``synonyms`` supplies
    alternatives for parts of plain keywords.
    """
    spark = documents.sparkSession
    period = Period(start, end)
    period.require_at_most(MAX_PERIOD_DAYS)
    if isinstance(dictionary, str):
        output_dir = output_dir or posixpath.dirname(dictionary) or "."
        dictionary = read_dictionary(spark, dictionary)
    elif isinstance(dictionary, DataFrame):
        dictionary = Dictionary(dictionary)
    tags = [
        tag
        for tag, enabled in zip(
            AFFIRMING_TAGS, (sans_atcd, sans_negation, sans_hypothese)
        )
        if enabled
    ]
    audit = Audit(documents, dictionary, period, tags, policy)

    stays = audit.stays
    hits = audit.hits
    rejected = dictionary.rejected
    if billing is not None:
        groups = billing_groups(as_dataframe(spark, billing), period)
        stays = join_lookup(
            stays, groups, "code_visite", "left", spread_by="stay_store_id"
        )
    if synonyms is not None:
        hits = match_synonym_lattice(audit.sentences, dictionary.usable, synonyms).drop(
            "replacements"
        )
    if search_syntax:
        queries = parse_queries(dictionary.with_codes)
        vocabulary = note_sentences(documents) if vocabulary is None else vocabulary
        hits = hits.drop("terms").unionByName(
            match_queries(audit.sentences, queries, vocabulary)
        )
        rejected_with_reasons = rejected.join(
            queries.select("keyword", "reason"), "keyword", "left"
        )
        rejected = rejected_with_reasons.where(
            (col("status") != "syntax") | col("reason").isNotNull()
        )

    report = format_report(audit.findings(hits, stays), dictionary, viewer_url)
    return _store_with_rejects(
        report,
        rejected,
        resolve_output_dir(spark, "audit", output_dir),
        dictionary.name,
        file_format,
    )


def missing_code_audit(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Report every sentence that mentions a condition during a stay billed with none of that condition's codes."""
    warehouse = Warehouse(spark, data_dir)
    return run_audit(
        warehouse.documents(),
        warehouse.dictionary(),
        period.start,
        period.end,
        output_dir,
    )


def missing_code_audit_with_groups(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Audit affirmed sentences only, adding the billing group and severity that recoding might change."""
    warehouse = Warehouse(spark, data_dir)
    return run_audit(
        warehouse.documents(),
        warehouse.dictionary(),
        period.start,
        period.end,
        output_dir,
        sans_atcd=True,
        sans_negation=True,
        sans_hypothese=True,
        billing=warehouse.table(BILLING),
    )


def missing_code_audit_with_syntax(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the audit with support for search operators in dictionary keywords."""
    warehouse = Warehouse(spark, data_dir)
    documents = warehouse.documents()
    dictionary = warehouse.dictionary()
    return run_audit(
        documents, dictionary, period.start, period.end, output_dir, search_syntax=True
    )


def audit_with_rules(
    audit: Audit,
    rules: DataFrame,
    output_dir: str | None = None,
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Match keywords using their definitions in the rule table, then write and return the findings.

    Plain keywords without a rule become single-clause rules, so one pass matches both kinds.
    Search-syntax keywords without a rule are rejected along with the unusable rows.
    See ``run_audit`` for ``vocabulary``.
    """
    require_columns(rules, RULE_COLUMNS, "the rules")
    dictionary = audit.dictionary
    plain_rules = dictionary.usable.join(rules, "keyword", "left_anti").select(
        "keyword",
        lit(1).alias("clause"),
        lit("terms").alias("kind"),
        col("keyword").alias("value"),
    )
    active_rules = rules.join(
        dictionary.with_codes, "keyword", "left_semi"
    ).unionByName(plain_rules, allowMissingColumns=True)
    vocabulary = note_sentences(audit.documents) if vocabulary is None else vocabulary
    hits = match_rule_table(audit.sentences, active_rules, vocabulary)
    defined_keywords = rules.select("keyword", lit("syntax").alias("status"))
    return _store_with_rejects(
        audit.findings(hits).select(*FINDING_COLUMNS),
        dictionary.rejected.join(defined_keywords, ["keyword", "status"], "left_anti"),
        resolve_output_dir(rules.sparkSession, "audit", output_dir),
        dictionary.name,
    )


def missing_code_audit_with_rules(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the audit with phrase, proximity, prefix, fuzzy and boolean keywords from the rule table."""
    return audit_with_rules(
        build_audit(spark, data_dir, period),
        Warehouse(spark, data_dir).table(RULES),
        output_dir,
    )


def load_keyword_dictionary(
    spark: SparkSession,
    data_dir: str,
    file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each row of the stored dictionary, or of ``file`` if given, with its cleaned codes and status.

    Unusable rows are also written to ``<name>_rejected``.
    """
    dictionary = (
        read_dictionary(spark, file)
        if file
        else Warehouse(spark, data_dir).dictionary()
    )
    store(
        dictionary.rejected,
        f"{resolve_output_dir(spark, 'dictionary', output_dir)}/{dictionary.name}_rejected",
    )
    return dictionary.entries.select(*ENTRY_COLUMNS)
