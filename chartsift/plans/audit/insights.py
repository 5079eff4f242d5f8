"""Coding and documentation analytics derived from the audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    explode_outer,
    grouping_id,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from chartsift.functions.codes import codes_overlap
from chartsift.functions.dates import longest_gap, month_start
from chartsift.functions.tags import AFFIRMING_TAGS, has_tags
from chartsift.operators.audit import select_audited_stays, select_candidate_notes
from chartsift.operators.itemsets import (
    item_counts,
    pair_counts,
    build_weighted_baskets,
)
from chartsift.operators.joins import broadcast_if_small, join_as_of
from chartsift.operators.matching import match_keywords
from chartsift.operators.sentences import with_document_metadata, note_sentences
from chartsift.operators.stays import (
    DEFAULT_POLICY,
    join_to_stays,
    select_stays,
    stay_length,
)
from chartsift.period import AUDIT_YEAR, Period
from chartsift.plans.audit.reports import build_audit
from chartsift.runtime import checkpoint
from chartsift.sources.warehouse import DICTIONARY, Warehouse


def stay_evidence(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_YEAR
) -> DataFrame:
    """Return mention counts, mention dates and a missing-code flag per audited stay and keyword."""
    return (
        build_audit(spark, data_dir, period)
        .evidence("patient_ipp", "code_visite")
        .drop("findings")
    )


def keyword_coding_rates(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_YEAR
) -> DataFrame:
    """Compute each usable keyword's missing-code rate among the stays with an affirmed mention of it."""
    audit = build_audit(spark, data_dir, period)
    is_affirmed = col("affirmed_hits") > 0
    counts = (
        audit.evidence()
        .groupBy("keyword")
        .agg(
            count("*").alias("mentioned_stays"),
            count_if(is_affirmed).alias("affirmed_stays"),
            count_if(is_affirmed & col("missing")).alias("missing_stays"),
        )
    )
    all_keywords = (
        audit.dictionary.usable.select("keyword")
        .distinct()
        .join(counts, "keyword", "left")
        .fillna(0)
    )
    return all_keywords.withColumn(
        "missing_rate", try_divide("missing_stays", "affirmed_stays")
    )


def coding_gap_rollup(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_YEAR
) -> DataFrame:
    """Roll up the share of audited stays with findings, from site, ward and month (``depth`` 3) to the total (0)."""
    audit = build_audit(spark, data_dir, period)
    finding_counts = (
        audit.mentions()
        .groupBy("stay_store_id")
        .agg(F.sum(col("hits") * col("uncoded")).alias("found"))
    )
    stays = audit.stays.select(
        "stay_store_id",
        "site",
        col("ward").alias("service"),
        month_start("sortie").alias("discharge_month"),
    )
    levels = ("site", "service", "discharge_month")
    return (
        stays.join(finding_counts, "stay_store_id", "left")
        .rollup(*map(col, levels))
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("stays"),
            count_if(col("found") > 0).alias("flagged_stays"),
            zeroifnull(F.sum("found")).alias("findings"),
        )
        .where(col("stays") > 0)
        .select("depth", *levels, "stays", "flagged_stays", "findings")
        .withColumn("flagged_share", col("flagged_stays") / col("stays"))
    )


def stay_exclusion_funnel(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_YEAR
) -> DataFrame:
    """Count all stays and their patients by site and outcome, which is the exclusion reason or the audit result."""
    audit = build_audit(spark, data_dir, period)
    stay_flags = (
        audit.mentions()
        .groupBy("stay_store_id")
        .agg(bool_or(col("uncoded") > 0).alias("flagged"))
    )
    stays = select_stays(audit.documents).select(
        col("store_id").alias("stay_store_id"),
        "patient_ipp",
        col("providerOrganisation").alias("site"),
        audit.policy.exclusion(period).alias("exclusion"),
    )
    audit_result = (
        when(col("flagged"), "flagged")
        .when(~col("flagged"), "fully_coded")
        .otherwise("no_mention")
    )
    return (
        stays.join(stay_flags, "stay_store_id", "left")
        .groupBy("site", coalesce("exclusion", audit_result).alias("outcome"))
        .agg(count("*").alias("stays"), count_distinct("patient_ipp").alias("patients"))
    )


def tag_filter_impact(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_YEAR
) -> DataFrame:
    """Count the audit findings for each of the eight tag filter combinations in a single pass."""
    tag_bits = {tag: 1 << index for index, tag in enumerate(AFFIRMING_TAGS)}
    num_settings = 1 << len(tag_bits)
    tag_mask = sum(
        when(has_tags("tagSans", [tag]), bit).otherwise(0)
        for tag, bit in tag_bits.items()
    )
    findings = col("hits") * col("uncoded")
    setting = col("setting")
    counts = (
        build_audit(spark, data_dir, period)
        .mentions(carried=tag_mask)
        .where(col("uncoded") > 0)
        .withColumn("setting", explode(lit(list(range(num_settings)))))
        .where(col("carried").bitwiseAND(setting) == setting)
        .groupBy("setting")
        .agg(
            F.sum(findings).alias("findings"),
            count_distinct("stay_store_id").alias("stays"),
            F.sum(when(col("doc_day") < col("entreele"), findings)).alias(
                "lookback_findings"
            ),
        )
    )
    filter_flags = [
        (setting.bitwiseAND(bit) > 0).alias(tag.lower())
        for tag, bit in tag_bits.items()
    ]
    all_settings = (
        spark.range(num_settings, numPartitions=1)
        .toDF("setting")
        .join(counts, "setting", "left")
        .fillna(0)
    )
    return all_settings.select(*filter_flags, "findings", "stays", "lookback_findings")


def unsupported_codes(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_YEAR
) -> DataFrame:
    """Run the reverse audit: find billed dictionary codes that no affirmed sentence in the stay supports."""
    audit = build_audit(spark, data_dir, period)
    keywords_by_code = audit.dictionary.keyword_codes.groupBy("code").agg(
        sort_array(collect_list("keyword")).alias("keywords")
    )
    affirmed_mentions = audit.mentions().where(col("affirmed_hits") > 0)
    affirmed_keywords = affirmed_mentions.groupBy("stay_store_id").agg(
        collect_set("keyword").alias("affirmed")
    )
    return (
        audit.stays.join(affirmed_keywords, "stay_store_id", "left")
        .withColumn("code", explode_outer("diagcodes"))
        .join(broadcast_if_small(keywords_by_code), "code")
        .where(~codes_overlap("keywords", "affirmed"))
        .select("stay_store_id", "code", "code_visite", "keywords")
    )


def previously_coded_findings(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_YEAR
) -> DataFrame:
    """Find uncoded conditions that were coded in an earlier stay of the same patient, with the latest such stay."""
    audit = build_audit(spark, data_dir, period)
    uncoded = audit.finding_counts("patient_ipp", "entreele").withColumn(
        "day", date_sub("entreele", 1)
    )
    coded = (
        select_stays(audit.documents)
        .withColumn("code", explode_outer("diagcodes"))
        .join(broadcast_if_small(audit.dictionary.keyword_codes), "code")
        .select(
            "patient_ipp",
            "keyword",
            col("sortie").alias("day"),
            struct("sortie", "store_id").alias("earlier"),
        )
    )
    joined = join_as_of(
        checkpoint(uncoded),
        coded,
        ["patient_ipp", "keyword"],
        "day",
        highest_until=["earlier"],
    )
    return joined.where(col("earlier").isNotNull()).select(
        "stay_store_id",
        "keyword",
        col("earlier.store_id").alias("earlier_store_id"),
        col("earlier.sortie").alias("earlier_sortie"),
        datediff("entreele", "earlier.sortie").alias("days_between"),
    )


def hits_outside_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes with keyword hits outside any stay, with the number of days to the nearest stays.

    These notes suggest misdated or unbilled care.
    """
    warehouse = Warehouse(spark, data_dir)
    documents = warehouse.documents()
    notes = (
        match_keywords(note_sentences(documents), warehouse.table(DICTIONARY))
        .dropna(subset=["ipp", "doc_day"])
        .groupBy(
            "store_id",
            "ipp",
            "doc_day",
            DEFAULT_POLICY.lookback(col("type")).alias("lookback"),
        )
        .agg(count("*").alias("hits"))
    )
    admissions = (
        select_stays(documents)
        .where(stay_length() >= 0)
        .withColumn("doc_day", col("entreele"))
    )
    # sortie becomes the latest discharge among stays started by the note date; entreele becomes the next admission.
    joined = join_as_of(
        checkpoint(notes),
        admissions,
        ["ipp"],
        "doc_day",
        highest_until=["sortie"],
        lowest_after=["entreele"],
    )
    days_since = datediff("doc_day", "sortie")
    days_until = datediff("entreele", "doc_day")
    unmatched = joined.where(
        (days_since.isNull() | (days_since > 0))
        & (days_until.isNull() | (days_until > col("lookback")))
    )
    return unmatched.select(
        "store_id",
        "ipp",
        "doc_day",
        "hits",
        days_since.alias("days_since_discharge"),
        days_until.alias("days_to_admission"),
    )


def stay_documentation(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_YEAR
) -> DataFrame:
    """Measure note coverage per audited stay. With few notes, a lack of findings is inconclusive."""
    documents = Warehouse(spark, data_dir).documents()
    daily_counts = (
        with_document_metadata(select_candidate_notes(documents, period))
        .groupBy("patient_ipp", "doc_day", "lookback")
        .count()
    )
    is_during_stay = col("doc_day") >= col("entreele")
    return (
        join_to_stays(select_audited_stays(documents, period), daily_counts, how="left")
        .groupBy("stay_store_id", "entreele", "sortie")
        .agg(
            zeroifnull(F.sum(when(is_during_stay, col("count")))).alias("notes"),
            zeroifnull(F.sum(when(~is_during_stay, col("count")))).alias(
                "lookback_notes"
            ),
            collect_set(when(is_during_stay, col("doc_day"))).alias("days"),
        )
        .select(
            "stay_store_id",
            (stay_length() + 1).alias("stay_days"),
            "notes",
            size("days").alias("documented_days"),
            "lookback_notes",
            longest_gap(col("days"), col("entreele"), col("sortie")).alias(
                "longest_gap"
            ),
        )
    )


def keyword_pairs(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_YEAR
) -> DataFrame:
    """Count co-occurrences of affirmed conditions within stays. ``lift`` is the observed-to-expected ratio.

    Pairs are built from each stay's distinct keywords rather than its hits, and stays with
    identical keyword sets are first merged into weighted baskets.
    """
    audit = build_audit(spark, data_dir, period)
    affirmed_mentions = audit.mentions().where(col("affirmed_hits") > 0)
    baskets = build_weighted_baskets(
        affirmed_mentions.groupBy("stay_store_id").agg(
            collect_set("keyword").alias("all")
        ),
        "all",
    )
    keyword_counts = audit.dictionary.lookup(item_counts(baskets))
    stay_count = baskets.agg(F.sum("weight").cast("double")).scalar()
    return (
        pair_counts(baskets)
        .toDF("keyword_a", "keyword_b", "stays_both")
        .join(keyword_counts.toDF("keyword_a", "stays_a"), "keyword_a")
        .join(keyword_counts.toDF("keyword_b", "stays_b"), "keyword_b")
        .select("keyword_a", "keyword_b", "stays_a", "stays_b", "stays_both")
        .withColumn(
            "lift",
            col("stays_both")
            * stay_count
            / (col("stays_a").cast("double") * col("stays_b")),
        )
    )
