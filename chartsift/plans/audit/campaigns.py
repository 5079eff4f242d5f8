"""Worklists, campaigns and review samples for medical coders, built from audit findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc,
    least,
    lit,
    size,
    sort_array,
    xxhash64,
)

from chartsift.operators.itemsets import item_counts, build_weighted_baskets
from chartsift.operators.joins import join_lookup
from chartsift.operators.ranking import top_n_per_group, number_rows
from chartsift.operators.stays import highest_severity
from chartsift.period import AUDIT_YEAR, Period
from chartsift.plans.audit.reports import build_audit
from chartsift.runtime import checkpoint
from chartsift.sources.warehouse import BILLING, Warehouse


def flagged_stays(
    spark: SparkSession, data_dir: str, period: Period, *stay_columns: str
) -> DataFrame:
    """Return stays with affirmed but uncoded conditions, with their sorted ``keywords`` and total ``affirmed_hits``.

    The keyword array is bounded by the dictionary size, regardless of how many notes a stay has.
    """
    return (
        build_audit(spark, data_dir, period)
        .mentions()
        .where((col("affirmed_hits") > 0) & (col("uncoded") > 0))
        .groupBy("stay_store_id", *stay_columns)
        .agg(
            sort_array(collect_set("keyword")).alias("keywords"),
            F.sum("affirmed_hits").alias("affirmed_hits"),
        )
    )


def coder_worklist(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_YEAR
) -> DataFrame:
    """Rank each ward's stays to recode by expected gain: lowest billed severity, then most uncoded conditions."""
    stays = checkpoint(flagged_stays(spark, data_dir, period, "code_visite", "ward"))
    severities = highest_severity(
        Warehouse(spark, data_dir).table(BILLING).where(period.covers("sortie"))
    )
    worklist = join_lookup(
        stays, severities, "code_visite", "left", spread_by="stay_store_id", small=False
    ).select(
        "stay_store_id",
        "code_visite",
        col("ward").alias("service"),
        "severity",
        "keywords",
        "affirmed_hits",
    )
    sort_order = [
        asc_nulls_last("severity"),
        size("keywords").desc(),
        desc("affirmed_hits"),
        "stay_store_id",
    ]
    return number_rows(worklist, sort_order, "work_rank", per=["service"])


def best_keyword_set(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    max_keywords: int = 10,
) -> DataFrame:
    """Select keywords for a short campaign, each time choosing the one that flags the most uncovered stays.

    Uses greedy set cover. Each iteration runs one aggregation and collects only the top row to the driver.
    """
    baskets = build_weighted_baskets(flagged_stays(spark, data_dir, period), "keywords")
    selected, covered_count = [], 0
    for pick_number in range(1, max_keywords + 1):
        uncovered = baskets.where(
            ~arrays_overlap("items", lit([row[1] for row in selected]))
        )
        best = item_counts(uncovered).orderBy(desc("support"), "a").first()
        if best is None:
            break
        covered_count += best["support"]
        selected.append((pick_number, best["a"], best["support"], covered_count))
    return spark.createDataFrame(
        selected,
        "pick_number int, keyword string, new_stays bigint, covered_stays bigint",
    )


def sample_findings_for_review(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    per_keyword: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Return a random sample of flagged stays, stratified by keyword, with sampling weights.

    Rows are selected by a seeded hash of their key, so the sample is deterministic regardless
    of input order or task retries.
    """
    audit = build_audit(spark, data_dir, period)
    flagged = checkpoint(audit.finding_counts().select("keyword", "stay_store_id"))
    sample_order = [xxhash64(lit(seed), "keyword", "stay_store_id"), "stay_store_id"]
    population_sizes = flagged.groupBy("keyword").agg(count("*").alias("population"))
    weight = col("population") / least("population", lit(per_keyword))
    return (
        top_n_per_group(flagged, ["keyword"], sample_order, per_keyword, "draw")
        .join(audit.dictionary.lookup(population_sizes), "keyword")
        .select("keyword", "stay_store_id", "population", weight.alias("weight"))
    )
