"""Stay extracts and analyses based on the document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    lead,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from chartsift.functions.codes import categories
from chartsift.operators.documents import ValueList
from chartsift.operators.itemsets import (
    item_counts,
    pair_counts,
    triple_counts,
    build_weighted_baskets,
)
from chartsift.operators.stays import (
    STAY_COLUMNS,
    select_eligible_stays,
    select_stays,
    stay_length,
)
from chartsift.period import AUDIT_YEAR, Period
from chartsift.runtime import checkpoint
from chartsift.sources.warehouse import Warehouse


def flatten_stays(
    spark: SparkSession,
    data_dir: str,
    patients: ValueList | None = None,
    period: Period | None = None,
    date_field: str = "dateFin",
) -> DataFrame:
    """Return one flat row per stay with its dates and cleaned code lists, optionally filtered by patient and period."""
    documents = Warehouse(spark, data_dir).documents()
    return select_stays(
        documents, patients=patients, period=period, date_field=date_field
    ).select(*STAY_COLUMNS)


def eligible_stays(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    patients: ValueList | None = None,
) -> DataFrame:
    """Return stays eligible for audit: discharged in the period, longer than two days and not for radiotherapy."""
    stays = select_eligible_stays(
        Warehouse(spark, data_dir).documents(), period, patients=patients
    )
    return stays.select(*STAY_COLUMNS).drop("actes")


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping and adjacent stays into episodes and compute the days to readmission.

    Stays are first aggregated by patient and admission date, so window partitions have at most one row per day.
    """
    stays = select_stays(Warehouse(spark, data_dir).documents()).where(
        isnotnull("ipp") & (stay_length() >= 0)
    )
    patient_window = Window.partitionBy("patient_ipp").orderBy("entreele")
    max_prior_discharge = F.max("sortie").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    admissions = (
        stays.groupBy("patient_ipp", "entreele")
        .agg(F.max("sortie").alias("sortie"))
        .withColumn(
            "continues",
            coalesce(datediff("entreele", max_prior_discharge) <= 1, lit(False)),
        )
        .withColumn(
            "first_day",
            F.max(when(~col("continues"), col("entreele"))).over(patient_window),
        )
        .select("patient_ipp", "entreele", "first_day")
    )
    episodes = (
        stays.join(admissions, ["patient_ipp", "entreele"])
        .select(
            "patient_ipp",
            "first_day",
            "sortie",
            posexplode_outer("diagcodes").alias("at", "code"),
        )
        .groupBy("patient_ipp", "first_day")
        .agg(
            F.max("sortie").alias("last_day"),
            count_if(zeroifnull("at") == 0).alias("stays"),
            count_distinct("code").alias("distinct_codes"),
        )
    )
    next_start = lead("first_day").over(
        Window.partitionBy("patient_ipp").orderBy("first_day")
    )
    return episodes.withColumn("days_to_next", datediff(next_start, "last_day"))


def diagnosis_association_rules(
    spark: SparkSession,
    data_dir: str,
    min_stays: int = 3,
    min_per_thousand: int = 1,
    min_confidence_percent: int = 20,
) -> DataFrame:
    """Mine association rules with one or two antecedent categories, to detect missing codes without note text."""
    baskets = build_weighted_baskets(
        select_stays(Warehouse(spark, data_dir).documents()), categories("diagcodes")
    )
    total_stays = baskets.agg(zeroifnull(F.sum("weight"))).first()[0]
    min_support = max(min_stays, -(-total_stays * min_per_thousand // 1000))
    singles = item_counts(baskets).where(col("support") >= min_support)
    pairs = checkpoint(pair_counts(baskets, min_support))
    triples = triple_counts(baskets, pairs, min_support)

    def to_itemsets(counts: DataFrame) -> DataFrame:
        return counts.select(array(*counts.columns[:-1]).alias("items"), "support")

    rules = (
        to_itemsets(pairs)
        .union(to_itemsets(triples))
        .withColumn("implied", explode("items"))
        .select(
            array_remove("items", col("implied")).alias("given"),
            "implied",
            col("support").alias("both_stays"),
        )
        .join(
            to_itemsets(singles).union(to_itemsets(pairs)).toDF("given", "given_stays"),
            "given",
        )
        .where(col("both_stays") * 100 >= col("given_stays") * min_confidence_percent)
        .join(singles.toDF("implied", "implied_stays"), "implied")
    )
    confidence = col("both_stays") / col("given_stays")
    return rules.select(
        array_join("given", ",").alias("given"),
        "implied",
        "given_stays",
        "both_stays",
        confidence.alias("confidence"),
        (confidence * total_stays / col("implied_stays")).alias("lift"),
    )
