"""Stay extracts, reconciliation and statistics based on the billing database."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, nullif, when

from chartsift.operators.stays import billing_groups, select_stays, stay_length
from chartsift.period import AUDIT_YEAR, Period
from chartsift.sources.sql import DatabaseQuery, as_dataframe, run_sql_file
from chartsift.sources.warehouse import BILLING, Warehouse

LENGTH_PERCENTILES = (50, 90, 99)


def stay_groups(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    database: DatabaseQuery | None = None,
) -> DataFrame:
    """Return each stay's billing groups and severity, from ``database`` if given or else the stored billing table."""
    return billing_groups(
        as_dataframe(spark, database or Warehouse(spark, data_dir).table(BILLING)),
        period,
    )


def sql_file_extract(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    file: str | None = None,
) -> DataFrame:
    """Run a site's SQL file over the billing rows of a period. Defaults to the monthly case mix query."""
    return run_sql_file(
        spark,
        file or resources.files(__package__) / "monthly_case_mix.spark.sql",
        parameters={"first_day": period.start, "last_day": period.end},
        tables={BILLING: Warehouse(spark, data_dir).table(BILLING)},
    )


def reconcile_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the document collection with the billing database, returning a status per stay number.

    Both sides have duplicate stay numbers, so they are unioned and aggregated to avoid a many-to-many join.
    """
    warehouse = Warehouse(spark, data_dir)
    stays = select_stays(warehouse.documents()).select(
        "code_visite", "sortie", lit(True).alias("is_stay")
    )
    billing = warehouse.table(BILLING).select(
        "code_visite", "sortie", lit(False).alias("is_stay"), "ghm_code"
    )
    stay_count = count_if("is_stay")
    group_count = count_distinct(nullif("ghm_code", lit("")))
    status = (
        when(stay_count == 0, "no_stay")
        .when(group_count == 0, "not_billed")
        .when(group_count > 1, "several_groups")
        .when(F.min("sortie") != F.max("sortie"), "dates_differ")
        .otherwise("ok")
    )
    return (
        stays.unionByName(billing, allowMissingColumns=True)
        .where(col("code_visite").isNotNull())
        .groupBy("code_visite")
        .agg(
            stay_count.alias("stay_rows"),
            count_if(~col("is_stay")).alias("billed_rows"),
            group_count.alias("group_count"),
            status.alias("status"),
        )
    )


def approx_stay_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentile length of stay for each billing group.

    Lengths are whole days, so a histogram is as compact and mergeable as a sketch while giving exact results.
    """
    warehouse = Warehouse(spark, data_dir)
    stays = (
        select_stays(warehouse.documents())
        .withColumn("length", stay_length())
        .where(col("length") >= 0)
    )
    groups = (
        warehouse.table(BILLING)
        .where(col("ghm_code") != "")
        .select("code_visite", "ghm_code")
        .distinct()
    )
    histogram = (
        stays.groupBy("code_visite", "length")
        .count()
        .join(groups, "code_visite")
        .groupBy("ghm_code", "length")
        .agg(F.sum("count").alias("count"))
    )
    group_window = Window.partitionBy("ghm_code")
    ranked = histogram.withColumns(
        {
            "rank": F.sum("count").over(group_window.orderBy("length")),
            "stays": F.sum("count").over(group_window),
        }
    )
    quantiles = [
        F.min(
            when(col("rank") * 100 >= col("stays") * percentile, col("length"))
        ).alias(f"p{percentile}")
        for percentile in LENGTH_PERCENTILES
    ]
    return ranked.groupBy("ghm_code", "stays").agg(*quantiles)
