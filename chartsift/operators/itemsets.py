"""Level-wise frequent itemset mining, based on Agrawal and Srikant's Apriori algorithm.

MLlib's FP-growth has no maximum itemset size, so a few duplicates of one large basket would make it
enumerate every subset. This module only builds itemsets of up to three items, from frequent subsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    sort_array,
)

from chartsift.operators.joins import broadcast_if_small
from chartsift.operators.shaping import repartition_for_fan_out
from chartsift.runtime import checkpoint


def build_weighted_baskets(df: DataFrame, items: Column | str) -> DataFrame:
    """Deduplicate arrays of distinct items into sorted ``items`` baskets, with the row count as ``weight``."""
    baskets = df.groupBy(sort_array(items).alias("items")).agg(
        count("*").alias("weight")
    )
    return checkpoint(repartition_for_fan_out(baskets, "items"))


def item_counts(baskets: DataFrame) -> DataFrame:
    """Return the ``support`` of each item ``a``: the number of rows that contain it."""
    return (
        baskets.selectExpr("explode(items) AS a", "weight")
        .groupBy("a")
        .agg(expr("sum(weight) AS support"))
    )


def _with_later_items(baskets: DataFrame) -> DataFrame:
    exploded = baskets.selectExpr(
        "items", "weight", "posexplode_outer(items) AS (place, a)"
    )
    return exploded.selectExpr(
        "a", "slice(items, place + 2, size(items)) AS later", "weight"
    )


def pair_counts(baskets: DataFrame, min_support: int = 1) -> DataFrame:
    """Return the ``support`` of each pair ``a < b`` that meets ``min_support``.

    Only frequent items are paired, and pair counts are partially aggregated map-side.
    """
    frequent_items = broadcast_if_small(
        item_counts(baskets).where(col("support") >= min_support).select("a")
    )
    pairs = (
        _with_later_items(baskets)
        .join(frequent_items, "a", "left_semi")
        .select("a", explode("later").alias("b"), "weight")
        .join(frequent_items.toDF("b"), "b", "left_semi")
    )
    return (
        pairs.groupBy("a", "b")
        .agg(F.sum("weight").alias("support"))
        .where(col("support") >= min_support)
    )


def triple_counts(
    baskets: DataFrame, frequent_pairs: DataFrame, min_support: int
) -> DataFrame:
    """Return the ``support`` of each triple ``a < b < c`` that meets ``min_support``.

    A candidate triple is generated only if all three of its pairs are in ``frequent_pairs``.
    """
    adjacency = broadcast_if_small(
        frequent_pairs.groupBy("a").agg(collect_list("b").alias("partners"))
    )
    triples = (
        _with_later_items(baskets)
        .join(adjacency, "a")
        .select("a", array_intersect("partners", "later").alias("later"), "weight")
        .withColumn("b", explode_outer("later"))
        .join(adjacency.withColumnRenamed("a", "b"), "b")
        .select(
            "a", "b", explode(array_intersect("partners", "later")).alias("c"), "weight"
        )
    )
    return (
        triples.groupBy("a", "b", "c")
        .agg(F.sum("weight").alias("support"))
        .where(col("support") >= min_support)
    )
