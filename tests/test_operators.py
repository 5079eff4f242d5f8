"""Tests for skew-aware joins, row numbering, connected components, frequent itemsets and field projection."""

import itertools
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id, when

from chartsift.operators import itemsets, joins
from chartsift.operators.components import (
    components_by_shared_key,
    connected_components,
)
from chartsift.operators.projection import project_fields, prune_schema
from chartsift.operators.ranking import top_n_per_group, number_rows
from tests import naive
from tests.helpers import to_multiset, get_query_plan, session_settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one key and some keys are null."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id") % 50)
    return spark.range(4000).withColumn("key", key)


def largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_fits_broadcast_uses_measured_size(spark):
    wide_df = spark.range(100).withColumn("text", repeat(lit("x"), 1000))
    with session_settings(spark, {joins.BROADCAST_LIMIT_SETTING: "50000"}):
        assert joins.fits_broadcast(wide_df.select("id")) and joins.fits_broadcast(
            wide_df.limit(0)
        )
        assert not joins.fits_broadcast(wide_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, either_join, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (3, "c"), (99, "d"), (None, "e")], "key long, value string"
    )
    assert to_multiset(
        joins.join_lookup(skewed, lookup_df, "key", how, spread_by="id")
    ) == to_multiset(skewed.join(lookup_df, "key", how))


def test_bloom_filter_prunes_rows_before_shuffle_for_large_lookup(spark):
    df = spark.range(20_000).selectExpr(
        "id", "if(id % 100 = 1, NULL, 'k' || id) AS key"
    )
    lookup_df = spark.range(0, 20_000, 20).selectExpr("'k' || id AS key")
    with session_settings(spark, {joins.BROADCAST_LIMIT_SETTING: "10000"}):
        assert not joins.fits_broadcast(lookup_df)
        assert joins.apply_bloom_filter(df, lookup_df, "key").count() < 2000
        assert to_multiset(
            joins.join_lookup(df, lookup_df, "key", "left_semi", spread_by="id").select(
                "key"
            )
        ) == to_multiset(lookup_df)


def test_shuffle_joins_split_hot_key_across_partitions(spark, skewed, nothing_fits):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.join_lookup(
            skewed, spark.range(50).toDF("key"), "key", "left", spread_by="id"
        )
        assert "Broadcast" not in get_query_plan(joined_df)
        assert largest_partition_fraction(joined_df) < 0.2
        assert (
            largest_partition_fraction(
                joins.with_group_aggregates(
                    skewed, "key", F.count("*").alias("n"), spread_by="id"
                )
            )
            < 0.2
        )


def test_group_aggregates_are_added_to_rows_with_non_null_keys(skewed):
    group_sizes = Counter(row.key for row in skewed.collect())
    actual_df = joins.with_group_aggregates(
        skewed, "key", F.count("*").alias("n"), spread_by="id"
    ).select("id", "key", "n")
    assert to_multiset(actual_df) == to_multiset(
        (*row, group_sizes[row.key]) for row in skewed.dropna().collect()
    )


def test_as_of_join_is_inclusive_backward_and_exclusive_forward(spark):
    def january(day):
        return date(2023, 1, day)

    events_df = spark.createDataFrame(
        [
            ("a", january(5), 7, 5),
            ("a", january(5), 9, 5),
            ("a", january(8), 8, 8),
            (None, january(1), 1, 1),
            ("a", None, 99, 0),
        ],
        "k string, day date, past int, future int",
    )
    df = spark.createDataFrame(
        [("a", january(n)) for n in (4, 5, 5, 9)]
        + [("b", january(5)), (None, january(5))],
        "k string, day date",
    )
    actual_df = joins.join_as_of(
        df, events_df, ["k"], "day", highest_until=["past"], lowest_after=["future"]
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            ("a", january(4), None, 5),
            *[("a", january(5), 9, 8)] * 2,
            ("a", january(9), 9, None),
        ]
        + [("b", january(5), None, None), (None, january(5), None, None)]
    )


def test_row_numbers_are_consecutive_globally_and_per_group(skewed, either_join):
    assert [
        tuple(row)
        for row in number_rows(skewed.select("id"), [desc("id")], "n").collect()
    ] == [(3999 - n, n + 1) for n in range(4000)]
    key_counts = Counter()
    expected = [
        (*row, key_counts.update([row.key]) or key_counts[row.key])
        for row in skewed.orderBy(desc("id")).collect()
    ]
    assert to_multiset(
        number_rows(skewed, [desc("id")], "n", per=["key"])
    ) == to_multiset(expected)


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_with_small_and_large_limits(skewed, limit):
    hot_key_df = top_n_per_group(skewed, ["key"], ["id"], limit, "n").where("key = 0")
    assert to_multiset(hot_key_df) == to_multiset(
        (2 * n, 0, n + 1) for n in range(limit)
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark, either_join):
    chain_nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain_nodes),
        *[(900, n) for n in range(400, 700)],
        (801, 802),
        (802, 803),
        (803, 801),
    ]
    actual_df = connected_components(
        spark.createDataFrame(
            [(max(edge), min(edge)) for edge in edges * 2], "high int, low int"
        )
    )
    assert to_multiset(actual_df) == to_multiset(
        (node, min(component)) for node, component in naive.components(edges).items()
    )


def test_connected_components_does_not_stall_planner_over_many_iterations(spark):
    chain_df = spark.range(40_000).selectExpr("id + 1 AS high", "id AS low")
    assert connected_components(chain_df).groupBy("component").count().collect() == [
        (0, 40_001)
    ]


def test_components_by_shared_key_excludes_isolated_nodes(spark):
    node_key_pairs = [
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("c", 2),
        ("d", 3),
        ("d", 3),
        (None, 3),
        ("e", None),
        ("f", None),
    ]
    df = spark.createDataFrame(node_key_pairs, "who string, what int")
    assert to_multiset(components_by_shared_key(df, "who", "what")) == to_multiset(
        [("a", "a"), ("b", "a"), ("c", "a")]
    )
    assert components_by_shared_key(df.where("what = 3"), "who", "what").isEmpty()


def test_frequent_pairs_and_triples_match_brute_force_counts(spark):
    rng = random.Random(2)
    rows = [rng.sample("abcdefghij", rng.randint(0, 6)) for _ in range(120)] + [
        list("abz")
    ] * 3
    baskets_df = itemsets.build_weighted_baskets(
        spark.createDataFrame([(row,) for row in rows], "x array<string>"), "x"
    )

    def count_frequent_itemsets(size):
        counts = Counter(
            itemset
            for row in rows
            for itemset in itertools.combinations(sorted(row), size)
        )
        return to_multiset(
            (*itemset, count) for itemset, count in counts.items() if count >= 5
        )

    pairs_df = itemsets.pair_counts(baskets_df, 5)
    assert to_multiset(pairs_df) == count_frequent_itemsets(2)
    assert (
        to_multiset(itemsets.triple_counts(baskets_df, pairs_df, 5))
        == count_frequent_itemsets(3)
        != to_multiset([])
    )


NESTED_SCHEMA = "id int, `a.b` int, box struct<size:int,lid:struct<id:int>>, rows array<array<struct<id:int,v:int>>>"


@pytest.mark.parametrize(
    ("include", "exclude", "expected"),
    [
        (["id"], None, "id:int"),
        ("b*", ["*.lid"], "box:struct<size:int>"),
        (
            ["*.id"],
            None,
            "box:struct<lid:struct<id:int>>,rows:array<array<struct<id:int>>>",
        ),
        (["box.size", "a.b"], ["box"], "a.b:int"),
        (None, ["*id", "*.size", "a?b"], "a.b:int,rows:array<array<struct<v:int>>>"),
        (["ID"], [], ""),
    ],
)
def test_projection_applies_include_and_exclude_patterns(
    spark, include, exclude, expected
):
    df = spark.createDataFrame([], NESTED_SCHEMA)
    assert (
        prune_schema(df.schema, include, exclude).simpleString()
        == f"struct<{expected}>"
    )
    assert (
        project_fields(df, include, exclude).schema.simpleString()
        == f"struct<{expected}>"
    )


def test_projection_preserves_nulls_and_empty_collections(spark):
    struct_type = "struct<keep:int,lose:int>"
    rows = [
        ((None, 1), [None, (1, 2)], {"k": (3, 4)}),
        (None, [], {}),
        (None, None, None),
    ]
    df = spark.createDataFrame(
        rows,
        f"one {struct_type}, many array<{struct_type}>, named map<string,{struct_type}>",
    )
    assert project_fields(df, exclude="*.lose").collect() == [
        ((None,), [None, (1,)], {"k": (3,)}),
        *rows[1:],
    ]
