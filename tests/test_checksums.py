"""Test diffing large tables and long texts without shuffling unchanged data. All values are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from chartsift import check_tables
from chartsift.functions.spans import gaps_between_runs, unmatched_runs
from chartsift.operators.file_diff import diff_text_spans
from chartsift.operators.long_texts import split_long_pairs
from chartsift.operators.table_diff import diff_tables, require_unique_keys
from tests import naive
from tests.helpers import (
    NO_BROADCASTS,
    to_multiset,
    collect_with_metric,
    session_settings,
    values,
)


@pytest.mark.parametrize("key", ["id", "'DOC_' || lpad(id, 9, '0')"])
def test_sparse_diff_shuffles_under_five_percent_of_baseline_bytes(spark, key):
    left_df = spark.range(0, 100_000, 1, 4).selectExpr(
        f"{key} AS key", "sha2(string(id), 256) AS text", "id % 7 AS level"
    )
    right_df = left_df.withColumn(
        "level", expr("IF(hash(key) % 1000 = 0, NULL, level)")
    ).where("hash(key) % 20000 != 1")
    with session_settings(spark, NO_BROADCASTS):
        expected, baseline_bytes = collect_with_metric(
            diff_tables(left_df, right_df, ["key"]), "shuffleBytesWritten"
        )
    rows, shuffle_bytes = collect_with_metric(
        diff_tables(left_df, right_df, ["key"]), "shuffleBytesWritten"
    )
    assert rows == expected and 80 < len(rows) < 130
    assert shuffle_bytes < 0.05 * baseline_bytes


def test_detects_differences_despite_spark_hash_collisions(spark):
    schema = "key double, a string, b string, list array<array<string>>, box struct<x:int,y:int>"
    colliding_pairs = [
        [("v", None, None, None), (None, "v", None, None)],
        [(None, None, None, None), (None, None, [], None)],
        [(None, None, [["null", None]], None), (None, None, [[None, "null"]], None)],
        [(None, None, [["a"], ["b"]], None), (None, None, [["a", "b"]], None)],
        [(None, None, None, (1, None)), (None, None, None, (None, 1))],
        [("swapped", None, None, None), ("rows", None, None, None)],
        [("rows", None, None, None), ("swapped", None, None, None)],
    ]
    keys = [None, 0.0, 1.0, 1.1, 1.2, 1.3, 1.4], [None, -0.0, 1.0, 1.1, 1.2, 1.3, 1.4]
    sides = [
        [(key, *pair[side]) for key, pair in zip(keys[side], colliding_pairs)]
        for side in (0, 1)
    ]
    diff_df = check_tables(
        *[spark.createDataFrame(rows, schema) for rows in sides], ["key"]
    ).rows
    assert values(diff_df, "column_name") == [
        "a",
        "a",
        "a",
        "b",
        "box",
        "list",
        "list",
        "list",
    ]


@pytest.mark.parametrize(
    "key", ["id", "string(id)", "date_from_unix_date(int(id))", "nullif(id, 77)"]
)
def test_require_unique_keys_detects_single_duplicate(spark, key):
    require_unique_keys(spark.range(500).selectExpr(f"{key} AS key"), ["key"], "it")
    with pytest.raises(ValueError, match="2 rows with the key"):
        require_unique_keys(
            spark.range(500).union(spark.range(77, 78)).selectExpr(f"{key} AS key"),
            ["key"],
            "it",
        )


@settings(max_examples=500, deadline=None)
@given(st.text("ab", max_size=40), st.text("ab", max_size=40), st.integers(1, 3))
def test_diffing_gaps_between_runs_matches_full_diff(left, right, width):
    seeds = [
        (j - i, i)
        for i in range(len(left))
        for j in range(len(right))
        if left[i] == right[j]
    ]
    boundaries = sorted(set(seeds) ^ {(diagonal, i + 1) for diagonal, i in seeds})
    actual = [
        (sign, start + (i if sign == "-" else j), end + (i if sign == "-" else j), text)
        for i, j, *parts in gaps_between_runs(left, right, boundaries, width)
        for sign, start, end, text in unmatched_runs(*parts)
    ]
    assert to_multiset(actual) == to_multiset(naive.spans(left, right))


def test_long_text_diff_is_distributed_and_matches_local_diff(spark):
    rng = random.Random(1)

    def apply_random_edits(text, num_edits):
        for pos in rng.sample(range(len(text)), num_edits):
            text = (
                text[:pos]
                + rng.choice(["", "X", text[pos // 2 :][:300]])
                + text[pos + rng.randint(0, 30) :]
            )
        return text

    base_text = " ".join("".join(rng.choices("abcdeé📌\n", k=5)) for _ in range(15_000))
    pairs = [
        (
            "sparse then dense",
            base_text,
            apply_random_edits(base_text[:60_000], 2)
            + apply_random_edits(base_text[60_000:], 150),
        ),
        ("moved", base_text[:9000], base_text[4000:9000] + base_text[:4000]),
        ("periodic", "ab" * 2000, "ab" * 900 + "c" + "ab" * 1000),
        ("unrelated", "x" * 3000, "y" * 3000),
        ("short", "abc", "axc"),
    ]
    pairs_df = spark.createDataFrame(
        pairs, "path string, expected string, actual string"
    )
    expected = [
        (path, *span) for path, *texts in pairs for span in unmatched_runs(*texts)
    ]
    assert to_multiset(diff_text_spans(pairs_df, 2000)) == to_multiset(expected)
    chunks_df = split_long_pairs(pairs_df.limit(1), 2000)
    chunks_df = chunks_df.selectExpr(
        "spark_partition_id() AS task", "least(len(expected), len(actual)) AS chars"
    )
    num_tasks, max_chars = chunks_df.selectExpr(
        "count(DISTINCT task)", "max(chars)"
    ).first()
    assert num_tasks >= 6 and max_chars <= 2000
