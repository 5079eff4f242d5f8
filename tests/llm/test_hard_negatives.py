"""Compare mined triplets with brute-force scoring of every row. All test vectors are synthetic."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from chartsift.llm import vector_blocks
from chartsift.llm.hard_negatives import mine_hard_negatives
from chartsift.llm.vector_blocks import hilbert_keys, score_bounds
from tests.helpers import to_multiset

CLASHING = ("id", "vector", "row_key", "is_anchor", "score", "rank", "a.b")


def table(spark, rows, label_type="int32"):
    types = {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float64()),
        "label": label_type,
    }
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CLASHING, pa.nulls(len(rows), "string")))
    )


def brute_force(rows, is_anchor):
    valid_rows = [
        row
        for row in rows
        if None not in row[1:]
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in valid_rows
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
    for anchor in filter(lambda row: is_anchor(row[0]), valid_rows):
        scored = [
            (sum(map(int.__mul__, anchor[1], row[1])), row[0], row[2])
            for row in valid_rows
            if row is not anchor
        ]
        scored.sort(key=lambda row: -row[0])
        for score, positive, _ in [row for row in scored if row[2] == anchor[2]][:5]:
            hard_negatives = [
                row
                for row in scored
                if row[2] != anchor[2] and 50 * score <= 100 * row[0] <= 95 * score
            ]
            for rank, (negative_score, negative, _) in enumerate(hard_negatives[:3], 1):
                yield anchor[0], positive, rank, negative, score, negative_score


def make_labelled_vectors(vectors, num_labels, seed=0):
    labels = np.random.default_rng(seed).integers(num_labels, size=len(vectors))
    return list(zip(range(len(vectors)), vectors.tolist(), labels))


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    sorted_cells = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and set(
        np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1)
    ) == {1}


def test_score_bounds_match_min_and_max_bounding_box_corner_scores():
    rng = np.random.default_rng(1)
    vectors, (low, high) = rng.integers(-9, 9, (20, 4)), np.sort(
        rng.integers(-9, 9, (2, 7, 4)), axis=0
    )
    scores = np.array(
        [vectors @ np.array(list(product(*zip(*box)))).T for box in zip(low, high)]
    )
    lower_bounds, upper_bounds = score_bounds(vectors, low, high)
    assert (lower_bounds == scores.min(axis=2).T).all() and (
        upper_bounds == scores.max(axis=2).T
    ).all()


@pytest.mark.parametrize(
    ("dimensions", "size", "options"),
    [
        (16, 1, {}),
        (3, 0.01, {"block_rows": 8, "task_bytes": 1000}),
        (2, 1, {"block_rows": 1, "task_bytes": 3000}),
        (4, 1e6, {"block_rows": 16}),
    ],
    ids=["one block", "ties in many tiles", "single rows", "beyond exact floats"],
)
def test_triplets_match_brute_force(spark, monkeypatch, dimensions, size, options):
    monkeypatch.setattr(vector_blocks, "_ZONES_PER_TASK", 200)
    vectors = np.random.default_rng(2).normal(size=(450, dimensions)) * size
    vectors[::3] = vectors[0]
    rows = make_labelled_vectors(vectors, 4)
    expected = to_multiset(brute_force(rows, lambda vec_id: vec_id % 4 == 0))
    mined = mine_hard_negatives(table(spark, rows), expr("vec_id % 4 = 0"), **options)
    assert expected and to_multiset(mined.triplets) == expected


def test_zone_maps_prune_most_blocks_for_low_dimensional_vectors(spark):
    angles = np.random.default_rng(3).uniform(0, 2 * np.pi, 8000)
    rows = make_labelled_vectors(np.column_stack([np.cos(angles), np.sin(angles)]), 4)
    mined = mine_hard_negatives(
        table(spark, rows), expr("vec_id % 200 = 0"), block_rows=32
    )
    assert to_multiset(mined.triplets) == to_multiset(
        brute_force(rows, lambda vec_id: vec_id % 200 == 0)
    )
    score_counts = dict(mined.reads.groupBy("search").sum("n_scores").collect())
    assert (
        score_counts["positives"] < 0.05 * 40 * 8000
        and score_counts["negatives"] < 0.1 * 40 * 8000
    )


def test_handles_edge_case_rows_and_string_labels(spark, either_join):
    rows = [
        (vec_id, vector, "abc"[label])
        for vec_id, vector, label in make_labelled_vectors(
            np.random.default_rng(4).random((30, 3)), 3
        )
    ]
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf]]
    edge_case_vectors = [
        [],
        [0.0, 0.0, 0.0],
        [0.9],
        [-1.0, -1.0, -1.0],
        [0.5, 0.5, 0.5, 0.5],
        *invalid_vectors,
    ]
    rows += [(-i, vector, "a") for i, vector in enumerate(edge_case_vectors, 1)]
    rows += [
        rows[0],
        (1, [0.6, 0.6, 0.9], "b"),
        (None, [0.7, 0.7, 0.7], "c"),
        (50, [1.0], None),
        (51, [1.0], "alone"),
    ]
    mined = mine_hard_negatives(table(spark, rows, "string"), block_rows=4)
    assert to_multiset(mined.triplets) == to_multiset(brute_force(rows, lambda _: True))


def test_returns_no_triplets_without_rows_or_anchors(spark):
    empty_df = mine_hard_negatives(table(spark, [])).triplets
    assert empty_df.collect() == [] and [dtype for _, dtype in empty_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]
    assert mine_hard_negatives(
        table(spark, make_labelled_vectors(np.ones((9, 2)), 2)), expr("vec_id < NULL")
    ).triplets.isEmpty()


def test_raises_on_score_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        mine_hard_negatives(table(spark, [(0, [1e30], 0)]))
