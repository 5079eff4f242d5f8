import math
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from chartsift.llm.sharding import (
    assign_shards,
    plan_rebalance,
    shard_for_key,
    write_shards,
)
from tests.helpers import to_multiset, values
from tests.llm import corpus


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(20_000).toDF("doc_id")


def test_assigns_each_key_to_shard_with_highest_rendezvous_score(spark):
    weights = {0: 1, 5: 0.5, 9: 2}

    def compute_score(key, shard):
        seed = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
        return (
            math.log(
                ((xxhash.xxh64_intdigest(struct.pack("<i", shard), seed) >> 12) + 0.5)
                / 2**52
            )
            / weights[shard]
        )

    assigned_df = (
        spark.range(500)
        .selectExpr("nullif(id, 0) AS key")
        .select("key", shard_for_key(col("key"), weights))
    )
    assert all(
        shard == max(weights, key=lambda candidate: compute_score(key, candidate))
        for key, shard in assigned_df.collect()
    )


def test_shard_sizes_are_proportional_to_weights(keys):
    counts = Counter(
        values(
            keys.withColumn("shard", shard_for_key(col("doc_id"), {0: 1, 5: 1, 9: 2})),
            "shard",
        )
    )
    assert counts == pytest.approx({0: 5_000, 5: 5_000, 9: 10_000}, rel=0.05)


def test_rebalance_moves_proportional_share_of_keys_to_new_shard_only(keys):
    target_shards = values(plan_rebalance(keys, 9, 10), "to_shard")
    assert set(target_shards) == {9} and len(target_shards) == pytest.approx(
        2_000, rel=0.1
    )


def test_rebalance_moves_keys_only_from_removed_or_to_upweighted_shard(keys):
    assert set(values(plan_rebalance(keys, 3, {0: 1, 2: 1}), "from_shard")) == {1}
    assert set(values(plan_rebalance(keys, 3, {0: 1, 1: 3, 2: 1}), "to_shard")) == {1}


def test_assignment_is_independent_of_partitioning_and_integer_key_width(keys):
    assert to_multiset(assign_shards(keys, 7)) == to_multiset(
        assign_shards(keys.repartition(5), 7)
    )
    assert keys.where(
        shard_for_key(col("doc_id"), 7) != shard_for_key(col("doc_id").cast("int"), 7)
    ).isEmpty()


def test_slots_are_contiguous_with_null_duplicate_and_hot_keys(spark):
    rows = (
        corpus.with_duplicate_and_null_ids(
            corpus.numbered([*corpus.EDGE_CASE_TEXTS, "x" * 10**6] * 3)
        )
        + [(7, "hot")] * 20
    )
    assigned_rows = corpus.collect_and_check_passthrough(
        assign_shards(corpus.table(spark, rows).withColumn("Shard", lit("old")), 4)
    )
    slots_by_shard = defaultdict(list)
    shards_by_doc_id = defaultdict(set)
    for row in assigned_rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_doc_id[row["doc_id"]].add(row["shard"])
    assert Counter((row["doc_id"], row["text"]) for row in assigned_rows) == Counter(
        rows
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        all(len(shards) == 1 for shards in shards_by_doc_id.values())
        and "Shard" not in assigned_rows[0]
    )


def test_written_shards_are_sorted_by_slot(keys, tmp_path):
    write_shards(assign_shards(keys, 3), str(tmp_path / "shards"))
    written_slots = [
        [
            slot
            for file in sorted(partition_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        for partition_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sum(map(len, written_slots)) == 20_000 and all(
        slots == list(range(len(slots))) for slots in written_slots
    )


@pytest.mark.parametrize("shards", [0, {}, {0: 0.0}, {0: float("nan")}])
def test_rejects_invalid_shard_config(keys, shards):
    with pytest.raises(ValueError, match="shard"):
        assign_shards(keys, shards)
