"""Sharding by weighted rendezvous hashing.

Each shard is scored with a hash of the record key and the shard ID, and the record is assigned to
the highest-scoring shard (Thaler and Ravishankar, 1998; weighting from Schindelhauer and Schomaker,
2005). Scores are independent across shards, so adding a shard or increasing its weight only moves
records into that shard, and removing a shard only moves the records it held.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from chartsift.llm.frames import (
    restore_columns,
    has_unique_ids,
    numbers,
    set_aside,
    with_row_key,
)
from chartsift.operators.shaping import with_columns_no_inline

# Either a number of equally weighted shards with IDs from 0, or a mapping of shard ID to weight.
Shards = int | Mapping[int, float]

# Maximum number of hash buckets (runs) across all shards. One task numbers the rows of each bucket.
_RUNS = 2**17


def _shard_weights(shards: Shards) -> dict[int, float]:
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    return weights


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return the shard ID for a key. Keys are hashed as strings, so widening their type preserves assignments."""
    weights = _shard_weights(shards)

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / 2**52
        return struct((log(uniform) / weight).alias("bid"), shard.alias("shard"))

    return array_max(
        zip_with(
            numbers(weights).cast("array<int>"), numbers(weights.values()), score_shard
        )
    ).shard


def assign_shards(records: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in pseudo-random order.

    Assignment depends only on the key, so null, empty and long texts get no special handling. Records
    with the same key, including null, share a shard and get distinct slots in unspecified order.
    Other columns are preserved unless an output column has the same name. Empty input gives empty output.

    To avoid numbering a whole shard in one task, a second hash splits it into buckets (``run``).
    A slot is the row's index in its bucket plus the sizes of the preceding buckets, which are
    computed by scanning only the keys.
    """
    buckets_per_shard = max(1, _RUNS // len(_shard_weights(shards)))
    df = set_aside(records, id=key)
    df = df.withColumn("row_key", col("id")) if has_unique_ids(df) else with_row_key(df)
    df = with_columns_no_inline(
        df, shard=shard_for_key(col("id"), shards), draw=xxhash64("row_key")
    )
    df = df.withColumn("run", pmod("draw", lit(buckets_per_shard)))

    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run")
    ) - col("count")
    offsets_df = (
        df.groupBy("shard", "run")
        .count()
        .select("shard", "run", bucket_offset.alias("start"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("shard", "run").orderBy("draw", "row_key"))
        - 1
    )
    # The rows are already partitioned by the join keys, so only the offsets are shuffled.
    assigned_df = df.withColumn("place", index_in_bucket).join(
        offsets_df.hint("shuffle_hash"), ["shard", "run"]
    )
    return restore_columns(
        assigned_df, records, "shard", slot=col("start") + col("place")
    )


def plan_rebalance(
    records: DataFrame, before: Shards, after: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the records reassigned by a shard configuration change, with ``from_shard`` and ``to_shard``."""
    df = set_aside(records, id=key)
    df = df.withColumns(
        {
            "from_shard": shard_for_key(col("id"), before),
            "to_shard": shard_for_key(col("id"), after),
        }
    )
    return restore_columns(
        df.where("from_shard != to_shard"), records, "from_shard", "to_shard"
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write assigned records to a new Parquet directory, partitioned by ``shard`` with files in ``slot`` order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
