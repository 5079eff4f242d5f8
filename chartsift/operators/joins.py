"""Joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

BROADCAST_LIMIT_SETTING = "spark.chartsift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Number of salt buckets per key.
SALTS = 1024

_HASH_ENTRY_BYTES = 32
_KEYS_PER_BLOCK = 16


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def fits(df: DataFrame) -> Column:
    """Return an aggregate expression that checks whether the uncompressed size is within the broadcast limit."""
    row_bytes = f"octet_length(to_json(struct(*))) + {_HASH_ENTRY_BYTES}"
    return expr(f"zeroifnull(sum({row_bytes})) <= {_get_broadcast_limit(df)}")


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a DataFrame and return whether it is small enough to broadcast."""
    return df.select(fits(df)).first()[0]


def broadcast_if_small(df: DataFrame, small: bool | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast limit. Pass ``small`` if already measured."""
    return broadcast(df) if (fits_broadcast(df) if small is None else small) else df


def _add_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    # Use a hash rather than a random salt: a retried task must send each row to the same partition.
    return rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(SALTS)).cast("int"))


def bloom_filter_capacity(df: DataFrame) -> int:
    """Return the number of keys at which ``apply_bloom_filter`` reaches a false positive rate of about 1 in 6."""
    return _get_broadcast_limit(df) // _HASH_ENTRY_BYTES * _KEYS_PER_BLOCK


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str, lookup_key: str | None = None
) -> DataFrame:
    """Drop most rows whose ``key`` (a SQL expression) is not in ``lookup``, with no false negatives.

    This is a blocked Bloom filter. Its number of 64-bit blocks is fixed by the broadcast limit,
    regardless of the lookup's size; a larger lookup only raises the false positive rate.
    """
    num_blocks = _get_broadcast_limit(rows) // _HASH_ENTRY_BYTES
    lookup_keys_df = lookup.selectExpr(f"{lookup_key or key} AS _listed")
    if (
        num_blocks < 1
        or rows.selectExpr(key).schema[0].dataType != lookup_keys_df.schema[0].dataType
    ):
        return rows
    block_sql = f"pmod(xxhash64({{0}}), {num_blocks})".format
    mask_sql = "(shiftleft(1L, hash({0})) | shiftleft(1L, hash({0}, 1)))".format
    bloom_filter = lookup_keys_df.groupBy(
        expr(f"{block_sql('_listed')} AS _block")
    ).agg(expr(f"bit_or({mask_sql('_listed')}) AS _bits"))
    might_contain = (
        f"{block_sql(key)} = _block AND _bits & {mask_sql(key)} = {mask_sql(key)}"
    )
    return rows.join(broadcast(bloom_filter), expr(might_contain), "left_semi")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    *,
    spread_by: str,
    small: bool | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup with few rows per key. Supports inner, left, left_semi and left_anti.

    A small lookup is broadcast to avoid shuffling ``rows``. Otherwise ``rows`` is prefiltered with a
    Bloom filter (inner and semi joins only) and salted by ``spread_by``. Each lookup row is replicated
    only to the salt buckets that occur for its key, so rare keys need no extra copies.
    This scans the key column of ``rows`` twice; checkpoint expensive inputs first.
    """
    if fits_broadcast(lookup) if small is None else small:
        return rows.join(broadcast(lookup), key, how)
    if how in ("inner", "left_semi"):
        rows = apply_bloom_filter(rows, lookup, key)
    if spread_by == key:
        return rows.join(lookup, key, how)
    salted = _add_salt(rows, spread_by)
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def join_replicated(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Inner join ``rows``, salted by ``spread_by``, to a lookup replicated to every salt bucket.

    Use when ``rows`` is too expensive to scan twice and the lookup is much smaller but too large to broadcast.
    """
    num_salts = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), SALTS
    )
    salted = apply_bloom_filter(rows, lookup, key).withColumn(
        "_salt", pmod(F.hash(*spread_by), lit(num_salts))
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated_lookup, [key, "_salt"]).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, key: str, *aggregates: Column, spread_by: str
) -> DataFrame:
    """Add per-key aggregates to rows with a non-null key, like a window function but salted to avoid skew."""
    salted = _add_salt(rows, spread_by)
    summary = salted.groupBy(key).agg(*aggregates, collect_set("_salt").alias("_salt"))
    return salted.join(
        summary.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def join_as_of(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    date_column: str,
    *,
    highest_until: Iterable[str] = (),
    lowest_after: Iterable[str] = (),
) -> DataFrame:
    """Add aggregates of each key's past and future events, as of each row's date.

    Both DataFrames must have ``keys`` and ``date_column``. Each event column in ``highest_until`` yields
    its maximum up to and including the row's date, and each in ``lowest_after`` its minimum over later
    dates; the value is null if there is no such event. Both sides are first aggregated to one row per key
    and date, so each window partition is bounded by the number of dates, however skewed the key is.
    """
    past_columns = list(highest_until)
    future_columns = list(lowest_after)
    daily_aggregates = (
        events.select(*keys, date_column, *past_columns, *future_columns)
        .unionByName(rows.select(*keys, date_column), allowMissingColumns=True)
        .dropna(subset=[*keys, date_column])
        .groupBy(*keys, date_column)
        .agg(
            *[F.max(name).alias(name) for name in past_columns],
            *[F.min(name).alias(name) for name in future_columns],
        )
    )
    past_window = (
        Window.partitionBy(*keys)
        .orderBy(date_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    future_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(date_column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    as_of_values = daily_aggregates.select(
        *keys,
        date_column,
        *[F.max(name).over(past_window).alias(name) for name in past_columns],
        *[F.min(name).over(future_window).alias(name) for name in future_columns],
    )
    return rows.join(as_of_values, [*keys, date_column], "left")
