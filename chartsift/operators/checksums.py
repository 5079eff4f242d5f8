"""Range checksums for finding the few differing rows of two large tables without shuffling the rest.

Rows are hashed map-side. The hashes of both tables are XORed per key range, so equal rows cancel out,
and only ranges with a non-zero checksum are rechecked at a finer granularity. Tables are usually stored
roughly in key order, so a task shuffles one checksum for many rows; in any other order it shuffles
at most one per row. The probability of a hash collision between two different rows is 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    isnull,
    length,
    lit,
    map_entries,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from chartsift.operators.joins import apply_bloom_filter
from chartsift.runtime import materialize_to_storage
from chartsift.schemas import quoted

# Number of trailing hex digits or characters dropped from a key to get its range, from coarse to fine.
_LEVELS = (2, 1, 0)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps, which Spark cannot compare, to sorted arrays of entries."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        values = transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return sort_array(map_entries(values))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: to_comparable(item, data_type.elementType))
    fields = [
        to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return when(value.isNotNull(), struct(*fields))


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (ArrayType, MapType, StructType))


def as_text(value: Column, data_type: DataType) -> Column:
    return to_json(value) if _is_nested(data_type) else value.cast("string")


def _common_type(dfs: Sequence[DataFrame], name: str) -> DataType:
    types = [df.schema[name].dataType for df in dfs]
    if types[0] == types[1]:
        return types[0]
    return (
        dfs[0]
        .select(quoted(name))
        .union(dfs[1].select(quoted(name)))
        .schema[0]
        .dataType
    )


def _hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Return the expressions to hash for a value, encoding the nulls and array boundaries that Spark's hash ignores."""
    value = to_comparable(value, data_type)
    return [value, isnull(value), *([to_json(value)] if _is_nested(data_type) else [])]


def _aligned_hash_inputs(dfs: Sequence[DataFrame], name: str) -> list[list[Column]]:
    """Return each table's ``_hash_inputs`` for a column, casting mismatched types to a common numeric or string type."""
    value = col(quoted(name))
    types = [df.schema[name].dataType for df in dfs]
    if types[0].simpleString() == types[1].simpleString():
        return [_hash_inputs(value, types[0])] * 2
    if all(isinstance(data_type, NumericType) for data_type in types):
        return [_hash_inputs(value.cast(_common_type(dfs, name)), types[0])] * 2
    return [
        _hash_inputs(as_text(value, data_type), StringType()) for data_type in types
    ]


def _to_sortable_key(value: Column, data_type: DataType) -> tuple[Column, bool]:
    """Cast integral and date keys to long and others to string. Return the key and whether it is numeric."""
    if isinstance(data_type, (IntegralType, DateType)):
        return (unix_date(value) if isinstance(data_type, DateType) else value).cast(
            "long"
        ), True
    # Adding zero normalizes -0.0 to 0.0, so these equal values produce the same string.
    return (
        as_text(value + 0 if isinstance(data_type, NumericType) else value, data_type),
        False,
    )


def _hash_key_range(keys: Sequence[tuple[Column, DataType]], level: int) -> Column:
    """Hash the range that contains a row's key. Level 0 hashes the key itself."""
    last_key, is_numeric = _to_sortable_key(*keys[-1])
    prefix = (
        shiftright(last_key, 4 * level)
        if is_numeric
        else F.left(last_key, length(last_key) - level)
    )
    values = [*(key for key, _ in keys[:-1]), prefix]
    return xxhash64(*values, *map(isnull, values))


def find_diff_candidates(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Drop from both tables nearly all rows that match on the shared columns. ``keys`` must be unique.

    Each level passes its mismatched ranges to the next as a fixed-size Bloom filter. Exceeding its
    capacity only adds false positives, which are always kept on both sides.
    """
    key_types = [_common_type((left, right), key) for key in keys]
    typed_keys = [
        (col(quoted(key)).cast(data_type), data_type)
        for key, data_type in zip(keys, key_types)
    ]
    shared_columns = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    ranges = {f"_range{level}": _hash_key_range(typed_keys, level) for level in _LEVELS}

    hash_inputs = [[_hash_inputs(*key)] * 2 for key in typed_keys] + [
        _aligned_hash_inputs((left, right), name) for name in shared_columns
    ]
    left_hashes, right_hashes = (
        df.select(*ranges.values(), xxhash64(*chain(*inputs))).toDF(*ranges, "hash")
        for df, inputs in zip((left, right), zip(*hash_inputs))
    )
    candidates = row_hashes = materialize_to_storage(
        left_hashes.union(right_hashes), "row-hashes"
    )
    for level in ranges:
        mismatches = (
            candidates.groupBy(level)
            .agg(bit_xor("hash").alias("checksum"))
            .where("checksum != 0")
        )
        candidates = apply_bloom_filter(row_hashes, mismatches, level)
    # Materialize to avoid replanning every level for both sides after each stage.
    mismatches = materialize_to_storage(mismatches.select(level), "suspects")
    left, right = (
        apply_bloom_filter(side.withColumn(level, ranges[level]), mismatches, level)
        for side in (left, right)
    )
    return left.drop(level), right.drop(level)


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``keys`` in ranges that may contain duplicates: those with more rows than bits set in their key bitmap."""
    typed_keys = [(col(quoted(key)), df.schema[key].dataType) for key in keys]
    last_key, is_numeric = _to_sortable_key(*typed_keys[-1])
    bit_position = (
        last_key.bitwiseAND(15).cast("int")
        if is_numeric
        else F.ascii(F.right(last_key, lit(1)))
    )
    bucketed = df.select(
        *map(quoted, keys),
        _hash_key_range(typed_keys, 1).alias("_range"),
        bit_position.alias("_place"),
    )
    has_collision = expr(
        "count(*) > zeroifnull(bit_count(bit_or(shiftleft(1L, _place)))) AS crowded"
    )
    collision_ranges = bucketed.groupBy("_range").agg(has_collision).where("crowded")
    return apply_bloom_filter(bucketed, collision_ranges, "_range").drop(
        "_range", "_place"
    )
