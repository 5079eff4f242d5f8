"""Partition layout of published tables, and the filters that prune those partitions.

Rows are partitioned into ``_bucket=B`` by a hash of the patient ID, and documents further into ``_year=Y``.
A table read from this layout records it in the metadata of the two source columns. The filters here
then prune files by path before the scan starts; any other table is returned unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from chartsift.period import Period

BUCKET_COLUMN = "_bucket"
YEAR_COLUMN = "_year"

# Column metadata keys: the bucket count on the bucketing column, and a marker on the year's source column.
BUCKETS_METADATA_KEY = "chartsift.buckets"
YEARS_METADATA_KEY = "chartsift.years"

# Years outside this range are placeholders and are clamped to the first or last partition.
_FIRST_YEAR, _LAST_YEAR = 1980, 2060

# A predicate with more ranges would cost more to plan than it saves.
_MAX_RANGES = 128


def bucket_of(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(num_buckets)).cast("int")


def year_of(timestamp_col: str) -> Column:
    """Return the year partition for a column of ISO timestamps, or 0 for values that do not start with a year."""
    year = regexp_extract(timestamp_col, "^[0-9]{4}", 0).try_cast("int")
    return when(year.isNull(), 0).otherwise(
        least(greatest(year, lit(_FIRST_YEAR)), lit(_LAST_YEAR))
    )


def collect_bucket_ids(keys_df: DataFrame, column: str, num_buckets: int) -> list[int]:
    """Collect the distinct bucket IDs of the keys. At most ``num_buckets`` values reach the driver."""
    return keys_df.select(
        sort_array(collect_set(bucket_of(column, num_buckets)))
    ).first()[0]


def _partition_value(df: DataFrame, partition_col: str) -> Column | None:
    """Parse a partition value from each row's file path. Return None unless ``df`` is a single batch file scan."""
    if (
        df.isStreaming
        or df._jdf.queryExecution().analyzed().collectLeaves().size() != 1
    ):
        return None
    try:
        path = df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return None
    return regexp_extract(
        path, rf"/{partition_col}=([0-9]+)(/{YEAR_COLUMN}=[0-9]+)?/[^/]+$", 1
    ).try_cast("int")


def prune_by_bucket(df: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Skip the bucket partitions that cannot contain any ``column`` value of ``keys_df``."""
    field = df.schema[column]
    if (
        BUCKETS_METADATA_KEY not in field.metadata
        or keys_df.schema[column].dataType != field.dataType
    ):
        return df
    if (bucket := _partition_value(df, BUCKET_COLUMN)) is None:
        return df
    return df.where(
        bucket.isNull()
        | bucket.isin(
            collect_bucket_ids(keys_df, column, field.metadata[BUCKETS_METADATA_KEY])
        )
    )


def prune_by_year(df: DataFrame, column: str, period: Period) -> DataFrame:
    """Skip the year partitions that cannot contain a ``column`` timestamp within the period."""
    if (
        YEARS_METADATA_KEY not in df.schema[column].metadata
        or (year := _partition_value(df, YEAR_COLUMN)) is None
    ):
        return df
    start_year = min(period.start.year, _LAST_YEAR) if period.start else _FIRST_YEAR
    end_year = max(period.end.year, _FIRST_YEAR) if period.end else _LAST_YEAR
    return df.where(year.isNull() | year.between(start_year, end_year))


def prune_by_range(df: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Apply range predicates that enable page skipping on a table sorted by a 64-bit integer ``column``.

    The keys are covered by about a hundred ranges at most, as narrow as that limit allows, and only
    the bounds are collected to the driver. Non-matching rows within the ranges also pass the filter.
    """
    shifts = keys_df.selectExpr(column, "explode(sequence(0, 60, 2)) AS shift")
    range_counts = shifts.groupBy("shift").agg(
        expr(f"approx_count_distinct(shiftright({column}, shift)) AS ranges")
    )
    min_shift = min(
        (
            shift
            for shift, num_ranges in range_counts.collect()
            if num_ranges <= _MAX_RANGES
        ),
        default=0,
    )
    ranges = (
        keys_df.groupBy(shiftright(column, min_shift))
        .agg(F.min(column), F.max(column))
        .dropna()
    )
    predicates = [
        f"{column} >= {low}L AND {column} <= {high}L"
        for _, low, high in ranges.collect()
    ]
    return df.where(" OR ".join(predicates) or "false")
