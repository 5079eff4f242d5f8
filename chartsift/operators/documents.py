"""Filter documents by source, type, ID, patient and date."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartsift.operators.joins import fits_broadcast, join_lookup
from chartsift.operators.layout import (
    BUCKETS_METADATA_KEY,
    prune_by_bucket,
    prune_by_year,
)
from chartsift.period import Period
from chartsift.schemas import quoted, require_columns

# A single value, an iterable, or a DataFrame with the values in a column named after the filtered column.
ValueList = str | Iterable[str] | DataFrame

DATE_FIELDS = ("dateDebut", "dateFin")

# Short lists become an IN predicate pushed down to the scan. Longer ones are joined to avoid bloating the plan.
MAX_INLINE_VALUES = 1000


def as_list(values: str | Iterable[str] | None) -> list[str]:
    """Normalize a string, an iterable of strings or ``None`` to a list."""
    return (
        [values] if isinstance(values, str) else [] if values is None else list(values)
    )


def as_table(spark: SparkSession, column: str, value_list: ValueList) -> DataFrame:
    """Convert a ``ValueList`` to a DataFrame containing only ``column``."""
    if isinstance(value_list, DataFrame):
        require_columns(value_list, [column], "the list")
        return value_list.select(column)
    values = [str(value) for value in as_list(value_list) if value is not None]
    return spark.createDataFrame(pa.table({column: pa.array(values, pa.string())}))


def materialize_iterable(values: ValueList | None) -> DataFrame | list[str] | None:
    """Convert values to a list so they can be iterated repeatedly. DataFrames and ``None`` pass through."""
    return (
        values if values is None or isinstance(values, DataFrame) else as_list(values)
    )


def filter_by_values(
    df: DataFrame, column: str, values: ValueList, or_where: Column | None = None
) -> DataFrame:
    """Keep rows whose ``column`` is in ``values`` or that satisfy ``or_where``. Duplicate values have no effect."""
    if not isinstance(values, DataFrame):
        values = [str(value) for value in as_list(values) if value is not None]
        if len(values) <= MAX_INLINE_VALUES:
            is_match = col(column).isin(values)
            return df.where(is_match if or_where is None else is_match | or_where)
    values_df = as_table(df.sparkSession, column, values)
    join_options = {
        "spread_by": "store_id" if "store_id" in df.columns else column,
        "small": fits_broadcast(values_df),
    }
    if or_where is None:
        filtered = join_lookup(
            df, values_df.distinct(), column, "left_semi", **join_options
        )
    else:
        flagged = join_lookup(
            df,
            values_df.distinct().withColumn("_listed", lit(True)),
            column,
            "left",
            **join_options,
        )
        filtered = flagged.where(col("_listed") | or_where)
    return filtered.select(*[quoted(name) for name in df.columns])


def _in_range(
    value: Column, lower_bound: str | None, upper_bound: str | None
) -> Column:
    condition = value.isNotNull()
    if lower_bound is not None:
        condition &= value >= str(lower_bound)
    if upper_bound is not None:
        condition &= value <= str(upper_bound)
    return condition


def select_documents(
    documents: DataFrame,
    *,
    sources: str | Iterable[str] | None = None,
    types: str | Iterable[str] | None = None,
    ids: ValueList | None = None,
    patients: ValueList | None = None,
    patient_range: tuple[str | None, str | None] | None = None,
    period: Period | None = None,
    date_field: str = "dateDebut",
) -> DataFrame:
    """Return the documents that match all given filters, with their columns unchanged.

    Empty ``sources`` or ``types`` are ignored, whereas empty ``ids`` or ``patients`` match nothing.
    A patient matches if they are in ``patients`` or within the inclusive ``patient_range``, either
    bound of which may be ``None``; IDs are always compared as strings. ``period`` applies to the date
    part of ``date_field``. For a published snapshot, partitions are pruned by patient and period.
    """
    if date_field not in DATE_FIELDS:
        raise ValueError(
            f"a period applies to {' or '.join(DATE_FIELDS)}, not to {date_field!r}"
        )
    if allowed_values := as_list(sources):
        documents = documents.where(col("source").isin(allowed_values))
    if allowed_values := as_list(types):
        documents = documents.where(col("type.libelle").isin(allowed_values))
    if period is not None:
        documents = prune_by_year(documents, date_field, period).where(
            period.covers_timestamp(date_field)
        )
    in_range = (
        None
        if patient_range in (None, (None, None))
        else _in_range(col("ipp"), *patient_range)
    )
    patients = materialize_iterable(patients)
    if (
        patients is not None
        and in_range is None
        and BUCKETS_METADATA_KEY in documents.schema["ipp"].metadata
    ):
        documents = prune_by_bucket(
            documents, "ipp", as_table(documents.sparkSession, "ipp", patients)
        )
    if ids is not None:
        documents = filter_by_values(documents, "id", ids)
    if patients is not None:
        return filter_by_values(documents, "ipp", patients, or_where=in_range)
    return documents if in_range is None else documents.where(in_range)
