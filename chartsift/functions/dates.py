"""Column expressions for dates. All audit comparisons use calendar-day granularity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    date_add,
    date_format,
    date_sub,
    datediff,
    regexp_extract,
    sort_array,
    trunc,
    try_to_date,
    zip_with,
)

REPORT_DATE_FORMAT = "dd/MM/yyyy"

_ISO_DATE_PREFIX = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_iso_date(timestamp: Column | str) -> Column:
    """Parse the date part of an ISO timestamp, returning null if it is invalid.

    The time zone is deliberately ignored so that a note written at 00:30 keeps its local date.
    """
    return try_to_date(regexp_extract(timestamp, _ISO_DATE_PREFIX, 0))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def format_report_date(date: Column | str) -> Column:
    """Format a date for the reports read by medical coders."""
    return date_format(date, REPORT_DATE_FORMAT)


def longest_gap(dates: Column, start_date: Column, end_date: Column) -> Column:
    """Return the maximum number of consecutive days in the inclusive range missing from the distinct ``dates``."""
    sorted_dates = sort_array(dates)
    prev_dates = array_prepend(sorted_dates, date_sub(start_date, 1))
    next_dates = array_append(sorted_dates, date_add(end_date, 1))
    return array_max(
        zip_with(
            next_dates, prev_dates, lambda later, earlier: datediff(later, earlier) - 1
        )
    )
