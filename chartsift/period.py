"""Inclusive date ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull

from chartsift.functions.dates import parse_iso_date


def parse_date(value: date | str) -> date:
    """Convert a date or ``yyyy-MM-dd`` string to a ``date``, raising ``ValueError`` for anything else."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    try:
        return datetime.strptime(value, "%Y-%m-%d").date()
    except (TypeError, ValueError):
        raise ValueError(f"{value!r} is not a day in the form yyyy-MM-dd") from None


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``end``, inclusive. A bound of ``None`` leaves that side unbounded."""

    start: date | str | None = None
    end: date | str | None = None

    def __post_init__(self) -> None:
        for bound in ("start", "end"):
            if getattr(self, bound) is not None:
                object.__setattr__(self, bound, parse_date(getattr(self, bound)))
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    def require_at_most(self, max_days: int) -> None:
        """Raise ``ValueError`` if the period is unbounded or ends more than ``max_days`` days after it starts."""
        if not (self.start and self.end) or (self.end - self.start).days > max_days:
            raise ValueError(
                f"the period must end at most {max_days} days after it starts"
            )

    def covers(self, date_column: str) -> Column:
        """Return a predicate that tests whether a date column is within the period; false for null."""
        predicates = [f"{date_column} IS NOT NULL"]
        if self.start:
            predicates.append(f"{date_column} >= DATE '{self.start}'")
        if self.end:
            predicates.append(f"{date_column} <= DATE '{self.end}'")
        return expr(" AND ".join(predicates))

    def covers_timestamp(self, timestamp_column: str) -> Column:
        """Return a predicate that tests whether the date part of an ISO timestamp string is within the period.

        ISO dates sort lexicographically, so the bounds are compared with the raw column. Unlike a filter
        on the parsed date, this allows Parquet predicate pushdown to skip entire row groups.
        """
        predicates = [f"{timestamp_column} IS NOT NULL"]
        if self.start:
            predicates.append(f"{timestamp_column} >= '{self.start}'")
        if self.end:
            predicates.append(
                f"{timestamp_column} < '{self.end.isoformat()[:8]}{self.end.day + 1:02d}'"
            )
        return expr(" AND ".join(predicates)) & isnotnull(
            parse_iso_date(timestamp_column)
        )


def split_at(cutoff: date | str) -> tuple[Period, Period]:
    """Return two periods: dates before ``cutoff``, and dates on or after it."""
    return Period(end=parse_date(cutoff) - timedelta(days=1)), Period(start=cutoff)


# Default discharge period for the built-in jobs.
AUDIT_YEAR = Period("2023-01-01", "2023-12-31")
