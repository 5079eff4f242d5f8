"""Hospital stays: flattening, audit eligibility, billing groups, and joining notes to stays."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    exists,
    explode,
    expr,
    isnull,
    lit,
    rlike,
    when,
)

from chartsift.functions import codes
from chartsift.functions.dates import parse_iso_date
from chartsift.operators.documents import ValueList, select_documents
from chartsift.period import Period
from chartsift.schemas import STAY_SOURCE, require_columns

STAY_COLUMNS = (
    "store_id",
    "patient_ipp",
    "code_visite",
    "entreele",
    "sortie",
    "diagcodes",
    "actes",
)
BILLING_COLUMNS = ("code_visite", "ghm_code", "ghm_lib", "sortie")

# The range join between notes and stays uses time buckets of this many days plus the lookback.
_SLICE_DAYS = 8
_CELL_DAYS = 32
# Clamp dates to this range when bucketing, so a sentinel date such as 9999-12-31 cannot
# explode a stay into too many rows. The exact date predicate is still applied afterwards.
_SLICED_ERA = ("1990-01-01", "2060-01-01")


@dataclass(frozen=True)
class StayPolicy:
    """Rules for which stays are eligible for the audit and which notes belong to them.

    Short stays and radiotherapy stays are reimbursed the same regardless of additional codes.
    Both exclusions are regular expressions searched for in each code; ``None`` disables one.
    ``lookback_days`` maps a note type to how many days before admission it may be dated.
    """

    longer_than_days: int = 2
    excluded_procedures: str | None = "ZZNL|ZZMK"
    excluded_diagnoses: str | None = "Z51.0"
    lookback_days: Mapping[str, int] = field(
        default_factory=lambda: {"CR d'anesthésie": 90}
    )

    def exclusion(self, period: Period) -> Column:
        """Return the reason a stay is excluded from the audit, or null if it is eligible."""

        def any_code_matches(column: str, pattern: str | None) -> Column:
            return (
                exists(column, lambda code: rlike(code, lit("(?s)" + pattern)))
                if pattern
                else lit(False)
            )

        return (
            when(expr("(entreele <= sortie) IS NOT TRUE"), "bad_dates")
            .when(~period.covers("sortie"), "outside_period")
            .when(stay_length() <= self.longer_than_days, "too_short")
            .when(
                any_code_matches("actes", self.excluded_procedures),
                "radiotherapy_procedure",
            )
            .when(
                any_code_matches("diagcodes", self.excluded_diagnoses),
                "radiotherapy_diagnosis",
            )
        )

    def lookback(self, note_type: Column) -> Column:
        """Return how many days before admission a note of this type may be dated."""
        days_expr = lit(0)
        for type_name, allowed_days in self.lookback_days.items():
            days_expr = when(note_type == type_name, allowed_days).otherwise(days_expr)
        return days_expr

    @property
    def lookbacks(self) -> list[int]:
        """All possible values of ``lookback``, in ascending order."""
        return sorted({0, *self.lookback_days.values()})


DEFAULT_POLICY = StayPolicy()


def stay_length() -> Column:
    """Return the number of days from admission to discharge."""
    return datediff("sortie", "entreele")


def with_stay_columns(documents: DataFrame) -> DataFrame:
    """Add the ``STAY_COLUMNS`` to billing documents."""
    require_columns(
        documents,
        ["store_id", "id", "ipp", "dateDebut", "dateFin", "actes", "diagnostics"],
        "the stays",
    )
    return documents.withColumns(
        {
            "patient_ipp": col("ipp"),
            "code_visite": codes.strip_namespace("id", codes.STAY_NAMESPACE),
            "entreele": parse_iso_date("dateDebut"),
            "sortie": parse_iso_date("dateFin"),
            "diagcodes": codes.diagnosis_codes("diagnostics.uri"),
            "actes": codes.procedure_codes("actes.uri"),
        }
    )


def select_stays(
    documents: DataFrame,
    *,
    patients: ValueList | None = None,
    period: Period | None = None,
    date_field: str = "dateFin",
) -> DataFrame:
    """Return one row per stay in a document collection, optionally filtered by patients and period.

    The period applies to the discharge date, or to the admission date with ``date_field="dateDebut"``.
    """
    return with_stay_columns(
        select_documents(
            documents,
            sources=STAY_SOURCE,
            patients=patients,
            period=period,
            date_field=date_field,
        )
    )


def select_eligible_stays(
    documents: DataFrame,
    period: Period,
    policy: StayPolicy = DEFAULT_POLICY,
    patients: ValueList | None = None,
) -> DataFrame:
    """Return stays discharged in the period and eligible under the policy, optionally filtered by patients."""
    return select_stays(documents, patients=patients, period=period).where(
        isnull(policy.exclusion(period))
    )


def billing_groups(billing: DataFrame, period: Period) -> DataFrame:
    """Return the distinct billing groups of stays discharged in the period, with ``code_severite``."""
    require_columns(billing, BILLING_COLUMNS, "the billing rows")
    return (
        billing.where(period.covers("date(sortie)"))
        .select(col("code_visite").cast("string"), "ghm_code", "ghm_lib")
        .distinct()
        .withColumn("code_severite", codes.severity_code("ghm_code"))
    )


def highest_severity(billing: DataFrame) -> DataFrame:
    """Return the maximum billed ``severity`` (1 to 4) for each ``code_visite`` that has one."""
    levels = billing.select(
        "code_visite", codes.severity_level("ghm_code").alias("severity")
    ).dropna()
    return levels.groupBy("code_visite").agg(F.max("severity").alias("severity"))


def _time_slice(date_sql: str, lookback_sql: str) -> str:
    min_date, max_date = _SLICED_ERA
    return f"unix_date(least(greatest({date_sql}, DATE '{min_date}'), DATE '{max_date}')) DIV ({lookback_sql} + {_SLICE_DAYS})"


def _cell_key(bucket_sql: str) -> str:
    return f"shiftleft({bucket_sql}, 32) + pmod(xxhash64(patient_ipp), {2**32})"


def note_cell() -> Column:
    """Return a numeric key from the 32-day bucket of ``doc_day`` and a ``patient_ipp`` hash, ordered by time first."""
    return expr(_cell_key(_time_slice("doc_day", str(_CELL_DAYS - _SLICE_DAYS))))


def stay_cells(policy: StayPolicy = DEFAULT_POLICY) -> Column:
    """Return an array of all ``note_cell`` keys that a stay's notes can have."""
    date_bounds = f"date_sub(entreele, {policy.lookbacks[-1]})", "sortie"
    first_bucket, last_bucket = (
        _time_slice(bound, str(_CELL_DAYS - _SLICE_DAYS)) for bound in date_bounds
    )
    return expr(
        f"transform(sequence({first_bucket}, {last_bucket}), month -> {_cell_key('month')})"
    )


def stay_windows(stays: DataFrame, policy: StayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Explode each stay into one row per lookback and overlapping time bucket, with the window start in ``opens``."""
    buckets_sql = f"sequence({_time_slice('opens', '_lookback')}, {_time_slice('sortie', '_lookback')})"
    return (
        stays.withColumn("_lookback", explode(lit(policy.lookbacks)))
        .selectExpr("*", "date_sub(entreele, _lookback) AS opens")
        .where("opens <= sortie")
        .selectExpr("*", f"explode({buckets_sql}) AS _slice")
    )


def window_keys(patient_column: str) -> tuple[str, str]:
    """Return SQL expressions that hash the ``in_window`` join key, for the event side and the window side."""
    event_key = (
        f"xxhash64({patient_column}, lookback, {_time_slice('doc_day', 'lookback')})"
    )
    return event_key, "xxhash64(patient_ipp, _lookback, _slice)"


def in_window(patient_column: str) -> Column:
    """Build the condition joining ``stay_windows`` to rows with ``patient_column``, ``doc_day`` and ``lookback``."""
    key_condition = f"patient_ipp = {patient_column} AND _lookback = lookback AND _slice = {_time_slice('doc_day', 'lookback')}"
    return expr(f"{key_condition} AND doc_day >= opens AND doc_day <= sortie")


def join_to_stays(
    stays: DataFrame,
    events: DataFrame,
    policy: StayPolicy = DEFAULT_POLICY,
    how: str = "inner",
) -> DataFrame:
    """Range-join each stay to the same patient's events dated within it.

    ``events`` has ``patient_ipp``, ``doc_day`` and ``lookback``, the number of days an event may
    precede admission. An event matches every stay that covers it. The join key includes a time bucket
    as well as the patient, which spreads skewed patients across tasks and compares each event only
    with nearby stays. With ``how="left"``, a stay gets one null-padded row per unmatched bucket.
    """
    joined = stay_windows(stays, policy).join(
        events.withColumnRenamed("patient_ipp", "_ipp"), in_window("_ipp"), how
    )
    return joined.drop("_ipp", "_lookback", "_slice", "opens")
