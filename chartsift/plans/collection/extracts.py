"""Extract documents, patient records and note text from the collection."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from chartsift.functions.dates import parse_iso_date
from chartsift.operators.documents import (
    DATE_FIELDS,
    ValueList,
    filter_by_values,
    materialize_iterable,
    select_documents,
)
from chartsift.operators.projection import Patterns, project_fields, prune_schema
from chartsift.operators.ranking import number_rows
from chartsift.period import AUDIT_YEAR, Period
from chartsift.runtime import resolve_output_dir
from chartsift.schemas import NOTE_SOURCE, TUMOUR_FORM_SOURCE, require_columns
from chartsift.sources import filesystem
from chartsift.sources.files import write_lines
from chartsift.sources.warehouse import (
    COHORTS,
    CURRENT,
    DOCUMENTS,
    PATIENTS,
    REQUESTS,
    Warehouse,
)

logger = logging.getLogger(__name__)

DEFAULT_SOURCES = (NOTE_SOURCE, TUMOUR_FORM_SOURCE)

# Large array fields in patient records, excluded by default.
BULKY_PATIENT_FIELDS = ("*.documents", "*.ecartsExamen")

# Placeholder patient id for documents of unidentified patients.
UNIDENTIFIED_PATIENT = "000000000"

_FILTER_COLUMNS = ("store_id", "id", "ipp", "source", *DATE_FIELDS)


@dataclass(frozen=True)
class Extract:
    """Extracted documents and their row count."""

    rows: DataFrame

    @cached_property
    def total(self) -> int:
        """The row count, computed from the filter columns without reading document contents."""
        return self.rows.count()

    def logged(self) -> DataFrame:
        """Log the row count and return the documents."""
        logger.info("extracting %d documents", self.total)
        return self.rows


def extract_documents(
    warehouse: Warehouse,
    patients: ValueList | None = None,
    *,
    period: Period | None = None,
    date_field: str = "dateDebut",
    sources: str | Iterable[str] = DEFAULT_SOURCES,
    snapshot: str = CURRENT,
    include: Patterns = None,
    exclude: Patterns = None,
    with_storage: bool = False,
) -> Extract:
    """Extract the selected document fields for one patient, a list of patients or all patients.

    ``with_storage`` adds the ``snapshot`` and ``stored_in`` (source file path) columns, each only
    if the documents do not already have a column of that name.
    """
    patients = materialize_iterable(patients)
    documents = warehouse.fields_of(
        DOCUMENTS, snapshot, include, exclude, _FILTER_COLUMNS, patients=patients
    )
    output_columns = prune_schema(documents.schema, include, exclude).names
    columns_to_drop = [name for name in documents.columns if name not in output_columns]
    if with_storage:
        metadata = {
            "snapshot": lit(snapshot),
            "stored_in": documents.metadataColumn("_metadata")["file_path"],
        }
        existing_names = {name.lower() for name in documents.columns}
        documents = documents.select(
            "*",
            *[
                value.alias(name)
                for name, value in metadata.items()
                if name not in existing_names
            ],
        )
    filtered = select_documents(
        documents,
        sources=sources,
        patients=patients,
        period=period,
        date_field=date_field,
    )
    return Extract(filtered.drop(*columns_to_drop))


def fetch_documents(
    warehouse: Warehouse,
    ids: ValueList,
    *,
    snapshot: str = CURRENT,
    include: Patterns = None,
    exclude: Patterns = None,
    limit_to_asked: bool = False,
) -> DataFrame:
    """Fetch documents by id from any source.

    An id may match multiple rows. ``limit_to_asked`` caps the row count at the number of
    requested ids, keeping the rows with the lowest ``store_id``.
    """
    ids = materialize_iterable(ids)
    documents = warehouse.fields_of(
        DOCUMENTS, snapshot, include, exclude, ["store_id", "id"], ids=ids
    )
    matched = filter_by_values(documents, "id", ids)
    if limit_to_asked:
        requested_count = ids.count() if isinstance(ids, DataFrame) else len(ids)
        numbered = number_rows(matched.select("store_id"), ["store_id"], "position")
        matched = filter_by_values(
            matched, "store_id", numbered.where(col("position") <= requested_count)
        )
    return project_fields(matched, include, exclude)


def fetch_patients(
    warehouse: Warehouse,
    patients: ValueList,
    *,
    snapshot: str = CURRENT,
    include: Patterns = None,
    exclude: Patterns = BULKY_PATIENT_FIELDS,
) -> DataFrame:
    """Fetch the records of the given patients. Any schema with an ``ipp`` column is supported."""
    patients = materialize_iterable(patients)
    records = warehouse.fields_of(
        PATIENTS, snapshot, include, exclude, ["ipp"], patients=patients
    )
    require_columns(records, ["ipp"], "the patient records")
    return project_fields(filter_by_values(records, "ipp", patients), include, exclude)


def cohort_documents(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_YEAR
) -> DataFrame:
    """Return the notes and tumour forms of all cohort members for a period, with their storage locations."""
    warehouse = Warehouse(spark, data_dir)
    return extract_documents(
        warehouse, warehouse.table(COHORTS), period=period, with_storage=True
    ).logged()


def patient_documents(
    spark: SparkSession, data_dir: str, patient: str = UNIDENTIFIED_PATIENT
) -> DataFrame:
    """Return all notes and tumour forms for one patient."""
    return extract_documents(Warehouse(spark, data_dir), patient).logged()


def documents_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full documents for the ids in the requests table."""
    warehouse = Warehouse(spark, data_dir)
    return fetch_documents(warehouse, warehouse.table(REQUESTS))


def patients_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all cohort members, excluding their document and exam arrays."""
    warehouse = Warehouse(spark, data_dir)
    return fetch_patients(warehouse, warehouse.table(COHORTS))


def project_document_fields(
    spark: SparkSession,
    data_dir: str,
    include: Patterns = (
        "store_id",
        "id",
        "date*",
        "type",
        "phrases.t*",
        "diagnostics",
    ),
    exclude: Patterns = ("dateFin", "*.type", "*.tagAvec"),
) -> DataFrame:
    """Return the selected fields of every document. Other fields are pruned at read time."""
    return Warehouse(spark, data_dir).fields_of(DOCUMENTS, CURRENT, include, exclude)


def export_note_texts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write each note as a tab-separated line of ``store_id`` and text, then read back and return the output.

    Files are written to ``notes/<year>`` or ``notes/undated``. ``mode`` is passed to ``write_lines``.
    """
    notes = select_documents(
        Warehouse(spark, data_dir).documents(), sources=NOTE_SOURCE
    ).where(isnotnull("texte"))
    lines = notes.select(
        when(parse_iso_date("dateDebut").isNull(), "undated")
        .otherwise(substring("dateDebut", 1, 4))
        .alias("folder"),
        concat_ws(
            "\t",
            col("store_id").cast("string"),
            regexp_replace("texte", r"[\t\r\n]", " "),
        ).alias("value"),
    )
    path = f"{resolve_output_dir(spark, 'texts', output_dir)}/notes"
    write_lines(lines, path, mode, folder_by="folder")
    stored_lines = spark.read.text(
        filesystem.literal(path), lineSep="\n", recursiveFileLookup=True
    )
    return stored_lines.select(
        substring_index("value", "\t", 1).cast("long").alias("store_id"),
        regexp_extract("_metadata.file_path", r"/(\w+)/[^/]+$", 1).alias("folder"),
        substring_index("value", "\t", -1).alias("note_text"),
    )
