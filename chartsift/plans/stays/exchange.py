"""Export stay lists as delimited files and ingest those delivered by other hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartsift.functions import codes, delimited
from chartsift.functions.dates import parse_iso_date
from chartsift.operators.documents import select_documents
from chartsift.operators.file_diff import is_table
from chartsift.operators.shaping import with_columns_no_inline, spread
from chartsift.operators.stays import STAY_COLUMNS, with_stay_columns
from chartsift.runtime import resolve_output_dir
from chartsift.schemas import STAY_SOURCE
from chartsift.sources.files import decode_files, read_export, store, write_delimited
from chartsift.sources.intake import TableLayout, load_tree
from chartsift.sources.trees import FileTree
from chartsift.sources.warehouse import FILES, Warehouse

STAY_EXTRACT_SCHEMA = (
    "store_id bigint, patient_ipp string, code_visite string, entreele date, sortie date, "
    "diagcodes string, actes string"
)
STAY_LIST_SCHEMA = (
    "patient_ipp string NOT NULL, code_visite string NOT NULL, entreele date NOT NULL, sortie date, "
    "diagcodes string, remarque string"
)


def pack_stays(documents: DataFrame) -> DataFrame:
    """Return stays with their code arrays serialized in the string format that existing consumers expect."""
    packed_columns = {
        "_diagcodes": codes.packed_diagnoses("diagnostics.uri"),
        "_actes": codes.packed_procedures("actes.uri"),
    }
    stays = with_stay_columns(
        select_documents(documents, sources=STAY_SOURCE).withColumns(packed_columns)
    )
    return stays.withColumns(
        {"diagcodes": col("_diagcodes"), "actes": col("_actes")}
    ).select(*STAY_COLUMNS)


def export_packed_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the packed stays to ``stays`` as semicolon-separated files, then read back and return the export."""
    path = f"{resolve_output_dir(spark, 'stays', output_dir)}/stays"
    write_delimited(pack_stays(Warehouse(spark, data_dir).documents()), path)
    return read_export(spark, path, STAY_EXTRACT_SCHEMA)


def parse_stay_lists(files: DataFrame, separator: str = ",") -> DataFrame:
    """Parse delimited files (``file_path``, ``text``) into typed rows, resolving columns by header name.

    A row is ``valid`` if both IDs and both dates are present and admission is on or before discharge.
    """
    with_records = with_columns_no_inline(
        spread(files, "file_path"), records=delimited.records("text", separator)
    )
    with_header = with_columns_no_inline(
        with_records,
        names=delimited.header("records", separator),
        rows=delimited.body("records"),
    )
    rows = with_header.selectExpr(
        "file_path", "names", "posexplode(rows) AS (place, record)"
    )
    rows = with_columns_no_inline(rows, cells=delimited.cells("record", separator))
    columns = ("patient_ipp", "code_visite", "entreele", "sortie", "diagcodes")
    return (
        with_columns_no_inline(
            rows,
            **{
                name: delimited.get_cell_by_name("cells", "names", lit(name))
                for name in columns
            },
        )
        .selectExpr("file_path", "place + 1 AS row_number", *columns)
        .withColumns(
            {"entreele": parse_iso_date("entreele"), "sortie": parse_iso_date("sortie")}
        )
        .withColumn("diagcodes", codes.split_codes("diagcodes"))
        .selectExpr(
            "*",
            "(isnotnull(patient_ipp) AND isnotnull(code_visite) AND entreele <= sortie) IS TRUE AS valid",
        )
    )


def read_stay_csv_files(
    spark: SparkSession,
    data_dir: str,
    path_prefix: str = "actual/",
    separator: str = ",",
    output_dir: str | None = None,
) -> DataFrame:
    """Load the delivered stay lists into ``stays``. Invalid rows are also written to ``quarantine``."""
    files = (
        Warehouse(spark, data_dir)
        .table(FILES)
        .where(col("file_path").startswith(path_prefix) & is_table("file_path"))
    )
    folder = resolve_output_dir(spark, "delivered-stays", output_dir)
    stays = store(parse_stay_lists(decode_files(files), separator), f"{folder}/stays")
    store(stays.where(~col("valid")), f"{folder}/quarantine")
    return stays


def vet_stay_lists(
    spark: SparkSession,
    data_dir: str,
    path_prefix: str = "actual/",
    separator: str = ",",
    output_dir: str | None = None,
) -> DataFrame:
    """Validate each delivered stay list and report its status, loaded and rejected row counts, and schema drift.

    Rows and errors are stored alongside the report. Use ``load_delimited`` for a filesystem directory and any schema.
    """
    stay_files = FileTree.stored(
        Warehouse(spark, data_dir).table(FILES), path_prefix
    ).where(is_table())
    return load_tree(
        stay_files,
        TableLayout.of(STAY_LIST_SCHEMA),
        resolve_output_dir(spark, "intake", output_dir),
        separator,
    ).files
