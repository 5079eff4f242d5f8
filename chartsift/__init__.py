"""Search clinical notes and audit the coding of hospital stays on Spark."""

from chartsift.operators.audit import Audit
from chartsift.operators.dictionary import Dictionary
from chartsift.operators.stays import StayPolicy
from chartsift.period import Period
from chartsift.plans.audit.handover import report_from_extracts
from chartsift.plans.audit.reports import run_audit
from chartsift.plans.collection.extracts import (
    extract_documents,
    fetch_documents,
    fetch_patients,
)
from chartsift.plans.collection.patient_files import patient_files
from chartsift.plans.collection.promotion import promote
from chartsift.plans.collection.releases import changed_between, publish_changes
from chartsift.plans.collection.withdrawal import withdraw
from chartsift.plans.reconcile.deliveries import (
    check_folders,
    check_workbooks,
    list_changed_cells,
    list_changed_rows,
)
from chartsift.plans.reconcile.snapshots import check_tables
from chartsift.plans.search.keywords import search, search_snapshot
from chartsift.plans.vocabulary.stored import StoredVocabulary
from chartsift.runtime import build_session
from chartsift.sources.files import read_columns, read_delimited
from chartsift.sources.intake import load_delimited
from chartsift.sources.sql import DatabaseQuery
from chartsift.sources.tree_writer import write_text_tree
from chartsift.sources.trees import read_text_tree
from chartsift.sources.warehouse import Warehouse

__all__ = [
    "Audit",
    "DatabaseQuery",
    "Dictionary",
    "Period",
    "StayPolicy",
    "StoredVocabulary",
    "Warehouse",
    "build_session",
    "changed_between",
    "check_folders",
    "check_tables",
    "check_workbooks",
    "extract_documents",
    "fetch_documents",
    "fetch_patients",
    "list_changed_cells",
    "list_changed_rows",
    "load_delimited",
    "patient_files",
    "promote",
    "publish_changes",
    "read_columns",
    "read_delimited",
    "read_text_tree",
    "report_from_extracts",
    "run_audit",
    "search",
    "search_snapshot",
    "withdraw",
    "write_text_tree",
]
