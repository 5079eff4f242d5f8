"""Column expressions for diagnosis (ICD-10), procedure (CCAM) and billing-group (GHM) codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_overlap,
    coalesce,
    expr,
    length,
    lit,
    nullif,
    replace,
    substring,
    when,
)

# Namespace prefixes on stay numbers and codes in the document collection.
STAY_NAMESPACE = "PMSI_"
PROCEDURE_NAMESPACE = "ccam:"
DIAGNOSIS_NAMESPACE = "cim10:"

CATEGORY_LENGTH = 3
SEVERITY_LEVELS = ("1", "2", "3", "4")


def array_or_empty(values: Column | str) -> Column:
    """Coalesce a null array to an empty array."""
    return coalesce(values, array())


def list_length(values: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(values), lit(0))


def strip_namespace(value: Column | str, namespace: str) -> Column:
    """Remove every occurrence of a namespace."""
    return replace(value, lit(namespace), lit(""))


def split_codes(text: str) -> Column:
    """Split a manually entered comma-separated list into distinct, trimmed, non-empty codes, in order. Never null."""
    return expr(
        f"array_distinct(array_remove(transform(split(coalesce({text}, ''), ','), code -> trim(code)), ''))"
    )


def with_categories(codes: str) -> Column:
    """Insert each diagnosis code's category (its first three characters) after it, then deduplicate."""
    return expr(
        f"array_distinct(flatten(transform({codes}, code -> array(code, left(code, {CATEGORY_LENGTH})))))"
    )


def categories(diagcodes: Column | str) -> Column:
    """Filter a stay's ``diagcodes`` to the three-character categories."""
    return F.filter(diagcodes, lambda code: length(code) == CATEGORY_LENGTH)


def _strip_namespace_sql(uris: str, namespace: str) -> str:
    return f"filter(transform(coalesce({uris}, array()), uri -> replace(uri, '{namespace}')), code -> code != '')"


def procedure_codes(uris: str) -> Column:
    """Extract distinct procedure codes from an array of URIs. The result and its elements are never null."""
    return expr(f"array_distinct({_strip_namespace_sql(uris, PROCEDURE_NAMESPACE)})")


def diagnosis_codes(uris: str) -> Column:
    """Extract distinct, non-null diagnosis codes and their categories from an array of URIs.

    Including the category lets a billed ``C78.0`` cover a dictionary's ``C78``, but not the reverse.
    """
    return with_categories(_strip_namespace_sql(uris, DIAGNOSIS_NAMESPACE))


def _concat_codes(codes_sql: str) -> Column:
    return expr(
        f"aggregate({codes_sql}, '', (text, piece) -> if(contains(text, piece), text, text || ',' || piece))"
    )


def packed_procedures(uris: str) -> Column:
    """Serialize procedures to the exchange format ``,A,B``, skipping any code already present as a substring."""
    return _concat_codes(_strip_namespace_sql(uris, PROCEDURE_NAMESPACE))


def packed_diagnoses(uris: str) -> Column:
    """Serialize diagnoses to the exchange format ``,K20.4,K20,N31,N31``: each code, then its category."""
    entry_sql = f"if(length(code) < {CATEGORY_LENGTH}, code, code || ',' || left(code, {CATEGORY_LENGTH}))"
    return _concat_codes(
        f"transform({_strip_namespace_sql(uris, DIAGNOSIS_NAMESPACE)}, code -> {entry_sql})"
    )


def codes_overlap(left: Column | str, right: Column | str) -> Column:
    """Return whether two arrays have a code in common, or false if either is null."""
    return coalesce(arrays_overlap(left, right), lit(False))


def severity_code(group_code: Column | str) -> Column:
    """Return the last character of a billing-group code, or null if the code is null or empty."""
    return nullif(substring(group_code, -1, 1), lit(""))


def severity_level(group_code: Column | str) -> Column:
    """Return a billing group's severity (1 to 4), or null for groups without a level, such as treatment sessions."""
    code = severity_code(group_code)
    return when(code.isin(*SEVERITY_LEVELS), code.try_cast("int"))
