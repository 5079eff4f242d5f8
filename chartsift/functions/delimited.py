"""Parse delimited text from a column in which each value is a whole file with its own header.

Spark's CSV reader requires the same header and charset for all files and cannot provide row numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    coalesce,
    concat,
    get,
    length,
    like,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

# An unclosed quote consumes the rest of the input.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'


def _build_patterns(separator: str) -> tuple[str, str]:
    """Validate the separator and return the regex patterns for a separator and a cell."""
    if len(separator) != 1 or not separator.isascii() or separator in '."\r\n':
        raise ValueError(
            f"{separator!r} cannot be a separator: use a single sign such as , ; | or a tab"
        )
    separator_pattern = rf"\x{ord(separator):02x}"
    return separator_pattern, rf'(?:{_QUOTED}"?+)?+[^{separator_pattern}\r\n]*+'


def _record_pattern(separator: str) -> str:
    separator_pattern, cell_pattern = _build_patterns(separator)
    return rf"(?=[^\r\n]){cell_pattern}(?:{separator_pattern}{cell_pattern})*+"


def records(text: Column | str, separator: str = ",") -> Column:
    """Split text into non-empty records. A quoted line break does not end a record."""
    return regexp_extract_all(text, lit(_record_pattern(separator)), 0)


def first_record(text: Column | str, separator: str = ",") -> Column:
    """Return an array containing only the first record, if any, without parsing the rest."""
    return array_remove(array(regexp_extract(text, _record_pattern(separator), 0)), "")


def cells(record: Column | str, separator: str = ",") -> Column:
    """Split a record into raw cells, preserving quotes."""
    pattern = lit("{}({})".format(*_build_patterns(separator)))
    return regexp_extract_all(concat(lit(separator), record), pattern, 1)


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(like(cell, lit('"%"')), unquoted).otherwise(cell)


def cell_value(cell: Column) -> Column:
    """Unquote a raw cell without trimming it, returning null if the value is empty."""
    return when(~cell.isin("", '""'), _unquote(cell))


def nullable_cell_value(cell: Column) -> Column:
    """Unquote a raw cell like ``cell_value``, but keep a quoted empty string distinct from null."""
    return when(cell != "", _unquote(cell))


def has_unclosed_quote(cell: Column) -> Column:
    """Return whether a raw cell starts with a quote that is never closed."""
    return cell.rlike(rf"\A{_QUOTED}\z")


def header(file_records: Column | str, separator: str = ",") -> Column:
    """Return the first record's column names (none for an empty file). Empty names become ``Unnamed: <index>``."""

    def get_column_name(cell: Column, index: Column) -> Column:
        return coalesce(
            cell_value(cell), concat(lit("Unnamed: "), index.cast("string"))
        )

    return coalesce(
        transform(cells(get(file_records, 0), separator), get_column_name), array()
    )


def body(file_records: Column | str) -> Column:
    """Return the records after the header."""
    return F.slice(file_records, 2, array_size(file_records))


def find_column_position(
    column_names: Column | str, candidates: Sequence[str]
) -> Column:
    """Return the 1-based header position of the first matching name in ``candidates``, or null if none match."""
    return coalesce(
        *[nullif(array_position(column_names, name), lit(0)) for name in candidates]
    ).cast("int")


def get_cell_by_name(
    row: Column | str, column_names: Column | str, name: Column
) -> Column:
    """Return the value of the first column called ``name``, or null if it is missing or the row is too short."""
    return cell_value(get(row, array_position(column_names, name).cast("int") - 1))
