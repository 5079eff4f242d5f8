"""Read delimited files of any number and size, each with its own header and line endings.

A quoted cell may contain line breaks, so a task that starts mid-file cannot tell where its first
record begins. Each byte range of a large file is therefore summarized twice, assuming that it starts
outside and inside quotes. A prefix scan over the summaries resolves the actual quote state and the
number of preceding records. The file is then read in record-aligned chunks, each prefixed with the
header, so no record is shuffled. See Ge et al., "Speculative Distributed CSV Data Parsing" (SIGMOD 2019).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    decode,
    element_at,
    format_string,
    length,
    lit,
    ltrim,
    octet_length,
    raise_error,
    regexp_replace,
    size,
    startswith,
    substr,
    substring,
    when,
)

from chartsift.functions import delimited
from chartsift.operators.shaping import with_columns_no_inline
from chartsift.runtime import checkpoint
from chartsift.sources.ranges import TextRanges

_FILE_ORDER_WINDOW = "OVER (PARTITION BY path ORDER BY start)"
_PROBE_CHARS = 2**14


def _split_records_starting_in_quotes(
    text: str, outside: str, separator: str
) -> Column:
    """Split text into records, assuming that it starts inside quotes.

    ``outside`` holds the records parsed assuming that it starts outside quotes. Once both parses start
    a record at the same offset, the remaining records are identical. The full text is only parsed
    again if they do not converge within the probed prefix.
    """
    quote = lit('"')
    probe = concat(substring(text, 1, _PROBE_CHARS), lit("."))
    probe_outside = delimited.records(probe, separator)
    probe_inside = delimited.records(concat(quote, probe), separator)
    # Both last records end at the sentinel dot, so they are equal only if they start at the same offset.
    has_converged = element_at(probe_inside, -1) == element_at(probe_outside, -1)
    leading_records = F.slice(probe_inside, 1, size(probe_inside) - 1)
    shared_records = F.slice(outside, size(probe_outside), size(outside))
    return when(has_converged, concat(leading_records, shared_records)).otherwise(
        delimited.records(concat(quote, text), separator)
    )


def _summarize_ranges(lines: DataFrame, separator: str) -> DataFrame:
    """Summarize each byte range for both initial quote states.

    A summary holds the first record's offset (``first``), the record count (``records``) and
    whether the range ends inside quotes (``open``).
    """
    # ISO-8859-1 maps each byte to one character. The sentinel line is a separate record only if all quotes are closed.
    text = concat(decode("content", "ISO-8859-1"), lit("\n."))
    decoded_df = with_columns_no_inline(lines, size=length("content"), text=text)
    parsed_df = with_columns_no_inline(
        with_columns_no_inline(
            decoded_df, outside=delimited.records("text", separator)
        ),
        blank=octet_length("text") - octet_length(ltrim("text", lit("\r\n"))),
        inside=_split_records_starting_in_quotes("text", "outside", separator),
    )

    def build_summary_expr(
        state: str, first_offset: str, continued_records: int
    ) -> str:
        ends_in_quotes = f"int(element_at({state}, -1) != '.')"
        record_count = (
            f"bigint(size({state}) - 1 + {ends_in_quotes} - {continued_records})"
        )
        return f"struct(start + {first_offset} AS first, {record_count} AS records, {ends_in_quotes} AS open) AS {state}"

    return parsed_df.selectExpr(
        "path",
        "part",
        "start",
        "start + size AS end",
        "IF(size(outside) > 1, start + blank + length(outside[0]), NULL) AS first_end",
        build_summary_expr("outside", "0", 0),
        build_summary_expr("inside", "length(inside[0]) - 1", 1),
    )


def _compute_record_spans(summaries_df: DataFrame) -> DataFrame:
    """Compute record-aligned spans for ``TextRanges.pieces``, each labelled with the number of preceding data rows."""
    # A range preserves the quote state, toggles it, or ends in the same state regardless of its initial state.
    flips_df = summaries_df.selectExpr(
        "*", f"sum(outside.open) {_FILE_ORDER_WINDOW} - outside.open AS flips"
    )
    flips_at_reset = f"lag(IF(outside.open = inside.open, flips, NULL)) IGNORE NULLS {_FILE_ORDER_WINDOW}"
    resolved_df = flips_df.selectExpr(
        "*",
        f"IF((flips - zeroifnull({flips_at_reset})) % 2 = 1, inside, outside) AS own",
    )
    counted_df = resolved_df.selectExpr(
        "*",
        f"sum(own.records) {_FILE_ORDER_WINDOW} - own.records AS before",
        "max(end) OVER (PARTITION BY path) AS size",
    )
    spans_df = counted_df.where("own.records > 0 OR start = 0")
    spans_df = spans_df.selectExpr(
        "*", f"coalesce(lead(own.first) {_FILE_ORDER_WINDOW}, size) AS stop"
    )
    header_end = "max(IF(before = 0 AND own.records > 0, least(first_end, stop), 0)) OVER (PARTITION BY path) AS opening"
    return spans_df.selectExpr(
        "path",
        "part",
        "own.first AS start",
        "stop",
        "greatest(before - 1, 0) AS label",
        header_end,
    )


@dataclass(frozen=True)
class DelimitedFiles:
    """A reader for a set of delimited files. Empty lines are skipped, and lines may end in LF, CRLF or CR.

    ``pieces`` has one row per chunk: its ``path``, a ``text`` that starts with the header, and the
    number of preceding data rows as its ``label``. ``openings`` holds the first chunk of each file.
    """

    pieces: DataFrame
    openings: DataFrame
    separator: str

    @classmethod
    def whole(cls, texts_df: DataFrame, separator: str = ",") -> DelimitedFiles:
        """Create a reader from one row per file, with a ``path`` and a non-null ``text``."""
        chunks_df = texts_df.selectExpr("path", "0L AS label", "text")
        return cls(chunks_df, chunks_df, separator)

    @classmethod
    def split(
        cls, ranges: TextRanges, separator: str = ",", as_text: bool = False
    ) -> DelimitedFiles:
        """Split files into record-aligned chunks. Only files larger than one range are scanned for boundaries.

        With ``as_text``, files are normalized as in other text comparisons: line endings within cells
        are also converted to LF, and a byte order mark is preserved.
        """
        decode_error = raise_error(
            concat("path", lit(f" is not valid {ranges.tree.encoding}"))
        )
        files_df = ranges.files()
        small_file_spans_df = files_df.where("is_short").selectExpr(
            "path", "0L", "0L", "size", "0L", "0L"
        )
        lines_df = ranges.lines(files_df.where("NOT is_short"))
        lines_df = lines_df.withColumn(
            "content", when(col("readable"), col("content")).otherwise(decode_error)
        )
        spans_df = checkpoint(
            _compute_record_spans(_summarize_ranges(lines_df, separator)).union(
                small_file_spans_df
            )
        )
        without_bom = when(
            startswith("text", lit("\ufeff")), substr("text", lit(2))
        ).otherwise(col("text"))
        normalized_text = (
            regexp_replace("text", r"\r\n?", "\n") if as_text else without_bom
        )

        def read_chunks(selected_spans_df: DataFrame) -> DataFrame:
            return ranges.pieces(selected_spans_df).withColumn(
                "text", coalesce(normalized_text, decode_error)
            )

        return cls(
            read_chunks(spans_df), read_chunks(spans_df.where("start = 0")), separator
        )

    def headers(self) -> DataFrame:
        """Return the column ``names`` for each ``path``. A file without records has no names."""
        first_record = delimited.first_record("text", self.separator)
        return self.openings.select(
            "path", delimited.header(first_record, self.separator).alias("names")
        )

    def layouts(self) -> DataFrame:
        """Return each distinct list of column ``names``, with its number of ``files`` and the first ``path``."""
        return (
            self.headers()
            .groupBy("names")
            .agg(count("*").alias("files"), F.min("path").alias("path"))
        )

    def rows(self, **per_file_columns: Column) -> DataFrame:
        """Return each data row's ``path``, 1-based ``row_number`` and raw ``cells``.

        ``per_file_columns`` adds expressions over the file's ``names``, evaluated once per chunk.
        """
        records_df = with_columns_no_inline(
            self.pieces, records=delimited.records("text", self.separator)
        )
        parsed_df = with_columns_no_inline(
            records_df, names=delimited.header("records", self.separator)
        )
        parsed_df = with_columns_no_inline(
            parsed_df, body=delimited.body("records"), **per_file_columns
        )
        rows_df = parsed_df.selectExpr(
            "path", "label", *per_file_columns, "posexplode(body) AS (place, record)"
        )
        rows_df = with_columns_no_inline(
            rows_df, cells=delimited.cells("record", self.separator)
        )
        return rows_df.selectExpr(
            "path", "label + place + 1 AS row_number", "cells", *per_file_columns
        )

    def columns(
        self, wanted: Mapping[str, Sequence[str]], numbered: bool = False
    ) -> DataFrame:
        """Select one string column per ``wanted`` entry, using the first alias present in each file, or else null.

        An empty cell is null unless it is quoted. A row with an unclosed quote, or whose cell count
        differs from its header's, fails the job. ``numbered`` prepends ``path`` and ``row_number``.
        """
        positions = array(
            *[
                delimited.find_column_position("names", aliases)
                for aliases in wanted.values()
            ]
        )
        rows_df = self.rows(places=positions, width=size("names"))
        is_well_formed = (
            size("cells") == col("width")
        ) & ~delimited.has_unclosed_quote(element_at("cells", -1))
        row_error = raise_error(
            format_string("row %d of %s does not fit its header", "row_number", "path")
        )
        rows_df = with_columns_no_inline(
            rows_df, checked=when(is_well_formed, col("cells")).otherwise(row_error)
        )
        # Unquoting references each cell many times. Inlining the lookup generates code too large for the JVM to compile.
        cell_columns = {
            f"cell{i}": element_at("checked", col("places")[i])
            for i in range(len(wanted))
        }
        values = [
            delimited.nullable_cell_value(col(cell)).alias(name)
            for cell, name in zip(cell_columns, wanted)
        ]
        return rows_df.withColumns(cell_columns).select(
            *(["path", "row_number"] if numbered else []), *values
        )
