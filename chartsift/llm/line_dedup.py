"""Deduplicate blocks of lines that repeat across a corpus, such as menus, footers and licences.

Uses content-defined chunking: a rolling hash over the last few line hashes selects the chunk
boundaries, subject to a minimum chunk size. Boundaries depend only on content, so inserting a line
affects only nearby chunks. A single series of boundaries rarely aligns with both ends of a short
repeated block, so each text is chunked several times with independent hashes, and the chunks from
all series are checked for duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, expr, lit

from chartsift.llm.frames import (
    with_computed_columns,
    restore_columns,
    join_on_row_key,
    set_aside,
    checkpoint,
    with_row_key,
)
from chartsift.operators.joins import with_group_aggregates


def _with_lines(df: DataFrame) -> DataFrame:
    """Add the text's ``lines``, their ``hashes``, and ``filled``, the 1-based positions of non-blank lines."""
    return with_computed_columns(
        with_computed_columns(df, lines=r"split(text, '\n')"),
        hashes="transform(lines, line -> xxhash64(line))",
        filled=r"filter(sequence(1, size(lines)), place -> lines[place - 1] RLIKE r'\S')",
    )


def _chunk_boundaries_sql(
    window: int, mean_lines: float, min_lines: int, series: str = "0"
) -> str:
    """Build SQL for the chunk boundaries of one series, each given as the count of preceding non-blank lines."""
    # Cyclic polynomial hash (buzhash): rotate each line's hash by its distance from the boundary.
    window_hashes = [
        (lag, f"coalesce(get(hashes, cut - {lag + 1}), 0)") for lag in range(window)
    ]
    rolling_hash = " ^ ".join(
        f"(shiftleft({line_hash}, {lag}) | shiftrightunsigned({line_hash}, {64 - lag}))"
        for lag, line_hash in window_hashes
    )
    # A chunk cannot end before min_lines, so raise the boundary probability to preserve the mean chunk size.
    threshold = int(2**16 / max(mean_lines - min_lines + 1, 1))
    is_candidate = f"pmod(xxhash64({rolling_hash}, {series}), {2**16}) < {threshold}"
    # Later series allow an undersized first or last chunk; otherwise no chunk could start at the text's second line.
    has_enough_lines = f"k + IF({series} = 0, {min_lines}, 1) < size(filled)"
    padding = f"repeat(';', {series} % {min_lines})"
    marker_sql = f"IF({has_enough_lines} AND {is_candidate}, string(k + 1) || ';', ';')"
    markers_sql = (
        f"concat_ws('', {padding}, transform(filled, (cut, k) -> {marker_sql}))"
    )
    # Each boundary depends on the previous one. A regex finds them in one pass; a fold would copy its array per boundary.
    boundary_pattern = rf"\G(?:\d*+;){{{min_lines - 1}}};*+(\d++);"
    return f"CAST(regexp_extract_all({markers_sql}, r'{boundary_pattern}', 1) AS array<int>)"


def _with_chunk_boundaries(
    df: DataFrame, window: int, mean_lines: float, min_lines: int, series: int = 0
) -> DataFrame:
    """Add the ``_with_lines`` columns and ``cuts``, the position of the last line of each chunk."""
    inner_boundaries = f"transform({_chunk_boundaries_sql(window, mean_lines, min_lines, str(series))}, before -> filled[before - 1])"
    return with_computed_columns(
        _with_lines(df),
        cuts=f"IF(text IS NULL, NULL, concat({inner_boundaries}, array(size(lines))))",
    )


def _span_sql(start: str, end: str) -> str:
    """Build SQL for the ``first`` and ``last`` positions of the non-blank lines in the range ``[start, end)``."""
    return f"named_struct('first', filled[{start}], 'last', filled[{end} - 1])"


def _part(array: str) -> str:
    return f"slice({array}, span.first, span.last - span.first + 1)"


def _spans_by_row(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.groupBy("row_key").agg(collect_list("span").alias("spans"))


def _validate_chunk_params(window: int, *counts: float) -> None:
    if not 1 <= window <= 64 or min(counts) < 1:
        raise ValueError(
            "the window must have 1 to 64 lines, a chunk at least one, and there must be a series"
        )


def chunk_lines(
    documents: DataFrame,
    window: int = 2,
    mean_lines: float = 3,
    text: str = "text",
    min_lines: int = 2,
    series: int = 0,
) -> DataFrame:
    """Add the ``chunks`` of one series. Joining them with newlines reconstructs the text; null text yields null.

    Each chunk has at least ``min_lines`` non-blank lines, unless the whole text has fewer. In later series,
    the first and last chunks may also be shorter. Undersized chunks are never treated as duplicates.
    """
    _validate_chunk_params(window, mean_lines, min_lines)
    df = _with_chunk_boundaries(
        set_aside(documents, text=text), window, mean_lines, min_lines, series
    )
    prev_boundary = "coalesce(get(cuts, k - 1), 0)"
    chunks_sql = rf"transform(cuts, (cut, k) -> concat_ws('\n', slice(lines, {prev_boundary} + 1, cut - {prev_boundary})))"
    return restore_columns(df, documents, chunks=expr(chunks_sql))


def _find_duplicate_spans(
    df: DataFrame, spans_df: DataFrame, keep_first: bool
) -> DataFrame:
    """Return the duplicate ``spans`` to remove for each ``row_key``."""
    fingerprints_sql = f"inline(transform(spans, span -> named_struct('span', span, 'fingerprint', xxhash64({_part('hashes')}))))"
    fingerprints_df = checkpoint(
        spans_df.selectExpr("row_key", fingerprints_sql), "chunk-fingerprints"
    )
    counts_df = with_group_aggregates(
        fingerprints_df, "fingerprint", count("*").alias("copies"), spread_by="row_key"
    )

    candidates_df = join_on_row_key(
        df, _spans_by_row(counts_df.where("copies > 1")), "inner"
    )
    contents_sql = rf"transform(spans, span -> named_struct('span', span, 'content', concat_ws('\n', {_part('lines')})))"
    candidates_df = checkpoint(
        _with_lines(candidates_df).selectExpr(
            "id", "row_key", f"inline({contents_sql})"
        ),
        "suspect-chunks",
    )

    # Selecting the occurrence to keep avoids a join on content, which may be heavily skewed.
    first_occurrence = expr("min(struct(id, row_key, span)) AS first")
    grouped_df = candidates_df.groupBy("content").agg(
        first_occurrence, count("*").alias("copies")
    )
    retained_df = grouped_df.where(lit(keep_first) | (col("copies") == 1)).select(
        "first.row_key", "first.span"
    )
    duplicates_df = candidates_df.select("row_key", "span").join(
        retained_df, ["row_key", "span"], "left_anti"
    )
    return checkpoint(_spans_by_row(duplicates_df), "removed-chunks")


def remove_repeated_chunks(
    documents: DataFrame,
    *,
    window: int = 2,
    mean_lines: float = 2.2,
    min_lines: int = 2,
    series: int = 12,
    keep_first: bool = True,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``kept_text``, the text with corpus-wide duplicate chunks removed, along with removal counts.

    Chunks match those of ``chunk_lines`` for each of the ``series``, with leading and trailing blank
    lines trimmed. Fingerprints only select candidates; removal requires a byte-for-byte match. More
    series improve recall on short blocks and on the ends of long ones. With ``keep_first``, a chunk is
    removed only if an identical one starts earlier, so every non-blank line is kept at least once.
    Documents are ordered by key, with nulls first and ties broken arbitrarily. The counts are
    ``n_chunks``, ``n_removed_chunks`` and ``n_removed_lines``. Chunk counts refer to the first series,
    split further at the boundaries of the removed ranges.

    Null text stays null and has no chunks. Empty text is kept and counts as one chunk. A text becomes
    empty if all its non-blank lines are removed. Texts are chunked in linear time without truncation.
    Other columns pass through unless an output column has the same name. Empty input yields empty output.
    """
    _validate_chunk_params(window, mean_lines, min_lines, series)
    df = with_row_key(set_aside(documents, id=key, text=text))
    boundaries_sql = f"concat(array(0), {_chunk_boundaries_sql(window, mean_lines, min_lines, 'series')}, array(size(filled)))"
    eligible_df = _with_lines(df).where(f"size(filled) >= {min_lines}")
    boundaries_df = with_computed_columns(
        eligible_df,
        all_edges=f"transform(sequence(0, {series - 1}), series -> {boundaries_sql})",
    )
    chunk_sql = (
        f"IF(edge - edges[k] < {min_lines}, NULL, {_span_sql('edges[k]', 'edge')})"
    )
    chunks_sql = f"array_compact(transform(slice(edges, 2, size(edges)), (edge, k) -> {chunk_sql}))"
    chunks_df = with_computed_columns(
        boundaries_df,
        listed=f"sort_array(flatten(transform(all_edges, edges -> {chunks_sql})))",
    )
    # Drop adjacent duplicates from the sorted array; Spark's array_distinct would compare every pair of structs.
    spans_df = chunks_df.withColumn(
        "spans", expr("filter(listed, (span, k) -> NOT span <=> get(listed, k - 1))")
    )
    flagged_df = join_on_row_key(df, _find_duplicate_spans(df, spans_df, keep_first))
    return _remove_spans(
        _with_chunk_boundaries(flagged_df, window, mean_lines, min_lines), documents
    )


def remove_repeated_runs(
    documents: DataFrame,
    *,
    min_lines: int = 2,
    keep_first: bool = True,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate like ``remove_repeated_chunks``, using a sliding window of ``min_lines`` non-blank lines.

    Every window is checked, so no duplicate is missed. Chunk counts refer to the chunks of ``chunk_lines``.
    """
    _validate_chunk_params(2, min_lines)
    df = with_row_key(set_aside(documents, id=key, text=text))
    windows_sql = f"transform(sequence(0, size(filled) - {min_lines}), k -> {_span_sql('k', f'k + {min_lines}')})"
    spans_df = (
        _with_lines(df)
        .where(f"size(filled) >= {min_lines}")
        .withColumn("spans", expr(windows_sql))
    )
    flagged_df = join_on_row_key(df, _find_duplicate_spans(df, spans_df, keep_first))
    return _remove_spans(
        _with_chunk_boundaries(flagged_df, window=2, mean_lines=3, min_lines=min_lines),
        documents,
    )


def _remove_spans(df: DataFrame, documents: DataFrame) -> DataFrame:
    positions_sql = "sequence(1, size(lines))"
    ranges_sql = (
        "transform(coalesce(spans, array()), span -> sequence(span.first, span.last))"
    )
    df = with_computed_columns(df, covered=f"array_distinct(flatten({ranges_sql}))")
    df = with_computed_columns(
        df,
        gone=f"IF(size(covered) > 0 AND size(array_except(filled, covered)) = 0, {positions_sql}, covered)",
    )
    df = with_computed_columns(df, preceding="transform(gone, place -> place - 1)")
    boundaries_sql = "array_remove(concat(array_except(preceding, gone), array_except(gone, preceding)), 0)"
    df = with_computed_columns(df, ends=f"array_union(cuts, {boundaries_sql})")
    kept_lines_sql = (
        f"transform(array_except({positions_sql}, gone), place -> lines[place - 1])"
    )
    return restore_columns(
        df,
        documents,
        kept_text=expr(rf"IF(size(gone) = 0, text, concat_ws('\n', {kept_lines_sql}))"),
        n_chunks=expr("bigint(IF(text IS NULL, 0, size(ends)))"),
        n_removed_chunks=expr(
            "bigint(IF(text IS NULL, 0, size(array_intersect(ends, gone))))"
        ),
        n_removed_lines=expr("bigint(size(gone))"),
    )
