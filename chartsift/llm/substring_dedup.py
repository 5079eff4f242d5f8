"""Exact substring deduplication: remove long repeated byte strings from a corpus using sharded suffix arrays.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A *window* is a
substring of the minimum match length. Sharding by document would require searching each shard for
the windows of every other shard, so the corpus is sharded by content instead:

1. A window's *anchor* is the minimum fingerprint of its half-length substrings (winnowing,
   Schleimer et al., 2003). Identical windows have identical anchors, so text whose anchors occur
   once in the corpus cannot be duplicated and is not shuffled into shards.
2. The remaining text is split into fragments with one anchor each, sorted by anchor and partitioned
   into shards. Each shard's suffix array and longest common prefix (LCP) array identify the
   duplicate windows within it.
3. A shard's first and last anchors may extend into other shards, and a hot anchor spans many.
   Their windows are emitted in suffix order and merged across shards by binary search.

Each step reports the *unique* windows, and all others are duplicates. Duplicates can therefore be
collapsed before a shuffle without tracking individual occurrences. Fingerprints are used only for
routing; matches are always confirmed by comparing bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chartsift.llm.buffers import (
    to_list_array,
    changes,
    split_batches_by_size,
    sliding_uint64,
    get_binary_buffers,
    mix64,
    find_run_boundaries,
)
from chartsift.llm.frames import (
    with_computed_columns,
    restore_columns,
    join_on_row_key,
    set_aside,
    shuffle_partitions,
    checkpoint,
    with_row_key,
)
from chartsift.llm.suffix_array import (
    REPEATED,
    SortedWindows,
    lcp_array,
    merge_sorted,
    suffix_array,
)

MIN_BYTES = 200

# Long texts are split into overlapping segments of this many windows.
_SEGMENT_WINDOWS = 2**16
# Anchors are computed in blocks sized for the CPU cache. Any position in a block fits in the mask.
_BLOCK_BYTES = 2**16
_POSITION_MASK = np.uint64(2**18 - 1)
_MERGES_PER_PARTITION = 16

_SHARD_RESULT_SCHEMA = "merge long, windows binary, row_key array<long>, start array<long>, stop array<long>"


def _fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by combining the hashes of its halves."""
    hashes, width = (
        (sliding_uint64(data)[:-8], 8) if length >= 8 else (data.astype(np.uint64), 1)
    )
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        width = width + step
    return hashes


def _anchor_runs(block: pa.RecordBatch, length: int) -> dict[str, np.ndarray]:
    """Find a block's runs of windows that share an anchor. ``copies`` counts the anchor's occurrences per run."""
    offsets, data = get_binary_buffers(block["content"])
    hashes = _fingerprints(data, (length + 1) // 2)
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    hashes_per_window = length // 2 + 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    start_limits = offsets[1:] - length + 1
    boundaries = np.unique(
        np.concatenate(
            [np.flatnonzero(changes(minimizers)), offsets[:-1], start_limits]
        )
    )
    segment_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_segment = boundaries[:-1] < start_limits[segment_ids]
    starts = boundaries[:-1][in_segment]
    stops = boundaries[1:][in_segment]
    segment_ids = segment_ids[in_segment]
    anchors = hashes[minimizers[starts] & _POSITION_MASK]

    run_starts, run_stops = find_run_boundaries(segment_ids, anchors)
    segment_ids = segment_ids[run_starts]
    block_to_doc_offset = block["start"].to_numpy()[segment_ids] - offsets[segment_ids]
    return {
        "anchor": anchors[run_starts].view(np.int64),
        "row_key": block["row_key"].to_numpy()[segment_ids],
        "start": (starts[run_starts] + block_to_doc_offset).astype(np.int32),
        "stop": (stops[run_stops - 1] + block_to_doc_offset).astype(np.int32),
        "copies": run_stops - run_starts,
        "stretch": segment_ids,
        "position": starts[run_starts],
    }


def _emit_anchors(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in split_batches_by_size(batches, "content", _BLOCK_BYTES):
        yield pa.record_batch(_anchor_runs(block, length)).drop_columns(
            ["stretch", "position"]
        )


def _split_into_fragments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in split_batches_by_size(batches, "content", _BLOCK_BYTES):
        runs, data = (
            _anchor_runs(block, length),
            get_binary_buffers(block["content"])[1].tobytes(),
        )
        ends = runs["position"] + runs["stop"] - runs["start"] + length - 1
        content = [
            data[start:end]
            for start, end in zip(runs["position"].tolist(), ends.tolist())
        ]
        metadata = {name: runs[name] for name in ("anchor", "row_key", "start")}
        yield pa.record_batch(
            metadata
            | {"copied": block["copied"].take(runs["stretch"]), "content": content}
        )


def _deduplicate_fragments(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Collapse consecutive duplicate fragments into the first one and flag it as ``copied``."""
    run_starts, run_stops = find_run_boundaries(
        pc.dictionary_encode(pieces["content"]).indices.to_numpy()
    )
    deduplicated = pieces.take(run_starts)
    return deduplicated.drop_columns("copied").append_column(
        "copied", pc.or_(deduplicated["copied"], pa.array(run_stops - run_starts > 1))
    )


class _Windows(NamedTuple):
    """Distinct windows in suffix order, with shard and document offsets. ``lone`` flags those unique so far."""

    positions: np.ndarray
    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lone: np.ndarray

    def take(self, indexer: np.ndarray) -> _Windows:
        return self._make(column[indexer] for column in self)


def _distinct_windows(shard: pa.RecordBatch, length: int) -> _Windows:
    """Find a shard's distinct windows by grouping adjacent suffixes that share a prefix of ``length`` bytes.

    Windows that cross a fragment boundary are excluded.
    """
    offsets, data = get_binary_buffers(shard["content"])
    fragment_by_position = np.repeat(
        np.arange(len(shard), dtype=np.int32), np.diff(offsets)
    )
    suffixes = suffix_array(data)
    window_ids = np.cumsum(lcp_array(data, suffixes, length) < length)
    valid_indices = np.flatnonzero(
        suffixes + length <= offsets[1:][fragment_by_position[suffixes]]
    )
    run_starts, run_stops = find_run_boundaries(window_ids[valid_indices])
    positions = suffixes[valid_indices[run_starts]]
    fragment_ids = fragment_by_position[positions]
    columns = (
        shard[name].to_numpy(zero_copy_only=False)
        for name in ("anchor", "row_key", "start", "copied")
    )
    anchors, row_keys, starts, is_duplicate = (
        column[fragment_ids] for column in columns
    )
    return _Windows(
        positions,
        anchors,
        row_keys,
        starts + positions - offsets[fragment_ids],
        (run_stops - run_starts == 1) & ~is_duplicate,
    )


def _build_shard_batch(
    merges: Sequence[int | None],
    contents: Sequence[bytes | None],
    list_offsets: Sequence[int],
    **locations: np.ndarray,
) -> pa.RecordBatch:
    list_columns = {
        name: to_list_array(values, list_offsets) for name, values in locations.items()
    }
    return pa.record_batch(
        {
            "merge": pa.array(merges, pa.int64()),
            "windows": pa.array(contents, pa.binary()),
        }
        | list_columns
    )


def _encode_unique_runs(unique_windows: _Windows) -> pa.RecordBatch:
    """Encode unique windows as runs of consecutive start offsets, in a single row with a null ``merge``."""
    unique_windows = unique_windows.take(np.argsort(unique_windows.positions))
    run_starts, run_stops = find_run_boundaries(
        unique_windows.rows,
        unique_windows.starts - np.arange(len(unique_windows.starts)),
    )
    starts = unique_windows.starts[run_starts]
    return _build_shard_batch(
        [None],
        [None],
        [0],
        row_key=unique_windows.rows[run_starts],
        start=starts,
        stop=starts + run_stops - run_starts,
    )


def _partition_for_merge(
    windows: _Windows, contents: np.ndarray, merges: int
) -> pa.RecordBatch:
    """Hash-partition windows by ``contents`` into ``merges`` buckets, preserving suffix order within each part."""
    bucket_ids = np.array([zlib.crc32(content) for content in contents]) % merges
    # Emit each known duplicate in its own row with no location, so that Spark can deduplicate its copies.
    duplicate_ids = np.cumsum(~windows.lone) * ~windows.lone
    sort_order = np.lexsort((duplicate_ids, bucket_ids))
    run_starts, run_stops = find_run_boundaries(
        bucket_ids[sort_order], duplicate_ids[sort_order]
    )
    parts = [
        contents[sort_order[start:stop]].tobytes()
        for start, stop in zip(run_starts, run_stops)
    ]
    row_keys = (windows.rows * windows.lone)[sort_order]
    starts = np.where(windows.lone, windows.starts, REPEATED)[sort_order]
    return _build_shard_batch(
        bucket_ids[sort_order[run_starts]],
        parts,
        run_starts,
        row_key=row_keys,
        start=starts,
        stop=starts + 1,
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], length: int, shard_bytes: int, merges: int
) -> Iterator[pa.RecordBatch]:
    """For each shard, yield the unique windows that cannot occur elsewhere, then the windows of its two boundary anchors."""
    for shard in split_batches_by_size(
        map(_deduplicate_fragments, batches), "content", shard_bytes
    ):
        windows = _distinct_windows(shard, length)
        is_boundary = (windows.anchors == windows.anchors.min()) | (
            windows.anchors == windows.anchors.max()
        )
        yield _encode_unique_runs(windows.take(windows.lone & ~is_boundary))
        boundary_windows, (_, data) = windows.take(is_boundary), get_binary_buffers(
            shard["content"]
        )
        yield _partition_for_merge(
            boundary_windows,
            sliding_window_view(data, length)[boundary_windows.positions],
            merges,
        )


def _merge_shards(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge the shard outputs in each ``merge`` bucket and yield the windows that are still unique."""
    shard_parts = (part for batch in batches for part in batch.to_pylist())
    for _, parts in groupby(shard_parts, lambda part: part["merge"]):
        _, row_keys, starts = merge_sorted(
            SortedWindows(
                np.frombuffer(part["windows"], f"S{length}"),
                np.array(part["row_key"]),
                np.array(part["start"]),
            )
            for part in parts
        )
        is_unique = starts != REPEATED
        yield pa.record_batch(
            {
                "row_key": row_keys[is_unique],
                "start": starts[is_unique],
                "stop": starts[is_unique] + 1,
            }
        )


def _collect_runs_by_document(unique_runs_df: DataFrame) -> DataFrame:
    """Collect disjoint runs of windows per document, merging adjacent runs by dropping their shared endpoint."""
    endpoints_df = unique_runs_df.groupBy("row_key").agg(
        expr("collect_list(int(start)) a"), expr("collect_list(int(stop)) b")
    )
    return endpoints_df.selectExpr(
        "row_key", "array_except(a, b) AS start", "array_except(b, a) AS stop"
    )


def _with_gaps(df: DataFrame, unique_runs_df: DataFrame, length: int) -> DataFrame:
    """Add ``gaps``, each document's sorted, maximal runs of windows that are not known to be unique."""
    raw_starts_sql = "concat(array(0), coalesce(stop, array()))"
    raw_stops_sql = f"concat(coalesce(start, array()), array(greatest(length(content) - {length - 1}, 0)))"
    starts_sql = f"array_except({raw_starts_sql}, {raw_stops_sql})"
    stops_sql = f"array_except({raw_stops_sql}, {raw_starts_sql})"
    gaps_sql = f"zip_with(sort_array({starts_sql}), sort_array({stops_sql}), (a, b) -> named_struct('start', a, 'stop', b))"
    return with_computed_columns(
        join_on_row_key(df, unique_runs_df), gaps=gaps_sql
    ).drop("start", "stop")


def _bind_bytes_sql(expression: str) -> str:
    """Bind ``content`` to ``bytes`` in a SQL expression. Otherwise Spark copies the whole value for every slice."""
    return f"transform(array(content), bytes -> {expression})[0]"


def _extract_gap_segments(df: DataFrame, length: int) -> DataFrame:
    """Extract the bytes of the windows in ``gaps`` as segments of bounded size, one per row."""
    content_sql = f"substring(bytes, k + 1, least(gap.stop - k, {_SEGMENT_WINDOWS}) + {length - 1})"
    starts_sql = f"sequence(gap.start, gap.stop - 1, {_SEGMENT_WINDOWS})"
    segments_sql = (
        f"transform({starts_sql}, k -> struct(k AS start, {content_sql} AS content))"
    )
    return df.selectExpr(
        "row_key",
        f"inline(flatten({_bind_bytes_sql(f'transform(gaps, gap -> {segments_sql})')}))",
    )


def _find_unique_by_anchor(df: DataFrame, length: int) -> DataFrame:
    full_range = expr(
        f"array(struct(0 AS start, length(content) - {length - 1} AS stop))"
    )
    segments_df = _extract_gap_segments(
        df.where(F.length("content") >= length).withColumn("gaps", full_range), length
    )
    anchors_df = segments_df.mapInArrow(
        partial(_emit_anchors, length=length),
        "anchor long, row_key long, start int, stop int, copies long",
    )
    location_aggs = [F.min(name).alias(name) for name in ("row_key", "start", "stop")]
    return (
        anchors_df.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .where("copies = 1")
    )


def _find_unique_by_suffix_array(
    segments_df: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    # The location of a duplicated segment is never used.
    location_aggs = [F.min(name).alias(name) for name in ("row_key", "start")]
    distinct_df = checkpoint(
        segments_df.groupBy("content").agg(
            *location_aggs, expr("count(*) > 1 AS copied")
        ),
        "suspect-text",
    )
    fragments_df = distinct_df.mapInArrow(
        partial(_split_into_fragments, length=length),
        "anchor long, row_key long, start int, copied boolean, content binary",
    ).withColumn("twins", F.hash("content"))

    num_partitions = shuffle_partitions(segments_df.sparkSession)
    sort_cols = ["anchor", "twins", "row_key", "start"]
    search = partial(
        _search_shards,
        length=length,
        shard_bytes=shard_bytes,
        merges=_MERGES_PER_PARTITION * num_partitions,
    )
    shards_df = fragments_df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    shard_results_df = checkpoint(
        shards_df.mapInArrow(search, _SHARD_RESULT_SCHEMA), "shard-windows"
    )

    interior_df = shard_results_df.where("merge IS NULL").selectExpr(
        "inline(arrays_zip(row_key, start, stop))"
    )
    boundary_df = shard_results_df.where("merge IS NOT NULL").drop("stop").distinct()
    boundary_df = boundary_df.repartition(num_partitions, "merge").sortWithinPartitions(
        "merge"
    )
    merged_df = boundary_df.mapInArrow(
        partial(_merge_shards, length=length), "row_key long, start long, stop long"
    )
    return interior_df.union(merged_df)


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    shard_bytes: int = 2**18,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Adds ``removed``, the maximal removed spans as ``start`` and ``end`` byte offsets, and ``kept``,
    the remaining bytes. A span boundary can split a character, so ``kept`` is binary; use
    ``make_valid_utf8`` to convert it to text. All occurrences are removed, including overlapping
    ones and those within a single document. Matches never cross document boundaries.

    Null text is treated as empty. Texts shorter than ``min_bytes`` are left intact. Otherwise,
    duplicate rows match each other and have all their text removed. Per-task array sizes depend on
    ``shard_bytes``, not on text length or how often a passage occurs.
    Other columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    if not 1 <= min_bytes <= _SEGMENT_WINDOWS or not 1 <= shard_bytes <= 2**20:
        raise ValueError(
            f"min_bytes must be from 1 to {_SEGMENT_WINDOWS}, and shard_bytes from 1 to {2**20}"
        )
    df = with_row_key(set_aside(documents, id=key, text=text))
    df = df.withColumn("content", expr("binary(coalesce(text, ''))"))
    content_df = df.select("row_key", "content")

    unique_by_anchor_df = checkpoint(
        _collect_runs_by_document(_find_unique_by_anchor(content_df, min_bytes)),
        "lone-anchors",
    )
    candidates_df = _extract_gap_segments(
        _with_gaps(content_df, unique_by_anchor_df, min_bytes), min_bytes
    )
    unique_runs_df = _find_unique_by_suffix_array(candidates_df, min_bytes, shard_bytes)
    unique_runs_df = _collect_runs_by_document(
        unique_runs_df.union(
            unique_by_anchor_df.selectExpr("row_key", "inline(arrays_zip(start, stop))")
        )
    )

    # Merge gaps that are less than one window apart, since they cover a contiguous byte range.
    first_gaps_sql = f"filter(gaps, (gap, k) -> k = 0 OR gap.start - get(gaps, k - 1).stop >= {min_bytes})"
    last_gaps_sql = f"filter(gaps, (gap, k) -> k = size(gaps) - 1 OR get(gaps, k + 1).start - gap.stop >= {min_bytes})"
    spans_sql = f"zip_with({first_gaps_sql}, {last_gaps_sql}, (a, b) -> named_struct('start', a.start, 'end', b.stop + {min_bytes - 1}))"
    df = with_computed_columns(
        _with_gaps(df, unique_runs_df, min_bytes), removed=spans_sql
    )
    kept_slices_sql = """zip_with(
        concat(array(0), removed.end), concat(removed.start, array(length(content))),
        (a, b) -> string(substring(bytes, a + 1, b - a)))"""
    return restore_columns(
        df,
        documents,
        "removed",
        kept=expr(f"binary(concat_ws('', {_bind_bytes_sql(kept_slices_sql)}))"),
    )
