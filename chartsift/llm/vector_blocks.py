"""Exact inner-product search over integer vectors stored in Hilbert-ordered Parquet blocks.

Consecutive rows on the curve are close together, so each block has a small bounding box: its *zone
map*, the minimum and maximum of each dimension. Interval arithmetic turns that box into bounds
on the scores of an anchor (query vector) in the block. A search reads the zone maps first, and then
only the blocks whose bounds overlap one of the anchor's score windows.

Each task scores one *batch* of neighbouring anchors against one *segment* of consecutive blocks. Both are
size-bounded ranges that can split duplicate vectors and labels, so duplicates do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql.functions import concat_ws, desc
from pyspark.sql.pandas.types import from_arrow_schema

from chartsift.llm.frames import checkpoint
from chartsift.operators.ranking import top_n_per_group, number_rows
from chartsift.operators.shaping import repartition_for_fan_out

LOWEST_SCORE = -(2**63) + 1
HIGHEST_SCORE = 2**63 - 1

_CURVE_BITS = 256
_ZONES_PER_TASK = 8192
# Process anchors in batches of this size to bound the size of each task's matrices.
_ANCHOR_BATCH_SIZE = 512

_ROW_SCHEMA = pa.schema(
    {
        "row_key": pa.int64(),
        "label": pa.int64(),
        "is_anchor": pa.bool_(),
        "vector": pa.binary(),
        "curve": pa.binary(),
    }
)
_ZONE_MAP_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("segment", "block", "n_rows", "n_commonest", "first_label", "last_label"),
            pa.int64(),
        ),
        **dict.fromkeys(("low", "high"), pa.binary()),
    }
)
_BLOCK_SCHEMA = pa.schema(
    [
        *_ZONE_MAP_SCHEMA,
        *[(name, pa.binary()) for name in ("row_keys", "labels", "vectors")],
    ]
)
_READ_PLAN_SCHEMA = pa.schema(
    dict.fromkeys(("batch", "segment", "block", "n_scores"), pa.int64())
)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(("anchor", "window", "row_key", "score"), pa.int64())
)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates as big-endian bytes.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes, levels = cells.T.astype(np.int32, order="C"), range(bits - 1, 0, -1)
    for level in levels:
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    for flip_mask in [(axes[-1] >> level & 1) * ((1 << level) - 1) for level in levels]:
        axes ^= flip_mask
    return np.packbits(
        np.hstack([(axes.T >> level & 1).astype(np.uint8) for level in (*levels, 0)]),
        axis=1,
    )


@dataclass(frozen=True)
class VectorSpace:
    """The number of dimensions and the value range of all components. The range includes zero."""

    dimensions: int
    lowest: int
    highest: int

    def __post_init__(self) -> None:
        if self.largest_score >= HIGHEST_SCORE:
            raise ValueError(
                "the components are too large for 64-bit scores: choose a smaller scale"
            )

    @property
    def largest_score(self) -> int:
        return self.dimensions * max(-self.lowest, self.highest) ** 2

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(min(self.lowest, -self.highest - 1))

    def unpack(self, packed: Iterable[bytes]) -> np.ndarray:
        """Decode packed vectors into a matrix. Use floats, which multiply much faster, when scores stay exact."""
        matrix = np.frombuffer(b"".join(packed), self.dtype).reshape(
            -1, self.dimensions
        )
        return matrix.astype(np.float64 if self.largest_score < 2**53 else np.int64)


def _encode(
    batches: Iterable[pa.RecordBatch], space: VectorSpace
) -> Iterator[pa.RecordBatch]:
    bits = min(max(_CURVE_BITS // space.dimensions, 1), 16)
    for batch in batches:
        vectors = np.zeros((len(batch), space.dimensions), np.int64)
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        vectors[np.arange(space.dimensions) < lengths[:, None]] = (
            batch["vector"].flatten().to_numpy()
        )
        keys = hilbert_keys(
            (vectors - space.lowest << bits) // (space.highest - space.lowest + 1), bits
        )
        packed = [
            [row.tobytes() for row in matrix]
            for matrix in (vectors.astype(space.dtype), keys)
        ]
        yield pa.record_batch(
            [batch["row_key"], batch["label"], batch["is_anchor"], *packed],
            schema=_ROW_SCHEMA,
        )


def add_hilbert_keys(rows: DataFrame, space: VectorSpace) -> DataFrame:
    """Pack each ``vector`` and add its Hilbert key as ``curve``, keeping ``row_key``, ``label`` and ``is_anchor``."""
    rows = rows.select("row_key", "label", "is_anchor", "vector")
    return checkpoint(
        rows.mapInArrow(partial(_encode, space=space), from_arrow_schema(_ROW_SCHEMA)),
        "vectors",
    )


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], space: VectorSpace, block_rows: int
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    )
    for rows in slices:
        vectors = space.unpack(rows["vector"].to_pylist()).astype(space.dtype)
        labels = rows["label"].to_numpy()
        unique_labels, counts = np.unique(labels, return_counts=True)
        segment, block = (rows[name][0].as_py() for name in ("segment", "place"))
        stats = (
            segment,
            block,
            len(rows),
            counts.max(),
            unique_labels[0],
            unique_labels[-1],
        )
        arrays = (
            vectors.min(axis=0),
            vectors.max(axis=0),
            rows["row_key"].to_numpy(),
            labels,
            vectors,
        )
        yield pa.record_batch(
            [[value] for value in (*stats, *(array.tobytes() for array in arrays))],
            schema=_BLOCK_SCHEMA,
        )


class _AnchorBatch(NamedTuple):
    """A batch of anchors, with one row of score window bounds per anchor."""

    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray
    ceilings: np.ndarray


def _iter_anchor_batches(
    anchors: pa.Table, space: VectorSpace
) -> Iterator[_AnchorBatch]:
    for batch in anchors.combine_chunks().to_batches(_ANCHOR_BATCH_SIZE):
        bounds = [
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("floors", "ceilings")
        ]
        vectors = space.unpack(batch["vector"].to_pylist())
        yield _AnchorBatch(
            batch["row_key"].to_numpy(), batch["label"].to_numpy(), vectors, *bounds
        )


def score_bounds(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum inner product of each vector with any point in each bounding box."""
    pos = np.maximum(vectors, 0)
    neg = np.minimum(vectors, 0)
    return (pos @ low.T + neg @ high.T).astype(np.int64), (
        pos @ high.T + neg @ low.T
    ).astype(np.int64)


def _plan_reads(
    anchors: pa.Table, zones: pa.Table, space: VectorSpace, k: int, same_label: bool
) -> pa.Table:
    """Return the blocks needed by any window of a batch, with an upper bound on the number of scores per block."""
    if not (len(anchors) and len(zones)):
        return _READ_PLAN_SCHEMA.empty_table()
    low, high = (space.unpack(zones[name].to_pylist()) for name in ("low", "high"))
    n_rows, top_label_count, min_label, max_label = (
        zones[name].to_numpy() for name in _ZONE_MAP_SCHEMA.names[2:6]
    )
    n_anchors = np.zeros(len(zones), np.int64)
    for batch in _iter_anchor_batches(anchors, space):
        min_scores, max_scores = score_bounds(batch.vectors, low, high)
        in_label_range = (min_label <= batch.labels[:, None]) & (
            batch.labels[:, None] <= max_label
        )
        if same_label:
            may_match = in_label_range
            has_k_candidates = in_label_range & (min_label == max_label) & (n_rows > k)
        else:
            may_match = ~in_label_range | (min_label < max_label)
            has_k_candidates = n_rows - top_label_count * in_label_range >= k
        must_read = np.zeros(min_scores.shape, bool)
        for floor, ceiling in zip(
            batch.floors.T[..., None], batch.ceilings.T[..., None]
        ):
            # If a block is guaranteed to supply k matches for a window, prune blocks that score below its lower bound.
            cutoff = np.where(
                has_k_candidates & (max_scores <= ceiling), min_scores, LOWEST_SCORE
            ).max(axis=1, keepdims=True)
            must_read |= np.minimum(max_scores, ceiling) >= np.maximum(
                min_scores, np.maximum(floor, cutoff)
            )
        n_anchors += (must_read & may_match).sum(axis=0)
    batch_ids = np.full(len(zones), anchors["batch"][0].as_py())
    return pa.table(
        [batch_ids, zones["segment"], zones["block"], n_anchors * n_rows],
        schema=_READ_PLAN_SCHEMA,
    ).filter(n_anchors > 0)


def _merge_top_k(
    best_scores: np.ndarray, best_keys: np.ndarray, *candidates: np.ndarray
) -> None:
    """Merge candidates, given as arrays of row indices, scores and keys, into each row's top k in place."""
    rows, scores, keys = candidates
    affected_rows = np.unique(rows)
    k = best_keys.shape[1]
    rows = np.append(rows, np.repeat(affected_rows, k))
    scores = np.append(scores, best_scores[affected_rows])
    keys = np.append(keys, best_keys[affected_rows])
    order = np.lexsort((keys, ~scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(k)
    ]
    best_scores[affected_rows], best_keys[affected_rows] = (
        scores[top_indices],
        keys[top_indices],
    )


def _find_top_matches(
    batch: _AnchorBatch,
    blocks: list[dict],
    space: VectorSpace,
    k: int,
    same_label: bool,
) -> pa.RecordBatch:
    """Return the top ``k`` matches per window, scanning the most promising blocks first and pruning by the k-th best score."""
    min_scores, max_scores = score_bounds(
        batch.vectors,
        *(space.unpack(block[name] for block in blocks) for name in ("low", "high")),
    )
    # Empty slots hold sentinels: a score just below the window and a key that wins every tie.
    best_scores = np.repeat(batch.floors[..., None] - 1, k, axis=2)
    best_keys = np.full(best_scores.shape, np.iinfo(np.int64).min)
    for block_idx in np.argsort(-max_scores.mean(axis=0), kind="stable"):
        cutoffs = best_scores[..., -1]
        may_improve = (max_scores[:, block_idx, None] >= cutoffs) & (
            min_scores[:, block_idx, None] <= batch.ceilings
        )
        active_anchors = np.flatnonzero(may_improve.any(axis=1))
        if not len(active_anchors):
            continue
        keys, labels = (
            np.frombuffer(blocks[block_idx][name], np.int64)
            for name in ("row_keys", "labels")
        )
        scores = (
            batch.vectors[active_anchors]
            @ space.unpack([blocks[block_idx]["vectors"]]).T
        )
        min_cutoff = np.where(may_improve, cutoffs, HIGHEST_SCORE)[active_anchors].min(
            axis=1, keepdims=True
        )
        rows, columns = np.divmod(
            np.flatnonzero(scores >= min_cutoff.astype(scores.dtype)), len(keys)
        )
        scores = scores[rows, columns].astype(np.int64)
        rows = active_anchors[rows]
        keys = keys[columns]
        eligible = ((labels[columns] == batch.labels[rows]) == same_label) & (
            keys != batch.keys[rows]
        )
        for window in range(cutoffs.shape[1]):
            cutoff = cutoffs[rows, window]
            cutoff_key = best_keys[rows, window, -1]
            qualifies = eligible & (scores <= batch.ceilings[rows, window])
            qualifies &= (scores > cutoff) | (scores == cutoff) & (keys < cutoff_key)
            _merge_top_k(
                best_scores[:, window],
                best_keys[:, window],
                rows[qualifies],
                scores[qualifies],
                keys[qualifies],
            )
    is_filled = best_scores >= batch.floors[..., None]
    rows, windows, _ = np.nonzero(is_filled)
    return pa.record_batch(
        [batch.keys[rows], windows, best_keys[is_filled], best_scores[is_filled]],
        schema=_MATCH_SCHEMA,
    )


def _assign_ranges(
    rows: DataFrame, size: int, order: Sequence[str], name: str
) -> DataFrame:
    """Sort rows into ranges of ``size``, adding the row number as ``place`` and the range ID under the given name."""
    return (
        number_rows(rows, order, "place")
        .selectExpr("*", f"(place - 1) DIV {size} AS {name}")
        .drop("curve")
    )


def _cogroup_by_tile(
    left: DataFrame, right: DataFrame, *keys: str
) -> PandasCogroupedOps:
    left, right = (
        repartition_for_fan_out(df.withColumn("tile", concat_ws("/", *keys)), "tile")
        for df in (left, right)
    )
    return left.groupBy("tile").cogroup(right.groupBy("tile"))


class Search(NamedTuple):
    """A search result: the ``matches``, and in ``reads`` the blocks each batch needed, with their ``n_scores``."""

    matches: DataFrame
    reads: DataFrame


@dataclass(frozen=True)
class BlockTable:
    """A Parquet table with one row per block. Zone maps are separate columns, so they are read without the vectors."""

    blocks: DataFrame
    space: VectorSpace
    order: tuple[str, ...]
    task_rows: int

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        space: VectorSpace,
        *,
        by_label: bool,
        block_rows: int,
        task_bytes: int,
    ) -> BlockTable:
        """Write the output of ``add_hilbert_keys`` in Hilbert order, sorting by label first if ``by_label`` is set."""
        order = ("label", "curve", "row_key") if by_label else ("curve", "row_key")
        task_rows = max(task_bytes // (space.dimensions * space.dtype.itemsize + 16), 1)
        rows_per_core = math.ceil(
            rows.count() / rows.sparkSession.sparkContext.defaultParallelism
        )
        sorted_df = _assign_ranges(
            rows, max(min(task_rows, rows_per_core), block_rows), order, "segment"
        )
        blocks = sorted_df.mapInArrow(
            partial(_pack_blocks, space=space, block_rows=block_rows),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
        return cls(checkpoint(blocks, "vector-blocks"), space, order, task_rows)

    def _plan(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        space = self.space
        n_pages = self.blocks.count() // _ZONES_PER_TASK + 1
        last_batch = anchors.selectExpr("zeroifnull(max(batch))").first()[0]
        zones = self.blocks.selectExpr(
            *_ZONE_MAP_SCHEMA.names,
            f"segment % {n_pages} AS page",
            f"explode(sequence(0, {last_batch})) AS batch",
        )

        def plan_tile(batch: pa.Table, page: pa.Table) -> pa.Table:
            return _plan_reads(batch, page, space, k, same_label)

        replicated_anchors = anchors.selectExpr(
            "*", f"explode(sequence(0, {n_pages - 1})) AS page"
        )
        tiles = _cogroup_by_tile(replicated_anchors, zones, "batch", "page")
        return checkpoint(
            tiles.applyInArrow(plan_tile, from_arrow_schema(_READ_PLAN_SCHEMA)),
            "block-reads",
        )

    def search(self, anchors: DataFrame, k: int, *, same_label: bool) -> Search:
        """Find the top ``k`` rows in each score window of each anchor, excluding the anchor itself.

        ``same_label`` selects whether matches must share the anchor's label or have a different one.
        ``anchors`` are rows from ``add_hilbert_keys`` with inclusive window bounds in ``floors`` and
        ``ceilings``; all must have the same number of windows. Each match has an ``anchor``, a ``window``
        index, a ``row_key``, a ``score`` and a ``rank``, ordered by descending score, then ascending key.
        """
        space = self.space
        anchors = checkpoint(
            _assign_ranges(anchors, self.task_rows, self.order, "batch"), "anchors"
        )
        read_plan = self._plan(anchors, k, same_label)

        def score_tile(batch: pa.Table, segment: pa.Table) -> pa.Table:
            blocks = segment.to_pylist()
            matches = [
                _find_top_matches(chunk, blocks, space, k, same_label)
                for chunk in _iter_anchor_batches(batch, space)
            ]
            return pa.Table.from_batches(matches, _MATCH_SCHEMA)

        tile_anchors = anchors.join(
            read_plan.select("batch", "segment").distinct(), "batch"
        )
        tile_blocks = self.blocks.join(
            read_plan.drop("n_scores").hint("shuffle_hash"), ["segment", "block"]
        )
        matches = _cogroup_by_tile(
            tile_anchors, tile_blocks, "batch", "segment"
        ).applyInArrow(score_tile, from_arrow_schema(_MATCH_SCHEMA))
        top_matches = top_n_per_group(
            matches, ["anchor", "window"], [desc("score"), "row_key"], k, "rank"
        )
        return Search(checkpoint(top_matches, "matches"), read_plan)
