"""Exact near-duplicate grouping using a pigeonhole join on parity sketches.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006), and ``parity_sketch``.

1. Join all sketch blocks on their keys, only to count each document's shared keys. Most documents
   share too few to have a match. Exact duplicates among the remaining candidates are collapsed.
2. Apply a prefix filter: keep each document's rarest keys, one more than can differ in a match.
   Matching documents then still share a key, and documents with the same key form a *bucket*.
3. Compare each document with its *hub*, the most typical member of its buckets. This connects a
   cluster of near duplicates in linear time, regardless of its size.
4. Compare documents still outside a bucket's main cluster with the bucket's other members, in
   tiles of bounded size. Every edge that could merge two groups is checked. Pairs in which both documents
   have too many unique shingles, such as pages generated from one template, are never compared.

Each comparison filters on the Hamming distance of the bit sketches, then verifies the actual shingles.
``group_near_duplicates`` needs only enough edges to connect each group; ``join_similar`` skips step 3 and returns all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    length,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chartsift.llm.buffers import (
    to_list_array,
    changes,
    split_batches_by_size,
    mix64,
    find_run_boundaries,
)
from chartsift.llm.frames import (
    restore_columns,
    join_on_row_key,
    set_aside,
    shuffle_partitions,
    checkpoint,
    checkpoint_sparse,
    with_row_key,
)
from chartsift.llm.parity_sketch import Similarity, bit_sketches, hamming_distances
from chartsift.operators.components import connected_components
from chartsift.operators.joins import join_lookup, with_group_aggregates

_BATCH_BYTES = 2**20
# Amount of text whose keys are counted in memory at once.
_SLICE_BYTES = 2**23
# Sentinel for any key already known to be shared within its own batch.
_SHARED_KEY = -1
_COPIES_PER_TASK = 4096
# When listing all pairs, shorter texts count as this size to bound the number of pairs per tile.
_MIN_TEXT_BYTES = 512

_KEY_COLUMNS = ("row_key", "key", "band", "tolerance")
_COUNTS_SCHEMA = pa.schema(
    {"row_key": pa.int64(), "n_shingles": pa.int64(), "surplus": pa.int64()}
)
_KEY_BATCH_SCHEMA = pa.schema(
    [
        ("slice", pa.int32()),
        ("keys", pa.list_(pa.int64())),
        ("holders", pa.list_(pa.int64())),
        *_COUNTS_SCHEMA,
    ]
)
_PAIR_SCHEMA = pa.schema(
    dict.fromkeys(("text_key", "partner_key", "n_shared", "n_union"), pa.int64())
)


class SimilarityJoin(NamedTuple):
    """Matching ``pairs`` of distinct texts, and ``members``, which maps each document to its distinct text."""

    pairs: DataFrame
    members: DataFrame


def _build_key_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["slice"]), field.type)
        for field in _KEY_BATCH_SCHEMA
    }
    return pa.record_batch(null_columns | columns, schema=_KEY_BATCH_SCHEMA)


def _pack_keys(keys: np.ndarray, holders: np.ndarray, slices: int) -> pa.RecordBatch:
    """Pack keys into one row per slice. Occurrences after a key's second are marked shared and spread to avoid skew."""
    key_order = np.argsort(keys)
    excess_indices = key_order[2:][keys[key_order[2:]] == keys[key_order[:-2]]]
    slice_ids = keys.view(np.uint64) % slices
    keys = keys.copy()
    slice_ids[excess_indices], keys[excess_indices] = (
        mix64(holders[excess_indices].view(np.uint64)) % slices,
        _SHARED_KEY,
    )
    slice_order = np.argsort(
        slice_ids.astype(np.min_scalar_type(slices)), kind="stable"
    )
    starts, _ = find_run_boundaries(slice_ids[slice_order])
    list_columns = {
        "keys": to_list_array(keys[slice_order], starts),
        "holders": to_list_array(holders[slice_order], starts),
    }
    return _build_key_batch(
        slice=slice_ids[slice_order[starts]].astype(np.int32), **list_columns
    )


def _emit_sketch_keys(
    batches: Iterable[pa.RecordBatch], similarity: Similarity, slices: int
) -> Iterator[pa.RecordBatch]:
    """Yield packed sketch keys, plus each document's shingle count and negated minimum number of shared keys."""
    for batch in split_batches_by_size(batches, "content", _BATCH_BYTES):
        row_keys = batch["row_key"].to_numpy()
        shingle_sets = similarity.hash_shingles(batch["content"])
        blocks = similarity.block_keys(shingle_sets)
        starts, ends = find_run_boundaries(blocks.owners, blocks.bands)
        min_shared = shingle_sets.sizes + 1
        np.minimum.at(
            min_shared,
            blocks.owners[starts],
            np.maximum(ends - starts - blocks.tolerances[starts], 1),
        )
        slice_ids = (mix64(row_keys.view(np.uint64)) % slices).astype(np.int32)
        yield _build_key_batch(
            slice=slice_ids,
            row_key=row_keys,
            n_shingles=shingle_sets.sizes,
            surplus=-min_shared,
        )
        yield _pack_keys(blocks.keys, row_keys[blocks.owners], slices)


def _emit_shingle_keys(
    batches: Iterable[pa.RecordBatch], similarity: Similarity, slices: int
) -> Iterator[pa.RecordBatch]:
    """Like ``_emit_sketch_keys``, for shingles: a document must share all but its half of the allowed difference.

    Shingles unique to a document are always in the symmetric difference. So in a matching pair, at least
    one document has no more unique shingles than its own size contributes to the allowed difference.
    """
    for batch in split_batches_by_size(batches, "content", _BATCH_BYTES):
        row_keys = batch["row_key"].to_numpy()
        shingle_sets = similarity.hash_shingles(batch["content"])
        min_shared = shingle_sets.sizes - similarity.allowed_difference(
            shingle_sets.sizes, 0
        )
        slice_ids = (mix64(row_keys.view(np.uint64)) % slices).astype(np.int32)
        yield _build_key_batch(
            slice=slice_ids,
            row_key=row_keys,
            n_shingles=shingle_sets.sizes,
            surplus=-min_shared,
        )
        yield _pack_keys(
            shingle_sets.hashes.view(np.int64), row_keys[shingle_sets.owners], slices
        )


def _count_shared_keys(parcels: pa.Table) -> pa.Table:
    """Emit a count of 1 per document and shared key. Not pre-aggregated: at scale, few documents have two in one slice."""
    keys, row_keys = (
        pc.list_flatten(parcels[name]).to_numpy() for name in ("keys", "holders")
    )
    key_order = np.argsort(keys)
    is_run_start = changes(keys[key_order])
    is_unique = (
        is_run_start & np.roll(is_run_start, -1) & (keys[key_order] != _SHARED_KEY)
    )
    matched_rows = row_keys[key_order[~is_unique]]
    counts = pa.table(
        [
            matched_rows,
            pa.nulls(len(matched_rows), pa.int64()),
            np.ones_like(matched_rows),
        ],
        schema=_COUNTS_SCHEMA,
    )
    return pa.concat_tables(
        [counts, parcels.select(_COUNTS_SCHEMA.names).drop_null()]
    ).combine_chunks()


def _flag_candidates(
    texts: DataFrame, similarity: Similarity, emit_keys: Callable = _emit_sketch_keys
) -> DataFrame:
    """Return each document's ``n_shingles`` and a ``suspect`` flag, set if it shares enough keys to have a match."""
    num_partitions = shuffle_partitions(texts.sparkSession)
    total_bytes = texts.selectExpr("zeroifnull(sum(length(content)))").first()[0]
    slices = num_partitions * (total_bytes // (num_partitions * _SLICE_BYTES) + 1)
    packed_keys = texts.mapInArrow(
        partial(emit_keys, similarity=similarity, slices=slices),
        from_arrow_schema(_KEY_BATCH_SCHEMA),
    )
    partitioned = packed_keys.repartitionById(num_partitions, "slice")
    counts = partitioned.groupBy("slice").applyInArrow(
        _count_shared_keys, from_arrow_schema(_COUNTS_SCHEMA)
    )
    return counts.groupBy("row_key").agg(
        expr("max(n_shingles) n_shingles"), expr("sum(surplus) >= 0 AS suspect")
    )


def _emit_block_keys(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "content", _BATCH_BYTES):
        keys, row_indices, bands, tolerances = similarity.block_keys(
            similarity.hash_shingles(batch["content"])
        )
        yield pa.record_batch(
            [batch["row_key"].take(row_indices), keys, bands, tolerances],
            list(_KEY_COLUMNS),
        )


def _buckets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the shared keys among each document's rarest, and its ``oddity`` score, which is low if its keys are common."""
    schema = ", ".join(f"{name} long" for name in _KEY_COLUMNS)
    keys = texts.mapInArrow(partial(_emit_block_keys, similarity=similarity), schema)
    key_counts = with_group_aggregates(
        keys, "key", count("*").alias("holders"), spread_by="row_key"
    )
    scored = key_counts.withColumn(
        "oddity", avg(expr("1000000 DIV holders")).over(Window.partitionBy("row_key"))
    )
    rank = row_number().over(
        Window.partitionBy("row_key", "band").orderBy("holders", "key")
    )
    rarest_keys = scored.withColumn("rank", rank).where(
        "rank <= tolerance + 1 AND holders > 1"
    )
    return rarest_keys.selectExpr("row_key", "key", "int(oddity) AS oddity")


def _find_tile_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Find edges between a tile's probe and build rows, skipping pairs already known to be in the same cluster."""
    row_keys = tile["row_key"].to_numpy()
    cluster_ids = tile["family"].to_numpy().copy()
    is_build = tile["host"].to_numpy()
    shingle_sets = similarity.hash_shingles(tile["content"])
    sketches = bit_sketches(shingle_sets)
    get_shingles = cache(
        lambda index: similarity.shingles(tile["content"][index].as_py())
    )
    edges = []
    for probe in np.flatnonzero(~is_build):
        candidates = np.flatnonzero(is_build & (cluster_ids != cluster_ids[probe]))
        distances = hamming_distances(sketches[candidates], sketches[probe])
        for candidate in candidates[
            distances
            <= similarity.allowed_difference(
                shingle_sets.sizes[candidates], shingle_sets.sizes[probe]
            )
        ]:
            if cluster_ids[candidate] != cluster_ids[probe] and similarity.links(
                get_shingles(probe), get_shingles(candidate)
            ):
                edges.append((row_keys[probe], row_keys[candidate]))
                cluster_ids[cluster_ids == cluster_ids[probe]] = cluster_ids[candidate]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["row_key", "partner"]
    )


def _score_tile_pairs(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return every match of a probe row to a build row with a higher row key, with intersection and union sizes."""
    row_keys = tile["row_key"].to_numpy()
    is_build = tile["host"].to_numpy()
    shingle_sets = similarity.hash_shingles(tile["content"])
    sketches = bit_sketches(shingle_sets)
    shingle_to_id = {}
    pairs = []

    @cache
    def encode_shingles(index: int) -> np.ndarray:
        shingles = similarity.shingles(tile["content"][index].as_py())
        return np.array(
            [
                shingle_to_id.setdefault(shingle, len(shingle_to_id))
                for shingle in shingles
            ]
        )

    for probe in np.flatnonzero(~is_build):
        candidates = np.flatnonzero(is_build & (row_keys > row_keys[probe]))
        distances = hamming_distances(sketches[candidates], sketches[probe])
        candidates = candidates[
            distances
            <= similarity.allowed_difference(
                shingle_sets.sizes[candidates], shingle_sets.sizes[probe]
            )
        ]
        if candidate_shingles := [
            encode_shingles(candidate) for candidate in candidates
        ]:
            probe_shingles = encode_shingles(probe)
            sizes = np.array(list(map(len, candidate_shingles)))
            n_shared = np.add.reduceat(
                np.isin(np.concatenate(candidate_shingles), probe_shingles),
                np.cumsum(sizes) - sizes,
                dtype=np.int64,
            )
            n_union = sizes + len(probe_shingles) - n_shared
            scored = pa.record_batch(
                [
                    np.full(len(candidates), row_keys[probe]),
                    row_keys[candidates],
                    n_shared,
                    n_union,
                ],
                schema=_PAIR_SCHEMA,
            )
            pairs.append(scored.filter(100 * n_shared >= similarity.percent * n_union))
    return pa.Table.from_batches(pairs, _PAIR_SCHEMA).combine_chunks()


def _tiles(seats: DataFrame, texts: DataFrame, tile_bytes: int) -> GroupedData:
    """Split each ``venue``'s build (``host``) and probe sides by size, and group rows into one tile per pair of parts."""
    seats = checkpoint(
        join_on_row_key(seats, texts.select("row_key", "bytes"), "inner"), "seats"
    )
    part_counts = [
        expr(
            f"least(count_if({predicate}), ceil(sum(IF({predicate}, bytes, 0)) / {tile_bytes})) AS {name}"
        )
        for name, predicate in (("host_parts", "host"), ("guest_parts", "NOT host"))
    ]
    seats = with_group_aggregates(
        seats, "venue", *part_counts, spread_by="row_key"
    ).where("host_parts * guest_parts > 0")
    # Replicate each text to every part of the other side. Explode in two stages, as a hub's fan-out can be in the millions.
    last_part = "IF(host, guest_parts, host_parts) - 1"
    seats = seats.withColumn(
        "lot", expr(f"explode(sequence(0, {last_part}, {_COPIES_PER_TASK}))")
    )
    replicated = join_on_row_key(
        texts.select("row_key", "content"), seats, "inner"
    ).repartition("row_key", "lot")
    replicated = replicated.withColumn(
        "facing",
        expr(
            f"explode(sequence(lot, least(lot + {_COPIES_PER_TASK - 1}, {last_part})))"
        ),
    )
    tile_cols = {
        "host_part": expr("IF(host, pmod(hash(row_key), host_parts), facing)"),
        "guest_part": expr("IF(host, facing, pmod(hash(row_key), guest_parts))"),
    }
    replicated = replicated.withColumns(tile_cols).select(
        "venue", *tile_cols, "row_key", "family", "host", "content"
    )
    return replicated.repartition(
        shuffle_partitions(texts.sparkSession), "venue", *tile_cols
    ).groupBy("venue", *tile_cols)


def _find_edges(
    seats: DataFrame, texts: DataFrame, similarity: Similarity, tile_bytes: int
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity)

    return checkpoint_sparse(
        _tiles(seats, texts, tile_bytes).applyInArrow(
            compare_tile, "row_key long, partner long"
        ),
        "links",
    )


def _assign_hub_probes(buckets: DataFrame) -> DataFrame:
    """Assign each document to probe its hub, the document with the lowest ``oddity`` in any of its buckets."""
    hub_expr = expr("min(struct(oddity, row_key)) AS hub")
    candidate_hubs = with_group_aggregates(
        buckets, "key", hub_expr, spread_by="row_key"
    ).where("hub.row_key != row_key")
    best_hubs = candidate_hubs.groupBy("row_key").agg(
        F.min("hub").row_key.alias("venue")
    )
    assignments = best_hubs.selectExpr(
        "venue", "stack(2, row_key, false, venue, true) AS (member, host)"
    ).distinct()
    return assignments.selectExpr(
        "venue", "member AS row_key", "member AS family", "host"
    )


def _assign_bucket_probes(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Assign each bucket member flagged ``stray`` to probe all the other members it could match.

    A document is on the build side only in its largest bucket, its ``home``. Probes go to the home buckets of
    the other members, so a pair that shares hundreds of buckets is still compared at most twice. Each bucket
    maps to few home buckets: they are at least as large, so there are at most sqrt(total rows) of them.

    Each home bucket has two join keys (``venue``): an odd one for build rows with few unique shingles, and an
    even one for the rest. A probe row that itself has many unique shingles only needs the odd key.
    """
    home_bucket = (
        F.max(struct("population", "key"))
        .over(Window.partitionBy("row_key"))
        .key.alias("home")
    )
    bucket_rows = checkpoint(
        members.select("row_key", "key", "family", home_bucket, "stray"),
        "mixed-buckets",
    )
    member_texts = join_on_row_key(
        texts.select("row_key", "content"),
        bucket_rows.select("row_key").distinct(),
        "left_semi",
    )
    bucket_rows = join_on_row_key(
        bucket_rows,
        checkpoint(
            _flag_candidates(member_texts, similarity, _emit_shingle_keys),
            "shared-shingles",
        ),
        "inner",
    )
    bucket_rows = bucket_rows.withColumn(
        "venue", expr("IF(suspect, home | 1, home & -2)")
    )
    unmatched = with_group_aggregates(
        bucket_rows, "key", collect_set("venue").alias("venues"), spread_by="row_key"
    ).where("stray")
    probe_targets = unmatched.groupBy("row_key", "family", "suspect").agg(
        flatten(collect_set("venues")).alias("tour")
    )
    join_key_expr = "explode(filter(array_distinct(tour), venue -> suspect OR venue & 1 = 1)) AS venue"
    probes = probe_targets.selectExpr(
        join_key_expr, "row_key", "family", "false AS host"
    )
    return probes.union(
        bucket_rows.selectExpr("venue", "row_key", "family", "true AS host").distinct()
    )


def _assign_unmatched_probes(
    buckets: DataFrame, hub_edges: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Assign probes to cover every pair in a bucket, unless both documents are in its main cluster."""
    members = join_on_row_key(buckets, hub_edges).withColumn(
        "family", coalesce("partner", "row_key")
    )
    bucket_aggs = (
        expr("min(struct(oddity, family)).family AS main"),
        expr("min(family) != max(family) AS mixed"),
        expr("count(*) AS population"),
    )
    mixed_buckets = with_group_aggregates(
        members, "key", *bucket_aggs, spread_by="row_key"
    ).where("mixed")
    return _assign_bucket_probes(
        mixed_buckets.withColumn("stray", expr("family != main")), texts, similarity
    )


def _assign_all_probes(
    buckets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    members = with_group_aggregates(
        buckets, "key", expr("count(*) AS population"), spread_by="row_key"
    )
    return _assign_bucket_probes(
        members.selectExpr("*", "row_key AS family", "true AS stray"), texts, similarity
    )


def _find_candidates(
    keyed_docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate flags for all documents, and the text and ``digest`` of those that may have a match."""
    texts = keyed_docs.selectExpr(
        "row_key", "id", "binary(coalesce(text, '')) AS content"
    )
    flagged = checkpoint(_flag_candidates(texts.drop("id"), similarity), "screened")
    candidates = join_on_row_key(texts, flagged.where("suspect"), "left_semi")
    return flagged, checkpoint_sparse(
        candidates.withColumn("digest", unhex(sha2("content", 256))), "suspects"
    )


def _distinct_texts(suspects: DataFrame) -> DataFrame:
    distinct_texts = suspects.groupBy("digest", "content").agg(
        expr("min(row_key) row_key"), expr("count(*) copies")
    )
    return checkpoint(
        distinct_texts.withColumn("bytes", length("content")), "distinct-texts"
    )


def _assign_components(
    suspects: DataFrame, similarity: Similarity, tile_bytes: int
) -> DataFrame:
    """Return the ``first`` member and ``group_size`` of each candidate's connected component."""
    distinct_texts = _distinct_texts(suspects)
    buckets = checkpoint(
        _buckets(distinct_texts.select("row_key", "content"), similarity), "buckets"
    )
    hub_edges = _find_edges(
        _assign_hub_probes(buckets), distinct_texts, similarity, tile_bytes
    )
    assignments = _assign_unmatched_probes(
        buckets, hub_edges, distinct_texts, similarity
    )
    edges = hub_edges.union(
        _find_edges(assignments, distinct_texts, similarity, tile_bytes)
    )

    components = connected_components(
        edges.selectExpr(
            "greatest(row_key, partner) high", "least(row_key, partner) low"
        )
    )
    groups = join_on_row_key(
        distinct_texts, components.withColumnRenamed("node", "row_key")
    )
    groups = groups.selectExpr("digest", "coalesce(component, row_key) AS component")
    members = suspects.select("row_key", "id", "digest")
    members = checkpoint(
        join_lookup(
            members, groups, "digest", "inner", spread_by="row_key", small=False
        ),
        "members",
    )
    group_aggs = expr("min(struct(id IS NULL, id, row_key)) AS first"), expr(
        "count(*) AS group_size"
    )
    members = with_group_aggregates(
        members, "component", *group_aggs, spread_by="row_key"
    )
    return members.select("row_key", "first", "group_size")


def group_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    tile_bytes: int = 2**19,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``group_size`` and ``is_first`` to each document.

    Text is tokenized on ASCII whitespace, with A to Z lower-cased. A group is a connected component
    of matching documents. Its ID is its smallest non-null key, and ``is_first`` is true for exactly one
    row with that key. Repeated rows count as duplicates. A null or blank text has no shingles
    and forms its own group. Texts are compared in full regardless of length.
    Other columns are preserved unless an output column has the same name. Empty input gives empty output.

    The grouping is exact. Comparisons within an already connected group are skipped, so only
    documents that resemble many others without matching their hub take more than linear
    time. Each task compares about ``tile_bytes`` of text per side.
    """
    keyed_docs = with_row_key(set_aside(documents, id=key, text=text))
    flagged, candidates = _find_candidates(keyed_docs, similarity)
    group_info = join_on_row_key(
        flagged, _assign_components(candidates, similarity, tile_bytes)
    )
    return restore_columns(
        join_on_row_key(keyed_docs, group_info),
        documents,
        "n_shingles",
        component_id=coalesce("first.id", "id"),
        group_size=expr("coalesce(group_size, 1L)"),
        is_first=expr("coalesce(first.row_key = row_key, true)"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the first document of each near-duplicate group, with its columns unchanged."""
    grouped = group_near_duplicates(
        set_aside(documents, doc_id=key, text=text), similarity
    )
    return restore_columns(grouped.where("is_first"), documents)


def _count_matches(pairs: DataFrame, distinct_texts: DataFrame) -> DataFrame:
    """For each ``digest``, return its ``text_key`` and the number of documents that each of its copies matches."""
    directed_edges = pairs.selectExpr(
        "stack(2, text_key, partner_key, partner_key, text_key) AS (row_key, other)"
    )
    duplicate_counts = distinct_texts.where("copies > 1").selectExpr(
        "row_key AS other", "copies"
    )
    directed_edges = join_lookup(
        directed_edges, duplicate_counts, "other", "left", spread_by="row_key"
    )
    match_counts = directed_edges.groupBy("row_key").agg(
        expr("sum(coalesce(copies, 1)) AS partners")
    )
    texts_with_counts = join_on_row_key(distinct_texts, match_counts)
    return texts_with_counts.selectExpr(
        "digest", "row_key AS text_key", "copies - 1 + zeroifnull(partners) AS n_links"
    )


def join_similar(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    tile_bytes: int = 2**19,
    key: str = "doc_id",
    text: str = "text",
) -> SimilarityJoin:
    """Return all matching pairs of distinct texts, and the mapping from documents to those texts.

    Identical texts share a ``text_key``: their smallest key if the keys are unique integers, otherwise a
    surrogate key. ``pairs`` lists each match once, with ``text_key``, a higher
    ``partner_key``, and the shingle counts ``n_shared`` and ``n_union``. ``members`` adds ``n_shingles``,
    ``text_key`` and ``n_links`` to each document; ``n_links`` counts the other rows it matches, including
    exact duplicates. A null or blank text has its own ``text_key`` and no matches. Tokenization, long
    texts, other columns and empty input are handled as in ``group_near_duplicates``.

    Exact duplicates produce no pairs, but n distinct near duplicates produce up to n squared, computed in
    tiles of bounded size. To deduplicate, use ``group_near_duplicates``, which does not enumerate them.
    """

    def score_tile(tile: pa.Table) -> pa.Table:
        return _score_tile_pairs(tile, similarity)

    keyed_docs = with_row_key(set_aside(documents, id=key, text=text))
    flagged, candidates = _find_candidates(keyed_docs, similarity)
    distinct_texts = _distinct_texts(candidates).withColumn(
        "bytes", greatest("bytes", lit(_MIN_TEXT_BYTES))
    )
    buckets = checkpoint(
        _buckets(distinct_texts.select("row_key", "content"), similarity), "buckets"
    )
    tiles = _tiles(
        _assign_all_probes(buckets, distinct_texts, similarity),
        distinct_texts,
        tile_bytes,
    )
    pairs = checkpoint(
        tiles.applyInArrow(score_tile, from_arrow_schema(_PAIR_SCHEMA)), "pairs"
    )

    candidate_rows = candidates.select("row_key", "digest")
    match_counts = checkpoint(_count_matches(pairs, distinct_texts), "link-counts")
    candidate_rows = join_lookup(
        candidate_rows,
        match_counts,
        "digest",
        "inner",
        spread_by="row_key",
        small=False,
    )
    output_cols = {
        "text_key": coalesce("text_key", "row_key"),
        "n_links": expr("coalesce(n_links, 0L)"),
    }
    members = restore_columns(
        join_on_row_key(keyed_docs, join_on_row_key(flagged, candidate_rows)),
        documents,
        "n_shingles",
        **output_cols,
    )
    return SimilarityJoin(pairs, members)
