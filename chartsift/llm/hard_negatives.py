"""Mine (anchor, positive, hard negative) triplets for contrastive training.

A negative that scores as high as the positive is probably mislabelled, and one that scores far lower
provides no training signal. Each positive therefore defines a window of scores below its own, which is
searched exactly using the blocks of ``vector_blocks``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, xxhash64
from pyspark.sql.types import IntegralType

from chartsift.llm.frames import with_computed_columns, has_unique_ids
from chartsift.llm.vector_blocks import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    BlockTable,
    Search,
    VectorSpace,
    add_hilbert_keys,
)
from chartsift.operators.joins import join_lookup, with_group_aggregates
from chartsift.operators.ranking import number_rows
from chartsift.schemas import quoted, require_columns

_TRIPLET_ID_COLUMNS = ("anchor_id", "positive_id", "negative_id")


class MiningResult(NamedTuple):
    """The mined ``triplets`` and the block ``reads`` made by each ``search``, with their ``n_scores``."""

    triplets: DataFrame
    reads: DataFrame


def _quantise(df: DataFrame, scale: float) -> DataFrame:
    is_finite = "forall(vector, x -> (abs(double(x)) < double('Infinity')) IS TRUE)"
    valid_df = df.where(f"label IS NOT NULL AND {is_finite}").withColumnRenamed(
        "vector", "given"
    )
    return with_computed_columns(
        valid_df, vector=f"transform(given, x -> floor({float(scale)!r}D * double(x)))"
    ).drop("given")


def _measure_vector_space(df: DataFrame) -> VectorSpace:
    bounds = (
        "greatest(max(size(vector)), 1)",
        "least(min(array_min(vector)), 0)",
        "greatest(max(array_max(vector)), 0)",
    )
    return VectorSpace(*df.selectExpr(*bounds).first())


def _with_integer_labels(df: DataFrame) -> DataFrame:
    if isinstance(df.schema["label"].dataType, IntegralType):
        return df.withColumn("label", col("label").cast("long"))
    encoded_df = with_group_aggregates(
        df, "label", F.min("row_key").alias("first_holder"), spread_by="row_key"
    )
    return encoded_df.withColumn("label", col("first_holder"))


def _windows(
    pairs: DataFrame, positives: int, min_percent: int, max_percent: int
) -> DataFrame:
    """Compute each anchor's negative score windows, one per positive. A missing positive gets an empty window."""
    scores = pairs.groupBy(col("anchor").alias("row_key")).agg(
        expr(
            "map_from_entries(collect_list((rank, CAST(score AS DECIMAL(19, 0))))) AS scores"
        )
    )
    bound_template = "coalesce(bigint({}(scores[rank] * {} / 100)), {})"
    format_bounds = (
        f"transform(sequence(1, {positives}), rank -> {bound_template})".format
    )
    return scores.select(
        "row_key",
        expr(format_bounds("ceil", min_percent, HIGHEST_SCORE)).alias("floors"),
        expr(format_bounds("floor", max_percent, LOWEST_SCORE)).alias("ceilings"),
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: Column | None = None,
    *,
    positives: int = 5,
    negatives: int = 3,
    min_percent: int = 50,
    max_percent: int = 95,
    scale: float = 256,
    block_rows: int = 512,
    task_bytes: int = 2**24,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> MiningResult:
    """Mine hard negatives from the whole table for the rows matching ``anchors`` (all rows by default).

    Each component x is quantised to floor(``scale`` * x), and a row's score is its inner product with
    the anchor. Rows are ranked by descending score, then ascending key. An anchor's positives are the
    top ``positives`` other rows with the same label. Each positive is paired with the top ``negatives``
    rows with a different label that score between ``min_percent`` and ``max_percent`` of its score, so a
    positive scoring below zero gets none. The triplet columns are ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null label or vector, or a null or non-finite component, are excluded. Short or empty
    vectors are zero-padded, and components that would overflow 64-bit scores are rejected. Rows with
    duplicate or null keys are treated as distinct, and null keys sort last. Other columns are ignored
    regardless of their names, and empty input gives no triplets.

    The result is exact for any ``block_rows``. Each task holds about ``task_bytes`` of anchors and the
    same amount of blocks. Zone maps prune most blocks if the vectors are clustered or low-dimensional.
    For uniformly distributed high-dimensional vectors, every anchor is scored against every row.
    """
    if (
        min(positives, negatives, block_rows) < 1
        or not 0 <= min_percent <= max_percent <= 100
    ):
        raise ValueError(
            "the counts must be positive, and the percentages ascending within 0 to 100"
        )
    require_columns(embeddings, [key, vector, label], "the embeddings")
    is_anchor = lit(True) if anchors is None else anchors.eqNullSafe(True)
    raw_df = embeddings.select(*map(quoted, (key, vector, label)), is_anchor).toDF(
        "id", "vector", "label", "is_anchor"
    )
    vectors_df = _quantise(raw_df, scale)
    space = _measure_vector_space(vectors_df)
    if id_is_row_key := isinstance(
        raw_df.schema["id"].dataType, IntegralType
    ) and has_unique_ids(raw_df):
        vectors_df = vectors_df.withColumn("row_key", col("id").cast("long"))
    else:
        vectors_df = number_rows(
            vectors_df,
            [asc_nulls_last("id"), "label", "vector", "is_anchor"],
            "row_key",
        )
    indexed_df = add_hilbert_keys(_with_integer_labels(vectors_df), space)

    def search(windows: DataFrame, top_k: int, same_label: bool) -> Search:
        table = BlockTable.write(
            indexed_df,
            space,
            by_label=same_label,
            block_rows=block_rows,
            task_bytes=task_bytes,
        )
        return table.search(windows, top_k, same_label=same_label)

    anchors_df = indexed_df.where("is_anchor")
    unbounded_window = {"floors": lit([LOWEST_SCORE]), "ceilings": lit([HIGHEST_SCORE])}
    pos_search = search(
        anchors_df.withColumns(unbounded_window), positives, same_label=True
    )
    windows = _windows(pos_search.matches, positives, min_percent, max_percent)
    neg_search = search(
        anchors_df.join(windows, "row_key"), negatives, same_label=False
    )

    pairs = pos_search.matches.selectExpr(
        "anchor", "rank - 1 AS window", "row_key AS positive_id", "score positive_score"
    )
    triplets = neg_search.matches.join(pairs, ["anchor", "window"]).selectExpr(
        "anchor AS anchor_id",
        "positive_id",
        "rank",
        "row_key AS negative_id",
        "positive_score",
        "score negative_score",
    )
    if not id_is_row_key:
        triplets = _restore_ids(triplets, vectors_df)
    reads = pos_search.reads.withColumn("search", lit("positives")).union(
        neg_search.reads.select("*", lit("negatives"))
    )
    return MiningResult(triplets, reads)


def _restore_ids(triplets: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Map row numbers back to the caller's keys. One row may match many anchors, so the joins can be skewed."""
    result = triplets.withColumn("spread", xxhash64(*_TRIPLET_ID_COLUMNS))
    for id_col in _TRIPLET_ID_COLUMNS:
        ids = vectors_df.selectExpr(f"row_key AS {id_col}", "id")
        result = (
            join_lookup(result, ids, id_col, "inner", spread_by="spread")
            .drop(id_col)
            .withColumnRenamed("id", id_col)
        )
    return result.select(*triplets.columns)
