"""Split the diff of two very long texts into many short diffs that give the same result.

The diff algorithm in ``functions.spans`` takes the longest common substring first and then recurses on
either side of it. Once all common substrings of some minimum length are known, its first choices can be
replayed, and the *gaps* between them diffed independently.

Those substrings are found with a join. Seeds of w characters are sampled at stride s from one text and
s - 1 from the other, with w = s(s - 1). Within a common substring they align every w positions, so consecutive
seeds on a diagonal merge, and no match of 2w - 1 characters is missed. See Grabowski and
Bieniecki, "copMEM: finding maximal exact matches via sampling both genomes" (2019).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    expr,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    xxhash64,
)

from chartsift.functions.spans import text_gaps
from chartsift.operators.shaping import with_columns_no_inline, repartition_for_fan_out
from chartsift.runtime import checkpoint, materialize_to_storage

# A pair is split before diffing if both texts exceed this length.
LONG_TEXT_CHARS = 2**17

# Try long seeds first: they rarely repeat, and the remaining gaps contain fewer repeats of the shorter seeds.
_STRIDES = (96, 24, 8, 4)
_SEEDS_PER_CHUNK = 16
# Seeds that would match more than once per this many characters are too repetitive to be useful.
_CHARS_PER_SEED_MATCH = 8


def _extract_seeds(gaps: DataFrame, side: str, stride: int, width: int) -> DataFrame:
    chunk_size = _SEEDS_PER_CHUNK * width
    chunked = with_columns_no_inline(
        gaps, chunks=regexp_extract_all(side, lit(f"(?s).{{1,{chunk_size}}}+"), 0)
    )
    overlap_sql = f"transform(chunks, (chunk, k) -> chunk || left(coalesce(get(chunks, k + 1), ''), {width - 1}))"
    chunks = repartition_for_fan_out(
        chunked.selectExpr("gap", f"posexplode({overlap_sql}) AS (number, chunk)"),
        "gap",
        "number",
    )
    offsets_sql = f"explode(sequence(0, length(chunk) - {width}, {stride})) AS place"
    return (
        chunks.where(f"length(chunk) >= {width}")
        .selectExpr("*", offsets_sql)
        .selectExpr(
            "gap",
            f"xxhash64(substr(chunk, place + 1, {width})) AS seed",
            f"number * {chunk_size} + place AS {side}",
        )
    )


def _find_run_boundaries(gaps: DataFrame, stride: int, width: int) -> DataFrame:
    """Return the sorted ``edges`` of the merged seed matches per ``gap``. Starts and ends alternate on each diagonal."""
    combined = _extract_seeds(gaps, "expected", stride, width).unionByName(
        _extract_seeds(gaps, "actual", stride - 1, width), True
    )
    seeds = materialize_to_storage(combined, "seeds")
    seed_counts = seeds.groupBy("gap", "seed").agg(
        expr("count(expected) * count(actual) meetings"), expr("count(*) n")
    )
    is_selective = expr(
        f"sum(meetings) * {_CHARS_PER_SEED_MATCH} <= sum(n) * {stride} AS useful"
    )
    eligible_gaps = seed_counts.groupBy("gap").agg(is_selective).where("useful")
    expected, actual = (
        seeds.select("gap", "seed", side).dropna() for side in ("expected", "actual")
    )
    # Checkpoint so that overly repetitive gaps are filtered out before the seed join runs.
    expected = checkpoint(expected.join(eligible_gaps, "gap", "left_semi"))
    endpoints = expected.join(actual, ["gap", "seed"]).selectExpr(
        "gap",
        "actual - expected AS diagonal",
        f"explode(array(expected, expected + {width})) AS place",
    )
    boundaries = (
        endpoints.groupBy("gap", "diagonal", "place").count().where("count = 1")
    )
    return boundaries.groupBy("gap").agg(
        sort_array(collect_list(array("diagonal", "place"))).alias("edges")
    )


def split_long_pairs(
    pairs: DataFrame, length_threshold: int = LONG_TEXT_CHARS
) -> DataFrame:
    """Split the ``expected`` and ``actual`` text of each ``path`` into segment pairs that cover all their differences.

    ``expected_at`` and ``actual_at`` are a segment's offsets in the full texts. A pair stays longer than
    ``length_threshold`` only if it has no common substring of 23 characters or is repetitive throughout.
    """
    is_long = least(length("expected"), length("actual")) > length_threshold
    gaps = checkpoint(
        pairs.selectExpr(
            "path", "0 AS expected_at", "0 AS actual_at", "expected", "actual"
        )
    )
    short_gaps = []
    for stride in _STRIDES:
        if gaps.where(is_long).count() == 0:
            break
        short_gaps.append(gaps.where(~is_long))
        width = stride * (stride - 1)
        long_gaps = gaps.where(is_long).withColumn(
            "gap", xxhash64("path", "expected_at")
        )
        with_boundaries = repartition_for_fan_out(
            long_gaps.join(
                _find_run_boundaries(long_gaps, stride, width), "gap", "left"
            ),
            "gap",
        )
        segments = with_boundaries.select(
            *gaps.columns[:3], inline(text_gaps("expected", "actual", "edges", width))
        )
        offset_exprs = (
            "expected_at + left_at AS expected_at",
            "actual_at + right_at AS actual_at",
        )
        with_offsets = segments.selectExpr(
            "path", *offset_exprs, "left AS expected", "right AS actual"
        )
        gaps = checkpoint(repartition_for_fan_out(with_offsets, "path", "expected_at"))
    return reduce(DataFrame.union, short_gaps, gaps)
