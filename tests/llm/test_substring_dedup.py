import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartsift.llm.substring_dedup import remove_repeated_substrings
from chartsift.llm.suffix_array import (
    REPEATED,
    SortedWindows,
    lcp_array,
    merge_sorted,
    suffix_array,
)
from tests.llm import corpus

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"a" * 40]), max_size=60
).map(b"".join)


@settings(deadline=None)
@given(st.one_of(repetitive_bytes, st.binary(max_size=400)), st.integers(1, 300))
def test_suffix_and_lcp_arrays_match_brute_force(text, max_lcp):
    data = np.frombuffer(text, np.uint8)
    suffix_order = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(data).tolist() == suffix_order
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *suffix_order], suffix_order)
    ]
    assert lcp_array(data, np.array(suffix_order, int), max_lcp).tolist() == [
        min(max_lcp, lcp) for lcp in lcp_lengths
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sets(
            st.sampled_from([b"\0\0", b"\0a", b"a\0", b"a ", b"ab", b"\xffa"]),
            min_size=1,
        ),
        min_size=1,
    )
)
def test_merge_flags_windows_duplicated_across_shards(shards):
    merged = merge_sorted(
        SortedWindows(
            np.array(sorted(windows), "S2"),
            np.full(len(windows), shard_id),
            np.zeros(len(windows), int),
        )
        for shard_id, windows in enumerate(shards)
    )
    counts = Counter(window for windows in shards for window in windows)
    assert merged.windows.tobytes() == b"".join(sorted(counts))
    assert (merged.offsets == REPEATED).tolist() == [
        counts[window] > 1 for window in sorted(counts)
    ]


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        deduplicated_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, tuple(
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ), deduplicated_bytes


def assert_equals_brute_force(spark, rows, length, **options):
    result_rows = corpus.collect_and_check_passthrough(
        remove_repeated_substrings(corpus.table(spark, rows), length, **options)
    )
    removed_spans = [
        tuple((span["start"], span["end"]) for span in row["removed"])
        for row in result_rows
    ]
    expected = Counter(brute_force(rows, length))
    assert (
        Counter(
            (row["doc_id"], spans, row["kept"])
            for row, spans in zip(result_rows, removed_spans)
        )
        == expected
    )


def test_removes_injected_duplicates_from_long_and_edge_case_texts_across_shards(spark):
    rng = random.Random(1)
    passage = corpus.prose(rng, 70)
    long_text = corpus.prose(rng, 30_000)
    at_threshold, below_threshold, text_to_split = (
        corpus.prose(rng, 80, "pqrs")[:size] for size in (200, 199, 300)
    )
    texts = [
        *[
            f"{corpus.prose(rng, rng.randint(0, 30))} {passage} {corpus.prose(rng, 3)}"
            for _ in range(150)
        ],
        *[corpus.apply_random_edits(rng, long_text[:3_000], 4) for _ in range(8)],
        *[
            f"{delimiter}{at_threshold}{delimiter}{below_threshold}{delimiter}"
            for delimiter in "12"
        ],
        *[
            text_to_split,
            text_to_split[:150],
            text_to_split[150:],
            long_text,
            long_text[65_000:66_500],
            "a" * 200,
            "b" * 201,
            "é!" * 50_000,
        ],
        *corpus.EDGE_CASE_TEXTS,
    ]
    assert_equals_brute_force(spark, corpus.numbered(texts), 200, shard_bytes=4_000)


@pytest.mark.parametrize("length", [1, 12, 17])
def test_repetitive_texts_with_null_and_duplicate_ids(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randint(0, 90))) for _ in range(60)]
    rows = corpus.with_duplicate_and_null_ids(
        corpus.numbered([*texts, *corpus.EDGE_CASE_TEXTS])
    )
    assert_equals_brute_force(spark, rows, length, shard_bytes=200)
