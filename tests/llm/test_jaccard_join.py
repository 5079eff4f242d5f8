import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from chartsift.llm import jaccard_join
from chartsift.llm.jaccard_join import group_near_duplicates, join_similar
from chartsift.llm.parity_sketch import Similarity, bit_sketches, hamming_distances
from tests.llm import corpus


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force(rows, similarity):
    shingle_sets = [shingles(text, similarity.words) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        sizes = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            groups[a] is not groups[b]
            and 2 * sizes[0] >= sizes[1]
            and meets_jaccard_threshold(
                shingle_sets[a], shingle_sets[b], similarity.percent
            )
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        yield doc_id, len(doc_shingles), min(
            {rows[member][0] for member in group} - {None}, default=None
        ), len(group)


@settings(deadline=None, max_examples=400)
@given(
    st.integers(0, 10**9),
    st.integers(1, 300),
    st.integers(0, 12),
    st.sampled_from([1, 5]),
    st.integers(51, 100),
)
def test_sketch_distance_is_lower_bound_and_similar_sets_share_block_key(
    seed, num_words, num_edits, shingle_size, percent
):
    rng = random.Random(seed)
    similarity = Similarity(shingle_size, percent)
    texts = [
        text := corpus.prose(rng, num_words + num_edits),
        corpus.apply_random_edits(rng, text, num_edits),
    ]
    left, right = (shingles(text, shingle_size) for text in texts)
    shingle_sets = similarity.hash_shingles(pa.array([text.encode() for text in texts]))
    assert shingle_sets.sizes.tolist() == [len(left), len(right)]
    sketches = bit_sketches(shingle_sets)
    assert hamming_distances(sketches[:1], sketches[1])[0] <= len(left ^ right)
    if meets_jaccard_threshold(left, right, percent):
        blocks = similarity.block_keys(shingle_sets)
        prefixes = [set(), set()]
        for set_index, band in set(zip(blocks.owners, blocks.bands)):
            mask = (blocks.owners == set_index) & (blocks.bands == band)
            prefixes[set_index].update(
                sorted(blocks.keys[mask])[: blocks.tolerances[mask][0] + 1]
            )
        assert prefixes[0] & prefixes[1]


def assert_equals_brute_force(spark, rows, similarity, **options):
    actual = corpus.collect_and_check_passthrough(
        group_near_duplicates(corpus.table(spark, rows), similarity, **options)
    )
    columns = ("doc_id", "n_shingles", "component_id", "group_size")
    assert Counter(tuple(row[name] for name in columns) for row in actual) == Counter(
        brute_force(rows, similarity)
    )
    representatives = [row for row in actual if row["is_first"]]
    assert sum(row["group_size"] for row in representatives) == len(rows)
    assert all(row["doc_id"] == row["component_id"] for row in representatives)


def test_groups_clusters_chains_and_shared_passages_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_COPIES_PER_TASK", 2)
    rng = random.Random(3)
    base, passage, long_text, boundary_text = (
        corpus.prose(rng, num_words) for num_words in (120, 60, 40_000, 104)
    )
    chain = [corpus.prose(rng, 130)]
    for _ in range(25):
        chain.append(corpus.apply_random_edits(rng, chain[-1], 3))
    texts = [
        *[corpus.apply_random_edits(rng, base, rng.randint(1, 9)) for _ in range(150)],
        *[f"{passage} {corpus.prose(rng, rng.randint(5, 30))}" for _ in range(60)],
        *[
            boundary_text,
            " ".join(boundary_text.split()[:79]),
            " ".join(boundary_text.split()[-78:]),
        ],
        *[
            long_text,
            corpus.apply_random_edits(rng, long_text, 300),
            "A b",
            "a\tB ",
            "a b c",
            "É",
            "é",
            "w " * 99,
            "w " * 5,
        ],
        *chain,
        *["the very same text in many rows"] * 100,
        *corpus.EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    assert_equals_brute_force(
        spark, corpus.numbered(texts), Similarity(), tile_bytes=10_000
    )


def test_shared_template_does_not_cause_quadratic_candidate_pairs(spark, monkeypatch):
    original_tiles = jaccard_join._tiles
    pair_counts = []

    def tiles_spy(assignments_df, *args):
        bucket_counts_df = assignments_df.groupBy("venue").agg(
            expr("count_if(host) * count_if(NOT host) AS pairs")
        )
        pair_counts.extend(row.pairs for row in bucket_counts_df.collect())
        return original_tiles(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    rng = random.Random(14)
    template = corpus.prose(rng, 240)
    # The last page is short enough to meet the similarity threshold with the previous two pages, but no others.
    texts = [
        f"{template} {corpus.prose(rng, num_words)}"
        for num_words in [60] * 300 + [45, 45, 30]
    ]
    assert_equals_brute_force(spark, corpus.numbered(texts), Similarity())
    assert sum(pair_counts) <= 4 * len(texts)


def test_small_overlapping_sets_with_null_and_duplicate_ids(spark):
    rng = random.Random(4)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 18)))
        for _ in range(250)
    ]
    assert_equals_brute_force(
        spark,
        corpus.with_duplicate_and_null_ids(corpus.numbered(texts)),
        Similarity(words=1, percent=70),
    )


@pytest.mark.parametrize("odd_ids", [False, True])
def test_join_returns_each_similar_pair_of_distinct_texts_once(spark, odd_ids):
    rng = random.Random(13)
    base, long_text, boundary_text = (
        corpus.prose(rng, num_words) for num_words in (130, 20_000, 104)
    )
    texts = [
        *[corpus.apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(80)],
        *[base] * 30,
        *[
            boundary_text,
            " ".join(boundary_text.split()[:79]),
            " ".join(boundary_text.split()[-78:]),
        ],
        *[
            long_text,
            corpus.apply_random_edits(rng, long_text, 100),
            "A b",
            "a\tB ",
            "a b c",
        ],
        *corpus.EDGE_CASE_TEXTS * 2,
    ]
    rows = (
        corpus.with_duplicate_and_null_ids(corpus.numbered(texts))
        if odd_ids
        else corpus.numbered(texts)
    )
    shingle_sets = {text: shingles(text, 5) for text in texts}
    text_counts = Counter(text for _, text in rows)
    joined = join_similar(corpus.table(spark, rows), tile_bytes=10_000)
    members = corpus.collect_and_check_passthrough(joined.members)

    text_by_key = {row["text_key"]: row["text"] for row in members}
    actual = Counter(
        (frozenset([text_by_key[a], text_by_key[b]]), *sizes)
        for a, b, *sizes in joined.pairs.collect()
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 75)
    ]
    assert actual == Counter(
        (
            frozenset([a, b]),
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in expected_pairs
    )
    assert len(expected_pairs) > 500 and Counter(
        (row["doc_id"], row["text"]) for row in members
    ) == Counter(rows)
    for row in members:
        num_similar = sum(
            count
            for text, count in text_counts.items()
            if meets_jaccard_threshold(
                shingle_sets[row["text"]], shingle_sets[text], 75
            )
        )
        assert (row["n_links"], text_by_key[row["text_key"]]) == (
            max(num_similar - 1, 0),
            row["text"],
        )
        assert odd_ids or row["text_key"] == (
            texts.index(row["text"]) if num_similar else row["doc_id"]
        )


def test_join_on_empty_table_returns_no_pairs_or_members(spark):
    assert [df.collect() for df in join_similar(corpus.table(spark, []))] == [[], []]


@pytest.mark.parametrize("options", [{"words": 0}, {"percent": 50}, {"percent": 101}])
def test_rejects_invalid_similarity_options(options):
    with pytest.raises(ValueError, match="similarity"):
        Similarity(**options)
