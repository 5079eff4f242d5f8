import random
from collections import Counter
from itertools import accumulate

import pytest

from chartsift.llm.line_dedup import (
    chunk_lines,
    remove_repeated_chunks,
    remove_repeated_runs,
)
from tests.llm import corpus


def lines(rng, count):
    return [corpus.prose(rng, 4) for _ in range(count)]


def find_candidate_line_runs(text, min_lines):
    """Return (lines, line indices) for each minimal run containing `min_lines` non-blank lines."""
    text_lines = (text or "").split("\n")
    nonblank_indices = [i for i, line in enumerate(text_lines) if line.strip()]
    return [
        (tuple(text_lines[i : j + 1]), range(i, j + 1))
        for i, j in zip(nonblank_indices, nonblank_indices[min_lines - 1 :])
    ]


def assert_equals_brute_force(documents_df, keep_first, min_lines=2):
    chunked_rows = corpus.collect_and_check_passthrough(
        chunk_lines(documents_df, min_lines=min_lines)
    )
    chunked_rows.sort(key=lambda row: (row["doc_id"] is not None, row["doc_id"]))
    run_counts = Counter(
        run
        for row in chunked_rows
        for run, _ in find_candidate_line_runs(row["text"], min_lines)
    )
    seen, expected = set(), Counter()
    for row in chunked_rows:
        text_lines, removed_indices = (row["text"] or "").split("\n"), set()
        for run, line_indices in find_candidate_line_runs(row["text"], min_lines):
            if run in seen if keep_first else run_counts[run] > 1:
                removed_indices.update(line_indices)
            seen.add(run)
        if removed_indices and all(
            i in removed_indices for i, line in enumerate(text_lines) if line.strip()
        ):
            removed_indices = set(range(len(text_lines)))
        text = row["text"] and "\n".join(
            line for i, line in enumerate(text_lines) if i not in removed_indices
        )
        chunk_ends = set(
            accumulate(chunk.count("\n") + 1 for chunk in row["chunks"] or [])
        )
        chunk_ends |= {
            i
            for i in range(1, len(text_lines))
            if (i in removed_indices) != (i - 1 in removed_indices)
        }
        expected[
            row["doc_id"],
            text,
            len(chunk_ends),
            sum(end - 1 in removed_indices for end in chunk_ends),
            len(removed_indices),
        ] += 1

    result_rows = corpus.collect_and_check_passthrough(
        remove_repeated_runs(documents_df, keep_first=keep_first, min_lines=min_lines)
    )
    columns = ("doc_id", "kept_text", "n_chunks", "n_removed_chunks", "n_removed_lines")
    assert (
        Counter(tuple(row[name] for name in columns) for row in result_rows) == expected
    )
    return result_rows


def test_chunks_reconstruct_text_and_are_stable_under_line_insertion(spark):
    rng = random.Random(5)
    body = lines(rng, 600)
    texts = [
        "\n".join(body),
        "\n".join(["new", *body[:300], "also new", *body[300:]]),
        *corpus.EDGE_CASE_TEXTS,
    ]
    chunked_rows = corpus.collect_and_check_passthrough(
        chunk_lines(corpus.table(spark, corpus.numbered(texts)))
    )
    chunks = {row["doc_id"]: row["chunks"] for row in chunked_rows}
    assert [
        chunks[doc_id] and "\n".join(chunks[doc_id]) for doc_id in range(len(texts))
    ] == texts
    assert len(chunks[0]) == pytest.approx(200, rel=0.2)
    assert len(set(chunks[0]) - set(chunks[1])) <= 4


@pytest.mark.parametrize("keep_first", [True, False])
def test_run_dedup_matches_brute_force(spark, keep_first):
    rng = random.Random(6)
    footer = lines(rng, 20)
    texts = [
        *[
            "\n".join(
                [
                    *lines(rng, rng.randint(0, 9)),
                    *footer,
                    *lines(rng, rng.randint(0, 3)),
                ]
            )
            for _ in range(40)
        ],
        "\n".join(lines(rng, 15) * 3),
        "\n".join(line.upper() for line in footer),
        "\n".join([*lines(rng, 30_000), *footer]),
        *["a single line", "\n \n\n \n\n"] * 2,
        *corpus.EDGE_CASE_TEXTS,
    ]
    documents_df = corpus.table(
        spark, [*corpus.numbered(texts), (0, texts[0]), (None, texts[1])]
    )
    result_rows = assert_equals_brute_force(documents_df, keep_first)
    assert all(
        row["n_removed_lines"] >= len(footer)
        for row in result_rows
        if row["doc_id"] in range(40)
    )


@pytest.mark.parametrize("keep_first, min_lines", [(True, 1), (True, 2), (False, 3)])
def test_overlapping_runs_and_blank_lines(spark, keep_first, min_lines):
    rng = random.Random(9)
    texts = [
        "\n".join(rng.choices([*"aaabcdefg", "", " "], k=rng.randint(1, 14)))
        for _ in range(120)
    ]
    assert_equals_brute_force(
        corpus.table(spark, corpus.numbered(texts)), keep_first, min_lines
    )


def make_duplicate_block_cases(blocks_per_length):
    """Embed each block of two to eight lines in three texts; return the texts and their expected deduplicated forms."""
    rng, texts, expected = random.Random(10), [], []
    for block in [
        lines(rng, count) for count in range(2, 9) for _ in range(blocks_per_length)
    ]:
        for copy_index in range(3):
            prefix = lines(rng, rng.randint(0, 4))
            suffix = lines(rng, rng.randint(0, 4))
            texts.append("\n".join(prefix + block + suffix))
            expected.append("\n".join(prefix + suffix) if copy_index else texts[-1])
    return texts, expected


def test_run_dedup_removes_entire_duplicate_blocks_and_preserves_adjacent_lines(spark):
    texts, expected = make_duplicate_block_cases(20)
    result_rows = corpus.collect_and_check_passthrough(
        remove_repeated_runs(corpus.table(spark, corpus.numbered(texts)))
    )
    assert {row["doc_id"]: row["kept_text"] for row in result_rows} == dict(
        enumerate(expected)
    )


def test_chunk_dedup_has_high_recall_per_block_length_and_preserves_adjacent_lines(
    spark,
):
    texts, expected = make_duplicate_block_cases(200)
    result_rows = corpus.collect_and_check_passthrough(
        remove_repeated_chunks(corpus.table(spark, corpus.numbered(texts)))
    )
    assert all(
        set(expected[row["doc_id"]].splitlines()) <= set(row["kept_text"].splitlines())
        for row in result_rows
    )
    misses_by_length = Counter(
        row["doc_id"] // 600 + 2
        for row in result_rows
        if row["kept_text"] != expected[row["doc_id"]]
    )
    assert all(
        count <= 0.05 * 400 for count in misses_by_length.values()
    ), misses_by_length


@pytest.mark.parametrize("mean_lines", [3, 10**9])
def test_removes_exactly_the_previously_seen_chunks(spark, mean_lines):
    long_text = "\n".join(lines(random.Random(1), 20_000))
    rows = corpus.numbered(
        [
            *make_duplicate_block_cases(10)[0],
            *corpus.EDGE_CASE_TEXTS,
            long_text,
            f"new\n{long_text}",
        ]
    )
    documents_df = corpus.table(spark, [(None, rows[0][1]), *rows, rows[1]])
    seen = set()
    expected = Counter()
    chunked_rows = corpus.collect_and_check_passthrough(
        chunk_lines(documents_df, mean_lines=mean_lines)
    )
    for row in sorted(
        chunked_rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"])
    ):
        new_chunks = [chunk for chunk in row["chunks"] or [] if chunk not in seen]
        seen.update(new_chunks)
        expected[row["doc_id"], row["text"] and "\n".join(new_chunks)] += 1
    result_rows = corpus.collect_and_check_passthrough(
        remove_repeated_chunks(documents_df, mean_lines=mean_lines, series=1)
    )
    assert Counter((row["doc_id"], row["kept_text"]) for row in result_rows) == expected


@pytest.mark.parametrize("min_lines", [1, 2, 4])
def test_no_chunk_is_shorter_than_min_lines(spark, min_lines):
    rng = random.Random(7)
    texts = [
        rng.choice(["\n", "\n \n"]).join([*lines(rng, count), ""])
        for count in range(min_lines, 40)
    ]
    chunked_rows = corpus.collect_and_check_passthrough(
        chunk_lines(corpus.table(spark, corpus.numbered(texts)), min_lines=min_lines)
    )
    sizes = [
        sum(bool(line.strip()) for line in chunk.split("\n"))
        for row in chunked_rows
        for chunk in row["chunks"]
    ]
    assert min(sizes) == min_lines
    assert all("\n".join(row["chunks"]) == row["text"] for row in chunked_rows)


def test_keeps_first_multiline_text_and_empties_its_duplicates(spark):
    rng = random.Random(8)
    texts = [
        padding + separator.join(lines(rng, count)) + padding
        for count in range(2, 13)
        for separator in ("\n", "\n\n")
        for padding in ("", "\n", "\n \n")
    ]
    result_rows = corpus.collect_and_check_passthrough(
        remove_repeated_chunks(corpus.table(spark, corpus.numbered(texts * 3)))
    )
    assert {row["doc_id"]: row["kept_text"] for row in result_rows} == dict(
        enumerate(texts + [""] * 2 * len(texts))
    )
    assert all(
        row["n_removed_chunks"] == row["n_chunks"]
        for row in result_rows
        if row["doc_id"] >= len(texts)
    )
