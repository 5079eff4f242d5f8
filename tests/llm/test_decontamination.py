import random
import re
from collections import Counter
from itertools import groupby

import pytest

from chartsift.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import get_query_plan
from tests.llm import corpus


def find_word_matches(text):
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force(text, items, window=13):
    matches = find_word_matches(text)
    words = [match[0] for match in matches]
    hit_positions = set()
    matched_items = set()
    for item_id, *fields in items:
        for field_words in (
            [match[0] for match in find_word_matches(field)] for field in fields
        ):
            size = min(window, len(field_words))
            ngrams = {
                tuple(field_words[i : i + size])
                for i in range(len(field_words) - size + 1)
                if size
            }
            for i in range(len(words)):
                if tuple(words[i : i + size]) in ngrams:
                    hit_positions.update(range(i, i + size))
                    matched_items.add("" if item_id is None else str(item_id))
    hit_runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    passages = tuple(
        (matches[run[0]].start(), matches[run[-1]].end()) for run in hit_runs
    )
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(matched_items)),
        passages,
        0 < len(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_hits_items_and_offsets_match_brute_force(spark):
    rng = random.Random(2)
    question = corpus.prose(rng, 30)
    answer = corpus.prose(rng, 15)
    items = [
        (10, question, answer),
        (9, answer, "Yes, É!"),
        (9, "x x", None),
        (None, "one", "?!"),
        (4, None, ""),
    ]
    question_words = question.split()
    texts = [
        f"😀é {question.encode().upper().decode().replace(' ', ' ,_')} and later {answer}",
        " ".join(question_words[:12]),
        f"{corpus.prose(rng, 247)} {' '.join(question_words[5:18])}",
        f"{corpus.prose(rng, 248)} {' '.join(question_words[5:18])}",
        "x x x y x; yes é yes É eyes É",
        f"{corpus.prose(rng, 50_000)} {answer}",
        *corpus.EDGE_CASE_TEXTS,
    ]
    rows = corpus.with_duplicate_and_null_ids(corpus.numbered(texts))
    benchmark = corpus.table(spark, items, ("item_id", "question", "answer"))
    options = {"item_fields": ("question", "answer")}
    actual = Counter()
    for row in corpus.collect_and_check_passthrough(
        find_contamination(corpus.table(spark, rows), benchmark, **options)
    ):
        passages = tuple(
            (passage["start"], passage["end"]) for passage in row["passages"]
        )
        actual[
            row["doc_id"],
            row["n_words"],
            row["n_hit"],
            tuple(row["items"]),
            passages,
            row["contaminated"],
        ] += 1
    assert actual == Counter(
        (doc_id, *brute_force(text, items)) for doc_id, text in rows
    )
    assert [brute_force(text, items)[-1] for text in texts[1:4]] == [False, True, False]


def test_drop_contaminated_scans_once_and_keeps_all_rows_for_empty_benchmark(spark):
    documents = corpus.table(spark, corpus.numbered(corpus.EDGE_CASE_TEXTS))
    clean_df = drop_contaminated(
        documents, corpus.table(spark, [(1, "ONE")], ("item_id", "text"))
    )
    assert (
        clean_df.columns == documents.columns
        and get_query_plan(clean_df).count("+- ArrowEvalPython") == 1
    )
    assert {
        row["text"] for row in corpus.collect_and_check_passthrough(clean_df)
    } == set(corpus.EDGE_CASE_TEXTS) - {"one"}
    assert drop_contaminated(
        documents, corpus.table(spark, [], ("item_id", "text"))
    ).count() == len(corpus.EDGE_CASE_TEXTS)


@pytest.mark.parametrize("window", [1, 2, 6, 13])
def test_detects_ngrams_at_every_item_offset(spark, window):
    rng = random.Random(window)
    items = corpus.numbered(
        " ".join(rng.choices("abcdefg", k=size)) for size in (3, 7, 12, 13, 14, 20, 41)
    )
    starts = [
        (text.split(), offset) for _, text in items for offset in range(len(text) // 2)
    ]
    slices = [(*start, size) for start in starts for size in (window - 1, window)]
    rows = corpus.numbered(
        " ".join(["z"] * (offset % 2) + words[offset : offset + size])
        for words, offset, size in slices
    )
    benchmark = corpus.table(spark, items, ("item_id", "text"))
    actual = find_contamination(
        corpus.table(spark, rows), benchmark, window_words=window
    ).collect()
    assert {row.doc_id: (row.n_hit, tuple(row["items"])) for row in actual} == {
        doc_id: brute_force(text, items, window)[1:3] for doc_id, text in rows
    }


def test_large_benchmark_uses_single_scan_and_enforces_size_limit(spark):
    text_expr = "array_join(transform(sequence(1, 30), word -> hex(hash(id, word))), ' ') AS text"
    benchmark = spark.range(8000).selectExpr("id AS item_id", text_expr)
    documents = benchmark.where("item_id % 2000 = 0").withColumnRenamed(
        "item_id", "doc_id"
    )
    result_df = find_contamination(documents, benchmark)
    assert get_query_plan(result_df).count("+- ArrowEvalPython") == 1
    assert [(row.n_hit, row["items"]) for row in result_df.collect()] == [
        (30, [str(n)]) for n in range(0, 8000, 2000)
    ]
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_contamination(documents, benchmark, max_benchmark_bytes=2**20)
