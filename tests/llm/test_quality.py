import random
import re
from collections import Counter

import pytest

from chartsift.llm import quality
from tests.helpers import to_multiset
from tests.llm import corpus

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(7)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\r\n", "#😀 "], [9, 5, 3, 1, 1], k=k))
        for k in range(0, 200, 3)
    ]
    long_text = corpus.prose(rng, 60_000)
    rows = corpus.with_duplicate_and_null_ids(
        corpus.numbered(
            [
                *repetitive_texts,
                "w " * 8,
                "w " * 9,
                f"{long_text} {long_text}",
                *corpus.EDGE_CASE_TEXTS,
            ]
        )
    )
    metric_rows = corpus.collect_and_check_passthrough(
        quality.evaluate_rules(corpus.table(spark, rows))
    )
    actual = Counter(
        (row["doc_id"], *[row[name] for name in quality.METRIC_COLUMNS[:5]])
        for row in metric_rows
    )
    assert actual == Counter((doc_id, *brute_force(text)) for doc_id, text in rows)


@pytest.fixture(scope="module")
def cases():
    """Return texts with deliberate quality defects, each paired with the rules it should fail."""
    words = corpus.prose(random.Random(8), 100).split()
    return [
        (" ".join(words), set()),
        (" ".join(words[:19]), {"too_short", "brief"}),
        (" ".join(words[:20]), {"brief"}),
        (" ".join(words[:85] + words[:15]), set()),
        (" ".join(words[:84] + words[:16]), {"repeated_passages"}),
        ("# ".join(words), {"symbols"}),
        (" ".join(word * 4 for word in words), {"odd_word_length"}),
        (" ".join(f"{word} {word}" for word in words), {"stutter"}),
        (" ".join(words).upper(), {"shouting"}),
        ("# ".join(words).upper(), {"shouting", "symbols"}),
        ("123456 ".join(words), {"few_letters"}),
        ("\n".join(f"•{word}" for word in words), {"bullet_list"}),
        ("…\n".join(words), {"teasers"}),
        ("\nmenu\n".join(words), {"some_repeated_lines"}),
        (
            "\nmenu\nhome\n".join(words),
            {"some_repeated_lines", "mostly_repeated_lines"},
        ),
        (None, {"too_short", "brief"}),
    ]


@pytest.fixture(scope="module")
def documents(spark, cases):
    return corpus.table(spark, corpus.numbered(text for text, _ in cases))


@pytest.fixture(scope="module")
def ledger(documents, tmp_path_factory):
    return quality.write_rule_results(
        documents, str(tmp_path_factory.mktemp("quality") / "ledger")
    )


def get_passing_case_ids(cases, rules):
    return {
        doc_id
        for doc_id, (_, failed_rules) in enumerate(cases)
        if not failed_rules & {rule.name for rule in rules}
    }


def test_each_rule_sets_its_own_bit(ledger, cases):
    bitmasks = dict(ledger.select("doc_id", "failed_rules").collect())
    actual = [
        {rule.name for rule in quality.RULES if bitmasks[doc_id] >> rule.bit & 1}
        for doc_id in range(len(cases))
    ]
    assert (
        actual == [failed_rules for _, failed_rules in cases]
        and "text" not in ledger.columns
    )


def test_policies_keep_same_documents_from_stored_results_and_raw_text(
    documents, ledger, cases
):
    for policy in (quality.MINIMAL, quality.STANDARD, quality.STRICT):
        ids_from_results = {
            row.doc_id
            for row in quality.apply_policy(ledger, policy).where("kept").collect()
        }
        ids_from_texts = {
            row["doc_id"]
            for row in corpus.collect_and_check_passthrough(
                quality.filter_by_policy(documents, policy)
            )
        }
        assert (
            ids_from_results
            == ids_from_texts
            == get_passing_case_ids(cases, policy.rules)
        )


def test_ablations_match_applying_policy_without_each_rule(ledger, cases):
    rules, expected = set(quality.STANDARD.rules), []
    for rule in rules:
        recovered_ids = get_passing_case_ids(
            cases, rules - {rule}
        ) - get_passing_case_ids(cases, rules)
        n_words = sum(brute_force(cases[doc_id][0])[0] for doc_id in recovered_ids)
        expected.append(
            (
                rule.name,
                len(cases) - len(get_passing_case_ids(cases, [rule])),
                len(recovered_ids),
                n_words,
            )
        )
    assert to_multiset(
        quality.ablate_rules(ledger).drop("failing_words")
    ) == to_multiset(expected)


def test_compare_policies_counts_gained_and_lost_documents(ledger):
    comparison_df = quality.compare_policies(
        ledger, quality.STANDARD, [quality.MINIMAL, quality.STRICT]
    )
    counts_df = comparison_df.select(
        "policy", "kept_documents", "gained_documents", "lost_documents"
    )
    assert to_multiset(counts_df) == to_multiset(
        [("minimal-1", 13, 9, 0), ("strict-1", 2, 0, 2)]
    )


def test_two_rules_cannot_share_a_bit(documents):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.evaluate_rules(
            documents, [*quality.RULES, quality.Rule(0, "again", "true")]
        )
