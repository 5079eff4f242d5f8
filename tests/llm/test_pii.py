"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
from collections import Counter

import pytest

from chartsift.llm.pii import SpanModel, detect_pii, redact, train_span_model
from tests.helpers import get_query_plan
from tests.llm import corpus

CERTAIN_ONLY_MODEL = SpanModel("0D", {})
PRIVATE_KEY = "-----BEGIN EC PRIVATE KEY-----\nbWFkZS/1cA\n-----END EC PRIVATE KEY-----"
LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_checksum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_checksum % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def get_span_tuples(row):
    return tuple((span["kind"], span["start"], span["end"]) for span in row["spans"])


def test_well_formed_spans_match_reference_regexes_on_noisy_text(spark):
    rng = random.Random(11)
    fragments = [
        *"@.-_+ (1😀é\n",
        "a@b.c",
        "255.",
        "256.",
        "0001.",
        "1.2.3.",
        "25",
        "4111111111111111",
        "+1 555",
        "0" * 7,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(600)]
    rows = corpus.with_duplicate_and_null_ids(
        corpus.numbered([*texts, "a@b.c_d@e.f", "999.1.1.1.1", *corpus.EDGE_CASE_TEXTS])
    )
    result_rows = corpus.collect_and_check_passthrough(
        detect_pii(corpus.table(spark, rows), CERTAIN_ONLY_MODEL)
    )
    assert Counter(
        (row["doc_id"], get_span_tuples(row)) for row in result_rows
    ) == Counter((doc_id, brute_force(text)) for doc_id, text in rows)
    assert {span["kind"] for row in result_rows for span in row["spans"]} == set(
        FORMATS
    )


def test_handles_long_runs_and_many_spans(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + " @",
        "x@" + "y." * 100_000 + "z",
        "é a@b.co " * 5_000,
    ]
    result_rows = corpus.collect_and_check_passthrough(
        detect_pii(corpus.table(spark, corpus.numbered(texts)), CERTAIN_ONLY_MODEL)
    )
    email_spans = tuple(
        ("email", offset + 2, offset + 8) for offset in range(0, 45_000, 9)
    )
    assert {row["doc_id"]: get_span_tuples(row) for row in result_rows} == {
        0: (),
        1: (),
        2: (("email", 0, 200_003),),
        3: email_spans,
    }


def test_secret_candidates_are_extracted_in_full_regardless_of_length_or_format(spark):
    # These passwords are synthetic test data.
    expected = {
        "password=hunter2x9.": ["hunter2x9"],
        "password=hun.ter2x9... Next": ["hun.ter2x9"],
        "pwd: 47a11": ["47a11"],
        "login: pwd=4a.": ["pwd", "4a"],
        "password for ann: 47a11": ["47a11"],
        'api_key = "4a7"': ["4a7"],
        "the key point: we go": ["we"],
        "pwd: ...": [],
        "page: 47a11": ["47a11"],
        "password = 'correct horse battery' then": ["correct horse battery"],
        "password=ab;cd99Xq;": ["ab;cd99Xq"],
        "mein Passwort ist hunter2x9.": ["hunter2x9"],
        "Bearer eyJhbGc.eyJzdWIi0x.c2ln/bmF0+dXJl==.": [
            "eyJhbGc.eyJzdWIi0x.c2ln/bmF0+dXJl=="
        ],
        f"a {PRIVATE_KEY} b": [PRIVATE_KEY],
        "pwd=" + "a." * 100_000: ["a." * 99_999 + "a"],
    }
    result_rows = corpus.collect_and_check_passthrough(
        detect_pii(corpus.table(spark, corpus.numbered(expected)), SpanModel("1D", {}))
    )
    assert {
        row["text"]: [row["text"][start:end] for _, start, end in get_span_tuples(row)]
        for row in result_rows
    } == expected


def sentences(seed, count):
    rng, rows = random.Random(seed), []
    for _ in range(count):
        number = str(rng.randrange(10**9, 10**10))
        token = f"{rng.getrandbits(128):032x}a1"
        pii_cases = [("call ", number, "phone"), ("token ", token, "secret")]
        keyword, value, kind = rng.choice(
            [*pii_cases, ("order ", number, None), ("commit ", token, None)]
        )
        prefix = f"{corpus.prose(rng, 3, 'uvwxz')} {keyword}"
        rows.append(
            (
                f"{prefix}{value} now",
                [(kind, len(prefix), len(prefix + value))] if kind else [],
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    labelled_df = spark.createDataFrame(
        [*sentences(1, 400), (None, []), ("call 5550100123", None)], LABELLED_SCHEMA
    )
    return train_span_model(labelled_df, trees=3, depth=4)


def test_classifies_held_out_spans_by_context_without_python_udfs(spark, model):
    held_out = sentences(2, 200)
    result_df = detect_pii(spark.createDataFrame(held_out, LABELLED_SCHEMA), model)
    assert {
        row.text: list(get_span_tuples(row)) for row in result_df.collect()
    } == dict(held_out)
    assert not any(
        operator in get_query_plan(result_df)
        for operator in ("EvalPython", "InArrow", "Exchange")
    )


def test_calibrated_threshold_increases_with_min_probability(spark):
    # 60% of these numbers are labelled as phone numbers, and no feature separates them from the rest.
    rows = [
        (f"see {5550100000 + n}", [("phone", 4, 14)] if n % 10 < 6 else [])
        for n in range(0, 2_800, 7)
    ]
    labelled_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    high_recall_model, high_precision_model = (
        train_span_model(labelled_df, trees=1, depth=0, min_probability=p)
        for p in (0.3, 0.9)
    )
    assert (
        high_recall_model.thresholds["phone"] < high_precision_model.thresholds["phone"]
    )
    assert [
        detect_pii(labelled_df, span_model).where("size(spans) > 0").count()
        for span_model in (high_recall_model, high_precision_model)
    ] == [400, 0]


def test_redacts_rule_based_model_predicted_and_overlapping_spans(spark, model):
    expected = {
        "😀 ann@example.org, call 5550100123 now": "😀 [EMAIL], call [PHONE] now",
        "order 5550100123 from 192.0.2.1": "order 5550100123 from [IP]",
        "x@192.0.2.1 and +1 555 010 0123@example.org!": "[EMAIL] and [PHONE][EMAIL]!",
        **{text: text for text in corpus.EDGE_CASE_TEXTS},
    }
    redacted_rows = corpus.collect_and_check_passthrough(
        redact(corpus.table(spark, corpus.numbered(expected)), model)
    )
    assert {row["text"]: row["redacted"] for row in redacted_rows} == expected


def test_model_trained_on_empty_data_selects_only_rule_based_spans(spark):
    assert (
        train_span_model(spark.createDataFrame([], LABELLED_SCHEMA))
        == CERTAIN_ONLY_MODEL
    )
