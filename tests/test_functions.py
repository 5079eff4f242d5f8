"""Tests for column expressions, using hand-picked values and exhaustive inputs over small alphabets."""

import itertools
import unicodedata
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, flatten, length, lit, sequence, struct, transform

from chartsift import Period
from chartsift.functions import codes, dates, delimited, french, spelling, text
from chartsift.functions.query_syntax import read_query
from chartsift.functions.spans import unmatched_runs
from tests import naive


def evaluate(spark, expression, inputs, schema="x string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def texts(alphabet, max_len, min_len=1):
    return [
        "".join(chars)
        for size in range(min_len, max_len + 1)
        for chars in itertools.product(alphabet, repeat=size)
    ]


def test_words_split_on_non_alphanumeric_characters(spark):
    inputs = ["L'Œdème aigu, 5 mg/m²", "anémie 📌 a_b", "ΟΔΟΣ İx", " ", None]
    assert evaluate(spark, text.words("x"), inputs) == [
        list(naive.words(value)) for value in inputs
    ]


def test_accent_folding_matches_unicode_decomposition(spark):
    letters = [
        chr(codepoint)
        for codepoint in (
            *range(0xC0, 0x500),
            *range(0x1E00, 0x2000),
            *range(0xAC00, 0xAD00),
        )
    ]

    def fold_accents(letter):
        base_chars = [
            c
            for c in unicodedata.normalize("NFD", letter.lower())
            if unicodedata.category(c)[0] != "M"
        ]
        return "".join(base_chars).replace("œ", "oe").replace("æ", "ae")

    assert evaluate(spark, text.fold_accents("x"), letters) == [
        fold_accents(letter) for letter in letters
    ]


def test_phrase_slop_matches_brute_force_minimum(spark):
    cases = list(
        itertools.product(
            map(list, texts("abc", 5, 0)), map(list, texts("ab", 3)), (0, 2, 2**31 - 1)
        )
    )
    actual = evaluate(
        spark,
        text.phrase_slop(*map(col, "xyz")),
        cases,
        "x array<string>, y array<string>, z int",
    )
    min_slops = [naive.moves(tokens, terms) for tokens, terms, _ in cases]
    assert actual == [
        slop if slop is not None and slop <= case[2] else None
        for slop, case in zip(min_slops, cases)
    ]


def test_edit_distance_is_exact_up_to_two(spark):
    pairs = [
        *itertools.product(texts("abc", 4), texts("abc", 5)),
        *itertools.product(["abcde", "é📌aé📌"], texts("abcde📌é", 5, 4)),
    ]
    actual = evaluate(
        spark, spelling.edit_distance(col("x"), col("y")), pairs, "x string, y string"
    )
    assert [min(distance, 3) for distance in actual] == [
        min(naive.edit_distance(*pair), 3) for pair in pairs
    ]


def test_words_share_a_key_exactly_when_one_edit_apart(spark):
    vocabulary = texts("abc", 4)
    all_keys = transform(
        sequence(lit(1), length("x") + 1),
        lambda pos: spelling.one_edit_keys(col("x"), pos),
    )
    keys_by_word = dict(
        zip(vocabulary, map(set, evaluate(spark, flatten(all_keys), vocabulary)))
    )
    for a, b in itertools.combinations(vocabulary, 2):
        assert bool(keys_by_word[a] & keys_by_word[b]) == (
            naive.edit_distance(a, b) == 1
        ), (a, b)


def test_inflections_cover_gender_and_number_from_any_form(spark):
    inflection_groups = [
        ("pleural", "pleurale", "pleuraux", "pleurales"),
        ("veineux", "veineuse", "veineuses"),
        ("aigu", "aiguë", "aigüe", "aigus"),
        ("digestif", "digestives"),
        ("bénin", "bénignes"),
        ("escarre", "escarres"),
    ]
    cases = [(word, group) for group in inflection_groups for word in group]
    forms = evaluate(
        spark, french.inflections(col("x")), [word for word, _ in cases] + ["ep", "b12"]
    )
    assert all(set(group) <= set(actual) for (_, group), actual in zip(cases, forms))
    assert forms[-2:] == [["ep"], ["b12"]]


def test_inflections_distinguish_inflected_forms_from_unrelated_words(spark):
    positives = """pleural/pleuraux anémie/anémies selle/selles calcifié/calcifiées diffus/diffuse genou/genoux
        épais/épaisses inférieur/inférieure profond/profondes utérin/utérine épaissi/épaissies vaisseau/vaisseaux"""
    negatives = """foie/fois foie/foi dos/dose selles/sel col/colle colon/colonne base/bas masse/mas côte/côté
        rein/reine porte/port cours/course crise/cris voix/voie cheveux/chevaux mois/moi"""
    pairs = [
        pair.split("/")[::step]
        for pair in (positives + " " + negatives).split()
        for step in (1, -1)
    ]
    actual = evaluate(spark, french.inflections(col("x")), [word for word, _ in pairs])
    matched = {
        frozenset(pair)
        for pair, inflected in zip(pairs, actual)
        if pair[1] in inflected
    }
    unmatched = {
        frozenset(pair)
        for pair, inflected in zip(pairs, actual)
        if pair[1] not in inflected
    }
    assert [matched, unmatched] == [
        {frozenset(pair.split("/")) for pair in cases.split()}
        for cases in (positives, negatives)
    ]


def test_parse_iso_date_ignores_offset_and_returns_null_for_invalid_input(spark):
    valid = ["2021-01-05T00:30:00.000+0200", "2021-01-05T23:45:00-0400", "2021-01-05"]
    invalid = [
        "2023-02-30",
        "2023-1-05T",
        "2023-01-1 ",
        " 2023-01-01",
        "0000-01-01",
        "05/01/2021",
        "",
        None,
    ]
    assert evaluate(spark, dates.parse_iso_date("x"), valid + invalid) == [
        date(2021, 1, 5)
    ] * 3 + [None] * len(invalid)


def test_period_includes_entire_end_date(spark):
    inputs = [
        "2023-01-08T23:59:59Z",
        "2023-01-09",
        "2023-01-19T23:59:59Z",
        "2023-01-20",
        "2023-01-1x",
        None,
    ]
    actual = evaluate(
        spark, Period("2023-01-09", "2023-01-19").covers_timestamp("x"), inputs
    )
    assert actual == [False, True, True, False, False, False]


@pytest.mark.parametrize(
    "bounds",
    [
        ("2023-13-01", None),
        ("01/01/2023", None),
        (None, 5),
        ("2023-02-01", "2023-01-31"),
    ],
)
def test_period_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        Period(*bounds)


def test_period_accepts_dates_and_strings():
    assert Period(datetime(2023, 1, 1, 12), "2023-01-02") == Period(
        "2023-01-01", date(2023, 1, 2)
    )


def test_code_arrays_and_packed_strings(spark):
    def evaluate_formats(array_fn, packed_fn, uris):
        return [
            tuple(pair)
            for pair in evaluate(
                spark, struct(array_fn("x"), packed_fn("x")), uris, "x array<string>"
            )
        ]

    procedures = [
        ["ccam:123", "ccam:124"],
        ["ccam:731", "ccam:73", None, "ccam:", "ccam:731"],
        None,
    ]
    assert evaluate_formats(
        codes.procedure_codes, codes.packed_procedures, procedures
    ) == [
        (["123", "124"], ",123,124"),
        (["731", "73"], ",731"),
        ([], ""),
    ]
    diagnoses = [
        ["cim10:456", "cim10:456"],
        ["cim10:789", "cim10:567"],
        ["cim10:K20.4", "cim10:K20.7", "cim10:N3"],
    ]
    assert evaluate_formats(
        codes.diagnosis_codes, codes.packed_diagnoses, diagnoses
    ) == [
        (["456"], ",456,456"),
        (["789", "567"], ",789,789,567,567"),
        (["K20.4", "K20", "K20.7", "N3"], ",K20.4,K20,K20.7,K20,N3"),
    ]


def test_severity_is_the_last_character(spark):
    actual = evaluate(
        spark,
        struct(codes.severity_code("x"), codes.severity_level("x")),
        ["05M093", "28Z07Z", "", None],
    )
    assert list(map(tuple, actual)) == [
        ("3", 3),
        ("Z", None),
        (None, None),
        (None, None),
    ]


def test_delimited_parsing_preserves_quoted_separators_and_line_breaks(spark):
    raw_rows = transform(
        delimited.records("x", ";"), lambda record: delimited.cells(record, ";")
    )
    rows = transform(raw_rows, lambda row: transform(row, delimited.cell_value))
    long_cell = 'x""\n;' * 50_000
    assert evaluate(
        spark,
        rows,
        ['a;b\n\n"x;\n""y"""; 5" disk;\n""\n', "", f'"{long_cell}"' + ";" * 20_000],
    ) == [
        [["a", "b"], ['x;\n"y"', ' 5" disk', None], [None]],
        [],
        [[long_cell.replace('""', '"'), *[None] * 20_000]],
    ]
    assert evaluate(spark, delimited.cells("x", "|"), ['a|"b|c"|']) == [
        ["a", '"b|c"', ""]
    ]
    for separator in ('"', "\n", "", ";;", "é"):
        with pytest.raises(ValueError):
            delimited.records("x", separator)


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("ab📌", max_size=40), st.text("ab📌", max_size=40))
def test_unmatched_runs_agree_with_difflib(expected, actual):
    assert sorted(unmatched_runs(expected, actual)) == sorted(
        naive.spans(expected, actual)
    )


def test_unmatched_runs_when_every_line_differs():
    expected, actual = (
        "".join([f"même ligne {year}\n"] * 3000) for year in (2023, 2024)
    )
    spans = unmatched_runs(expected, actual)
    assert unmatched_runs(expected[:480], actual[:480]) == naive.spans(
        expected[:480], actual[:480]
    )
    assert len(spans) > 5000 and {span[3] for span in spans[2:-2]} == {"3", "4"}


def test_unmatched_runs_include_insertions_at_both_ends_of_long_text():
    expected = " ".join(map(str, range(40_000)))
    assert unmatched_runs(expected, f"x{expected}y") == [
        ("+", 0, 1, "x"),
        ("+", len(expected) + 1, len(expected) + 2, "y"),
    ]


@pytest.mark.parametrize(
    "keyword",
    [
        '"a b',
        "(a",
        "a)",
        "()",
        "a |",
        "| a",
        "a | | b",
        "a + ?",
        '""',
        "a - b",
        "--a",
        "*",
        "*a",
        "a*b",
        "a~",
        "?*",
        '"a"*',
    ],
)
def test_malformed_query_returns_error_and_no_steps(keyword):
    steps, error = read_query(keyword)
    assert steps == [] and error
