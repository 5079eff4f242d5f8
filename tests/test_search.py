"""Tests for the search entry point and the match modes that SQL cannot express. All notes are synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from chartsift import Period, Warehouse, search, search_snapshot
from chartsift.operators import fuzzy, matching, rules
from chartsift.operators.sentences import note_sentences
from chartsift.operators.synonym_lattice import match_synonym_lattice
from chartsift.plans.search import keywords, modes
from tests import made_up, naive
from tests.helpers import (
    to_multiset,
    get_query_plan,
    read_rows,
    session_settings,
    values,
)
from tests.made_up import note, sentence

MALFORMED_QUERIES = {'"choc infectieux', "escarre + (", "*"}


def make_keyword_table(spark, *search_terms):
    return made_up.table(
        spark, "keyword_codes", [(keyword, None) for keyword in search_terms]
    )


def make_sentences(spark, *texts):
    return note_sentences(made_up.documents(spark, note("1", "2023-01-01", *texts)))


@pytest.fixture(scope="module")
def notes(spark):
    return made_up.documents(
        spark,
        note("100", "2023-01-01", "Anémie."),
        note("200", "2023-01-02", "Anémie.", kind="Lettre"),
        note("300", "2023-01-03", "Anémie.", kind="Lettre"),
        note(None, "2023-01-04", "Anémie."),
        note("100", "2023-01-05", "Anémie.", source="Fiche tumeur"),
    )


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, [1, 2, 3, 4]),
        ({"patients": []}, []),
        ({"patients": "100"}, [1]),
        ({"patients": [str(n) for n in range(150, 5000)]}, [2, 3]),
        ({"patients": ["100", "100"], "patient_range": ("300", "300")}, [1, 3]),
        ({"patients": [], "patient_range": ("200", None)}, [2, 3]),
        ({"patients": [100, None], "patient_range": (3, 4)}, [1, 3]),
        ({"patient_range": (None, None)}, [1, 2, 3, 4]),
        ({"sources": ["CR", "Fiche tumeur"], "patients": ["100"]}, [1, 5]),
        ({"types": [], "ids": []}, [1, 2, 3, 4]),
        ({"types": ["Lettre"], "ids": ["CR_1", "CR_2"]}, [2]),
        ({"period": Period("2023-01-02", "2023-01-03")}, [2, 3]),
    ],
)
def test_filters(notes, filters, expected):
    assert values(search(notes, ["anémie"], **filters).hits, "store_id") == expected


def test_words_and_tags_must_match_in_same_sentence(spark):
    phrases = [
        "Embolie.",
        "Pulmonaire.",
        None,
        sentence("Pas d'embolie pulmonaire.", free_of=["SANS_ATCD"]),
        sentence("Embolie pulmonaire.", free_of=None),
        sentence("PULMONAIRE : l’embolie, l'embolie.", order=18),
    ]
    documents = made_up.documents(spark, note("1", "2023-01-01", *phrases))
    assert values(search(documents, "embolie pulmonaire").hits, "offset") == [3, 4, 5]
    non_negated_hits = search(
        documents, "embolie pulmonaire", tags_free_of=["SANS_NEGATION"]
    ).hits
    assert non_negated_hits.select("offset", "sentence_order").collect() == [(5, 18)]


def test_invalid_keywords_are_rejected_with_reason(notes):
    search_terms = ["anémie", None, " ? ", "ané*", '"anémie']
    plain_result = search(notes, search_terms)
    syntax_result = search(notes, search_terms, search_syntax=True)
    assert set(values(plain_result.hits, "keyword")) == {"anémie"}
    assert dict(plain_result.set_aside.collect()) == {
        None: "no_keyword",
        " ? ": "no_keyword",
        "ané*": "syntax",
        '"anémie': "syntax",
    }
    assert set(values(syntax_result.hits, "keyword")) == {"anémie", "ané*"}
    assert set(dict(syntax_result.set_aside.collect())) == {None, " ? ", '"anémie'}


def test_empty_result_keeps_all_columns(notes):
    hits = search(notes, []).hits
    assert hits.isEmpty() and hits.columns == list(keywords.HIT_COLUMNS)


def test_searches_snapshot_by_name(spark, tmp_path):
    rows = made_up.numbered([note("1", "2023-01-01", "Anémie.")])
    warehouse = Warehouse(
        spark, made_up.write_warehouse(tmp_path, clinical_docs_next=rows)
    )
    assert search_snapshot(warehouse, ["anémie"]).hits.count() == 0
    assert search_snapshot(warehouse, ["anémie"], "next").hits.count() == 1


@pytest.mark.parametrize(
    ("limit", "expected"),
    [({}, [1, 2, 3, 4]), ({"limit": 0}, [1, 2, 3, 4]), ({"limit": 2}, [1, 2])],
)
def test_document_limit(notes, limit, expected):
    limited_hits = keywords.limit_documents(search(notes, "anémie").hits, **limit)
    assert to_multiset(
        limited_hits.select("store_id", "total_documents")
    ) == to_multiset((store_id, 4) for store_id in expected)


def test_hit_limit_counts_sentences(spark):
    documents = made_up.documents(
        spark, *[note("1", "2023-01-01", "Anémie.", "Anémie.")] * 2
    )
    limited_hits = keywords.limit_hits(search(documents, "anémie").hits, 3)
    assert to_multiset(
        limited_hits.select("store_id", "offset", "hit_rank")
    ) == to_multiset([(1, 0, 1), (1, 1, 2), (2, 0, 3)])


def test_exported_hits_are_globally_sorted_in_filename_order(
    spark, sample_dir, tmp_path
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        hit_count = keywords.export_sorted_hits(spark, sample_dir, tmp_path).count()
    files = sorted((tmp_path / "sorted_hits").glob("*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["sort_position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, hit_count + 1))


def test_fuzzy_matches_equal_brute_force(spark, data_dir):
    reference = naive.Notes(read_rows(data_dir, "clinical_docs"))
    terms = {
        (rule["value"], min(max(rule["distance"] or 0, 0), 2))
        for rule in read_rows(data_dir, "keyword_rules")
        if rule["kind"] == "fuzzy" and len(naive.words(rule["value"])) == 1
    }
    expected = []
    for term, max_edits in terms:
        for store_id, offset, text in reference.where("fuzzy", term, max_edits):
            edits, word = min(
                pair
                for pair in reference.expansions(term.lower(), max_edits)
                if pair[1] in naive.words(text)
            )
            expected.append((term, max_edits, store_id, offset, word, edits, text))
    assert expected and to_multiset(modes.match_fuzzy(spark, data_dir)) == to_multiset(
        expected
    )


def test_fuzzy_term_expands_to_fifty_closest_words_by_default(spark):
    variants = [f"mot{n:02d}" for n in range(60)] + ["mto"]
    sentences = make_sentences(spark, *variants)
    terms = spark.createDataFrame([("mot", 2)], "term string, max_edits int")
    assert values(
        fuzzy.match_fuzzy_terms(sentences, terms), "matched_word"
    ) == variants[:49] + ["mto"]
    assert (
        values(fuzzy.match_fuzzy_terms(sentences, terms, limit=None), "matched_word")
        == variants
    )


def test_rule_matches_equal_brute_force(spark, data_dir, either_join):
    expected = naive.Notes(read_rows(data_dir, "clinical_docs")).rule_hits(
        read_rows(data_dir, "keyword_rules")
    )
    assert expected and to_multiset(modes.match_rules(spark, data_dir)) == to_multiset(
        expected
    )


def test_query_matches_equal_brute_force(spark, data_dir, tmp_path):
    reference = naive.Notes(read_rows(data_dir, "clinical_docs"))
    queries = {
        row["keyword"] for row in read_rows(data_dir, "keyword_codes") if row["keyword"]
    }
    queries = {
        keyword
        for keyword in queries
        if set(keyword) & set('"|*~()+') or " -" in f" {keyword}"
    }
    expected = [
        (keyword, *hit)
        for keyword in queries - MALFORMED_QUERIES
        for hit in reference.satisfying(keyword)
    ]
    assert to_multiset(
        modes.match_query_strings(spark, data_dir, tmp_path)
    ) == to_multiset(expected)
    assert (
        set(values(spark.read.parquet(str(tmp_path / "set_aside")), "keyword"))
        == queries & MALFORMED_QUERIES
    )


def test_random_nested_queries_equal_brute_force(spark, messy_dir):
    rng = random.Random(3)
    operands = [
        "anémie",
        "de",
        "broncho-pneumopathie",
        "e*",
        "esca*",
        "sepsis~2",
        '"de poids"',
        '"poids de"~2',
        "zzz~1",
        "broncho-pneu*",
        "d'urime~1",
    ]

    def generate_query(depth):
        clauses = [
            (
                f"({generate_query(depth - 1)})"
                if depth and rng.random() < 0.4
                else rng.choice(operands)
            )
            for _ in range(3)
        ]
        return "".join(
            rng.choice([" ", " + ", "|"]) + rng.choice(["", "", "-"]) + clause
            for clause in clauses
        ).lstrip(" +|")

    queries = {f"({generate_query(2)})" for _ in range(40)} | {
        " ".join(["(anémie | sepsis)"] * 40)
    }
    reference = naive.Notes(read_rows(messy_dir, "clinical_docs"))
    sentences = note_sentences(Warehouse(spark, messy_dir).documents())
    hits = rules.match_queries(
        sentences, rules.parse_queries(make_keyword_table(spark, *queries))
    )
    expected = [
        (keyword, *hit) for keyword in queries for hit in reference.satisfying(keyword)
    ]
    assert to_multiset(
        hits.select("keyword", "store_id", "offset", "sentence")
    ) == to_multiset(expected)


def test_short_prefixes_join_only_matching_sentences(spark):
    prefixes = spark.range(1_000).selectExpr(
        "array(format_string('%03d', id)) AS terms"
    )
    patterns = prefixes.withColumn(
        "anchors", matching.prefix_anchors("terms", are_prefixes="true")
    )
    sentences = make_sentences(
        spark, *[f"Lot {number}5 et lot 12." for number in range(100, 150)]
    )
    assert matching.find_candidates_by_prefix(sentences, patterns).count() == 50


def test_large_dictionary_search_tokenizes_once_and_distributes_duplicate_notes(
    spark, nothing_fits
):
    duplicates = note_sentences(
        made_up.documents(spark, *[note("1", "2023-01-01", "Anémie, anémie.")] * 200)
    )
    hits = matching.match_keywords(duplicates, make_keyword_table(spark, "anémie"))
    assert (
        get_query_plan(hits.select("keyword", "store_id")).count(
            "regexp_extract_all(lower(coalesce(sentence"
        )
        == 1
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = values(hits.withColumn("task", spark_partition_id()), "task")
    assert len(partition_ids) == 200 and len(set(partition_ids)) >= 4


def test_search_limits_documents_per_keyword(spark):
    notes = made_up.documents(
        spark, *[note("1", "2023-01-01", "Anémie.", "Anémie.")] * 3
    )
    assert values(search(notes, "anémie", max_documents=2).hits, "store_id") == [
        1,
        1,
        2,
        2,
    ]


def test_inflected_search_ignores_gender_number_and_stop_words(spark):
    texts = [
        "Épanchements pleuraux.",
        "Rétention des urines.",
        "Troubles à la marche.",
        "Carence en vitamine C.",
        "Pleurs.",
    ]
    keywords_df = make_keyword_table(
        spark,
        "épanchement pleural",
        "rétention d'urine",
        "trouble de la marche",
        "vitamine D",
        "en",
    )
    hits = matching.match_inflected(make_sentences(spark, *texts), keywords_df).select(
        "keyword", "offset", "only_inflected"
    )
    assert to_multiset(hits) == to_multiset(
        [
            ("épanchement pleural", 0, True),
            ("rétention d'urine", 1, True),
            ("trouble de la marche", 2, True),
            ("en", 3, False),
        ]
    )


def test_inflected_search_includes_all_strict_matches(spark, data_dir):
    key_columns = ("keyword", "store_id", "offset")
    hit_counts = to_multiset(
        modes.match_inflected_forms(spark, data_dir).select(
            *key_columns, "only_inflected"
        )
    )
    assert to_multiset(
        row[:3] for row in hit_counts.elements() if not row[3]
    ) == to_multiset(keywords.search_sentences(spark, data_dir).select(*key_columns))
    assert max(hit_counts.values()) == 1 and any(row[3] for row in hit_counts)


def test_synonym_can_replace_part_of_keyword(spark):
    synonyms = made_up.table(
        spark,
        "term_synonyms",
        [("Insuffisance rénale aiguë", "IRA"), ("IRA", "anurie")],
    )
    texts = (
        "IRA sévère.",
        "Sévère insuffisance aiguë, rénale.",
        "IRA.",
        "Anurie sévère.",
    )
    documents = made_up.documents(spark, note("1", "2023-01-01", *texts))
    assert values(
        search(documents, "insuffisance rénale aiguë sévère", synonyms=synonyms).hits,
        "offset",
    ) == [0, 1]


def test_minimum_synonym_replacements_equal_brute_force(spark, either_join):
    rng = random.Random(5)

    def make_texts(count, max_words):
        return [
            " ".join(
                rng.choices("a b cc dd eee f".split(), k=rng.randint(1, max_words))
            )
            for _ in range(count)
        ]

    def get_path_costs(tokens, text):
        if not tokens:
            return [0]
        edges = [
            (term.split(), f" {synonym} " in f" {text} ", 1)
            for term, synonym in synonyms
        ]
        edges.append((tokens[:1], tokens[0] in text.split(), 0))
        edges = [edge for edge in edges if tokens[: len(edge[0])] == edge[0]]
        return [
            cost + tail_cost
            for span, matched, cost in edges
            if matched
            for tail_cost in get_path_costs(tokens[len(span) :], text)
        ]

    search_terms = set(make_texts(40, 6))
    texts = make_texts(150, 4)
    synonyms = list(zip(make_texts(25, 3), make_texts(25, 2)))
    candidates = [
        (keyword, offset, get_path_costs(keyword.split(), text))
        for keyword in search_terms
        for offset, text in enumerate(texts)
    ]
    expected = [
        (keyword, offset, min(costs)) for keyword, offset, costs in candidates if costs
    ]
    tables = [make_sentences(spark, *texts), make_keyword_table(spark, *search_terms)]
    tables.append(made_up.table(spark, "term_synonyms", synonyms))
    assert {row[2] for row in expected} >= {0, 1, 2, 3}
    assert to_multiset(
        match_synonym_lattice(*tables).select("keyword", "offset", "replacements")
    ) == to_multiset(expected)


def test_synonym_lattice_scales_to_sixty_word_keyword(spark):
    synonyms = made_up.table(
        spark,
        "term_synonyms",
        [(f"w{n}", f"{prefix}{n}") for n in range(60) for prefix in "xy"],
    )
    sentences = make_sentences(spark, " ".join(f"{'wxy'[n % 3]}{n}" for n in range(60)))
    keywords_df = make_keyword_table(spark, " ".join(f"w{n}" for n in range(60)))
    assert values(
        match_synonym_lattice(sentences, keywords_df, synonyms), "replacements"
    ) == [40]
