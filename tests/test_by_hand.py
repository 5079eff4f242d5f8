"""Test jobs on small synthetic edge-case datasets against manually computed results."""

from datetime import date

import pytest

from chartsift.cli import get_builtin_jobs
from tests import made_up
from tests.helpers import to_multiset, run_selected_concurrently
from tests.made_up import ANAESTHESIA, note, numbered, sentence, stay

day = date.fromisoformat

DICTIONARY = [("anémie", "D50"), ("sepsis", "A41")]
NEGATED_SENTENCE = sentence("Pas d'anémie.", free_of=["SANS_ATCD", "SANS_HYPOTHESE"])

CASES = {}


def case(function):
    """Register the input tables and expected rows for the job named by the decorated function."""
    CASES[function.__name__] = function()


def in_june(patient, *diagnoses, **fields):
    return stay(patient, "2023-06-01", "2023-06-10", diagnoses, **fields)


def make_note(patient, *sentences):
    return note(patient, "2023-06-05", *sentences)


def stored(*documents, **tables):
    return {"clinical_docs": numbered(documents), "keyword_codes": DICTIONARY, **tables}


@case
def coder_worklist():
    stays = [
        *[in_june(patient, service="A") for patient in "12345"],
        in_june("6"),
        in_june("7", service="A"),
    ]
    notes = [
        *[make_note(patient, "Anémie.") for patient in "123456"],
        make_note("3", "Sepsis."),
        make_note("7", NEGATED_SENTENCE),
    ]
    groups = [
        ("1", "XT"),
        ("2", "X2"),
        ("3", "X2"),
        ("4", "X2"),
        ("5", "X1"),
        ("5", "X3"),
    ]
    return stored(
        *stays,
        *notes,
        billing_rows=[(*group, "", day("2023-06-10")) for group in groups],
    ), [
        (3, "3", "A", 2, ["anémie", "sepsis"], 2, 1),
        (2, "2", "A", 2, ["anémie"], 1, 2),
        (4, "4", "A", 2, ["anémie"], 1, 3),
        (5, "5", "A", 3, ["anémie"], 1, 4),
        (1, "1", "A", None, ["anémie"], 1, 5),
        (6, "6", None, None, ["anémie"], 1, 1),
    ]


@case
def keyword_coding_rates():
    notes = [
        make_note("1", "Anémie.", "Anémie."),
        make_note("2", "Anémie."),
        make_note("3", NEGATED_SENTENCE),
    ]
    return stored(in_june("1"), in_june("2", "D50.1"), in_june("3"), *notes), [
        ("anémie", 3, 2, 1, 0.5),
        ("sepsis", 0, 0, 0, None),
    ]


@case
def coding_gap_rollup():
    june = day("2023-06-01")
    notes = [make_note("1", "Anémie.", "Sepsis.")]
    return stored(in_june("1", service="A"), in_june("2"), *notes), [
        (3, None, "A", june, 1, 1, 2, 1.0),
        (3, None, None, june, 1, 0, 0, 0.0),
        (2, None, "A", None, 1, 1, 2, 1.0),
        (2, None, None, None, 1, 0, 0, 0.0),
        (1, None, None, None, 2, 1, 2, 0.5),
        (0, None, None, None, 2, 1, 2, 0.5),
    ]


@case
def stay_exclusion_funnel():
    stays = [
        stay("1", "2024-01-02", "2024-01-01"),
        stay("1", "2023-01-01", "inconnue"),
        stay("1", "2023-12-01", "2024-01-01"),
        stay("1", "2023-01-01", "2023-01-03", ["Z51.0"]),
        in_june("2", "Z51.0", procedures=["ZZMK001"]),
        in_june("2", "Z5100"),
        stay(None, "2023-12-28", "2023-12-31"),
        in_june("3", "D50"),
        in_june("3"),
    ]
    single_stay_outcomes = [
        "outside_period",
        "too_short",
        "radiotherapy_procedure",
        "radiotherapy_diagnosis",
        "fully_coded",
        "flagged",
    ]
    expected = [
        (None, "bad_dates", 2, 1),
        (None, "no_mention", 1, 0),
        *[(None, outcome, 1, 1) for outcome in single_stay_outcomes],
    ]
    return stored(*stays, make_note("3", "Anémie.")), expected


@case
def tag_filter_impact():
    notes = [
        note("1", "2023-05-31", NEGATED_SENTENCE, kind=ANAESTHESIA),
        make_note("2", sentence("Sepsis.", free_of=None)),
    ]
    return stored(in_june("1"), in_june("2"), *notes), [
        (False, False, False, 2, 2, 1),
        (False, False, True, 1, 1, 1),
        (True, False, False, 1, 1, 1),
        (True, False, True, 1, 1, 1),
        *[
            (history, True, hypothesis, 0, 0, 0)
            for history in (False, True)
            for hypothesis in (False, True)
        ],
    ]


@case
def unsupported_codes():
    stays = [
        in_june("1", "D50.1", "A41", "K20"),
        in_june(None, "A41"),
        in_june("2", "D50"),
    ]
    notes = [
        make_note("1", NEGATED_SENTENCE, "Sepsis."),
        note("1", "2023-06-11", "Anémie."),
        make_note("2", "Pâleur."),
    ]
    return stored(*stays, *notes, keyword_codes=[*DICTIONARY, ("Pâleur", "D50")]), [
        (1, "D50", "1", ["Pâleur", "anémie"]),
        (2, "A41", "2", ["sepsis"]),
    ]


@case
def previously_coded_findings():
    prior_stays = [
        stay("1", "2023-05-30", f"2023-{end}", ["D50"])
        for end in ("05-31", "05-31", "05-30", "06-01")
    ]
    return stored(in_june("1"), *prior_stays, make_note("1", "Anémie, sepsis.")), [
        (1, "anémie", 3, day("2023-05-31"), 1)
    ]


@case
def hits_outside_stays():
    consultation_notes = [
        note("1", f"2023-{month_day}", "Anémie, sepsis.")
        for month_day in ("05-31", "06-01", "06-10", "06-11")
    ]
    anaesthesia_notes = [
        note("1", f"2023-03-0{day_of_month}", "Anémie.", kind=ANAESTHESIA)
        for day_of_month in (2, 3)
    ]
    return stored(
        in_june("1"),
        *consultation_notes,
        *anaesthesia_notes,
        make_note("2", "Anémie."),
        make_note(None, "Anémie."),
    ), [
        (2, "1", day("2023-05-31"), 2, None, 1),
        (5, "1", day("2023-06-11"), 2, 1, None),
        (6, "1", day("2023-03-02"), 1, None, 91),
        (8, "2", day("2023-06-05"), 1, None, None),
    ]


@case
def stay_documentation():
    consultation_notes = [
        note("1", f"2023-06-{day_of_month}")
        for day_of_month in ("01", "04", "04", "11")
    ]
    anaesthesia_notes = [
        note("1", f"2023-{month_day}", kind=ANAESTHESIA)
        for month_day in ("03-02", "03-03", "05-31", "06-01")
    ]
    return stored(
        in_june("1"), in_june("2"), *consultation_notes, *anaesthesia_notes
    ), [(1, 10, 4, 2, 2, 6), (2, 10, 0, 0, 0, 10)]


@case
def select_cohort():
    day_180, day_181 = "2023-11-28", "2023-11-29"
    notes = [
        note("1", day_180, "Anémie."),
        note("1", day_181, "Sepsis."),
        note("2", day_181, "Anémie."),
        note("3", "2023-06-01", "Anémie."),
        note("3", day_180, "Sepsis."),
        note("4", "2023-05-31", "Anémie."),
        make_note("4", NEGATED_SENTENCE),
        note("5", "2023-06-01", "Anémie."),
        make_note("6", "Anémie."),
    ]
    records = [{"ipp": "1", "identite": {"sexe": "F", "anneeNaissance": 1950}}]
    return stored(
        *[in_june(patient, "C18") for patient in "12345"],
        *notes,
        patient_records=records,
    ), [
        ("1", day("2023-06-01"), day(day_180), "F", 1950),
        ("5", day("2023-06-01"), day("2023-06-01"), None, None),
    ]


@case
def cohort_keyword_prevalence():
    members = [
        ("1", "a"),
        ("1", "a"),
        ("2", "a"),
        ("9", "a"),
        ("2", "b"),
        ("3", None),
        (None, "c"),
    ]
    documents = [
        in_june("1", "D50"),
        in_june("2", "D50"),
        make_note("1", "Anémie."),
        make_note("2", NEGATED_SENTENCE),
        make_note("3", "Sepsis"),
    ]
    return stored(*documents, cohort_patients=members), [
        ("a", "anémie", 3, 1, 2, 1),
        ("a", "sepsis", 3, 0, 0, 0),
        ("b", "anémie", 1, 0, 1, 0),
        ("b", "sepsis", 1, 0, 0, 0),
    ]


@case
def patient_keyword_timeline():
    note_dates = ("2023-01-01", "2023-01-31", "2023-03-03", "inconnue")
    return stored(
        *[note("1", note_date, "Anémie.", "Anémie.") for note_date in note_dates],
        note("1", "2023-02-15", NEGATED_SENTENCE),
    ), [
        ("1", "anémie", 1, day("2023-01-01"), day("2023-01-31"), 4, 2),
        ("1", "anémie", 2, day("2023-03-03"), day("2023-03-03"), 2, 1),
    ]


@case
def patient_record_links():
    record = {
        "ipp": "1",
        "tumeurs": [None, {"documents": ["a", "b", None]}],
        "suivi": {"documents": ["a", "A"]},
    }
    documents = [
        note(patient, "2023-01-01", id=doc_id)
        for patient, doc_id in (("1", "a"), ("2", "a"), (None, "b"))
    ]
    return stored(*documents, patient_records=[record, {"ipp": "2"}]), [
        ("1", "a", 2, "ok"),
        ("1", "b", 1, "other_patient"),
        ("1", "A", 1, "unknown"),
    ]


@case
def care_episodes():
    day_ranges = [("02", "03"), ("11", "12"), ("14", "14"), ("15", "13")]
    other_stays = [
        stay("1", f"2023-06-{start}", f"2023-06-{end}", ["D50"])
        for start, end in day_ranges
    ]
    return stored(in_june("1", "D50.1"), *other_stays, in_june(None)), [
        ("1", day("2023-06-01"), day("2023-06-12"), 3, 2, 2),
        ("1", day("2023-06-14"), day("2023-06-14"), 1, 1, None),
    ]


@case
def reconcile_billing():
    correct_date = day("2023-06-10")
    wrong_date = day("2023-06-11")
    billing_rows = [
        ("1", "X", correct_date),
        ("1", "", None),
        ("2", "", correct_date),
        ("3", "X", wrong_date),
        ("3", "x", correct_date),
    ]
    billing_rows = [
        (stay_number, ghm_code, "", discharge_date)
        for stay_number, ghm_code, discharge_date in [
            *billing_rows,
            ("4", "X", wrong_date),
            ("9", "X", correct_date),
        ]
    ]
    return stored(*map(in_june, "1234"), billing_rows=billing_rows), [
        ("1", 1, 2, 1, "ok"),
        ("2", 1, 1, 0, "not_billed"),
        ("3", 1, 2, 2, "several_groups"),
        ("4", 1, 1, 1, "dates_differ"),
        ("9", 0, 1, 1, "no_stay"),
    ]


@case
def compare_snapshot_findings():
    current_docs = [
        *map(in_june, "123"),
        make_note("1", "Anémie."),
        make_note("2", "Anémie.", "Sepsis."),
        make_note("3", "Anémie."),
    ]
    next_docs = numbered(
        [
            *map(in_june, "12"),
            make_note("1", "Sepsis."),
            make_note("2", "Anémie.", "Sepsis.", "Sepsis."),
        ]
    )
    return stored(*current_docs, clinical_docs_next=next_docs), [
        (1, "anémie", 1, 0, "gone"),
        (1, "sepsis", 0, 1, "new"),
        (2, "anémie", 1, 1, "same"),
        (2, "sepsis", 1, 2, "changed"),
    ]


@case
def compare_snapshot_tags():
    current_note = make_note(
        "1",
        sentence("a", ["X", "X"]),
        sentence("b", None),
        sentence("c", ["X"]),
        sentence("d", ["Z"]),
    )
    next_note = make_note(
        "1",
        sentence("a", ["X"]),
        sentence("b", ["X", "x"]),
        sentence("c", [None]),
        sentence("D", ["Z"]),
    )
    return stored(current_note, clinical_docs_next=numbered([next_note])), [
        ("X", 1, 1, 1, 1 / 3),
        ("x", 0, 0, 1, 0.0),
    ]


@case
def highlight_hits():
    return stored(make_note("1", "Rien.", "L'ANÉMIE  anémie <b> anémies")), [
        ("anémie", 1, 1, "L'<em>ANÉMIE</em>  <em>anémie</em> <b> anémies", 2),
    ]


@case
def match_prefix():
    prefixes = [
        ("An", False),
        ("anémie", None),
        ("ane", False),
        ("sep", True),
        ("an émie", False),
    ]
    rules = [("k", 1, "prefix", prefix, None, negated) for prefix, negated in prefixes]
    text = "Un plan, ANCIEN sepsis, anémie"
    expected = [("An", 1, 0, "ancien", text), ("anémie", 1, 0, "anémie", text)]
    return stored(make_note("1", text), keyword_rules=rules), expected


@case
def match_synonyms():
    synonyms = [
        ("SEPSIS", "choc septique"),
        ("choc septique", "collapsus"),
        ("pâleur", "anémie"),
        ("sepsis", "?"),
    ]
    texts = [
        "Choc, septique.",
        "Sepsis et choc septique.",
        "Septique choc.",
        "Collapsus et pâleur.",
    ]
    return stored(make_note("1", *texts), term_synonyms=synonyms), [
        ("sepsis", 1, 0, True, texts[0]),
        ("sepsis", 1, 1, False, texts[1]),
    ]


@case
def note_vocabulary():
    notes = [
        make_note("1", "Anémie, anémie.", "anémie B12"),
        make_note(None, "ANÉMIE anemie"),
        note("2", "", "x", source="cr"),
    ]
    return stored(*notes), [
        ("anémie", 4, 3, 2, 1, True),
        ("b12", 1, 1, 1, 1, False),
        ("anemie", 1, 1, 1, 0, False),
    ]


@case
def suggest_keywords():
    stays = [*[in_june(patient, "K20.1") for patient in "123"], in_june("4")]
    notes = [make_note(patient, "Anémie a f e d c b") for patient in "123"]
    notes += [make_note("4", "a b"), make_note("1", "z"), make_note("2", "z")]
    top_suggestions = [
        ("K20", word, rank, 3, 3, 3, 1.0) for rank, word in enumerate("cdef", 1)
    ]
    return stored(*stays, *notes), [*top_suggestions, ("K20", "a", 5, 3, 4, 3, 0.75)]


@case
def reconcile_tumours():
    def make_tumours(*uris):
        return [None, *[{"uri": uri} for uri in uris]]

    form = {
        "ipp": "1",
        "source": "Fiche tumeur",
        "tumeurs": make_tumours("cim10:C50.1", "cim10:cim10:C509", "c18", None),
    }
    documents = [
        form | {"dateDebut": "2023-05-31"},
        form | {"dateDebut": "2023-02-30"},
        form | {"source": "CR"},
    ]
    records = [{"ipp": "1", "tumeurs": make_tumours("cim10:C50", "cim10:C61")}]
    stays = [
        in_june("1", "C50", "C50.2", "C5", "D50"),
        in_june("2", "C18"),
        in_june(None, "C18"),
    ]
    return stored(*documents, *stays, patient_records=records), [
        ("1", "C50", True, 2, 1, day("2023-05-31"), True),
        ("1", "C61", True, 0, 0, None, False),
        ("2", "C18", False, 0, 1, day("2023-06-01"), False),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    jobs = get_builtin_jobs()
    root = tmp_path_factory.mktemp("by-hand")

    def run_job(name):
        return to_multiset(
            jobs[name](spark, made_up.write_warehouse(root / name, **CASES[name][0]))
        )

    return run_selected_concurrently(request, run_job)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(CASES[name][1])
