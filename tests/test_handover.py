"""Tests for auditing from extracts. All patients, stays and sentences are synthetic."""

import re

import pytest

from chartsift import Dictionary, report_from_extracts
from chartsift.plans.audit import handover
from chartsift.plans.stays import records
from tests import made_up
from tests.helpers import to_multiset, get_query_plan, session_settings, values
from tests.made_up import note, stay

STAYS = """patient_ipp;code_visite;entreele;sortie;diagcodes;ghm_code;ghm_lib
0A;01;2021-01-05;2021-03-17;,Z51.01,Z51;28Z07Z;Séance
0A;02;2021-01-06;2021-01-06;,Z51.01,Z51;;
0B;03;2021-01-08;2021-01-08;;;
0B;04;2021-01-07;2021-01-07;,Z51.01,Z51;;
0B;05;2021-01-05;2021-01-05;,Z51.01,Z51;;
0B;06;2021-01-01;2021-03-01;,D50.0,D50;;
"""
HITS = """;dateDebut;ipp;id;type;keyword;patient_ipp;sentence;tagSans;offset
0;2021-01-05T00:00:00.000+0000;0A;h1;Lettre;anémie;;"Anémie; ""nette"" ";['SANS_ATCD'];3
1;2018-11-20T00:00:00.000+0000;0A;h2;Lettre;anémie;;Anémie;[];0
2;2021-01-06T00:00:00.000+0000;0A;h3;Lettre;anémie;;Anémie;[];0
3;2021-01-08T00:00:00.000+0000;0B;h4;Lettre;anémie;;Anémie;[];0
4;2021-01-07T00:00:00.000+0000;0B;h5;Lettre;anémie;;Anémie;[];0
5;2021-02-24T00:00:00.000+0000;0B;h6;Lettre;anémie;;Anémie;[];0
"""


def run_report(spark, folder, stays_csv, hits_csv, line_end="\n"):
    for name, content in (("stays.csv", stays_csv), ("hits.csv", hits_csv)):
        (folder / name).write_text(content, newline=line_end)
    dictionary = Dictionary(made_up.table(spark, "keyword_codes", [("anémie", "D50")]))
    return report_from_extracts(
        spark, str(folder / "stays.csv"), str(folder / "hits.csv"), dictionary, folder
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_audit_reads_external_extracts_by_column_name(spark, tmp_path, line_end):
    actual = run_report(spark, tmp_path, STAYS, HITS, line_end)
    expected_pairs = [
        ("01", "h1"),
        ("01", "h3"),
        ("02", "h3"),
        ("03", "h4"),
        ("04", "h5"),
    ]
    assert to_multiset(actual.select("code_visite", "id")) == to_multiset(
        expected_pairs
    )
    row = (
        actual.where("id = 'h1'")
        .select("patient_ipp", "sortie", "sentence", "titre", "ghm_code")
        .first()
    )
    assert row == ("0A", "17/03/2021", 'Anémie; "nette" ', None, None)


def test_rejects_extract_missing_required_column(spark, tmp_path):
    with pytest.raises(ValueError, match="diagcodes"):
        run_report(spark, tmp_path, STAYS.replace("diagcodes", "codes"), HITS)


def test_exports_only_cohort_patients_with_eligible_stay(spark, tmp_path):
    stays = [
        stay(ipp, "2023-01-01", f"2023-01-0{end}", ["K20.1"])
        for ipp, end in (("01", 9), ("02", 2), ("03", 9))
    ]
    notes = [
        note(ipp, "2023-01-02", "Anémie.", titre="") for ipp in ("01", "01", "02", "03")
    ]
    folder = made_up.write_warehouse(
        tmp_path / "data",
        clinical_docs=made_up.numbered(stays + notes),
        keyword_codes=[("anémie", "D50")],
        cohort_patients=[("01", None), ("01", "a"), ("02", "a")],
    )

    def read_distinct_lines(extract):
        return {
            line
            for part in (tmp_path / extract).glob("*.csv")
            for line in part.read_text().splitlines()
        }

    actual = handover.cohort_audit_handover(spark, folder, output_dir=tmp_path)
    assert to_multiset(actual.select("id", "titre", "sousType")) == to_multiset(
        [("CR_4", "", None), ("CR_5", "", None)]
    )
    header = "patient_ipp;code_visite;entreele;sortie;diagcodes"
    assert read_distinct_lines("stays") == {
        header,
        "01;1;2023-01-01;2023-01-09;,K20.1,K20",
    }
    assert len(read_distinct_lines("hits")) == 3 and not any(
        "store_id" in line for line in read_distinct_lines("hits")
    )
    assert values(
        handover.cohort_audit_handover(
            spark, folder, max_documents=1, output_dir=tmp_path
        ),
        "id",
    ) == ["CR_4"]
    assert values(
        records.eligible_stays(spark, folder, patients=["02", "03"]), "patient_ipp"
    ) == ["03"]


def test_column_order_can_differ_between_extract_files(spark, tmp_path):
    stay_files = {
        "stays/a.csv": b";patient_ipp;code_visite;entreele;sortie;diagcodes\n0;0A;01;2018-11-20;2018-11-20;\n",
        "stays/b.csv": b";code_visite;patient_ipp;diagcodes;entreele;sortie\r\n0;02;0B;;2021-02-24;2021-02-24\r\n",
    }
    made_up.write_tree(tmp_path, {**stay_files, "hits/all.csv": HITS.encode()})
    dictionary = Dictionary(made_up.table(spark, "keyword_codes", [("anémie", "D50")]))
    actual = report_from_extracts(
        spark, str(tmp_path / "stays"), str(tmp_path / "hits"), dictionary, tmp_path
    )
    assert to_multiset(actual.select("code_visite", "id")) == to_multiset(
        [("01", "h2"), ("02", "h6")]
    )


def test_extracts_above_broadcast_threshold_use_sort_merge_join(spark, tmp_path):
    patients = range(20_000)
    stays = [
        STAYS.splitlines()[0],
        *(f"{ipp};V{ipp};2021-01-05;2021-01-09;,K20;;" for ipp in patients),
    ]
    hits = [
        HITS.splitlines()[0],
        *(f"0;2021-01-06;{ipp};h{ipp};Lettre;anémie;;Anémie;[];0" for ipp in patients),
    ]
    made_up.write_tree(
        tmp_path,
        {
            "stays/all.csv": "\n".join(stays).encode(),
            "hits/all.csv": "\n".join(hits).encode(),
        },
    )
    dictionary = Dictionary(made_up.table(spark, "keyword_codes", [("anémie", "D50")]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        actual = handover.audit_extracts(
            spark, str(tmp_path / "stays"), str(tmp_path / "hits"), dictionary
        )
        actual = actual.select("code_visite", "id")
        assert to_multiset(actual.collect()) == to_multiset(
            (f"V{ipp}", f"h{ipp}") for ipp in patients
        )
    executed_plan = get_query_plan(actual).partition("== Initial Plan ==")[0]
    # Only the dictionary is broadcast.
    assert (
        executed_plan.count("BroadcastExchange") == 1
        and "SortMergeJoin" in executed_plan
    )


def test_extract_parsing_codegen_is_within_jit_method_size_limit(
    spark, tmp_path, capsys
):
    made_up.write_tree(
        tmp_path, {"stays.csv": STAYS.encode(), "hits.csv": HITS.encode()}
    )
    dictionary = Dictionary(made_up.table(spark, "keyword_codes", [("anémie", "D50")]))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = handover.audit_extracts(
            spark, str(tmp_path / "stays.csv"), str(tmp_path / "hits.csv"), dictionary
        )
        df.explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    # HotSpot does not JIT-compile methods with more than 8000 bytes of bytecode.
    assert max(method_sizes) <= 8000


def test_audit_preserves_null_empty_string_and_duplicate_semantics(spark, tmp_path):
    stays = [
        STAYS.splitlines()[0],
        *(f"{ids};2021-01-05;2021-01-09;;;" for ids in (";01", '"";02', "0A;", "0A;")),
    ]
    notes = [
        ("", "Anémie"),
        ('""', '""'),
        ('"0A"', ""),
        ("0A", '"a"b'),
        ("0A", '""""'),
        ("0A", '""""'),
    ]
    hits = [
        HITS.splitlines()[0],
        *(f"0;2021-01-06;{ipp};h;;anémie;;{sentence};;" for ipp, sentence in notes),
    ]
    actual = run_report(spark, tmp_path, "\n".join(stays), "\n".join(hits)).select(
        "patient_ipp", "code_visite", "sentence"
    )
    assert to_multiset(actual) == to_multiset(
        [
            ("", "02", ""),
            *[("0A", None, sentence) for sentence in (None, '"a"b', '"', '"')] * 2,
        ]
    )
