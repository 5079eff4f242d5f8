"""Test the CLI using the shared test Spark session."""

import pytest

from chartsift.cli import main, get_builtin_jobs
from tests import made_up
from tests.helpers import assert_matches_sql


@pytest.fixture
def folders(spark, messy_dir, tmp_path):
    return ["--data-dir", messy_dir, "--output-dir", str(tmp_path)]


def test_search(spark, folders, tmp_path, capsys):
    assert (
        main(
            [
                "search",
                *folders,
                "--patient",
                "A1",
                "--free-of",
                "SANS_ATCD",
                "ané*",
                '"open',
            ]
        )
        == 0
    )
    hits_df = spark.read.parquet(str(tmp_path / "hits"))
    assert hits_df.select("keyword", "patient_ipp").distinct().collect() == [
        ("ané*", "A1")
    ]
    assert capsys.readouterr().out == f"{hits_df.count()} hits, 1 keywords set aside\n"


def test_compare_exit_code_respects_threshold(spark, tmp_path):
    for dir_name, text in (("expected", "abcdefghij"), ("actual", "abcdefghi")):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "a.txt").write_text(text)
    dir_args = [
        f"--{dir_name}-dir={tmp_path / dir_name}"
        for dir_name in ("expected", "actual", "output")
    ]
    assert main(["compare", *dir_args]) == 1
    assert main(["compare", *dir_args, "--threshold", "10"]) == 0


def test_run_writes_job_result(spark, folders, messy_dir, tmp_path):
    assert (
        main(
            ["run", "eligible_stays", *folders, "--period", "2023-01-01", "2023-12-31"]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), messy_dir, "eligible_stays"
    )


def test_jobs_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys()
        == get_builtin_jobs().keys()
        >= {"missing_code_audit", "stream_stay_state", "learn_stay_codes"}
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "no_such_job"],
        ["run", "linked_patients", "--period", "2023-01-01", "2023-12-31"],
        ["audit", "--start", "2020-01-01", "--end", "2023-12-31"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(folders, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, *folders])
    assert exc_info.value.code == 2


def test_publish_promote_lookup_and_restore(spark, tmp_path, capsys):
    docs = made_up.numbered(made_up.note(ipp, "2023-01-01") for ipp in "112")
    warehouse_dir = made_up.write_warehouse(
        tmp_path / "data", clinical_docs=docs, clinical_docs_next=docs[:1]
    )
    patient_command = ["patient", "1", f"--output-dir={tmp_path}"]
    for command in (
        ["publish", f"--output-dir={warehouse_dir}"],
        ["promote"],
        patient_command,
        ["versions", "--restore=1"],
    ):
        assert main([*command, f"--data-dir={warehouse_dir}"]) == 0
    output_lines = [
        line.partition(" documents")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert output_lines == [
        "version 1: 3",
        "version 2: 2",
        "1",
        "version 1: 3",
        "version 2: 2",
        "version 3: 3",
    ]


def test_transcode_reports_rejected_file_count(spark, tmp_path, capsys):
    made_up.write_tree(
        tmp_path / "in", {"_a/é.txt": "é".encode(), "b.txt": "œ".encode()}
    )
    assert (
        main(
            [
                "transcode",
                f"--source-dir={tmp_path / 'in'}",
                f"--output-dir={tmp_path}",
                "--encoding=latin-1",
            ]
        )
        == 1
    )
    assert (tmp_path / "files" / "_a" / "é.txt").read_bytes() == b"\xe9"
    assert capsys.readouterr().out == "1 files written, 1 set aside\n"
