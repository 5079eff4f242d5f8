"""Tests for loading delimited files with data quality errors. All files written here, valid or not, are synthetic."""

import csv
import gzip
import io
from datetime import date

import pytest

from chartsift import load_delimited
from chartsift.cli import main
from chartsift.plans.stays.exchange import vet_stay_lists
from tests import naive
from tests.helpers import to_multiset, read_rows
from tests.made_up import write_tree

SCHEMA = "ipp string NOT NULL, sortie date, `n.days` int"


def test_every_file_and_row_is_loaded_or_rejected_with_errors(spark, tmp_path):
    long_csv = "ipp,sortie\n" + "".join(
        f'"{n}\n",{"never" if n == 77 else ""}\n' for n in range(1, 101)
    )
    contents = {
        "good.csv.gz": gzip.compress(
            b"\xef\xbb\xbfn.days,patient,sortie,ward\r\n3,007,2023-01-05T23:00-0500,A\r\n"
        ),
        "_mixed.csv": b'ipp,sortie,n.days\n1,,\n2\n3,,,\n"",2023-02-30,x\n5,,"open\n6,,\n',
        "long.csv": long_csv.encode(),
        "nameless.csv": b"sortie\n2023-01-01\n",
        "latin.csv": long_csv.encode() + b"\xe9,\n",
        "empty.csv": b"",
    }
    write_tree(tmp_path, contents)
    result = load_delimited(
        spark, str(tmp_path), SCHEMA, aliases={"ipp": ["patient"]}, range_bytes=200
    )

    expected_rows = [
        ("long.csv", n, f"{n}\n", None, None) for n in range(1, 101) if n != 77
    ]
    expected_rows += [
        ("good.csv.gz", 1, "007", date(2023, 1, 5), 3),
        ("_mixed.csv", 1, "1", None, None),
    ]
    assert result.rows.columns == [
        "path",
        "row_number",
        "ipp",
        "sortie",
        "n.days",
    ] and to_multiset(result.rows) == to_multiset(expected_rows)
    column_errors = [
        ("missing_value", "ipp"),
        ("bad_value", "sortie"),
        ("bad_value", "n.days"),
    ]
    expected_rejected = [
        ("_mixed.csv", 2, [("too_few_cells", None)], "2"),
        ("_mixed.csv", 3, [("too_many_cells", None)], "3,,,"),
        ("_mixed.csv", 4, column_errors, '"",2023-02-30,x'),
        ("_mixed.csv", 5, [("open_quote", None)], '5,,"open\n6,,\n'),
        ("long.csv", 77, [("bad_value", "sortie")], '"77\n",never'),
        ("nameless.csv", 1, [("missing_column", "ipp")], "2023-01-01"),
    ]
    assert to_multiset(result.rejected) == to_multiset(expected_rejected)
    expected_files = [
        ("good.csv.gz", "loaded", 1, 0, [], ["ward"]),
        ("_mixed.csv", "rows_rejected", 1, 4, [], []),
        ("long.csv", "rows_rejected", 99, 1, ["n.days"], []),
        ("nameless.csv", "missing_columns", 0, 1, ["ipp", "n.days"], []),
        ("latin.csv", "unreadable", 0, 0, None, None),
        ("empty.csv", "empty", 0, 0, ["ipp", "sortie", "n.days"], []),
    ]
    assert to_multiset(result.files) == to_multiset(expected_files)


def expected_file_summary(text):
    if text is None:
        return "unreadable", 0, 0, None, None
    columns = [
        "patient_ipp",
        "code_visite",
        "entreele",
        "sortie",
        "diagcodes",
        "remarque",
    ]
    header, *rows = [
        row for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"))) if row
    ] or [[]]
    header = [name or f"Unnamed: {i}" for i, name in enumerate(header)]

    def is_valid(row):
        ipp, stay_id, admitted, discharged = (
            row[header.index(name)] if name in header else "" for name in columns[:4]
        )
        return bool(
            ipp
            and stay_id
            and naive.day(admitted)
            and (not discharged or naive.day(discharged))
        )

    num_valid = sum(len(row) == len(header) and is_valid(row) for row in rows)
    errors = {
        "empty": not header,
        "missing_columns": set(columns[:3]) - set(header),
        "rows_rejected": num_valid < len(rows),
    }
    status = next(
        (error for error, is_present in errors.items() if is_present), "loaded"
    )
    extra_columns = [
        name
        for i, name in enumerate(header)
        if name not in columns or name in header[:i]
    ]
    return (
        status,
        num_valid,
        len(rows) - num_valid,
        [name for name in columns if name not in header],
        extra_columns,
    )


def test_stay_list_file_summaries_match_brute_force(spark, data_dir):
    files = {file["file_path"]: file for file in read_rows(data_dir, "report_files")}
    csv_paths = [
        path for path in files if path.startswith("actual/") and path.endswith(".csv")
    ]
    expected = [
        (
            path.removeprefix("actual/"),
            *expected_file_summary(naive.decode(files[path])),
        )
        for path in csv_paths
    ]
    assert (
        to_multiset(vet_stay_lists(spark, data_dir)) == to_multiset(expected)
        and len({row[1] for row in expected}) > 1
    )


@pytest.mark.parametrize(
    ("schema", "aliases"), [("Path string", {}), ("ipp string", {"stay": ["id"]})]
)
def test_load_rejects_invalid_schema_or_aliases(spark, tmp_path, schema, aliases):
    with pytest.raises(ValueError, match="'Path'|'stay'"):
        load_delimited(spark, str(tmp_path), schema, aliases=aliases)


def test_load_command_prints_summary_and_exits_nonzero_on_rejected_rows(
    spark, tmp_path, capsys
):
    write_tree(tmp_path, {"a.csv": b"ipp;sortie\n\xe9;\n2;soon\n"})
    options = [
        f"--source-dir={tmp_path / 'a.csv'}",
        f"--output-dir={tmp_path / 'out'}",
        f"--schema={SCHEMA}",
    ]
    assert main(["load", *options, "--separator=;", "--encoding=latin-1"]) == 1
    assert capsys.readouterr().out == "1 rows loaded, 1 rejected, 1 files with faults\n"
