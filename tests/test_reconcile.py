"""Tests for file and table reconciliation, using Python's csv and difflib as reference implementations."""

import pytest

from chartsift import check_folders, check_tables
from chartsift.operators.table_diff import diff_rows
from chartsift.plans.reconcile import deliveries
from chartsift.plans.stays import exchange
from chartsift.sources.trees import METADATA_FILE_PATTERNS
from tests import made_up, naive
from tests.helpers import to_multiset, read_rows, values

# Maps each workbook difference type to its file status, ordered from most to least severe.
WORKBOOK_STATUSES = {
    "missing_file": "missing",
    "unreadable": "unreadable",
    "missing_sheet": "missing_sheet",
    "expected_column": "columns_differ",
    "actual_column": "columns_differ",
    "row_count": "values_differ",
    "cell": "values_differ",
}


def read_report_texts(data_dir):
    return {
        file["file_path"]: naive.decode(file)
        for file in read_rows(data_dir, "report_files")
    }


def iter_readable_pairs(data_dir, tables):
    texts = read_report_texts(data_dir)
    for file_path, expected in texts.items():
        root_dir, _, path = file_path.partition("/")
        actual = texts.get(f"actual/{path}")
        if (
            root_dir == "expected"
            and (".csv" in path) == tables
            and None not in (expected, actual)
        ):
            yield path, expected, actual


def workbook_differences(data_dir):
    files = {
        file["file_path"]: file["content"]
        for file in read_rows(data_dir, "workbook_files")
    }
    paths = [
        path.removeprefix("expected/") for path in files if path.startswith("expected/")
    ]
    diffs_by_path = {
        path: naive.workbook_differences(
            files[f"expected/{path}"], files.get(f"actual/{path}")
        )
        for path in paths
    }
    return {
        path: [(path, *row, *[None] * (8 - len(row))) for row in rows]
        for path, rows in diffs_by_path.items()
    }


def test_workbook_differences(spark, sample_dir):
    expected = [
        row for rows in workbook_differences(sample_dir).values() for row in rows
    ]
    assert {row[1] for row in expected} == set(WORKBOOK_STATUSES)
    assert to_multiset(deliveries.compare_workbooks(spark, sample_dir)) == to_multiset(
        expected
    )


def test_text_files_are_decoded_using_their_charset(spark, data_dir):
    expected = [
        (path, text is not None, text, None if text is None else len(text))
        for path, text in read_report_texts(data_dir).items()
    ]
    assert to_multiset(deliveries.read_text_files(spark, data_dir)) == to_multiset(
        expected
    )


def test_file_statuses(spark, data_dir):
    texts = read_report_texts(data_dir)
    paths = [
        path.removeprefix("expected/") for path in texts if path.startswith("expected/")
    ]
    statuses = {
        path: "unreadable" if f"actual/{path}" in texts else "missing" for path in paths
    }
    for path, expected, actual in iter_readable_pairs(data_dir, tables=False):
        statuses[path] = "same" if expected == actual else "text_differs"
    for path, *text_pair in iter_readable_pairs(data_dir, tables=True):
        (expected_columns, expected_rows), (actual_columns, actual_rows) = map(
            naive.parse_table, text_pair
        )
        row_status = "same" if expected_rows == actual_rows else "values_differ"
        statuses[path] = (
            "columns_differ" if expected_columns != actual_columns else row_status
        )
    assert len(set(statuses.values())) == 6
    for path, differences in workbook_differences(data_dir).items():
        diff_types = {difference[1] for difference in differences}
        statuses[path] = next(
            (
                status
                for diff_type, status in WORKBOOK_STATUSES.items()
                if diff_type in diff_types
            ),
            "same",
        )
    assert to_multiset(deliveries.compare_folders(spark, data_dir)) == to_multiset(
        statuses.items()
    )


def test_changed_cells(spark, data_dir):
    pairs = iter_readable_pairs(data_dir, tables=True)
    expected = [
        (path, *cell)
        for path, *text_pair in pairs
        for cell in naive.diff_cells(*text_pair)
    ]
    assert expected and to_multiset(
        deliveries.compare_csv_cells(spark, data_dir)
    ) == to_multiset(expected)


def test_unnamed_columns_get_positional_names(spark, tmp_path):
    files = [
        ("expected/t.csv", None, b',a,""\n1,2,3'),
        ("actual/t.csv", None, b"a,,\n2,1,4"),
    ]
    data_dir = made_up.write_warehouse(tmp_path, report_files=files)
    assert deliveries.compare_csv_cells(spark, data_dir).collect() == [
        ("t.csv", 1, "Unnamed: 2", "3", "4")
    ]
    assert deliveries.compare_folders(spark, data_dir).collect() == [
        ("t.csv", "columns_differ")
    ]


def test_changed_spans_and_ratios(spark, data_dir):
    spans, ratios = [], []
    for path, expected, actual in iter_readable_pairs(data_dir, tables=False):
        file_spans = [] if expected == actual else naive.spans(expected, actual)
        changed_chars = sum(len(span[3]) for span in file_spans)
        percent_changed = 100 * changed_chars / len(expected) if expected else None
        spans += [(path, *span) for span in file_spans]
        ratios.append(
            (
                path,
                len(expected),
                changed_chars,
                percent_changed,
                percent_changed > 10 if expected else bool(actual),
            )
        )
    assert spans and to_multiset(
        deliveries.compare_text_spans(spark, data_dir)
    ) == to_multiset(spans)
    assert to_multiset(deliveries.compare_text_ratio(spark, data_dir)) == to_multiset(
        ratios
    )


def test_stay_csv_files_are_parsed_and_invalid_rows_quarantined(
    spark, data_dir, tmp_path
):
    expected = []
    for path, text in read_report_texts(data_dir).items():
        if path.startswith("actual/") and ".csv" in path and text is not None:
            for row_number, row in enumerate(naive.parse_table(text)[1], 1):
                parsed_fields = (
                    row.get("patient_ipp"),
                    row.get("code_visite"),
                    *map(naive.day, (row.get("entreele"), row.get("sortie"))),
                )
                is_valid = (
                    None not in parsed_fields and parsed_fields[2] <= parsed_fields[3]
                )
                expected.append(
                    (
                        path,
                        row_number,
                        *parsed_fields,
                        naive.code_list(row.get("diagcodes")),
                        is_valid,
                    )
                )
    assert to_multiset(
        exchange.read_stay_csv_files(spark, data_dir, output_dir=tmp_path)
    ) == to_multiset(expected)
    assert to_multiset(spark.read.parquet(str(tmp_path / "quarantine"))) == to_multiset(
        row for row in expected if not row[-1]
    )


def test_parse_stay_lists_supports_semicolon_delimiter(spark):
    text = "sortie;entreele;diagcodes;code_visite;patient_ipp\n2023-01-02;2023-01-01;,A1,B2;007;01"
    row = exchange.parse_stay_lists(
        spark.createDataFrame([("f", text)], "file_path string, text string"), ";"
    ).first()
    assert (row.patient_ipp, row.code_visite, row.diagcodes, row.valid) == (
        "01",
        "007",
        ["A1", "B2"],
        True,
    )


def test_check_folders_passes_only_within_text_threshold(spark, tmp_path):
    contents = {
        "expected/sub/t.csv": "a,b\n1,2\n",
        "actual/sub/t.csv": 'b,a\r\n"2",1',
        "expected/letter.txt": "0123456789" * 2,
        "actual/letter.txt": "x123456789" + "0123456789",
        "expected/empty.txt": "",
        "actual/empty.txt": "",
        "actual/extra.txt": "ignored",
    }
    for path, text in contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text)
    root_dirs = str(tmp_path / "expected"), str(tmp_path / "actual")
    strict_comparison = check_folders(spark, *root_dirs, text_threshold=9.9)
    assert not strict_comparison.passed
    assert dict(strict_comparison.rows.collect()) == {
        "sub/t.csv": "same",
        "letter.txt": "text_differs",
        "empty.txt": "same",
    }
    assert check_folders(spark, *root_dirs, text_threshold=10).passed


def test_check_folders_includes_files_spark_treats_as_hidden(spark, tmp_path):
    hidden_files = {
        "_annexe.txt": b"a",
        "_2023/b.csv": b"x\n1",
        ".notes.txt": b"",
        "_SUCCESS": b"",
        ".a.txt.crc": b"0",
    }
    made_up.write_tree(tmp_path / "expected", {"a.txt": b"same", **hidden_files})
    made_up.write_tree(tmp_path / "actual", {"a.txt": b"same", "_annexe.txt": b"b"})
    comparison = check_folders(
        spark,
        str(tmp_path / "expected"),
        str(tmp_path / "actual"),
        ignore=METADATA_FILE_PATTERNS,
    )
    expected = {
        "a.txt": "same",
        "_annexe.txt": "text_differs",
        "_2023/b.csv": "missing",
        ".notes.txt": "missing",
    }
    assert not comparison.passed and dict(comparison.rows.collect()) == expected


def test_filesystem_comparison_matches_warehouse_comparison(spark, messy_dir, tmp_path):
    files = [{**file, "charset": None} for file in read_rows(messy_dir, "report_files")]
    made_up.write_tree(tmp_path, {file["file_path"]: file["content"] for file in files})
    expected_df = deliveries.compare_folders(
        spark, made_up.write_warehouse(tmp_path / "data", report_files=files)
    )
    assert to_multiset(
        check_folders(spark, str(tmp_path / "expected"), str(tmp_path / "actual")).rows
    ) == to_multiset(expected_df)
    assert len(set(values(expected_df, "status"))) == 6
    changed_cells_df = deliveries.list_changed_cells(
        spark, str(tmp_path / "expected"), str(tmp_path / "actual"), range_bytes=16
    )
    assert to_multiset(changed_cells_df) == to_multiset(
        deliveries.compare_csv_cells(spark, str(tmp_path / "data"))
    )


def test_texts_with_matching_hashes_skip_content_comparison(spark):
    contents = {
        "expected/a": b"x\r\n",
        "actual/a": b"x\n",
        "expected/b": b"x",
        "actual/b": b"y",
    }
    files_df = made_up.table(
        spark,
        "report_files",
        [(path, None, content) for path, content in contents.items()],
    )
    statuses_df, unresolved_trees = deliveries.Delivery.stored(files_df).sift()
    assert dict(statuses_df.select("path", "status").collect()) == {
        "a": "same",
        "b": None,
    }
    assert [values(tree.entries, "path") for tree in unresolved_trees] == [["b"], ["b"]]


def test_check_tables_supports_arbitrary_schemas_and_keys(spark):
    common_schema = "a int, `b.c` string, tags map<string,int>, box struct<x:int>"
    left_df = spark.createDataFrame(
        [
            (1, None, {"p": 1, "q": 2}, None, 1, "1", 0),
            (2, "x", {"p": 1}, None, 2, "two", 0),
            (3, "x", None, None, 3, None, 0),
        ],
        f"{common_schema}, number int, mixed string, old int",
    )
    right_df = spark.createDataFrame(
        [
            (1, None, {"q": 2, "p": 1}, None, 1.0, 1),
            (2, "x", {"p": 2}, (None,), 2.0, 2),
            (4, "x", None, None, 4.0, None),
        ],
        f"{common_schema}, number double, mixed int",
    )
    comparison = check_tables(left_df, right_df, ["a", "b.c"], show_all_values=True)
    assert not comparison.passed
    assert to_multiset(comparison.rows) == to_multiset(
        [
            ("left_column", None, None, "old", None, None),
            ("left_row", 3, "x", None, None, None),
            ("right_row", 4, "x", None, None, None),
            ("cell", 2, "x", "tags", '{"p":1}', '{"p":2}'),
            ("cell", 2, "x", "box", None, "{}"),
            ("cell", 2, "x", "mixed", "two", "2"),
        ]
    )
    assert check_tables(left_df, left_df, ["a"]).passed
    assert (
        check_tables(left_df.select("a"), right_df.select("a"), ["a"]).rows.count() == 2
    )
    with pytest.raises(ValueError, match="2 rows with the key"):
        check_tables(left_df, right_df, ["b.c"])


def test_tables_without_keys_are_compared_as_multisets(spark):
    left_df = spark.createDataFrame(
        [("a", 1), ("a", 1), (None, 1), ("b", 1)], "x string, only_left int"
    )
    right_df = spark.createDataFrame([("a",), (None,), ("c",)], "x string")
    assert to_multiset(diff_rows(left_df, right_df)) == to_multiset(
        [("a", 2, 1), ("b", 1, 0), ("c", 0, 1)]
    )
