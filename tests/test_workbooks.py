"""Tests for reading workbooks as dictionaries and comparing them across directories, using synthetic workbooks."""

import pytest

from chartsift import check_folders, check_workbooks
from chartsift.plans.reconcile import deliveries
from chartsift.sources.files import read_dictionary
from tests.helpers import to_multiset, values
from tests.made_up import workbook, write_tree, write_warehouse

TABLE = [["a", "b"], ["x", 1]]

# Maps each path to (expected file content, actual file content, comparison status).
WORKBOOK_CASES = {
    "stored_otherwise.xlsx": (
        workbook(
            {
                "s": [
                    ["a", "b", None, "c"],
                    ["3 & é", 3, None, 1],
                    [],
                    ["", ("e", "<v>#N/A</v>"), None, "z"],
                ]
            }
        ),
        workbook(
            {
                "extra": TABLE,
                "s": [
                    ["c", "a", "b"],
                    [("b", "<v>1</v>"), "3 & é", ("n", "<f>1+2</f><v>3.0</v>")],
                    [""],
                    [("str", "<f>A1</f><v>z</v>")],
                    ["", ("n", "")],
                ],
            },
            inline=True,
        ),
        "same",
    ),
    "_cells.xlsx": (
        workbook({"s": [*TABLE, ["y", 2]]}),
        workbook({"s": [["a", "b"], ["x ", "1"], ["y", 2], [], [None, 5]]}),
        "values_differ",
    ),
    "columns.xlsx": (
        workbook({"s": TABLE}),
        workbook({"s": [["a", "B"], ["x", 2]]}),
        "columns_differ",
    ),
    "sheets.xlsx": (
        workbook({"s": TABLE, "empty": [], "t": []}),
        workbook({"S": TABLE, "t": []}),
        "missing_sheet",
    ),
    "cut.xlsx": (workbook({"s": TABLE}), workbook({"s": TABLE})[:-30], "unreadable"),
    "empty.xlsx": (b"", b"", "unreadable"),
    "sub/lost.xlsx": (b"no workbook", None, "missing"),
}
FILES = {
    f"{tree}/{path}": content
    for path, (*contents, _) in WORKBOOK_CASES.items()
    for tree, content in zip(("expected", "actual"), contents)
    if content is not None
}
EXPECTED_DIFFERENCES = [
    ("_cells.xlsx", "cell", "s", 1, "a", "x", "x "),
    ("_cells.xlsx", "cell", "s", 1, "b", None, "1", 1.0),
    ("_cells.xlsx", "cell", "s", 4, "b", None, None, None, 5.0),
    ("_cells.xlsx", "row_count", "s"),
    ("columns.xlsx", "expected_column", "s", None, "b"),
    ("columns.xlsx", "actual_column", "s", None, "B"),
    ("sheets.xlsx", "missing_sheet", "s"),
    ("sheets.xlsx", "missing_sheet", "empty"),
    ("cut.xlsx", "unreadable"),
    ("empty.xlsx", "unreadable"),
    ("sub/lost.xlsx", "missing_file"),
]


def assert_expected_comparison(differences_df, statuses_df):
    assert to_multiset(differences_df) == to_multiset(
        (*row, *[None] * (9 - len(row))) for row in EXPECTED_DIFFERENCES
    )
    assert to_multiset(statuses_df) == to_multiset(
        (path, status) for path, (*_, status) in WORKBOOK_CASES.items()
    )


@pytest.mark.parametrize("inline", [False, True])
def test_read_dictionary_uses_first_sheet(spark, tmp_path, inline):
    rows = [
        ["keyword", None, "codes", "level"],
        ['"a & é"\nb', "x", "D50,D75", 2],
        [],
        [None, None, 731],
    ]
    (tmp_path / "mots.xlsx").write_bytes(
        workbook({"z": rows, "a": [["other"]]}, inline)
    )
    dictionary = read_dictionary(spark, str(tmp_path / "mots.xlsx"))
    assert (dictionary.name, dictionary.table.columns) == (
        "mots",
        ["keyword", "codes", "level"],
    )
    assert to_multiset(dictionary.table) == to_multiset(
        [('"a & é"\nb', "D50,D75", "2"), (None, "731", None)]
    )


def test_read_dictionary_rejects_invalid_workbook(spark, tmp_path):
    (tmp_path / "mots.xlsx").write_text("keyword,codes")
    with pytest.raises(ValueError, match="not a workbook"):
        read_dictionary(spark, str(tmp_path / "mots.xlsx"))


def test_compares_warehouse_workbooks_by_sheet(spark, tmp_path):
    warehouse_dir = write_warehouse(tmp_path, workbook_files=FILES.items())
    assert_expected_comparison(
        deliveries.compare_workbooks(spark, warehouse_dir),
        deliveries.compare_folders(spark, warehouse_dir),
    )


def test_compares_filesystem_workbooks_by_sheet(spark, tmp_path):
    write_tree(tmp_path, FILES)
    root_dirs = str(tmp_path / "expected"), str(tmp_path / "actual")
    result = check_workbooks(spark, *root_dirs)
    assert_expected_comparison(result.rows, check_folders(spark, *root_dirs).rows)
    assert (
        not result.passed
        and check_workbooks(spark, *root_dirs, ignore=["?[!t]*"]).passed
    )


def test_report_takes_precedence_over_workbook_with_same_path(spark, tmp_path):
    workbook_files = [
        (f"{tree}/a.xlsx", workbook({"s": TABLE})) for tree in ("expected", "actual")
    ]
    warehouse_dir = write_warehouse(
        tmp_path,
        workbook_files=workbook_files,
        report_files=[("actual/a.xlsx", None, b"text")],
    )
    assert values(deliveries.compare_folders(spark, warehouse_dir), "status") == [
        "unreadable"
    ]


def test_single_byte_corruption_does_not_fail_job(spark, tmp_path):
    valid_workbook = workbook({"s": TABLE})
    # The replacement bytes include the IDs of the other ZIP compression methods.
    corrupted_workbooks = [
        valid_workbook[:offset] + bytes([value]) + valid_workbook[offset + 1 :]
        for offset in range(len(valid_workbook))
        for value in (8, 12, 14, 255)
    ]
    files = [
        (f"actual/{i}.xlsx", content) for i, content in enumerate(corrupted_workbooks)
    ]
    files += [
        (f"expected/{i}.xlsx", valid_workbook) for i in range(len(corrupted_workbooks))
    ]
    difference_kinds = values(
        deliveries.compare_workbooks(
            spark, write_warehouse(tmp_path, workbook_files=files)
        ),
        "kind",
    )
    assert difference_kinds.count("unreadable") > len(corrupted_workbooks) / 2
