"""Test key-based CSV comparison against a brute-force reference. All files written here are synthetic."""

import random

from chartsift import list_changed_rows
from chartsift.plans.reconcile.deliveries import compare_csv_rows
from tests import naive
from tests.helpers import NO_BROADCASTS, to_multiset, read_rows, session_settings
from tests.made_up import write_tree
from tests.test_delimited_files import CELLS, written


def test_compare_csv_rows_matches_brute_force(spark, data_dir, messy_dir):
    files = [
        file
        for file in read_rows(data_dir, "report_files")
        if file["file_path"].endswith(".csv")
    ]
    texts, expected = {file["file_path"]: naive.decode(file) for file in files}, []
    for path in {name.partition("/")[2] for name in texts}:
        if None not in (
            text_pair := [
                texts.get(f"{side}/{path}") for side in ("expected", "actual")
            ]
        ):
            expected += [
                (path, *row) for row in naive.diff_rows(*text_pair, ["code_visite"])
            ]
    with session_settings(spark, NO_BROADCASTS if data_dir == messy_dir else {}):
        assert to_multiset(compare_csv_rows(spark, data_dir)) == to_multiset(expected)
    assert {"cell", "missing_row"} <= {row[1] for row in expected}


def test_large_reordered_file_with_skewed_key_reports_only_changes(spark, tmp_path):
    rng = random.Random(2)
    rows = [["A", "" if n % 3 == 0 else str(n), rng.choice(CELLS)] for n in range(6000)]
    actual_rows = [
        *rows[3:],
        ["A", "1", "recoded"],
        ["B", "2", "moved"],
        ["A", "", "new"],
        ["A", "", "new"],
    ]
    rng.shuffle(actual_rows)
    texts = {
        "expected": written([["site", "stay", "note"], *rows]),
        "actual": written(
            [
                ["note", "added", "stay", "site"],
                *([c, "x", b, a] for a, b, c in actual_rows),
            ],
            "\r\n",
        ),
    }
    write_tree(
        tmp_path, {f"{side}/stays.csv": text.encode() for side, text in texts.items()}
    )
    diff_df = list_changed_rows(
        spark,
        *(str(tmp_path / side) for side in texts),
        ["site", "stay"],
        range_bytes=9000,
    )
    expected = naive.diff_rows(
        *(text.replace("\r\n", "\n") for text in texts.values()), ["site", "stay"]
    )
    assert to_multiset(diff_df) == to_multiset(("stays.csv", *row) for row in expected)
    assert sorted(row[0] for row in expected) == [
        "actual_column",
        "cell",
        *["extra_row"] * 2,
        *["missing_row"] * 2,
    ]
