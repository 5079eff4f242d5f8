"""Tests for writing directory trees of text files. All texts and paths are synthetic."""

import hashlib
import tracemalloc

import pytest
from pyarrow.fs import LocalFileSystem

from chartsift.plans.reconcile.deliveries import transcode_text_files
from chartsift.sources import tree_writer
from chartsift.sources.tree_writer import write_text_tree
from tests import naive
from tests.helpers import to_multiset, count_batches_above, read_rows


def read_tree_contents(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def write(spark, output_dir, rows, *options):
    status_df = write_text_tree(
        spark.createDataFrame(rows, "file_path string, text string"),
        str(output_dir),
        *options,
    )
    return dict(status_df.select("file_path", "status").collect())


def test_transcode_writes_all_latin_1_encodable_texts(spark, data_dir, tmp_path):
    expected, expected_files = [], {}
    for file in read_rows(data_dir, "report_files"):
        if (text := naive.decode(file)) is None or max(text, default="") > "ÿ":
            expected.append(
                (
                    file["file_path"],
                    "unreadable" if text is None else "unencodable",
                    None,
                    None,
                )
            )
        else:
            expected_files[file["file_path"]] = content = text.encode("iso-8859-1")
            expected.append(
                (
                    file["file_path"],
                    "written",
                    len(content),
                    hashlib.sha256(content).hexdigest(),
                )
            )
    assert to_multiset(
        transcode_text_files(spark, data_dir, output_dir=tmp_path)
    ) == to_multiset(expected)
    assert read_tree_contents(tmp_path / "files") == expected_files
    assert to_multiset(spark.read.parquet(str(tmp_path / "set_aside"))) == to_multiset(
        row[:2] for row in expected if not row[3]
    )


def test_edge_case_paths_stay_inside_output_dir_or_are_rejected(spark, tmp_path):
    (tmp_path / "out" / "folder").mkdir(parents=True)
    (tmp_path / "out" / "file").write_bytes(b"kept")
    statuses = {
        **dict.fromkeys(["", "/a", "a/", "a//b", "../a", "a/./b", None], "bad_path"),
        **dict.fromkeys(["folder", "file/a", "n" * 300, "a\x00"], "unwritable"),
        **dict.fromkeys(["_a/.b", "é %20 [1].txt.gz", "..."], "written"),
    }
    assert (
        write(
            spark,
            tmp_path / "out",
            [(path, "é") for path in statuses],
            "utf-8",
            "create",
        )
        == statuses
    )
    expected_files = {
        f"out/{path}": "é".encode()
        for path, status in statuses.items()
        if status == "written"
    }
    assert read_tree_contents(tmp_path) == {"out/file": b"kept", **expected_files}


def test_overwrite_append_and_create_modes(spark, tmp_path):
    write(spark, tmp_path, [("a", "old"), ("b", "one")], "utf-16")
    write(spark, tmp_path, [("a", "")], "utf-16")
    write(spark, tmp_path, [("b", "two"), ("c", "new")], "utf-16", "append")
    assert write(spark, tmp_path, [("a", "x"), ("d", "x")], "ascii", "create") == {
        "a": "exists",
        "d": "written",
    }
    assert read_tree_contents(tmp_path) == {
        "a": b"",
        "b": "onetwo".encode("utf-16"),
        "c": "new".encode("utf-16"),
        "d": b"x",
    }
    with pytest.raises(ValueError, match="2 rows with the key"):
        write(spark, tmp_path, [("a", "x"), ("a", "y")])


def test_append_is_idempotent_on_task_retry(tmp_path):
    (tmp_path / "a").write_bytes(b"one")
    entry = {"file_path": "a", "text": "two", "status": None, "size": 3}
    for _ in range(2):
        tree_writer._write(entry, LocalFileSystem(), str(tmp_path), "utf-8", "append")
    assert read_tree_contents(tmp_path) == {"a": b"onetwo"}


def test_long_texts_are_sent_to_python_workers_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    texts_df = spark.range(3, numPartitions=1).selectExpr(
        "string(id) file_path", "repeat(id || 'é\\n', 3000000) text"
    )
    oversized_batches = count_batches_above(spark, monkeypatch, 2**23)
    write_text_tree(texts_df, str(tmp_path))
    assert oversized_batches.value == 0
    assert read_tree_contents(tmp_path) == {
        name: f"{name}é\n".encode() * 3_000_000 for name in "012"
    }


def test_write_does_not_buffer_entire_file_in_memory(tmp_path):
    entry = {
        "file_path": "a",
        "text": ("é" * 1000 for _ in range(10_000)),
        "status": None,
        "size": None,
    }
    tracemalloc.start()
    try:
        result = tree_writer._write(
            entry, LocalFileSystem(), str(tmp_path), "utf-8", "overwrite"
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result[:2] == ("written", 20_000_000) and peak_bytes < 5_000_000


@pytest.mark.parametrize(
    ("encoding", "sample"),
    [
        ("utf-8-sig", "a😀\r\n\x00"),
        ("utf-16", "\ufeff😀é"),
        ("iso2022_jp", "日本a"),
        ("euc_jis_2004", "か\u309aか"),
    ],
)
def test_chunked_encoding_matches_whole_text_encoding(
    spark, tmp_path, encoding, sample
):
    assert write(spark, tmp_path, [("a", sample * 1000)], encoding) == {"a": "written"}
    assert read_tree_contents(tmp_path) == {"a": (sample * 1000).encode(encoding)}


def test_lossy_encoding_late_in_text_leaves_no_partial_output(spark, tmp_path):
    rows = [
        ("lacking/a", "a" * 5000 + "é"),
        ("alike/a", "a" * 5000 + "¥"),
        ("good", "a" * 5000),
    ]
    statuses = {"lacking/a": "unencodable", "alike/a": "unencodable", "good": "written"}
    assert write(spark, tmp_path, rows, "shift_jis") == statuses
    assert [path.name for path in tmp_path.iterdir()] == ["good"]
