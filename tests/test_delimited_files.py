"""Tests for reading delimited files, checked against Python's csv module. All data, valid or not, is synthetic."""

import csv
import gzip
import io
import itertools
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from chartsift.functions import delimited
from chartsift.plans.reconcile.deliveries import Delivery, list_changed_cells
from chartsift.sources import delimited_files, files, ranges
from chartsift.sources.delimited_files import DelimitedFiles
from chartsift.sources.ranges import RANGE_BYTES, TextRanges
from chartsift.sources.trees import FileTree, iter_record_batches
from tests import naive
from tests.helpers import to_multiset, get_query_plan, values
from tests.made_up import write_tree

CELLS = [
    "007",
    "é📌",
    " ",
    ".",
    "a,b",
    'say "x"',
    '"',
    "two\nlines",
    '\n"\n',
    "x\r\ny",
    ',\n",',
    "\n" * 40,
]


def written(rows, line_end="\n", separator=","):
    csv.writer(
        buffer := io.StringIO(), lineterminator=line_end, delimiter=separator
    ).writerows(rows)
    return buffer.getvalue()


def test_headers_and_line_endings_are_resolved_per_file(spark, tmp_path):
    contents = {
        "plain.csv": b"ipp;stay;note\n01;a;\n",
        "swapped.csv": b'stay;ipp;note\r\nb;02;""\r\n\r\nc;03;"x\r\ny"',
        "_2023/indexed.csv": b";patient;stay\n0;04;d\r\n1;05;e\r",
        ".marked.csv": b'\xef\xbb\xbf"ipp";stay;patient;ipp\n06;f;no;no\n',
        "packed.csv.gz": gzip.compress(b'"sur\nplus";stay;ipp\n1;g;07\n'),
        "headed.csv": b"stay;ipp\n",
        "empty.csv": b"",
        "_temporary/0/part.csv": b"ipp;stay\nuncommitted;row\n",
    }
    write_tree(tmp_path, contents)
    df = files.read_columns(
        spark, str(tmp_path), [("ipp", "patient"), "stay"], ["note"]
    )
    notes = {"b": "", "c": "x\r\ny"}
    assert to_multiset(df) == to_multiset(
        (f"0{n}", stay, notes.get(stay)) for n, stay in enumerate("abcdefg", 1)
    )
    with pytest.raises(ValueError, match="indexed.csv .*: ipp"):
        files.read_columns(spark, str(tmp_path), ["ipp", "stay"])


def test_read_delimited_merges_schemas_across_files(spark, tmp_path):
    write_tree(
        tmp_path, {"1.tsv": b'a\tpath\n1\t""\n', "2.tsv": b"\tA.b\ta\n0\t2\t3\n"}
    )
    df = files.read_delimited(spark, str(tmp_path), "\t")
    assert df.columns == ["a", "path", "Unnamed: 0", "A.b"]
    assert to_multiset(df) == to_multiset(
        [("1", None, None, None), ("3", None, "0", "2")]
    )


def test_write_read_round_trip_is_lossless(spark, tmp_path):
    edge_cases = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product('a ";\n\r\\#', repeat=size)
    ]
    rows = [(value, value) for value in [*edge_cases, None, "\ufeff", "\x00"]]
    files.write_delimited(
        spark.createDataFrame(rows, "first string, last string"), str(tmp_path / "out")
    )
    assert to_multiset(
        files.read_columns(
            spark, str(tmp_path / "out"), ["first", "last"], range_bytes=100
        )
    ) == to_multiset(rows)


@pytest.mark.parametrize(
    "content", [b"a;b\n1;2\n3\n", b'a;b\n1;2\n3;"open\n5;6\n', b"a;b\n\xff;2\n"]
)
def test_malformed_file_raises_error_with_file_name(spark, tmp_path, content):
    (tmp_path / "broken.csv").write_bytes(content)
    with pytest.raises(
        Exception,
        match="row 2 of broken.csv does not fit|broken.csv is not valid utf-8",
    ):
        files.read_columns(spark, str(tmp_path / "broken.csv"), ["a"]).collect()


@pytest.mark.parametrize(
    ("range_bytes", "encoding"), [(1, "utf-8"), (23, "utf-8"), (50, "utf-16")]
)
def test_rows_and_row_numbers_are_independent_of_range_boundaries(
    spark, tmp_path, range_bytes, encoding
):
    rng = random.Random(range_bytes)
    texts = [written(rng.choices(CELLS, k=3) for _ in range(9)) for _ in range(10)]
    # Add stray and unclosed quotes, which a parser that only counts quotes would mishandle.
    texts += [
        "".join(rng.choices('a,""\n\r.', k=rng.randint(0, 60))) for _ in range(150)
    ]
    write_tree(
        tmp_path, {str(n): text.encode(encoding) for n, text in enumerate(texts)}
    )
    split_files = DelimitedFiles.split(
        TextRanges(FileTree.in_folder(spark, str(tmp_path), encoding), range_bytes)
    )

    def parse_records(text):
        return list(filter(None, csv.reader(io.StringIO(text, newline=""))))

    rows = split_files.rows(width=F.size("names")).collect()
    actual = [
        (row.path, row.row_number, row.width, *parse_records(",".join(row.cells)))
        for row in rows
    ]
    parsed = {str(n): parse_records(text) for n, text in enumerate(texts)}
    expected = [
        (n, i, len(records[0]), row)
        for n, records in parsed.items()
        for i, row in enumerate(records[1:], 1)
    ]
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("probe_chars", [1, 4, 100])
def test_splits_records_starting_in_quotes_for_any_probe_length(
    spark, monkeypatch, probe_chars
):
    monkeypatch.setattr(delimited_files, "_PROBE_CHARS", probe_chars)
    texts = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product('.,"\n\r', repeat=size)
    ]
    df = spark.createDataFrame(pa.table({"text": [*texts, None]})).withColumn(
        "outside", delimited.records("text")
    )
    actual = delimited_files._split_records_starting_in_quotes("text", "outside", ",")
    assert df.where(
        ~actual.eqNullSafe(delimited.records(concat(lit('"'), "text")))
    ).isEmpty()


def test_range_is_not_reparsed_after_both_parses_converge(spark):
    # The last precomputed record is absent from the text, so getting it back proves the tail was reused, not reparsed.
    middle = ["c,d"] * 10_000
    row = "\n".join(['a,"b"', *middle, "read again"]), ['a,"b"', *middle, "taken over"]
    df = spark.createDataFrame([row], "text string, outside array<string>")
    (actual,) = df.select(
        delimited_files._split_records_starting_in_quotes("text", "outside", ",")
    ).first()
    assert actual == ['"a,"b"', *middle, "taken over"]


def test_handles_boms_blank_lines_nulls_and_duplicates_without_regexp_replace(
    spark, tmp_path
):
    body = 'a;b\n;""\n\n\ufeffx;\n\ufeffx;\n'
    contents = {
        "marked.csv": f"\ufeff{body}",
        "blank.csv": f"\r\n\n{body}",
        "mark.csv": "\ufeff",
        "no.csv": "\n" * 9,
    }
    write_tree(tmp_path, {name: text.encode() for name, text in contents.items()})
    df = files.read_columns(spark, str(tmp_path), ["a", "b"], range_bytes=5)
    assert to_multiset(df) == to_multiset(
        [(None, ""), ("\ufeffx", None), ("\ufeffx", None)] * 2
    )
    assert "regexp_replace" not in get_query_plan(df)


def test_large_file_is_read_in_parallel_and_compared_by_row_number(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        ["a", "b", ""],
        *([str(n), *rng.choices(CELLS, k=2)] for n in range(20_000)),
    ]
    changed = [[b, a, c] for a, b, c in rows] + [["", "late"]]
    for row_number in (1, 9_999, 20_000):
        changed[row_number][rng.randrange(3)] = "new\nvalue"
    same_csv = written(
        [[b, a, c, "surplus"][: 3 + bool(a.isdigit())] for a, b, c in rows], "\r\n"
    )
    contents = {
        "big.csv": written(changed, "\r\n"),
        "same.csv": same_csv,
        "narrow.csv": written(row[:2] for row in rows),
    }
    for name, text in contents.items():
        write_tree(
            tmp_path,
            {
                f"expected/{name}": written(rows).encode(),
                f"actual/{name}": text.encode(),
            },
        )
    dirs = str(tmp_path / "expected"), str(tmp_path / "actual")

    df = files.read_columns(
        spark,
        f"{dirs[0]}/big.csv",
        ["a"],
        separator=",",
        numbered=True,
        range_bytes=9000,
    )
    num_partitions, num_misnumbered = (
        df.selectExpr("*", "spark_partition_id() task")
        .selectExpr("count(DISTINCT task)", "count_if(row_number != a + 1)")
        .first()
    )
    assert (
        num_partitions >= 6
        and num_misnumbered == 0
        and "hashpartitioning(row" not in get_query_plan(df)
    )

    expected = naive.diff_cells(
        *(text.replace("\r\n", "\n") for text in (written(rows), contents["big.csv"]))
    )
    assert len(expected) == 4
    assert to_multiset(
        list_changed_cells(spark, *dirs, range_bytes=9000)
    ) == to_multiset(("big.csv", *cell) for cell in expected)
    statuses = Delivery(*[FileTree.in_folder(spark, path) for path in dirs]).statuses(
        range_bytes=9000
    )
    assert dict(statuses.collect()) == {
        "big.csv": "values_differ",
        "same.csv": "same",
        "narrow.csv": "columns_differ",
    }


@pytest.mark.parametrize("reader", ["lines", "pieces"])
def test_reader_memory_is_bounded_for_large_files(tmp_path, reader):
    # A single non-BMP character makes Python use four bytes for every character in the string.
    (tmp_path / "a").write_bytes(
        ("📌".encode().ljust(1023, b"a") + b"\n") * (8 * RANGE_BYTES // 1024)
    )
    spans = [
        {"start": max(n * RANGE_BYTES, 1024), "stop": (n + 1) * RANGE_BYTES, "label": n}
        for n in range(8)
    ]
    entry = {
        "codec": None,
        "part": 0,
        "stop": 8 * RANGE_BYTES,
        "opening": 1024,
        "spans": spans,
    }
    with open(tmp_path / "a", "rb") as file:
        if reader == "lines":
            batches = iter_record_batches(
                ranges._read_range_lines(file, entry, "utf-8", RANGE_BYTES),
                ranges._LINES_SCHEMA,
            )
        else:
            batches = iter_record_batches(
                ranges._read_spans(file, entry, "utf-8"), ranges._CHUNK_SCHEMA
            )
        # Creating the first Arrow array imports pandas, so do it before measuring memory.
        pa.array([])
        baseline = pa.total_allocated_bytes()
        tracemalloc.start()
        try:
            batch_bytes, arrow_bytes = zip(
                *(
                    (batch.nbytes, pa.total_allocated_bytes() - baseline)
                    for batch in batches
                )
            )
            _, peak_python_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
    assert sum(batch_bytes) >= 8 * RANGE_BYTES
    assert peak_python_bytes < 4 * RANGE_BYTES and max(arrow_bytes) < 10_000


def test_large_rows_are_batched_individually_in_order():
    texts = ["a", None, "é" * 200_000, "📌" * 200_000, "", "b" * 200_000, None]
    rows = [(text and text.encode(), text, text and text.encode()) for text in texts]
    batches = list(
        iter_record_batches(
            rows,
            pa.schema(
                {"encoded": pa.string(), "text": pa.string(), "raw": pa.binary()}
            ),
        )
    )
    assert [len(batch) for batch in batches] == [2, 1, 1, 1, 1, 1]
    raw = [None if text is None else text.encode() for text in texts]
    assert pa.Table.from_batches(batches).to_pydict() == {
        "encoded": texts,
        "text": texts,
        "raw": raw,
    }


@pytest.mark.parametrize(
    ("encoding", "sample"),
    [
        ("utf-8", "é📌a"),
        ("utf-8-sig", "\ufeff"),
        ("shift_jis", "日本a"),
        ("cp1252", "é€a"),
        ("utf-16", "é📌a"),
    ],
)
def test_large_range_is_decoded_without_corruption(spark, tmp_path, encoding, sample):
    rows = [(str(n), sample * 20_000) for n in range(8)]
    (tmp_path / "long.csv").write_bytes(written([("a", "b"), *rows]).encode(encoding))
    df = files.read_columns(
        spark,
        str(tmp_path),
        ["a", "b"],
        separator=",",
        encoding=encoding,
        range_bytes=200_000,
    )
    assert to_multiset(df) == to_multiset(rows)


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_decode_error_anywhere_in_range_marks_file_unreadable(
    spark, tmp_path, encoding
):
    data = "aé".encode() * 100_000
    valid = {"whole": data, "empty": b"", "mark": b"\xef\xbb\xbf"}
    invalid = {
        "late": data + b"\xff" + data,
        "cut": data[:-1],
        "surrogate": data + b"\xed\xa0\x80",
        "half": b"\xef\xbb",
    }
    write_tree(tmp_path, valid | invalid)
    actual = TextRanges(
        FileTree.in_folder(spark, str(tmp_path), encoding)
    ).readability()
    assert dict(actual.collect()) == {name: name in valid for name in valid | invalid}


def test_read_json_lines_includes_hidden_and_compressed_files(spark, tmp_path):
    lines = [f'{{"id":"{n}é"}}' for n in range(40)]
    contents = {
        "a.json": "\r\n".join(lines[3:]),
        "_b.json": f"\ufeff{lines[0]}\n \n",
        "_2023/.c.json": lines[1],
    }
    write_tree(tmp_path, {name: text.encode() for name, text in contents.items()})
    write_tree(
        tmp_path, {"d.json.gz": gzip.compress(lines[2].encode()), ".a.json.crc": b"crc"}
    )
    assert values(
        files.read_json_lines(spark, str(tmp_path), range_bytes=7), "payload"
    ) == sorted(lines)
