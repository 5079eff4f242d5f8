"""Tests for WARC archiving. All pages and records are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from chartsift.llm import archive as archive_module
from chartsift.llm.archive import Archive, list_pages
from chartsift.llm.warc import header_field, read_warc, write_warc
from tests.helpers import to_multiset, values
from tests.llm import corpus
from tests.made_up import write_tree

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
PAGE_COLUMNS = ("page_id", "url", "html")


def record(record_id, payload, http_header=b"HTTP/1.1 200 OK\r\nX-Odd:  \xff\r\n\r\n"):
    content_type = b"application/http" if http_header else b"text/plain"
    warc_header = b"WARC/1.0\r\nWARC-Record-ID: <urn:test:%d>\r\ncontent-type: %b\r\nCONTENT-LENGTH:\t%d\r\n\r\n"
    return (
        warc_header % (record_id, content_type, len(http_header + payload))
        + http_header
        + payload
        + b"\r\n\r\n"
    )


def whole(records_df):
    return sorted(
        bytes(row.warc_header + row.http_header + row.payload) + b"\r\n\r\n"
        for row in records_df.collect()
    )


def test_external_records_round_trip_exactly_and_payloads_are_deduplicated(
    spark, tmp_path, either_join
):
    payload = bytes(range(256)) + record(0, b"nested")
    originals = [
        *[record(n, payload) for n in range(30)],
        record(30, b""),
        record(31, payload, b""),
        record(0, payload),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(originals[:10]))
    (tmp_path / "in" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, originals[10:]))
    )
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.store_records(read_warc(spark, str(tmp_path / "in")))
    assert values(archive.table("payloads"), "payload") == [b"", payload]

    write_warc(
        archive.records(records_per_task=4), str(tmp_path / "out"), records_per_file=3
    )
    assert whole(read_warc(spark, str(tmp_path / "out"))) == sorted(originals)
    output_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("part-*")
    )
    assert len(output_bytes) == len(b"".join(originals)) and all(
        original in output_bytes for original in originals
    )


def test_pages_are_stored_as_response_and_revisit_records(spark, tmp_path):
    multibyte_html = "é" * 50
    ascii_html = "x" * 99
    long_html = "<p>\r\n\r\nWARC/1.1\r\n" * 100_000
    rows = [
        (7, "http://a.example/", multibyte_html, 3),
        (3, "http://b.example/a b\r\nWARC-Type: revisit", multibyte_html, None),
        (None, None, multibyte_html, 3),
        (4, "", ascii_html, None),
        (5, "u", ascii_html, None),
        (6, "u", None, None),
        (8, "u", "", None),
        (9, "u", long_html, None),
        (9, "u", long_html, 9),
    ]
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.store_pages(corpus.table(spark, rows, PAGE_COLUMNS), NOON)
    write_warc(archive.records(), str(tmp_path / "out"), compression="none")
    records_df = read_warc(spark, str(tmp_path / "out"))
    expected = []
    for page_id, _, html, original_id in rows:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (
                page_id and str(page_id),
                len(payload),
                digest,
                record_type,
                original_id and str(original_id),
            )
        )
    assert (
        to_multiset(list_pages(records_df)) == to_multiset(expected)
        and archive.table("payloads").count() == 4
    )
    fields = records_df.select(
        *map(header_field, ["warc-record-id", "WARC-Target-URI", "WARC-Date"])
    ).collect()
    record_ids, target_uris, dates = map(set, zip(*fields))
    assert len(record_ids) == len(rows) and dates == {"2024-05-01T12:00:00Z"}
    assert target_uris >= {
        "about:blank",
        "http://b.example/a%20b%0D%0AWARC-Type:%20revisit",
    }


def test_recovers_valid_records_and_reports_corruption(spark, tmp_path):
    valid_record = record(1, b"body")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-9])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    (tmp_path / "other.txt").write_bytes(b"no archive")
    records_df = read_warc(spark, str(tmp_path))
    assert whole(records_df.where("damage IS NULL")) == [valid_record, valid_record]
    assert values(records_df.where("damage IS NOT NULL"), "position") == [0, 1, 1]


def test_detects_tampered_payload(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.store_pages(corpus.table(spark, [(1, "u", "true")], PAGE_COLUMNS), NOON)
    archive.table("headers").write.parquet(str(tmp_path / "forged" / "headers"))
    tampered_payloads = pa.table(
        {"digest": values(archive.table("payloads"), "digest"), "payload": [b"fake"]}
    )
    pq.write_table(tampered_payloads, tmp_path / "forged" / "payloads")
    with pytest.raises(SparkRuntimeException, match="intact payload"):
        Archive(spark, str(tmp_path / "forged")).records().collect()


def test_rejects_payload_digest_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive_module, "payload_digest", lambda payload: lit("same"))
    pages = corpus.table(spark, [(1, "u", "one"), (2, "u", "two")], PAGE_COLUMNS)
    with pytest.raises(ValueError, match="different payloads"):
        Archive(spark, str(tmp_path)).store_pages(pages, NOON)


def test_reads_hidden_files_and_resumes_after_corrupt_records(spark, tmp_path):
    records = [
        record(n, hashlib.shake_128(bytes([n])).digest(3000)) for n in range(100)
    ]
    gzip_members = list(map(gzip.compress, records))
    corruption_cases = {
        "_blank.warc": (records, records[1] + b"\r\n", 0),
        "_2023/.junk.warc": (records, records[1] + b"WARC/ junk" * 9000, 1),
        "overlong.warc": (records, records[1].replace(b"LENGTH:\t", b"LENGTH:\t9"), 1),
        "headless.warc": (records, records[1][:25], 1),
        "flipped.warc.gz": (
            gzip_members,
            gzip_members[1][:200] + b"x" + gzip_members[1][201:],
            1,
        ),
        "cut.warc.gz": (gzip_members, gzip_members[1][:200], 1),
    }
    for filename, (chunks, corrupt_chunk, _) in corruption_cases.items():
        write_tree(
            tmp_path, {filename: b"".join([chunks[0], corrupt_chunk, *chunks[2:]])}
        )
    all_rows = read_warc(spark, str(tmp_path)).collect()
    for filename, (_, corrupt_chunk, expected_error_count) in corruption_cases.items():
        file_rows = [row for row in all_rows if row.file == filename]
        valid_records = [
            b"".join([*row[2:5], b"\r\n\r\n"]) for row in file_rows if not row.damage
        ]
        assert valid_records == (
            records if records[1] in corrupt_chunk else [records[0], *records[2:]]
        )
        assert len(file_rows) - len(valid_records) == expected_error_count
