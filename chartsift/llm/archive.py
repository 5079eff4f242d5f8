"""A content-addressed web archive.

``payloads`` stores deduplicated payloads keyed by SHA-256 digest. ``headers`` stores each
record's exact header bytes and its payload digest. Joining the two reconstructs the original
records, while header-only operations, such as finding revisits, never shuffle payloads.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    url_decode,
    url_encode,
    when,
)

from chartsift.llm.frames import lean_settings, set_aside, checkpoint
from chartsift.llm.warc import RECORD_PARTS, build_header_block, header_field
from chartsift.operators.joins import fits_broadcast, join_lookup, with_group_aggregates
from chartsift.operators.shaping import with_columns_no_inline
from chartsift.sources.filesystem import literal

MIN_REVISIT_BYTES = 100

# The header field that stores the page key, and the standard WARC profile for identical-payload revisits.
_PAGE_FIELD = "Page-Key"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SCHEMAS = {
    "headers": "warc_header binary, http_header binary, digest string",
    "payloads": "digest string, payload binary",
}


def payload_digest(payload: Column | str) -> Column:
    return sha2(payload, 256)


def _record_id(*key_cols: Column | str) -> Column:
    """Build a name-based version 8 UUID from the key columns."""
    digest = sha2(to_json(struct(*key_cols)), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _sanitise_target_uri(url: Column) -> Column:
    """Percent-encode line breaks, tabs and spaces in a URL to prevent header injection."""
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _page_headers(pages: DataFrame, date: Column, min_revisit_bytes: int) -> DataFrame:
    """Build headers for pages with ``id``, ``url`` and ``payload``. Revisits have no payload, so ``digest`` is null."""
    captures = pages.select(
        "id",
        monotonically_increasing_id().alias("row_key"),
        _sanitise_target_uri(col("url")).alias("target"),
        payload_digest("payload").alias("digest"),
        length("payload").alias("bytes"),
    )
    captures = checkpoint(captures, "captures").withColumn(
        "record_id", _record_id(*captures.columns, date)
    )
    first_capture = expr("min(struct(id IS NULL, id, record_id, target)) AS first")
    captures = with_group_aggregates(
        captures, "digest", first_capture, spread_by="row_key"
    )
    is_revisit = expr(f"bytes >= {min_revisit_bytes} AND record_id != first.record_id")
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("bytes"),
    }
    captures = captures.withColumn(
        "http_header", build_header_block("HTTP/1.1 200 OK", http_fields)
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("target"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("first.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.target")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        _PAGE_FIELD: url_encode(col("id").cast("string")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("http_header")
        + when(is_revisit, 0).otherwise(col("bytes")),
    }
    stored_digest = when(~is_revisit, col("digest")).alias("digest")
    return captures.select(
        build_header_block("WARC/1.1", warc_fields).alias("warc_header"),
        "http_header",
        stored_digest,
    )


@dataclass(frozen=True)
class Archive:
    """A write-once archive in a directory, populated by ``store_records`` or ``store_pages``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the stored ``headers`` or ``payloads`` table."""
        return self.spark.read.schema(_SCHEMAS[name]).parquet(
            literal(f"{self.folder}/{name}")
        )

    def _store(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Write payloads deduplicated by content, and check for digest collisions before writing headers."""
        deduplicated = (
            payloads.select("payload")
            .distinct()
            .select(payload_digest("payload").alias("digest"), "payload")
        )
        with lean_settings(self.spark):
            deduplicated.write.parquet(f"{self.folder}/payloads", compression="zstd")
            if (
                collision := self.table("payloads")
                .groupBy("digest")
                .count()
                .where("count > 1")
                .first()
            ):
                raise ValueError(
                    f"different payloads have the digest {collision.digest}"
                )
            headers.write.parquet(f"{self.folder}/headers", compression="zstd")

    def store_records(self, records: DataFrame) -> None:
        """Archive WARC records byte for byte.

        Rows with a null ``warc_header``, such as corruption reports, are skipped. Other null parts
        are treated as empty. Duplicate records are preserved on both write and read.
        """
        parts = set_aside(records, **{part: part for part in RECORD_PARTS}).where(
            "warc_header IS NOT NULL"
        )
        parts = parts.select(
            *[coalesce(part, lit(b"")).alias(part) for part in RECORD_PARTS]
        )
        self._store(
            parts.select(
                "warc_header", "http_header", payload_digest("payload").alias("digest")
            ),
            parts,
        )

    def store_pages(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        *,
        key: str = "page_id",
        url: str = "url",
        html: str = "html",
    ) -> None:
        """Archive one record per page, with its full UTF-8 encoded HTML as the payload.

        Among identical payloads of at least ``min_revisit_bytes``, the page with the smallest key becomes
        the response and the rest, including duplicate rows, become revisits of it. Null keys sort last.
        Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Other
        columns are ignored regardless of their names. Empty input produces an empty archive.
        """
        pages = set_aside(pages, id=key, url=url, html=html)
        pages = pages.selectExpr("id", "url", "binary(coalesce(html, '')) AS payload")
        date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
        self._store(_page_headers(pages, date, min_revisit_bytes), pages)

    def records(self, records_per_task: int = 10_000) -> DataFrame:
        """Reconstruct the original records. Reading them fails if a payload is missing or does not match its digest.

        To limit skew, the join is salted for payloads shared by more than ``records_per_task`` records.
        """
        headers = self.table("headers")
        payloads = self.table("payloads")
        num_salts = ceil(count("*") / records_per_task).alias("parts")
        hot_keys = checkpoint(
            headers.dropna(subset="digest")
            .groupBy("digest")
            .agg(num_salts)
            .where("parts > 1"),
            "crowded",
        )
        can_broadcast = fits_broadcast(hot_keys)
        keyed_headers = headers.dropna(subset="digest")
        keyed_headers = join_lookup(
            keyed_headers,
            hot_keys,
            "digest",
            "left",
            spread_by="warc_header",
            small=can_broadcast,
        )
        keyed_headers = keyed_headers.withColumn(
            "part", expr("pmod(xxhash64(warc_header), coalesce(parts, 1))")
        )
        payloads = join_lookup(
            payloads,
            hot_keys,
            "digest",
            "left",
            spread_by="digest",
            small=can_broadcast,
        )
        payloads = payloads.withColumn(
            "part", expr("explode(sequence(0, coalesce(parts, 1) - 1))")
        )
        integrity_error = raise_error(
            concat(lit("the archive lacks an intact payload "), "digest")
        )
        verified_payload = when(
            payload_digest("payload") == col("digest"), col("payload")
        ).otherwise(integrity_error)
        joined = keyed_headers.hint("shuffle_hash").join(
            payloads, ["digest", "part"], "left"
        )
        header_only = headers.where("digest IS NULL").withColumn("payload", lit(b""))
        return (
            joined.withColumn("payload", verified_payload)
            .select(*RECORD_PARTS)
            .union(header_only.select(*RECORD_PARTS))
        )


def list_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id`` (as a string), ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per page.

    Sizes and digests are computed from the payload bytes. A revisit takes them from the response it
    refers to; they are null if that response is not in ``records``.
    """
    metadata = with_columns_no_inline(
        records.select(*RECORD_PARTS),
        page_id=url_decode(header_field(_PAGE_FIELD)),
        payload_bytes=length("payload").cast("long"),
        payload_digest=payload_digest("payload"),
        record_type=header_field("WARC-Type"),
        holder=coalesce(header_field("WARC-Refers-To"), header_field("WARC-Record-ID")),
    )
    metadata = checkpoint(metadata.drop(*RECORD_PARTS), "records")
    responses = metadata.where("record_type = 'response'")
    revisits = metadata.where("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    originals = responses.selectExpr(
        "holder", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = join_lookup(
        revisits, originals, "holder", "left", spread_by="page_id", small=False
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("holder")
