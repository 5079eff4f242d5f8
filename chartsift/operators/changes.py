"""Parse and apply the document change data capture (CDC) feed: ``seq``, ``store_id``, ``op`` and a JSON ``payload``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    from_json,
    get,
    lit,
    sha2,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from chartsift.operators.joins import broadcast_if_small
from chartsift.operators.ranking import top_n_per_group
from chartsift.operators.shaping import with_columns_no_inline
from chartsift.schemas import DELETED_COLUMN, DOCUMENT_SCHEMA, require_columns

INDEX = "index"
DELETE = "delete"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_documents(raw_df: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding its ``status`` (``unreadable``, ``no_id`` or ``ok``) and, if ok, its ``document``.

    Spark stops parsing after the first JSON value and would accept trailing garbage. To detect it,
    the payload is wrapped in a two-element array whose second element is a sentinel that must parse
    intact. The sentinel holds the payload's own SHA-256 digest, so a payload cannot forge it.
    """
    wrapped_json = concat(lit("["), "payload", lit(',{"id":"'), "_end_mark", lit('"}]'))
    hashed_df = with_columns_no_inline(raw_df, _end_mark=sha2("payload", 256))
    parsed_df = with_columns_no_inline(
        hashed_df,
        _parsed=from_json(
            wrapped_json, ArrayType(DOCUMENT_SCHEMA), _STRICT_JSON_OPTIONS
        ),
    )
    document = get("_parsed", 0)
    is_complete = (
        (size("_parsed") == 2)
        & (get("_parsed", 1)["id"] == col("_end_mark"))
        & document.isNotNull()
    )
    status = when(
        is_complete, when(document["id"].isNull(), "no_id").otherwise("ok")
    ).otherwise("unreadable")
    validated_df = parsed_df.withColumns(
        {"status": status, "document": when(status == "ok", document)}
    )
    return validated_df.drop("_parsed", "_end_mark")


def parse_changes(feed: DataFrame) -> DataFrame:
    """Apply ``parse_documents`` to a change feed. Deletes are ``ok`` with no document; unrecognized ops are ``unknown_op``."""
    require_columns(feed, ["seq", "store_id", "op", "payload"], "the feed")
    op = col("op")
    status = (
        when(op == DELETE, "ok")
        .when(op == INDEX, col("status"))
        .otherwise("unknown_op")
    )
    return parse_documents(feed).withColumns(
        {"status": status, "document": when(op == INDEX, col("document"))}
    )


def is_valid() -> Column:
    """Return a predicate for parsed rows that can be applied."""
    return col("status") == "ok"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per document by ``seq``, with ``_deleted`` and the document's fields."""
    valid_df = changes.where(is_valid()).select(
        "store_id", "seq", (col("op") == DELETE).alias(DELETED_COLUMN), "document"
    )
    latest_df = top_n_per_group(valid_df, ["store_id"], [desc("seq")], 1, "_rank")
    return latest_df.select("store_id", "seq", DELETED_COLUMN, "document.*")


def apply_changes(documents: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge the latest changes into the documents as upserts and deletes, keyed by ``store_id``."""
    unchanged_df = documents.join(
        broadcast_if_small(latest_changes.select("store_id")), "store_id", "left_anti"
    )
    return unchanged_df.unionByName(
        latest_changes.where(~col(DELETED_COLUMN)).drop("seq", DELETED_COLUMN),
        allowMissingColumns=True,
    )
