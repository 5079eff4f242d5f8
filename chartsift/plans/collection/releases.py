"""Apply the change feed to the published collection and diff its versions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chartsift.operators.changes import get_latest_changes, is_valid, parse_changes
from chartsift.operators.documents import filter_by_values
from chartsift.operators.shaping import spread
from chartsift.operators.table_diff import diff_tables
from chartsift.runtime import checkpoint, resolve_output_dir
from chartsift.schemas import DELETED_COLUMN
from chartsift.sources.files import store
from chartsift.sources.versions import Version
from chartsift.sources.warehouse import CURRENT, DOCUMENTS, FEED, Warehouse


class Release(NamedTuple):
    """Result of applying a feed: the ``base`` version, the current ``version`` and the ``rejected`` changes."""

    base: Version
    version: Version
    rejected: DataFrame


def publish_changes(
    warehouse: Warehouse, feed: DataFrame, snapshot: str = CURRENT
) -> Release:
    """Atomically apply a change feed to a published snapshot, rewriting only the affected buckets.

    Each version tracks the ``seq`` of its applied changes, including deletes. A feed can therefore be
    replayed, delivered in out-of-order batches, or reapplied after ``Warehouse.restore``. No version is
    published if there are no new changes. Only ``store_id`` and ``ipp`` are read from unaffected buckets.
    """
    versions = warehouse.versions(DOCUMENTS, snapshot)
    if not (base := versions.latest()):
        raise ValueError(
            f"snapshot {snapshot!r} of {DOCUMENTS} in {warehouse.folder} must be published first"
        )
    changes = checkpoint(parse_changes(spread(feed, "seq")))
    rejected = changes.where(~is_valid()).drop("document").dropDuplicates(["seq"])
    applied_seqs = (
        versions.applied_changes(base)
        .groupBy("store_id")
        .agg(F.max("seq").alias("applied"))
    )
    latest_changes = get_latest_changes(changes).join(applied_seqs, "store_id", "left")
    new_changes = checkpoint(latest_changes.where("applied IS NULL OR seq > applied"))
    if new_changes.isEmpty():
        return Release(base, base, rejected)

    existing = versions.read(base)
    keys_to_remove = checkpoint(
        filter_by_values(existing.select("store_id", "ipp"), "store_id", new_changes)
    )
    upserts = existing.limit(0).unionByName(
        new_changes.where(~col(DELETED_COLUMN)), allowMissingColumns=True
    )
    prepared = versions.prepare_replacement(
        base, keys_to_remove, upserts.to(existing.schema), True, key="store_id"
    )
    return Release(
        base,
        versions.commit(versions.with_applied(prepared, new_changes), after=base),
        rejected,
    )


def changed_between(
    warehouse: Warehouse, from_version: int, to_version: int, snapshot: str = CURRENT
) -> DataFrame:
    """Diff two versions by ``store_id``, setting ``change`` to ``added``, ``removed`` or ``changed``.

    For changed rows, ``changed_columns`` is a sorted, comma-separated list of column names.
    Buckets shared by both versions are not read.
    """
    versions = warehouse.versions(DOCUMENTS, snapshot)
    diff = diff_tables(
        *versions.read_unshared(
            versions.numbered(from_version), versions.numbered(to_version)
        ),
        ["store_id"],
    )
    change_expr = "CASE kind WHEN 'left_row' THEN 'removed' WHEN 'right_row' THEN 'added' ELSE 'changed' END AS change"
    columns_expr = "nullif(array_join(sort_array(collect_list(column_name)), ','), '') AS changed_columns"
    return (
        diff.where("store_id IS NOT NULL")
        .groupBy("store_id", expr(change_expr))
        .agg(expr(columns_expr))
    )


def publish_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the feed's changes as the next production version and list the affected documents.

    If ``output_dir`` has no published version yet, it is initialized from production. It may be the same
    as ``data_dir``. Changes that cannot be applied are written to ``rejected_changes``.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, resolve_output_dir(spark, "released", output_dir))
    if not target.versions().latest():
        target.publish(source.documents())
    release = publish_changes(target, source.table(FEED))
    store(release.rejected, f"{target.folder}/rejected_changes")
    return changed_between(target, release.base.number, release.version.number)
