"""Tests for applying a change feed to a published snapshot and diffing its versions. All documents are synthetic."""

import json

import pytest

from chartsift import Warehouse, changed_between, fetch_documents, publish_changes
from chartsift.cli import main
from tests import made_up
from tests.helpers import to_multiset, values

NOTES = made_up.numbered(
    made_up.note(ipp, "2023-01-01") for ipp in [None, *map(str, range(2, 41))]
)


def make_feed(spark, *changes):
    rows = [
        (seq, store_id, op, fields and json.dumps({**NOTES[1], **fields}))
        for seq, store_id, op, fields in changes
    ]
    return spark.createDataFrame(
        rows, "seq long, store_id long, op string, payload string"
    )


def test_publish_changes_rewrites_only_affected_buckets_and_ignores_stale_or_duplicate_events(
    spark, tmp_path, capsys
):
    warehouse = Warehouse(spark, tmp_path / "data")
    versions = warehouse.versions()
    initial_version = warehouse.publish(made_up.documents(spark, *NOTES))
    update_event = (11, 2, "index", {"ipp": "3"})
    insert_event = (12, 99, "index", {"id": "CR_99"})
    release = publish_changes(
        warehouse,
        make_feed(
            spark,
            (10, 1, "delete", None),
            update_event,
            insert_event,
            (13, 5, "touch", None),
        ),
    )
    assert (
        release.version.number,
        release.version.rows,
        values(release.rejected, "seq"),
    ) == (2, 40, [13])
    assert (
        release.version.folders().count(initial_version.folder)
        >= initial_version.buckets - 3
    )
    assert all(
        len(df.inputFiles()) <= 6
        for df in versions.read_unshared(initial_version, release.version)
    )
    assert values(fetch_documents(warehouse, ["CR_1", "CR_2", "CR_99"]), "ipp") == [
        "2",
        "3",
    ]

    assert (
        main(
            [
                "changes",
                f"--data-dir={warehouse.folder}",
                f"--output-dir={tmp_path}",
                "1",
                "2",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == "3 documents differ\n"
    changes_df = spark.read.parquet(str(tmp_path / "changes"))
    assert to_multiset(changes_df) == to_multiset(
        [(1, "removed", None), (2, "changed", "ipp"), (99, "added", None)]
    )

    stale_feed_df = make_feed(
        spark, (8, 1, "index", {"id": "back"}), (9, 2, "delete", None), update_event
    )
    assert (
        publish_changes(warehouse, stale_feed_df).version
        == release.version
        == versions.latest()
    )

    restored_version = warehouse.restore(initial_version.number)
    assert (
        changed_between(
            warehouse, initial_version.number, restored_version.number
        ).collect()
        == []
    )
    assert (
        publish_changes(
            warehouse, make_feed(spark, (9, 2, "delete", None))
        ).version.rows
        == 39
    )


def test_unpublished_snapshot_raises_value_error(spark, tmp_path):
    with pytest.raises(ValueError, match="published first"):
        publish_changes(Warehouse(spark, tmp_path), make_feed(spark))
    with pytest.raises(ValueError, match="no version 1"):
        changed_between(Warehouse(spark, tmp_path), 1, 2)
