"""Tests for replacing and withdrawing patients in a published snapshot. All patients are synthetic."""

from pathlib import Path

import pytest

from chartsift import Warehouse, fetch_documents, withdraw
from chartsift.cli import main
from tests import made_up
from tests.helpers import values


@pytest.fixture
def warehouse(spark, tmp_path):
    notes = made_up.numbered(
        made_up.note(ipp, "2023-01-01") for ipp in [*map(str, range(1, 31)), "1", None]
    )
    made_up.write_warehouse(tmp_path / "plain", clinical_docs=notes)
    return Warehouse(spark, tmp_path / "plain")


def test_replace_patients_rewrites_only_affected_buckets(
    spark, warehouse, tmp_path, capsys
):
    published = Warehouse(spark, tmp_path / "published [1]")
    first_version = published.publish(warehouse.documents())
    new_notes = [
        made_up.note("2", "2024-01-01", store_id=100, id="CR_3"),
        made_up.note("x", "2020-01-01", store_id=101),
    ]
    second_version = published.replace_patients(
        ["2", "3", "unknown"], made_up.documents(spark, *new_notes)
    )
    (new_dir,) = set(second_version.folders()) - {first_version.folder}
    assert (
        second_version.folders().count(new_dir) <= 4 < second_version.buckets
        and second_version.rows == 32
    )
    assert (
        len(list(Path(published.versions().path, new_dir, "rows").glob("_bucket=*")))
        <= 4
    )

    assert main(["withdraw", f"--data-dir={published.folder}", "1", "x"]) == 0
    assert capsys.readouterr().out == "version 3 of clinical_docs: 29 rows\n"
    remaining_ids = [*range(4, 31), 32, 100]
    assert values(published.documents(), "store_id") == remaining_ids
    assert values(
        fetch_documents(published, ["CR_1", "CR_2", "CR_3", "CR_9"]), "store_id"
    ) == [9, 100]

    writer = (
        published.stream("clinical_docs")
        .select("store_id")
        .writeStream.format("memory")
        .queryName("remaining")
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "offsets")
    ).awaitTermination()
    assert values(spark.table("remaining"), "store_id") == remaining_ids

    published.restore(second_version.number)
    assert values(published.documents(), "store_id") == [1, *range(4, 33), 100, 101]
    with pytest.raises(ValueError, match="columns of the snapshot"):
        published.replace_patients(
            "1", made_up.documents(spark, *new_notes).drop("titre")
        )


def test_withdraw_rejects_unpublished_snapshot(warehouse):
    with pytest.raises(ValueError, match="published first"):
        withdraw(warehouse, "1")
