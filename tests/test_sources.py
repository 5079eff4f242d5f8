"""Tests for file and SQL sources, keyed tables and shared storage."""

import itertools
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from chartsift import DatabaseQuery, runtime
from chartsift.plans.stays.billing import sql_file_extract, stay_groups
from chartsift.sources import files
from chartsift.sources.keyed_table import KeyedTable
from chartsift.sources.sql import run_sql_file
from chartsift.sources.trees import METADATA_FILE_PATTERNS, read_text_tree
from tests.helpers import assert_matches_sql, to_multiset, session_settings, values
from tests.made_up import write_tree, write_warehouse


def test_delimited_files_round_trip_edge_case_values(spark, tmp_path):
    edge_cases = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product('a ";\n\r\\#', repeat=length)
    ]
    edge_cases += [None, "007", "NA", "null", "﻿é📌", "\t", "\x00"]
    rows = [(value, date(2023, 1, 1), value) for value in edge_cases] + [
        (None, None, None)
    ]
    df = spark.createDataFrame(rows, "first string, day date, last string")
    assert to_multiset(files.store(df, str(tmp_path / "out"), "csv")) == to_multiset(
        rows
    )


def test_read_export_rejects_mismatched_header(spark, tmp_path):
    files.write_delimited(
        spark.range(1).selectExpr("id as b", "id as a"), str(tmp_path / "out")
    )
    with pytest.raises(Exception, match="header does not conform"):
        files.read_export(spark, str(tmp_path / "out"), "a long, b long").collect()


def test_read_dictionary_supports_semicolons_latin_1_and_crlf(spark, tmp_path):
    (tmp_path / "mots.csv").write_bytes(
        "codes;keyword\r\nD50, D75;anémie\r\n;escarre\r\n".encode("iso-8859-1")
    )
    dictionary = files.read_dictionary(
        spark, str(tmp_path / "mots.csv"), ";", "iso-8859-1"
    )
    assert dictionary.name == "mots"
    assert to_multiset(dictionary.entries) == to_multiset(
        [
            ("anémie", "D50, D75", ["D50", "D75"], "ok"),
            ("escarre", None, [], "no_codes"),
        ]
    )


def test_read_text_tree_handles_subdirectories_special_characters_and_empty_files(
    spark, tmp_path
):
    root = tmp_path / "tree [1]"
    contents = {
        "a.txt": b"\xe9\r\nb\r",
        "sub dir/k=v/é+1 %20.txt": b"x",
        "sub dir/empty+é.txt": b"",
        "_SUCCESS": b"",
    }
    write_tree(root, contents)
    subdir_rows = [
        ("sub dir/k=v/é+1 %20.txt", True, "x", 1),
        ("sub dir/empty+é.txt", True, "", 0),
    ]
    all_rows = [("a.txt", True, "é\nb\n", 4), ("_SUCCESS", True, "", 0), *subdir_rows]
    assert to_multiset(read_text_tree(spark, str(root), "iso-8859-1")) == to_multiset(
        all_rows
    )
    assert to_multiset(
        read_text_tree(spark, f"{root}/", ignore=METADATA_FILE_PATTERNS)
    ) == to_multiset([("a.txt", False, None, None), *subdir_rows])


def test_sql_parameters_are_bound_as_values(spark, tmp_path):
    (tmp_path / "q.sql").write_text(
        "SELECT id, :label AS label FROM numbers WHERE id >= :least;"
    )
    parameters = {"least": 2, "label": "x' OR 1=1 --"}
    result = run_sql_file(
        spark, str(tmp_path / "q.sql"), parameters, {"numbers": spark.range(3)}
    )
    assert result.collect() == [(2, "x' OR 1=1 --")]


def test_custom_sql_supports_bare_table_names_and_literal_braces(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path, billing_rows=[("1", "05C101"), ("2", "05M101")]
    )
    (tmp_path / "own.sql").write_text(
        "SELECT code_visite FROM billing_rows WHERE ghm_code RLIKE '^[0-9]{2}C'"
    )
    spark.range(7).createTempView("billing_rows")
    assert values(
        sql_file_extract(spark, warehouse_dir, file=str(tmp_path / "own.sql")),
        "code_visite",
    ) == ["1"]
    assert spark.table("billing_rows").count() == 7 and spark.catalog.dropTempView(
        "billing_rows"
    )


def test_reads_billing_rows_over_jdbc(spark, messy_dir):
    # Derby runs as an embedded in-memory database; these are dummy credentials for the test.
    url = "jdbc:derby:memory:billing;create=true"
    credentials = {"user": "app", "password": "made-up"}
    billing_df = spark.read.parquet(f"{messy_dir}/billing_rows.parquet")
    # Spark binds a null string as a CLOB, which Derby only accepts in a CLOB column.
    billing_df.toDF(*map(str.upper, billing_df.columns)).write.jdbc(
        url, "BILLED", properties=credentials
    )
    varchar_casts = ", ".join(
        f"CAST({name} AS VARCHAR(40)) AS {name}" for name in billing_df.columns[:3]
    )
    database = DatabaseQuery(
        url,
        f"SELECT {varchar_casts}, sortie FROM billed;",
        split_by="sortie",
        connections=3,
        options=credentials,
    )
    assert database.read(spark).select(spark_partition_id()).distinct().count() == 3
    assert database.read(spark).count() == billing_df.count()
    assert_matches_sql(
        stay_groups(spark, "unused", database=database), messy_dir, "stay_groups"
    )
    assert "made-up" not in repr(database)


def make_keyed_rows(spark, *rows):
    return spark.createDataFrame(rows, "k string, v int, _deleted boolean")


@pytest.mark.parametrize("spread_by", [None, "v"])
def test_changes_replace_all_rows_with_matching_keys(
    spark, tmp_path, either_join, spread_by
):
    table = KeyedTable(spark, str(tmp_path / "a table"), ["k"], spread_by)
    assert not table.exists()
    table.replace(
        make_keyed_rows(
            spark, *[(key, v, False) for key in ("a", "b", "c", None) for v in (1, 2)]
        )
    )
    original_df = table.read()
    table.apply(
        make_keyed_rows(
            spark, ("a", 3, False), ("b", None, True), (None, 4, False), ("d", 5, False)
        )
    )
    table.apply(make_keyed_rows(spark, ("d", None, True), ("b", 6, False)))
    expected = to_multiset([("a", 3), ("b", 6), ("c", 1), ("c", 2), (None, 4)])
    assert to_multiset(table.read()) == expected
    table.compact()
    assert to_multiset(table.read()) == expected
    assert original_df.count() == 8


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    for batch_id in (0, 0, 1, 1):
        table.apply(make_keyed_rows(spark, (str(batch_id), 1, False)), batch_id)
    assert to_multiset(table.read()) == to_multiset([("0", 1), ("1", 1)])
    table.compact()
    table.apply(make_keyed_rows(spark, ("1", 1, False)), 1)
    assert to_multiset(table.read()) == to_multiset([("0", 1), ("1", 1)])


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.apply(
            spark.range(100).select(
                when(col("id") < 99, col("id"))
                .otherwise(raise_error("stopped"))
                .alias("id")
            )
        )
    assert (table.version, table.read().count()) == (0, 3)
    table.apply(spark.range(5))
    assert table.read().count() == 5


def test_job_output_defaults_to_unique_path_under_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            first_dir = runtime.resolve_output_dir(spark, "job")
            second_dir = runtime.resolve_output_dir(spark, "job")
    assert first_dir != second_dir and first_dir.startswith(f"{tmp_path}/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
