"""Test helpers for comparing results and inspecting query plans."""

import io
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from chartsift.operators.joins import BROADCAST_LIMIT_SETTING
from chartsift.plain_sql import plain_sql

NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return float(f"{value:.9g}") if isinstance(value, float) else value


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow().to_pylist()
    return Counter(map(_normalize_value, rows))


def values(df, column):
    """Collect a column into a sorted list."""
    return sorted(row[0] for row in df.select(column).collect())


def read_rows(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def run_statement(folder, statement):
    """Run a DuckDB statement against the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def run_sql(folder, query_name):
    return run_statement(folder, plain_sql(query_name))


def assert_matches_sql(result, folder, query_name):
    """Assert that a DataFrame or Arrow table matches the reference SQL query, and return the expected rows."""
    actual = result.toArrow() if hasattr(result, "toArrow") else result
    expected_columns, expected_rows = run_sql(folder, query_name)
    assert actual.column_names == expected_columns
    assert to_multiset(actual.to_pylist()) == to_multiset(expected_rows)
    return expected_rows


def run_selected_concurrently(request, run_job):
    """Call ``run_job(name)`` for each selected test that uses the requesting fixture, and return the futures by name.

    Query planning dominates the runtime on small data, so running jobs concurrently is much faster.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _walk_plan_operators(node):
    """Return all operators of an executed plan, including those inside adaptive query stages."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return _walk_plan_operators(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _walk_plan_operators(node.plan())
    children = node.children()
    return [
        node,
        *(
            descendant
            for i in range(children.size())
            for descendant in _walk_plan_operators(children.apply(i))
        ),
    ]


def collect_with_metric(df, metric, reading=None):
    """Return a DataFrame's rows and the sum of a SQL metric over its executed plan.

    If ``reading`` names a column, only the Parquet scans that read that column are counted.
    """
    rows, nodes = to_multiset(df.collect()), _walk_plan_operators(
        df._jdf.queryExecution().executedPlan()
    )
    if reading:
        nodes = [
            node
            for node in nodes
            if "parquet" in node.nodeName() and reading in node.schema().fieldNames()
        ]
    return rows, sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.metrics().contains(metric)
    )


def count_batches_above(spark, monkeypatch, max_bytes):
    """Patch ``mapInArrow`` and return an accumulator counting its input and output batches over ``max_bytes``."""
    dataframe_cls = type(spark.range(0))
    oversized_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_cls.mapInArrow

    def track_size(batch):
        oversized_count.add(int(batch.nbytes > max_bytes))
        return batch

    def patched_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: map(track_size, func(map(track_size, batches))), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    return oversized_count


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
