"""SQL sources: Spark SQL files and JDBC queries."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

_TEMP_VIEW_LOCK = threading.Lock()


@contextmanager
def _scoped_temp_view(
    spark: SparkSession, name: str, table: DataFrame
) -> Iterator[None]:
    """Register a temp view within the context, restoring any previous temp view of that name on exit."""
    view_exists = (
        spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    )
    previous_df = spark.table(name) if view_exists else None
    spark.catalog.dropTempView(name)
    table.createTempView(name)
    try:
        yield
    finally:
        spark.catalog.dropTempView(name)
        if previous_df is not None:
            previous_df.createTempView(name)


def run_sql_file(
    spark: SparkSession,
    file: str | Traversable,
    parameters: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Run the Spark SQL statement in a file that is shipped with the job.

    ``:name`` is bound to ``parameters[name]`` as a value and never interpolated into the SQL text.
    The statement can reference the given ``tables`` as well as those in the session catalog.
    """
    statement = (Path(file) if isinstance(file, str) else file).read_text(
        encoding=encoding
    )
    with _TEMP_VIEW_LOCK, ExitStack() as stack:
        for name, table in (tables or {}).items():
            stack.enter_context(_scoped_temp_view(spark, name, table))
        return spark.sql(statement, args=dict(parameters or {}))


@dataclass(frozen=True)
class DatabaseQuery:
    """A SELECT to run on a database over JDBC.

    Set ``split_by`` to a numeric or date column to partition the read across ``connections`` parallel connections.
    ``options`` takes Spark's JDBC options, such as ``user`` and ``password``. The options and URL are
    excluded from ``repr``.
    """

    url: str = field(repr=False)
    query: str
    split_by: str | None = None
    connections: int = 16
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the query result. Downstream filters and projections are pushed down to the database."""

        def load(query: str, **partition_options: Any) -> DataFrame:
            options = {"fetchsize": "10000", **self.options, **partition_options}
            return (
                spark.read.format("jdbc")
                .options(url=self.url, dbtable=f"({query}) selected", **options)
                .load()
            )

        query = self.query.strip().rstrip(";")
        unpartitioned_df = load(query)
        if self.split_by is None:
            return unpartitioned_df
        if not self.split_by.isidentifier():
            raise ValueError(f"{self.split_by!r} is not a column name")
        bounds_df = load(
            f"SELECT MIN({self.split_by}) AS lowest, MAX({self.split_by}) AS highest FROM ({query}) bounded"
        )
        lower, upper = bounds_df.select(
            col("lowest").cast("string"), col("highest").cast("string")
        ).first()
        if lower is None:
            return unpartitioned_df
        partition_options = {
            "partitionColumn": self.split_by,
            "lowerBound": lower,
            "upperBound": upper,
        }
        return load(query, **partition_options, numPartitions=self.connections)


def as_dataframe(spark: SparkSession, source: DataFrame | DatabaseQuery) -> DataFrame:
    """Return a DataFrame unchanged, or read a database query and lowercase its column names."""
    if isinstance(source, DataFrame):
        return source
    df = source.read(spark)
    return df.toDF(*[name.lower() for name in df.columns])
