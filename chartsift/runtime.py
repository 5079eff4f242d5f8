"""Spark session settings and shared storage helpers that let jobs recover from executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chartsift.sources.filesystem import literal, delete_on_exit

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their generated code; the default cache is too small to keep it.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("chartsift").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartsift-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job in shared storage."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def materialize_to_storage(df: DataFrame, name: str = "pass") -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files are deleted when the application exits.

    Use this for iterative joins. ``checkpoint`` keeps the plan's size estimate, which each join multiplies, so
    after a dozen iterations it has millions of digits and planning stalls. Parquet files report their actual size.
    """
    path = resolve_output_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    delete_on_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
