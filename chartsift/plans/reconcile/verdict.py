"""Comparison results and their pass/fail status."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from chartsift.sources.files import store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Comparison:
    """The stored rows of a comparison and its overall pass/fail result."""

    rows: DataFrame
    passed: bool


def store_comparison(df: DataFrame, is_failure: Column, path: str) -> Comparison:
    """Write the comparison rows and log the result. Passes only if no row matches ``is_failure``."""
    stored_df = store(df, path)
    passed = stored_df.where(is_failure).isEmpty()
    logger.info(
        "comparison %s; details are in %s", "passed" if passed else "failed", path
    )
    return Comparison(stored_df, passed)
