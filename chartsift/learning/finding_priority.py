"""Predict which evidence leads to a code, so the findings most similar to coded cases are reviewed first."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat

from chartsift.learning.classifier import (
    TokenClassifier,
    area_under_curve,
    threshold_features,
    token,
)
from chartsift.period import AUDIT_YEAR, Period, split_at
from chartsift.plans.audit.reports import build_audit
from chartsift.runtime import checkpoint, resolve_output_dir
from chartsift.sources.files import store


def _evidence_tokens() -> Column:
    """Build keyword, frequency, timing and location features. The stay's codes are excluded to avoid label leakage."""
    return concat(
        array(
            token("keyword", "keyword"), token("ward", "ward"), token("site", "site")
        ),
        array(token("before admission only", col("last_day") < col("entreele"))),
        threshold_features("affirmed", "affirmed_hits", (1, 2, 3, 5)),
        threshold_features("qualified", "hits - affirmed_hits", (1, 2)),
        threshold_features("notes", "documents", (2, 3, 5)),
        threshold_features("days", "datediff(last_day, first_day)", (1, 7)),
    )


def learn_finding_priority(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    cutoff: date | str = "2023-09-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of being coded for each keyword in stays discharged on or after the cutoff.

    ``quality`` holds the overall (``all``) and monthly AUC for those stays, which shows when to retrain.
    """
    output_path = resolve_output_dir(spark, "finding-priority", output_dir)
    evidence = build_audit(spark, data_dir, period).evidence(
        "entreele", "sortie", "ward", "site"
    )
    examples = checkpoint(
        evidence.select(
            "stay_store_id",
            "keyword",
            "sortie",
            (~col("missing")).alias("coded"),
            _evidence_tokens().alias("tokens"),
        )
    )
    train_df, test_df = (
        examples.where(split.covers("sortie")) for split in split_at(cutoff)
    )
    TokenClassifier.fit(train_df.withColumnRenamed("coded", "label")).save(
        f"{output_path}/model"
    )
    scored = TokenClassifier.load(f"{output_path}/model").score(test_df, "priority")
    scores = store(scored.drop("tokens"), f"{output_path}/scores")
    by_month = scores.selectExpr(
        "*", "explode(array('all', date_format(sortie, 'yyyy-MM'))) AS month"
    )
    store(
        area_under_curve(by_month, "priority", "coded", "month"),
        f"{output_path}/quality",
    )
    return scores.drop("sortie")
