"""Predict billed severity from diagnoses and length of stay.

Severity is ordinal, so this uses a proportional-odds model: it predicts P(severity > k) for each
threshold k, with feature weights shared across all three thresholds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from chartsift.functions.codes import (
    SEVERITY_LEVELS,
    categories,
    codes_overlap,
    with_categories,
)
from chartsift.learning.classifier import TokenClassifier, threshold_features, token
from chartsift.operators.joins import join_lookup
from chartsift.operators.shaping import with_columns_no_inline
from chartsift.operators.stays import (
    DEFAULT_POLICY,
    highest_severity,
    select_stays,
    stay_length,
)
from chartsift.period import AUDIT_YEAR, Period, split_at
from chartsift.plans.audit.reports import build_audit
from chartsift.runtime import checkpoint, resolve_output_dir
from chartsift.sources.files import store
from chartsift.sources.warehouse import BILLING, Warehouse

_THRESHOLDS = list(range(1, len(SEVERITY_LEVELS)))
_LENGTH_STEPS = (4, 5, 6, 8, 10, 14, 21, 30)


def _stay_tokens(diagcodes: Column) -> Column:
    return concat(
        sort_array(categories(diagcodes)),
        threshold_features("days", "datediff(sortie, entreele)", _LENGTH_STEPS),
    )


def _load_billed_stays(warehouse: Warehouse) -> DataFrame:
    """Load the stays long enough to have a severity, with a nullable ``billed_severity``."""
    stays = select_stays(warehouse.documents()).where(
        stay_length() > DEFAULT_POLICY.longer_than_days
    )
    billed = highest_severity(warehouse.table(BILLING)).withColumnRenamed(
        "severity", "billed_severity"
    )
    joined = join_lookup(
        stays, billed, "code_visite", "left", spread_by="store_id", small=False
    )
    return checkpoint(
        joined.select(
            "store_id",
            "code_visite",
            "entreele",
            "sortie",
            "diagcodes",
            "billed_severity",
        )
    )


def train_severity(stays: DataFrame, path: str) -> None:
    """Train on the stays that have a ``billed_severity`` and save the model."""
    stay_thresholds = stays.where(isnotnull("billed_severity")).withColumn(
        "above", explode(lit(_THRESHOLDS))
    )
    examples = stay_thresholds.select(
        array_append(_stay_tokens(col("diagcodes")), token("above", "above")).alias(
            "tokens"
        ),
        (col("billed_severity") > col("above")).alias("label"),
    )
    TokenClassifier.fit(examples).save(path)


def predict_severity(
    stays: DataFrame, model: TokenClassifier, diagcodes: Column, output_col: str
) -> DataFrame:
    """Add a struct ``output_col`` with the median ``level`` and ``expected`` severity predicted from ``diagcodes``."""
    scored = with_columns_no_inline(stays, _traits=_stay_tokens(diagcodes))
    for level in _THRESHOLDS:
        examples = scored.withColumn(
            "tokens", array_append("_traits", token("above", lit(level)))
        )
        scored = model.score(examples, f"_above{level}")
    probabilities = [col(f"_above{level}") for level in _THRESHOLDS]
    median = 1 + sum((probability >= 0.5).cast("int") for probability in probabilities)
    return scored.select(
        *stays.columns,
        struct(median.alias("level"), (1 + sum(probabilities)).alias("expected")).alias(
            output_col
        ),
    )


def _evaluate_predictions(scores: DataFrame, prediction_col: str) -> DataFrame:
    errors = scores.selectExpr(f"abs(billed_severity - {prediction_col}) AS error")
    return errors.selectExpr(
        "count(error) AS rows",
        "avg(int(error = 0)) AS accuracy",
        "avg(error) AS mean_error",
    )


def learn_stay_severity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | str = "2023-07-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the severity of each stay discharged on or after the cutoff, whether billed or not."""
    output_path = resolve_output_dir(spark, "severity", output_dir)
    stays = _load_billed_stays(Warehouse(spark, data_dir))
    train_df, test_df = (
        stays.where(split.covers("sortie")) for split in split_at(cutoff)
    )
    train_severity(train_df, f"{output_path}/model")
    predictions = predict_severity(
        test_df,
        TokenClassifier.load(f"{output_path}/model"),
        col("diagcodes"),
        "predicted",
    )
    level = col("predicted.level").alias("predicted_severity")
    scores = store(
        predictions.select("store_id", "billed_severity", level),
        f"{output_path}/scores",
    )
    store(_evaluate_predictions(scores, "predicted_severity"), f"{output_path}/quality")
    return scores


def _min_max_gain_codes(missing_codes: DataFrame, model: TokenClassifier) -> DataFrame:
    """For each stay, select the codes with the lowest and highest expected severity from each ``listed`` array."""
    candidates = missing_codes.withColumn("code", explode("listed"))
    scored = predict_severity(
        candidates, model, with_categories("array_append(diagcodes, code)"), "tried"
    )
    sort_key = struct("tried.expected", "code")
    bounds = scored.groupBy("stay_store_id", "listed").agg(
        F.min(sort_key).alias("low"), F.max(sort_key).alias("high")
    )
    return bounds.groupBy("stay_store_id").agg(
        sort_array(collect_set("low.code")).alias("mildest_codes"),
        sort_array(collect_set("high.code")).alias("added_codes"),
    )


def estimate_severity_gain(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict severity before and after recoding for each stay with affirmed but uncoded conditions.

    A coder would add one code per uncoded dictionary row, so every candidate is scored. The least
    severe (``mildest_codes``) give ``lowest_gain``; the most severe (``added_codes``) give ``highest_gain``
    and ``recoded_severity``. ``moves_up`` is true if the recoded severity exceeds both the current and
    billed levels. Adding a code never lowers severity, so negative gains from model noise are clamped to 0.

    The scored stays are held out from training. ``quality`` holds the model's metrics on them.
    """
    output_path = resolve_output_dir(spark, "severity-gain", output_dir)
    stays = _load_billed_stays(Warehouse(spark, data_dir))
    stays = stays.withColumnRenamed("store_id", "stay_store_id")
    affirmed = (
        build_audit(spark, data_dir, period).mentions().where(col("affirmed_hits") > 0)
    )
    uncoded = affirmed.withColumn("listed", explode("code_lists")).where(
        ~codes_overlap("listed", "diagcodes")
    )
    missing_codes = checkpoint(
        uncoded.select("stay_store_id", sort_array("listed").alias("listed")).distinct()
    )

    train_severity(
        stays.join(missing_codes, "stay_store_id", "left_anti"), f"{output_path}/model"
    )
    model = TokenClassifier.load(f"{output_path}/model")
    flagged = _min_max_gain_codes(
        missing_codes.join(stays, "stay_store_id"), model
    ).join(stays, "stay_store_id")
    for scenario, extra_codes in (
        ("now", "array()"),
        ("mild", "mildest_codes"),
        ("grave", "added_codes"),
    ):
        flagged = predict_severity(
            flagged,
            model,
            with_categories(f"concat(diagcodes, {extra_codes})"),
            scenario,
        )
    gains = flagged.selectExpr(
        "stay_store_id",
        "code_visite",
        "added_codes",
        "mildest_codes",
        "billed_severity",
        "now.level AS present_severity",
        "greatest(now.level, grave.level) AS recoded_severity",
        "greatest(least(mild.expected, grave.expected) - now.expected, 0D) AS lowest_gain",
        "greatest(greatest(mild.expected, grave.expected) - now.expected, 0D) AS highest_gain",
        "grave.level > greatest(now.level, billed_severity) AS moves_up",
    )
    gains = store(gains, f"{output_path}/gains")
    store(_evaluate_predictions(gains, "present_severity"), f"{output_path}/quality")
    return gains
