"""Check that the SQL versions of the classifiers match the fitted Spark ML models."""

import pytest
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql.functions import col

from chartsift.llm.models import HashedClassifier, fit_boosted_trees


def capture_training_predictions(monkeypatch, estimator):
    """Patch `estimator.fit` and return a list that collects each fitted model's predictions on its training data."""
    original_fit, predictions = estimator.fit, []

    def fit_and_capture(self, train_df):
        predictions.extend(
            (model := original_fit(self, train_df)).transform(train_df).collect()
        )
        return model

    monkeypatch.setattr(estimator, "fit", fit_and_capture)
    return predictions


def test_hashed_classifier_matches_logistic_regression_probabilities(
    spark, monkeypatch
):
    predictions = capture_training_predictions(monkeypatch, LogisticRegression)
    terms_expr = (
        "transform(sequence(0, id % 5), k -> hash(id % 3 * k, id % 4)) AS terms"
    )
    train_df = spark.range(0, 90, 1, 1).selectExpr(
        "string(id % 3) AS label", terms_expr
    )
    scored_df = HashedClassifier.fit(train_df, "012", 32, penalty=0.01).with_posteriors(
        train_df, col("terms")
    )
    for row, prediction in zip(scored_df.collect(), predictions, strict=True):
        assert row.posteriors == pytest.approx(
            prediction.probability.toArray(), abs=1e-3
        )


def test_boosted_trees_sql_matches_gbt_margin(spark, monkeypatch):
    predictions = capture_training_predictions(monkeypatch, GBTClassifier)
    train_df = spark.range(0, 90, 1, 1).selectExpr(
        "id % 7 > id % 4 AS label", "array(id % 7 / 3, id % 4) AS features"
    )
    margins = train_df.selectExpr(
        fit_boosted_trees(train_df, "features", trees=3, depth=2)
    ).collect()
    assert [margin for (margin,) in margins] == pytest.approx(
        [row.rawPrediction[1] for row in predictions]
    )
