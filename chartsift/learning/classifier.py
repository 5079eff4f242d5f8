"""The classifier shared by all supervised models in this package, and its evaluation metrics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    try_divide,
    unwrap_udt,
)

from chartsift.operators.ranking import with_running_total
from chartsift.runtime import checkpoint

_NUM_FEATURES = 2**16


def token(name: str, *values: Column | str) -> Column:
    """Build a categorical feature token by joining ``name`` and the values with ``=``."""
    return concat_ws(
        "=",
        lit(name),
        *[(col(v) if isinstance(v, str) else v).cast("string") for v in values],
    )


def threshold_features(
    name: str, value_expr: str, thresholds: tuple[int, ...]
) -> Column:
    """Encode a number as one token per threshold it reaches, so nearby values share most of their features."""
    return expr(
        f"transform(filter(array{thresholds}, step -> {value_expr} >= step), step -> '{name}>=' || step)"
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(df)


@dataclass(frozen=True)
class TokenClassifier:
    """Logistic regression on string tokens. Feature hashing keeps the model size independent of the vocabulary."""

    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls, examples: DataFrame, penalty: float = 1.0, max_iter: int = 30
    ) -> TokenClassifier:
        """Fit a model that predicts the boolean ``label`` from ``tokens``, with an optional sample ``weight``.

        Duplicate examples are aggregated after hashing, so token text is never shuffled or stored.
        One example of weight 0.5 per label is added as a prior, so a site with no examples,
        or with only one class, still gets a usable model.
        """
        weight = col("weight") if "weight" in examples.columns else lit(1)
        observed = examples.select(
            "tokens", col("label").cast("double"), weight.cast("double").alias("weight")
        )
        prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
            "array()", "double(id)", "double(0.5)"
        )
        hashed = _hash_features(observed.union(prior))
        train_df = checkpoint(
            hashed.groupBy("features", "label").agg(F.sum("weight").alias("weight"))
        )
        total_weight = train_df.agg(F.sum("weight")).first()[0]
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=penalty / total_weight,
            standardization=False,
            maxIter=max_iter,
            tol=1e-4,
        )
        return cls(estimator.fit(train_df))

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> TokenClassifier:
        return cls(LogisticRegressionModel.load(path))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability for each row's ``tokens`` as ``output_col``."""
        return score_with_classifiers(df, {output_col: self})


def score_with_classifiers(
    df: DataFrame, classifiers: Mapping[str, TokenClassifier]
) -> DataFrame:
    """Like ``TokenClassifier.score``, but for several classifiers, hashing the tokens only once."""
    scored = _hash_features(df)
    for name, classifier in classifiers.items():
        model = classifier.model
        output_params = {
            model.probabilityCol: name,
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        scored = model.transform(scored, output_params)
    return scored.withColumns(
        {name: unwrap_udt(name)["values"][1] for name in classifiers}
    ).drop("features")


def area_under_curve(
    scored: DataFrame, score_col: str, label_col: str, group_col: str
) -> DataFrame:
    """Compute ``rows``, ``positives`` and exact ``auc`` per group. Ties count half; AUC is null for a single class."""
    counts_by_score = scored.groupBy(group_col, score_col).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).cast("double").alias("negatives"),
    )
    return (
        with_running_total(counts_by_score, "negatives", score_col, "beaten", group_col)
        .withColumn("wins", expr("positives * (beaten - negatives / 2)"))
        .groupBy(group_col)
        .agg(
            F.sum(col("positives") + col("negatives")).cast("long").alias("rows"),
            F.sum("positives").alias("positives"),
            try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias(
                "auc"
            ),
        )
    )


def f1_score(score_col: str, label_col: str) -> Column:
    """Return an aggregate expression for F1 over labelled rows, treating scores of 0.5 or more as positive."""
    predicted = col(score_col) >= 0.5
    actual = col(label_col)
    numerator = 2 * count_if(predicted & actual)
    return try_divide(numerator, numerator + count_if(predicted != actual))
