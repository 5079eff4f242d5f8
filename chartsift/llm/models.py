"""Classifiers trained with Spark ML on a bounded sample and evaluated as plain SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    lit,
    pmod,
    size,
    transform,
)

from chartsift.llm.frames import with_computed_columns, numbers
from chartsift.operators.shaping import with_columns_no_inline


@dataclass(frozen=True)
class LinearScore:
    """An intercept plus the mean weight of a row's hashed terms."""

    intercept: float = 0.0
    weights: Sequence[float] = ()

    def of_slots(self) -> Column:
        if not self.weights:
            return lit(self.intercept)
        weights = numbers(self.weights)
        total = aggregate("slots", lit(0.0), lambda acc, bucket: acc + weights[bucket])
        return total / F.expr("greatest(size(slots), 1)") + self.intercept


@dataclass(frozen=True)
class HashedClassifier:
    """Logistic regression on the relative frequencies of hashed terms.

    A class with no training examples has no score and gets probability 0. With no examples at all,
    the probabilities are uniform.
    """

    classes: tuple[str, ...]
    scores: dict[str, LinearScore]
    slots: int

    @classmethod
    def fit(
        cls, train_df: DataFrame, classes: Sequence[str], slots: int, penalty: float
    ) -> HashedClassifier:
        """Fit the classifier to rows with a ``label`` from ``classes`` and an integer array of ``terms``."""
        labels = sorted(
            label for (label,) in train_df.select("label").distinct().collect()
        )
        if len(labels) < 2:
            return cls(
                tuple(classes), dict.fromkeys(labels or classes, LinearScore()), slots
            )
        indexed_df = train_df.select(
            (array_position(lit(labels), col("label")) - 1).alias("label"), "terms"
        )
        counts_df = HashingTF(
            inputCol="terms", outputCol="counts", numFeatures=slots
        ).transform(indexed_df)
        features_df = Normalizer(
            inputCol="counts", outputCol="features", p=1.0
        ).transform(counts_df)
        estimator = LogisticRegression(
            family="multinomial", regParam=penalty, standardization=False, maxIter=40
        )
        model = estimator.fit(features_df)
        # Softmax depends only on score differences, so the first class is the reference and needs no weights.
        weights = model.coefficientMatrix.toArray()
        intercepts = model.interceptVector.toArray()
        relative_params = zip(
            labels[1:],
            (intercepts[1:] - intercepts[0]).tolist(),
            (weights[1:] - weights[0]).round(3).tolist(),
        )
        scores = {labels[0]: LinearScore()} | {
            name: LinearScore(intercept, coefs)
            for name, intercept, coefs in relative_params
        }
        return cls(tuple(classes), scores, slots)

    def with_posteriors(self, df: DataFrame, terms: Column) -> DataFrame:
        """Add ``posteriors`` (one probability per class) and ``n_terms``."""
        df = with_columns_no_inline(
            df, slots=transform(terms, lambda term: pmod(F.hash(term), lit(self.slots)))
        )
        unseen_class_score = LinearScore(float("-inf"))
        scores = array(
            *[
                self.scores.get(name, unseen_class_score).of_slots()
                for name in self.classes
            ]
        )
        df = with_columns_no_inline(
            df, scores=scores, n_terms=size("slots").cast("long")
        )
        df = with_computed_columns(
            df, odds="transform(scores, score -> exp(score - array_max(scores)))"
        )
        df = with_computed_columns(
            df,
            posteriors="transform(odds, own -> own / aggregate(odds, 0D, (a, b) -> a + b))",
        )
        return df.drop("slots", "scores", "odds")


def _subtree_to_sql(lines: Iterator[str], features: str) -> str:
    """Convert the subtree starting at the next line of a tree's debug string to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{line.removeprefix('Predict: ')}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _subtree_to_sql(lines, features)
    next(lines)
    return f"IF({features}[{feature_index}] <= {threshold}D, {left_sql}, {_subtree_to_sql(lines, features)})"


def fit_boosted_trees(
    train_df: DataFrame, features: str, trees: int, depth: int
) -> str:
    """Fit gradient-boosted trees to a boolean ``label`` and an array of ``features``.

    Return SQL that computes the margin from the array expression ``features``, or a literal 0 if
    the training set is empty.
    """
    if train_df.isEmpty():
        return "0D"
    features_df = train_df.select(
        col("label").cast("double"), array_to_vector("features").alias("features")
    )
    model = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=3, seed=0
    ).fit(features_df)
    tree_exprs = [
        _subtree_to_sql(iter(tree.toDebugString.splitlines()[1:]), features)
        for tree in model.trees
    ]
    return " + ".join(
        f"{weight}D * {expr}" for weight, expr in zip(model.treeWeights, tree_exprs)
    )
