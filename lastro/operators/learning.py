"""Small models trained with Spark ML and applied as plain column expressions.

Each model has only a few parameters per feature. They are stored as a table that analysts can read, and scoring
requires neither ML vectors nor UDFs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    lit,
    rint,
    stddev_pop,
    struct,
    zeroifnull,
)

from lastro.session import create_small_dataframe

_INTERCEPT = "(intercept)"
# Number of probability bins used to approximate ROC AUC.
_QUALITY_BINS = 10_000
_MAX_ITERATIONS = 50

logger = logging.getLogger(__name__)


def _warn_if_not_converged(model_name: str, iterations: int) -> None:
    if iterations >= _MAX_ITERATIONS:
        logger.warning(
            "The %s was stopped after %d iterations and may not have converged",
            model_name,
            iterations,
        )


def _finite_or_null(name: str) -> Column:
    return expr(f"IF(abs(double({name})) < double('inf'), double({name}), NULL)")


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression model. Null, NaN and infinite feature values are imputed with the training mean."""

    intercept: float
    weights: Mapping[str, float]
    means: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit the model to a 0/1 label. Falls back to a smoothed base rate unless both classes are present."""
        num_rows, positives, *means = df.agg(
            count("*"),
            count_if(col(label_col) == 1),
            *(avg(_finite_or_null(name)) for name in features),
        ).first()
        base_odds = (positives + 1) / (num_rows - positives + 1)
        fill_values = {name: mean or 0.0 for name, mean in zip(features, means)}
        baseline = cls(math.log(base_odds), dict.fromkeys(features, 0.0), fill_values)
        if positives in (0, num_rows):
            return baseline
        train_df = df.select(
            array_to_vector(array(*baseline._centred())).alias("features"), label_col
        )
        # An L2 penalty of 1 / n is a unit normal prior on the standardised weights; its effect shrinks as data grows.
        fitted = LogisticRegression(
            labelCol=label_col, regParam=1 / num_rows, tol=1e-5, maxIter=_MAX_ITERATIONS
        ).fit(train_df)
        _warn_if_not_converged("logistic regression", fitted.summary.totalIterations)
        return cls(
            fitted.intercept,
            dict(zip(features, map(float, fitted.coefficients))),
            fill_values,
        )

    def _centred(self) -> list[Column]:
        return [
            zeroifnull(_finite_or_null(name) - self.means[name])
            for name in self.weights
        ]

    def probability(self) -> Column:
        """Return the probability of label 1, computed from the feature columns. The result is never null."""
        terms = (
            value * weight
            for value, weight in zip(self._centred(), self.weights.values())
        )
        # Round to six decimals; further digits only reflect task completion order during training.
        return rint(1e6 / (1 + exp(-sum(terms, lit(self.intercept))))) / 1e6

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per feature plus one for the intercept."""
        rows = [
            dict(feature=name, mean=self.means[name], weight=weight)
            for name, weight in self.weights.items()
        ]
        return create_small_dataframe(
            spark, [*rows, dict(feature=_INTERCEPT, mean=0.0, weight=self.intercept)]
        ).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> LogisticModel:
        """Load a model serialized by `to_table`."""
        rows = {row.feature: row for row in table.collect()}
        intercept = rows.pop(_INTERCEPT).weight
        return cls(
            intercept,
            {name: rows[name].weight for name in rows},
            {name: rows[name].mean for name in rows},
        )


def evaluate_classifier(
    scored_df: DataFrame, probability_col: str, label_col: str
) -> dict[str, float]:
    """Return the row count, positive rate, mean probability and ROC AUC. Undefined metrics are NaN."""
    bins = (
        scored_df.groupBy(floor(col(probability_col) * _QUALITY_BINS))
        .agg(
            count_if(col(label_col) == 1),
            count_if(col(label_col) == 0),
            F.sum(probability_col),
        )
        .collect()
    )
    positives = negatives = concordant_pairs = probability_sum = 0.0
    for _, bin_positives, bin_negatives, bin_sum in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        probability_sum = probability_sum + bin_sum
    num_rows = positives + negatives
    return {
        "row_count": num_rows,
        "positive_share": positives / num_rows if num_rows else math.nan,
        "mean_probability": probability_sum / num_rows if num_rows else math.nan,
        "roc_auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else math.nan
        ),
    }


@dataclass(frozen=True)
class ScaledKMeansModel:
    """K-means model on features standardised to mean 0 and variance 1. `centres` are in standardised units."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], num_clusters: int
    ) -> ScaledKMeansModel:
        """Fit up to `num_clusters` clusters, ordered by the first feature. Features must have no missing values."""
        num_rows, means, stddevs = df.agg(
            count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
        ).first()
        baseline = cls(
            features,
            [mean or 0.0 for mean in means],
            [stddev or 1.0 for stddev in stddevs],
            [[0.0] * len(features)],
        )
        if num_rows == 0:
            return baseline
        train_df = df.select(
            array_to_vector(array(*baseline._scaled())).alias("features")
        )
        fitted = KMeans(k=num_clusters, seed=1, tol=0.01, maxIter=_MAX_ITERATIONS).fit(
            train_df
        )
        _warn_if_not_converged("clustering", fitted.summary.numIter)
        return cls(
            features,
            baseline.means,
            baseline.deviations,
            sorted(c.tolist() for c in fitted.clusterCenters()),
        )

    def _scaled(self) -> list[Column]:
        return [
            (col(name) - mean) / stddev
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]

    def nearest(self) -> Column:
        """Return the index of the nearest cluster centre, computed from the feature columns."""
        scaled = self._scaled()
        distances = (
            sum((value - coord) ** 2 for value, coord in zip(scaled, centre))
            for centre in self.centres
        )
        candidates = (
            struct(distance, lit(index).alias("number"))
            for index, distance in enumerate(distances)
        )
        return array_min(array(*candidates))["number"].cast("long")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per feature, with its scaling parameters and cluster centre coordinates."""
        params = zip(self.features, self.means, self.deviations, zip(*self.centres))
        rows = [
            dict(feature=name, mean=mean, deviation=stddev, centres=coords)
            for name, mean, stddev, coords in params
        ]
        return create_small_dataframe(spark, rows).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> ScaledKMeansModel:
        """Load a model serialized by `to_table`."""
        features, means, stddevs, centres = zip(*table.collect())
        return cls(features, means, stddevs, list(zip(*centres)))
