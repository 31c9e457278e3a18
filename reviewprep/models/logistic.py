"""Logistic regression on a few numeric columns, stored as a human-readable table of weights."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.functions.names import named
from reviewprep.scratch import checkpoint_with_aggregate
from reviewprep.storage import escape_glob_path, write_with_success_marker

INTERCEPT = "intercept"

_WEIGHTS_SCHEMA = pa.schema({"term": pa.string(), "weight": pa.float64()})


def _feature_or_zero(name: str) -> Column:
    return F.coalesce(named(name).cast("double"), F.lit(0.0))


@dataclass(frozen=True)
class LogisticModel:
    """The intercept and per-feature weights; empty if the model could not be fitted.

    Scoring is a plain column expression, so it works the same on batch and streaming DataFrames.
    Null features are treated as 0.
    """

    weights: Mapping[str, float]

    def log_odds(self) -> Column:
        terms = (
            _feature_or_zero(name) * w
            for name, w in self.weights.items()
            if name != INTERCEPT
        )
        return sum(terms, F.lit(self.weights.get(INTERCEPT)).cast("double"))

    def probability(self) -> Column:
        """Return the probability of the positive class, or null for an empty model."""
        return 1 / (1 + F.exp(-self.log_odds()))

    def log_loss(self, label: str) -> Column:
        """Return the per-row log loss (natural log), avoiding overflow for extreme log-odds."""
        neg_margin = F.when(named(label), -1).when(~named(label), 1) * self.log_odds()
        return (neg_margin + F.abs(neg_margin)) / 2 + F.log1p(F.exp(-F.abs(neg_margin)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` with its ``weight``."""
        columns = [list(self.weights), list(self.weights.values())]
        return spark.createDataFrame(pa.table(columns, schema=_WEIGHTS_SCHEMA))

    def save(self, spark: SparkSession, path: str) -> None:
        write_with_success_marker(self.to_frame(spark).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        weights_df = spark.read.schema("term string, weight double").parquet(
            escape_glob_path(path)
        )
        return cls(dict(weights_df.collect()))


class TrainingSet:
    """Labelled rows, aggregated once into distinct examples weighted by count for repeated fits."""

    def __init__(self, df: DataFrame, features: Sequence[str], label: str):
        self._features = list(features)
        examples = (
            df.filter(named(label).isNotNull())
            .groupBy(
                named(label).alias("_label"),
                *[_feature_or_zero(n).alias(n) for n in features]
            )
            .agg(F.count("*").alias("_weight"))
        )
        has_both_labels = F.bool_or("_label") & ~F.bool_and("_label")
        self._examples, self._has_both_labels = checkpoint_with_aggregate(
            examples, has_both_labels
        )

    def fit(self, penalty: float, tolerance: float = 1e-8) -> LogisticModel:
        """Minimise the mean log loss plus ``penalty / 2`` times the sum of squared weights.

        Features are not standardised and the intercept is not penalised. Returns an empty model
        unless both classes are present.
        """
        if not self._has_both_labels:
            return LogisticModel({})
        train_df = self._examples.select(
            array_to_vector(F.array(*map(named, self._features))).alias("features"),
            F.col("_label").cast("double").alias("label"),
            "_weight",
        )
        model = LogisticRegression(
            regParam=penalty,
            standardization=False,
            weightCol="_weight",
            tol=tolerance,
            maxIter=500,
        ).fit(train_df)
        weights = dict(zip(self._features, model.coefficients.toArray().tolist()))
        return LogisticModel({INTERCEPT: model.intercept, **weights})
