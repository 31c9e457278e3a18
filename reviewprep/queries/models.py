"""Model training, prediction and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from reviewprep.models.helpfulness import classify_reviews, evaluate_on_validation
from reviewprep.models.marketplace import fill_marketplace_from_language
from reviewprep.models.readable import fit_interpretable_model, tune_penalty
from reviewprep.schemas import SPLIT
from reviewprep.scratch import result_path
from reviewprep.sources.lookups import Lookups
from reviewprep.sources.tables import read_reviews_and_lookups


def classify_helpfulness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit the helpfulness model on train, save it and write predictions for the other splits."""
    reviews, lookups = _read_inputs(spark, table_dir)
    return classify_reviews(reviews, lookups, result_path(spark, "helpfulness"))


def evaluate_helpfulness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare the model to a length-only baseline on validation, overall and per marketplace."""
    return evaluate_on_validation(*_read_inputs(spark, table_dir))


def helpfulness_feature_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the weights of a logistic regression of helpfulness on both flags and both lengths."""
    model, _ = fit_interpretable_model(*_read_inputs(spark, table_dir))
    return model.to_frame(spark)


def tune_helpfulness_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return logistic regression losses for five penalties; save the best model on validation."""
    reviews, lookups = _read_inputs(spark, table_dir)
    return tune_penalty(reviews, lookups, result_path(spark, "tuned-model"))


def marketplace_from_language(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict each review's marketplace from its language and use it to impute missing ids."""
    reviews, lookups = _read_inputs(spark, table_dir)
    imputed = fill_marketplace_from_language(reviews, lookups.marketplaces)
    return imputed.select(SPLIT, "_c0", "marketplace_id", "predicted_id", "filled_id")


def _read_inputs(spark: SparkSession, table_dir: str) -> tuple[DataFrame, Lookups]:
    return read_reviews_and_lookups(spark, table_dir, for_cleaning=True)
