"""Prepare and score streaming reviews using statistics and a model fitted on the train split.

Fitted artifacts are saved before the stream starts and reloaded on restart instead of being refit,
so rows are processed consistently across restarts even if the training data has changed.
"""

from pyspark.sql import DataFrame

from reviewprep.models.logistic import LogisticModel
from reviewprep.models.readable import fit_interpretable_model
from reviewprep.plans.frozen import apply_train_statistics, fit_train_statistics
from reviewprep.plans.preparation import select_features
from reviewprep.plans.steps import clean_reviews, is_train
from reviewprep.schemas import SPLIT
from reviewprep.sources.lookups import Lookups
from reviewprep.storage import Storage, escape_glob_path, write_with_success_marker
from reviewprep.streaming.jobs import StreamJob, create_append_job


def prepare_arrivals(
    arrivals: DataFrame, history: DataFrame, lookups: Lookups, folder: str
) -> StreamJob:
    """Append features for incoming non-train rows, using statistics fitted on ``history``."""
    statistics_path = f"{folder}/statistics"
    if not Storage(history.sparkSession, folder).is_marked(statistics_path):
        write_with_success_marker(
            fit_train_statistics(clean_reviews(history), lookups), statistics_path
        )
    return create_append_job(
        select_features(_prepare_stream(arrivals, lookups, statistics_path)), folder
    )


def score_review_stream(
    arrivals: DataFrame, history: DataFrame, lookups: Lookups, folder: str
) -> StreamJob:
    """Append the predicted ``probability`` that each incoming non-train review is helpful.

    The probability is null unless the train split of ``history`` contains both classes.
    """
    spark = history.sparkSession
    statistics_path = f"{folder}/statistics"
    model_path = f"{folder}/model"
    if not Storage(spark, folder).is_marked(model_path):
        model, statistics = fit_interpretable_model(history, lookups)
        write_with_success_marker(statistics, statistics_path)
        model.save(spark, model_path)
    probability = (
        LogisticModel.load(spark, model_path).probability().alias("probability")
    )
    prepared_df = _prepare_stream(arrivals, lookups, statistics_path)
    return create_append_job(
        prepared_df.select(SPLIT, "_c0", "product_id", probability), folder
    )


def _prepare_stream(
    arrivals: DataFrame, lookups: Lookups, statistics_path: str
) -> DataFrame:
    statistics = arrivals.sparkSession.read.parquet(escape_glob_path(statistics_path))
    return apply_train_statistics(
        clean_reviews(arrivals.filter(~is_train())), lookups, statistics
    )
