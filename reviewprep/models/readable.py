"""An interpretable helpfulness model: two flags, two length features and an intercept."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.models.logistic import LogisticModel, TrainingSet
from reviewprep.plans.frozen import apply_train_statistics, fit_train_statistics
from reviewprep.plans.preparation import stage_review_metrics, prepare_numbers
from reviewprep.plans.steps import is_train
from reviewprep.schemas import FLAG_COLUMNS, LABEL, SPLIT, TRAIN, VALIDATION
from reviewprep.scratch import checkpoint
from reviewprep.sources.lookups import Lookups

INTERPRETABLE_FEATURES = (*FLAG_COLUMNS, "review_headline_length", "review_body_length")

_TRIALS_SCHEMA = pa.schema(
    {
        "penalty_exponent": pa.int32(),
        "train_loss": pa.float64(),
        "validation_loss": pa.float64(),
        "chosen": pa.bool_(),
    }
)


def fit_interpretable_model(
    reviews: DataFrame, lookups: Lookups, penalty: float = 0.001
) -> tuple[LogisticModel, DataFrame]:
    """Fit on the labelled training rows and return the model and its feature statistics."""
    metrics = stage_review_metrics(reviews.filter(is_train()), keep=[LABEL])
    statistics = checkpoint(fit_train_statistics(metrics, lookups))
    training_set = TrainingSet(
        apply_train_statistics(metrics, lookups, statistics),
        INTERPRETABLE_FEATURES,
        LABEL,
    )
    return training_set.fit(penalty), statistics


def tune_penalty(
    reviews: DataFrame,
    lookups: Lookups,
    model_path: str,
    exponents: Sequence[int] = (-4, -3, -2, -1, 0),
) -> DataFrame:
    """Grid search penalties of ``10 ** exponent`` and save the model with lowest validation loss.

    Returns each trial's mean log loss on both splits and a ``chosen`` flag; ties go to the higher
    penalty. No model is selected without validation labels, and none is fitted unless the training
    split contains both classes.
    """
    spark = reviews.sparkSession
    features_df = prepare_numbers(
        reviews.filter(F.col(SPLIT).isin(TRAIN, VALIDATION)), lookups, [LABEL]
    )
    training_set = TrainingSet(
        features_df.filter(is_train()), INTERPRETABLE_FEATURES, LABEL
    )
    # Fit concurrently: the fits are independent and each leaves the cluster idle between iterations.
    inherit_job_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(exponents)) as pool:
        futures = [
            pool.submit(inherit_job_context(training_set.fit), 10.0**exponent)
            for exponent in exponents
        ]
    models = {
        e: future.result()
        for e, future in zip(exponents, futures)
        if future.result().weights
    }
    if not models:
        return spark.createDataFrame(_TRIALS_SCHEMA.empty_table())

    mean_losses = F.array(*[F.avg(model.log_loss(LABEL)) for model in models.values()])
    losses = dict(
        features_df.filter(F.col(LABEL).isNotNull())
        .groupBy(SPLIT)
        .agg(mean_losses)
        .collect()
    )
    best_exponent = None
    if VALIDATION in losses:
        validation_losses = dict(zip(models, losses[VALIDATION]))
        best_exponent = min(
            models, key=lambda exponent: (validation_losses[exponent], -exponent)
        )
        models[best_exponent].save(spark, model_path)
    trials = [
        list(models),
        losses[TRAIN],
        losses.get(VALIDATION, [None] * len(models)),
        [exponent == best_exponent for exponent in models],
    ]
    return spark.createDataFrame(pa.table(trials, schema=_TRIALS_SCHEMA))
