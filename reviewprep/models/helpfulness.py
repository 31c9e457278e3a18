"""Predict whether a review is helpful from its text and prepared features."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.models.logistic import LogisticModel, TrainingSet
from reviewprep.models.readable import INTERPRETABLE_FEATURES
from reviewprep.models.wording import WordModel, with_words
from reviewprep.operators.ranking import area_under_roc
from reviewprep.plans import steps
from reviewprep.plans.preparation import prepare
from reviewprep.schemas import LABEL, SPLIT, TRAIN, VALIDATION
from reviewprep.scratch import stage
from reviewprep.sources.lookups import Lookups
from reviewprep.sources.tables import overwrite_table

_WORD_FEATURES = ("evidence", "evidence_per_word")
_SIZE_FEATURES = ("log_words", "log_body_chars")
_LABEL_VALUES = [False, True]

_SMOOTHING = 5.0
_PENALTY = 1e-5
_TOLERANCE = 1e-4


def _text() -> Column:
    return F.concat_ws(" ", "review_headline", "review_body")


@dataclass(frozen=True)
class HelpfulnessClassifier:
    """A stacked model: logistic regression over a Naive Bayes text score and the other features.

    Only the regression is iterative, over a few numeric features, so fitting reads each text once.
    """

    wording: WordModel | None
    blend: LogisticModel

    @classmethod
    def fit(cls, prepared: DataFrame) -> "HelpfulnessClassifier":
        """Fit on the labelled training rows of a prepared table."""
        labelled = prepared.filter(steps.is_train() & F.col(LABEL).isNotNull())
        # Train each model on a separate half to avoid leaking labels into the blend. Hashing the
        # text keeps duplicates in the same half.
        in_word_split = F.xxhash64(_text()) < 0
        tokenized = with_words(labelled.filter(in_word_split), _text())
        word_model = WordModel.fit(tokenized, LABEL, _SMOOTHING)
        features = [*INTERPRETABLE_FEATURES, *_SIZE_FEATURES]
        if word_model is not None and word_model.classes == _LABEL_VALUES:
            labelled = labelled.filter(~in_word_split)
            features += _WORD_FEATURES
        else:
            word_model = None
        training_set = TrainingSet(
            _with_features(labelled, word_model), features, LABEL
        )
        return cls(word_model, training_set.fit(_PENALTY, _TOLERANCE))

    def score(self, prepared: DataFrame) -> DataFrame:
        """Add ``probability`` and ``predicted``. An empty model gives a probability of 0.5."""
        probability = F.coalesce(self.blend.probability(), F.lit(0.5)).alias(
            "probability"
        )
        scored = _with_features(prepared, self.wording).select(
            *prepared.columns, probability
        )
        return scored.withColumn("predicted", F.col("probability") >= 0.5)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save both models to ``folder``, overwriting any existing model."""
        if self.wording is not None:
            self.wording.bayes.write().overwrite().save(f"{folder}/wording")
        self.blend.save(spark, f"{folder}/blend")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "HelpfulnessClassifier":
        blend = LogisticModel.load(spark, f"{folder}/blend")
        if "evidence" not in blend.weights:
            return cls(None, blend)
        return cls(
            WordModel(_LABEL_VALUES, NaiveBayesModel.load(f"{folder}/wording")), blend
        )


def _with_features(prepared: DataFrame, word_model: WordModel | None) -> DataFrame:
    df = with_words(prepared, _text()).withColumns(
        {
            "log_words": F.log1p("n_words"),
            "log_body_chars": F.log1p(F.length("review_body")),
        }
    )
    if word_model is None:
        return df
    log_odds = F.col("scores")[1] - F.col("scores")[0]
    return word_model.with_scores(df).withColumns(
        {"evidence": log_odds, "evidence_per_word": log_odds / (F.col("n_words") + 1)}
    )


def classify_reviews(reviews: DataFrame, lookups: Lookups, folder: str) -> DataFrame:
    """Fit on train; write the ``model`` and the other splits' ``predictions`` to ``folder``."""
    prepared = _prepare_once(reviews, lookups)
    classifier = HelpfulnessClassifier.fit(prepared)
    classifier.save(reviews.sparkSession, f"{folder}/model")
    predictions = classifier.score(prepared.filter(~steps.is_train())).select(
        SPLIT, "_c0", "product_id", LABEL, "body_chars", "probability", "predicted"
    )
    return overwrite_table(predictions, f"{folder}/predictions", partition_by=[SPLIT])


def evaluate_on_validation(reviews: DataFrame, lookups: Lookups) -> DataFrame:
    """Fit on train and return metrics for the validation split; see ``evaluate_predictions``."""
    prepared = _prepare_once(
        reviews.filter(F.col(SPLIT).isin(TRAIN, VALIDATION)), lookups
    )
    classifier = HelpfulnessClassifier.fit(prepared)
    return evaluate_predictions(
        classifier.score(prepared.filter(F.col(SPLIT) == VALIDATION))
    )


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Compute counts, accuracy and exact ROC AUC over the labelled rows.

    Returns one row per marketplace, plus an overall row with a null ``marketplace_id``.
    ``length_auc`` uses body length alone as the score, as a baseline for ``model_auc``.
    """
    helpful = F.col(LABEL)
    predicted = F.col("predicted")
    labelled = scored.filter(helpful.isNotNull()).select(
        "marketplace_id", LABEL, "predicted", "probability", "body_chars"
    )
    df = stage(labelled, "scores").withColumn(
        "marketplace_id", F.explode(F.array("marketplace_id", F.lit(None)))
    )
    counts = df.groupBy("marketplace_id").agg(
        F.count("*").alias("n_reviews"),
        F.count_if(helpful).alias("n_helpful"),
        F.count_if(predicted & helpful).alias("true_positives"),
        F.count_if(predicted & ~helpful).alias("false_positives"),
        F.avg((predicted == helpful).cast("int")).alias("accuracy"),
    )
    scores = df.unpivot(
        ["marketplace_id", LABEL], ["probability", "body_chars"], "by", "score"
    )
    aucs = (
        area_under_roc(scores, "score", LABEL, ["marketplace_id", "by"])
        .groupBy(F.col("marketplace_id").alias("group"))
        .agg(
            F.max(F.when(F.col("by") == "probability", F.col("auc"))).alias(
                "model_auc"
            ),
            F.max(F.when(F.col("by") == "body_chars", F.col("auc"))).alias(
                "length_auc"
            ),
        )
    )
    return counts.join(aucs, F.col("marketplace_id").eqNullSafe(F.col("group"))).drop(
        "group"
    )


def _prepare_once(reviews: DataFrame, lookups: Lookups) -> DataFrame:
    return prepare(reviews, lookups, keep=[LABEL, "body_chars"], read_once=True)
