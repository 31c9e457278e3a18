"""Predict a review's marketplace from the language it is written in."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.text import clean_text
from reviewprep.models.wording import WordModel, with_words
from reviewprep.operators.joins import JoinSide, join
from reviewprep.plans.steps import is_train

_SMOOTHING = 0.1


def fill_marketplace_from_language(
    reviews: DataFrame, marketplaces: JoinSide
) -> DataFrame:
    """Add ``predicted_id`` and ``filled_id`` (the marketplace id, or the prediction if it is null).

    The model is trained on the cleaned review bodies of each named marketplace in the train split.
    Unnamed marketplaces have no associated language, so they are never predicted. A body with no
    letters gets a null prediction.
    """
    body = clean_text(F.col("review_body"))
    named_marketplaces = JoinSide(
        marketplaces.frame.filter(F.col("marketplace") != ""), marketplaces.n_bytes
    )
    train_df = join(
        reviews.filter(is_train()), named_marketplaces, ["marketplace_id"], "left_semi"
    )
    n_classes = train_df.select("marketplace_id").distinct().count()
    has_words = F.col("n_words") > 0

    # Null the label of rows without words; a filter would clean and tokenize each body twice.
    label = F.when(has_words, F.col("marketplace_id"))
    examples = with_words(train_df, body, n_classes).withColumn("_marketplace", label)
    model = WordModel.fit(examples, "_marketplace", _SMOOTHING)
    if model is None:
        scored, prediction = reviews, F.lit(None)
    else:
        scored = model.with_scores(with_words(reviews, body, n_classes))
        prediction = F.when(has_words, model.best_class())
    predicted = scored.select(
        *reviews.columns, prediction.cast("long").alias("predicted_id")
    )
    return predicted.withColumn(
        "filled_id", F.coalesce("marketplace_id", "predicted_id")
    )
