"""Bag-of-words naive Bayes, fitted in a single pass. Feature hashing bounds the model size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.names import named
from reviewprep.operators.sketches import merge_bucket
from reviewprep.scratch import checkpoint

_WORD_BUCKETS = 1 << 16

# The model has one weight per class and bucket and is sent to every task, so cap it at 64 MiB.
_MAX_WEIGHTS = 1 << 23


def with_words(df: DataFrame, text: Column, n_classes: int = 2) -> DataFrame:
    """Add ``words``, a binary vector of hashed tokens, and ``n_words``, the token count.

    Tokens are lower-cased runs of letters. With very many classes, fewer hash buckets are used to
    bound the model size.
    """
    n_buckets = max(1, min(_WORD_BUCKETS, _MAX_WEIGHTS // max(n_classes, 1)))
    tokenizer = RegexTokenizer(
        inputCol="_text", outputCol="_tokens", pattern=r"\p{L}+", gaps=False
    )
    hashing_tf = HashingTF(inputCol="_tokens", outputCol="words", numFeatures=n_buckets)
    tokenized_df = tokenizer.transform(
        df.withColumn("_text", F.coalesce(text, F.lit("")))
    )
    hashed_df = hashing_tf.setBinary(True).transform(tokenized_df)
    return hashed_df.withColumn("n_words", F.array_size("_tokens")).drop(
        "_text", "_tokens"
    )


@dataclass(frozen=True)
class WordModel:
    """A naive Bayes text classifier with word likelihoods for each of ``classes``."""

    classes: Sequence
    bayes: NaiveBayesModel

    @classmethod
    def fit(cls, df: DataFrame, label: str, smoothing: float) -> "WordModel | None":
        """Fit on the ``words`` of the labelled rows. Return None if there are no such rows."""
        # Weighted means are sufficient statistics for naive Bayes.
        summaries = checkpoint(
            df.select(named(label).alias("class"), "words", merge_bucket())
            .groupBy("class", "_lane")
            .agg(
                Summarizer.mean(F.col("words")).alias("words"),
                F.count("*").alias("weight"),
            )
        ).filter(F.col("class").isNotNull())
        classes = summaries.agg(F.sort_array(F.collect_set("class"))).first()[0]
        if not classes:
            return None
        estimator = NaiveBayes(
            smoothing=smoothing,
            featuresCol="words",
            weightCol="weight",
            rawPredictionCol="_log_likelihoods",
            probabilityCol="",
            predictionCol="",
        )
        class_index = F.array_position(F.lit(classes), F.col("class")) - 1
        return cls(classes, estimator.fit(summaries.withColumn("label", class_index)))

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add ``scores``: the log likelihood of the row's ``words`` for each class, in order."""
        scored_df = self.bayes.transform(df).withColumnRenamed(
            "_log_likelihoods", "scores"
        )
        return scored_df.withColumn("scores", vector_to_array(F.col("scores")))

    def best_class(self) -> Column:
        """Return the class with the highest value in ``scores``; ties go to the lowest class."""
        position = F.array_position("scores", F.array_max("scores")).cast("int")
        return F.element_at(F.lit(list(self.classes)), position)
