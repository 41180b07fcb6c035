"""Score and filter documents by quality using a subword classifier on their text alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from meterline.llm.subword_classifier import SubwordClassifier, Training, fit_classifier

GOOD_LABEL = 1
MIN_SCORE = 0.5


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, training: Training = Training()
) -> SubwordClassifier:
    """Train a classifier on `labels.quality` (1 for high quality, 0 for low quality); see `fit_classifier`."""
    return fit_classifier(
        docs, labels.select("doc_id", col("quality").alias("label")), training
    )


def score_quality(
    docs: DataFrame, model: SubwordClassifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return `doc_id`, a quality `score` from 0 to 1 and `predicted` (1 if `score >= min_score`) for each row.

    Null and empty texts are scored from the model's bias alone. A model trained on one label always predicts that
    label, and one trained on none scores 0.5. Identical texts get identical scores. Other columns are ignored.
    """
    scored = docs.select("doc_id", _score(docs, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: SubwordClassifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the full rows that `score_quality` predicts to be high quality, without a shuffle."""
    return docs.filter(_score(docs, model) >= min_score)


def _score(docs: DataFrame, model: SubwordClassifier) -> Column:
    if GOOD_LABEL not in model.classes:
        return lit(0.0 if model.classes else 0.5)
    return model.predict(docs.sparkSession, col("text"))["probabilities"][
        model.classes.index(GOOD_LABEL)
    ]
