"""A sentiment model for texts that the word lists can't judge.

Texts with more matches on one list than on the other teach a naive Bayes model which
words keep company with good and bad moods.  The model judges each text by all of its
tokens, so it also has an opinion where no list word occurs.  Every text counts the
same, however long it is.

Training is one pass that adds up token counts within each task, into tables of
a fixed size, so it takes any number of texts.  The trained model is stored, and
judging reads it from there.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.operators.scoring import polarity_counts
from forumtone.sources.lexicon import Lexicon

# Slots that tokens are hashed into; two tokens seldom share one.
TOKEN_SLOTS = 1 << 18

# Added to each slot's share of texts; small, since a token is only a part of a text.
SMOOTHING = 0.01


def with_balance(texts: DataFrame, lexicon: Lexicon, out: str) -> DataFrame:
    """Add the positive minus the negative list matches among ``tokens``."""
    return polarity_counts(texts, lexicon).withColumn(out, F.col("pos_score") - F.col("neg_score")).drop("pos_score", "neg_score")


def train_sentiment(texts: DataFrame, path: str, balance: str = "known") -> None:
    """Learn from the ``tokens`` of all texts whose ``balance`` isn't 0 and store the model at ``path``.

    Raises ValueError unless there are texts of both kinds.
    """
    taught = texts.where(F.col(balance) != 0).select("tokens", (F.col(balance) > 0).cast("double").alias("label"))
    if taught.select("label").distinct().count() < 2:
        raise ValueError("learning takes both positive and negative texts")
    stages = [HashingTF(numFeatures=TOKEN_SLOTS, inputCol="tokens", outputCol="counts"),
              Normalizer(p=1.0, inputCol="counts", outputCol="shares"),
              NaiveBayes(featuresCol="shares", smoothing=SMOOTHING, probabilityCol="chances")]
    Pipeline(stages=stages).fit(taught).save(path)


def judge_sentiment(texts: DataFrame, path: str) -> DataFrame:
    """Add ``positive_chance`` by the model stored at ``path``; a text without tokens gets the share of positive texts."""
    judged = PipelineModel.load(path).transform(texts)
    return judged.select(*texts.columns, vector_to_array("chances")[1].alias("positive_chance"))


def ranking_quality(judged: DataFrame, balance: str) -> DataFrame:
    """How often a text with a ``balance`` above 0 has a higher chance than one with a balance below 0.

    One row: positive and negative texts, and the share of all their pairs that are in the right order, where equal
    chances count half; NULL if there are no pairs.
    """
    told = judged.where(F.col(balance) != 0).select((F.col(balance) > 0).cast("double").alias("label"), "positive_chance")
    sizes = told.agg(F.count_if(F.col("label") == 1).alias("positive"), F.count_if(F.col("label") == 0).alias("negative")).first()
    # the area under the curve of all thresholds is this share
    area = BinaryClassificationEvaluator(rawPredictionCol="positive_chance", numBins=0)
    quality = area.evaluate(told) if sizes.positive and sizes.negative else None
    return judged.sparkSession.createDataFrame([(*sizes, quality)], "positive BIGINT, negative BIGINT, quality DOUBLE")
