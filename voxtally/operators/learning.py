"""Models learned from post text with Spark ML.

Features are hashed token counts of the text (so no vocabulary is
collected), plus, for sentiment, the lexicon score of the text.  Training
and prediction are distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.functions.sentiment import Lexicon, score_sentiment
from voxtally.functions.text import sentiment_tokens

HASH_FEATURES = 1 << 16


def _with_tokens(df: DataFrame, text: str) -> DataFrame:
    return df.withColumn("_vx_tokens", F.transform(
        sentiment_tokens(F.coalesce(F.col(text), F.lit(""))), F.lower))


def train_sentiment_regressor(train: DataFrame, test: DataFrame, lexicon: Lexicon,
                              text: str = "sentence", label: str = "score_a",
                              key: str = "sentence_id") -> DataFrame:
    """Fit a ridge regression of ``label`` on hashed tokens and the lexicon
    score of ``text``; return ``key, prediction`` for ``test``, clipped to
    [-1, 1]."""
    def features(df: DataFrame) -> DataFrame:
        scored = score_sentiment(_with_tokens(df, text), text, "_vx_lexicon_score", lexicon)
        return scored.withColumn("_vx_lexicon_score",
                                 F.coalesce(F.col("_vx_lexicon_score"), F.lit(0.0)))

    pipeline = Pipeline(stages=[
        HashingTF(inputCol="_vx_tokens", outputCol="_vx_tf", numFeatures=HASH_FEATURES),
        VectorAssembler(inputCols=["_vx_tf", "_vx_lexicon_score"], outputCol="_vx_features"),
        LinearRegression(featuresCol="_vx_features", labelCol=label,
                         predictionCol="_vx_prediction", regParam=0.05,
                         elasticNetParam=0.0, maxIter=50),
    ])
    model = pipeline.fit(features(train.where(F.col(label).isNotNull())))
    predicted = model.transform(features(test))
    return predicted.select(
        key, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_vx_prediction")))
        .alias("prediction"))


def train_text_classifier(train: DataFrame, test: DataFrame, text: str, label: str,
                          key: str, out: str) -> DataFrame:
    """Fit a multinomial logistic regression of ``label`` on hashed tokens of
    ``text``; return one ``key, out`` row per distinct test key."""
    indexer = StringIndexer(inputCol=label, outputCol="_vx_label", handleInvalid="skip")
    pipeline = Pipeline(stages=[
        indexer,
        HashingTF(inputCol="_vx_tokens", outputCol="_vx_features", numFeatures=HASH_FEATURES),
        LogisticRegression(featuresCol="_vx_features", labelCol="_vx_label",
                           predictionCol="_vx_prediction", family="multinomial",
                           regParam=0.001, maxIter=100),
    ])
    model = pipeline.fit(_with_tokens(train, text))
    labels = model.stages[0].labels
    to_name = IndexToString(inputCol="_vx_prediction", outputCol=out, labels=labels)
    predicted = to_name.transform(
        model.stages[2].transform(model.stages[1].transform(_with_tokens(test, text))))
    return predicted.groupBy(key).agg(F.min(out).alias(out))
