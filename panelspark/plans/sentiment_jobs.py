"""Sentiment jobs over the labelled phrase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import ingest, sentiment
from panelspark.sources import tables
from panelspark.sources.store import written


def _split_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = ingest.clean_phrases(ingest.parse_phrases(tables.read_phrases(spark, source_dir)))
    return written(clean.withColumn("split", F.when(sentiment.held_out(), F.lit("test")).otherwise(F.lit("train"))))


def _scored(spark: SparkSession, source_dir: str) -> DataFrame:
    data = _split_phrases(spark, source_dir)
    model = sentiment.train_classifier(data.where(F.col("split") == "train"))
    return sentiment.predict(model, data)


def sentiment_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on clean phrases outside the held-out fifth; accuracy and macro F1 on train and test."""
    return sentiment.accuracy_f1(_scored(spark, source_dir), ["split"])


def sentiment_by_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test accuracy of the classifier by annotator agreement level."""
    test = _scored(spark, source_dir).where(F.col("split") == "test")
    return test.groupBy("agreement").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.when(F.col("label") == F.col("predicted"), 1.0).otherwise(0.0)).alias("accuracy"),
    )


def sentiment_lexicon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log odds of every word of the clean phrases for each sentiment label."""
    return sentiment.lexicon(written(ingest.clean_phrases(ingest.parse_phrases(tables.read_phrases(spark, source_dir)))))
