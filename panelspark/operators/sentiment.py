"""Sentiment classification of financial phrases with an MLlib text pipeline.

Words and word pairs are hashed into term frequencies, weighted by inverse
document frequency, and a multinomial naive Bayes model predicts one of
negative, neutral and positive.  Naive Bayes trains in a single aggregation
pass over the corpus (no iterative optimisation), and the fitted model is a
small table of per-class term weights that scores a stream as well as a table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark import schema as S

TEST_BUCKETS = 5  # one bucket in five is held out: a 20 % test share


def held_out(id_col: str = "first_phrase_id"):
    """Content-blind test flag: a hash of the row id, independent of text and label."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(TEST_BUCKETS)) == 0


def train_classifier(train: DataFrame, text: str = "sentence", label: str = "label") -> PipelineModel:
    """Fit tokeniser, hashed word and word-pair counts, IDF and naive Bayes."""
    indexer = StringIndexer(inputCol=label, outputCol="_label_idx", stringOrderType="alphabetAsc").fit(train)
    stages = [
        indexer,
        RegexTokenizer(inputCol=text, outputCol="_words", pattern=r"[^\p{L}\p{N}%$]+", toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        HashingTF(inputCol="_words", outputCol="_tf1", numFeatures=1 << 15),
        HashingTF(inputCol="_pairs", outputCol="_tf2", numFeatures=1 << 15),
        VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_tf"),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=1),
        NaiveBayes(featuresCol="_features", labelCol="_label_idx", predictionCol="_pred_idx", smoothing=0.1, modelType="multinomial"),
        IndexToString(inputCol="_pred_idx", outputCol="predicted", labels=indexer.labels),
    ]
    return Pipeline(stages=stages).fit(train)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with a ``predicted`` label column (works on streams too)."""
    out = model.transform(df)
    return out.select(*df.columns, "predicted")


def accuracy_f1(scored: DataFrame, by: list[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Per group: n, accuracy and the unweighted mean of per-label F1 over the three labels."""
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(F.when(F.col(label) == F.col(predicted), 1.0).otherwise(0.0)).alias("accuracy")]
    for lab in S.SENTIMENT_LABELS:
        aggs += [
            F.count(F.when((F.col(label) == lab) & (F.col(predicted) == lab), 1)).alias(f"tp_{lab}"),
            F.count(F.when((F.col(label) != lab) & (F.col(predicted) == lab), 1)).alias(f"fp_{lab}"),
            F.count(F.when((F.col(label) == lab) & (F.col(predicted) != lab), 1)).alias(f"fn_{lab}"),
        ]
    stats = scored.groupBy(*by).agg(*aggs)
    f1 = [
        F.coalesce(
            F.try_divide(2 * F.col(f"tp_{lab}"), 2 * F.col(f"tp_{lab}") + F.col(f"fp_{lab}") + F.col(f"fn_{lab}")).cast("double"),
            F.lit(0.0),
        )
        for lab in S.SENTIMENT_LABELS
    ]
    return stats.select(*by, F.col("n").cast("long"), "accuracy", (sum(f1) / len(f1)).alias("f1"))


def lexicon(phrases: DataFrame, text: str = "sentence", label: str = "label") -> DataFrame:
    """How strongly each word marks each label: ``word, label, n_label, n_other, log_odds``.

    A word is an unbroken run of letters in lower case and counts once per
    sentence.  ``log_odds`` compares the odds of meeting the word in sentences
    with the label and in others, with half a sentence added to every count.
    """
    totals = phrases.agg(*[F.count_if(F.col(label) == lab).alias(lab) for lab in S.SENTIMENT_LABELS]).first()
    words = F.array_distinct(F.transform(F.regexp_extract_all(F.col(text), F.lit(r"(\p{L}+)")), F.lower))
    counts = phrases.select(label, F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col(label) == lab).alias(lab) for lab in S.SENTIMENT_LABELS]
    )
    rows = []
    for lab in S.SENTIMENT_LABELS:
        held, other = F.col(lab), F.col("_all") - F.col(lab)
        rest = sum(totals) - totals[lab]
        odds = F.log((held + 0.5) / (totals[lab] - held + 0.5)) - F.log((other + 0.5) / (rest - other + 0.5))
        rows.append(F.struct(F.lit(lab).alias("label"), held.alias("n_label"), other.alias("n_other"), odds.alias("log_odds")))
    return counts.select("word", F.inline(F.array(*rows)))
