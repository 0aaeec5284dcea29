"""Credit risk jobs over granted loans: scorecard features and default probabilities."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import scorecard
from panelspark.sources import store
from panelspark.sources.tables import read_table

NUMBERS = ["age", "employment_years", "annual_income", "amount", "term_months", "open_accounts", "credit_used", "late_payments", "inquiries"]
TEXTS = ["employment", "education", "housing", "purpose"]
FEATURES = [*NUMBERS, *TEXTS]
SCORECARD_END = "2020-01-01"
FIT_END, CALIBRATION_END = "2019-01-01", "2020-01-01"
LEAST_SHARE = 0.001  # rarer bins say nothing about a borrower; so a feature has at most 1,000 that do
BANDS = 10


def _bins(known: DataFrame) -> dict[str, Column]:
    return scorecard.rank_bins(known, NUMBERS) | {c: scorecard.text_bin(c) for c in TEXTS}


def _scorecard_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """The applications that the scorecard is built on: those before 2020 whose outcome is known."""
    known = read_table(spark, source_dir, "loan_applications").where((F.col("applied_on") < SCORECARD_END) & F.col("defaulted").isNotNull())
    return store.written(known.select("defaulted", *FEATURES))


def credit_scorecard_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bins of every applicant feature with their weight of evidence, to select and code scorecard features."""
    known = _scorecard_base(spark, source_dir)
    return scorecard.evidence(known, _bins(known), "defaulted")


def applicant_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each feature of a quarter's applicants has moved from those the scorecard was built on, to know when to rebuild it."""
    base = _scorecard_base(spark, source_dir)
    new = read_table(spark, source_dir, "loan_applications").where(F.col("applied_on") >= SCORECARD_END)
    new = new.select(F.trunc("applied_on", "quarter").alias("quarter"), *FEATURES)
    return scorecard.stability(base, new, _bins(base), "quarter").select("feature", "quarter", "n", "psi")


def _coded(bins: dict[str, Column], evidence: DataFrame, n: int) -> list[Column]:
    """Each feature as the weight of evidence of its bin; 0 for bins that are rare, new or one-sided."""
    usual = evidence.where((F.col("n") >= LEAST_SHARE * n) & F.col("woe").isNotNull()).select("feature", "bin", "woe").collect()
    coded = []
    for feature, own in bins.items():
        pairs = [(F.lit(r["bin"]), F.lit(r["woe"])) for r in usual if r["feature"] == feature]
        weight = F.create_map(*chain(*pairs))[own] if pairs else F.lit(None).cast("double")
        coded.append(F.coalesce(weight, F.lit(0.0)).alias(feature))
    return coded


def _logistic(rows: DataFrame, features: list[str], penalty: float) -> Column:
    """Log odds of ``defaulted`` by logistic regression, as an expression of the features."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    x = VectorAssembler(inputCols=features, outputCol="_x").transform(rows.withColumn("_label", F.col("defaulted").cast("double")))
    model = LogisticRegression(featuresCol="_x", labelCol="_label", regParam=penalty).fit(x)
    return sum((F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, features, strict=True)), F.lit(float(model.intercept)))


def credit_default_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default probability of every loan applied for from 2020 on: application_id, applied_on, probability.

    A scorecard: each feature becomes the weight of evidence of its bin, and a logistic
    regression weighs the features.  Both learn from applications before 2019; those of
    2019 then calibrate the log odds, so the probabilities match a later year's default rate.
    Two stored tables tell how good the scores are where the outcome is known: ``reliability``
    compares predicted and observed defaults in ten bands of equal size, and ``ranking`` holds
    the area under the ROC curve.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    loans = read_table(spark, source_dir, "loan_applications").select("application_id", "applied_on", "defaulted", *FEATURES)
    known = F.col("defaulted").isNotNull()
    fit = store.written(loans.where(known & (F.col("applied_on") < FIT_END)))
    bins = _bins(fit)
    coded = _coded(bins, scorecard.evidence(fit, bins, "defaulted"), fit.count())
    loans = store.written(loans.select("application_id", "applied_on", "defaulted", *coded))
    odds = _logistic(loans.where(known & (F.col("applied_on") < FIT_END)), FEATURES, 0.001)
    scored = loans.where(F.col("applied_on") >= FIT_END).select("application_id", "applied_on", "defaulted", odds.alias("odds"))
    calibrated = _logistic(scored.where(known & (F.col("applied_on") < CALIBRATION_END)), ["odds"], 0.0)
    scored = store.written(
        scored.where(F.col("applied_on") >= CALIBRATION_END).select("application_id", "applied_on", "defaulted", (1 / (1 + F.exp(-calibrated))).alias("probability"))
    )

    root = store.job_root(spark, source_dir, "credit_default_scoring")
    tested = scored.where(known)
    band = scorecard.rank_bins(tested, ["probability"])["probability"].cast("int").alias("band")
    outcome = F.col("defaulted").cast("double")
    by_band = tested.groupBy(band).agg(F.count("*").alias("n"), F.avg("probability").alias("predicted"), F.avg(outcome).alias("observed"))
    store.save_result(by_band, "reliability", root)
    ranking = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="_label").evaluate(tested.withColumn("_label", outcome))
    store.save_result(spark.createDataFrame([(ranking,)], "auc double"), "ranking", root)
    return scored.select("application_id", "applied_on", "probability")
