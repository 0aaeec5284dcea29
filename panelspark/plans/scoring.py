"""Forecast scoring jobs: pooled, per date, weighted, by year, per model and horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators import scores
from panelspark.operators.splits import split_years
from panelspark.plans.common import clean_panel, first_year, matched_forecasts, pairs
from panelspark.sources import store, tables


def msfe_pooled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demeaned MSFE of each run over all its pairs, with no date grouping."""
    return scores.pooled_scores(pairs(spark, source_dir), "y", "p", ["run_id"]).select("run_id", "msfe")


def r2cs_pooled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-sectional R squared of each run over all its pairs."""
    return scores.pooled_scores(pairs(spark, source_dir), "y", "p", ["run_id"]).select("run_id", "r2cs")


def biascs_pooled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bias slope (truth on forecast) of each run over all its pairs."""
    return scores.pooled_scores(pairs(spark, source_dir), "y", "p", ["run_id"]).select("run_id", "biascs")


def scores_per_date_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and date: pair count and the three scores."""
    return scores.scores_per_date(pairs(spark, source_dir), "y", "p", S.DATE, ["run_id"])


def scores_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: each score's plain mean over dates; an undefined date makes it NULL."""
    return scores.scores_by_date(pairs(spark, source_dir), "y", "p", S.DATE, ["run_id"])


def scores_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market-value-weighted per-date scores, averaged over each run's dates."""
    out = scores.scores_by_date(pairs(spark, source_dir), "y", "p", S.DATE, ["run_id"], weight="weight")
    return out.select("run_id", *scores.METRICS)


def evaluate(spark: SparkSession, source_dir: str, metric: str = "msfe") -> DataFrame:
    """One score by name (default msfe), per date then averaged, per run."""
    return scores.evaluate(pairs(spark, source_dir), "y", "p", date=S.DATE, metric=metric, by=["run_id"])


def evaluate_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """All three pooled scores per run, with the pair count."""
    return scores.pooled_scores(pairs(spark, source_dir), "y", "p", ["run_id"])


def scores_missing_skip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-date mean scores that drop incomplete pairs and skip undefined dates."""
    return scores.scores_by_date(pairs(spark, source_dir), "y", "p", S.DATE, ["run_id"], missing="skip")


def scores_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and calendar year: mean of each defined per-date score, complete pairs only."""
    per_date = scores.scores_per_date(pairs(spark, source_dir), "y", "p", S.DATE, ["run_id"], missing="skip")
    return per_date.groupBy("run_id", F.year(S.DATE).alias("year")).agg(
        F.count(F.lit(1)).alias("n_dates"), *[F.avg(m).alias(m) for m in scores.METRICS]
    )


def _scoreboard(pair_df: DataFrame, runs: DataFrame) -> DataFrame:
    by_date = scores.scores_by_date(pair_df, "y", "p", S.DATE, ["run_id"], missing="skip")
    pooled = scores.pooled_scores(pair_df, "y", "p", ["run_id"], missing="skip")
    n_dates = (
        pair_df.where(F.col("y").isNotNull() & F.col("p").isNotNull())
        .groupBy("run_id")
        .agg(F.countDistinct(S.DATE).alias("n_dates"))
    )
    board = (
        runs.select("run_id", "model", "horizon", "test_start_year")
        .join(by_date.select("run_id", *[F.col(m).alias(f"{m}_date_mean") for m in scores.METRICS]), "run_id", "left")
        .join(pooled.select("run_id", "n_pairs", *[F.col(m).alias(f"{m}_pooled") for m in scores.METRICS]), "run_id", "left")
        .join(n_dates, "run_id", "left")
    )
    return board.select(
        "run_id",
        "model",
        "horizon",
        "test_start_year",
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        F.coalesce("n_dates", F.lit(0)).cast("long").alias("n_dates"),
        *[f"{m}_date_mean" for m in scores.METRICS],
        *[f"{m}_pooled" for m in scores.METRICS],
    )


def model_scoreboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every run scored on its test years, by-date mean and pooled; stored as a table."""
    board = _scoreboard(pairs(spark, source_dir), tables.read_runs(spark, source_dir))
    root = store.job_root(spark, source_dir, "model_scoreboard")
    store.save_result(board, "scoreboard", root)
    return store.load_result(spark, "scoreboard", root)


def horizon_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model and horizon: pairs of all its runs pooled per date, then mean over defined dates."""
    per_date = scores.scores_per_date(pairs(spark, source_dir), "y", "p", S.DATE, ["model", "horizon"], missing="skip")
    return per_date.groupBy("model", "horizon").agg(
        F.count(F.lit(1)).alias("n_dates"), *[F.avg(m).alias(m) for m in scores.METRICS]
    )


def monthly_supplier_panel(lineitem: DataFrame) -> DataFrame:
    """Stand-in panel from line items: month x supplier, revenue truth and volume forecast."""
    return lineitem.groupBy(
        F.trunc(F.col("l_shipdate").cast("date"), "month").alias(S.DATE), F.col("l_suppkey").alias(S.INSTRUMENT)
    ).agg(
        (F.sum(F.col("l_extendedprice").cast("decimal(18,2)")).cast("double") / 1000).alias("y"),
        (2 * F.sum("l_quantity")).alias("p"),
    )


def entry_monthly_supplier_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well does volume explain supplier revenue, month by month and pooled."""
    panel = monthly_supplier_panel(tables.read_table(spark, source_dir, "lineitem"))
    by_date = scores.scores_by_date(panel, "y", "p", S.DATE)
    pooled = scores.pooled_scores(panel, "y", "p")
    return by_date.select(F.lit("date_mean").alias("scope"), F.col("n_dates").alias("n"), *scores.METRICS).unionByName(
        pooled.select(F.lit("pooled").alias("scope"), F.col("n_pairs").alias("n"), *scores.METRICS)
    )


def forecast_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and test-year panel date: share of clean panel rows with a clean forecast."""
    panel = store.written(clean_panel(spark, source_dir, [*S.TARGETS, S.MARKET_VALUE]))
    per_date = panel.groupBy(S.DATE).agg(F.count(F.lit(1)).alias("panel_rows"))
    tested = split_years(tables.read_runs(spark, source_dir), first_year(panel)).where("split = 'test'")
    run_dates = per_date.withColumn("year", F.year(S.DATE)).join(tested, "year").select(S.DATE, "panel_rows", "run_id")
    matched = matched_forecasts(spark, source_dir, panel)
    fc = (
        matched.where(F.col("reason").isNull())
        .groupBy("run_id", S.DATE)
        .agg(F.count(F.lit(1)).alias("forecast_rows"), F.count(F.when(F.col("y_pred").isNull(), 1)).alias("null_forecasts"))
    )
    out = run_dates.join(fc, ["run_id", S.DATE], "left")
    return out.select(
        F.col("run_id").cast("long"),
        S.DATE,
        F.col("panel_rows").cast("long"),
        F.coalesce("forecast_rows", F.lit(0)).cast("long").alias("forecast_rows"),
        F.coalesce("null_forecasts", F.lit(0)).cast("long").alias("null_forecasts"),
        (F.coalesce("forecast_rows", F.lit(0)) / F.col("panel_rows")).alias("coverage"),
    )


def forecast_ensemble(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consensus forecast per horizon, date and stock over all runs, with the runs' disagreement.

    Scores ignore what a run adds to all its forecasts of a date, so each run's
    mean of the date is taken off first.  Runs without a forecast of the stock
    don't count.
    """
    made = store.written(pairs(spark, source_dir).where(F.col("p").isNotNull()).select("run_id", "horizon", *S.KEY, "p"))
    means = made.groupBy("run_id", S.DATE).agg(F.avg("p").alias("_mean"))
    centred = made.join(means, ["run_id", S.DATE]).withColumn("_d", F.col("p") - F.col("_mean"))
    return centred.groupBy("horizon", *S.KEY).agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("_d").alias("y_pred"), (F.max("_d") - F.min("_d")).alias("spread")
    )


def model_difference_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every two runs of a horizon, whether one really forecasts better or the difference may be chance."""
    months = {label: int(label.rstrip("M")) for label in S.HORIZONS}
    return scores.difference_tests(pairs(spark, source_dir), "run_id", "horizon", months, S.DATE, S.INSTRUMENT, "y", "p")
