"""Backtest jobs: forecast-decile portfolios of every run and their performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators import portfolio
from panelspark.operators.min_variance import minimum_variance
from panelspark.plans.common import clean_panel, pairs
from panelspark.plans.model_jobs import rolling_retrain
from panelspark.sources import store


def _pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts with their returns, joined once: the deciles' limits, members and returns all read them."""
    return store.written(pairs(spark, source_dir).select("run_id", S.DATE, "p", "y"))


def quantile_portfolio_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, date and forecast decile: pairs and equal-weighted realised return."""
    return portfolio.decile_returns(_pairs(spark, source_dir), ["run_id", S.DATE])


def long_short_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and date: top minus bottom decile return."""
    return portfolio.long_short(_pairs(spark, source_dir), ["run_id", S.DATE])


def _long_short(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long-short series, stored because several indicators read it: one row per run and date."""
    return store.written(long_short_returns(spark, source_dir))


def cumulative_return_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: compounded long-short wealth through each date."""
    return portfolio.wealth_series(_long_short(spark, source_dir), ["run_id"], S.DATE)


def drawdown_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and date: drawdown of long-short wealth from its running peak."""
    return portfolio.drawdown_series(_long_short(spark, source_dir), ["run_id"], S.DATE)


def backtest_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: the six backtest indicators of its long-short series."""
    return portfolio.indicators(_long_short(spark, source_dir), ["run_id"], S.DATE)


def decile_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and date: the share of the top and bottom forecast deciles new since its previous date."""
    p = pairs(spark, source_dir).persist()
    out = store.materialised(portfolio.decile_turnover(p, "run_id", S.DATE, S.INSTRUMENT))
    p.unpersist()
    return out


def walk_forward_strategy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade the long-short deciles of refitted forecasts and report monthly returns net of trading costs.

    Stores the forecasts, the holdings with their weights, and the indicators of the net
    returns as the tables ``forecasts``, ``holdings`` and ``indicators``.
    """
    root = store.job_root(spark, source_dir, "walk_forward_strategy")
    store.save_result(rolling_retrain(spark, source_dir), "forecasts", root)
    forecasts = store.load_result(spark, "forecasts", root)
    store.save_result(portfolio.long_short_weights(forecasts, S.DATE, S.INSTRUMENT, "y_pred"), "holdings", root)
    holdings = store.load_result(spark, "holdings", root)
    returns = clean_panel(spark, source_dir, [S.DEFAULT_TARGET]).select(*S.KEY, S.DEFAULT_TARGET)
    series = store.written(portfolio.net_returns(forecasts.select(S.DATE).distinct(), holdings, returns, S.DATE, S.INSTRUMENT, S.DEFAULT_TARGET))
    named = series.withColumn("portfolio", F.lit("net of costs"))
    store.save_result(portfolio.indicators(named, ["portfolio"], S.DATE, "net"), "indicators", root)
    return series


def minimum_variance_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month the long-only portfolio of all stocks with the least risk, as a defensive alternative.

    Stores the weights, what they earned in the next month, and the six indicators of these
    returns as the tables ``weights``, ``returns`` and ``indicators``.
    """
    root = store.job_root(spark, source_dir, "minimum_variance_weights")
    panel = store.written(clean_panel(spark, source_dir, ["price_change_pct", S.DEFAULT_TARGET]))
    store.save_result(minimum_variance(panel, S.DATE, S.INSTRUMENT, "price_change_pct"), "weights", root)
    weights = store.load_result(spark, "weights", root)
    earned = F.when(F.count(S.DEFAULT_TARGET) > 0, F.sum(F.col("weight") * F.coalesce(S.DEFAULT_TARGET, F.lit(0.0))))
    store.save_result(weights.join(panel, S.KEY).groupBy(S.DATE).agg(earned.alias("ret")), "returns", root)
    returns = store.load_result(spark, "returns", root).withColumn("portfolio", F.lit("minimum variance"))
    store.save_result(portfolio.indicators(returns, ["portfolio"], S.DATE, "ret"), "indicators", root)
    return weights
