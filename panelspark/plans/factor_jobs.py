"""Factor research jobs: how each factor lines up with the next month's return, and factors from price history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators.gaps import fill_by_median
from panelspark.operators.premia import attribution, mean_premia, premia_by_date, prepared, slopes_by_date
from panelspark.operators.price_history import price_history
from panelspark.operators.quantiles import number
from panelspark.plans.common import clean_panel, pairs
from panelspark.sources import store


def information_coefficients(panel: DataFrame, factors, target: str = S.DEFAULT_TARGET) -> DataFrame:
    """Per date and factor: pairs with both values and their Pearson correlation.

    The correlation is a partial aggregate, so a date holding many rows is
    combined in every task before the shuffle.  Dates where either side does
    not vary give NULL.
    """
    y, rows = F.col(target), []
    aggs = []
    for i, f in enumerate(factors):
        x = F.when(y.isNotNull(), number(f))
        paired = F.when(x.isNotNull(), y)
        varies = (F.var_pop(x) > 0) & (F.var_pop(paired) > 0)
        aggs += [F.count(x).alias(f"n{i}"), F.when(varies, F.corr(x, paired)).alias(f"ic{i}")]
        rows.append(F.struct(F.lit(f).alias("factor"), F.col(f"n{i}").alias("n"), F.col(f"ic{i}").alias("ic")))
    return panel.groupBy(S.DATE).agg(*aggs).select(S.DATE, F.inline(F.array(*rows))).where(F.col("n") > 0)


def factor_ic_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clean-panel date and factor: the information coefficient with the next one-month return."""
    return information_coefficients(clean_panel(spark, source_dir), S.FACTORS).select(S.DATE, "factor", "n", "ic")


def factor_premia(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each factor earns when all act together, averaged over monthly regressions, to tell which factors pay.

    The slopes of each date are stored as the table ``slopes``.
    """
    panel = clean_panel(spark, source_dir, [S.DEFAULT_TARGET, *S.FACTORS])
    root = store.job_root(spark, source_dir, "factor_premia")
    store.save_result(premia_by_date(panel, S.DATE, S.FACTORS, S.DEFAULT_TARGET), "slopes", root)
    return mean_premia(store.load_result(spark, "slopes", root), S.FACTORS)


def price_history_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Momentum, volatility and market beta of every clean panel row, as further factors for return models."""
    return price_history(clean_panel(spark, source_dir, ["price_change_pct"]), S.DATE, S.INSTRUMENT, "price_change_pct")


def factor_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill missing factors by the median of the stock's industry on the date, so that models can forecast every stock."""
    panel = store.written(clean_panel(spark, source_dir).drop(S.LOADED_AT))
    return fill_by_median(panel, S.FACTORS, [[S.DATE, S.INDUSTRY], [S.DATE]])


def return_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explain each run's long-short return by the factors that its picks lean on."""
    panel = store.written(clean_panel(spark, source_dir, [*S.TARGETS, *S.FACTORS]))
    forecasts = store.written(pairs(spark, source_dir).select("run_id", "horizon", *S.KEY, "p"))
    parts = []
    for horizon, target in S.HORIZONS.items():
        own = forecasts.where(F.col("horizon") == horizon).drop("horizon")
        if own.isEmpty():
            continue
        rows = panel.select(*S.KEY, F.col(target).alias("_y"), *S.FACTORS)
        z = store.written(prepared(rows, S.DATE, S.FACTORS, "_y", [S.INSTRUMENT]))
        slopes = slopes_by_date(z, S.DATE, S.FACTORS, "_y")
        parts.append(attribution(own, z, slopes, "run_id", S.DATE, S.INSTRUMENT, S.FACTORS, "_y"))
    if not parts:
        return spark.createDataFrame([], "run_id bigint, datetime date, source string, exposure double, contribution double")
    return reduce(DataFrame.unionByName, parts)
