"""Forecast-sorted portfolios: deciles, long-short returns, wealth, drawdown, indicators.

Deciles follow ranks: with ``n`` forecasts on a date, ``rank = 1 +`` the
number of smaller forecasts (ties share a rank) and
``decile = floor(10 (rank - 1) / n) + 1``.  Since ``rank - 1 >= c`` exactly
when the forecast exceeds the value at sorted position ``c - 1``, a row's
decile is one plus the number of the nine thresholds
``v[ceil((d - 1) n / 10) - 1]`` (``d = 2..10``) its forecast exceeds.  The
thresholds are exact order statistics per date, found without gathering a
date in one task.  Rows are then labelled by comparing against the thresholds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.quantiles import order_statistics

PERIODS_PER_YEAR = 12
TRADING_COST = 0.001  # of the weight traded


def decile_thresholds(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Per group: the thresholds ``t2..t10`` of the forecast deciles."""
    targets = {f"t{d}": (value, (d - 1) / 10, f"floor(({d - 1} * {{n}} + 9) / 10) - 1") for d in range(2, 11)}
    return order_statistics(df, by, targets, accuracy=1000).select(*by, *targets)


def assign_deciles(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Add ``decile`` (1..10) to rows with a non-NULL ``value``; other rows are dropped."""
    rows = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    th = decile_thresholds(rows, by, value)
    j = rows.join(th, list(by))
    decile = F.lit(1)
    for d in range(2, 11):
        decile = decile + F.when(F.col(value) > F.col(f"t{d}"), 1).otherwise(0)
    return j.select(*rows.columns, decile.cast("int").alias("decile"))


def decile_returns(pairs: DataFrame, by: Sequence[str], p: str = "p", y: str = "y") -> DataFrame:
    """Per group and decile: pairs in it and the plain mean of their non-NULL truths."""
    dec = assign_deciles(pairs, by, p)
    return dec.groupBy(*by, "decile").agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("ret"))


def long_short(pairs: DataFrame, by: Sequence[str], p: str = "p", y: str = "y") -> DataFrame:
    """Top-decile minus bottom-decile mean truth per group; NULL if either side has none."""
    rets = decile_returns(pairs, by, p, y)
    legs = rets.groupBy(*by).agg(
        F.max(F.when(F.col("decile") == 10, F.col("ret"))).alias("_top"),
        F.max(F.when(F.col("decile") == 1, F.col("ret"))).alias("_bottom"),
    )
    groups = pairs.select(*by).distinct()
    return groups.join(legs, list(by), "left").select(*by, (F.col("_top") - F.col("_bottom")).alias("long_short"))


def _product(c):
    return F.aggregate(c, F.lit(1.0), lambda acc, x: acc * x)


def wealth_series(returns: DataFrame, by: Sequence[str], date: str, r: str = "long_short") -> DataFrame:
    """Compounded wealth through each date with a non-NULL return: ``by..., date, wealth, cumulative``.

    The window runs per portfolio over its dates, whose number is bounded by
    the calendar, so the running product is taken exactly over the list of
    earlier returns.
    """
    rows = returns.where(F.col(r).isNotNull())
    w = Window.partitionBy(*by).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wealth = _product(F.collect_list(1 + F.col(r)).over(w))
    return rows.select(*by, date, wealth.alias("wealth"), (wealth - 1).alias("cumulative"))


def drawdown_series(returns: DataFrame, by: Sequence[str], date: str, r: str = "long_short") -> DataFrame:
    """Drawdown from the running peak of wealth (the peak starts at 1)."""
    wealth = wealth_series(returns, by, date, r)
    w = Window.partitionBy(*by).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.greatest(F.lit(1.0), F.max("wealth").over(w))
    return wealth.select(*by, date, (F.col("wealth") / peak - 1).alias("drawdown"))


def indicators(returns: DataFrame, by: Sequence[str], date: str, r: str = "long_short") -> DataFrame:
    """Cumulative return, annual volatility, Sharpe, max drawdown, Sortino and Omega per portfolio.

    Monthly periods (12 a year) and a zero risk-free rate.  Zero denominators
    or fewer than two periods give NULL.
    """
    rows = returns.where(F.col(r).isNotNull())
    x = F.col(r)
    sd = F.stddev_samp(x)
    root12 = math.sqrt(PERIODS_PER_YEAR)
    enough = F.count(x) >= 2
    down = F.sqrt(F.avg(F.pow(F.least(x, F.lit(0.0)), 2)))
    stats = rows.groupBy(*by).agg(
        F.count(x).cast("long").alias("n_periods"),
        (_product(F.collect_list(1 + x)) - 1).alias("_cum"),
        F.when(enough, sd * root12).alias("volatility_ann"),
        F.when(enough & (sd > 0), F.avg(x) / sd * root12).alias("sharpe"),
        F.when(enough & (down > 0), F.avg(x) / down * root12).alias("sortino"),
        F.when(enough, F.try_divide(F.sum(F.greatest(x, F.lit(0.0))), F.sum(F.greatest(-x, F.lit(0.0))))).alias("omega"),
    )
    dd = drawdown_series(returns, by, date, r).groupBy(*by).agg(F.min("drawdown").alias("max_drawdown"))
    return stats.join(dd, list(by), "left").select(
        *by,
        "n_periods",
        F.when(F.col("n_periods") >= 2, F.col("_cum")).alias("cumulative_return"),
        "volatility_ann",
        "sharpe",
        F.when(F.col("n_periods") >= 2, F.col("max_drawdown")).alias("max_drawdown"),
        "sortino",
        "omega",
    )


def decile_turnover(pairs: DataFrame, run: str, date: str, key: str, p: str = "p") -> DataFrame:
    """Per run and date after its first: the share of the top and bottom deciles that is new.

    ``turnover = 1 - |members now and at the previous date| / |members now|``
    for decile 10 (top) and decile 1 (bottom), where the previous date is the
    run's preceding date with forecasts.  Dates are numbered per run with a
    window over that run's distinct dates (bounded by the calendar); members
    are matched to the previous date with an equi-join on run, decile, code
    and date number.
    """
    dec = assign_deciles(pairs, [run, date], p).where(F.col("decile").isin(1, 10)).select(run, date, key, "decile")
    dates = pairs.where(F.col(p).isNotNull() & ~F.isnan(p)).select(run, date).distinct()
    dates = dates.withColumn("_idx", F.row_number().over(Window.partitionBy(run).orderBy(date)))
    members = dec.join(dates, [run, date])
    previous = members.select(run, key, "decile", (F.col("_idx") + 1).alias("_idx"), F.lit(1).alias("_stayed"))
    matched = members.join(previous, [run, key, "decile", "_idx"], "left")
    legs = matched.groupBy(run, date, "decile").agg(
        F.count(F.lit(1)).alias("_members"), F.count("_stayed").alias("_kept")
    )
    wide = legs.groupBy(run, date).agg(
        *[
            F.max(F.when(F.col("decile") == d, 1 - F.col("_kept") / F.col("_members"))).alias(name)
            for d, name in ((10, "top_turnover"), (1, "bottom_turnover"))
        ]
    )
    later = dates.where(F.col("_idx") > 1).select(run, date)
    return later.join(wide, [run, date], "left")


def long_short_weights(forecasts: DataFrame, date: str, key: str, p: str) -> DataFrame:
    """Holdings of the long-short portfolio: ``date, key, weight``, without stocks that aren't held.

    The stocks of the top decile share a weight of 1, those of the bottom decile one of -1.
    """
    dec = assign_deciles(forecasts, [date], p).where(F.col("decile").isin(1, 10)).select(date, key, "decile")
    sizes = dec.groupBy(date, "decile").agg(F.count("*").alias("_k"))
    side = F.when(F.col("decile") == 10, 1.0).otherwise(-1.0)
    return dec.join(sizes, [date, "decile"]).select(date, key, (side / F.col("_k")).alias("weight"))


def net_returns(dates: DataFrame, holdings: DataFrame, returns: DataFrame, date: str, key: str, r: str) -> DataFrame:
    """Per date of ``dates``: ``gross``, ``turnover``, ``net`` and ``wealth`` of a long-short portfolio.

    ``gross`` is the mean known return of the stocks held long minus that of those held
    short, NULL if either has none.  ``turnover`` sums how far every stock's weight moved
    since the date before; before the first date nothing is held.  ``wealth`` compounds
    the known ``net`` returns so far.
    """
    held = holdings.join(returns, [date, key], "left")
    long_side, short_side = F.when(F.col("weight") > 0, F.col(r)), F.when(F.col("weight") < 0, F.col(r))
    gross = held.groupBy(date).agg((F.avg(long_side) - F.avg(short_side)).alias("gross"))
    # Every holding counts for its own date and, negated, for the next: the sums are the trades, sold-out stocks included.
    # The windows run over one row for each date.
    in_order = Window.orderBy(date)
    calendar = dates.select(date, F.lead(date).over(in_order).alias("_next"))
    weights = holdings.join(calendar, date)
    moves = weights.select(date, key, "weight").union(weights.where("_next is not null").select("_next", key, -F.col("weight")))
    traded = moves.groupBy(date, key).agg(F.sum("weight").alias("_w")).groupBy(date).agg(F.sum(F.abs("_w")).alias("turnover"))
    net = dates.join(gross, date, "left").join(traded, date, "left").select(date, "gross", F.coalesce("turnover", F.lit(0.0)).alias("turnover"))
    net = net.withColumn("net", F.col("gross") - TRADING_COST * F.col("turnover"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return net.withColumn("wealth", _product(F.collect_list(1 + F.col("net")).over(so_far)))
