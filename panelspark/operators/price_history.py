"""Factors made from a stock's own price history: momentum, volatility and market beta.

Dates are numbered in order, and every window is a range of these numbers.  A month in
which a stock has no row keeps its number, so earlier months never move into a window,
and no window reaches past its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

YEAR = 12
BETA_MONTHS = 36
MOST_KNOWN = 0.75  # share of a window's months that must have a return


def price_history(panel: DataFrame, date: str, key: str, change_pct: str) -> DataFrame:
    """Per row of ``panel``: ``momentum``, ``volatility`` and ``beta`` of its stock.

    ``momentum`` compounds the returns of the 11 months before the row's; ``volatility`` is
    the sample deviation over 12 months and ``beta`` the slope on the plain mean return of
    all stocks over 36 months, the row's own month included.  Each is NULL if three months
    in four of a full window (9 for momentum) aren't known, ``beta`` also if the market never moved.

    ``panel`` holds one row for each date and stock, so a stock's rows are as many as the dates at most.
    """
    rows = panel.select(date, key, (F.col(change_pct) / 100).alias("_r"))
    market = rows.groupBy(date).agg(F.avg("_r").alias("_m"))
    # One row for each date: this single-partition window never holds more than the calendar.
    dates = market.withColumn("_t", F.row_number().over(Window.orderBy(date)))
    rows = rows.join(dates, date).withColumn("_m", F.when(F.col("_r").isNotNull(), F.col("_m")))

    def over(months: int, last: int = 0):
        return Window.partitionBy(key).orderBy("_t").rangeBetween(1 - months, last)

    def if_known(months: int, last: int, value: Column) -> Column:
        return F.when(F.count("_r").over(over(months, last)) >= int(MOST_KNOWN * months), value)

    growth = F.aggregate(F.collect_list(1 + F.col("_r")).over(over(YEAR, -1)), F.lit(1.0), lambda acc, x: acc * x) - 1
    beta_window = over(BETA_MONTHS)
    moved = F.min("_m").over(beta_window) < F.max("_m").over(beta_window)
    return rows.select(
        date,
        key,
        if_known(YEAR, -1, growth).alias("momentum"),
        if_known(YEAR, 0, F.stddev_samp("_r").over(over(YEAR))).alias("volatility"),
        if_known(BETA_MONTHS, 0, F.when(moved, F.regr_slope("_r", "_m").over(beta_window))).alias("beta"),
    )
