"""Minimum-variance portfolios of all stocks, one per date, from shrunken covariances.

Half of each covariance between two stocks is dropped, which leaves a risk matrix
``C = (diag(v) + E E') / 2``: ``E`` holds a stock's scaled deviations in the months of the window
and ``v`` its variance.  No matrix between stocks is ever built, because the long-only weights
follow from one number per month.  With ``u`` the portfolio's own monthly deviations and a
level ``a``, stock ``i`` weighs ``max(0, a - e_i u) / v_i``.  Newton's method finds ``u`` and ``a``
by maximising the concave dual function

    ``a - |u|^2 / 2 - sum_i max(0, a - e_i u)^2 / (2 v_i)``

for all dates together: each step is one pass over the stocks, whose sums Spark adds up per
date.  The driver holds these sums, a fixed number for each date of the calendar.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.sources.store import written

MONTHS = 36
LEAST_MONTHS = 27
STOCKS = 100  # whose windows a task holds at once
TOLERANCE = 1e-16  # how far the dual function may lie below its maximum, as a share of it
MOST_PASSES = 500


def deviations(panel: DataFrame, date: str, key: str, change_pct: str) -> DataFrame:
    """Stocks that take part on each date: ``date, key, _v, _e``.

    ``_e`` has one entry per month of the 36 that end with the date, the latest first: the return
    less the stock's mean, over ``sqrt(k - 1)`` for ``k`` known returns, and 0 where none is known.
    A stock takes part if at least 27 returns are known and not all are equal.  A stock's rows are
    as many as the dates at most, so each stock's history is one row on the way.
    """
    rows = panel.select(date, key, F.coalesce(F.col(change_pct) / 100, F.lit(float("nan"))).alias("_r"))
    # One row for each date: this single-partition window never holds more than the calendar.
    dates = panel.select(date).distinct().withColumn("_t", F.row_number().over(Window.orderBy(date)))
    history = F.collect_list(F.struct("_t", date, "_r")).alias("_rows")
    stocks = rows.join(F.broadcast(dates), date).groupBy(key).agg(history)
    stocks = stocks.select(key, F.col("_rows._t").alias("_t"), F.col(f"_rows.{date}"), F.col("_rows._r").alias("_r"))
    kinds = {c: panel.schema[c].dataType.simpleString() for c in (date, key)}
    return stocks.mapInArrow(_windows, f"`{date}` {kinds[date]}, `{key}` {kinds[key]}, _v double, _e array<double>")


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``deviations`` from whole histories, a few stocks at a time."""
    for batch in batches:
        key, _, date, _ = batch.schema.names
        for first in range(0, batch.num_rows, STOCKS):
            keys, months, days, returns = batch.slice(first, STOCKS).columns
            stock = np.repeat(np.arange(len(keys)), months.value_lengths().to_numpy())
            t = months.flatten().to_numpy()
            start = t.min()
            by_month = np.full((len(keys), t.max() - start + MONTHS), np.nan)
            cells = stock, t - start + MONTHS - 1
            if len(np.unique(np.ravel_multi_index(cells, by_month.shape))) < len(t):
                raise ValueError("a stock has more than one row on a date")
            by_month[cells] = returns.flatten().to_numpy()
            r = sliding_window_view(by_month, MONTHS, axis=1)[stock, t - start, ::-1]
            known = ~np.isnan(r)
            k = known.sum(axis=1)
            moves = np.where(known, r, np.inf).min(axis=1) < np.where(known, r, -np.inf).max(axis=1)
            own = np.flatnonzero((k >= LEAST_MONTHS) & moves)
            r, known, k = r[own], known[own], k[own, None]
            mean = np.where(known, r, 0).sum(axis=1, keepdims=True) / k
            e = np.where(known, (r - mean) / np.sqrt(k - 1), 0)
            lists = pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * MONTHS, e.ravel())
            found = [days.flatten().take(pa.array(own)), keys.take(pa.array(stock[own])), pa.array((e**2).sum(axis=1)), lists]
            yield pa.RecordBatch.from_arrays(found, [date, key, "_v", "_e"])


@dataclass
class _Search:
    """Where the search of one date stands: its point, the function there, and the step to try next."""

    point: np.ndarray
    step: np.ndarray
    value: float = -np.inf
    done: bool = False


def _sums(stocks: DataFrame, date: str, tried: dict) -> DataFrame:
    """Per date of ``tried``: the sums over its stocks that give the dual function and its derivatives."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for day, rows in batch.groupby(date):
                if day not in tried:
                    continue
                x = np.column_stack([-np.stack(rows["_e"].to_numpy()), np.ones(len(rows))])
                over, v = x @ tried[day], rows["_v"].to_numpy()
                held = over > 0
                x, over, v = x[held], over[held], v[held]
                sums = np.concatenate([[(over**2 / v).sum()], x.T @ (over / v), (x.T @ (x / v[:, None])).ravel()])
                yield pd.DataFrame({date: day, "_i": np.arange(len(sums)), "_s": sums})

    kind = stocks.schema[date].dataType.simpleString()
    parts = stocks.select(date, "_v", "_e").mapInPandas(partial, f"`{date}` {kind}, _i int, _s double")
    summed = parts.groupBy(date, "_i").agg(F.sum("_s").alias("_s"))
    return summed.groupBy(date).agg(F.sort_array(F.collect_list(F.struct("_i", "_s")))["_s"].alias("_s"))


def _advance(search: _Search, sums: np.ndarray) -> None:
    """Judge the tried point: go on from it if it is better, else halve the step."""
    k = MONTHS + 1
    tried = search.point + search.step
    value = tried[-1] - (tried[:-1] @ tried[:-1] + sums[0]) / 2
    own = np.append(np.ones(MONTHS), 0.0)
    curve = sums[k + 1 :].reshape(k, k) + np.diag(own)
    if curve[-1, -1] <= 0 or value < search.value - 1e-13 * abs(search.value):
        search.step = search.step / 2
        return
    slope = -own * tried - sums[1 : k + 1]
    slope[-1] += 1
    scale = 1 / np.sqrt(np.diag(curve))
    newton = scale * np.linalg.solve(curve * np.outer(scale, scale), scale * slope)
    search.point, search.value, search.step = tried, value, newton
    search.done = bool(slope @ newton <= TOLERANCE * abs(value))


def minimum_variance(panel: DataFrame, date: str, key: str, change_pct: str) -> DataFrame:
    """Weights of least risk per date: ``date, key, weight``, zero weights included.

    No weight is below 0 and those of a date sum to 1.  Later dates never change earlier
    weights.  Dates on which no stock takes part have no rows.
    """
    # Rows of a date lie together, so that tasks add most of them up; a large date still fills several tasks.
    stocks = written(deviations(panel, date, key, change_pct).repartitionByRange(date, key).sortWithinPartitions(date))
    start = stocks.groupBy(date).agg(F.sum(1 / F.col("_v")).alias("_s")).collect()  # one row for each date
    zero = np.zeros(MONTHS + 1)
    searches = {r[date]: _Search(zero, np.append(zero[1:], 1 / r["_s"])) for r in start}
    for _ in range(MOST_PASSES):
        tried = {day: s.point + s.step for day, s in searches.items() if not s.done}
        if not tried:
            break
        for r in _sums(stocks.where(F.col(date).isin(list(tried))), date, tried).collect():
            _advance(searches[r[date]], np.array(r["_s"]))
    else:
        raise ArithmeticError(f"no minimum-variance weights found for {sorted(tried)}")
    if not searches:
        return stocks.select(date, key, F.lit(0.0).alias("weight"))
    found = [(day, s.point[:-1].tolist(), float(s.point[-1])) for day, s in searches.items()]
    kind = stocks.schema[date].dataType.simpleString()
    points = stocks.sparkSession.createDataFrame(found, f"`{date}` {kind}, _u array<double>, _a double")
    # Points and totals have one row for each date, so no stock is shuffled for them.
    lean = F.expr("aggregate(zip_with(_e, _u, (x, y) -> x * y), 0D, (s, x) -> s + x)")
    raw = stocks.join(F.broadcast(points), date).select(date, key, (F.greatest(F.lit(0.0), F.col("_a") - lean) / F.col("_v")).alias("_w"))
    totals = raw.groupBy(date).agg(F.sum("_w").alias("_total"))
    return raw.join(F.broadcast(totals), date).select(date, key, (F.col("_w") / F.col("_total")).alias("weight"))
