"""Cross-sectional forecast scores: MSFE, R squared and bias slope.

For truths ``y`` and forecasts ``p`` of one set, with plain (unweighted)
means, ``yc = y - mean(y)`` and ``pc = p - mean(p)``:

* ``msfe   = sum(w (yc - pc)^2) / n``  (divides by the pair count, not by the weights)
* ``r2cs   = 1 - sum(w (yc - pc)^2) / sum(w yc^2)``
* ``biascs = sum(w yc pc) / sum(w pc^2)``

All three ignore a constant offset in the forecast.  Unweighted scores are
``var_pop(y - p)``, ``1 - var_pop(y - p) / var_pop(y)`` and
``covar_pop(y, p) / var_pop(p)``: numerically stable built-in aggregates that
Spark combines map-side, so a date holding a large share of all rows is never
gathered in one task.  A NULL truth, forecast or weight in a set makes its
scores NULL (``missing="propagate"``) unless incomplete pairs are dropped
first (``missing="skip"``); a zero denominator gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("msfe", "r2cs", "biascs")
MISSING = ("propagate", "skip")


def _check(metric: str | None = None, missing: str = "propagate") -> None:
    if metric is not None and metric not in METRICS and metric != "all":
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS} or 'all'")
    if missing not in MISSING:
        raise ValueError(f"missing must be one of {MISSING}, got {missing!r}")


def _weight_col(weight) -> Column | None:
    if weight is None:
        return None
    if isinstance(weight, str):
        return F.col(f"`{weight}`").cast("double")
    if isinstance(weight, Column):
        return weight.cast("double")
    return F.lit(float(weight))


def _prepare(df: DataFrame, y: str, p: str, by: Sequence[str], weight, missing: str) -> DataFrame:
    cols = [*[F.col(f"`{b}`") for b in by], F.col(f"`{y}`").cast("double").alias("_y"), F.col(f"`{p}`").cast("double").alias("_p")]
    w = _weight_col(weight)
    if w is not None:
        cols.append(w.alias("_w"))
    out = df.select(*cols)
    # NaN is missing, as NULL is.
    for c in ["_y", "_p"] + (["_w"] if w is not None else []):
        out = out.withColumn(c, F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c)))
    if missing == "skip":
        cond = F.col("_y").isNotNull() & F.col("_p").isNotNull()
        if w is not None:
            cond = cond & F.col("_w").isNotNull()
        out = out.where(cond)
    return out


def score_sets(
    df: DataFrame, y: str, p: str, by: Sequence[str], weight=None, missing: str = "propagate"
) -> DataFrame:
    """Scores of every set of rows sharing ``by``: ``by..., n_pairs, msfe, r2cs, biascs``."""
    _check(None, missing)
    by = list(by)
    if not by:
        # One set: group on a constant so that every path below is a keyed aggregate.
        return score_sets(df.withColumn("_all", F.lit(0)), y, p, ["_all"], weight, missing).drop("_all")
    d = _prepare(df, y, p, by, weight, missing)
    n = F.count(F.lit(1))
    complete = (F.count("_y") == n) & (F.count("_p") == n)
    y_varies = F.min("_y") < F.max("_y")
    p_varies = F.min("_p") < F.max("_p")
    if "_w" not in d.columns:
        return d.groupBy(*by).agg(
            n.alias("n_pairs"),
            F.when(complete, F.var_pop(F.col("_y") - F.col("_p"))).alias("msfe"),
            F.when(complete & y_varies, 1 - F.try_divide(F.var_pop(F.col("_y") - F.col("_p")), F.var_pop("_y"))).alias("r2cs"),
            F.when(complete & p_varies, F.try_divide(F.covar_pop("_y", "_p"), F.var_pop("_p"))).alias("biascs"),
        )
    # Weighted: centre with the plain means of each set first, then take weighted sums.
    # The means table has one row per set; adaptive execution broadcasts it when it is
    # small and falls back to a shuffle join (with skew splitting) when it is not.
    means = d.groupBy(*by).agg(F.avg("_y").alias("_my"), F.avg("_p").alias("_mp"))
    j = d.join(means, by, "left")
    yc = F.col("_y") - F.col("_my")
    pc = F.col("_p") - F.col("_mp")
    w = F.col("_w")
    complete = complete & (F.count("_w") == n)
    e2 = F.sum(w * (yc - pc) * (yc - pc))
    return j.groupBy(*by).agg(
        n.alias("n_pairs"),
        F.when(complete, e2 / n).alias("msfe"),
        F.when(complete & y_varies, 1 - F.try_divide(e2, F.sum(w * yc * yc))).alias("r2cs"),
        F.when(complete & p_varies, F.try_divide(F.sum(w * yc * pc), F.sum(w * pc * pc))).alias("biascs"),
    )


def scores_per_date(
    df: DataFrame, y: str, p: str, date: str, by: Sequence[str] = (), weight=None, missing: str = "propagate"
) -> DataFrame:
    """One row per ``(by..., date)``: ``n_pairs`` and the three scores of that date's pairs."""
    return score_sets(df, y, p, [*by, date], weight, missing)


def scores_by_date(
    df: DataFrame, y: str, p: str, date: str, by: Sequence[str] = (), weight=None, missing: str = "propagate"
) -> DataFrame:
    """Score each date, then take the plain mean over dates, whatever their sizes.

    With ``missing="propagate"`` one undefined date makes the mean NULL and the
    output is ``by..., n_dates, msfe, r2cs, biascs``.  With ``missing="skip"``
    incomplete pairs are dropped, each mean uses the dates where its score is
    defined, and the output also carries ``n_pairs`` and ``n_dates_<metric>``.
    """
    per_date = scores_per_date(df, y, p, date, by, weight, missing)
    n = F.count(F.lit(1))
    if missing == "propagate":
        return per_date.groupBy(*by).agg(
            n.alias("n_dates"),
            *[F.when(F.count(m) == n, F.avg(m)).alias(m) for m in METRICS],
        )
    return per_date.groupBy(*by).agg(
        F.sum("n_pairs").alias("n_pairs"),
        *[F.count(m).alias(f"n_dates_{m}") for m in METRICS],
        *[F.avg(m).alias(m) for m in METRICS],
    )


def pooled_scores(
    df: DataFrame, y: str, p: str, by: Sequence[str] = (), weight=None, missing: str = "propagate"
) -> DataFrame:
    """Scores over all pairs of each ``by`` group as one set, with no date grouping."""
    return score_sets(df, y, p, by, weight, missing)


def evaluate(
    df: DataFrame,
    y: str,
    p: str,
    date: str | None = None,
    metric: str = "msfe",
    by: Sequence[str] = (),
    weight=None,
    missing: str = "propagate",
) -> DataFrame:
    """One score chosen by name (default ``msfe``), returned under that name.

    With ``date``, the score is computed per date and averaged over dates;
    without, it is pooled.  ``metric="all"`` returns all three.  An unknown
    name raises ``ValueError`` before any Spark job runs.
    """
    _check(metric, missing)
    scored = (
        scores_by_date(df, y, p, date, by, weight, missing) if date else pooled_scores(df, y, p, by, weight, missing)
    )
    names = list(METRICS) if metric == "all" else [metric]
    return scored.select(*by, *names)


def difference_tests(pairs: DataFrame, run: str, horizon: str, months: dict[str, int], date: str, key: str, y: str, p: str) -> DataFrame:
    """Whether one of two runs of a horizon has lower errors: ``run_a, run_b, n_dates, mean_diff, std_error, t_stat``.

    Each date's difference in msfe is taken over the stocks that both runs forecast, two at least.
    Returns over several months overlap, so the standard error adds the covariances between
    dates less than ``months[horizon]`` apart.  It is NULL for one date or if that sum isn't above 0.
    Pairs without ``y`` or ``p`` are left out.  Runs are compared per stock and date, which
    holds one row for each run at most.
    """
    known = _prepare(pairs, y, p, [run, horizon, date, key], None, "skip")
    errors = known.groupBy(horizon, date, key).agg(F.sort_array(F.collect_list(F.struct(F.col(run).alias("run"), (F.col("_y") - F.col("_p")).alias("error")))).alias("_runs"))
    later = "transform(slice(_runs, i + 2, size(_runs)), b -> struct(a.run AS run_a, b.run AS run_b, a.error AS _a, b.error AS _b))"
    both = errors.select(horizon, date, F.expr(f"inline(flatten(transform(_runs, (a, i) -> {later})))"))
    per_date = both.groupBy(horizon, "run_a", "run_b", date).agg(F.count("*").alias("_n"), (F.var_pop("_a") - F.var_pop("_b")).alias("_diff"))
    of_runs = Window.partitionBy(horizon, "run_a", "run_b")
    centred = per_date.where("_n >= 2").withColumn("_c", F.col("_diff") - F.avg("_diff").over(of_runs))
    near = F.coalesce(*[F.when(F.col(horizon) == h, F.sum("_c").over(of_runs.orderBy(date).rowsBetween(1 - m, m - 1))) for h, m in months.items()])
    tests = centred.withColumn("_near", near).groupBy("run_a", "run_b").agg(
        F.count("*").alias("n_dates"), F.avg("_diff").alias("mean_diff"), F.avg(F.col("_c") * F.col("_near")).alias("_v")
    )
    error = F.when((F.col("n_dates") >= 2) & (F.col("_v") > 0), F.sqrt(F.col("_v") / F.col("n_dates")))
    return tests.select("run_a", "run_b", "n_dates", "mean_diff", error.alias("std_error"), (F.col("mean_diff") / error).alias("t_stat"))
