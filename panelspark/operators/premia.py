"""Factor premia: what each factor earns in a month when all factors act together.

Each date has a regression of its own.  Spark aggregates, in every task before the
shuffle, the sums that determine a date's fit, so no cross-section is gathered; the
small systems, one row for each date, are solved on the workers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.linear import as_gram, gram_sums
from panelspark.operators.outliers import clip_value
from panelspark.operators.portfolio import assign_deciles
from panelspark.operators.quantiles import quantiles
from panelspark.sources.store import written

RANK_TOLERANCE = 1e-11  # eigenvalues of the factors' correlations below this count as zero
LEAST_ROWS = 25


def _standardised(rows: DataFrame, date: str, factors: Sequence[str], others: Sequence[str]) -> DataFrame:
    """Factors clipped to their 0.10 and 0.90 quantiles of the date and standardised; missing values become 0.

    A factor without two different clipped values is 0 throughout.
    """
    ends = {f"{side}{i}": (f, q) for i, f in enumerate(factors) for side, q in (("_from", 0.1), ("_to", 0.9))}
    clipped = [clip_value(F.col(f), F.col(f"_from{i}"), F.col(f"_to{i}")).alias(f) for i, f in enumerate(factors)]
    held = written(rows.join(quantiles(rows, [date], ends), date).select(date, *others, *clipped))
    stats = [
        F.struct(F.avg(f).alias("mean"), F.when(F.min(f) < F.max(f), F.stddev_samp(f)).alias("std")).alias(f"_s{i}")
        for i, f in enumerate(factors)
    ]
    z = [F.coalesce((F.col(f) - F.col(f"_s{i}.mean")) / F.col(f"_s{i}.std"), F.lit(0.0)).alias(f) for i, f in enumerate(factors)]
    return held.join(held.groupBy(date).agg(*stats), date).select(date, *others, *z)


def slopes(sums: pd.Series, k: int) -> np.ndarray | None:
    """Least-squares slopes with intercept, NaN for factors that don't vary; None if they aren't unique."""
    _, _, zz, zy = as_gram(sums, k).centred()
    used = np.flatnonzero(np.array([sums[f"p{i}_{i}"] for i in range(k)]) > 0)
    zz, zy = zz[np.ix_(used, used)], zy[used]
    scale = np.sqrt(np.diag(zz))
    if not np.all(scale > 0):
        return None
    values, vectors = np.linalg.eigh(zz / np.outer(scale, scale))
    if len(used) and values[0] < RANK_TOLERANCE * len(used):
        return None
    out = np.full(k, np.nan)
    out[used] = vectors @ ((vectors.T @ (zy / scale)) / values) / scale
    return out


def prepared(panel: DataFrame, date: str, factors: Sequence[str], target: str, others: Sequence[str] = ()) -> DataFrame:
    """Rows with a target and their standardised factors: ``date, target, others..., factors...``.

    Dates with fewer than 25 such rows are left out.
    """
    rows = written(panel.where(F.col(target).isNotNull()).select(date, target, *others, *factors))
    enough = rows.groupBy(date).agg(F.count("*").alias("_n")).where(F.col("_n") >= LEAST_ROWS).select(date)
    return _standardised(rows.join(enough, date, "left_semi"), date, factors, [target, *others])


def slopes_by_date(z: DataFrame, date: str, factors: Sequence[str], target: str) -> DataFrame:
    """``date, factor, slope`` of the least-squares fit of ``target`` on all prepared factors of each date.

    Left out are factors that don't vary on a date, and dates whose factors determine no unique slopes.
    """
    factors = list(factors)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, sums in batch.iterrows():
                found = slopes(sums, len(factors))
                if found is not None:
                    known = ~np.isnan(found)
                    yield pd.DataFrame({date: sums[date], "factor": np.array(factors)[known], "slope": found[known]})

    kind = z.schema[date].dataType.simpleString()
    return gram_sums(z, [date], factors, target).mapInPandas(solve, f"`{date}` {kind}, factor string, slope double")


def premia_by_date(panel: DataFrame, date: str, factors: Sequence[str], target: str) -> DataFrame:
    """Slopes of ``target`` on all factors within each date: ``date, factor, slope``.

    Left out are rows without target and what ``prepared`` and ``slopes_by_date`` leave out.
    """
    return slopes_by_date(prepared(panel, date, factors, target), date, factors, target)


def attribution(forecasts: DataFrame, z: DataFrame, by_date: DataFrame, run: str, date: str, key: str, factors: Sequence[str], target: str) -> DataFrame:
    """Explain long-short decile returns by factors: ``run, date, source, exposure, contribution``.

    ``forecasts`` holds ``run, date, key, p``; ``z`` the prepared factors with ``key``; ``by_date``
    their slopes.  A factor's exposure is its mean in the top forecast decile less that in the bottom
    one, over stocks with a target, and earns its slope.  What the factors leave of the return is
    'specific'.  Dates without slopes, and those where a decile has no target, are left out.
    """
    picks = assign_deciles(forecasts, [run, date], "p").where(F.col("decile").isin(1, 10))
    top, bottom = F.col("decile") == 10, F.col("decile") == 1
    gaps = [(F.avg(F.when(top, F.col(c))) - F.avg(F.when(bottom, F.col(c)))).alias(c) for c in (target, *factors)]
    leans = picks.join(z, [date, key]).groupBy(run, date).agg(*gaps).where(F.col(target).isNotNull())
    slope = F.map_from_entries(F.collect_list(F.struct("factor", "slope"))).alias("_slope")
    leans = leans.join(by_date.groupBy(date).agg(slope), date)
    rows = []
    for f in factors:
        fitted = F.col("_slope")[f]
        exposure = F.when(fitted.isNotNull(), F.col(f)).otherwise(0.0)
        rows.append(F.struct(F.lit(f).alias("source"), exposure.alias("exposure"), F.coalesce(F.col(f) * fitted, F.lit(0.0)).alias("contribution")))
    explained = leans.select(run, date, target, F.array(*rows).alias("_rows"))
    specific = F.col(target) - F.expr("aggregate(_rows, 0D, (s, r) -> s + r.contribution)")
    last = F.struct(F.lit("specific").alias("source"), F.lit(None).cast("double").alias("exposure"), specific.alias("contribution"))
    return explained.select(run, date, F.inline(F.concat("_rows", F.array(last))))


def mean_premia(by_date: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Per factor the mean slope over dates with its standard error and t-statistic; what is undefined is NULL."""
    listed = by_date.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    found = by_date.groupBy("factor").agg(
        F.count("slope").alias("n_dates"), F.avg("slope").alias("premium"), (F.stddev_samp("slope") / F.sqrt(F.count("slope"))).alias("std_error")
    )
    return listed.join(found, "factor", "left").select(
        "factor", F.coalesce("n_dates", F.lit(0)).alias("n_dates"), "premium", "std_error", F.try_divide("premium", "std_error").alias("t_stat")
    )
