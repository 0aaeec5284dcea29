"""Rows that are odd only in combination: robust distances over several columns at once.

Each column is first replaced by normal scores of its ranks within a date, so units, skew and
heavy tails don't matter.  The distances then come from the mean and covariance of the half of
all rows that lies closest together, which the odd rows can't pull towards themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators.quantiles import quantiles
from panelspark.sources.store import written

CLOSE = 0.002  # the search ends when a step changes distances by less than this share
SINGULAR = 1e-12  # a covariance whose eigenvalues differ by more can't be inverted
RANK_ACCURACY = 100_000
RANKED_WHOLE = 5_000_000  # values of a group, over all columns, that one task may rank


@F.pandas_udf(T.DoubleType())
def _normal_quantile(p: pd.Series) -> pd.Series:
    return p.map(NormalDist().inv_cdf)


def normal_scores(rows: DataFrame, by: str, key: str, columns: Sequence[str], whole: int = RANKED_WHOLE) -> DataFrame:
    """``by, key, _z``: the normal quantile of ``(rank - 0.5) / n`` of each column within ``by``.

    Equal values share their mean rank.  No column may be NULL.  A group of at most ``whole`` values is
    ranked as one array; the values of larger groups are dealt out, so that no task's work has no limit.
    """
    sizes = written(rows.groupBy(by).agg(F.count("*").alias("_size")))
    small = F.col("_size") <= whole // len(columns)
    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in (by, key))
    scores = rows.select(by, key, *columns).join(sizes.where(small), by, "left_semi")
    scores = scores.groupBy(by).applyInArrow(_array_scores(by, key, columns), f"{kinds}, _z array<double>")
    large = sizes.where(~small)
    if large.isEmpty():
        return scores
    return scores.union(_dealt_scores(rows.join(large, by, "left_semi"), by, key, columns))


def _array_scores(by: str, key: str, columns: Sequence[str]) -> Callable[[pa.Table], pa.Table]:
    """The output of ``normal_scores`` for one small group."""

    def scores(group: pa.Table) -> pa.Table:
        n, k = group.num_rows, len(columns)
        ranks = pd.DataFrame({i: group[c].to_numpy() for i, c in enumerate(columns)}).rank().to_numpy()
        twice = (2 * ranks).astype(int)  # mean ranks are whole or halves
        used = np.flatnonzero(np.bincount(twice.ravel()))
        quantile = np.zeros(2 * n + 1)
        quantile[used] = [NormalDist().inv_cdf((r / 2 - 0.5) / n) for r in used.tolist()]
        z = pa.ListArray.from_arrays(np.arange(0, n * k + 1, k, dtype=np.int32), quantile[twice].ravel())
        return pa.table({by: group[by], key: group[key], "_z": z})

    return scores


def _dealt_scores(rows: DataFrame, by: str, key: str, columns: Sequence[str]) -> DataFrame:
    """The output of ``normal_scores`` for groups of any size.

    Distinct values are dealt by range and counted on from one part to the next, so no group is
    ranked in one task.
    """
    cells = rows.select(by, key, F.posexplode(F.array(*columns)).alias("_i", "_x"))
    counted = cells.groupBy(by, "_i", "_x").agg(F.count("*").alias("_c"))
    counted = written(counted.repartitionByRange(by, "_i", "_x").withColumn("_part", F.spark_partition_id()))
    # One row for each part that holds values of a column and group.
    group = Window.partitionBy(by, "_i")
    parts = counted.groupBy(by, "_i", "_part").agg(F.sum("_c").alias("_own"))
    parts = parts.select(by, "_i", "_part", F.sum("_own").over(group).alias("_n"), (F.sum("_own").over(group.orderBy("_part")) - F.col("_own")).alias("_before"))
    so_far = F.sum("_c").over(Window.partitionBy(by, "_i", "_part").orderBy("_x"))
    middle = F.col("_before") + so_far - F.col("_c") / 2
    scores = counted.join(parts, [by, "_i", "_part"]).select(by, "_i", "_x", (middle / F.col("_n")).alias("_p"))
    scores = scores.select(by, "_i", "_x", _normal_quantile("_p").alias("_z"))
    listed = F.sort_array(F.collect_list(F.struct("_i", "_z")))["_z"]
    return cells.join(scores, [by, "_i", "_x"]).groupBy(by, key).agg(listed.alias("_z"))


def _distance(centre: np.ndarray, whiten: np.ndarray) -> Column:
    @F.pandas_udf(T.DoubleType())
    def squared(z: pd.Series) -> pd.Series:
        if z.empty:
            return pd.Series(dtype=float)
        return pd.Series((((np.stack(z.to_numpy()) - centre) @ whiten) ** 2).sum(axis=1))

    return squared("_z")


def _mean_and_covariance(rows: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Of the vectors ``_z``, summed in every task; None if the covariance can't be inverted."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            if len(batch):
                x = np.column_stack([np.ones(len(batch)), np.stack(batch["_z"].to_numpy())])
                total += x.T @ x
        yield pd.DataFrame({"_i": np.arange(total.size), "_s": total.ravel()})

    summed = rows.select("_z").mapInPandas(partial, "_i int, _s double").groupBy("_i").agg(F.sum("_s").alias("_s"))
    sums = np.zeros((k + 1) ** 2)
    for r in summed.collect():  # (k + 1)^2 rows
        sums[r["_i"]] = r["_s"]
    sums = sums.reshape(k + 1, k + 1)
    n = sums[0, 0]
    if n <= k:
        return None
    mean = sums[0, 1:] / n
    covariance = (sums[1:, 1:] - n * np.outer(mean, mean)) / (n - 1)
    values = np.linalg.eigvalsh(covariance)
    return (mean, covariance) if values[0] > SINGULAR * values[-1] else None


def joint_distances(rows: DataFrame, by: str, key: str, columns: Sequence[str], median: float) -> DataFrame:
    """``by, key, distance``: squared robust distance of each row's normal scores, scaled to the given median.

    The search starts from the half of all rows with the least sum of squared scores.  Each step
    takes the mean and covariance of the current half and goes on with the half nearest to them;
    the determinant of the covariance never grows.  ``distance`` is NULL if a half's covariance
    can't be inverted.  No column may be NULL.
    """
    k = len(columns)
    scored = written(normal_scores(rows, by, key, columns))
    centre, whiten, change = np.zeros(k), np.eye(k), np.inf
    while change > CLOSE:
        near = scored.withColumn("_d", _distance(centre, whiten))
        limit, least = near.agg(F.percentile_approx("_d", 0.5, RANK_ACCURACY), F.min("_d")).first()
        fit = _mean_and_covariance(near.where(F.col("_d") <= limit), k) if limit is not None else None
        if fit is None:
            return scored.select(by, key, F.lit(None).cast("double").alias("distance"))
        mean, covariance = fit
        stretch = np.linalg.eigvalsh(whiten.T @ covariance @ whiten)
        shift = np.linalg.norm((mean - centre) @ whiten)
        change = stretch[-1] / stretch[0] - 1 + 2 * shift / max(np.sqrt(least), 1e-9)
        centre, whiten = mean, np.linalg.inv(np.linalg.cholesky(covariance)).T
    found = written(scored.select(by, key, _distance(centre, whiten).alias("_d")))
    middle = quantiles(found, [], {"middle": ("_d", 0.5)}).first()["middle"]
    return found.select(by, key, (F.col("_d") * (median / middle)).alias("distance"))
