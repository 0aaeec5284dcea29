"""Factor preparation and linear return models fitted from one Gram aggregation.

Preparation, fitted on training rows of each window: clip every factor to
its exact 0.10 / 0.90 quantiles, then standardise by the mean and sample
deviation of the clipped values.  Least squares, ridge and lasso then need
only the sums ``n, sum z, sum y, sum z z', sum z y`` per window, which Spark
aggregates in a single pass with map-side combining; the small normal
equations (one row per factor) are solved on the driver, and forecasts are
plain column expressions with the coefficients inlined as literals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.outliers import clip_value, percentile_bounds


@dataclass
class Prep:
    """Per-window clipping bounds and standardisation of each factor."""

    factors: list[str]
    window: str
    bounds: dict = field(default_factory=dict)  # window -> factor -> (lower, upper)
    mean: dict = field(default_factory=dict)  # window -> factor -> mean
    std: dict = field(default_factory=dict)  # window -> factor -> sample deviation

    def only(self, w) -> Prep:
        """The part for one window, whose expressions are short."""
        return Prep(self.factors, self.window, *({w: part[w]} for part in (self.bounds, self.mean, self.std)))

    def _by_window(self, make) -> Column:
        expr = None
        for w in self.bounds:
            cond = F.col(self.window) == F.lit(w)
            expr = F.when(cond, make(w)) if expr is None else expr.when(cond, make(w))
        return expr if expr is not None else F.lit(None).cast("double")

    def clipped(self, f: str) -> Column:
        return self._by_window(lambda w: clip_value(F.col(f), *self.bounds[w].get(f, (None, None))))

    def z(self, f: str) -> Column:
        """One factor clipped and standardised; NULL stays NULL."""
        one = Prep([f], self.window, self.bounds, self.mean, self.std)
        return F.when(F.col(f).isNotNull(), one._standardised()[f"z_{f}"])

    def _standardised(self) -> Column:
        """A struct of all factors clipped and standardised."""
        return _standardise(self)(F.col(self.window), *[F.col(f).cast("double") for f in self.factors])

    def design(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns plus ``z_<factor>`` for rows whose factors are all non-NULL.

        Factors are prepared as matrices: as SQL expressions, so many would be too long to be compiled.
        """
        complete = F.lit(True)
        for f in self.factors:
            complete = complete & F.col(f).isNotNull()
        return df.where(complete).select(*keep, self._standardised().alias("_z")).select(*keep, "_z.*")


def _standardise(prep: Prep) -> Callable[..., Column]:
    """A function of the window and all factors that clips and standardises; NULL for an unknown window."""
    names = [f"z_{f}" for f in prep.factors]
    limits = {}
    for w, bounds in prep.bounds.items():
        low, high = np.array([bounds.get(f, (None, None)) for f in prep.factors], dtype=float).T
        mean, std = (np.array([part[w].get(f) for f in prep.factors], dtype=float) for part in (prep.mean, prep.std))
        limits[w] = np.nan_to_num(low, nan=-np.inf), np.nan_to_num(high, nan=np.inf), mean, std

    @F.pandas_udf(", ".join(f"`{c}` double" for c in names))
    def standardised(window: pd.Series, *factors: pd.Series) -> pd.DataFrame:
        x = np.column_stack(factors).astype(float)
        x[~np.isfinite(x)] = np.nan
        z = np.full(x.shape, np.nan)
        for w, at in window.groupby(window).indices.items():
            if w in limits:
                low, high, mean, std = limits[w]
                flat = std == 0  # a factor without spread after clipping carries nothing
                z[at] = np.where(flat, 0.0, (np.clip(x[at], low, high) - mean) / np.where(flat, 1.0, std))
        return pd.DataFrame(z, columns=names)

    return standardised


def fit_prep(train: DataFrame, factors: Sequence[str], window: str) -> Prep:
    """Fit clipping bounds and standardisation per window on ``train``'s rows."""
    factors = list(factors)
    prep = Prep(factors, window)
    bounds = percentile_bounds(train, factors, 0.1, 0.9, by=[window]).collect()
    for r in bounds:
        prep.bounds.setdefault(r[window], {})[r["factor"]] = (r["lower"], r["upper"])
    aggs = []
    for f in factors:
        c = prep.clipped(f)
        aggs += [F.avg(c).alias(f"m_{f}"), F.stddev_samp(c).alias(f"s_{f}")]
    for r in train.groupBy(window).agg(*aggs).collect():
        prep.mean[r[window]] = {f: r[f"m_{f}"] for f in factors}
        prep.std[r[window]] = {f: r[f"s_{f}"] for f in factors}
    return prep


@dataclass
class Gram:
    n: float
    zsum: np.ndarray
    ysum: float
    zz: np.ndarray
    zy: np.ndarray

    def centred(self):
        zbar = self.zsum / self.n
        ybar = self.ysum / self.n
        g = self.zz - self.n * np.outer(zbar, zbar)
        c = self.zy - self.n * zbar * ybar
        return zbar, ybar, g, c


def gram_sums(df: DataFrame, by: Sequence[str], zcols: Sequence[str], target: str) -> DataFrame:
    """Per group, in one row: the sums that determine every least-squares fit of ``target`` on ``zcols``.

    Each task adds up the products of its rows as matrices, one for each group it meets; NULLs add nothing.
    """
    by, k = list(by), len(zcols)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    names = ["n", "ys", *[f"s{i}" for i in range(k)], *[f"y{i}" for i in range(k)], *[f"p{i}_{j}" for i, j in pairs]]
    # Rows and columns of a matrix: ones, the target, zcols.
    cells = [(0, 0), (0, 1), *[(0, i + 2) for i in range(k)], *[(1, i + 2) for i in range(k)], *[(i + 2, j + 2) for i, j in pairs]]
    first, second = np.array(cells).T

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict = {}
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), np.nan_to_num(batch.iloc[:, len(by) :].to_numpy(dtype=float))])
            for group, at in batch.groupby(by, dropna=False).indices.items():
                totals[group] = totals.get(group, 0) + x[at].T @ x[at]
        if totals:
            keys = pd.DataFrame([g if isinstance(g, tuple) else (g,) for g in totals], columns=by)
            yield keys.join(pd.DataFrame([t[first, second] for t in totals.values()], columns=names))

    kinds = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in by]
    values = [F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate([target, *zcols])]
    parts = df.select(*by, *values).mapInPandas(partial, ", ".join([*kinds, *[f"{c} double" for c in names]]))
    return parts.groupBy(*by).agg(*[F.sum(c).alias(c) for c in names])


def as_gram(sums: Mapping[str, float], k: int) -> Gram:
    """One row of ``gram_sums`` over ``k`` columns as matrices."""
    zz = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            zz[i, j] = zz[j, i] = sums[f"p{i}_{j}"]
    zsum, zy = (np.array([sums[f"{name}{i}"] for i in range(k)], dtype=float) for name in "sy")
    return Gram(float(sums["n"]), zsum, float(sums["ys"]), zz, zy)


def gram(df: DataFrame, window: str, zcols: Sequence[str], target: str) -> dict:
    """The sums of ``gram_sums`` for each of a few windows, on the driver."""
    return {r[window]: as_gram(r, len(zcols)) for r in gram_sums(df, [window], zcols, target).collect()}


def solve_ridge(g: Gram, alpha: float = 0.0) -> tuple[float, np.ndarray]:
    """Minimise ``sum (y - a - z b)^2 + alpha |b|^2`` with ``a`` unpenalised."""
    zbar, ybar, gc, c = g.centred()
    a_mat = gc + alpha * np.eye(len(c))
    b = np.linalg.lstsq(a_mat, c, rcond=None)[0] if alpha == 0 else np.linalg.solve(a_mat, c)
    return float(ybar - zbar @ b), b


def solve_lasso(g: Gram, alpha: float, tol: float = 1e-13, max_iter: int = 200_000) -> tuple[float, np.ndarray]:
    """Minimise ``(1 / 2n) sum (y - a - z b)^2 + alpha sum |b_j|`` by coordinate descent on the Gram matrix."""
    zbar, ybar, gc, c = g.centred()
    gn, cn = gc / g.n, c / g.n
    b = np.zeros(len(c))
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(len(b)):
            if gn[j, j] <= 0:
                continue
            rho = cn[j] - gn[j] @ b + gn[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / gn[j, j]
            biggest = max(biggest, abs(new - b[j]))
            b[j] = new
        if biggest < tol:
            return float(ybar - zbar @ b), b
    raise ValueError(f"the lasso fit didn't converge in {max_iter} rounds")


def predict_expr(coefs: dict, window: str, zcols: Sequence[str]) -> Column:
    """``a + z b`` with each window's coefficients inlined."""
    if not coefs:
        raise ValueError("no training row has all factors and the target")
    expr = None
    for w, (a, b) in coefs.items():
        val = F.lit(float(a))
        for c, bj in zip(zcols, b):
            val = val + F.lit(float(bj)) * F.col(c)
        cond = F.col(window) == F.lit(w)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def fit_svr(
    df: DataFrame,
    window: str,
    zcols: Sequence[str],
    target: str,
    epsilon: float = 0.01,
    lam: float = 1e-3,
    max_steps: int = 100,
    tol: float = 1e-10,
) -> dict:
    """Linear support-vector regression with squared epsilon-insensitive loss, per window.

    Minimises ``(1/n) sum max(0, |y - a - z b| - epsilon)^2 + (lam / 2) |b|^2``
    (intercept unpenalised) by active-set Newton steps: with the rows outside
    the epsilon tube fixed, the objective is a least-squares problem on the
    targets ``y - sign(r) epsilon``, whose Gram sums Spark aggregates in one
    pass.  Steps repeat until the coefficients stop moving.
    """
    zcols = list(zcols)
    k = len(zcols)
    counts = {r[window]: r["n"] for r in df.groupBy(window).agg(F.count(F.lit(1)).alias("n")).collect()}
    theta = {w: np.zeros(k + 1) for w in counts}
    for _ in range(max_steps):
        r = F.col(target) - predict_expr({w: (t[0], t[1:]) for w, t in theta.items()}, window, zcols)
        shifted = df.withColumn("_t", F.col(target) - F.signum(r) * F.lit(epsilon)).where(F.abs(r) > F.lit(epsilon))
        grams = gram(shifted, window, zcols, "_t")
        moved = 0.0
        for w, n in counts.items():
            g = grams.get(w)
            if g is None:
                continue
            xx = np.zeros((k + 1, k + 1))
            xx[0, 0], xx[0, 1:], xx[1:, 0], xx[1:, 1:] = g.n, g.zsum, g.zsum, g.zz
            xt = np.concatenate([[g.ysum], g.zy])
            reg = np.eye(k + 1) * (n * lam / 2.0)
            reg[0, 0] = 0.0
            new = np.linalg.solve(xx + reg, xt)
            moved = max(moved, float(np.max(np.abs(new - theta[w]))))
            theta[w] = new
        if moved < tol:
            return {w: (float(t[0]), t[1:]) for w, t in theta.items()}
    raise ValueError(f"the support-vector fit didn't converge in {max_steps} steps")
