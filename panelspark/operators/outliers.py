"""Outlier bounds (percentile, MAD, sigma) and their application (clip, trim).

Bounds are fitted per column over a whole training frame, never per date,
and are returned as a small long table ``(by..., factor, lower, upper)``.
The table has one row per column (and group), so applying global bounds
inlines them as literals: clipping is a single projection over the data,
with no join and no shuffle.  Bounds fitted per group are joined on the
group keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.cleaning import finite_or_null
from panelspark.operators.quantiles import held, number, quantiles, with_group_row
from panelspark.sources.store import written

METHODS = ("Percentile", "MAD", "Sigma")


def _long(wide: DataFrame, by: Sequence[str], cols: Sequence[str], values: dict) -> DataFrame:
    """Reshape one row per group into one row per group and column; ``values`` maps names to functions of a column's index."""
    rows = [F.struct(F.lit(c).alias("factor"), *[make(i).alias(name) for name, make in values.items()]) for i, c in enumerate(cols)]
    return wide.select(*by, F.inline(F.array(*rows)))


def _check_fraction(lo: float, hi: float) -> None:
    if not 0.0 <= lo <= hi <= 1.0:
        raise ValueError(f"need 0 <= lo <= hi <= 1, got lo={lo}, hi={hi}")


def _check_multiplier(n: float) -> None:
    if n < 0:
        raise ValueError(f"multiplier must be >= 0, got {n}")


def percentile_bounds(df: DataFrame, cols: Sequence[str], lo: float = 0.05, hi: float = 0.95, by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles ``lo`` and ``hi`` of each column; NULL for a column without values."""
    _check_fraction(lo, hi)
    probs = {f"{side}{i}": (c, q) for i, c in enumerate(cols) for side, q in (("lower", lo), ("upper", hi))}
    wide = quantiles(df, by, probs)
    return _long(wide, by, cols, {s: lambda i, s=s: F.col(f"{s}{i}") for s in ("lower", "upper")})


def _deviation_medians(df: DataFrame, cols: Sequence[str], medians: DataFrame, by: Sequence[str]) -> DataFrame:
    """``medians`` (a stored table with ``median<i>`` columns) with ``mad<i>``, the median distance from them."""
    rows = with_group_row(df.select(*by, *[number(c).alias(f"_x{i}") for i, c in enumerate(cols)]), medians, by)
    away = rows.select(*by, *[F.abs(F.col(f"_x{i}") - F.col(f"median{i}")).alias(f"_d{i}") for i in range(len(cols))])
    mads = quantiles(away, by, {f"mad{i}": (f"_d{i}", 0.5) for i in range(len(cols))})
    return with_group_row(mads, medians, by)


def _around_median(n: float, side: int):
    return lambda i: F.col(f"median{i}") + F.lit(side * float(n)) * F.col(f"mad{i}")


def mad_bounds(df: DataFrame, cols: Sequence[str], n: float = 5, by: Sequence[str] = ()) -> DataFrame:
    """``median -/+ n * median(|x - median|)``, with no normal-consistency constant."""
    _check_multiplier(n)
    with held(df.select(*by, *cols)) as rows:
        medians = quantiles(rows, by, {f"median{i}": (c, 0.5) for i, c in enumerate(cols)})
        wide = _deviation_medians(rows, cols, medians, by)
    values = {s: lambda i, s=s: F.col(f"{s}{i}") for s in ("median", "mad")}
    return _long(wide, by, cols, values | {"lower": _around_median(n, -1), "upper": _around_median(n, 1)})


def sigma_bounds(df: DataFrame, cols: Sequence[str], n: float = 3, by: Sequence[str] = ()) -> DataFrame:
    """``mean -/+ n * s`` with the sample standard deviation, computed once.

    One aggregation over the wide rows computes every column's mean and
    deviation; the one-row-per-group result is then reshaped to long form.
    """
    _check_multiplier(n)
    aggs = []
    for i, c in enumerate(cols):
        x = finite_or_null(F.col(f"`{c}`").cast("double"))
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}")]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    k = F.lit(float(n))
    packed = F.array(
        *[
            F.struct(
                F.lit(c).alias("factor"),
                (F.col(f"_m{i}") - k * F.col(f"_s{i}")).alias("lower"),
                (F.col(f"_m{i}") + k * F.col(f"_s{i}")).alias("upper"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return grouped.select(*by, F.inline(packed))


def fit_bounds(df: DataFrame, cols: Sequence[str], method: str = "Percentile", by: Sequence[str] = (), **params) -> DataFrame:
    """Bounds by method name, with the outlier-treatment defaults.

    Percentile uses quantiles 0.10 and 0.90 (``lo``, ``hi``), MAD uses
    ``n_mad`` = 5 and Sigma ``n_sigma`` = 3.  Unknown methods raise before any
    Spark job runs.
    """
    if method == "Percentile":
        return percentile_bounds(df, cols, params.get("lo", 0.1), params.get("hi", 0.9), by=by)
    if method == "MAD":
        return mad_bounds(df, cols, params.get("n_mad", 5), by=by).select(*by, "factor", "lower", "upper")
    if method == "Sigma":
        return sigma_bounds(df, cols, params.get("n_sigma", 3), by=by)
    raise ValueError(f"unknown outlier method {method!r}; expected one of {METHODS}")


def fit_all_bounds(df: DataFrame, cols: Sequence[str], lo: float = 0.1, hi: float = 0.9, n_mad: float = 5, n_sigma: float = 3) -> DataFrame:
    """Percentile, MAD and Sigma bounds in one long table ``(factor, method, lower, upper)``.

    The percentile bounds and the MAD median come from one exact-quantile
    search; the MAD deviation median needs a second.
    """
    _check_fraction(lo, hi)
    _check_multiplier(n_mad)
    _check_multiplier(n_sigma)
    points = (("lower", lo), ("upper", hi), ("median", 0.5))
    with held(df.select(*cols)) as rows:
        found = quantiles(rows, [], {f"{name}{i}": (c, q) for i, c in enumerate(cols) for name, q in points})
        wide = _deviation_medians(rows, cols, found, [])
        sigma = written(sigma_bounds(rows, cols, n_sigma))
    percentile = _long(wide, [], cols, {s: lambda i, s=s: F.col(f"{s}{i}") for s in ("lower", "upper")})
    mad = _long(wide, [], cols, {"lower": _around_median(n_mad, -1), "upper": _around_median(n_mad, 1)})
    parts = [
        b.select("factor", F.lit(method).alias("method"), "lower", "upper")
        for method, b in zip(METHODS, (percentile, mad, sigma))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _sketched(df: DataFrame, columns: dict[str, Column], probs: dict[str, float], accuracy: int) -> DataFrame:
    """One row with ``<prob><i>`` for each column: a value within ``1 / accuracy`` of the quantile's rank."""
    sketches = df.agg(*[F.percentile_approx(x, list(probs.values()), accuracy).alias(name) for name, x in columns.items()])
    return sketches.select(*[F.col(c)[j].alias(f"{p}{i}") for i, c in enumerate(columns) for j, p in enumerate(probs)])


def approx_percentile_bounds(df: DataFrame, cols: Sequence[str], lo: float = 0.1, hi: float = 0.9, accuracy: int = 10_000) -> DataFrame:
    """Sketch percentile bounds: each bound is a value of the column within ``1/accuracy`` in rank."""
    _check_fraction(lo, hi)
    wide = _sketched(df, {c: number(c) for c in cols}, {"lower": lo, "upper": hi}, accuracy)
    return _long(wide, [], cols, {s: lambda i, s=s: F.col(f"{s}{i}") for s in ("lower", "upper")})


def approx_mad_bounds(df: DataFrame, cols: Sequence[str], n: float = 5, accuracy: int = 10_000) -> DataFrame:
    """MAD bounds from sketch medians of ``x`` and of its distance from the first median."""
    _check_multiplier(n)
    with held(df.select(*cols)) as rows:
        medians = written(_sketched(rows, {c: number(c) for c in cols}, {"median": 0.5}, accuracy))
        centre = medians.first()
        away = {c: F.abs(number(c) - F.lit(centre[f"median{i}"])) for i, c in enumerate(cols)}
        wide = with_group_row(written(_sketched(rows, away, {"mad": 0.5}, accuracy)), medians, [])
    values = {s: lambda i, s=s: F.col(f"{s}{i}") for s in ("median", "mad")}
    return _long(wide, [], cols, values | {"lower": _around_median(n, -1), "upper": _around_median(n, 1)})


def bounds_literals(bounds: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Collect a global bounds table (one row per column) for inlining as literals."""
    rows = bounds.select("factor", "lower", "upper").collect()
    return {r["factor"]: (r["lower"], r["upper"]) for r in rows}


def clip_value(c: Column, lower, upper) -> Column:
    """Winsorise: below ``lower`` becomes ``lower``, above ``upper`` becomes ``upper``.

    NULL stays NULL and a NULL bound is no bound, so a NULL never turns into a
    bound (``least``/``greatest`` would do that).
    """
    x = finite_or_null(c.cast("double"))
    lo = lower if isinstance(lower, Column) else F.lit(lower).cast("double")
    hi = upper if isinstance(upper, Column) else F.lit(upper).cast("double")
    return F.when(lo.isNotNull() & (x < lo), lo).when(hi.isNotNull() & (x > hi), hi).otherwise(x)


def clip(df: DataFrame, bounds: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Clip ``cols`` with global bounds; every row is kept, other columns pass."""
    lit_bounds = bounds_literals(bounds)
    out = []
    for c in df.columns:
        if c in cols:
            lo, hi = lit_bounds.get(c, (None, None))
            out.append(clip_value(F.col(f"`{c}`"), lo, hi).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def wide_bounds(bounds: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per-group bounds as one row per group with ``<col>__lower`` / ``<col>__upper``."""
    aggs = []
    for c in cols:
        aggs.append(F.max(F.when(F.col("factor") == c, F.col("lower"))).alias(f"{c}__lower"))
        aggs.append(F.max(F.when(F.col("factor") == c, F.col("upper"))).alias(f"{c}__upper"))
    return bounds.groupBy(*by).agg(*aggs)


def clip_by(df: DataFrame, bounds: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Clip with bounds fitted per group; rows of groups without bounds are not clipped."""
    wide = wide_bounds(bounds, cols, by)
    j = df.join(wide, list(by), "left")
    out = []
    for c in df.columns:
        if c in cols:
            out.append(clip_value(F.col(f"`{c}`"), F.col(f"{c}__lower"), F.col(f"{c}__upper")).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return j.select(*out)


def trim(df: DataFrame, bounds: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Long table of values strictly inside their column's bounds.

    Each column is treated on its own: ``(keys..., factor, value)`` for every
    non-NULL value with ``lower < value < upper``.  A NULL bound drops the
    whole column; a zero-width interval keeps nothing.
    """
    lit_bounds = bounds_literals(bounds)
    items = []
    for c in cols:
        lo, hi = lit_bounds.get(c, (None, None))
        if lo is None or hi is None:
            continue
        x = finite_or_null(F.col(f"`{c}`").cast("double"))
        keep = x.isNotNull() & (x > F.lit(lo)) & (x < F.lit(hi))
        items.append(F.when(keep, F.struct(F.lit(c).alias("factor"), x.alias("value"))))
    if not items:
        return df.select(*[F.col(f"`{k}`") for k in keys], F.lit(None).cast("string").alias("factor"), F.lit(None).cast("double").alias("value")).limit(0)
    return df.select(*[F.col(f"`{k}`") for k in keys], F.inline(F.array_compact(F.array(*items))))


def trim_counts(df: DataFrame, bounds: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per ``(factor, method)``: values, kept inside, below (``<= lower``) and above (``>= upper``).

    ``bounds`` is long ``(factor, method, lower, upper)``.  One pass over the
    data computes every count; a value equal to both bounds counts as below.
    NULL bounds count nothing kept, below or above.
    """
    rows = bounds.select("factor", "method", "lower", "upper").collect()
    aggs = []
    specs = []
    for i, r in enumerate(rows):
        if r["factor"] not in cols:
            continue
        x = finite_or_null(F.col(f"`{r['factor']}`").cast("double"))
        lo, hi = r["lower"], r["upper"]
        specs.append((i, r["factor"], r["method"]))
        aggs.append(F.count(x).alias(f"v{i}"))
        if lo is None or hi is None:
            aggs += [F.lit(0).cast("long").alias(f"k{i}"), F.lit(0).cast("long").alias(f"b{i}"), F.lit(0).cast("long").alias(f"a{i}")]
            continue
        below = x <= F.lit(lo)
        aggs.append(F.count(F.when((x > F.lit(lo)) & (x < F.lit(hi)), 1)).alias(f"k{i}"))
        aggs.append(F.count(F.when(below, 1)).alias(f"b{i}"))
        aggs.append(F.count(F.when((x >= F.lit(hi)) & ~below, 1)).alias(f"a{i}"))
    wide = df.agg(*aggs)
    packed = F.array(
        *[
            F.struct(
                F.lit(f).alias("factor"),
                F.lit(m).alias("method"),
                F.col(f"v{i}").alias("values"),
                F.col(f"k{i}").alias("kept"),
                F.col(f"b{i}").alias("below"),
                F.col(f"a{i}").alias("above"),
            )
            for i, f, m in specs
        ]
    )
    return wide.select(F.inline(packed))
