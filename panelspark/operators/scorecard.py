"""Scorecard features: bins of equal rank with their weight of evidence and information value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.cleaning import strip_spaces
from panelspark.operators.quantiles import number, order_statistics
from panelspark.sources.store import written

BINS = 10
MISSING = ""


def rank_bins(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Per numeric column an expression of its bin, 1 to 10, as text.

    With ``k`` values and ``rank`` one more than the number of smaller values, the bin is
    ``floor(10 (rank - 1) / k) + 1``, so equal values share a bin.  The nine limits of each
    column are exact order statistics, found without sorting the rows.
    """
    at = {f"_{c}_{b}": (c, (b - 1) / BINS, f"floor(({b - 1} * {{n}} + {BINS - 1}) / {BINS}) - 1") for c in columns for b in range(2, BINS + 1)}
    limits = order_statistics(df, [], at).first()
    bins = {}
    for c in columns:
        above = [F.when(number(c) > F.lit(limits[f"_{c}_{b}"]), 1).otherwise(0) for b in range(2, BINS + 1)]
        bins[c] = F.when(number(c).isNotNull(), sum(above, F.lit(1)).cast("string")).otherwise(MISSING)
    return bins


def text_bin(column: str) -> Column:
    """A text feature's bin is its value, trimmed and in lower case."""
    return F.coalesce(F.lower(strip_spaces(F.col(column))), F.lit(MISSING))


def evidence(df: DataFrame, bins: dict[str, Column], outcome: str) -> DataFrame:
    """Per feature and bin: rows ``n``, ``defaults``, weight of evidence ``woe``, and the feature's ``iv``.

    ``woe`` is the log of the bin's share of all rows without the outcome over its share of
    those with it, NULL if the bin lacks either kind; ``iv`` is NULL if no bin has one.
    ``outcome`` must not be NULL.  Missing values form the bin with the empty name.
    """
    cells = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), b.alias("bin")) for f, b in bins.items()]))
    counts = df.select(F.col(outcome).cast("int").alias("_bad"), cells).groupBy("feature", "bin")
    counts = counts.agg(F.count("*").alias("n"), F.sum("_bad").alias("defaults"))
    feature = Window.partitionBy("feature")
    good, bad = F.col("n") - F.col("defaults"), F.col("defaults")
    shares = counts.withColumns({"_g": good / F.sum(good).over(feature), "_b": bad / F.sum(bad).over(feature)})
    woe = F.when((good > 0) & (bad > 0), F.ln(F.col("_g") / F.col("_b")))
    return shares.withColumn("woe", woe).select(
        "feature", "bin", "n", "defaults", "woe", F.sum((F.col("_g") - F.col("_b")) * F.col("woe")).over(feature).alias("iv")
    )


def stability(base: DataFrame, new: DataFrame, bins: dict[str, Column], period: str) -> DataFrame:
    """Per feature and ``period`` of ``new``: its rows ``n`` and ``psi``, how far its bins have moved from those of ``base``.

    ``psi`` sums ``(q - p) ln(q / p)`` over the bins that either side holds, where ``p`` and ``q``
    are the shares of base and new rows.  Half a row is added to every bin, so none is empty.
    """
    cells = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), b.alias("bin")) for f, b in bins.items()]))
    before = base.select(cells).groupBy("feature", "bin").agg(F.count("*").alias("_p"))
    now = written(new.select(period, cells).groupBy("feature", period, "bin").agg(F.count("*").alias("_q")))
    # Every bin of the base is set against every period, few as these are.
    kept = now.select("feature", period).distinct().join(before, "feature")
    both = kept.unionByName(now, allowMissingColumns=True).groupBy("feature", period, "bin")
    both = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_p", "_q")])
    of_period = Window.partitionBy("feature", period)
    p, q = ((F.col(c) + 0.5) / (F.sum(c).over(of_period) + 0.5 * F.count("*").over(of_period)) for c in ("_p", "_q"))
    shares = both.select("feature", period, "_q", p.alias("p"), q.alias("q"))
    return shares.groupBy("feature", period).agg(F.sum("_q").alias("n"), F.sum((F.col("q") - F.col("p")) * F.ln(F.col("q") / F.col("p"))).alias("psi"))
