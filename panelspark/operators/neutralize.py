"""Factor neutralisation within each date: by industry, and by industry and size.

Group means are partial aggregates joined back on their keys, so a large
industry is never gathered in one task.  They are stored first: Spark then
knows their size, and broadcasts them instead of shuffling the rows if they are small.  The size regression uses the
Frisch-Waugh-Lovell form: with industry intercepts, the slope on log market
value is the pooled slope of industry-demeaned values, and the residual is
the demeaned factor minus slope times demeaned log size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.sources.store import written


def industry_neutral(df: DataFrame, factors: Sequence[str], date: str = S.DATE, industry: str = S.INDUSTRY) -> DataFrame:
    """Each factor minus its mean over the rows of the same date and industry."""
    means = written(df.groupBy(date, industry).agg(*[F.avg(c).alias(f"_m_{c}") for c in factors]))
    j = df.join(means, [date, industry], "left")
    out = []
    for c in df.columns:
        if c in factors:
            out.append(F.when(F.col(industry).isNotNull(), F.col(c) - F.col(f"_m_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def size_industry_neutral(
    df: DataFrame,
    factors: Sequence[str],
    keys: Sequence[str] = tuple(S.KEY),
    date: str = S.DATE,
    industry: str = S.INDUSTRY,
    size: str = S.MARKET_VALUE,
) -> DataFrame:
    """Residuals of ``f = a(industry) + b ln(size)`` fitted per date and factor.

    Fitted over rows where the factor and industry are non-NULL and size is
    positive; other rows get NULL.  If log size does not vary within any
    industry of a date, the slope is 0 and the residual is the demeaned factor.
    Columns other than the factors pass unchanged.

    Everything stays wide: one aggregation per (date, industry) gives each
    factor's mean and the mean log size over that factor's usable rows, one
    per date gives each factor's slope, and two joins on the group keys bring
    them back, so rows are never exploded per factor.
    """
    x = F.when((F.col(size) > 0) & F.col(industry).isNotNull(), F.log(F.col(size)))

    def usable(f: str):
        return x.isNotNull() & F.col(f).isNotNull()

    base = df.withColumn("_x", x)
    group_means = base.groupBy(date, industry).agg(
        *[F.avg(F.when(usable(f), F.col(f))).alias(f"_mf_{f}") for f in factors],
        *[F.avg(F.when(usable(f), F.col("_x"))).alias(f"_mx_{f}") for f in factors],
    )
    centred = base.join(written(group_means), [date, industry], "left").select(
        *df.columns,
        *[F.when(usable(f), F.col(f) - F.col(f"_mf_{f}")).alias(f"_fc_{f}") for f in factors],
        *[F.when(usable(f), F.col("_x") - F.col(f"_mx_{f}")).alias(f"_xc_{f}") for f in factors],
    )
    slopes = centred.groupBy(date).agg(
        *[
            F.coalesce(
                F.try_divide(F.sum(F.col(f"_fc_{f}") * F.col(f"_xc_{f}")), F.sum(F.col(f"_xc_{f}") * F.col(f"_xc_{f}"))),
                F.lit(0.0),
            ).alias(f"_b_{f}")
            for f in factors
        ]
    )
    j = centred.join(written(slopes), date, "left")
    out = []
    for c in df.columns:
        if c in factors:
            out.append((F.col(f"_fc_{c}") - F.col(f"_b_{c}") * F.col(f"_xc_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)
