"""Panel projections and reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.functions.cleaning import finite_or_null


def select_panel(
    df: DataFrame,
    date: str = S.DATE,
    instrument: str = S.INSTRUMENT,
    target: str = S.DEFAULT_TARGET,
    industry: str | None = S.INDUSTRY,
    factors: Sequence[str] | None = None,
) -> DataFrame:
    """Project to key, industry, ``target`` and the factors, in that order.

    Factors default to the declared list; :func:`rest_factors` gives every
    other column instead.  Doubles are cast and NaN or infinities become NULL.
    """
    factors = list(S.FACTORS if factors is None else factors)
    cols = [F.col(f"`{date}`").alias(S.DATE), F.col(f"`{instrument}`").alias(S.INSTRUMENT)]
    if industry:
        cols.append(F.col(f"`{industry}`").alias(S.INDUSTRY))
    cols.append(finite_or_null(F.col(f"`{target}`").cast("double")).alias("target"))
    cols += [finite_or_null(F.col(f"`{c}`").cast("double")).alias(c) for c in factors]
    return df.select(*cols)


def rest_factors(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Every column not named in ``exclude``: the factors when no list is declared."""
    return [c for c in df.columns if c not in set(exclude)]


def stack_horizons(df: DataFrame, keys: Sequence[str], horizons: dict[str, str]) -> DataFrame:
    """One row per input row and horizon: ``keys..., horizon, y_true``, NULL cells kept."""
    packed = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"`{c}`").cast("double").alias("y_true")) for h, c in horizons.items()])
    return df.select(*[F.col(f"`{k}`") for k in keys], F.inline(packed))


def stack_pairs(df: DataFrame, keys: Sequence[str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Truth and forecast columns of several horizons as one ``(horizon, y, p)`` row per cell."""
    packed = F.array(
        *[
            F.struct(F.lit(h).alias("horizon"), F.col(f"`{y}`").cast("double").alias("y"), F.col(f"`{p}`").cast("double").alias("p"))
            for h, (y, p) in pairs.items()
        ]
    )
    return df.select(*[F.col(f"`{k}`") for k in keys], F.inline(packed))
