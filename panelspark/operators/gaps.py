"""Filling missing values from similar rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.quantiles import quantiles


def fill_by_median(rows: DataFrame, columns: Sequence[str], groups: Sequence[Sequence[str]]) -> DataFrame:
    """Replace NULLs of ``columns`` by their median in the first of ``groups`` that has one, and count them in ``n_filled``.

    ``groups`` lists sets of key columns, the most similar rows first.  Only values of ``rows``
    enter a median, never filled ones.  A row with a NULL key has no such group.  Medians are
    exact and found without gathering a group; ``rows`` is read several times, so store it first.
    """
    joined, medians = rows, {c: [] for c in columns}
    for g, by in enumerate(groups):
        names = {f"_m{g}_{i}": (c, 0.5) for i, c in enumerate(columns)}
        known = rows.dropna(subset=list(by))
        joined = joined.join(quantiles(known, by, names), list(by), "left")
        for name, (c, _) in names.items():
            medians[c].append(F.col(name))
    filled = {c: F.coalesce(c, *medians[c]) for c in columns}
    n_filled = sum((F.when(F.col(c).isNull() & filled[c].isNotNull(), 1).otherwise(0) for c in columns), F.lit(0))
    return joined.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in rows.columns], n_filled.cast("int").alias("n_filled"))
