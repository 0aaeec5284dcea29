"""Exact order statistics and quantiles of many columns per group, without gathering a group.

Spark's exact ``percentile`` keeps every value of a group in one aggregation
buffer, so one large group (or a global quantile) ends up whole in one task.
Here a position is found in three passes over the wide rows:

1. A rank sketch of every column brackets each position between two values.
   A group with fewer values than the sketch can tell apart is bracketed whole.
2. The values below each bracket are counted.
3. Only the values inside a bracket, ``8 / accuracy`` of all, are emitted; they
   are counted per distinct value and ranked by a running sum.

The rows themselves are never shuffled, because brackets are inlined as
literals or, for grouped quantiles, joined from a table with one row per group.

A sketch of a small group is no smaller than its values.  Groups of at most
``SMALL * accuracy`` rows are therefore counted first and their values sorted as
arrays, whose size that limit bounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.sources.store import written

# Every task sends one sketch per column and group to the task that merges them, and a sketch holds about
# this many values.  Coarser sketches leave more values inside the brackets, which many tasks share.
ACCURACY = 1_000
SMALL = 10


def number(column: str) -> Column:
    """The column as a double, NaN and infinities as NULL."""
    return F.expr(f"if(abs(double(`{column}`)) < double('Infinity'), double(`{column}`), NULL)")


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for several passes, unless its owner caches it already."""
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        yield df
        return
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def with_group_row(rows: DataFrame, groups: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Add the columns of ``groups``, a stored table with one row per group, to ``rows``.

    Without ``by`` the table has a single row, whose values become literals.
    """
    if by:
        return rows.join(groups, list(by), how)
    row = groups.first()
    return rows.withColumns(
        {f.name: F.lit(row[f.name]) if row[f.name] is not None else F.lit(None).cast(f.dataType) for f in groups.schema.fields}
    )


def _brackets(rows: DataFrame, by: list[str], targets: list, accuracy: int) -> DataFrame:
    """Per group and target: the count ``_n`` and values ``_low`` and ``_high`` on both sides of the position."""
    margin = 4.0 / accuracy
    points: dict[str, list[float]] = {}
    for value, fraction, _ in targets:
        points.setdefault(value, []).extend((max(fraction - margin, 0.0), min(fraction + margin, 1.0)))
    aggs = []
    for value, at in points.items():
        listed = ", ".join(f"{p!r}D" for p in at)
        aggs += [F.expr(f"count({value}) AS _n{value}"), F.expr(f"percentile_approx({value}, array({listed}), {accuracy}) AS _s{value}")]
    out, used = [], dict.fromkeys(points, 0)
    for i, (value, fraction, _) in enumerate(targets):
        low, high = used[value], used[value] + 1
        used[value] += 2
        out += [
            f"_n{value} AS _n{i}",
            f"if(_n{value} > {accuracy} AND {fraction > margin}, _s{value}[{low}], double('-Infinity')) AS _low{i}",
            f"if(_n{value} > {accuracy} AND {fraction < 1 - margin}, _s{value}[{high}], double('Infinity')) AS _high{i}",
        ]
    # One task merges a group's sketches of all tasks, so their number must not grow with the rows.
    rows = rows.coalesce(3 * rows.sparkSession.sparkContext.defaultParallelism)
    return rows.groupBy(*by).agg(*aggs).selectExpr(*by, *out)


def order_statistics(
    df: DataFrame, by: Sequence[str], targets: dict[str, tuple[str, float, str]], accuracy: int = ACCURACY
) -> DataFrame:
    """Exact values at chosen sorted positions of columns within each group.

    ``targets`` maps an output column to ``(column, fraction, position)``.  The position is an SQL
    expression of ``{n}``, the column's count of values in the group; it counts from 0 and lies within one of
    ``fraction * n``.
    NULL, NaN and infinite values are skipped.  Output, one row per group: the keys, and for each target
    ``name``, ``name_next`` (the value one position later) and ``name_n`` (the count).  Positions outside the
    values give NULL.
    """
    by = list(by)
    columns = {c: f"_v{i}" for i, c in enumerate(dict.fromkeys(c for c, _, _ in targets.values()))}
    wanted = {name: (columns[c], fraction, position) for name, (c, fraction, position) in targets.items()}
    with held(df.select(*[F.col(f"`{k}`") for k in by], *[number(c).alias(v) for c, v in columns.items()])) as rows:
        if not by:
            return _located(rows, by, wanted, accuracy)
        sizes = written(rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_size")))
        small = F.col("_size") <= SMALL * accuracy
        found = written(_sorted(rows.join(sizes.where(small), by, "left_semi"), by, wanted))
        large = sizes.where(~small)
        if large.isEmpty():
            return found
        return found.unionByName(_located(rows.join(large, by, "left_semi"), by, wanted, accuracy))


def _sorted(rows: DataFrame, by: list[str], wanted: dict) -> DataFrame:
    """The output of ``order_statistics`` for small groups, whose values are sorted as arrays."""
    arrays = [F.sort_array(F.collect_list(v)).alias(v) for v in dict.fromkeys(v for v, _, _ in wanted.values())]
    out = []
    for name, (v, _, position) in wanted.items():
        at = f"int({position.format(n=f'size({v})')})"
        out += [f"get({v}, {at}) AS {name}", f"get({v}, {at} + 1) AS {name}_next", f"bigint(size({v})) AS {name}_n"]
    return rows.groupBy(*by).agg(*arrays).selectExpr(*by, *out)


def _located(rows: DataFrame, by: list[str], targets: dict, accuracy: int) -> DataFrame:
    """The output of ``order_statistics`` for groups of any size, by sketches, counts and the values between."""
    names, wanted = list(targets), list(targets.values())
    brackets = written(_brackets(rows, by, wanted, accuracy))
    below = [F.expr(f"count_if({v} < _low{i}) AS _below{i}") for i, (v, _, _) in enumerate(wanted)]
    counts = written(with_group_row(rows, brackets, by).groupBy(*by).agg(*below))
    at = [f"bigint({position.format(n=f'_n{i}')}) - _below{i} AS _at{i}" for i, (_, _, position) in enumerate(wanted)]
    found = written(with_group_row(brackets, counts, by).selectExpr(*brackets.columns, *at))
    inside = ", ".join(
        f"if({v} BETWEEN _low{i} AND _high{i}, struct({i} AS _target, {v} AS _x, bigint(_at{i}) AS _at), NULL)"
        for i, (v, _, _) in enumerate(wanted)
    )
    values = with_group_row(rows, found, by).selectExpr(*by, f"inline(array_compact(array({inside})))")
    counted = values.groupBy(*by, "_target", "_at", "_x").agg(F.count(F.lit(1)).alias("_count"))
    ranked = counted.withColumn("_end", F.sum("_count").over(Window.partitionBy(*by, "_target").orderBy("_x")))
    picks = [
        F.expr(f"max(if(_target = {i} AND _at + {later} >= _end - _count AND _at + {later} < _end, _x, NULL)) AS {name}{suffix}")
        for i, name in enumerate(names)
        for later, suffix in enumerate(("", "_next"))
    ]
    picked = ranked.groupBy(*by).agg(*picks)
    out = [c for i, n in enumerate(names) for c in (n, f"{n}_next", f"_n{i} AS {n}_n")]
    return written(with_group_row(picked, found, by, "right").selectExpr(*by, *out))


def quantiles(df: DataFrame, by: Sequence[str], probs: dict[str, tuple[str, float]], accuracy: int = ACCURACY) -> DataFrame:
    """Exact linearly interpolated quantiles of columns per group, one row per group.

    Quantile ``q`` of ``n`` sorted values sits at position ``q (n - 1)``
    counted from 0, interpolating between its two neighbours (the rule of
    NumPy's and pandas' default).  ``probs`` maps output columns to
    ``(column, q)``.  A column without values gives NULL.
    """
    for name, (_, q) in probs.items():
        if not 0.0 <= q <= 1.0:
            raise ValueError(f"quantile {name}={q} is outside [0, 1]")
    targets = {name: (c, q, f"floor({float(q)!r}D * ({{n}} - 1))") for name, (c, q) in probs.items()}
    stats = order_statistics(df, by, targets, accuracy)
    out = []
    for name, (_, q) in probs.items():
        position = f"{float(q)!r}D * ({name}_n - 1)"
        part = f"({position} - floor({position}))"
        out.append(f"if({part} = 0, {name}, {name} + ({name}_next - {name}) * {part}) AS {name}")
    return stats.selectExpr(*by, *out)
