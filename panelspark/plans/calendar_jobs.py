"""Calendar and panel-shape jobs: month labels and bounds, month calendar, gaps, projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.functions import months
from panelspark.operators import panel_ops
from panelspark.plans.common import clean_panel
from panelspark.sources import tables


def _panel_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_panel(spark, source_dir).select(S.DATE).where(F.col(S.DATE).isNotNull()).distinct()


def month_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """``yyyy-MM`` of each panel date's month and of the months before and after."""
    d = F.col(S.DATE)
    return _panel_dates(spark, source_dir).select(
        d, months.month_label(d, 0).alias("month"), months.month_label(d, -1).alias("prev_month"), months.month_label(d, 1).alias("next_month")
    )


def month_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last calendar day of each panel date's month."""
    d = F.col(S.DATE)
    return _panel_dates(spark, source_dir).select(d, months.month_start(d).alias("month_start"), months.month_end(d).alias("month_end"))


def adjacent_month_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last days of the months before and after each panel date's month."""
    d = F.col(S.DATE)
    return _panel_dates(spark, source_dir).select(
        d,
        months.shifted_month_start(d, -1).alias("prev_month_start"),
        months.shifted_month_end(d, -1).alias("prev_month_end"),
        months.shifted_month_start(d, 1).alias("next_month_start"),
        months.shifted_month_end(d, 1).alias("next_month_end"),
    )


def panel_month_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar month from the first to the last panel month, with panel counts."""
    panel = clean_panel(spark, source_dir, [])
    m = months.month_start(F.col(S.DATE))
    per_month_code = panel.groupBy(m.alias("month_start"), S.INSTRUMENT).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(S.DATE).alias("_last")
    )
    per_month = per_month_code.groupBy("month_start").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("instruments"),
        F.max("_last").alias("trading_end"),
    )
    span = per_month.agg(F.min("month_start").alias("_lo"), F.max("month_start").alias("_hi"))
    calendar = span.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    out = calendar.join(per_month, "month_start", "left")
    return out.select(
        F.date_format("month_start", "yyyy-MM").alias("month"),
        "month_start",
        months.month_end(F.col("month_start")).alias("month_end"),
        "trading_end",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("instruments", F.lit(0)).cast("long").alias("instruments"),
    )


def panel_month_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel dates missing inside each instrument's observed span, with the gap length.

    Dates are numbered by their order among the panel's distinct dates; an
    instrument's consecutive observations ``i < j`` with ``j - i > 1`` enclose
    a gap of ``j - i - 1`` dates.  The window runs per instrument, whose rows
    are bounded by the number of dates.
    """
    panel = clean_panel(spark, source_dir, []).select(S.INSTRUMENT, S.DATE)
    dates = panel.agg(F.array_sort(F.collect_set(S.DATE)).alias("_d")).select(F.posexplode("_d").alias("idx", S.DATE))
    indexed = panel.join(dates, S.DATE)
    w = Window.partitionBy(S.INSTRUMENT).orderBy("idx")
    steps = indexed.select(S.INSTRUMENT, "idx", F.lag("idx").over(w).alias("prev"))
    gaps = steps.where(F.col("idx") - F.col("prev") > 1).select(
        S.INSTRUMENT,
        (F.col("idx") - F.col("prev") - 1).cast("int").alias("gap_length"),
        F.explode(F.sequence(F.col("prev") + 1, F.col("idx") - 1)).alias("idx"),
    )
    return gaps.join(dates, "idx").select(S.INSTRUMENT, F.col(S.DATE).alias("missing_datetime"), "gap_length")


def panel_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, industry, the default target and the 18 declared factors, as model input."""
    return panel_ops.select_panel(clean_panel(spark, source_dir))


def stack_horizons(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per panel row and horizon, with that horizon's forward return."""
    return panel_ops.stack_horizons(clean_panel(spark, source_dir, S.TARGETS), S.KEY, S.HORIZONS)
