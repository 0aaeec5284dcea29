"""Calendar-year split jobs over the clean panel and the shared orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators.splits import YearSplit, label_split, split_years
from panelspark.plans.common import clean_panel, first_year
from panelspark.sources import store, tables


def _labelled(spark: SparkSession, source_dir: str, split: YearSplit) -> DataFrame:
    return label_split(clean_panel(spark, source_dir, []).select(S.DATE, S.INSTRUMENT), S.DATE, split)


def split_expanding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on all history before the validation years (test 2020-2021, valid 2018-2019)."""
    return _labelled(spark, source_dir, YearSplit(2020, None, 2, 2))


def split_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five training years ending where validation starts (train 2013-2017)."""
    return _labelled(spark, source_dir, YearSplit(2020, 5, 2, 2))


def split_no_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """No validation set: train up to 2020, test 2020-2021."""
    return _labelled(spark, source_dir, YearSplit(2020, None, None, 2))


def split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and set: rows, distinct dates and first and last date of the clean panel."""
    per_date = store.written(clean_panel(spark, source_dir, []).groupBy(S.DATE).agg(F.count(F.lit(1)).alias("_rows")))
    years = split_years(tables.read_runs(spark, source_dir), first_year(per_date))
    exploded = per_date.withColumn("year", F.year(S.DATE)).join(years, "year")
    return exploded.groupBy("run_id", "split").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("dates"),
        F.min(S.DATE).alias("first_date"),
        F.max(S.DATE).alias("last_date"),
    )


def orders_year_split_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per split of their dates with default spans around 2000, empty sets included."""
    split = YearSplit(2000, None, 2, 2)
    orders = tables.read_table(spark, source_dir, "orders")
    d = F.col("o_orderdate").cast("date")
    counts = orders.agg(*[F.count(F.when(split.condition(d, s), 1)).alias(s) for s in ("train", "valid", "test")])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(s).alias("split"), F.col(s).cast("long").alias("rows")) for s in ("train", "valid", "test")]))
    )
