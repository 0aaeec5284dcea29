"""Delivery-check jobs over the raw panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators import quality
from panelspark.operators.joint_outliers import joint_distances
from panelspark.plans.common import clean_panel
from panelspark.sources import store, tables


def panel_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and numeric column: records, NULLs, NaNs and infinities as delivered."""
    return quality.quality_report(tables.read_panel(spark, source_dir), S.DOUBLE_COLUMNS)


def panel_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys delivered more than once, for vendor reconciliation."""
    return quality.duplicate_keys(tables.read_panel(spark, source_dir), [S.INDUSTRY, *S.DOUBLE_COLUMNS])


def distinct_instruments_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch count of distinct codes delivered per month, with exact record counts."""
    return quality.distinct_codes_approx(tables.read_panel(spark, source_dir))


# Median and 0.999 quantile of a chi-squared variable with 18 degrees of freedom, one for each factor.
TYPICAL_DISTANCE, ODD_DISTANCE = 17.338, 42.312


def panel_outlier_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean panel records whose factors are odd only in combination, which bounds on single factors can't see.

    Records that lack a factor are left out.
    """
    rows = store.written(clean_panel(spark, source_dir, S.FACTORS).select(*S.KEY, *S.FACTORS)).dropna()
    found = joint_distances(rows, S.DATE, S.INSTRUMENT, S.FACTORS, TYPICAL_DISTANCE)
    return found.withColumn("outlier", F.col("distance") > ODD_DISTANCE)
