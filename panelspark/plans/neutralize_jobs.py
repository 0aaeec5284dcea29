"""Neutralisation jobs over the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark import schema as S
from panelspark.operators import neutralize
from panelspark.plans.common import clean_panel
from panelspark.sources.store import written


def _panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean panel's factors, stored because means and residuals both read them."""
    return written(clean_panel(spark, source_dir, [S.INDUSTRY, *S.FACTORS]).select(*S.KEY, S.INDUSTRY, *S.FACTORS))


def industry_neutralize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each factor minus its industry mean within each date."""
    panel = _panel(spark, source_dir)
    return neutralize.industry_neutral(panel, S.FACTORS)


def market_value_neutralize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each factor's residual on industry and log market value within each date."""
    panel = _panel(spark, source_dir)
    others = [c for c in S.FACTORS if c != S.MARKET_VALUE]
    return neutralize.size_industry_neutral(panel, others)
