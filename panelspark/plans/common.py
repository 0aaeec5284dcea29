"""Inputs shared by the jobs: the clean panel, matched forecasts and the run registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators import ingest
from panelspark.sources import tables


def clean_panel(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The clean panel built from the raw deliveries (lazy); with ``columns``, only its key, ``loaded_at`` and these."""
    clean, _ = ingest.clean_panel(tables.read_panel(spark, source_dir), tables.read_instruments(spark, source_dir), columns)
    return clean


def matched_forecasts(spark: SparkSession, source_dir: str, panel: DataFrame | None = None) -> DataFrame:
    panel = clean_panel(spark, source_dir, [*S.TARGETS, S.MARKET_VALUE]) if panel is None else panel
    return ingest.match_forecasts(tables.read_forecasts(spark, source_dir), tables.read_runs(spark, source_dir), panel)


def pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean forecasts joined to the clean panel: ``run_id, model, horizon, datetime, instrument, y, p, weight``."""
    return ingest.forecast_pairs(matched_forecasts(spark, source_dir))


def first_year(dated: DataFrame) -> int | None:
    """The earliest calendar year of a table with panel dates."""
    return dated.agg(F.year(F.min(S.DATE))).first()[0]
