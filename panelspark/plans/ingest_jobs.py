"""Ingest jobs: clean panel, upserts, point-in-time views, master, forecasts, phrases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators import ingest
from panelspark.sources import store, tables

UPSERT_CUT = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2015, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)


def write_clean_panel(spark: SparkSession, raw: DataFrame, instruments: DataFrame, root: str) -> DataFrame:
    """Clean ``raw``, store the clean panel (by date) and the quarantine; return the stored panel."""
    clean, quarantine = ingest.clean_panel(raw, instruments)
    store.save_result(clean, "clean_panel", root, partition_by=[S.DATE], cluster_by=[S.INSTRUMENT])
    store.save_result(quarantine, "quarantine", root)
    return store.load_result(spark, "clean_panel", root, S.PANEL_SCHEMA)


def panel_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check, normalise and deduplicate the raw panel; store and return the clean panel."""
    raw = tables.read_panel(spark, source_dir)
    root = store.job_root(spark, source_dir, "panel_ingest")
    return write_clean_panel(spark, raw, tables.read_instruments(spark, source_dir), root)


def upsert_panel_batch(spark: SparkSession, table: str, raw_batch: DataFrame, instruments: DataFrame, token: str, quarantine_root: str) -> None:
    """Clean a batch of deliveries and merge it into the clean panel at ``table``.

    The batch's latest record per key replaces the stored row only when its
    ``loaded_at`` is greater; rejected records go to the quarantine under
    ``token``.  Replaying the same batch changes nothing.
    """
    clean, quarantine = ingest.clean_panel(raw_batch, instruments)
    store.save_result(quarantine, token, quarantine_root)
    store.upsert_latest(spark, table, clean, S.KEY, [S.LOADED_AT], S.DATE, S.PANEL_SCHEMA, token)


def panel_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the panel delivered before the cut, then merge the later batch into it."""
    raw = tables.read_panel(spark, source_dir)
    instruments = tables.read_instruments(spark, source_dir)
    root = store.job_root(spark, source_dir, "panel_upsert")
    before = raw.where(F.col(S.LOADED_AT) < F.lit(UPSERT_CUT))
    write_clean_panel(spark, before, instruments, root)
    batch = raw.where(F.col(S.LOADED_AT) >= F.lit(UPSERT_CUT))
    upsert_panel_batch(spark, f"{root}/clean_panel", batch, instruments, "batch-after-cut", f"{root}/batch_quarantine")
    return store.load_result(spark, "clean_panel", root, S.PANEL_SCHEMA)


def panel_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The clean panel as delivered by ``as_of``: later deliveries are not seen."""
    raw = tables.read_panel(spark, source_dir).where(F.col(S.LOADED_AT) <= F.lit(as_of))
    clean, _ = ingest.clean_panel(raw, tables.read_instruments(spark, source_dir))
    return clean


def panel_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered version of each panel record, valid from ``loaded_at`` until ``valid_to``; stored.

    ``valid_to`` is when the record's next version was delivered, NULL for the
    latest, so any past state of the panel is one filter away.
    """
    versions, quarantine = ingest.clean_panel(
        tables.read_panel(spark, source_dir), tables.read_instruments(spark, source_dir), all_versions=True
    )
    following = F.lead(S.LOADED_AT).over(Window.partitionBy(*S.KEY).orderBy(S.LOADED_AT))
    root = store.job_root(spark, source_dir, "panel_history")
    store.save_result(quarantine, "quarantine", root)
    store.save_result(versions.withColumn("valid_to", following), "history", root)
    return store.load_result(spark, "history", root)


def instrument_master_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Security master with trimmed codes and names, industry names and sectors; stored."""
    master = ingest.instrument_master(tables.read_instruments(spark, source_dir), tables.read_industries(spark, source_dir))
    root = store.job_root(spark, source_dir, "instrument_master")
    store.save_result(master, "instrument_master", root)
    return store.load_result(spark, "instrument_master", root)


def forecast_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest forecast per run, date and code inside its run's test years and the panel; stored."""
    from panelspark.plans.common import matched_forecasts

    matched = store.written(matched_forecasts(spark, source_dir))
    root = store.job_root(spark, source_dir, "forecast_ingest")
    store.save_result(ingest.forecast_quarantine(matched), "quarantine", root)
    store.save_result(ingest.clean_forecasts(matched), "clean_forecasts", root)
    return store.load_result(spark, "clean_forecasts", root).select(*ingest.FORECAST_COLUMNS)


def phrase_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse and check sentiment lines; store one row per distinct normalised sentence."""
    parsed = ingest.parse_phrases(tables.read_phrases(spark, source_dir))
    root = store.job_root(spark, source_dir, "phrase_ingest")
    store.save_result(parsed.where(F.col("reason").isNotNull()).select("phrase_id", "agreement", "line", "reason"), "quarantine", root)
    store.save_result(ingest.clean_phrases(parsed), "clean_phrases", root)
    return store.load_result(spark, "clean_phrases", root).select("sentence", "label", "agreement", "n_lines")


def phrase_label_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentences whose valid lines disagree on the label, for annotation review."""
    return ingest.label_conflicts(ingest.parse_phrases(tables.read_phrases(spark, source_dir)))
