"""Outlier jobs: bounds by method, clipping, trimming, stored bounds, prepared factor sets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators import ingest, outliers, scores
from panelspark.operators.splits import YearSplit, label_split, split_years
from panelspark.plans.common import clean_panel, first_year
from panelspark.sources import store, tables

UPSERT_CUT = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
TRAIN_END = dt.date(2018, 1, 1)


def bounds_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    """5th and 95th percentile bounds of each factor over the whole clean panel."""
    return outliers.percentile_bounds(clean_panel(spark, source_dir, S.FACTORS), S.FACTORS, 0.05, 0.95)


def bounds_mad(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median -/+ 5 median absolute deviations of each factor."""
    return outliers.mad_bounds(clean_panel(spark, source_dir, S.FACTORS), S.FACTORS, 5).select("factor", "lower", "upper")


def bounds_sigma(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean -/+ 3 sample standard deviations of each factor."""
    return outliers.sigma_bounds(clean_panel(spark, source_dir, S.FACTORS), S.FACTORS, 3)


def all_method_bounds(panel: DataFrame) -> DataFrame:
    """Percentile (0.10 / 0.90), MAD (n = 5) and Sigma (n = 3) bounds in one long table."""
    return store.written(outliers.fit_all_bounds(panel, S.FACTORS))


def bounds_all_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    """All three outlier-bound methods for every factor, with the treatment defaults."""
    return outliers.fit_all_bounds(clean_panel(spark, source_dir, S.FACTORS), S.FACTORS)


def _key_and(panel: DataFrame, cols) -> DataFrame:
    return panel.select(S.DATE, S.INSTRUMENT, *cols)


def outliers_clip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winsorise every factor at its 10th / 90th percentiles over the whole panel."""
    panel = store.written(clean_panel(spark, source_dir, S.FACTORS))
    bounds = outliers.fit_bounds(panel, S.FACTORS, "Percentile")
    out = outliers.clip(_key_and(panel, S.FACTORS), bounds, S.FACTORS)
    return out


def outliers_trim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Factor values strictly inside their 10th / 90th percentile bounds, as a long table."""
    panel = store.written(clean_panel(spark, source_dir, S.FACTORS))
    bounds = outliers.fit_bounds(panel, S.FACTORS, "Percentile")
    out = outliers.trim(panel, bounds, S.KEY, S.FACTORS)
    return out


def outliers_fit_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """MAD bounds fitted on dates before 2018 clip the rows from 2018 on."""
    panel = store.written(clean_panel(spark, source_dir, S.FACTORS))
    train = panel.where(F.col(S.DATE) < F.lit(TRAIN_END))
    apply_rows = panel.where(F.col(S.DATE) >= F.lit(TRAIN_END))
    bounds = outliers.fit_bounds(train, S.FACTORS, "MAD")
    out = outliers.clip(_key_and(apply_rows, S.FACTORS), bounds, S.FACTORS)
    return out


def outliers_with_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each panel value beside its sigma bounds and its clipped value."""
    panel = store.written(clean_panel(spark, source_dir, S.FACTORS))
    bounds = outliers.fit_bounds(panel, S.FACTORS, "Sigma")
    lit_bounds = outliers.bounds_literals(bounds)
    items = []
    for c in S.FACTORS:
        lo, hi = lit_bounds.get(c, (None, None))
        items.append(
            F.struct(
                F.lit(c).alias("factor"),
                F.col(c).alias("value"),
                F.lit(lo).cast("double").alias("lower"),
                F.lit(hi).cast("double").alias("upper"),
                outliers.clip_value(F.col(c), lo, hi).alias("clipped"),
            )
        )
    return panel.select(S.DATE, S.INSTRUMENT, F.inline(F.array(*items)))


def save_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the MAD bounds as the table ``panel_mad_bounds`` and return it as stored."""
    bounds = outliers.fit_bounds(clean_panel(spark, source_dir, S.FACTORS), S.FACTORS, "MAD")
    root = store.job_root(spark, source_dir, "results")
    store.save_result(bounds, "panel_mad_bounds", root)
    return store.load_result(spark, "panel_mad_bounds", root)


def load_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clip the rows delivered from the cut on with MAD bounds stored before it."""
    raw = tables.read_panel(spark, source_dir)
    instruments = tables.read_instruments(spark, source_dir)
    before, _ = ingest.clean_panel(raw.where(F.col(S.LOADED_AT) < F.lit(UPSERT_CUT)), instruments)
    root = store.job_root(spark, source_dir, "load_result")
    store.save_result(outliers.fit_bounds(before, S.FACTORS, "MAD"), "mad_bounds_before_cut", root)
    stored = store.load_result(spark, "mad_bounds_before_cut", root)
    full, _ = ingest.clean_panel(raw, instruments)
    new_rows = full.where(F.col(S.LOADED_AT) >= F.lit(UPSERT_CUT))
    return outliers.clip(_key_and(new_rows, S.FACTORS), stored, S.FACTORS)


def trim_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per factor and method: values kept by the trim and dropped below or above."""
    panel = store.written(clean_panel(spark, source_dir, S.FACTORS))
    out = outliers.trim_counts(panel, all_method_bounds(panel), S.FACTORS)
    return out


def bounds_percentile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch 10th / 90th percentile bounds (rank error within 0.001)."""
    return outliers.approx_percentile_bounds(clean_panel(spark, source_dir, S.FACTORS), S.FACTORS, 0.1, 0.9)


def bounds_mad_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """MAD bounds from sketch medians (rank error within 0.001 in both medians)."""
    return outliers.approx_mad_bounds(clean_panel(spark, source_dir, S.FACTORS), S.FACTORS, 5)


PREP_SPLIT = YearSplit(test_start_year=2020, train_year_span=None, valid_year_span=2, test_year_span=2)


def factor_prep_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split for 2020, fit percentile bounds on train factors, clip all sets and store them."""
    panel = label_split(clean_panel(spark, source_dir), S.DATE, PREP_SPLIT).where(F.col("split").isNotNull())
    panel = panel.persist()
    bounds = outliers.fit_bounds(panel.where(F.col("split") == "train"), S.FACTORS, "Percentile")
    root = store.job_root(spark, source_dir, "factor_prep")
    store.save_result(bounds, "bounds", root)
    stored = store.load_result(spark, "bounds", root)
    cols = [S.DATE, S.INSTRUMENT, "split", *S.FACTORS, *S.TARGETS]
    prepared = outliers.clip(panel.select(*cols), stored, S.FACTORS)
    for name in ("train", "valid", "test"):
        store.save_result(prepared.where(F.col("split") == name), name, root)
    out = None
    for name in ("train", "valid", "test"):
        part = store.load_result(spark, name, root).select(*cols)
        out = part if out is None else out.unionByName(part)
    panel.unpersist()
    return out


def walk_forward_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: bounds of its target on its train rows, stored and read back, clip test truths, score."""
    panel = store.written(clean_panel(spark, source_dir, [*S.TARGETS, S.MARKET_VALUE]))
    runs = tables.read_runs(spark, source_dir)
    years = split_years(runs, first_year(panel)).where("split = 'train'")
    # Runs with the same training years and horizon share their bounds.
    ranges = store.written(years.groupBy("run_id", "horizon").agg(F.min("year").alias("first"), F.max("year").alias("last")))
    spec = ["horizon", "first", "last"]
    spec_years = ranges.select(*spec).distinct().select(*spec, F.explode(F.sequence("first", "last")).alias("year"))
    target = F.coalesce(*[F.when(F.col("horizon") == h, F.col(c)) for h, c in S.HORIZONS.items()])
    train_values = panel.withColumn("year", F.year(S.DATE)).join(spec_years, "year").select(*spec, target.alias("y"))
    spec_bounds = outliers.percentile_bounds(train_values, ["y"], 0.1, 0.9, by=spec)
    run_bounds = runs.select("run_id").join(ranges.join(spec_bounds, spec), "run_id", "left").select("run_id", "lower", "upper")
    root = store.job_root(spark, source_dir, "walk_forward")
    store.save_result(run_bounds, "run_bounds", root)
    stored = store.load_result(spark, "run_bounds", root)
    p = ingest.forecast_pairs(
        ingest.match_forecasts(tables.read_forecasts(spark, source_dir), tables.read_runs(spark, source_dir), panel)
    )
    clipped = p.join(stored, "run_id", "left").withColumn("y", outliers.clip_value(F.col("y"), F.col("lower"), F.col("upper")))
    scored = scores.scores_by_date(clipped, "y", "p", S.DATE, ["run_id"], missing="skip")
    return stored.join(scored, "run_id", "left").select("run_id", "lower", "upper", *scores.METRICS)
