"""Streaming jobs.

Each job reads a table as a file stream, processes every micro-batch with
the same cleaning as the batch jobs, and keeps its output tables under a
result folder; the stream checkpoint records which files were committed.
Micro-batch writes are idempotent (latest-wins merges keyed by the epoch),
so a restart from the checkpoint that replays the last epoch neither loses
nor doubles a key.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators import ingest, scores, sentiment
from panelspark.plans.common import clean_panel
from panelspark.plans.ingest_jobs import upsert_panel_batch
from panelspark.sources import store, tables

FORECAST_KEY = ["run_id", S.DATE, S.INSTRUMENT]
SCORE_SCHEMA = "run_id bigint, datetime date, n_pairs bigint, msfe double, r2cs double, biascs double"


def read_stream(spark: SparkSession, source_dir: str, name: str, schema) -> DataFrame:
    """A table as a stream whose micro-batches take all files that have arrived.

    A batch rewrites every partition that it touches, so merging a backlog file by file
    would rewrite the same partitions once for each file.
    """
    return spark.readStream.schema(schema).parquet(tables.stream_glob(source_dir, name))


def run_to_end(query) -> None:
    """Process everything that has arrived, then stop."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def replace_days(rows: DataFrame, touched: DataFrame, day: str, path: str) -> None:
    """Replace the partitions of ``touched`` days in the table at ``path`` by ``rows``.

    One placeholder row per day, NULL but for the day, makes every touched partition be
    replaced, so a day without rows is emptied.  Readers leave placeholders out.  Rows are
    dealt by range first, so a task writes few files and a large day still fills several tasks.
    """
    full = rows.unionByName(touched.select(day), allowMissingColumns=True)
    dealt = full.repartitionByRange(day, *[c for c in full.columns if c != day])
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)


def stored_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if no batch has written to it."""
    if not store.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def start_panel_upsert(spark: SparkSession, source_dir: str, root: str):
    """Start the stream that upserts panel deliveries into ``root``/clean_panel."""
    instruments = tables.read_instruments(spark, source_dir)
    table = f"{root}/clean_panel"

    def merge(batch: DataFrame, epoch: int) -> None:
        upsert_panel_batch(spark, table, batch, instruments, f"epoch-{epoch}", f"{root}/quarantine")

    raw = read_stream(spark, source_dir, "factor_panel", S.PANEL_SCHEMA)
    return raw.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_checkpoint").start()


def panel_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream panel deliveries into the clean panel; the latest delivery per key wins."""
    root = store.fresh_root(spark, source_dir, "panel_stream_upsert")
    run_to_end(start_panel_upsert(spark, source_dir, root))
    return store.load_result(spark, "clean_panel", root, S.PANEL_SCHEMA)


def start_forecast_scores(spark: SparkSession, source_dir: str, root: str):
    """Start the stream that keeps per run and date scores of the latest forecasts current.

    Each micro-batch: normalise, keep the latest row per key within the
    batch, quarantine rows outside their run's test years or without a panel
    row, merge the rest into the forecast store (latest ``created_at`` then
    ``forecast_id`` wins), and rescore every date the batch touched from the
    store, replacing those dates' score partitions (a date left without
    complete pairs ends up with no score rows).
    """
    panel_root = f"{root}/panel"
    store.save_result(clean_panel(spark, source_dir, [*S.TARGETS, S.MARKET_VALUE]), "clean_panel", panel_root)
    panel = store.load_result(spark, "clean_panel", panel_root)
    runs = tables.read_runs(spark, source_dir)
    fc_table = f"{root}/forecasts"
    fc_schema = S.FORECAST_SCHEMA

    def merge(batch: DataFrame, epoch: int) -> None:
        matched = store.written(ingest.match_forecasts(batch, runs, panel))
        store.save_result(ingest.forecast_quarantine(matched), f"epoch-{epoch}", f"{root}/quarantine")
        kept = ingest.clean_forecasts(matched)
        store.upsert_latest(spark, fc_table, kept, FORECAST_KEY, ["created_at", "forecast_id"], S.DATE, fc_schema, f"epoch-{epoch}")
        touched = kept.select(S.DATE).distinct()
        current = store.read_at(spark, fc_table, fc_schema).join(touched, S.DATE, "left_semi")
        pairs = ingest.forecast_pairs(ingest.match_forecasts(current, runs, panel))
        per_date = scores.scores_per_date(pairs, "y", "p", S.DATE, ["run_id"], missing="skip")
        replace_days(per_date.select("run_id", "n_pairs", *scores.METRICS, S.DATE), touched, S.DATE, f"{root}/scores")

    raw = read_stream(spark, source_dir, "forecasts", S.FORECAST_SCHEMA)
    return raw.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_checkpoint").start()


def forecast_stream_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream forecast submissions and keep per run and date scores current."""
    root = store.fresh_root(spark, source_dir, "forecast_stream_scores")
    run_to_end(start_forecast_scores(spark, source_dir, root))
    scored = spark.read.schema(SCORE_SCHEMA).parquet(f"{root}/scores").where(F.col("run_id").isNotNull())
    return scored.select(*[c.split()[0] for c in SCORE_SCHEMA.split(", ")])


def start_phrase_labelling(spark: SparkSession, source_dir: str, root: str):
    """Train on the clean phrases, then label streamed lines; returns the two streaming queries.

    The model is stored under ``root``, and a restart goes on with it.
    """
    saved, ready = f"{root}/model", f"{root}/model_ready"
    if not store.path_exists(spark, ready):
        clean = ingest.clean_phrases(ingest.parse_phrases(tables.read_phrases(spark, source_dir)))
        sentiment.train_classifier(clean).write().overwrite().save(saved)
        store.mark(spark, ready)
    model = PipelineModel.load(saved)
    parsed = ingest.parse_phrases(read_stream(spark, source_dir, "phrases", S.PHRASE_SCHEMA))
    valid = sentiment.predict(model, parsed.where(F.col("reason").isNull()).select("phrase_id", "sentence"))
    labelled = (
        valid.writeStream.format("parquet")
        .option("path", f"{root}/labelled")
        .option("checkpointLocation", f"{root}/_checkpoint_labelled")
        .start()
    )
    rejected = (
        parsed.where(F.col("reason").isNotNull())
        .select("phrase_id", "agreement", "line", "reason")
        .writeStream.format("parquet")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/_checkpoint_quarantine")
        .start()
    )
    return labelled, rejected


def phrase_stream_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label streamed phrase lines with a classifier trained beforehand on the clean phrases."""
    root = store.fresh_root(spark, source_dir, "phrase_stream_sentiment")
    for q in start_phrase_labelling(spark, source_dir, root):
        run_to_end(q)
    return spark.read.parquet(f"{root}/labelled").select("phrase_id", "sentence", "predicted")
