import datetime as dt
import time

from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators import ingest
from panelspark.sources import store, tables
from panelspark.streaming import jobs


def _delivery_folder(spark, data_dir, scratch):
    """A source folder whose panel arrives as four files, in delivery order."""
    raw = tables.read_panel(spark, f"{data_dir}/sf0.001")
    src = f"{scratch}/source"
    tables.read_instruments(spark, f"{data_dir}/sf0.001").write.parquet(f"{src}/instruments.parquet")
    bucket = F.ntile(4).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(S.LOADED_AT))
    staged = raw.withColumn("_b", bucket)
    for b in range(1, 5):
        staged.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(f"{src}/factor_panel.parquet")
        time.sleep(1.1)  # distinct modification times keep file order
    return src, raw


def test_panel_stream_restart_gives_batch_result(spark, data_dir, scratch_dir):
    src, raw = _delivery_folder(spark, data_dir, scratch_dir)
    root = f"{scratch_dir}/stream"
    q = jobs.start_panel_upsert(spark, src, root)
    deadline = time.time() + 120
    while time.time() < deadline and not any(p["batchId"] >= 0 and p["numInputRows"] > 0 for p in q.recentProgress):
        time.sleep(0.5)
    q.stop()
    jobs.run_to_end(jobs.start_panel_upsert(spark, src, root))
    got = store.load_result(spark, "clean_panel", root, S.PANEL_SCHEMA)
    expected, _ = ingest.clean_panel(raw, tables.read_instruments(spark, src))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_forecast_stream_scores_equal_batch_scores(spark, data_dir):
    from panelspark.operators import scores
    from panelspark.plans.common import pairs

    source = f"{data_dir}/sf0.001"
    streamed = jobs.forecast_stream_scores(spark, source)
    batch = scores.scores_per_date(pairs(spark, source), "y", "p", S.DATE, ["run_id"], missing="skip")
    assert streamed.columns == ["run_id", "datetime", "n_pairs", "msfe", "r2cs", "biascs"]
    got = sorted((r["run_id"], r["datetime"], r["n_pairs"]) for r in streamed.collect())
    want = sorted((r["run_id"], r["datetime"], r["n_pairs"]) for r in batch.collect())
    assert got == want
    joined = streamed.join(batch, ["run_id", S.DATE]).select(
        F.max(F.abs(streamed["msfe"] - batch["msfe"])).alias("d"), F.count(F.lit(1)).alias("n")
    ).collect()[0]
    assert joined["n"] == len(want) and joined["d"] < 1e-12


def test_phrase_stream_labels_each_valid_line_once(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    out = jobs.phrase_stream_sentiment(spark, source)
    parsed = ingest.parse_phrases(tables.read_phrases(spark, source))
    valid = parsed.where(F.col("reason").isNull()).count()
    assert out.count() == valid == out.select("phrase_id").distinct().count()
    assert set(r["predicted"] for r in out.select("predicted").distinct().collect()) <= set(S.SENTIMENT_LABELS)


def test_resubmissions_that_blank_a_date_remove_its_scores(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    src = f"{scratch_dir}/source"
    for name in ("factor_panel", "instruments", "model_runs"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    forecasts = spark.read.parquet(f"{source}/forecasts.parquet")
    first = forecasts.select("run_id", S.DATE).orderBy("run_id", S.DATE).limit(1).collect()[0]
    one_date = forecasts.where((F.col("run_id") == first["run_id"]) & (F.col(S.DATE) == first[S.DATE]))
    one_date.coalesce(1).write.parquet(f"{src}/forecasts.parquet")
    time.sleep(1.1)
    # Later resubmissions of every key of that date, all without a forecast value.
    blanked = one_date.select(
        (F.col("forecast_id") + 10_000_000).alias("forecast_id"),
        "run_id",
        S.DATE,
        "instrument",
        F.lit(None).cast("double").alias("y_pred"),
        (F.col("created_at") + F.expr("INTERVAL 1 DAY")).alias("created_at"),
    )
    root = f"{scratch_dir}/scores"
    q = jobs.start_forecast_scores(spark, src, root)
    q.processAllAvailable()
    before = spark.read.schema(jobs.SCORE_SCHEMA).parquet(f"{root}/scores").where(F.col("run_id").isNotNull()).count()
    blanked.coalesce(1).write.mode("append").parquet(f"{src}/forecasts.parquet")
    q.processAllAvailable()
    q.stop()
    after = spark.read.schema(jobs.SCORE_SCHEMA).parquet(f"{root}/scores").where(F.col("run_id").isNotNull()).count()
    assert before == 1 and after == 0


def test_waiting_files_are_merged_in_one_batch(spark, scratch_dir):
    src = f"{scratch_dir}/source"
    spark.createDataFrame([("1.SH", dt.date(2010, 1, 1), None)], "instrument string, list_date date, delist_date date").write.parquet(f"{src}/instruments.parquet")
    for day in (1, 2, 3):
        delivery = {S.DATE: dt.date(2020, 1, 31), S.INSTRUMENT: "1.SH", S.LOADED_AT: dt.datetime(2020, 2, day), "pb": float(day)}
        row = tuple(delivery.get(c) for c in S.PANEL_SCHEMA.fieldNames())
        spark.createDataFrame([row], S.PANEL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{src}/factor_panel.parquet")
    query = jobs.start_panel_upsert(spark, src, f"{scratch_dir}/out")
    jobs.run_to_end(query)
    assert len({p["batchId"] for p in query.recentProgress if p["numInputRows"]}) == 1
    assert [r["pb"] for r in store.load_result(spark, "clean_panel", f"{scratch_dir}/out", S.PANEL_SCHEMA).collect()] == [3.0]


def test_replaced_days_have_few_files(spark, scratch_dir):
    days = spark.range(4).select(F.date_add(F.lit(dt.date(2020, 1, 1)), F.col("id").cast("int")).alias("day"))
    rows = days.crossJoin(spark.range(400).withColumnRenamed("id", "x")).repartition(16)
    jobs.replace_days(rows, days, "day", f"{scratch_dir}/table")
    assert len(spark.read.parquet(f"{scratch_dir}/table").inputFiles()) <= 12
    assert spark.read.parquet(f"{scratch_dir}/table").where("x IS NOT NULL").count() == 1600
