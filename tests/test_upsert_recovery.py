"""An upsert that stops between its steps loses, doubles and sets back nothing, whatever batch comes next."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators.linear import Prep, predict_expr
from panelspark.plans import scoring
from panelspark.sources import store

SCHEMA = T.StructType(
    [T.StructField("day", T.IntegerType()), T.StructField("key", T.IntegerType()), T.StructField("version", T.IntegerType())]
)


def _upsert(spark, path, rows, token="batch"):
    store.upsert_latest(spark, path, spark.createDataFrame(rows, SCHEMA), ["day", "key"], ["version"], "day", SCHEMA, token)


def _rows(spark, path):
    return sorted(tuple(r) for r in store.read_at(spark, path, SCHEMA).collect())


@pytest.mark.parametrize("stop_at", ["_replace_partitions", "mark", "_delete_own"])
def test_next_batch_completes_a_stopped_one(spark, scratch_dir, monkeypatch, stop_at):
    path = f"{scratch_dir}/table"
    _upsert(spark, path, [(1, 1, 1), (2, 1, 1)])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(store, stop_at, stop)
        with pytest.raises(KeyboardInterrupt):
            _upsert(spark, path, [(1, 1, 2), (1, 2, 2)])
    _upsert(spark, path, [(1, 1, 3), (3, 1, 3)])
    assert _rows(spark, path) == [(1, 1, 3), (1, 2, 2), (2, 1, 1), (3, 1, 3)]
    _upsert(spark, path, [(1, 2, 4)])
    _upsert(spark, path, [(1, 2, 4), (2, 1, 0)])
    assert _rows(spark, path) == [(1, 1, 3), (1, 2, 4), (2, 1, 1), (3, 1, 3)]


def test_scores_read_only_their_columns(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    plan = scoring.msfe_pooled(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    (panel,) = {line for line in plan.splitlines() if "factor_panel" in line and "ReadSchema" in line}
    schema = panel.split("ReadSchema: ")[1]
    assert "ret_1m" in schema and "loaded_at" in schema
    assert "roe" not in schema and "industry_name" not in schema


def test_constant_factor_is_standardised_to_zero(spark):
    prep = Prep(["f"], "w")
    prep.bounds, prep.mean, prep.std = {"a": {"f": (1.0, 1.0)}}, {"a": {"f": 1.0}}, {"a": {"f": 0.0}}
    df = spark.createDataFrame([("a", 1.0), ("a", None)], "w string, f double").select(prep.z("f").alias("z"))
    assert [r["z"] for r in df.collect()] == [0.0, None]
    with pytest.raises(ValueError, match="no training row"):
        predict_expr({}, "w", [])
