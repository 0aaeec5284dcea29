import pytest
from pyspark.sql import functions as F

from panelspark.operators import scores

# Two dates of truths, forecasts and weights with hand-worked scores.
ROWS = [
    ("d1", 1.0, 2.0, 1.0), ("d1", 2.0, 2.0, 1.0), ("d1", 3.0, 4.0, 1.0), ("d1", 4.0, 4.0, 5.0),
    ("d2", 0.0, 10.0, 1.0), ("d2", 2.0, 11.0, 1.0), ("d2", 4.0, 12.0, 1.0),
]
SCHEMA = "d string, y double, p double, w double"


def _one(df):
    return df.collect()[0].asDict()


@pytest.fixture()
def pairs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_per_date_scores(pairs):
    got = {r["d"]: r for r in scores.scores_per_date(pairs, "y", "p", "d").collect()}
    assert got["d1"]["msfe"] == pytest.approx(1 / 4)
    assert got["d1"]["r2cs"] == pytest.approx(4 / 5)
    assert got["d1"]["biascs"] == pytest.approx(1)
    assert got["d2"]["msfe"] == pytest.approx(2 / 3)
    assert got["d2"]["r2cs"] == pytest.approx(3 / 4)
    assert got["d2"]["biascs"] == pytest.approx(2)


def test_mean_over_dates_and_pooled(pairs):
    mean = _one(scores.scores_by_date(pairs, "y", "p", "d"))
    assert (mean["msfe"], mean["r2cs"], mean["biascs"]) == pytest.approx((11 / 24, 31 / 40, 3 / 2))
    pooled = _one(scores.pooled_scores(pairs, "y", "p"))
    assert (pooled["msfe"], pooled["r2cs"], pooled["biascs"]) == pytest.approx((888 / 49, -397 / 47, 4 / 405))


def test_weighted(pairs):
    d1 = [r for r in scores.scores_per_date(pairs, "y", "p", "d", weight="w").collect() if r["d"] == "d1"][0]
    assert (d1["msfe"], d1["r2cs"], d1["biascs"]) == pytest.approx((1 / 2, 6 / 7, 5 / 4))
    mean = _one(scores.scores_by_date(pairs, "y", "p", "d", weight="w"))
    assert (mean["msfe"], mean["r2cs"], mean["biascs"]) == pytest.approx((7 / 12, 45 / 56, 13 / 8))
    scalar = _one(scores.scores_by_date(pairs, "y", "p", "d", weight=2))
    assert (scalar["msfe"], scalar["r2cs"], scalar["biascs"]) == pytest.approx((11 / 12, 31 / 40, 3 / 2))


def test_one_row_date_and_skip(spark, pairs):
    extra = pairs.unionByName(spark.createDataFrame([("d3", 5.0, 1.0, 1.0)], SCHEMA))
    mean = _one(scores.scores_by_date(extra, "y", "p", "d"))
    assert mean["msfe"] == pytest.approx(11 / 36)
    assert mean["r2cs"] is None and mean["biascs"] is None
    skip = _one(scores.scores_by_date(extra, "y", "p", "d", missing="skip"))
    assert (skip["msfe"], skip["r2cs"], skip["biascs"]) == pytest.approx((11 / 36, 31 / 40, 3 / 2))
    assert skip["n_dates_r2cs"] == 2 and skip["n_dates_msfe"] == 3


@pytest.mark.parametrize("bad", [None, float("nan")])
def test_missing_forecast_propagates_or_skips(spark, pairs, bad):
    extra = pairs.unionByName(spark.createDataFrame([("d1", 2.5, bad, 1.0)], SCHEMA))
    mean = _one(scores.scores_by_date(extra, "y", "p", "d"))
    assert mean["msfe"] is None and mean["r2cs"] is None and mean["biascs"] is None
    skip = _one(scores.scores_by_date(extra, "y", "p", "d", missing="skip"))
    assert (skip["msfe"], skip["r2cs"], skip["biascs"]) == pytest.approx((11 / 24, 31 / 40, 3 / 2))


def test_laws(pairs):
    base = _one(scores.scores_by_date(pairs, "y", "p", "d"))
    shifted = _one(scores.scores_by_date(pairs.withColumn("p", F.col("p") + 7.5), "y", "p", "d"))
    assert [shifted[m] for m in scores.METRICS] == pytest.approx([base[m] for m in scores.METRICS])
    perfect = _one(scores.scores_by_date(pairs.withColumn("p", F.col("y")), "y", "p", "d"))
    assert [perfect[m] for m in scores.METRICS] == pytest.approx([0, 1, 1])
    shuffled = _one(scores.scores_by_date(pairs.repartition(5).orderBy(F.rand(3)), "y", "p", "d"))
    assert [shuffled[m] for m in scores.METRICS] == pytest.approx([base[m] for m in scores.METRICS])


def test_evaluate_names_and_errors(pairs):
    assert scores.evaluate(pairs, "y", "p", date="d").columns == ["msfe"]
    assert scores.evaluate(pairs, "y", "p", date="d", metric="all").columns == list(scores.METRICS)
    with pytest.raises(ValueError):
        scores.evaluate(pairs, "y", "p", date="d", metric="mse")
    with pytest.raises(ValueError):
        scores.evaluate(pairs, "y", "p", missing="drop")


def test_hot_date_is_combined_before_the_shuffle(spark):
    # One date holds a third of the rows; its scores must be reduced map-side.
    import numpy as np

    rng = np.random.default_rng(2)
    rows = [("hot", float(a), float(b), 1.0) for a, b in rng.normal(size=(3000, 2))]
    rows += [(f"d{i % 60}", float(a), float(b), 1.0) for i, (a, b) in enumerate(rng.normal(size=(6000, 2)))]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    out = scores.scores_per_date(df, "y", "p", "d")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_var_pop" in plan or "partial_covar_pop" in plan
    hot = [r for r in out.collect() if r["d"] == "hot"][0]
    y, p = np.array([r[1] for r in rows[:3000]]), np.array([r[2] for r in rows[:3000]])
    assert hot["msfe"] == pytest.approx(np.var(y - p))
    assert hot["biascs"] == pytest.approx(np.cov(y, p, bias=True)[0, 1] / np.var(p))


def test_weight_scaling_law(pairs):
    base = _one(scores.scores_by_date(pairs, "y", "p", "d", weight="w"))
    scaled = _one(scores.scores_by_date(pairs.withColumn("w", F.col("w") * 3.5), "y", "p", "d", weight="w"))
    assert scaled["msfe"] == pytest.approx(3.5 * base["msfe"])
    assert (scaled["r2cs"], scaled["biascs"]) == pytest.approx((base["r2cs"], base["biascs"]))
