"""Minimum-variance weights and joint outliers against NumPy."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators.joint_outliers import joint_distances, normal_scores
from panelspark.operators.min_variance import minimum_variance
from panelspark.plans import backtest_jobs, quality_jobs
from panelspark.plans.common import clean_panel
from panelspark.sources import store


def risk_matrices(panel):
    """Per date the stocks taking part and their risk matrix, built whole."""
    wide = panel.pivot(index=S.DATE, columns=S.INSTRUMENT, values="price_change_pct") / 100
    present = panel.assign(here=True).pivot(index=S.DATE, columns=S.INSTRUMENT, values="here").notna()
    for t, day in enumerate(wide.index):
        window = wide.iloc[max(0, t - 35) : t + 1]
        own = window.loc[:, present.iloc[t] & (window.count() >= 27) & (window.max() > window.min())]
        if own.shape[1]:
            e = ((own - own.mean()) / np.sqrt(own.count() - 1)).fillna(0).to_numpy()
            c = e.T @ e / 2
            yield day, list(own.columns), c + np.diag(np.diag(c))


def test_weights_meet_the_optimality_conditions(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    got = {d: g.set_index(S.INSTRUMENT)["weight"] for d, g in backtest_jobs.minimum_variance_weights(spark, source).toPandas().groupby(S.DATE)}
    panel = clean_panel(spark, source, ["price_change_pct", "ret_1m"]).toPandas()
    checked = 0
    for day, stocks, c in risk_matrices(panel):
        assert set(got[day].index) == set(stocks)
        w = got[day][stocks].to_numpy()
        assert w.min() >= 0 and abs(w.sum() - 1) < 1e-9
        assert (c @ w).min() >= (1 - 1e-6) * (w @ c @ w)
        checked += 1
    assert checked == len(got) > 200
    root = store.job_root(spark, source, "minimum_variance_weights")
    returns = store.load_result(spark, "returns", root).toPandas().set_index(S.DATE)["ret"]
    day = sorted(got)[50]
    known = panel[panel[S.DATE] == day].set_index(S.INSTRUMENT)["ret_1m"].fillna(0)
    assert returns[day] == pytest.approx((got[day] * known).sum())
    assert store.load_result(spark, "indicators", root).first()["n_periods"] == returns.notna().sum()


def test_later_months_never_change_weights(spark, data_dir):
    panel = clean_panel(spark, f"{data_dir}/sf0.001", ["price_change_pct"])
    early = minimum_variance(panel.where("datetime < '2006-01-01'"), *S.KEY, "price_change_pct").toPandas()
    whole = minimum_variance(panel, *S.KEY, "price_change_pct").where("datetime < '2006-01-01'").toPandas()
    both = early.merge(whole, on=S.KEY)
    assert len(both) == len(early) == len(whole) > 0
    np.testing.assert_allclose(both["weight_x"], both["weight_y"], atol=1e-9)
    assert minimum_variance(panel.limit(0), *S.KEY, "price_change_pct").count() == 0


def test_stocks_are_not_shuffled_for_their_weights(spark, data_dir):
    panel = clean_panel(spark, f"{data_dir}/sf0.001", ["price_change_pct"])
    plan = minimum_variance(panel, *S.KEY, "price_change_pct")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rows_odd_only_in_combination_are_found(spark):
    draw = np.random.default_rng(1)
    x = draw.standard_normal((3000, 4))
    x[:, 1] = x[:, 0] + 0.1 * x[:, 1]
    x[:, 2] = np.round(x[:, 2], 1)  # ties
    x[:90, 1] = -x[:90, 0]  # each value is usual, the pair isn't
    data = pd.DataFrame(x, columns=list("abcd")).assign(day=np.arange(3000) % 3, key=np.arange(3000))
    df = spark.createDataFrame(data)
    got = joint_distances(df, "day", "key", list("abcd"), 3.357).toPandas().set_index("key")["distance"].sort_index()

    ranks = data.groupby("day")[list("abcd")].rank()
    z = ((ranks - 0.5) / 1000).map(NormalDist().inv_cdf).to_numpy()
    half = z[np.argsort(got.to_numpy())[:1500]]
    moved = z - half.mean(axis=0)
    again = np.einsum("ij,jk,ik->i", moved, np.linalg.inv(np.cov(half.T)), moved)
    np.testing.assert_allclose(got, again * 3.357 / np.median(again), rtol=0.01)
    first = z[np.argsort((z**2).sum(axis=1))[:1500]]
    assert np.linalg.det(np.cov(half.T)) <= np.linalg.det(np.cov(first.T))
    planted = (np.abs(x[:, 0]) > 0.7) & (np.arange(3000) < 90)
    assert (got[planted] > 18.467).all() and (got[90:] > 18.467).mean() < 0.02

    scaled = joint_distances(df.withColumn("a", F.col("a") * 1e6), "day", "key", list("abcd"), 3.357)
    np.testing.assert_allclose(scaled.toPandas().set_index("key")["distance"].sort_index(), got)
    twins = joint_distances(df.withColumn("b", F.col("a")), "day", "key", list("abcd"), 3.357)
    assert twins.where("distance IS NOT NULL").isEmpty() and twins.count() == 3000
    assert joint_distances(df.limit(0), "day", "key", list("abcd"), 3.357).count() == 0


def test_small_groups_are_ranked_whole_and_large_ones_dealt_out(spark):
    x = np.round(np.random.default_rng(2).standard_normal((600, 2)), 1)
    data = pd.DataFrame(x, columns=["a", "b"]).assign(day=np.where(np.arange(600) < 100, "small", "large"), key=np.arange(600))
    df = spark.createDataFrame(data)
    size = data.groupby("day")["key"].transform("size")
    ranks = data.groupby("day")[["a", "b"]].rank()
    want = ranks.sub(0.5).div(size, axis=0).map(NormalDist().inv_cdf).to_numpy()
    for whole, mixed in ((1000, False), (200, True), (0, True)):
        scores = normal_scores(df, "day", "key", ["a", "b"], whole)
        np.testing.assert_allclose(np.stack(scores.toPandas().sort_values("key")["_z"].to_numpy()), want)
        plan = scores._jdf.queryExecution().optimizedPlan().toString()
        assert "FlatMapGroupsInArrow" in plan and ("Generate" in plan) == mixed  # values become rows in large groups only


def test_every_complete_panel_record_gets_a_distance(spark, data_dir):
    source = f"{data_dir}/odd"
    got = quality_jobs.panel_outlier_rows(spark, source).toPandas()
    complete = clean_panel(spark, source).dropna(subset=S.FACTORS).select(*S.KEY).toPandas()
    assert len(got.merge(complete, on=S.KEY)) == len(got) == len(complete) > 0
    assert got["distance"].median() == pytest.approx(17.338) and (got["outlier"] == (got["distance"] > 42.312)).all()
