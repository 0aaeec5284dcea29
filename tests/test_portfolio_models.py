import math

import numpy as np
import pandas as pd
import pytest

from panelspark.operators import linear, portfolio


def test_deciles_match_rank_rule(spark):
    rng = np.random.default_rng(9)
    rows = []
    for g, n in [(1, 1), (2, 7), (3, 23), (4, 400)]:
        p = np.round(rng.normal(size=n), 1)  # rounding makes ties
        y = rng.normal(size=n)
        y[::5] = np.nan
        rows += [(g, float(a), None if np.isnan(b) else float(b)) for a, b in zip(p, y)]
    rows.append((4, None, 1.0))
    df = spark.createDataFrame(rows, "g int, p double, y double")
    got = {(r["g"], r["decile"]): (r["n"], r["ret"]) for r in portfolio.decile_returns(df, ["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "p", "y"]).dropna(subset=["p"])
    pdf["rank"] = pdf.groupby("g")["p"].rank(method="min")
    pdf["n"] = pdf.groupby("g")["p"].transform("count")
    pdf["decile"] = np.floor(10 * (pdf["rank"] - 1) / pdf["n"]).astype(int) + 1
    exp = pdf.groupby(["g", "decile"]).agg(n=("p", "size"), ret=("y", "mean"))
    assert set(got) == set(exp.index)
    for key, (n, ret) in got.items():
        assert n == exp.loc[key, "n"]
        e = exp.loc[key, "ret"]
        assert (ret is None and math.isnan(e)) or ret == pytest.approx(e)


def test_wealth_drawdown_indicators(spark):
    r = [0.1, -0.2, 0.05, None, 0.3]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(r)], "run int, d int, long_short double")
    w = [x["wealth"] for x in portfolio.wealth_series(df, ["run"], "d").orderBy("d").collect()]
    assert w == pytest.approx([1.1, 0.88, 0.924, 1.2012])
    dd = [x["drawdown"] for x in portfolio.drawdown_series(df, ["run"], "d").orderBy("d").collect()]
    assert dd == pytest.approx([0.0, 0.88 / 1.1 - 1, 0.924 / 1.1 - 1, 0.0])
    ind = portfolio.indicators(df, ["run"], "d").collect()[0]
    x = np.array([0.1, -0.2, 0.05, 0.3])
    assert ind["n_periods"] == 4
    assert ind["cumulative_return"] == pytest.approx(np.prod(1 + x) - 1)
    assert ind["volatility_ann"] == pytest.approx(x.std(ddof=1) * math.sqrt(12))
    assert ind["sharpe"] == pytest.approx(x.mean() / x.std(ddof=1) * math.sqrt(12))
    assert ind["sortino"] == pytest.approx(x.mean() / math.sqrt(np.mean(np.minimum(x, 0) ** 2)) * math.sqrt(12))
    assert ind["omega"] == pytest.approx(0.45 / 0.2)
    assert ind["max_drawdown"] == pytest.approx(0.88 / 1.1 - 1)


def _design(spark, n=400, k=3, seed=1):
    rng = np.random.default_rng(seed)
    z = rng.normal(size=(n, k))
    y = 0.3 + z @ np.array([1.0, -0.5, 0.0]) + 0.1 * rng.normal(size=n)
    rows = [(0, float(t), *map(float, zr)) for t, zr in zip(y, z)]
    cols = [f"z{i}" for i in range(k)]
    df = spark.createDataFrame(rows, "w int, y double, " + ", ".join(f"{c} double" for c in cols))
    return df, z, y, cols


def test_least_squares_and_ridge_match_numpy(spark):
    df, z, y, cols = _design(spark)
    g = linear.gram(df, "w", cols, "y")[0]
    a, b = linear.solve_ridge(g, 0.0)
    x = np.column_stack([np.ones(len(y)), z])
    ref = np.linalg.lstsq(x, y, rcond=None)[0]
    assert [a, *b] == pytest.approx(list(ref))
    a2, b2 = linear.solve_ridge(g, 10.0)
    zc, yc = z - z.mean(0), y - y.mean()
    ref2 = np.linalg.solve(zc.T @ zc + 10 * np.eye(3), zc.T @ yc)
    assert list(b2) == pytest.approx(list(ref2))


def test_gram_sums_leave_each_task_as_one_row_per_group(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.normal(size=(600, 3)), columns=["y", "z0", "z1"]).assign(w=np.arange(600) % 3)
    sums = linear.gram_sums(spark.createDataFrame(pdf).repartition(4), ["w"], ["z0", "z1"], "y")
    for r in sums.collect():
        own = pdf[pdf["w"] == r["w"]]
        got = [r["n"], r["ys"], r["s1"], r["y0"], r["p0_1"]]
        assert got == pytest.approx([200, own["y"].sum(), own["z1"].sum(), own["z0"] @ own["y"], own["z0"] @ own["z1"]])
    assert "MapInPandas" in sums._jdf.queryExecution().executedPlan().toString()


def test_factors_of_several_windows_are_prepared_in_batches(spark):
    prep = linear.Prep(["a", "b"], "w")
    prep.bounds = {0: {"a": (0.0, 4.0), "b": (1.0, 1.0)}, 1: {"a": (None, None), "b": (0.0, 9.0)}}
    prep.mean = {0: {"a": 2.0, "b": 1.0}, 1: {"a": 1.0, "b": 3.0}}
    prep.std = {0: {"a": 2.0, "b": 0.0}, 1: {"a": 0.5, "b": 3.0}}
    rows = [(1, 0, 9.0, 5.0), (2, 0, -9.0, 1.0), (3, 1, 9.0, 12.0), (4, 1, float("nan"), 3.0), (5, 2, 1.0, 1.0), (6, 0, None, 1.0)]
    got = prep.design(spark.createDataFrame(rows, "id int, w int, a double, b double"), ["id"])
    want = [(1, 1.0, 0.0), (2, -1.0, 0.0), (3, 16.0, 2.0), (4, None, 0.0), (5, None, None)]
    assert sorted(tuple(r) for r in got.collect()) == want
    assert "CASE WHEN" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_lasso_satisfies_optimality(spark):
    df, z, y, cols = _design(spark)
    g = linear.gram(df, "w", cols, "y")[0]
    alpha = 0.2
    a, b = linear.solve_lasso(g, alpha)
    resid = y - a - z @ b
    grad = -(z.T @ resid) / len(y)
    for j in range(len(b)):
        if abs(b[j]) > 1e-10:
            assert grad[j] == pytest.approx(-alpha * np.sign(b[j]), abs=1e-8)
        else:
            assert abs(grad[j]) <= alpha + 1e-8
    assert abs(resid.mean()) < 1e-10
