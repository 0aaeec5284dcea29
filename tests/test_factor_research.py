"""Factor premia, price history and the traded strategy against NumPy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators import portfolio
from panelspark.operators.premia import mean_premia, premia_by_date
from panelspark.operators.price_history import price_history
from panelspark.plans import backtest_jobs, factor_jobs
from panelspark.plans.common import clean_panel
from panelspark.sources import store

FACTORS = ["a", "b", "c"]


def plain_slopes(rows):
    y, z, used = rows["y"].to_numpy(), [], []
    for f in FACTORS:
        x = rows[f].clip(rows[f].quantile(0.1), rows[f].quantile(0.9))
        if x.nunique() > 1:
            used.append(f)
            z.append(((x - x.mean()) / x.std()).fillna(0).to_numpy())
    x = np.column_stack([np.ones(len(y)), *z])
    return dict(zip(used, np.linalg.lstsq(x, y, rcond=None)[0][1:])) if np.linalg.matrix_rank(x) == x.shape[1] else {}


def test_premia_equal_a_regression_per_date(spark):
    draw = np.random.default_rng(3)
    parts = []
    for day, n in enumerate([40, 60, 25, 24, 50, 50]):
        part = pd.DataFrame(draw.standard_t(3, (n, 4)), columns=["y", *FACTORS])
        part.insert(0, "d", day)
        parts.append(part)
    parts[1].loc[::7, "a"] = np.nan
    parts[4]["b"] = 1.5  # doesn't vary
    parts[5]["c"] = parts[5]["a"] * -1000  # no unique slopes
    parts[0].loc[len(parts[0])] = [0, np.nan, 9, 9, 9]
    data = pd.concat(parts)
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in r) for r in data.to_numpy()], "d double, y double, a double, b double, c double")
    found = premia_by_date(df, "d", FACTORS, "y")
    expected = {(d, f): s for d, g in data.dropna(subset="y").groupby("d") if len(g) >= 25 for f, s in plain_slopes(g).items()}
    got = {(r["d"], r["factor"]): r["slope"] for r in found.collect()}
    assert {d for d, _ in got} == {0, 1, 2, 4} and got == pytest.approx(expected, rel=1e-9)
    scaled = premia_by_date(df.withColumn("a", df["a"] * 1e6), "d", FACTORS, "y")
    assert {(r["d"], r["factor"]): r["slope"] for r in scaled.collect()} == pytest.approx(expected, rel=1e-9)
    means = {r["factor"]: r for r in mean_premia(found, [*FACTORS, "unknown"]).collect()}
    b = np.array([s for (_, f), s in expected.items() if f == "b"])
    assert means["b"]["n_dates"] == 3 and means["b"]["premium"] == pytest.approx(b.mean())
    assert means["b"]["t_stat"] == pytest.approx(b.mean() / (b.std(ddof=1) / np.sqrt(3)))
    assert means["unknown"]["n_dates"] == 0 and means["unknown"]["premium"] is None


def test_later_months_never_change_price_history(spark, data_dir):
    panel = clean_panel(spark, f"{data_dir}/sf0.001", ["price_change_pct"])
    cut = dt.date(2012, 6, 30)
    whole = price_history(panel, *S.KEY, "price_change_pct").where(F.col(S.DATE) <= cut)
    early = price_history(panel.where(F.col(S.DATE) <= cut), *S.KEY, "price_change_pct")
    assert sorted(map(str, whole.collect())) == sorted(map(str, early.collect()))


def test_turnover_counts_sold_out_and_turned_stocks(spark):
    dates = spark.createDataFrame([(1,), (2,), (3,), (4,)], "d int")
    held = spark.createDataFrame([(1, "x", 1.0), (1, "y", -1.0), (2, "y", 1.0), (2, "z", -1.0), (4, "z", -1.0)], "d int, k string, weight double")
    rets = spark.createDataFrame([(1, "x", 0.1), (1, "y", 0.3), (2, "y", 0.2), (2, "z", None), (3, "q", 9.0)], "d int, k string, r double")
    rows = {r["d"]: r for r in portfolio.net_returns(dates, held, rets, "d", "k", "r").collect()}
    assert [rows[d]["turnover"] for d in (1, 2, 3, 4)] == [2.0, 4.0, 2.0, 1.0]
    assert rows[1]["gross"] == pytest.approx(-0.2) and [rows[d]["gross"] for d in (2, 3, 4)] == [None] * 3
    assert [rows[d]["wealth"] for d in (1, 2, 3, 4)] == pytest.approx([1 - 0.2 - 0.002] * 4)


def test_strategy_follows_its_stored_forecasts(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    got = backtest_jobs.walk_forward_strategy(spark, source).toPandas().sort_values(S.DATE)
    root = store.job_root(spark, source, "walk_forward_strategy")
    rows = store.load_result(spark, "forecasts", root).join(clean_panel(spark, source, ["ret_1m"]), S.KEY, "left").toPandas()
    before, wealth, expected = {}, 1.0, []
    for date, day in rows.groupby(S.DATE):
        decile = (10 * (day["y_pred"].rank(method="min") - 1) // len(day)) + 1
        top, bottom = day[decile == 10], day[decile == 1]
        weights = dict.fromkeys(top[S.INSTRUMENT], 1 / len(top)) | dict.fromkeys(bottom[S.INSTRUMENT], -1 / len(bottom))
        turnover = sum(abs(weights.get(k, 0) - before.get(k, 0)) for k in weights | before)
        gross = top["ret_1m"].mean() - bottom["ret_1m"].mean()
        net = gross - 0.001 * turnover
        wealth *= 1 + (0 if np.isnan(net) else net)
        expected.append((gross, turnover, net, wealth))
        before = weights
    np.testing.assert_allclose(got[["gross", "turnover", "net", "wealth"]].to_numpy(float), expected, rtol=1e-9)
    known = got["net"].dropna()
    stored = store.load_result(spark, "indicators", root).collect()[0]
    assert stored["n_periods"] == len(known) and stored["volatility_ann"] == pytest.approx(known.std() * 12**0.5)


def test_contributions_add_up_to_the_long_short_return(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    got = factor_jobs.return_attribution(spark, source).toPandas()
    assert set(got["source"]) == {*S.FACTORS, "specific"} and not got.duplicated(["run_id", S.DATE, "source"]).any()
    total = got.groupby(["run_id", S.DATE])["contribution"].sum()
    traded = backtest_jobs.long_short_returns(spark, source).toPandas().set_index(["run_id", S.DATE])["long_short"].dropna()
    assert len(total) > 100 and set(total.index) <= set(traded.index)
    np.testing.assert_allclose(total, traded[total.index], atol=1e-12)

    # One date of one run, from the definition.
    run, day = total.index[len(total) // 2]
    months = spark.read.parquet(f"{source}/model_runs.parquet").where(F.col("run_id") == int(run)).first()["horizon"]
    rows = clean_panel(spark, source).where(F.col(S.DATE) == day).toPandas().set_index(S.INSTRUMENT).dropna(subset=[S.HORIZONS[months]])
    z, y = {}, rows[S.HORIZONS[months]]
    for f in S.FACTORS:
        x = rows[f].clip(rows[f].quantile(0.1), rows[f].quantile(0.9))
        z[f] = ((x - x.mean()) / x.std()).fillna(0)
    z = pd.DataFrame(z)
    slopes = np.linalg.lstsq(np.column_stack([np.ones(len(z)), z]), y, rcond=None)[0][1:]
    from panelspark.plans.common import pairs

    p = pairs(spark, source).where((F.col("run_id") == int(run)) & (F.col(S.DATE) == day)).toPandas().set_index(S.INSTRUMENT)["p"].dropna()
    decile = 10 * (p.rank(method="min") - 1) // len(p) + 1
    top, bottom = (z.loc[z.index.intersection(p.index[decile == d])].mean() for d in (10, 1))
    mine = got[(got["run_id"] == run) & (got[S.DATE] == day)].set_index("source").loc[S.FACTORS]
    np.testing.assert_allclose(mine["exposure"], top - bottom, atol=1e-9)
    np.testing.assert_allclose(mine["contribution"], (top - bottom) * slopes, atol=1e-9)
