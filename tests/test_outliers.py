import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.operators import outliers
from panelspark.operators.quantiles import ACCURACY, _brackets, order_statistics, quantiles
from panelspark.sources import store

X = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 100.0, None]
Z = [5.0] * 9 + [9.0, None]


@pytest.fixture()
def frame(spark):
    return spark.createDataFrame([(i, x, z) for i, (x, z) in enumerate(zip(X, Z))], "row_id long, x double, z double")


def _bounds(df):
    return {r["factor"]: (r["lower"], r["upper"]) for r in df.collect()}


def test_bounds_by_method(frame):
    p = _bounds(outliers.percentile_bounds(frame, ["x", "z"], 0.1, 0.9))
    assert p["x"] == pytest.approx((1.9, 18.1)) and p["z"] == pytest.approx((5.0, 5.4))
    assert _bounds(outliers.percentile_bounds(frame, ["x"]))["x"] == pytest.approx((1.45, 59.05))
    m = _bounds(outliers.fit_bounds(frame, ["x", "z"], "MAD"))
    assert m["x"] == pytest.approx((-7.0, 18.0)) and m["z"] == pytest.approx((5.0, 5.0))
    s = _bounds(outliers.fit_bounds(frame, ["x", "z"], "Sigma"))
    assert s["x"] == pytest.approx((-75.957172, 104.957172), abs=1e-6)
    assert s["z"] == pytest.approx((1.605267, 9.194733), abs=1e-6)


def test_trim_and_clip(frame):
    for method, kept_x, kept_z in [("Percentile", 8, 0), ("MAD", 9, 0), ("Sigma", 10, 10)]:
        b = outliers.fit_bounds(frame, ["x", "z"], method, lo=0.1, hi=0.9)
        got = {}
        for r in outliers.trim(frame, b, ["row_id"], ["x", "z"]).collect():
            got[r["factor"]] = got.get(r["factor"], 0) + 1
        assert (got.get("x", 0), got.get("z", 0)) == (kept_x, kept_z)
        clipped = outliers.clip(frame, b, ["x", "z"]).orderBy("row_id").collect()
        assert len(clipped) == 11 and clipped[-1]["x"] is None
        again = outliers.clip(outliers.clip(frame, b, ["x", "z"]), b, ["x", "z"]).orderBy("row_id").collect()
        assert [r["x"] for r in again] == [r["x"] for r in clipped]


def test_stored_bounds_apply_to_new_rows(spark, frame, scratch_dir):
    bounds = outliers.fit_bounds(frame, ["x"], "MAD")
    store.save_result(bounds, "mad", scratch_dir)
    stored = store.load_result(spark, "mad", scratch_dir)
    new = spark.createDataFrame([(v,) for v in [-10.0, -7.0, 0.0, 18.0, 50.0, None]], "x double")
    for b in (bounds, stored):
        assert [r["x"] for r in outliers.clip(new, b, ["x"]).collect()] == [-7.0, -7.0, 0.0, 18.0, 18.0, None]
        assert [r["value"] for r in outliers.trim(new, b, [], ["x"]).collect()] == [0.0]
    store.save_result(bounds, "mad", scratch_dir)
    assert store.load_result(spark, "mad", scratch_dir).count() == 1


def test_errors(frame):
    with pytest.raises(ValueError):
        outliers.fit_bounds(frame, ["x"], "IQR")
    with pytest.raises(ValueError):
        outliers.percentile_bounds(frame, ["x"], 0.9, 0.1)
    with pytest.raises(ValueError):
        outliers.mad_bounds(frame, ["x"], -1)


@pytest.mark.parametrize("accuracy", [20_000, 500])
def test_exact_quantiles_match_numpy(spark, accuracy):
    # Heavy-tailed groups of very different sizes, one with half its values tied; the coarser sketch brackets the larger ones.
    rng = np.random.default_rng(5)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 7), ("d", 3000), ("e", 6000)]:
        x = rng.standard_t(2, n)
        if g == "e":
            x[: n // 2] = 0.25
        rows += [(g, float(v)) for v in x]
    rows += [("c", float("nan")), ("c", None), ("f", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = {"q00": 0.0, "q01": 0.01, "q10": 0.1, "q50": 0.5, "q90": 0.9, "q100": 1.0}
    columns = {name: ("x", q) for name, q in probs.items()}
    got = quantiles(df, ["g"], columns, accuracy).toPandas().set_index("g").sort_index()
    pdf = pd.DataFrame(rows, columns=["g", "x"]).dropna()
    exp = pdf.groupby("g")["x"].quantile(list(probs.values())).unstack()
    assert list(got.index) == ["a", "b", "c", "d", "e", "f"] and got.loc["f"].isna().all()
    assert np.allclose(got[list(probs)].values[:5], exp.values, rtol=1e-12, atol=1e-12)
    whole = quantiles(df, [], columns, accuracy).first()
    assert list(whole) == pytest.approx(list(pdf["x"].quantile(list(probs.values()))), rel=1e-12)


def test_quantiles_of_many_tied_values(spark):
    # 400,000 rows: one column with nine values in ten equal, one with 50 distinct values.
    df = spark.range(400_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") / 7.0).otherwise(5.0).alias("x"), (F.col("id") % 50).alias("y")
    )
    got = quantiles(df, [], {f"{c}{q}": (c, q / 100) for c in "xy" for q in (1, 10, 50, 95)}).first()
    ids = np.arange(400_000)
    values = {"x": np.where(ids % 10 == 0, ids / 7.0, 5.0), "y": ids % 50}
    assert list(got) == pytest.approx([np.quantile(values[c], q / 100) for c in "xy" for q in (1, 10, 50, 95)], rel=1e-12)


def test_order_statistic_positions(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [3, 1, 2, 2, 5]], "g int, x double")
    targets = {"first": ("x", 0.0, "0"), "last": ("x", 1.0, "{n} - 1"), "beyond": ("x", 1.0, "{n}")}
    r = order_statistics(df, ["g"], targets).collect()[0]
    assert (r["first"], r["first_next"], r["last"], r["last_next"], r["beyond"], r["last_n"]) == (1.0, 2.0, 5.0, None, None, 5)
    empty = order_statistics(df.limit(0), [], targets).collect()[0]
    assert (empty["first"], empty["first_n"]) == (None, 0)


def test_sketches_sent_to_one_task_are_small(spark):
    rows = spark.range(0, 800_000, 1, 200).selectExpr("rand(3) AS x")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = _brackets(rows, [], [("x", 0.5, "")], ACCURACY)
        assert found.collect()[0]["_n0"] == 800_000
        node = found._jdf.queryExecution().executedPlan()
        while not node.nodeName().startswith("Exchange"):
            node = node.children().head()
        assert node.metrics().apply("dataSize").value() < 2_500_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_grouped_sketches_sent_to_one_task_are_small(spark):
    rows = spark.range(0, 800_000, 1, 200).selectExpr("1 AS g", "rand(3) AS x")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = _brackets(rows, ["g"], [("x", 0.5, "")], ACCURACY)
        assert found.collect()[0]["_n0"] == 800_000
        node = found._jdf.queryExecution().executedPlan()
        while not node.nodeName().startswith("Exchange"):
            node = node.children().head()
        assert node.metrics().apply("dataSize").value() < 2_500_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_small_groups_need_no_sketches(spark, monkeypatch):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame({"g": np.repeat(["a", "b", "c"], [3, 900, 4000]), "x": rng.standard_t(2, 4903), "y": rng.random(4903).round(2)})
    df = spark.createDataFrame(pdf)
    probs = {"x10": ("x", 0.1), "x50": ("x", 0.5), "y50": ("y", 0.5)}
    exp = np.column_stack([pdf.groupby("g")[c].quantile(q) for c, q in probs.values()])
    mixed = quantiles(df, ["g"], probs, accuracy=100).toPandas().set_index("g").sort_index()
    np.testing.assert_allclose(mixed, exp, rtol=1e-12)

    def no_sketch(*args):
        raise AssertionError("small groups were sketched")

    monkeypatch.setattr("panelspark.operators.quantiles._brackets", no_sketch)
    small = quantiles(df, ["g"], probs).toPandas().set_index("g").sort_index()
    np.testing.assert_allclose(small, exp, rtol=1e-12)
