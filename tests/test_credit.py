"""Default probabilities on later applications, and scorecard bins of odd values."""

import pytest

from panelspark.operators import scorecard
from panelspark.plans import credit_jobs
from panelspark.sources import store


def test_scores_rank_and_match_later_defaults(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    scores = credit_jobs.credit_default_scoring(spark, source)
    assert scores.where("probability is null or probability not between 0 and 1 or applied_on < '2020-01-01'").isEmpty()
    assert scores.count() == scores.select("application_id").distinct().count()
    root = store.job_root(spark, source, "credit_default_scoring")
    bands = sorted(store.load_result(spark, "reliability", root).collect(), key=lambda r: r["band"])
    assert len(bands) == 10
    error = sum(r["n"] * abs(r["predicted"] - r["observed"]) for r in bands) / sum(r["n"] for r in bands)
    assert error < 0.03 and bands[-1]["observed"] > 3 * bands[0]["observed"]
    assert store.load_result(spark, "ranking", root).collect()[0]["auc"] > 0.65


def test_bins_of_ties_and_missing_values(spark):
    values = [1.0] * 7 + [2.0, 3.0, float("nan"), float("inf"), None]
    rows = [(v, t, i % 2 == 0) for i, (v, t) in enumerate(zip(values, ["Own ", "own", " ", None] * 3))]
    df = spark.createDataFrame(rows, "x double, t string, bad boolean")
    bins = scorecard.rank_bins(df, ["x"]) | {"t": scorecard.text_bin("t")}
    found = {(r["feature"], r["bin"]): r for r in scorecard.evidence(df, bins, "bad").collect()}
    assert {k: r["n"] for k, r in found.items()} == {("x", "1"): 7, ("x", "8"): 1, ("x", "9"): 1, ("x", ""): 3, ("t", "own"): 6, ("t", ""): 6}
    assert found["x", "8"]["woe"] is None and found["t", "own"]["iv"] == pytest.approx(0)
    empty = df.limit(0)
    assert scorecard.evidence(empty, scorecard.rank_bins(empty, ["x"]), "bad").count() == 0
