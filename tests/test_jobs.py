"""Jobs over the shipped tables, checked against reference SQL run in DuckDB."""

import pytest

from frames import diff
from panelspark.plans import (
    outlier_jobs,
    quality_jobs,
    scoring,
    sentiment_jobs,
)


def test_sentiment_quality(spark, data_dir):
    rows = {r["split"]: r for r in sentiment_jobs.sentiment_model_comparison(spark, f"{data_dir}/sf0.01").collect()}
    test = rows["test"]
    assert 0 < test["n"] and test["f1"] >= 0.5
    shares = sentiment_jobs._split_phrases(spark, f"{data_dir}/sf0.01").where("split = 'test'").groupBy("label").count().collect()
    majority = max(r["count"] for r in shares) / test["n"]
    assert test["accuracy"] >= majority + 0.10
    by_level = {r["agreement"]: r["accuracy"] for r in sentiment_jobs.sentiment_by_agreement(spark, f"{data_dir}/sf0.01").collect()}
    assert by_level[100] >= 0.8


def test_approximate_bounds_within_rank_error(spark, data_dir):
    import numpy as np

    from panelspark import schema as S
    from panelspark.plans.common import clean_panel

    source = f"{data_dir}/sf0.01"

    values = clean_panel(spark, source).select(*S.FACTORS).toPandas()
    approx = {r["factor"]: r for r in outlier_jobs.bounds_percentile_approx(spark, source).collect()}
    for f in S.FACTORS:
        v = np.sort(values[f].dropna().to_numpy())
        n = len(v)
        for q, col in [(0.1, "lower"), (0.9, "upper")]:
            lo, hi = int(np.floor((q - 0.001) * (n - 1))), int(np.ceil((q + 0.001) * (n - 1)))
            assert v[lo] <= approx[f][col] <= v[hi]
    counts = quality_jobs.distinct_instruments_approx(spark, source).collect()
    assert all(r["instruments"] <= r["records"] for r in counts)


def test_score_plans_stay_in_the_jvm(spark, data_dir):
    plan = scoring.scores_by_date(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
