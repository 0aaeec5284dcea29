import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelspark.operators.splits import YearSplit, label_split, split_frames


@pytest.fixture()
def dates(spark):
    rows = []
    for y in range(1995, 2024):
        rows += [(len(rows), dt.date(y, 1, 1)), (len(rows) + 1, dt.date(y, 12, 31))]
    rows.append((len(rows), None))
    return spark.createDataFrame(rows, "row_id long, datetime date")


def _counts(df, split):
    got = {r["split"]: r["count"] for r in label_split(df, "datetime", split).groupBy("split").count().collect()}
    return tuple(got.get(k, 0) for k in ("train", "valid", "test", None))


@pytest.mark.parametrize(
    "split, expected",
    [
        (YearSplit(2020, None, 2, 2), (46, 4, 4, 5)),
        (YearSplit(2020, 0, 2, 2), (46, 4, 4, 5)),
        (YearSplit(2020, 5, 2, 2), (10, 4, 4, 41)),
        (YearSplit(2020, 30, 2, 2), (32, 4, 4, 19)),
        (YearSplit(2020, None, None, 2), (50, 0, 4, 5)),
        (YearSplit(2020, None, 0, 2), (50, 0, 4, 5)),
        (YearSplit(2020, None, -1, 2), (50, 0, 4, 5)),
    ],
)
def test_split_counts(dates, split, expected):
    assert _counts(dates, split) == expected


def test_cap_and_disjoint(dates):
    a = label_split(dates, "datetime", YearSplit(2020, 30, 2, 2)).collect()
    b = label_split(dates, "datetime", YearSplit(2020, 16, 2, 2)).collect()
    assert [r["split"] for r in a] == [r["split"] for r in b]
    frames = split_frames(dates, "datetime", YearSplit(2020, None, 2, 2))
    ids = [set(r["row_id"] for r in f.collect()) for f in frames.values()]
    assert not (ids[0] & ids[1] or ids[0] & ids[2] or ids[1] & ids[2])


def test_negative_spans_rejected():
    with pytest.raises(ValueError):
        YearSplit(2020, -1, 2, 2)
    with pytest.raises(ValueError):
        YearSplit(2020, None, 2, -2)


def test_split_filter_reaches_scan(spark, data_dir, scratch_dir):
    path = f"{data_dir}/sf0.001/orders.parquet"
    df = spark.read.parquet(path).withColumn("d", F.col("o_orderdate").cast("date"))
    frames = split_frames(spark.read.parquet(path), "o_orderdate", YearSplit(2000, None, 2, 2))
    plan = frames["test"]._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "o_orderdate" in plan.split("PushedFilters")[1]
    assert df.count() > 0
