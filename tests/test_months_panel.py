import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelspark.functions import months
from panelspark.operators.panel_ops import select_panel, stack_horizons, stack_pairs

D = dt.date


@pytest.mark.parametrize(
    "label, expected",
    [
        ("2021-04", (D(2021, 3, 1), D(2021, 3, 31), D(2021, 5, 1), D(2021, 5, 31))),
        ("2021-04-15", (D(2021, 3, 1), D(2021, 3, 31), D(2021, 5, 1), D(2021, 5, 31))),
        ("2021-01", (D(2020, 12, 1), D(2020, 12, 31), D(2021, 2, 1), D(2021, 2, 28))),
        ("2021-12", (D(2021, 11, 1), D(2021, 11, 30), D(2022, 1, 1), D(2022, 1, 31))),
        ("2020-03", (D(2020, 2, 1), D(2020, 2, 29), D(2020, 4, 1), D(2020, 4, 30))),
        ("1900-3", (D(1900, 2, 1), D(1900, 2, 28), D(1900, 4, 1), D(1900, 4, 30))),
        ("2021-13", (None, None, None, None)),
        ("", (None, None, None, None)),
        (None, (None, None, None, None)),
    ],
)
def test_adjacent_month_bounds(spark, label, expected):
    df = spark.createDataFrame([(label,)], "m string")
    d = months.month_of_string(F.col("m"))
    r = df.select(
        months.shifted_month_start(d, -1), months.shifted_month_end(d, -1), months.shifted_month_start(d, 1), months.shifted_month_end(d, 1)
    ).collect()[0]
    assert tuple(r) == expected


def test_labels_around_anchor(spark):
    df = spark.createDataFrame([(D(2024, 3, 31),)], "d date")
    d = F.col("d")
    r = df.select(*[months.month_label(d, k) for k in range(-2, 3)], months.month_start(d), months.month_end(d)).collect()[0]
    assert list(r) == ["2024-01", "2024-02", "2024-03", "2024-04", "2024-05", D(2024, 3, 1), D(2024, 3, 31)]


def test_select_and_stack(spark):
    df = spark.createDataFrame([(D(2021, 1, 31), "A", "x", 0.1, None, float("nan"), 1.0, 2.0)], "datetime date, instrument string, industry_name string, ret_1m double, ret_3m double, ret_5m double, ret_10m double, pb double")
    sel = select_panel(df, factors=["pb"])
    assert sel.columns == ["datetime", "instrument", "industry_name", "target", "pb"]
    stacked = stack_horizons(df, ["datetime", "instrument"], {"1M": "ret_1m", "3M": "ret_3m", "5M": "ret_5m", "10M": "ret_10m"}).collect()
    assert len(stacked) == 4 and stacked[1]["y_true"] is None
    two = stack_pairs(
        spark.createDataFrame([(1, 1.0, 2.0, 3.0, 4.0), (2, 3.0, 4.0, 5.0, 6.0)], "k int, y1 double, y2 double, p1 double, p2 double"),
        ["k"],
        {"a": ("y1", "p1"), "b": ("y2", "p2")},
    )
    assert sorted((r["y"], r["p"]) for r in two.collect()) == [(1.0, 3.0), (2.0, 4.0), (3.0, 5.0), (4.0, 6.0)]
