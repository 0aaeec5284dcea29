import datetime as dt

from panelspark.plans.segmentation_jobs import customer_features, customer_segmentation


def test_customer_features(spark):
    customers = spark.createDataFrame([(1, 10.0), (2, -5.0), (3, None)], "c_custkey long, c_acctbal double")
    orders = spark.createDataFrame(
        [(1, 100.0, dt.datetime(2020, 1, 1)), (1, 50.0, dt.datetime(2020, 3, 1)), (2, 20.0, dt.datetime(2020, 2, 1))],
        "o_custkey long, o_totalprice double, o_orderdate timestamp_ntz",
    )
    got = {r["c_custkey"]: r for r in customer_features(customers, orders).collect()}
    assert (got[1]["recency_days"], got[1]["orders"], got[1]["spend"]) == (0.0, 2.0, 150.0)
    assert (got[2]["recency_days"], got[2]["orders"], got[2]["spend"]) == (29.0, 1.0, 20.0)
    assert got[3]["recency_days"] is None and got[3]["orders"] == 0.0 and got[3]["spend"] == 0.0


def test_segments_cover_every_customer(spark, data_dir):
    out = customer_segmentation(spark, f"{data_dir}/sf0.001")
    n_customers = spark.read.parquet(f"{data_dir}/sf0.001/customer.parquet").count()
    rows = out.collect()
    assert len(rows) == n_customers == len({r["c_custkey"] for r in rows})
    assert {r["segment"] for r in rows} <= set(range(4)) and all(r["distance"] >= 0 for r in rows)
    assert len({r["segment"] for r in rows}) > 1
