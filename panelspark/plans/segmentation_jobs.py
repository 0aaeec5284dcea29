"""Customer segmentation by ordering behaviour (recency, frequency, spend)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources import tables

SEGMENTS = 4
FEATURES = ["recency_days", "orders", "spend", "account_balance"]


def customer_features(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: days since the last order (to the latest order date overall), orders and spend.

    Customers without orders get no recency, zero orders and zero spend.
    """
    per_customer = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.max(F.col("o_orderdate").cast("date")).alias("_last"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("o_totalprice").alias("spend"),
    )
    latest = orders.agg(F.max(F.col("o_orderdate").cast("date")).alias("_as_of"))
    feats = customers.select("c_custkey", F.col("c_acctbal").alias("account_balance")).join(per_customer, "c_custkey", "left")
    # The one-row aggregate joins on a constant key.
    feats = feats.withColumn("_k", F.lit(0)).join(F.broadcast(latest.withColumn("_k", F.lit(0))), "_k")
    return feats.select(
        "c_custkey",
        F.datediff("_as_of", "_last").cast("double").alias("recency_days"),
        F.coalesce("orders", F.lit(0)).cast("double").alias("orders"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        "account_balance",
    )


def customer_segmentation(spark: SparkSession, source_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Group customers into ``k`` behaviour segments with k-means (MLlib).

    Features are log-scaled where skewed (orders, spend), standardised over all
    customers, and missing recency (no orders) is placed beyond the longest
    observed.  Output: one row per customer with its segment, its features and
    its distance to the segment centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = customer_features(tables.read_table(spark, source_dir, "customer"), tables.read_table(spark, source_dir, "orders"))
    longest = feats.agg(F.max("recency_days").alias("_m"))
    prepared = feats.withColumn("_k", F.lit(0)).join(F.broadcast(longest.withColumn("_k", F.lit(0))), "_k").select(
        "c_custkey",
        *FEATURES,
        F.coalesce("recency_days", F.col("_m") + 1, F.lit(0.0)).alias("_recency"),
        F.log1p("orders").alias("_orders"),
        F.log1p(F.greatest("spend", F.lit(0.0))).alias("_spend"),
        F.coalesce("account_balance", F.lit(0.0)).alias("_balance"),
    )
    assembled = VectorAssembler(inputCols=["_recency", "_orders", "_spend", "_balance"], outputCol="_raw").transform(prepared)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    scaled = scaled.persist()
    model = KMeans(k=k, seed=3, featuresCol="features", predictionCol="segment").fit(scaled)
    scaled.unpersist()
    centres = [[float(v) for v in c] for c in model.clusterCenters()]
    out = model.transform(scaled)
    centre = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])[F.col("segment")]
    diff = F.zip_with(vector_to_array("features"), centre, lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))
    return out.select("c_custkey", F.col("segment").cast("int"), *FEATURES, dist.alias("distance"))
