"""Customer segments: groups of similar recency, frequency and spend."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.customers import customer_rfm
from shoplake.session import scratch_path

Tables = Mapping[str, DataFrame]

VALUES = ("recency_days", "frequency", "monetary")
#: Starts tried until every segment has customers.
STARTS = 10


def customer_segments(t: Tables, k: int = 5) -> DataFrame:
    """Put every buying customer into one of ``k`` segments, numbered from 1.

    Recency is counted from the latest order.  The three values are compared on
    a logarithmic scale (NULL and negative ones as 0) and count equally.
    Customers with equal values share a segment; with fewer than ``k`` different
    customers there are as many segments as those.
    """
    spark = t["orders"].sparkSession
    latest = t["orders"].agg(F.max("order_date")).scalar()
    path = scratch_path(spark, "customer_values")
    customer_rfm(t, latest).select("customer_id", *VALUES).write.parquet(path)
    customers = spark.read.parquet(path)

    logs = {c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) for c in VALUES}
    spread = customers.agg(
        *(F.avg(x).alias(f"mean_{c}") for c, x in logs.items()),
        *(F.stddev_pop(x).alias(f"deviation_{c}") for c, x in logs.items()),
    ).first()
    scaled = [
        (x - spread[f"mean_{c}"]) / spread[f"deviation_{c}"] if (spread[f"deviation_{c}"] or 0) > 1e-9 else F.lit(0.0)
        for c, x in logs.items()
    ]
    placed = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    points = placed.groupBy("features").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    found = min(k, points.count())
    if found < 2:
        return customers.withColumn("segment", F.lit(1))
    model = _fit(points, found)
    return model.transform(placed).select("customer_id", *VALUES, (F.col("prediction") + 1).alias("segment"))


def _fit(points: DataFrame, k: int) -> KMeansModel:
    """Centres of ``k`` segments, none of them empty, of at least ``k`` different points."""
    for start in range(STARTS):
        # The careful start may find too few centres among few points; the random one never does.
        model = KMeans(
            k=k, seed=start + 1, initMode="random" if start else "k-means||", weightCol="weight",
            maxIter=200, tol=1e-6,
        ).fit(points)
        sizes = model.summary.clusterSizes
        if len(sizes) == k and min(sizes) > 0:
            return model
    raise RuntimeError(f"no start out of {STARTS} gave {k} segments with customers in each")
