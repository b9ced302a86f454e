"""Cluster region-days by the shape of their hourly price curve."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions.clock import day_of
from spotrisk.functions.measures import mean
from spotrisk.session import checkpoint

HOURS_PER_DAY = 24
# K-means occasionally produces an empty cluster; restarting with a different seed avoids that.
KMEANS_RESTARTS = 5


def daily_curves(
    prices: DataFrame, price_cap: int = market.SPIKE_PRICE_THRESHOLD
) -> DataFrame:
    """Return the 24 hourly mean prices of each complete region-day. Prices are capped so spikes do not dominate."""
    hourly = (
        prices.dropna(subset="rrp")
        .groupBy(
            "region", day_of().alias("day"), F.hour("settlement_date").alias("hour")
        )
        .agg(mean(F.least("rrp", F.lit(price_cap))).alias("price"))
    )
    curve = F.sort_array(F.collect_list(F.struct("hour", "price")))["price"]
    return (
        hourly.groupBy("region", "day")
        .agg(curve.alias("curve"))
        .filter(F.size("curve") == HOURS_PER_DAY)
    )


def cluster_curves(
    curves: DataFrame, num_clusters: int = 4, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Run k-means and return the curves with their ``cluster`` and centroid ``distance``, plus a per-cluster summary.

    The result has fewer than ``num_clusters`` clusters only if there are fewer distinct curves.
    """
    curves = checkpoint(curves)
    distinct_curves = sorted(
        curve for (curve,) in curves.select("curve").distinct().take(num_clusters + 1)
    )
    mean_curve = F.array(
        *(F.avg(F.col("curve")[hour]) for hour in range(HOURS_PER_DAY))
    ).alias("mean_curve")
    for attempt in range(KMEANS_RESTARTS):
        if len(distinct_curves) > num_clusters:
            assigned = _k_means(curves, num_clusters, seed + attempt)
        else:
            centroids = F.lit(distinct_curves).cast("array<array<double>>")
            assigned = curves.withColumn(
                "cluster", (F.array_position(centroids, F.col("curve")) - 1).cast("int")
            )
        summary = checkpoint(
            assigned.groupBy("cluster").agg(F.count("*").alias("days"), mean_curve)
        )
        if summary.count() == min(num_clusters, len(distinct_curves)):
            break
    else:
        raise RuntimeError(
            f"K-means left one of {num_clusters} clusters empty from {KMEANS_RESTARTS} starts. Ask for fewer."
        )
    squared_diffs = F.zip_with(
        "curve", "mean_curve", lambda price, centre: (price - centre) * (price - centre)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # The summary has only one row per cluster, so it is safe to broadcast.
    clustered = assigned.join(F.broadcast(summary), "cluster").select(
        *assigned.columns, distance.alias("distance")
    )
    return clustered, summary


def _k_means(curves: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign clusters, fitting duplicate curves as one weighted point so that initial centroids cannot coincide."""
    vector = array_to_vector("curve")
    points = checkpoint(curves.groupBy("curve").count()).withColumn("features", vector)
    model = KMeans(
        k=num_clusters, seed=seed, weightCol="count", maxIter=300, initSteps=5
    ).fit(points)
    assigned = model.transform(curves.withColumn("features", vector))
    return assigned.select(*curves.columns, F.col("prediction").alias("cluster"))
