"""Per-region baseline prices, computed by iterative sigma clipping.

Clipping only removes the lowest and highest prices. Each Spark pass therefore reduces a region to its
exact sums and a fixed number of distinct prices from each tail, then runs as many clipping iterations as
those allow. Regions whose bounds move past the collected tails continue in another pass.
"""

from math import isqrt, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrisk.functions.measures import to_cents
from spotrisk.operators.keyed import join_lookup, union_all
from spotrisk.session import checkpoint

CLIP_STDDEVS = 3
# The largest top-k limit that Spark, by default, applies to each input partition before the shuffle.
PRICES_PER_TAIL = 1000

_CLIP_RESULT_SCHEMA = "low bigint, high bigint, clips int, is_done boolean, kept bigint, mean double, stddev double"


def clipped_price_baseline(
    prices: DataFrame, prices_per_tail: int = PRICES_PER_TAIL
) -> DataFrame:
    """Return each region's mean price and standard deviation after three-sigma clipping converges."""
    price_counts = checkpoint(
        prices.dropna(subset="rrp")
        .groupBy("region", to_cents("rrp").alias("price"))
        .agg(F.count("*").alias("times"))
    )
    pass_results = []
    while True:
        pass_results.append(checkpoint(_clip_tails(price_counts, prices_per_tail)))
        unconverged = (
            pass_results[-1].filter(~F.col("is_done")).select("region", "low", "high")
        )
        if unconverged.isEmpty():
            break
        with_bounds = join_lookup(
            price_counts, unconverged, "region", spread_by="price"
        )
        price_counts = checkpoint(
            with_bounds.filter("price BETWEEN low AND high").drop("low", "high")
        )
    return (
        union_all(pass_results)
        .groupBy("region")
        .agg(
            F.min("kept").alias("kept"),
            (F.max("count") - F.min("kept")).alias("removed"),
            F.sum("clips").cast("int").alias("rounds"),
            (F.max_by("mean", "is_done") / 100).alias("baseline_price"),
            (F.max_by("stddev", "is_done") / 100).alias("baseline_stddev"),
        )
    )


def _clip_tails(price_counts: DataFrame, prices_per_tail: int) -> DataFrame:
    """Run one pass, returning each region's starting price count and the result of :func:`_sigma_clip`."""

    def select_tail(order: Column) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("region").orderBy(order))
        return price_counts.withColumn("place", row_number).filter(
            F.col("place") <= prices_per_tail
        )

    tails = (
        union_all([select_tail(F.asc("price")), select_tail(F.desc("price"))])
        .groupBy("region")
        .agg(F.sort_array(F.collect_set(F.array("price", "times"))).alias("ends"))
    )
    price = F.col("price").cast("decimal(10,0)")
    totals = price_counts.groupBy("region").agg(
        F.count("*").alias("levels"),
        F.sum("times").alias("count"),
        F.sum(price * F.col("times")).alias("total"),
        F.sum(price * price * F.col("times")).alias("squares"),
    )
    has_middle = F.col("levels") > F.size("ends")
    result = F.udf(_sigma_clip, _CLIP_RESULT_SCHEMA, useArrow=True)(
        "count", "total", "squares", "ends", has_middle
    )
    return (
        totals.join(tails, "region")
        .withColumn("outcome", result)
        .select("region", "count", "outcome.*")
    )


def _sigma_clip(count, total, squares, ends, has_middle) -> tuple:
    """Sigma-clip one region in integer arithmetic, until it converges or a bound moves past the tails in ``ends``.

    ``ends`` lists (price, frequency) pairs in ascending order. With ``has_middle``, unlisted prices lie between
    its two halves; an iteration that could remove them is deferred to the next pass via the returned bounds.
    """
    count = int(count)
    total = int(total)
    squares = int(squares)
    remaining = [(int(price), int(freq)) for price, freq in ends]
    low, high = remaining[0][0], remaining[-1][0]
    inner_low = remaining[len(remaining) // 2 - 1][0]
    inner_high = remaining[len(remaining) // 2][0]
    iterations = 0
    while True:
        scaled_variance = count * squares - total**2
        scaled_margin = isqrt(CLIP_STDDEVS**2 * scaled_variance)
        low, high = max(low, -((scaled_margin - total) // count)), min(
            high, (total + scaled_margin) // count
        )
        outliers = [
            (price, freq) for price, freq in remaining if not low <= price <= high
        ]
        if not outliers:
            return (
                low,
                high,
                iterations,
                True,
                count,
                total / count,
                sqrt(scaled_variance) / count,
            )
        iterations += 1
        if has_middle and (low > inner_low or high < inner_high):
            return low, high, iterations, False, None, None, None
        remaining = [(price, freq) for price, freq in remaining if low <= price <= high]
        for price, freq in outliers:
            count = count - freq
            total = total - freq * price
            squares = squares - freq * price**2
