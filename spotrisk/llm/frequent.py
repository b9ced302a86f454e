"""Approximate heavy-hitter detection without shuffling the input column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
MERGE_GROUPS = 256
# Counters per reported value. This keeps the undercount below half of the requested frequency threshold.
COUNTERS_PER_VALUE = 8


def frequent_values(df: DataFrame, value: Column, limit: int) -> DataFrame:
    """Return up to ``limit`` values that may occur in over 1/``limit`` of the rows, as ``candidate`` and ``estimate``.

    ``value`` must be a long column. Each task maintains a Misra-Gries sketch: a fixed number of counters that are all
    decremented when a new value arrives and none is free. Spark provides it as ``approx_top_k``, in the mergeable
    form of Anderson et al. (2017). A value in more than 2/``limit`` of the rows is always reported. False positives
    are possible, so verify the candidates with an exact count.
    """
    num_counters = COUNTERS_PER_VALUE * limit
    return (
        df.select(
            value.alias("value"),
            (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("summary"))
        # Without a grouping key, an empty partition would emit an empty sketch, which Spark cannot serialise.
        .groupBy(F.lit(True))
        .agg(F.expr(f"approx_top_k_combine(summary, {num_counters})").alias("summary"))
        .select(F.inline(F.expr(f"approx_top_k_estimate(summary, {limit})")))
        .toDF("candidate", "estimate")
    )
