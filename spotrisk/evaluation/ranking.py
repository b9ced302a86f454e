"""Rank-based metrics: ROC AUC, precision-recall and ROC curves, threshold selection and distribution drift.

Rows are first aggregated to counts per distinct score, so ties add no cost and no pairs are materialized.
Cumulative sums over the distinct scores are then computed per range partition, never in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrisk.evaluation.alerts import alert_quality
from spotrisk.functions.clock import month_of, year_month
from spotrisk.functions.labels import is_training
from spotrisk.functions.measures import (
    mean_from_totals,
    divide_or_null,
    weighted_count_if,
    divide_or_zero,
)
from spotrisk.operators.ordered import running_sums
from spotrisk.session import create_small_dataframe


def roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str] = (), counts: str | None = None
) -> DataFrame:
    """Compute exact ROC AUC: the fraction of (spike, non-spike) pairs ranked correctly by ``risk``.

    Ties count as half. For pre-aggregated input, ``counts`` names the column that holds each row's frequency weight.
    """
    counts_df = _class_counts(scored_df, [*group_cols, "risk"], counts)
    partitioned_df = counts_df.repartitionByRange(*group_cols, "risk").withColumn(
        "range", F.spark_partition_id()
    )
    return _with_auc(
        _aggregate_score_ranges(
            _aggregate_score_levels(partitioned_df, [*group_cols, "range"], "risk"),
            group_cols,
        )
    )


def scorecard(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Return the confusion matrix, precision, recall and ROC AUC for each value of ``group_col``."""
    return alert_quality(scored_df, [group_col]).join(
        roc_auc(scored_df, [group_col]).select(group_col, "auc"), group_col
    )


def approx_roc_auc(scored_df: DataFrame, num_bins: int = 1000) -> DataFrame:
    """Approximate ROC AUC per region and month, for monitoring. Risks in the same equal-width bin count as ties."""
    group_cols = ["region", "month"]
    binned_df = scored_df.withColumns(
        {"month": month_of(), "bin": F.floor(F.col("risk") * num_bins)}
    )
    totals_df = _aggregate_score_levels(
        _class_counts(binned_df, [*group_cols, "bin"]), group_cols, "bin"
    )
    return _with_auc(totals_df).withColumn("month", year_month("month"))


def single_feature_auc(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the univariate ROC AUC of each feature, ignoring rows where that feature is null."""
    unpivoted_df = df.unpivot(
        "is_spike", [F.col(name).cast("double") for name in features], "feature", "risk"
    )
    auc_df = roc_auc(unpivoted_df.dropna(subset="risk"), ["feature"])
    return _fill_missing_features(auc_df, features).fillna(0, ["spikes", "non_spikes"])


def precision_recall_curve(scored_df: DataFrame) -> DataFrame:
    """Return the points of the precision-recall and ROC curves, using each distinct risk as a threshold."""
    cumulative_df = running_sums(
        _class_counts(scored_df, ["risk"]), F.desc("risk"), ["spikes", "non_spikes"]
    )
    tp = F.col("spikes_so_far")
    fp = F.col("non_spikes_so_far")
    return cumulative_df.select(
        F.col("risk").alias("threshold"),
        (tp + fp).alias("alerts"),
        tp.alias("caught"),
        divide_or_zero(tp, tp + fp).alias("precision"),
        divide_or_zero(tp, "spikes_total").alias("recall"),
        divide_or_zero(fp, "non_spikes_total").alias("false_alarm_rate"),
    )


def best_threshold(scored_df: DataFrame) -> DataFrame:
    """Select the threshold that maximizes training F1 in each region, and report its test-period results.

    Test rows are counted in the same pass to avoid a second scan, but never influence the selection.
    """
    spike = F.col("is_spike") == 1
    training = is_training()
    conditions = {
        "train_rows": training,
        "train_spikes": training & spike,
        "test_rows": ~training,
        "test_spikes": ~training & spike,
    }
    counts_df = scored_df.groupBy("region", "risk").agg(
        *(F.count_if(cond).alias(name) for name, cond in conditions.items())
    )
    f1 = divide_or_zero(
        2 * F.col("train_spikes_so_far"),
        F.col("train_rows_so_far") + F.col("train_spikes_total"),
    )
    candidate = F.struct(
        F.col("risk").alias("threshold"),
        f1.alias("train_f1"),
        F.col("test_rows_so_far").alias("test_alerts"),
        F.col("test_spikes_so_far").alias("test_caught"),
        F.col("test_spikes_total").alias("test_spikes"),
    )
    return (
        running_sums(counts_df, F.desc("risk"), list(conditions), groups=["region"])
        .filter((F.col("train_rows") > 0) & (F.col("train_spikes_total") > 0))
        .groupBy("region")
        .agg(F.max_by(candidate, F.struct(f1, "risk")).alias("best"))
        .select("region", "best.*")
    )


def feature_drift(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compare training and test values of decimal features by mean and exact Kolmogorov-Smirnov distance."""
    counts_df = (
        df.unpivot(is_training().alias("is_train"), list(features), "feature", "value")
        .dropna(subset="value")
        .groupBy("feature", "value")
        .agg(
            F.count_if("is_train").alias("train"),
            F.count_if(~F.col("is_train")).alias("test"),
        )
    )
    splits = ["train", "test"]
    train_cdf, test_cdf = (
        divide_or_null(f"{split}_so_far", f"{split}_total") for split in splits
    )
    drift_df = (
        running_sums(counts_df, "value", splits, groups=["feature"])
        .groupBy("feature")
        .agg(
            *(F.sum(split).alias(f"{split}_values") for split in splits),
            *(
                mean_from_totals(
                    F.sum(F.col("value") * F.col(split)), F.sum(split)
                ).alias(f"{split}_mean")
                for split in splits
            ),
            F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance"),
        )
    )
    return _fill_missing_features(drift_df, features).fillna(
        0, ["train_values", "test_values"]
    )


def _class_counts(
    scored_df: DataFrame, keys: Sequence[str], counts: str | None = None
) -> DataFrame:
    """Count spikes and non-spikes per key, and initialize ``wins`` (the Mann-Whitney U) to half the tied pairs."""
    spike = F.col("is_spike") == 1
    return (
        scored_df.groupBy(*keys)
        .agg(
            weighted_count_if(spike, counts).alias("spikes"),
            weighted_count_if(~spike, counts).alias("non_spikes"),
        )
        .withColumn("wins", F.col("spikes") / 2 * F.col("non_spikes"))
    )


def _aggregate_score_levels(
    counts_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Sum the per-score counts in each group, adding to ``wins`` every pair in which the spike scores higher."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    non_spikes_below = F.zeroifnull(F.sum("non_spikes").over(preceding_window)).cast(
        "double"
    )
    return (
        counts_df.withColumn("wins", F.col("wins") + F.col("spikes") * non_spikes_below)
        .groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in ("spikes", "non_spikes", "wins")))
    )


def _aggregate_score_ranges(
    ranges_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`_aggregate_score_levels`, but as a fold over each group's ranges (at most one per partition)."""

    def merge_ranges(lower: Column, higher: Column) -> Column:
        return F.struct(
            (lower.spikes + higher.spikes).alias("spikes"),
            (lower.non_spikes + higher.non_spikes).alias("non_spikes"),
            (
                lower.wins
                + higher.wins
                + higher.spikes.cast("double") * lower.non_spikes
            ).alias("wins"),
        )

    initial_value = F.struct(F.lit(0), F.lit(0), F.lit(0)).cast(
        "struct<spikes: bigint, non_spikes: bigint, wins: double>"
    )
    sorted_ranges = F.sort_array(
        F.collect_list(F.struct("range", "spikes", "non_spikes", "wins"))
    )
    return (
        ranges_df.groupBy(*group_cols)
        .agg(F.aggregate(sorted_ranges, initial_value, merge_ranges).alias("all"))
        .select(*group_cols, "all.*")
    )


def _with_auc(totals_df: DataFrame) -> DataFrame:
    pair_count = F.col("spikes").cast("double") * F.col("non_spikes")
    return totals_df.withColumn("auc", divide_or_null("wins", pair_count)).drop("wins")


def _fill_missing_features(metrics_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each feature with no values. ``metrics_df`` has at most one row per feature."""
    features_df = create_small_dataframe(
        metrics_df.sparkSession, [(name,) for name in features], "feature string"
    )
    return features_df.join(F.broadcast(metrics_df), "feature", "left")
