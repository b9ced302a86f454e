"""Classification metrics for a model's alerts at fixed thresholds.

Each metric takes a single aggregation, and ratios with a zero denominator are 0.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions.labels import is_alert, spike_label
from spotrisk.functions.measures import weighted_count_if, divide_or_zero


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count true negatives (tn), false alarms (fp), missed spikes (fn) and detected spikes (tp)."""
    spike, alert = F.col("is_spike") == 1, is_alert()
    return scored_df.groupBy(*group_cols).agg(
        F.count_if(~spike & ~alert).alias("tn"),
        F.count_if(~spike & alert).alias("fp"),
        F.count_if(spike & ~alert).alias("fn"),
        F.count_if(spike & alert).alias("tp"),
    )


def alert_quality(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix with precision and recall."""
    fp, fn, tp = map(F.col, ("fp", "fn", "tp"))
    metrics = {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
    }
    return confusion_matrix(scored_df, group_cols).withColumns(metrics)


def classification_report(scored_df: DataFrame) -> DataFrame:
    """Return per-class precision, recall, F1 and support, then accuracy and the macro and weighted averages."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    neg_count = tn + fp
    pos_count = tp + fn
    total_count = tn + fp + fn + tp
    neg_metrics = _precision_recall_f1(tn, tn + fn, neg_count)
    pos_metrics = _precision_recall_f1(tp, tp + fp, pos_count)
    null_metric = F.lit(None).cast("double")
    report_rows = [
        ("0", *neg_metrics, neg_count),
        ("1", *pos_metrics, pos_count),
        (
            "accuracy",
            null_metric,
            null_metric,
            divide_or_zero(tn + tp, total_count),
            total_count,
        ),
        (
            "macro avg",
            *((neg + pos) / 2 for neg, pos in zip(neg_metrics, pos_metrics)),
            total_count,
        ),
        (
            "weighted avg",
            *(
                divide_or_zero(neg * neg_count + pos * pos_count, total_count)
                for neg, pos in zip(neg_metrics, pos_metrics)
            ),
            total_count,
        ),
    ]
    stacked = F.stack(
        F.lit(len(report_rows)), *(F.lit(cell) for row in report_rows for cell in row)
    )
    return confusion_matrix(scored_df).select(
        stacked.alias("label", "precision", "recall", "f1", "support")
    )


def _precision_recall_f1(
    correct: Column, predicted: Column, actual: Column
) -> tuple[Column, Column, Column]:
    return (
        divide_or_zero(correct, predicted),
        divide_or_zero(correct, actual),
        divide_or_zero(2 * correct, predicted + actual),
    )


def missed_spikes(scored_df: DataFrame) -> DataFrame:
    """Return the spikes that raised no alert (false negatives) in time order, with the previous interval's price."""
    return (
        scored_df.filter((F.col("is_spike") == 1) & ~is_alert())
        .select("region", "settlement_date", "rrp", "rrp_prev_interval", "total_demand")
        .orderBy("settlement_date", "region")
    )


def threshold_sweep(
    scored_df: DataFrame,
    thresholds: Sequence[Decimal] = market.ALERT_THRESHOLDS,
    counts: str | None = None,
) -> DataFrame:
    """Compute alerts, detected spikes, precision and recall at each threshold. Thresholds are inclusive.

    For pre-aggregated input, ``counts`` names the column that holds each row's frequency weight.
    """
    spike = F.col("is_spike") == 1
    threshold_stats = [
        F.struct(
            F.lit(threshold).cast("decimal(3,2)").alias("threshold"),
            weighted_count_if(F.lit(True), counts).alias("test_rows"),
            weighted_count_if(spike, counts).alias("test_spikes"),
            weighted_count_if(F.col("risk") >= threshold, counts).alias("alerts"),
            weighted_count_if(spike & (F.col("risk") >= threshold), counts).alias(
                "caught"
            ),
        )
        for threshold in thresholds
    ]
    return (
        scored_df.agg(F.array(*threshold_stats).alias("lines"))
        .select(F.inline("lines"))
        .withColumns(
            {
                "precision": divide_or_zero("caught", "alerts"),
                "recall": divide_or_zero("caught", "test_spikes"),
            }
        )
    )


def risk_calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted risk with the observed spike rate in equal-width bins. A risk of 1 falls in the last bin."""
    bin_index = F.least(F.floor(F.col("risk") * num_bins), F.lit(num_bins - 1)).cast(
        "int"
    )
    risk = F.col("risk").cast("double")
    error = risk - F.col("is_spike")
    return (
        scored_df.groupBy(bin_index.alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("is_spike").alias("spike_count"),
            F.avg(risk).alias("mean_risk"),
            F.avg("is_spike").alias("spike_rate"),
            F.avg(error * error).alias("brier_score"),
        )
        .orderBy("band")
    )


def calibration_error(bins_df: DataFrame) -> DataFrame:
    """Summarize the bins from :func:`risk_calibration` in one row, including the expected calibration error (ECE)."""
    metrics = {name: F.col(name) for name in ("mean_risk", "spike_rate", "brier_score")}
    metrics["calibration_error"] = F.abs(F.col("mean_risk") - F.col("spike_rate"))
    total_count = F.zeroifnull(F.sum("row_count"))
    weighted_means = (
        F.try_divide(F.sum(value * F.col("row_count")), total_count).alias(name)
        for name, value in metrics.items()
    )
    return bins_df.agg(total_count.alias("row_count"), *weighted_means)


def persistence_baseline(intervals_df: DataFrame) -> DataFrame:
    """Evaluate, per region, a baseline that predicts a spike after a spike. Skips rows with no previous price."""
    scored_df = intervals_df.dropna(subset="rrp_prev_interval").withColumns(
        {"is_spike": spike_label(), "risk": spike_label("rrp_prev_interval")}
    )
    return alert_quality(scored_df, ["region"]).withColumn(
        "onset_rate", divide_or_zero("fn", F.col("fn") + F.col("tn"))
    )
