"""Time-based train/test splits, class weights, and summaries of the rows each model can use."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions.clock import month_of, year_month
from spotrisk.functions.labels import is_training
from spotrisk.functions.measures import mean, divide_or_null
from spotrisk.models.feature_sets import FORECAST, LIVE, FeatureSet


def time_split(features: DataFrame, cutoff: datetime = market.TEST_START) -> DataFrame:
    """Add ``split``: 'train' before ``cutoff``, else 'test'. History features are not recomputed for test rows."""
    return features.withColumn(
        "split", F.when(is_training(cutoff=cutoff), "train").otherwise("test")
    )


def split_summary(
    features: DataFrame,
    feature_sets: Sequence[FeatureSet] = (LIVE, FORECAST),
    cutoff: datetime = market.TEST_START,
) -> DataFrame:
    """Return the row count, time range and spike rate of each feature set's train and test splits."""
    complete_sets = F.array(
        *(
            F.when(feature_set.is_complete(), feature_set.name)
            for feature_set in feature_sets
        )
    )
    return (
        time_split(features, cutoff)
        .withColumn("feature_set", F.explode(complete_sets))
        .dropna(subset="feature_set")
        .groupBy("feature_set", "split")
        .agg(
            F.count("*").alias("row_count"),
            F.min("settlement_date").alias("first_ts"),
            F.max("settlement_date").alias("last_ts"),
            F.avg("is_spike").alias("spike_rate"),
        )
    )


def class_weights(train_df: DataFrame) -> DataFrame:
    """Add a class-balancing ``weight``: 1 for non-spikes, and the non-spike to spike ratio for spikes."""
    is_spike = F.col("is_spike") == 1
    spike_weight = train_df.agg(
        divide_or_null(F.count_if(~is_spike), F.count_if(is_spike))
    ).scalar()
    return train_df.withColumn("weight", F.when(is_spike, spike_weight).otherwise(1.0))


def model_row_coverage(features: DataFrame) -> DataFrame:
    """Count rows missing a previous price or temperature, and rows usable by each model, per region and month."""
    monthly = features.groupBy("region", month_of().alias("month")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("rrp_prev_interval").isNull()).alias("no_previous_price"),
        F.count_if(F.col("temperature_2m").isNull()).alias("no_temperature"),
        F.count_if(LIVE.is_complete()).alias("live_rows"),
        F.count_if(FORECAST.is_complete()).alias("forecast_rows"),
    )
    return monthly.withColumn("month", year_month("month"))


def regional_feature_summary(features: DataFrame) -> DataFrame:
    """Summarise each region's usable row counts per model, latest timestamp and mean feature values."""
    return features.groupBy("region").agg(
        F.count("*").alias("row_count"),
        F.sum("is_spike").alias("spike_count"),
        F.count_if(LIVE.is_complete()).alias("live_rows"),
        F.count_if(FORECAST.is_complete()).alias("forecast_rows"),
        F.max("settlement_date").alias("latest_ts"),
        mean("rrp_prev_interval").alias("avg_previous_price"),
        F.avg("rrp_rolling_1hr").alias("avg_rolling_price"),
        mean("temperature_2m").alias("avg_temperature"),
    )
