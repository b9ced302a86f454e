"""Jobs that prepare and profile model inputs, and evaluate baselines that need no model."""

from pyspark.sql import DataFrame, SparkSession

from spotrisk import market
from spotrisk.evaluation import alerts, ranking
from spotrisk.functions.labels import is_training
from spotrisk.models import preparation
from spotrisk.models.encoding import Layout, encode_by_region
from spotrisk.models.feature_sets import FORECAST, LIVE
from spotrisk.operators.features import with_labels, with_weather
from spotrisk.operators.history import previous_price, price_history
from spotrisk.operators.weather import join_hourly_weather
from spotrisk.schemas import PRICE_KEY
from spotrisk.session import output_folder, staged
from spotrisk.sources import folders
from spotrisk.warehouse.market_data import MarketData

_SINGLE_FEATURES = (
    "total_demand",
    "is_peak_hour",
    "rrp_prev_interval",
    "rrp_rolling_1hr",
    "temperature_2m",
)
_DRIFT_FEATURES = ("total_demand", "rrp", "temperature_2m")


def split_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the train/test split for the live and forecast models."""
    return preparation.split_summary(
        _features_without_rolling_mean(spark, data_dir, out_dir)
    )


def model_row_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report where rows are excluded from the models because the previous price or weather is missing."""
    return preparation.model_row_coverage(
        _features_without_rolling_mean(spark, data_dir, out_dir)
    )


def one_hot_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the live model's one-hot encoded training matrix, and save its column names for later scoring."""
    prices = MarketData(spark, data_dir, out_dir).prices.filter(is_training())
    train_df = with_labels(staged(LIVE.drop_incomplete(price_history(prices))))
    layout = Layout.fit(train_df, LIVE)
    with folders.published(
        spark, f"{output_folder(spark, out_dir)}/layouts/{LIVE.name}", replace=True
    ) as staging_path:
        folders.write_json(spark, f"{staging_path}/data.json", layout.names)
    return layout.encode(train_df).select(*PRICE_KEY, "is_spike", "features")


def align_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each region's test rows with its training feature layout, even if categories are unseen or missing."""
    features = staged(
        FORECAST.drop_incomplete(
            _features_without_rolling_mean(spark, data_dir, out_dir)
        )
    )
    aligned = encode_by_region(
        features.filter(~is_training()), features.filter(is_training()), FORECAST
    )
    return aligned.select(*PRICE_KEY, "indicators", "features")


def class_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute balanced class weights for the live model's training rows, so both classes have equal total weight."""
    prices = MarketData(spark, data_dir, out_dir).prices.filter(is_training())
    train_df = with_labels(LIVE.drop_incomplete(previous_price(prices))).select(
        *PRICE_KEY, "is_spike"
    )
    return preparation.class_weights(staged(train_df))


def feature_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure drift in demand, price and temperature between the training and test periods."""
    data = MarketData(spark, data_dir, out_dir)
    return ranking.feature_drift(
        join_hourly_weather(data.prices, data.weather), _DRIFT_FEATURES
    )


def single_feature_auc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each feature's univariate ROC AUC on the test rows, as a baseline that a model should beat."""
    data = MarketData(spark, data_dir, out_dir)
    history = price_history(data.prices, since=market.TEST_START)
    test_df = with_labels(
        join_hourly_weather(history, data.weather.filter(~is_training("nem_hour")))
    )
    return ranking.single_feature_auc(LIVE.drop_incomplete(test_df), _SINGLE_FEATURES)


def persistence_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the baseline that predicts a spike will continue, to separate early warning from detecting ongoing spikes."""
    prices = MarketData(spark, data_dir, out_dir).prices
    return alerts.persistence_baseline(previous_price(prices, since=market.TEST_START))


def _features_without_rolling_mean(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Build all feature columns except the rolling mean; these need only one preceding row."""
    data = MarketData(spark, data_dir, out_dir)
    return with_labels(with_weather(previous_price(data.prices), data.weather))
