"""Jobs that run a load and then show its downstream effect on reports, the feature view and models.

Steps share state only through the output directory, so each can also run independently.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrisk.models.classifier import Boosting, Learner
from spotrisk.models.feature_sets import FORECAST
from spotrisk.models.preparation import regional_feature_summary
from spotrisk.operators.keyed import union_all
from spotrisk.operators.market_reports import combined_market_report
from spotrisk.plans import loads, models
from spotrisk.session import meanwhile, output_folder, run_concurrently, staged
from spotrisk.sources.exports import read_result
from spotrisk.sources.inputs import Inputs
from spotrisk.warehouse.layout import Warehouse
from spotrisk.warehouse.market_data import FEATURE_VIEW, publish_features


def reports_after_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the price files, then report on the price table by hour, month, demand and highest-priced Thursdays."""
    output_path = output_folder(spark, out_dir)
    loads.price_load(spark, data_dir, output_path)
    return combined_market_report(Warehouse(spark, output_path).prices.read())


def view_follows_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the feature view once, and summarize it before and after the price and weather loads."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    run_concurrently(
        spark,
        [
            partial(warehouse.seed_prices, inputs),
            partial(warehouse.seed_weather, inputs),
        ],
    )
    publish_features(spark, data_dir, warehouse.root)

    def summarize_view(stage: str) -> DataFrame:
        return regional_feature_summary(spark.table(FEATURE_VIEW)).select(
            F.lit(stage).alias("stage"), "*"
        )

    summaries = [summarize_view("start")]
    for stage, load in (
        ("prices_loaded", loads.price_load),
        ("weather_loaded", loads.weather_load),
    ):
        load(spark, data_dir, warehouse.root)
        summaries.append(summarize_view(stage))
    # Each summary pins the view's file list at creation time, and a single load per table moves none of those files.
    # Evaluating the summaries in one plan reuses the scans and shuffles of the table that a load did not modify.
    return staged(union_all(summaries))


def retrain_after_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Boosting(),
) -> DataFrame:
    """Load prices and weather, retrain the forecast model on them, and compare it with the previous model."""
    output_path = output_folder(spark, out_dir)
    with meanwhile(
        spark, partial(models.saved_model, spark, data_dir, out_dir, FORECAST, learner)
    ) as previous_future:
        if out_dir:
            # With an out_dir, the previous model reads the tables that the loads modify, so it must be deployed first.
            previous_future.result()
        run_concurrently(
            spark,
            (
                partial(load, spark, data_dir, output_path)
                for load in (loads.price_load, loads.weather_load)
            ),
        )
        return read_result(
            spark,
            models.replace_model(
                spark, output_path, previous_future.result, FORECAST, learner
            ),
        )
