"""Streaming jobs that process all available feed data and return the table they maintain.

Jobs that use only feed data store their tables in ``feed_only`` under ``out_dir``, separate from jobs that
merge the feeds into the stored history.

When rerun with the same ``out_dir``, a job resumes with the unprocessed files. To maintain several tables
from one long-running query, use :func:`spotrisk.streaming.feeds.start_feed_stream`.
"""

from pyspark.sql import DataFrame, SparkSession

from spotrisk.models.classifier import Boosting, Learner, SpikeModel
from spotrisk.models.feature_sets import LIVE
from spotrisk.plans.models import saved_model
from spotrisk.schemas import PRICE_KEY, WEATHER_KEY
from spotrisk.session import meanwhile
from spotrisk.sources.inputs import Inputs
from spotrisk.streaming import live_tables
from spotrisk.streaming.feeds import start_feed_stream
from spotrisk.warehouse.derived import DerivedTable
from spotrisk.warehouse.layout import Warehouse


def stream_price_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert each interval from the price stream into the price table exactly once."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.seed_prices(inputs)
    start_feed_stream(warehouse, inputs.streams("price_feed")).awaitTermination()
    return warehouse.prices.read().select(
        *PRICE_KEY, "total_demand", "rrp", "period_type", "feed_id"
    )


def stream_weather_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert streamed readings into the weather table, keeping the latest revision of each hour."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.seed_weather(inputs)
    start_feed_stream(warehouse, inputs.streams("weather_feed")).awaitTermination()
    return warehouse.weather.read().select(*WEATHER_KEY, "temperature_2m", "reading_id")


def stream_hourly_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly aggregates per region, updating the hours that receive late data."""
    return _run_stream_and_read(
        live_tables.HourlyPrices(Warehouse(spark, out_dir).feed_only()),
        Inputs(spark, data_dir),
    )


def stream_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the lagged price and rolling mean features, updating the rows that follow a late interval."""
    return _run_stream_and_read(
        live_tables.PriceHistory(Warehouse(spark, out_dir).feed_only()),
        Inputs(spark, data_dir),
    )


def stream_weather_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the price and weather streams, handling revisions and either arrival order."""
    return _run_stream_and_read(
        live_tables.PricesWithWeather(Warehouse(spark, out_dir).feed_only()),
        Inputs(spark, data_dir),
    )


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit a single alert per burst of spikes, and extend it as further spikes arrive."""
    return _run_stream_and_read(
        live_tables.SpikeAlerts(Warehouse(spark, out_dir).feed_only()),
        Inputs(spark, data_dir),
    )


def stream_region_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each region's KPIs over the stored history combined with the stream."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.seed_prices(inputs)
    return _run_stream_and_read(live_tables.RegionKpis(warehouse), inputs)


def stream_spike_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Boosting(),
) -> DataFrame:
    """Score streamed intervals with the saved live model, rescoring them when late data changes their history.

    If the model has to be trained first, the stream starts ingesting while training runs in the background.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir).feed_only()

    def load_live_model() -> SpikeModel:
        return SpikeModel.load(
            spark, saved_model(spark, data_dir, out_dir, LIVE, learner)
        )

    with meanwhile(spark, load_live_model) as model_future:
        try:
            return _run_stream_and_read(
                live_tables.SpikeRisk(warehouse, model_future), inputs
            )
        finally:
            # Propagate the original training exception, even if the stream had nothing to score.
            model_future.result()


def _run_stream_and_read(table: DerivedTable, inputs: Inputs) -> DataFrame:
    feeds = (
        inputs.streams("price_feed", "weather_feed")
        if table.reads_weather
        else inputs.streams("price_feed")
    )
    start_feed_stream(table.warehouse, feeds, [table]).awaitTermination()
    return table.read()
