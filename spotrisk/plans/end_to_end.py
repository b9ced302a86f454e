"""Entry point for the full pipeline: loads, features, both models and the dashboard."""

import logging
from collections.abc import Collection
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrisk.functions.labels import is_training
from spotrisk.models.classifier import Boosting, Learner, SpikeModel
from spotrisk.models.feature_sets import FORECAST, LIVE, FeatureSet
from spotrisk.models.gauge import risk_gauges
from spotrisk.models.store import ModelStore
from spotrisk.models.training import Trainer
from spotrisk.operators.dashboard import regional_panels
from spotrisk.operators.keyed import last_per_key
from spotrisk.schemas import PRICE_KEY
from spotrisk.session import run_concurrently, staged
from spotrisk.sources.exports import write_result
from spotrisk.sources.inputs import Inputs
from spotrisk.warehouse.derived import FeatureTable
from spotrisk.warehouse.layout import Warehouse
from spotrisk.warehouse.loads import load_price_files, load_weather_responses
from spotrisk.warehouse.market_data import publish_features

log = logging.getLogger(__name__)

# Stages within a phase are independent and run concurrently.
PHASES = (
    ("prices", "weather"),
    ("features",),
    ("live_model", "forecast_model"),
    ("panels", "gauges"),
)
STAGES = tuple(stage for phase in PHASES for stage in phase)


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Boosting(),
) -> DataFrame:
    """Run every pipeline stage and return each region's row counts and current spike risk."""
    run = PipelineRun(spark, data_dir, out_dir, learner)
    run.execute()
    return run.summary()


class PipelineRun:
    """Runs the pipeline stages, which share state only through ``out_dir`` and can be run alone or rerun.

    Stages skip completed work: processed deliveries, up-to-date features and models with unchanged training data.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        learner: Learner = Boosting(),
    ):
        self.spark = spark
        self.learner = learner
        self.inputs = Inputs(spark, data_dir)
        self.warehouse = Warehouse(spark, out_dir)
        self.features = FeatureTable(self.warehouse)
        self.models = ModelStore.under(spark, self.warehouse.root)
        self._load_model = lru_cache(maxsize=1)(partial(SpikeModel.load, spark))

    def execute(self, stages: Collection[str] = STAGES) -> None:
        """Run the selected stages in phase order. A failure aborts all later phases."""
        if unknown_stages := set(stages) - set(STAGES):
            raise ValueError(
                f"Unknown stages {sorted(unknown_stages)}; choose from {STAGES}."
            )
        stage_tasks = {
            "prices": self._load_prices,
            "weather": self._load_weather,
            "features": self._refresh_features,
            "live_model": partial(self._train, LIVE),
            "forecast_model": partial(self._train, FORECAST),
            "panels": self._refresh_panels,
            "gauges": self._refresh_gauges,
        }
        for phase in PHASES:
            if selected_stages := [stage for stage in phase if stage in stages]:
                log.info("Running %s", " and ".join(selected_stages))
                run_concurrently(
                    self.spark, (stage_tasks[stage] for stage in selected_stages)
                )

    def summary(self) -> DataFrame:
        """Return each region's row counts and the live model's risk for its latest usable interval."""
        features = self.features.read()
        counts = features.groupBy("region").agg(
            F.sum("is_spike").alias("spike_count"),
            F.count("temperature_2m").alias("rows_with_weather"),
            F.count_if(LIVE.is_complete() & is_training()).alias("train_rows"),
            F.count_if(LIVE.is_complete() & ~is_training()).alias("test_rows"),
            F.max(F.when(LIVE.is_complete(), F.col("settlement_date"))).alias(
                "latest_ts"
            ),
        )
        counts = staged(counts)
        # Selecting a full row per key sorts all candidates, so filter to each region's latest timestamp first.
        latest_keys = counts.select(
            "region", F.col("latest_ts").alias("settlement_date")
        )
        latest_rows = LIVE.drop_incomplete(features).join(
            latest_keys, PRICE_KEY, "left_semi"
        )
        scored = self._live_model().score(
            last_per_key(latest_rows, ["region"], ["settlement_date"])
        )
        return (
            self.warehouse.prices.read()
            .groupBy("region")
            .agg(F.count("*").alias("price_rows"), F.count("file_id").alias("new_rows"))
            .join(counts, "region")
            .join(scored.select("region", "risk"), "region", "left")
        )

    def _load_prices(self) -> None:
        self.warehouse.seed_prices(self.inputs)
        load_price_files(
            self.warehouse,
            self.inputs.price_lines(self.warehouse.unfinished_price_files),
        )

    def _load_weather(self) -> None:
        self.warehouse.seed_weather(self.inputs)
        load_weather_responses(
            self.warehouse,
            self.inputs.weather_responses(self.warehouse.unfinished_responses),
        )

    def _refresh_features(self) -> None:
        self.features.refresh()
        publish_features(self.spark, self.inputs.folder, self.warehouse.root)

    def _train(self, feature_set: FeatureSet) -> None:
        trainer = Trainer(self.features.read(), self.models, self.learner)
        trainer.train_and_report(feature_set, f"{self.warehouse.root}/reports")

    def _refresh_panels(self) -> None:
        write_result(
            regional_panels(self.warehouse.prices.read()),
            f"{self.warehouse.root}/dashboard/panels",
        )

    def _refresh_gauges(self) -> None:
        gauges = risk_gauges(self.warehouse.prices.read(), self._live_model())
        write_result(gauges, f"{self.warehouse.root}/dashboard/gauges")

    def _live_model(self) -> SpikeModel:
        model_path = self.models.newest(LIVE.name)
        if model_path is None:
            raise FileNotFoundError(
                f"{self.models.folder} has no live model; run the live_model stage first."
            )
        return self._load_model(model_path)
