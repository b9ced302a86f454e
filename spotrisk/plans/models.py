"""Jobs that train, compare and apply the spike models.

A ``train_`` job always fits its model and deploys it to ``out_dir``. A job that applies a model uses the one
deployed there, and trains one only if none exists. Experiments never modify deployed models.
All jobs except the ``train_`` jobs reuse a cached fit if the training rows and parameters are identical.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.evaluation import alerts, ranking
from spotrisk.functions.labels import is_spike, is_training
from spotrisk.models import explanation, logistic, regional
from spotrisk.models.calibration import CalibratedModel
from spotrisk.models.classifier import Boosting, Forest, Learner, SpikeModel
from spotrisk.models.feature_sets import (
    DAY_AHEAD,
    FORECAST,
    FORECAST_NO_TEMPERATURE,
    LIVE,
    NEXT_INTERVAL,
    FeatureSet,
)
from spotrisk.models.gauge import risk_gauges
from spotrisk.models.store import ModelStore
from spotrisk.models.training import Trainer
from spotrisk.operators.features import with_labels, with_weather
from spotrisk.operators.history import (
    day_ahead_history,
    leak_free_history,
    price_history,
)
from spotrisk.operators.keyed import union_all
from spotrisk.schemas import INTERVAL_COLUMNS, PRICE_KEY
from spotrisk.session import (
    checkpoint,
    output_folder,
    run_concurrently,
    staged,
    staged_briefly,
)
from spotrisk.sources.exports import write_reports, write_result
from spotrisk.warehouse.market_data import MarketData

_SCORE_COLUMNS = ["is_spike", "risk", "predicted"]


def train_live_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Boosting(),
) -> DataFrame:
    """Train, evaluate and save the model that uses recent prices, and return its scored test rows."""
    return _train(MarketData(spark, data_dir, out_dir), LIVE, learner)


def train_forecast_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Boosting(),
) -> DataFrame:
    """Train, evaluate and save the model that uses only calendar, demand and weather features."""
    return _train(MarketData(spark, data_dir, out_dir), FORECAST, learner)


def train_next_interval_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Forest(),
) -> DataFrame:
    """Train, evaluate and save a live model that uses no observations from the interval being predicted."""
    return _train(MarketData(spark, data_dir, out_dir), NEXT_INTERVAL, learner)


def train_day_ahead_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Forest(),
) -> DataFrame:
    """Train, evaluate and save a model whose features are all available 24 hours in advance."""
    return _train(MarketData(spark, data_dir, out_dir), DAY_AHEAD, learner)


def regional_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a live model per region, report the regions without one, and score the test rows."""
    output_path = output_folder(spark, out_dir)
    prices = MarketData(spark, data_dir, out_dir).prices
    features = with_labels(staged(LIVE.drop_incomplete(price_history(prices))))
    models = write_result(
        regional.fit_regional_models(features.filter(is_training())),
        f"{output_path}/models/regional",
    )
    regions = prices.select("region").distinct()
    write_result(
        regional.regions_without_model(regions, models),
        f"{output_path}/reports/regions_without_model",
    )
    return regional.score_by_region(features.filter(~is_training()), models).select(
        *PRICE_KEY, "train_rows", *_SCORE_COLUMNS
    )


def logistic_spike_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an interpretable six-coefficient logistic regression of spikes on demand, weather and calendar flags."""
    data = MarketData(spark, data_dir, out_dir)
    train_df = with_labels(
        with_weather(data.prices.filter(is_training()), data.weather)
    )
    return logistic.logistic_coefficients(train_df)


def forecast_threshold_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Boosting(),
) -> DataFrame:
    """Compute the forecast model's precision-recall trade-off across alert thresholds."""
    with _open_trainer(
        MarketData(spark, data_dir, out_dir), [FORECAST], learner, shown=()
    ) as trainer:
        model = trainer.model(FORECAST)
        scored = model.score_cells(
            model.binning.count_cells(trainer.test_rows(FORECAST))
        )
        return alerts.threshold_sweep(staged(scored), counts="count")


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Boosting(),
) -> DataFrame:
    """Run a feature ablation to measure how much price history and temperature each contribute to ROC AUC."""
    feature_sets = [LIVE, FORECAST, FORECAST_NO_TEMPERATURE]
    with _open_trainer(
        MarketData(spark, data_dir, out_dir), feature_sets, learner
    ) as trainer:
        return checkpoint(trainer.compare(feature_sets))


def onset_warning_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Forest(),
) -> DataFrame:
    """Evaluate the next-interval model separately after spikes and after non-spikes, where alerts are early warnings."""
    situation = (
        F.when(is_spike("rrp_lag_1"), "after_spike")
        .otherwise("after_quiet")
        .alias("situation")
    )
    with _open_trainer(
        MarketData(spark, data_dir, out_dir), [NEXT_INTERVAL], learner, shown=()
    ) as trainer:
        scored = trainer.model(NEXT_INTERVAL).score(trainer.test_rows(NEXT_INTERVAL))
        return ranking.scorecard(
            staged(scored.select(situation, *_SCORE_COLUMNS)), "situation"
        )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Boosting(),
    months: Sequence[str] = ("2026-04", "2026-05", "2026-06"),
) -> DataFrame:
    """Backtest the forecast model: retrain before each month, score that month, and write monthly metrics."""
    with _open_trainer(
        MarketData(spark, data_dir, out_dir), [FORECAST], learner
    ) as trainer:
        scored = staged(
            trainer.walk_forward(FORECAST, months).select(
                *PRICE_KEY, "test_month", "train_rows", *_SCORE_COLUMNS
            )
        )
    write_result(
        ranking.scorecard(scored, "test_month"),
        f"{output_folder(spark, out_dir)}/reports/backtest",
    )
    return scored


def tune_spike_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    validation_start: datetime = market.VALIDATION_START,
    depths: Sequence[int] = (3, 5),
    trees: Sequence[int] = (100, 300),
) -> DataFrame:
    """Tune the forecast model's depth and tree count on the validation months before the test period."""
    with _open_trainer(
        MarketData(spark, data_dir, out_dir), [FORECAST], Boosting(), shown=()
    ) as trainer:
        return trainer.tune(FORECAST, validation_start, depths, trees)


def score_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Boosting(),
) -> DataFrame:
    """Train and save the live model, then score every interval with the reloaded model and write the scores."""
    with _open_trainer(
        MarketData(spark, data_dir, out_dir), [LIVE], learner, for_service=True
    ) as trainer:
        scored = (
            trainer.model(LIVE)
            .score(trainer.features)
            .withColumn("is_test", LIVE.is_complete() & ~is_training())
        )
        return write_result(scored, f"{output_folder(spark, out_dir)}/scores").select(
            *PRICE_KEY, *_SCORE_COLUMNS, "is_test"
        )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Boosting(),
) -> DataFrame:
    """Rank the features of the live and forecast models by importance."""

    def load_importances(feature_set: FeatureSet, model_path: str) -> DataFrame:
        importances = SpikeModel.load(spark, model_path).importances(spark)
        return importances.select(F.lit(feature_set.name).alias("feature_set"), "*")

    model_paths = _ensure_saved_models(
        MarketData(spark, data_dir, out_dir), [LIVE, FORECAST], learner
    )
    return union_all(
        run_concurrently(
            spark, (partial(load_importances, *item) for item in model_paths.items())
        )
    )


def live_spike_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Boosting(),
    at: datetime = market.KNOWN_SPIKE,
) -> DataFrame:
    """Compute each region's risk gauge with the saved live model, for the latest interval and as a preview for ``at``."""
    model = SpikeModel.load(spark, saved_model(spark, data_dir, out_dir, LIVE, learner))
    return risk_gauges(MarketData(spark, data_dir, out_dir).prices, model, at)


def calibrated_live_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Boosting(),
    calibration_start: datetime = market.VALIDATION_START,
) -> DataFrame:
    """Save a live model that outputs calibrated spike probabilities, and score the held-out rows.

    The trees are fitted on rows before ``calibration_start``, and the calibrator on rows from then until the
    test period. Reports compare the raw and calibrated risk with the test period's observed spike rates.
    """
    output_path = output_folder(spark, out_dir)
    model_path = f"{output_path}/models/calibrated_live"
    split = F.when(is_training(), "calibration").otherwise("test").alias("split")
    with _open_trainer(
        MarketData(spark, data_dir, out_dir), [LIVE], learner
    ) as trainer:
        base_trainer = replace(trainer, cutoff=calibration_start)
        model = base_trainer.model(
            LIVE, f"{LIVE.name}_before_{calibration_start:%Y-%m}"
        )
        holdout_df = base_trainer.test_rows(LIVE)
        CalibratedModel.fit(model, holdout_df.filter(is_training())).save(
            spark, model_path
        )
        scored = CalibratedModel.load(spark, model_path).score(holdout_df)
        scored = staged(
            scored.select(*PRICE_KEY, split, "is_spike", "raw_risk", "risk")
        )
    reports = {}
    for risk_col in ("raw_risk", "risk"):
        bands = alerts.risk_calibration(
            scored.filter(~is_training()).withColumn("risk", F.col(risk_col))
        )
        reports |= {
            f"{risk_col}_bands": bands,
            f"{risk_col}_error": alerts.calibration_error(bands),
        }
    write_reports(spark, reports, f"{output_path}/reports/calibrated_live")
    return scored


def live_model_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = Boosting(),
) -> DataFrame:
    """Compute the saved live model's ROC AUC by region and month, and write reports for tuning alert thresholds."""
    with _live_model_and_history(MarketData(spark, data_dir, out_dir), learner) as (
        model_path,
        history,
    ):
        model = SpikeModel.load(spark, model_path)
        scored = staged(
            model.score(LIVE.drop_incomplete(history)).select(
                *PRICE_KEY, *_SCORE_COLUMNS
            )
        )
    reports = {
        "best_thresholds": ranking.best_threshold(scored),
        "calibration": alerts.risk_calibration(scored.filter(~is_training())),
        "precision_recall_curve": ranking.precision_recall_curve(
            scored.filter(~is_training())
        ),
    }
    write_reports(
        spark, reports, f"{output_folder(spark, out_dir)}/reports/{LIVE.name}"
    )
    return ranking.approx_roc_auc(scored)


def explain_spike_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Boosting = Boosting(),
) -> DataFrame:
    """Decompose the live model's risk into per-feature contributions for every alert and missed spike."""
    with _live_model_and_history(MarketData(spark, data_dir, out_dir), learner) as (
        model_path,
        history,
    ):
        return explanation.explain_spike_risk(history, model_path)


def saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    feature_set: FeatureSet,
    learner: Learner,
) -> str:
    """Return the path of the latest model for ``feature_set`` in ``out_dir``, training one if none exists."""
    return _ensure_saved_models(
        MarketData(spark, data_dir, out_dir), [feature_set], learner
    )[feature_set]


def replace_model(
    spark: SparkSession,
    out_dir: str,
    previous: str | Callable[[], str],
    feature_set: FeatureSet,
    learner: Learner,
) -> str:
    """Deploy a model trained on the tables in ``out_dir``, and evaluate it against the one saved at ``previous``.

    If the previous model is still training, pass a callable that blocks until it can return the model's path.
    Returns the path of the comparison report.
    """
    previous_model = None if callable(previous) else SpikeModel.load(spark, previous)
    report_path = f"{out_dir}/reports/{feature_set.name}/against_previous"
    with _open_trainer(
        MarketData(spark, out_dir, out_dir), [feature_set], learner, for_service=True
    ) as trainer:
        retrained_model = trainer.model(feature_set)
        versions = {
            "previous": previous_model or SpikeModel.load(spark, previous()),
            "retrained": retrained_model,
        }
        write_result(trainer.compare_versions(feature_set, versions), report_path)
    return report_path


def _ensure_saved_models(
    data: MarketData, feature_sets: list[FeatureSet], learner: Learner
) -> dict[FeatureSet, str]:
    store = ModelStore.under(data.spark, data.out_dir)
    model_paths = {
        feature_set: store.newest(feature_set.name) if store.in_service else None
        for feature_set in feature_sets
    }
    if missing := [
        feature_set for feature_set, path in model_paths.items() if path is None
    ]:
        with _open_trainer(
            data, missing, learner, for_service=True, shown=()
        ) as trainer:
            training_tasks = (
                partial(trainer.save_model, feature_set) for feature_set in missing
            )
            model_paths.update(
                zip(missing, run_concurrently(data.spark, training_tasks))
            )
    return model_paths


@contextmanager
def _live_model_and_history(
    data: MarketData, learner: Learner
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the live model's path (see :func:`saved_model`) and every interval's features, computed only once."""
    store = ModelStore.under(data.spark, data.out_dir)
    if store.in_service and (model_path := store.newest(LIVE.name)):
        yield model_path, with_labels(price_history(data.prices))
    else:
        with _open_trainer(data, [LIVE], learner, for_service=True) as trainer:
            yield trainer.save_model(LIVE), trainer.features


@contextmanager
def _open_trainer(
    data: MarketData,
    feature_sets: list[FeatureSet],
    learner: Learner,
    for_service: bool = False,
    shown: Sequence[str] = INTERVAL_COLUMNS,
) -> Iterator[Trainer]:
    """Yield a trainer over the stored feature table if usable, otherwise over a temporary copy of the required columns.

    The required columns are the timestamp, the label, the model features and the passthrough columns in ``shown``.
    """
    if feature_sets == [NEXT_INTERVAL]:
        df, is_stored = with_labels(leak_free_history(data.prices)), False
    elif feature_sets == [DAY_AHEAD]:
        df, is_stored = with_labels(day_ahead_history(data.prices, data.weather)), False
    else:
        df, is_stored = data.features, data.has_stored_features
    required_columns = {*shown, "settlement_date", "is_spike"}.union(
        *(feature_set.columns for feature_set in feature_sets)
    )
    df = df.select([name for name in df.columns if name in required_columns])
    with nullcontext(df) if is_stored else staged_briefly(df) as features:
        yield Trainer(
            features,
            ModelStore.under(data.spark, data.out_dir if for_service else None),
            learner,
        )


def _train(data: MarketData, feature_set: FeatureSet, learner: Learner) -> DataFrame:
    reports_path = f"{output_folder(data.spark, data.out_dir)}/reports"
    with _open_trainer(data, [feature_set], learner, for_service=True) as trainer:
        return (
            replace(trainer, reuse=False)
            .train_and_report(feature_set, reports_path)
            .select(*PRICE_KEY, *_SCORE_COLUMNS)
        )
