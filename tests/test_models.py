"""Tests for what a fitted model may depend on and how well each model ranks held-out rows.

Most tests train only a few boosted trees. Those marked ``slow`` check the full-size models.
"""

from collections import defaultdict
from contextlib import contextmanager
from dataclasses import replace
from math import ceil, log
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.evaluation import ranking
from spotrisk.functions.labels import is_training
from spotrisk.models import binning, explanation, regional
from spotrisk.models.binning import TrainingCells
from spotrisk.models.classifier import Boosting, Forest, SpikeModel
from spotrisk.models.encoding import Layout
from spotrisk.models.feature_sets import FORECAST, LIVE
from spotrisk.models.store import ModelStore
from spotrisk.operators.features import with_labels
from spotrisk.plans import dashboard, models
from spotrisk.schemas import PRICE_KEY
from spotrisk.session import staged_briefly
from tests.comparison import assert_rows_equal
from tests.scores import SMALL_LEARNER, pairwise_auc
from tests.tables import at, make_dataframe, make_price_series

parametrize_learner_size = pytest.mark.parametrize(
    "learner",
    [SMALL_LEARNER, pytest.param(Boosting(), marks=pytest.mark.slow)],
    ids=["few", "all"],
)


def compute_auc(scored_df):
    return pairwise_auc(scored_df.select("is_spike", "risk").collect())


def risks(scored_df):
    return scored_df.select(*PRICE_KEY, "risk")


def assert_valid_scores(scored_df, expected_df):
    assert_rows_equal(
        scored_df.select(*PRICE_KEY, "is_spike"),
        expected_df.select(*PRICE_KEY, "is_spike"),
    )
    assert all(
        0 <= row.risk <= 1 and row.predicted == (row.risk > 0.5)
        for row in scored_df.collect()
    )


def test_unseen_category_is_encoded_as_all_zeros(spark):
    schema = "total_demand int, day_type string, season string"
    train_df = make_dataframe(
        spark, [(1, "weekday", "winter"), (2, "weekday", "autumn")], schema
    )
    layout = Layout.fit(train_df, replace(LIVE, numeric=("total_demand",)))
    assert layout.names == [
        "total_demand",
        "day_type_weekday",
        "season_autumn",
        "season_winter",
    ]
    encoded_df = layout.encode(
        make_dataframe(
            spark, [(None, "weekday", "winter"), (5, "weekend", "summer")], schema
        )
    )
    assert_rows_equal(
        encoded_df.select("features"), [([None, 1, 0, 1],), ([5, 0, 0, 0],)]
    )


def test_cells_preserve_row_counts_and_balance_class_weights(trainer):
    features_df = LIVE.drop_incomplete(trainer.features)
    cells, doubled_cells = (
        TrainingCells.count(df, LIVE, 32)
        for df in (features_df, features_df.union(features_df).repartition(5))
    )
    assert (cells.rows, cells.spikes) == (
        features_df.count(),
        features_df.filter("is_spike = 1").count(),
    )
    assert (doubled_cells.binning, doubled_cells.cells, doubled_cells.rows) == (
        cells.binning,
        cells.cells,
        2 * cells.rows,
    )
    assert cells.binning.edges["hour_of_day"] == list(range(1, 24))
    assert all(len(edges) + 2 <= 32 for edges in cells.binning.edges.values())
    non_spike_count = float(cells.rows - cells.spikes)
    assert_rows_equal(
        cells.weighted_vectors().groupBy("is_spike").sum("weight"),
        [(0, non_spike_count), (1, non_spike_count)],
    )


def test_default_bins_separate_high_prices_from_spikes(live_model):
    edges = live_model.binning.edges["rrp_prev_interval"]
    assert Boosting().bins == Forest().bins == 256
    assert len(edges) > 128
    assert np.digitize(250, edges) < np.digitize(305, edges)


def test_training_partition_count_scales_with_cell_count(trainer, monkeypatch):
    monkeypatch.setattr(binning, "CELLS_PER_TASK", 2000)
    cells = TrainingCells.count(trainer.features, LIVE, 256)
    partition_sizes = [
        row["count"]
        for row in cells.weighted_vectors()
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert len(partition_sizes) == ceil(cells.cells / 2000) > 8
    assert max(partition_sizes) < 2200


def test_forest_classifies_separable_cells_with_high_confidence(spark):
    # Every feature separates the two cells, so it does not matter which features are sampled for a split.
    labeled_df = with_labels(
        make_dataframe(
            spark,
            make_price_series([50], start="2025-07-01") * 900
            + make_price_series([500], start="2026-01-03") * 100,
        )
    )
    model = SpikeModel.fit(
        TrainingCells.count(labeled_df, replace(LIVE, numeric=("rrp",)), 256), Forest()
    )
    non_spike, spike = model.score(labeled_df.distinct()).orderBy("rrp").collect()
    assert non_spike.risk < 0.01 and spike.risk > 0.99


def test_job_stages_only_required_features_once_and_cleans_up(
    spark, medium_dir, monkeypatch
):
    staged_outputs = []

    @contextmanager
    def spy_staged_briefly(df):
        with staged_briefly(df) as staged_df:
            staged_outputs.append(
                (
                    staged_df.columns,
                    Path(staged_df.inputFiles()[0].removeprefix("file://")),
                )
            )
            assert staged_outputs[-1][1].exists()
            yield staged_df

    monkeypatch.setattr(models, "staged_briefly", spy_staged_briefly)
    models.feature_importance(spark, medium_dir, learner=SMALL_LEARNER).collect()
    models.live_spike_risk(spark, medium_dir, learner=SMALL_LEARNER)
    (combined_columns, _), (live_columns, _) = staged_outputs
    assert set(combined_columns) - set(live_columns) == {
        "temperature_2m",
        "is_temp_extreme",
    }
    assert not any(file.exists() for _, file in staged_outputs)


@pytest.mark.parametrize("kept", ["is_spike = 0", "is_spike = 1", "false"])
def test_training_requires_both_classes(trainer, kept):
    with pytest.raises(ValueError, match="both spikes and non-spikes"):
        replace(trainer, features=trainer.features.filter(kept)).model(LIVE)


def test_model_is_unaffected_by_test_rows_partitioning_and_saving(trainer, live_model):
    train_df = (
        LIVE.drop_incomplete(trainer.features).filter(is_training()).repartition(7)
    )
    unsaved_model = SpikeModel.fit(
        TrainingCells.count(train_df, LIVE, SMALL_LEARNER.bins), SMALL_LEARNER
    )
    assert_rows_equal(
        risks(unsaved_model.score(trainer.features)),
        risks(live_model.score(trainer.features)),
    )


def test_truncated_model_matches_model_fitted_with_fewer_trees(
    spark, trainer, live_model
):
    two_tree_model = replace(trainer, learner=Boosting(trees=2)).model(LIVE)
    assert_rows_equal(
        risks(live_model.first_trees(spark, 2).score(trainer.features)),
        risks(two_tree_model.score(trainer.features)),
    )


def test_fit_is_skipped_only_if_latest_model_has_same_training_data(
    spark, trainer, tmp_path
):
    store = ModelStore.under(spark, str(tmp_path))
    stump_trainer = replace(
        trainer, store=store, learner=Boosting(trees=1, max_depth=1)
    )
    first_path = stump_trainer.save_model(LIVE)
    assert stump_trainer.save_model(LIVE) == first_path
    assert (
        replace(stump_trainer, cutoff=at("2026-03-01")).save_model(LIVE)
        == store.newest(LIVE.name)
        != first_path
    )
    assert stump_trainer.save_model(LIVE) == store.newest(LIVE.name) != first_path


@parametrize_learner_size
@pytest.mark.parametrize(
    ("job", "feature_set", "least_auc"),
    [
        (models.train_live_model, LIVE, 0.9),
        (models.train_forecast_model, FORECAST, 0.7),
    ],
    ids=["live", "forecast"],
)
def test_boosted_trees_meet_minimum_test_auc(
    spark, medium_dir, trainer, tmp_path, job, feature_set, least_auc, learner
):
    scored_df = job(spark, medium_dir, str(tmp_path), learner)
    assert_valid_scores(scored_df, trainer.test_rows(feature_set))
    assert compute_auc(scored_df) >= least_auc

    def read_report(name):
        return spark.read.parquet(str(tmp_path / "reports" / feature_set.name / name))

    assert read_report("roc_auc").first().auc == pytest.approx(compute_auc(scored_df))
    assert (
        read_report("missed_spikes").count()
        == read_report("confusion_matrix").first().fn
    )
    assert (
        read_report("splits").filter("split = 'test'").first().row_count
        == scored_df.count()
    )


@pytest.mark.parametrize(
    ("job", "rows", "least_auc"),
    [
        (models.train_next_interval_model, "rrp_prev_interval IS NOT NULL", 0.85),
        (models.train_day_ahead_model, "true", 0.7),
    ],
)
def test_lead_time_models_meet_minimum_test_auc(
    spark, medium_dir, trainer, job, rows, least_auc
):
    scored_df = job(spark, medium_dir)
    assert_valid_scores(scored_df, trainer.features.filter(rows).filter(~is_training()))
    assert compute_auc(scored_df) >= least_auc


def test_recall_is_lower_for_onsets_than_for_ongoing_spikes(spark, medium_dir, trainer):
    after_non_spike, after_spike = (
        models.onset_warning_quality(spark, medium_dir).orderBy("situation").collect()
    )
    onsets_df = trainer.test_rows(LIVE).filter(
        "is_spike = 1 AND rrp_prev_interval <= 300"
    )
    assert after_non_spike.fn + after_non_spike.tp == onsets_df.count()
    assert (
        sum(after_non_spike[1:5] + after_spike[1:5]) == trainer.test_rows(LIVE).count()
    )
    assert after_non_spike.recall < after_spike.recall


def test_scores_full_history_including_rows_with_missing_features(
    spark, medium_dir, trainer, live_model
):
    scored_df = models.score_intervals(spark, medium_dir, learner=SMALL_LEARNER)
    assert_valid_scores(scored_df, trainer.features)
    assert_rows_equal(
        risks(scored_df.filter("is_test")),
        risks(live_model.score(trainer.test_rows(LIVE))),
    )


def test_gauges_match_batch_risk_for_selected_intervals(
    spark, medium_dir, trainer, live_model
):
    batch_percent_by_key = {
        row[:2]: 100 * row.risk
        for row in risks(live_model.score(trainer.features)).collect()
    }
    expected = []
    for mode, job in {
        "latest": dashboard.latest_interval,
        "preview": dashboard.interval_at,
    }.items():
        for row in job(spark, medium_dir).collect():
            percent = batch_percent_by_key[row[:2]]
            band = ["low", "medium", "high"][(percent >= 30) + (percent >= 70)]
            expected.append(
                (
                    row.region,
                    mode,
                    row.settlement_date,
                    row.rrp,
                    percent,
                    percent > 50,
                    band,
                )
            )
    assert_rows_equal(
        models.live_spike_risk(spark, medium_dir, learner=SMALL_LEARNER), expected
    )


def test_model_health_covers_every_scored_row(
    spark, medium_dir, trainer, live_model, tmp_path
):
    live_model.save(spark, str(tmp_path / "models" / LIVE.name / "000001-given"))
    health_df = models.live_model_health(spark, medium_dir, str(tmp_path))
    row_count = sum(row.spikes + row.non_spikes for row in health_df.collect())
    assert row_count == LIVE.drop_incomplete(trainer.features).count()
    curve_df = spark.read.parquet(
        str(tmp_path / "reports" / LIVE.name / "precision_recall_curve")
    )
    assert curve_df.agg(F.max("alerts")).first()[0] == trainer.test_rows(LIVE).count()


def test_model_health_reuses_price_history_from_training(
    spark, medium_dir, trainer, live_model, monkeypatch
):
    monkeypatch.setattr(models, "price_history", None)
    expected_df = ranking.approx_roc_auc(
        live_model.score(LIVE.drop_incomplete(trainer.features))
    )
    assert_rows_equal(
        models.live_model_health(spark, medium_dir, learner=SMALL_LEARNER), expected_df
    )


def test_importances_are_normalized_and_ranked_and_only_live_model_uses_prices(
    spark, medium_dir
):
    ranked_rows = (
        models.feature_importance(spark, medium_dir, learner=SMALL_LEARNER)
        .orderBy("position")
        .collect()
    )
    importances_by_model = {
        name: {row.feature: row.importance for row in ranked_rows if row[0] == name}
        for name in ("live", "forecast")
    }
    for importances in importances_by_model.values():
        assert len(importances) == 13
        assert sum(importances.values()) == pytest.approx(1)
        assert list(importances) == [
            name
            for _, name in sorted(
                (-importance, name) for name, importance in importances.items()
            )
        ]
    assert (
        importances_by_model["live"]["rrp_prev_interval"]
        + importances_by_model["live"]["rrp_rolling_1hr"]
        > 0.5
    )
    assert not any("rrp" in name for name in importances_by_model["forecast"])


def test_price_history_outperforms_other_feature_sets(
    spark, medium_dir, trainer, live_model
):
    live, forecast, no_temperature = models.compare_feature_sets(
        spark, medium_dir, learner=SMALL_LEARNER
    ).collect()
    assert live.auc == pytest.approx(
        compute_auc(live_model.score(trainer.test_rows(LIVE)))
    )
    assert (
        0.7
        <= min(forecast.auc, no_temperature.auc)
        <= max(forecast.auc, no_temperature.auc)
        < live.auc
    )
    assert forecast[1:4] == no_temperature[1:4]
    assert (
        forecast.train_rows + forecast.test_rows
        == FORECAST.drop_incomplete(trainer.features).count()
    )


@parametrize_learner_size
def test_threshold_tuning_counts_forecast_model_alerts(
    spark, medium_dir, trainer, learner
):
    scored_rows = (
        replace(trainer, learner=learner)
        .model(FORECAST)
        .score(trainer.test_rows(FORECAST))
        .collect()
    )
    alert_labels = {
        threshold: [row.is_spike for row in scored_rows if row.risk >= threshold]
        for threshold in market.ALERT_THRESHOLDS
    }
    sweep_df = models.forecast_threshold_tuning(spark, medium_dir, learner=learner)
    expected = [
        (threshold, len(scored_rows), len(labels), sum(labels))
        for threshold, labels in alert_labels.items()
    ]
    assert_rows_equal(
        sweep_df.select("threshold", "test_rows", "alerts", "caught"), expected
    )
    lowest = sweep_df.orderBy("threshold").first()
    assert lowest.precision >= 2 * lowest.test_spikes / lowest.test_rows


@parametrize_learner_size
def test_backtest_scores_each_month_with_model_trained_on_prior_months(
    spark, medium_dir, trainer, tmp_path, learner
):
    scored_df = models.walk_forward_backtest(spark, medium_dir, str(tmp_path), learner)
    features_df = FORECAST.drop_incomplete(trainer.features)
    assert_valid_scores(
        scored_df,
        features_df.filter(
            "settlement_date >= '2026-04-01' AND settlement_date < '2026-07-01'"
        ),
    )
    report = spark.read.parquet(str(tmp_path / "reports" / "backtest")).collect()
    assert len(report) == 3
    for month in report:
        month_df = scored_df.filter(F.col("test_month") == month.test_month)
        assert (
            month_df.first().train_rows
            == features_df.filter(f"settlement_date < '{month.test_month}-01'").count()
        )
        assert month.auc == pytest.approx(compute_auc(month_df))
        assert month.auc >= 0.65


@pytest.mark.parametrize(
    "sizes",
    [{"trees": (2, 6)}, pytest.param({}, marks=pytest.mark.slow)],
    ids=["few", "all"],
)
def test_best_grid_search_trial_meets_minimum_auc(spark, medium_dir, trainer, sizes):
    trials = models.tune_spike_model(spark, medium_dir, **sizes).collect()
    assert {trial[:2] for trial in trials} == {
        (depth, n) for depth in (3, 5) for n in sizes.get("trees", (100, 300))
    }
    fit_row_count = (
        FORECAST.drop_incomplete(trainer.features)
        .filter("settlement_date < '2026-03-01'")
        .count()
    )
    (best,) = (trial for trial in trials if trial.is_best)
    assert best.fit_rows == fit_row_count
    assert best.auc == max(trial.auc for trial in trials) >= 0.7


def test_tuning_excludes_test_period_and_flags_one_best_trial(trainer):
    trials = trainer.tune(
        FORECAST, at("2026-03-01"), depths=[1, 3], trees=[1, 3]
    ).collect()
    train_row_count = (
        FORECAST.drop_incomplete(trainer.features).filter(is_training()).count()
    )
    assert sorted(trial[:2] for trial in trials) == [(1, 1), (1, 3), (3, 1), (3, 3)]
    assert {trial.fit_rows + trial.validation_rows for trial in trials} == {
        train_row_count
    }
    best = min(trials, key=lambda trial: (-trial.auc, trial.trees, trial.max_depth))
    assert [trial for trial in trials if trial.is_best] == [best]


def test_contributions_sum_to_risk_for_every_alert_and_missed_spike(
    trainer, live_model
):
    contributions_by_key = defaultdict(list)
    for row in (
        explanation.explain_spike_risk(trainer.features, trainer.save_model(LIVE))
        .sort("position")
        .collect()
    ):
        contributions_by_key[row[:2]].append(row)
    spikes_and_alerts = (
        live_model.score(trainer.features)
        .filter("is_spike = 1 OR predicted = 1")
        .collect()
    )
    outcomes = {(1, 1): "caught_spike", (1, 0): "missed_spike", (0, 1): "false_alarm"}

    assert len(contributions_by_key) == len(spikes_and_alerts)
    for interval in spikes_and_alerts:
        contributions = contributions_by_key[interval.region, interval.settlement_date]
        risk = interval.risk
        base_risk = contributions[0].base_risk
        assert (
            contributions[0].outcome == outcomes[interval.is_spike, interval.predicted]
        )
        assert sum(row.log_odds for row in contributions) == pytest.approx(
            log(risk / (1 - risk)) - log(base_risk / (1 - base_risk))
        )
        assert sum(row.risk_change for row in contributions) == pytest.approx(
            risk - base_risk
        )
        assert contributions == sorted(
            contributions, key=lambda row: -abs(row.log_odds)
        )


def test_explanations_remain_readable_after_training_history_is_released(
    spark, medium_dir, trainer, monkeypatch
):
    monkeypatch.setattr(models, "price_history", None)
    expected_df = explanation.explain_spike_risk(
        trainer.features, trainer.save_model(LIVE)
    )
    assert_rows_equal(
        models.explain_spike_risk(spark, medium_dir, learner=SMALL_LEARNER), expected_df
    )


def test_only_predictive_feature_has_nonzero_contribution(spark, trainer, tmp_path):
    # Synthetic labels that depend only on the hour of day.
    labeled_df = trainer.features.withColumn(
        "is_spike", (F.col("hour_of_day") == 7).cast("int")
    )
    model = SpikeModel.fit(
        TrainingCells.count(labeled_df, LIVE, 256), Boosting(trees=2, max_depth=2)
    )
    model.save(spark, f"{tmp_path}/model")
    contributions_df = explanation.explain_spike_risk(labeled_df, f"{tmp_path}/model")
    assert_rows_equal(
        contributions_df.filter("abs(log_odds) > 1e-9")
        .select("feature", "position")
        .distinct(),
        [("hour_of_day", 1)],
    )


def test_every_region_is_modelled_or_reported_as_skipped(
    spark, medium_dir, trainer, tmp_path
):
    scored_df = models.regional_models(spark, medium_dir, str(tmp_path))
    train_df = LIVE.drop_incomplete(trainer.features).filter(is_training())
    modelled_df = (
        train_df.groupBy("region")
        .agg(F.count_distinct("is_spike").alias("classes"))
        .filter("classes = 2")
    )
    assert_valid_scores(scored_df, trainer.test_rows(LIVE).join(modelled_df, "region"))
    assert compute_auc(scored_df) >= 0.8
    skipped_df = spark.read.parquet(
        str(tmp_path / "reports" / "regions_without_model")
    ).select("region")
    assert_rows_equal(
        skipped_df,
        trainer.features.select("region").subtract(modelled_df.select("region")),
    )


def test_regional_model_is_independent_of_other_regions(trainer):
    features_df = LIVE.drop_incomplete(trainer.features)
    largest_region_df = features_df.filter(
        F.col("region") == features_df.agg(F.mode("region")).first()[0]
    )
    single_region_fit, all_regions_fit = (
        regional.fit_regional_models(train_df)
        for train_df in (largest_region_df, features_df)
    )
    assert_rows_equal(
        risks(regional.score_by_region(largest_region_df, single_region_fit)),
        risks(regional.score_by_region(largest_region_df, all_regions_fit)),
    )


def test_logistic_coefficients_match_newtons_method(
    spark, medium_dir, empty_dir, trainer
):
    feature_exprs = [
        "total_demand / 1000",
        "temperature_2m / 10",
        "is_peak_hour",
        "is_temp_extreme",
        "is_known_outage_period",
    ]
    train_df = (
        trainer.features.filter(is_training())
        .selectExpr("is_spike", "1", *feature_exprs)
        .dropna()
    )
    data = np.array(train_df.collect(), float)
    labels, design_matrix = data[:, 0], data[:, 1:]
    weights = np.where(labels, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    penalty = np.diag([0, *[0.01] * 5])
    expected = np.zeros(6)
    for _ in range(30):
        risk = 1 / (1 + np.exp(-design_matrix @ expected))
        gradient = design_matrix.T @ (weights * (risk - labels)) + penalty @ expected
        expected -= np.linalg.solve(
            design_matrix.T * (weights * risk * (1 - risk)) @ design_matrix + penalty,
            gradient,
        )

    actual = [
        row.coefficient
        for row in models.logistic_spike_baseline(spark, medium_dir).collect()
    ]
    assert actual == pytest.approx(expected, abs=1e-5)
    assert models.logistic_spike_baseline(spark, empty_dir).isEmpty()
