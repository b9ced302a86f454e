"""Tests that loaded data propagates to the feature view, reports and models."""

from decimal import Decimal
from threading import Barrier

import pytest

from spotrisk import market
from spotrisk.models.classifier import Boosting, SpikeModel
from spotrisk.models.feature_sets import FORECAST
from spotrisk.models.store import ModelStore
from spotrisk.plans import after_load, features
from spotrisk.plans.sql import expand_placeholders, load_statement
from spotrisk.sources.inputs import Inputs
from spotrisk.warehouse import table
from spotrisk.warehouse.layout import Warehouse
from tests.comparison import assert_rows_equal, run_sql
from tests.plans import physical_plan
from tests.scores import SMALL_LEARNER, pairwise_auc
from tests.tables import make_dataframe, make_price_series, with_price_ids, write_tables


def test_view_refreshes_on_load_until_replaced_or_dropped(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", spot_prices=with_price_ids(make_price_series([10]))
    )
    reader_session = spark.newSession()
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    for name in ("following", "replaced", "dropped"):
        features.feature_view(reader_session, data_dir, f"file:{tmp_path}/out/", name)
    features.feature_view(reader_session, data_dir, name="replaced")
    reader_session.catalog.dropTempView("dropped")

    warehouse.seed_prices(Inputs(spark, data_dir))
    warehouse.prices.append(
        make_dataframe(spark, make_price_series([30], start="2025-06-01"))
    )

    assert_rows_equal(
        reader_session.sql("SELECT rrp, rrp_prev_interval FROM following"),
        [(30, None), (10, 30)],
    )
    assert_rows_equal(
        reader_session.sql("SELECT rrp, rrp_prev_interval FROM replaced"), [(10, None)]
    )
    assert not reader_session.catalog.tableExists("dropped")


def test_view_snapshots_reuse_scans_and_survive_batch_compaction(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "MERGE_FACTOR", 2)
    inputs = Inputs(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.seed_prices(inputs)
    for _ in range(2):
        warehouse.prices.append(make_dataframe(spark, []))
    original_staged, plans = after_load.staged, []

    def capture_plan(df):
        df.collect()
        plans.append(physical_plan(df).partition("== Initial Plan ==")[0])
        return original_staged(df)

    monkeypatch.setattr(after_load, "staged", capture_plan)
    assert not (tmp_path / "prices" / "archive").exists()
    snapshots = after_load.view_follows_loads(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "prices" / "archive").exists()
    assert_rows_equal(
        snapshots, run_sql(load_statement("view_follows_loads"), awkward_dir)[1]
    )
    price_scans = [
        line
        for line in "".join(plans).splitlines()
        if "FileScan" in line and "rrp" in line
    ]
    assert 0 < len(price_scans) <= 4


def test_reports_after_load_is_idempotent(spark, small_dir, tmp_path):
    first_run = after_load.reports_after_load(spark, small_dir, str(tmp_path)).collect()
    assert_rows_equal(
        after_load.reports_after_load(spark, small_dir, str(tmp_path)), first_run
    )
    loaded_count = Warehouse(spark, str(tmp_path)).prices.read().count()
    assert (
        sum(row.interval_count or 0 for row in first_run)
        == loaded_count
        > Inputs(spark, small_dir).prices.count()
    )


@pytest.mark.parametrize(
    "learner", [SMALL_LEARNER, pytest.param(Boosting(), marks=pytest.mark.slow)]
)
def test_retrain_evaluates_both_models_on_same_test_set_and_serves_new_model(
    spark, medium_dir, tmp_path, learner
):
    result = after_load.retrain_after_load(spark, medium_dir, str(tmp_path), learner)
    previous_dir, retrained_dir = sorted(
        map(str, (tmp_path / "models" / "forecast").glob("0*"))
    )
    assert ModelStore.under(spark, str(tmp_path)).newest("forecast") == retrained_dir

    complete_df = FORECAST.drop_incomplete(
        features.feature_view(spark, medium_dir, str(tmp_path))
    )
    test_df = complete_df.filter("settlement_date >= TIMESTAMP_NTZ '2026-05-01'")
    loaded_features_sql = (
        "WITH prices AS ({price_load}), weather AS ({weather_load}) {feature_columns}"
    )
    train_filter = "rrp_prev_interval IS NOT NULL AND temperature_2m IS NOT NULL AND settlement_date < '2026-05-01'"
    expected = []
    for version, model_dir, source_sql in (
        ("previous", previous_dir, "{feature_view}"),
        ("retrained", retrained_dir, loaded_features_sql),
    ):
        [(train_count,)] = run_sql(
            expand_placeholders(
                f"SELECT count(*) FROM ({source_sql}) WHERE {train_filter}"
            ),
            medium_dir,
        )[1]
        predictions = (
            SpikeModel.load(spark, model_dir)
            .score(test_df)
            .select("is_spike", "risk")
            .collect()
        )
        spike_count = sum(is_spike for is_spike, _ in predictions)
        auc = pairwise_auc(predictions)
        assert auc >= 0.7
        for threshold in market.ALERT_THRESHOLDS:
            alerts = [
                is_spike for is_spike, risk in predictions if Decimal(risk) >= threshold
            ]
            expected.append(
                (
                    version,
                    threshold,
                    train_count,
                    len(predictions),
                    spike_count,
                    len(alerts),
                    sum(alerts),
                    auc,
                )
            )
    assert_rows_equal(result, expected)


def test_models_are_trained_concurrently_without_output_dir(
    spark, small_dir, tmp_path, monkeypatch
):
    learner = Boosting(trees=1, max_depth=2)
    expected = after_load.retrain_after_load(
        spark, small_dir, str(tmp_path), learner
    ).collect()
    barrier = Barrier(2, timeout=300)
    original_train = ModelStore.train

    def train_after_barrier(*args):
        barrier.wait()
        return original_train(*args)

    monkeypatch.setattr(ModelStore, "train", train_after_barrier)
    assert_rows_equal(
        after_load.retrain_after_load(spark, small_dir, learner=learner), expected
    )
