"""End-to-end pipeline tests, including recovery from a failed run."""

import pytest

from spotrisk.models.classifier import Boosting, SpikeModel
from spotrisk.plans import end_to_end
from spotrisk.plans.sql import load_statement
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.failures import stopped_before_publishing
from tests.tables import at, make_price_series, with_price_ids, write_tables

TWO_TREE_LEARNER = Boosting(trees=2)


def test_rerun_recovers_from_failure_and_is_idempotent(spark, awkward_dir, tmp_path):
    def run_pipeline():
        return end_to_end.end_to_end_run(
            spark, awkward_dir, str(tmp_path), TWO_TREE_LEARNER
        )

    def list_batch_and_model_paths():
        return sorted([*tmp_path.rglob("batch=*"), *tmp_path.glob("models/*/*")])

    with stopped_before_publishing(str(tmp_path / "features")):
        run_pipeline()
    assert not (tmp_path / "models").exists()
    assert not (tmp_path / "dashboard").exists()

    summary_df = run_pipeline()
    assert_matches_sql(
        summary_df.drop("risk"), load_statement("loaded_region_counts"), awkward_dir
    )
    assert all(
        0 <= row.risk <= 1 if row.latest_ts else row.risk is None
        for row in summary_df.collect()
    )
    for output in (
        "dashboard/panels",
        "dashboard/gauges",
        "reports/live/roc_auc",
        "reports/forecast/classification",
    ):
        assert not spark.read.parquet(str(tmp_path / output)).isEmpty()

    assert spark.table("energy_features").count() == sum(
        row.price_rows for row in summary_df.collect()
    )

    paths_before_rerun = list_batch_and_model_paths()
    assert_rows_equal(run_pipeline(), summary_df)
    assert list_batch_and_model_paths() == paths_before_rerun


def test_unknown_stage_or_missing_model_raises_descriptive_error(
    spark, awkward_dir, tmp_path
):
    run = end_to_end.PipelineRun(spark, awkward_dir, str(tmp_path))
    with pytest.raises(ValueError, match="Unknown stages"):
        run.execute(["prices", "typo"])
    with pytest.raises(FileNotFoundError, match="live_model"):
        run.execute(["gauges"])


def test_summary_sorts_only_latest_rows_and_loads_each_model_version_once(
    spark, live_model, tmp_path, monkeypatch
):
    loaded_paths = []
    candidate_dfs = []
    original_last_per_key = end_to_end.last_per_key

    def spy_last_per_key(df, keys, order):
        candidate_dfs.append(df)
        return original_last_per_key(df, keys, order)

    monkeypatch.setattr(end_to_end, "last_per_key", spy_last_per_key)
    monkeypatch.setattr(
        SpikeModel, "load", lambda _, path: loaded_paths.append(path) or live_model
    )
    prices = with_price_ids(
        [*make_price_series([10, 400, 30, None, 50]), *make_price_series([20], "B")]
    )
    run = end_to_end.PipelineRun(
        spark, write_tables(tmp_path / "in", spot_prices=prices), str(tmp_path / "out")
    )
    run.warehouse.seed_prices(run.inputs)
    run.features.refresh()
    (tmp_path / "out/models/live/000001").mkdir(parents=True)
    actual_df = run.summary().selectExpr(
        "region", "train_rows", "latest_ts", "risk IS NULL"
    )
    assert_rows_equal(
        actual_df, [("A", 3, at("2025-07-01 00:15"), False), ("B", 0, None, True)]
    )
    assert candidate_dfs[0].count() == 1
    run._live_model()
    (tmp_path / "out/models/live/000002").mkdir()
    run._live_model()
    assert [path[-6:] for path in loaded_paths] == ["000001", "000002"]
