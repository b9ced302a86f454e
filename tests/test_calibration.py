"""Tests for isotonic risk calibration against a reference implementation that uses exact fractions."""

import random
from bisect import bisect_right
from fractions import Fraction
from itertools import groupby

import pytest

from spotrisk.models.calibration import CalibratedModel, Calibration
from spotrisk.models.classifier import Boosting
from spotrisk.models.gauge import risk_gauges
from spotrisk.plans import models
from spotrisk.plans.sql import expand_placeholders
from spotrisk.sources.exports import read_result
from spotrisk.sources.inputs import Inputs
from tests.comparison import assert_matches_sql, assert_rows_equal, run_sql
from tests.scores import SMALL_LEARNER, pairwise_auc
from tests.tables import make_dataframe

SCORED_SCHEMA = "risk double, is_spike int"


def expected_calibration(scored: list[tuple], raw_risks: list[float]) -> list[tuple]:
    """Pair each raw risk with the spike rate of its pool, using the pool adjacent violators algorithm (PAVA)."""
    pools = []
    for lower_bound, rows in groupby(sorted(scored), key=lambda row: row[0]):
        labels = [label for _, label in rows]
        spikes, count = sum(labels), len(labels)
        while pools and Fraction(*pools[-1][1:]) >= Fraction(spikes, count):
            lower_bound, prev_spikes, prev_count = pools.pop()
            spikes = spikes + prev_spikes
            count = count + prev_count
        pools.append((lower_bound, spikes, count))
    lower_bounds = [lower_bound for lower_bound, *_ in pools]
    return [
        (raw, Fraction(*pools[max(bisect_right(lower_bounds, raw) - 1, 0)][1:]))
        for raw in raw_risks
    ]


def test_ties_are_weighted_by_row_count_and_unseen_risks_use_lower_step(
    spark, many_partitions
):
    rng = random.Random(3)
    risks = [round(rng.uniform(0.2, 0.9), rng.choice([1, 3])) for _ in range(3000)]
    scored = [(risk, int(rng.random() < risk**2)) for risk in risks]
    risk_grid = [index / 2000 for index in range(2001)]
    calibration = Calibration.fit(make_dataframe(spark, scored, SCORED_SCHEMA))
    actual = calibration.apply(
        make_dataframe(spark, [(risk,) for risk in risk_grid], SCORED_SCHEMA)
    )
    assert_rows_equal(
        actual.select("raw_risk", "risk"), expected_calibration(scored, risk_grid)
    )


@pytest.mark.parametrize(
    ("scored", "expected"), [([], [0.0, 0.8]), ([(0.5, 1), (0.5, 0)], [0.5, 0.5])]
)
def test_fit_handles_empty_input_and_single_distinct_risk(spark, scored, expected):
    actual = Calibration.fit(make_dataframe(spark, scored, SCORED_SCHEMA)).apply(
        make_dataframe(spark, [(0.0,), (0.8,)], SCORED_SCHEMA)
    )
    assert_rows_equal(actual.select("risk"), zip(expected))


@pytest.mark.parametrize(
    "learner", [SMALL_LEARNER, pytest.param(Boosting(), marks=pytest.mark.slow)]
)
def test_job_calibrates_on_months_between_train_and_test_splits(
    spark, medium_dir, tmp_path, learner
):
    result = models.calibrated_live_risk(spark, medium_dir, str(tmp_path), learner)
    sql_fragment = expand_placeholders(
        "FROM ({feature_view}) WHERE rrp_prev_interval IS NOT NULL AND settlement_date"
    )
    columns = "region, settlement_date, if(settlement_date < '2026-05-01', 'calibration', 'test') AS split, is_spike"
    assert_matches_sql(
        result.drop("raw_risk", "risk"),
        f"SELECT {columns} {sql_fragment} >= '2026-03-01'",
        medium_dir,
    )

    rows = result.collect()
    calibration_rows = [
        (row.raw_risk, row.is_spike) for row in rows if row.split == "calibration"
    ]
    assert_rows_equal(
        result.select("raw_risk", "risk"),
        expected_calibration(calibration_rows, [row.raw_risk for row in rows]),
    )
    assert (
        pairwise_auc(
            (row.is_spike, row.raw_risk) for row in rows if row.split == "test"
        )
        >= 0.9
    )
    raw_metrics, calibrated_metrics = (
        read_result(spark, f"{tmp_path}/reports/calibrated_live/{column}_error").first()
        for column in ("raw_risk", "risk")
    )
    assert calibrated_metrics.row_count == len(rows) - len(calibration_rows)
    assert calibrated_metrics.calibration_error < raw_metrics.calibration_error

    saved_model = CalibratedModel.load(spark, f"{tmp_path}/models/calibrated_live")
    assert [(saved_model.model.train_rows,)] == run_sql(
        f"SELECT count(*) {sql_fragment} < '2026-03-01'", medium_dir
    )[1]
    gauge_values = {
        row.risk_pct
        for row in risk_gauges(Inputs(spark, medium_dir).prices, saved_model).collect()
    }
    assert gauge_values and gauge_values <= {
        100 * risk for risk in saved_model.calibration.risks
    }
