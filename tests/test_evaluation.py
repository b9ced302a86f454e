"""Test evaluation metrics against hand-computed cases and brute-force reference implementations."""

import random
from decimal import Decimal
from statistics import fmean

import pytest

from spotrisk import market
from spotrisk.evaluation import alerts, ranking
from tests.comparison import assert_rows_equal
from tests.scores import pairwise_auc
from tests.tables import PRICE_SCHEMA, at, make_dataframe

SCORED_SCHEMA = (
    "is_spike int, risk double, region string, settlement_date timestamp_ntz"
)
EXAMPLE_SCORES = [(1, risk) for risk in (0.99, 0.8, 0.5, 0.3)] + [
    (0, risk) for risk in (0.8, 0.6, 0.5, 0.2, 0.1, 0.1)
]
APRIL = at("2026-04-30 23:55")
MAY = at("2026-05-01")


def random_scores():
    """Generate scored rows where about a third tie on risk, one region has most rows, and another has no spikes."""
    rng, rows = random.Random(5), []
    for _ in range(900):
        region = rng.choice(["hot", "hot", "hot", "Hot", "calm"])
        risk = rng.choice([0.25, rng.randint(0, 20) / 20, rng.random()])
        rows.append(
            (
                int(region != "calm" and rng.random() < risk),
                risk,
                region,
                rng.choice([APRIL, MAY]),
            )
        )
    return rows


ROWS = random_scores()


@pytest.fixture
def scored(spark, many_partitions):
    return make_dataframe(spark, ROWS, SCORED_SCHEMA).repartition(4)


def count_alerts_and_true_positives(rows, threshold):
    alert_labels = [is_spike for is_spike, risk, *_ in rows if risk >= threshold]
    return len(alert_labels), sum(alert_labels)


def test_risk_of_one_half_is_negative_in_confusion_matrix_but_alerts_in_threshold_sweep(
    spark,
):
    df = make_dataframe(spark, EXAMPLE_SCORES, SCORED_SCHEMA)
    assert_rows_equal(alerts.confusion_matrix(df), [(4, 2, 2, 2)])
    counts = zip(market.ALERT_THRESHOLDS, [6, 4, 3, 3, 1, 1, 1], [3, 2, 2, 2, 1, 1, 1])
    expected = [
        (threshold, 10, 4, alert_count, tp, tp / alert_count, tp / 4)
        for threshold, alert_count, tp in counts
    ]
    assert_rows_equal(alerts.threshold_sweep(df), expected)


def test_classification_report(spark):
    df = make_dataframe(
        spark, [(0, 0.1)] * 5 + [(0, 0.9)] * 3 + [(1, 0.1), (1, 0.9)], SCORED_SCHEMA
    )
    expected = [
        ("0", 5 / 6, 5 / 8, 5 / 7, 8),
        ("1", 1 / 4, 1 / 2, 1 / 3, 2),
        ("accuracy", None, None, 0.6, 10),
        ("macro avg", 13 / 24, 9 / 16, 11 / 21, 10),
        ("weighted avg", 43 / 60, 0.6, 67 / 105, 10),
    ]
    assert_rows_equal(alerts.classification_report(df), expected, ordered=True)


def test_missing_class_gives_zero_precision_and_recall_and_null_auc(spark):
    df = make_dataframe(spark, [(0, 0.2)], SCORED_SCHEMA)
    assert_rows_equal(alerts.alert_quality(df), [(1, 0, 0, 0, 0.0, 0.0)])
    assert_rows_equal(
        alerts.threshold_sweep(df, [Decimal("0.5")]),
        [(Decimal("0.5"), 1, 0, 0, 0, 0.0, 0.0)],
    )
    assert_rows_equal(ranking.roc_auc(df), [(0, 1, None)])


def test_missed_spikes_are_sorted_by_timestamp(spark):
    rows = [
        ("B", MAY, 1, 400, 50, 1, 0.5),
        ("A", MAY, 1, 500, 60, 1, 0.51),
        ("C", APRIL, None, 600, None, 1, 0.0),
    ]
    missed_df = alerts.missed_spikes(
        make_dataframe(
            spark,
            rows,
            f"{PRICE_SCHEMA}, rrp_prev_interval int, is_spike int, risk double",
        )
    )
    assert_rows_equal(
        missed_df, [("C", APRIL, 600, None, None), ("B", MAY, 400, 50, 1)], ordered=True
    )


def test_roc_auc_matches_pairwise_auc(scored):
    assert ranking.roc_auc(scored).first().auc == pytest.approx(
        pairwise_auc(row[:2] for row in ROWS)
    )
    regions = {row[2] for row in ROWS}
    expected = [
        (region, pairwise_auc(row[:2] for row in ROWS if row[2] == region))
        for region in regions
    ]
    assert_rows_equal(
        ranking.scorecard(scored, "region").select("region", "auc"), expected
    )


def test_approx_auc_error_is_bounded_by_nearly_tied_pairs(scored):
    estimates = ranking.approx_roc_auc(scored).collect()
    assert len(estimates) == 6
    for region, month, spike_count, non_spike_count, auc in estimates:
        rows = [
            row[:2] for row in ROWS if (row[2], f"{row[3]:%Y-%m}") == (region, month)
        ]
        risk_diffs = [
            abs(pos_risk - neg_risk)
            for label, pos_risk in rows
            if label
            for other_label, neg_risk in rows
            if not other_label
        ]
        assert (spike_count + non_spike_count, spike_count * non_spike_count) == (
            len(rows),
            len(risk_diffs),
        )
        tolerance = 1e-6 + sum(0 < diff <= 0.001 for diff in risk_diffs) / max(
            len(risk_diffs), 1
        )
        assert auc == pytest.approx(pairwise_auc(rows), abs=tolerance)


def test_precision_recall_curve_has_one_point_per_distinct_risk(scored):
    row_count, spike_count = count_alerts_and_true_positives(ROWS, 0)
    expected = []
    for risk in {row[1] for row in ROWS}:
        alert_count, tp = count_alerts_and_true_positives(ROWS, risk)
        expected.append(
            (
                risk,
                alert_count,
                tp,
                tp / alert_count,
                tp / spike_count,
                (alert_count - tp) / (row_count - spike_count),
            )
        )
    assert_rows_equal(ranking.precision_recall_curve(scored), expected)


def test_best_threshold_is_selected_on_training_rows_only(scored):
    def compute_expected_row(region):
        train_rows, test_rows = (
            [row for row in ROWS if row[2:] == (region, timestamp)]
            for timestamp in (APRIL, MAY)
        )
        counts = {
            risk: count_alerts_and_true_positives(train_rows, risk)
            for _, risk, *_ in train_rows
        }
        spike_count = sum(row[0] for row in train_rows)
        f1, threshold = max(
            (2 * tp / (alert_count + spike_count), risk)
            for risk, (alert_count, tp) in counts.items()
        )
        return (
            region,
            threshold,
            f1,
            *count_alerts_and_true_positives(test_rows, threshold),
            sum(row[0] for row in test_rows),
        )

    assert_rows_equal(
        ranking.best_threshold(scored),
        [compute_expected_row("hot"), compute_expected_row("Hot")],
    )


def test_calibration_assigns_risk_of_one_to_last_bin(scored):
    expected = []
    for bin_index in range(10):
        labels, risks = zip(
            *(row[:2] for row in ROWS if min(int(row[1] * 10), 9) == bin_index)
        )
        brier_score = fmean((risk - label) ** 2 for label, risk in zip(labels, risks))
        expected.append(
            (
                bin_index,
                len(labels),
                sum(labels),
                fmean(risks),
                fmean(labels),
                brier_score,
            )
        )
    assert_rows_equal(alerts.risk_calibration(scored), expected, ordered=True)
