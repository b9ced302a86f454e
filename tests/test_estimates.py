"""Test that approximate aggregates meet their error bounds and iterative jobs match reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta
from statistics import fmean, pstdev

import numpy as np
import pytest

from spotrisk.models import day_shapes
from spotrisk.operators.clipping import clipped_price_baseline
from spotrisk.plans import quality, reports
from spotrisk.sources.inputs import Inputs
from tests.comparison import assert_rows_equal
from tests.tables import make_dataframe, make_price_series

DATA_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir"]


def group_by_period(df):
    rows_by_period = defaultdict(list)
    for row in df.collect():
        for period in ("all", f"{row.settlement_date:%Y-%m}"):
            rows_by_period[period].append(row)
    return rows_by_period


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_approx_percentiles_are_observed_prices_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows_by_period = group_by_period(
        Inputs(spark, data_dir).prices.dropna(subset="rrp")
    )
    estimates = reports.approx_price_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == [
        (period, q) for period in sorted(rows_by_period) for q in (5, 50, 95, 99)
    ]
    for period, percentile, count, estimate in estimates:
        prices = sorted(row.rrp for row in rows_by_period[period])
        rank_errors = [
            abs(rank - percentile * count / 100)
            for rank, price in enumerate(prices, 1)
            if price == estimate
        ]
        assert count == len(prices)
        assert min(rank_errors) <= 0.001 * count + 1


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_approx_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows_by_period = group_by_period(
        Inputs(spark, data_dir)
        .table("price_feed")
        .select("region", "settlement_date")
        .dropna()
    )
    estimates = quality.approx_feed_intervals(spark, data_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(rows_by_period)
    for period, count, interval_count, region_count in estimates:
        assert count == len(rows_by_period[period])
        assert interval_count == pytest.approx(
            len(set(rows_by_period[period])), rel=0.05
        )
        assert region_count == pytest.approx(
            len({row.region for row in rows_by_period[period]}), rel=0.05
        )


def sigma_clip(prices):
    retained, iterations = prices, 0
    while True:
        mean, stddev = fmean(retained), pstdev(retained)
        inliers = [price for price in retained if abs(price - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            return len(retained), len(prices) - len(retained), iterations, mean, stddev
        retained, iterations = inliers, iterations + 1


@pytest.mark.parametrize(
    "prices_per_end", [1000, 20], ids=["one pass", "several passes"]
)
def test_sigma_clipping_matches_reference_implementation(spark, prices_per_end):
    rng = random.Random(11)
    prices_by_region = {
        "both tails": [
            round(rng.choice((-10, 10)) * rng.paretovariate(1.2)) for _ in range(1500)
        ],
        "exactly three deviations": [0] * 9 + [10],
        "single": [5],
    }
    df = make_dataframe(
        spark,
        [
            row
            for region, prices in prices_by_region.items()
            for row in make_price_series([*prices, None], region)
        ],
    )
    expected = [
        (region, *sigma_clip(prices)) for region, prices in prices_by_region.items()
    ]
    assert_rows_equal(clipped_price_baseline(df, prices_per_end), expected)


def test_days_are_assigned_to_nearest_centroid(spark, medium_dir, tmp_path):
    days = reports.daily_shape_clusters(spark, medium_dir, str(tmp_path)).collect()
    curves = np.array([day.curve for day in days])
    clusters = np.array([day.cluster for day in days])
    centroids = np.array(
        [curves[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(curves[:, None] - centroids, axis=2)

    assert [day.distance for day in days] == pytest.approx(
        distances[np.arange(len(days)), clusters]
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.99
    expected_summary = [
        (cluster, int(sum(clusters == cluster)), centroids[cluster].tolist())
        for cluster in range(4)
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "reports" / "day_shapes")), expected_summary
    )


@pytest.mark.parametrize(
    "levels", [[], [10, 10, 300, 5000], [10, 10, 10, 10, 10, 20, 30, 40, 41]]
)
def test_identical_curves_share_a_cluster_and_no_cluster_is_empty(spark, levels):
    full_day_prices = [level for level in levels for _ in range(24)]
    prices_df = make_dataframe(
        spark,
        make_price_series([*full_day_prices, *[1] * 23, None], step=timedelta(hours=1)),
    )
    clustered_df, _ = day_shapes.cluster_curves(day_shapes.daily_curves(prices_df))
    assignments = [(day.curve[0], day.cluster) for day in clustered_df.collect()]

    capped_levels = [min(level, 300) for level in levels]
    assert sorted(level for level, _ in assignments) == capped_levels
    assert len(set(assignments)) == len(set(capped_levels))
    assert {cluster for _, cluster in assignments} == set(
        range(min(4, len(set(capped_levels))))
    )


def test_daily_curve_has_hourly_means_in_order_from_midnight(spark):
    prices_df = make_dataframe(
        spark,
        make_price_series(
            [7 * step % 48 for step in range(48)], step=timedelta(minutes=30)
        )[::-1],
    )
    expected = [fmean([14 * hour % 48, (14 * hour + 7) % 48]) for hour in range(24)]
    assert_rows_equal(day_shapes.daily_curves(prices_df).select("curve"), [(expected,)])


def test_clustering_raises_if_every_initialization_leaves_an_empty_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(
        day_shapes,
        "_k_means",
        lambda curves_df, *_: curves_df.selectExpr("*", "0 AS cluster"),
    )
    prices_df = make_dataframe(
        spark, make_price_series(range(5 * 24), step=timedelta(hours=1))
    )
    with pytest.raises(RuntimeError, match="empty"):
        day_shapes.cluster_curves(day_shapes.daily_curves(prices_df))
