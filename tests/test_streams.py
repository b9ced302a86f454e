"""Streaming tables must match batch results regardless of micro-batch boundaries, arrival order or restarts."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from spotrisk.functions.labels import is_training, spike_label
from spotrisk.models.classifier import Boosting
from spotrisk.models.feature_sets import LIVE
from spotrisk.operators.features import feature_view
from spotrisk.plans import reports, streams
from spotrisk.plans.sql import load_statement
from spotrisk.schemas import INPUT_SCHEMAS, PRICE_KEY
from spotrisk.sources.inputs import Inputs
from spotrisk.streaming import live_tables
from spotrisk.streaming.feeds import start_feed_stream
from spotrisk.warehouse.derived import FeatureTable, find_dependent_days
from spotrisk.warehouse.layout import Warehouse
from spotrisk.warehouse.messages import merge_price_messages
from spotrisk.warehouse.table import FULL, PART
from tests import awkward_tables
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.failures import stopped_before_publishing
from tests.scores import SMALL_LEARNER, pairwise_auc
from tests.tables import add_file, at, make_dataframe, make_price_series, write_tables

FEEDS = ("price_feed", "weather_feed")
SQL_STATEMENT_BY_TABLE = {
    FeatureTable: "feed_features",
    live_tables.HourlyPrices: "stream_hourly_prices",
    live_tables.PriceHistory: "stream_price_history",
    live_tables.PricesWithWeather: "stream_weather_join",
    live_tables.RegionKpis: "stream_region_kpis",
    live_tables.SpikeAlerts: "stream_spike_alerts",
}


def shuffled_deliveries(name):
    """Shuffle a feed and split it into three shrinking chunks, so some low IDs and early timestamps arrive last."""
    rows = awkward_tables.build()[name]
    random.Random(3).shuffle(rows)
    return rows[len(rows) // 4 :], rows[12 : len(rows) // 4], rows[:12]


def merge_price_rows(warehouse, prices, first_id):
    messages = [(feed_id, *row) for feed_id, row in enumerate(prices, first_id)]
    merge_price_messages(
        warehouse,
        make_dataframe(warehouse.spark, messages, INPUT_SCHEMAS["price_feed"]),
    )


@pytest.fixture(scope="module")
def followed(spark, tmp_path_factory, live_model):
    """Return the data directory and all live tables after three micro-batches; the second fails and is replayed."""
    data_dir = tmp_path_factory.mktemp("feeds")
    add_file(data_dir, "spot_prices", [])
    inputs = Inputs(spark, str(data_dir))
    warehouse = Warehouse(spark)
    tables = [
        *(cls(warehouse) for cls in SQL_STATEMENT_BY_TABLE),
        live_tables.SpikeRisk(warehouse, live_model),
    ]

    def ingest_chunk(chunk_index):
        for name in FEEDS:
            add_file(data_dir, name, shuffled_deliveries(name)[chunk_index])
        start_feed_stream(
            warehouse, inputs.streams(*FEEDS, files_per_batch=1), tables
        ).awaitTermination()

    ingest_chunk(0)
    with stopped_before_publishing(tables[2].table.path):
        ingest_chunk(1)
    ingest_chunk(2)
    return str(data_dir), {type(table): table for table in tables}


@pytest.mark.parametrize("kind", SQL_STATEMENT_BY_TABLE)
def test_live_table_matches_batch_sql(followed, kind):
    data_dir, tables = followed
    assert_matches_sql(
        tables[kind].read(), load_statement(SQL_STATEMENT_BY_TABLE[kind]), data_dir
    )
    first_kind, *later_kinds = (batch.kind for batch in tables[kind].table.batches())
    assert (first_kind, set(later_kinds)) == (FULL, {PART})


def test_streaming_risk_scores_match_batch_scoring(followed, live_model):
    _, tables = followed
    scored_df = live_model.score(LIVE.drop_incomplete(tables[FeatureTable].read()))
    expected_df = scored_df.select(
        *PRICE_KEY, "rrp", "rrp_prev_interval", "risk", F.col("predicted") == 1
    )
    assert_rows_equal(tables[live_tables.SpikeRisk].read(), expected_df)


@pytest.mark.parametrize(
    ("job", "feed", "stored"),
    [
        (streams.stream_price_ingest, "price_feed", "spot_prices"),
        (streams.stream_weather_upsert, "weather_feed", "hourly_weather"),
    ],
)
def test_resumed_stream_preserves_existing_rows_and_ignores_replayed_messages(
    spark, tmp_path, job, feed, stored
):
    first_chunk, *later_chunks = shuffled_deliveries(feed)
    data_dir = write_tables(
        tmp_path / "data [1]",
        **{stored: awkward_tables.build()[stored], feed: first_chunk},
    )
    job(spark, data_dir, str(tmp_path / "out"))
    for rows in (*later_chunks, first_chunk):
        add_file(data_dir, feed, rows)
    assert_matches_sql(
        job(spark, data_dir, str(tmp_path / "out")),
        load_statement(job.__name__),
        data_dir,
    )


@pytest.mark.parametrize("order", [1, -1])
@pytest.mark.parametrize(
    "jobs",
    [
        (streams.stream_hourly_prices, streams.stream_price_ingest),
        (streams.stream_weather_join, streams.stream_weather_upsert),
    ],
    ids=["prices", "weather"],
)
def test_jobs_with_and_without_stored_history_can_share_output_dir(
    spark, awkward_dir, tmp_path, jobs, order
):
    for job in jobs[::order]:
        assert_matches_sql(
            job(spark, awkward_dir, str(tmp_path)),
            load_statement(job.__name__),
            awkward_dir,
        )


def test_rejects_table_without_stored_history(spark, awkward_dir, tmp_path):
    merge_price_rows(Warehouse(spark, str(tmp_path)), make_price_series([1]), 1)
    for job in (streams.stream_price_ingest, reports.monthly_summary):
        with pytest.raises(ValueError, match="without the stored history"):
            job(spark, awkward_dir, str(tmp_path))


def test_running_stream_compacts_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("spotrisk.warehouse.table.MERGE_FACTOR", 3)
    for reading_id in range(11):
        add_file(
            tmp_path,
            "weather_feed",
            [(reading_id, "A", f"2025-07-0{reading_id % 2 + 1}", reading_id)],
        )
    warehouse = Warehouse(spark)
    start_feed_stream(
        warehouse,
        Inputs(spark, str(tmp_path)).streams("weather_feed", files_per_batch=1),
    ).awaitTermination()
    assert len(warehouse.weather.batches()) < 9 < warehouse.weather.version
    assert_rows_equal(warehouse.weather.read().select("temperature_2m"), [(9,), (10,)])


def test_running_stream_ingests_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    warehouse = Warehouse(spark)
    query = start_feed_stream(
        warehouse,
        Inputs(spark, data_dir).streams("weather_feed"),
        every="100 milliseconds",
    )
    try:
        for reading_id, temperature, expected in [
            (5, 10, 10),
            (7, 12, 12),
            (6, 11, 12),
        ]:
            add_file(
                data_dir, "weather_feed", [(reading_id, "A", "2025-07-01", temperature)]
            )
            # Wait twice: the first call can return after a file listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows_equal(
                warehouse.weather.read().select("temperature_2m"), [(expected,)]
            )
    finally:
        query.stop()


def test_streaming_risk_scores_meet_min_auc_on_test_period(spark, medium_dir):
    scored_df = streams.stream_spike_risk(
        spark, medium_dir, learner=SMALL_LEARNER
    ).filter(~is_training())
    assert pairwise_auc(scored_df.select(spike_label(), "risk").collect()) >= 0.85


def test_late_spike_merges_two_alerts_and_correction_splits_them(spark):
    warehouse = Warehouse(spark)
    alerts = live_tables.SpikeAlerts(warehouse)

    def merge_and_read_alerts(prices, first_id):
        merge_price_rows(warehouse, prices, first_id)
        alerts.refresh()
        return alerts.read().select("opened_at", "spike_count", "peak_price")

    separate_alerts = [
        (at("2025-07-02 23:30"), 1, 400),
        (at("2025-07-03 00:30"), 1, 500),
    ]
    assert_rows_equal(
        merge_and_read_alerts(
            make_price_series(
                [400, 500], start="2025-07-02 23:30", step=timedelta(hours=1)
            ),
            10,
        ),
        separate_alerts,
    )
    assert_rows_equal(
        merge_and_read_alerts(make_price_series([900], start="2025-07-03"), 20),
        [(at("2025-07-02 23:30"), 3, 900)],
    )
    assert_rows_equal(
        merge_and_read_alerts(make_price_series([50], start="2025-07-03"), 15),
        separate_alerts,
    )


def test_late_price_recomputes_next_eleven_rows_across_time_gaps(spark):
    warehouse = Warehouse(spark)
    features = FeatureTable(warehouse)
    merge_price_rows(
        warehouse,
        make_price_series(range(40), start="2025-05-01", step=timedelta(days=10)),
        1,
    )
    features.refresh()
    warehouse.prices.compact()
    merge_price_rows(warehouse, make_price_series([5000], start="2025-10-01"), 100)
    features.refresh()

    assert features.table.changes_since(1).count() == 12
    assert_rows_equal(
        features.read(), feature_view(warehouse.prices.read(), warehouse.weather.read())
    )


def test_find_dependent_days_returns_only_days_within_window_depth(spark):
    counts = [
        ("A", day, intervals)
        for day, intervals in enumerate([288, 288, 4, 288, 10, 1, 288])
    ]
    daily_counts_df = make_dataframe(
        spark, [*counts, ("B", 3, 288)], "region string, day int, intervals bigint"
    )
    dependent_days_df = find_dependent_days(
        daily_counts_df,
        make_dataframe(spark, [("A", 3)], "region string, day int"),
        depth=11,
    )
    assert_rows_equal(
        dependent_days_df,
        [
            ("A", 1, False),
            ("A", 2, False),
            ("A", 3, True),
            ("A", 4, True),
            ("A", 5, True),
        ],
    )


def test_scores_are_rebuilt_when_new_model_is_deployed(
    spark, small_dir, tmp_path, live_model
):
    old_scores_df = streams.stream_spike_risk(
        spark, small_dir, str(tmp_path), Boosting(trees=1)
    )
    live_model.save(spark, str(tmp_path / "models" / LIVE.name / "000002-other"))
    new_scores_df = streams.stream_spike_risk(spark, small_dir, str(tmp_path))

    warehouse = Warehouse(spark, str(tmp_path)).feed_only()
    features_df = LIVE.drop_incomplete(
        feature_view(warehouse.prices.read(), warehouse.weather.read())
    )
    assert_rows_equal(
        new_scores_df.select(*PRICE_KEY, "risk"),
        live_model.score(features_df).select(*PRICE_KEY, "risk"),
    )
    assert not new_scores_df.exceptAll(old_scores_df).isEmpty()
