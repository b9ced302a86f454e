"""Compare point-in-time features with a brute-force search of earlier messages, for any arrival order."""

import random
from datetime import timedelta
from decimal import Decimal

from spotrisk.operators import replay
from spotrisk.schemas import INPUT_SCHEMAS
from tests.comparison import assert_rows_equal
from tests.plans import with_row_counter
from tests.tables import STEP, at, make_dataframe

START = at("2025-09-20")
ARRIVAL_ORDERS = {
    "in order": lambda index, rand: index,
    "backwards": lambda index, rand: -index,
    "shuffled": lambda index, rand: rand,
    "some late": lambda index, rand: index + 90 * (rand < 0.3),
    "a few far ahead": lambda index, rand: index - 1000 * (rand < 0.05),
}


def generate_feed() -> list[tuple]:
    """Generate a feed with one region per arrival order and density, from many rows per week to empty weeks."""
    rng, messages = random.Random(7), []
    for order_name, arrival_key in ARRIVAL_ORDERS.items():
        for step in (6 * STEP, timedelta(hours=20), timedelta(days=9)):
            for index in sorted(
                range(300), key=lambda index: arrival_key(index, rng.random())
            ):
                price = (
                    Decimal(rng.randint(-9000, 90_000)) / 100
                    if rng.random() < 0.8
                    else None
                )
                messages.append(
                    (
                        len(messages) - 50,
                        f"{order_name} {step}",
                        START + index * step,
                        None,
                        price,
                        None,
                        START,
                    )
                )
    return messages


def expected_point_in_time_features(messages: list[tuple]) -> list[tuple]:
    seen, expected = {}, []
    for feed_id, region, timestamp, _, price, *_ in messages:
        history = [
            seen_price
            for seen_timestamp, seen_price in sorted(
                seen.setdefault(region, {}).items()
            )
            if seen_timestamp < timestamp
        ][-11:]
        prices = [value for value in (*history, price) if value is not None]
        expected.append(
            (
                feed_id,
                history[-1] if history else None,
                sum(prices) / len(prices) if prices else None,
            )
        )
        seen[region][timestamp] = price
    return expected


def run_replay(spark, messages, readings=()):
    feeds = make_dataframe(
        spark, messages, INPUT_SCHEMAS["price_feed"]
    ), make_dataframe(spark, readings, INPUT_SCHEMAS["weather_feed"])
    return replay.point_in_time_features(*feeds)


def test_history_includes_only_previously_received_messages(spark, many_partitions):
    messages = generate_feed()
    resent = [
        (10_000 + feed_id, region, timestamp, 1, 1, None, START)
        for feed_id, region, timestamp, *_ in messages[::7]
    ]
    result_df = run_replay(spark, messages + messages[::5] + resent)
    assert_rows_equal(
        result_df.select("feed_id", "rrp_prev_interval", "rrp_rolling_1hr"),
        expected_point_in_time_features(messages),
    )


def test_second_lookback_reads_only_week_boundary_rows_with_bounded_scans(
    spark, monkeypatch
):
    original_staged = replay.staged
    original_look_back = replay._look_back
    scan_counters = []
    lookback_counters = []

    def attach_counter(counters, df):
        df, counter = with_row_counter(df)
        counters.append(counter)
        return df

    monkeypatch.setattr(
        replay, "staged", lambda df: attach_counter(scan_counters, original_staged(df))
    )
    monkeypatch.setattr(
        replay,
        "_look_back",
        lambda df: original_look_back(attach_counter(lookback_counters, df)),
    )
    messages = [
        (index, "A", START + 3 * index * STEP, None, Decimal(index), None, START)
        for index in range(1500)
    ]
    actual = (
        run_replay(spark, messages)
        .select("feed_id", "rrp_prev_interval", "rrp_rolling_1hr")
        .collect()
    )
    assert lookback_counters[1].value < len(messages) / 10
    assert scan_counters[0].value <= 3 * len(messages)
    assert_rows_equal(actual, expected_point_in_time_features(messages))


def test_history_with_null_and_duplicate_ids(spark):
    next_week = START + timedelta(weeks=1)
    duplicate_id_rows = [
        (1, "A", START + index * STEP, None, 10, None, START) for index in range(15)
    ]
    null_id_rows = [
        (None, "A", START + index * STEP, None, 99, None, START)
        for index in range(15, 30)
    ]
    next_week_rows = [
        (1, "A", next_week, None, 22, None, START),
        (2, "A", next_week + STEP, None, None, None, START),
    ]
    null_key_rows = [
        (0, None, START, None, 99, None, START),
        (0, "A", None, None, 99, None, START),
    ]
    result_df = run_replay(
        spark, duplicate_id_rows + null_id_rows + next_week_rows * 2 + null_key_rows
    ).filter("rrp IS NULL OR rrp = 22")
    assert_rows_equal(
        result_df.select("feed_id", "rrp_prev_interval", "rrp_rolling_1hr"),
        [(1, None, 22), (2, 22, 122 / 11)],
    )


def test_temperature_uses_highest_reading_id_as_of_message_arrival(spark):
    def at_minute(offset):
        return at("2025-10-05 02:00") + timedelta(minutes=offset)

    revisions = [(5, 10, 10), (9, 30, 20), (7, 20, 30), (11, None, 30), (12, 40, 41)]
    readings = [
        (reading_id, "A", "2025-10-04 16:00", temperature, at_minute(arrival))
        for reading_id, temperature, arrival in revisions
    ]
    messages = [
        (arrival, "A", at_minute(arrival), 1, 1, None, at_minute(arrival))
        for arrival in (5, 10, 25, 40, 55, 60)
    ]
    messages += [
        (70, "a", at_minute(0), 1, 1, None, at_minute(70)),
        (71, None, at_minute(0), 1, 1, None, at_minute(71)),
    ]
    result_df = run_replay(spark, messages, readings * 2).select(
        "feed_id", "temperature_2m"
    )
    assert_rows_equal(
        result_df,
        [(5, None), (10, 10), (25, 30), (40, 30), (55, 40), (60, None), (70, None)],
    )
