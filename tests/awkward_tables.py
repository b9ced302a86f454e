"""Edge-case input tables. All data, including the malformed lines and payloads, is synthetic."""

import json
import random
from datetime import datetime, timedelta

from tests.tables import STEP, at, with_price_ids

REGIONS = ("HOT", "hot", "HOT ", "", "Öre/=%", "\U0001f50c", "Ａ")
PRICES = (None, -1000, -0.01, 0, 55.55, 80, 80, 300, 300.01, 450, 1000, 1000.01, 16000)
DEMANDS = (None, 0, 3000, 3950, 4499.99, 4500, 5999.99, 6000, 7000, 11000)
TEMPERATURES = (None, -0.1, 0, 5, 5.01, 12.5, 18, 22, 29.99, 30)
STEPS = (
    *[STEP] * 20,
    timedelta(seconds=7),
    STEP + timedelta(microseconds=1),
    6 * STEP,
    7 * STEP,
    12 * STEP,
)
# Starts of ranges that cross the outage bounds, a week boundary, both DST changes, the test split and the last month.
STARTS = (
    "2025-05-31 23:00",
    "2025-06-25 23:00",
    "2025-06-26 19:30",
    "2025-06-26 23:00",
    "2025-06-30 23:00",
    "2025-07-02 23:00",
    "2025-10-05 01:30",
    "2025-12-31 23:00",
    "2026-03-10 16:00",
    "2026-04-05 01:30",
    "2026-04-30 23:00",
    "2026-05-06 23:00",
    "2026-06-13 16:30",
    "2026-06-30 23:00",
)
BAD_LINES = (
    "",
    "A,2025-07-01 00:00:00,1,2",
    'A,2025-07-01 00:00:00,1,2,"open',
    ",2025-07-01 00:00:00,1,2,TRADE",
    "A,2025-02-29 00:00:00,1,2,TRADE",
    "A,2025-07-01 00:00:00,99999999.995,2,TRADE",
)
BAD_PAYLOADS = (
    None,
    "<html>down</html>",
    '{"hourly": {"time": ["2025-07-01T00:00"], "temperature_2m": [1',
    '{"hourly": {"time": ["2025-07-01T00:00"]}}',
    '{"hourly": {"time": ["2025-07-01T00:00"], "temperature_2m": []}}',
    '{"hourly": {"time": ["2025-07-01T00:00"], "temperature_2m": ["1.5"]}}',
    '{"hourly": {"time": ["2025-07-01T00:00", "2025-07-01T00:00"], "temperature_2m": [1, 2]}}',
)


def build(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    keys = _generate_interval_keys(rng)
    hour_keys = sorted(
        {
            (region, timestamp.replace(minute=0, second=0, microsecond=0))
            for region, timestamp in keys
        }
    )

    def generate_interval(key: tuple) -> tuple:
        return (
            *key,
            rng.choice(DEMANDS),
            rng.choice(PRICES),
            rng.choice((None, "TRADE", 'a, "b" ')),
        )

    message_keys = [
        *rng.choices(keys, k=len(keys)),
        *[keys[3]] * (len(keys) // 2),
        (None, keys[0][1]),
        ("A", None),
    ]
    rng.shuffle(message_keys)
    price_feed = [
        (
            3 * i,
            *generate_interval(key),
            (key[1] or at("2025-07-01")) + timedelta(seconds=rng.uniform(-90, 7200)),
        )
        for i, key in enumerate(message_keys)
    ]
    weather_feed = [
        (
            i,
            region,
            hour and hour - timedelta(hours=10),
            rng.choice(TEMPERATURES),
            at("2026-07-02"),
        )
        for i, (region, hour) in enumerate(
            [*rng.choices(hour_keys, k=2 * len(hour_keys)), ("HOT", None)]
        )
    ]
    return {
        "spot_prices": with_price_ids(
            generate_interval(key) for key in keys if rng.random() < 0.85
        ),
        "hourly_weather": [
            ("HOT", at("2025-06-26 19:45"), 40),
            *(
                (*key, rng.choice(TEMPERATURES))
                for key in hour_keys
                if rng.random() < 0.8
            ),
        ],
        "price_feed": price_feed + rng.sample(price_feed, 50),
        "weather_feed": weather_feed + rng.sample(weather_feed, 20),
        "price_csv_lines": _generate_csv_lines(rng, keys),
        "weather_responses": _generate_responses(rng, hour_keys),
    }


def _generate_interval_keys(rng: random.Random) -> list[tuple[str, datetime]]:
    keys = {
        ("single", at("2026-05-02")),
        *(("sparse", at("2025-05-01") + timedelta(days=11 * n)) for n in range(38)),
    }
    for region in REGIONS:
        for start in STARTS if region == "HOT" else rng.sample(STARTS, 5):
            timestamp = at(start)
            for _ in range(40 if region == "HOT" else rng.randint(1, 30)):
                keys.add((region, timestamp))
                timestamp += rng.choice(STEPS)
    return sorted(keys)


def _generate_csv_lines(
    rng: random.Random, keys: list[tuple[str, datetime]]
) -> list[tuple]:
    def generate_line() -> str:
        region, timestamp = rng.choice([key for key in keys if key[0]])
        timestamp_str = timestamp.strftime(
            rng.choice(("%Y-%m-%d %H:%M:%S", "%Y/%m/%d %H:%M:%S"))
        )
        numeric_fields = rng.choices(
            ("", '""', "+5", "-0.005", "300.004", "300.005", '"4500.1"', "007"), k=2
        )
        return ",".join(
            [
                region,
                timestamp_str,
                *numeric_fields,
                rng.choice(("", " TRADE", '"a, ""b"""')),
            ]
        )

    files = [["header"], [generate_line()]]
    files += [["﻿header", *(generate_line() for _ in range(120))] for _ in range(6)]
    files += [
        ["header", generate_line(), bad_line, generate_line()] for bad_line in BAD_LINES
    ]
    rng.shuffle(files)
    return [
        (5 * i - 7, line_no, text)
        for i, lines in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_responses(
    rng: random.Random, hour_keys: list[tuple[str, datetime]]
) -> list[tuple]:
    def generate_payload(region: str, size: int) -> str:
        hours = [hour for key_region, hour in hour_keys if key_region == region]
        times = [
            f"{hour - timedelta(hours=10):%Y-%m-%dT%H:%M}"
            for hour in rng.sample(hours, min(size, len(hours)))
        ]
        values = rng.choices((*TEMPERATURES, 1.005, -1.005), k=len(times))
        return json.dumps(
            {
                "hourly": {"temperature_2m": [*values, 3], "time": [*times, None]},
                "x": 1,
            },
            indent=1,
        )

    responses = [
        (region, 200, generate_payload(region, size))
        for region in REGIONS
        for size in (0, 4, 8, 30)
    ]
    responses += [("HOT", 200, payload) for payload in BAD_PAYLOADS] + [
        ("HOT", 400, generate_payload("HOT", 4))
    ]
    rng.shuffle(responses)
    return [
        (2 * i, region, at("2026-07-02"), *response)
        for i, (region, *response) in enumerate(responses)
    ]
