"""Tests for validating price files and weather responses. All lines and payloads, valid or corrupt, are synthetic."""

import gzip
from decimal import Decimal

import pytest

from spotrisk.plans import loads
from spotrisk.schemas import INPUT_SCHEMAS
from spotrisk.sources import deliveries, price_csv, weather_json
from tests.comparison import assert_rows_equal
from tests.tables import at, make_dataframe

TIMESTAMP = "2025-10-05 02:05:00"
GOOD_LINES = {
    f"A,{TIMESTAMP},4500.005,-0.005,TRADE": (
        "A",
        Decimal("4500.01"),
        Decimal("-0.01"),
        "TRADE",
    ),
    "A,2025/10/05 02:05:00,+007,300.00499,": ("A", 7, 300, None),
    f' a ,{TIMESTAMP},,"", x ': (" a ", None, None, " x "),
    f'"A,""B""","{TIMESTAMP}","1","99999999.994","\\"': (
        'A,"B"',
        1,
        Decimal("99999999.99"),
        "\\",
    ),
    f"#Ö,{TIMESTAMP},{'0' * 50}1,0.{'4' * 50},null": ("#Ö", 1, Decimal("0.44"), "null"),
}
BAD_LINES = {
    "": "bad_record",
    f"A,{TIMESTAMP},1,2": "bad_record",
    f"A,{TIMESTAMP},1,2,TRADE,": "bad_record",
    f'A,{TIMESTAMP},1,2,"open': "bad_record",
    f'A,{TIMESTAMP},1,2,in"side': "bad_record",
    f'"A"B,{TIMESTAMP},1,2,TRADE': "bad_record",
    f",{TIMESTAMP},x,2,TRADE": "missing_key",
    'A,"",1,2,TRADE': "missing_key",
    "REGION,SETTLEMENTDATE,TOTALDEMAND,RRP,PERIODTYPE": "bad_date",
    "A,2025-02-29 00:00:00,x,2,TRADE": "bad_date",
    "A,2025-07-01 24:00:00,1,2,TRADE": "bad_date",
    "A,2025-07-01 23:59:60,1,2,TRADE": "bad_date",
    "A,2025-07/01 00:00:00,1,2,TRADE": "bad_date",
    "A,2025-07-01 00:00,1,2,TRADE": "bad_date",
    f"A,{TIMESTAMP}, 1,2,TRADE": "bad_number",
    f"A,{TIMESTAMP},1,1e3,TRADE": "bad_number",
    f"A,{TIMESTAMP},1,NaN,TRADE": "bad_number",
    f"A,{TIMESTAMP},1,99999999.995,TRADE": "bad_number",
    f"A,{TIMESTAMP},{'9' * 60},2,TRADE": "bad_number",
}

HOUR = '"2025-10-04T16:00"'
NEXT_HOUR = '"2025-10-04T17:00"'


def make_payload(times: str, temperatures: str) -> str:
    return f'{{"hourly": {{"time": [{times}], "temperature_2m": [{temperatures}]}}}}'


PAYLOAD_ERROR_CASES = {
    make_payload("", ""): None,
    make_payload(f"{HOUR}, {HOUR}, null, null", "1, null, 2, 3"): None,
    f"\n {make_payload(HOUR, '999.994')} \n": None,
    make_payload(HOUR, "1.5e1"): None,
    f'{{"fault": "none", "hourly": {{"rain": ["x"], "temperature_2m": [1], "time": [{HOUR}]}}}}': None,
    None: "ill_formed",
    "": "ill_formed",
    "null": "ill_formed",
    '{"hourly": []}': "ill_formed",
    '{"hourly": {"time": [], "temperature_2m": null}}': "ill_formed",
    make_payload(HOUR, "1")[:-1]: "ill_formed",
    make_payload(HOUR, "1") + " trailing": "ill_formed",
    make_payload(HOUR, "1").replace('"', "'"): "ill_formed",
    f"[{make_payload(HOUR, '1')}]": "ill_formed",
    make_payload(HOUR, '"1.5"'): "ill_formed",
    make_payload(HOUR, "NaN"): "ill_formed",
    make_payload(HOUR, "true"): "ill_formed",
    make_payload(HOUR, "999.995"): "ill_formed",
    make_payload('"2025-02-30T00:00"', "1, 2"): "ill_formed",
    make_payload('"2025-07-01T00:00:00"', "1"): "ill_formed",
    make_payload("20250701", "1"): "ill_formed",
    make_payload(f"{HOUR}, {HOUR}", "1, 2, 3"): "unequal_lengths",
    make_payload(f"{HOUR}, {NEXT_HOUR}, {HOUR}", "1, 2, 1"): "repeated_hour",
}


def validate_csv_lines(spark, lines):
    lines_df = make_dataframe(
        spark,
        [(1, line_no, text) for line_no, text in enumerate(lines, 2)],
        INPUT_SCHEMAS["price_csv_lines"],
    )
    return price_csv.validate_lines(lines_df).orderBy("line_no")


def validate_payloads(spark, payloads, status=200):
    rows = [
        (response_id, "A", "2026-07-01", status, payload)
        for response_id, payload in enumerate(payloads)
    ]
    return weather_json.validate_responses(
        make_dataframe(spark, rows, INPUT_SCHEMAS["weather_responses"])
    ).orderBy("response_id")


def test_valid_lines_are_rounded_but_not_trimmed(spark):
    validated_df = validate_csv_lines(spark, GOOD_LINES)
    actual_df = validated_df.select(
        "reason", "settlement_date", "region", "total_demand", "rrp", "period_type"
    )
    assert_rows_equal(
        actual_df,
        [(None, at(TIMESTAMP), *values) for values in GOOD_LINES.values()],
        ordered=True,
    )


def test_invalid_line_reports_first_validation_error(spark):
    assert (
        dict(
            validate_csv_lines(spark, BAD_LINES).select("line_text", "reason").collect()
        )
        == BAD_LINES
    )


def test_response_reports_first_validation_error(spark):
    reasons = [
        row.reason for row in validate_payloads(spark, PAYLOAD_ERROR_CASES).collect()
    ]
    assert dict(zip(PAYLOAD_ERROR_CASES, reasons)) == PAYLOAD_ERROR_CASES
    assert {
        row.reason
        for row in validate_payloads(spark, PAYLOAD_ERROR_CASES, status=400).collect()
    } == {"http_error"}


def test_temperatures_are_rounded_as_exact_decimals(spark):
    hourly_df = weather_json.explode_hourly_rows(
        validate_payloads(
            spark, [make_payload(f"{HOUR}, {NEXT_HOUR}", "1.005, -2.675")]
        )
    )
    expected = [
        (0, at("2025-10-05 02:00"), Decimal("1.01")),
        (1, at("2025-10-05 03:00"), Decimal("-2.68")),
    ]
    assert_rows_equal(
        hourly_df.select("position", "nem_hour", "temperature_2m"), expected
    )


@pytest.fixture
def tiny_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, tiny_blocks):
    files = {
        "b large.csv": [
            f"line {line_no}" if line_no % 50 else "" for line_no in range(1, 402)
        ],
        "a.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    expected = [
        (file_id, line_no, text)
        for file_id, name in enumerate(sorted(files), 1)
        for line_no, text in enumerate(files[name], 1)
    ]
    assert_rows_equal(deliveries.read_csv_lines(spark, str(tmp_path)), expected)


def test_price_load_keeps_first_loaded_record_regardless_of_file_name(spark, tmp_path):
    input_dir = tmp_path / "price_csv"
    out_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "m.csv").write_text(
        f"header\nA,{TIMESTAMP},1,10,TRADE\nA,{TIMESTAMP},1,11,TRADE\n"
    )
    (input_dir / "n.csv").write_text(f"header\nB,{TIMESTAMP},1,20,TRADE\nbroken\n")
    assert_rows_equal(
        loads.price_load(spark, str(tmp_path), out_dir).select("region", "rrp"),
        [("A", 10)],
    )

    (input_dir / "a.csv").write_text(
        f"header\nA,{TIMESTAMP},1,12,TRADE\nB,{TIMESTAMP},1,21,TRADE\n"
    )
    assert_rows_equal(
        loads.price_load(spark, str(tmp_path), out_dir).select("region", "rrp"),
        [("A", 10), ("B", 21)],
    )


def test_weather_load_upserts_later_response_regardless_of_file_name(spark, tmp_path):
    input_dir = tmp_path / "weather_json" / "region=007"
    out_dir = str(tmp_path / "out")
    input_dir.mkdir(parents=True)
    (input_dir / "m.json").write_text(make_payload(f"{HOUR},\n{NEXT_HOUR}", "1,\n2"))
    loads.weather_load(spark, str(tmp_path), out_dir)

    (input_dir / "a.json").write_text(make_payload(f"{HOUR}, {NEXT_HOUR}", "3, null"))
    expected = [
        ("007", at("2025-10-05 02:00"), 3, 2),
        ("007", at("2025-10-05 03:00"), 2, 1),
    ]
    assert_rows_equal(loads.weather_load(spark, str(tmp_path), out_dir), expected)


@pytest.mark.parametrize(
    ("job", "folder", "content"),
    [
        (loads.price_load, "price_csv", f"header\nA,{TIMESTAMP},1,10,TRADE\n"),
        (loads.weather_load, "weather_json/region=A", make_payload(HOUR, "1")),
    ],
    ids=["prices", "weather"],
)
def test_processed_file_is_not_read_again(spark, tmp_path, job, folder, content):
    (tmp_path / folder).mkdir(parents=True)
    (tmp_path / folder / "first.gz").write_bytes(gzip.compress(content.encode()))
    assert job(spark, str(tmp_path), str(tmp_path / "out")).count() == 1

    # Corrupt the processed file so that any attempt to read it again fails.
    (tmp_path / folder / "first.gz").write_bytes(b"no longer gzip")
    (tmp_path / folder / "second").write_text(content.replace("2025", "2026"))
    for _ in range(2):
        assert job(spark, str(tmp_path), str(tmp_path / "out")).count() == 2
