"""Lenient typing of text fields and JSON ride lines."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fareflow.functions.calendar import hour_of_day, minute_of_hour, utc_date, utc_text
from fareflow.functions.parsing import parse_driver, parse_event_time, parse_number
from fareflow.functions.rides import decode_ride, encode_ride, is_json_object


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_numbers(spark):
    values = ["12.5", " 7 ", "-3", "+4.25", "1e3", "2.5E-1", "15,96", "$13.28", "NaN", "n/a", "-", "",
              None, "1e999", "unknown", "5.", ".5", "0"]
    expected = [12.5, 7.0, -3.0, 4.25, 1000.0, 0.25, None, None, None, None, None, None,
                None, None, None, None, None, 0.0]
    assert one_column(spark, values, parse_number) == expected


def test_driver_numbers(spark):
    values = ["123", " 7", "123.0", "-5", "2147483647", "2147483648", "abc", None, "+12"]
    assert one_column(spark, values, parse_driver) == [123, 7, None, -5, 2147483647, None, None, None, 12]


def utc(y, mo, d, h=0, mi=0, s=0, us=0):
    return datetime(y, mo, d, h, mi, s, us, tzinfo=timezone.utc)


def test_event_times(spark):
    values = [
        "2026-01-05 16:07:05",
        "2026-01-05T16:07:05",
        " 2026-01-05 16:07:05Z ",
        "2026-01-05 16:07:05.147",
        "2026-01-06T18:01:03+01:00",
        "2026-01-08",
        "2026-01-05T16:07",
        "05/01/2026 16:07",
        "N/A",
        "yesterday",
        "",
        None,
        "2026-02-30 10:00:00",
        "2026-01-05 25:00:00",
        "1772488386",
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [
        None if r[0] is None else r[0]
        for r in df.select(F.unix_micros(parse_event_time(F.col("v")))).collect()
    ]

    def micros(dt):
        return int(dt.timestamp() * 1_000_000)

    expected = [
        micros(utc(2026, 1, 5, 16, 7, 5)),
        micros(utc(2026, 1, 5, 16, 7, 5)),
        micros(utc(2026, 1, 5, 16, 7, 5)),
        micros(utc(2026, 1, 5, 16, 7, 5, 147000)),
        micros(utc(2026, 1, 6, 17, 1, 3)),
        micros(utc(2026, 1, 8)),
        micros(utc(2026, 1, 5, 16, 7)),
        None, None, None, None, None, None, None, None,
    ]
    assert got == expected


def test_calendar_features_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([("2026-01-05T23:59:30Z",)], "v string").select(
        parse_event_time(F.col("v")).alias("ts")
    )
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(
            hour_of_day(F.col("ts")), minute_of_hour(F.col("ts")), utc_date(F.col("ts")).cast("string"),
            utc_text(F.col("ts")),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == (23, 59, "2026-01-05", "2026-01-05 23:59:30")


def decode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return [r.asDict() for r in df.select(decode_ride(F.col("value")).alias("r")).select("r.*").collect()]


def test_decoding_bad_lines(spark):
    # Broken and non-object lines, made up for the test.
    rows = decode(spark, ["", "PING", "null", "[{\"trip_id\": \"a\"}]", "{\"trip_i", "{} junk", "keepalive"])
    for r in rows:
        assert r["parse_ok"] is False
        assert all(r[k] is None for k in ("trip_id", "driver_id", "distance_km", "fare_amount", "timestamp"))


def test_decoding_fields(spark):
    # Ride lines with wrong types, odd spacing and extra fields, made up for the test.
    lines = [
        '  {"trip_id": "T-1", "driver_id": 7, "distance_km": 12.5, "fare_amount": NaN, "timestamp": "2024-03-01 10:00:30"} \r',
        '{"trip_id": 5, "driver_id": "7", "distance_km": "2.5", "fare_amount": 3, "timestamp": 1772488386}',
        '{"trip_id": "x", "driver_id": 1.5, "Fare_Amount": 9, "zone": "東区 3", "surge": 1.2}',
        '{"driver_id": 3000000000}',
        "{}",
        '{"distance_km": "NaN", "fare_amount": "Infinity"}',
        '{"distance_km": NaN, "fare_amount": -Infinity}',
    ]
    rows = decode(spark, lines)
    assert rows[0]["parse_ok"] and rows[0]["trip_id"] == "T-1" and rows[0]["driver_id"] == 7
    assert rows[0]["distance_km"] == 12.5 and rows[0]["fare_amount"] != rows[0]["fare_amount"]
    assert rows[1]["parse_ok"] and rows[1]["trip_id"] == "5" and rows[1]["driver_id"] is None
    assert rows[1]["distance_km"] is None and rows[1]["fare_amount"] == 3.0 and rows[1]["timestamp"] == "1772488386"
    assert rows[2]["parse_ok"] and rows[2]["driver_id"] is None and rows[2]["fare_amount"] is None
    assert rows[3]["parse_ok"] and rows[3]["driver_id"] is None
    assert rows[4]["parse_ok"] and rows[4]["trip_id"] is None
    assert rows[5]["parse_ok"] and rows[5]["distance_km"] is None and rows[5]["fare_amount"] is None
    assert rows[6]["distance_km"] != rows[6]["distance_km"] and rows[6]["fare_amount"] == float("-inf")


def test_encode_then_decode_gives_the_ride_back(spark):
    rides = spark.createDataFrame(
        [
            ("a", 7, 12.5, 31.2, utc(2024, 3, 1, 10, 0, 30)),
            ("b", None, 0.1, None, utc(2024, 3, 1, 23, 59, 59, 999000)),
            (None, -3, 1e-7, 1e12, utc(2026, 1, 1)),
        ],
        "trip_id string, driver_id int, distance_km double, fare_amount double, event_time timestamp",
    )
    encoded = rides.select(
        "*",
        encode_ride(F.col("trip_id"), F.col("driver_id"), F.col("distance_km"), F.col("fare_amount"), F.col("event_time")).alias("value"),
    )
    back = encoded.select("*", decode_ride(F.col("value")).alias("r")).collect()
    for row in back:
        r = row["r"]
        assert r["parse_ok"]
        assert (r["trip_id"], r["driver_id"], r["distance_km"], r["fare_amount"]) == (
            row["trip_id"], row["driver_id"], row["distance_km"], row["fare_amount"]
        )
        assert r["timestamp"] == row["event_time"].astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        assert '"fare_amount":null' in row["value"] or row["fare_amount"] is not None


# Lines made up to look like damaged deliveries.
@pytest.mark.parametrize(
    "line,parse_ok,timestamp",
    [
        ('{"timestamp":"a"}{"timestamp":"b"}', False, None),
        ('{"timestamp":"a"} junk }', False, None),
        ('{"timestamp":"a"}}', False, None),
        ("{'timestamp':'a'}", False, None),
        (' {"timestamp":"a","note":"}{"} \r', True, "a"),
        ('{"timestamp":1772409600.50}', True, "1772409600.50"),
        ('{"timestamp":12.50,"fare_amount":NaN}', True, "12.50"),
        ('{"timestamp":"12.50"}', True, "12.50"),
        ("[]", False, None),
        ("", False, None),
    ],
)
def test_only_single_json_objects_decode(spark, line, parse_ok, timestamp):
    found = spark.createDataFrame([(line,)], "value string").select(decode_ride(F.col("value")).alias("r")).first()["r"]
    assert (found["parse_ok"], found["timestamp"]) == (parse_ok, timestamp)


def test_text_after_an_object_makes_a_line_invalid(spark):
    """Broken feed lines made up for the test."""
    good = ['{"trip_id":"a"}', ' {"trip_id":"a","x":{"y":[1,2]}} \r\n', "{}"]
    bad = ['{"trip_id":"a"}]', '{"trip_id":"a"}] junk', '{"trip_id":"a"}]{"trip_id":"b"}', '{"trip_id":"a"},{"trip_id":"b"}',
           '{"trip_id":"a"},"end":1}', '{"trip_id":"a"}}', "[{}]", "", "null"]
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(good + bad)], "i int, v string")
    found = lines.select("i", decode_ride(F.col("v"))["parse_ok"], is_json_object(F.col("v"))).collect()
    for i, parsed, single in found:
        assert parsed == single == (i < len(good)), (good + bad)[i]
