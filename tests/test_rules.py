"""Row rules and address classes on built contacts, including boundary values."""

import pytest

from skytrack.operators.anomalies import row_anomalies
from skytrack.operators.classify import classify_address

# Address blocks, prefixes and contacts below are made up for the test.
RANGES = [
    (1, 1, "military", "US Military", "AE0000", "AEFFFF"),
    (2, 2, "foreign", "Canada", "C00000", "C3FFFF"),
    (3, 3, "us_civil", "United States", "A00001", "AFFFFF"),
]
PREFIXES = [("RCH",), ("AF",)]
COLS = "report_id long, session_id string, scan_time timestamp, icao_hex string, callsign string, altitude_ft int, speed_kts double, heading_deg double, lat double, lon double"


@pytest.fixture(scope="module")
def dims(spark):
    ranges = spark.createDataFrame(RANGES, "range_id int, priority int, aircraft_class string, country string, low_hex string, high_hex string")
    prefixes = spark.createDataFrame(PREFIXES, "prefix string")
    return ranges, prefixes


def fired(spark, dims, rows):
    from datetime import datetime

    t = datetime(2026, 3, 1, 12, 0)
    df = spark.createDataFrame([(i, "s1", t, *r, None, None, None) for i, r in enumerate(rows)], COLS)
    out = row_anomalies(df, *dims, ["report_id"]).collect()
    return sorted((r.report_id, r.rule_no) for r in out)


def test_thresholds_are_strict(spark, dims):
    rows = [
        ("A12345", "N1", 45001, 100.0),  # very high
        ("A12345", "N1", 45000, 100.0),  # exactly the ceiling: nothing
        ("A12345", "N1", 2999, 200.1),  # low and fast
        ("A12345", "N1", 3000, 300.0),  # exactly 3000 ft: nothing
        ("A12345", "N1", 0, 300.0),  # zero altitude never fires
        ("A12345", "N1", -50, 250.0),  # negative altitude fires
        ("A12345", "", 20001, 100.0),  # empty callsign, high
        ("A12345", None, 20000, 100.0),  # exactly 20000: nothing
    ]
    assert fired(spark, dims, rows) == [(0, 1), (2, 2), (5, 2), (6, 3)]


def test_classes_and_prefixes(spark, dims):
    rows = [
        ("AE1234", "rch01", 10000, 100.0),  # military and watched (any case)
        ("C00000", "AFR12", None, None),  # foreign, AF prefix matches
        ("0xAE12", "N2", 10000, 100.0),  # malformed: unknown
        ("", None, 10000, 100.0),  # empty: unknown
        ("A00000", "N3", 10000, 100.0),  # below the civil block: unknown
        ("AFFFFF", "N4", 10000, 100.0),  # inclusive upper bound: civil, nothing
    ]
    assert fired(spark, dims, rows) == [(0, 4), (0, 7), (1, 5), (1, 7), (2, 6), (3, 6), (4, 6)]


def test_classify_counts_each_address_once(spark, dims):
    df = spark.createDataFrame([("ae1234",), ("AE1234",), ("zz",), ("C3FFFF",)], "icao_hex string")
    got = {r.icao_hex: (r.aircraft_class, r.country) for r in classify_address(df, dims[0]).collect()}
    assert got == {"AE1234": ("military", "US Military"), "ZZ": ("unknown", "Unknown"), "C3FFFF": ("foreign", "Canada")}


def test_overlapping_ranges_go_by_priority(spark):
    ranges = spark.createDataFrame(
        [
            (1, 5, "civil", "A", "A00000", "AFFFFF"),
            (2, 1, "military", "B", "A0FFFF", "A10001"),  # crosses a block border
            (3, 1, "foreign", "C", "A10001", "A10002"),  # equal priority: the lower id wins
            (4, 9, "foreign", "D", "A00005", "B00000"),
            (5, 1, "foreign", "E", "C00002", "C00001"),  # empty
        ],
        "range_id int, priority int, aircraft_class string, country string, low_hex string, high_hex string",
    )
    expected = {
        "A00000": "A", "A0FFFE": "A", "A0FFFF": "B", "A10000": "B", "A10001": "B", "A10002": "C", "A10003": "A",
        "AFFFFF": "A", "B00000": "D", "B00001": "Unknown", "C00001": "Unknown", "9FFFFF": "Unknown",
    }
    addresses = spark.createDataFrame([(a,) for a in expected], "icao_hex string")
    assert {r.icao_hex: r.country for r in classify_address(addresses, ranges).collect()} == expected


def test_watched_prefixes_of_several_lengths(spark):
    from skytrack.operators.rules import with_watch_flag

    prefixes = spark.createDataFrame([("AF",), ("af1",), ("RCH",), ("",), (None,)], "prefix string")
    expected = {"AF12": True, "af9": True, "A": False, "XAF": False, "RC": False, "rch": True, "": False, None: False}
    contacts = spark.createDataFrame([(c,) for c in expected], "callsign string")
    rows = with_watch_flag(contacts, prefixes).collect()
    assert len(rows) == len(expected) and {r.callsign: r.watched for r in rows} == expected
