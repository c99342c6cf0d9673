"""Edge cases of sessions and digest lines on rows built by the test."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from skytrack.operators import flights

CONTACT_COLS = "report_id long, session_id string, scan_time timestamp, icao_hex string, callsign string, altitude_ft int, speed_kts double, heading_deg double, lat double, lon double"
T0 = datetime(2026, 3, 2, 10, 0)


def test_gap_of_exactly_two_hours_stays_in_the_flight(spark):
    rows = [
        (1, "a", T0, "ABC123", "X1", 1000, None, None, None, None),
        (2, "b", T0 + timedelta(hours=2), "ABC123", None, None, None, None, None, None),  # exactly 2 h: same flight
        (3, "c", T0 + timedelta(hours=4, microseconds=1), "ABC123", "", None, None, None, None, None),  # 2 h + 1 us: new flight
        (4, "c", T0 + timedelta(hours=4, microseconds=1), "ABC123", None, 2000, None, None, None, None),  # same scan, later report
    ]
    got = flights.sessionize_flights(spark.createDataFrame(rows, CONTACT_COLS)).orderBy("first_seen").collect()
    assert [(r.first_seen, r.last_seen, r.contacts, r.session_id) for r in got] == [
        (T0, T0 + timedelta(hours=2), 2, "a"),
        (T0 + timedelta(hours=4, microseconds=1), T0 + timedelta(hours=4, microseconds=1), 2, "c"),
    ]
    # An empty callsign is a value; a null one keeps the earlier value.
    assert [(r.callsign, r.altitude_ft) for r in got] == [("X1", 1000), ("", 2000)]


def test_empty_callsign_overwrites_a_stored_one(spark):
    stored = spark.createDataFrame(
        [(9, "ABC123", "OLD1", 5000, 250.0, 90.0, 41.0, -81.0, T0, T0, T0 + timedelta(minutes=30), "s0")],
        "flight_id long, icao_hex string, callsign string, altitude_ft int, speed_kts double, heading_deg double, lat double, lon double, scan_time timestamp, first_seen timestamp, last_seen timestamp, session_id string",
    )
    contacts = spark.createDataFrame([(1, "a", T0 + timedelta(hours=2), "ABC123", "", None, None, None, None, None)], CONTACT_COLS)
    got = flights.flight_upsert(stored, contacts).collect()
    assert len(got) == 1
    f = got[0]
    assert (f.first_seen, f.last_seen, f.session_id, f.callsign, f.altitude_ft, f.is_new) == (
        T0, T0 + timedelta(hours=2), "s0", "", 5000, False,
    )
