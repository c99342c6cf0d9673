"""Snapshot decoding, geofence and normalization on built payloads."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skytrack.functions import geo
from skytrack.sources import feed
from skytrack.settings import STATION
from skytrack.sources.ingest import ingest_contacts
from skytrack.sources.tables import Tables

T = datetime(2026, 3, 1, 12, 0)


def vector(addr, cs, lon, lat, alt, ground, speed, track):
    return [addr, cs, "X", 0, 0, lon, lat, alt, ground, speed, track, 0, None, 0, None, False, 0]


def snapshots(spark):
    # Feed payloads made up for the test, including the malformed cases.
    good = {"time": 0, "states": [
        vector("abc123", "AAL1  ", -81.40, 41.43, 1000.0, False, 100.0, 90.0),  # at the station
        vector("abc124", None, -81.40, 41.43, None, True, 0.0, 0.0),  # on the ground
        vector(None, "  ", -81.40, 41.43, 304.8, None, 51.44, 180),  # null flag counts as airborne
        vector("abc125", "B", -79.0, 41.43, 1000.0, False, 1.0, 1.0),  # outside the box
        vector("abc126", "C", "-81.4", 41.43, 1000.0, False, 1.0, 1.0),  # text where a number belongs
        ["short", 1, 2],
    ]}
    rows = [
        (1, "s1", T, T, json.dumps(good)),
        (1, "s1", T, T, json.dumps(good)),  # landed twice
        (2, "s2", T, T, '{"states": null}'),
        (3, "s3", T, T, "{}"),
        (4, "s4", T, T, '{"time": 1, "states": [["a"'),  # cut off
    ]
    return spark.createDataFrame(rows, "snapshot_id long, session_id string, scan_time timestamp, received_at timestamp, payload string")


def test_decode_and_quarantine(spark):
    snaps = snapshots(spark)
    vectors = feed.state_vector_scan(snaps).collect()
    assert sorted((v.snapshot_id, v.position) for v in vectors) == [(1, i) for i in range(5)]
    assert [v.lon for v in vectors if v.position == 4] == [None]
    bad = sorted((r.snapshot_id, r.position, r.reason) for r in feed.feed_quarantine(snaps).collect())
    assert bad == [(1, 5, "short_vector"), (4, None, "unparseable")]


def test_geofence_and_normalize(spark):
    contacts = {r.position: r for r in feed.feed_contacts(snapshots(spark)).collect()}
    assert sorted(contacts) == [0, 2]
    a, b = contacts[0], contacts[2]
    assert (a.icao_hex, a.callsign, a.altitude_ft, a.speed_kts) == ("ABC123", "AAL1", round(1000.0 * 3.28084), round(100.0 * 1.94384, 1))
    assert (b.icao_hex, b.callsign, b.altitude_ft) == ("", None, round(304.8 * 3.28084))


def test_distances(spark):
    # Along the station's meridian a degree is 3440.065 nm * pi / 180.
    points = [(STATION.lat, STATION.lon, 0.0), (STATION.lat + 1, STATION.lon, 60.04046), (STATION.lat - 2, STATION.lon, 120.08092), (90.0, 10.0, (90 - STATION.lat) * 60.04046)]
    df = spark.createDataFrame(points, "lat double, lon double, nm double")
    for r in df.select("nm", geo.haversine_nm(F.col("lat"), F.col("lon")).alias("got")).collect():
        assert r.got == pytest.approx(r.nm, rel=1e-5, abs=1e-9)


def test_snapshots_of_covered_scans_are_not_decoded(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    plan = ingest_contacts(tables.contact_reports, tables.state_snapshots)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("LeftAnti")  # the join comes first: plans list the last step first
