"""Tracks, register, timetable and rule replays against plain Python over the same flights and contacts."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skytrack.operators.traffic import flight_timetable
from skytrack.plans import jobs, reports
from skytrack.plans.workspace import Workspace


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def ws(spark, folder):
    return Workspace(spark, folder)


def miles(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 3440.065 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_tracks(spark, folder, ws):
    flights = defaultdict(list)
    for r in ws.scan_flights.collect():
        flights[r.icao_hex].append((r.first_seen, r.last_seen))
    points = defaultdict(dict)
    for r in ws.scan_contacts.where("lat is not null and lon is not null").orderBy("origin_id", "position").collect():
        first = next(a for a, b in flights[r.icao_hex] if a <= r.scan_time <= b)
        points[r.icao_hex, first][r.scan_time] = (r.lat, r.lon, r.altitude_ft)
    got = {(r.icao_hex, r.first_seen): r for r in reports.flight_tracks(spark, folder).collect()}
    assert set(got) == set(points)
    for key, track in points.items():
        row, times = got[key], sorted(track)
        assert [tuple(p) for p in row.track] == [(t, *track[t]) for t in times] and row.points == len(times)
        assert row.path_nm == pytest.approx(sum(miles(track[a][:2], track[b][:2]) for a, b in zip(times, times[1:])), abs=1e-6)
        assert row.closest_nm == pytest.approx(min(miles((41.4270, -81.3990), p[:2]) for p in track.values()), abs=1e-6)
        assert miles((41.4270, -81.3990), track[row.closest_at][:2]) == pytest.approx(row.closest_nm, abs=1e-6)


def test_register(spark, folder, ws):
    rows = {r.icao_hex: r for r in reports.aircraft_register(spark, folder).collect()}
    flights = ws.scan_flights.collect()
    assert Counter(f.icao_hex for f in flights) == {a: r.flights for a, r in rows.items() if r.flights}
    names = defaultdict(set)
    for f in flights:
        names[f.icao_hex].update({f.callsign} - {None, ""})
    assert {a: r.callsigns for a, r in rows.items() if r.callsigns} == {a: sorted(n) for a, n in names.items() if n}
    stored = Counter(r.icao_hex.upper() for r in ws.t.anomaly_log.collect() if r.icao_hex != "N/A")
    assert "N/A" not in rows and all(rows[a].anomalies >= n for a, n in stored.items())
    assert all(r.flights or (r.days == 0 and r.first_seen is None and r.callsigns == []) for r in rows.values())


def plain_slots(starts):
    """Slots of (minute, date) starts, by walking the circle from the end of its first gap."""
    minutes = sorted({m for m, _ in starts})
    gaps = [m for i, m in enumerate(minutes) if (m - minutes[i - 1]) % 1440 > 30 or len(minutes) == 1]
    walk = sorted(minutes, key=lambda m: (m - (gaps[0] if gaps else minutes[0])) % 1440)
    slots = []
    for m in walk:
        if m in gaps or not slots:
            slots.append([])
        slots[-1].append(m)
    for slot in slots:
        own = [(slot.index(m), m, d) for m, d in starts if m in slot]
        if len({d for *_, d in own}) >= 3:
            yield slot[0], slot[-1], sorted(own)[(len(own) - 1) // 2][1], len(own), len({d for *_, d in own}), max(d for *_, d in own)


def test_timetable(spark, folder, ws):
    built = {"A": [(1430, 1), (5, 2), (10, 3), (700, 3), (720, 4)], "B": [(m % 1440, m % 5 + 1) for m in range(0, 1440, 30)], "C": [(0, 1), (0, 2), (0, 3), (0, 3)], "": [(1, 1), (1, 2), (1, 3)]}
    rows = [(c, f"2026-03-{d:02d} {m // 60:02d}:{m % 60:02d}:59") for c, starts in built.items() for m, d in starts]
    frame = spark.createDataFrame(rows, "callsign string, t string").select("callsign", F.col("t").cast("timestamp").alias("first_seen"))
    for flights in (frame, ws.scan_flights):
        starts = defaultdict(list)
        for r in flights.where("callsign != ''").selectExpr("callsign", "hour(first_seen) * 60 + minute(first_seen) as m", "to_date(first_seen) as d").collect():
            starts[r.callsign].append((r.m, r.d))
        expected = sorted((c, *slot) for c, own in starts.items() for slot in plain_slots(own))
        assert sorted(map(tuple, flight_timetable(flights).collect())) == expected and expected


def test_replayed_rules(spark, folder, ws, tmp_path):
    rows = jobs.rule_replay(spark, folder, str(tmp_path)).collect()
    assert all(r.after == r.before + r.added - r.removed for r in rows)
    changed = {r.anomaly_type for r in rows if r.added or r.removed}
    assert changed <= {"low_and_fast", "foreign_registration", "unknown_hex", "interesting_callsign"} and changed
    stored = spark.read.parquet(str(tmp_path / "row_anomalies"))
    assert stored.count() == sum(r.after for r in rows)
    assert stored.where("anomaly_type = 'foreign_registration' and description like '%Canada%'").isEmpty()
    per_date = Counter()
    for r in rows:
        per_date[r.date] += r.before
    counts = jobs.scan_stats(spark, folder).groupBy(F.to_date("scan_time").alias("d")).agg(F.sum("row_anomalies").alias("n")).where("n > 0")
    assert per_date == {r.d: r.n for r in counts.collect()}
