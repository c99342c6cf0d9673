"""History rules on built flights: digest of missing regulars, band edges, baselines."""

import os
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from skytrack.operators import history
from skytrack.plans.workspace import Workspace

FLIGHT_COLS = "icao_hex string, first_seen timestamp, callsign string"


def test_missing_digest_lists_twelve_and_counts_the_rest(spark):
    tick = datetime(2026, 3, 5, 12, 0)
    names = [f"CS{i:02d}" for i in range(15)] + ["CS00", "", None]
    alerts = spark.createDataFrame(
        [(tick, "missing_regular", n) for n in names] + [(tick, "traffic_deviation", None)],
        "tick timestamp, anomaly_type string, callsign string",
    )
    row = history.missing_regular_digest(alerts).collect()[0]
    assert row.n_missing == len(names)
    assert row.shown == ", ".join(f"CS{i:02d}" for i in range(12)) + ", +3 more"


def test_band_does_not_wrap_midnight(spark):
    # Flights at 23:50 on three earlier days: a tick at 23:20 (band 22:50-23:50) finds
    # them; ticks at 23:55 and 00:05 have bands that cross midnight and find none.
    base = datetime(2026, 3, 10, 23, 50)
    flights = spark.createDataFrame([("A1", base - timedelta(days=d), "REG1") for d in (1, 2, 3)], FLIGHT_COLS)
    ticks = spark.createDataFrame(
        [(datetime(2026, 3, 10, 23, 20),), (datetime(2026, 3, 10, 23, 55),), (datetime(2026, 3, 11, 0, 5),)], "tick timestamp"
    )
    got = {(r.tick.minute, r.callsign, r.days) for r in history.regular_callsigns(flights, ticks).collect()}
    assert got == {(20, "REG1", 3)}
    wrapped = {(r.tick.hour, r.callsign) for r in history.regular_callsigns(flights, ticks, wrap_midnight=True).collect()}
    assert (0, "REG1") in wrapped


def test_rare_callsigns_are_dropped_before_the_ticks_multiply_them(spark, tmp_path):
    base = datetime(2026, 3, 10, 12, 0)
    days = {"FIRST": (1, 2, 3), "LAST": (5, 6, 7), "SPREAD": (1, 4, 7), "TWICE": (1, 2), "APART": (1, 2, 8), "SAMEDAY": (1, 1, 1)}
    starts = [(name, base - timedelta(days=d, minutes=-n)) for name, back in days.items() for n, d in enumerate(back)]
    spark.createDataFrame([("A1", start, name) for name, start in starts], FLIGHT_COLS).write.parquet(str(tmp_path / "flights"))
    spark.createDataFrame([(base,)], "tick timestamp").write.parquet(str(tmp_path / "ticks"))
    flights, ticks = (spark.read.parquet(str(tmp_path / name)) for name in ("flights", "ticks"))
    found = history.regular_callsigns(flights, ticks)
    assert {(r.callsign, r.days) for r in found.collect()} == {("FIRST", 3), ("LAST", 3), ("SPREAD", 3)}
    # The rows made for each tick stay where their callsign is.
    assert "hashpartitioning(tick" not in found._jdf.queryExecution().executedPlan().toString()


def test_starts_at_other_times_of_day_are_dropped_before_the_ticks_multiply_them(spark, tmp_path):
    day = datetime(2026, 3, 10)
    # Minutes of the day on three earlier dates; the band of the tick at 12:29 is 11:59 to 12:59.
    minutes = {"EDGES": (719, 750, 779), "EARLY": (718, 750, 779), "LATE": (719, 750, 780), "ALLDAY": (100, 750, 1300)}
    starts = [("A1", day - timedelta(days=n + 1) + timedelta(minutes=m), name) for name, at in minutes.items() for n, m in enumerate(at)]
    spark.createDataFrame(starts, FLIGHT_COLS).write.parquet(str(tmp_path / "flights"))
    ticks = spark.createDataFrame([(day + timedelta(hours=12, minutes=29),)], "tick timestamp")
    found = history.regular_callsigns(spark.read.parquet(str(tmp_path / "flights")), ticks)
    assert [(r.callsign, r.days) for r in found.collect()] == [("EDGES", 3)]
    # The dates of a callsign are counted by time of day, which drops ALLDAY before the join.
    assert re.search(r"windowspecdefinition\(callsign#\d+, slot#\d+", found._jdf.queryExecution().executedPlan().toString())


def test_rolling_baseline_skips_empty_dates(spark):
    starts = [datetime(2026, 3, 1, 10), datetime(2026, 3, 1, 11), datetime(2026, 3, 3, 9)]
    flights = spark.createDataFrame([("A", t, None) for t in starts], FLIGHT_COLS)
    dates = spark.createDataFrame([(datetime(2026, 3, d).date(),) for d in (1, 4, 9, 11)], "date date")
    got = {r.date.day: (r.avg_daily, r.days_sampled) for r in history.rolling_baseline(flights, dates).collect()}
    assert got == {1: (0.0, 0), 4: (1.5, 2), 9: (1.0, 1), 11: (0.0, 0)}


def test_alerts_find_scans_with_contacts_without_removing_copies(spark, data_root, monkeypatch):
    asked = []

    def alerts(flights, ticks, scans, *rest):
        asked.append(scans)
        return ticks

    monkeypatch.setattr(history, "baseline_alerts", alerts)
    # A gap of its own, so that nothing built by other tests is reused.
    ws = Workspace(spark, os.path.join(data_root, "sf0.001"), gap_seconds=7201)
    ws.alerts.count()
    assert "report_id" not in asked[0]._jdf.queryExecution().executedPlan().toString()
    found, expected = ({r[0] for r in f.select("session_id").collect()} for f in (asked[0], ws.ingest))
    assert found == expected
