"""The scan cycle in batches of any length, and on empty stores."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skytrack.operators.flights import callsign_spans, flight_upsert
from skytrack.operators.history import baseline_alerts
from skytrack.plans import cycle, jobs
from skytrack.plans.workspace import Workspace


def rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


@pytest.fixture(scope="module")
def scans(spark, sample_dir):
    return jobs.scan_job(spark, sample_dir, batch_days=14).cache()


def test_counts_do_not_depend_on_the_batches(spark, sample_dir, scans):
    assert rows(jobs.scan_job(spark, sample_dir, batch_days=5), *scans.columns) == rows(scans, *scans.columns)


def test_alerts_read_flights_as_they_stood_at_each_scan(spark, sample_dir, scans):
    ws = Workspace(spark, sample_dir)
    ticks = ws.t.scan_log.select("session_id", F.col("scan_time").alias("tick"))
    per_tick = cycle.scan_alerts(ws, ticks).groupBy("tick").count()
    assert rows(per_tick, "tick", "count") == rows(scans.where("history_anomalies > 0"), "scan_time", "history_anomalies")


def test_alerts_at_batch_end(spark, sample_dir, scans):
    weekly = cycle.scan_job_batches(spark, sample_dir).cache()
    same = ["session_id", "contacts", "new_flights", "row_anomalies"]
    assert rows(weekly, *same) == rows(scans, *same)
    last = weekly.agg(F.max("batch_start")).first()[0]
    changed = weekly.where("only_batch_end > 0 or only_final > 0")
    assert changed.where(F.col("batch_start") == last).isEmpty()
    one = cycle.scan_job_batches(spark, sample_dir, batch_days=1000)
    assert one.where("only_batch_end > 0 or only_final > 0").isEmpty()


def test_a_callsign_that_arrives_one_scan_late(spark):
    """A regular callsign is missing at the scan that only knows the aircraft without it."""
    at = lambda day, minute: datetime(2026, 3, day, 12, minute)
    stored = [("ABCDEF", at(d, 0), at(d, 0), "REG1") for d in range(1, 5)]
    contacts = [(1, "s1", at(6, 0), "ABC000", None), (2, "s2", at(6, 15), "ABC000", "REG1"), (3, "s3", at(6, 29), "ABC000", "OTHER")]
    log = spark.createDataFrame(stored, "icao_hex string, first_seen timestamp, last_seen timestamp, callsign string").selectExpr(
        "*", "'old' as session_id", "cast(null as int) as altitude_ft", *[f"cast(null as double) as {c}" for c in ("speed_kts", "heading_deg", "lat", "lon")]
    )
    heard = spark.createDataFrame(contacts, "report_id long, session_id string, scan_time timestamp, icao_hex string, callsign string").selectExpr(
        "*", "1 as altitude_ft", *[f"1D as {c}" for c in ("speed_kts", "heading_deg", "lat", "lon")]
    )
    flights = flight_upsert(log, heard)
    spans = callsign_spans(flights, heard, log)
    ticks = heard.select("session_id", F.col("scan_time").alias("tick"))
    found = baseline_alerts(flights, ticks, heard, callsigns=spans).where("rule_no = 10")
    assert rows(found, "tick", "callsign") == [(at(6, 0), "REG1"), (at(6, 29), "REG1")]
    assert rows(spans.where("icao_hex = 'ABC000'"), "callsign", "valid_from") == [("OTHER", at(6, 29)), ("REG1", at(6, 15))]


def test_first_run_of_a_station(spark, sample_dir, tmp_path):
    root = str(tmp_path)
    days = cycle.station_first_run(spark, sample_dir, root).cache()
    per_scan = spark.read.parquet(f"{root}/scan_stats").groupBy(F.to_date("scan_time").alias("date")).agg(F.sum("new_flights").alias("n"))
    assert rows(days, "date", "total_aircraft") == rows(per_scan, "date", "n")
    assert days.where("days_sampled < 3 and history_anomalies > 0").isEmpty() and not days.where("history_anomalies > 0").isEmpty()
    assert days.where("contacts = 0").where("total_aircraft > 0 or busiest_hour is not null").isEmpty()
    assert spark.read.parquet(f"{root}/daily_summaries").count() == days.count()
    assert rows(cycle.station_first_run(spark, sample_dir, root), *days.columns) == rows(days, *days.columns)
