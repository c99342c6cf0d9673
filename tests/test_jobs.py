"""Writing jobs: idempotent appends, partition-scoped upserts, archive round trip, resume."""

import os
import tempfile

from pyspark.sql import functions as F

from skytrack import runtime
from skytrack.operators import analytics
from skytrack.plans import jobs, reports
from skytrack.plans.workspace import Workspace


def test_anomaly_append_is_idempotent(spark, sample_dir):
    root = tempfile.mkdtemp(prefix="anomalies-")
    first = jobs.anomaly_append(spark, sample_dir, root=root).count()
    again = jobs.anomaly_append(spark, sample_dir, root=root).count()
    ws = Workspace(spark, sample_dir)
    expected = ws.t.anomaly_log.count() + ws.row_anomalies.count() + ws.alerts.count()
    assert first == again == expected


def test_anomalies_are_appended_without_a_second_copy(spark, sample_dir, monkeypatch):
    copied = []
    monkeypatch.setattr(runtime, "materialize", lambda df, name, **options: copied.append(name) or df)
    assert jobs.anomaly_append(spark, sample_dir).where("origin = 'row'").count() > 0
    assert "stage" not in copied


def test_daily_summary_upsert_replaces_whole_dates(spark, sample_dir):
    got = {r.date.isoformat(): r for r in jobs.daily_summary_upsert(spark, sample_dir).collect()}
    want = {r.date.isoformat(): r for r in reports.daily_summary(spark, sample_dir).collect()}
    assert sorted(got) == sorted(want)
    rewritten = {"2026-03-10", "2026-03-11", "2026-03-12", "2026-03-13", "2026-03-14"}
    for day, row in got.items():
        assert row.total_aircraft == want[day].total_aircraft and row.anomaly_count == want[day].anomaly_count
        if day in rewritten:
            assert row.report_text is None and row.busiest_hour is None
        else:
            assert row.report_text == "draft" and row.busiest_hour == want[day].busiest_hour


def test_archive_round_trip_is_exact(spark, sample_dir):
    root = tempfile.mkdtemp(prefix="archive-")
    stored = {r.date: (r.file_name, r.report) for r in jobs.briefing_archive_sink(spark, sample_dir, root=root).collect()}
    texts = {r.date: r.text for r in reports.briefing_inputs(spark, sample_dir).collect()}
    assert stored == {d: (f"briefing_{d.isoformat()}.txt", t) for d, t in texts.items()}
    exported = spark.read.json(os.path.join(root, "briefings_json")).collect()
    assert {r.date: r.report for r in exported} == {d.isoformat(): t for d, t in texts.items()}


def test_dashboard_tables_agree_with_reports(spark, sample_dir):
    manifest = {r.table_name: r.rows for r in jobs.dashboard_build(spark, sample_dir).collect()}
    assert manifest["hourly_activity"] == 24
    assert manifest["summary_stats"] == 1 and manifest["anomaly_rate"] == 1
    assert manifest["daily_traffic"] == reports.daily_traffic(spark, sample_dir).count()
    assert manifest["recent_anomalies"] == reports.recent_anomalies(spark, sample_dir).count()


def test_scan_job_resumes_without_double_counting(spark, sample_dir):
    root = tempfile.mkdtemp(prefix="scan-")
    first = sorted(tuple(r) for r in jobs.scan_job(spark, sample_dir, root=root, batch_days=14).collect())
    anomalies = spark.read.parquet(os.path.join(root, "anomalies")).count()
    again = sorted(tuple(r) for r in jobs.scan_job(spark, sample_dir, root=root, batch_days=14).collect())
    assert first == again
    assert spark.read.parquet(os.path.join(root, "anomalies")).count() == anomalies
    stats = spark.createDataFrame(first, jobs.scan_job(spark, sample_dir, root=root).schema)
    ws = Workspace(spark, sample_dir)
    assert stats.agg(F.sum("contacts")).first()[0] == ws.ingest.count()
    assert stats.where("refresh").count() == stats.where("new_flights > 0 OR row_anomalies > 0").count()


def test_status_job_lists_latest_five_oldest_first(spark, sample_dir):
    rows = jobs.status_job(spark, sample_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 5
    times = [r.detected_at for r in rows]
    assert times == sorted(times)
    snapshot = reports.status_snapshot(spark, sample_dir).first()
    assert all(r.flights == snapshot.flights and r.anomalies == snapshot.anomalies for r in rows)
    assert all(r.description is None or len(r.description) <= 80 for r in rows)


def test_empty_store_reads_as_empty_tables(spark):
    from skytrack.sources.store import init_store

    root = tempfile.mkdtemp(prefix="store-")
    tables = init_store(spark, root)
    assert {name: t.read().count() for name, t in tables.items()} == {"flights": 0, "anomalies": 0, "daily_summaries": 0}
    assert "callsign_key" in tables["flights"].read().columns
    init_store(spark, root)  # a second call leaves the tables as they are


def test_ingest_rerun_leaves_the_table_unchanged(spark, sample_dir):
    root = tempfile.mkdtemp(prefix="ingest-")
    first = sorted(tuple(r) for r in jobs.ingest_contacts(spark, sample_dir, root=root).collect())
    again = sorted(tuple(r) for r in jobs.ingest_contacts(spark, sample_dir, root=root).collect())
    assert first == again
    keys = spark.read.parquet(os.path.join(root, "contacts")).select("source", "origin_id", "position")
    assert keys.count() == keys.distinct().count()
    quarantine = spark.read.parquet(os.path.join(root, "quarantine"))
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {"unparseable", "short_vector"}
