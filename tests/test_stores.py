"""Stores under late, empty and repeated input, and results under other time zones."""

import os
import shutil
import tempfile
import time
from datetime import datetime, timezone

import pytest

from skytrack import runtime
from skytrack.plans import jobs, reports
from skytrack.schemas import FLIGHT_STATE
from skytrack.sources.store import FlightStore, PartitionedTable
from tests.test_edges import CONTACT_COLS

utc = lambda *t: datetime(*t, tzinfo=timezone.utc)


def test_late_contact_moves_a_flight_off_an_otherwise_empty_date(spark):
    store = FlightStore(spark, tempfile.mkdtemp(prefix="flights-") + "/t", 7200)
    contact = lambda n, at: spark.createDataFrame([(n, str(n), at, "ABC123", "X", 1, None, None, None, None)], CONTACT_COLS)
    store.table.schema = FLIGHT_STATE
    store.merge(contact(1, utc(2026, 3, 2, 0, 10)))
    opened = [[r.session_id for r in store.merge(contact(2, utc(2026, 3, 1, 23, 40))).collect()] for _ in range(2)]
    assert opened == [["2"], ["2"]]  # a batch merged again reports the same flights
    assert [str(r.start_date) for r in store.flights().collect()] == ["2026-03-01"]


def test_empty_first_append_and_upsert(spark):
    table = PartitionedTable(spark, tempfile.mkdtemp(prefix="table-") + "/t", "day")
    rows = lambda *r: spark.createDataFrame(list(r), "key long, n long, day string")
    table.append_new(rows(), "key")
    assert table.read().count() == 0
    table.append_new(rows((1, 1, "a")), "key")
    table.upsert(rows((1, 5, "a"), (2, 6, "a")), "key")
    table.upsert(rows((2, 7, "a"), (3, 8, "b")), "key")
    assert sorted(tuple(r) for r in table.read().select("key", "n", "day").collect()) == [(1, 5, "a"), (2, 7, "a"), (3, 8, "b")]


def test_scans_recorded_earlier_the_same_day_stay(spark, data_root):
    folder, root = tempfile.mkdtemp(prefix="scans-"), tempfile.mkdtemp(prefix="job-")
    source = os.path.join(data_root, "sf0.001")
    for name in os.listdir(source):
        shutil.copyfile(os.path.join(source, name), os.path.join(folder, name))
    log = spark.read.parquet(os.path.join(source, "scan_log.parquet")).where("scan_time >= '2026-03-20'")
    for end in ("2026-03-20 12:00:00", "2026-03-21 06:00:00"):
        os.remove(os.path.join(folder, "scan_log.parquet")) if os.path.isfile(os.path.join(folder, "scan_log.parquet")) else None
        part = log.where(f"scan_time <= '{end}'")
        part.write.mode("overwrite").parquet(os.path.join(folder, "scan_log.parquet"))
        assert jobs.scan_job(spark, folder, root=root).count() == part.count()


@pytest.mark.parametrize("report", [reports.summary_stats, reports.flights_on_date, reports.anomaly_rate])
def test_machine_time_zone_does_not_matter(spark, data_root, monkeypatch, report):
    results = []
    for zone in ("UTC", "America/New_York"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        results.append(report(spark, os.path.join(data_root, "sf0.001")).selectExpr("to_json(struct(*)) as j").collect())
    monkeypatch.undo()
    time.tzset()
    assert results[0] == results[1]


def test_temporary_tables_go_when_their_block_ends(spark):
    with runtime.temporary_tables(spark):
        inside = runtime.materialize(spark.range(3), "inside").inputFiles()[0]
        assert runtime.path_exists(spark, inside)
    after = runtime.materialize(spark.range(3), "after").inputFiles()[0]
    assert not runtime.path_exists(spark, inside) and runtime.path_exists(spark, after)


def test_report_of_one_date_leaves_other_dates_alone(spark, data_root):
    source, root = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="daily-")
    jobs.daily_report_job(spark, source, root=root, first="2026-02-25", last="2026-02-27")
    times = lambda: {str(r.date): r.generated_at for r in spark.read.parquet(f"{root}/daily_summaries").collect()}
    before = times()
    jobs.daily_report_job(spark, source, root=root, first="2026-02-26", last="2026-02-26")
    after = times()
    assert sorted(before) == sorted(after) == ["2026-02-25", "2026-02-26", "2026-02-27"]
    assert [d for d in after if after[d] != before[d]] == ["2026-02-26"]
    exported = spark.read.json(f"{root}/briefings_json").select("date").collect()
    assert sorted(r.date for r in exported) == sorted(after)


def test_briefings_list_stored_anomalies_in_the_order_of_the_log(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    stored = {r.date: r.digest for r in reports.anomaly_digest(spark, source).collect()}
    texts = {r.date: r.anomalies_text for r in reports.briefing_inputs(spark, source).collect()}
    assert stored and stored == {d: texts[d] for d in stored}
