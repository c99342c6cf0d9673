"""What the scan cycle does over a whole history: weekly batches and a station's first run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.operators import analytics, anomalies, history
from skytrack.plans.jobs import run_scan_cycle
from skytrack.plans.workspace import Workspace
from skytrack.runtime import staged
from skytrack.sources.store import FlightStore, init_store, store_root, subdir


def scan_alerts(ws: Workspace, scans: DataFrame) -> DataFrame:
    """History alerts at ``scans`` (session_id, tick), reading callsigns as they stood at ``known_at``, if given."""
    return history.baseline_alerts(ws.scan_flights, scans, ws.scan_contacts, ws.thresholds, callsigns=ws.callsigns)


def scan_job_batches(spark: SparkSession, data_dir: str, batch_days: int = 7) -> DataFrame:
    """Per-scan counts when the history rules wait for the end of a batch of days.

    An alert at a scan then reads callsigns that later scans of its batch
    brought. The same alerts are also evaluated on the final flights; the last
    two columns count those found only at the batch's end and only on final
    flights. All three come from one set of flights, since later contacts change
    callsigns but never a flight's start.
    """
    ws = Workspace(spark, data_dir)
    day = F.to_date("scan_time")
    first = ws.t.scan_log.select(F.to_date(F.min("scan_time")).alias("d")).scalar()
    batch_start = F.date_sub(day, F.datediff(day, first) % batch_days)
    scans = ws.t.scan_log.select("session_id", "scan_time", batch_start.alias("batch_start"))
    ticks = scans.withColumn("tick", F.col("scan_time"))
    batch_end = F.date_add("batch_start", batch_days).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")
    kinds = {"at_end": batch_end, "final": F.lit("9999-12-31").cast("timestamp")}
    alerts = None
    for kind, known_at in kinds.items():
        found = scan_alerts(ws, ticks.withColumn("known_at", known_at))
        found = found.select("tick", "rule_no", "callsign", *[F.lit(int(k == kind)).alias(k) for k in kinds])
        alerts = found if alerts is None else alerts.unionByName(found)
    per_tick = (
        alerts.groupBy("tick", "rule_no", "callsign").agg(*[F.max(k).alias(k) for k in kinds])
        .groupBy(F.col("tick").alias("scan_time"))
        .agg(
            F.sum("at_end").alias("history_anomalies"),
            F.count_if(F.col("final") == 0).alias("only_batch_end"),
            F.count_if(F.col("at_end") == 0).alias("only_final"),
        )
    )
    rows = anomalies.row_anomalies(
        ws.scan_contacts, ws.t.address_ranges, ws.t.watch_prefixes, ["session_id", "source", "origin_id", "position"]
    )
    per_session = {"contacts": ws.scan_contacts, "new_flights": ws.scan_flights.where("is_new"), "row_anomalies": rows}
    out = scans.join(per_tick, "scan_time", "left")
    for name, counted in per_session.items():
        out = out.join(counted.groupBy("session_id").agg(F.count(F.lit(1)).alias(name)), "session_id", "left")
    counts = [*per_session, "history_anomalies", "only_batch_end", "only_final"]
    return out.select("session_id", "scan_time", "batch_start", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def station_first_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Start a station with empty stores, run every scan, and report each day.

    The flight, anomaly and summary tables are created where absent and read as
    empty tables until the first scans fill them. Returns a row per date with
    scans; the same figures go to the daily summaries.
    """
    ws = Workspace(spark, data_dir)
    root = store_root(spark, "station", root)
    tables = init_store(spark, root)
    per_scan = run_scan_cycle(ws, root)
    flights = FlightStore(spark, subdir(root, "flights"), ws.gap_seconds).flights()
    log = tables["anomalies"].read()
    days = per_scan.groupBy(F.to_date("scan_time").alias("date")).agg(
        F.count(F.lit(1)).alias("scans"), *[F.sum(c).alias(c) for c in ("contacts", "row_anomalies", "history_anomalies")]
    ).transform(staged)
    dates = days.select("date")
    summary = analytics.daily_summary(flights, log, dates).transform(staged)
    tables["daily_summaries"].replace_partitions(summary.withColumn("report_text", F.lit(None).cast("string")))
    baseline = history.rolling_baseline(flights, dates, ws.thresholds.baseline_days)
    return days.join(summary, "date").join(baseline, "date").select(
        "date", "scans", "contacts", "total_aircraft", "unique_aircraft", "busiest_hour", "row_anomalies", "history_anomalies", "days_sampled"
    )
