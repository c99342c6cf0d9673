"""Jobs that write: ingest, the scan cycle, daily reports, status and dashboard.

Each job takes (spark, data_dir) plus an optional ``root`` folder for its
stores. Without one it writes under a fresh folder in the shared checkpoint
location (``spark.checkpoint.dir``), so repeated runs never collide. Every
job returns its main result read back from what it wrote.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


from skytrack import runtime
from skytrack.operators import analytics, anomalies, history
from skytrack.operators.anomalies import alerts_as_log, rows_as_log, stored_as_log
from skytrack.operators.flights import callsign_spans
from skytrack.operators.rules import annotate, detect_anomalies
from skytrack.plans.reports import briefing_inputs_of
from skytrack.plans.workspace import Workspace
from skytrack.runtime import staged, staged_texts
from skytrack.settings import EXAMPLE, RULE_EDIT, RuleEdit
from skytrack.sources import feed
from skytrack.sources.archive import BRIEFING_NAME, briefing_name, notable_events_scan, read_archive_folder
from skytrack.sources.store import FlightStore, PartitionedTable, init_store, store_root, subdir


# Ingest ------------------------------------------------------------------------


def ingest_contacts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land both sources into one clean contact table partitioned by scan date.

    Unusable feed payloads and short vectors go to a quarantine table with
    their snapshot id. Re-running replaces the same date partitions with the
    same rows, so the table does not change.
    """
    ws = Workspace(spark, data_dir)
    root = store_root(spark, "ingest", root)
    contacts = PartitionedTable(spark, subdir(root, "contacts"), "scan_date")
    contacts.replace_partitions(ws.ingest.withColumn("scan_date", F.to_date("scan_time")))
    quarantine = feed.feed_quarantine(ws.t.state_snapshots).join(
        ws.t.state_snapshots.select("snapshot_id", F.to_date("scan_time").alias("scan_date")).distinct(), "snapshot_id"
    )
    PartitionedTable(spark, subdir(root, "quarantine"), "scan_date").replace_partitions(quarantine)
    return contacts.read().drop("scan_date")


# Flights and anomalies ----------------------------------------------------------


def flight_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge every contact into the stored flights and return the flight table.

    The store starts as the stored flight log; the merge rewrites only the
    start-date partitions of flights the contacts reach.
    """
    ws = Workspace(spark, data_dir)
    store = FlightStore(spark, subdir(store_root(spark, "flights", root), "flights"), ws.gap_seconds)
    store.initialize(ws.t.flight_log)
    store.merge(ws.contacts)
    return store.flights().drop(FlightStore.PARTITION)


def anomaly_append(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The anomaly store after appending all new row and history anomalies.

    The store starts as the stored log; new rows are appended partitioned by
    detection date and skipped if their key is already there.
    """
    ws = Workspace(spark, data_dir)
    table = PartitionedTable(spark, subdir(store_root(spark, "anomalies", root), "anomalies"), "detected_date")
    new = rows_as_log(ws.row_anomalies, ["report_id"]).unionByName(alerts_as_log(ws.alerts))
    for rows in (stored_as_log(ws.t.anomaly_log), new):
        # Both are read from written tables.
        table.append_new(rows.withColumn("detected_date", F.to_date("detected_at")), "anomaly_key", stage=False)
    return table.read().select(*anomalies.ANOMALY_COLUMNS)


# The scan cycle -------------------------------------------------------------------


def scan_job(spark: SparkSession, data_dir: str, root: str | None = None, batch_days: int = 14) -> DataFrame:
    """Run the scan cycle for every new scan on top of the stored flights and anomalies; returns per-scan counts."""
    ws = Workspace(spark, data_dir)
    return run_scan_cycle(ws, store_root(spark, "scan", root), batch_days, ws.t.flight_log, ws.t.anomaly_log)


def run_scan_cycle(
    ws: Workspace, root: str, batch_days: int = 14, stored_flights: DataFrame | None = None, stored_anomalies: DataFrame | None = None
) -> DataFrame:
    """The scan cycle for every scan not yet done, in scan-time order, a batch of days at a time.

    Per batch: merge its contacts into the flight store, apply the row rules,
    evaluate the history rules at each of its non-empty scans on the flights as
    they stood after that scan, append all new anomalies, and record per-scan
    counts, which are the same for any length of the batches. A
    progress table records the last finished scan time, so a stopped job
    resumes with the first unfinished batch, and a retried batch adds no
    anomaly twice. The first run starts from ``stored_flights`` and
    ``stored_anomalies``, if given.
    """
    spark = ws.spark
    tables = init_store(spark, root)
    flights, anomaly_store = FlightStore(spark, subdir(root, "flights"), ws.gap_seconds), tables["anomalies"]
    stats = PartitionedTable(spark, subdir(root, "scan_stats"), "scan_date")
    progress = PartitionedTable(spark, subdir(root, "progress"), "run")

    done = None
    if progress.exists():
        done = progress.read().agg(F.max("last_scan_time")).first()[0]
    else:
        if stored_flights is not None:
            flights.initialize(stored_flights)
        if stored_anomalies is not None:
            log = stored_as_log(stored_anomalies).withColumn("detected_date", F.to_date("detected_at"))
            anomaly_store.append_new(log, "anomaly_key")

    scans = ws.t.scan_log.select("session_id", "scan_time")
    if done is not None:
        scans = scans.where(F.col("scan_time") > F.lit(done))
    span = scans.agg(F.min("scan_time"), F.max("scan_time")).first()
    if span[0] is not None:
        # Collected times are in the zone of this machine; batches are cut at midnight UTC.
        span = [time.astimezone(timezone.utc) for time in span]
        start = span[0].replace(hour=0, minute=0, second=0, microsecond=0)
        while start <= span[1]:
            end = start + timedelta(days=batch_days)
            in_batch = (F.col("scan_time") >= F.lit(start)) & (F.col("scan_time") < F.lit(end))
            batch_scans = scans.where(in_batch)
            first, last = batch_scans.agg(F.min("scan_time"), F.max("scan_time")).first()
            if first is not None:
                with runtime.temporary_tables(spark):
                    batch = ws.scan_contacts.where(in_batch).join(batch_scans.select("session_id"), "session_id", "left_semi").transform(staged)
                    if batch.isEmpty():
                        # Scans without contacts change nothing: they are recorded with zeros.
                        per_scan = _empty_scans(batch_scans)
                    else:
                        earlier = subdir(root, f"callsigns_before/{first.astimezone(timezone.utc):%Y%m%dT%H%M%S%f}")
                        per_scan = _scan_batch(ws, batch, batch_scans, flights, anomaly_store, start, end, earlier)
                    stats.upsert(per_scan, "session_id")
                progress.replace_partitions(
                    spark.createDataFrame([(last, "scan_job")], "last_scan_time timestamp, run string"), stage=False
                )
            start = end
    return stats.read().drop("scan_date")


SCAN_COUNTS = ("contacts", "new_flights", "row_anomalies", "history_anomalies")


def _empty_scans(batch_scans: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    return (
        batch_scans.select("session_id", "scan_time", *[zero.alias(c) for c in SCAN_COUNTS])
        .withColumn("refresh", F.lit(False))
        .withColumn("scan_date", F.to_date("scan_time"))
    )


def _scan_batch(ws: Workspace, batch: DataFrame, batch_scans: DataFrame, flights: FlightStore, anomaly_store: PartitionedTable, start, end, earlier: str) -> DataFrame:
    """One batch of the scan cycle; returns its per-scan counts.

    ``earlier`` is where the callsigns from before the batch are kept: a retry
    must not take them from flights that the first attempt has already merged.
    """
    # The history rules look back one baseline window before the batch's first date.
    reach = max(ws.thresholds.baseline_days, ws.thresholds.regular_window_days) + 1
    dates = (start - timedelta(days=reach)).date(), end.date()
    if not runtime.path_exists(ws.spark, subdir(earlier, "_SUCCESS")):
        flights.flights_started_between(*dates).select("icao_hex", "first_seen", "callsign").write.mode("overwrite").parquet(earlier)
    before = ws.spark.read.parquet(earlier)
    new_flights = flights.merge(batch)
    current = flights.flights_started_between(*dates)
    callsigns = callsign_spans(current, batch, before).transform(staged)
    keys = ["source", "origin_id", "position"]
    rows = anomalies.row_anomalies(batch, ws.t.address_ranges, ws.t.watch_prefixes, [*keys, "session_id"]).transform(staged)
    ticks = batch_scans.select(F.col("scan_time").alias("tick"), "session_id")
    alerts = history.baseline_alerts(current, ticks, batch, ws.thresholds, callsigns=callsigns).transform(staged)
    new = rows_as_log(rows, keys).unionByName(alerts_as_log(alerts))
    anomaly_store.append_new(new.withColumn("detected_date", F.to_date("detected_at")), "anomaly_key", stage=False)
    counts = [
        batch.groupBy("session_id").agg(F.count(F.lit(1)).alias("contacts")),
        new_flights.groupBy("session_id").agg(F.count(F.lit(1)).alias("new_flights")),
        rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("row_anomalies")),
        alerts.join(ticks, "tick").groupBy("session_id").agg(F.count(F.lit(1)).alias("history_anomalies")),
    ]
    per_scan = batch_scans
    for c in counts:
        per_scan = per_scan.join(c, "session_id", "left")
    return (
        per_scan.select(
            "session_id",
            "scan_time",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in SCAN_COUNTS],
        )
        .withColumn("refresh", (F.col("new_flights") > 0) | (F.col("row_anomalies") > 0))
        .withColumn("scan_date", F.to_date("scan_time"))
    )


def rule_replay(spark: SparkSession, data_dir: str, root: str | None = None, edit: RuleEdit = RULE_EDIT) -> DataFrame:
    """Rerun the row rules on all contacts after ``edit`` and show per date and type what changed.

    The anomalies of the settings before the edit are written first; those of
    the edited settings then take their place, date by date. Replaying the same
    settings again leaves the table as it is.
    """
    ws = Workspace(spark, data_dir)
    table = PartitionedTable(spark, subdir(store_root(spark, "replay", root), "row_anomalies"), "detected_date")
    keys = ["source", "origin_id", "position"]
    ranges = ws.t.address_ranges.where(~F.col("country").isin(*edit.dropped_countries))
    prefixes = ws.t.watch_prefixes.where(~F.col("prefix").isin(*edit.dropped_prefixes))
    runs = {
        "before": (ws.t.address_ranges, ws.t.watch_prefixes, ws.thresholds),
        "after": (ranges, prefixes, replace(ws.thresholds, fast_kts=edit.fast_kts)),
    }
    flags, dates = None, []
    for name, (run_ranges, run_prefixes, thresholds) in runs.items():
        found = detect_anomalies(annotate(ws.scan_contacts, run_ranges, run_prefixes), keys, thresholds)
        found = found.withColumn("detected_date", F.to_date("detected_at")).transform(staged)
        table.replace_partitions(found, stage=False, also=dates)
        dates = [r[0] for r in found.select("detected_date").distinct().collect()]
        marked = found.select(*keys, "detected_date", "anomaly_type", *[F.lit(int(run == name)).alias(run) for run in runs])
        flags = marked if flags is None else flags.union(marked)
    each = flags.groupBy(*keys, "detected_date", "anomaly_type").agg(*[F.max(run).alias(run) for run in runs])
    return each.groupBy(F.col("detected_date").alias("date"), "anomaly_type").agg(
        F.sum("before").cast("long").alias("before"), F.sum("after").cast("long").alias("after"),
        F.count_if(F.col("after") > F.col("before")).alias("added"),
        F.count_if(F.col("before") > F.col("after")).alias("removed"),
    )


def scan_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheduled scan: contacts, new flights, row anomalies and whether it changed anything.

    Computed in one declarative pass over the whole history: contacts as
    ingested, new flights from the merged flight table by their first scan,
    row anomalies on the ingested contacts of each scan.
    """
    ws = Workspace(spark, data_dir)
    ingested = ws.scan_contacts
    rows = anomalies.row_anomalies(ingested, ws.t.address_ranges, ws.t.watch_prefixes, ["session_id", "source", "origin_id", "position"])
    counts = [
        ingested.groupBy("session_id").agg(F.count(F.lit(1)).alias("contacts")),
        ws.flights.where("is_new").groupBy("session_id").agg(F.count(F.lit(1)).alias("new_flights")),
        rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("row_anomalies")),
    ]
    out = ws.t.scan_log.select("session_id", "scan_time")
    for c in counts:
        out = out.join(c, "session_id", "left")
    out = out.select(
        "session_id", "scan_time", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("contacts", "new_flights", "row_anomalies")]
    )
    return out.withColumn("active", (F.col("new_flights") > 0) | (F.col("row_anomalies") > 0))


# Daily reports ------------------------------------------------------------------------


def _write_archive(spark: SparkSession, root: str, texts: DataFrame) -> str:
    """Store one text file per date and export ``{date, report}`` as JSON; only these dates are replaced.

    ``texts`` is read twice and should be a written table.
    """
    runtime.configure(spark)
    archive = subdir(root, "briefings")
    runtime.store_texts(texts.select(briefing_name(F.col("date")).alias("file_name"), F.col("report").alias("text")), archive)
    day = F.date_format("date", "yyyy-MM-dd")
    export = subdir(root, "briefings_json")
    texts.select(day.alias("date"), "report", day.alias("day")).write.mode("overwrite").partitionBy("day").json(export)
    return archive


def briefing_archive_sink(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store every date's briefing text in the archive and export it as JSON."""
    ws = Workspace(spark, data_dir)
    root = store_root(spark, "archive", root)
    texts = briefing_inputs_of(ws).select("date", F.col("text").alias("report")).transform(staged_texts)
    stored = read_archive_folder(spark, _write_archive(spark, root, texts))
    date = F.regexp_extract("file_name", BRIEFING_NAME, 1).cast("date")
    return stored.select(date.alias("date"), "file_name", F.col("text").alias("report"))


def daily_summary_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write every date's summary as a draft, then rewrite a range of dates with nulls.

    Shows that a later write for a date replaces all its values, nulls
    included, and leaves other dates alone.
    """
    ws = Workspace(spark, data_dir)
    table = PartitionedTable(spark, subdir(store_root(spark, "summaries", root), "daily_summaries"), "date")
    summary = ws.summary().transform(staged)
    table.replace_partitions(summary.withColumn("report_text", F.lit("draft")))
    rewrite = summary.where(F.col("date").between(F.lit(EXAMPLE.rewrite_from).cast("date"), F.lit(EXAMPLE.rewrite_to).cast("date")))
    table.replace_partitions(
        rewrite.withColumn("busiest_hour", F.lit(None).cast("int")).withColumn("report_text", F.lit(None).cast("string"))
    )
    return table.read().select(
        F.col("date").cast("date").alias("date"), "total_aircraft", "unique_aircraft", "busiest_hour", "anomaly_count", "report_text"
    )


def daily_report_job(
    spark: SparkSession, data_dir: str, root: str | None = None, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Figures, baseline and briefing text of each date, stored as summaries and archive texts.

    ``first`` and ``last`` (YYYY-MM-DD) limit the dates written; what is stored
    for other dates stays. Returns the stored summaries.
    """
    ws = Workspace(spark, data_dir)
    root = store_root(spark, "daily", root)
    reports = briefing_inputs_of(ws, first, last).select(
        "date", "total_aircraft", "unique_aircraft", "busiest_hour", "anomaly_count", "avg_daily", "days_sampled",
        F.col("text").alias("report_text"), F.current_timestamp().alias("generated_at"),
    ).transform(staged_texts)
    summaries = PartitionedTable(spark, subdir(root, "daily_summaries"), "date")
    summaries.replace_partitions(reports, stage=False)
    _write_archive(spark, root, reports.select("date", F.col("report_text").alias("report")))
    return summaries.read().select(
        F.col("date").cast("date").alias("date"),
        "total_aircraft", "unique_aircraft", "busiest_hour", "anomaly_count", "avg_daily", "days_sampled", "report_text",
    )


def status_job(spark: SparkSession, data_dir: str, as_of: str = EXAMPLE.as_of, keep: int = 5, cut: int = 80) -> DataFrame:
    """Status at as_of: the day's figures so far and its ``keep`` latest anomalies, oldest first."""
    ws = Workspace(spark, data_dir)
    figures = analytics.status_figures(ws.flights, ws.anomalies, ws.baseline, as_of)
    _, day_anomalies = analytics.day_so_far(ws.flights, ws.anomalies, as_of)
    # Among equal times, the first by address, type and callsign are kept, and listed in that order.
    ties = ["icao_hex", "anomaly_type", "callsign"]
    ascending = ["detected_at", *ties]
    latest = day_anomalies.orderBy(F.desc("detected_at"), *ties).limit(keep).select(
        F.row_number().over(Window.orderBy(*ascending)).cast("int").alias("rank"),
        "detected_at",
        "icao_hex",
        "callsign",
        "anomaly_type",
        F.substring("description", 1, cut).alias("description"),
    )
    return figures.join(latest, F.lit(True), "left").select(
        "rank", "detected_at", "icao_hex", "callsign", "anomaly_type", "description",
        F.col("flights"), F.col("unique_aircraft").alias("aircraft"), "busiest_hour", "anomalies", "avg_daily", "days_sampled",
    )


# Dashboard ------------------------------------------------------------------------------


def dashboard_build(spark: SparkSession, data_dir: str, root: str | None = None, as_of: str = EXAMPLE.as_of) -> DataFrame:
    """Build and publish every dashboard table from one materialized read.

    Flights and anomalies are materialized once (written tables under the
    checkpoint folder), and every table is built from those copies, so all
    tables agree. They form a new version of the dashboard under ``root``, which
    becomes the current one when all of it is written; a failed build leaves the
    one before. Returns the table names and row counts.
    """
    ws = Workspace(spark, data_dir)
    root = store_root(spark, "dashboard", root)
    flights = ws.flights
    anomaly_rows = ws.anomalies.transform(staged)
    recent = analytics.recent_anomalies(anomaly_rows, as_of)
    hourly = analytics.hourly_activity(flights)
    tables = {
        "daily_traffic": analytics.daily_traffic(flights, anomaly_rows, as_of),
        "summary_stats": analytics.summary_stats(flights, anomaly_rows, as_of),
        "hourly_activity": hourly,
        "activity_intensity": analytics.activity_intensity(hourly),
        "top_callsigns": analytics.top_callsigns(flights),
        "altitude_distribution": analytics.altitude_distribution(flights),
        "recent_anomalies": recent,
        "anomaly_rate": analytics.anomaly_rate(anomaly_rows, as_of),
        "anomaly_types": analytics.anomaly_types(recent),
        "notable_events_scan": notable_events_scan(ws.t.notable_events),
    }
    counts = []
    with runtime.new_version(spark, root) as version:
        for name, df in tables.items():
            path = subdir(version, f"tables/{name}")
            df.write.parquet(path)
            counts.append((name, spark.read.parquet(path).count()))
        manifest = subdir(version, "manifest")
        spark.createDataFrame(counts, "table_name string, rows long").coalesce(1).write.parquet(manifest)
    return spark.read.parquet(manifest)
