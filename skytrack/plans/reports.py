"""Read-only reports over one data folder, each a function of (spark, data_dir).

Each function builds one plan from a :class:`Workspace` and returns the
DataFrame without running it. Time-dependent reports take their evaluation
time and other parameters as keyword arguments, defaulting to the packaged
example parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.operators import analytics, anomalies, briefing, classify, flights, history, outliers, reception, rules, traffic
from skytrack.plans.workspace import Workspace
from skytrack.settings import EXAMPLE
from skytrack.sources import archive, feed, ingest

# Sources ---------------------------------------------------------------------


def contact_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver contacts, each report once, with upper-cased address and stripped callsign."""
    return Workspace(spark, data_dir).contacts


def state_vector_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed snapshots decoded into one typed row per state vector."""
    return feed.state_vector_scan(Workspace(spark, data_dir).t.state_snapshots)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed snapshots and vectors the decoder set aside, with the reason."""
    return feed.feed_quarantine(Workspace(spark, data_dir).t.state_snapshots)


def normalize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded feed vector as a contact in feet and knots."""
    vectors = feed.state_vector_scan(Workspace(spark, data_dir).t.state_snapshots)
    return feed.normalize_contacts(vectors).select(
        "snapshot_id", "position", "icao_hex", "callsign", "altitude_ft", "speed_kts", "heading_deg", "lat", "lon"
    )


def airborne_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed vectors with a position and not on the ground."""
    vectors = feed.state_vector_scan(Workspace(spark, data_dir).t.state_snapshots)
    return feed.airborne_filter(vectors).select("snapshot_id", "position", "on_ground")


def bounding_box_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed vectors inside the coarse box around the station."""
    ws = Workspace(spark, data_dir)
    return feed.bounding_box_filter(feed.state_vector_scan(ws.t.state_snapshots), ws.station).select(
        "snapshot_id", "position", "lat", "lon"
    )


def radius_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed vectors inside the box and within the station radius, with their distance."""
    ws = Workspace(spark, data_dir)
    boxed = feed.bounding_box_filter(feed.state_vector_scan(ws.t.state_snapshots), ws.station)
    return feed.radius_filter(boxed, ws.station).select("snapshot_id", "position", "distance_nm")


def geofence_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airborne feed vectors within the station's circle."""
    ws = Workspace(spark, data_dir)
    return feed.geofence_feed(feed.state_vector_scan(ws.t.state_snapshots), ws.station).select(
        "snapshot_id", "position", "session_id", "lat", "lon", "distance_nm"
    )


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheduled scan: what each source offers and which one is used."""
    ws = Workspace(spark, data_dir)
    return ingest.source_fallback(ws.t.scan_log, ws.t.contact_reports, ws.t.state_snapshots, ws.station)


def notable_events_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-written notable events, newest first, undated last."""
    return archive.notable_events_scan(Workspace(spark, data_dir).t.notable_events)


def briefing_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated briefings of the archive with their executive summary."""
    return archive.briefing_archive_scan(Workspace(spark, data_dir).t.daily_reports)


# Flights -----------------------------------------------------------------------


def sessionize_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights from contacts alone on the two-hour gap, with contact counts."""
    return flights.sessionize_flights(Workspace(spark, data_dir).contacts)


def match_open_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each contact: the start of the flight it joins or opens."""
    ws = Workspace(spark, data_dir)
    return flights.match_open_flight(ws.t.flight_log, ws.contacts, ws.gap_seconds)


def classify_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct address with its class and country."""
    ws = Workspace(spark, data_dir)
    return classify.classify_address(ws.t.contact_reports, ws.t.address_ranges)


def first_flight_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start date and address, the earliest flight that started that date."""
    return analytics.first_flight_per_aircraft(Workspace(spark, data_dir).flights)


def flights_on_date(spark: SparkSession, data_dir: str, date: str = EXAMPLE.flights_date) -> DataFrame:
    """Flights that started on ``date`` (UTC), ranked by start time then address."""
    return analytics.flights_on_date(Workspace(spark, data_dir).flights, date)


def callsign_history(
    spark: SparkSession, data_dir: str, callsign: str = EXAMPLE.callsign, as_of: str = EXAMPLE.as_of, days: int = EXAMPLE.history_days
) -> DataFrame:
    """Flights of one exact callsign started in the ``days`` x 24 h before ``as_of``, newest first."""
    return analytics.callsign_history(Workspace(spark, data_dir).flights, callsign, as_of, days)


# Row rules -------------------------------------------------------------------------


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven row rules over every contact, one row per firing rule."""
    return Workspace(spark, data_dir).row_anomalies.select(
        "report_id", F.col("rule_no").cast("int").alias("rule_no"), "anomaly_type", "icao_hex", "callsign", "detected_at", "altitude_ft", "description"
    )


def _single_rule(spark: SparkSession, data_dir: str, rule_no: int, extra: tuple[str, ...] = ()) -> DataFrame:
    ws = Workspace(spark, data_dir)
    annotated = rules.annotate(ws.normalized, ws.t.address_ranges, ws.t.watch_prefixes)
    # Copies of a report fire alike, so only the few rows that fire are searched for copies.
    return rules.single_rule(annotated, rule_no, ["report_id"], list(extra), ws.thresholds).dropDuplicates(["report_id"])


def very_high_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts reporting an altitude above the high-altitude ceiling."""
    return _single_rule(spark, data_dir, 1)


def low_and_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts at a nonzero altitude below the low threshold while faster than the fast threshold."""
    return _single_rule(spark, data_dir, 2, ("speed_kts",))


def no_callsign_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts above the anonymous-high threshold that broadcast no callsign."""
    return _single_rule(spark, data_dir, 3)


def military_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts whose address falls in the military block."""
    return _single_rule(spark, data_dir, 4)


def foreign_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts whose address falls in a block assigned to another country, with that country."""
    return _single_rule(spark, data_dir, 5, ("country",))


def unknown_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts whose address lies in no known block or is not one to six hex digits."""
    return _single_rule(spark, data_dir, 6)


def interesting_callsign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts whose callsign starts with a watched prefix, in any case."""
    return _single_rule(spark, data_dir, 7)


# History rules -------------------------------------------------------------------


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the mean daily flight count over the previous week's dates that had flights."""
    return Workspace(spark, data_dir).baseline


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the whole day's flight count above or below the rolling mean, as a percentage."""
    ws = Workspace(spark, data_dir)
    return history.baseline_comparison(ws.flights, ws.flight_dates, ws.thresholds.baseline_days)


def daily_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct callsigns per start date with their first start and number of flights."""
    return history.daily_callsigns(Workspace(spark, data_dir).flights)


def regular_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluation tick, callsigns that started near the tick's time of day on enough earlier dates."""
    return Workspace(spark, data_dir).regulars


def traffic_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks whose day-so-far flight count is more than the allowed share off the rolling mean."""
    ws = Workspace(spark, data_dir)
    return history.traffic_deviation(ws.flights, ws.ticks.select("tick").distinct(), ws.thresholds)


def missing_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick, regular callsigns that have not yet started a flight on the tick's date."""
    ws = Workspace(spark, data_dir)
    return history.missing_regular(ws.flights, ws.ticks.select("tick").distinct(), ws.thresholds, regulars=ws.regulars)


def baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both history rules at ticks after a scan that delivered contacts, given enough history."""
    return Workspace(spark, data_dir).alerts.select(
        "tick", F.col("rule_no").cast("int").alias("rule_no"), "anomaly_type", "icao_hex", "callsign"
    )


def missing_regular_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick, how many regulars are missing, the first few callsigns and how many more."""
    return history.missing_regular_digest(Workspace(spark, data_dir).alerts)


# Daily figures and dashboard tables ---------------------------------------------


def busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the UTC hour with the most flight starts (ties to the lower hour)."""
    ws = Workspace(spark, data_dir)
    return analytics.busiest_hour(ws.flights, ws.flight_dates)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: flights started, distinct aircraft, busiest hour and anomalies, all of that date."""
    return Workspace(spark, data_dir).summary()


def status_snapshot(spark: SparkSession, data_dir: str, as_of: str = EXAMPLE.as_of) -> DataFrame:
    """The day-so-far figures at ``as_of`` with the rolling baseline of its date."""
    ws = Workspace(spark, data_dir)
    return analytics.status_figures(ws.flights, ws.anomalies, ws.baseline, as_of)


def summary_stats(spark: SparkSession, data_dir: str, as_of: str = EXAMPLE.as_of) -> DataFrame:
    """Dashboard headline figures over the lookback before ``as_of``, with the all-time busiest date."""
    ws = Workspace(spark, data_dir)
    return analytics.summary_stats(ws.flights, ws.anomalies, as_of)


def peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-time date with the most flight starts (ties to the earliest)."""
    return analytics.peak_day(Workspace(spark, data_dir).flights)


def daily_traffic(spark: SparkSession, data_dir: str, as_of: str = EXAMPLE.as_of) -> DataFrame:
    """Flights and anomalies per date over the dashboard lookback; dates without flights are left out."""
    ws = Workspace(spark, data_dir)
    return analytics.daily_traffic(ws.flights, ws.anomalies, as_of)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time flight starts per UTC hour of day, 24 rows."""
    return analytics.hourly_activity(Workspace(spark, data_dir).flights)


def activity_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour's all-time flight count scaled to [0, 1] by the span of the 24 counts."""
    return analytics.activity_intensity(analytics.hourly_activity(Workspace(spark, data_dir).flights))


def top_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The callsigns with the most flights, with first and last start and mean altitude."""
    return analytics.top_callsigns(Workspace(spark, data_dir).flights)


def altitude_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time flights per altitude band, ascending."""
    return analytics.altitude_distribution(Workspace(spark, data_dir).flights)


def recent_anomalies(spark: SparkSession, data_dir: str, as_of: str = EXAMPLE.as_of) -> DataFrame:
    """The newest anomalies of the dashboard lookback, capped at the dashboard's list size."""
    return analytics.recent_anomalies(Workspace(spark, data_dir).anomalies, as_of)


def anomaly_rate(spark: SparkSession, data_dir: str, as_of: str = EXAMPLE.as_of) -> DataFrame:
    """Anomalies over the lookback, their daily rate and whether the rate counts as high."""
    return analytics.anomaly_rate(Workspace(spark, data_dir).anomalies, as_of)


def anomaly_types(spark: SparkSession, data_dir: str, as_of: str = EXAMPLE.as_of) -> DataFrame:
    """Distinct non-empty types among the capped recent-anomaly list, sorted."""
    return analytics.anomaly_types(analytics.recent_anomalies(Workspace(spark, data_dir).anomalies, as_of))


def sort_and_page(
    spark: SparkSession,
    data_dir: str,
    as_of: str = EXAMPLE.as_of,
    column: str = EXAMPLE.sort_column,
    descending: bool = EXAMPLE.sort_descending,
    page: int = EXAMPLE.page,
) -> DataFrame:
    """One page of the recent-anomaly list after a stable sort on ``column``."""
    recent = analytics.recent_anomalies(Workspace(spark, data_dir).anomalies, as_of)
    return analytics.sort_and_page(recent, column, descending, page)


# Stored anomalies ----------------------------------------------------------------------


def anomalies_on_date(spark: SparkSession, data_dir: str, date: str = EXAMPLE.anomalies_date) -> DataFrame:
    """Stored anomalies detected on ``date`` (UTC), ranked by time then id."""
    return analytics.anomalies_on_date(Workspace(spark, data_dir).t.anomaly_log, date)


def latest_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the day's five latest stored anomalies, oldest first, descriptions cut to 80 characters."""
    return analytics.latest_daily_anomalies(Workspace(spark, data_dir).t.anomaly_log)


def table_search(
    spark: SparkSession, data_dir: str, q: str = EXAMPLE.search_text, anomaly_type: str = EXAMPLE.search_type
) -> DataFrame:
    """Stored anomalies whose text contains ``q`` (any case), of type ``anomaly_type`` when given."""
    found = analytics.table_search(Workspace(spark, data_dir).t.anomaly_log, q, anomaly_type)
    return found.select("anomaly_id", "anomaly_type", "callsign")


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored anomaly graded danger, warn or info from its type name."""
    return analytics.anomaly_severity(Workspace(spark, data_dir).t.anomaly_log)


def glossary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored anomaly with the glossary definition of its exact type ('' when unlisted)."""
    ws = Workspace(spark, data_dir)
    return analytics.glossary_lookup(ws.t.anomaly_log, ws.t.anomaly_glossary)


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole anomaly log, stored and new, folded into episodes with their number of alerts."""
    return anomalies.anomaly_episodes(Workspace(spark, data_dir).anomalies)


# Reception ------------------------------------------------------------------------------


def receiver_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the receiver hears in each direction."""
    return reception.receiver_range(Workspace(spark, data_dir).contacts)


def reception_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of the feed's aircraft that the receiver hears, by distance."""
    ws = Workspace(spark, data_dir)
    return reception.reception_check(ws.contacts, ingest.feed_rows(ws.t.state_snapshots, ws.station))


# Traffic --------------------------------------------------------------------------------


def flight_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight's positions by time, the distance flown and its closest pass to the station."""
    ws = Workspace(spark, data_dir)
    return traffic.flight_tracks(ws.scan_flights, ws.scan_contacts, ws.station)


def aircraft_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per aircraft ever logged: class, flights, callsigns and anomalies."""
    ws = Workspace(spark, data_dir)
    keys = ["source", "origin_id", "position"]
    rows = anomalies.row_anomalies(ws.scan_contacts, ws.t.address_ranges, ws.t.watch_prefixes, keys)
    log = ws.t.anomaly_log.select("icao_hex", "anomaly_type").union(rows.select("icao_hex", "anomaly_type"))
    return traffic.aircraft_register(ws.scan_flights, log, ws.t.address_ranges)


def flight_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each regular callsign usually flies."""
    return traffic.flight_timetable(Workspace(spark, data_dir).scan_flights)


def unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight's distance in altitude and speed from the rest of the traffic."""
    return outliers.unusual_flights(Workspace(spark, data_dir).scan_flights)


# Texts ---------------------------------------------------------------------------------


def flight_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight date, the text list of that day's aircraft, one line per address, capped at 80 lines."""
    ws = Workspace(spark, data_dir)
    return briefing.flight_digest(ws.flights, ws.flight_dates)


def anomaly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date of the stored anomaly log, its anomalies as text lines."""
    ws = Workspace(spark, data_dir)
    dates = history.date_spine((ws.t.anomaly_log, "detected_at"))
    return briefing.anomaly_digest(ws.t.anomaly_log, dates)


def briefing_inputs_of(ws: Workspace, first: str | None = None, last: str | None = None) -> DataFrame:
    """Per date from ``first`` to ``last``: the daily figures and the three texts a briefing is written from."""
    dates = ws.report_dates
    if first:
        dates = dates.where(F.col("date") >= F.lit(first).cast("date"))
    if last:
        dates = dates.where(F.col("date") <= F.lit(last).cast("date"))
    summary = analytics.daily_summary(ws.flights, ws.anomalies, dates)
    fl = briefing.flight_digest(ws.flights, dates).select("date", F.col("digest").alias("flights_text"))
    an = briefing.anomaly_digest(ws.anomalies, dates, tie="anomaly_key").select("date", F.col("digest").alias("anomalies_text"))
    base = history.baseline_comparison(ws.flights, dates, ws.thresholds.baseline_days)
    # The long texts stay where they were built; all else is a short row per date.
    joined = an.join(F.broadcast(summary.join(fl, "date").join(base, "date")), "date")
    base_text = briefing.baseline_text(F.col("today_count"), F.col("avg_daily"), F.col("days_sampled"), F.col("pct"), F.col("direction"))
    figures = {c: F.col(c) for c in ("total_aircraft", "unique_aircraft", "busiest_hour", "anomaly_count")}
    return joined.select(
        "date",
        "total_aircraft",
        "unique_aircraft",
        "busiest_hour",
        "anomaly_count",
        "flights_text",
        "anomalies_text",
        base_text.alias("baseline_text"),
        "avg_daily",
        "days_sampled",
    ).withColumn(
        "text",
        briefing.briefing_document(F.col("date"), figures, F.col("flights_text"), F.col("anomalies_text"), F.col("baseline_text")),
    )


def briefing_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, every figure and text a daily briefing is written from, and the whole input document."""
    return briefing_inputs_of(Workspace(spark, data_dir)).drop("avg_daily", "days_sampled")


def extract_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The executive-summary line of each archived briefing text."""
    return briefing.extract_summaries(Workspace(spark, data_dir).t.daily_reports)


def extract_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short notification headline from each archived briefing text."""
    return briefing.extract_headlines(Workspace(spark, data_dir).t.daily_reports)


def render_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived briefing rendered from its Markdown subset to an HTML fragment."""
    return briefing.render_corpus(Workspace(spark, data_dir).t.daily_reports)


def briefing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive index: each dated briefing with its label, summary, neighbours by date and total."""
    return briefing.briefing_index(archive.briefing_archive_scan(Workspace(spark, data_dir).t.daily_reports))


__all__ = [name for name in dir() if not name.startswith("_")]
