"""The derived datasets every report and job is built from, declared once.

A :class:`Workspace` reads the landed and stored tables of one folder and
declares, once, the datasets the queries share: clean contacts, merged
flights, ingested contacts, row anomalies, evaluation ticks, history alerts
and the full anomaly log.

Merged flights and history alerts feed many branches of one report (daily
counts, busiest hours, baselines, regulars, ...) and most reports. They are
materialized as Parquet tables in the shared checkpoint folder: each is
computed once, later plans scan it (with pushed-down filters) instead of
re-planning the sessionization, and the lineage is cut so a lost executor
never forces a recomputation from the raw contacts. Within one Spark
application a materialization is reused by every workspace over the same
input files (same paths, sizes and modification times) and parameters.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from skytrack import runtime
from skytrack.operators import analytics, anomalies, flights, history
from skytrack.settings import SESSION_GAP_SECONDS, STATION, THRESHOLDS, Station, Thresholds
from skytrack.sources.contacts import contact_scan, normalize
from skytrack.sources.ingest import feed_rows, heard_scans, ingest_contacts, ordered_contacts
from skytrack.sources.tables import Tables


class Workspace:
    """Shared derived datasets over the tables of ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        gap_seconds: int = SESSION_GAP_SECONDS,
        thresholds: Thresholds = THRESHOLDS,
        station: Station = STATION,
    ):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        runtime.checkpoint_root(spark)
        self.gap_seconds = gap_seconds
        self.thresholds = thresholds
        self.station = station

    # Contacts and flights -------------------------------------------------

    @cached_property
    def contacts(self) -> DataFrame:
        """Receiver contacts, each report once, address and callsign normalized."""
        return contact_scan(self.t.contact_reports)

    @cached_property
    def normalized(self) -> DataFrame:
        """Normalized contacts with re-delivered copies still in; flights absorb them."""
        return normalize(self.t.contact_reports)

    @cached_property
    def merged(self) -> DataFrame:
        """Stored flights merged with every contact, with ``is_new``."""
        return flights.merged_flights(self.t.flight_log, self.normalized, self.gap_seconds)

    def _inputs(self, *tables: str) -> tuple:
        return (self.t.data_dir, self.gap_seconds, self.thresholds, self.station, self.t.signature(*tables))

    @cached_property
    def flights(self) -> DataFrame:
        """Merged flights with ``is_new``, materialized once per input state."""
        return runtime.materialize_once(
            self.spark,
            ("flights",) + self._inputs("contact_reports", "flight_log"),
            lambda: self.merged,
            "flights",
        )

    @cached_property
    def ingest(self) -> DataFrame:
        """Contacts of every scan from one source: the receiver, else the feed."""
        return ingest_contacts(self.t.contact_reports, self.t.state_snapshots, self.station)

    @cached_property
    def feed_scans(self) -> DataFrame:
        """The ``session_id`` of every scan that the feed has contacts of, materialized once per input state."""
        return runtime.materialize_once(
            self.spark,
            ("feed_scans",) + self._inputs("state_snapshots"),
            lambda: feed_rows(self.t.state_snapshots, self.station).select("session_id").distinct(),
            "feed_scans",
        )

    @cached_property
    def scan_contacts(self) -> DataFrame:
        """Ingested contacts with an id that orders them within a scan, materialized once per input state."""
        return runtime.materialize_once(
            self.spark, ("scan_contacts",) + self._inputs("contact_reports", "state_snapshots"), lambda: ordered_contacts(self.ingest), "scan_contacts"
        )

    @cached_property
    def scan_flights(self) -> DataFrame:
        """Stored flights merged with the contacts of every scan, receiver or feed, materialized once per input state."""
        return runtime.materialize_once(
            self.spark,
            ("scan_flights",) + self._inputs("contact_reports", "state_snapshots", "flight_log"),
            lambda: flights.flight_upsert(self.t.flight_log, self.scan_contacts, self.gap_seconds),
            "scan_flights",
        )

    @cached_property
    def callsigns(self) -> DataFrame:
        """From when to when each of ``scan_flights`` had which callsign, materialized once per input state."""
        return runtime.materialize_once(
            self.spark,
            ("callsigns",) + self._inputs("contact_reports", "state_snapshots", "flight_log"),
            lambda: flights.callsign_spans(self.scan_flights, self.scan_contacts, self.t.flight_log),
            "callsigns",
        )

    # Anomalies -------------------------------------------------------------

    @cached_property
    def row_anomalies(self) -> DataFrame:
        """Row-rule anomalies of every contact, materialized once per input state."""
        return runtime.materialize_once(
            self.spark,
            ("row_anomalies",) + self._inputs("contact_reports", "address_ranges", "watch_prefixes"),
            # Copies of a report fire alike, so only the few rows that fire are searched for copies.
            lambda: anomalies.row_anomalies(
                self.normalized, self.t.address_ranges, self.t.watch_prefixes, ["report_id"]
            ).dropDuplicates(["report_id", "rule_no"]),
            "row_anomalies",
        )

    @cached_property
    def ticks(self) -> DataFrame:
        """Evaluation times: every scheduled scan from the first day with new contacts."""
        first_day = self.t.contact_reports.select(F.to_date(F.min("scan_time")).alias("d")).scalar()
        return self.t.scan_log.where(F.col("scan_time") >= first_day.cast("timestamp")).select(
            F.col("scan_time").alias("tick"), "session_id"
        )

    @cached_property
    def regulars(self) -> DataFrame:
        """Regular callsigns at every tick, materialized once per input state."""
        return runtime.materialize_once(
            self.spark,
            ("regulars",) + self._inputs("contact_reports", "flight_log", "scan_log"),
            lambda: history.regular_callsigns(self.flights, self.ticks.select("tick").distinct(), self.thresholds),
            "regulars",
        )

    @cached_property
    def alerts(self) -> DataFrame:
        """History-rule rows at qualifying ticks, materialized once per input state."""
        return runtime.materialize_once(
            self.spark,
            ("alerts",) + self._inputs("contact_reports", "flight_log", "scan_log", "state_snapshots"),
            lambda: history.baseline_alerts(
                self.flights, self.ticks, heard_scans(self.t.contact_reports, self.t.state_snapshots, self.station), self.thresholds, self.regulars
            ),
            "alerts",
        )

    @cached_property
    def anomalies(self) -> DataFrame:
        """The stored anomaly log followed by every new row and history anomaly."""
        return anomalies.anomaly_append(self.t.anomaly_log, self.row_anomalies, self.alerts, ["report_id"])

    # Calendars -------------------------------------------------------------

    @cached_property
    def flight_dates(self) -> DataFrame:
        """Every date from the first stored flight to the last contact."""
        return history.date_spine((self.t.flight_log, "first_seen"), (self.t.contact_reports, "scan_time"))

    @cached_property
    def report_dates(self) -> DataFrame:
        """Every date with flights, contacts or stored anomalies in reach."""
        return history.date_spine(
            (self.t.flight_log, "first_seen"), (self.t.contact_reports, "scan_time"), (self.t.anomaly_log, "detected_at")
        )

    @cached_property
    def baseline(self) -> DataFrame:
        return history.rolling_baseline(self.flights, self.flight_dates, self.thresholds.baseline_days)

    def summary(self) -> DataFrame:
        return analytics.daily_summary(self.flights, self.anomalies, self.report_dates)
