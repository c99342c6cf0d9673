"""One clean contact stream from the receiver and the secondary feed.

Per scan the receiver's contacts are used when it delivered any; otherwise
the feed's geofenced contacts stand in. The choice is an anti join on the
scan id against the (small) set of scans the receiver covered, so the two
sources are never mixed within a scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.sources.contacts import contact_scan
from skytrack.sources.feed import feed_contacts
from skytrack.settings import STATION, Station

INGEST_COLUMNS = (
    "source",
    "origin_id",
    "position",
    "session_id",
    "scan_time",
    "icao_hex",
    "callsign",
    "altitude_ft",
    "speed_kts",
    "heading_deg",
    "lat",
    "lon",
)
RECEIVER = "receiver"
FEED = "feed"
NO_SOURCE = "none"


def receiver_rows(contact_reports: DataFrame) -> DataFrame:
    return contact_scan(contact_reports).select(
        F.lit(RECEIVER).alias("source"),
        F.col("report_id").alias("origin_id"),
        F.lit(0).alias("position"),
        *INGEST_COLUMNS[3:],
    )


def feed_rows(state_snapshots: DataFrame, station: Station = STATION) -> DataFrame:
    return feed_contacts(state_snapshots, station).select(
        F.lit(FEED).alias("source"),
        F.col("snapshot_id").alias("origin_id"),
        "position",
        *INGEST_COLUMNS[3:],
    )


def ingest_contacts(contact_reports: DataFrame, state_snapshots: DataFrame, station: Station = STATION) -> DataFrame:
    """Clean contacts of every scan from exactly one source.

    ``source`` is ``receiver`` or ``feed``; ``origin_id`` is the report or
    snapshot id and ``position`` the vector's index (0 for receiver rows).
    Snapshots of scans that the receiver covered are left out before their
    payloads are decoded.
    """
    receiver = receiver_rows(contact_reports)
    covered = contact_reports.select("session_id").distinct()
    feed = feed_rows(state_snapshots.join(F.broadcast(covered), "session_id", "left_anti"), station)
    return receiver.unionByName(feed.select(*INGEST_COLUMNS))


def heard_scans(contact_reports: DataFrame, state_snapshots: DataFrame, station: Station = STATION) -> DataFrame:
    """The ``session_id`` of every scan that ``ingest_contacts`` has contacts of.

    Copies of a report belong to the same scan, so they need not be removed first.
    """
    covered = contact_reports.select("session_id").distinct()
    others = state_snapshots.join(F.broadcast(covered), "session_id", "left_anti")
    return covered.unionByName(feed_rows(others, station).select("session_id").distinct())


def ordered_contacts(ingested: DataFrame) -> DataFrame:
    """Ingested contacts with a ``report_id`` that orders contacts within a scan: by origin, then position."""
    order_id = F.when(F.col("source") == RECEIVER, F.col("origin_id")).otherwise(F.col("origin_id") * 100_000 + F.col("position"))
    return ingested.withColumn("report_id", order_id)


def source_fallback(scan_log: DataFrame, contact_reports: DataFrame, state_snapshots: DataFrame, station: Station = STATION) -> DataFrame:
    """Per scheduled scan: contacts each source offers and the one used."""
    receiver = (
        contact_reports.groupBy("session_id").agg(F.count_distinct("report_id").alias("receiver_contacts"))
    )
    feed = feed_rows(state_snapshots, station).groupBy("session_id").agg(F.count(F.lit(1)).alias("feed_contacts"))
    rc, fc = F.coalesce("receiver_contacts", F.lit(0)), F.coalesce("feed_contacts", F.lit(0))
    source = F.when(rc > 0, F.lit(RECEIVER)).when(fc > 0, F.lit(FEED)).otherwise(F.lit(NO_SOURCE))
    return (
        scan_log.select("session_id", "scan_time")
        .join(receiver, "session_id", "left")
        .join(feed, "session_id", "left")
        .select(
            "session_id",
            "scan_time",
            rc.cast("long").alias("receiver_contacts"),
            fc.cast("long").alias("feed_contacts"),
            source.alias("source_used"),
            F.when(rc > 0, rc).when(fc > 0, fc).otherwise(F.lit(0)).cast("long").alias("used_contacts"),
        )
    )
