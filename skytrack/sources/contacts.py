"""Receiver contacts as landed: one row per report, normalized."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.functions import hexaddr, text


def normalize(contact_reports: DataFrame) -> DataFrame:
    """Upper-cased address and stripped callsign, without removing copies."""
    return contact_reports.select(
        "report_id",
        "session_id",
        "scan_time",
        "received_at",
        hexaddr.normalize(F.col("icao_hex")).alias("icao_hex"),
        text.strip(F.col("callsign")).alias("callsign"),
        "altitude_ft",
        "speed_kts",
        "heading_deg",
        "lat",
        "lon",
    )


def contact_scan(contact_reports: DataFrame) -> DataFrame:
    """Drop re-deliveries and normalize address and callsign.

    Re-deliveries are exact copies sharing a ``report_id``; the de-duplication
    is a two-phase aggregate whose map-side step drops copies within each
    input split before the shuffle.
    The address is upper-cased and otherwise kept; the callsign loses its
    surrounding white space, blank becomes '' and null stays null.
    """
    return normalize(contact_reports.dropDuplicates(["report_id"]))
