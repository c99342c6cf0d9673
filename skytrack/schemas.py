"""Explicit schemas of every landed and stored table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, nullable) for name, kind, nullable in fields])


CONTACT_REPORTS = _schema(
    ("report_id", LongType(), False),
    ("session_id", StringType(), False),
    ("scan_time", TimestampType(), False),
    ("received_at", TimestampType(), False),
    ("icao_hex", StringType(), False),
    ("callsign", StringType(), True),
    ("altitude_ft", IntegerType(), True),
    ("speed_kts", DoubleType(), True),
    ("heading_deg", DoubleType(), True),
    ("lat", DoubleType(), True),
    ("lon", DoubleType(), True),
)

STATE_SNAPSHOTS = _schema(
    ("snapshot_id", LongType(), False),
    ("session_id", StringType(), False),
    ("scan_time", TimestampType(), False),
    ("received_at", TimestampType(), False),
    ("payload", StringType(), False),
)

SCAN_LOG = _schema(
    ("session_id", StringType(), False),
    ("started_at", TimestampType(), False),
    ("scan_time", TimestampType(), False),
    ("duration_s", IntegerType(), False),
    ("receiver_status", StringType(), False),
)

FLIGHT_LOG = _schema(
    ("flight_id", LongType(), False),
    ("icao_hex", StringType(), False),
    ("callsign", StringType(), True),
    ("altitude_ft", IntegerType(), True),
    ("speed_kts", DoubleType(), True),
    ("heading_deg", DoubleType(), True),
    ("lat", DoubleType(), True),
    ("lon", DoubleType(), True),
    ("scan_time", TimestampType(), False),
    ("first_seen", TimestampType(), False),
    ("last_seen", TimestampType(), False),
    ("session_id", StringType(), False),
)

ANOMALY_LOG = _schema(
    ("anomaly_id", LongType(), False),
    ("icao_hex", StringType(), False),
    ("callsign", StringType(), True),
    ("anomaly_type", StringType(), False),
    ("description", StringType(), True),
    ("detected_at", TimestampType(), False),
    ("altitude_ft", IntegerType(), True),
    ("scan_time", TimestampType(), True),
)

DAILY_REPORTS = _schema(
    ("file_name", StringType(), False),
    ("text", StringType(), False),
)

NOTABLE_EVENTS = _schema(
    ("entry_id", IntegerType(), False),
    ("date", StringType(), True),
    ("time_local", StringType(), True),
    ("callsign", StringType(), True),
    ("icao_hex", StringType(), True),
    ("altitude_ft", IntegerType(), True),
    ("speed_kts", DoubleType(), True),
    ("heading_deg", DoubleType(), True),
    ("event", StringType(), True),
    ("notes", StringType(), True),
)

ADDRESS_RANGES = _schema(
    ("range_id", IntegerType(), False),
    ("priority", IntegerType(), False),
    ("aircraft_class", StringType(), False),
    ("country", StringType(), False),
    ("low_hex", StringType(), False),
    ("high_hex", StringType(), False),
)

WATCH_PREFIXES = _schema(("prefix", StringType(), False))

ANOMALY_GLOSSARY = _schema(
    ("anomaly_type", StringType(), False),
    ("definition", StringType(), False),
)

# Output of the anomaly rules and the layout of the anomaly store.
ANOMALY = _schema(
    ("icao_hex", StringType(), False),
    ("callsign", StringType(), True),
    ("anomaly_type", StringType(), False),
    ("description", StringType(), True),
    ("detected_at", TimestampType(), False),
    ("altitude_ft", IntegerType(), True),
    ("scan_time", TimestampType(), True),
)

# The anomaly store: the log's columns, where a row came from, its key and date partition.
ANOMALY_STORE = _schema(
    ("origin", StringType(), False),
    ("icao_hex", StringType(), False),
    ("callsign", StringType(), True),
    ("anomaly_type", StringType(), False),
    ("description", StringType(), True),
    ("detected_at", TimestampType(), False),
    ("altitude_ft", IntegerType(), True),
    ("scan_time", TimestampType(), True),
    ("anomaly_key", StringType(), False),
    ("detected_date", DateType(), False),
)

_VALUE_KEY = StructType(
    [StructField("rank", IntegerType(), False), StructField("time", TimestampType(), True), StructField("report", LongType(), True)]
)

# The flight store: a flight with the merge keys that let it absorb more contacts.
FLIGHT_STATE = _schema(
    ("icao_hex", StringType(), False),
    ("first_seen", TimestampType(), False),
    ("last_seen", TimestampType(), False),
    ("scan_time", TimestampType(), False),
    ("session_id", StringType(), True),
    ("callsign", StringType(), True),
    ("altitude_ft", IntegerType(), True),
    ("speed_kts", DoubleType(), True),
    ("heading_deg", DoubleType(), True),
    ("lat", DoubleType(), True),
    ("lon", DoubleType(), True),
    ("session_key", _VALUE_KEY, True),
    ("pinned", BooleanType(), True),
    ("callsign_key", _VALUE_KEY, True),
    ("altitude_ft_key", _VALUE_KEY, True),
    ("speed_kts_key", _VALUE_KEY, True),
    ("heading_deg_key", _VALUE_KEY, True),
    ("lat_key", _VALUE_KEY, True),
    ("lon_key", _VALUE_KEY, True),
    ("start_date", DateType(), False),
)

DAILY_SUMMARY = _schema(
    ("date", DateType(), False),
    ("total_aircraft", LongType(), True),
    ("unique_aircraft", LongType(), True),
    ("busiest_hour", IntegerType(), True),
    ("anomaly_count", LongType(), True),
    ("report_text", StringType(), True),
)

TABLES = {
    "contact_reports": CONTACT_REPORTS,
    "state_snapshots": STATE_SNAPSHOTS,
    "scan_log": SCAN_LOG,
    "flight_log": FLIGHT_LOG,
    "anomaly_log": ANOMALY_LOG,
    "daily_reports": DAILY_REPORTS,
    "notable_events": NOTABLE_EVENTS,
    "address_ranges": ADDRESS_RANGES,
    "watch_prefixes": WATCH_PREFIXES,
    "anomaly_glossary": ANOMALY_GLOSSARY,
}
