"""The anomaly log: stored rows plus row-rule and history-rule rows.

Every row carries its natural key (origin, then stored id, contact and rule, or
tick, rule and callsign) as one text, ``anomaly_key``. Appending the same scan's
rows again is recognised by it and skipped, and rows of equal time sort by it:
stored ones by id, then row anomalies by contact and rule, then history ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrack.operators.rules import annotate, detect_anomalies
from skytrack.settings import SESSION_GAP_SECONDS, STATION_ADDRESS

STORED, ROW, HISTORY = "stored", "row", "history"
KEY_ORDER = {STORED: "1", ROW: "2", HISTORY: "3"}
ANOMALY_COLUMNS = ("origin", "icao_hex", "callsign", "anomaly_type", "description", "detected_at", "altitude_ft", "scan_time")


def row_anomalies(contacts: DataFrame, ranges: DataFrame, watch_prefixes: DataFrame, keys: list[str]) -> DataFrame:
    """The seven row rules over normalized contacts keyed by ``keys``."""
    return detect_anomalies(annotate(contacts, ranges, watch_prefixes), keys)


def _number(column: Column) -> Column:
    """A whole number as text that sorts like the number."""
    return F.coalesce(F.lpad(column.cast("string"), 20, "0"), F.lit(""))


def _key(origin: str, *parts: Column) -> Column:
    return F.concat_ws("/", F.lit(KEY_ORDER[origin]), *parts)


def row_key(rows: DataFrame, key_parts: list[str]) -> Column:
    """The key of row-rule output: the contact's own key columns, then the rule."""
    text = {name for name, kind in rows.dtypes if kind == "string"}
    parts = [F.coalesce(F.col(k), F.lit("")) if k in text else _number(F.col(k)) for k in key_parts]
    return _key(ROW, *parts, _number(F.col("rule_no")))


def rows_as_log(rows: DataFrame, key_parts: list[str]) -> DataFrame:
    """Row-rule output in the layout of the anomaly log."""
    return rows.select(
        F.lit(ROW).alias("origin"),
        F.upper("icao_hex").alias("icao_hex"),
        "callsign",
        "anomaly_type",
        "description",
        "detected_at",
        "altitude_ft",
        F.col("detected_at").alias("scan_time"),
        row_key(rows, key_parts).alias("anomaly_key"),
    )


def alerts_as_log(alerts: DataFrame) -> DataFrame:
    """History-rule output in the layout of the anomaly log; detected at the tick."""
    return alerts.select(
        F.lit(HISTORY).alias("origin"),
        "icao_hex",
        "callsign",
        "anomaly_type",
        "description",
        F.col("tick").alias("detected_at"),
        F.lit(None).cast("int").alias("altitude_ft"),
        F.col("tick").alias("scan_time"),
        _key(HISTORY, _number(F.unix_micros("tick")), _number(F.col("rule_no")), F.coalesce("callsign", F.lit(""))).alias("anomaly_key"),
    )


def stored_as_log(stored: DataFrame) -> DataFrame:
    return stored.select(
        F.lit(STORED).alias("origin"),
        "icao_hex",
        "callsign",
        "anomaly_type",
        "description",
        "detected_at",
        "altitude_ft",
        "scan_time",
        _key(STORED, _number(F.col("anomaly_id"))).alias("anomaly_key"),
    )


def anomaly_append(stored: DataFrame, rows: DataFrame, alerts: DataFrame, row_keys: list[str]) -> DataFrame:
    """Every stored anomaly unchanged, then every new row and history anomaly.

    Repeats of a condition across scans stay separate rows; only the same
    row produced twice (same key) would collapse, which a union of distinct
    producers never does.
    """
    return stored_as_log(stored).unionByName(rows_as_log(rows, row_keys)).unionByName(alerts_as_log(alerts))


def anomaly_episodes(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Repeats of a condition folded into episodes: rows at most the gap apart belong together.

    Rows are alike if address and type are; alerts about the whole station also
    need the same callsign. Rows of one time are added up first, so a condition
    that fires many times a scan brings one row a scan to the ordering.
    """
    address = F.upper("icao_hex")
    of_station = F.when(address == STATION_ADDRESS, F.col("callsign"))
    times = log.groupBy(address.alias("icao_hex"), "anomaly_type", of_station.alias("_station"), "detected_at").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("callsign").alias("callsign")
    )
    alike = ["icao_hex", "anomaly_type", "_station"]
    order = Window.partitionBy(*alike).orderBy("detected_at")
    since = F.unix_micros("detected_at") - F.unix_micros(F.lag("detected_at").over(order))
    numbered = times.withColumn("_opens", F.coalesce(since > gap_seconds * 1_000_000, F.lit(True)).cast("long"))
    return (
        numbered.withColumn("_episode", F.sum("_opens").over(order))
        .groupBy(*alike, "_episode")
        .agg(
            F.max_by("callsign", F.when(F.col("callsign").isNotNull(), F.col("detected_at"))).alias("callsign"),
            F.min("detected_at").alias("started_at"),
            F.max("detected_at").alias("ended_at"),
            F.sum("alerts").alias("alerts"),
        )
        .select("icao_hex", "anomaly_type", "callsign", "started_at", "ended_at", "alerts")
    )
