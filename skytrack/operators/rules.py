"""The seven row rules, applied to contacts in one narrow pass.

Each contact is annotated once (address class, watched callsign); every rule
is then a Boolean column and a description. ``detect_anomalies`` packs the
firing rules of a row into an array and inlines it, so one scan of the
contacts yields all rule rows without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.operators.classify import with_address_class
from skytrack.settings import ROW_RULES, THRESHOLDS, Thresholds

RULE_NAMES = dict(ROW_RULES)


def with_watch_flag(contacts: DataFrame, watch_prefixes: DataFrame) -> DataFrame:
    """Add ``watched``: the upper-cased callsign starts with a watched prefix.

    The list is joined once for each length that its prefixes have, on that
    many leading characters, so a contact meets at most one prefix per join.
    """
    prefixes = watch_prefixes.select(F.upper("prefix").alias("_prefix")).where("_prefix != ''").distinct()
    lengths = [r[0] for r in prefixes.select(F.char_length("_prefix")).distinct().collect()]
    flagged = contacts.withColumn("watched", F.lit(False))
    for length in sorted(lengths):
        same_length = prefixes.where(F.char_length("_prefix") == length)
        start = F.substring(F.upper("callsign"), 1, length)
        flagged = (
            flagged.join(same_length, start == F.col("_prefix"), "left")
            .withColumn("watched", F.col("watched") | F.col("_prefix").isNotNull())
            .drop("_prefix")
        )
    return flagged


def annotate(contacts: DataFrame, ranges: DataFrame, watch_prefixes: DataFrame) -> DataFrame:
    """Contacts with their address class, country and watched-callsign flag."""
    return with_watch_flag(with_address_class(contacts, ranges), watch_prefixes)


def _cs_or(default: str) -> Column:
    cs = F.col("callsign")
    return F.when(cs.isNull() | (cs == ""), F.lit(default)).otherwise(cs)


def _alt_or(default: str) -> Column:
    alt = F.col("altitude_ft")
    return F.when(alt.isNull() | (alt == 0), F.lit(default)).otherwise(alt.cast("string"))


def rule_columns(th: Thresholds = THRESHOLDS) -> list[tuple[int, str, Column, Column]]:
    """(rule_no, anomaly_type, fires, description) for rules 1 to 7, in order."""
    alt, spd, cs, addr = F.col("altitude_ft"), F.col("speed_kts"), F.col("callsign"), F.col("icao_hex")
    no_cs = cs.isNull() | (cs == "")
    return [
        (
            1,
            RULE_NAMES[1],
            alt > th.high_ft,
            F.format_string("Altitude %s ft is above the %s ft ceiling (callsign %s)", alt, F.lit(th.high_ft), _cs_or("none")),
        ),
        (
            2,
            RULE_NAMES[2],
            alt.isNotNull() & (alt != 0) & (alt < th.low_ft) & (spd > th.fast_kts),
            F.format_string("Low and fast: %s ft at %s kts", alt, spd),
        ),
        (
            3,
            RULE_NAMES[3],
            no_cs & (alt > th.anonymous_high_ft),
            F.format_string("Address %s sends no callsign at %s ft", addr, alt),
        ),
        (
            4,
            RULE_NAMES[4],
            F.col("aircraft_class") == "military",
            F.format_string("Military address %s (callsign %s)", addr, _cs_or("none")),
        ),
        (
            5,
            RULE_NAMES[5],
            F.col("aircraft_class") == "foreign",
            F.format_string(
                "Address %s is registered in %s (callsign %s, altitude %s)",
                addr,
                F.col("country"),
                _cs_or("none"),
                _alt_or("unknown"),
            ),
        ),
        (
            6,
            RULE_NAMES[6],
            F.col("aircraft_class") == "unknown",
            F.format_string("Address %s lies in no known address block", addr),
        ),
        (
            7,
            RULE_NAMES[7],
            F.col("watched"),
            F.format_string("Watched callsign %s from %s at %s ft", cs, addr, _alt_or("unknown")),
        ),
    ]


def detect_anomalies(annotated: DataFrame, keys: list[str], th: Thresholds = THRESHOLDS) -> DataFrame:
    """One row per contact and firing rule: keys, rule_no, anomaly_type and facts."""
    fired = F.array(
        *[
            F.when(
                fires,
                F.struct(F.lit(no).alias("rule_no"), F.lit(name).alias("anomaly_type"), desc.alias("description")),
            )
            for no, name, fires, desc in rule_columns(th)
        ]
    )
    return (
        annotated.select(*keys, "icao_hex", "callsign", "scan_time", "altitude_ft", F.inline(F.array_compact(fired)))
        .select(
            *keys,
            "rule_no",
            "anomaly_type",
            "icao_hex",
            "callsign",
            F.col("scan_time").alias("detected_at"),
            "altitude_ft",
            "description",
        )
    )


def single_rule(annotated: DataFrame, rule_no: int, keys: list[str], extra: list[str] = (), th: Thresholds = THRESHOLDS) -> DataFrame:
    """Rows of one rule only, with that rule's extra fact columns."""
    no, name, fires, desc = rule_columns(th)[rule_no - 1]
    return annotated.where(F.coalesce(fires, F.lit(False))).select(
        *keys,
        "icao_hex",
        "callsign",
        F.lit(name).alias("anomaly_type"),
        F.col("scan_time").alias("detected_at"),
        "altitude_ft",
        desc.alias("description"),
        *extra,
    )
