"""The secondary feed: landed state-vector snapshots, decoded, geofenced, normalized.

A snapshot payload is JSON ``{"time": ..., "states": [[...], ...]}`` whose
state vectors are positional arrays of mixed JSON types. Payloads are parsed
once into Spark's VARIANT type, so every element keeps its JSON type: a
number is read as a number and a string where a number belongs gives null.
Decoding is narrow (no shuffle beyond dropping re-landed copies), and the
geofence is written as literal range predicates first, then the exact
great-circle test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.functions import geo, numbers, text
from skytrack.settings import FEET_PER_METRE, KNOTS_PER_MS, STATION, Station

# Elements of a state vector, by position: name, JSON kind and Spark type.
VECTOR_FIELDS = (
    ("address", 0, "string"),
    ("callsign", 1, "string"),
    ("lon", 5, "number"),
    ("lat", 6, "number"),
    ("baro_altitude_m", 7, "number"),
    ("on_ground", 8, "boolean"),
    ("velocity_ms", 9, "number"),
    ("track_deg", 10, "number"),
)
MIN_VECTOR_LENGTH = 11
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _element(vec: Column, index: int, kind: str) -> Column:
    el = F.get(vec, index)
    kind_of = F.schema_of_variant(el)
    if kind == "string":
        return F.when(kind_of == "STRING", F.try_variant_get(el, "$", "string"))
    if kind == "boolean":
        return F.when(kind_of == "BOOLEAN", F.try_variant_get(el, "$", "boolean"))
    return F.when(kind_of.rlike(_NUMBER_TYPES), F.try_variant_get(el, "$", "double"))


def _parsed(snapshots: DataFrame) -> DataFrame:
    """Each snapshot once, its payload parsed.

    Payloads are few but large and costly to parse, so the copies are
    removed after an explicit repartition on the snapshot id into the
    configured number of shuffle partitions: the adaptive planner keeps that
    count instead of coalescing the small shuffle into one task, and the
    parse runs in parallel. The de-duplication then needs no further shuffle.
    """
    parts = int(snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return snapshots.repartition(parts, "snapshot_id").dropDuplicates(["snapshot_id"]).select(
        "snapshot_id",
        "session_id",
        "scan_time",
        F.try_parse_json("payload").alias("_json"),
    ).select(
        "snapshot_id",
        "session_id",
        "scan_time",
        F.col("_json").isNull().alias("_unparseable"),
        F.try_variant_get("_json", "$.states", "array<array<variant>>").alias("_states"),
    )


def state_vector_scan(snapshots: DataFrame) -> DataFrame:
    """One typed row per state vector of every parseable snapshot.

    Re-landed copies (same ``snapshot_id``) count once. Payloads that are not
    JSON, have no ``states`` list, or vectors shorter than eleven elements
    give no rows; see :func:`feed_quarantine` for those.
    """
    vectors = _parsed(snapshots).select(
        "snapshot_id", "session_id", "scan_time", F.posexplode("_states").alias("position", "_vec")
    )
    return vectors.where(F.size("_vec") >= MIN_VECTOR_LENGTH).select(
        "snapshot_id",
        F.col("position").cast("int").alias("position"),
        "session_id",
        "scan_time",
        *[_element(F.col("_vec"), i, kind).alias(name) for name, i, kind in VECTOR_FIELDS],
    )


def feed_quarantine(snapshots: DataFrame) -> DataFrame:
    """Snapshots and vectors the decoder could not use, with the reason.

    ``unparseable`` payloads carry a null position; ``short_vector`` rows name
    the vector's position. Snapshots whose ``states`` is null or missing are
    valid and empty, so they are not listed.
    """
    parsed = _parsed(snapshots)
    bad_payloads = parsed.where("_unparseable").select(
        "snapshot_id", F.lit(None).cast("int").alias("position"), F.lit("unparseable").alias("reason")
    )
    short = (
        parsed.select("snapshot_id", F.posexplode("_states").alias("position", "_vec"))
        .where(F.size("_vec") < MIN_VECTOR_LENGTH)
        .select("snapshot_id", F.col("position").cast("int").alias("position"), F.lit("short_vector").alias("reason"))
    )
    return bad_payloads.unionByName(short)


def airborne(vectors: DataFrame) -> Column:
    """A position is present and the on-ground flag is not true (null counts as airborne)."""
    return F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.coalesce(F.col("on_ground"), F.lit(False))


def airborne_filter(vectors: DataFrame) -> DataFrame:
    """Vectors with a position that do not report being on the ground."""
    return vectors.where(airborne(vectors))


def bounding_box_filter(vectors: DataFrame, station: Station = STATION) -> DataFrame:
    """Vectors inside the coarse four-decimal box around the station."""
    return vectors.where(geo.in_box(F.col("lat"), F.col("lon"), station))


def radius_filter(vectors: DataFrame, station: Station = STATION) -> DataFrame:
    """Vectors at most the station radius away, with ``distance_nm`` added."""
    return vectors.withColumn("distance_nm", geo.haversine_nm(F.col("lat"), F.col("lon"), station)).where(
        F.col("distance_nm") <= station.radius_nm
    )


def geofence_feed(vectors: DataFrame, station: Station = STATION) -> DataFrame:
    """Airborne vectors inside both the box and the circle of the station."""
    return radius_filter(bounding_box_filter(airborne_filter(vectors), station), station)


def normalize_contacts(vectors: DataFrame) -> DataFrame:
    """Vectors as contacts: upper-cased address, stripped callsign, feet and knots.

    Altitude rounds to whole feet and speed to a tenth of a knot, both to the
    nearest value on the exact binary product with ties to even.
    """
    return vectors.select(
        "*",
        F.upper(F.coalesce(F.col("address"), F.lit(""))).alias("icao_hex"),
        text.blank_to_null(text.strip(F.col("callsign"))).alias("_callsign"),
        numbers.py_round(F.col("baro_altitude_m") * FEET_PER_METRE, 0).cast("int").alias("altitude_ft"),
        numbers.py_round(F.col("velocity_ms") * KNOTS_PER_MS, 1).alias("speed_kts"),
        F.col("track_deg").alias("heading_deg"),
    ).drop("callsign").withColumnRenamed("_callsign", "callsign")


def feed_contacts(snapshots: DataFrame, station: Station = STATION) -> DataFrame:
    """Geofenced, normalized feed contacts with their snapshot, position and scan."""
    return normalize_contacts(geofence_feed(state_vector_scan(snapshots), station)).select(
        "snapshot_id",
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
