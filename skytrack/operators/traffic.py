"""What all contacts and flights together tell: tracks, a register of aircraft, a timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrack.functions.geo import great_circle_nm, haversine_nm
from skytrack.operators.classify import with_address_class
from skytrack.settings import STATION, STATION_ADDRESS, THRESHOLDS, Station

DAY_MINUTES = 24 * 60


def flight_tracks(flights: DataFrame, contacts: DataFrame, station: Station = STATION) -> DataFrame:
    """Per flight with positions: its track, the distance along it and the point closest to the station.

    A scan gives a flight one point, from the last of its contacts with a
    position; ``contacts`` are those that ``flights`` were merged from.
    """
    latest = F.max_by(F.struct("lat", "lon", "altitude_ft"), F.struct("origin_id", "position")).alias("at")
    points = contacts.where("lat is not null and lon is not null").groupBy("icao_hex", "scan_time").agg(latest)
    starts = flights.select("icao_hex", F.col("first_seen").alias("seen_at"), F.lit(0).alias("kind"), "first_seen", F.lit(None).cast(points.schema["at"].dataType).alias("at"))
    heard = points.select("icao_hex", F.col("scan_time").alias("seen_at"), F.lit(1).alias("kind"), F.lit(None).cast("timestamp").alias("first_seen"), "at")
    by_time = Window.partitionBy("icao_hex").orderBy("seen_at", "kind")
    placed = starts.unionByName(heard).withColumn("first_seen", F.last("first_seen", ignorenulls=True).over(by_time)).where("kind = 1")
    # A flight's points follow each other among those of its address, so the order they are in serves here as well.
    before = F.when(F.lag("first_seen").over(by_time).eqNullSafe(F.col("first_seen")), F.lag("at").over(by_time))
    steps = placed.select("icao_hex", "first_seen", "seen_at", "at.*", before.alias("_before")).select(
        "*",
        great_circle_nm(F.col("_before.lat"), F.col("_before.lon"), F.col("lat"), F.col("lon")).alias("_step"),
        haversine_nm(F.col("lat"), F.col("lon"), station).alias("_away"),
    )
    return steps.groupBy("icao_hex", "first_seen").agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum("_step"), F.lit(0.0)).alias("path_nm"),
        F.min("_away").alias("closest_nm"),
        F.min_by("seen_at", F.struct("_away", "seen_at")).alias("closest_at"),
        F.sort_array(F.collect_list(F.struct("seen_at", "lat", "lon", "altitude_ft"))).alias("track"),
    )


def aircraft_register(flights: DataFrame, anomalies: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per address with a flight or an anomaly; alerts about the whole station belong to none."""
    listed = lambda name: F.sort_array(F.collect_set(F.when(F.col(name) != "", F.col(name))))
    flown = flights.groupBy(F.upper("icao_hex").alias("icao_hex")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct(F.to_date("first_seen")).alias("days"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        listed("callsign").alias("callsigns"),
    )
    raised = anomalies.where(F.upper("icao_hex") != STATION_ADDRESS).groupBy(F.upper("icao_hex").alias("icao_hex")).agg(
        F.count(F.lit(1)).alias("anomalies"), listed("anomaly_type").alias("anomaly_types")
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    some = lambda name: F.coalesce(name, F.array().cast("array<string>")).alias(name)
    return with_address_class(flown.join(raised, "icao_hex", "full"), ranges).select(
        "icao_hex", "aircraft_class", "country", zero("flights"), zero("days"), "first_seen", "last_seen",
        some("callsigns"), zero("anomalies"), some("anomaly_types"),
    )


def flight_timetable(flights: DataFrame, gap_minutes: int = THRESHOLDS.regular_band_minutes, min_days: int = THRESHOLDS.regular_min_days) -> DataFrame:
    """Per callsign, the times of day at which it starts on enough dates.

    Start minutes lie on a circle of a day; those at most the gap apart share a
    slot, which may cross midnight. Flights are counted by minute and date
    first, so ordering a callsign takes no more than a day's minutes.
    """
    minute = F.hour("first_seen") * 60 + F.minute("first_seen")
    starts = flights.where("callsign != ''").groupBy("callsign", minute.alias("minute"), F.to_date("first_seen").alias("date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    minutes = starts.groupBy("callsign", "minute").agg(F.sum("n").alias("n"))
    order, whole = Window.partitionBy("callsign").orderBy("minute"), Window.partitionBy("callsign")
    previous = F.coalesce(F.lag("minute").over(order), F.max("minute").over(whole) - DAY_MINUTES)
    opened = minutes.withColumn("_opens", (F.col("minute") - previous > gap_minutes).cast("int"))
    opened = opened.withColumns({"_slot": F.sum("_opens").over(order), "_slots": F.sum("_opens").over(whole)})
    # Minutes before the first opening continue the last slot across midnight.
    wraps = (F.col("_slot") == 0) & (F.col("_slots") > 0)
    placed = opened.select(
        "callsign", "minute", "n", F.when(wraps, F.col("_slots")).otherwise(F.col("_slot")).alias("slot"),
        (F.col("minute") + F.when(wraps, DAY_MINUTES).otherwise(0)).alias("place"),
    )
    within = Window.partitionBy("callsign", "slot")
    reached = F.sum("n").over(within.orderBy("place"))
    placed = placed.withColumn("_middle", F.when(2 * reached >= F.sum("n").over(within), F.col("place")))
    around = lambda c: (c % DAY_MINUTES).cast("int")
    return (
        starts.drop("n").join(placed, ["callsign", "minute"])
        .groupBy("callsign", "slot")
        .agg(
            around(F.min("place")).alias("from_minute"), around(F.max("place")).alias("to_minute"),
            around(F.min("_middle")).alias("usual_minute"), F.count_distinct("date").alias("days"), F.max("date").alias("last_flown"),
        )
        .where(F.col("days") >= min_days)
        .join(placed.groupBy("callsign", "slot").agg(F.sum("n").alias("flights")), ["callsign", "slot"])
        .select("callsign", "from_minute", "to_minute", "usual_minute", "flights", "days", "last_flown")
    )
