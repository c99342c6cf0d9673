"""What the receiver hears, by direction and by distance."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrack.functions.geo import haversine_nm
from skytrack.settings import STATION, Station

SECTOR = 10  # degrees
RING = 10  # nautical miles


def bearing_deg(lat: Column, lon: Column, station: Station = STATION) -> Column:
    """Initial great-circle bearing from the station, clockwise from north, in [0, 360)."""
    home, phi, across = math.radians(station.lat), F.radians(lat), F.radians(lon - F.lit(station.lon))
    east = F.sin(across) * F.cos(phi)
    north = F.lit(math.cos(home)) * F.sin(phi) - F.lit(math.sin(home)) * F.cos(phi) * F.cos(across)
    return (F.degrees(F.atan2(east, north)) + 360) % 360


def group_medians(counted: DataFrame, group: str, value: str, width: float) -> DataFrame:
    """(group, median) from distinct values and their counts ``n``, exact for groups of any size.

    Running totals over buckets of ``width`` find the one or two buckets that
    hold the middle; only their values are then put in order.
    """
    buckets = counted.groupBy(group, F.floor(F.col(value) / width).alias("bucket")).agg(F.sum("n").alias("rows"))
    by_bucket = Window.partitionBy(group).orderBy("bucket")
    placed = buckets.select(
        group, "bucket", (F.sum("rows").over(by_bucket) - F.col("rows")).alias("before"), "rows",
        F.sum("rows").over(Window.partitionBy(group)).alias("total"),
    )
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1  # the middle places, from 1
    holds = lambda place: (F.col("before") < place) & (place <= F.col("before") + F.col("rows"))
    middle = placed.where(holds(low) | holds(high)).select(group, "bucket", "before", "total")
    near = counted.withColumn("bucket", F.floor(F.col(value) / width)).join(middle, [group, "bucket"])
    within = F.sum("n").over(Window.partitionBy(group, "bucket").orderBy(value))
    reached = near.withColumn("rows", F.col("n")).withColumn("before", F.col("before") + within - F.col("n"))
    one = lambda place: F.max(F.when(holds(place), F.col(value)))
    return reached.groupBy(group).agg(((one(low) + one(high)) / 2).alias("median"))


def receiver_range(contacts: DataFrame, station: Station = STATION) -> DataFrame:
    """Per 10-degree sector with contacts: how many, of how many aircraft, and how far away.

    ``contacts`` has one row per report; those without a position are left out.
    """
    heard = contacts.where("lat is not null and lon is not null").select(
        (F.floor(bearing_deg(F.col("lat"), F.col("lon"), station) / SECTOR) * SECTOR).cast("int").alias("sector_deg"),
        haversine_nm(F.col("lat"), F.col("lon"), station).alias("distance"),
        "icao_hex",
    )
    counted = heard.groupBy("sector_deg", "distance").agg(F.count(F.lit(1)).alias("n"))
    figures = heard.groupBy("sector_deg").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_distinct("icao_hex").alias("aircraft"),
        F.max("distance").alias("max_nm"),
        F.count_if(F.col("distance") > station.radius_nm).alias("beyond_radius"),
    )
    medians = group_medians(counted, "sector_deg", "distance", 0.01)
    return figures.join(medians, "sector_deg").select(
        "sector_deg", "contacts", "aircraft", F.col("median").alias("median_nm"), "max_nm", "beyond_radius"
    )


def reception_check(receiver: DataFrame, feed: DataFrame, station: Station = STATION) -> DataFrame:
    """Per distance ring: the feed's aircraft, how many of them the receiver heard, and who only it heard.

    Both inputs are clean contacts; only scans that both delivered count. An
    aircraft counts once a scan, at its smallest distance; rows without an
    address are no aircraft.
    """
    distance = haversine_nm(F.col("lat"), F.col("lon"), station)
    both = receiver.select("session_id").distinct().join(feed.select("session_id").distinct(), "session_id", "left_semi")

    def nearest(rows: DataFrame, name: str) -> DataFrame:
        aircraft = rows.where("icao_hex != ''").join(both, "session_id", "left_semi").groupBy("session_id", "icao_hex")
        return aircraft.agg(F.min(distance).alias(name), F.lit(True).alias(f"by_{name}"))

    pairs = nearest(receiver, "receiver").join(nearest(feed, "feed"), ["session_id", "icao_hex"], "full")
    at = F.when(F.col("by_feed"), F.col("feed")).otherwise(F.col("receiver"))
    rings = int(station.radius_nm // RING)
    ring = F.least(F.floor(at / RING), F.lit(rings - 1)) * RING
    counts = pairs.where(at <= station.radius_nm).groupBy(ring.cast("int").alias("ring_nm")).agg(
        F.count_if("by_feed").alias("feed_aircraft"),
        F.count_if(F.col("by_feed") & F.col("by_receiver")).alias("heard"),
        F.count_if(F.col("by_feed").isNull()).alias("receiver_only"),
    )
    every = receiver.sparkSession.range(rings).select((F.col("id") * RING).cast("int").alias("ring_nm"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return every.join(counts, "ring_nm", "left").select(
        "ring_nm", zero("feed_aircraft").alias("feed_aircraft"), zero("heard").alias("heard"),
        F.try_divide("heard", "feed_aircraft").alias("share"), zero("receiver_only").alias("receiver_only"),
    )
