"""Address classes by inclusive hex ranges, the lowest priority number winning.

The ranges are first cut into pieces that do not overlap, each with the class
that wins there. An address then lies in one piece at most and finds it by a
join on its 16-bit block. The pieces are written as a table of their own, so
Spark knows their size and broadcasts them whenever they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrack.functions import hexaddr
from skytrack.runtime import materialize

UNKNOWN_CLASS = "unknown"
UNKNOWN_COUNTRY = "Unknown"


def range_pieces(ranges: DataFrame) -> DataFrame:
    """(_block, _first, _last, aircraft_class, country) without overlaps, cut at block borders."""
    low, high = (hexaddr.parse(F.upper(c)) for c in ("low_hex", "high_hex"))
    blocks = (
        ranges.select("range_id", "priority", "aircraft_class", "country", low.alias("low"), high.alias("high"))
        .where("low <= high")
        .withColumn("_block", F.explode(F.sequence(F.shiftright("low", 16), F.shiftright("high", 16))))
        .withColumn("low", F.greatest("low", F.shiftleft("_block", 16)))
        .withColumn("high", F.least("high", F.shiftleft("_block", 16) + 0xFFFF))
    )
    borders = blocks.select("_block", F.explode(F.array(F.col("low"), F.col("high") + 1)).alias("_first")).distinct()
    following = F.lead("_first").over(Window.partitionBy("_block").orderBy("_first"))
    pieces = borders.withColumn("_last", following - 1).where("_last is not null")
    winner = F.min_by(F.struct("aircraft_class", "country"), F.struct("priority", "range_id"))
    return (
        pieces.join(blocks, "_block")
        .where("low <= _first and _last <= high")
        .groupBy("_block", "_first", "_last")
        .agg(winner.alias("winner"))
        .select("_block", "_first", "_last", "winner.*")
    )


def with_address_class(df: DataFrame, ranges: DataFrame, address: str = "icao_hex") -> DataFrame:
    """Add ``aircraft_class`` and ``country`` for the address column."""
    pieces = materialize(range_pieces(ranges), "address-classes")
    inside = (F.shiftright("_number", 16) == F.col("_block")) & F.col("_number").between(F.col("_first"), F.col("_last"))
    return (
        df.withColumn("_number", hexaddr.parse(F.col(address)))
        .join(pieces, inside, "left")
        .withColumn("country", F.when(F.col("_block").isNull(), F.lit(UNKNOWN_COUNTRY)).otherwise(F.col("country")))
        .withColumn("aircraft_class", F.when(F.col("_block").isNull(), F.lit(UNKNOWN_CLASS)).otherwise(F.col("aircraft_class")))
        .drop("_number", "_block", "_first", "_last")
    )


def classify_address(contacts: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per distinct upper-cased address with its class and country."""
    addresses = contacts.select(hexaddr.normalize(F.col("icao_hex")).alias("icao_hex")).distinct()
    return with_address_class(addresses, ranges).select("icao_hex", "aircraft_class", "country")
