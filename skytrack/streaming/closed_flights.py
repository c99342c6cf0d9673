"""Finished flights as a plain Structured Streaming aggregation.

Contacts are de-duplicated within the watermark, grouped per address into
``session_window``s with the two-hour gap, and emitted in append mode once
the watermark passes a session's end: each finished flight is written
exactly once to a Parquet sink and never updated. A gap of exactly two hours
stays in one session, as for batch flights.

Rows arriving later than the watermark allows are dropped by the stream;
they stay in the landed contact log, and the incremental flight store
(:mod:`skytrack.streaming.scan_stream`) is the path that repairs flights
with late rows and shows flights while they are still open.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack import schemas
from skytrack.operators.flights import FIELDS
from skytrack.settings import SESSION_GAP_SECONDS
from skytrack.sources.contacts import normalize
from skytrack.sources.store import store_root, subdir

CLOSED_FLIGHT_COLUMNS = ("icao_hex", "first_seen", "last_seen", "scan_time", "session_id", "contacts") + FIELDS


def closed_flights(contacts: DataFrame, watermark: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """A streaming aggregation of normalized contacts into finished flights."""
    order = F.struct("scan_time", "report_id")
    latest = [F.max_by(f, F.when(F.col(f).isNotNull(), order)).alias(f) for f in FIELDS]
    return (
        contacts.withWatermark("scan_time", watermark)
        .dropDuplicatesWithinWatermark(["report_id"])
        .groupBy("icao_hex", F.session_window("scan_time", f"{gap_seconds} seconds").alias("window"))
        .agg(
            F.min("scan_time").alias("first_seen"),
            F.max("scan_time").alias("last_seen"),
            F.min_by("session_id", order).alias("session_id"),
            F.count(F.lit(1)).alias("contacts"),
            *latest,
        )
        .withColumn("scan_time", F.col("first_seen"))
        .select(*CLOSED_FLIGHT_COLUMNS)
    )


def stream_closed_flights(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    source: str | None = None,
    watermark: str = "30 minutes",
) -> DataFrame:
    """Run the finished-flight stream over everything landed so far; returns the sink.

    Flights still open when the stream stops (their end plus the gap is not
    yet behind the watermark) are not in the sink.
    """
    root = store_root(spark, "closed_flights", root)
    source = source or os.path.join(data_dir, "contact_reports.parquet")
    reader = spark.readStream.schema(schemas.CONTACT_REPORTS)
    if source.endswith(".parquet") and not os.path.isdir(source):
        folder, name = os.path.split(source)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(source)
    sink = subdir(root, "flights")
    query = (
        closed_flights(normalize(stream), watermark)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", subdir(root, "checkpoint"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(closed_flights_schema(spark)).parquet(sink)


def closed_flights_schema(spark: SparkSession):
    """Schema of the finished-flight sink."""
    empty = spark.createDataFrame([], schemas.CONTACT_REPORTS)
    return closed_flights(normalize(empty), "0 seconds").schema
