"""Date-partitioned Parquet stores with replace-by-partition and idempotent appends.

Plain Parquet has no transactions, so every write here is shaped to be safe
to repeat:

* a *replace* rewrites only the partitions present in its input (dynamic
  partition overwrite), after staging the new content as a written table
  under the shared checkpoint folder, so a partition is never read and
  overwritten by the same job;
* an *append* first drops rows whose key is already stored in the touched
  partitions, so retrying a batch adds nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack import runtime, schemas
from skytrack.operators import flights as fl
from skytrack.runtime import staged


def _exists(spark: SparkSession, path: str) -> bool:
    return runtime.path_exists(spark, path)


class PartitionedTable:
    """A Parquet table under ``path`` partitioned by one date column."""

    def __init__(self, spark: SparkSession, path: str, partition: str, schema=None):
        self.spark = spark
        self.path = path
        self.partition = partition
        self.schema = schema

    def exists(self) -> bool:
        return _exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            if self.schema is None:
                raise FileNotFoundError(self.path)
            return self.spark.createDataFrame([], self.schema)
        if self.schema is not None:
            return self.spark.read.schema(self.schema).parquet(self.path)
        return self.spark.read.parquet(self.path)

    def create_if_absent(self) -> None:
        """Create the table folder, empty, so that readers see an empty table."""
        if not self.exists():
            self.spark.createDataFrame([], self.schema).write.partitionBy(self.partition).parquet(self.path)

    def replace_partitions(self, rows: DataFrame, stage: bool = True, also: Iterable = ()) -> None:
        """Replace every partition present in ``rows`` with exactly ``rows``' content.

        ``also`` names partitions that are replaced even if ``rows`` has nothing
        for them; they end up empty. Repeating the call gives the same table.
        ``stage`` writes the content aside first; it is needed whenever the
        content is computed from this table itself.
        """
        runtime.configure(self.spark)
        self.schema = self.schema or rows.schema
        content = rows.transform(staged) if stage else rows
        if not self.exists() and content.isEmpty():
            return  # a table without any file could not be read back
        content.write.mode("overwrite").partitionBy(self.partition).parquet(self.path)
        if also := set(also):
            filled = {r[0] for r in content.select(self.partition).distinct().collect()}
            for value in also - filled:
                # An overwrite by partition leaves out partitions without rows, so these are written one by one.
                folder = f"{self.path}/{self.partition}={value}"
                if runtime.path_exists(self.spark, folder):
                    content.drop(self.partition).limit(0).write.mode("overwrite").parquet(folder)

    def upsert(self, rows: DataFrame, key: str) -> None:
        """Add ``rows``, replacing stored rows of equal ``key`` in their partitions."""
        rows = rows.transform(staged)
        if self.exists():
            dates = [r[0] for r in rows.select(self.partition).distinct().collect()]
            others = self.read().where(F.col(self.partition).isin(dates)).join(rows.select(key), key, "left_anti")
            rows = rows.unionByName(others)
        self.replace_partitions(rows)

    def append_new(self, rows: DataFrame, key: str, stage: bool = True) -> None:
        """Append rows whose ``key`` is not yet stored in their partitions.

        ``stage`` writes the input aside first, so that it is computed once
        for the partition lookup and the append; an input that is already a
        written table can skip it. The stored keys are read from the batch's
        partitions only, and the files listed for that read are fixed before
        the append adds new ones.
        """
        self.schema = self.schema or rows.schema
        pending = rows.transform(staged) if stage else rows
        # The batch's partitions: one value per date, so the list stays small.
        dates = [r[0] for r in pending.select(self.partition).distinct().collect()]
        if not dates:
            return  # a table without any file could not be read back
        if self.exists():
            stored = self.read().where(F.col(self.partition).isin(dates)).select(self.partition, key)
            pending = pending.join(stored, [self.partition, key], "left_anti")
        pending.write.mode("append").partitionBy(self.partition).parquet(self.path)


class FlightStore:
    """Flights with their merge keys, partitioned by UTC start date.

    A merge touches only the flights a batch of contacts can reach and
    rewrites only the start-date partitions those flights live in; replaying
    a batch gives the same table.
    """

    PARTITION = "start_date"

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int):
        self.table = PartitionedTable(spark, path, self.PARTITION, schemas.FLIGHT_STATE)
        self.gap_seconds = gap_seconds

    def initialize(self, stored_flights: DataFrame) -> None:
        state = fl.initial_state(stored_flights).withColumn(self.PARTITION, F.to_date("first_seen"))
        self.table.replace_partitions(state)

    def state(self) -> DataFrame:
        return self.table.read().select(*fl.STATE_COLUMNS)

    def merge(self, contacts: DataFrame) -> DataFrame:
        """Merge normalized contacts; returns the flights that began in this batch's scans.

        Merging a batch again returns the same flights again.
        """
        replaced, merged = self.plan_merge(contacts)
        self.apply_merge(replaced, merged)
        return merged.where("not pinned").join(contacts.select("session_id").distinct(), "session_id", "left_semi")

    def plan_merge(self, contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The stored flights that ``contacts`` reach, and the flights to put in their place.

        Only flights whose span comes within the gap of the batch's time span,
        and flights from history that ended later, are read: the bounds are pushed into the Parquet scan, where row-group
        statistics skip flights that ended long before (whatever their start
        partition).
        """
        span = contacts.agg(F.min("scan_time"), F.max("scan_time")).first()
        if span[0] is None:
            nothing = self.state().limit(0)
            return nothing, nothing
        gap = timedelta(seconds=self.gap_seconds)
        near = self.table.read().where(
            (F.col("last_seen") >= F.lit(span[0] - gap)) & (F.col("pinned") | (F.col("first_seen") <= F.lit(span[1] + gap)))
        )
        replaced, merged = fl.merge_into_state(near.select(*fl.STATE_COLUMNS), contacts, self.gap_seconds)
        return replaced.transform(staged), merged.transform(staged)

    def apply_merge(self, replaced: DataFrame, merged: DataFrame) -> None:
        """Rewrite the start dates of the flights replaced or produced, named explicitly for partition pruning."""
        touched = [
            r[0]
            for r in replaced.select(F.to_date("first_seen").alias("d"))
            .unionByName(merged.select(F.to_date("first_seen").alias("d")))
            .distinct()
            .collect()
        ]
        if not touched:
            return
        kept = (
            self.table.read()
            .where(F.col(self.PARTITION).isin(touched))
            .join(replaced.select("icao_hex", "first_seen"), ["icao_hex", "first_seen"], "left_anti")
        )
        content = kept.select(*fl.STATE_COLUMNS, self.PARTITION).unionByName(
            merged.withColumn(self.PARTITION, F.to_date("first_seen"))
        )
        self.table.replace_partitions(content, also=touched)

    def flights_started_between(self, first: date, last: date) -> DataFrame:
        """Flights whose start date lies in ``[first, last]``, read by partition."""
        return self.flights().where(F.col(self.PARTITION).between(F.lit(first), F.lit(last)))

    def flights(self) -> DataFrame:
        """The stored flights as a flights table; ``is_new`` marks flights not pinned from history."""
        return self.table.read().select(*fl.FLIGHT_COLUMNS, (~F.col("pinned")).alias("is_new"), self.PARTITION)


def init_store(spark: SparkSession, root: str) -> dict[str, PartitionedTable]:
    """Create the flight, anomaly and daily-summary tables under ``root`` if absent.

    An empty store then reads as three empty tables with their declared
    schemas, and existing tables are left as they are.
    """
    declared = {
        "flights": (FlightStore.PARTITION, schemas.FLIGHT_STATE),
        "anomalies": ("detected_date", schemas.ANOMALY_STORE),
        "daily_summaries": ("date", schemas.DAILY_SUMMARY),
    }
    tables = {}
    for name, (partition, schema) in declared.items():
        table = PartitionedTable(spark, subdir(root, name), partition, schema)
        table.create_if_absent()
        tables[name] = table
    return tables


def store_root(spark: SparkSession, job: str, root: str | None = None) -> str:
    """``root`` if given, else a fresh folder for this run under the shared checkpoint folder."""
    return root or runtime.run_folder(spark, job)


def subdir(root: str, name: str) -> str:
    return os.path.join(root, name)
