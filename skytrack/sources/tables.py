"""Readers for the landed and stored tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skytrack import runtime, schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Parquet column selection and filters written downstream are pushed into
    this scan by the optimizer.
    """
    runtime.configure(spark)
    path = os.path.join(data_dir, f"{name}.parquet")
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


class Tables:
    """Lazy access to the tables of one folder, read once per job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = runtime.configure(spark)
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def signature(self, *names: str) -> tuple:
        """Files, sizes and modification times of the named tables (all by default)."""
        names = names or tuple(sorted(schemas.TABLES))
        return runtime.files_signature(self.spark, [os.path.join(self.data_dir, f"{n}.parquet") for n in names])

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
