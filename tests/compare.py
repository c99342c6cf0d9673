"""Helpers that compare Spark results with DuckDB results row for row."""

import glob
import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    return v


def rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same(spark_df, con, sql):
    got = rows(spark_df.collect())
    want = rows(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
