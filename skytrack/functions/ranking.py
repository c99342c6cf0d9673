"""A dense 1..n rank over a whole DataFrame without one-task windows.

An unpartitioned ``row_number()`` window pulls every row into one task. Here
the rows are range-partitioned by a global sort instead; each row's position
inside its sorted partition comes from ``monotonically_increasing_id`` (whose
low 33 bits count rows within the partition), and each partition's offset is
the running total of the partition sizes before it: one small row per
partition, broadcast back. The sorted rows, with their partition and
position, are written once under the shared checkpoint folder, so both the
sizes and the rows are read from the same files however the adaptive
planner would otherwise partition two reads of one shuffle. The order must
be total (unique keys).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrack.runtime import materialize

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """``df`` sorted by ``order`` with a column ``name`` of type ``kind`` running from 1."""
    sorted_ = materialize(
        df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")),
        "ranked",
    )
    sizes = sorted_.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a window over it is bounded by the partition count.
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset")
    )
    ranked = sorted_.join(F.broadcast(offsets), "_part")
    rank = (F.col("_offset") + F.col("_mono").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast(kind)
    return ranked.select(rank.alias(name), *[F.col(c) for c in df.columns])
