"""The distributed rank equals a sorted enumeration."""

from pyspark.sql import functions as F

from skytrack.functions.ranking import global_rank


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id"))
    ranked = global_rank(df, [F.col("k").desc()]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))
    assert all(r["k"] == 5000 - r["rank"] for r in ranked)
