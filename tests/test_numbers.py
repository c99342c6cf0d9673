"""Python rounding and formatting rebuilt as Spark expressions, checked against Python."""

import random

from pyspark.sql import functions as F

from skytrack.functions import numbers


def test_round_matches_python(spark):
    rng = random.Random(7)
    values = [0.15, 0.25, 2.675, 1.005, -0.15, -2.5, 2.5, 0.5, 1e-7, 123456.785]
    values += [round(rng.uniform(-500, 500), rng.randint(1, 4)) + rng.choice([0, 5e-4, 5e-3, 5e-2]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select(
        "x", numbers.py_round(F.col("x"), 1).alias("r1"), numbers.py_round(F.col("x"), 3).alias("r3"),
        numbers.fixed(F.col("x"), 0).alias("f0"), numbers.fixed(F.col("x"), 3).alias("f3"),
    ).collect()
    for r in out:
        assert r.r1 == round(r.x, 1), r
        assert r.r3 == round(r.x, 3), r
        assert r.f0 == f"{r.x:.0f}", r
        assert r.f3 == f"{r.x:.3f}", r


def test_grouped_int_matches_python(spark):
    values = [0, 7, 1000, -1234, 45000, 1234567]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    assert [r[0] for r in df.select(numbers.grouped_int(F.col("x"))).collect()] == [f"{v:,}" for v in values]


def test_round_matches_python_for_small_and_large_magnitudes(spark):
    rng = random.Random(11)
    values = [-0.0005, 0.0005, 0.00015, 0.0015, 5e-7, -2.5e-5, 1.5e-10, 123456789.125, 9.87654321e14, 2.5e15, 1e300, 5e-324]
    values += [rng.choice([1, -1]) * (rng.randint(1, 9999) + 0.5) * 10.0 ** rng.randint(-9, 12) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select("x", numbers.py_round(F.col("x"), 1).alias("r1"), numbers.py_round(F.col("x"), 3).alias("r3"),
                    numbers.fixed(F.col("x"), 3).alias("f3")).collect()
    for r in out:
        assert r.r1 == round(r.x, 1), r
        assert r.r3 == round(r.x, 3), r
        if abs(r.x) < 1e15:
            assert r.f3 == f"{r.x:.3f}", r
