"""Neighbour distances against all pairs in numpy."""

import os
import random

import numpy as np
import pytest

from skytrack.operators import outliers
from skytrack.operators.outliers import unusual_flights
from skytrack.plans import reports

SCHEMA = "icao_hex string, first_seen timestamp, altitude_ft int, speed_kts double"


def plain_scores(rows, k=10):
    values = np.array([(r[2], r[3]) for r in rows], dtype=float)
    spread = values.std(axis=0)
    same = values.min(axis=0) == values.max(axis=0)
    values = np.where(same, 0.0, (values - values.mean(axis=0)) / np.where(same, 1.0, spread))
    if len(rows) <= k:
        return {r[0]: None for r in rows}
    return {r[0]: np.sort(np.hypot(*(values - v).T))[k] for r, v in zip(rows, values)}


def frame(spark, values):
    return spark.createDataFrame([(f"A{i}", None, a, s) for i, (a, s) in enumerate(values)], SCHEMA)


@pytest.mark.parametrize("k", [1, 10])
def test_clusters_outliers_and_twins(spark, k):
    draw = random.Random(3)
    values = [(int(draw.gauss(35000, 40)), round(draw.gauss(450, 1), 2)) for _ in range(400)]
    values += [(draw.randrange(1, 45000), draw.uniform(50, 600)) for _ in range(150)]
    values += [(1200, 90.0)] * 11 + [(1300, 95.0)] * 10 + [(2_000_000, 450.0), (-900, 5000.0)]
    odd = [(0, 100.0), (100, 0.0), (None, 100.0), (100, None), (100, float("nan"))]
    got = {r.icao_hex: r.score for r in unusual_flights(frame(spark, values + odd), k).collect()}
    expected = plain_scores([(f"A{i}", None, a, s) for i, (a, s) in enumerate(values)], k)
    assert got == pytest.approx(expected, abs=1e-9)
    assert got["A550"] == 0


@pytest.mark.parametrize("bits", [2, 5])
def test_neighbours_in_other_tiles(spark, monkeypatch, bits):
    monkeypatch.setattr(outliers, "TILE_BITS", bits)
    draw = random.Random(7)
    values = [(int(draw.gauss(35000, 40)), round(draw.gauss(450, 1), 1)) for _ in range(300)] + [(30000, float(s)) for s in range(100, 160)]
    values += [(draw.randrange(1, 45000), draw.uniform(50, 600)) for _ in range(60)] + [(2_000_000, 450.0)]
    got = {r.icao_hex: r.score for r in unusual_flights(frame(spark, values)).collect()}
    assert got == pytest.approx(plain_scores([(f"A{i}", None, a, s) for i, (a, s) in enumerate(values)]), abs=1e-9)


def test_points_are_not_multiplied_for_a_broadcast(spark, tmp_path):
    # A small file says little about the rows made from it, so Spark would send them all through its driver.
    frame(spark, [(100 + i, 100.0 + i * i) for i in range(50)]).write.parquet(str(tmp_path / "flights"))
    plan = unusual_flights(spark.read.parquet(str(tmp_path / "flights")))._jdf.queryExecution().executedPlan().toString()
    assert "explode(sequence" not in plan


def test_units_do_not_matter(spark):
    draw = random.Random(5)
    values = [(draw.randrange(1, 400) * 100, float(draw.randrange(50, 600))) for _ in range(60)]
    feet = {r.icao_hex: r.score for r in unusual_flights(frame(spark, values)).collect()}
    other = {r.icao_hex: r.score for r in unusual_flights(frame(spark, [(a * 12, s * 0.514444) for a, s in values])).collect()}
    assert feet == pytest.approx(other, abs=1e-9)


def test_equal_few_and_no_flights(spark):
    assert {r.score for r in unusual_flights(frame(spark, [(100, 0.1)] * 11)).collect()} == {0.0}
    assert [r.score for r in unusual_flights(frame(spark, [(100 + i, 0.1) for i in range(10)])).collect()] == [None] * 10
    level = [(100 + i * i, 0.1) for i in range(12)]
    got = {r.icao_hex: r.score for r in unusual_flights(frame(spark, level)).collect()}
    assert got == pytest.approx(plain_scores([(f"A{i}", None, a, s) for i, (a, s) in enumerate(level)]))
    assert unusual_flights(frame(spark, [])).count() == 0


def test_all_flights_of_a_folder(spark, data_root):
    rows = reports.unusual_flights(spark, os.path.join(data_root, "sf0.001")).collect()
    plain = plain_scores([((r.icao_hex, r.first_seen), None, r.altitude_ft, r.speed_kts) for r in rows])
    assert {(r.icao_hex, r.first_seen): r.score for r in rows} == pytest.approx(plain, abs=1e-9)
