"""Targets and readings of a source mix on built sources."""

import random

import pytest

from skytrack.llm.mixing import mix_sources, source_targets


def shares(sizes, weights=(5, 2, 1), most=3):
    """Targets by handing out what is left over again and again."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        open_ = [s for s in names if target[s] < most * sizes[s]]
        total, handed = sum(weight[s] for s in open_), 0.0
        for s in open_:
            part = min(left * weight[s] / total, most * sizes[s] - target[s])
            target[s] += part
            handed += part
        left -= handed
    return target


@pytest.mark.parametrize("sizes", [{"b": 10, "a": 1000, None: 500, "É": 1}, {"a": 7}, {"a": 0, "b": 9}, {"x": 1, "y": 1, "z": 100, "zz": 3}])
def test_targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size bigint")).collect()
    want = shares(sizes)
    assert {r.source: r.target for r in rows} == pytest.approx(want)


def test_mix_reaches_targets(spark):
    rng = random.Random(6)
    texts = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    texts += [(600, None, "a"), (601, "", "only empty"), (602, "x\x1fy z\n\x0b", "b"), (5, texts[5][1], texts[5][2])]
    frame = spark.createDataFrame(texts, "doc_id bigint, text string, source string")
    rows = mix_sources(frame).collect()
    sizes = {}
    for _, text, source in texts:
        sizes[source] = sizes.get(source, 0) + len([w for w in (text or "").replace("\x1f", "-").split()])
    want, taken = shares(sizes), {}
    assert len(rows) == len(texts)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.taken == r.size * len(r.positions) and len(r.positions) <= 3
        assert all(0 <= p < 1 for p in r.positions) and r.positions == sorted(r.positions)
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert all(abs(taken[s] - want[s]) <= 20 for s in want)
    first = [r.positions[0] for r in rows if r.positions]
    assert first == sorted(first) and all(r.positions for r in rows[: len(first)])
    again = mix_sources(frame.repartition(7)).collect()
    assert [(r.doc_id, r.positions) for r in again] == [(r.doc_id, r.positions) for r in rows]


def test_schedule_moves_heavy_sources_forward(spark):
    frame = spark.createDataFrame([(i, "w " * 10, "abc"[i % 3]) for i in range(900)], "doc_id bigint, text string, source string")
    times = {s: [] for s in "abc"}
    for r in mix_sources(frame).collect():
        times[r.source] += r.positions
    mean = {s: sum(t) / len(t) for s, t in times.items()}
    assert mean["a"] < mean["b"] < mean["c"] and mean["b"] == pytest.approx(0.5, abs=0.02)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0
