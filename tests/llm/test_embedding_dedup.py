"""Vector links against comparing every pair."""

import numpy as np

from skytrack.llm import embedding_dedup
from skytrack.llm.embedding_dedup import group_near_vectors, recall


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(1200, 24))
    near = base[rng.integers(0, 150, 900)] + rng.normal(size=(900, 24)) * 0.18
    vectors = np.concatenate([base, near, base[:1].repeat(40, axis=0), 3 * base[5:6]])
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] + [1.0] * 23), (9005, [float("inf")] * 24), (9006, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "1 as id", "2 as vector")
    got = {r.vec_id: r for r in group_near_vectors(frame).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    links = close.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    for i in range(len(vectors)):
        assert got[i].component_id <= i and got[i].kept == (got[i].component_id == i)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)


def test_more_clusters_than_each_vector_is_in(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(4000, 24))
    vectors = np.concatenate([base, base[:400] + rng.normal(size=(400, 24)) * 0.2])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r.n_links for r in group_near_vectors(frame, overlap=1).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert np.mean([found[i] / n for i, n in enumerate(links) if n]) >= 0.93


def test_audit_finds_rare_links_and_weighs_vectors_alike(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24))
    vectors[1] = vectors[0] * 1.01
    table = lambda v: spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id bigint, vector array<double>")
    links = lambda pairs: spark.createDataFrame(pairs, "a bigint, b bigint")
    assert recall(table(vectors), links([]), 0.95) == 0
    assert recall(table(vectors), links([(0, 1)]), 0.95) == 1
    vectors = np.concatenate([vectors[:1].repeat(60, axis=0), vectors[100:130].repeat(2, axis=0)])
    large = [(a, b) for a in range(60) for b in range(a + 1, 60)]
    assert recall(table(vectors), links(large), 0.95) == 0.5


def test_links_that_the_graph_misses_are_found_by_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "find_links", lambda classes, *_: classes.selectExpr("id as a", "id as b").limit(0))
    vectors = np.random.default_rng(2).normal(size=(900, 24))
    vectors[1:200:2] = vectors[0:200:2] + 0.01
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in group_near_vectors(frame).collect()}
    assert found == {i: (1, i - i % 2) if i < 200 else (0, i) for i in range(900)}


def test_empty_table(spark):
    assert group_near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
