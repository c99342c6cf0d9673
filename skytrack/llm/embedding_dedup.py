"""Near-duplicate vectors by a flat proximity graph with robust pruning.

Equal vectors are merged first. The others are dealt to overlapping clusters
around centroids; every cluster builds a graph in which a node keeps close
neighbours in different directions, and the neighbour lists of all clusters
are united. Each vector then searches the graph, greedily from the cluster's
medoid and from its own place, and widens the search as long as it meets
vectors within range. Every link is verified by its cosine in double
precision. Every run audits its links: a bounded sample of vectors is compared
with all others until enough of them have links. If too many of these are
missing, the clusters are made to overlap more; once every vector is in every
cluster, all pairs are compared instead.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.llm.components import connected_components
from skytrack.runtime import materialize

logger = logging.getLogger(__name__)

DEGREE = 24  # neighbours per node and cluster
POOL = 64  # nearest vectors among which they are chosen
ALPHA = 1.2  # how much closer another neighbour must be to make one needless
MARGIN = 0.08  # the search passes through vectors that miss the range by this much
SAMPLE = 20_000  # vectors that centroids are fitted on
CENTROIDS = 4096  # at most so many
AUDIT, LARGEST_AUDIT = 512, 8192  # vectors compared with all others at a time, first and at most
AUDITED = 32_768  # vectors that an audit compares with all others altogether, at most


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def centroids(sample: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Directions of ``count`` clusters of the sample's unit vectors."""
    centers = sample[np.linspace(0, len(sample) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ centers.T).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(length > 0, sums / np.where(length > 0, length, 1), centers)
    return centers


def pruned_neighbours(vectors: np.ndarray) -> list[np.ndarray]:
    """For each unit vector, near ones none of which is much closer to another chosen one."""
    out, pool = [], min(POOL, len(vectors) - 1)
    for begin in range(0, len(vectors), 512):
        block = vectors[begin : begin + 512] @ vectors.T
        block[np.arange(len(block)), np.arange(begin, begin + len(block))] = -2
        for row in block:
            near = np.argpartition(-row, pool - 1)[:pool] if pool else np.empty(0, int)
            near = near[np.argsort(-row[near])]
            between, own, open_, chosen = 1 - vectors[near] @ vectors[near].T, 1 - row[near], np.ones(len(near), bool), []
            while open_.any() and len(chosen) < DEGREE:
                best = int(open_.argmax())
                chosen.append(near[best])
                open_ &= ALPHA * between[best] > own
                open_[best] = False
            out.append(np.array(chosen, int))
    return out


def range_search(vectors: np.ndarray, graph: list[np.ndarray], start: int, query: int, least: float) -> np.ndarray:
    """Positions of vectors within range of ``query`` that the graph leads to."""
    target = vectors[query]
    at, best = start, vectors[start] @ target
    while len(graph[at]) and (near := vectors[graph[at]] @ target).max() > best:
        at, best = int(graph[at][near.argmax()]), near.max()
    seen = np.zeros(len(vectors), bool)
    edge, found = np.unique([at, query]), []
    while len(edge):
        seen[edge] = True
        close = vectors[edge] @ target
        found.append(edge[close >= least])
        inner = edge[close >= least - MARGIN]
        edge = np.unique(np.concatenate([graph[i] for i in inner])) if len(inner) else inner
        edge = edge[~seen[edge]]
    found = np.concatenate(found)
    return found[found != query]


def _vectors(column: pd.Series) -> np.ndarray:
    return unit(np.stack(column.to_numpy()).astype(np.float64))


def find_links(classes: DataFrame, least: float, overlap: int, centers: np.ndarray) -> DataFrame:
    """Links (a, b), a < b, between rows of (id, vector) found over ``overlap`` clusters for each."""

    def assign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            near = np.argsort(-(_vectors(batch) @ centers.T), axis=1)[:, :overlap] if len(batch) else []
            yield pd.Series(list(map(list, near)))

    def connect(cluster: pd.DataFrame) -> pd.DataFrame:
        ids = cluster["id"].to_numpy()
        return pd.DataFrame({"id": ids, "near": [ids[n] for n in pruned_neighbours(_vectors(cluster["vector"]))]})

    def search(cluster: pd.DataFrame) -> pd.DataFrame:
        cluster = cluster.sort_values("id")
        ids, vectors = cluster["id"].to_numpy(), _vectors(cluster["vector"])
        graph = []
        for near in cluster["near"]:  # neighbours from other clusters that are members here too
            place = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            graph.append(place[ids[place] == near])
        start = int((vectors @ vectors.mean(axis=0)).argmax())
        links = [(ids[i], ids[j]) for i in range(len(ids)) for j in range_search(vectors, graph, start, i, least)]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pd.DataFrame(np.unique(np.sort(pairs, axis=1), axis=0), columns=["a", "b"])

    members = materialize(classes.select("id", "vector", F.explode(F.pandas_udf(assign, "array<int>")("vector")).alias("cluster")), "clusters")
    near = members.groupBy("cluster").applyInPandas(connect, "id long, near array<long>")
    united = materialize(near.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "graph")
    return materialize(members.join(united, "id").groupBy("cluster").applyInPandas(search, "a long, b long").distinct(), "vector-links")


def true_links(classes: DataFrame, chosen: pd.DataFrame, least: float) -> DataFrame:
    """(audited, a, b): every link of the ``chosen`` rows, found by comparing them with all."""
    ids, targets = chosen["id"].to_numpy(), _vectors(chosen["vector"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own, vectors = batch["id"].to_numpy(), _vectors(batch["vector"])
                for first in range(0, len(ids), 256):
                    row, column = np.nonzero(vectors @ targets[first : first + 256].T >= least)
                    a, b = own[row], ids[first + column]
                    pairs = pd.DataFrame({"audited": b, "a": np.minimum(a, b), "b": np.maximum(a, b)})
                    yield pairs[a != b]

    return classes.select("id", "vector").mapInPandas(compare, "audited long, a long, b long")


def _portions(classes: DataFrame) -> Iterator[pd.DataFrame]:
    """All rows of ``classes`` in portions of random ones, small at first."""
    place = F.pmod(F.xxhash64("id"), F.lit(2**52))
    total, begin, size = classes.count(), 0, AUDIT
    while begin < 2**52 and total:
        end = min(2**52, begin + max(1, 2**52 * size // total))
        chosen = classes.where((place >= begin) & (place < end)).toPandas()
        begin, size = end, min(2 * size, LARGEST_AUDIT)
        if len(chosen):
            yield chosen


def recall(classes: DataFrame, links: DataFrame, least: float, linked: int = 200) -> float:
    """The share of a vector's true links that are in ``links``, averaged over vectors that have some.

    Random vectors are compared with all others until ``linked`` of them have
    true links or ``AUDITED`` have been looked at. Each vector weighs the same,
    so a large group does not hide what small ones miss. If none has links,
    the result is 1: links are then too rare for the audit to miss many.
    """
    shares, found, looked = 0.0, 0, 0
    for chosen in _portions(classes):
        true = true_links(classes, chosen, least)
        known = true.join(links.select("a", "b", F.lit(1.0).alias("known")), ["a", "b"], "left")
        each = known.groupBy("audited").agg(F.avg(F.coalesce("known", F.lit(0.0))).alias("share"))
        share, count = each.agg(F.coalesce(F.sum("share"), F.lit(0.0)), F.count("*")).first()
        shares, found, looked = shares + share, found + count, looked + len(chosen)
        if found >= linked or looked >= AUDITED:
            break
    return shares / found if found else 1.0


def group_near_vectors(embeddings: DataFrame, least: float = 0.95, overlap: int = 3, least_recall: float = 0.95) -> DataFrame:
    """One row per row of (vec_id, embedding): vec_id, n_links, component_id, kept.

    Vectors link if their cosine is at least ``least``. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest vec_id
    reachable, the own one included, and ``kept`` marks the row that has it.
    Null and zero vectors and those with null or non-finite components link
    with nothing. Equal vectors always link. All valid vectors must have one
    length. Rows that repeat a vec_id with other vectors link by their vectors;
    vec_id must not be null. Other columns are ignored.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.select("vec_id", F.when(valid, numbers).alias("vector"))
    classes = materialize(
        rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).withColumn("id", F.xxhash64("first", "vector")),
        "distinct-vectors",
    )
    total = classes.count()
    sample = classes.where(F.pmod(F.col("id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE / max(total, 1))).select("vector").toPandas()["vector"]
    count = min(CENTROIDS, max(1, total // 1000), max(1, len(sample)))
    centers = centroids(_vectors(sample), count) if len(sample) else np.zeros((0, 0))
    while True:
        links = find_links(classes.select("id", "vector"), least, overlap, centers)
        if (reached := recall(classes, links, least)) >= least_recall:
            break
        logger.info("recall %.3f with %d clusters a vector", reached, overlap)
        if overlap >= count:
            parts = [materialize(true_links(classes, chosen, least).select("a", "b"), "exact-links") for chosen in _portions(classes)]
            links = reduce(DataFrame.union, parts).distinct()
            break
        overlap *= 2

    copies = classes.select(F.col("id").alias("b"), "copies")
    both = links.union(links.select("b", "a"))
    counts = both.join(copies, "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
    member = connected_components(links).toDF("id", "component")
    grouped = classes.join(counts, "id", "left").join(member, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = materialize(
        grouped.join(names, "component").select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "vector-groups"
    )
    result = rows.join(named, "vector", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
