"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; a bit is set if more than half of the hashes of the
text's word shingles have it set. Documents whose fingerprints differ in at
most ``distance`` bits are linked, and linked documents form groups.

Only distinct fingerprints are compared. They are dealt to shards so that any
two within the distance share one: cut into ``distance + 2`` blocks, two such
fingerprints agree on at least two blocks, and each pair of blocks with its
content names a shard. Each shard's fingerprints form a BK-tree, whose
children are keyed by their Hamming distance to the parent, and a search
follows only edges within the radius. Shards with very many members, as large
groups of near copies make, are dealt again by the blocks of their other bits.

A shard's tree is built in the task that holds the shard and not broadcast:
all trees together grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.llm.components import connected_components
from skytrack.llm.shared import small_batches
from skytrack.runtime import materialize

BITS = 64
SEED = 42
# Hashes counted at a time; a multiple of 255, as up to 255 ones are summed in one byte.
CHUNK = 255 * 256


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of one text as an unsigned 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    digests = map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, zip(*(words[i:] for i in range(size)))))
    ones, total = np.zeros(BITS, np.int64), len(words) - size + 1
    for _ in range(0, total, CHUNK):
        part = np.fromiter(islice(digests, CHUNK), ">u8")
        bits = np.unpackbits(np.pad(part, (0, -len(part) % 255)).view(np.uint8)).reshape(-1, 255, BITS)
        ones += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def add_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint) with the fingerprint's bits as a signed long."""

    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="uint64").astype("int64")

    small_batches(documents.sparkSession)
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.pandas_udf(signed, "long")("text").alias("fingerprint"))


class BKTree:
    """Numbers under Hamming distance; each node is [value, {distance: child}]."""

    def __init__(self):
        self.root = None

    def near(self, value: int, radius: int) -> list[int]:
        """The stored values within ``radius`` bits of ``value``."""
        found, open_ = [], [self.root] if self.root else []
        while open_:
            node, children = open_.pop()
            d = (node ^ value).bit_count()
            if d <= radius:
                found.append(node)
            open_.extend(children[k] for k in range(d - radius, d + radius + 1) if k in children)
        return found

    def add(self, value: int) -> None:
        """Store ``value``, which must not be in the tree yet."""
        if not self.root:
            self.root = (value, {})
            return
        node = self.root
        while (child := node[1].get(d := (node[0] ^ value).bit_count())) is not None:
            node = child
        node[1][d] = (value, {})


def _shard_links(members: np.ndarray, radius: int) -> np.ndarray:
    """Links that join a shard's members within the radius: one per join, not one per pair."""
    tree, parent, links = BKTree(), {}, []

    def top(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in np.sort(members).astype(np.int64).view(np.uint64).tolist():
        parent[value] = value
        for other in tree.near(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[a] = b
                links.append((value, other))
        tree.add(value)
    return np.array(links, np.uint64).view(np.int64).reshape(-1, 2)


def _blocks(mask: int, count: int) -> list[int]:
    """The set bits of ``mask`` cut into ``count`` masks of about equal size."""
    bits = [i for i in range(BITS) if mask >> i & 1]
    return [sum(1 << b for b in part.tolist()) for part in np.array_split(np.array(bits), count)]


def _shard_masks(mask: int, distance: int, fixed: int = 0) -> list[int]:
    """``fixed`` with parts of ``mask``, of which at least one is free of any ``distance`` differing bits."""
    return [fixed | a | b for a, b in combinations(_blocks(mask, distance + 2), 2)]


def _signed(mask: int) -> int:
    return mask - 2**BITS if mask >> 63 else mask


def _keys(value: Column, masks: list[int]) -> Column:
    """(mask, bits) of ``value`` under each mask."""
    return F.array(*[F.struct(F.lit(_signed(m)).alias("mask"), value.bitwiseAND(F.lit(_signed(m))).alias("bits")) for m in masks])


def link_fingerprints(fingerprints: DataFrame, distance: int, max_shard: int = 2048) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` values within ``distance`` bits."""
    every = 2**BITS - 1
    masks = _shard_masks(every, distance)
    dealt = fingerprints.select("fingerprint", F.explode(_keys(F.col("fingerprint"), masks)).alias("shard"))
    sizes = materialize(dealt.groupBy("shard").count().where("count > 1"), "shards")
    large = sizes.where(F.col("count") > max_shard).select("shard")
    finer = F.coalesce(*[F.when(F.col("shard.mask") == _signed(m), _keys(F.col("fingerprint"), _shard_masks(every & ~m, distance, m))) for m in masks])
    whole = dealt.join(sizes.where(F.col("count") <= max_shard).select("shard"), "shard", "left_semi")
    parts = dealt.join(large, "shard", "left_semi").select(F.explode(finer).alias("shard"), "fingerprint")
    shards = (
        whole.select("shard", "fingerprint")
        .union(parts)
        .groupBy("shard")
        .agg(F.collect_set("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [_shard_links(members, distance) for members in batch["members"]]
            yield pd.DataFrame(np.concatenate(links) if links else np.empty((0, 2), np.int64), columns=["a", "b"])

    return shards.mapInPandas(search, "a long, b long")


def group_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per document row: doc_id, text_hash, fingerprint, component, component_id.

    ``component`` is a number that the documents of one group share, and
    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included. Texts without words, null and empty ones too,
    have fingerprint 0 and are linked like any others; a text of fewer than
    ``shingle`` words is one shingle. Rows without doc_id take part but never
    name a group that has another member. Equal texts have equal fingerprints,
    so repeated rows share a group. Other columns are ignored.
    """
    prints = materialize(add_fingerprints(documents, shingle), "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    member = connected_components(link_fingerprints(classes, distance)).toDF("fingerprint", "component")
    grouped = classes.join(member, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = materialize(grouped.join(names, "component").select("fingerprint", "component", "component_id"), "named-fingerprints")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")
