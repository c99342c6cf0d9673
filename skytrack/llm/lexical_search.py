"""Ranked word search: the documents that match each item of a query table best.

1. One pass turns every document into its term count and the terms it shares
   with the items. Items are taken in blocks of limited size, so what tasks
   receive does not grow with their number.
2. Tasks hold documents in shards. A shard has a list per term, highest impact
   first, and each document's own terms for direct access.
3. The Best Position Algorithm reads an item's lists downwards side by side. A
   document met for the first time is scored at once by direct access, which
   also marks its places in all the lists. A list's best position is the end of
   its unbroken run of marked places. No unseen document can score more than the
   entries just behind the best positions together; once that is strictly below
   the k-th best score, the shard's best k are known, ties included.
4. The best of all shards are ranked by item.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrack.runtime import materialize

BLOCK_BYTES = 16 << 20  # item texts handed to tasks at once
SHARD = 3_000_000  # term entries
LAST = 2**63 - 1  # stands for a null doc_id, which comes after all others

#: Letters A-Z lower-cased, digits, letters and non-ASCII bytes as they are, all others a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return (text or b"").translate(TERM_BYTES).split()


class Shard:
    """Documents with an impact list per term; documents are numbered in the order given."""

    def __init__(self, sizes: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        self.term, self.impact = term, impact
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        self.row = np.concatenate([[0], np.cumsum(sizes)])
        order = np.lexsort((-impact, term))
        self.list_doc, self.list_impact = self.doc[order], impact[order]
        self.place = np.empty(len(term), np.int64)
        self.place[order] = np.arange(len(term))
        self.list_start = np.searchsorted(term[order], np.arange(terms + 1))
        self.marked = np.zeros(len(term) + 1, bool)
        self.met = np.zeros(len(sizes), bool)
        self.wanted = np.zeros(terms, bool)

    def _entries(self, docs: np.ndarray) -> np.ndarray:
        """Places, in the documents' own rows, of the wanted terms of ``docs``."""
        starts, sizes = self.row[docs], self.row[docs + 1] - self.row[docs]
        skipped = np.cumsum(sizes) - sizes
        entries = np.repeat(starts - skipped, sizes) + np.arange(sizes.sum())
        return entries[self.wanted[self.term[entries]]]

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` best for these different terms, equal scores by number."""
        begin, end = self.list_start[terms], self.list_start[terms + 1]
        position = begin.copy()
        self.wanted[terms] = True
        found, scores, used = [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
        depth, step = 0, k
        while (position < end).any():
            places = begin[:, None] + np.arange(depth, depth + step)
            docs = self.list_doc[places[places < end[:, None]]]
            docs = np.unique(docs[~self.met[docs]])
            if len(docs):
                self.met[docs] = True
                entries = self._entries(docs)
                firsts = np.flatnonzero(np.diff(self.doc[entries], prepend=-1))
                found.append(docs)
                scores.append(np.add.reduceat(self.impact[entries], firsts))
                used.append(self.place[entries])
                self.marked[used[-1]] = True
            for i in np.flatnonzero(position < end):
                run = self.marked[position[i] : end[i]]
                gap = int(run.argmin())
                position[i] = end[i] if run[gap] else position[i] + gap
            left = position < end
            threshold = self.list_impact[position[left]].sum()
            known = np.concatenate(scores)
            if len(known) >= k and np.partition(known, -k)[-k] > threshold:
                break
            depth, step = depth + step, 2 * step
        docs, known = np.concatenate(found), np.concatenate(scores)
        self.met[docs] = self.wanted[terms] = False
        for places in used:
            self.marked[places] = False
        order = np.lexsort((docs, -known))[:k]
        order = order[known[order] > 0]
        return docs[order], known[order]


def _search_block(documents: DataFrame, items: dict[int, list[bytes]], k: int) -> DataFrame:
    """(item, doc, score) of each shard's best documents for the terms of ``items``."""
    numbers = {t: i for i, t in enumerate(sorted({t for terms in items.values() for t in terms}), 1)}

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = terms_of(text)
                terms, counts = np.unique(np.fromiter(filter(None, map(numbers.get, words)), np.int32), return_counts=True)
                rows.append((len(words), (terms - 1).astype(np.int32).tobytes(), counts.astype(np.int32).tobytes()))
            frame = pd.DataFrame(rows, columns=["length", "terms", "counts"])
            yield frame.assign(doc=batch["doc"].to_numpy())

    def holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(numbers), np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.int32), minlength=len(total))
        yield pd.DataFrame({"term": np.flatnonzero(total), "documents": total[total > 0]})

    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), F.col("text").cast("binary").alias("text"))
    rows = texts.mapInPandas(index, "length long, terms binary, counts binary, doc long")
    rows = materialize(rows.where("length > 0"), "item-terms")
    n, total = rows.agg(F.count(F.lit(1)), F.sum("length")).first()
    weights = np.zeros(len(numbers), np.int64)
    for r in rows.select("terms").mapInPandas(holders, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("n")).collect():
        weights[r["term"]] = floor(1000 * log((2 * n + 2) / (2 * r["n"] + 1)))
    wanted = {item: np.array(sorted({numbers[t] - 1 for t in terms})) for item, terms in items.items() if terms}

    def search(parts: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = pd.concat(parts).sort_values("doc", ignore_index=True)
        sizes = shard["terms"].map(len).to_numpy() // 4
        term, tf = (np.frombuffer(b"".join(shard[c]), np.int32).astype(np.int64) for c in ("terms", "counts"))
        length = np.repeat(50 + 50 * shard["length"].to_numpy() * n // total, sizes)
        lists = Shard(sizes, term, weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length)), len(numbers))
        ids = shard["doc"].to_numpy()
        for item, terms in wanted.items():
            docs, scores = lists.best(terms, k)
            yield pd.DataFrame({"item": item, "doc": ids[docs], "score": scores})

    def search_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0
        for batch in batches:
            parts.append(batch)
            size += batch["terms"].map(len).sum() // 4
            if size >= SHARD:
                yield from search(parts)
                parts, size = [], 0
        if size:
            yield from search(parts)

    return rows.mapInPandas(search_shards, "item int, doc long, score long")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item its ``k`` highest-scoring documents, if they score above 0.

    A term is a run of letters, digits and non-ASCII characters, with A-Z
    lower-cased. A document scores more the oftener it has an item's terms, the
    fewer documents have them and the shorter it is. Equal scores rank by
    doc_id, null last. Rows of ``documents`` count one by one even if they
    repeat; rows of ``items`` with equal item_id are one item with the terms of
    all. Texts that are null or without terms match nothing. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found, names = None, items.select("item_id").limit(0)
    for block in range(blocks):
        chosen = items.where(F.pmod(F.hash("item_id"), F.lit(blocks)) == block).select("item_id", F.col("text").cast("binary").alias("text"))
        texts: dict = {}
        for row in chosen.collect():
            texts.setdefault(row["item_id"], []).extend(terms_of(row["text"]))
        if not any(texts.values()):
            continue
        keys = spark.createDataFrame(list(enumerate(texts)), f"item int, item_id {names.schema['item_id'].dataType.simpleString()}")
        part = _search_block(documents, dict(enumerate(texts.values())), k).join(F.broadcast(keys), "item").drop("item")
        found = part if found is None else found.union(part)
    if found is None:
        return names.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "item_id", F.col("rank").cast("int").alias("rank"), F.when(F.col("doc") != LAST, F.col("doc")).alias("doc_id"), "score"
    )
