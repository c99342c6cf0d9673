"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from skytrack.llm import lexical_search
from skytrack.llm.lexical_search import Shard, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    """(item, rank, doc, score) by the scoring formula, document by document."""
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(plain_terms(text)) if c[t]
            )
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return rows


@pytest.fixture
def corpus():
    rng = random.Random(3)
    words = [a + b for a in "abcdefghij" for b in ("", "é", "x1", "Q")]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 80)))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(90)]  # copies, so that scores tie beyond the cut
    docs += [(2000, None), (2001, ""), (2002, "... ---"), (2003, "aé " * 60_000), (2004, "A-b_C,d"), (2005, "a@b ı İ K")]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(8)] + [(8, docs[7][1]), (9, None), (10, "zzz"), (11, "K a a A")]
    return docs, items


@pytest.mark.parametrize("shard", [3_000_000, 300])
def test_ranking_of_all_documents(spark, documents, corpus, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "SHARD", shard)
    docs, items = corpus
    table = spark.createDataFrame(items, "item_id bigint, text string").selectExpr("*", "1 as score", "'x' as doc_id")
    rows = best_documents(documents(docs, rank=1, item_id=5), table, 50).collect()
    assert sorted(map(tuple, rows)) == sorted(plain_ranking(docs, items, 50))


def test_items_in_blocks_and_repeated_ids(spark, documents, corpus, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 100)
    docs, items = corpus
    repeated = items + [(3, items[4][1]), (3, None)]
    joined = [(i, f"{t} {items[4][1]}" if i == 3 else t) for i, t in items]
    rows = best_documents(documents(docs), spark.createDataFrame(repeated, "item_id bigint, text string"), 5).collect()
    assert sorted(map(tuple, rows)) == sorted(plain_ranking(docs, joined, 5))


def test_odd_rows(spark, documents):
    items = spark.createDataFrame([(None, "one two"), (1, "one")], "item_id bigint, text string")
    docs = [(None, "one"), (5, "one"), (5, "one"), (6, "three four")]
    rows = best_documents(documents(docs), items).orderBy("item_id", "rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in rows] == [(i, n, d) for i in (None, 1) for n, d in ((1, 5), (2, 5), (3, None))]
    assert best_documents(documents([]), items).count() == 0
    assert best_documents(documents(docs), items.limit(0)).count() == 0
    assert best_documents(documents(docs), items.limit(0)).dtypes == best_documents(documents(docs), items).dtypes


def test_reading_stops_before_the_end_of_the_lists():
    documents, terms = 5000, 3
    impact = np.tile(np.arange(documents, 0, -1)[:, None], terms).ravel()
    shard = Shard(np.full(documents, terms), np.tile(np.arange(terms), documents), impact, terms)
    scored = []
    entries = shard._entries
    shard._entries = lambda docs: scored.extend(docs) or entries(docs)
    docs, scores = shard.best(np.arange(terms), 10)
    assert docs.tolist() == list(range(10)) and scores[0] == 3 * documents
    assert len(scored) < 100
    assert not shard.marked.any() and not shard.met.any() and not shard.wanted.any()
