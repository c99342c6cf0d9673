"""Scores against a plain model that looks every n-gram up in one dictionary."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytrack.llm import ngram_scores
from skytrack.llm.ngram_scores import Level, decode_rising, encode_rising, score_texts


def plain_tokens(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + ["\n"]


def plain_scores(docs, training, order, prior):
    grams, size = Counter(), 0
    for _, text in filter(training, docs):
        tokens = ["\n"] + plain_tokens(text)
        size += len(tokens) - 1
        grams.update((t,) for t in tokens[1:])
        grams.update(tuple(tokens[i : i + n]) for n in range(2, order + 1) for i in range(len(tokens) - n + 1))
    kinds = sum(len(g) == 1 for g in grams)
    rows = []
    for doc, text in docs:
        tokens, base, score, known = ["\n"] + plain_tokens(text), 0.0, 0.0, 0
        for i in range(1, len(tokens)):
            p = (grams[tokens[i],] + 0.5) / (size + 0.5 * (kinds + 1))
            known += grams[tokens[i],] > 0
            base += math.log10(p)
            for n in range(2, min(order, i + 1) + 1):
                gram = tuple(tokens[i - n + 1 : i + 1])
                p = (grams[gram] + prior * p) / (grams[gram[:-1]] + prior)
            score += math.log10(p)
        rows.append((doc, len(tokens) - 1, known, size, base, score))
    return rows


@pytest.mark.parametrize("order, block", [(1, 10**6), (2, 10**6), (2, 3000), (3, 3000)])
def test_scores_of_all_texts(documents, monkeypatch, order, block):
    monkeypatch.setattr(ngram_scores, "BLOCK_BYTES", block)
    monkeypatch.setattr(ngram_scores, "SHARD_TOKENS", 5000)
    rng = random.Random(order)
    words = ["a", "B", "c", "É", "it's", "x-y", "ı", "d9"] + [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, [1 / (j + 1) for j in range(len(words))], k=rng.randrange(90)))) for i in range(300)]
    docs += [(500 + i, docs[3][1]) for i in range(20)]
    docs += [(600, None), (601, ""), (602, " \n\t"), (603, "a b c  b"), (604, "a c " * 50_000), (605, docs[1][1]), (605, "again")]
    frame = documents(docs, score=1, block="b", n_tokens=0)
    rows = score_texts(frame, F.col("doc_id") % 5 != 1, order, prior=3.0).collect()
    expected = sorted(plain_scores(docs, lambda row: row[0] % 5 != 1, order, 3.0))
    assert len(rows) == len(expected)
    for got, want in zip(sorted(map(tuple, rows)), expected):
        assert got[:4] == want[:4]
        assert got[4] == pytest.approx(want[4], rel=1e-11) and got[5] == pytest.approx(want[5], rel=1e-9)


def test_odd_rows(documents):
    assert score_texts(documents([]), F.lit(True)).count() == 0
    rows = score_texts(documents([(None, "one"), (1, None)]), F.lit(None).cast("boolean")).collect()
    assert sorted((r.doc_id is None, r.n_tokens, r.n_known, r.train_tokens, r.score) for r in rows) == [(False, 1, 0, 0, 0), (True, 2, 0, 0, 0)]


def test_level_finds_exactly_what_it_holds():
    rng = np.random.default_rng(0)
    keys = np.unique(np.concatenate([rng.integers(0, 2**64, 3000, np.uint64), np.uint64(7 << 32) + rng.integers(0, 2**32, 5000, np.uint64)]))
    counts = rng.integers(1, 2000, len(keys))
    others = np.setdiff1d(np.concatenate([keys + np.uint64(1), keys ^ np.uint64(1 << 40)]), keys)
    level = Level(keys, counts)
    assert (level.find(keys[::-1]) == counts[::-1]).all()
    assert not level.find(others).any()
    assert not Level(keys[:0], counts[:0]).find(others).any()


def test_rising_numbers_come_back():
    for values, universe in (([], 9), ([0], 1), ([3, 3, 900], 1000), (sorted(random.Random(1).sample(range(2**32), 999)), 2**32)):
        assert decode_rising(*encode_rising(np.array(values, np.int64), universe)).tolist() == values
