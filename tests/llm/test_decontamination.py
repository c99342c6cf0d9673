"""Benchmark passages found by the set join, against a word-by-word search."""

import os
import random
import re

from skytrack.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(pairs, items, window=10):
    """Every place of every passage in every document, by trying each one."""
    out = []
    passages = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(len(w) - window, 0) + 1) if w else []:
            passages.setdefault(tuple(w[i : i + window]), set()).update([str(item_id)] if item_id is not None else [])
    for doc_id, text in pairs:
        w, hit, found = words(text), set(), set()
        for length in {len(p) for p in passages}:
            for i in range(len(w) - length + 1):
                if (passage := tuple(w[i : i + length])) in passages:
                    hit.update(range(i, i + length))
                    found |= passages[passage]
        out.append((doc_id, len(w), len(hit), sorted(found)))
    return out


def key(row):
    return (row[0] is not None, row[0] or 0, *row[1:])


def compare(spark, documents, pairs, items):
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in find_contamination(documents(pairs, n_words="x", word=1), benchmark).collect()]
    assert sorted(got, key=key) == sorted(search(pairs, items), key=key)


def test_random_texts_with_few_words(spark, documents):
    rng = random.Random(5)
    draw = lambda n: " ".join(rng.choice(["a", "B", "É", "é", "c3", "d-e"]) for _ in range(n))
    items = [(i, draw(rng.choice([2, 3, 9, 10, 14]))) for i in range(25)]
    pairs = [(i, draw(rng.randint(0, 60))) for i in range(40)]
    pairs += [(100 + i, f"{draw(5)} {items[i][1]}, {draw(4)}") for i in range(25)]
    compare(spark, documents, pairs, items)


def test_odd_rows(spark, documents):
    item = "one two three four five six seven eight nine ten eleven"
    pairs = [(1, None), (2, ""), (3, "?!"), (4, item), (4, item), (4, "two " + item), (None, item), (5, item.upper() * 300)]
    compare(spark, documents, pairs, [(1, item), (1, item), (2, None), (3, "..."), (None, "eleven"), (7, item)])


def test_empty_tables(spark, documents):
    compare(spark, documents, [], [(1, "a b")])
    compare(spark, documents, [(1, "a b")], [])


def test_sample_tables(spark, documents, data_root):
    folder = os.path.join(data_root, "sf0.001")
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
    compare(spark, documents, read("documents", "doc_id"), read("benchmark", "item_id"))
