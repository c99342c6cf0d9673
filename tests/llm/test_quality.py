"""Importance resampling on built texts and on held-out labels."""

import os
import random

from skytrack.llm.quality import resample, train

GOOD = [f"word{i}" for i in range(60)]


def sentences(rng, n, foul=False):
    """Made-up texts; foul ones hide two marked words among good ones."""
    out = []
    for _ in range(n):
        words = [rng.choice(GOOD) for _ in range(40)]
        if foul:
            for at in rng.sample(range(40), 2):
                words[at] = "foulword"
        out.append(" ".join(words))
    return out


def model_of(spark, rng):
    rows = [(t, True) for t in sentences(rng, 300)] + [(t, False) for t in sentences(rng, 60, foul=True)]
    rows += [("spam " * 30, False)] * 50 + [(None, True), ("x", None)]
    return train(spark.createDataFrame(rows, "text string, is_target boolean"))


def test_foul_and_repeating_texts_go(spark, documents):
    rng = random.Random(9)
    model = model_of(spark, rng)
    pairs = [(i, t) for i, t in enumerate(sentences(rng, 80))] + [(100 + i, t) for i, t in enumerate(sentences(rng, 20, foul=True))]
    pairs += [(200, "other " * 50), (201, None), (202, ""), (203, "..."), (1, pairs[1][1]), (204, " ".join(GOOD * 900) + " foulword")]
    rows = resample(documents(pairs, importance=1, rank=2), model).collect()
    assert len(rows) == len(pairs)
    assert {r.doc_id for r in rows if not r.selected} == {*range(100, 120), 204} | {r.doc_id for r in rows if r.doc_id == 200 and not r.selected}
    assert all(r.importance == 0 for r in rows if r.doc_id in (201, 202))


def test_long_clean_texts_of_a_topic_with_fewer_good_ones_stay(spark, documents):
    rng = random.Random(6)
    topic = lambda text: text.replace("word", "topic").replace("foultopic", "foulword")
    rows = [(t, True) for t in sentences(rng, 300)] + [(topic(t), True) for t in sentences(rng, 150)]
    rows += [(topic(t), False) for t in sentences(rng, 100, foul=True)]
    model = train(spark.createDataFrame(rows, "text string, is_target boolean"))
    clean = [topic(" ".join(sentences(rng, n))) for n in (1, 10, 100)]
    pairs = list(enumerate([*clean, clean[2] + " foulword"]))
    assert [r.selected for r in sorted(resample(documents(pairs), model).collect(), key=lambda r: r.doc_id)] == [True, True, True, False]


def test_sample_size_and_reruns(spark, documents):
    rng = random.Random(2)
    model = model_of(spark, rng)
    frame = documents([(i, t) for i, t in enumerate(sentences(rng, 100))])
    chosen = [sorted(r.doc_id for r in resample(f, model, size=30).collect() if r.selected) for f in (frame, frame.repartition(5))]
    assert len(chosen[0]) == 30 and chosen[0] == chosen[1]


def test_without_labels_or_documents(spark, documents):
    nothing = train(spark.createDataFrame([], "text string, is_target boolean"))
    assert [r.selected for r in resample(documents([(1, "a"), (2, None)]), nothing).collect()] == [True, True]
    assert resample(documents([]), nothing).count() == 0


def test_held_out_labels(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    labelled = read("documents").join(read("labels"), "doc_id").selectExpr("doc_id", "text", "quality = 1 as good", "quality = 1 and toxic = 0 as is_target")
    model = train(labelled.where("doc_id % 2 = 0"))
    held = labelled.where("doc_id % 2 = 1")
    rows = resample(held, model).join(held.select("doc_id", "is_target"), "doc_id").collect()
    kept = [r.selected for r in rows if r.is_target]
    gone = [not r.selected for r in rows if not r.is_target]
    assert sum(kept) >= 0.99 * len(kept) and sum(gone) >= 0.93 * len(gone)
