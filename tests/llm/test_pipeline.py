"""The stages of the corpus pipeline, one after the other."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from skytrack.runtime import materialize


def test_stages_shrink_the_corpus_and_keep_its_columns(spark, sample_dir):
    docs = spark.read.parquet(os.path.join(sample_dir, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in pipeline.STAGES[:-1]:
        if stage is pipeline.keep_one_of_near_copies:
            # The stages before leave no copies of whole texts, so some are added.
            copies = docs.where("doc_id % 10 = 0 and text != ''").withColumn("doc_id", F.col("doc_id") + 10**9)
            docs, before = docs.union(copies), before + copies.count()
        docs = materialize(stage(spark, docs, sample_dir), "stage-test")
        assert docs.columns == columns
        after = docs.count()
        assert 0.3 * before < after < before or name.startswith("bench")
        assert docs.where("doc_id >= 1000000000").isEmpty() or stage in (pipeline.keep_good_texts, pipeline.cut_repeated_lines)
        before = after
    order = pipeline.STAGES[-1][1](spark, docs, sample_dir)
    positions = [r.position for r in order.select("position").collect()]
    assert positions == sorted(positions) and len(positions) > 0.8 * before


def test_stages_take_odd_rows(spark, sample_dir):
    rows = [(1, None, None, None, None), (1, None, None, None, None), (2, "", "en", "a", 0), (None, "a b c d", None, "b", 7), (None, "a b c d", None, "b", 7)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars int"
    for data in (rows, []):
        for _, stage in pipeline.STAGES:
            assert stage(spark, spark.createDataFrame(data, schema), sample_dir).count() <= len(rows)


def test_different_texts_stay_without_or_with_repeated_ids(spark, sample_dir):
    rng = random.Random(5)
    a, b, c, d, e = (" ".join(f"madeup{rng.randrange(10**6)}" for _ in range(60)) for _ in range(5))
    leak = spark.read.parquet(os.path.join(sample_dir, "benchmark.parquet")).where("length(text) > 100").first().text
    schema = "doc_id bigint, text string, lang string, source string, n_chars int"

    def left(stage, pairs):
        rows = stage(spark, spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in pairs], schema), sample_dir).collect()
        return sorted(((r.doc_id, r.text) for r in rows), key=repr)

    pairs = [(1, a), (None, a), (None, b), (None, b), (None, c), (7, d), (7, e), (7, e), (8, d)]
    assert left(pipeline.keep_one_of_near_copies, pairs) == sorted([(1, a), (None, b), (None, c), (7, d), (7, e)], key=repr)
    pairs = [(None, a), (None, leak), (None, b), (7, c), (7, leak), (7, d)]
    assert left(pipeline.drop_benchmark_texts, pairs) == sorted([(None, a), (None, b), (7, c), (7, d)], key=repr)
