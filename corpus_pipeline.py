"""From raw documents to a training mix, in five stages.

``run`` applies the stages in turn. Each takes the documents that the one
before it kept and returns documents again, which are written to the shared
work folder before the next stage reads them: a lost executor repeats part of
one stage at most. The last stage returns the training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm import decontamination, line_dedup, mixing, quality, simhash
from skytrack.llm.queries import labelled_documents
from skytrack.llm.shared import read_table
from skytrack.runtime import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _rows_of(docs: DataFrame, chosen: DataFrame, *keys: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose doc_id and text hash are in ``chosen``, or not, by ``how``; null ids count as equal."""
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("text_hash").alias("chosen_hash"), *keys)
    same = F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.xxhash64("text") == F.col("chosen_hash"))
    return docs.join(chosen, same, "inner" if keys else how)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labelled ones, rejects."""
    originals = read_table(spark, data_dir, "documents")
    model = quality.train(labelled_documents(originals, read_table(spark, data_dir, "labels")))
    return _rows_of(docs, quality.resample(docs, model).where("selected")).select(COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut repeated three-line passages; drop documents of which nothing is left."""
    cut = line_dedup.remove_repeated_lines(docs).where("n_removed = 0 or n_removed < n_lines")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Rows are told apart by doc_id and text, so ids may repeat or be missing;
    a row without an id stays only if no other of its group has one.
    """
    groups = simhash.group_near_duplicates(docs)
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("first")
    kept = _rows_of(docs, groups.groupBy("component").agg(first).select("first.doc_id", "first.text_hash"))
    return kept.withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"]).select(COLUMNS)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    hits = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark")).where("n_hit > 0")
    return _rows_of(docs, hits, how="left_anti").select(COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training order: a row per reading of a document, with its position in [0, 1)."""
    mix = mixing.mix_sources(docs).where(F.size("positions") > 0)
    readings = _rows_of(docs, mix, "positions").select(*COLUMNS, F.explode("positions").alias("position"))
    return readings.orderBy("position", "doc_id")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("mixing sources", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of the documents in ``data_dir`` after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
