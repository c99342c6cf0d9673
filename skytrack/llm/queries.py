"""Corpus operators applied to whole tables, one function per report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    lexical_search,
    line_dedup,
    mixing,
    ngram_scores,
    quality,
    simhash,
    substring_dedup,
    token_counts,
    warc,
    whitening,
)
from skytrack.llm.shared import read_table

TOKENIZER = "piece_bpe_32k.model"


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words inside ten-word passages of benchmark items, and those items."""
    found = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text without repeated three-line passages, and how many lines went."""
    result = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return result.select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint in hexadecimal and the group of near duplicates it is in."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, in reading order: the words a mix by source weights takes of it, and when."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, tokens, whether it is over 4096 tokens, and how much of it fits them."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its record as read back from freshly written web archives."""
    records = warc.archive_round_trip(read_table(spark, data_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the language its text is in, learned from three quarters of the documents."""
    documents = read_table(spark, data_dir, "documents")
    out = language_id.held_out(F.col("doc_id"))
    model = language_id.train(documents.where(~out), tokenizer_path())
    return language_id.identify(documents, model).select("doc_id", out.alias("held_out"), "lang_pred", "score")


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a label; good ones without toxic words are the target."""
    target = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return documents.select("doc_id", "text").join(labels.select("doc_id", target.alias("is_target")), "doc_id")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much likelier it is as a good text than as any text, and whether it is kept."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.train(labelled_documents(documents, read_table(spark, data_dir, "labels")))
    return quality.resample(documents, model).select("doc_id", "importance", F.col("selected").alias("kept"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many others are within a cosine of 0.95, and the group they form."""
    return embedding_dedup.group_near_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many bytes repeat 50-byte strings of earlier documents, and a digest of the rest."""
    result = substring_dedup.remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how probable its text is under a model learned from four fifths of the documents."""
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = ngram_scores.score_texts(read_table(spark, data_dir, "documents"), ~out)
    return scores.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per benchmark item: the 50 documents that share most with it."""
    return lexical_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector and component: its coordinate on the eight strongest components, in standard deviations."""
    return whitening.whitened_components(read_table(spark, data_dir, "embeddings"))
