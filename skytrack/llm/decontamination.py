"""Benchmark decontamination: documents that contain passages of benchmark items.

A passage is a window of ``window`` consecutive words of an item, or the
whole item if it is shorter. Finding all windows in all documents is a set
join with an exact containment condition, done by prefix filtering:

1. words of the benchmark are ordered by how rare they are in the documents;
2. containment is exact, so one word of each window is a sufficient prefix:
   its rarest. Only document words equal to such a word are joined;
3. the word's place in the window fixes where the window would start, which
   must lie inside the document (length and positional bounds);
4. the remaining candidates are verified word by word against the document.

Everything runs as DataFrame operations. The benchmark-sized tables are
written first, so that the planner knows their sizes and broadcasts them only
while they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.llm.shared import ascii_lower
from skytrack.runtime import materialize

# Everything in ASCII that is neither a digit nor a letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The lower-cased words of ``text`` in order; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(item_id, passage) for each distinct window, its words joined by spaces."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    return (
        items.select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.array_join(F.slice("words", F.col("start"), F.lit(window)), " ").alias("passage"))
        .distinct()
    )


def rarest_words(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """(word, offset, length, passage): the word of each passage that fewest document words equal."""
    split = F.split("passage", " ")
    vocabulary = materialize(passages.select(F.explode(split).alias("word")).distinct(), "benchmark-words")
    counts = (
        documents.select(F.explode(words_of(F.col("text"))).alias("word"))
        .join(vocabulary, "word", "left_semi")
        .groupBy("word")
        .count()
    )
    places = passages.select("passage", F.size(split).alias("length"), F.posexplode(split).alias("offset", "word"))
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset"))
    return (
        places.join(counts, "word", "left")
        .groupBy("passage", "length")
        .agg(rarest.alias("first"))
        .where("first.count > 0")
        .select("first.word", "first.offset", "length", "passage")
    )


def _covered(spans: Column) -> Column:
    """Number of positions inside any (start, length) of sorted ``spans``."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(seen, span):
        end = span["start"] + span["length"]
        return F.struct(
            F.greatest(seen["end"], end).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), end - F.greatest(seen["end"], span["start"]))).alias("n"),
        )

    return F.aggregate(spans, zero, add, lambda seen: seen["n"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document row: doc_id, text_hash, n_words, n_hit, items.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and
    ``items`` lists the item_ids with such a window in text order. A null or
    wordless text has no words and no hits; a null or wordless item matches
    nothing. An item without item_id marks words but is not listed. Repeated rows
    each get their own result, and equal item_ids count once. Other columns of both inputs are ignored.
    """
    documents = documents.select("doc_id", "text")
    windows = materialize(item_windows(benchmark, window), "benchmark-windows")
    prefixes = materialize(rarest_words(documents, windows.select("passage").distinct()), "rarest-words")

    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    start = F.col("position") - F.col("offset")
    candidates = materialize(
        words.select("doc_id", F.size("words").alias("n"), F.posexplode("words").alias("position", "word"))
        .join(prefixes, "word")
        .where((start >= 0) & (start + F.col("length") <= F.col("n")))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct(start.alias("start"), "length", "passage")).alias("candidates")),
        "window-candidates",
    )

    def verified(row_words):
        same = lambda c: F.array_join(F.slice(row_words, c["start"] + 1, c["length"]), " ") == c["passage"]
        return F.struct(F.size(row_words).alias("n_words"), F.filter("candidates", same).alias("found"))

    # transform() over a one-element array evaluates the split once per document, not once per candidate.
    checked = (
        documents.alias("d")
        .join(candidates.withColumnRenamed("doc_id", "key"), F.col("doc_id").eqNullSafe(F.col("key")), "left")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.transform(F.array(words_of(F.col("text"))), verified)[0].alias("r"))
    )
    found = F.coalesce("r.found", F.array().cast("array<struct<start:int,length:int,passage:string>>"))
    hits = materialize(
        checked.select("doc_id", "text_hash", F.col("r.n_words").alias("n_words"), F.array_sort(found).alias("found")).select(
            "doc_id",
            "text_hash",
            "n_words",
            _covered(F.col("found")).alias("n_hit"),
            F.array_sort(F.array_distinct(F.col("found.passage"))).alias("passages"),
        ),
        "window-hits",
    )
    items = (
        hits.where("n_hit > 0")
        .select("doc_id", "passages")
        .distinct()
        .select("doc_id", "passages", F.explode("passages").alias("passage"))
        .join(windows, "passage")
        .groupBy("doc_id", "passages")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
        .select(F.col("doc_id").alias("key"), F.col("passages").alias("key_passages"), "items")
    )
    same_row = F.col("doc_id").eqNullSafe(F.col("key")) & (F.col("passages") == F.col("key_passages"))
    return hits.join(items, same_row, "left").select(
        "doc_id", "text_hash", "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
