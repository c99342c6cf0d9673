"""Mixing sources to target weights along a curriculum.

Each source gets a target number of words from its weight, is taken as often
as its target needs, and spreads its words over the training run by a schedule
of weights per phase. The result orders all documents by training position.

Words before a document within its source come from running totals in two
levels: over hash buckets of the source and inside one bucket. Even a source
that holds most of the corpus is thus never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrack.runtime import materialize

# Weight of each source in equal phases of the run, by weight class: heavy sources lead, light ones follow.
SCHEDULES = ((3.0, 2.0, 1.0, 1.0), (1.0, 1.0, 1.0, 1.0), (1.0, 1.0, 2.0, 3.0))


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """(source, source_size, target, class) from one (source, size) row per source.

    Sources by code point, null last, take the weights in turn and share the
    total of all sizes by weight. A target stops at ``max_repeats`` times its
    source's size; what that leaves over is shared again by weight until no
    target is above its limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one small row per source
    number = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("class") + 1)
    sources = sizes.select("source", F.col("size").alias("source_size"), number.alias("source_number"))
    sources = materialize(sources.withColumn("class", F.col("source_number") % len(weights)).withColumn("weight", weight), "sources")

    limit = F.col("source_size") * F.lit(float(max_repeats))
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    share, at_limit = 0.0, -1
    while True:
        # Words per unit of weight for the sources below their limit, given those at it.
        full = F.col("weight") * F.lit(share) >= limit
        count, kept, free = sources.agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if count == at_limit or not free:
            break
        share, at_limit = (total - (kept or 0.0)) / free, count
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(share), limit)).drop("weight")


def _time(done: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """When a source of the column ``class`` has given the fraction ``done`` of its words.

    The integral of a schedule grows by each phase's weight in turn; this is its inverse.
    """
    times = []
    for number, phases in enumerate(schedules):
        time, before = None, 0.0
        for k, weight in enumerate(phases):
            inside = (F.lit(float(k)) + (done * sum(phases) - before) / weight) / len(phases)
            time = inside if time is None else F.when(done * sum(phases) >= before, inside).otherwise(time)
            before += weight
        times.append(F.when(F.col("class") == number, time))
    return F.coalesce(*times)


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    max_repeats: int = 3,
    buckets: int = 1024,
) -> DataFrame:
    """One row per document row, range-sorted by first position, those left out last.

    Returns doc_id, text_hash, source, size, source_size, target, taken and
    positions: the words of the text, of its source and of the source's
    target, the words the mix takes with repeats counted, and the times in
    [0, 1) at which the document is read. Documents of a source are taken
    whole in the order of a hash, round after round, as long as the middle of
    the next one lies before the target; so a source misses its target by at
    most half a document. ``schedules`` has one tuple of positive phase weights
    per weight.

    A null text has no words. Wordless documents are read where they stand but
    take no words, and a source without any words is left out. Null is a
    source of its own, the last. Equal rows are taken one after the other.
    Other columns are ignored.
    """
    text_hash = F.xxhash64("text")
    order = F.xxhash64("doc_id", "text")
    sized = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), text_hash.alias("text_hash"), order.alias("order")
    )
    sized = materialize(sized.withColumn("bucket", F.shiftrightunsigned("order", 40) % buckets), "sized-documents")
    in_buckets = materialize(sized.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "bucket-sizes")
    sources = source_targets(in_buckets.groupBy("source").agg(F.sum("size").alias("size")), weights, max_repeats)

    # A source has one row per bucket here, so this window stays small.
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = in_buckets.withColumn("bucket_start", F.coalesce(F.sum("size").over(earlier), F.lit(0))).drop("size")
    same = lambda a, b, *names: [F.col(f"{a}.{n}").eqNullSafe(F.col(f"{b}.{n}")) for n in names]
    starts = starts.alias("a").join(sources.alias("b"), same("a", "b", "source")).drop(F.col("b.source"))

    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .alias("a")
        .join(starts.alias("b"), same("a", "b", "source", "bucket"))
        .drop(F.col("b.source"), F.col("b.bucket"))
        .withColumn("before", F.col("before") + F.col("bucket_start"))
    )
    rounds = F.ceil((F.col("target") - F.col("before") - F.col("size") / 2) / F.nullif("source_size", F.lit(0)))
    done = lambda i: (i * F.col("source_size") + F.col("before")) / F.col("target")
    times = F.transform(F.sequence(F.lit(0), F.col("rounds") - 1), lambda i: _time(done(i), schedules))
    return (
        placed.withColumn("rounds", F.greatest(F.coalesce(rounds, F.lit(0)), F.lit(0)).cast("int"))
        .withColumn("positions", F.when(F.col("rounds") > 0, times).otherwise(F.array().cast("array<double>")))
        .select("doc_id", "text_hash", "source", "size", "source_size", "target", (F.col("size") * F.col("rounds")).alias("taken"), "positions")
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
    )
