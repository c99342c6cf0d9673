"""Selecting documents like a trusted target by importance resampling.

Two generative models of hashed word n-grams, one of target texts and one of
raw texts, give each document an importance: how much likelier it is as a
target text. Documents are then drawn without replacement by Gumbel top-k:
importance plus Gumbel noise, the k largest win.

Words are counted by the number of different words they follow, not by how
often they occur. A text copied a thousand times thus teaches no more than one
copy. A word equal to the one before it counts as a repeat, whatever it is.

A long text can hide a single foul sentence among many good ones, so the
importance of a document is the smaller of two log-ratios: the mean of all its
words, which does not depend on its length, and that of its least likely word.
Each is measured against a cutoff of its own, set on labelled texts that the
models have not seen, so an importance of -1 is the limit for both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.functions.ranking import global_rank
from skytrack.llm.shared import small_batches
from skytrack.runtime import materialize

TOKENS = re.compile(r"\w+|[^\w\s]+")
REPEAT, START = 7, 11
REMEMBERED = 500_000


class Hasher:
    """Turns texts into arrays of word hashes and remembers the words it has seen."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = TOKENS.findall(text.lower()) if text else []
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        for w in set(words).difference(self.known):
            self.known[w] = xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass"))
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words)).view(np.int64)
        repeats = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        hashes[repeats] = REPEAT
        return hashes


@dataclass
class ImportanceModel:
    """Log-ratio of target to raw probability per word hash, sorted; 0 for all others."""

    words: np.ndarray
    ratios: np.ndarray
    cutoffs: tuple[float, float] = (-np.inf, -np.inf)

    def parts(self, hashes: np.ndarray) -> tuple[float, float]:
        """The mean log-ratio of the words and the smallest one."""
        if not len(hashes) or not len(self.words):
            return 0.0, 0.0
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        ratios = np.where(self.words[place] == hashes, self.ratios[place], 0.0)
        return float(ratios.mean()), float(ratios.min())

    def importance(self, hashes: np.ndarray) -> float:
        return min(part / -cutoff for part, cutoff in zip(self.parts(hashes), self.cutoffs)) + 0.0


def cutoff_between(target: np.ndarray, others: np.ndarray) -> float:
    """A negative value below all but a thousandth of ``target``, midway to the next of ``others``."""
    low = min(0.0, float(np.quantile(target, 0.001, method="lower"))) if len(target) else 0.0
    below = others[others < low]
    return (low + float(below.max())) / 2 if len(below) else -np.inf


def train(labelled: DataFrame, max_documents: int = 20_000, smoothing: float = 0.5, least_contexts: int = 4) -> ImportanceModel:
    """Fit both models on rows of ``text`` and the boolean ``is_target``; all rows are raw text.

    A fifth of the texts is held out to set the cutoffs.

    About ``max_documents`` rows are read, chosen by a hash of the text. Rows
    with a null are ignored. Words seen after fewer than ``least_contexts``
    different words say nothing; the others, whose number the sample bounds,
    make up the model that the driver holds.
    """
    labelled = labelled.select("text", "is_target").where("text is not null and is_target is not null")
    share = min(1.0, max_documents / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    held_out = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            for is_target, texts in batch.groupby("is_target")["text"]:
                hashes = [np.append(START, hasher(t)) for t in texts]
                both = np.concatenate([np.stack([h[1:], h[:-1]], axis=1) for h in hashes])
                yield pd.DataFrame(both, columns=["word", "before"]).drop_duplicates().assign(is_target=is_target)

    small_batches(labelled.sparkSession)
    contexts = (
        chosen.where(~held_out).mapInPandas(pairs, "word long, before long, is_target boolean")
        .groupBy("word", "before")
        .agg(F.max("is_target").alias("is_target"))
        .groupBy("word")
        .agg(F.count("*").alias("raw"), F.count_if("is_target").alias("target"))
    )
    raw, target = contexts.agg(F.sum("raw"), F.sum("target")).first()
    rows = contexts.where(F.col("raw") >= least_contexts).toPandas().sort_values("word")
    expected = rows["raw"].to_numpy(float) * (target or 0) / (raw or 1)
    ratios = np.log((rows["target"].to_numpy(float) + smoothing) / (expected + smoothing))
    model = ImportanceModel(rows["word"].to_numpy(np.int64), ratios)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            parts = np.array([model.parts(hasher(t)) for t in batch["text"]], float).reshape(-1, 2)
            yield pd.DataFrame(parts, columns=["mean", "least"]).assign(is_target=batch["is_target"].to_numpy())

    seen = chosen.where(held_out).mapInPandas(measure, "mean double, least double, is_target boolean").toPandas()
    good = seen["is_target"].to_numpy(bool)
    mean, least = (cutoff_between(seen[part].to_numpy()[good], seen[part].to_numpy()[~good]) for part in ("mean", "least"))
    return ImportanceModel(model.words, model.ratios, (mean, least))


def resample(
    documents: DataFrame, model: ImportanceModel, size: int | None = None, cutoff: float = -1.0, sharpness: float = 75.0
) -> DataFrame:
    """One row per document row: doc_id, text_hash, importance and whether it is ``selected``.

    ``size`` documents are selected by Gumbel top-k over ``sharpness`` times
    the importance; by default as many as have an importance above ``cutoff``.
    The noise comes from a hash of doc_id and text, so reruns agree and equal
    rows have equal keys. Null, empty and wordless texts have importance 0, as
    have all texts under a model without words. Other columns are ignored.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = Hasher()
        for texts in batches:
            yield pd.Series([model.importance(hasher(t)) for t in texts], dtype="float64")

    small_batches(documents.sparkSession)
    uniform = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**52)) + 0.5) / 2.0**52
    scored = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.pandas_udf(score, "double")("text").alias("importance"), (-F.log(-F.log(uniform))).alias("noise")
    )
    key = F.col("importance") * sharpness + F.col("noise")
    ranked = global_rank(materialize(scored, "importance"), [key.desc(), F.col("doc_id"), F.col("text_hash")], kind="long")
    if size is None:
        size = ranked.where(F.col("importance") > cutoff).count()
    return ranked.select("doc_id", "text_hash", "importance", (F.col("rank") <= size).alias("selected"))
