"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut it into
pieces, which the forward algorithm computes from left to right; a text's is
the product over its words. The most probable language wins.

Words are scored once per task and remembered; new words of equal length go
through the forward algorithm together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.llm.shared import small_batches

LETTERS = re.compile(r"[^\W\d_]+")
SPACE = "▁"
LONGEST = 32  # longer runs of letters are scored in parts of this length
UNSEEN = 1e-9  # probability of a character outside the vocabulary, alike in all languages
REMEMBERED = 500_000
BASE = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier that spreads pieces over 64 bits


def _piece_key(piece: str) -> int:
    key = 0
    for c in piece:
        key = (key * int(BASE) + ord(c)) % 2**64
    return key


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, long ones in parts."""
    words = LETTERS.findall(text.lower()) if text else []
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [w[i : i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]


class PieceModel:
    """Piece probabilities of each language, and word scores from them."""

    def __init__(self, pieces: list[str], languages: list[str], counts: np.ndarray, smoothing: float = 0.1):
        """``counts`` has a row per piece and a column per language."""
        self.languages = languages
        self.longest = max(map(len, pieces))
        smoothed = counts + smoothing
        keys = np.array([_piece_key(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.probability = keys[order], (smoothed / smoothed.sum(axis=0))[order]

    def forward(self, words: list[str]) -> np.ndarray:
        """Log-probabilities of words of equal length: a row per word, a column per language."""
        n = len(words[0]) + 1
        letters = np.array([SPACE + w for w in words], f"U{n}").view(np.uint32).reshape(-1, n).astype(np.uint64)
        total = np.zeros((n + 1, len(words), len(self.languages)))
        total[0] = 1
        for start in range(n):
            key = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(n, start + self.longest) + 1):
                key = key * BASE + letters[:, end - 1]
                place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                is_piece = self.keys[place] == key
                found = np.flatnonzero(is_piece)
                total[end, found] += total[start, found] * self.probability[place[found]]
                if end == start + 1:
                    total[end, ~is_piece] += total[start, ~is_piece] * UNSEEN
        return np.log(total[n])

    def scorer(self):
        """A function from texts to (languages by probability, best first to last column) rows."""
        known: dict[str, int] = {}
        table = np.empty((0, len(self.languages)))

        def score(texts: list[str | None]) -> list[np.ndarray | None]:
            nonlocal table
            words = [words_of(t) for t in texts]
            if len(known) >= REMEMBERED:
                known.clear()
                table = table[:0]
            by_length: dict[int, list[str]] = {}
            for w in {w for own in words for w in own}.difference(known):
                by_length.setdefault(len(w), []).append(w)
            parts = [table]
            for same in by_length.values():
                known.update(zip(same, range(len(known), len(known) + len(same))))
                parts.append(self.forward(same))
            table = np.concatenate(parts)
            return [table[[known[w] for w in own]].sum(axis=0) if own else None for own in words]

        return score


def train(documents: DataFrame, model_path: str, max_documents: int = 4000) -> PieceModel:
    """Learn piece probabilities from ``text`` and ``lang``; rows with a null in either are ignored.

    About ``max_documents`` per language are read, chosen by a hash of the
    text; their whole texts count. The counts that reach the driver are
    bounded by languages times vocabulary.
    """
    labelled = documents.select("text", "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().orderBy("lang").collect()
    with open(model_path, "rb") as file:
        model = file.read()
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for t in texts for w in words_of(t))
                found: Counter[int] = Counter()
                for n, ids in zip(words.values(), encoder.encode(list(words), num_threads=1)):
                    for i in ids:
                        found[i] += n
                yield pd.DataFrame({"lang": lang, "piece": list(found), "n": list(found.values())})

    small_batches(documents.sparkSession)
    share = F.coalesce(*[F.when(F.col("lang") == r["lang"], F.lit(max_documents / r["count"])) for r in sizes], F.lit(1.0))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    rows = chosen.mapInPandas(count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    languages = [r["lang"] for r in sizes]
    counts = np.zeros((len(pieces), len(languages)))
    for r in rows.toLocalIterator():
        counts[r["piece"], languages.index(r["lang"])] = r["n"]
    return PieceModel(pieces, languages, counts)


def identify(documents: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row, from its whole text alone.

    ``score`` is the probability of the predicted language among those learned.
    A text that is null or has no letter is ``und`` with score 0, as is every
    text if nothing was learned; of equally probable languages the first by
    name is taken. Other columns are ignored.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = model.scorer()
        for texts in batches:
            rows = []
            for text, total in zip(texts, score(list(texts)) if model.languages else [None] * len(texts)):
                if total is None or not any(map(str.isalpha, text)):  # numerals like ½ are no letters
                    rows.append(("und", 0.0))
                else:
                    best = int(total.argmax())
                    rows.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    small_batches(documents.sparkSession)
    predicted = documents.select("doc_id", F.pandas_udf(predict, "lang_pred string, score double")("text").alias("p"))
    return predicted.select("doc_id", "p.lang_pred", "p.score")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its number."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
