"""Exact token counts of texts and of their prefixes, for budgets and truncation.

The tokenizer (a SentencePiece BPE model) reads a space as part of the word
after it, and no piece has a space after another character. So a text's
tokens are those of its words, each with the spaces before it, and the count
at the end of every word is a running total. Inside a word, dynamic
programming finds the count of each prefix: the last token of a prefix is the
one piece that the tokenizer keeps apart from the last token before it, and
the count is one more than there. Whether a cut fits a budget then follows
from stored counts, without encoding the text again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.llm.shared import small_batches

SPACE = "▁"  # how the model writes a space
# Words remembered per Python worker; beyond that the memory starts anew.
REMEMBERED = 500_000


class PrefixCounter:
    """Counts the tokens that a SentencePiece BPE model gives for texts and their prefixes."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
            raise ValueError("the model has pieces that span words or lines")
        self.longest = max(map(len, pieces))
        self.line_feed = len(self.model.encode("\n"))
        self.words: dict[str, int] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def bare(self, text: str) -> list[int]:
        """Tokens of ``text`` without the space that the model puts first: no piece spans a line feed."""
        return self.model.encode("\n" + text)[self.line_feed :]

    @staticmethod
    def split(text: str) -> list[str]:
        """Words with all spaces before them but one; the text begins as if after a space."""
        parts = text.replace(SPACE, " ").split(" ")
        if "" not in parts:
            return parts
        words, spaces = [], 0
        for part in parts[:-1]:
            if part:
                words.append(" " * spaces + part)
                spaces = 0
            else:
                spaces += 1
        return [*words, " " * spaces + parts[-1]]

    def totals(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """For each text, the token count of every beginning that ends with a word; the last is the text's own."""
        words = [self.split(t) if t else [] for t in texts]
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        # The model adds a space to all texts but the empty one, which stands for a lone space here.
        self.words[""] = len(self.bare(SPACE))
        new = list({w for own in words for w in own}.difference(self.words))
        self.words.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        return [np.fromiter(map(self.words.__getitem__, own), np.int32, len(own)).cumsum(dtype=np.int32) for own in words]

    def counts(self, texts: Sequence[str | None]) -> list[int]:
        """The token count of each text."""
        return [int(t[-1]) if len(t) else 0 for t in self.totals(texts)]

    def _keeps_apart(self, left: str, right: str) -> bool:
        """Whether the tokenizer gives ``left`` and ``right`` as separate tokens when they meet."""
        if (left, right) not in self.apart:
            if len(self.apart) >= REMEMBERED:
                self.apart.clear()
            own = [t for piece in (left, right) if piece for t in self._tokens(piece)]
            self.apart[left, right] = self.bare(left + right) == own
        return self.apart[left, right]

    def _tokens(self, piece: str) -> list[int]:
        known = self.model.piece_to_id(piece)
        return self.bare(piece) if known == self.model.unk_id() else [known]

    def prefixes(self, word: str) -> Iterator[int]:
        """The token count of each prefix of an item of ``split``, from one character on."""
        text = SPACE + word.replace(" ", SPACE)
        last, counts = [""], [0]
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                known = self.model.piece_to_id(piece) != self.model.unk_id()
                if (known or len(piece) == 1) and self._keeps_apart(last[start], piece):
                    last.append(piece)
                    counts.append(counts[start] + len(self._tokens(piece)))
                    break
            if end > 1:
                yield counts[end]

    def fit(self, text: str | None, budget: int) -> int:
        """Characters of ``text`` up to the first prefix of more than ``budget`` tokens."""
        done, used = 0, 0
        for number, word in enumerate(self.split(text) if text else []):
            tokens = self.words.get(word) or len(self.model.encode(word) if word else self.bare(SPACE))
            if used + tokens > budget or len(word) > 1 and used + len(word.encode()) + 1 > budget:
                done += 1 if number and used + len(self.bare(SPACE)) <= budget else 0
                for count in self.prefixes(word):
                    if used + count > budget:
                        return done
                    done += 1
                if used + tokens > budget:
                    return done
            else:
                done += len(word) + (number > 0)
            used += tokens
        return done


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def prefix_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ends, tokens): token counts of every beginning of a text that ends with a word.

    Written once, they answer questions about any budget, such as
    :func:`cut_to_budget`, without the tokenizer. ``ends`` are lengths in
    characters. Null and empty texts have empty lists.
    """
    model = _read(model_path)

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter(model)
        for texts in batches:
            words = [counter.split(t) if t else [] for t in texts]
            ends = [np.fromiter((len(w) + 1 for w in own), np.int32, len(own)).cumsum(dtype=np.int32) - 1 for own in words]
            yield pd.DataFrame({"ends": ends, "tokens": counter.totals(texts)})

    small_batches(documents.sparkSession)
    return documents.select("doc_id", F.pandas_udf(measure, "ends array<int>, tokens array<int>")("text").alias("p")).select("doc_id", "p.*")


def cut_to_budget(prefixes: DataFrame, budget: int) -> DataFrame:
    """(doc_id, n_tokens, n_chars): the longest beginning of whole words within ``budget`` tokens."""
    fitting = F.size(F.filter("tokens", lambda t: t <= budget)) - 1
    at = lambda name: F.when(fitting >= 0, F.get(name, fitting)).otherwise(0)
    return prefixes.select("doc_id", at("tokens").alias("n_tokens"), at("ends").alias("n_chars"))


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """One row per document row: doc_id, n_bytes, n_tokens, over_limit, fitting_chars.

    Counts are those of the whole text without begin or end tokens, exactly as
    the library gives them. ``fitting_chars`` is the length of the longest
    beginning of the text that stays within ``limit`` tokens throughout. Null
    and empty texts have no bytes and no tokens. Other columns are ignored.
    The model is read here and sent with the code, so executors need no file.
    """
    model = _read(model_path)

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter(model)
        for texts in batches:
            tokens = counter.counts(texts)
            fitting = [len(t or "") if n <= limit else counter.fit(t, limit) for t, n in zip(texts, tokens)]
            yield pd.DataFrame({"tokens": tokens, "fitting": fitting})

    small_batches(documents.sparkSession)
    measured = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.pandas_udf(measure, "tokens long, fitting long")("text").alias("m"),
    )
    return measured.select(
        "doc_id", "n_bytes", F.col("m.tokens").alias("n_tokens"), (F.col("m.tokens") > limit).alias("over_limit"), F.col("m.fitting").alias("fitting_chars")
    )
