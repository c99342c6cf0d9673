"""Scores of texts under an n-gram language model learned from the same table.

1. Texts become blocks of word numbers with their distinct words, written once.
2. Every block sends each of its different n-grams once, with its count in the
   training texts, to the n-gram's shard. However frequent an n-gram or a
   context is, a shard gets it once a block, and a context's successors are
   spread over several shards.
3. A shard puts the counts into one level of a trie: contexts and the pointers
   to their successors are rising numbers in Elias-Fano code, successors are
   numbers relative to their context, counts are codes of the values that occur.
   Searches among a context's successors answer what each block asked for.
4. Blocks smooth the counts they get back: an n-gram's probability is its count
   plus ``PRIOR`` times the shorter n-gram's probability, over the count of its
   context plus ``PRIOR``. The shortest is a word on its own.

The model is never in one place; it grows with the texts and so do the shards.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.llm.shared import small_batches
from skytrack.runtime import materialize

BLOCK_BYTES = 9_000_000  # text per block
SHARD_TOKENS = 1_000_000  # tokens of the table per shard
SPREAD = 16  # shards that hold the successors of one context
PRIOR = 1000.0
LAST = 2**63 - 1  # stands for a null doc_id
END = b"\n"  # no word holds it

MIX = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)


# The trie --------------------------------------------------------------------


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _unpack(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}") if count else np.empty(0, np.uint8)


def _pack_keys(keys: np.ndarray) -> bytes:
    """Differences of 64-bit keys, all first bytes first, then all second ones; those of rising keys compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_keys(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def encode_rising(values: np.ndarray, universe: int) -> tuple[int, bytes, bytes]:
    """Elias-Fano code of rising numbers below ``universe``: width of the lower parts, these, and the upper ones in unary."""
    width = next((w for w in (32, 16, 8) if universe >> w >= len(values) // 8 + 1), 0)
    values = values.astype(np.uint64)
    lower = values.astype(f"u{width // 8}") if width else values[:0]
    upper = (values >> np.uint64(width)).astype(np.int64)
    bits = np.zeros(len(values) + int(upper[-1]) + 1 if len(values) else 0, bool)
    bits[upper + np.arange(len(values))] = True
    return width, lower.tobytes(), np.packbits(bits).tobytes()


def decode_rising(width: int, lower: bytes, upper: bytes) -> np.ndarray:
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(upper, np.uint8)))
    values = (ones - np.arange(len(ones))).astype(np.uint64) << np.uint64(width)
    return values | np.frombuffer(lower, f"u{width // 8}") if width else values


class Level:
    """n-grams of one length: keys hold the context in their upper half and the successor in the lower."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys`` are distinct and rising."""
        contexts = keys >> HALF
        first = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])[: len(keys)])
        self.contexts = encode_rising(contexts[first], 1 << 32)
        self.pointers = encode_rising(np.append(first, len(keys)), len(keys) + 1)
        self.successors = keys.astype(np.uint32).tobytes()
        self.values, codes = np.unique(counts, return_inverse=True)
        self.codes = _pack(codes)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Counts of ``keys``, 0 for those that are not here."""
        contexts, pointers = decode_rising(*self.contexts), decode_rising(*self.pointers).astype(np.int64)
        successors = np.frombuffer(self.successors, np.uint32)
        codes = _unpack(self.codes, len(successors))
        found = np.zeros(len(keys), np.int64)
        if not len(successors):
            return found
        wanted = keys >> HALF
        at = np.searchsorted(contexts, wanted).clip(max=len(contexts) - 1)
        asked = np.flatnonzero(contexts[at] == wanted)
        low, high = pointers[at[asked]], pointers[at[asked] + 1] - 1
        successor = keys[asked].astype(np.uint32)
        while (low < high).any():  # all contexts' successors are searched side by side
            middle = (low + high) // 2
            after = (successors[middle] < successor) & (low < high)
            low, high = np.where(after, middle + 1, low), np.where(after, high, middle)
        hit = successors[low] == successor
        found[asked[hit]] = self.values[codes[low[hit]]]
        return found


# Blocks ------------------------------------------------------------------------


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per block: documents, their token counts and training flags, words and tokens."""
    docs, sizes, train, words, tokens, size = [], [], [], {END: 0}, array("I"), 0

    def block() -> pd.DataFrame:
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        numbers = np.array(tokens, np.uint32)
        planes = [(numbers >> shift & 255).astype(np.uint8).tobytes() for shift in range(0, max(len(words) - 1, 1).bit_length(), 8)]
        flags = np.array(train, bool).tobytes()
        row = np.array(docs, np.int64).tobytes(), np.array(sizes, np.int64).tobytes(), flags, hashes.tobytes(), planes, len(tokens)
        return pd.DataFrame([row], columns=["docs", "sizes", "train", "words", "tokens", "n_tokens"])

    for batch in batches:
        for doc, text, training in zip(batch["doc"], batch["text"], batch["train"]):
            text = text or b""
            found = text.lower().split()
            tokens.extend([words.setdefault(w, len(words)) for w in found])
            tokens.append(0)
            docs.append(doc)
            sizes.append(len(found) + 1)
            train.append(training)
            size += len(text) + 1
            if size >= BLOCK_BYTES:
                yield block()
                docs, sizes, train, words, tokens, size = [], [], [], {END: 0}, array("I"), 0
    if docs:
        yield block()


class Block:
    """The tokens of a block's documents in a row; each document follows an end."""

    def __init__(self, row):
        self.docs, self.sizes = np.frombuffer(row.docs, np.int64), np.frombuffer(row.sizes, np.int64)
        self.train = np.repeat(np.frombuffer(row.train, bool), self.sizes)
        self.words = np.frombuffer(row.words, np.uint64)
        self.tokens = sum(np.frombuffer(plane, np.uint8).astype(np.int64) << 8 * i for i, plane in enumerate(row.tokens))

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys of the n-grams that end at the tokens, each token's key, and which tokens have one.

        An n-gram may begin with the end before its document, but not further back.
        """
        if order == 1:
            return self.words, self.tokens, np.ones(len(self.tokens), bool)
        words = self.words[self.tokens]
        context, complete = np.zeros(len(words), np.uint64), np.ones(len(words), bool)
        for back in range(order - 1, 0, -1):
            earlier = np.concatenate([np.full(back, self.words[0]), words[:-back]])[: len(words)]
            context = (context ^ earlier) * MIX
            context ^= context >> HALF
            if back < order - 1:
                complete &= earlier != self.words[0]
        keys = context & ~np.uint64(2**32 - 1) | words & np.uint64(2**32 - 1)
        distinct, number = np.unique(keys[complete], return_inverse=True)
        numbers = np.zeros(len(words), np.int64)
        numbers[complete] = number
        return distinct, numbers, complete


def _by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of ``keys`` by shard, the shards that have some, and where each begins in that order."""
    shard = ((keys >> HALF) + keys % np.uint64(SPREAD) * np.uint64(0x9E3779B1)) % np.uint64(shards)
    order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
    names, starts = np.unique(shard[order], return_index=True)
    return order, names.astype(np.int64), starts


def _counts(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """(block, level, shard, counts, words): training counts of each block's n-grams, by shard; words known to the shard."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = Block(row)
                keys, numbers, complete = block.grams(order)
                counts = np.bincount(numbers[complete & block.train], minlength=len(keys))
                by_shard, names, starts = _by_shard(keys, shards)
                parts = zip(np.split(keys[by_shard], starts[1:]), np.split(counts[by_shard], starts[1:]))
                packed = [(_pack_keys(k), _pack(c)) for k, c in parts] if len(keys) else []
                yield pd.DataFrame(packed, columns=["keys", "counts"]).assign(shard=names, block=row.block)

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        keys = list(map(_unpack_keys, part["keys"]))
        counts = np.concatenate([_unpack(c, len(k)) for k, c in zip(keys, part["counts"])]).astype(np.int64)
        every = np.concatenate(keys)[counts > 0]
        rising = np.argsort(every, kind="stable")
        every, counts = every[rising], counts[counts > 0][rising]
        starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[: len(every)])
        level = Level(every[starts], np.add.reduceat(counts, starts) if len(starts) else counts)
        known = [len(starts)] + [0] * (len(part) - 1)
        answers = [_pack(level.find(k)) for k in keys]
        return pd.DataFrame({"block": part["block"], "level": order, "shard": part["shard"], "counts": answers, "words": known})

    asked = blocks.mapInPandas(ask, "keys binary, counts binary, shard long, block long")
    return asked.groupBy("shard").applyInPandas(answer, "block long, level int, shard long, counts binary, words long")


def score_texts(documents: DataFrame, training: Column, order: int = 2, prior: float = PRIOR) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Words are what white space separates, with A-Z lower-cased; each text ends
    in one more token. The model learns from the rows for which ``training``
    is true. ``score`` is the log10 probability of the text by n-grams of up to
    ``order`` tokens, ``base_score`` by single tokens, ``n_known`` counts tokens
    that occur in the training texts. A null text is empty. Rows may repeat or
    lack a doc_id. Other columns are ignored.
    """
    spark = documents.sparkSession
    small_batches(spark)
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), F.col("text").cast("binary").alias("text"),
        F.coalesce(training, F.lit(False)).alias("train"),
    )
    layout = "docs binary, sizes binary, train binary, words binary, tokens array<binary>, n_tokens long"
    blocks = rows.mapInPandas(_blocks, layout).withColumn("block", F.monotonically_increasing_id())
    blocks = materialize(blocks, "token-blocks")
    shards = (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // SHARD_TOKENS + 1
    words = materialize(_counts(blocks, 1, shards), "word-counts")
    counts = words
    for length in range(2, order + 1):
        counts = counts.union(_counts(blocks, length, shards))
    distinct = words.agg(F.sum("words")).first()[0] or 0
    total = blocks.select("sizes", "train").mapInPandas(_training_tokens, "n long").agg(F.sum("n")).first()[0] or 0

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts = Block(next(block.itertuples()))
        scores, known, context = [], None, None
        for length in range(1, order + 1):
            keys, numbers, complete = texts.grams(length)
            by_shard, names, starts = _by_shard(keys, shards)
            sizes = dict(zip(names.tolist(), np.diff(np.append(starts, len(keys))).tolist()))
            parts = answers[answers["level"] == length].sort_values("shard")
            found = np.empty(len(keys), np.int64)
            if len(keys):
                found[by_shard] = np.concatenate([_unpack(c, sizes[s]) for s, c in zip(parts["shard"], parts["counts"])])
            count = np.where(complete, found[numbers] if len(keys) else 0, 0)
            if length == 1:
                known, probability = count > 0, (count + 0.5) / (total + 0.5 * (distinct + 1))
                scores.append(np.log10(probability))
                before = found[0]  # an end comes before the first token
            else:
                smoothed = (count + prior * probability) / (context + prior)
                probability = np.where(complete, smoothed, probability)
                before = 0
            context = np.concatenate([[before], count[:-1]])
        scores.append(np.log10(probability))
        firsts = np.cumsum(texts.sizes) - texts.sizes
        base, best = (np.add.reduceat(s, firsts) for s in scores)
        return pd.DataFrame({
            "doc": texts.docs, "n_tokens": texts.sizes, "n_known": np.add.reduceat(known.astype(np.int64), firsts),
            "train_tokens": total, "base_score": base, "score": best,
        })

    scored = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(
        score, "doc long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumn("doc_id", F.when(F.col("doc") != LAST, F.col("doc"))).select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def _training_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pairs = zip(batch["sizes"], batch["train"])
        yield pd.DataFrame({"n": [int(np.frombuffer(s, np.int64)[np.frombuffer(t, bool)].sum()) for s, t in pairs]})
