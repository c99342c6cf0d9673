"""Removal of every byte inside a long string that an earlier document has too.

1. Equal texts need no search: the document with the smallest doc_id speaks
   for all of them.
2. Anchors: in every run of ``length`` bytes, the 32-byte string with the
   smallest hash is an anchor. Equal runs have equal anchors, so only texts
   around anchors that several texts share can hold a repeated run.
3. Those surroundings are dealt to shards by anchor. Each shard builds a
   Burrows-Wheeler transform of its pieces and extends all suffix intervals
   backwards, one byte per step: step by step, common prefixes of growing
   length come out, and after ``length`` steps each interval left with several
   suffixes is a repeated run. Longer common prefixes are never computed.
4. The runs found are cut from the whole texts.

Anchors and pieces travel as packed arrays, one row per batch and shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.llm.shared import small_batches
from skytrack.runtime import free_shuffles, materialize

ANCHOR = 32
SHARD_BYTES = 4 << 20  # text per shard
SEEN = 300_000  # pieces that a task remembers, to settle copies among its own documents
LAST = 2**63 - 1  # stands for a null doc_id, which comes after all others


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text given as bytes."""
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    words = np.ndarray(len(text) - 7, np.uint64, np.ascontiguousarray(text), strides=(1,))  # the eight bytes from each place on
    hashes, factor, span = words * np.uint64(0xD6E8FEB86659FD93), 0x9E3779B97F4A7C15, 8
    while span < ANCHOR:
        hashes = hashes[:-span] * np.uint64(factor) + hashes[span:]
        factor, span = factor * factor % 2**64, 2 * span
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    width = length - ANCHOR + 1
    upper = (hashes >> np.uint64(32)).astype(np.uint32)  # half as much to compare; equals are all taken
    least = _sliding(upper, width, np.minimum)
    edge = np.zeros(width - 1, np.uint32)
    places = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == upper)
    return places, hashes[places].view(np.int64)


def repeated_runs(pieces: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(piece, offset) of each run of ``length`` bytes that a piece of a smaller owner has too."""
    sizes = np.array([len(p) + 1 for p in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64)
    ends, piece = np.cumsum(sizes) - 1, np.repeat(np.arange(len(pieces)), sizes)
    text += len(ends)
    text[ends] = np.arange(len(ends))  # every piece ends in a letter of its own
    n = len(text)
    # Suffix order by prefixes of doubling length; suffixes are sorted again only while others share their prefix.
    bits = int(text.max() + 1).bit_length()
    key, span = text + 1, 1
    while (span + 1) * bits < 63:
        key = key << bits
        key[:-span] |= text[span:] + 1
        span += 1
    order, rank, open_ = np.arange(n), np.empty(n, np.int64), np.arange(n)
    while len(open_):
        moved = np.argsort(key)
        suffixes, key = order[open_][moved], key[moved]
        order[open_] = suffixes
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[suffixes] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        open_ = open_[~(new & np.append(new[1:], True))]
        tied = order[open_]  # they have no piece's last letter among the first ``span``, so none ends there
        key, span = rank[tied] * n + rank[tied + span], 2 * span
    # The transform's letter before suffix order[i] leads to the suffix at rank[order[i] - 1].
    extended = rank[order - 1].astype(np.int32)
    first = text[order]
    letters = np.concatenate([[True], first[1:] != first[:-1]])
    interval = np.cumsum(letters, dtype=np.int32)
    for _ in range(length - 1):
        longer = np.empty(n, np.int32)
        longer[extended] = interval
        interval = np.cumsum(np.concatenate([[True], longer[1:] != longer[:-1]]) | letters, dtype=np.int32)
    starts = np.flatnonzero(np.concatenate([[True], interval[1:] != interval[:-1]]))
    smallest = np.minimum.reduceat(owners[piece[order]], starts)
    later = order[owners[piece[order]] > smallest[interval - 1]]
    return piece[later], later - (ends - sizes + 1)[piece[later]]


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _short(keys: np.ndarray) -> np.ndarray:
    """Half of each anchor's hash: enough to find candidates, which are compared in full later."""
    return (keys.view(np.uint64) >> np.uint64(32)).astype(np.uint32)


def _find_runs(texts: DataFrame, firsts: DataFrame, length: int) -> DataFrame:
    """(doc, text_id, runs): repeated runs in those ``texts`` (doc, text_id, text) that ``firsts`` (doc, text_id) names."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(32, total // SHARD_BYTES)

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(np.frombuffer(_bytes(t), np.uint8), length)[1] for t in batch["text"]]
            keys, ids = np.concatenate(found), np.repeat(batch["text_id"].to_numpy(np.int64), list(map(len, found)))
            shard = keys.view(np.uint64) % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            names, starts = np.unique(shard[order], return_index=True)
            cut = lambda a: [x.tobytes() for x in np.split(a[order], starts[1:])] if len(names) else []
            yield pd.DataFrame({"shard": names.astype(np.int64), "keys": cut(_short(keys)), "ids": cut(ids)})

    def shared(part: pd.DataFrame) -> pd.DataFrame:
        keys, ids = np.frombuffer(b"".join(part["keys"]), np.uint32), np.frombuffer(b"".join(part["ids"]), np.int64)
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        fresh = np.concatenate([[True], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])])
        keys, ids = keys[fresh], ids[fresh]
        again = np.zeros(len(keys), bool)
        again[1:] = keys[1:] == keys[:-1]
        again[:-1] |= again[1:]
        keys, ids = keys[again], ids[again]
        order = np.argsort(ids, kind="stable")
        names, starts = np.unique(ids[order], return_index=True)
        return pd.DataFrame({"text_id": names, "keys": [x.tobytes() for x in np.split(keys[order], starts[1:])] if len(names) else []})

    def cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[bytes, int] = {}  # pieces of this task with the smallest document that has them
        for batch in batches:
            rows = []
            if len(seen) > SEEN:
                seen.clear()
            for doc, text_id, text, keys in zip(batch["doc"], batch["text_id"], batch["text"], batch["keys"]):
                data, begin, end = _bytes(text), 0, 0
                places, own = anchors(np.frombuffer(data, np.uint8), length)
                chosen = np.isin(_short(own), np.frombuffer(b"".join(keys), np.uint32))
                for at, key in zip(places[chosen].tolist(), own[chosen].tolist()):
                    start = max(0, at - (length - ANCHOR))
                    piece = data[start : at + length]
                    if seen.get(piece, LAST) >= doc:
                        seen[piece] = doc
                        rows.append((key % shards, key, doc, text_id, start, None, piece))
                    elif start <= end:  # repeated as a whole; runs that touch become one
                        end = start + len(piece)
                    else:
                        rows.append((text_id % shards, None, doc, text_id, begin, end, None))
                        begin, end = start, start + len(piece)
                if end:
                    rows.append((text_id % shards, None, doc, text_id, begin, end, None))
            frame = pd.DataFrame(rows, columns=["shard", "key", "doc", "text_id", "start", "end", "piece"])
            yield frame.astype({"key": "Int64", "end": "Int64"})

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        settled = part["piece"].isna()
        out = [part.loc[settled, ["doc", "text_id", "start", "end"]].astype(np.int64)]
        part = part[~settled].sort_values("doc", ignore_index=True)
        docs, ids, starts = (part[c].to_numpy(np.int64) for c in ("doc", "text_id", "start"))
        piece, pieces = pd.factorize(part["piece"].to_numpy(object))
        owners = docs[np.unique(piece, return_index=True)[1]]  # of each piece's first row, so the smallest
        # A piece that an earlier document has too is repeated as a whole.
        whole = docs > owners[piece]
        sizes = np.array(list(map(len, pieces)), np.int64)[piece]
        out.append(pd.DataFrame({"doc": docs[whole], "text_id": ids[whole], "start": starts[whole], "end": (starts + sizes)[whole]}))
        # The others can only share runs with different pieces around the same anchor.
        first = pd.DataFrame({"key": part["key"], "piece": piece}).drop_duplicates()
        partly = np.unique(first.loc[first.duplicated("key", keep=False), "piece"])
        if len(partly):
            found, offsets = repeated_runs([pieces[i] for i in partly], owners[partly], length)
            runs = pd.DataFrame({"piece": partly[found], "offset": offsets})
            rows = pd.DataFrame({"piece": piece, "doc": docs, "text_id": ids, "start": starts})[~whole].merge(runs, on="piece")
            rows["start"] += rows["offset"]
            out.append(rows.assign(end=rows["start"] + length)[["doc", "text_id", "start", "end"]])
        return pd.concat(out).drop_duplicates()

    packed = texts.select("text_id", "text").mapInPandas(find_anchors, "shard long, keys binary, ids binary")
    keys = packed.groupBy("shard").applyInPandas(shared, "text_id long, keys binary")
    keys = keys.groupBy("text_id").agg(F.collect_list("keys").alias("keys"))
    keys = materialize(firsts.join(keys, "text_id"), "shared-anchors")
    free_shuffles(texts.sparkSession)
    pieces = texts.join(keys, ["doc", "text_id"]).select("doc", "text_id", "text", "keys")
    pieces = pieces.mapInPandas(cut_pieces, "shard long, key long, doc long, text_id long, start long, end long, piece binary")
    runs = pieces.groupBy("shard").applyInPandas(compare, "doc long, text_id long, start long, end long")
    return runs.groupBy("doc", "text_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))


def remove_repeated_strings(documents: DataFrame, length: int = 50) -> DataFrame:
    """One row per document row: doc_id, n_bytes, n_removed, n_spans and the bytes ``kept``.

    A byte goes if a string of ``length`` bytes that covers it also starts in a
    document with a smaller doc_id. Strings are judged on the input and end
    with their document. Null texts are empty. Rows with equal doc_id are one
    document and do not remove from each other; those without doc_id come
    last. What is kept need not be valid UTF-8, so it is returned as binary.
    Other columns are ignored.
    """
    small_batches(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.coalesce("doc_id", F.lit(LAST)).cast("long").alias("doc"), "doc_id", text.alias("text"), F.xxhash64(text).alias("text_id"))
    hashed = rows.select("doc", "text_id", F.md5(F.col("text").cast("binary")).alias("digest")).distinct()
    firsts = materialize(hashed.join(hashed.groupBy("digest").agg(F.min("doc").alias("first")), "digest").select("doc", "text_id", "first"), "first-texts")
    runs = _find_runs(rows.select("doc", "text_id", "text"), firsts.where("doc = first").select("doc", "text_id").distinct(), length)
    known = materialize(firsts.join(runs, ["doc", "text_id"], "left").where("doc > first or runs is not null"), "repeated-strings")
    free_shuffles(documents.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, copy, runs in zip(batch["doc_id"], batch["text"], batch["copy"], batch["runs"]):
                data = np.frombuffer(_bytes(text), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if copy and len(data) >= length:
                    change[0] = 1
                elif runs is not None:
                    np.add.at(change, [r["start"] for r in runs], 1)
                    np.add.at(change, [r["end"] for r in runs], -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((None if pd.isna(doc_id) else int(doc_id), len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            frame = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
            yield frame.astype({"doc_id": "Int64"})

    joined = rows.join(known, ["doc", "text_id"], "left").select("doc_id", "text", F.coalesce(F.col("doc") > F.col("first"), F.lit(False)).alias("copy"), "runs")
    return joined.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
