"""Word scores against listing every segmentation; predictions on built sentences."""

import itertools
import math
import os

import numpy as np
import pytest

from skytrack.llm.language_id import UNSEEN, PieceModel, identify, train, words_of

PIECES = ["▁", "a", "b", "▁a", "ab", "ba", "▁ab", "bab"]


def every_way(word, probability):
    """Sum over all ways to cut the word into pieces."""
    marked, total = "▁" + word, 0.0
    for cuts in itertools.product([0, 1], repeat=len(marked) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(marked)]
        parts = [marked[a:b] for a, b in zip([0, *ends], ends)]
        total += math.prod(probability.get(p, UNSEEN if len(p) == 1 else 0.0) for p in parts)
    return total


def test_forward_sums_all_segmentations():
    counts = np.random.default_rng(3).integers(0, 50, (len(PIECES), 2)).astype(float)
    model = PieceModel(PIECES, ["x", "y"], counts)
    share = (counts + 0.1) / (counts + 0.1).sum(axis=0)
    for words in (["abab", "baba", "éabé"], ["a"], ["babababab", "aaaaaaaaa"]):
        for word, got in zip(words, model.forward(words)):
            for k in (0, 1):
                assert got[k] == pytest.approx(math.log(every_way(word, dict(zip(PIECES, share[:, k])))))


def test_words():
    assert words_of("L'Été 3x_y " + "z" * 70) == ["l", "été", "x", "y", "z" * 32, "z" * 32, "z" * 6]
    assert words_of(None) == words_of("12 !?") == []


def test_sentences_and_odd_rows(spark, documents):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = {"en": "the house and the garden are near the river", "de": "das haus und der garten sind nicht weit vom fluss"}
    rows = [(i, text, lang) for i, (lang, text) in enumerate(known.items())] + [(8, None, "fr"), (9, "quelle maison", None)]
    model = train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), tokenizer)
    assert model.languages == ["de", "en"]
    pairs = [(1, "The river AND the house"), (2, "der fluss und das haus"), (3, None), (4, ""), (5, "42 !"), (6, "² ½ ①"), (1, "und nicht " * 40_000), (None, "the")]
    got = {(r.doc_id, r.lang_pred) for r in identify(documents(pairs, lang="en", score=2), model).collect()}
    assert got == {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "und"), (1, "de"), (None, "en")}
    assert all(0 <= r.score <= 1 for r in identify(documents(pairs), model).collect())
    nothing = train(spark.createDataFrame([], "doc_id bigint, text string, lang string"), tokenizer)
    assert {r.lang_pred for r in identify(documents([(1, "text")]), nothing).collect()} == {"und"}


def test_held_out_accuracy(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = train(documents.where("doc_id % 3 > 0"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = identify(documents.where("doc_id % 3 = 0"), model).join(documents.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
