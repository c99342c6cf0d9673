"""Token counts and fitting prefixes against encoding every prefix with the library."""

import os
import random

import pytest
import sentencepiece

from skytrack.llm.token_counts import PrefixCounter, count_tokens, cut_to_budget, prefix_tokens

PARTS = ["a", "b", "the", "ing", " ", " ", "\n", "é", "▁", "<s>", "<0x0A>", "日", "🙂", "\t", "Zx", "0", ".", ","]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_and_prefixes(model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    with open(model_path, "rb") as file:
        counter = PrefixCounter(file.read())
    rng = random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 10))) for _ in range(1500)]
    assert counter.counts(texts) == [len(library.encode(t)) for t in texts]
    for text in texts[:400]:
        counts = [len(library.encode(text[:n])) for n in range(len(text) + 1)]
        for budget in (0, 1, 3, 6):
            assert counter.fit(text, budget) == next((n - 1 for n, c in enumerate(counts) if c > budget), len(text))


def test_odd_rows(documents, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = [None, "", " ", "a  b ", "x" * 30_000, "word " * 9000, "é\n\n"]
    rows = count_tokens(documents([(i, t) for i, t in enumerate(texts)] + [(3, "a  b ")], n_tokens=1, m="m"), model_path).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = texts[r.doc_id] or ""
        n = len(library.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 4096)
        assert r.fitting_chars == len(text) or len(library.encode(text[: r.fitting_chars])) <= 4096 < len(library.encode(text[: r.fitting_chars + 1]))
    assert count_tokens(documents([]), model_path).count() == 0


def test_stored_prefixes_answer_any_budget(documents, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = [None, "", "one", "The quick  brown fox,\njumps over", " a b ", "x" * 300 + " y"]
    prefixes = prefix_tokens(documents(list(enumerate(texts)), tokens=1), model_path).cache()
    for r in prefixes.collect():
        text = texts[r.doc_id] or ""
        assert [len(library.encode(text[:end])) for end in r.ends] == r.tokens
        assert (r.ends[-1:] or [0]) == [len(text)]
    for budget in (0, 2, 5, 1000):
        for r in cut_to_budget(prefixes, budget).collect():
            text = texts[r.doc_id] or ""
            assert len(library.encode(text[: r.n_chars])) == r.n_tokens <= budget
            assert r.n_chars == len(text) or len(library.encode(text)) > budget
