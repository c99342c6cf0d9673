"""Repeated strings against a table of all strings of the documents."""

import random

import pytest

from skytrack.llm.substring_dedup import remove_repeated_strings


def by_table(pairs, length=50):
    first = {}
    order = lambda doc: 2**63 if doc is None else doc
    for doc, text in pairs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            s = data[i : i + length]
            first[s] = min(first.get(s, 2**64), order(doc))
    out = []
    for doc, text in pairs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < order(doc):
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_against_table(spark, documents, seed):
    rng = random.Random(seed)
    letters = "ab" if seed == 2 else "abcdefgh é\n"
    draw = lambda n: "".join(rng.choice(letters) for _ in range(n))
    shared = [draw(rng.choice([48, 49, 50, 51, 70, 300])) for _ in range(15)]
    pairs = [(i, draw(rng.randint(0, 80)) + rng.choice(shared) + draw(rng.randint(0, 60)) + rng.choice(shared)[rng.randint(0, 9) :]) for i in range(60)]
    pairs += [(70, pairs[3][1]), (2, None), (71, ""), (72, "x" * 3000), (73, "y" + "x" * 70), (None, pairs[5][1]), (None, draw(90)), (4, pairs[4][1]), (74, "ab" * 40), (75, "ab" * 25)]
    rows = [tuple(r) for r in remove_repeated_strings(documents(pairs, text_id=1, doc="d")).collect()]
    assert sorted(((*r[:4], bytes(r[4])) for r in rows), key=repr) == sorted(by_table(pairs), key=repr)


def test_empty_table(documents):
    assert remove_repeated_strings(documents([])).count() == 0
