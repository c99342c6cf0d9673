"""Repeated three-line passages, against a scan in document order."""

import random

from skytrack.llm.line_dedup import remove_repeated_lines


def starts(lines):
    return range(max(len(lines) - 2, min(len(lines), 1)))


def scan(pairs):
    first = {}
    for doc_id, text in pairs:
        lines = [x for x in (text or "").split("\n") if x.strip(" ")]
        for i in starts(lines):
            window = tuple(lines[i : i + 3])
            first[window] = min(first.get(window, (doc_id, i)), (doc_id, i))
    out = []
    for doc_id, text in pairs:
        lines = [x for x in (text or "").split("\n") if x.strip(" ")]
        covered = {j for i in starts(lines) if first[tuple(lines[i : i + 3])] < (doc_id, i) for j in range(i, min(i + 3, len(lines)))}
        kept = "\n".join(x for i, x in enumerate(lines) if i not in covered) if covered else text
        out.append((doc_id, kept, len(lines), len(covered)))
    return out


def compare(frame, pairs):
    got = [(r.doc_id, r.text, r.n_lines, r.n_removed) for r in remove_repeated_lines(frame).collect()]
    assert sorted(got, key=repr) == sorted(scan(pairs), key=repr)


def test_random_lines(documents):
    rng = random.Random(3)
    pairs = [(i, "\n".join(rng.choice(["a", "b", "c", "", "  ", "É d"]) for _ in range(rng.randint(0, 25)))) for i in range(60)]
    compare(documents(pairs), pairs)


def test_overlapping_repeats_merge_and_first_stays(documents):
    pairs = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\n\ny"), (3, "a\nb\nq"), (4, "a\nb\nc\nd")]
    rows = {r.doc_id: r for r in remove_repeated_lines(documents(pairs)).collect()}
    assert [rows[i].text for i in (1, 2, 3, 4)] == ["a\nb\nc\nd", "x\ny", "a\nb\nq", ""]


def test_copies_of_short_documents_go(documents):
    pairs = [(1, "a"), (2, "a\nb"), (3, "a"), (4, "a \n\nb\n"), (5, "b\na"), (6, "a\nb\nc")]
    rows = {r.doc_id: r for r in remove_repeated_lines(documents(pairs)).collect()}
    assert [rows[i].text for i in range(1, 7)] == ["a", "a\nb", "", "", "b\na", "a\nb\nc"]


def test_passages_inside_long_lines_go(documents):
    passage = "It rained. Who knew? Nobody did!"
    pairs = [(1, f"Early news. {passage} The end."), (2, f"Late news.\nMore. {passage} Good\nnight."), (3, f"{passage}\n"), (4, "It rained. Who knew? I did.")]
    rows = {r.doc_id: r for r in remove_repeated_lines(documents(pairs)).collect()}
    assert [rows[i].text for i in (1, 2, 3, 4)] == [pairs[0][1], "Late news.\nMore. Good\nnight.", "", pairs[3][1]]
    assert [(rows[i].n_lines, rows[i].n_removed) for i in (1, 2, 3, 4)] == [(5, 0), (7, 3), (3, 3), (3, 0)]


def test_texts_keep_the_character_that_marks_lines(documents):
    pairs = [(1, "a\nb\nc\uffff"), (2, "\nx\uffffy\n\na\nb\nc\uffff\nend\n"), (3, "\uffff"), (4, "a\nb\nc"), (5, "")]
    compare(documents(pairs), pairs)
    passage = "One。Two！ Three? "
    pairs = [(1, passage), (2, f"\uffff! No.  Yes.{passage}Four.\nFive. \nSix")]
    rows = {r.doc_id: r for r in remove_repeated_lines(documents(pairs + [(3, pairs[1][1].replace("\uffff", "-"))])).collect()}
    assert rows[2].n_lines == rows[3].n_lines and rows[2].text == pairs[1][1]


def test_odd_rows(documents):
    long = "\n".join(str(i % 700) for i in range(5000))
    pairs = [(1, None), (2, ""), (3, "\n\n\n\n"), (4, "a\nb\nc"), (4, "a\nb\nc"), (4, "z\na\nb\nc"), (9, long)]
    compare(documents(pairs, n_lines="text", lines=1, window=2), pairs)
    assert remove_repeated_lines(documents([])).count() == 0


def test_columns_are_kept(documents):
    frame = remove_repeated_lines(documents([(1, "a")], n_removed="old", later="l", source=None))
    assert frame.columns == ["doc_id", "later", "source", "text", "n_lines", "n_removed"]
    assert frame.first().later == "l"
