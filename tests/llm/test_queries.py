"""The corpus reports over whole tables: column types, rows and digests."""

import base64
import hashlib
import os
import re
from collections import defaultdict
from itertools import groupby

import pytest

from skytrack.llm import queries

COLUMNS = {
    "benchmark_hits": "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    "repeated_strings": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "document_tokens": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "near_duplicate_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "archived_pages": "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    "repeated_lines": "doc_id bigint, n_lines int, n_removed int, text string",
    "near_vector_groups": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "quality_selection": "doc_id bigint, importance double, kept boolean",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "text_scores": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    "ranked_documents": "item_id bigint, rank int, doc_id bigint, score bigint",
    "whitened_vectors": "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


@pytest.fixture(scope="module")
def report(spark, folder):
    found = {}

    def build(name):
        if name not in found:
            frame = getattr(queries, name)(spark, folder)
            found[name] = frame.dtypes, frame.collect()
        return found[name]

    return build


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_and_rows(report, texts, name):
    types, rows = report(name)
    assert ", ".join(" ".join(t) for t in types[: COLUMNS[name].count(",") + 1]) == COLUMNS[name]
    if types[0][0] == "doc_id":
        assert sorted(r.doc_id for r in rows) == list(texts)


def test_benchmark_digests(spark, folder, report, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item in spark.read.parquet(os.path.join(folder, "benchmark.parquet")).collect():
        w = words(item.text)
        for i in range(max(len(w) - 9, min(len(w), 1))):
            windows[tuple(w[i : i + 10])].add(str(item.item_id))
    lengths = {len(w) for w in windows}
    for r in report("benchmark_hits")[1]:
        w, hit, items = words(texts[r.doc_id]), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(r)[1:6] == (len(w), len(hit), len(items), digest, bool(hit))


def test_substring_digests(report, texts):
    first = {}
    for doc_id, text in texts.items():
        data = text.encode()
        for i in range(len(data) - 49):
            first.setdefault(hash(data[i : i + 50]), doc_id)
    for r in report("repeated_strings")[1]:
        data = texts[r.doc_id].encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[hash(data[i : i + 50])] < r.doc_id:
                gone[i : i + 50] = b"\1" * 50
        kept = hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()
        assert tuple(r)[1:5] == (len(data), sum(gone), sum(k for k, _ in groupby(gone)), kept)


def test_archive_digests(spark, folder, report):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    for r in report("archived_pages")[1]:
        data = pages.pop(r.page_id)
        source = None if first[data] == r.page_id else first[data]
        assert tuple(r) == (r.page_id, len(data), digest(data), "revisit" if source is not None else "response", source)
    assert not pages


def test_fingerprints_and_groups(report):
    rows = report("near_duplicate_groups")[1]
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r.component_id <= r.doc_id for r in rows)
    least = {}
    for r in sorted(rows):
        assert r.component_id == least.setdefault(r.fingerprint, r.component_id)
