"""Archives written and read back; all pages are made up for the tests."""

import base64
import gzip
import hashlib
import io

import pytest

from skytrack.llm.warc import archive_round_trip, encode_record, read_archives, read_records, write_archives

COLUMNS = "page_id bigint, url string, html string"


def expected(pages, least=0):
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(first.get(html or "", page_id), page_id)
    out = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        to = first.get(html or "")
        again = len(data) >= least and to is not None and to != page_id
        sha = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((page_id, len(data), sha, "revisit" if again else "response", to if again else None))
    return out


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, least):
    pages = [(i, f"http://x.test/{i}", f"<p>{i % 40} é</p>" * (i % 7)) for i in range(300)]
    pages += [(900, None, None), (901, "a\r\nWARC-Type: fake", ""), (902, "é", "\r\n\r\nWARC/1.1"), (3, "twice", pages[3][2]), (None, "n", pages[9][2]), (903, "big", "é" * 3_000_000)]
    frame = spark.createDataFrame(pages, COLUMNS + "").selectExpr("*", "1 as size", "'x' as path", "'y' as sha1")
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archive_round_trip(frame, least).collect()]
    assert sorted(got, key=repr) == sorted(expected(pages, least), key=repr)


def test_texts_and_urls_survive(spark, tmp_path):
    pages = [(1, "http://a.test/?q=1", "<b>é\x00</b>\r\n"), (2, None, "x"), (3, "u v", "")]
    files = write_archives(spark.createDataFrame(pages, COLUMNS), str(tmp_path), max_file_bytes=1)
    assert files.count() == 3
    assert {(r.page_id, r.url, r.html) for r in read_archives(files, str(tmp_path)).collect()} == {(1, "http://a.test/?q=1", pages[0][2]), (2, None, "x"), (3, "u%20v", "")}


def test_one_gzip_member_per_record_and_damage_is_found():
    records = [encode_record(i, "u", "text" * i, None, "2024-01-01T00:00:00Z") for i in range(4)]
    assert gzip.decompress(records[2]).startswith(b"WARC/1.1\r\n")
    assert [r["page_id"] for r in read_records(io.BytesIO(b"".join(records)))] == [0, 1, 2, 3]
    with pytest.raises(ValueError):  # the file is cut on purpose
        list(read_records(io.BytesIO(b"".join(records)[:-9])))
    spoiled = gzip.compress(gzip.decompress(records[3]).replace(b"texttext", b"textTEXT"))  # and changed here
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(spoiled)))


def test_empty_table(spark):
    assert archive_round_trip(spark.createDataFrame([], COLUMNS)).count() == 0
