"""Web archives (WARC): writing pages as records and reading archives back.

An archive is a sequence of gzip members, one per record. Pages with equal
payloads are stored once: the page with the smallest page_id gets a response
record, the others a revisit record that refers to it. Each task writes files
of its own into a shared folder; a file counts only once its task has ended
and its path stands in the returned list, so repeated tasks do no harm.

The reader goes through a file from front to back in pieces of fixed size,
inflates member after member, cuts records by their content length and checks
their digests. It never holds more than one record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.llm.shared import small_batches
from skytrack.runtime import materialize, run_folder

ID = "<urn:x-page:{}>"
CHUNK = 1 << 20
FIELDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"


def digest(content: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit of ``refers_to`` if that is given."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:  # characters that would break the header line are escaped
        header["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        header["WARC-Refers-To"] = ID.format(refers_to)
        header["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()) + "\r\n"
    deflate = zlib.compressobj(wbits=31)
    return deflate.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + deflate.flush()


def _inflate(file) -> Iterator[tuple[bytes, bool]]:
    """Pieces of a file's members and whether the member ends with the piece."""
    member, data = zlib.decompressobj(wbits=31), b""
    while data or (data := file.read(CHUNK)):
        piece = member.decompress(data, CHUNK)
        data = member.unused_data if member.eof else member.unconsumed_tail
        yield piece, member.eof
        if member.eof:
            member = zlib.decompressobj(wbits=31)


def _headers(lines: bytes) -> dict[str, str]:
    return {k.decode().lower(): v.decode("utf-8", "surrogatepass") for k, v in (x.split(b": ", 1) for x in lines.split(b"\r\n")[1:] if x)}


def read_records(file) -> Iterator[dict]:
    """The records of an open archive; raises ValueError where length or digest do not fit."""
    seen = bytearray()
    for piece, ends in _inflate(file):
        seen += piece
        if not ends:
            continue
        head, _, rest = bytes(seen).partition(b"\r\n\r\n")
        seen.clear()
        header = _headers(head)
        length = int(header["content-length"])
        block = rest[:length]
        if rest[length:] != b"\r\n\r\n" or header["warc-block-digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"damaged record {header.get('warc-record-id')}")
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = header["warc-type"] == "revisit"
        own = header["warc-payload-digest"].removeprefix("sha1:")
        size = int(_headers(http)["content-length"])
        if not revisit and (own != digest(payload) or size != len(payload)):
            raise ValueError(f"damaged payload in {header['warc-record-id']}")
        number = lambda name: int(found) if (found := header.get(name, "").removeprefix("<urn:x-page:").rstrip(">")) else None
        yield {
            "page_id": number("warc-record-id"),
            "url": header.get("warc-target-uri"),
            "record_type": header["warc-type"],
            "refers_to": number("warc-refers-to"),
            "payload_bytes": size,
            "payload_digest": own,
            "html": None if revisit else payload.decode("utf-8", "surrogatepass"),
        }
    if seen:
        raise ValueError("the archive ends inside a record")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    local = re.sub(r"^file:/+", "/", folder)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(folder)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, max_file_bytes: int = 256 << 20) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder``; returns (path, records) per file.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest page_id is the response and the others revisit it; rows that
    repeat that page_id are responses too, and so is every row if none has a
    page_id. Null and empty html are empty payloads. Other columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("sha1"), F.octet_length(html).alias("size"))
    shared = materialize(
        hashed.where(F.col("size") >= min_revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").select("sha1", "first"),
        "shared-payloads",
    )
    refers_to = F.when((F.col("size") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        done, out, path, size, records = [], None, "", 0, 0
        for batch in batches:
            for page_id, url, text, other in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if out is None:
                    path, size, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(path, compression=None)
                record = encode_record(None if page_id is None else int(page_id), url, text, None if other is None else int(other), date)
                out.write(record)
                size, records = size + len(record), records + 1
                if size >= max_file_bytes:
                    out.close()
                    done, out = [*done, (path, records)], None
        if out is not None:
            out.close()
            done.append((path, records))
        yield pd.DataFrame(done, columns=["path", "records"]).astype({"records": "int64"})

    small_batches(pages.sparkSession)
    rows = hashed.join(shared, "sha1", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    return materialize(rows.mapInPandas(write, "path string, records long"), "archive-list")


def read_archives(files: DataFrame, folder: str, with_html: bool = True) -> DataFrame:
    """One row per record of the archives listed in ``files``, as ``write_archives`` returns them.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest
    and html, which is null for revisits and without ``with_html``. Length and
    digest of a revisit are those of the payload it refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = _open(folder)
        for path in (p for batch in batches for p in batch["path"]):
            with store.open_input_stream(path, compression=None) as file:
                rows, size = [], 0
                for record in read_records(file):
                    size += record["payload_bytes"]
                    rows.append(record if with_html else record | {"html": None})
                    if size > 16 * CHUNK or len(rows) == 1000:
                        yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})

    return files.select("path").repartition(max(1, files.count())).mapInPandas(read, FIELDS)


def archive_round_trip(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to new archives in the shared work folder and read them back."""
    folder = run_folder(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder, min_revisit_bytes), folder, with_html=False)
