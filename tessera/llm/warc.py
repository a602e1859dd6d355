"""Web archives written and read by Spark tasks, with payloads in chunks.

Each task writes one archive of gzip-compressed records. Pages with equal
payloads share one ``response`` record; the others are ``revisit`` records
that name it. Reading gives a table of chunks: a long payload arrives as rows
of bounded size, each with the digest of all bytes so far.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import small_batches, stored

REVISIT_BYTES = 1000
CHUNK_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "page_id long, record_type string, refers_to long, chunk int, data binary, "
    "bytes_so_far long, digest_so_far string, last boolean"
)


def _body() -> Column:
    return F.encode(F.coalesce("html", F.lit("")), "UTF-8")


def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to), each once, of the payloads that equal that of a
    page with a larger id and have at least ``REVISIT_BYTES`` bytes."""
    body = _body()
    long = pages.select("page_id", F.sha1(body).alias("digest"), F.length(body).alias("n")).where(F.col("n") >= REVISIT_BYTES)
    newest = long.groupBy("digest", "n").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("c")).where("c > 1")
    return long.join(newest, ["digest", "n"]).where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def _head(record: str, url: str | None, refers_to: str | None, payload: bytes) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {re.sub(r'\s', '%20', url or 'about:blank')}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (len(payload) if refers_to is None else 0)}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return ("\r\n".join(fields) + "\r\n\r\n" + http).encode()


def write_archives(pages: DataFrame, path: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) to archives in the shared
    folder ``path``; returns their table (file, records). A NULL page is empty, and
    a page without an id gets a response record with a random id. Each
    attempt of a task has a file of its own, and only files of finished tasks
    are in the table, so a lost executor leaves no half-written archive in it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder)
        name, records = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as out:
            for pdf in batches:
                for page_id, url, html, refers_to in zip(pdf["page_id"], pdf["url"], pdf["html"], pdf["refers_to"]):
                    payload = (html or "").encode("utf-8", "replace")
                    refers_to = None if pd.isna(refers_to) else refers_to
                    record = uuid.uuid4().urn if pd.isna(page_id) else f"urn:page:{page_id}"
                    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                    out.write(pack.compress(_head(record, url, refers_to, payload)))
                    if refers_to is None:
                        for at in range(0, len(payload), CHUNK_BYTES):
                            out.write(pack.compress(memoryview(payload)[at : at + CHUNK_BYTES]))
                    out.write(pack.compress(b"\r\n\r\n") + pack.flush())
                    records += 1
        yield pd.DataFrame({"file": [name], "records": [records]})

    small_batches(pages.sparkSession)
    whole = pages.select("page_id", "url", "html", F.sha1(_body()).alias("digest")).join(revisits(pages), ["page_id", "digest"], "left")
    # As strings, since pandas turns whole numbers beside NULLs into fractions.
    whole = whole.select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    return stored(whole.mapInPandas(run, "file string, records long"), "archives")


def _fields(stream) -> dict[str, str] | None:
    """The header lines up to the next empty line; None at the end."""
    fields = {}
    while line := stream.readline():
        if not line.strip():
            if fields:
                return fields
            continue
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.strip().lower()] = value.strip()
    return None


def _number(record: str) -> int | None:
    """The page's id, or None for a record with a random id."""
    return None if record.startswith("<urn:uuid:") else int(record.rpartition(":")[2].rstrip(">"))


def _chunks(stream, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    while (head := _fields(stream)) is not None:
        size = int(_fields(stream)["content-length"])
        page_id, kind = _number(head["warc-record-id"]), head["warc-type"]
        stated = head["warc-payload-digest"].removeprefix("sha1:")
        if kind == "revisit":
            yield page_id, kind, _number(head["warc-refers-to"]), 0, b"", size, stated, True
            continue
        digest, done, chunk = hashlib.sha1(), 0, 0
        while not chunk or done < size:
            data = stream.read(min(chunk_bytes, size - done))
            if len(data) < min(chunk_bytes, size - done):
                raise ValueError(f"record of page {page_id} ends early")
            digest.update(data)
            done += len(data)
            if done == size and digest.hexdigest() != stated:
                raise ValueError(f"payload of page {page_id} doesn't match its digest")
            yield page_id, kind, None, chunk, data if with_data else None, done, digest.hexdigest(), done == size
            chunk += 1


def read_archives(spark: SparkSession, archives: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunk table of ``archives`` (file) below ``path``. The last chunk of a
    record has its full length and digest; a revisit is one chunk without data
    that carries those of the payload it stands for."""
    columns = [c.split()[0] for c in CHUNKS.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(path)
        for pdf in batches:
            for name in pdf["file"]:
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in _chunks(stream, chunk_bytes, with_data):
                        rows.append(row)
                        held += len(row[4] or b"")
                        if held > 8 * CHUNK_BYTES or len(rows) == 5000:
                            yield _frame(rows, columns)
                            rows, held = [], 0
                    yield _frame(rows, columns)

    files = archives.count()
    return archives.select("file").repartition(max(1, files)).mapInPandas(run, CHUNKS)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` below ``path``, read the archives back, and return one row
    per row of ``pages``: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    chunks = read_archives(spark, write_archives(pages, path), path, with_data=False)
    return chunks.where("last").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to"
    )
