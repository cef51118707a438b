"""Web archives (WARC), written and read as a table of chunks.

A payload is never joined into one record in memory: the writer compresses it piece by
piece, and the reader yields a row for each chunk with the record's id, the chunk's
number, and the length and SHA-1 of the payload up to there.  The last chunk's figures
are those of the whole payload.

Of pages with equal payloads the one with the largest ``page_id`` is stored as a
response; the others become revisit records that refer to it.  A null payload is empty,
a null URL is left out, and a page without an id keeps none.  Rows repeated with the same
id and payload are stored each.

Files are written below a folder that all executors share, under names that no other
attempt uses.  Only files named in the returned table belong to the archive, so a task
that ran twice leaves nothing behind that is read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from piste.session import ensure_checkpoint_dir, work_dir

CHUNK_BYTES = 1 << 20
CHUNKS = ("record_id string, record_type string, refers_to string, declared_digest string, chunk int, data binary, "
          "payload_bytes long, payload_digest string, last boolean")


def shown(sha1) -> str:
    """A SHA-1 as archives write it, in base 32."""
    return base64.b32encode(sha1.digest()).decode()


@F.pandas_udf(StringType())
def payload_digest(texts: pd.Series) -> pd.Series:
    return pd.Series([shown(hashlib.sha1((t or "").encode())) for t in texts])


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI as Spark writes it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_record(out: BinaryIO, page: dict, payload: memoryview, date: str) -> None:
    """One record, compressed by itself."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["response_id"] != page["page_id"]
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page['page_id'] or ''}>",
            "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{page['digest']}",
            "Content-Type": "application/http; msgtype=response"}
    if page["url"]:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    if revisit:
        head["WARC-Refers-To"] = f"<urn:page:{page['response_id']}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        payload = payload[:0]
    head["Content-Length"] = str(len(http) + len(payload))
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    out.write(packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + http))
    for at in range(0, len(payload), CHUNK_BYTES):
        out.write(packer.compress(payload[at:at + CHUNK_BYTES]))
    out.write(packer.compress(b"\r\n\r\n") + packer.flush())


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` rows below ``folder``; returns the files as ``path, records``.

    Payloads under ``min_bytes`` are always stored in full.
    """
    pages = pages.select(F.col("page_id").cast("string").alias("page_id"), F.col("page_id").alias("order"), "url",
                         F.coalesce("html", F.lit("")).alias("html"), payload_digest("html").alias("digest"))
    # The renamed key gives the join exchanges of its own, which adaptive execution can split where one payload is hot.
    latest = (pages.where(F.octet_length("html") >= min_bytes).groupBy("digest")
              .agg(F.max("order").cast("string").alias("response_id"))
              .select(F.concat("digest", F.lit("")).alias("same"), "response_id"))
    marked = (pages.join(latest, pages.digest == latest.same, "left")
              .select("page_id", "url", "html", "digest", F.coalesce(
                  F.when(F.octet_length("html") >= min_bytes, F.col("response_id")), "page_id").alias("response_id")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                payloads = batch.column("html").cast(pa.binary())
                for i, page in enumerate(batch.drop_columns(["html"]).to_pylist()):
                    write_record(out, page, memoryview(payloads[i].as_buffer()), date)
                records += batch.num_rows
        yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [records]})

    files = marked.mapInArrow(write, "path string, records long")
    ensure_checkpoint_dir(pages.sparkSession)
    return files.checkpoint()


def record_id(value: str | None) -> str | None:
    return value[len("<urn:page:"):-1] or None if value else None


def read_record(file: BinaryIO) -> Iterator[tuple]:
    """The chunks of the next record; none at the end of the file."""
    if not file.readline():
        return
    head = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(file.readline, b"\r\n"))
    left, length = int(head["Content-Length"]), 0
    for line in iter(file.readline, b"\r\n"):
        left -= len(line)
        if line.lower().startswith(b"content-length:"):
            length = int(line.split(b":")[1])
    left -= 2
    declared = head["WARC-Payload-Digest"].removeprefix("sha1:")
    of = (record_id(head["WARC-Record-ID"]), head["WARC-Type"], record_id(head.get("WARC-Refers-To")), declared)
    if head["WARC-Type"] == "revisit":
        yield *of, 0, b"", length, declared, True
    else:
        digest, done, chunk = hashlib.sha1(), 0, 0
        while done < left or not chunk:
            data = file.read(min(CHUNK_BYTES, left - done))
            if len(data) < min(CHUNK_BYTES, left - done):
                raise EOFError(f"record {of[0]} ends after {done + len(data)} of {left} bytes")
            digest.update(data)
            done += len(data)
            yield *of, chunk, data, done, shown(digest), done == left
            chunk += 1
    file.read(4)


def read_archives(files: DataFrame) -> DataFrame:
    """The chunk table of the archives named in ``path``."""
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    kinds = dict(chunk=pa.int32(), data=pa.binary(), payload_bytes=pa.int64(), last=pa.bool_())
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            store, name = open_folder(path)
            with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                while found := next(record := read_record(file), None):
                    while found:
                        rows.append(found)
                        size += len(found[5]) + 200
                        if size > 4 * CHUNK_BYTES:
                            yield batch(rows)
                            rows, size = [], 0
                        found = next(record, None)
        if rows:
            yield batch(rows)

    return files.select("path").mapInArrow(read, CHUNKS)


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages, read the archives back, and return one row for each record."""
    kind = pages.schema["page_id"].dataType
    return read_archives(write_archives(pages, folder)).where("last").select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def archived_pages_at(spark: SparkSession, root: str) -> DataFrame:
    """The web pages of a data folder after a round trip through archives."""
    return archived_pages(spark.read.parquet(f"{root}/pages.parquet"), work_dir(spark, "warc"))
