"""Write pages as WARC archives in which equal payloads are stored once.

Only digests and page ids are grouped to find the record that keeps a payload;
the others become ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.storage import new_file, open_file
from roadcast.llm.tables import read_table
from roadcast.session import materialize, work_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this many bytes are stored each time: a revisit record is no smaller.
LEAST_SHARED = 1000
#: Uncompressed bytes after which a task begins another archive.
ARCHIVE_BYTES = 1 << 30
FILES = "path string, records long, bytes long"
RECORDS = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, payload binary"
)


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` (SHA-1), ``size`` and ``refers_to`` of each page.

    Of equal payloads of ``LEAST_SHARED`` bytes or more the page with the largest id
    keeps its own (rows that repeat that id too); null html is an empty payload.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    full = pages.select("page_id", "url", html.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")}
    )
    shared = full.where(F.col("size") >= LEAST_SHARED)
    kept = shared.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    refers = F.when((F.col("size") >= LEAST_SHARED) & ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return (
        full.join(kept, "digest", "left").withColumn("refers_to", refers)
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
        .select("page_id", "url", "payload", "digest", "size", "refers_to")
    )


def _uri(url: str | None) -> str:
    """A url as one header value: blanks, controls and characters beyond ASCII escaped."""
    return "".join(c if "!" <= c <= "~" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")


def record(row: dict, date: str) -> bytes:
    """One WARC/1.1 record: an HTTP response, or a revisit with its headers alone."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    body = http + (b"" if revisit else row["payload"])
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _uri(row["url"]) or None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": row["page_id"],
        "Refers-To-Page-ID": row["refers_to"],
        "Content-Length": len(body),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def write_archives(resolved: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Write the records as ``.warc.gz`` files, a gzip member each; return the list of files."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, len(batch), 50) for row in batch.slice(at, 50).to_pylist())
        row = next(rows, None)
        while row:
            with new_file(folder, ".warc.gz") as (path, file):
                count = size = 0
                while row and size < ARCHIVE_BYTES:
                    data = record(row, date)
                    file.write(gzip.compress(data, level, mtime=0))
                    count, size, row = count + 1, size + len(data), next(rows, None)
            yield pa.RecordBatch.from_pylist([{"path": path, "records": count, "bytes": size}])

    return materialize(resolved.mapInArrow(write, FILES), f"{folder}/files")


def read_records(file: pa.NativeFile, chunk: int = 1 << 20) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open ``.warc.gz`` file."""
    unzip, data, rest = zlib.decompressobj(31), bytearray(), b""
    while rest or (rest := file.read(chunk)):
        data += unzip.decompress(rest)
        rest = unzip.unused_data
        if unzip.eof:
            head, _, block = bytes(data).partition(b"\r\n\r\n")
            headers = dict(re.findall(r"^([^:\r\n]+): (.*?)\r?$", head.decode(), re.M))
            yield headers, block[: int(headers["Content-Length"])]
            unzip, data = zlib.decompressobj(31), bytearray()


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of listed archives, with their payloads if wanted (null for revisits)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows, size = [], 0
            with open_file(path) as file:
                for headers, block in read_records(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    original, page = headers.get("Refers-To-Page-ID"), headers.get("Page-ID")
                    rows.append((
                        page and int(page), headers.get("WARC-Target-URI"),
                        int(re.search(rb"Content-Length: (\d+)", http)[1]),
                        base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex(), headers["WARC-Type"],
                        original and int(original), payload if payloads and not original else None,
                    ))
                    size += len(block) if payloads else 500
                    if size > 8_000_000:
                        yield _rows(rows)
                        rows, size = [], 0
            if rows:
                yield _rows(rows)

    return files.repartition(files.count() or 1, "path").mapInArrow(read, RECORDS)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [x.split()[0] for x in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, then list the records as the archives have them."""
    resolved = resolve_revisits(read_table(spark, tables, "pages"))
    files = write_archives(resolved, work_path(spark, "warc"))
    return read_archives(files, payloads=False).drop("url", "payload")
