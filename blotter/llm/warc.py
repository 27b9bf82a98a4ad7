"""Web archives in WARC files, found again through a two-level capture index.

Pages are written as gzipped WARC records, equal payloads once. The index
sorts captures by URL key (host reversed, so a domain's pages are
neighbours) into compressed blocks. Each index file ends with a directory of
its blocks' first keys: a search picks the file, then the block, and reads
only that block and the record's own byte range.

Files go to the folder that all executors share, through Arrow's file systems.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import run_dir, saved

# Smaller payloads are stored again rather than referred to.
SMALLEST_SHARED_PAYLOAD = 100
FILE_BYTES = 1 << 30
# What a task reads back of the archives, about.
READ_BYTES = 16 << 20
BLOCK_CAPTURES = 300
# Captures found are handed on in lists of about this length, however many a key has.
FOUND_CAPTURES = 10_000

_CAPTURE = "key string, file string, offset bigint, length bigint"
_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts reversed, then port, path and query; empty for null."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{host}{port}){parts.path or '/'}{query}"


def with_payload_owners(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to``: the smallest page_id with the same payload, null for that page itself."""
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = (
        hashed.where(F.octet_length("payload") >= SMALLEST_SHARED_PAYLOAD)
        .groupBy("digest")
        .agg(F.min("page_id").alias("owner"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("digest", "owner")
    )
    owners = saved(shared, "shared_payloads")
    return hashed.join(owners, "digest", "left").withColumn("refers_to", F.when(~F.col("owner").eqNullSafe(F.col("page_id")), F.col("owner")))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a WARC record per row and return its capture: (key, file, offset, length).

    ``pages`` comes from ``with_payload_owners``. A repeated task writes files
    of its own, and captures only name files of the task that was counted.
    """

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, name, offset = None, "", 0
        for batch in batches:
            captures = []
            for page in batch.itertuples(index=False):
                if out is None or offset >= FILE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    system, path = fs.FileSystem.from_uri(name)
                    system.create_dir(path.rpartition("/")[0])
                    out = system.open_output_stream(path, compression=None)
                record = gzip.compress(_record(page), 5)
                out.write(record)
                captures.append((url_key(page.url), name, offset, len(record)))
                offset += len(record)
            yield pd.DataFrame(captures, columns=["key", "file", "offset", "length"])
        if out:
            out.close()

    # As text, large ids stay exact beside nulls.
    ids = [F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), F.col("refers_to").cast("string").alias("refers_to")]
    return pages.select("url", "payload", "digest", *ids).mapInPandas(written, _CAPTURE)


def _record(page) -> bytes:
    """A WARC record; a revisit has the response's HTTP header and no payload."""
    revisit = page.refers_to is not None
    body = _HEAD.format(len(page.payload)).encode() + (b"" if revisit else page.payload)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page.page_id}>",
        f"WARC-Target-URI: {json.dumps(page.url or '')[1:-1]}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{page.digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{page.refers_to}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted index and return a row per file: (first_key, last_key, index_file)."""

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = f"{folder}/{uuid.uuid4().hex}.cdx"
        out, directory, offset, last = None, [], 0, ""
        for batch in batches:
            for at in range(0, len(batch), BLOCK_CAPTURES):
                if out is None:
                    system, path = fs.FileSystem.from_uri(name)
                    system.create_dir(path.rpartition("/")[0])
                    out = system.open_output_stream(path, compression=None)
                rows = batch.iloc[at : at + BLOCK_CAPTURES].values.tolist()
                block = gzip.compress(json.dumps(rows).encode())
                out.write(block)
                directory.append((rows[0][0], offset, len(block)))
                offset, last = offset + len(block), rows[-1][0]
        if out:
            listed = gzip.compress(json.dumps(directory).encode())
            out.write(listed + len(listed).to_bytes(8, "big"))
            out.close()
            yield pd.DataFrame([(directory[0][0], last, name)], columns=["first_key", "last_key", "index_file"])

    ordered = captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    return ordered.mapInPandas(written, "first_key string, last_key string, index_file string")


class IndexFile:
    """Looks keys up in one index file, reading its directory once and one block at a time."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self._file = system.open_input_file(path)
        size = self._file.size()
        length = int.from_bytes(self._file.read_at(8, size - 8), "big")
        self._blocks = json.loads(gzip.decompress(self._file.read_at(length, size - 8 - length)))
        self._keys = [key for key, _, _ in self._blocks]
        self._loaded = (-1, [])

    def find(self, key: str) -> Iterator[list[list]]:
        """All captures of ``key``, which may run over several blocks, a list per block."""
        at = max(bisect_left(self._keys, key) - 1, 0)
        while at < len(self._blocks) and self._keys[at] <= key:
            if self._loaded[0] != at:
                _, offset, length = self._blocks[at]
                self._loaded = (at, json.loads(gzip.decompress(self._file.read_at(length, offset))))
            rows = self._loaded[1]
            yield rows[bisect_left(rows, key, key=lambda r: r[0]) : bisect_right(rows, key, key=lambda r: r[0])]
            at += 1


def look_up(keys: DataFrame, index: DataFrame) -> DataFrame:
    """Captures of the distinct URL keys in ``keys`` (key), searched in the files of ``index``.

    The list of index files has one entry for each partition that the index
    was written from. It tells which files may hold a key; each file is then
    searched by one task, so the captures of a key in many files spread over
    as many tasks.
    """
    files = sorted(tuple(row) for row in index.select("first_key", "last_key", "index_file").collect())
    last_keys = [last for _, last, _ in files]

    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key in batch["key"]:
                for first, _, index_file in files[bisect_left(last_keys, key) :]:
                    if first > key:
                        break
                    rows.append((key, index_file))
            yield pd.DataFrame(rows, columns=["key", "index_file"])

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file, rows = None, None, []
        for batch in batches:
            for key, index_file in zip(batch["key"], batch["index_file"]):
                if index_file != name:
                    name, file = index_file, IndexFile(index_file)
                for captures in file.find(key):
                    rows += captures
                    if len(rows) >= FOUND_CAPTURES:
                        yield pd.DataFrame(rows, columns=["key", "file", "offset", "length"])
                        rows = []
        yield pd.DataFrame(rows, columns=["key", "file", "offset", "length"])

    # With a number of its own, Spark doesn't merge partitions of few keys, which may have many captures.
    return (
        keys.distinct()
        .mapInPandas(located, "key string, index_file string")
        .repartition(max(len(files), 1), "index_file")
        .sortWithinPartitions("index_file", "key")
        .mapInPandas(found, _CAPTURE)
    )


def read_records(captures: DataFrame, total_bytes: int) -> DataFrame:
    """Read each capture's byte range: (page_id, payload_bytes, payload_digest, record_type, refers_to).

    ``total_bytes`` of records are dealt to tasks of about READ_BYTES; Spark
    itself only knows the size of the captures.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file = None, None
        for batch in batches:
            rows = []
            for capture in batch.itertuples(index=False):
                if capture.file != name:
                    system, path = fs.FileSystem.from_uri(capture.file)
                    name, file = capture.file, system.open_input_file(path)
                rows.append(_parsed(gzip.decompress(file.read_at(capture.length, capture.offset))))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return (
        captures.repartitionByRange(total_bytes // READ_BYTES + 1, "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInPandas(read, "page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string")
        .withColumns({name: F.col(name).cast("bigint") for name in ("page_id", "refers_to")})
    )


def _parsed(record: bytes) -> tuple:
    """The facts of a record; a response's payload is measured and hashed anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = fields["WARC-Record-ID"][len("<urn:page:") : -1] or None
    if fields["WARC-Type"] == "response":
        return page, len(payload), hashlib.sha256(payload).hexdigest(), "response", None
    size = int(http.decode().rpartition("Content-Length: ")[2])
    target = fields["WARC-Refers-To"][len("<urn:page:") : -1]
    return page, size, fields["WARC-Payload-Digest"].removeprefix("sha256:"), "revisit", target


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive pages (page_id, url, html), then read every record back through the index.

    Null html is an empty payload. Rows without a page_id are archived too, but
    no record refers to them.
    """
    folder = run_dir(pages.sparkSession, "archive")
    captures = saved(write_archives(with_payload_owners(pages), folder), "captures")
    index = saved(write_index(captures, folder), "index_files")
    total_bytes = captures.agg(F.sum("length")).first()[0] or 0
    return read_records(look_up(captures.select("key"), index), total_bytes)


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Every page as read back from the archives: its payload's size and digest, and how it is stored."""
    return archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
