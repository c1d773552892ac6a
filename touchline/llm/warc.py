"""Web archives (WARC files) with a two-level index of their captures.

``write_archives`` stores pages as WARC 1.1 records, each compressed on its own,
so that a reader can start at any of them. A payload that occurs more than once is
stored once; the other captures become revisit records that refer to it.

``write_index`` sorts the captures by a key that starts with the reversed host name
(``com,example)/path``), compresses every 3,000 index lines into a block, and lists
the first key of each block in a small directory beside every index file.
``find_captures`` looks keys up: a binary search among the index files, another
in the file's directory, then one range read of the block that can hold the key.
``read_records`` reads the records found, again by range.

All files lie in folders that every task can open (local, HDFS or an object store).
They are written under names of their own and count only once they are listed in a
table that Spark commits, so a task that is repeated does no harm.

Defined results: a null page text is an empty payload, a null address an empty key.
The capture with the largest ``page_id`` keeps a repeated payload (null ids come
last); rows that repeat both the id and the payload are all stored. Control
characters and spaces in addresses are percent-encoded. Other columns are ignored.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.sides import small_side

BLOCK_LINES = 3_000
ARCHIVE_BYTES = 1_000_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = pa.schema([("key", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
BLOCKS = pa.schema([("file", pa.string()), ("first", pa.string()), ("last", pa.string())])
RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.large_binary()),
])


def reversed_host_key(url: str | None, page_id: int | None) -> str:
    """Sort key of a capture: its address with the host name reversed, so that
    pages of a site and its subdomains are neighbours, then its page id."""
    text = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    try:
        parts = urlsplit(text)
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        parts, host, port = None, "", ""
    if host:
        text = ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    number = "-" if page_id is None else f"{page_id + 2**63:020d}"
    return f"{text} {number}"


def _record(url: str | None, page_id: int | None, keeper: int | None, revisit: bool, payload: bytes, date: str) -> bytes:
    address = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer if revisit else answer + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{'' if keeper is None else keeper}>"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        out, name, start = None, "", 0
        for batch in batches:
            keys, files, starts, lengths = [], [], [], []
            columns = [batch.column(c) for c in ("url", "page_id", "keeper", "revisit", "html")]
            # Row by row, so that only one payload at a time is copied.
            for i in range(batch.num_rows):
                url, page_id, keeper, revisit, html = (c[i].as_py() for c in columns)
                if out is None or start > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, start = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                packed = gzip.compress(_record(url, page_id, keeper, revisit, (html or "").encode(), date), 5, mtime=0)
                out.write(packed)
                keys.append(reversed_host_key(url, page_id))
                files.append(name)
                starts.append(start)
                lengths.append(len(packed))
                start += len(packed)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(files, pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())], schema=CAPTURES)
        if out is not None:
            out.close()

    return write


def _make_folder(folder: str) -> None:
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int64(): "long", pa.large_binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as WARC files in the new ``folder``,
    captured at ``date`` (``2027-01-31T12:00:00Z``).

    Returns the captures: ``key, file, start, length``, one row per page."""
    _make_folder(f"{folder}/archives")
    payload = F.sha2(F.coalesce("html", F.lit("")), 256)
    # Only payloads that occur again are joined to the pages.
    repeated = pages.groupBy(payload.alias("payload")).agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    rows = pages.select("page_id", "url", "html", payload.alias("payload")).join(small_side(repeated), "payload", "left")
    revisit = F.col("payload").isNotNull() & F.col("keeper").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper"))
    rows = rows.select("page_id", "url", "html", "keeper", revisit.alias("revisit"))
    rows.mapInArrow(_writer(f"{folder}/archives", date), _ddl(CAPTURES)).write.parquet(f"{folder}/captures")
    return pages.sparkSession.read.parquet(f"{folder}/captures")


def _index_writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One index file and its directory per task, from captures in order."""
        store, path = fs.FileSystem.from_uri(folder)
        name, directory, lines, start, out = uuid.uuid4().hex, [], [], 0, None
        first = last = None

        def close_block() -> int:
            packed = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            out.write(packed)
            directory.append([lines[0].split("\t", 1)[0], start, len(packed)])
            lines.clear()
            return start + len(packed)

        for batch in batches:
            for key, file, at, length in zip(*(batch.column(c).to_pylist() for c in CAPTURES.names)):
                if out is None:
                    out, first = store.open_output_stream(f"{path}/{name}.cdx.gz", compression=None), key
                lines.append(f"{key}\t{file}\t{at}\t{length}")
                last = key
                if len(lines) == BLOCK_LINES:
                    start = close_block()
        if out is None:
            return
        if lines:
            close_block()
        out.close()
        with store.open_output_stream(f"{path}/{name}.directory", compression=None) as listed:
            listed.write(json.dumps(directory).encode())
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (name, first, last)], schema=BLOCKS)

    return write


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Index ``captures`` in the new ``folder``. Returns one row per index file:
    ``file, first, last`` (its first and last key)."""
    _make_folder(f"{folder}/index")
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(parts, "key", "file", "start").sortWithinPartitions("key", "file", "start")
    ordered.mapInArrow(_index_writer(f"{folder}/index"), _ddl(BLOCKS)).write.parquet(f"{folder}/index-files")
    return captures.sparkSession.read.parquet(f"{folder}/index-files")


def _searcher(folder: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Captures of the wanted keys, which arrive ordered by index file and key."""
        store, path = fs.FileSystem.from_uri(folder)
        opened, directory, firsts, index, block, found = None, [], [], None, None, {}
        for batch in batches:
            rows = []
            for file, key in zip(batch.column("file").to_pylist(), batch.column("key").to_pylist()):
                if file != opened:
                    if index is not None:
                        index.close()
                    with store.open_input_stream(f"{path}/{file}.directory", compression=None) as listed:
                        directory = json.loads(listed.read())
                    firsts = [entry[0] for entry in directory]
                    index, opened, block = store.open_input_file(f"{path}/{file}.cdx.gz"), file, None
                # A repeated key can begin in the block before the first one named after it.
                at = max(bisect.bisect_left(firsts, key) - 1, 0)
                while at < len(firsts) and firsts[at] <= key:
                    if block != at:
                        index.seek(directory[at][1])
                        found, block = {}, at
                        for line in gzip.decompress(index.read(directory[at][2])).decode().split("\n"):
                            named, *where = line.split("\t")
                            found.setdefault(named, []).append(where)
                    rows += [(key, name, int(start), int(length)) for name, start, length in found.get(key, ())]
                    at += 1
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CAPTURES)], schema=CAPTURES)
        if index is not None:
            index.close()

    return search


def find_captures(wanted: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Captures (``key, file, start, length``) of the keys in ``wanted(key)``, looked
    up in the index of ``folder``. Each key is looked up once; a key without a
    capture gives no row.

    The key ranges of the index files, one per task that wrote them, decide which
    file a key is searched in; they are the only part of the index held whole."""
    ranges = spark.read.parquet(f"{folder}/index-files").orderBy("first", "last").collect()
    firsts, lasts, files = ([r[c] for r in ranges] for c in ("first", "last", "file"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for key in batch.column("key").to_pylist():
                for at in range(bisect.bisect_left(lasts, key), bisect.bisect_right(firsts, key)):
                    pairs.append((files[at], key))
            columns = list(zip(*pairs)) or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["file", "key"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = wanted.select("key").where("key is not null").distinct().mapInArrow(place, "file string, key string")
    ordered = placed.repartitionByRange(parts, "file", "key").sortWithinPartitions("file", "key")
    return ordered.mapInArrow(_searcher(f"{folder}/index"), _ddl(CAPTURES))


def _parsed(packed: bytes) -> tuple:
    """A stored record as the fields of ``RECORDS``."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page, other = (fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") for name in ("WARC-Record-ID", "WARC-Refers-To"))
    kind = fields["WARC-Type"]
    # A revisit keeps the headers of its answer, and with them the payload's length.
    size = int(re.search(rb"Content-Length: (\d+)", answer)[1])
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record of page {page}")
    return int(page) if page else None, fields["WARC-Target-URI"], kind, int(other) if other else None, size, digest, payload if kind == "response" else None


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The archived records of ``captures``: ``page_id, url, record_type, refers_to,
    payload_bytes, payload_digest, payload``.

    Length and digest are those of the full payload, for revisits too; the payload
    itself is null there, or everywhere without ``payloads``. A record whose payload
    doesn't agree with its digest raises an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/archives")
        opened, archive, rows, held = None, None, [], 0

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORDS)], schema=RECORDS)

        for batch in batches:
            for file, start, length in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "length"))):
                if file != opened:
                    if archive is not None:
                        archive.close()
                    archive, opened = store.open_input_file(f"{path}/{file}"), file
                archive.seek(start)
                *fields, payload = _parsed(archive.read(length))
                rows.append((*fields, payload if payloads else None))
                held += len(payload or b"") if payloads else 0
                if len(rows) == 5_000 or held > 16_000_000:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)
        if archive is not None:
            archive.close()

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(parts, "file", "start").sortWithinPartitions("file", "start")
    return ordered.mapInArrow(read, _ddl(RECORDS))


def capture_keys(pages: DataFrame) -> DataFrame:
    """The index ``key`` of every page (``page_id, url``)."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("url").to_pylist(), batch.column("page_id").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([reversed_host_key(*p) for p in pairs], pa.string())], ["key"])

    return pages.select("url", "page_id").mapInArrow(keys, "key string")
