"""Web archives with a two-level capture index.

Pages are written as WARC files, one compressed member per record.  The index sorts all captures
by reversed-host key into compressed blocks; a sparse directory has the first key of each block.
A lookup searches the directory, reads the one or few blocks that can hold the key, and then
reads the records by their byte ranges.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveytab.llm.storage import stored
from surveytab.session import new_run_dir

#: Captures per index block at least; blocks grow so that the directory keeps to BLOCKS entries.
BLOCK_LINES = 1000
BLOCKS = 1 << 16
#: Index blocks that one task looks keys up in.
TASK_BLOCKS = 16
#: Records that lie within this many bytes of an archive are read by one task, in order.
SPAN = 1 << 22

_CAPTURE = "key string, file string, offset long, size long"
_RECORD = "page_id {id}, url string, record_type string, refers_to {id}, payload_digest string, payload_bytes long, payload binary"


@dataclass(frozen=True)
class Archive:
    """Archives in ``folder``: ``captures`` lists their records, ``directory`` the index blocks."""

    folder: str
    captures: DataFrame
    directory: DataFrame


def url_key(url: str | None) -> str:
    """Sortable key with the host reversed: ``https://www.a.org:80/x?y`` gives ``org,a)/x?y``."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # not a URL: sorted as it is
        return quote(url, safe="/:?&=%")
    path = quote(parts.path or "/", safe="/%:@!$&'()*+,;=~") + ("?" + quote(parts.query, safe="/%:@!$&'()*+,;=~?") if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + path


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"\w[\w+.-]*:", folder):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def _record(page_id, url, payload: bytes, digest: bytes, refers_to, revisit: bool, date: str) -> bytes:
    """One WARC record as its own gzip member. A revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe='/:?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def parse_record(data: bytes) -> dict[str, str | bytes]:
    """Header fields (lower-case names), ``http`` header and ``payload`` of one record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return {**fields, "http": http.decode(), "payload": payload}


def write_archive(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> Archive:
    """Write ``pages`` (``page_id, url, html``) to new archive files in the cluster's shared folder.

    Of pages with equal payloads the one with the largest ``page_id`` is a response and the others
    revisit it; rows that repeat that ``page_id`` are responses too.  A null ``page_id`` is smaller than any other, null html is an
    empty payload, and a null URL an empty one.  A task that runs again writes a new file, and only
    files of finished tasks are in the index.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    repeated = rows.groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("first")).where("n > 1")
    rows = rows.join(stored(repeated.select("digest", "first"), "repeated-payloads"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    folder = new_run_dir(pages.sparkSession, "archive")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                lines = []
                for page_id, url, payload, digest, first, again in zip(*(column.to_pylist() for column in batch.columns)):
                    data = _record(page_id, url, payload, digest, first, again, date)
                    out.write(data)
                    lines.append((url_key(url), name, at, len(data)))
                    at += len(data)
                yield _captures(lines)

    records = rows.select("page_id", "url", "payload", "digest", "first", revisit.alias("revisit"))
    captures = stored(records.mapInArrow(write, _CAPTURE), "captures")
    return Archive(folder, captures, _write_index(captures, folder))


def _captures(lines: list[tuple[str, str, int, int]]) -> pa.RecordBatch:
    columns = zip(*lines) if lines else ([], [], [], [])
    types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "file", "offset", "size"])


def _write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted captures as compressed blocks; returns the directory (first and last key, place)."""
    block_lines = max(BLOCK_LINES, -(-captures.count() // BLOCKS) * 2)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        name, at, lines, blocks = f"{uuid.uuid4().hex}.cdx.gz", 0, [], []
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            def flush() -> None:
                nonlocal at
                data = gzip.compress("\n".join(map(json.dumps, lines)).encode(), compresslevel=3, mtime=0)
                out.write(data)
                blocks.append((lines[0][0], lines[-1][0], name, at, len(data)))
                at += len(data)
                lines.clear()

            for batch in batches:
                for line in zip(*(column.to_pylist() for column in batch.columns)):
                    lines.append(line)
                    if len(lines) == block_lines:
                        flush()
            if lines:
                flush()
        for first, last, file, offset, size in blocks:
            yield pa.RecordBatch.from_pylist([{"first_key": first, "last_key": last, "file": file, "offset": offset, "size": size}])

    ordered = captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    return stored(ordered.mapInArrow(write, "first_key string, last_key string, file string, offset long, size long"), "index-directory")


def find_captures(archive: Archive, urls: DataFrame) -> DataFrame:
    """Index lines (``key, file, offset, size``) of all captures of the distinct ``url`` values.

    The directory has at most about ``BLOCKS`` entries and is searched in memory; each block is
    then read once, by the task that holds all keys looked up in it.
    """
    entries = sorted(archive.directory.collect(), key=lambda e: (e["first_key"].encode(), e["last_key"].encode()))
    places = [(e["file"], e["offset"], e["size"]) for e in entries]
    limits = [np.array([e[name].encode() for e in entries], dtype=object) for name in ("first_key", "last_key")]
    shared, folder = urls.sparkSession.sparkContext.broadcast((limits, places)), archive.folder

    @F.pandas_udf("key string, first int, last int")
    def block_range(batch: pd.Series) -> pd.DataFrame:
        (first, last), _ = shared.value
        keys = [url_key(u) for u in batch]
        coded = np.array([k.encode() for k in keys], dtype=object)
        return pd.DataFrame({"key": keys, "first": np.searchsorted(last, coded, "left"), "last": np.searchsorted(first, coded, "right") - 1})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, path), (_, places) = _open(folder), shared.value
        current, wanted = None, set()
        for batch in batches:
            for block, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if block != current and wanted:
                    yield _matching(store, path, places[current], wanted)
                    wanted = set()
                current = block
                wanted.add(key)
        if wanted:
            yield _matching(store, path, places[current], wanted)

    ranges = urls.select(block_range("url").alias("r")).select("r.*").where("first <= last").distinct()
    keys = ranges.select(F.explode(F.sequence("first", "last")).alias("block"), "key")
    return keys.repartition(len(places) // TASK_BLOCKS + 1, "block").sortWithinPartitions("block").mapInArrow(read, _CAPTURE)


def _matching(store: fs.FileSystem, path: str, place: tuple[str, int, int], keys: set[str]) -> pa.RecordBatch:
    name, offset, size = place
    with store.open_input_file(f"{path}/{name}") as file:
        lines = gzip.decompress(file.read_at(size, offset)).decode().split("\n")
    return _captures([line for line in map(json.loads, lines) if line[0] in keys])


def read_records(archive: Archive, captures: DataFrame, id_type: str = "long") -> DataFrame:
    """The records at the byte ranges of ``captures``, with their payloads.

    Returns ``page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload``.
    Digest and size are those of the full payload, which a revisit does not repeat.  A record
    whose payload does not match its digest is an error.
    """
    folder = archive.folder

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        name, file = None, None
        for batch in batches:
            rows, held = [], 0
            for wanted, offset, size in zip(*(column.to_pylist() for column in batch.columns)):
                if wanted != name:
                    name, file = wanted, store.open_input_file(f"{path}/{wanted}")
                record = parse_record(file.read_at(size, offset))
                rows.append(_row(record))
                held += len(record["payload"])
                if held > 1 << 24:
                    yield _records(rows)
                    rows, held = [], 0
            yield _records(rows)

    # The rows are a few bytes each, so the number of tasks has to come from the bytes they lead to.
    total = archive.captures.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    span = F.floor(F.col("offset") / SPAN)
    near = captures.select("file", "offset", "size").repartition(total // SPAN * 2 + 1, "file", span).sortWithinPartitions("file", "offset")
    return near.mapInArrow(read, _RECORD.format(id="string")).withColumns(
        {c: F.nullif(c, F.lit("")).cast(id_type) for c in ("page_id", "refers_to")}
    )


def _row(record: dict) -> tuple:
    page = lambda name: record.get(name, "").removeprefix("<urn:page:").removesuffix(">")
    kind, digest, payload = record["warc-type"], record["warc-payload-digest"].removeprefix("sha1:"), record["payload"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record of page {page('warc-record-id')}")
    size = int(re.search(r"(?im)^content-length:\s*(\d+)", record["http"])[1])
    return (page("warc-record-id"), record["warc-target-uri"], kind, page("warc-refers-to"), digest, size, payload if kind == "response" else None)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
