"""WARC archives with a two-level capture index.

Pages are written as gzip-compressed WARC records. A payload that several
pages share is stored once; the others become revisit records that refer to
it. The index sorts captures by reversed-host URL key into compressed blocks
and keeps a sparse directory with one entry per block. A lookup searches the
directory, then the block, and reads only the byte ranges of the records it
needs. Blocks grow with the archive, so the directory stays small.

Files go to any store that ``pyarrow.fs`` reaches from the executors. A task
that is run again writes new files; only those of the run that counted are in
the index.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import bloom
from patronage.llm.common import BROADCAST_ROWS, saved, text_function

# Equal payloads of at least this many bytes are stored once.
SHARED_BYTES = 1000
_BROADCAST_PAYLOADS = BROADCAST_ROWS
_FILE_BYTES = 1 << 30
_RANGE_BYTES = 1 << 23
_BLOCK_LINES = 3_000
_DIRECTORY_ENTRIES = 50_000
_URL = re.compile(r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)(:\d+)?([^#]*)")
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_CAPTURE = "key string, page_id bigint, file string, offset bigint, length bigint"
_BLOCK = "first string, last string, file string, offset bigint, length bigint"
_RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host reversed, then port, path and query; one key for all null URLs."""
    url = _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url or "")
    if not (m := _URL.match(url)):
        return url
    return ",".join(reversed(m[1].lower().split("."))) + (m[2] or "") + ")" + (m[3] or "/")


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if re.match(r"[a-z0-9]+:", path) else f"file://{path}")


def _page(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; with ``refers_to``, a revisit that holds only the HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_page(page_id)}",
             f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_page(refers_to)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """Fields of a compressed record; a response's length and digest are those of the payload as read."""
    head, _, block = zlib.decompress(data, 31)[:-4].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    out = {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
           "refers_to": page("WARC-Refers-To"), "payload": payload, "payload_bytes": len(payload)}
    if out["refers_to"] is not None:
        return out | {"payload": None, "payload_bytes": int(http.rpartition(b": ")[2]),
                      "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
    return out | {"payload_digest": hashlib.sha1(payload).hexdigest()}


def _with_first(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """``rows`` with ``first`` of the ``shared`` payload (_digest, first) that they hold, if any.

    Where too many payloads are shared to broadcast them, a Bloom filter keeps
    pages that hold none of them where they are; only the others are shuffled.
    """
    same = F.col("digest") == F.col("_digest")
    if shared.limit(_BROADCAST_PAYLOADS + 1).count() <= _BROADCAST_PAYLOADS:
        return rows.join(F.broadcast(shared), same, "left").drop("_digest")

    def key(digest: str) -> Column:
        return F.xxhash64(digest).bitwiseAND(F.lit(2 ** 63 - 1))

    keys = saved(shared.select(F.lit(0).alias("shard"), key("_digest").alias("key")))
    known = rows.sparkSession.sparkContext.broadcast(bloom.build(keys, 1))
    may_share = text_function(lambda values: pa.array(known.value.may_hold(0, values.to_numpy())), "boolean", rows=10_000)
    tested = rows.withColumn("_shared", may_share(key("digest")))
    alone = tested.where("NOT _shared").withColumn("first", F.lit(None).cast("bigint"))
    return alone.unionByName(tested.where("_shared").join(shared, same, "left").drop("_digest")).drop("_shared")


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files in ``folder``; returns the saved captures.

    Null pages have an empty payload and null URLs no target. Of equal payloads
    of at least 1,000 bytes the one with the largest page id is the response.
    Rows that repeat a page id are written once each; those without one are
    always responses.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    shared = saved(rows.where(F.length("payload") >= SHARED_BYTES).groupBy("digest")
                   .agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
                   .select(F.col("digest").alias("_digest"), "first"))
    rows = _with_first(rows, shared).withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        date, out, name = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), None, ""
        for batch in batches:
            captures = []
            for row in batch.to_pylist():
                if out is None or out.tell() >= _FILE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                at = out.tell()
                out.write(record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date))
                captures.append({"key": url_key(row["url"]), "page_id": row["page_id"], "file": name,
                                 "offset": at, "length": out.tell() - at})
            if captures:
                yield pa.RecordBatch.from_pylist(captures)
        if out is not None:
            out.close()

    columns = ["page_id", "url", "payload", "digest", "refers_to"]
    return saved(rows.select(*columns).mapInArrow(write, _CAPTURE))


class CaptureIndex:
    """Sparse directory over blocks of captures sorted by URL key; small enough to ship to every task.

    An entry is a block's first and last key, then its file, offset and length.
    Sorted, entries are in the order of the captures, also where one key fills
    blocks in several files.
    """

    def __init__(self, folder: str, entries: list[tuple[str, str, str, int, int]]):
        self.folder = folder
        self.entries = sorted(entries)
        self.first_keys = [e[0] for e in self.entries]
        self.last_keys = [e[1] for e in self.entries]

    def blocks(self, key: str) -> range:
        """Numbers of the blocks that can hold ``key``."""
        return range(bisect_left(self.last_keys, key), bisect_right(self.first_keys, key))

    def lines(self, block: int) -> list[list[str]]:
        """Captures of one block."""
        *_, name, offset, length = self.entries[block]
        store, root = _store(self.folder)
        with store.open_input_file(f"{root}/{name}") as file:
            data = zlib.decompress(file.read_at(length, offset))
        return [line.split("\t") for line in data.decode().split("\n")]


def build_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort ``captures`` into compressed blocks in ``folder`` and return their directory."""
    rows = captures.count()
    per_block = max(_BLOCK_LINES, -(-rows // _DIRECTORY_ENTRIES))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        name, waiting, entries = f"{uuid.uuid4().hex}.index", [], []
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:

            def close_block() -> None:
                at = out.tell()
                lines = ["\t".join("" if v is None else str(v) for v in r.values()) for r in waiting]
                out.write(zlib.compress("\n".join(lines).encode()))
                entries.append({"first": waiting[0]["key"], "last": waiting[-1]["key"], "file": name,
                                "offset": at, "length": out.tell() - at})

            for batch in batches:
                for row in batch.to_pylist():
                    waiting.append(row)
                    if len(waiting) == per_block:
                        close_block()
                        waiting.clear()
            if waiting:
                close_block()
        if entries:
            yield pa.RecordBatch.from_pylist(entries)

    parts = max(1, min(2_000, rows // (4 * per_block)))
    blocks = captures.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id") \
        .mapInArrow(write, _BLOCK)
    return CaptureIndex(folder, [tuple(r) for r in blocks.collect()])


def lookup(urls: DataFrame, index: CaptureIndex, url: str = "url") -> DataFrame:
    """All captures of the distinct ``urls``, each block read once."""
    shared = urls.sparkSession.sparkContext.broadcast(index)

    def url_keys(values: pa.Array) -> pa.Array:
        return pa.array(map(url_key, values.to_pylist()), pa.string())

    def block_numbers(values: pa.Array) -> pa.Array:
        return pa.array([list(shared.value.blocks(k)) for k in values.to_pylist()], pa.list_(pa.int32()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, lines = None, []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["block"] != number:
                    number = row["block"]
                    lines = shared.value.lines(number)
                for line in lines[bisect_left(lines, row["key"], key=lambda x: x[0]):bisect_right(lines, row["key"], key=lambda x: x[0])]:
                    found.append({"key": line[0], "page_id": int(line[1]) if line[1] else None, "file": line[2], "offset": int(line[3]), "length": int(line[4])})
            if found:
                yield pa.RecordBatch.from_pylist(found)

    keys = urls.select(text_function(url_keys, "string")(url).alias("key")).distinct()
    return keys.withColumn("block", F.explode(text_function(block_numbers, "array<int>")("key"))) \
        .repartition("block").sortWithinPartitions("block").mapInArrow(search, _CAPTURE)


def read_records(captures: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records of ``captures``, by range reads that join neighbouring records; payloads are left out on request."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            ranges: list[list[dict]] = []
            for row in batch.to_pylist():
                last = ranges[-1][-1] if ranges else None
                if last and (last["file"], last["offset"] + last["length"]) == (row["file"], row["offset"]) \
                        and row["offset"] - ranges[-1][0]["offset"] < _RANGE_BYTES:
                    ranges[-1].append(row)
                else:
                    ranges.append([row])
            for near in ranges:
                start = near[0]["offset"]
                with store.open_input_file(f"{root}/{near[0]['file']}") as file:
                    data = file.read_at(near[-1]["offset"] + near[-1]["length"] - start, start)
                records = [parse_record(data[r["offset"] - start:r["offset"] - start + r["length"]]) for r in near]
                yield pa.RecordBatch.from_pylist([r if payload else r | {"payload": None} for r in records], schema)

    return captures.repartition("file", F.floor(F.col("offset") / (8 * _RANGE_BYTES))) \
        .sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD)


def archive_and_read(spark: SparkSession, pages: DataFrame, folder: str, payload: bool = False) -> DataFrame:
    """Write ``pages`` to an archive in ``folder``, index it, and read back the captures of every URL."""
    captures = write_archive(pages, f"{folder}/archive")
    index = build_index(captures, f"{folder}/index")
    return read_records(lookup(pages, index), f"{folder}/archive", payload)
