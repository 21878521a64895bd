"""Web archives: WARC records packaged in ZIP files, written once and range-read.

An archive is a ZIP file with two stored (not compressed) members::

    archive/data.warc.gz   records, each a gzip member of its own
    indexes/index.cdxj     one line per record: its id, offset and length

Because the member is stored, a record is a range of the ZIP file's own bytes.
A reader needs the ZIP directory and the index to find it and extracts nothing.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.storage import FileRange, locate, published, read_range, shared_uri, spread_ranges
from linetally.llm.tables import in_small_batches, materialize, read_corpus_table, small_enough
from linetally.session import fresh_work_dir

#: A task closes an archive and starts another beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Neighbouring records are read together up to this size.
RANGE_BYTES = 4 << 20
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


@dataclass
class Member:
    """A member of a ZIP file; ``start`` is where its own bytes begin."""

    name: str
    stored: bool
    start: int
    size: int


def list_members(uri: str) -> list[Member]:
    """Parse a ZIP file's central directory, ZIP64 records included."""
    store, path = locate(uri)
    total = store.get_file_info(path).size
    tail_at = max(0, total - 65_557)  # the end record and the longest comment
    tail = read_range(uri, tail_at, total - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError(f"{uri} is not a ZIP file")
    count, size, offset = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        at = struct.unpack_from("<Q", tail, end - 12)[0]
        count, size, offset = struct.unpack_from("<QQQ", read_range(uri, at, 56), 32)
    directory, members, at = read_range(uri, offset, size), [], 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode("utf-8", "replace")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values of the fields that are full, in this order
                large = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full = next(large) if full == 0xFFFFFFFF else full
                packed = next(large) if packed == 0xFFFFFFFF else packed
                header = next(large) if header == 0xFFFFFFFF else header
            extra = extra[4 + length:]
        own_name, own_extra = struct.unpack_from("<HH", read_range(uri, header, 30), 26)
        members.append(Member(name, method == 0, header + 30 + own_name + own_extra, packed))
        at += 46 + name_size + extra_size + comment_size
    return members


def _record(row: dict) -> bytes:
    """One WARC record.  A revisit has the HTTP head of its page, but no payload."""
    revisit = row["refers_to"] is not None
    payload = row["payload"] or b""
    block = _HTTP_HEAD.format(len(payload)).encode() + (b"" if revisit else payload)
    head = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{row['record_id']}>",
            f"WARC-Target-URI: {quote(row['url'] or 'about:blank', safe=';/?:@&=+$,#%[]!*()~')}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{row['digest']}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{row['refers_to']}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write records (record_id, url, digest, refers_to, payload) and return each archive's path and n_records.

    ``refers_to`` names the record that a revisit repeats and is null for a response.
    """
    folder = shared_uri(records.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in range(0, batch.num_rows, 256) for row in batch.slice(part, 256).to_pylist())
        row, number = next(rows, None), 0
        while row is not None:
            path, index, at = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{number:04d}.wacz", [], 0
            with published(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open("archive/data.warc.gz", "w", force_zip64=True) as data:
                    while row is not None and at < archive_bytes:
                        packed = gzip.compress(_record(row), 6, mtime=0)
                        data.write(packed)
                        index.append(f"{row['record_id']} 19700101000000 {json.dumps({'offset': at, 'length': len(packed)})}\n")
                        at += len(packed)
                        row = next(rows, None)
                archive.writestr("indexes/index.cdxj", "".join(index))
            number += 1
            yield pa.RecordBatch.from_pylist([{"path": path, "n_records": len(index)}])

    rows = in_small_batches(records.select("record_id", "url", "digest", "refers_to", "payload"))
    return materialize(rows.mapInArrow(write, "path string, n_records long"))


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the records of each archive lie, in ranges of whole records."""
    for batch in batches:
        for path in batch["path"].to_pylist():
            members = [m for m in list_members(path) if m.stored]
            found = []
            for data in (m for m in members if m.name.startswith("archive/") and m.name.endswith((".warc", ".warc.gz"))):
                index = [m for m in members if m.name.startswith("indexes/") and m.name.endswith(".cdxj")]
                start = size = 0
                # An index of several data members names them; without an index the member is read as one range.
                for line in (line for m in index for line in io.BufferedReader(FileRange(path, m.start, m.start + m.size))):
                    place = json.loads(line[line.index(b"{"):])
                    if place.get("filename", data.name).rpartition("/")[2] != data.name.rpartition("/")[2]:
                        continue
                    offset, length = int(place["offset"]), int(place["length"])
                    if size and (offset != start + size or size + length > RANGE_BYTES):
                        found.append((data.start + start, size, data.name))
                        start, size = offset, 0
                    start, size = (start, size + length) if size else (offset, length)
                found.append((data.start + start, size, data.name) if size else (data.start, data.size, data.name))
            offset, size, name = (list(x) for x in zip(*found)) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(found), pa.string()), pa.array(name, pa.string()), pa.array(offset, pa.int64()), pa.array(size, pa.int64())],
                ["path", "member", "offset", "size"])


def _parse(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of a stream of WARC data."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        length = [x.partition(b":")[2] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        yield {
            "record_id": head.get("warc-record-id", "").strip("<>"), "record_type": head.get("warc-type"), "url": head.get("warc-target-uri"),
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "digest": head.get("warc-payload-digest"), "http_length": int(length[0]) if length else len(payload), "payload": payload}


_RECORD_SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                            ("digest", pa.string()), ("http_length", pa.int64()), ("payload", pa.binary())])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for place in batch.to_pylist():
            held, size = [], 0
            with io.BufferedReader(FileRange(place["path"], place["offset"], place["offset"] + place["size"]), 1 << 18) as raw:
                stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if place["member"].endswith(".gz") else raw
                for record in _parse(stream):
                    held.append(record)
                    size += len(record["payload"])
                    if size >= RANGE_BYTES:
                        yield pa.RecordBatch.from_pylist(held, _RECORD_SCHEMA)
                        held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, _RECORD_SCHEMA)


def read_archives(archives: DataFrame) -> DataFrame:
    """All WARC records of the ZIP archives whose ``path`` is given.

    Columns: record_id, record_type, url, refers_to, digest, http_length (the
    payload's length by the HTTP head, also where a revisit leaves it out) and
    payload.  Ranges of records are spread over all tasks.
    """
    ranges = archives.select("path").mapInArrow(_ranges, "path string, member string, offset long, size long")
    return spread_ranges(ranges).mapInArrow(
        _records, "record_id string, record_type string, url string, refers_to string, digest string, http_length long, payload binary")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in base32, as WARC digests are written."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame) -> DataFrame:
    """One record per page; of equal payloads only that of the largest page_id is stored.

    A null html is an empty payload.  Rows without a page_id are left out; rows
    that repeat one have a record each.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.where("page_id is not null").select(F.col("page_id").alias("record_id"), F.col("url").cast("string").alias("url"),
                                                     payload.alias("payload"), base32_sha1(payload).alias("digest"))
    repeated = materialize(rows.groupBy("digest").agg(F.max("record_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return rows.join(small_enough(repeated), "digest", "left").select(
        "record_id", "url", "digest", F.when(F.col("record_id") != F.col("kept"), F.col("kept")).alias("refers_to"), "payload")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive ``pages`` and list every page as read back from the archives."""
    archives = write_archives(page_records(read_corpus_table(spark, tables_dir, "pages")), fresh_work_dir(spark, "web-archives"))
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).cast("long")
    revisit = F.col("record_type") == "revisit"
    return read_archives(archives).select(
        page("record_id").alias("page_id"), F.when(revisit, F.col("http_length")).otherwise(F.length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
