"""WARC records in ZIP archives are found and read by ranges."""

from __future__ import annotations

import base64
import hashlib
import random
import struct
import zipfile

import pytest

import brute_force
import made_up
from linetally.llm import web_archives


def pages_table(spark, pages):
    rows = [(page, f"http://example.org/{page} ü" if page % 5 else None, html) for page, html in pages.items()]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def test_pages_come_back(spark, scratch):
    rng = random.Random(5)
    pages = dict(enumerate([*made_up.ODD_TEXTS * 2, *(f"<html>\r\n\r\n{made_up.text(rng, n)}</html>" for n in (10, 500, 9, 40_000))]))
    pages[99] = pages[25]
    archives = web_archives.write_archives(web_archives.page_records(pages_table(spark, pages)), f"{scratch}/warc", archive_bytes=2000)
    assert archives.count() > 3
    found = made_up.table_of(web_archives.read_archives(archives), "record_id", "http_length", "digest", "record_type", "refers_to", "payload")
    urn = lambda page: None if page is None else f"urn:page:{page}"
    for page, (size, digest, kind, refers_to) in brute_force.page_digests(pages).items():
        *head, payload = found[urn(page)]
        assert head == [size, f"sha1:{digest}", kind, urn(refers_to)]
        assert payload == (b"" if kind == "revisit" else (pages[page] or "").encode())
    assert len(found) == len(pages)


def test_empty_table(spark, scratch):
    archives = web_archives.write_archives(web_archives.page_records(pages_table(spark, {})), f"{scratch}/none")
    assert web_archives.read_archives(archives).count() == 0


def record(name: str, payload: bytes) -> bytes:
    return f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


def test_archive_of_another_tool(spark, scratch):
    """No index, an uncompressed member, a compressed one that can't be range-read, and a comment at the end."""
    path = f"{scratch}/other.wacz"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("archive/a.warc", record("a", b"one") + record("b", b"WARC/1.0 inside"), zipfile.ZIP_STORED)
        archive.writestr("notes.txt", "x" * 100, zipfile.ZIP_DEFLATED)
        archive.comment = b"made for a test"
    found = made_up.table_of(web_archives.read_archives(spark.createDataFrame([(path,)], "path string")), "record_id", "record_type", "payload")
    assert found == {"a": ("resource", b"one"), "b": ("resource", b"WARC/1.0 inside")}


def test_zip64_directory(scratch):
    """The same archive with all sizes and offsets moved to ZIP64 records."""
    path = f"{scratch}/large.wacz"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("archive/a.warc", record("a", b"one"))
    with open(path, "rb") as file:
        data = file.read()
    end = data.rfind(b"PK\5\6")
    size, offset = struct.unpack_from("<II", data, end + 12)
    entry = bytearray(data[offset:offset + size])
    packed, full = struct.unpack_from("<II", entry, 20)
    entry[20:28] = b"\xff" * 8
    entry[42:46] = b"\xff" * 4
    entry[30:32] = struct.pack("<H", 28)
    entry += struct.pack("<HHQQQ", 1, 24, full, packed, 0)
    end64 = offset + len(entry)
    data = data[:offset] + entry + struct.pack("<4sQHHIIQQQQ", b"PK\6\6", 44, 45, 45, 0, 0, 1, 1, len(entry), offset)
    data += struct.pack("<4sIQI", b"PK\6\7", 0, end64, 1) + struct.pack("<4sHHHHIIH", b"PK\5\6", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    with open(path, "wb") as file:
        file.write(data)
    member, = web_archives.list_members(path)
    assert (member.name, member.stored, member.size) == ("archive/a.warc", True, len(record("a", b"one")))
    assert data[member.start:member.start + member.size] == record("a", b"one")


def test_other_files_are_refused(scratch):
    with open(f"{scratch}/text", "w") as file:
        file.write("no archive")
    with pytest.raises(ValueError, match="is not a ZIP file"):
        web_archives.list_members(f"{scratch}/text")


def test_digest(spark):
    values = [b"", b"a", b"\0" * 100]
    rows = spark.createDataFrame([(v,) for v in values], "v binary").select("v", web_archives.base32_sha1("v")).collect()
    assert {bytes(v): d for v, d in rows} == {v: base64.b32encode(hashlib.sha1(v).digest()).decode() for v in values}
