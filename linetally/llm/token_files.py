"""Token ids of a corpus in compact binary files.

One file holds a range of documents in ascending doc_id order::

    magic | header length | header | blocks | block table | table length | magic

The header has the length of every id's Huffman code; the codes are built from
the counts of the whole corpus, so all files share them.  A block holds whole
documents, is decoded on its own, and lists bit offsets at which decoding can
start.  Numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.encoding import share_tokenizer, task_encoder, tokenizer_file
from linetally.llm.huffman import HuffmanCode, code_lengths
from linetally.llm.storage import published, read_range, shared_uri, spread_ranges
from linetally.llm.tables import in_small_batches, materialize, read_corpus_table
from linetally.session import fresh_work_dir

MAGIC = b"TOKIDS01"
#: A block is closed with the document that brings it to this many ids.
BLOCK_IDS = 1 << 18
_TAIL = "<q8s"
_BLOCK = "<qqqq"  # documents, ids, checkpoints, ids of all documents before the block
_TABLE_ROW = np.dtype([("offset", "<i8"), ("size", "<i8")])


def _tokenized(tokenizer, end_id: int):
    """Ids of the documents of one sorted partition, in compressed runs of about a block each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = task_encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        doc_ids, lengths, run, size = [], [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.concatenate(run).astype("<u4") if encoder.id_type.itemsize > 2 else np.concatenate(run)
            columns = [[part], [place], [encoder.id_type.itemsize], [size], [np.array(doc_ids, "<i8").tobytes()],
                       [np.array(lengths, "<i8").tobytes()], [pa.compress(ids.tobytes(), "zstd", asbytes=True)]]
            kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], [f"c{i}" for i in range(7)])

        for batch in batches:
            names = batch["doc_id"].to_pylist()
            for row, ids in encoder.encode_column(batch["text"]):
                doc_ids.append(names[row])
                lengths.append(len(ids) + 1)
                run += [ids, np.array([end_id], encoder.id_type)]
                size += len(ids) + 1
                if size >= BLOCK_IDS:
                    yield closed()
                    doc_ids, lengths, run, size, place = [], [], [], 0, place + 1
        if doc_ids:
            yield closed()

    return scan


def _ids_of(width: int, n_ids: int, packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, n_ids * width, "zstd", asbytes=True), f"<u{width}")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            more = np.bincount(_ids_of(row["width"], row["n_ids"], row["ids"]), minlength=len(total))
            more[:len(total)] += total
            total = more
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write the ids of all documents, each ended by ``end_id``, to files in ``folder``.

    Returns (path, first_doc, n_ids) of the files.  Their names sort as their
    documents do.  A null or empty text is one end id.  Rows without a doc_id
    are left out; rows that share one follow each other.
    """
    spark = docs.sparkSession
    folder = shared_uri(spark, folder)
    tokenizer = share_tokenizer(spark, tokenizer_path)
    ordered = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = materialize(in_small_batches(ordered).mapInArrow(
        _tokenized(tokenizer, end_id),
        "part int, place int, width int, n_ids long, doc_ids binary, lengths binary, ids binary"))

    # One row per id of the vocabulary and one per file reach Spark's driver.
    counts = blocks.select("width", "n_ids", "ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(int(max(counts["id"].to_numpy(), default=0)) + 1, np.int64)
    table[counts["id"].to_numpy()] = counts["n"].to_numpy()
    before, starts = 0, {}
    for row in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect():
        starts[row.part], before = before, before + row.n
    shared = spark.sparkContext.broadcast((code_lengths(table), starts))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, starts = shared.value
        rows = (row for batch in batches for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        code, start = HuffmanCode(lengths), starts[first["part"]]
        path, begin, table = f"{folder}/part-{first['part']:06d}.tokens", start, []
        with published(path) as out:
            header = zlib.compress(lengths.tobytes())
            out.write(MAGIC + struct.pack("<q", len(header)) + header)
            row = first
            while row is not None:
                ids = _ids_of(row["width"], row["n_ids"], row["ids"])
                stream, checkpoints = code.encode(ids)
                block = b"".join((struct.pack(_BLOCK, len(row["doc_ids"]) // 8, len(ids), len(checkpoints), start), row["doc_ids"],
                                  row["lengths"], checkpoints.astype("<i8").tobytes(), stream))
                table.append((out.tell(), len(block)))
                out.write(block)
                start += len(ids)
                row = next(rows, None)
            table = np.array(table, _TABLE_ROW).tobytes()
            out.write(table + struct.pack(_TAIL, len(table), MAGIC))
        yield pa.RecordBatch.from_pylist([{
            "path": path, "first_doc": int(np.frombuffer(first["doc_ids"][:8], "<i8")[0]), "n_ids": start - begin}])

    # The stored blocks keep their partitions and order, so each task writes one file.
    return materialize(blocks.mapInArrow(write, "path string, first_doc long, n_ids long"))


def _block_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            size, magic = struct.unpack(_TAIL, read_range(path, -16, 16))
            if magic != MAGIC:
                raise ValueError(f"{path} is not a token file")
            table = np.frombuffer(read_range(path, -16 - size, size), _TABLE_ROW)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(table), pa.string()), pa.array(table["offset"]), pa.array(table["size"])], ["path", "offset", "size"])


def _read_code(path: str) -> bytes:
    size = struct.unpack("<q", read_range(path, len(MAGIC), 8))[0]
    return zlib.decompress(read_range(path, len(MAGIC) + 8, size))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, lengths, code = None, None, None
    for batch in batches:
        for block in batch.to_pylist():
            if block["path"] != last:
                last = block["path"]
                if (found := _read_code(last)) != lengths:
                    lengths, code = found, HuffmanCode(np.frombuffer(found, np.uint8))
            data = read_range(last, block["offset"], block["size"])
            n_docs, n_ids, n_checkpoints, start = struct.unpack_from(_BLOCK, data)
            numbers = np.frombuffer(data, "<i8", 2 * n_docs + n_checkpoints, 32)
            ids = code.decode(data[32 + 8 * len(numbers):], numbers[2 * n_docs:], n_ids).astype("<u4").tobytes()
            end = np.cumsum(numbers[n_docs:2 * n_docs])
            begin = end - numbers[n_docs:2 * n_docs]
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers[:n_docs]), pa.array(start + begin), pa.array(end - begin),
                 pa.array([ids[4 * a:4 * b] for a, b in zip(begin, end)], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of the files whose ``path`` is given, blocks spread over all tasks.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids (little-endian unsigned 32-bit).
    """
    blocks = files.select("path").mapInArrow(_block_tables, "path string, offset long, size long")
    return spread_ranges(blocks).sortWithinPartitions("path", "offset").mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids binary")


def document_token_checksums(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` and list each document as read back from them."""
    files = write_token_files(read_corpus_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
                              fresh_work_dir(spark, "token-files"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
