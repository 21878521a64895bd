"""Packing of tokenized documents into training windows of equal length.

Largest-differencing in many ways (Karmarkar and Karp): a partial partition
lists the sums of all windows; the two most uneven partitions are merged again
and again, the fullest windows of one onto the emptiest of the other, until one
partition with nearly equal windows is left.  If its fullest window is over the
limit, the same documents are packed anew into more windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.encoding import share_tokenizer, task_encoder, tokenizer_file
from linetally.llm.tables import in_small_batches, read_corpus_table

#: Windows that are packed together, and documents if these are short.
GROUP_WINDOWS = 256
GROUP_DOCUMENTS = 100_000
#: Short documents are packed together up to this part of a window.
ITEM_PART = 64


def difference(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """The window of each item and the sum of the fullest window."""
    if windows == 1:
        return np.zeros(len(sizes), np.int64), int(sizes.sum())
    sums: list[np.ndarray] = []
    parents: list[tuple[int, int, np.ndarray]] = []
    heap = []
    for i, size in enumerate(sizes.tolist()):
        alone = np.zeros(windows, np.int64)
        alone[0] = size
        sums.append(alone)
        heap.append((-size, i))
    heapq.heapify(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        merged = sums[one] + sums[other][::-1]
        order = np.argsort(-merged, kind="stable")
        parents.append((one, other, order))
        sums.append(merged[order])
        heapq.heappush(heap, (int(merged[order[-1]] - merged[order[0]]), len(sums) - 1))
    # Walk the merges back from the final partition to see where each item went.
    place: list = [None] * len(sums)
    place[-1] = np.arange(windows)
    for node in range(len(sums) - 1, len(sizes) - 1, -1):
        one, other, order = parents[node - len(sizes)]
        place[one] = np.empty(windows, np.int64)
        place[other] = np.empty(windows, np.int64)
        place[one][order] = place[node]
        place[other][windows - 1 - order] = place[node]
        place[node] = None
    return np.array([place[i][0] for i in range(len(sizes))]), int(sums[-1][0])


def pack(sizes: np.ndarray, limit: int) -> np.ndarray:
    """A window for every item, none over ``limit``; no item may be larger than that."""
    total = int(sizes.sum())
    windows = max(1, -(-total // limit))
    while True:
        place, fullest = difference(sizes, windows)
        if fullest <= limit:
            return place
        # Leave room for the unevenness just seen.
        excess = fullest - total / windows
        windows = max(windows + 1, int(total / max(limit - excess, limit / 2)))


def joined_items(sizes: np.ndarray, limit: int) -> np.ndarray:
    """The item of each document: neighbours share one as long as their sum stays within ``limit``."""
    item, held, items = 0, 0, np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            item, held = item + 1, 0
        items[i], held = item, held + size
    return items


def _pack_group(documents: list[tuple[int, np.ndarray]], window: int, next_id: int) -> tuple[pa.RecordBatch, int]:
    """Cut documents longer than a window, pack the rest, and lay the pieces out."""
    pieces, rest = [], []
    for row, (_, ids) in enumerate(documents):
        full = len(ids) // window * window
        pieces += [(row, start, window, next_id + i, 0) for i, start in enumerate(range(0, full, window))]
        next_id += full // window
        if len(ids) > full:
            rest.append((row, full, len(ids) - full))
    if rest:
        sizes = np.array([size for _, _, size in rest])
        item = joined_items(sizes, window // ITEM_PART)
        place = pack(np.bincount(item, weights=sizes).astype(np.int64), window)[item]
        filled = np.zeros(place.max() + 1, np.int64)
        used = np.unique(place)
        for (row, start, size), at in zip(rest, place):
            pieces.append((row, start, size, next_id + int(np.searchsorted(used, at)), int(filled[at])))
            filled[at] += size
        next_id += len(used)
    row, start, length, sequence, offset = (list(x) for x in zip(*pieces))
    ids = [documents[r][1][s:s + n].astype("<u4").tobytes() for r, s, n in zip(row, start, length)]
    columns = [pa.array([documents[r][0] for r in row], pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
               pa.array([len(documents[r][1]) for r in row], pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
               pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]), next_id


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and pack them into windows.

    One row per piece: doc_id, start (the document's ids before it), length,
    doc_tokens, sequence_id, offset in that window, and ids (little-endian
    unsigned 32-bit).  Only documents longer than a window are cut.  A null or
    empty text is one end id; rows with a missing or repeated doc_id are packed
    as documents of their own.  Every task packs what it reads, in groups of
    about 256 windows, so no row moves between tasks.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(shared.value)
        next_id = TaskContext.get().partitionId() << 40
        group, tokens = [], 0
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for row, ids in encoder.encode_column(batch["text"]):
                group.append((doc_ids[row], np.append(ids, np.array(end_id, ids.dtype))))
                tokens += len(ids) + 1
                if tokens >= 2 * GROUP_WINDOWS * window or len(group) >= 2 * GROUP_DOCUMENTS:  # half stays, so the last group is never a small one
                    half = len(group) // 2 + 1
                    packed, next_id = _pack_group(group[:half], window, next_id)
                    yield packed
                    group = group[half:]
                    tokens = sum(len(x) for _, x in group)
        if group:
            yield _pack_group(group, window, next_id)[0]

    return in_small_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))).mapInArrow(
        scan, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def pack_document_table(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Windows of 4,096 tokens over ``documents``, each piece with a checksum of its ids."""
    packed = pack_documents(read_corpus_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
