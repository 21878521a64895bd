"""Near-duplicate documents through an LSH forest.

Every document gets a min-hash signature of its word shingles.  The signature,
rotated to twelve starting points, gives twelve sorted orders.  In a sorted
order the documents that share the longest prefix stand together.  How long a
prefix must be shared depends on the region: two values where few documents
share them, one more for as long as too many do.  Documents of the regions that
result are all compared; in a larger region each document also meets its
neighbours and the most central one.  Candidates are confirmed on the full
shingle sets of their texts, and linked documents form components.

Documents that share a long passage crowd together without being near copies,
and a copy among them may meet its only partner in none of the orders.  So the
documents of crowded regions, and of regions that no task held as a whole, are
also joined on the rarest of their shingles, which finds every pair among them
that overlaps enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.components import connected_components
from linetally.llm.tables import (
    drop_documents, drop_rows, in_small_batches, keyed_by_row, materialize, read_corpus_table, row_key, small_enough, with_row_key, write_once)
from linetally.llm.words import NOT_SPACE, find_words, mix, text_slices, word_windows

ORDERS = 12
VALUES = 96
STEP = VALUES // ORDERS
#: Leading values of an order that documents share in a region where few do, in a crowded one, and at most.
FEWEST_SHARED, CROWDED_SHARED, MOST_SHARED = 2, 3, 8
#: Regions up to this size are compared in full; larger ones are crowded.
SMALL_REGION = 24
#: Most documents of a region that one task holds together.
REGION_BLOCK = 4096
#: Shingles that more documents hold are common: two documents that share no others are near copies only if common ones fill them.
COMMON = 64
#: Counters that tell common shingles from rare ones, and the parts in which they are added up.
COUNTERS, COUNTER_PARTS = 1 << 22, 64

_FACTORS = np.random.default_rng(71).integers(1, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)


def _shingle_codes(texts, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as hashes, and the text each belongs to, in order of text and hash."""
    words = find_words(texts.lowered(), NOT_SPACE)
    code, at = word_windows(words, shingle)
    owner = words.text[at]
    count = np.bincount(words.text, minlength=texts.n_texts)
    short = count[words.text] < shingle
    if short.any():  # fewer words than a shingle has: the whole sequence is one
        own, text = words.code[short], words.text[short]
        first = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
        place = (np.arange(len(own)) - np.repeat(first, np.diff(np.append(first, len(own))))).astype(np.uint64)
        whole = mix(np.add.reduceat(mix(own + place), first) + count[text[first]].astype(np.uint64))
        code, owner = np.append(code, whole), np.append(owner, text[first])
    if not len(code):
        return code, owner
    order = np.lexsort((code, owner))
    code, owner = code[order], owner[order]
    fresh = np.concatenate(([True], (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])))
    return code[fresh], owner[fresh]


def _signatures(shingle: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            size, high, low = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            signature = np.zeros((n, VALUES), ">u2")
            for texts in text_slices(batch["text"]):
                code, owner = _shingle_codes(texts, shingle)
                if not len(code):
                    continue
                first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
                rows = texts.first_row + owner[first]
                size[rows] = np.diff(np.append(first, len(code)))
                high[rows] = np.add.reduceat(mix(code), first)
                low[rows] = np.add.reduceat(mix(code ^ _FACTORS[0]), first)
                for k in range(VALUES):
                    least = np.minimum.reduceat((code * _FACTORS[k]) >> np.uint64(16), first)
                    signature[rows, k] = (mix(least) & np.uint64(0xFFFF)).astype(">u2")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(size), pa.array(high.view(np.int64)), pa.array(low.view(np.int64)),
                 pa.array([row.tobytes() for row in signature], pa.binary())],
                ["doc_id", "n_shingles", "set_high", "set_low", "signature"])

    return scan


def shingle_signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, number of distinct shingles, a 128-bit key of the set, and its min-hash signature."""
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = in_small_batches(rows).mapInArrow(
        _signatures(shingle), "doc_id long, n_shingles long, set_high long, set_low long, signature binary")
    return write_once(found, "signatures")


def _agreement(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    return (one == many).sum(-1)


def _neighbours(threshold: float):
    """Scan one sorted order after another and pair up the documents of each region.

    Documents of crowded regions, and of regions that may go on in rows not held here, are paired with themselves.
    """
    # Values that agree if the sets overlap by ``threshold``, but for five standard deviations.
    least = int(VALUES * threshold - 5 * (VALUES * threshold * (1 - threshold)) ** 0.5)

    def edges(keys: np.ndarray, shared: int) -> np.ndarray:
        """Where the documents that share the first values begin and end."""
        head = keys[:, :1 + 2 * shared]
        return np.concatenate(([0], np.flatnonzero((head[1:] != head[:-1]).any(1)) + 1, [len(keys)]))

    def compared(signature: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        good = (a != b) & (_agreement(signature[a], signature[b]) >= least)
        return a[good], b[good]

    def region(keys: np.ndarray, signature: np.ndarray, start: int, shared: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n = len(keys)
        if n <= SMALL_REGION:
            a, b = compared(signature, *np.triu_indices(n, 1))
            yield start + a, start + b
            return
        if shared == CROWDED_SHARED:
            some = signature[:: max(1, n // 64)]
            centre = int(np.argmax(sum(_agreement(x, signature) for x in some)))
            a, b = compared(signature, np.append(np.full(n, centre), np.arange(n - 1)), np.append(np.arange(n), np.arange(1, n)))
            yield start + a, start + b
            yield start + np.arange(n), start + np.arange(n)
        if shared < MOST_SHARED:
            yield from regions(keys, signature, start, shared + 1)

    def regions(keys: np.ndarray, signature: np.ndarray, start: int, shared: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cuts = edges(keys, shared)
        for i in np.flatnonzero(np.diff(cuts) > 1):
            rows = slice(cuts[i], cuts[i + 1])
            yield from region(keys[rows], signature[rows], start + cuts[i], shared)

    def pairs(keys: np.ndarray, ids: np.ndarray, begun: bool, goes_on: bool) -> pa.RecordBatch:
        cuts = edges(keys, CROWDED_SHARED)
        cut_off = [np.arange(cuts[1])] * begun + [np.arange(cuts[-2], len(keys))] * goes_on
        found = [*regions(keys, keys[:, 1:].copy().view(">u2"), 0, FEWEST_SHARED), *((x, x) for x in cut_off)]
        a, b = (ids[np.concatenate([np.zeros(0, np.int64), *x])] for x in (zip(*found) if found else ([], [])))
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, begun = np.zeros((0, 1 + 2 * VALUES), np.uint8), np.zeros(0, np.int64), True
        for batch in batches:
            for start in range(0, batch.num_rows, REGION_BLOCK):
                part = batch.slice(start, REGION_BLOCK)
                keys = np.concatenate((keys, np.frombuffer(b"".join(part["key"].to_pylist()), np.uint8).reshape(part.num_rows, -1)))
                ids = np.append(ids, part["doc_id"].to_numpy())
                # The last region may go on in the next rows; one that fills a block is not kept together.
                done = int(edges(keys, FEWEST_SHARED)[-2])
                if len(keys) - done > REGION_BLOCK:
                    done = len(keys)
                if done:
                    yield pairs(keys[:done], ids[:done], begun, done == len(keys))
                    begun = done == len(keys)
                    keys, ids = keys[done:], ids[done:]
        if len(keys):
            yield pairs(keys, ids, begun, True)

    return scan


def forest_candidates(signatures: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (a, b), a < b, of neighbours in any of the sorted orders of (doc_id, signature).

    A pair (a, a) says that a stands in a crowded region, or in one that a task held only in part.

    The orders are range-partitioned on the whole signature and the id, so even
    equal signatures spread over tasks.
    """
    orders = signatures.withColumn("o", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))))
    turned = F.expr(f"concat(substring(hex(o), -1), substring(signature, o * {2 * STEP} + 1, {2 * VALUES}), substring(signature, 1, o * {2 * STEP}))")
    rows = orders.select(turned.cast("binary").alias("key"), "doc_id")
    rows = rows.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    return rows.mapInArrow(_neighbours(threshold), "a long, b long").distinct()


def _counter(code: np.ndarray) -> np.ndarray:
    return (code >> np.uint64(42)).astype(np.int64) % COUNTERS


def _count_shingles(shingle: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(COUNTERS, np.uint8)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                at, n = np.unique(_counter(_shingle_codes(texts, shingle)[0]), return_counts=True)
                table[at] = np.minimum(table[at] + n, 255)
        used = [(i, part.tobytes()) for i, part in enumerate(table.reshape(COUNTER_PARTS, -1)) if part.any()]
        yield _counter_rows(used)

    return scan


def _add_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, counters in zip(batch["part"].to_pylist(), batch["counters"].to_pylist()):
            sums[i] = np.minimum(sums.get(i, 0) + np.frombuffer(counters, np.uint8).astype(np.int16), 255)
    yield _counter_rows([(i, part.astype(np.uint8).tobytes()) for i, part in sums.items()])


def _counter_rows(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int32()), pa.array([part for _, part in rows], pa.binary())], ["part", "counters"])


def shingle_counters(docs: DataFrame, shingle: int) -> np.ndarray:
    """In how many documents the shingles of each counter stand, up to 255: 4 MB, whatever the number of shingles."""
    counters = "part int, counters binary"
    parts = in_small_batches(docs.select("text")).mapInArrow(_count_shingles(shingle), counters)
    table = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.uint8)
    for row in parts.repartition("part").mapInArrow(_add_counters, counters).collect():
        table[row["part"]] = np.frombuffer(row["counters"], np.uint8)
    return table.ravel()


def _leading_shingles(shingle: int, percent: int, counters: Broadcast):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for texts in text_slices(batch["text"]):
                code, owner = _shingle_codes(texts, shingle)
                holders = counters.value[_counter(code)].astype(np.int64)
                order = np.lexsort((code, holders, owner))
                code, owner, holders = code[order], owner[order], holders[order]
                n = np.bincount(owner, minlength=texts.n_texts)
                own = n - np.bincount(owner[holders > COMMON], minlength=texts.n_texts)
                place = np.arange(len(code)) - np.repeat(np.cumsum(n) - n, n)
                # Two sets that overlap enough share one of these; a shingle of one document pairs with nothing.
                leads = (place <= n[owner] - (percent * n[owner] + 99) // 100) & (holders > 1)
                owner = owner[leads]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[texts.first_row + owner]), pa.array(n[owner]), pa.array(own[owner]), pa.array(code[leads].view(np.int64)), pa.array(holders[leads])],
                    ["doc_id", "n", "own", "code", "holders"])

    return scan


def rare_shingle_pairs(docs: DataFrame, components: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Distinct pairs (a, b), a < b, with every pair in different components that overlaps by ``percent``.

    With the shingles of all documents in one order, rarest first, two such
    documents share one of the first ``100 - percent`` percent of each.  If all
    they share is common, the other shingles of both are few.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counters = docs.sparkSession.sparkContext.broadcast(shingle_counters(rows, shingle))
    leading = in_small_batches(rows).mapInArrow(_leading_shingles(shingle, percent, counters), "doc_id long, n long, own long, code long, holders long")
    leading = materialize(leading.join(components, "doc_id").select("doc_id", "component", "n", "own", "code", "holders"))

    def joined(left: DataFrame, right: DataFrame, *more) -> DataFrame:
        x, y = left.alias("x"), right.alias("y")
        near = F.expr(f"x.code = y.code and x.component <> y.component and 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)")
        for condition in more:
            near = near & F.expr(condition)
        return x.join(y, near).select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))

    rare, common = leading.where(F.col("holders") <= COMMON), leading.where(F.col("holders") > COMMON)
    # Of the documents with a common shingle, those of the largest component need no comparison with each other.
    largest = common.groupBy("code", "component").count().groupBy("code").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    apart = common.join(largest, "code").where("component <> largest").drop("largest")
    # Without a rare shingle in both, all rare ones differ, and as many common ones as one document has more than the other.
    differ = "x.own + y.own + abs((x.n - x.own) - (y.n - y.own))"
    filled = f"({differ}) * {100 + percent} <= {100 - percent} * (x.n + y.n)"
    # So one of the two has few rare ones, and documents with more need no comparison with each other.
    few = F.expr(f"own * {100 + percent} <= {100 - percent} * n")
    pairs = joined(rare, rare, "x.doc_id < y.doc_id").union(joined(apart.where(few), common, filled)).union(joined(apart.where(~few), common.where(few), filled))
    return materialize(pairs.distinct())


def shingle_set(text: str | None, shingle: int) -> set:
    words = (text or "").encode().translate(_LOWER_TABLE).split()
    if len(words) < shingle:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(shingle))))


_LOWER_TABLE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _confirm(shingle: int, percent: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, set()
        for batch in batches:
            good = []
            a = batch["a"].to_pylist()
            for i, (one, other) in enumerate(zip(batch["text_a"], batch["text_b"])):
                if a[i] != last:
                    last, left = a[i], shingle_set(one.as_py(), shingle)
                right = shingle_set(other.as_py(), shingle)
                both = len(left & right)
                good.append(100 * both >= percent * (len(left) + len(right) - both) and both > 0)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return scan


def confirmed_links(docs: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by at least ``percent`` of their union."""
    needed = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(small_enough(needed), "doc_id", "left_semi")
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(other, "b").join(one, "a").select("a", "b", "text_a", "text_b")
    return materialize(in_small_batches(both).mapInArrow(
        _confirm(shingle, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per doc_id: n_shingles, component_id and kept.

    Two documents are linked if their sets of ``shingle``-word runs (A-Z
    lower-cased, words separated by white space) share at least ``percent`` of
    their union.  ``component_id`` is the smallest doc_id that links lead to;
    only that document is ``kept``.

    A text with fewer words than a shingle counts as one shingle; an empty or
    null text has none and is linked with nothing.  Rows without a doc_id are
    left out.  Of rows that repeat a doc_id, the one with the greatest text
    counts.  Other columns are ignored.
    """
    if _repeats_ids(docs):
        docs = docs.groupBy("doc_id").agg(F.max("text").alias("text"))
    stored = shingle_signatures(docs, shingle)
    sets = ["n_shingles", "set_high", "set_low"]
    # Documents with equal sets are represented by the first of them from here on.
    classes = stored.where("n_shingles > 0").groupBy(sets).agg(
        F.min("doc_id").alias("representative"), F.min_by("signature", "doc_id").alias("signature"))
    classes = materialize(classes)
    heads = classes.select(F.col("representative").alias("doc_id"), "signature")

    near = materialize(forest_candidates(heads, percent / 100))
    links = confirmed_links(docs, near.where("a <> b"), shingle, percent)
    found = materialize(connected_components(links))
    crowded = materialize(near.where("a = b").select(F.col("a").alias("doc_id")))
    if not crowded.isEmpty():
        labelled = crowded.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        pairs = rare_shingle_pairs(docs.join(small_enough(crowded), "doc_id", "left_semi"), labelled, shingle, percent)
        more = confirmed_links(docs, pairs, shingle, percent)
        if not more.isEmpty():
            found = materialize(connected_components(links.union(more)))

    roots = classes.select(*sets, "representative").join(
        found.withColumnRenamed("node", "representative"), "representative", "left").select(
        *sets, F.coalesce("component", "representative").alias("component"))
    return stored.select("doc_id", *sets).join(roots, sets, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))


def _repeats_ids(docs: DataFrame) -> bool:
    ids = docs.where("doc_id is not null").groupBy("doc_id").count()
    return not ids.where("count > 1").isEmpty()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of ``documents``: three-word shingles, 85 percent overlap."""
    return near_duplicates(read_corpus_table(spark, tables_dir, "documents"), shingle=3, percent=85)


def keep_one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that nearly repeat an earlier one.

    Rows without a doc_id come after all others; of rows with the same id and text one stays.
    """
    if docs.where("doc_id is null").isEmpty() and not _repeats_ids(docs):
        return drop_documents(docs, near_duplicates(docs, shingle, percent).where("not kept"))
    docs = write_once(with_row_key(docs).dropDuplicates(["row_key"]), "rows").select("doc.*")
    # Numbers in the order of the ids stand for them.
    order = docs.select("doc_id", row_key().alias("row_key")).orderBy(F.col("doc_id").asc_nulls_last(), "row_key")
    numbers = materialize(order.select("row_key", F.monotonically_increasing_id().alias("number")))
    texts = keyed_by_row(docs).withColumnRenamed("doc_id", "row_key").join(numbers, "row_key").select(F.col("number").alias("doc_id"), "text")
    gone = near_duplicates(write_once(texts, "numbered"), shingle, percent).where("not kept")
    return drop_rows(docs, gone.join(numbers, gone["doc_id"] == numbers["number"]).select(F.col("row_key").alias("doc_id")))
