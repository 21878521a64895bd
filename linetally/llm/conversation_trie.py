"""Which conversations begin alike, as a trie of their turns.

Each node is a distinct sequence of first turns.  Conversations are grouped in
blocks of eight turns first, by a digest of all turns up to the end of a block.
Where all conversations that reach a block go through it in the same way, its
nodes follow from one of them; only where they part inside it are they compared
turn by turn.

Sums over a subtree need no walk along the trie: every node belongs to the
smallest conversation that passes through it, so the nodes of one conversation
are the end of its path, and the rest of that path are all the ancestors they
have among other conversations' nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.tables import materialize, small_enough

BLOCK_TURNS = 8
#: Turn numbers, blocks or depths of one conversation that are added up in one task.
SPAN = 1024
#: Children beyond which a node's conversation is sent to every task instead of to one.
MANY_CHILDREN = 10_000

_BEFORE = Window.unboundedPreceding, -1
_SPACES = "\t\n\x0b\x0c\r"


def _xor(a: Column, b: Column) -> Column:
    return F.struct(*(a[c].bitwiseXOR(b[c]).alias(c) for c in "xy"))


def _numbered(turns: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), words, and two hashes of what was said at that depth."""
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    said = said.withColumn("span", F.coalesce(F.expr(f"turn div {SPAN}"), F.lit(-(1 << 60))))
    spans = said.groupBy("conv_id", "span").agg(F.count(F.lit(1)).alias("n"))
    spans = spans.select("conv_id", "span", F.coalesce(F.sum("n").over(Window.partitionBy("conv_id").orderBy("span").rowsBetween(*_BEFORE)), F.lit(0)).alias("before"))
    order = Window.partitionBy("conv_id", "span").orderBy(F.asc_nulls_first("turn"), "role", "text")
    said = said.withColumn("at", F.row_number().over(order)).join(spans, ["conv_id", "span"]).withColumn("depth", F.col("before") + F.col("at"))
    words = F.size(F.array_remove(F.split(F.translate("text", _SPACES, " " * len(_SPACES)), " "), ""))
    return said.select("conv_id", "depth", words.cast("long").alias("words"), F.xxhash64("depth", "role", "text").alias("x"), F.xxhash64("text", "role", "depth").alias("y"))


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: its turns, and the digests of all turns before (start) and up to its end (end)."""
    rows = turns.groupBy("conv_id", F.expr(f"(depth - 1) div {BLOCK_TURNS}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("depth", "words", "x", "y"))).alias("turns"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    rows = rows.withColumn("span", F.expr(f"block div {SPAN}"))
    spans = rows.groupBy("conv_id", "span").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(*_BEFORE)
    before = lambda window: F.struct(*(F.coalesce(F.bit_xor(c).over(window), F.lit(0)).alias(c) for c in "xy"))
    spans = spans.select("conv_id", "span", before(earlier("conv_id", "span")).alias("first"))
    rows = rows.withColumn("inner", before(earlier("conv_id", "span", "block"))).join(spans, ["conv_id", "span"])
    rows = rows.withColumn("start", _xor(F.col("first"), F.col("inner")))
    return rows.select("conv_id", "block", "turns", "start", _xor(F.col("start"), F.struct("x", "y")).alias("end"))


def _with_digests(block: DataFrame) -> DataFrame:
    """One row per turn of the blocks, with the digests of all turns up to it (node) and before it (parent)."""
    up_to = lambda i: F.aggregate(F.slice("turns", F.lit(1), i), F.col("start"), _xor)
    steps = F.transform("turns", lambda turn, i: F.struct(turn["depth"].alias("depth"), turn["words"].alias("words"), up_to(i + 1).alias("node"), up_to(i).alias("parent")))
    return block.withColumn("step", F.explode(steps)).select("*", "step.*").drop("step", "turns")


def _id_digests(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids; its runs of ids arrive in order and are never held together."""
    node, digest = None, None
    for part in parts:
        done = []
        for x, y, ids in zip(*(part[c].to_pylist() for c in ("x", "y", "ids"))):
            if node == (x, y):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (x, y), hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip("xys", row)) for row in rows], pa.schema([("x", pa.int64()), ("y", pa.int64()), ("s", pa.string())]))


def _subtree_sums(nodes: DataFrame, blocks: DataFrame, distinct: DataFrame) -> DataFrame:
    """node, and n_leaves and saved_tokens of all nodes below and at it."""
    # Along the nodes of one conversation: sums from each to the last.
    values = nodes.select("conv_id", "depth", "node", F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved")).withColumn("span", F.expr(f"depth div {SPAN}"))
    spans = values.groupBy("conv_id", "span").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.min("depth").alias("first"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("span")).rowsBetween(*_BEFORE)
    onwards = Window.partitionBy("conv_id", "span").orderBy(F.desc("depth"))
    after = spans.select("conv_id", "span", *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"later_{c}") for c in ("leaves", "saved")))
    own = values.withColumns({c: F.sum(c).over(onwards) for c in ("leaves", "saved")}).join(after, ["conv_id", "span"]).select(
        "node", *((F.col(c) + F.col(f"later_{c}")).alias(c) for c in ("leaves", "saved")))

    # All of a conversation's nodes lie below the part of its path that belongs to others.
    paths = spans.groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.min("first").alias("first"))
    paths = materialize(paths.where("first > 1").withColumn("first_block", F.expr(f"(first - 1) div {BLOCK_TURNS}")))
    whole = blocks.select("conv_id", "block", "end").join(paths, "conv_id").where("block < first_block")
    whole = whole.groupBy("block", "end").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    whole = _with_digests(distinct.join(whole, ["block", "end"])).select("node", "leaves", "saved")
    partly = _with_digests(distinct.join(paths, "conv_id").where("block = first_block")).where("depth < first").select("node", "leaves", "saved")
    return own.union(whole).union(partly).groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one that all conversations share.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by number,
    missing ones first, equal ones by role and text; a missing role or text is
    empty, and repeated rows are turns of their own.  Rows without a conv_id are
    left out.  ``conversations`` may name (conv_id) conversations that have no
    turns.  Columns, with a conversation taken as a member of each sequence it
    begins with:

    * conv_id: the smallest member; depth: the number of turns
    * parent_conv_id: the smallest member of the sequence without its last turn
    * n_convs: members; n_children: sequences one turn longer
    * n_leaves: sequences that begin with this one and that none continues
    * saved_tokens: words of last texts that need not be stored again if each
      sequence here and below is stored once
    * ends_sha256: SHA-256 of the ids of members without further turns,
      ascending, with commas between them
    """
    blocks = materialize(_blocks(_numbered(turns)))
    ends = blocks.groupBy("conv_id").agg(F.max_by("end", "block").alias("node"))
    root = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    if conversations is not None:
        idle = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.union(idle.select("conv_id", root))
    ends = materialize(ends)

    distinct = materialize(blocks.groupBy("block", "start", "end").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")))
    # The end is part of the key, so that no task gets all ways on from a frequent beginning.
    single = distinct.groupBy("block", "start").agg(F.count(F.lit(1)).alias("ways"), F.min("end").alias("end")).where("ways = 1").drop("ways")
    columns = ["node", "depth", "parent", "words", "n_convs", "conv_id"]
    plain = _with_digests(distinct.join(single, ["block", "start", "end"], "left_semi")).withColumnRenamed("n", "n_convs").select(*columns)
    parting = _with_digests(distinct.join(single, ["block", "start", "end"], "left_anti")).groupBy("node", "depth", "parent", "words").agg(
        F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id")).select(*columns)
    top = ends.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        root.alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("struct<x:long,y:long>").alias("parent"), F.lit(0).cast("long").alias("words"), "n_convs", "conv_id")
    nodes = plain.union(parting).union(top)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children"]))

    inner = nodes.where("depth > 0")
    sums = _subtree_sums(inner, blocks, distinct)
    # The root has every node below it, and is itself a leaf if there is none.
    total = inner.agg(F.greatest(F.count(F.when(F.col("n_children") == 0, 1)), F.lit(1)).alias("n_leaves"),
                      F.coalesce(F.sum((F.col("n_convs") - 1) * F.col("words")), F.lit(0)).alias("saved_tokens"))
    sums = sums.union(total.select(root, "n_leaves", "saved_tokens"))

    runs = ends.groupBy("node.x", "node.y", F.expr("conv_id div 4096").alias("run"), (F.col("conv_id") < 0).alias("below_zero")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    digests = runs.repartition("x", "y").sortWithinPartitions("x", "y", F.desc("below_zero"), "run").select("x", "y", "ids").mapInArrow(_id_digests, "x long, y long, s string")
    digests = digests.select(F.struct("x", "y").alias("node"), F.col("s").alias("ends_sha256"))

    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    often = small_enough(materialize(parents.where(F.col("n_children") > MANY_CHILDREN).drop("n_children")))
    named = nodes.join(often, "parent", "left")
    seldom = named.where("parent_conv_id is null").drop("parent_conv_id").join(parents.where(F.col("n_children") <= MANY_CHILDREN).drop("n_children"), "parent", "left")
    named = named.where("parent_conv_id is not null").select("node", "parent_conv_id").union(seldom.select("node", "parent_conv_id"))
    return nodes.join(named, "node").join(sums, "node").join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
