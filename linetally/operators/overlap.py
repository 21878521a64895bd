"""Groups and the items in them: how much two items share, and which groups hold all items of a set."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import checkpoint_root

# Items of one group that a task pairs with as many others.
BLOCK_ITEMS = 1000
# Largest number of groups beyond one block that is sent to every task.
BROADCAST_GROUPS_LIMIT = 1_000_000
# Members, and items of sets, that one task compares at a time.
COMPARED_ITEMS = 2_000_000
# Largest number of different items that is sent to every task.
BROADCAST_ITEMS_LIMIT = 1_000_000


def shared_groups(members: DataFrame, group: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(item, other, shared): in how many groups two different items meet, for both orders.

    ``members`` holds (group, item); repeated rows change nothing.  A group of
    more than ``block_items`` items is dealt into blocks, and each pair of
    blocks is a task's work of its own, so no task pairs all items of a large
    group.  Pairs are counted where they arise, before any shuffle.
    """
    checkpoint_root(members.sparkSession)
    members = members.select(F.col(group).alias("_g"), F.col(item).alias("_i")).where("_g is not null and _i is not null").distinct()
    members = members.checkpoint(eager=True)
    large = members.groupBy("_g").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_items)
    large = large.select("_g", F.ceil(F.col("_n") / block_items).cast("int").alias("_blocks")).checkpoint(eager=True)
    if large.count() <= BROADCAST_GROUPS_LIMIT:
        large = F.broadcast(large)
    dealt = members.join(large, "_g", "left").withColumn("_last", F.coalesce("_blocks", F.lit(1)) - 1)
    dealt = dealt.withColumn("_b", F.pmod(F.xxhash64("_i"), F.col("_last") + 1).cast("int"))
    left = dealt.select("_g", F.col("_i").alias("a"), F.col("_b").alias("_x"), F.explode(F.sequence("_b", "_last")).alias("_y"))
    right = dealt.select("_g", F.col("_i").alias("b"), F.explode(F.sequence(F.lit(0), "_b")).alias("_x"), F.col("_b").alias("_y"))
    pairs = left.join(right, ["_g", "_x", "_y"]).where("_x < _y or a < b")
    counts = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
    both = F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("other")), F.struct(F.col("b").alias("item"), F.col("a").alias("other"))))
    return counts.select(both.alias("_p"), "shared").select("_p.item", "_p.other", "shared")


def first_others(pairs: DataFrame, measure: str, k: int) -> DataFrame:
    """The ``k`` others with the greatest measure for each item, ties by the other, with their ``position`` from 1.

    ``row_number() <= k`` is applied in every task before the shuffle.
    """
    order = Window.partitionBy("item").orderBy(F.desc(measure), "other")
    return pairs.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)


def _count_whole_sets(groups: pa.Table, sets: pa.Table) -> pa.Table:
    """(set, groups) of one block of groups, each a list of different items, and one part of the sets."""
    lists = lambda table: (table["items"].combine_chunks().flatten().to_numpy(), table["items"].combine_chunks().value_lengths().to_numpy())
    (items, n_items), (needed, n_needed) = lists(groups), lists(sets)
    group = np.repeat(np.arange(len(n_items)), n_items)
    order = np.lexsort((group, items))
    group = group[order]
    known, first, size = np.unique(items[order], return_index=True, return_counts=True)
    # An item of a group, in one number; these ascend.
    held = np.repeat(np.arange(len(known)), size) * len(n_items) + group

    owner = np.repeat(np.arange(len(n_needed)), n_needed)
    place = np.searchsorted(known, needed)
    found = np.append(known, -1)[place] == needed
    spread = np.where(found, np.append(size, 0)[place], 0)
    order = np.lexsort((spread, owner))  # the rarest item of each set comes first
    place, spread = place[order], spread[order]
    start = np.cumsum(n_needed) - n_needed
    possible = np.flatnonzero(spread[start] > 0) if len(start) else start
    total = np.zeros(len(n_needed), np.int64)
    edges = np.cumsum(spread[start[possible]]) // COMPARED_ITEMS
    for part in np.split(possible, np.flatnonzero(np.diff(edges)) + 1):
        n = spread[start[part]]
        which = np.repeat(part, n)
        at = group[np.arange(n.sum()) + np.repeat(first[place[start[part]]] - np.cumsum(n) + n, n)]
        step = 1
        while len(which):
            done = n_needed[which] == step
            total += np.bincount(which[done], minlength=len(total))
            which, at = which[~done], at[~done]
            key = place[start[which] + step] * len(n_items) + at
            holds = held[np.minimum(np.searchsorted(held, key), len(held) - 1)] == key
            which, at, step = which[holds], at[holds], step + 1
    some = total > 0
    return pa.table({"set": sets["set"].to_numpy()[some], "groups": total[some]})


def groups_with_all(members: DataFrame, group: str, item: str, sets: DataFrame, compared_items: int = COMPARED_ITEMS) -> DataFrame:
    """(set, groups): how many groups hold all items of each set; sets that no group holds are left out.

    ``members`` holds (group, item); repeated rows change nothing.  ``sets``
    has a number ``set`` for each list ``items`` of different items.  Groups
    are dealt into blocks, and each block is compared with all sets where it
    lies, so only counts leave a task, never the groups that match.
    """
    checkpoint_root(members.sparkSession)
    needed = sets.select("set", F.explode("items").alias("_i"))
    numbers = needed.select("_i").distinct().select("_i", F.monotonically_increasing_id().alias("_n")).checkpoint(eager=True)
    if numbers.count() <= BROADCAST_ITEMS_LIMIT:
        numbers = F.broadcast(numbers)
    wanted = needed.join(numbers, "_i").groupBy("set").agg(F.collect_list("_n").alias("items")).checkpoint(eager=True)
    n_needed = wanted.agg(F.coalesce(F.sum(F.size("items")), F.lit(0))).first()[0]
    blocks, parts = 1 + members.count() // compared_items, 1 + n_needed // compared_items

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = members.select(F.col(group).alias("_g"), F.col(item).alias("_i")).join(numbers, "_i").groupBy("_g").agg(F.collect_set("_n").alias("items"))
    held = held.select(F.pmod(F.xxhash64("_g"), F.lit(blocks)).cast("int").alias("_block"), every(parts).alias("_part"), "items")
    wanted = wanted.select("set", "items", every(blocks).alias("_block"), F.pmod(F.xxhash64("set"), F.lit(parts)).cast("int").alias("_part"))
    both = held.groupBy("_block", "_part").cogroup(wanted.groupBy("_block", "_part"))
    return both.applyInArrow(_count_whole_sets, "set long, groups long").groupBy("set").agg(F.sum("groups").alias("groups"))
