"""Chat transcripts for training, without the snapshots that longer logs repeat.

A chat service often logs the whole conversation after every answer, so the log
holds each conversation many times, cut off earlier and earlier.  A rolling hash
of each conversation's first turns finds those that are the beginning of another;
only the longest ones are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.tables import materialize, read_corpus_table, small_enough

#: Turns whose hashes one task adds up in order.
BLOCK_TURNS = 1024
#: Turn numbers that are rendered into one row.
PART_TURNS = 128


def _turn_hashes(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn number with a 128-bit hash of all that was said there."""
    said = [F.col("turn"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    rows = turns.select("conv_id", "turn", F.xxhash64(*said).alias("x"), F.xxhash64(F.lit(1), *said).alias("y")).distinct()
    return rows.groupBy("conv_id", "turn").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """conv_id, the hash (x, y) of its first n turns for every n, and whether they are all of them.

    Hashes are combined by exclusive or, each with its turn number in it.  A
    long conversation is added up in blocks by many tasks, then the blocks are.
    """
    steps = _turn_hashes(turns).withColumn("block", F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK_TURNS))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select("conv_id", "block", *(F.bit_xor(c).over(inside).alias(c) for c in "xy"), F.count(F.lit(1)).over(inside).alias("n"))
    blocks = steps.groupBy("conv_id", "block").agg(F.max_by(F.struct("x", "y", "n"), "n").alias("all"))
    blocks = blocks.select(
        "conv_id", "block", *(F.coalesce(F.bit_xor(f"all.{c}").over(earlier), F.lit(0)).alias(f"{c}0") for c in "xy"),
        F.coalesce(F.sum("all.n").over(earlier), F.lit(0)).alias("n0"), F.sum("all.n").over(Window.partitionBy("conv_id")).alias("total"))
    joined = steps.join(blocks, ["conv_id", "block"])
    return joined.select("conv_id", F.col("x").bitwiseXOR(F.col("x0")).alias("x"), F.col("y").bitwiseXOR(F.col("y0")).alias("y"),
                         (F.col("n") + F.col("n0")).alias("n"), (F.col("n") + F.col("n0") == F.col("total")).alias("whole"))


def collapsed_conversations(turns: DataFrame) -> DataFrame:
    """conv_id of every conversation that begins a longer one, or equals one with a smaller id."""
    prefixes = materialize(prefix_hashes(turns.where("conv_id is not null")))
    # Counting by prefix merges in every task, however many conversations share it.
    longest = prefixes.groupBy("x", "y", "n").agg(F.bool_and("whole").alias("ends"), F.min("conv_id").alias("conv_id")).where("ends")
    return prefixes.where("whole").select("conv_id").join(longest.select("conv_id"), "conv_id", "left_anti")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Training text of the conversations that no other one continues.

    One row per conversation and part of 128 turn numbers: conv_id, part,
    n_turns and text; the parts of a conversation, joined in order, are its
    transcript.  Repeated rows count once.  Turns without a number come first,
    a missing role is "unknown", a missing text is empty, and turn markers
    inside a text are broken up.  Rows without a conv_id are left out.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    dropped = small_enough(materialize(collapsed_conversations(turns)))
    kept = turns.where("conv_id is not null").join(dropped, "conv_id", "left_anti")
    parts = kept.groupBy("conv_id", F.floor(F.greatest(F.coalesce("turn", F.lit(0)), F.lit(0)) / PART_TURNS).alias("part")).agg(
        F.array_sort(F.collect_set(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
                                            F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    said = F.transform("turns", lambda t: F.concat(
        F.lit("<|im_start|>"), t["role"], F.lit("\n"), F.replace(t["text"], F.lit("<|im_"), F.lit("< |im_")), F.lit("<|im_end|>\n")))
    return parts.select("conv_id", "part", F.size("turns").alias("n_turns"), F.array_join(said, "").alias("text"))


def render_conversation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render_conversations(read_corpus_table(spark, tables_dir, "conversations"))
