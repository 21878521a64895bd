"""Benchmark passages in training documents, found by a prefix-filtered set join.

A benchmark item is searched in windows of ten consecutive words.  A window can
only occur where all of its three-word shingles do, so it is enough to look
where its rarest shingle stands.  The corpus is scanned once for shingles of
the benchmark; their counts order each window's shingles by rarity, the rarest
one is joined with its places, the places that leave no room for the window are
dropped, and what remains is compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.shingles import once, run_hashes, run_places, words_of
from linetally.llm.tables import drop_rows, keyed_by_row, materialize, read_corpus_table, short_enough, small_enough


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, window) for all runs of ``window`` words of each item, or all words of a shorter one."""
    cut = once(words_of(F.col("text")), lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - F.lit(window - 1), F.lit(1))), lambda i: F.slice(w, i, window))))
    return items.select(F.col("item_id").cast("string").alias("item_id"), F.explode(cut).alias("window")).distinct()


def _digest(words: Column) -> Column:
    """The number of words in a window and 128 bits that stand for them, a tenth of the words' own size."""
    return F.struct(F.size(words).alias("n"), F.xxhash64(words).alias("x"), F.xxhash64(F.lit(1), words).alias("y"))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, item_ids (as strings, sorted).

    ``n_hit`` counts the words inside any occurrence of a window of an item.
    Null and empty texts have no words; items without words have no windows.
    An item without an id marks words, but isn't listed.  Rows that share a
    doc_id share the list of items; in rows without one nothing is found, so
    give them keys first (as :func:`drop_contaminated` does).
    """
    windows = materialize(item_windows(items, window))
    distinct = materialize(windows.select("window").distinct().withColumn("size", F.least(F.size("window"), F.lit(shingle))))
    sizes = [row["size"] for row in distinct.select("size").distinct().collect()]  # at most ``shingle`` of them
    if not sizes:
        return docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                           F.array().cast("array<string>").alias("item_ids"))

    def runs(size: int) -> DataFrame:
        placed = distinct.where(F.col("size") == size).select("size", _digest(F.col("window")).alias("window"), F.posexplode(run_hashes(F.col("window"), size)))
        return placed.withColumnsRenamed({"pos": "offset", "col": "run"})

    wanted = materialize(reduce(DataFrame.union, map(runs, sizes)))
    keys = small_enough(materialize(wanted.select("size", "run").distinct()))
    places = reduce(DataFrame.union, (run_places(docs, size).withColumn("size", F.lit(size)) for size in sizes))
    places = materialize(places.join(keys, ["size", "run"]))

    counts = places.groupBy("size", "run").agg(F.count(F.lit(1)).alias("n"))
    rarest = wanted.join(counts, ["size", "run"], "left").groupBy("window").agg(
        F.min_by(F.struct("size", "run", "offset"), F.struct(F.coalesce("n", F.lit(0)), "offset")).alias("key"),
        F.min(F.coalesce("n", F.lit(0))).alias("n"))
    rarest = materialize(rarest.where("n > 0").select("window", "key.*"))
    candidates = places.join(small_enough(rarest), ["size", "run"]).select("doc_id", (F.col("at") - F.col("offset")).alias("start"), "window")
    by_document = materialize(candidates.where("start >= 0").groupBy("doc_id").agg(F.collect_set(F.struct("start", "window")).alias("places")))

    end = lambda p: p["start"] + p["window"]["n"]

    def compare(words):
        fits = lambda p: (end(p) <= F.size(words)) & (_digest(F.slice(words, p["start"] + 1, p["window"]["n"])) == p["window"])
        return F.struct(F.size(words).cast("long").alias("n_words"), F.array_sort(F.filter("places", fits)).alias("found"))

    checked = docs.select("doc_id", "text").join(short_enough(by_document, "places"), "doc_id", "left")
    checked = checked.select("doc_id", once(words_of(F.col("text")), compare).alias("r")).select("doc_id", "r.*")
    covered = F.aggregate(
        "found", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("until")),
        lambda seen, p: F.struct((seen["hit"] + F.greatest(end(p) - F.greatest(p["start"], seen["until"]), F.lit(0))).alias("hit"),
                                 F.greatest(end(p), seen["until"]).alias("until")), lambda seen: seen["hit"])
    checked = materialize(checked.select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.array_distinct(F.transform("found", lambda p: p["window"])).alias("windows")))
    named = checked.where("n_hit > 0").select("doc_id", F.explode("windows").alias("window")).join(small_enough(windows.select("item_id", _digest(F.col("window")).alias("window"))), "window")
    named = named.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return checked.drop("windows").join(named, "doc_id", "left").withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``benchmark`` items every document repeats, and how many of its words they cover."""
    hits = benchmark_hits(read_corpus_table(spark, tables_dir, "documents"), read_corpus_table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any window of a benchmark item."""
    return drop_rows(docs, benchmark_hits(keyed_by_row(docs), items).where("n_hit > 0"))
