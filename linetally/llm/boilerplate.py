"""Lines that many sites repeat: menus, notices, footers.

The number of distinct sites of every line comes from HyperLogLog sketches,
which merge in the aggregation, so a line on a third of all pages costs no more
than any other.  Where the estimate is too near the threshold to trust, the
sites are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.shingles import once
from linetally.llm.tables import materialize, read_corpus_table, small_enough

#: log2 of a sketch's registers; its standard error is 1.04 / sqrt(2 ** 12), 1.6 percent.
SKETCH_BITS = 12


def _row_keys() -> list[Column]:
    """128 bits that name a row by its id and text."""
    content = [F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit(""))]
    return [F.xxhash64(*content).alias("row"), F.xxhash64(F.lit(1), *content).alias("row2")]


def _lines(docs: DataFrame, site: str, min_chars: int) -> DataFrame:
    """Every line with the keys of its row and its text; ``long`` marks those that may be boilerplate."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(*_row_keys(), "doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                       F.posexplode(F.split(text, "\n")).alias("at", "line"))
    line = F.trim("line")
    return rows.select("row", "row2", "doc_id", "site", "at", F.xxhash64(line).alias("key"), F.xxhash64(F.lit(1), line).alias("key2"),
                       (F.length(line) >= min_chars).alias("long"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the lines on at least ``min_sites`` distinct sites, with their first place in the corpus."""
    spread = lines.where("long").groupBy("key", "key2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min(F.struct("doc_id", "row", "at")).alias("first"))
    margin = max(1, math.ceil(4 * 1.04 / math.sqrt(2**SKETCH_BITS) * min_sites))
    spread = materialize(spread.where(F.col("sites") >= min_sites - margin))
    near = spread.where(F.col("sites") < min_sites + margin)
    exact = lines.where("long").join(small_enough(materialize(near.select("key", "key2"))), ["key", "key2"]).select("key", "key2", "site").distinct()
    exact = exact.groupBy("key", "key2").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sites).select("key", "key2")
    return materialize(spread.where(F.col("sites") >= min_sites + margin).select("key", "key2", "first").union(
        near.join(exact, ["key", "key2"]).select("key", "key2", "first")))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 10, min_chars: int = 20) -> DataFrame:
    """The documents with widespread lines taken out, plus ``n_lines`` and ``n_removed``.

    A line of at least ``min_chars`` characters, white space around it aside,
    is removed if it stands on ``min_sites`` distinct sites or more; its first
    occurrence, by doc_id, stays, so no content is lost.  Rows without a site
    count as one site.  Null and empty texts are returned as they are.
    """
    lines = _lines(docs, site, min_chars)
    common = small_enough(widespread_lines(lines, min_sites))
    repeats = lines.join(common, ["key", "key2"]).where(F.struct("doc_id", "row", "at") != F.col("first"))
    gone = materialize(repeats.groupBy("row", "row2").agg(F.collect_set("at").alias("gone")))

    # The input row is kept whole in one column, so its other columns may have any name.
    whole = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"), *_row_keys())
    joined = whole.join(small_enough(gone, 200_000), ["row", "row2"], "left")
    parts = F.split(F.col("doc.text"), "\n")
    kept = once(parts, lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")), lambda i: F.get(lines, i)), "\n"))
    n_lines = F.when(F.coalesce(F.length("doc.text"), F.lit(0)) == 0, 0).otherwise(F.size(parts))
    return joined.select(
        *(F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(kept).alias("text") if name == "text" else F.col(f"doc.`{name}`")
          for name in docs.columns if name not in ("n_lines", "n_removed")),
        n_lines.cast("long").alias("n_lines"), F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources repeat."""
    return remove_boilerplate(read_corpus_table(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def keep_own_lines(docs: DataFrame) -> DataFrame:
    """The documents without boilerplate; one that consisted of nothing else goes, and ``n_chars`` follows the text."""
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text"))
    cleaned = remove_boilerplate(docs.select("doc_id", "text", "source", others.alias("others"))).where("n_removed = 0 or text rlike '[^\\\\s]'")

    def value(name: str) -> Column:
        if name == "text":
            return F.col("text")
        kept = F.col(f"others.`{name}`")
        return F.when(F.col("n_removed") > 0, F.length("text")).otherwise(kept).cast(docs.schema[name].dataType) if name == "n_chars" else kept

    return cleaned.select(*(value(name).alias(name) for name in docs.columns))
