"""Words and word runs as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASCII = "".join(map(chr, range(128)))
_FOLDED = "".join(c.lower() if c.isalnum() else " " for c in _ASCII)


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), _ASCII, _FOLDED), " "), "")


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def run_hashes(words: Column, size: int) -> Column:
    """The hash of every run of ``size`` words, by position."""
    def hashes(bound: Column) -> Column:
        hashed = F.transform(bound, lambda word, i: F.xxhash64(word, *(F.get(bound, i + F.lit(k)) for k in range(1, size))))
        return F.slice(hashed, F.lit(1), F.greatest(F.size(bound) - F.lit(size - 1), F.lit(0)))

    return once(words, hashes)


def run_places(docs: DataFrame, size: int) -> DataFrame:
    """One row per run of ``size`` words in a text: doc_id, at (its first word, from 0) and run (its hash)."""
    return docs.select("doc_id", F.posexplode(run_hashes(words_of(F.col("text")), size)).alias("at", "run"))
