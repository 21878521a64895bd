"""Word statistics over prose lines.

Two tokenizations exist.  *Upper words* split a line on U+0020 only, trim
each piece of characters U+0000 to U+0020, upper-case it with full Unicode
case mapping and drop empties.  *Whitespace words* are maximal runs of
characters other than space, tab, LF, CR and form feed, with case kept.

Functions named ``*_of`` take a line table (any source); the others take a
folder of tables and read ``prose_lines`` from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import path_segment
from linetally.operators import aggregate as agg
from linetally.operators import extract, rank, stats
from linetally.sources.lines import read_named_table

TABLE = "prose_lines"
TOP_WORDS_K = 10
CAPPED_WORDS = 100
SHARDS = 4


def _prose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named_table(spark, tables_dir, TABLE)


# -- line-table level -------------------------------------------------------

def word_counts_of(lines: DataFrame) -> DataFrame:
    """(word, cnt) for upper words, unordered."""
    return agg.count_by(extract.upper_words(lines), "word")


def case_kept_counts_of(lines: DataFrame) -> DataFrame:
    """(word, cnt) for whitespace words, unordered."""
    return agg.count_by(extract.whitespace_words(lines), "word")


def words_by_frequency_of(lines: DataFrame) -> DataFrame:
    """(words, cnt): one row per distinct count, its words comma-joined in byte order."""
    inverted = agg.concat_sorted(case_kept_counts_of(lines), "cnt", "word", alias="words")
    return inverted.select("words", "cnt").orderBy(F.desc("cnt"))


def legacy_combiner_frequency_of(lines: DataFrame, split_key: str = "file_name") -> DataFrame:
    """Frequency inversion as a map-side inverting combiner would produce it.

    Each input split (here: each file) inverts its own word counts first, so
    its output keys are comma-joined word lists per local count.  Those list
    keys are then summed over splits and inverted once more.  Words occurring
    in several files therefore appear inside several list keys, as in outputs
    of jobs that used their inverting reducer as a combiner.
    """
    words = extract.whitespace_words(lines, keep=(split_key,))
    local = agg.count_by(words, [split_key, "word"])
    local_inverted = agg.concat_sorted(local, [split_key, "cnt"], "word", alias="key")
    summed = agg.sum_by(local_inverted, "key", "cnt")
    return agg.concat_sorted(summed, "cnt", "key", alias="words").select("words", "cnt").orderBy(F.desc("cnt"))


# -- table queries ----------------------------------------------------------

def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-insensitive word counts, in word byte order."""
    return rank.sort_by_key(word_counts_of(_prose(spark, tables_dir)), "word")


def words_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct count, all case-kept words having it, highest count first."""
    return words_by_frequency_of(_prose(spark, tables_dir))


def word_counts_by_frequency_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-kept word counts, one row per word, most frequent first."""
    counts = case_kept_counts_of(_prose(spark, tables_dir))
    return rank.sort_by_measure(counts, "cnt", descending=True, tiebreak=["word"])


def words_by_frequency_capped(spark: SparkSession, tables_dir: str, m: int = CAPPED_WORDS) -> DataFrame:
    """For each distinct count: how many words have it and the first ``m`` of them."""
    counts = case_kept_counts_of(_prose(spark, tables_dir))
    sizes = agg.count_by(counts, "cnt", alias="n_words")
    firsts = agg.first_sorted(counts, "cnt", "word", m).select("cnt", F.array_join("word", ",").alias("words"))
    return sizes.join(firsts, "cnt").select("cnt", "n_words", "words").orderBy(F.desc("cnt"))


def legacy_combiner_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency inversion with per-file partial merging, for comparison with old outputs."""
    return legacy_combiner_frequency_of(_prose(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS_K) -> DataFrame:
    """Words whose count is among the ``k`` largest distinct counts (ties kept)."""
    counts = word_counts_of(_prose(spark, tables_dir))
    return rank.sort_by_measure(rank.top_k_distinct(counts, "cnt", k), "cnt", descending=True, tiebreak=["word"])


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct words and of word occurrences."""
    counts = word_counts_of(_prose(spark, tables_dir))
    return counts.agg(F.count(F.lit(1)).alias("n_words"), F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_tokens"))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass HyperLogLog estimate of the number of distinct words."""
    words = extract.upper_words(_prose(spark, tables_dir))
    return stats.approx_distinct(words, "word", alias="n_words_est")


def word_frequency_power_law_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power-law (Zipf) fit of the rank-frequency curve of words."""
    return stats.power_law_fit(word_counts_of(_prose(spark, tables_dir)))


def word_count_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per corpus language (the path segment after ``corpus/``)."""
    lines = _prose(spark, tables_dir).withColumn("lang", path_segment("file_name", 1))
    return agg.count_by(extract.upper_words(lines, keep=("lang",)), ["lang", "word"]).orderBy("lang", "word")


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per prose file, by file then word."""
    words = extract.upper_words(_prose(spark, tables_dir), keep=("file_name",))
    return agg.count_by(words, ["file_name", "word"]).orderBy("file_name", "word")


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word: the number of files containing it and its total count."""
    words = extract.upper_words(_prose(spark, tables_dir), keep=("file_name",))
    per_file = agg.count_by(words, ["word", "file_name"])
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("cnt").alias("cnt")
    ).orderBy("word")


def tokenize_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per upper word with its file, line and position in the line."""
    return extract.tokenize_upper(_prose(spark, tables_dir))


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per whitespace word with its file, line and position in the line."""
    return extract.tokenize_whitespace(_prose(spark, tables_dir))


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prose lines holding at least one character above U+0020."""
    return extract.drop_blank(_prose(spark, tables_dir))


def write_sharded_word_counts(spark: SparkSession, tables_dir: str, shards: int = SHARDS) -> DataFrame:
    """Word counts laid out as ``shards`` key-partitioned partitions, each sorted by word."""
    counts = word_counts_of(_prose(spark, tables_dir))
    return counts.repartition(shards, "word").sortWithinPartitions("word")
