"""File-to-file jobs: read text files, write ordered ``key<TAB>value`` text.

Each job takes input paths (files or folders, read as one bag of lines) and
an output folder.  Outputs are published atomically (see
:mod:`linetally.sources.sinks`): an existing output folder is refused before
any work starts, and a job stopped midway leaves no output, so rerunning it
gives the same result.

Parsing jobs can write their malformed lines, with file name and line
number, to a quarantine table.  In strict mode (the default) any malformed
line fails the job before any output is published; ``strict=False`` leaves
malformed lines out instead.  A rerun after a stop keeps the quarantine that
the stopped run has completed from the same input files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import aggregate as agg
from linetally.operators import extract, rank
from linetally.plans.access import dedupe_lines_of, ip_counts_of
from linetally.plans.payments import payers_by_payment_of
from linetally.plans.prose import SHARDS, word_counts_of, words_by_frequency_of
from linetally.plans.quality import quarantine_malformed_lines
from linetally.plans.scores import EXTREME_K
from linetally.session import checkpoint_root
from linetally.sources.lines import INPUT_ORDER, as_path_list, read_line_table, read_lines
from linetally.sources.sinks import made_from, refuse_existing, write_kv, write_kv_sharded, write_table

Paths = str | Iterable[str]


def _origin(spark: SparkSession, job: str, inputs: Paths) -> str:
    """Names a job and the files it reads."""
    files = sorted(spark.read.text(as_path_list(inputs)).inputFiles())
    return hashlib.sha256("\n".join([job, *files]).encode()).hexdigest()


def _plain(spark: SparkSession, inputs: Paths, output: str) -> DataFrame:
    """Lines for a job that needs no line numbers: one scan."""
    refuse_existing(spark, output)
    return read_lines(spark, inputs, exact_numbers=False)


def _parsed(spark: SparkSession, inputs: Paths, output: str, parse: Callable[[DataFrame], DataFrame], table_name: str,
            quarantine_path: str | None, strict: bool) -> DataFrame:
    refuse_existing(spark, output)
    inputs = as_path_list(inputs)
    parsed = parse(read_lines(spark, inputs, exact_numbers=quarantine_path is not None))
    if quarantine_path:
        origin = _origin(spark, table_name, inputs)
        if not made_from(spark, quarantine_path, origin):
            write_table(extract.malformed_rows(parsed, table_name), quarantine_path, origin=origin)
    return extract.well_formed(parsed, "fail" if strict else "drop")


def word_count_job(spark: SparkSession, inputs: Paths, output: str) -> str:
    """Case-insensitive word counts as word<TAB>cnt lines in word byte order."""
    counts = word_counts_of(_plain(spark, inputs, output))
    return write_kv(counts, output, ["word", "cnt"], ["word"])


def write_sharded_word_counts_job(spark: SparkSession, inputs: Paths, output: str, shards: int = SHARDS) -> str:
    """Word counts as ``shards`` files, each word in one file, each file word-sorted."""
    counts = word_counts_of(_plain(spark, inputs, output))
    return write_kv_sharded(counts, output, ["word", "cnt"], "word", shards)


def words_by_frequency_job(spark: SparkSession, inputs: Paths, output: str) -> str:
    """words<TAB>cnt lines: for each distinct count its case-kept words, highest count first."""
    inverted = words_by_frequency_of(_plain(spark, inputs, output))
    return write_kv(inverted, output, ["words", "cnt"], [F.desc("cnt")])


def query_count_job(spark: SparkSession, inputs: Paths, output: str, quarantine_path: str | None = None,
                    strict: bool = True) -> str:
    """query<TAB>cnt lines in query byte order from a tab-separated search log."""
    good = _parsed(spark, inputs, output, extract.parse_queries, "search_log", quarantine_path, strict)
    return write_kv(agg.count_by(good.select("query"), "query"), output, ["query", "cnt"], ["query"])


def sorted_distinct_pairs_job(spark: SparkSession, inputs: Paths, output: str, quarantine_path: str | None = None,
                              strict: bool = True) -> str:
    """k1<TAB>k2 lines: each distinct pair once, in signed 64-bit order."""
    good = _parsed(spark, inputs, output, extract.parse_pairs, "pair_lines", quarantine_path, strict)
    return write_kv(agg.distinct_rows(good, ["k1", "k2"]), output, ["k1", "k2"], ["k1", "k2"])


def sorted_pairs_with_duplicates_job(spark: SparkSession, inputs: Paths, output: str,
                                     quarantine_path: str | None = None, strict: bool = True) -> str:
    """k1<TAB>k2 lines: every well-formed pair, duplicates kept, in signed 64-bit order."""
    good = _parsed(spark, inputs, output, extract.parse_pairs, "pair_lines", quarantine_path, strict)
    return write_kv(good.select("k1", "k2"), output, ["k1", "k2"], ["k1", "k2"])


def ip_count_job(spark: SparkSession, inputs: Paths, output: str) -> str:
    """ip<TAB>cnt lines in address byte order from access logs."""
    return write_kv(ip_counts_of(_plain(spark, inputs, output)), output, ["ip", "cnt"], ["ip"])


def ip_ranking_job(spark: SparkSession, inputs: Paths, output: str) -> tuple[str, str]:
    """Write per-address counts to ``output``, then the ranking to ``output-2``.

    The ranking (cnt<TAB>ip, ascending count, ties by address) is written only
    once the counts are committed.  A rerun over the same input files keeps
    committed outputs and completes the missing one; outputs of other inputs
    are refused.  The ranking is computed from the typed counts, not by
    re-parsing the text, so addresses holding a tab survive.
    """
    inputs, ranking_path = as_path_list(inputs), output.rstrip("/") + "-2"
    origin = _origin(spark, "ip_ranking", inputs)
    missing = [path for path in (output, ranking_path) if not made_from(spark, path, origin)]
    if missing:
        # Count once: both outputs read the checkpointed counts, not the logs again.
        checkpoint_root(spark)
        counts = ip_counts_of(read_lines(spark, inputs, exact_numbers=False)).checkpoint(eager=True)
        for path in missing:
            columns = ["ip", "cnt"] if path == output else ["cnt", "ip"]
            write_kv(counts, path, columns, columns[:1] if path == output else columns, origin=origin)
    return output, ranking_path


def top_payments_job(spark: SparkSession, inputs: Paths, output: str, k: int = 5, largest: bool = True,
                     quarantine_path: str | None = None, strict: bool = True) -> str:
    """users<TAB>payment lines for the ``k`` largest (or smallest) distinct payments.

    Payers are listed in input order (file arrival, file name, line number).
    """
    good = _parsed(spark, inputs, output, extract.parse_payments, "payment_lines", quarantine_path, strict)
    picked = rank.top_k_distinct(good, "payment", k) if largest else rank.bottom_k_distinct(good, "payment", k)
    order = F.desc("payment") if largest else F.asc("payment")
    return write_kv(payers_by_payment_of(picked), output, ["users", "payment"], [order])


def payers_by_payment_job(spark: SparkSession, inputs: Paths, output: str, quarantine_path: str | None = None,
                          strict: bool = True) -> str:
    """users<TAB>payment lines for every distinct payment, largest first, payers in input order."""
    good = _parsed(spark, inputs, output, extract.parse_payments, "payment_lines", quarantine_path, strict)
    return write_kv(payers_by_payment_of(good), output, ["users", "payment"], [F.desc("payment")])


def extreme_scores_job(spark: SparkSession, inputs: Paths, output: str, k: int = EXTREME_K, largest: bool = False,
                       quarantine_path: str | None = None, strict: bool = True) -> str:
    """name<TAB>score lines for the ``k`` smallest (or largest) distinct scores, highest first."""
    good = _parsed(spark, inputs, output, extract.parse_scores, "score_lines", quarantine_path, strict)
    last = agg.last_by(good, "score", "name", INPUT_ORDER)
    picked = rank.top_rows(last, k, F.desc("score") if largest else F.asc("score"))
    return write_kv(picked, output, ["name", "score"], [F.desc("score")])


def rank_saved_counts_job(spark: SparkSession, inputs: Paths, output: str, quarantine_path: str | None = None,
                          strict: bool = True) -> str:
    """cnt<TAB>ip lines of saved count files, one per line, ascending count then address."""
    good = _parsed(spark, inputs, output, extract.parse_saved_counts, "hit_counts", quarantine_path, strict)
    return write_kv(good.select("cnt", "ip"), output, ["cnt", "ip"], ["cnt", "ip"])


def merge_count_tables_job(spark: SparkSession, inputs: Paths, output: str, quarantine_path: str | None = None,
                           strict: bool = False) -> str:
    """ip<TAB>cnt lines: saved per-address counts summed over all input files."""
    good = _parsed(spark, inputs, output, extract.parse_saved_counts, "hit_counts", quarantine_path, strict)
    return write_kv(agg.sum_by(good.select("ip", "cnt"), "ip", "cnt"), output, ["ip", "cnt"], ["ip"])


def dedupe_lines_job(spark: SparkSession, table_path: str, output: str) -> str:
    """Write one copy of each delivered line of a stored line table as a Parquet table."""
    refuse_existing(spark, output)
    return write_table(dedupe_lines_of(read_line_table(spark, table_path)), output)


def quarantine_job(spark: SparkSession, tables_dir: str, output: str) -> str:
    """Write every malformed line of the parsed tables as a Parquet table, one folder per table."""
    return write_table(quarantine_malformed_lines(spark, tables_dir), output, partition_by=["table_name"])
