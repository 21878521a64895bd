"""Command line for the file-to-file jobs.

    spark-submit linetally/__main__.py word_count IN [IN ...] OUT
    python -m linetally query_count --quarantine BAD --lenient IN OUT

The last path is the output folder; every other path is an input file or
folder, read together as one bag of lines.
"""

from __future__ import annotations

import argparse
import sys

from linetally.plans import jobs
from linetally.session import build_session

PARSING_JOBS = {
    "query_count": jobs.query_count_job,
    "sorted_distinct_pairs": jobs.sorted_distinct_pairs_job,
    "sorted_pairs_with_duplicates": jobs.sorted_pairs_with_duplicates_job,
    "payers_by_payment": jobs.payers_by_payment_job,
    "rank_saved_counts": jobs.rank_saved_counts_job,
    "merge_count_tables": jobs.merge_count_tables_job,
}
PLAIN_JOBS = {
    "word_count": jobs.word_count_job,
    "words_by_frequency": jobs.words_by_frequency_job,
    "ip_count": jobs.ip_count_job,
    "ip_ranking": jobs.ip_ranking_job,
}
CHOICES = sorted([*PARSING_JOBS, *PLAIN_JOBS, "write_sharded_word_counts", "top_payments", "bottom_payments",
                  "extreme_scores", "top_scores"])


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="linetally", description="Run a line-counting job from files to files.")
    parser.add_argument("job", choices=CHOICES)
    parser.add_argument("paths", nargs="+", help="input files or folders, then the output folder")
    parser.add_argument("--quarantine", help="folder for a Parquet table of malformed lines")
    parser.add_argument("--lenient", action="store_true", help="leave malformed lines out instead of failing")
    parser.add_argument("--k", type=int, help="number of distinct values to keep (top and bottom jobs)")
    parser.add_argument("--shards", type=int, default=4, help="number of output files (sharded word counts)")
    parser.add_argument("--checkpoint-dir", help="folder shared by all executors, where the cluster's settings name none")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    if len(args.paths) < 2:
        parser.error("give at least one input path and the output folder")
    return args


def main(argv: list[str] | None = None):
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    inputs, output = args.paths[:-1], args.paths[-1]
    strict = not args.lenient
    if args.job in PLAIN_JOBS:
        return PLAIN_JOBS[args.job](spark, inputs, output)
    if args.job in PARSING_JOBS:
        return PARSING_JOBS[args.job](spark, inputs, output, quarantine_path=args.quarantine, strict=strict)
    if args.job == "write_sharded_word_counts":
        return jobs.write_sharded_word_counts_job(spark, inputs, output, shards=args.shards)
    if args.job in ("top_payments", "bottom_payments"):
        return jobs.top_payments_job(spark, inputs, output, k=args.k or 5, largest=args.job == "top_payments",
                                     quarantine_path=args.quarantine, strict=strict)
    return jobs.extreme_scores_job(spark, inputs, output, k=args.k or 10, largest=args.job == "top_scores",
                                   quarantine_path=args.quarantine, strict=strict)


if __name__ == "__main__":
    main()
