"""File-to-file jobs on hand-made inputs with hand-derived, ordered outputs."""

from __future__ import annotations

import glob
import os

import pytest

from linetally.plans import jobs


def write_inputs(folder: str, files: list[list[str]]) -> list[str]:
    paths = []
    for i, lines in enumerate(files):
        path = os.path.join(folder, "in", f"part-{i:02d}.txt")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
        paths.append(path)
    return paths


def output_lines(folder: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as f:
            lines += f.read().split("\n")[:-1]
    return lines


# All input lines below are made up for the tests; each case pins one rule
# (case folding, separators, brackets, signs, 64-bit order, ties, input order).
CASES = [
    ("word_count", jobs.word_count_job,
     [["the cat  The", " a\tb cat\t", "", "cat, straße"]],
     ["A\tB\t1", "CAT\t2", "CAT,\t1", "STRASSE\t1", "THE\t2"]),
    ("words_by_frequency", jobs.words_by_frequency_job,
     [["b a\tb", "c a B", "", "d\fa"]],
     ["a\t3", "b\t2", "B,c,d\t1"]),
    ("words_by_frequency_two_files", jobs.words_by_frequency_job,
     [["a b"], ["a"]],
     ["a\t2", "b\t1"]),
    ("query_count", jobs.query_count_job,
     [["t1\tu1\t[spark sql]\tx\ty", "t2\tu2\t[天气]\tx", "t3\tu1\tspark [sql]",
       "t4\tu3\t[]", "t5\tu3\t[Spark sql]", "t6\tu4\t\tx"]],
     ["\t2", "Spark sql\t1", "spark sql\t2", "天气\t1"]),
    ("sorted_distinct_pairs", jobs.sorted_distinct_pairs_job,
     [["3 3", "3 1", "10 2", "3 1", "-1 5", "2 +7 extra"]],
     ["-1\t5", "2\t7", "3\t1", "3\t3", "10\t2"]),
    ("sorted_distinct_pairs_64_bit", jobs.sorted_distinct_pairs_job,
     [["4294967296 1", "0 2"]],
     ["0\t2", "4294967296\t1"]),
    ("ip_count", jobs.ip_count_job,
     [["10.0.0.2 - - GET /a", "10.0.0.10 - - GET /b", "10.0.0.2 - - GET /c", "10.0.0.2", "", " 10.0.0.9 x"]],
     ["\t2", "10.0.0.10\t1", "10.0.0.2\t3"]),
    ("rank_saved_counts", jobs.rank_saved_counts_job,
     [["\t2", "10.0.0.10\t1", "10.0.0.2\t3"]],
     ["1\t10.0.0.10", "2\t", "3\t10.0.0.2"]),
    ("top_payments", jobs.top_payments_job,
     [["1,u9,500,p1", "2,u2,900,p2", "3,u1,500,p3", "4,u1,500,p1",
       "5,u4,100,p4", "6,u5,300,p5", "7,u6,700", "8,u7,200,p7"]],
     ["u2\t900", "u6\t700", "u9,u1,u1\t500", "u5\t300", "u7\t200"]),
    ("top_payments_two_files", jobs.top_payments_job,
     [["1,u2,500,p"], ["2,u1,500,p"]],
     ["u2,u1\t500"]),
    ("extreme_scores", jobs.extreme_scores_job,
     [["l 12", "a 1", "z 5", "b 2", "", "c 3", "d 4", "e 5", "f 6", "g 7", "h 8", "i 9", "j 10", "k 11"]],
     ["j\t10", "i\t9", "h\t8", "g\t7", "f\t6", "e\t5", "d\t4", "c\t3", "b\t2", "a\t1"]),
    ("extreme_scores_two_files", jobs.extreme_scores_job,
     [["y 1"], ["x 1"]],
     ["x\t1"]),
    ("sorted_pairs_with_duplicates", jobs.sorted_pairs_with_duplicates_job,
     [["3 3", "3 1", "10 2", "3 1", "-1 5", "2 +7 extra"]],
     ["-1\t5", "2\t7", "3\t1", "3\t1", "3\t3", "10\t2"]),
    ("payers_by_payment", jobs.payers_by_payment_job,
     [["1,u9,500,p1", "2,u2,900,p2", "3,u1,500,p3"], ["4,u1,500,p1", "5,,100"]],
     ["u2\t900", "u9,u1,u1\t500", "\t100"]),
    ("merge_count_tables", jobs.merge_count_tables_job,
     [["a\t2", "b\t3"], ["a\t5", "\t1"]],
     ["\t1", "a\t7", "b\t3"]),
]


@pytest.mark.parametrize("name,job,files,expected", CASES, ids=[c[0] for c in CASES])
def test_job_output_is_exact_and_ordered(spark, scratch, name, job, files, expected):
    inputs = write_inputs(scratch, files)
    out = os.path.join(scratch, "out")
    job(spark, inputs, out)
    assert output_lines(out) == expected


# Made-up malformed lines: each must fail a strict job on its own.
MALFORMED = [
    (jobs.query_count_job, ["t1\tu1\t[a]"], ["", "a\tb", "a\tb\t"]),
    (jobs.sorted_distinct_pairs_job, ["1 2"], ["", "1", "1  2", "1\t2", "1 2\t", " 1 2", "1 2.0"]),
    (jobs.top_payments_job, ["1,u1,5,p"], ["orderid,userid,payment,productid", "", "1,u1,", "1,u1, 5,p",
                                           "1,u1,9.5,p", "1,u1,2147483648,p"]),
    (jobs.extreme_scores_job, ["x 1"], ["a", "a  1", "a 1 ", "a b 1", " a 1"]),
    (jobs.rank_saved_counts_job, ["a\t1"], ["a\tb\t1"]),
]


@pytest.mark.parametrize("job,good,bad", MALFORMED, ids=[m[0].__name__ for m in MALFORMED])
def test_each_malformed_line_fails_strict_jobs_and_is_quarantined(spark, scratch, job, good, bad):
    for i, line in enumerate(bad):
        inputs = write_inputs(os.path.join(scratch, f"case{i}"), [good + [line]])
        out = os.path.join(scratch, f"case{i}", "out")
        with pytest.raises(Exception, match="malformed line"):
            job(spark, inputs, out)
        assert not os.path.exists(out)
        quarantine = os.path.join(scratch, f"case{i}", "quarantine")
        job(spark, inputs, out, quarantine_path=quarantine, strict=False)
        rows = spark.read.parquet(quarantine).collect()
        assert [(r.line, r.line_no) for r in rows] == [(line, len(good) + 1)]
        assert len(output_lines(out)) == len(good)


def test_existing_output_is_refused(spark, scratch):
    inputs = write_inputs(scratch, [["a b"]])
    out = os.path.join(scratch, "out")
    jobs.word_count_job(spark, inputs, out)
    with pytest.raises(FileExistsError):
        jobs.word_count_job(spark, inputs, out)


def test_ip_ranking_writes_counts_then_ranking(spark, scratch):
    inputs = write_inputs(scratch, [["10.0.0.2 x", "10.0.0.10 y", "10.0.0.2 z", "9.9.9.9"], ["9.9.9.9 a"]])
    out = os.path.join(scratch, "out")
    counts, ranking = jobs.ip_ranking_job(spark, inputs, out)
    assert output_lines(counts) == ["10.0.0.10\t1", "10.0.0.2\t2", "9.9.9.9\t2"]
    assert output_lines(ranking) == ["1\t10.0.0.10", "2\t10.0.0.2", "2\t9.9.9.9"]
    assert ranking == out + "-2"
    # A rerun keeps both committed outputs.
    assert jobs.ip_ranking_job(spark, inputs, out) == (counts, ranking)


def test_sharded_word_counts(spark, scratch):
    words = [f"w{i}" for i in range(200)]
    inputs = write_inputs(scratch, [[" ".join(words[:120])], [" ".join(words[80:])]])
    out = os.path.join(scratch, "out")
    jobs.write_sharded_word_counts_job(spark, inputs, out, shards=4)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(parts) == 4
    seen = []
    for part in parts:
        with open(part, encoding="utf-8") as f:
            lines = f.read().split("\n")[:-1]
        keys = [line.split("\t")[0] for line in lines]
        assert keys == sorted(keys)
        seen += lines
    expected = sorted(f"W{i}\t{2 if 80 <= i < 120 else 1}" for i in range(200))
    assert sorted(seen) == expected


def test_line_numbers_of_text_files_are_exact(spark, scratch):
    from linetally.sources.lines import read_lines

    lines = [f"line {i}" for i in range(5000)]
    inputs = write_inputs(scratch, [lines, lines[:7]])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines(spark, inputs).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(os.path.basename(r.file_name), r.line_no): r.line for r in rows}
    assert len(got) == 5007
    assert all(got[("part-00.txt", i + 1)] == line for i, line in enumerate(lines))
    assert all(got[("part-01.txt", i + 1)] == lines[i] for i in range(7))


def test_table_writing_jobs(spark, scratch):
    from conftest import tables
    from linetally.plans import access, quality

    out = os.path.join(scratch, "dedupe")
    jobs.dedupe_lines_job(spark, os.path.join(tables("odd"), "access_log.parquet"), out)
    written = spark.read.parquet(out)
    assert written.count() == access.dedupe_access_log(spark, tables("odd")).count()
    assert written.select("file_name", "line_no").distinct().count() == written.count()
    out = os.path.join(scratch, "quarantine")
    jobs.quarantine_job(spark, tables("odd"), out)
    assert spark.read.parquet(out).count() == quality.quarantine_malformed_lines(spark, tables("odd")).count()


def test_counts_round_trip_through_text(spark, scratch):
    from linetally.sources.sinks import read_counts, write_kv

    # Made-up keys, none holding a tab or line break.
    rows = [("10.0.0.2", 3), ("", 2), ("a b", 9223372036854775807), ("ß", -4)]
    df = spark.createDataFrame(rows, "key string, cnt bigint")
    out = os.path.join(scratch, "counts")
    write_kv(df, out, ["key", "cnt"], ["key"])
    assert sorted(map(tuple, read_counts(spark, out).collect())) == sorted(rows)


def test_command_line_runs_a_job(spark, scratch):
    from linetally.__main__ import main, parse_args

    inputs = write_inputs(scratch, [["b a", "a"]])
    out = os.path.join(scratch, "out")
    assert main(["word_count", *inputs, out]) == out
    assert output_lines(out) == ["A\t2", "B\t1"]
    args = parse_args(["top_payments", "--k", "3", "--lenient", "in1", "in2", "out"])
    assert (args.k, args.lenient, args.paths) == (3, True, ["in1", "in2", "out"])


def test_text_lines_split_on_any_line_break_and_repair_bytes(spark, scratch):
    from linetally.sources.lines import read_lines

    path = os.path.join(scratch, "raw.txt")
    # Made-up bytes: a byte-order mark, three line-break styles and one invalid byte.
    with open(path, "wb") as f:
        f.write(b"\xef\xbb\xbfa b\r\nc\rd\xff\ne\n")
    rows = sorted((r.line_no, r.line) for r in read_lines(spark, path).collect())
    assert rows == [(1, "a b"), (2, "c"), (3, "d�"), (4, "e")]


def test_no_line_is_lost_when_the_scan_splits_anew(spark, scratch):
    from linetally.sources.lines import read_lines

    inputs = write_inputs(scratch, [[f"line {i}" for i in range(40_000)]])
    numbered, plain = read_lines(spark, [*inputs, *inputs]), read_lines(spark, inputs, exact_numbers=False)
    spark.conf.set("spark.sql.files.minPartitionNum", "32")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert {r.line_no: r.line for r in numbered.collect()} == {i + 1: f"line {i}" for i in range(40_000)}
        assert [r.line for r in plain.orderBy("line_no").collect()] == [f"line {i}" for i in range(40_000)]
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_rerun_after_a_stop_between_quarantine_and_output(spark, scratch, monkeypatch):
    inputs = write_inputs(scratch, [["t1\tu1\t[a]", "bad"]])
    out, quarantine = os.path.join(scratch, "out"), os.path.join(scratch, "quarantine")

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(jobs, "write_kv", stopped)
        with pytest.raises(KeyboardInterrupt):
            jobs.query_count_job(spark, inputs, out, quarantine, strict=False)
    jobs.query_count_job(spark, inputs, out, quarantine, strict=False)
    assert output_lines(out) == ["a\t1"]
    assert [r.line for r in spark.read.parquet(quarantine).collect()] == ["bad"]
    others = write_inputs(os.path.join(scratch, "others"), [["t1\tu1\t[b]"]])
    with pytest.raises(FileExistsError, match="other inputs"):
        jobs.query_count_job(spark, others, out + "-new", quarantine, strict=False)


def test_ip_ranking_completes_its_own_outputs_only(spark, scratch, monkeypatch):
    inputs = write_inputs(scratch, [["10.0.0.2 x"]])
    out, write = os.path.join(scratch, "out"), jobs.write_kv
    with monkeypatch.context() as m:
        m.setattr(jobs, "write_kv", lambda df, path, *args, **kwargs: None if path.endswith("-2") else write(df, path, *args, **kwargs))
        jobs.ip_ranking_job(spark, inputs, out)
    assert output_lines(jobs.ip_ranking_job(spark, inputs, out)[1]) == ["1\t10.0.0.2"]
    others = write_inputs(os.path.join(scratch, "others"), [["10.0.0.3 x"]])
    with pytest.raises(FileExistsError, match="other inputs"):
        jobs.ip_ranking_job(spark, others, out)


def test_shards_without_words_are_empty_files(spark, scratch):
    out = os.path.join(scratch, "out")
    jobs.write_sharded_word_counts_job(spark, write_inputs(scratch, [["a b"]]), out, shards=8)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 8
    assert sorted(output_lines(out)) == ["A\t1", "B\t1"]


def test_only_redelivered_files_are_shuffled_as_text(spark):
    from conftest import tables
    from linetally.plans import access

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = access.dedupe_access_log(spark, tables("odd"))
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 2


def test_overlapping_paths_read_each_file_once(spark, scratch):
    """A folder, a file in it and a pattern that matches both; the names are made up to need care."""
    from linetally.sources.lines import read_lines

    folder = f"{scratch}/in put"
    os.makedirs(folder)
    for name, text in {"a b%20{1}.txt": "one\ntwo\n", "plain[2].txt": "three\n", "Ünal?.txt": "four\n"}.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    for paths in ([folder, f"{folder}/plain*"], [f"{folder}/a b*", folder, f"{folder}/"], [folder]):
        rows = read_lines(spark, paths).collect()
        assert sorted((row.line_no, row.line) for row in rows) == [(1, "four"), (1, "one"), (1, "three"), (2, "two")], paths
