"""Line parsers: from raw lines to typed rows, with a malformed-line policy.

Each ``parse_*`` function adds the parsed columns and a ``status`` column to a
line table and keeps every other column (file_name, line_no, arrived_at pass
through for quarantine and input order):

* ``null``      the line is NULL (gives nothing),
* ``skipped``   the line is ignored by rule (blank score lines),
* ``malformed`` the line breaks the layout (goes to quarantine),
* ``good``      the parsed columns are valid.

:func:`well_formed` keeps the good rows, optionally failing the job on the
first malformed one (strict mode); :func:`malformed_rows` returns the
quarantine.  Everything is a built-in expression evaluated where the line is
read, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.clock import CLF_TIME_LENGTH, clf_event_time
from linetally.functions.text import (
    WHITESPACE_RUN,
    as_column,
    checked_int,
    checked_long,
    field,
    first_space_field,
    is_blank,
    split_fields,
    trim_control,
    upper_tokens,
    whitespace_tokens,
)

GOOD = "good"
NULL_LINE = "null"
SKIPPED = "skipped"
MALFORMED = "malformed"

ON_ERROR_CHOICES = ("drop", "fail")


def _status(line: Column, malformed: Column, skipped: Column | None = None) -> Column:
    status = F.when(line.isNull(), F.lit(NULL_LINE))
    if skipped is not None:
        status = status.when(skipped, F.lit(SKIPPED))
    return status.when(malformed, F.lit(MALFORMED)).otherwise(F.lit(GOOD)).alias("status")


def parse_queries(df: DataFrame, col: str = "line") -> DataFrame:
    """Search log: the third tab field with every '[' and ']' removed.

    Trailing tabs are dropped before splitting; fewer than three fields is
    malformed.  No trimming or case folding; the empty query is valid.
    """
    line = F.col(col)
    parts = split_fields(line, "\t")
    return df.select(
        "*",
        F.translate(field(parts, 2), "[]", "").alias("query"),
        _status(line, F.size(parts) < 3),
    )


def parse_ips(df: DataFrame, col: str = "line") -> DataFrame:
    """Access log: the unvalidated text before the first space (never malformed)."""
    line = F.col(col)
    return df.select("*", first_space_field(line).alias("ip"), _status(line, F.lit(False)))


def parse_pairs(df: DataFrame, col: str = "line") -> DataFrame:
    """Pair lines: two signed 64-bit integers separated by single spaces.

    Trailing spaces are dropped before splitting.  The first field may be
    padded with characters U+0000 to U+0020, the second may not; later fields
    are ignored.
    """
    line = F.col(col)
    parts = split_fields(line, " ")
    k1 = checked_long(trim_control(field(parts, 0)))
    k2 = checked_long(field(parts, 1))
    parsed = df.select("*", k1.alias("k1"), k2.alias("k2"), F.size(parts).alias("_n"))
    status = _status(line, (F.col("_n") < 2) | F.col("k1").isNull() | F.col("k2").isNull())
    return parsed.select("*", status).drop("_n")


def parse_payments(df: DataFrame, col: str = "line") -> DataFrame:
    """Order CSV lines ``orderid,userid,payment,productid`` without quoting.

    Trailing commas are dropped before splitting.  The third field must be an
    unpadded signed 32-bit integer, so header lines are malformed.  The payer
    is the second field as is (case kept, possibly empty).
    """
    line = F.col(col)
    parts = split_fields(line, ",")
    parsed = df.select(
        "*",
        field(parts, 1).alias("user_id"),
        checked_int(field(parts, 2)).alias("payment"),
        F.size(parts).alias("_n"),
    )
    status = _status(line, (F.col("_n") < 3) | F.col("payment").isNull())
    return parsed.select("*", status).drop("_n")


def parse_scores(df: DataFrame, col: str = "line") -> DataFrame:
    """``name SP score`` lines; blank lines are skipped.

    The name is the text before the first space; the whole untrimmed
    remainder must be a signed 32-bit integer.  A line without a space is
    malformed.
    """
    line = F.col(col)
    parts = F.split(line, " ", 2)
    parsed = df.select(
        "*",
        field(parts, 0).alias("name"),
        checked_int(field(parts, 1)).alias("score"),
    )
    status = _status(line, F.col("score").isNull(), skipped=is_blank(line))
    return parsed.select("*", status)


def parse_saved_counts(df: DataFrame, col: str = "line") -> DataFrame:
    """Saved ``address<TAB>count`` lines.

    Trailing tabs are dropped before splitting; the second field must be a
    signed 64-bit integer and later fields are ignored.  The address is the
    first field as is.
    """
    line = F.col(col)
    parts = split_fields(line, "\t")
    parsed = df.select(
        "*",
        field(parts, 0).alias("ip"),
        checked_long(field(parts, 1)).alias("cnt"),
        F.size(parts).alias("_n"),
    )
    status = _status(line, (F.col("_n") < 2) | F.col("cnt").isNull())
    return parsed.select("*", status).drop("_n")


def parse_requests(df: DataFrame, col: str = "line") -> DataFrame:
    """Access log: whole request lines with all their parts typed.

    ``IP IDENT USER [TIME] "METHOD TARGET PROTOCOL" STATUS BYTES "REFERER"
    "AGENT"``, one space between parts.  The line is cut at its double quotes
    and the pieces at their spaces.  ``-`` for the bytes gives NULL; the HTTP
    status is ``http_status``.
    """
    line = F.col(col)
    pieces = df.select("*", F.split(line, '"').alias("_q"))
    cut = pieces.select(
        "*", F.split(field(F.col("_q"), 0), " ").alias("_head"), F.split(field(F.col("_q"), 1), " ").alias("_request"),
        F.split(field(F.col("_q"), 2), " ").alias("_result"))
    head, request, result = (lambda i, part=F.col(name): field(part, i) for name in ("_head", "_request", "_result"))
    time = F.concat_ws(" ", head(3), head(4))
    digits = result(2).rlike(r"\A[0-9]+\z")
    parsed = cut.select(
        *df.columns, head(0).alias("ip"), F.when(F.length(time) == CLF_TIME_LENGTH, clf_event_time(time)).alias("event_time"),
        request(0).alias("method"), request(1).alias("target"), F.when(result(1).rlike(r"\A[0-9]{3}\z"), result(1).try_cast("int")).alias("http_status"),
        F.when(digits, result(2).try_cast("bigint")).alias("bytes"), field(F.col("_q"), 3).alias("referer"), field(F.col("_q"), 5).alias("agent"),
        ((F.size("_q") == 7) & (F.size("_head") == 6) & (F.size("_request") == 3) & (F.size("_result") == 4)
         & ~F.exists(F.concat(F.slice("_head", 1, 3), F.col("_request")), lambda part: part == "")
         & (F.concat(head(5), result(0), result(3), field(F.col("_q"), 6)) == "") & (field(F.col("_q"), 4) == " ")).alias("_whole"),
        (result(2) == "-").alias("_no_bytes"))
    whole = F.col("_whole") & F.col("event_time").isNotNull() & F.col("http_status").isNotNull() & (F.col("bytes").isNotNull() | F.col("_no_bytes"))
    return parsed.select("*", _status(line, ~F.coalesce(whole, F.lit(False)))).drop("_whole", "_no_bytes")


def _location(df: DataFrame) -> Column:
    cols = set(df.columns)
    if {"file_name", "line_no"} <= cols:
        return F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    return F.lit("?")


def well_formed(parsed: DataFrame, on_error: str = "drop") -> DataFrame:
    """Keep the good rows of a parsed table.

    ``on_error='drop'`` leaves malformed lines out (collect them with
    :func:`malformed_rows`).  ``on_error='fail'`` makes the job fail on the
    first malformed line it meets.  The check sits both in the row filter and
    in every column, so neither column pruning nor filters the optimizer
    infers and evaluates first (such as ``payment IS NOT NULL`` below a join)
    can skip it.
    """
    if on_error not in ON_ERROR_CHOICES:
        raise ValueError(f"on_error must be one of {ON_ERROR_CHOICES}")
    status = F.col("status")
    if on_error == "drop":
        return parsed.filter(status == GOOD)
    bad = status == MALFORMED
    fail = F.raise_error(F.concat(F.lit("malformed line at "), _location(parsed)))
    guarded = parsed.select(
        *[F.when(bad, fail.cast(parsed.schema[c].dataType)).otherwise(F.col(c)).alias(c) for c in parsed.columns if c != "status"],
        "status",
    )
    return guarded.filter(F.when(bad, fail.cast("boolean")).otherwise(status == GOOD))


def malformed_rows(parsed: DataFrame, table_name: str | None = None) -> DataFrame:
    """Quarantine rows: the malformed lines with where they came from."""
    out = parsed.filter(F.col("status") == MALFORMED)
    cols = [c for c in ("file_name", "line_no", "arrived_at", "line") if c in parsed.columns]
    if table_name is not None:
        return out.select(F.lit(table_name).alias("table_name"), *cols)
    return out.select(*cols)


def drop_blank(df: DataFrame, col: str = "line") -> DataFrame:
    """Keep lines holding at least one character above U+0020 (NULL is blank)."""
    return df.filter(~is_blank(col))


def upper_words(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per upper-cased, trimmed, non-empty space-separated piece (column ``word``).

    This is the counting form: a plain ``explode`` followed by row
    expressions, all inside whole-stage code generation.
    """
    pieces = df.select(*keep, F.explode(F.split(F.col(col), " ")).alias("_piece"))
    trimmed = pieces.select(*keep, trim_control("_piece").alias("_trimmed")).filter(F.length("_trimmed") > 0)
    return trimmed.select(*keep, F.upper("_trimmed").alias("word"))


def whitespace_words(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per maximal run of characters other than space, tab, LF, CR and FF."""
    words = df.select(*keep, F.explode(F.split(F.col(col), WHITESPACE_RUN)).alias("word"))
    return words.filter(F.length("word") > 0)


def tokenize_upper(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Upper-cased tokens with their 1-based position among the kept pieces of the line."""
    exploded = df.select(*keep, F.posexplode(upper_tokens(as_column(col))).alias("_pos", "word"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), "word")


def tokenize_whitespace(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Case-kept words with their 1-based position among the words of the line."""
    exploded = df.select(*keep, F.posexplode(whitespace_tokens(as_column(col))).alias("_pos", "word"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), "word")
