"""Phrases whose words keep company, mined by Toivonen's sampling method.

A phrase can only be frequent if the phrase without its first word and the one
without its last word are.  A sample of the documents proposes phrases; a full
pass counts them, together with their negative border: phrases that were not
proposed although both of these parts were.  A border phrase that turns out
frequent opens phrases that nobody has counted yet, so further passes count
those until no border phrase is frequent any more.  The counts that result are
exact, whatever the sample held.

Proposed phrases reach the tasks as a bit table of fixed size.  A phrase that is
taken for a proposed one by mistake is merely counted as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.tables import in_small_batches, read_corpus_table, row_key, write_once
from linetally.llm.words import find_words, mix, text_slices

MAX_WORDS = 4
#: One document in this many proposes phrases.
SAMPLE = 8
#: Greatest size of the bit table: 16 MB, for some 20 million phrases; more only cost more counting.
TABLE_BITS = 27

_BYTES = np.arange(256)
_ENDS_PIECE = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~_ENDS_PIECE & (_BYTES != 0x20) & (_BYTES != 0x09)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 20
_COUNTS = "lang string, size int, phrase string, code long, n long"
_ARROW = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("code", pa.int64()), ("n", pa.int64())])


class CodeTable:
    """A set of 64-bit codes that may hold more than was put in, never less."""

    def __init__(self, codes: DataFrame):
        """The column ``code``; tasks merge the bits, so the driver gets one table at most."""
        self.exponent = min(TABLE_BITS, max(10, (16 * codes.count()).bit_length()))
        mask = F.lit((1 << self.exponent) - 1)
        places = codes.select(F.explode(F.array(F.col("code").bitwiseAND(mask), F.shiftrightunsigned("code", 32).bitwiseAND(mask))).alias("place"))
        merged = places.groupBy(F.shiftright("place", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
        self.bits = np.zeros(1 << (self.exponent - 6), np.uint64)
        self.bits[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        mask = np.uint64((1 << self.exponent) - 1)
        found = np.ones(len(codes), np.uint64)
        for place in (codes & mask, (codes >> np.uint64(32)) & mask):
            found &= self.bits[place >> np.uint64(6)] >> (place & np.uint64(63))
        return found.astype(bool)


def _count_phrases(earlier, proposed):
    """Count what ``proposed`` opens and ``earlier`` (None in the first pass) did not.

    Proposed phrases come with their text, border phrases as codes only; the
    words of each language are counted under the empty phrase.
    """

    def rows(lang, size: int, phrase, code: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        nothing = pa.nulls(len(n), pa.string())
        return pa.RecordBatch.from_arrays([nothing if lang is None else lang, pa.array(np.full(len(n), size, np.int32)),
                                           nothing if phrase is None else phrase, pa.array(code.view(np.int64)), pa.array(n)], schema=_ARROW)

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new, old = proposed.value, earlier and earlier.value
        for part in parts:
            encoded = part["lang"].dictionary_encode()
            langs, lang_of_text = encoded.dictionary, encoded.indices.to_numpy()
            lang_codes = np.array([crc32(lang.encode()) for lang in langs.to_pylist()], np.uint64)
            for texts in text_slices(part["text"], _SLICE_BYTES):
                texts = texts.lowered()
                words = find_words(texts, _IN_WORD)
                if not len(words.code):
                    continue
                spelled = pa.Array.from_buffers(pa.string(), len(words.code), [
                    None, pa.py_buffer(np.append(0, np.cumsum(words.end - words.start)).astype(np.int32)), pa.py_buffer(texts.data[_IN_WORD[texts.data]])])
                piece = np.cumsum(_ENDS_PIECE[texts.data])[words.start] + words.text
                lang = lang_of_text[texts.first_row + words.text]
                if old is None:
                    total = np.bincount(lang, minlength=len(langs))
                    yield rows(langs, 0, pa.array([""] * len(langs)), np.zeros(len(langs), np.int64), total)

                code = mix(words.code + lang_codes[lang] * _BASE)
                opened, opened_before = np.ones(len(code), bool), np.full(len(code), old is not None)
                for size in range(1, MAX_WORDS + 1):
                    known = opened & new.holds(code)
                    known_before = opened_before & old.holds(code) if old else opened_before
                    at = np.flatnonzero(known & ~known_before)
                    if len(at):
                        codes, first, n = np.unique(code[at], return_index=True, return_counts=True)
                        first = at[first]
                        phrase = pc.binary_join_element_wise(*(spelled.take(pa.array(first + k)) for k in range(size)), " ")
                        yield rows(langs.take(pa.array(lang[first])), size, phrase, codes, n)
                    border = opened & ~known & ~opened_before
                    if border.any():
                        codes, n = np.unique(code[border], return_counts=True)
                        yield rows(None, size, None, codes, n)
                    together = piece[:-size] == piece[size:]
                    opened = known[:-1] & known[1:] & together
                    if not opened.any():
                        break
                    opened_before = known_before[:-1] & known_before[1:] & together
                    code = mix(code[:-1] * _BASE + words.code[size:])

    return count


def _frequent(texts: DataFrame, min_count: int, proposed: DataFrame) -> DataFrame:
    """All phrases of (lang, text) that occur ``min_count`` times, and the number of words per language."""
    context, found, earlier = texts.sparkSession.sparkContext, [], None
    while True:
        sent = context.broadcast(CodeTable(reduce(DataFrame.union, [proposed, *(counts.select("code") for counts in found)])))
        counts = in_small_batches(texts).mapInArrow(_count_phrases(earlier, sent), _COUNTS)
        counts = counts.groupBy("lang", "size", "phrase", "code").agg(F.sum("n").alias("n"))
        found.append(write_once(counts.where((F.col("n") >= min_count) | (F.col("size") == 0)), "phrase-counts"))
        if earlier:
            earlier.destroy()
        earlier = sent
        if found[-1].where("phrase is null").isEmpty():
            earlier.destroy()
            return reduce(DataFrame.union, found).where("phrase is not null")


def frequent_phrases(docs: DataFrame, min_count: int = 30) -> DataFrame:
    """lang, size, phrase and n of every phrase of up to four words that occurs ``min_count`` times in its language.

    Words are runs of characters other than space and tab, with A-Z in lower
    case; phrases do not cross ``. , ; : ! ?`` or line ends, and are spelled
    with single spaces.  The row of size 0 has the number of all words.  A null
    text is empty, a null language is "und"; ids play no part in the counts, so
    repeated rows count as often as they stand there.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text", row_key().alias("row"))
    sample = write_once(texts.where(F.pmod("row", F.lit(SAMPLE)) == 0).select("lang", "text"), "phrase-sample")
    nothing = docs.sparkSession.createDataFrame([], "code long")
    proposed = _frequent(sample, max(2, min_count // (2 * SAMPLE)), nothing).select("code")
    return _frequent(texts.select("lang", "text"), min_count, proposed).select("lang", "size", "phrase", "n")


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words per language whose parts seldom stand apart.

    A phrase of count ``a`` is cut in two where that gives the lowest score,
    floor(2,000,000 a / (l + r)) for parts that occur l and r times; of equal
    cuts the first one counts.  Phrases that mostly occur inside one longer
    phrase (80 percent) are left out.  Columns: lang, rank, phrase, a, l, r, n
    (words of the language) and score; ties go by a, then by phrase.
    """
    counts = frequent_phrases(docs, min_count)
    counts = write_once(counts, "phrases")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))
    spelled = lambda words, start, size: F.array_join(F.slice(words, start, size), " ")
    part = lambda name: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(name[0]))

    cuts = phrases.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", spelled("words", F.lit(1), F.col("k")).alias("left"), spelled("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cuts = cuts.join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr("cast(2000000 as decimal(20, 0)) * cast(a as decimal(18, 0)) div (cast(l as decimal(19, 0)) + r)"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    inner = phrases.where("size > 2").select("lang", "size", "words", "a", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "words", "a", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = inner.groupBy("lang", spelled("words", F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("inside"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where("inside is null or cast(inside as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collocations(read_corpus_table(spark, tables_dir, "documents"))
