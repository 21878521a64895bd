"""Quality rules: hard limits on a text, then boosted trees over its statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import in_small_batches, read_corpus_table
from linetally.llm.trees import Trees, fit_trees
from linetally.llm.words import NOT_NEWLINE, NOT_SPACE, TextSlice, find_words, mix, text_slices, word_windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the trees see, each on a scale that doesn't depend on the text's length but for the first.
FEATURES = ["log_words", "chars_per_word", "symbols_per_word", "dup_line_share", "repeat_share", "distinct_share",
            "upper_share", "digit_share", "punctuation_share", "exclamation_share", "non_ascii_share", "words_per_line"]
#: More of these never makes a text better.
FALLING = {FEATURES.index(name): -1 for name in ("symbols_per_word", "dup_line_share", "repeat_share", "exclamation_share")}

#: Most labelled documents that the trees are fitted on.
TRAINING_DOCUMENTS = 20_000

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_PUNCTUATION = np.isin(_BYTE, list(b"!\"'(),-./:;?[]_{}~@^`\\+="))


def _repeated(code: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    _, place, count = np.unique(code, return_inverse=True, return_counts=True)
    return count[place] > 1


def text_statistics(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The five counts of :data:`COUNTS` and the :data:`FEATURES` of every text."""
    n, data = texts.n_texts, texts.data
    words, lines = find_words(texts, NOT_SPACE), find_words(texts, NOT_NEWLINE)
    n_words = np.bincount(words.text, minlength=n)
    in_word = NOT_SPACE[data]
    chars = texts.per_text(in_word & ((data & 0xC0) != 0x80))
    symbols = texts.per_text(_SYMBOL[data])

    before = np.concatenate(([0], np.cumsum(in_word)))
    full = before[lines.end] > before[lines.start]
    owner, code = lines.text[full], mix(lines.code[full] + lines.text[full].astype(np.uint64))
    first = np.unique(code, return_index=True)[1]
    n_lines = np.bincount(owner, minlength=n)
    dup_lines = n_lines - np.bincount(owner[first], minlength=n)

    own = words.text.astype(np.uint64)
    code, at = word_windows(words, 3)
    at = at[_repeated(mix(code + own[at]))]
    repeated = np.zeros(len(own) + 2, bool)
    for i in range(3):
        repeated[at + i] = True
    repeats = np.bincount(words.text[repeated[:len(own)]], minlength=n)
    kinds = np.unique(mix(words.code + own), return_index=True)[1]
    distinct = np.bincount(words.text[kinds], minlength=n)

    size, per_word = np.maximum(chars, 1), np.maximum(n_words, 1)
    features = np.stack([
        np.log1p(n_words), chars / per_word, symbols / per_word, dup_lines / np.maximum(n_lines, 1), repeats / per_word,
        distinct / per_word, texts.per_text(_UPPER[data]) / size, texts.per_text(_DIGIT[data]) / size,
        texts.per_text(_PUNCTUATION[data]) / size, texts.per_text(data == 33) / size, texts.per_text(data >= 0xC0) / size,
        n_words / np.maximum(n_lines, 1)], 1)
    return np.stack([n_words, chars, symbols, dup_lines, repeats], 1), features


def _features_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_statistics(texts)[1] for texts in text_slices(batch["text"])]
        rows = np.concatenate(found) if found else np.zeros((0, len(FEATURES)))
        yield pa.RecordBatch.from_arrays([batch["label"], *map(pa.array, rows.T)], ["label", *FEATURES])


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Trees:
    """Fit the trees on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad; other values are left
    out).  Only the statistics of the chosen texts reach Spark's driver.
    """
    chosen = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = in_small_batches(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")).mapInArrow(
        _features_only, ", ".join(f"{name} double" for name in ["label", *FEATURES])).toArrow()
    table = np.stack([column.to_numpy() for column in rows.columns], 1) if rows.num_rows else np.zeros((0, 1 + len(FEATURES)))
    table = table[np.lexsort(table.T)]
    return fit_trees(table[:, 1:], table[:, 0], FALLING)


def score_quality(docs: DataFrame, model: Trees, cut: float = 0.5, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per document with its counts, base_failed, the trees' score and kept.

    ``base_failed`` holds for fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of the words lie in three-word runs that the text
    repeats.  ``kept`` needs that to be false and a score of at least ``cut``.
    Null and empty texts have no words and fail.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                counts, features = text_statistics(texts)
                failed = (counts[:, 0] < min_words) | (100 * counts[:, 4] > max_repeat_percent * counts[:, 0])
                score = shared.value.score(features)
                ids = batch["doc_id"].slice(texts.first_row, texts.n_texts)
                columns = [ids, *map(pa.array, counts.T), pa.array(failed), pa.array(~failed & (score >= cut)), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    schema = f"doc_id long, {', '.join(f'{name} long' for name in COUNTS)}, base_failed boolean, kept boolean, score double"
    return in_small_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))).mapInArrow(scan, schema)


def rate_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, with trees fitted on the ``labels`` table."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_corpus_table(spark, tables_dir, "labels")))
