"""Toxic documents and the sentences that make them so, learnt from document labels.

Multiple-instance learning: nobody labels sentences, so a document is taken to
be toxic if at least one of its sentences is.  Sentence probabilities come from
hashed words and word beginnings and are combined by a noisy-or,
1 - (1 - leak) * prod(1 - p), whose likelihood is fitted to the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import drop_rows, in_small_batches, keyed_by_row, read_corpus_table
from linetally.llm.words import LETTER_OR_DIGIT, TextSlice, find_words, mix, text_slices

BITS = 17
PREFIX_BYTES = 4
#: Most labelled documents that the model is fitted on.
TRAINING_DOCUMENTS = 15_000

_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class Sentences:
    """Two hashed features per word; the words of sentence i begin at first[i] and belongs to text[i]."""

    features: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def split_sentences(texts: TextSlice) -> Sentences:
    words = find_words(texts.lowered(), LETTER_OR_DIGIT, PREFIX_BYTES)
    mark = np.cumsum(_SENTENCE_END[texts.data])[words.start] if len(words.start) else words.start
    new = np.ones(len(mark), bool)
    new[1:] = (mark[1:] != mark[:-1]) | (words.text[1:] != words.text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(mark))[:len(first)] - 1
    # A word counts once in a sentence, so repetition alone adds nothing.
    sentence = np.cumsum(new) - 1
    once = np.sort(np.unique(mix(words.code + sentence.astype(np.uint64)), return_index=True)[1])
    shift = np.uint64(64 - BITS)
    features = np.stack([words.code[once] >> shift, (words.prefix[once] >> shift) + np.uint64(1 << BITS)], 1).astype(np.int64)
    return Sentences(features, np.searchsorted(sentence[once], np.arange(len(first))), words.text[first], words.start[first], words.end[last])


@dataclass
class NoisyOr:
    """Weights of the hashed features, the sentences' bias and the log odds of the leak."""

    weights: np.ndarray
    bias: float
    leak: float

    def sentence_logits(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not len(first):
            return np.zeros(0)
        return self.bias + np.add.reduceat(self.weights[features].sum(1), first)

    def document_scores(self, logits: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
        clean = np.bincount(text, np.logaddexp(0, logits), n_texts) + np.logaddexp(0, self.leak)
        return -np.expm1(-clean)


def fit_noisy_or(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 12, batch: int = 256,
                 rate: float = 0.5, decay: float = 1e-4) -> NoisyOr:
    """Fit by AdaGrad over batches of documents, each given as (word features, first word of each sentence)."""
    model = NoisyOr(np.zeros(2 << BITS), -5.0, -6.0)
    speed, edge_speed = np.full(2 << BITS, 1e-3), np.full(2, 1e-3)
    shuffle = np.random.default_rng(5)
    for _ in range(passes if len(labels) else 0):
        order = shuffle.permutation(len(labels))
        for chosen in np.array_split(order, -(-len(order) // batch)):
            parts = [documents[i] for i in chosen]
            sizes = np.array([len(f) for f, _ in parts])
            features = np.concatenate([f for f, _ in parts])
            first = np.concatenate([s + at for (_, s), at in zip(parts, np.cumsum(sizes) - sizes)]).astype(np.int64)
            text = np.repeat(np.arange(len(parts)), [len(s) for _, s in parts])
            logits = model.sentence_logits(features, first)
            score = np.clip(model.document_scores(logits, text, len(parts)), 1e-9, 1 - 1e-9)
            # d loss / d (sum of softplus): 1 for clean documents, -(1 - P) / P for toxic ones.
            pull = np.where(labels[chosen] == 1, -(1 - score) / score, 1.0) / len(parts)
            step = pull[text] * np.exp(-np.logaddexp(0, -logits))
            words = np.repeat(step, np.diff(np.append(first, len(features))))
            slope = np.bincount(features.ravel(), np.repeat(words, 2), 2 << BITS) + decay * model.weights
            speed += slope**2
            model.weights -= rate * slope / np.sqrt(speed)
            edge = np.array([step.sum(), pull.sum() / (1 + np.exp(-model.leak))])
            edge_speed += edge**2
            move = rate * edge / np.sqrt(edge_speed)
            model.bias, model.leak = model.bias - move[0], model.leak - move[1]
    return model


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch["text"]):
            found = split_sentences(texts)
            word_text = np.repeat(found.text, np.diff(np.append(found.first, len(found.features))))
            edges = np.searchsorted(word_text, np.arange(texts.n_texts + 1))
            cuts = np.searchsorted(found.text, np.arange(texts.n_texts + 1))
            features = [found.features[a:b].astype("<i4").tobytes() for a, b in zip(edges[:-1], edges[1:])]
            first = [(found.first[a:b] - at).astype("<i4").tobytes() for a, b, at in zip(cuts[:-1], cuts[1:], edges[:-1])]
            rows = slice(texts.first_row, texts.first_row + texts.n_texts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][rows], batch["toxic"][rows], pa.array(features, pa.binary()), pa.array(first, pa.binary())],
                ["doc_id", "toxic", "features", "first"])


def _numbers(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Views of the 32-bit numbers in each value of a binary column, not copies."""
    return [np.frombuffer(value.as_buffer(), "<i4") for value in column]


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, fixed by their id, that no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> NoisyOr:
    """Fit on at most ``max_documents`` labelled documents outside the held-out quarter.

    ``labels`` has doc_id and toxic (1 or 0; other values are left out).  The
    documents are chosen by a hash of their id; their hashed words are all that
    reaches Spark's driver.
    """
    chosen = labels.where("toxic in (0, 1)").where(~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long"), "toxic", "text")
    rows = in_small_batches(rows).mapInArrow(
        _training_rows, "doc_id long, toxic int, features binary, first binary").toArrow()
    order = pc.sort_indices(rows["doc_id"]).to_numpy()
    features, first = _numbers(rows["features"]), _numbers(rows["first"])
    model = fit_noisy_or([(features[i].reshape(-1, 2), first[i]) for i in order], rows["toxic"].to_numpy()[order])
    del rows, features, first
    pa.default_memory_pool().release_unused()  # the driver has more to do than to keep the words
    return model


def score_toxicity(docs: DataFrame, model: NoisyOr, cut: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted, and the offending sentences.

    ``sentences`` lists the sentences that are toxic with a probability of at
    least ``cut`` themselves, in text order.  A text without words, or null,
    has the small score of the leak and no sentences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    level = float(np.log(cut / (1 - cut)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                found = split_sentences(texts)
                logits = shared.value.sentence_logits(found.features, found.first)
                score = shared.value.document_scores(logits, found.text, texts.n_texts)
                offending: list[list[str]] = [[] for _ in range(texts.n_texts)]
                for i in np.flatnonzero(logits >= level):
                    offending[found.text[i]].append(texts.data[found.start[i]:found.end[i]].tobytes().decode())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first_row, texts.n_texts), batch["held_out"].slice(texts.first_row, texts.n_texts),
                     pa.array(score), pa.array((score >= cut).astype(np.int32)), pa.array(offending, pa.list_(pa.string()))],
                    ["doc_id", "held_out", "score", "predicted", "sentences"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), is_held_out(F.col("doc_id")).alias("held_out"))
    return in_small_batches(rows).mapInArrow(scan, "doc_id long, held_out boolean, score double, predicted int, sentences array<string>")


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with a model fitted on the ``labels`` table."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_corpus_table(spark, tables_dir, "labels")))


def drop_toxic(docs: DataFrame, labels: DataFrame, cut: float = 0.3) -> DataFrame:
    """The documents that score below ``cut``."""
    return drop_rows(docs, score_toxicity(keyed_by_row(docs), fit_toxicity(docs, labels), cut).where("predicted = 1"))
