"""Likelihood of texts under a Katz backoff model of word pairs.

A word that followed its predecessor in the training texts gets its
Good-Turing discounted share of that predecessor's successors.  Any other word
gets its own probability times the predecessor's backoff weight, which hands on
exactly the mass that the discounts left over; a word never seen gets what the
discounted single words left over.  So the probabilities of all words after any
given one, with one place for unknown words, add up to 1.

Documents are tokenized once into batches of about a million tokens.  A batch
asks for the corpus-wide count of each distinct word and pair it holds, one
time however often they occur in it; counts live in buckets of hashed keys, so
frequent words make no bucket larger than the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import in_small_batches, read_corpus_table, write_once
from linetally.llm.words import NOT_SPACE, find_words, mix, text_slices

BATCH_TOKENS = 1 << 20
#: Tokens per bucket of the count tables.
BUCKET_TOKENS = 1 << 22
#: Good-Turing estimates serve counts up to this one; larger counts lose as much as this one does.
RELIABLE = 5
#: Occurrences of a preceding word beyond which its backoff weight is read by several tasks.
HOT_WORD = 1_000_000

END = np.uint64(1)
START = np.uint64(2)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_KEY_BYTES = 6

_BATCHES = "batch long, doc_id array<long>, learn array<boolean>, sizes array<int>, words array<long>, tokens array<int>"
_REQUESTS = "grams int, bucket int, batch long, keys binary, n array<int>"
_COUNTS = "grams int, bucket int, batch long, n array<long>, first array<boolean>, histogram array<long>"
_PARTS = ("batch long, at int, doc_id long, n_tokens long, n_known long, base_score double, score double, "
          "words array<long>, seen array<long>, left array<double>, covered array<double>")


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(), "boolean": pa.bool_()}
    kinds |= {f"array<{name}>": pa.list_(kind) for name, kind in kinds.items()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def _token_batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of documents: its distinct words, most frequent first, and its tokens as their places."""
    schema, numbers = _arrow(_BATCHES), count(TaskContext.get().partitionId() << 32)
    ids, learn, sizes, codes, held = [], [], [], [], 0

    def batch() -> pa.RecordBatch:
        words, tokens, often = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
        order = np.argsort(-often, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        row = [next(numbers), ids, learn, np.concatenate(sizes).astype(np.int32), words[order].view(np.int64), place[tokens]]
        return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, schema)], schema=schema)

    for part in parts:
        part_ids, part_learn = part["doc_id"].to_pylist(), part["learn"].to_pylist()
        for texts in text_slices(part["text"]):
            found = find_words(texts.lowered(), NOT_SPACE)
            n_words = np.bincount(found.text, minlength=texts.n_texts)
            ids += part_ids[texts.first_row:texts.first_row + texts.n_texts]
            learn += part_learn[texts.first_row:texts.first_row + texts.n_texts]
            sizes.append(n_words + 1)
            codes.append(np.insert(found.code, np.cumsum(n_words), END))
            held += len(codes[-1])
            if held >= BATCH_TOKENS:
                yield batch()
                ids, learn, sizes, codes, held = [], [], [], [], 0
    if codes:
        yield batch()


class _Batch:
    """A stored batch with the distinct words and pairs it asks for, ordered by bucket and key."""

    def __init__(self, columns: dict, row: int, buckets: int):
        value = lambda name: columns[name][row].values.to_numpy(zero_copy_only=False)
        self.number = columns["batch"][row].as_py()
        self.doc_id = columns["doc_id"][row].values
        self.sizes = value("sizes")
        self.words = value("words").view(np.uint64)
        self.tokens = value("tokens")
        self.first = np.cumsum(self.sizes) - self.sizes
        self.learn = np.repeat(value("learn").astype(bool), self.sizes)
        self.before = np.empty_like(self.tokens)
        self.before[1:] = self.tokens[:-1]
        self.before[self.first] = len(self.words)  # the start of a text
        self.buckets = buckets

    def asked(self, grams: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys, the bucket of each, and every token's place among them."""
        if grams == 1:
            codes, places = self.words, self.tokens
        else:
            pairs, places = np.unique(self.before.astype(np.int64) * len(self.words) + self.tokens, return_inverse=True)
            before, word = np.divmod(pairs, len(self.words))
            codes = mix(np.append(self.words, START)[before] * _BASE + self.words[word])
        bucket = ((codes >> np.uint64(48)) % np.uint64(self.buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return codes[order], bucket[order], place[places]


def _rows_of(parts: Iterator[pa.RecordBatch], buckets: int) -> Iterator[_Batch]:
    for part in parts:
        columns = dict(zip(part.schema.names, part.columns))
        for row in range(part.num_rows):
            yield _Batch(columns, row, buckets)


def _requests(buckets: int):
    schema = _arrow(_REQUESTS)

    def ask(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rows_of(parts, buckets):
            for grams in (1, 2):
                keys, bucket, places = batch.asked(grams)
                learned = np.bincount(places[batch.learn], minlength=len(keys)).astype(np.int32)
                packed = keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
                used, first = np.unique(bucket, return_index=True)
                edges = np.append(first, len(keys))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(used), grams, np.int32)), pa.array(used), pa.array(np.full(len(used), batch.number)),
                    pa.array([packed[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(learned))], schema=schema)

    return ask


def _count_bucket(requests: pa.Table) -> pa.Table:
    """Add up one bucket's counts and answer each batch in the order it asked.

    ``first`` marks the keys that no earlier answer holds; ``histogram`` has the
    number of occurrences and, from place 1, how many of these keys occur 1, 2, ... times.
    """
    keys = [np.frombuffer(k.as_buffer(), np.uint8).reshape(-1, _KEY_BYTES) for k in requests["keys"]]
    sizes = np.array([len(k) for k in keys])
    wide = np.zeros((sizes.sum(), 8), np.uint8)
    wide[:, :_KEY_BYTES] = np.concatenate(keys)
    n = requests["n"].combine_chunks().flatten().to_numpy()
    _, where, place = np.unique(wide.view(np.uint64).ravel(), return_index=True, return_inverse=True)
    total = np.bincount(place, weights=n).astype(np.int64)
    first = np.zeros(len(n), bool)
    first[where] = True
    histogram = np.bincount(np.minimum(total, RELIABLE + 2), minlength=RELIABLE + 3)
    histogram[0] = total.sum()
    edges = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
    histograms = pa.array([histogram] + [None] * (len(sizes) - 1), pa.list_(pa.int64()))
    return pa.Table.from_arrays([
        requests["grams"], requests["bucket"], requests["batch"], pa.ListArray.from_arrays(edges, pa.array(total[place])),
        pa.ListArray.from_arrays(edges, pa.array(first)), histograms], schema=_arrow(_COUNTS))


def discounts(histogram: list[int]) -> np.ndarray:
    """What a count of 0, 1, ... loses; the last value serves all larger counts.

    ``histogram[r]`` is how many keys occur r times.  Good-Turing estimates by
    Katz's formula; where the counts are too few or too uneven for them, every
    count loses the same share of one occurrence.
    """
    n = np.array(histogram[:RELIABLE + 2], float)
    r = np.arange(1, RELIABLE + 1)
    if (n[1:] > 0).all():
        beyond = (RELIABLE + 1) * n[RELIABLE + 1] / n[1]
        kept = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if beyond < 1 else np.zeros(RELIABLE)
        if ((kept > 0) & (kept < 1)).all():
            return np.append(0.0, r * (1 - kept))
    same = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    return np.append(0.0, np.full(RELIABLE, same))


def _score_batches(buckets: int, words: list[int], pairs: list[int]):
    """Scores that lack only the backoff weights, and each batch's share of these weights."""
    lost_word, lost_pair = discounts(words), discounts(pairs)
    n, n_words = words[0], sum(words[1:])
    # What the single words lose goes to the one place of unknown words.
    unknown = sum(lost * times for lost, times in zip(lost_word[1:], words[1:])) + lost_word[-1] * sum(words[RELIABLE + 1:])
    schema = _arrow(_PARTS)

    def score(stored: pa.Table, counts: pa.Table) -> pa.Table:
        batch, = _rows_of(iter(stored.combine_chunks().to_batches()), buckets)
        counts = counts.sort_by([("grams", "ascending"), ("bucket", "ascending")]).combine_chunks()
        answers = counts["n"].combine_chunks().flatten().to_numpy()
        fresh = counts["first"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        keys, _, word_place = batch.asked(1)
        _, _, pair_place = batch.asked(2)
        of_word, of_pair, fresh = answers[:len(keys)], answers[len(keys):], fresh[len(keys):]

        seen = of_word[word_place]
        with np.errstate(divide="ignore", invalid="ignore"):
            own = np.where(seen > 0, seen - lost_word[np.minimum(seen, RELIABLE)], unknown) / n if n else np.ones(len(seen))
        end_seen = seen[batch.first + batch.sizes - 1][:1]
        before_seen = np.append(0, seen[:-1])
        before_seen[batch.first] = end_seen  # as many texts start as end
        together = of_pair[pair_place]
        known_pair, known_before = together > 0, before_seen > 0
        share = np.where(known_pair, together - lost_pair[np.minimum(together, RELIABLE)], own)
        score = np.log10(share) - np.where(known_before, np.log10(np.maximum(before_seen, 1)), 0)
        base = np.log10((seen + 1) / (n + n_words + 1))

        # Each distinct pair adds to its first word's weight in the first batch that holds it.
        one = np.zeros(len(of_pair), np.int64)
        one[pair_place] = np.arange(len(pair_place))
        one = one[fresh & (of_pair > 0)]
        before = batch.before[one]
        left = np.bincount(before, weights=lost_pair[np.minimum(together[one], RELIABLE)], minlength=len(batch.words) + 1)
        covered = np.bincount(before, weights=own[one], minlength=len(batch.words) + 1)
        used = np.flatnonzero(left)
        times = np.zeros(len(batch.words) + 1, np.int64)
        times[batch.before] = before_seen
        codes = np.append(batch.words, START).view(np.int64)

        backed_off = np.flatnonzero(~known_pair & known_before)
        edges = np.searchsorted(backed_off, np.append(batch.first, len(seen))).astype(np.int32)
        lists = lambda values: pa.ListArray.from_arrays(pa.array(edges), pa.array(values))
        rows = len(batch.sizes)
        sums = lambda values: np.add.reduceat(values, batch.first)
        documents = [
            pa.array(np.full(rows, batch.number)), pa.array(np.arange(rows, dtype=np.int32)), batch.doc_id, pa.array(batch.sizes.astype(np.int64)),
            pa.array(sums((seen > 0).astype(np.int64))), pa.array(sums(base)), pa.array(sums(score)),
            lists(codes[batch.before[backed_off]]), lists(before_seen[backed_off]), pa.nulls(rows, pa.list_(pa.float64())), pa.nulls(rows, pa.list_(pa.float64()))]
        weights = [[batch.number], *([None] for _ in range(6)), [codes[used]], [times[used]], [left[used]], [covered[used]]]
        return pa.concat_tables([
            pa.Table.from_arrays(documents, schema=schema),
            pa.Table.from_arrays([pa.array(value, field.type) for value, field in zip(weights, schema)], schema=schema)])

    return score


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """One row per document with the log10 probability of its text.

    The model learns from the rows for which ``learn`` is true.  Tokens are runs
    of characters other than white space, with A-Z in lower case, and one end
    per text; a null text is an empty one.  Columns: doc_id (as in ``docs``;
    null or repeated ids keep a row each), n_tokens, n_known (tokens that occur
    in the training texts), train_tokens (all tokens there), score, and
    base_score, the same under single-word counts with one added to each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    batches = write_once(in_small_batches(texts).mapInArrow(_token_batches, _BATCHES), "token-batches", rows_together=1)
    n_tokens = batches.agg(F.coalesce(F.sum(F.size("tokens")), F.lit(0))).first()[0]
    buckets = 1 + n_tokens // BUCKET_TOKENS

    asked = batches.mapInArrow(_requests(buckets), _REQUESTS)
    # A batch's keys are spread over all buckets, so this many rows hold about as many counts as a batch has keys.
    counts = write_once(asked.groupBy("grams", "bucket").applyInArrow(_count_bucket, _COUNTS), "gram-counts", rows_together=buckets)
    sums = [F.coalesce(F.sum(F.get("histogram", F.lit(i))), F.lit(0)).alias(str(i)) for i in range(RELIABLE + 3)]
    histograms = {row["grams"]: list(row)[1:] for row in counts.groupBy("grams").agg(*sums).collect()}  # two rows
    nothing = [0] * (RELIABLE + 3)
    words, pairs = histograms.get(1, nothing), histograms.get(2, nothing)
    parts = write_once(batches.groupBy("batch").cogroup(counts.drop("histogram").groupBy("batch")).applyInArrow(
        _score_batches(buckets, words, pairs), _PARTS), "text-scores")

    # The weight of a frequent word is read by several tasks, each with a copy of it.
    copies = F.floor(F.col("seen") / HOT_WORD)
    weights = parts.where("at is null").select(F.explode(F.arrays_zip("words", "seen", "left", "covered")).alias("w")).select("w.*")
    weights = weights.groupBy(F.col("words").alias("word")).agg(F.max("seen").alias("seen"), F.log10(F.sum("left") / (1 - F.sum("covered"))).alias("weight"))
    weights = weights.select("word", "weight", F.explode(F.sequence(F.lit(0).cast("long"), copies)).alias("copy"))
    scored = parts.where("at is not null")
    backed_off = scored.select("batch", "at", F.explode(F.arrays_zip("words", "seen")).alias("w")).select("batch", "at", F.col("w.words").alias("word"), F.col("w.seen").alias("seen"))
    backed_off = backed_off.select("batch", "at", "word", F.pmod(F.xxhash64("batch", "at"), copies + 1).alias("copy"))
    backed_off = backed_off.join(weights, ["word", "copy"]).groupBy("batch", "at").agg(F.sum("weight").alias("weights"))
    return scored.drop("words", "seen").join(backed_off, ["batch", "at"], "left").select(
        "doc_id", "n_tokens", "n_known", F.lit(words[0]).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("weights", F.lit(0.0))).alias("score"))


def score_document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``; one in seven, by the checksum of its id, is held out of the training texts."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
