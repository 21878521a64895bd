"""From raw documents to training windows, stage by stage.

Toxic documents go first, then the lines that many sites repeat, near copies
and documents that hold benchmark passages; what is left is tokenized and
packed.  Every stage reads what the one before it has written.

    from corpus_pipeline import run
    windows = run(spark, "/data/tables")   # reads documents, labels and benchmark there
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.llm.boilerplate import keep_own_lines
from linetally.llm.decontamination import drop_contaminated
from linetally.llm.encoding import tokenizer_file
from linetally.llm.near_duplicates import keep_one_of_each
from linetally.llm.packing import pack_documents
from linetally.llm.tables import read_corpus_table
from linetally.llm.toxicity import drop_toxic
from linetally.session import fresh_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model fitted on the labelled ones among them."""
    return drop_toxic(docs, read_corpus_table(spark, tables_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more sources repeat."""
    return keep_own_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 percent of its five-word shingles."""
    return keep_one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without ten words in a row of any benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, tables_dir, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of tokenized documents in windows of 4,096 ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again."""
    folder = fresh_work_dir(spark, "corpus")
    docs = read_corpus_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
