"""The corpus pipeline from documents to windows, on made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline
import made_up
from linetally.llm.decontamination import drop_contaminated
from linetally.llm.near_duplicates import keep_one_of_each
from linetally.llm.toxicity import drop_toxic

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, texts, labels, items):
    rows = [(doc, text, "en", f"site{doc % 30}", None if text is None else len(text)) for doc, text in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_kind_of_document_goes_where_it_should(spark, scratch):
    rng = random.Random(21)
    footer = "This line stands at the foot of every page"
    texts = {i: made_up.text(rng, 70) + (". grubnok smorfat" if i % 5 == 0 else "") for i in range(600)}
    labels = [(i, 1, int(i % 5 == 0)) for i in range(500)]
    item = made_up.text(rng, 25)
    texts[1000] = made_up.text(rng, 70) + " " + item
    texts[1001] = texts[7]
    for i in range(1100, 1130):
        texts[i] = f"{made_up.text(rng, 40)}\n{footer}"
    texts |= {1200: None, 1201: ""}
    write_tables(spark, scratch, texts, labels, [(1, item)])

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/after-{number}")
        after = spark.read.parquet(f"{scratch}/after-{number}")
        assert after.dtypes == docs.dtypes
        docs = after
    kept = {row.doc_id: row.text for row in docs.collect()}
    gone = set(texts) - set(kept)
    assert {i for i in gone if i < 600} >= {i for i in range(500) if i % 5 == 0}
    assert len([i for i in gone if i < 600 and i % 5]) <= 5
    assert {1000, 1001} <= gone and {1200, 1201} <= set(kept)
    assert [i for i in range(1100, 1130) if footer in kept[i]] == [1100]

    windows = corpus_pipeline.run(spark, scratch)
    assert {row.doc_id for row in windows.select("doc_id").distinct().collect()} == set(kept)


def test_missing_and_repeated_ids(spark):
    rng = random.Random(4)
    clean, other, item = made_up.text(rng, 60), made_up.text(rng, 60), made_up.text(rng, 20)
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda df: sorted(((row.doc_id, row.text) for row in df.collect()), key=str)

    leak = f"{other} {item}"
    assert left(drop_contaminated(table([(None, leak), (1, leak), (1, clean), (None, clean)]), table([(1, item)]).withColumnRenamed("doc_id", "item_id"))) == left(
        table([(1, clean), (None, clean)]))
    assert left(keep_one_of_each(table([(1, clean), (1, clean), (1, other), (None, other), (None, item), (2, clean)]))) == left(
        table([(1, clean), (1, other), (None, item)]))

    texts = [(i, made_up.text(rng, 70) + (". grubnok smorfat" if i % 5 == 0 else "")) for i in range(500)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], "doc_id long, toxic int")
    toxic = f"{other}. grubnok smorfat"
    kept = left(drop_toxic(table([*texts, (None, toxic), (900, toxic), (900, clean)]), labels))
    assert (900, clean) in kept and toxic not in [text for _, text in kept]


def test_empty_tables(spark, scratch):
    write_tables(spark, scratch, {}, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
