"""Lines of many sites are removed, all others stay."""

from __future__ import annotations

import made_up
from linetally.llm.boilerplate import keep_own_lines, remove_boilerplate

FOOTER = "All rights reserved by the site owner"
NEAR = "A notice that stands on nine sites"


def corpus():
    texts = {i: f"Own line number {i} of this page\n{FOOTER}\nshort" for i in range(12)}
    for i in range(9):
        texts[i] += f"\n{NEAR}"
    texts |= {20: FOOTER, 21: None, 22: "", 23: f"  {FOOTER} \n\n{FOOTER}\nA last line that is its own"}
    return texts, {i: f"site{i}" for i in range(12)}


def test_lines_on_ten_sites_or_more_go(spark):
    texts, sites = corpus()
    found = made_up.table_of(remove_boilerplate(made_up.documents(spark, texts, sites)), "doc_id", "text", "n_lines", "n_removed")
    for i in range(12):
        lines = texts[i].split("\n")
        own = [line for line in lines if line != FOOTER or i == 0]  # the first place keeps the line
        assert found[i] == ("\n".join(own), len(lines), len(lines) - len(own))
    assert found[20] == ("", 1, 1)
    assert found[21] == (None, 0, 0)
    assert found[22] == ("", 0, 0)
    assert found[23] == ("\nA last line that is its own", 4, 2)


def test_one_site_with_most_rows_makes_no_boilerplate(spark):
    texts = {i: f"{FOOTER}\nOwn line {i}" for i in range(300)}
    found = remove_boilerplate(made_up.documents(spark, texts, {i: None if i % 2 else "hot" for i in texts}))
    assert found.where("n_removed > 0").count() == 0


def test_documents_of_boilerplate_alone_go(spark):
    texts, sites = corpus()
    docs = made_up.documents(spark, texts, sites)
    kept = keep_own_lines(docs)
    assert {row.doc_id for row in kept.select("doc_id").collect()} == set(texts) - {20}
    assert kept.columns == docs.columns


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, f"{FOOTER}\nx", f"s{i}") for i in range(12)], "doc_id long, text string, source string")
    assert [tuple(row) for row in remove_boilerplate(docs).select("text", "n_removed").distinct().collect()] == [(f"{FOOTER}\nx", 0)]
    assert remove_boilerplate(made_up.documents(spark, {})).count() == 0
