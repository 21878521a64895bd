"""Made-up corpus rows for tests: words are drawn at random and mean nothing."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

VOCABULARY = [a + b + c for a in ("ba", "ke", "lo", "ni", "su", "tra") for b in ("di", "mo", "ra", "vel") for c in ("n", "st", "ß", "tu", "x")]

#: Texts that are easily mishandled; several of them stand in one table twice.
ODD_TEXTS = [None, "", " ", "\n\n", "\t \r\x0b", "one", "One two", "x" * 5000, "É è 漢字 mot", "a\0b c", "... !!! ???", "tab\tand  spaces ", "　wide"]

#: Columns beside the ones an operator reads, named as its own working columns are.
EXTRA = "row string, key string, component long, signature string, found string, marks string, n_words string, n_removed string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def text(rng: random.Random, n_words: int, per_line: int = 12) -> str:
    return "\n".join(sentence(rng, min(per_line, n_words - at)).capitalize() + "." for at in range(0, n_words, per_line))


def with_changes(rng: random.Random, original: str, changes: int) -> str:
    words = original.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def documents(spark: SparkSession, texts: dict[int, str | None], sources: dict[int, str | None] | None = None, parts: int = 3) -> DataFrame:
    """A documents table with clashing extra columns, dealt over a few partitions."""
    extras = EXTRA.count(",") + 1
    rows = [(doc, value, (sources or {}).get(doc, f"src{doc % 4}"), *[None] * extras) for doc, value in texts.items()]
    return spark.createDataFrame(rows, f"doc_id long, text string, source string, {EXTRA}").repartition(parts)


def table_of(df: DataFrame, key: str, *columns: str) -> dict:
    """key: tuple of columns; every key must come once."""
    rows = df.select(key, *columns).collect()
    found = {row[0]: tuple(row[1:]) for row in rows}
    assert len(found) == len(rows)
    return found
