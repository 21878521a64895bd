"""What belongs together: words that mark a file, words that stand side by side,
products bought by the same people, queries answered by the same pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import field, split_fields, upper_tokens
from linetally.operators import aggregate as agg
from linetally.operators import extract
from linetally.operators.overlap import first_others, shared_groups
from linetally.plans.payments import payments_of
from linetally.plans.search import queries_of
from linetally.sources.lines import read_named_table

KEYWORDS_K = 10
# Decimals that decide whether two weights tie: equal products of logarithms differ by rounding alone.
WEIGHT_DECIMALS = 9
RECOMMENDATIONS_K = 10
# Log-likelihood ratio that chance exceeds once in a thousand pairs.
COLLOCATION_SCORE = 10.83


def keywords_of(lines: DataFrame, k: int = KEYWORDS_K) -> DataFrame:
    """(file_name, word, cnt, n_files, weight): the ``k`` words of each file with the greatest weight, ties kept.

    The weight is the word's count in the file times ln(files / files that have
    it); words of all files are left out.  ``rank() <= k`` is applied in every
    task before the shuffle.
    """
    counts = agg.count_by(extract.upper_words(lines, keep=("file_name",)), ["file_name", "word"])
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    total = counts.agg(F.count_distinct("file_name").alias("total"))
    weighed = counts.join(spread, "word").join(F.broadcast(total)).where(F.col("n_files") < F.col("total"))
    weighed = weighed.withColumn("weight", F.col("cnt") * F.log(F.col("total") / F.col("n_files")))
    order = Window.partitionBy("file_name").orderBy(F.desc(F.round("weight", WEIGHT_DECIMALS)))
    ranked = weighed.withColumn("place", F.rank().over(order)).where(F.col("place") <= k)
    return ranked.select("file_name", "word", "cnt", "n_files", "weight")


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most characteristic words of every prose file."""
    return keywords_of(read_named_table(spark, tables_dir, "prose_lines"))


def also_bought_of(lines: DataFrame, k: int = RECOMMENDATIONS_K) -> DataFrame:
    """(product_id, also_bought, buyers, position): the ``k`` products that most buyers of a product also bought.

    Order lines without a buyer or a product are left out; repeated purchases count once.
    """
    product = field(split_fields("line", ","), 3)
    baskets = payments_of(lines).select("user_id", product.alias("product")).where("user_id <> '' and product <> ''")
    best = first_others(shared_groups(baskets, "user_id", "product"), "shared", k)
    return best.select(F.col("item").alias("product_id"), F.col("other").alias("also_bought"), F.col("shared").alias("buyers"), "position")


def also_bought_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop recommendations: what the buyers of each product also bought."""
    return also_bought_of(read_named_table(spark, tables_dir, "payment_lines"))


def related_queries_of(lines: DataFrame, k: int = RECOMMENDATIONS_K) -> DataFrame:
    """(query, related_query, shared_urls, similarity, position): the ``k`` queries with the most similar clicked pages.

    Similarity is the share of pages clicked for both among those clicked for either.
    """
    url = field(split_fields("line", "\t"), 4)
    clicks = queries_of(lines).select("query", url.alias("url")).where("url <> ''").distinct()
    clicked = clicks.groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    pairs = shared_groups(clicks, "url", "query")
    for side in ("item", "other"):
        pairs = pairs.join(clicked.select(F.col("query").alias(side), F.col("n").alias(f"n_{side}")), side)
    best = first_others(pairs.withColumn("similarity", F.col("shared") / (F.col("n_item") + F.col("n_other") - F.col("shared"))), "similarity", k)
    return best.select(F.col("item").alias("query"), F.col("other").alias("related_query"), F.col("shared").alias("shared_urls"), "similarity", "position")


def related_queries_by_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries of like meaning: those that lead to the same pages."""
    return related_queries_of(read_named_table(spark, tables_dir, "search_log"))


def collocations_of(lines: DataFrame, min_score: float = COLLOCATION_SCORE) -> DataFrame:
    """(word, next_word, cnt, score) of neighbouring words that meet more often than chance.

    The score is Dunning's log-likelihood ratio over the four ways in which a
    pair can have the first word or not and the second one or not.  How many
    pairs begin and end with a word is counted on the lines, where each task
    sums up its words before the shuffle; the counted pairs, a far larger
    table, are only shuffled to be counted and to look up their two words.
    """
    words = lines.select(upper_tokens("line").alias("words"))
    pair = F.explode(F.arrays_zip(F.slice("words", F.lit(1), F.greatest(F.size("words") - 1, F.lit(0))).alias("word"), F.slice("words", 2, 2**31 - 1).alias("next_word")))
    pairs = agg.count_by(words.select(pair.alias("p")).select("p.word", "p.next_word"), ["word", "next_word"])
    places = words.select(F.size("words").alias("n"), "words").select("n", F.posexplode_outer("words").alias("at", "word"))
    begun, ended = F.count_if(F.col("at") < F.col("n") - 1), F.count_if(F.col("at") > 0)
    # All three uses below need the same rows and columns, so Spark counts the words once.
    totals = places.where("word is not null").groupBy("word").agg(begun.alias("r"), ended.alias("c")).where("r + c > 0")
    first, second = totals.select("word", "r"), totals.select(F.col("word").alias("next_word"), "c")
    total = totals.agg(F.sum("r").alias("total"))  # one row
    table = pairs.join(first, "word").join(second, "next_word").join(F.broadcast(total))
    exact = lambda name: F.col(name).cast("decimal(19, 0)")
    table = table.where(exact("cnt") * exact("total") > exact("r") * exact("c"))

    def cell(seen, row, column):
        return F.when(seen > 0, seen * F.log(seen / row * (F.col("total") / column))).otherwise(0.0)

    cnt, r, c, n = (F.col(name) for name in ("cnt", "r", "c", "total"))
    score = 2 * (cell(cnt, r, c) + cell(r - cnt, r, n - c) + cell(c - cnt, n - r, c) + cell(n - r - c + cnt, n - r, n - c))
    return table.select("word", "next_word", "cnt", score.alias("score")).where(F.col("score") >= min_score)


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words of the prose that belong together."""
    return collocations_of(read_named_table(spark, tables_dir, "prose_lines"))
