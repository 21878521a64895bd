"""Distribution statistics: running totals, quantiles, heavy hitters, power laws.

All of them are exact or carry a stated error bound, and none funnels the
data through one task: running totals are computed per value bucket (a
bounded number of buckets, whose totals are small enough to broadcast) and
finished inside each bucket in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranks generated per task when expanding rank ranges (power-law fit).
RANK_CHUNK = 4096


def running_total(df: DataFrame, order_col: str, value_col: str, bucket: Column, descending: bool = False) -> DataFrame:
    """Add ``before`` (sum of ``value_col`` over earlier rows) and ``total`` (grand sum).

    ``order_col`` must be unique per row and ``bucket`` a monotone function of
    it with a bounded number of values: bucket totals are summed in one small
    window and broadcast, and rows are ordered only within their bucket.
    """
    with_bucket = df.withColumn("_b", bucket)
    order_b = F.desc("_b") if descending else F.asc("_b")
    totals = with_bucket.groupBy("_b").agg(F.sum(value_col).alias("_bt"))
    totals = totals.select(
        "_b",
        F.coalesce(F.sum("_bt").over(Window.orderBy(order_b).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_bb"),
        F.sum("_bt").over(Window.partitionBy()).alias("total"),
    )
    joined = with_bucket.join(F.broadcast(totals), "_b")
    order_v = F.desc(order_col) if descending else F.asc(order_col)
    inside = Window.partitionBy("_b").orderBy(order_v).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_bb") + F.coalesce(F.sum(value_col).over(inside), F.lit(0))
    return joined.withColumn("before", before).drop("_b", "_bb")


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float]) -> DataFrame:
    """For each q, the smallest value v such that at least q*N rows have value <= v.

    ``col`` must be an integer column of at most 32 bits.  NULLs are ignored.
    The comparison with q*N uses exact rational arithmetic.  Values are counted
    first (one row per distinct value), then a running total over at most
    65,536 value buckets finds each quantile.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.shiftright(F.col(col).cast("bigint"), 16)
    ranked = running_total(counts, col, "_n", bucket)
    through = F.col("before") + F.col("_n")
    picks = []
    for q in qs:
        frac = Fraction(str(q))
        reached = through * F.lit(frac.denominator) >= F.col("total") * F.lit(frac.numerator)
        picks.append(F.struct(F.lit(float(q)).alias("q"), F.min(F.when(reached, F.col(col))).alias(col)))
    return ranked.agg(F.array(*picks).alias("_qs")).select(F.inline("_qs"))


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style quantiles: rank error at most N/accuracy, values from the data."""
    agg = df.where(F.col(col).isNotNull()).agg(F.percentile_approx(col, list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias(col))
    return agg.select(F.inline(pairs))


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.005, alias: str = "n_est") -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of a column (relative standard error ``rsd``)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(alias))


def power_law_fit(counts: DataFrame, key: str = "word", cnt: str = "cnt") -> DataFrame:
    """Least-squares fit of ln(cnt) = a - s*ln(rank) over a per-key count table.

    Ranks are 1, 2, ... by count descending, ties by key; tied keys share one
    ln(cnt), so only the rank range of each distinct count matters.  Ranges
    come from a running total over the count-of-counts table and are expanded
    back to one row per key in chunks spread over all tasks, then fed to
    Spark's regression aggregates.  Returns s, a, r2 and n_words.
    """
    per_count = counts.groupBy(cnt).agg(F.count(F.lit(1)).alias("_n"))
    log_bucket = F.floor(F.log2(F.col(cnt).cast("double")) * 64).cast("bigint")
    ranges = running_total(per_count, cnt, "_n", log_bucket, descending=True)
    n_chunks = F.ceil(F.col("_n") / F.lit(RANK_CHUNK)).cast("bigint")
    chunks = ranges.select(cnt, "_n", "before", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias("_c"))
    chunks = chunks.select(
        cnt,
        (F.col("before") + F.col("_c") * RANK_CHUNK + 1).alias("_lo"),
        F.least(F.col("before") + F.col("_n"), F.col("before") + (F.col("_c") + 1) * RANK_CHUNK).alias("_hi"),
    ).repartition("_lo")
    ranks = chunks.select(cnt, F.explode(F.sequence("_lo", "_hi")).alias("_r"))
    x = F.log(F.col("_r").cast("double"))
    y = F.log(F.col(cnt).cast("double"))
    return ranks.agg(
        (-F.regr_slope(y, x)).alias("s"),
        F.regr_intercept(y, x).alias("a"),
        F.regr_r2(y, x).alias("r2"),
        F.count(F.lit(1)).alias("n_words"),
    )


def frequent_items(df: DataFrame, key: str, phi: float, eps: float, alias: str = "cnt_est") -> DataFrame:
    """Heavy hitters with bounded memory: Misra-Gries summaries merged across tasks.

    Every task keeps at most k = ceil(1/eps) counters: each Arrow batch's exact
    item counts are added, and whenever more than k counters exist the
    (k+1)-th largest count is subtracted from all of them and non-positive ones
    are dropped.  The per-task summaries (at most k rows each, plus the task's
    row count) are summed per item, checkpointed, and reduced once more the
    same way.  Every estimate undercounts by at most N/(k+1) < eps*N, so
    reporting the items whose estimate reaches (phi - eps)*N returns every
    item with a true share of at least phi and none below phi - eps.  ``key``
    must be a string column.
    """
    import pandas as pd

    k = int(math.ceil(1 / eps))

    def reduce(counts: "pd.Series") -> "pd.Series":
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        kept = counts[counts > cut]
        return kept - cut

    def summarize(batches):
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = reduce(counts.add(batch[key].value_counts(), fill_value=0).astype("int64"))
        yield pd.DataFrame({"_item": counts.index.astype(object), "_n": counts.values, "_rows": 0})
        yield pd.DataFrame({"_item": [None], "_n": [0], "_rows": [rows]})

    from linetally.session import checkpoint_root

    summaries = df.select(key).mapInPandas(summarize, "_item string, _n bigint, _rows bigint")
    summaries = summaries.groupBy("_item").agg(F.sum("_n").alias("_n"), F.sum("_rows").alias("_rows"))
    # The merged summaries feed the total, the cut and the result: materialize
    # them once in the shared checkpoint folder instead of scanning three times.
    checkpoint_root(df.sparkSession)
    summaries = summaries.checkpoint(eager=True)
    total = summaries.select(F.sum("_rows")).scalar()
    items = summaries.where(F.col("_item").isNotNull())
    cut = items.select("_n").orderBy(F.desc("_n")).limit(k + 1).agg(
        F.when(F.count(F.lit(1)) > k, F.min("_n")).otherwise(F.lit(0)).alias("_cut")
    ).scalar()
    est = F.col("_n") - cut
    threshold = Fraction(str(phi)) - Fraction(str(eps))
    kept = items.where((est > 0) & (est * F.lit(threshold.denominator) >= total * F.lit(threshold.numerator)))
    return kept.select(F.col("_item").alias(key), est.alias(alias))
