"""Grouping operators.

Every operator is a Spark aggregation with a map-side partial step, so a key
holding a large share of the rows is pre-aggregated in each task before the
shuffle.  The list-building operators (the only ones whose output row grows
with a group) build their lists in two levels: first per sub-group, which
spreads one hot key over many tasks, then one concatenation of already sorted
fragments per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.sources.lines import INPUT_ORDER


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], alias: str = "cnt") -> DataFrame:
    """Rows per key, as a 64-bit count."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(alias))


def sum_by(df: DataFrame, keys: str | Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Exact 64-bit sum per key.  Its output can be fed back in (count tables merge)."""
    return df.groupBy(*_cols(keys)).agg(F.sum(F.col(value).cast("bigint")).alias(alias or value))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``cols``."""
    return df.select(*cols).distinct()


def last_by(df: DataFrame, key: str | Sequence[str], item: str, order_by: Sequence[str] = tuple(INPUT_ORDER)) -> DataFrame:
    """For each key, the item of its last row in ``order_by`` order."""
    return df.groupBy(*_cols(key)).agg(F.max_by(F.col(item), F.struct(*order_by)).alias(item))


def prefix_bucket(item: str | Column, chars: int = 2) -> Column:
    """A bucket (the first characters) whose order agrees with the UTF-8 byte order of the strings."""
    c = F.col(item) if isinstance(item, str) else item
    return F.substring(c, 1, chars)


def log_bucket(item: str | Column, per_octave: int = 64) -> Column:
    """A bucket whose order agrees with numeric order, ``per_octave`` buckets per power of two.

    Zero is bucket 0, positive values count up from 1 and negative values down
    from -1.  Every step (conversion to double, log2, scaling, floor) is
    monotone, so the buckets never contradict the values' order, and values of
    any range spread over many buckets.
    """
    c = (F.col(item) if isinstance(item, str) else item).cast("double")
    up = F.floor(F.log2(c) * per_octave).cast("bigint")
    down = F.floor(F.log2(-c) * per_octave).cast("bigint")
    return F.when(c > 0, up + 1).when(c < 0, -down - 1).otherwise(F.lit(0).cast("bigint"))


def collect_sorted(df: DataFrame, key: str | Sequence[str], item: str, bucket: Column, alias: str | None = None) -> DataFrame:
    """For each key, the array of its items in ascending order (repeats kept).

    ``bucket`` must be monotone in ``item`` (see :func:`prefix_bucket` and
    :func:`log_bucket`).  Sorting happens per (key, bucket) in parallel; the
    final step only orders the fragments of each key by bucket.
    """
    keys = _cols(key)
    parts = df.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.sort_array(F.collect_list(item)).alias("_part")
    )
    merged = parts.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_bucket", "_part"))).alias("_parts"))
    return merged.select(*keys, F.flatten(F.col("_parts._part")).alias(alias or item))


def concat_sorted(df: DataFrame, key: str | Sequence[str], item: str, sep: str = ",", alias: str | None = None) -> DataFrame:
    """For each key, its string items joined by ``sep`` in ascending byte order.

    Items are not escaped.  The join is built per (key, leading characters) and
    the sorted fragments are then concatenated, so one very common key does not
    sort all of its items in a single task.
    """
    keys = _cols(key)
    parts = df.groupBy(*keys, prefix_bucket(item).alias("_bucket")).agg(
        F.array_join(F.sort_array(F.collect_list(item)), sep).alias("_part")
    )
    merged = parts.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_bucket", "_part"))).alias("_parts"))
    return merged.select(*keys, F.array_join(F.col("_parts._part"), sep).alias(alias or item))


def concat_in_order(
    df: DataFrame,
    key: str | Sequence[str],
    item: str,
    order_by: Sequence[str] = tuple(INPUT_ORDER),
    sep: str = ",",
    alias: str | None = None,
) -> DataFrame:
    """For each key, its items joined by ``sep`` in ``order_by`` order, repeats kept.

    The first level groups by key and all but the last order column (for line
    tables: one group per delivered file) and orders by the last one; the
    second level orders those fragments.  A key paid by millions of lines is
    thus ordered file by file in parallel.
    """
    keys = _cols(key)
    order = list(order_by)
    outer, inner = order[:-1], order[-1]
    parts = df.groupBy(*keys, *outer).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct(F.col(inner).alias("_o"), F.col(item).alias("_i"))))["_i"], sep
        ).alias("_part")
    )
    if not outer:
        return parts.withColumnRenamed("_part", alias or item)
    merged = parts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in outer], F.col("_part")))).alias("_parts")
    )
    return merged.select(*keys, F.array_join(F.col("_parts._part"), sep).alias(alias or item))


def first_sorted(df: DataFrame, key: str | Sequence[str], item: str, m: int) -> DataFrame:
    """For each key, its ``m`` smallest items in ascending order (an array).

    A ``row_number() <= m`` filter is planned as a per-task group limit before
    the shuffle, so at most ``m`` rows per key and task cross the network.
    """
    keys = _cols(key)
    ranked = df.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(item))))
    kept = ranked.filter(F.col("_rn") <= m)
    return kept.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("_rn", item)))[item].alias(item)
    )
