"""Sorting and distinct top-k selection.

Sorts are Spark's parallel range-partitioned sorts.  The distinct top-k
operators select the cut values first (a partially aggregated distinct
followed by a per-task top-k) and then keep the matching rows with a
semi-join, so ties at the cut are all kept and no step gathers rows on one
task.  The cut holds at most ``k`` values; it is broadcast only while ``k``
stays under :data:`BROADCAST_K_LIMIT`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest cut (number of distinct values) shipped to every task as a broadcast.
BROADCAST_K_LIMIT = 100_000


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending order by the keys (strings compare by UTF-8 bytes)."""
    return df.orderBy(*keys)


def secondary_sort(df: DataFrame, first: str, second: str) -> DataFrame:
    """Ascending by ``first``, then by ``second`` (duplicates kept)."""
    return df.orderBy(first, second)


def sort_by_measure(df: DataFrame, measure: str, descending: bool = False, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Total order by a numeric measure, then ascending by the tie-break columns."""
    first = F.desc(measure) if descending else F.asc(measure)
    return df.orderBy(first, *[F.asc(c) for c in tiebreak])


def cut_values(df: DataFrame, measure: str, k: int, largest: bool = True) -> DataFrame:
    """The ``k`` largest (or smallest) distinct non-NULL values of ``measure``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    values = df.select(measure).where(F.col(measure).isNotNull()).distinct()
    return values.orderBy(F.desc(measure) if largest else F.asc(measure)).limit(k)


def _keep_cut(df: DataFrame, measure: str, cut: DataFrame, k: int) -> DataFrame:
    small = F.broadcast(cut) if k <= BROADCAST_K_LIMIT else cut
    return df.join(small, measure, "left_semi").select(*df.columns)


def top_k_distinct(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Rows whose measure is among the ``k`` largest distinct values."""
    return _keep_cut(df, measure, cut_values(df, measure, k, largest=True), k)


def bottom_k_distinct(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Rows whose measure is among the ``k`` smallest distinct values."""
    return _keep_cut(df, measure, cut_values(df, measure, k, largest=False), k)


def top_rows(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """The first ``k`` rows in the given order (a per-task top-k, then a final merge)."""
    return df.orderBy(*order).limit(k)
