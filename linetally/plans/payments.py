"""Payments: extreme distinct amounts with their payers, totals and quantiles.

Input order is (arrived_at, file_name, line_no); payer lists follow it and
keep repeats.  Amounts are single payments unless a function says "total".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import path_segment
from linetally.operators import aggregate as agg
from linetally.operators import extract, rank, stats
from linetally.sources.lines import INPUT_ORDER, read_named_table

TABLE = "payment_lines"
TOP_PAYMENTS_K = 5
TOP_USERS_K = 5
QUANTILES = (0.5, 0.9, 0.99)


def payments_of(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    return extract.well_formed(extract.parse_payments(lines), on_error)


def payers_by_payment_of(payments: DataFrame) -> DataFrame:
    """(users, payment): payers of each amount joined in input order."""
    lists = agg.concat_in_order(payments, "payment", "user_id", order_by=INPUT_ORDER, alias="users")
    return lists.select("users", "payment")


def top_payments_of(lines: DataFrame, k: int = TOP_PAYMENTS_K, on_error: str = "drop") -> DataFrame:
    payments = payments_of(lines, on_error)
    return payers_by_payment_of(rank.top_k_distinct(payments, "payment", k)).orderBy(F.desc("payment"))


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named_table(spark, tables_dir, TABLE)


def top_payments(spark: SparkSession, tables_dir: str, k: int = TOP_PAYMENTS_K) -> DataFrame:
    """The ``k`` largest distinct amounts, each with its payers in input order."""
    return top_payments_of(_payments(spark, tables_dir), k)


def bottom_payments(spark: SparkSession, tables_dir: str, k: int = TOP_PAYMENTS_K) -> DataFrame:
    """The ``k`` smallest distinct amounts, each with its payers in input order."""
    payments = payments_of(_payments(spark, tables_dir))
    return payers_by_payment_of(rank.bottom_k_distinct(payments, "payment", k)).orderBy("payment")


def payers_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct amount with its payers in input order, largest first."""
    return payers_by_payment_of(payments_of(_payments(spark, tables_dir))).orderBy(F.desc("payment"))


def extract_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed order lines as payer and amount."""
    return payments_of(_payments(spark, tables_dir)).select("file_name", "line_no", "arrived_at", "user_id", "payment")


def payment_totals_of(lines: DataFrame) -> DataFrame:
    payments = payments_of(lines)
    return payments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum(F.col("payment").cast("bigint")).alias("total")
    )


def payment_total_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders and exact total paid per payer."""
    return payment_totals_of(_payments(spark, tables_dir)).orderBy("user_id")


def top_paying_users(spark: SparkSession, tables_dir: str, k: int = TOP_USERS_K) -> DataFrame:
    """Payers whose total is among the ``k`` largest distinct totals (ties kept)."""
    totals = payment_totals_of(_payments(spark, tables_dir)).select("user_id", "total")
    return rank.sort_by_measure(rank.top_k_distinct(totals, "total", k), "total", descending=True, tiebreak=["user_id"])


def exact_payment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of single payments."""
    return stats.exact_quantiles(payments_of(_payments(spark, tables_dir)), "payment", QUANTILES)


def approx_payment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of single payments, rank error at most N/10000."""
    return stats.approx_quantiles(payments_of(_payments(spark, tables_dir)), "payment", QUANTILES)


def retention_of(lines: DataFrame) -> DataFrame:
    """(first_day, days_later, buyers): of the buyers who first ordered on a day, those who order so many days later.

    The day is the one in the file name.  A buyer comes down to one row per day before any buyer is looked at as a whole.
    """
    day = F.try_to_date(path_segment("file_name", 1), "yyyy-MM-dd")
    days = payments_of(lines).select("user_id", day.alias("day")).where("user_id <> '' and day is not null")
    buyers = days.groupBy("user_id").agg(F.collect_set("day").alias("days"))
    seen = buyers.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    return seen.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("buyers"))


def buyer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many buyers of each first order day order again on later days."""
    return retention_of(_payments(spark, tables_dir))
