"""Revenue from the typed ledger, and ledger drill-down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tooltally.functions.parsing import file_year, parse_money
from tooltally.operators.ordered import ordered_rank
from tooltally.operators.stats import box_stats

# Ledger transaction types counted as each kind of fee revenue.
FEE_KINDS = {"Late Fee": "late", "Membership Fee": "membership"}
DECIMAL = "decimal(18,2)"


def _money_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast(DECIMAL)


def paid(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("payment_method").isNotNull())


def revenue_by_type(ledger: DataFrame) -> DataFrame:
    """Payments and discounts per fee category over paid lines."""
    return (paid(ledger).filter(F.col("item_type").isNotNull()).groupBy("item_type")
            .agg(F.count(F.lit(1)).alias("lines"), _money_sum("payment_amount").alias("payment"),
                 _money_sum("discount").alias("discount")))


def fee_kind(late: str = "exact"):
    """``late`` for Late Fee lines (or, with ``late='other'``, every line
    that is not a membership fee) and ``membership`` for Membership Fee."""
    if late == "other":
        return F.when(F.col("transaction_type") == "Membership Fee", "membership").otherwise("late")
    kind = None
    for transaction_type, name in FEE_KINDS.items():
        test = F.col("transaction_type") == transaction_type
        kind = F.when(test, name) if kind is None else kind.when(test, name)
    return kind


def fee_revenue_by_year(ledger: DataFrame, late: str = "exact") -> DataFrame:
    """Yearly late-fee and membership-fee revenue over paid lines; refunds
    are negative and reduce the sums."""
    lines = paid(ledger).withColumn("kind", fee_kind(late)).filter(F.col("kind").isNotNull())
    return (lines.groupBy(F.year("ts").alias("year"), "kind")
            .agg(F.count(F.lit(1)).alias("lines"), _money_sum("payment_amount").alias("payment"),
                 _money_sum("discount").alias("discount")))


def donation_distribution(ledger: DataFrame) -> DataFrame:
    """Box-plot figures per year of what members pay for membership."""
    fees = paid(ledger).filter((F.col("transaction_type") == "Membership Fee")
                               & (F.col("payment_amount") >= 0))
    return box_stats(fees.withColumn("year", F.year("ts")), ["year"], F.col("payment_amount"))


def member_ledger(raw_ledger: DataFrame, member: str, block_lines: int = 100_000) -> DataFrame:
    """One member's ledger lines in export order with their 1-based rank.

    The filter on the exact id is pushed into the scan; the rank is computed
    per file block with a carried-in count, so even a very busy account is
    ranked by many tasks.
    """
    mine = (raw_ledger.filter(F.col("member_id") == F.lit(member))
            .withColumn("payment_amount", parse_money(F.col("payment_amount")))
            .withColumn("_rank_file", file_year(F.col("source_file"))))
    ranked = ordered_rank(mine, order=[F.col("_rank_file"), F.col("line_no")],
                          blocks=[F.col("_rank_file"), F.floor(F.col("line_no") / block_lines)])
    return ranked.select(F.col("rank").cast("bigint"), "source_file", "line_no", "ts", "transaction_id",
                         "transaction_type", "membership_type", "payment_amount")
