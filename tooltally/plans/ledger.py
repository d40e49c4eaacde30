"""Ledger reports: renewal history, retention, revenue and drill-down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tooltally.operators import cleaning, outlook
from tooltally.operators import renewals as ren
from tooltally.operators import revenue as rev
from tooltally.plans import common
from tooltally.sources import tables


def renewal_log(spark: SparkSession, base: str) -> DataFrame:
    """Accepted membership lines with their rebuilt expiry."""
    return ren.renewal_log(common.typed_ledger(spark, base))


def renewal_log_carry(spark: SparkSession, base: str) -> DataFrame:
    """Renewal log where skipped lines do not forfeit remaining time."""
    return ren.renewal_log_carry(common.typed_ledger(spark, base))


def trailing_renewal_rate(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Monthly share of an expiring cohort that renewed within the grace period."""
    return ren.trailing_renewal_rate(ren.renewal_log(common.typed_ledger(spark, base)), as_of)


def revenue_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Payments and discounts per fee category over paid lines."""
    return rev.revenue_by_type(common.ledger(spark, base))


def fee_revenue_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Yearly late-fee and membership-fee revenue."""
    return rev.fee_revenue_by_year(common.typed_ledger(spark, base))


def fee_revenue_by_year_other_late(spark: SparkSession, base: str) -> DataFrame:
    """Yearly fee revenue where every paid line that is not a membership fee
    counts as late-fee revenue, the broader reading used by older reports."""
    return rev.fee_revenue_by_year(common.typed_ledger(spark, base), late="other")


def donation_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot figures of membership payments per year."""
    return rev.donation_distribution(common.typed_ledger(spark, base))


def member_lookup(spark: SparkSession, base: str, member: str = "1") -> DataFrame:
    """One member's ledger lines in export order, ranked."""
    return rev.member_ledger(tables.ledger(spark, base), member)


def ledger_parse_errors(spark: SparkSession, base: str) -> DataFrame:
    """Ledger money values that do not parse, one row per bad value."""
    return cleaning.ledger_parse_errors(tables.ledger(spark, base))


def membership_movement(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Active memberships per month, with members who joined, came back or lapsed."""
    return ren.membership_movement(ren.renewal_log(common.typed_ledger(spark, base)), as_of)


def renewal_forecast(spark: SparkSession, base: str, cutoff: str = "2023-01-01 00:00") -> DataFrame:
    """Current members with the chance that they renew, to remind those likely to lapse."""
    return outlook.renewal_forecast(ren.renewal_log(common.typed_ledger(spark, base)), cutoff)


def usage_by_membership(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Loans, borrowers and days of membership per year and membership type."""
    return outlook.usage_by_membership(ren.renewal_log(common.typed_ledger(spark, base)), common.loans(spark, base), as_of)
