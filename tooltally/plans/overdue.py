"""Overdue-loan, loss and call-list reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tooltally.operators import outlook
from tooltally.operators import overdue as od
from tooltally.plans import common
from tooltally.sources import tables


def classify_unreturned(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Per item: very overdue, lost by a member, never returned, stolen."""
    return od.classify_unreturned(common.inventory(spark, base), common.loans(spark, base), as_of)


def loss_breakdown(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Items per observed combination of the loss flags."""
    return od.loss_breakdown(classify_unreturned(spark, base, as_of))


def loss_rates(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Unreturned share of all items and of items ever loaned."""
    loans = common.loans(spark, base)
    return od.loss_rates(od.classify_unreturned(common.inventory(spark, base), loans, as_of), loans)


def suspicious_loss_notes(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Item texts about returns, losses or theft, for manual review."""
    flagged = od.with_loss_flags(common.inventory(spark, base), common.loans(spark, base), as_of)
    return od.suspicious_loss_notes(flagged)


def _per_member(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    return od.overdue_by_member(common.loans(spark, base), common.inventory(spark, base),
                                common.item_costs(spark, base), as_of)


def overdue_contact_list(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Members holding overdue recoverable items, with their contact details."""
    return od.overdue_contact_list(_per_member(spark, base, as_of), tables.read_table(spark, base, "contacts"))


def shuffled_worklist(spark: SparkSession, base: str, as_of: str = common.AS_OF,
                      seed: str = "2025") -> DataFrame:
    """The contact list in a repeatable pseudo-random order."""
    return od.shuffled_worklist(_per_member(spark, base, as_of), tables.read_table(spark, base, "contacts"), seed)


def recent_overdue_rates(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Share of loans from 13 to 52 weeks ago still out, and of their borrowers."""
    return od.recent_overdue_rates(od.recent_cohort(common.loans(spark, base), as_of))


def top_overdue_members(spark: SparkSession, base: str, as_of: str = common.AS_OF, k: int = 10) -> DataFrame:
    """Members with the most open loans from 13 to 52 weeks ago."""
    return od.top_overdue_members(od.recent_cohort(common.loans(spark, base), as_of), k)


def overdue_per_member_box_stats(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Box-plot figures of open recent loans per overdue member."""
    return od.overdue_per_member_box_stats(od.recent_cohort(common.loans(spark, base), as_of))


def trailing_overdue_rate(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Monthly trailing-year share of loans and borrowers still out."""
    return od.trailing_overdue_rate(common.loans(spark, base), as_of)


def loss_outlook(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Open loans with their chance of never coming back and the expected loss."""
    return outlook.loss_outlook(common.loans(spark, base), common.item_costs(spark, base), as_of)
