"""Shared inputs of the ready-made reports.

Every report takes the Spark session and the folder of landed tables and
re-derives what it needs (loans, checkouts, cleaned inventory) as lazy plans,
so Spark can prune columns and push filters into the scans of each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tooltally.operators import cleaning, loans as loan_ops
from tooltally.sources import sinks, tables

AS_OF = "2025-01-01 00:00"
#: Session setting: a warehouse folder whose loans and checkouts every report reads, so that they are chained only once.
STORED_LOANS = "tooltally.loans.warehouse"


def loans(spark: SparkSession, base: str) -> DataFrame:
    """Loans chained from the landed segments, or the stored ones of the
    warehouse that the session setting ``STORED_LOANS`` names."""
    root = spark.conf.get(STORED_LOANS, None)
    if root:
        return sinks.read_current(spark, root, "loans").select(*loan_ops.LOAN_COLUMNS)
    return loan_ops.consolidate_loans(tables.loan_segments(spark, base))


def checkouts(spark: SparkSession, base: str) -> DataFrame:
    root = spark.conf.get(STORED_LOANS, None)
    if root:
        return sinks.read_current(spark, root, "checkouts")
    return loan_ops.build_checkouts(loans(spark, base))


def members(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_members(tables.read_table(spark, base, "members"))


def admins(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_members(tables.read_table(spark, base, "admins"))


def inventory(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_inventory(tables.read_table(spark, base, "inventory"))


def ledger(spark: SparkSession, base: str) -> DataFrame:
    """Typed ledger with the fee category carried down."""
    return cleaning.clean_ledger(tables.ledger(spark, base))


def typed_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Typed ledger without the fee-category carry (cheaper; for reports
    that do not group by fee category)."""
    return cleaning.type_ledger(tables.ledger(spark, base))


def item_types(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_item_types(tables.read_table(spark, base, "item_types"))


def item_costs(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "item_costs")


def type_labels(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "type_labels")
