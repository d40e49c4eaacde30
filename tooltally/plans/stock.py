"""Inventory, taxonomy, stock and repair reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tooltally.operators import inventory as inv_ops
from tooltally.operators import planning, suggest
from tooltally.plans import common


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return inv_ops.item_type_labels(common.inventory(spark, base), common.type_labels(spark, base))


def item_type_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each item's reporting label (per-item override, type label, or type)."""
    return _labelled(spark, base)


def type_descendants(spark: SparkSession, base: str) -> DataFrame:
    """Each type with itself and its direct children."""
    return inv_ops.type_descendants(common.item_types(spark, base))


def type_closure(spark: SparkSession, base: str) -> DataFrame:
    """Each type with itself and all descendants, with their depth."""
    return inv_ops.type_closure(common.item_types(spark, base))


def types_in_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Taxonomy types that at least one item carries directly."""
    return inv_ops.types_in_inventory(common.item_types(spark, base), common.inventory(spark, base))


def enrich_loans(spark: SparkSession, base: str) -> DataFrame:
    """Loans with item attributes and estimated replacement cost."""
    return inv_ops.enrich_loans(common.loans(spark, base), common.inventory(spark, base),
                                common.item_costs(spark, base))


def item_type_stock(spark: SparkSession, base: str) -> DataFrame:
    """Types, items, disabled and active items per type and its children."""
    return inv_ops.item_type_stock(common.inventory(spark, base), type_descendants(spark, base))


def item_type_stock_full_depth(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`item_type_stock` over each type's whole subtree."""
    closure = type_closure(spark, base).select("item_type", "descendant")
    return inv_ops.item_type_stock(common.inventory(spark, base), closure)


def peak_concurrency(spark: SparkSession, base: str) -> DataFrame:
    """Most items of a type (with its children) out at once, and when."""
    return inv_ops.peak_concurrency(common.loans(spark, base), common.inventory(spark, base),
                                    type_descendants(spark, base))


def item_type_utilization(spark: SparkSession, base: str) -> DataFrame:
    """Peak items out as a percentage of active stock per type."""
    inventory, descendants = common.inventory(spark, base), type_descendants(spark, base)
    stock = inv_ops.item_type_stock(inventory, descendants)
    peaks = inv_ops.peak_concurrency(common.loans(spark, base), inventory, descendants)
    return inv_ops.item_type_utilization(stock, peaks)


def item_type_loan_counts(spark: SparkSession, base: str) -> DataFrame:
    """Items and loans per exact inventory type."""
    return inv_ops.item_type_loan_counts(common.inventory(spark, base), common.loans(spark, base))


def seasonal_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Loans per label type and season, zero-filled, with totals."""
    return inv_ops.seasonal_popularity(common.loans(spark, base), _labelled(spark, base))


def available_items_by_type(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Lendable items per label type not tied up in long-overdue loans."""
    return inv_ops.available_items_by_type(common.inventory(spark, base), _labelled(spark, base),
                                           common.loans(spark, base), as_of)


def maintenance_priority(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Items waiting for repair, most needed first."""
    return inv_ops.maintenance_priority(common.inventory(spark, base), _labelled(spark, base),
                                        common.loans(spark, base), as_of)


def item_scorecard(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Loans, days out, fees and replacement cost of every item."""
    return planning.item_scorecard(common.inventory(spark, base), common.loans(spark, base),
                                   common.typed_ledger(spark, base), common.item_costs(spark, base), as_of)


def types_borrowed_together(spark: SparkSession, base: str) -> DataFrame:
    """Item types that members take home in one checkout."""
    return planning.types_borrowed_together(common.loans(spark, base), common.inventory(spark, base))


def type_demand_forecast(spark: SparkSession, base: str, cutoff: str = "2024-01-01 00:00") -> DataFrame:
    """Expected loans per item type and month in the year from ``cutoff``."""
    return planning.type_demand_forecast(common.loans(spark, base), common.inventory(spark, base), cutoff)


def suggest_item_types(spark: SparkSession, base: str) -> DataFrame:
    """A taxonomy type for every item, learned from the other items' texts."""
    return suggest.suggest_item_types(common.inventory(spark, base), common.item_types(spark, base))
