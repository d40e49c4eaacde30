"""Inventory, taxonomy and stock reports.

The taxonomy and the label map are small reference tables that do not grow
with lending activity and adaptive execution broadcasts them while they are small. Inventory and
loans are joined by item id with the strategy left to the planner, so adaptive
execution broadcasts inventory only when it is small at runtime.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tooltally.functions import timefns as tf
from tooltally.functions.parsing import STATUS_FLAGS
from tooltally.functions.stats import pct
from tooltally.operators.loans import spread

SEASONS = ["winter", "spring", "summer", "fall"]


def is_active():
    """Counted as stock: not Disabled, In Maintenance or Wish List."""
    return ~(F.col("disabled") | F.col("in_maintenance") | F.col("wish_list"))


def is_lendable():
    """Can go out: not Disabled, Shop Use Only, Lost By Member, Lost In
    Shop, Not Fixable or In Maintenance."""
    return ~(F.col("disabled") | F.col("shop_use_only") | F.col("lost_by_member")
             | F.col("lost_in_shop") | F.col("not_fixable") | F.col("in_maintenance"))


def is_repairable():
    """Waiting for repair: In Maintenance, and not Disabled, Not Fixable or
    Lost In Shop."""
    return F.col("in_maintenance") & ~(F.col("disabled") | F.col("not_fixable") | F.col("lost_in_shop"))


def is_recoverable():
    """Worth chasing: not Disabled, Lost In Shop, Lost By Member or Not
    Fixable; an item missing from inventory counts as recoverable."""
    bad = F.col("disabled") | F.col("lost_in_shop") | F.col("lost_by_member") | F.col("not_fixable")
    return ~F.coalesce(bad, F.lit(False))


def type_names(item_types: DataFrame) -> DataFrame:
    """Distinct taxonomy types (the root is not among them)."""
    return item_types.select("item_type").distinct()


def type_descendants(item_types: DataFrame) -> DataFrame:
    """Each type paired with itself and its direct children."""
    types = type_names(item_types)
    children = (item_types.select(F.col("parent_type").alias("item_type"), F.col("item_type").alias("descendant"))
                .join(types, "item_type", "left_semi"))
    return (types.select("item_type", F.col("item_type").alias("descendant"))
            .unionByName(children).distinct())


#: Each round doubles the levels that the closure covers, so a taxonomy may have 4,096 levels.
CLOSURE_ROUNDS = 12


def type_closure(item_types: DataFrame) -> DataFrame:
    """Each type paired with itself and every descendant at any depth, with
    the shortest number of child steps.

    A round lets every pair that is as long as the reach so far go on with all
    pairs that begin where it ends. Pairs are distinct after each round, so
    shared parents and cycles cost no more than a tree. A taxonomy with more
    levels than the rounds cover fails instead of losing pairs.
    """
    step = F.when(F.col("item_type").eqNullSafe(F.col("descendant")), 0).otherwise(1)
    pairs = type_descendants(item_types).withColumn("depth", step)
    for reach in (1 << i for i in range(CLOSURE_ROUNDS)):
        begins = F.struct(F.col("item_type").alias("at"), F.struct("descendant", "depth").alias("below"),
                          F.lit(None).cast("string").alias("above"))
        ends = F.struct(F.col("descendant").alias("at"), F.lit(None).cast("struct<descendant:string,depth:int>").alias("below"),
                        F.col("item_type").alias("above"))
        longest = (F.col("depth") == reach) & F.col("descendant").isNotNull()
        # A row per type holds its own pairs and the types whose longest pairs end at it.
        met = (pairs.select(F.inline(F.when(longest, F.array(begins, ends)).otherwise(F.array(begins))))
               .groupBy("at").agg(F.collect_list("below").alias("below"), F.collect_list("above").alias("above")))
        starts = F.array_append(F.transform("above", lambda t: F.struct(t.alias("item_type"), F.lit(reach).alias("ahead"))),
                                F.struct(F.col("at").alias("item_type"), F.lit(0).alias("ahead")))
        pairs = (met.select("below", F.inline(starts)).select("item_type", "ahead", F.inline("below"))
                 .groupBy("item_type", "descendant").agg(F.min(F.col("ahead") + F.col("depth")).alias("depth")))
    too_deep = F.raise_error(F.lit("the taxonomy has too many levels")).cast("int")
    return pairs.withColumn("depth", F.when(F.col("depth") < 1 << CLOSURE_ROUNDS, F.col("depth")).otherwise(too_deep))


def types_in_inventory(item_types: DataFrame, inventory: DataFrame) -> DataFrame:
    """Taxonomy types that some item carries directly."""
    return type_names(item_types).join(inventory.select("item_type"), "item_type", "left_semi")


def item_type_labels(inventory: DataFrame, type_labels: DataFrame) -> DataFrame:
    """Each item's reporting label: a per-item override, else the label of
    its exact type, else its own type; the smallest label wins ties."""
    labels = type_labels
    by_item = (labels.filter(F.col("item_id").isNotNull())
               .groupBy("item_id").agg(F.min("label").alias("_item_label")))
    by_type = (labels.filter(F.col("item_id").isNull() & F.col("item_type").isNotNull())
               .groupBy("item_type").agg(F.min("label").alias("_type_label")))
    return (inventory.select("item_id", "item_type")
            .join(by_item, "item_id", "left").join(by_type, "item_type", "left")
            .select("item_id", "item_type",
                    F.coalesce("_item_label", "_type_label", "item_type").alias("label_type")))


def item_costs_max(costs: DataFrame) -> DataFrame:
    """Largest non-null estimated cost per item."""
    return costs.groupBy("item_id").agg(F.max("estimated_cost").alias("estimated_cost"))


def enrich_loans(loans: DataFrame, inventory: DataFrame, costs: DataFrame) -> DataFrame:
    """Loans with the item's name, type, status flags and estimated cost;
    loans of unknown items are kept with nulls."""
    items = inventory.select("item_id", "name", "item_type", *STATUS_FLAGS)
    return (loans.join(items, "item_id", "left").join(item_costs_max(costs), "item_id", "left")
            .select("member_id", "item_id", "checked_out", "checked_in", "due_date", "renewals",
                    "name", "item_type", *STATUS_FLAGS, "estimated_cost"))


def item_type_stock(inventory: DataFrame, descendants: DataFrame) -> DataFrame:
    """Per type and its descendants: types, items, disabled and active items.

    Inventory is first counted per exact type (map-side), so only one row per
    type meets the small descendant table.
    """
    per_type = inventory.groupBy("item_type").agg(
        F.count(F.lit(1)).alias("_items"), F.count_if("disabled").alias("_disabled"),
        F.count_if(is_active()).alias("_active"))
    d = descendants.select("item_type", "descendant")
    sized = d.groupBy("item_type").agg(F.count(F.lit(1)).alias("types"))
    rolled = (d.join(per_type.withColumnRenamed("item_type", "descendant"), "descendant")
              .groupBy("item_type").agg(F.sum("_items").alias("items"), F.sum("_disabled").alias("disabled"),
                                        F.sum("_active").alias("active")))
    return sized.join(rolled, "item_type", "left").select(
        "item_type", F.col("types").cast("bigint"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["items", "disabled", "active"]])


def highest_balance(order: str, net: str, peak: str, peak_at: str) -> Column:
    """Add up a group's changes in ``order``: their ``net``, the highest balance on the way and when it was first reached.

    Each change has its own net, highest balance and instant, so results for
    spans of time add up in the same way as single changes."""
    changes = F.array_sort(F.collect_list(F.struct(F.col(order).alias("order"), F.col(net).alias("net"), F.col(peak).alias("peak"),
                                                   F.col(peak_at).alias("peak_at"))))
    none = F.struct(F.lit(0).cast("bigint").alias("net"), F.lit(None).cast("bigint").alias("peak"), F.lit(None).cast("timestamp_ntz").alias("peak_at"))

    def add(so_far: Column, x: Column) -> Column:
        higher = so_far["peak"].isNull() | (so_far["net"] + x["peak"] > so_far["peak"])
        return F.struct((so_far["net"] + x["net"]).alias("net"), F.when(higher, so_far["net"] + x["peak"]).otherwise(so_far["peak"]).alias("peak"),
                        F.when(higher, x["peak_at"]).otherwise(so_far["peak_at"]).alias("peak_at"))

    return F.aggregate(changes, none, add)


def peak_concurrency(loans: DataFrame, inventory: DataFrame, descendants: DataFrame,
                     cap_weeks: int = 25) -> DataFrame:
    """Per type and its descendants, the most items out at once and the
    earliest instant that peak was reached.

    A loan adds 1 at check-out and, when returned, subtracts 1 at the earlier
    of check-in and check-out + ``cap_weeks`` weeks; an open loan never
    subtracts. Changes at one instant are netted first. Each day of a type then
    shrinks to its net change and its highest balance, and the days of a type
    are added up.
    """
    d = descendants.select("item_type", "descendant")
    typed = (loans.select("item_id", "checked_out", "checked_in")
             .join(inventory.select("item_id", F.col("item_type").alias("descendant")), "item_id"))
    back = F.least(F.col("checked_in"), F.col("checked_out") + tf.weeks(cap_weeks))
    events = typed.select("descendant", F.explode(F.array(
        F.struct(F.col("checked_out").alias("at"), F.lit(1).alias("delta")),
        F.when(F.col("checked_in").isNotNull(), F.struct(back.alias("at"), F.lit(-1).alias("delta"))),
    )).alias("e")).filter(F.col("e").isNotNull()).select("descendant", "e.at", "e.delta")
    # Netted per exact type and instant, a type has at most one row a minute,
    # however many loans there are. Only those rows are spread over the
    # ancestors. No task holds more than some days of some types.
    events = events.withColumn("day", F.to_date("at"))
    exact = spread(events, "descendant", "day").groupBy("descendant", "day", "at").agg(F.sum("delta").alias("delta"))
    net = (spread(exact.join(d, "descendant"), "item_type", "day")
           .groupBy("item_type", "day", "at").agg(F.sum("delta").alias("net")))
    days = net.groupBy("item_type", "day").agg(highest_balance("at", "net", "net", "at").alias("of"))
    peaks = days.groupBy("item_type").agg(highest_balance("day", "of.net", "of.peak", "of.peak_at").alias("of")).select("item_type", "of.*")
    return (d.select("item_type").distinct().join(peaks, "item_type", "left")
            .select("item_type", F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak"), "peak_at"))


def item_type_utilization(stock: DataFrame, peaks: DataFrame) -> DataFrame:
    """Peak items out as a percentage of active stock, for types with items."""
    return (stock.filter(F.col("items") > 0).join(peaks, "item_type", "left")
            .select("item_type", F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak"), "active",
                    pct(F.col("peak"), F.col("active"), 1).alias("utilization")))


def item_type_loan_counts(inventory: DataFrame, loans: DataFrame) -> DataFrame:
    """Items and loans per exact inventory type (null type is its own row)."""
    per_item = loans.groupBy("item_id").agg(F.count(F.lit(1)).alias("_loans"))
    return (inventory.select("item_id", "item_type").join(per_item, "item_id", "left")
            .groupBy("item_type").agg(F.count(F.lit(1)).alias("items"),
                                      F.coalesce(F.sum("_loans"), F.lit(0)).cast("bigint").alias("loans")))


def label_types(labelled: DataFrame) -> DataFrame:
    return labelled.filter(F.col("label_type").isNotNull()).select("label_type").distinct()


def seasonal_popularity(loans: DataFrame, labelled: DataFrame) -> DataFrame:
    """Loans per label type in each season, zero-filled, with a total,
    including types never loaned; loans of unknown items are dropped."""
    per = (loans.select("item_id", tf.season("checked_out").alias("season"))
           .join(labelled.select("item_id", "label_type"), "item_id")
           .groupBy("label_type").agg(*[F.count_if(F.col("season") == s).alias(s) for s in SEASONS]))
    out = label_types(labelled).join(per, "label_type", "left").select(
        "label_type", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in SEASONS])
    return out.withColumn("total", sum(F.col(s) for s in SEASONS).cast("bigint"))


def available_items_by_type(inventory: DataFrame, labelled: DataFrame, loans: DataFrame,
                            as_of, overdue_weeks: int = 6) -> DataFrame:
    """Lendable items per label type that are not tied up in a loan overdue
    by more than ``overdue_weeks`` weeks."""
    tied = (loans.filter(F.col("checked_in").isNull()
                         & (F.col("due_date") < tf.ntz(as_of) - tf.weeks(overdue_weeks)))
            .select("item_id").distinct())
    items = inventory.join(labelled.select("item_id", "label_type"), "item_id")
    avail = (items.filter(is_lendable()).join(tied, "item_id", "left_anti")
             .groupBy("label_type").agg(F.count(F.lit(1)).alias("available")))
    return label_types(labelled).join(avail, "label_type", "left").select(
        "label_type", F.coalesce("available", F.lit(0)).cast("bigint").alias("available"))


def maintenance_priority(inventory: DataFrame, labelled: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """Items waiting for repair ranked by their type's loans per available
    item, overall and for the season of ``as_of`` and 13 weeks later."""
    when = tf.parse_instant(as_of)
    now_season = tf.season_of(when)
    next_season = tf.season_of(when + dt.timedelta(weeks=13))
    seasonal = seasonal_popularity(loans, labelled)
    available = available_items_by_type(inventory, labelled, loans, as_of)
    repair = (inventory.filter(is_repairable()).select("item_id", "name")
              .join(labelled.select("item_id", "label_type"), "item_id"))
    joined = (repair.join(seasonal, "label_type", "left").join(available, "label_type", "left")
              .withColumn("type_loans", F.coalesce("total", F.lit(0)).cast("bigint"))
              .withColumn("available", F.coalesce("available", F.lit(0)).cast("bigint")))

    def per_item(c):
        return F.bround(F.try_divide(F.coalesce(c, F.lit(0)).cast("double"),
                                     F.col("available").cast("double")), 0)

    out = joined.select(
        "item_id", "name", "label_type", "type_loans", "available",
        per_item(F.col("type_loans")).alias("usage_ratio"),
        per_item(F.col(now_season)).alias("current_ratio"),
        per_item(F.col(next_season)).alias("next_ratio"),
        ((F.col("type_loans") > 0) & (F.col("available") == 0)).alias("no_stock"))
    return out.orderBy(F.col("no_stock").desc(), F.col("usage_ratio").desc_nulls_last(), F.col("item_id"))
