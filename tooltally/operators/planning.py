"""Planning the stock: what each item brings in, which types go out together,
and how many loans to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tooltally.functions import timefns as tf
from tooltally.operators.loans import spread
from tooltally.operators.ordered import running_sum

FEE_LINES = ["Loan Fee", "Late Fee"]


def days_out(loans: DataFrame, as_of) -> DataFrame:
    """Days before ``as_of`` on which at least one loan of an item was out,
    with fractions; overlapping loans count once.

    The number of loans out is a running total over the item's check-outs and
    check-ins, in yearly blocks. Time out is the sum of the instants where it
    falls to zero minus the sum of those where it rises from zero.
    """
    end = F.least(F.coalesce(F.col("checked_in"), tf.ntz(as_of)), tf.ntz(as_of))
    spans = loans.select("item_id", F.col("checked_out").alias("start"), end.alias("end")).filter("start < end")
    events = spans.select("item_id", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("delta")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("delta")))).alias("e"))
    events = spread(events.select("item_id", F.year("e.at").alias("year"), "e.*"), "item_id", "year")
    net = events.groupBy("item_id", "year", "at").agg(F.sum("delta").alias("net")).filter("net != 0")
    run = running_sum(net, "net", order=[F.col("at")], blocks=[F.col("year")], partition=["item_id"], out="out_now")
    at = tf.epoch_seconds("at")
    turn = F.when(F.col("out_now") == 0, at).when(F.col("out_now") == F.col("net"), -at)
    return run.groupBy("item_id").agg((F.sum(turn) / F.lit(float(tf.SECONDS_PER_DAY))).alias("days_out"))


def item_scorecard(inventory: DataFrame, loans: DataFrame, ledger: DataFrame, costs: DataFrame,
                   as_of) -> DataFrame:
    """Lifetime use, fees and replacement cost of every inventory item.

    ``fees`` sums the payments of loan and late fees that have a payment
    method; ``estimated_cost`` is the item's largest listed cost.
    """
    use = spread(loans.select("item_id", "member_id", "checked_out"), "item_id", "member_id").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("loans"), F.count_distinct("member_id").alias("borrowers"),
        F.max("checked_out").alias("last_checked_out"))
    fees = (ledger.filter(F.col("payment_method").isNotNull() & F.col("transaction_type").isin(FEE_LINES))
            .groupBy("item_id").agg(F.sum("payment_amount").alias("fees")))
    cost = costs.groupBy("item_id").agg(F.max("estimated_cost").alias("estimated_cost"))
    out = inventory.select("item_id", "name", "item_type")
    for part in (use, days_out(loans, as_of), fees, cost):
        out = out.join(part, "item_id", "left")
    return out.select(
        "item_id", "name", "item_type", F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("borrowers", F.lit(0)).cast("bigint").alias("borrowers"), "last_checked_out",
        F.coalesce("days_out", F.lit(0.0)).alias("days_out"),
        F.coalesce("fees", F.lit(0)).cast("decimal(18,2)").alias("fees"),
        F.col("estimated_cost").cast("decimal(18,2)").alias("estimated_cost"))


def types_borrowed_together(loans: DataFrame, inventory: DataFrame) -> DataFrame:
    """Pairs of item types that share checkouts, and how much more often than
    chance (``lift``).

    Checkouts with the same set of types are counted first, so pairs are
    formed once for each different set, not for each checkout.
    """
    types = inventory.select("item_id", "item_type")
    baskets = (loans.select("member_id", "checked_out", "item_id").join(types, "item_id", "left")
               .groupBy("member_id", "checked_out").agg(F.array_sort(F.collect_set("item_type")).alias("types"))
               .groupBy("types").agg(F.count(F.lit(1)).alias("n")))
    single = baskets.select(F.explode("types").alias("t"), "n").groupBy("t").agg(F.sum("n").alias("n"))
    first = baskets.select(F.posexplode("types").alias("i", "type_a"), "types", "n")
    pairs = (first.select("type_a", F.explode(F.slice("types", F.col("i") + 2, F.size("types"))).alias("type_b"), "n")
             .groupBy("type_a", "type_b").agg(F.sum("n").alias("checkouts")))
    lift = (F.col("checkouts").cast("double") * F.col("total")
            / (F.col("checkouts_a").cast("double") * F.col("checkouts_b")))
    return (pairs.join(single.select(F.col("t").alias("type_a"), F.col("n").alias("checkouts_a")), "type_a")
            .join(single.select(F.col("t").alias("type_b"), F.col("n").alias("checkouts_b")), "type_b")
            .join(F.broadcast(baskets.agg(F.sum("n").alias("total"))))  # one row
            .select("type_a", "type_b", "checkouts", "checkouts_a", "checkouts_b", lift.alias("lift")))


def type_demand_forecast(loans: DataFrame, inventory: DataFrame, cutoff) -> DataFrame:
    """Expected loans of each item type in the 12 months from ``cutoff``, beside
    those a year earlier and the actual ones.

    The forecast is the mean of two estimates from the year before the cutoff:
    the same month's loans, and the type's yearly loans spread over the months
    as the whole library's are. The second steadies types with few loans.
    """
    start = F.trunc(tf.ntz(cutoff), "month")
    types = inventory.select("item_id", "item_type").filter("item_type is not null")
    ahead = F.months_between(tf.month_start("checked_out"), start).cast("int")
    counts = (loans.withColumn("ahead", ahead).filter("ahead >= -12 and ahead < 12")
              .join(types, "item_id").groupBy("item_type", "ahead").agg(F.count(F.lit(1)).alias("n")))
    by_month = counts.groupBy("item_type", F.pmod("ahead", F.lit(12)).alias("m")).agg(
        F.sum(F.when(F.col("ahead") < 0, F.col("n"))).alias("last_year"),
        F.sum(F.when(F.col("ahead") >= 0, F.col("n"))).alias("actual"))
    past = counts.filter("ahead < 0")
    level = past.groupBy("item_type").agg(F.sum("n").alias("level"))
    months = past.groupBy((F.col("ahead") + 12).alias("m")).agg(F.sum("n").alias("in_month"))
    year = past.agg(F.sum("n").alias("in_year"))
    spine = types.select("item_type").distinct().select(
        "item_type", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("m"))
    full = (spine.join(by_month, ["item_type", "m"], "left").join(level, "item_type", "left")
            .join(F.broadcast(months), "m", "left")  # 12 rows
            .join(F.broadcast(year)))  # one row

    def known(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    spread = F.coalesce(F.try_divide(known("level") * known("in_month"), F.col("in_year")), F.lit(0.0))
    return full.select(
        "item_type", F.add_months(start, F.col("m")).alias("month"),
        ((known("last_year") + spread) / 2).alias("forecast"),
        known("last_year").alias("last_year"), known("actual").alias("actual"))
