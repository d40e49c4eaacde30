"""What to expect: open loans that may never come back, members who may not
renew, and how much each membership type is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tooltally.functions import timefns as tf
from tooltally.functions.parsing import file_year
from tooltally.operators.inventory import item_costs_max
from tooltally.operators.ordered import forward_fill

#: A loan still out after this many days counts as lost.
LOST_AFTER_DAYS = 364
GRACE_WEEKS = 26


def loss_outlook(loans: DataFrame, costs: DataFrame, as_of) -> DataFrame:
    """Each loan open at ``as_of`` with its chance of being out for 52 weeks
    and the money that this is expected to cost.

    The chance is a survival estimate: on each day of a loan's life, the share
    of the loans that got there and came back that day is taken off. Open
    loans count for the days they have lasted so far. Loans returned before
    they began are left out.
    """
    now = tf.ntz(as_of)
    open_ = F.col("checked_in").isNull() | (F.col("checked_in") > now)
    lasted = (loans.filter((F.col("checked_out") < now) & ~F.coalesce(F.col("checked_in") < F.col("checked_out"), F.lit(False)))
              .select("member_id", "item_id", "checked_out", open_.alias("open"),
                      tf.floor_days(tf.seconds_between(F.col("checked_out"), F.when(open_, now).otherwise(F.col("checked_in")))).alias("days_out")))
    # One row a day of loan length, so single-partition windows and the broadcast below stay small at any size.
    days = lasted.groupBy("days_out").agg(F.count(F.lit(1)).alias("ended"), F.count_if(~F.col("open")).alias("back"))
    longer = Window.orderBy(F.col("days_out").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = Window.orderBy("days_out").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stay = F.lit(1.0) - F.col("back") / F.col("risk")
    survival = (days.withColumn("risk", F.sum("ended").over(longer)).withColumn("stay", stay)
                .withColumn("none_left", F.max(F.col("stay") == 0).over(upto))
                .withColumn("s", F.when(F.col("none_left"), 0.0).otherwise(F.exp(F.sum(F.log("stay")).over(upto))))
                .withColumn("lost", F.min(F.when(F.col("days_out") <= LOST_AFTER_DAYS, F.col("s"))).over(Window.partitionBy()))
                .select("days_out", F.when(F.col("days_out") >= LOST_AFTER_DAYS, 1.0)
                        .otherwise(F.try_divide("lost", "s")).alias("loss_chance")))
    return (lasted.filter("open").join(F.broadcast(survival), "days_out").join(item_costs_max(costs), "item_id", "left")
            .select("member_id", "item_id", "checked_out", "days_out", "loss_chance",
                    F.col("estimated_cost").cast("decimal(18,2)").alias("estimated_cost"),
                    (F.col("estimated_cost").cast("double") * F.col("loss_chance")).alias("expected_loss")))


def _active_members(log: DataFrame, at, known_until=None) -> DataFrame:
    """Members whose latest log row before ``at`` has not expired then, and
    whether they renewed by the end of the grace period, as far as log rows
    before ``known_until`` tell."""
    order = F.struct("ts", file_year(F.col("source_file")), "line_no")
    before = F.col("ts") < at
    later = ~before if known_until is None else ~before & (F.col("ts") < known_until)
    row = F.struct("membership_type", "expires")
    members = log.groupBy("member_id").agg(F.max_by(row, F.when(before, order)).alias("row"), F.count_if(before).alias("terms"),
                                           F.min(F.when(later, F.col("ts"))).alias("next"))
    left = tf.seconds_between(at, F.col("expires"))
    return (members.select("member_id", "row.*", "terms", "next").filter(F.col("expires") > at)
            .withColumn("renewed", F.coalesce(F.col("next") <= F.col("expires") + tf.weeks(GRACE_WEEKS), F.lit(False)))
            .withColumn("quarter", F.least(F.floor(left / (91 * tf.SECONDS_PER_DAY)), F.lit(4)).cast("int"))
            .withColumn("terms", F.least("terms", F.lit(4))))


def renewal_forecast(log: DataFrame, cutoff) -> DataFrame:
    """Members active at ``cutoff`` with the chance that they renew, and
    whether they did.

    The chance comes from the members active two years earlier: the share of
    them that renewed, moved towards the share among those with the same
    membership type, number of terms so far (up to four) and quarters left.
    It moves further the larger that group is and the more the groups differ
    beyond what chance explains. Only log rows before the cutoff count.
    Without any earlier members the chance is one half.
    """
    now = tf.ntz(cutoff)
    past = _active_members(log, now - tf.weeks(104), known_until=now)
    group = ["membership_type", "terms", "quarter"]
    # At most 20 groups for each paying membership type, and one row for all members.
    groups = (past.groupBy(*group).agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg(F.col("renewed").cast("double")).alias("rate")))
    share = F.coalesce(F.sum(F.col("n") * F.col("rate")) / F.sum("n"), F.lit(0.5))
    overall = groups.agg(share.alias("share"), F.sum("n").alias("members"), F.sum(F.col("n") * F.col("n")).alias("squares"),
                         F.sum(F.col("n") * F.col("rate") * F.col("rate")).alias("rates"), F.count(F.lit(1)).alias("groups"))
    noise = F.col("share") * (1 - F.col("share"))
    spread = F.col("rates") - F.col("members") * F.col("share") * F.col("share") - (F.col("groups") - 1) * noise
    overall = overall.select("share", noise.alias("noise"), F.greatest(
        F.try_divide(spread, F.col("members") - F.col("squares") / F.col("members")), F.lit(0.0)).alias("between"))
    weight = F.try_divide(F.col("n") * F.col("between"), F.col("n") * F.col("between") + F.col("noise"))
    chance = F.col("share") + F.coalesce(weight * (F.col("rate") - F.col("share")), F.lit(0.0))
    return (_active_members(log, now).join(F.broadcast(groups), group, "left").join(F.broadcast(overall))
            .select("member_id", "membership_type", "expires", "renewed", chance.alias("chance")))


def membership_spans(log: DataFrame, as_of) -> DataFrame:
    """When each log row is its member's current one: from its time to its
    expiry, the member's next row or ``as_of``, whichever comes first. Rows
    that are never current are left out."""
    log = log.filter("ts is not null").withColumn("year", F.year("ts")).withColumn("file_rank", file_year(F.col("source_file")))
    # Rows are ordered within a year of a member; its last row looks up the first one of the member's next year with rows.
    within = Window.partitionBy("member_id", "year").orderBy("ts", "file_rank", "line_no")
    rows = log.withColumn("next", F.lead("ts").over(within))
    years = (rows.groupBy("member_id", "year").agg(F.min("ts").alias("first"))
             .select("member_id", "year", F.lead("first").over(Window.partitionBy("member_id").orderBy("year")).alias("next_year")))
    end = F.least("expires", F.coalesce("next", "next_year"), tf.ntz(as_of))
    return (rows.join(years, ["member_id", "year"]).select("member_id", "membership_type", F.col("ts").alias("start"), end.alias("end"))
            .filter("start < end"))


def usage_by_membership(log: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """Days of membership, loans and borrowers per year and membership type,
    with loans per member year. Loans without a valid membership have a null type."""
    spans = membership_spans(log, as_of)
    year_start = lambda y: F.make_timestamp_ntz(y, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    y = F.col("year")
    days = (spans.withColumn("year", F.explode(F.sequence(F.year("start"), F.year("end"))))
            .select("year", "membership_type", tf.seconds_between(F.greatest("start", year_start(y)), F.least("end", year_start(y + 1))).alias("seconds"))
            .filter("seconds > 0").groupBy("year", "membership_type").agg(F.sum("seconds").alias("seconds")))

    # Each loan takes the latest span of its member that began by then, if it was still running.
    begun = spans.select("member_id", F.col("start").alias("at"), F.lit(False).alias("loan"), F.struct("membership_type", "end").alias("span"))
    events = begun.unionByName(loans.select("member_id", F.col("checked_out").alias("at"), F.lit(True).alias("loan")), allowMissingColumns=True)
    filled = forward_fill(events, "span", order=[F.col("at"), F.col("loan")], blocks=[F.coalesce(F.year("at"), F.lit(0))],
                          sort_key=F.struct("at", "loan"), partition=["member_id"])
    used = (filled.filter("loan").select("member_id", F.year("at").alias("year"),
                                         F.when(F.col("at") < F.col("span.end"), F.col("span.membership_type")).alias("membership_type"))
            .groupBy("year", "membership_type").agg(F.count(F.lit(1)).alias("loans"), F.countDistinct("member_id").alias("borrowers")))
    sums = days.unionByName(used, allowMissingColumns=True).groupBy("year", "membership_type").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("seconds", "loans", "borrowers")])
    member_days = F.col("seconds") / F.lit(float(tf.SECONDS_PER_DAY))
    return sums.select("year", "membership_type", member_days.alias("membership_days"), "loans", "borrowers",
                       F.try_divide(365.0 * F.col("loans"), member_days).alias("loans_per_year"))
