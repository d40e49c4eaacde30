"""Overdue loans, lost items and the volunteers' call lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tooltally.functions import timefns as tf
from tooltally.functions.parsing import contains_ci
from tooltally.functions.stats import ratio
from tooltally.operators.inventory import is_recoverable, item_costs_max
from tooltally.operators.stats import box_stats

LOSS_FLAGS = ["very_overdue", "lost_by_member", "never_returned", "stolen"]
CONTACT_COLUMNS = ["username", "first_name", "last_name", "email", "phone"]


def very_overdue_items(loans: DataFrame, as_of, weeks: int = 52) -> DataFrame:
    """Distinct items with an open loan checked out over ``weeks`` weeks
    before ``as_of``."""
    return (loans.filter(F.col("checked_in").isNull()
                         & (F.col("checked_out") < tf.ntz(as_of) - tf.weeks(weeks)))
            .select("item_id").distinct())


def with_loss_flags(inventory: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """Inventory rows plus the four loss flags and their OR, ``unreturned``.

    Phrases match case-insensitively in the description (D) and admin notes
    (N). ``Disabled`` guards only the phrases in D that it is written next to,
    so ``stolen`` in an enabled item's description alone does not count.
    """
    vo = very_overdue_items(loans, as_of).withColumn("_vo", F.lit(True))
    d, n = F.col("description"), F.col("admin_notes")
    out = (inventory.join(vo, "item_id", "left")
           .withColumn("very_overdue", F.coalesce("_vo", F.lit(False)))
           .withColumn("lost_by_member", F.col("lost_by_member") | contains_ci(d, "item was lost")
                       | contains_ci(n, "item was lost"))
           .withColumn("never_returned", (F.col("disabled") & contains_ci(d, "never returned"))
                       | contains_ci(d, "not returned") | contains_ci(n, "never returned")
                       | contains_ci(n, "not returned"))
           .withColumn("stolen", (F.col("disabled") & contains_ci(d, "stolen")) | contains_ci(n, "stolen"))
           .drop("_vo"))
    return out.withColumn("unreturned", F.col("very_overdue") | F.col("lost_by_member")
                          | F.col("never_returned") | F.col("stolen"))


def classify_unreturned(inventory: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    return with_loss_flags(inventory, loans, as_of).select("item_id", *LOSS_FLAGS, "unreturned")


def loss_breakdown(classified: DataFrame) -> DataFrame:
    """Items per observed combination of the four loss flags."""
    return classified.groupBy(*LOSS_FLAGS).agg(F.count(F.lit(1)).alias("items"))


def loss_rates(classified: DataFrame, loans: DataFrame) -> DataFrame:
    """Unreturned share of all items and of items loaned at least once."""
    loaned = loans.select("item_id").distinct().withColumn("_loaned", F.lit(True))
    agg = classified.join(loaned, "item_id", "left").agg(
        F.count(F.lit(1)).alias("items"), F.count_if("unreturned").alias("unreturned"),
        F.count_if(F.col("_loaned").isNotNull()).alias("loaned_items"),
        F.count_if(F.col("_loaned").isNotNull() & F.col("unreturned")).alias("unreturned_loaned"))
    return agg.select("items", "unreturned", ratio(F.col("unreturned"), F.col("items")).alias("rate_all"),
                      "loaned_items", "unreturned_loaned",
                      ratio(F.col("unreturned_loaned"), F.col("loaned_items")).alias("rate_loaned"))


def suspicious_loss_notes(flagged: DataFrame) -> DataFrame:
    """Distinct texts mentioning returns, losses or theft on items not
    flagged as lost by a member, for manual review."""
    pattern = r"(?i)(return|lost|stolen)"
    candidates = flagged.filter(~F.col("lost_by_member"))
    texts = (candidates.select(F.col("description").alias("text"))
             .unionByName(candidates.select(F.col("admin_notes").alias("text"))))
    return texts.filter(F.col("text").rlike(pattern)).distinct()


def overdue_by_member(loans: DataFrame, inventory: DataFrame, costs: DataFrame, as_of) -> DataFrame:
    """Per member holding overdue recoverable items (open, due over a day
    before ``as_of``): earliest due date, item names and ids, total cost."""
    overdue = loans.filter(F.col("checked_in").isNull()
                           & (F.col("due_date") < tf.ntz(as_of) - tf.days(1)))
    items = inventory.select("item_id", "name", "disabled", "lost_in_shop", "lost_by_member", "not_fixable")
    chased = (overdue.join(items, "item_id", "left").filter(is_recoverable())
              .join(item_costs_max(costs), "item_id", "left"))
    ids_text = F.transform(F.array_sort(F.collect_set("item_id")), lambda x: x.cast("string"))
    return chased.groupBy("member_id").agg(
        F.min("due_date").alias("earliest_due"),
        F.array_join(F.array_sort(F.collect_set("name")), ", ").alias("items"),
        F.array_join(ids_text, ", ").alias("item_ids"),
        F.coalesce(F.sum("estimated_cost"), F.lit(0)).cast("decimal(18,2)").alias("total_cost"),
    ).withColumn("high_value", F.col("total_cost") >= F.lit(200))


def overdue_contact_list(per_member: DataFrame, contacts: DataFrame) -> DataFrame:
    return (per_member.join(contacts.select("member_id", *CONTACT_COLUMNS), "member_id")
            .select(*CONTACT_COLUMNS, "earliest_due", "items", "item_ids", "total_cost", "high_value"))


def shuffle_key(seed: str, key: str = "member_id"):
    """Repeatable pseudo-random number in [0, 1): the first 8 hex digits of
    MD5(seed || key) read as an unsigned integer, divided by 2^32."""
    head = F.substring(F.md5(F.concat(F.lit(seed), F.col(key))), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(4294967296.0)


def shuffled_worklist(per_member: DataFrame, contacts: DataFrame, seed: str = "2025") -> DataFrame:
    """The contact list in a seeded pseudo-random order, so volunteers
    share the calls fairly and the order is the same on every run."""
    joined = per_member.join(contacts.select("member_id", *CONTACT_COLUMNS), "member_id")
    return (joined.withColumn("sort_key", shuffle_key(seed))
            .select(*CONTACT_COLUMNS, "earliest_due", "items", "item_ids", "total_cost", "high_value", "sort_key")
            .orderBy("sort_key", "username"))


def recent_cohort(loans: DataFrame, as_of, from_weeks: int = 52, to_weeks: int = 13) -> DataFrame:
    """Loans checked out in [as_of - 52 weeks, as_of - 13 weeks), with ``open``."""
    t = tf.ntz(as_of)
    return (loans.filter((F.col("checked_out") >= t - tf.weeks(from_weeks))
                         & (F.col("checked_out") < t - tf.weeks(to_weeks)))
            .withColumn("open", F.col("checked_in").isNull()))


def recent_overdue_rates(cohort: DataFrame) -> DataFrame:
    """Share of cohort loans still open, and of borrowers holding one."""
    per_member = cohort.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("open").alias("_open"))
    agg = per_member.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce(F.sum("_open"), F.lit(0)).cast("bigint").alias("open_loans"),
        F.count(F.lit(1)).alias("borrowers"), F.count_if(F.col("_open") > 0).alias("open_borrowers"))
    return agg.select("loans", "open_loans", ratio(F.col("open_loans"), F.col("loans")).alias("loan_rate"),
                      "borrowers", "open_borrowers",
                      ratio(F.col("open_borrowers"), F.col("borrowers")).alias("borrower_rate"))


def open_per_member(cohort: DataFrame) -> DataFrame:
    return (cohort.filter("open").groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("open_loans")))


def top_overdue_members(cohort: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` members with most open cohort loans, ties by member id."""
    top = open_per_member(cohort).orderBy(F.col("open_loans").desc(), F.col("member_id")).limit(k)
    w = Window.orderBy(F.col("open_loans").desc(), F.col("member_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "member_id", "open_loans")


def overdue_per_member_box_stats(cohort: DataFrame) -> DataFrame:
    return box_stats(open_per_member(cohort), [], F.col("open_loans"))


#: Months kept as bits of one whole number.
MONTHS_PER_WORD = 62


def _month_bits(lo: Column, hi: Column, word: int) -> Column:
    """Bits of the months ``lo`` to ``hi`` among the ``MONTHS_PER_WORD`` months from ``word`` on."""
    a, b = F.greatest(lo - word, F.lit(0)), F.least(hi - word, F.lit(MONTHS_PER_WORD - 1))
    one = F.lit(1).cast("bigint")
    return F.when(a <= b, F.call_function("shiftleft", one, b + 1) - F.call_function("shiftleft", one, a)).otherwise(F.lit(0).cast("bigint"))


def trailing_overdue_rate(loans: DataFrame, as_of, start: str = "2017-04-01",
                          from_weeks: int = 65, to_weeks: int = 13) -> DataFrame:
    """For each month start t, the loans checked out in [t - 65 weeks,
    t - 13 weeks) and the share still out at t (open, or checked in after t),
    by loans and by distinct borrowers.

    The windows that hold a loan are consecutive months, and so are those at
    whose start it was still out. Loans are counted per such span, and a
    member's months are kept as bits, so loans are never spread over months.
    """
    first_t = tf.date_lit(start)
    last_t = F.trunc(tf.ntz(as_of), "month")
    first, last = tf.parse_instant(start), tf.parse_instant(as_of)
    n_months = 12 * (last.year - first.year) + last.month - first.month + 1

    def month_no(c):
        return 12 * (F.year(c) - first.year) + F.month(c) - first.month

    lo = F.greatest(month_no(F.col("checked_out") + tf.weeks(to_weeks)) + 1, F.lit(0))
    hi = F.least(month_no(F.col("checked_out") + tf.weeks(from_weeks)), F.lit(n_months - 1))
    # At the month start at which an item comes back, it is not out any more.
    back = month_no("checked_in") - F.when(F.col("checked_in") == F.trunc("checked_in", "month"), 1).otherwise(0)
    spans = loans.select("member_id", lo.alias("lo"), hi.alias("hi"), F.least(hi, back).alias("out_hi")).filter("lo <= hi")
    words = range(0, max(n_months, 1), MONTHS_PER_WORD)
    bits = {f"{name}_{w}": _month_bits(F.col("lo"), F.col(end), w) for w in words for name, end in (("any", "hi"), ("out", "out_hi"))}
    no_span, no_bits = [F.lit(None).cast("int").alias(c) for c in ("lo", "hi", "out_hi")], [F.lit(0).cast("bigint").alias(c) for c in bits]
    # Each loan counts once for its span and once for its member, in a single pass.
    both = spans.select(F.inline(F.array(
        F.struct(F.lit(True).alias("span"), F.lit(None).cast("string").alias("member_id"), "lo", "hi", "out_hi", *no_bits),
        F.struct(F.lit(False).alias("span"), "member_id", *no_span, *[c.alias(name) for name, c in bits.items()]))))
    grouped = both.groupBy("span", "member_id", "lo", "hi", "out_hi").agg(
        F.count(F.lit(1)).alias("_n"), *[F.bit_or(name).alias(name) for name in bits])
    month = F.col("_month")

    def has(name: str):
        """Whether the month's bit is set."""
        word = F.element_at(F.array(*[F.col(f"{name}_{w}") for w in words]), (F.floor(month / MONTHS_PER_WORD) + 1).cast("int"))
        return F.call_function("shiftright", word, (month % MONTHS_PER_WORD).cast("int")).bitwiseAND(F.lit(1)) == 1

    inside, is_span = month.between(F.col("lo"), F.col("hi")), F.col("span")
    per_month = (grouped.withColumn("_month", F.explode(F.sequence(F.lit(0), F.lit(max(n_months, 1) - 1))))
                 .groupBy(F.add_months(first_t, month).alias("month")).agg(
                     F.sum(F.when(is_span & inside, F.col("_n"))).alias("loans"),
                     F.sum(F.when(is_span & inside & (month <= F.col("out_hi")), F.col("_n"))).alias("overdue_loans"),
                     F.count_if(~is_span & has("any")).alias("borrowers"),
                     F.count_if(~is_span & has("out")).alias("overdue_borrowers")))
    spine = (loans.sparkSession.range(1)
             .select(F.explode(tf.month_spine(first_t, last_t)).alias("month")))
    counts = ["loans", "overdue_loans", "borrowers", "overdue_borrowers"]
    out = spine.join(per_month, "month", "left").select(
        "month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.select("month", "loans", "overdue_loans",
                      ratio(F.col("overdue_loans"), F.col("loans")).alias("loan_rate"),
                      "borrowers", "overdue_borrowers",
                      ratio(F.col("overdue_borrowers"), F.col("borrowers")).alias("borrower_rate"))
