"""Membership renewal history rebuilt from ledger lines.

Walking a member's membership lines in order, a change to a non-paying type
is skipped, and a fee within five minutes of an accepted line is an echo of
it and skipped. An accepted line's expiry is its time plus the type's term,
or, when the previous line was accepted with the same type, the later of its
time and the previous expiry plus the term (early renewals stack).

The walk goes line by line within a year of a member. What a year does to the
state it begins with has a closed form: the expiry it ends with is either a
known time, or the later of a known time and the earlier expiry plus the terms
stacked on it. Such summaries join up from year to year, so years are
summarised in parallel and each is then walked once from its true state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tooltally.functions import timefns as tf
from tooltally.functions.parsing import file_year

# Term of each paying membership type, in days.
TERM_DAYS = {
    "regular": 364,
    "Standard (Annual)": 364,
    "Flexible": 364,
    "Sustaining (Annual)": 364,
    "Standard (Monthly)": 31,
}
# Changes to these types end paid membership and are skipped in the walk.
NON_PAYING = ["Prospective", "ExtremelyOverdueItems", "Shop Use Only", "Discontinued"]
CHANGE, FEE = "Membership Change", "Membership Fee"
ECHO_SECONDS = 5 * 60
LOG_COLUMNS = ["member_id", "ts", "membership_type", "expires", "source_file", "line_no"]


def _term_seconds(membership_type: Column) -> Column:
    m = F.create_map(*[x for k, v in TERM_DAYS.items() for x in (F.lit(k), F.lit(v * tf.SECONDS_PER_DAY))])
    return F.try_element_at(m, membership_type)


def membership_lines(ledger: DataFrame) -> DataFrame:
    """Membership changes and fees with a member, minus lines whose type has
    no term (other than changes to non-paying types, which stay to be
    skipped), with ``term`` in seconds and the source order."""
    lines = ledger.filter(F.col("transaction_type").isin(CHANGE, FEE) & F.col("member_id").isNotNull())
    term = _term_seconds(F.col("membership_type"))
    skip_change = (F.col("transaction_type") == CHANGE) & F.col("membership_type").isin(NON_PAYING)
    return (lines.select("member_id", "ts", "membership_type", "transaction_type", "source_file", "line_no")
            .withColumn("term", term)
            .withColumn("skip_change", F.coalesce(skip_change, F.lit(False)))
            .filter(F.col("term").isNotNull() | F.col("skip_change"))
            .withColumn("file_rank", file_year(F.col("source_file"))))


def renewal_log(ledger: DataFrame) -> DataFrame:
    """One row per accepted membership line with its expiry. A skipped line
    clears the state, so the next line starts from its own time."""
    return _walk(membership_lines(ledger), carry=False)


def renewal_log_carry(ledger: DataFrame) -> DataFrame:
    """As :func:`renewal_log`, but an accepted line is compared with the
    latest earlier *accepted* line, so a skipped echo between them does not
    forfeit the time left on the previous term."""
    return _walk(membership_lines(ledger), carry=True)


def _state(t: Column, ok, type_: Column, expires: Column, stacked: Column, open_, first: Column) -> Column:
    """Where a walk stands: time of the last line and whether it was accepted; type and expiry that a next line can go on
    from; and, while the expiry before the walk still matters, the terms ``stacked`` on it by lines of the ``first`` type.
    ``open`` says that no line has replaced that expiry yet."""
    return F.struct(t.cast("bigint").alias("t"), F.coalesce(ok, F.lit(False)).alias("ok"), type_.cast("string").alias("type"),
                    expires.cast("bigint").alias("expires"), stacked.cast("bigint").alias("stacked"),
                    F.coalesce(open_, F.lit(False)).alias("open"), first.cast("string").alias("first"))


def _next(s: Column, line: Column, carry: bool) -> Column:
    """The state after ``line``."""
    none = F.lit(None)
    echo = line["fee"] & s["ok"] & (line["t"] - s["t"] < ECHO_SECONDS)
    same = F.coalesce(s["type"] == line["membership_type"], F.lit(False))
    goes_on = F.when(same, s["expires"])
    accepted = _state(line["t"], F.lit(True), line["membership_type"], F.greatest(line["t"], goes_on) + line["term"],
                      F.when(s["open"], line["term"]).when(same, s["stacked"] + line["term"]), F.lit(False),
                      F.when(s["open"], line["membership_type"]).otherwise(s["first"]))
    skipped = (_state(line["t"], F.lit(False), s["type"], s["expires"], s["stacked"], s["open"], s["first"]) if carry
               else _state(line["t"], F.lit(False), none, none, none, F.lit(False), none))
    return F.when(line["skip_change"] | F.coalesce(echo, F.lit(False)), skipped).otherwise(accepted)


def _after_year(s: Column, year: Column) -> Column:
    """The state after a year, from the state before it and the year's two summaries: for a skipped and an accepted line before it."""
    y = F.when(s["ok"], year["accepted"]).otherwise(year["skipped"])
    earlier = F.when(y["first"] == s["type"], s["expires"] + y["stacked"])
    return _state(y["t"], y["ok"], F.when(y["open"], s["type"]).otherwise(y["type"]),
                  F.when(y["open"], s["expires"]).otherwise(F.greatest(y["expires"], earlier)), F.lit(None), F.lit(False), F.lit(None))


def _walk(lines: DataFrame, carry: bool) -> DataFrame:
    none = F.lit(None)
    line = F.struct("ts", "file_rank", "line_no", "source_file", "membership_type", "term", "skip_change",
                    (F.col("transaction_type") == FEE).alias("fee"), tf.epoch_seconds("ts").alias("t"))
    years = lines.groupBy("member_id", F.year("ts").alias("year")).agg(F.array_sort(F.collect_list(line)).alias("lines"))
    walk = Window.partitionBy("member_id").orderBy("year")
    years = years.withColumn("_before", F.lag(F.element_at("lines", -1)["t"]).over(walk))
    follow = lambda s, x: _next(s, x, carry)
    # A skipped line before the year leaves an expiry to go on from only if time is carried over it.
    summary = F.struct(*[F.aggregate("lines", _state(F.col("_before"), F.lit(ok), none, none, none, F.lit(ok or carry), none), follow).alias(name)
                         for name, ok in (("skipped", False), ("accepted", True))])
    earlier = F.collect_list("_summary").over(walk.rowsBetween(Window.unboundedPreceding, -1))
    start = F.aggregate(earlier, _state(none, F.lit(False), none, none, none, F.lit(False), none), _after_year)
    years = years.withColumn("_summary", summary).withColumn("_start", start)
    states = F.aggregate("lines", F.array("_start"), lambda had, x: F.array_append(had, follow(F.element_at(had, -1), x)))
    walked = years.select("member_id", F.inline(F.arrays_zip("lines", F.slice(states, 2, F.size("lines")).alias("state"))))
    return (walked.filter("state.ok").withColumn("expires", tf.from_epoch_seconds(F.col("state.expires")))
            .select("member_id", "lines.*", "expires").select(*LOG_COLUMNS))


def trailing_renewal_rate(log: DataFrame, as_of, start: str = "2018-01-30",
                          cohort_from_weeks: int = 39, cohort_to_weeks: int = 26,
                          grace_weeks: int = 26) -> DataFrame:
    """For each month start t, members with an expiry in [t - 39 weeks,
    t - 26 weeks) and the share of them who renewed: have a log row with
    expiry at or after t - 26 weeks and time before t. An empty cohort gives 0.

    Both conditions are turned into a bounded list of month starts per log
    row, so the range conditions become equi-joins on (month, member).
    """
    first_t = F.trunc(tf.ntz(start), "month")
    last_t = F.trunc(tf.ntz(as_of) - tf.weeks(grace_weeks), "month")

    def months_after(strict_after: Column, upto: Column) -> Column:
        lo = F.greatest(F.add_months(F.trunc(strict_after, "month"), 1), first_t)
        hi = F.least(F.trunc(upto, "month"), last_t)
        return F.explode(tf.month_spine(lo, hi))

    # t - 39w <= expires < t - 26w  <=>  expires + 26w < t <= expires + 39w
    cohort = log.select("member_id", months_after(F.col("expires") + tf.weeks(cohort_to_weeks),
                                                  F.col("expires") + tf.weeks(cohort_from_weeks)).alias("month")
                        ).distinct()
    # expires >= t - 26w and ts < t  <=>  ts < t <= expires + 26w
    renewed = log.select("member_id", months_after(F.col("ts"), F.col("expires") + tf.weeks(grace_weeks))
                         .alias("month")).distinct()
    flagged = cohort.join(renewed.withColumn("_r", F.lit(True)), ["month", "member_id"], "left")
    per_month = flagged.groupBy("month").agg(F.count(F.lit(1)).alias("cohort"),
                                             F.count_if(F.col("_r").isNotNull()).alias("renewed"))
    spine = log.sparkSession.range(1).select(F.explode(tf.month_spine(first_t, last_t)).alias("month"))
    out = spine.join(per_month, "month", "left").select(
        "month", F.coalesce("cohort", F.lit(0)).cast("bigint").alias("cohort"),
        F.coalesce("renewed", F.lit(0)).cast("bigint").alias("renewed"))
    return out.withColumn("rate", F.coalesce(F.try_divide(F.col("renewed").cast("double"),
                                                          F.col("cohort").cast("double")), F.lit(0.0)))


def membership_movement(log: DataFrame, as_of) -> DataFrame:
    """Active members at each month start up to ``as_of``, and how many joined,
    came back or lapsed since the month start before.

    A member is active when the expiry of their latest log row is still ahead.
    Only the last row of a member and month can count at a month start, so
    the log shrinks to those rows before members are followed over time.
    """
    last = F.trunc(tf.ntz(as_of), "month")
    month = F.add_months(tf.month_start("ts"), 1)
    latest = log.groupBy("member_id", month.alias("start")).agg(
        F.max_by("expires", F.struct("ts", file_year(F.col("source_file")), "line_no")).alias("expires"))
    walk = Window.partitionBy("member_id").orderBy("start")
    paid = tf.month_start(F.col("expires") - F.expr("INTERVAL 1 MICROSECOND"))
    end = F.least(F.add_months(F.lead("start").over(walk), -1), paid, last)
    spans = latest.withColumn("end", end).filter("start <= end")
    gap_before = F.lag("end").over(walk) < F.add_months("start", -1)
    goes_on = F.coalesce(F.lead("start").over(walk) == F.add_months("end", 1), F.lit(False))
    kind = F.when(F.lag("end").over(walk).isNull(), "joined").when(gap_before, "returned")
    moves = spans.select(F.array(
        F.struct(F.col("start").alias("month"), kind.alias("kind")),
        F.struct(F.add_months("end", 1).alias("month"), F.when(~goes_on, "lapsed").alias("kind"))).alias("m"))
    kinds = ["joined", "returned", "lapsed"]
    counts = (moves.select(F.inline("m")).filter("kind is not null")
              .groupBy("month").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds]))
    spine = log.agg(F.add_months(tf.month_start(F.min("ts")), 1).alias("first")).select(
        F.explode(tf.month_spine(F.col("first"), last)).alias("month"))
    full = spine.join(counts, "month", "left").select(
        "month", *[F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in kinds])
    # One row a month: the running total is small however many members there are.
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.select("month", F.sum(F.col("joined") + F.col("returned") - F.col("lapsed")).over(upto).alias("active"),
                       *kinds)
