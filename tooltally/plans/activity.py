"""Lending activity reports: monthly and yearly volumes, loan lengths,
basket sizes, borrowers and opening-hour demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tooltally.functions import timefns as tf
from tooltally.functions.stats import pct
from tooltally.operators import loans as loan_ops
from tooltally.operators import slots, stats
from tooltally.plans import common
from tooltally.sources import tables


def monthly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Items loaned and checkouts per month, side by side (the headline chart)."""
    loans = common.loans(spark, base)
    return loan_ops.monthly_activity(loans, loan_ops.build_checkouts(loans))


def monthly_loan_counts(spark: SparkSession, base: str) -> DataFrame:
    """Loans per month, zero for quiet months inside the active span."""
    return loan_ops.monthly_counts(common.loans(spark, base), out="loans")


def yearly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Loans and checkouts per calendar year of check-out."""
    loans = common.loans(spark, base)
    return loan_ops.yearly_counts(loans, loan_ops.build_checkouts(loans))


def loans_in_period(spark: SparkSession, base: str, start: str = "2016-01-01 00:00",
                    end: str = "2025-01-01 00:00", exclude_years=(2015,)) -> DataFrame:
    """Loans checked out in ``[start, end)`` outside ``exclude_years``."""
    return loan_ops.filter_period(common.loans(spark, base), "checked_out", start=start, end=end,
                                  exclude_years=exclude_years)


def loan_durations(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Each loan's length in seconds and whole days; open loans run to ``as_of``."""
    return loan_ops.loan_durations(common.loans(spark, base), as_of)


def build_checkouts(spark: SparkSession, base: str) -> DataFrame:
    """All loans one member starts at one instant, with the number of items."""
    return common.checkouts(spark, base)


def loan_length_stats(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Loan lengths per check-out year, described in seconds and reported in
    whole days (each statistic ÷ 86400, rounded half-even)."""
    d = loan_ops.loan_durations(common.loans(spark, base), as_of).withColumn("year", F.year("checked_out"))
    desc = stats.describe(d, ["year"], F.col("seconds"), [0.25, 0.5, 0.75, 0.95, 0.99])

    def in_days(c):
        return F.bround(c / F.lit(float(tf.SECONDS_PER_DAY)), 0)

    names = ["p25_days", "p50_days", "p75_days", "p95_days", "p99_days"]
    return desc.select(
        "year", F.col("n").cast("bigint").alias("loans"), in_days(F.col("mean")).alias("mean_days"),
        in_days(F.col("std")).alias("std_days"), in_days(F.col("min")).alias("min_days"),
        *[in_days(F.col("p")[i]).alias(n) for i, n in enumerate(names)],
        in_days(F.col("max")).alias("max_days"))


def basket_size_stats(spark: SparkSession, base: str) -> DataFrame:
    """Items per checkout per year: count, mean, spread and truncated percentiles."""
    co = common.checkouts(spark, base).withColumn("year", F.year("checked_out"))
    return stats.truncated_describe(co, ["year"], F.col("item_count"), [0.5, 0.75, 0.9, 0.99],
                                    ["p50", "p75", "p90", "p99"], "checkouts")


def monthly_volume_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, spread and truncated percentiles of the zero-filled monthly
    loan and checkout series, each over its own span."""
    loans = common.loans(spark, base)
    series = (loan_ops.monthly_counts(loans, out="v").withColumn("series", F.lit("loans"))
              .unionByName(loan_ops.monthly_counts(loan_ops.build_checkouts(loans), out="v")
                           .withColumn("series", F.lit("checkouts"))))
    return stats.truncated_describe(series, ["series"], F.col("v"), [0.25, 0.5, 0.75, 0.9],
                                    ["p25", "p50", "p75", "p90"], "months")


def loan_days_box_stats(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Box-plot figures of loan length in whole days per check-out year."""
    d = loan_ops.loan_durations(common.loans(spark, base), as_of).withColumn("year", F.year("checked_out"))
    return stats.box_stats(d, ["year"], F.col("days"))


def basket_size_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot figures of items per checkout per year."""
    co = common.checkouts(spark, base).withColumn("year", F.year("checked_out"))
    return stats.box_stats(co, ["year"], F.col("item_count"))


def distinct_borrowers(spark: SparkSession, base: str, since: str = "2024-01-01 00:00") -> DataFrame:
    """Distinct members with a loan checked out strictly after ``since``."""
    loans = common.loans(spark, base).filter(F.col("checked_out") > tf.ntz(since))
    return loans.agg(F.countDistinct("member_id").alias("borrowers"))


def lifetime_totals(spark: SparkSession, base: str) -> DataFrame:
    """Activated members, checkouts and loans over the library's lifetime."""
    loans = common.loans(spark, base)
    # Three one-row aggregates, combined by a union and one more aggregate.
    parts = (common.members(spark, base)
             .agg(F.count("activated").alias("v")).withColumn("k", F.lit("activated_members"))
             .unionByName(loan_ops.build_checkouts(loans).agg(F.count(F.lit(1)).alias("v"))
                          .withColumn("k", F.lit("checkouts")))
             .unionByName(loans.agg(F.count(F.lit(1)).alias("v")).withColumn("k", F.lit("loans"))))
    return parts.groupBy().pivot("k", ["activated_members", "checkouts", "loans"]).agg(
        F.first("v")).select(*[F.col(c).cast("bigint") for c in ["activated_members", "checkouts", "loans"]])


def approx_loan_length_quantiles(spark: SparkSession, base: str, as_of: str = common.AS_OF,
                                 accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile loan length (seconds) per year from
    mergeable sketches; each is an actual loan's length with rank error at
    most about 1/accuracy of the year's loans."""
    d = loan_ops.loan_durations(common.loans(spark, base), as_of)
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy(F.year("checked_out").alias("year"))
            .agg(F.count(F.lit(1)).alias("loans"), q.alias("_q"))
            .select("year", "loans", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_monthly_borrowers(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Loans and estimated distinct borrowers per month (HyperLogLog++)."""
    loans = common.loans(spark, base)
    agg = loans.groupBy(tf.month_start("checked_out").alias("month")).agg(
        F.count(F.lit(1)).alias("loans"), F.approx_count_distinct("member_id", rsd).alias("_b"))
    return agg.select("month", "loans", F.least("_b", "loans").cast("bigint").alias("borrowers"))


def return_success_rate(spark: SparkSession, base: str, as_of: str = common.AS_OF,
                        within_days: int = 31) -> DataFrame:
    """Monthly share of loans returned within 31 days, among loans checked
    out more than 31 days before ``as_of``; open loans fail."""
    return loan_ops.return_success(common.loans(spark, base), as_of, within_days)


def return_success_rate_60(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Monthly share of loans returned within 60 days, among loans checked
    out more than 60 days before ``as_of``."""
    return loan_ops.return_success(common.loans(spark, base), as_of, 60)


def admin_loan_share(spark: SparkSession, base: str) -> DataFrame:
    """Loans taken by staff accounts, as a count and a whole percentage."""
    loans = common.loans(spark, base)
    staff = tables.read_table(spark, base, "admins").select("member_id").distinct().withColumn("_staff", F.lit(True))
    flagged = loans.join(staff, "member_id", "left")
    agg = flagged.agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col("_staff")).alias("admin_loans"))
    return agg.select("loans", "admin_loans", pct(F.col("admin_loans"), F.col("loans"), 0).alias("pct"))


def top_items(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most-loaned items (ties by smaller id) with name and type."""
    per_item = common.loans(spark, base).groupBy("item_id").agg(F.count(F.lit(1)).alias("loans"))
    top = per_item.orderBy(F.col("loans").desc(), F.col("item_id").asc()).limit(k)
    inv = tables.read_table(spark, base, "inventory").select("item_id", "name", "item_type")
    ranked = top.join(inv, "item_id", "left")
    w = Window.orderBy(F.col("loans").desc(), F.col("item_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "loans",
                         "name", "item_type")


def opening_hour_slots(spark: SparkSession, base: str, after_year: int = 2020) -> DataFrame:
    """Each checkout after ``after_year`` inside an opening session, with its
    minutes after opening and 1-based half-hour slot."""
    co = common.checkouts(spark, base).filter(F.col("checked_out") >= tf.ntz(f"{after_year + 1}-01-01"))
    sessions = tables.read_table(spark, base, "opening_hours")
    return slots.opening_hour_slots(co, sessions)


def shift_histogram(spark: SparkSession, base: str, start: str = "2020-02-01 00:00",
                    end: str = "2020-03-13 00:00", day: str = "Saturday", opening_minute: int = 540,
                    length_minutes: int = 300) -> DataFrame:
    """Checkouts per half-hour slot of a trial shift in a trial period."""
    co = common.checkouts(spark, base).filter(
        (F.col("checked_out") >= tf.ntz(start)) & (F.col("checked_out") < tf.ntz(end)))
    return slots.shift_histogram(co, day, opening_minute, length_minutes)


def segment_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts of dirty loan export rows by kind, checked before loans are built."""
    return loan_ops.segment_quality(tables.loan_segments(spark, base))
