"""Loans: renewal chains, checkouts, monthly series and durations.

A loan export row is a *segment*; renewing an item closes one segment and opens
the next. ``consolidate_loans`` chains a member's consecutive segments of one
item into a loan, month by month, so no single pair's history has to fit one
task.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tooltally.functions import timefns as tf
from tooltally.functions.parsing import file_year
from tooltally.functions.stats import pct

LOAN_COLUMNS = ["member_id", "item_id", "checked_out", "checked_in", "due_date", "renewals"]
OPEN_SNAPSHOT = "loans-checked-out.csv"


def segment_order(df: DataFrame) -> DataFrame:
    """Add ``file_rank``: yearly files by year, the open-loan snapshot last."""
    return df.withColumn("file_rank", file_year(F.col("source_file")))


PAIR = ["member_id", "item_id"]
#: Tasks for each block that a scan of the stored rows hands to one task (128 MB, unless set otherwise).
TASKS_PER_BLOCK = 8


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` to a number of tasks that follows the size of the files behind them.

    Sorting and grouping take memory for all rows or keys of a task. With the session's fixed
    number of shuffle partitions, that memory would grow with the tables. Rows
    that come from no files keep the session's number.
    """
    files = [unquote(f) for f in df.inputFiles()]
    if not files:
        return df
    # Only the files' sizes count: with a given schema, none is opened.
    scan = df.sparkSession.read.schema("member_id string").option("recursiveFileLookup", True).parquet(*files)
    return df.repartition(TASKS_PER_BLOCK * max(scan.rdd.getNumPartitions(), 1), *keys)


def consolidate_loans(segments: DataFrame) -> DataFrame:
    """Chain loan segments into loans.

    Segments with a null member or item are dropped, and segments equal in
    member, item, check-out, check-in and due date count once. Per member and
    item, in order of check-out, check-in (nulls last) and source order, a
    segment continues the chain when it is checked out on the calendar day the
    previous segment was checked in. A loan keeps the first check-out and the
    last segment's check-in and due date (so a chain ending open stays open);
    ``renewals`` is the number of segments minus one.

    Each pair is chained month by month, and the pieces that meet at a month's
    edge are merged, so no task holds a pair's whole history.
    """
    return merge_across_months(chain_months(segments))


def chain_months(segments: DataFrame) -> DataFrame:
    """Dedupe and chain segments inside each pair and month; one row per chain
    piece, marked when it is the first or the last of its month. Copies share
    their check-out, so they always meet in one month."""
    seg = segment_order(
        segments.filter(F.col("member_id").isNotNull() & F.col("item_id").isNotNull())
        .select(*PAIR, "checked_out", "checked_in", "due_date", "source_file", "line_no"))
    part = [*PAIR, "_month"]
    seg = spread(seg.withColumn("_month", tf.month_start("checked_out")), *part)
    # Copies are adjacent when sorted on all compared columns; keep the first
    # in source order.
    by_value = Window.partitionBy(*part).orderBy(
        "checked_out", "checked_in", "due_date", "file_rank", "line_no")
    same_as_prev = (
        (F.lag("checked_out").over(by_value) == F.col("checked_out"))
        & F.lag("checked_in").over(by_value).eqNullSafe(F.col("checked_in"))
        & F.lag("due_date").over(by_value).eqNullSafe(F.col("due_date")))
    distinct_seg = seg.withColumn("_copy", F.coalesce(same_as_prev, F.lit(False))).filter(~F.col("_copy"))
    chain_order = Window.partitionBy(*part).orderBy(
        F.col("checked_out").asc(), F.col("checked_in").asc_nulls_last(),
        F.col("file_rank").asc(), F.col("line_no").asc())
    running = chain_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = distinct_seg.withColumns({
        "_pos": F.row_number().over(chain_order).cast("bigint"),
        "_starts": ~_same_day(F.lag("checked_in").over(chain_order), F.col("checked_out")),
        "_ends": ~_same_day(F.col("checked_in"), F.lead("checked_out").over(chain_order)),
        "_last": F.lead(F.lit(True)).over(chain_order).isNull()})
    # A piece's last segment stands for it, so no second table of pieces is held in memory.
    rows = rows.withColumns({"_from": F.max(F.when(F.col("_starts"), F.col("_pos"))).over(running),
                             "checked_out": _carried("checked_out", running)})
    return rows.filter("_ends").select(
        *part, "checked_out", "checked_in", "due_date", "_pos", (F.col("_pos") - F.col("_from") + 1).alias("_n"),
        (F.col("_from") == 1).alias("_first"), "_last")


def _same_day(back: Column, out: Column) -> Column:
    """Whether an item that came ``back`` went ``out`` again on that calendar day; false if either is unknown."""
    return F.coalesce(F.to_date(back) == F.to_date(out), F.lit(False))


def _carried(column: str, running: WindowSpec) -> Column:
    """The value of ``column`` in the newest row that ``_starts`` something."""
    return F.last(F.when(F.col("_starts"), F.col(column)), ignorenulls=True).over(running)


def merge_across_months(pieces: DataFrame) -> DataFrame:
    """Join the last piece of a month with the first of the pair's next month
    when the chain goes on.

    Only first and last pieces can meet another month. They are walked per
    pair, at most two for each month; every other piece is a whole loan and
    stays with its own month.
    """
    inner_month = F.when(~F.col("_first") & ~F.col("_last"), F.col("_month"))
    part = [*PAIR, "_inner_month"]
    walk = Window.partitionBy(*part).orderBy("_month", "_pos")
    running = walk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_first = F.coalesce(F.lead("_first").over(walk), F.lit(False))
    rows = spread(pieces.withColumn("_inner_month", inner_month), *part).withColumns({
        "_starts": ~(F.col("_first") & _same_day(F.lag("checked_in").over(walk), F.col("checked_out"))),
        "_ends": ~(next_first & _same_day(F.col("checked_in"), F.lead("checked_out").over(walk))),
        "_so_far": F.sum("_n").over(running)})
    rows = rows.withColumn("_before", F.col("_so_far") - F.col("_n")).withColumns({
        "_before": _carried("_before", running), "checked_out": _carried("checked_out", running)})
    return (rows.filter("_ends").withColumn("renewals", F.col("_so_far") - F.col("_before") - 1)
            .select(*LOAN_COLUMNS))


def null_key_segments(segments: DataFrame) -> DataFrame:
    """Segments dropped by :func:`consolidate_loans` for a null member or item."""
    return segments.filter(F.col("member_id").isNull() | F.col("item_id").isNull())


def build_checkouts(loans: DataFrame) -> DataFrame:
    """All loans one member starts at one exact instant, with their number."""
    return (spread(loans.select("member_id", "checked_out"), "member_id", "checked_out")
            .groupBy("member_id", "checked_out").agg(F.count(F.lit(1)).alias("item_count")))


def monthly_counts(df: DataFrame, ts: str = "checked_out", out: str = "count", **more: Column) -> DataFrame:
    """Rows per month (first day), zero-filled between the first and last
    month with a row; ``more`` names further totals of the same rows.

    Each active month is expanded to itself plus the quiet months before the
    next active month. The ordering runs over the per-month counts, one row
    per calendar month with activity, so it stays small however many rows
    are counted.
    """
    totals = {out: F.count(F.lit(1))} | more
    counts = df.groupBy(tf.month_start(ts).alias("month")).agg(*[total.alias(name) for name, total in totals.items()])
    spans = counts.withColumn("_next", F.lead("month").over(Window.orderBy("month")))
    last_quiet = F.coalesce(F.add_months(F.col("_next"), -1), F.col("month"))
    filled = spans.select("month", *totals, F.explode(tf.month_spine(F.col("month"), last_quiet)).alias("_m"))
    return filled.select(
        F.col("_m").alias("month"),
        *[F.when(F.col("_m") == F.col("month"), F.col(name)).otherwise(F.lit(0)).cast("bigint").alias(name) for name in totals])


def monthly_figures(loans: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Per month of check-out: loans, checkouts, and loans returned within exactly 31 days."""
    back = tf.seconds_between(F.col("checked_out"), F.col("checked_in")) <= 31 * tf.SECONDS_PER_DAY
    month = tf.month_start("checked_out").alias("month")
    counts = loans.groupBy(month).agg(F.count(F.lit(1)).alias("loans"), F.count_if(back).alias("returned"))
    return (counts.join(checkouts.groupBy(month).agg(F.count(F.lit(1)).alias("checkouts")), "month")
            .select("month", "loans", "checkouts", "returned"))


def monthly_activity(loans: DataFrame, checkouts: DataFrame | None = None) -> DataFrame:
    """Loans and checkouts per month side by side; each series is zero-filled
    over its own span and null outside it.

    Without ``checkouts``, they are built from the loans. As each then tells how
    many loans it holds, the loans are worked out once for both series."""
    if checkouts is None:
        both = monthly_counts(build_checkouts(loans), out="checkouts", loans=F.sum("item_count"))
        return both.select("month", "loans", "checkouts")
    return (monthly_counts(loans, out="loans")
            .join(monthly_counts(checkouts, out="checkouts"), "month", "full_outer")
            .select("month", "loans", "checkouts"))


def yearly_counts(loans: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Loans and checkouts per calendar year of check-out."""
    ly = loans.groupBy(F.year("checked_out").alias("year")).agg(F.count(F.lit(1)).alias("loans"))
    cy = checkouts.groupBy(F.year("checked_out").alias("year")).agg(F.count(F.lit(1)).alias("checkouts"))
    return ly.join(cy, "year", "left").select(
        "year", "loans", F.coalesce("checkouts", F.lit(0)).cast("bigint").alias("checkouts"))


def filter_period(df: DataFrame, ts: str, start=None, end=None,
                  exclude_years=(), years=None) -> DataFrame:
    """Keep rows with ``start <= ts < end`` and a year outside
    ``exclude_years`` (and inside ``years`` when given); add ``year`` and
    ``month``. Range predicates stay on the raw column so they push down."""
    out = df
    if start is not None:
        out = out.filter(F.col(ts) >= tf.ntz(start))
    if end is not None:
        out = out.filter(F.col(ts) < tf.ntz(end))
    if exclude_years:
        out = out.filter(~F.year(ts).isin(list(exclude_years)))
    if years is not None:
        out = out.filter(F.year(ts).isin(list(years)))
    return out.withColumn("year", F.year(ts)).withColumn("month", tf.month_start(ts))


def loan_durations(loans: DataFrame, as_of) -> DataFrame:
    """Length of each loan; an open loan runs to midnight at the start of
    ``as_of``'s date. ``days`` is floored, so a loan opened that day gives -1."""
    end = F.coalesce(F.col("checked_in"), tf.midnight(tf.ntz(as_of)))
    secs = tf.seconds_between(F.col("checked_out"), end)
    return loans.select(
        "member_id", "item_id", "checked_out", "checked_in",
        F.col("checked_in").isNull().alias("open"),
        secs.alias("seconds"), tf.floor_days(secs).alias("days"))


def return_success(loans: DataFrame, as_of, within_days: int = 31) -> DataFrame:
    """Per month of check-out, loans old enough to judge (checked out over
    ``within_days`` days before ``as_of``) and the share returned within
    exactly ``within_days`` days; open loans count as not returned."""
    judged = loans.filter(F.col("checked_out") < tf.ntz(as_of) - tf.days(within_days))
    ok = (F.col("checked_in").isNotNull()
          & (tf.seconds_between(F.col("checked_out"), F.col("checked_in"))
             <= within_days * tf.SECONDS_PER_DAY))
    agg = judged.groupBy(tf.month_start("checked_out").alias("month")).agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(ok).alias("returned"))
    return agg.select("month", "loans", "returned", pct(F.col("returned"), F.col("loans"), 2).alias("pct"))


def segment_quality(segments: DataFrame) -> DataFrame:
    """Counts of dirty export rows per check, always all eight checks.

    One aggregation groups rows on the compared columns (counting repeats)
    while summing the per-row checks, then a global sum folds the groups.
    """
    s = segments
    year_file = F.concat(F.lit("loans-"), F.year("checked_in").cast("string"), F.lit(".csv"))
    row_checks = {
        "null_member": s.member_id.isNull(),
        "null_item": s.item_id.isNull(),
        "null_due": s.due_date.isNull(),
        "checkin_before_checkout": F.coalesce(s.checked_in < s.checked_out, F.lit(False)),
        "late_file": s.checked_in.isNotNull() & (s.source_file != year_file),
        "open_in_year_file": s.checked_in.isNull() & (s.source_file != OPEN_SNAPSHOT),
        "closed_in_snapshot": s.checked_in.isNotNull() & (s.source_file == OPEN_SNAPSHOT),
    }
    grouped = s.groupBy("member_id", "item_id", "checked_out", "checked_in", "due_date").agg(
        (F.count(F.lit(1)) - 1).alias("repeated"),
        *[F.count_if(c).alias(n) for n, c in row_checks.items()])
    order = ["null_member", "null_item", "null_due", "checkin_before_checkout", "repeated",
             "late_file", "open_in_year_file", "closed_in_snapshot"]
    totals = grouped.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in order])
    stack = ", ".join(f"'{n}', {n}" for n in order)
    return totals.selectExpr(f"stack({len(order)}, {stack}) as (check, rows)")
