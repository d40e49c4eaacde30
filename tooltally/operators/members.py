"""Member reports (demographics, sign-ups, retention) and member-table updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tooltally.functions import timefns as tf
from tooltally.functions.stats import pct, ratio
from tooltally.operators.cleaning import RACE_COLUMNS
from tooltally.operators.stats import box_stats

# Membership types that pay for a term (the five types with a fixed length).
PAID_TYPES = ["regular", "Standard (Annual)", "Flexible", "Sustaining (Annual)", "Standard (Monthly)"]
PROSPECTIVE = "Prospective"
ID_CHECK = "Request_CheckIDAddressPhoneDOB"
OVERDUE_TYPE = "ExtremelyOverdueItems"
PATCHABLE = ["membership_type", "expiration", "note", "warning"]
AGE_BANDS = ["0-19", "20-29", "30-39", "40-49", "50-59", "60-69", "70+", "unknown"]


def excluding_type(members: DataFrame, membership_type: str) -> DataFrame:
    """Members whose type is not ``membership_type``; null types are kept."""
    return members.filter(F.col("membership_type").isNull() | (F.col("membership_type") != membership_type))


def _total_share(counts: DataFrame, total: Column | None = None) -> DataFrame:
    # ``counts`` is an aggregate with a handful of rows, so a window over all
    # of it is cheap.
    whole = total if total is not None else F.sum("members").over(Window.partitionBy())
    return counts.withColumn("pct", pct(F.col("members"), whole, 2))


def sex_distribution(members: DataFrame) -> DataFrame:
    """Members per recorded sex (null as ``unknown``) with percentages."""
    counts = (excluding_type(members, ID_CHECK)
              .groupBy(F.coalesce("sex", F.lit("unknown")).alias("sex"))
              .agg(F.count(F.lit(1)).alias("members")))
    return _total_share(counts)


def age_value(age: Column, birth_years: bool = False, report_year: int | None = None) -> Column:
    """Two-digit age of a member, or null.

    Ages 10 to 99 are taken as they are. A four-digit value is read by its last
    two digits, or with ``birth_years`` as a birth year relative to
    ``report_year`` (kept when 0 to 120). Anything else is unknown.
    """
    four = (age >= 1000) & (age <= 9999)
    if birth_years:
        derived = F.lit(report_year) - age
        from_four = F.when((derived >= 0) & (derived <= 120), derived)
    else:
        from_four = age % 100
    return F.when((age >= 10) & (age <= 99), age).when(four, from_four)


def age_band(value: Column) -> Column:
    return (F.when(value.isNull(), "unknown").when(value < 20, "0-19").when(value < 30, "20-29")
            .when(value < 40, "30-39").when(value < 50, "40-49").when(value < 60, "50-59")
            .when(value < 70, "60-69").otherwise("70+"))


def age_distribution(members: DataFrame, birth_years: bool = False, as_of=None) -> DataFrame:
    """Members per age band with percentages, in one aggregation pass."""
    year = tf.parse_instant(as_of).year if as_of is not None else None
    band = age_band(age_value(F.col("age"), birth_years, year))
    agg = excluding_type(members, ID_CHECK).agg(
        F.count(F.lit(1)).alias("_all"), *[F.count_if(band == b).alias(f"_b{i}") for i, b in enumerate(AGE_BANDS)])
    stack = ", ".join(f"'{b}', _b{i}" for i, b in enumerate(AGE_BANDS))
    rows = agg.selectExpr(f"stack({len(AGE_BANDS)}, {stack}) as (band, members)", "_all")
    return rows.filter(F.col("members") > 0).select(
        "band", F.col("members").cast("bigint"), pct(F.col("members"), F.col("_all"), 2).alias("pct"))


def race_distribution(members: DataFrame) -> DataFrame:
    """Answers to the seven multi-select race questions as shares of all
    included members, plus the share who answered any."""
    included = excluding_type(members, ID_CHECK)
    aggs = [F.count(F.lit(1)).alias("_all"),
            F.count_if(F.coalesce(*[F.col(c) for c in RACE_COLUMNS]).isNotNull()).alias("_any")]
    cells = []
    for c in RACE_COLUMNS:
        short = c[len("race_"):]
        for answer in (True, False):
            name = f"_{short}_{'t' if answer else 'f'}"
            aggs.append(F.count_if(F.col(c) == F.lit(answer)).alias(name))
            cells.append(f"'{short}', {str(answer).lower()}, {name}")
    cells.append("'any', true, _any")
    rows = included.agg(*aggs).selectExpr(f"stack({len(cells)}, {', '.join(cells)}) as (race, answer, members)",
                                          "_all")
    return rows.filter((F.col("members") > 0) | (F.col("race") == "any")).select(
        "race", "answer", F.col("members").cast("bigint"), pct(F.col("members"), F.col("_all"), 2).alias("pct"))


def membership_type_audit(members: DataFrame, as_of) -> DataFrame:
    """Membership types among never-activated members and among expired
    non-prospective members."""
    never = members.filter(F.col("activated").isNull()).select(
        F.lit("never_activated").alias("audit"), "membership_type")
    expired = (excluding_type(members, PROSPECTIVE)
               .filter(F.col("expiration") < F.to_date(tf.ntz(as_of)))
               .select(F.lit("expired").alias("audit"), "membership_type"))
    return never.unionByName(expired).distinct()


def lifetime_renewal_rate(members: DataFrame, as_of) -> DataFrame:
    """1 - expired ÷ members activated over 52 weeks ago (non-prospective)."""
    t = tf.ntz(as_of)
    agg = excluding_type(members, PROSPECTIVE).agg(
        F.count_if(F.col("expiration") < F.to_date(t)).alias("expired"),
        F.count_if(tf.midnight(F.col("activated")) < t - tf.weeks(52)).alias("eligible"))
    return agg.select("expired", "eligible", (F.lit(1.0) - ratio(F.col("expired"), F.col("eligible"))).alias("rate"))


def signup_funnel_monthly(members: DataFrame, start: str, end: str) -> DataFrame:
    """Sign-ups (created) and activations per month from ``start`` to
    ``end``; each series is 0 inside its own span and null outside it."""
    lo, hi = tf.date_lit(start), tf.date_lit(end)

    def series(col: str, name: str) -> DataFrame:
        m = tf.month_start(col)
        return (members.filter((m >= lo) & (m <= hi)).groupBy(m.alias("month"))
                .agg(F.count(F.lit(1)).alias(name)))

    spine = members.sparkSession.range(1).select(F.explode(tf.month_spine(lo, hi)).alias("month"))
    joined = spine.join(series("created", "signups"), "month", "left").join(
        series("activated", "activations"), "month", "left")
    # The spine holds one row per month of the report range.
    everything = Window.partitionBy()
    out = joined
    for name in ("signups", "activations"):
        first = F.min(F.when(F.col(name).isNotNull(), F.col("month"))).over(everything)
        last = F.max(F.when(F.col(name).isNotNull(), F.col("month"))).over(everything)
        out = out.withColumn(name, F.when((F.col("month") >= first) & (F.col("month") <= last),
                                          F.coalesce(F.col(name), F.lit(0))).cast("bigint"))
    return out.select("month", "signups", "activations")


def signup_funnel_yearly(members: DataFrame, years: Sequence[int]) -> DataFrame:
    """Sign-ups and activations per year among members who signed up in
    ``years`` and were activated in one of them, or not at all."""
    ys = sorted(set(int(y) for y in years))
    kept = members.filter(F.year("created").isin(ys)
                          & (F.col("activated").isNull() | F.year("activated").isin(ys)))
    signups = kept.groupBy(F.year("created").alias("year")).agg(F.count(F.lit(1)).alias("signups"))
    acts = (kept.filter(F.col("activated").isNotNull()).groupBy(F.year("activated").alias("year"))
            .agg(F.count(F.lit(1)).alias("activations")))
    spine = (members.sparkSession.range(1)
             .select(F.explode(F.array(*[F.lit(y) for y in ys])).alias("year"))
             .select(F.col("year").cast("int").alias("year")))
    return spine.join(signups, "year", "left").join(acts, "year", "left").select(
        "year", F.coalesce("signups", F.lit(0)).cast("bigint").alias("signups"),
        F.coalesce("activations", F.lit(0)).cast("bigint").alias("activations"))


def zombie_members(members: DataFrame, loans: DataFrame, ledger: DataFrame, as_of,
                   min_days: int = 20) -> DataFrame:
    """Paying, activated members flagged new who paid a membership fee but
    never borrowed, so volunteers can reach out."""
    t = tf.ntz(as_of)
    candidates = members.filter(
        F.col("membership_type").isin(PAID_TYPES)
        & F.coalesce(F.col("warning").contains("This member is new"), F.lit(False))
        & F.col("activated").isNotNull()
        & (tf.midnight(F.col("activated")) < t - tf.days(min_days)))
    # Distinct ids first: deduplicated map-side, so a very busy account sends
    # one row per task to the join instead of all its loans.
    fee_payers = ledger.filter(F.col("transaction_type") == "Membership Fee").select("member_id").distinct()
    borrowers = loans.select("member_id").distinct()
    return (candidates.join(borrowers, "member_id", "left_anti")
            .join(fee_payers, "member_id", "left_semi")
            .select("member_id", "membership_type", "activated"))


def member_recency(members: DataFrame, checkouts: DataFrame, as_of, start: str = "2016-01-01",
                   end: str = "2024-01-01") -> DataFrame:
    """Members by whole years since their last checkout in [start, end);
    members without one form the row with null years."""
    last = (checkouts.filter((F.col("checked_out") >= tf.ntz(start)) & (F.col("checked_out") < tf.ntz(end)))
            .groupBy("member_id").agg(F.max("checked_out").alias("_last")))
    day_count = F.bround(tf.seconds_between(F.col("_last"), tf.ntz(as_of)) / F.lit(86400.0), 0)
    years = F.floor(day_count / F.lit(365.25)).cast("bigint")
    return (excluding_type(members, ID_CHECK).select("member_id").join(last, "member_id", "left")
            .groupBy(years.alias("years")).agg(F.count(F.lit(1)).alias("members")))


def usage_by_tenure(members: DataFrame, checkouts: DataFrame, as_of, skip_year: int = 2015) -> DataFrame:
    """Box-plot figures of yearly checkout rates by whole years since
    activation (checkouts of ``skip_year`` left out)."""
    counted = (checkouts.filter(F.year("checked_out") != skip_year)
               .groupBy("member_id").agg(F.count(F.lit(1)).alias("_co")))
    m = (excluding_type(members, PROSPECTIVE).filter(F.col("activated").isNotNull())
         .select("member_id", F.datediff(F.to_date(tf.ntz(as_of)), F.col("activated")).alias("_days"))
         .join(counted, "member_id", "left"))
    rate = F.when((F.col("_co").isNotNull()) & (F.col("_days") > 0),
                  F.lit(365.0) * F.col("_co") / F.col("_days"))
    rated = m.select(F.floor(F.col("_days") / 365).cast("bigint").alias("tenure"), rate.alias("rate"))
    return box_stats(rated, ["tenure"], F.col("rate"))


def _changed(before: DataFrame, cols: Sequence[str]) -> Column:
    diff = F.lit(False)
    for c in cols:
        diff = diff | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return diff


def apply_member_patches(members: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge requested edits into members: per member and field the latest
    request wins (ties by larger request id); a null value clears the field;
    an unparseable expiration leaves it unchanged.

    Returns the merged members (with ``changed``) and the ignored patches
    (unknown member or field) with a ``reason``.
    """
    known_field = F.col("field").isin(PATCHABLE)
    known_member = patches.join(members.select("member_id"), "member_id", "left_semi")
    ignored = (patches.join(members.select("member_id"), "member_id", "left_anti")
               .withColumn("reason", F.lit("unknown member"))
               .unionByName(known_member.filter(~known_field).withColumn("reason", F.lit("unknown field"))))
    winners = (known_member.filter(known_field).groupBy("member_id", "field")
               .agg(F.max(F.struct("requested_at", "request_id", "value")).alias("_w"))
               .select("member_id", "field", F.col("_w.value").alias("value")))
    wide = winners.groupBy("member_id").agg(
        *[F.max(F.when(F.col("field") == f, True)).alias(f"_has_{f}") for f in PATCHABLE],
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f"_val_{f}") for f in PATCHABLE])
    merged = members.join(wide, "member_id", "left")
    for f in PATCHABLE:
        merged = merged.withColumn(f"_old_{f}", F.col(f))
    good_date = F.col("_val_expiration").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    new_exp = F.col("_val_expiration").try_cast("date")
    merged = (merged
              .withColumn("membership_type", F.when(F.col("_has_membership_type"), F.col("_val_membership_type"))
                          .otherwise(F.col("membership_type")))
              .withColumn("note", F.when(F.col("_has_note"), F.col("_val_note")).otherwise(F.col("note")))
              .withColumn("warning", F.when(F.col("_has_warning"), F.col("_val_warning")).otherwise(F.col("warning")))
              .withColumn("expiration", F.when(F.col("_has_expiration") & F.col("_val_expiration").isNull(),
                                               F.lit(None).cast("date"))
                          .when(F.col("_has_expiration") & good_date & new_exp.isNotNull(), new_exp)
                          .otherwise(F.col("expiration"))))
    out = merged.withColumn("changed", _changed(merged, PATCHABLE)).select(*members.columns, "changed")
    return out, ignored


def reassign_members(members: DataFrame, member_ids: DataFrame, new_type: str = OVERDUE_TYPE) -> DataFrame:
    """Move the listed members to ``new_type`` with no expiry; ``changed``
    marks rows whose type or expiration differs from before."""
    listed = member_ids.select("member_id").distinct().withColumn("_listed", F.lit(True))
    m = (members.join(listed, "member_id", "left")
         .withColumn("_old_membership_type", F.col("membership_type"))
         .withColumn("_old_expiration", F.col("expiration")))
    m = (m.withColumn("membership_type", F.when(F.col("_listed"), F.lit(new_type)).otherwise(F.col("membership_type")))
         .withColumn("expiration", F.when(F.col("_listed"), F.lit(None).cast("date")).otherwise(F.col("expiration"))))
    return m.withColumn("changed", _changed(m, ["membership_type", "expiration"])).select(*members.columns, "changed")
