"""Member reports: demographics, sign-ups, retention, outreach lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tooltally.operators import members as mem
from tooltally.plans import common

YEARS = tuple(range(2016, 2025))


def sex_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Members per recorded sex with percentages."""
    return mem.sex_distribution(common.members(spark, base))


def age_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Members per age band, four-digit ages read by their last two digits."""
    return mem.age_distribution(common.members(spark, base))


def age_distribution_birth_years(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Members per age band, four-digit ages read as birth years."""
    return mem.age_distribution(common.members(spark, base), birth_years=True, as_of=as_of)


def race_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Answers to the race questions as shares of included members."""
    return mem.race_distribution(common.members(spark, base))


def membership_type_audit(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Types among never-activated and among expired paying members."""
    return mem.membership_type_audit(common.members(spark, base), as_of)


def lifetime_renewal_rate(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """One minus expired over members activated over a year ago."""
    return mem.lifetime_renewal_rate(common.members(spark, base), as_of)


def signup_funnel_monthly(spark: SparkSession, base: str, start: str = "2016-01-01",
                          end: str = "2024-12-01") -> DataFrame:
    """Online sign-ups and in-person activations per month."""
    return mem.signup_funnel_monthly(common.members(spark, base), start, end)


def signup_funnel_yearly(spark: SparkSession, base: str, years=YEARS) -> DataFrame:
    """Sign-ups and activations per year for members who signed up in ``years``."""
    return mem.signup_funnel_yearly(common.members(spark, base), years)


def zombie_members(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Paid, activated new members who never borrowed."""
    return mem.zombie_members(common.members(spark, base), common.loans(spark, base),
                              common.typed_ledger(spark, base), as_of)


def member_recency(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Members by whole years since their last checkout."""
    return mem.member_recency(common.members(spark, base), common.checkouts(spark, base), as_of)


def usage_by_tenure(spark: SparkSession, base: str, as_of: str = common.AS_OF) -> DataFrame:
    """Box-plot figures of yearly checkout rate per year of tenure."""
    return mem.usage_by_tenure(common.members(spark, base), common.checkouts(spark, base), as_of)

