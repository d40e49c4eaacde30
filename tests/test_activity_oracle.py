"""Activity reports against their reference SQL at sf0.01."""

import pytest

from tests.compare import assert_same
from tooltally.plans import activity, common
from tooltally.plans import activity_sql as q

CASES = [
    ("monthly_activity", activity.monthly_activity, q.MONTHLY_ACTIVITY_SQL),
    ("monthly_loan_counts", activity.monthly_loan_counts, q.MONTHLY_LOAN_COUNTS_SQL),
    ("yearly_counts", activity.yearly_counts, q.YEARLY_COUNTS_SQL),
    ("build_checkouts", activity.build_checkouts, q.BUILD_CHECKOUTS_SQL),
    ("distinct_borrowers", activity.distinct_borrowers, q.DISTINCT_BORROWERS_SQL),
    ("lifetime_totals", activity.lifetime_totals, q.LIFETIME_TOTALS_SQL),
    ("loan_durations", activity.loan_durations, q.LOAN_DURATIONS_SQL),
    ("loans_in_period", activity.loans_in_period, q.LOANS_IN_PERIOD_SQL),
    ("return_success_rate", activity.return_success_rate, q.RETURN_SUCCESS_RATE_SQL),
    ("return_success_rate_60", activity.return_success_rate_60, q.RETURN_SUCCESS_RATE_60_SQL),
    ("admin_loan_share", activity.admin_loan_share, q.ADMIN_LOAN_SHARE_SQL),
    ("top_items", activity.top_items, q.TOP_ITEMS_SQL),
    ("opening_hour_slots", activity.opening_hour_slots, q.OPENING_HOUR_SLOTS_SQL),
    ("shift_histogram", activity.shift_histogram, q.SHIFT_HISTOGRAM_SQL),
    ("segment_quality_report", activity.segment_quality_report, q.SEGMENT_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, fn, sql):
    assert_same(fn(spark, sf_dir), sf_dir, sql)


STATS = [
    ("loan_length_stats", activity.loan_length_stats, q.LOAN_LENGTH_STATS_SQL),
    ("basket_size_stats", activity.basket_size_stats, q.BASKET_SIZE_STATS_SQL),
    ("monthly_volume_stats", activity.monthly_volume_stats, q.MONTHLY_VOLUME_STATS_SQL),
    ("loan_days_box_stats", activity.loan_days_box_stats, q.LOAN_DAYS_BOX_STATS_SQL),
    ("basket_size_box_stats", activity.basket_size_box_stats, q.BASKET_SIZE_BOX_STATS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", STATS, ids=[c[0] for c in STATS])
def test_stats_match_reference_sql(spark, sf_dir, name, fn, sql):
    assert_same(fn(spark, sf_dir), sf_dir, sql, places=4)


def test_loans_match_reference_sql(spark, sf_dir):
    assert_same(common.loans(spark, sf_dir), sf_dir, q.LOANS_SQL)
