"""Overdue and loss reports against their reference SQL at sf0.01."""

import pytest

from tests.compare import assert_same
from tooltally.plans import overdue, warehouse
from tooltally.plans import overdue_sql as q

CASES = [
    ("classify_unreturned", overdue.classify_unreturned, q.CLASSIFY_UNRETURNED_SQL),
    ("loss_breakdown", overdue.loss_breakdown, q.LOSS_BREAKDOWN_SQL),
    ("loss_rates", overdue.loss_rates, q.LOSS_RATES_SQL),
    ("suspicious_loss_notes", overdue.suspicious_loss_notes, q.SUSPICIOUS_LOSS_NOTES_SQL),
    ("overdue_contact_list", overdue.overdue_contact_list, q.OVERDUE_CONTACT_LIST_SQL),
    ("recent_overdue_rates", overdue.recent_overdue_rates, q.RECENT_OVERDUE_RATES_SQL),
    ("top_overdue_members", overdue.top_overdue_members, q.TOP_OVERDUE_MEMBERS_SQL),
    ("overdue_per_member_box_stats", overdue.overdue_per_member_box_stats, q.OVERDUE_PER_MEMBER_BOX_STATS_SQL),
    ("trailing_overdue_rate", overdue.trailing_overdue_rate, q.TRAILING_OVERDUE_RATE_SQL),
    ("loss_outlook", overdue.loss_outlook, q.LOSS_OUTLOOK_SQL),
    ("reassign_overdue_members", warehouse.reassign_overdue_members, q.REASSIGN_OVERDUE_MEMBERS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, fn, sql):
    assert_same(fn(spark, sf_dir), sf_dir, sql)


def test_shuffled_worklist_order(spark, sf_dir):
    assert_same(overdue.shuffled_worklist(spark, sf_dir), sf_dir, q.SHUFFLED_WORKLIST_SQL, ordered=True)
