"""Stock and ledger reports against their reference SQL at sf0.01."""

import pytest

from tests.compare import assert_same
from tooltally.plans import ledger, stock, warehouse
from tooltally.plans import ledger_sql as lq
from tooltally.plans import stock_sql as sq

CASES = [
    ("ingest_item_types", warehouse.ingest_item_types, sq.INGEST_ITEM_TYPES_SQL),
    ("type_descendants", stock.type_descendants, sq.TYPE_DESCENDANTS_SQL),
    ("type_closure", stock.type_closure, sq.TYPE_CLOSURE_SQL),
    ("types_in_inventory", stock.types_in_inventory, sq.TYPES_IN_INVENTORY_SQL),
    ("item_type_labels", stock.item_type_labels, sq.ITEM_TYPE_LABELS_SQL),
    ("enrich_loans", stock.enrich_loans, sq.ENRICH_LOANS_SQL),
    ("item_type_stock", stock.item_type_stock, sq.ITEM_TYPE_STOCK_SQL),
    ("item_type_stock_full_depth", stock.item_type_stock_full_depth, sq.ITEM_TYPE_STOCK_FULL_DEPTH_SQL),
    ("peak_concurrency", stock.peak_concurrency, sq.PEAK_CONCURRENCY_SQL),
    ("item_type_utilization", stock.item_type_utilization, sq.ITEM_TYPE_UTILIZATION_SQL),
    ("item_type_loan_counts", stock.item_type_loan_counts, sq.ITEM_TYPE_LOAN_COUNTS_SQL),
    ("seasonal_popularity", stock.seasonal_popularity, sq.SEASONAL_POPULARITY_SQL),
    ("available_items_by_type", stock.available_items_by_type, sq.AVAILABLE_ITEMS_BY_TYPE_SQL),
    ("maintenance_priority", stock.maintenance_priority, sq.MAINTENANCE_PRIORITY_SQL),
    ("ingest_ledger", warehouse.ingest_ledger, lq.INGEST_LEDGER_SQL),
    ("ledger_parse_errors", ledger.ledger_parse_errors, lq.LEDGER_PARSE_ERRORS_SQL),
    ("revenue_by_type", ledger.revenue_by_type, lq.REVENUE_BY_TYPE_SQL),
    ("fee_revenue_by_year", ledger.fee_revenue_by_year, lq.FEE_REVENUE_BY_YEAR_SQL),
    ("fee_revenue_by_year_other_late", ledger.fee_revenue_by_year_other_late,
     lq.FEE_REVENUE_BY_YEAR_OTHER_LATE_SQL),
    ("donation_distribution", ledger.donation_distribution, lq.DONATION_DISTRIBUTION_SQL),
    ("member_lookup", ledger.member_lookup, lq.MEMBER_LOOKUP_SQL),
    ("renewal_log", ledger.renewal_log, lq.RENEWAL_LOG_SQL),
    ("renewal_log_carry", ledger.renewal_log_carry, lq.RENEWAL_LOG_CARRY_SQL),
    ("membership_movement", ledger.membership_movement, lq.MEMBERSHIP_MOVEMENT_SQL),
    ("item_scorecard", stock.item_scorecard, sq.ITEM_SCORECARD_SQL),
    ("types_borrowed_together", stock.types_borrowed_together, sq.TYPES_BORROWED_TOGETHER_SQL),
    ("usage_by_membership", ledger.usage_by_membership, lq.USAGE_BY_MEMBERSHIP_SQL),
    ("trailing_renewal_rate", ledger.trailing_renewal_rate, lq.TRAILING_RENEWAL_RATE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, fn, sql):
    assert_same(fn(spark, sf_dir), sf_dir, sql)


def test_forecast_beats_repeating_last_year(spark, sf_dir):
    rows = stock.type_demand_forecast(spark, sf_dir).collect()
    assert len({(r.item_type, r.month) for r in rows}) == len(rows) and len(rows) % 12 == 0
    assert all(r.forecast >= 0 for r in rows)
    assert sum(abs(r.forecast - r.actual) for r in rows) <= sum(abs(r.last_year - r.actual) for r in rows)


def test_forecast_ignores_loans_after_cutoff(spark, sf_dir):
    from tooltally.operators import planning
    from tooltally.plans import common

    loans, inventory = common.loans(spark, sf_dir), common.inventory(spark, sf_dir)
    cutoff = "2022-07-01 00:00"
    full = planning.type_demand_forecast(loans, inventory, cutoff)
    cut = planning.type_demand_forecast(loans.filter("checked_out < '2022-07-01'"), inventory, cutoff)
    key = ["item_type", "month", "forecast", "last_year"]
    assert sorted(map(tuple, full.select(key).collect())) == sorted(map(tuple, cut.select(key).collect()))
