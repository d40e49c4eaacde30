"""Member reports against their reference SQL at sf0.01."""

import pytest

from tests.compare import assert_same
from tooltally.plans import people, warehouse
from tooltally.plans import people_sql as q

CASES = [
    ("sex_distribution", people.sex_distribution, q.SEX_DISTRIBUTION_SQL),
    ("age_distribution", people.age_distribution, q.AGE_DISTRIBUTION_SQL),
    ("age_distribution_birth_years", people.age_distribution_birth_years, q.AGE_DISTRIBUTION_BIRTH_YEARS_SQL),
    ("race_distribution", people.race_distribution, q.RACE_DISTRIBUTION_SQL),
    ("membership_type_audit", people.membership_type_audit, q.MEMBERSHIP_TYPE_AUDIT_SQL),
    ("lifetime_renewal_rate", people.lifetime_renewal_rate, q.LIFETIME_RENEWAL_RATE_SQL),
    ("signup_funnel_monthly", people.signup_funnel_monthly, q.SIGNUP_FUNNEL_MONTHLY_SQL),
    ("signup_funnel_yearly", people.signup_funnel_yearly, q.SIGNUP_FUNNEL_YEARLY_SQL),
    ("zombie_members", people.zombie_members, q.ZOMBIE_MEMBERS_SQL),
    ("member_recency", people.member_recency, q.MEMBER_RECENCY_SQL),
    ("usage_by_tenure", people.usage_by_tenure, q.USAGE_BY_TENURE_SQL),
    ("ingest_members", warehouse.ingest_members, q.INGEST_MEMBERS_SQL),
    ("ingest_admins", warehouse.ingest_admins, q.INGEST_ADMINS_SQL),
    ("apply_member_patches", warehouse.apply_member_patches, q.APPLY_MEMBER_PATCHES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, fn, sql):
    assert_same(fn(spark, sf_dir), sf_dir, sql)
