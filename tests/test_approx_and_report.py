"""Approximate reports against exact answers computed here, and the annual
report against the reports it is built from."""

from __future__ import annotations

import math
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from tooltally.operators import loans as loan_ops
from tooltally.plans import activity, common, report


def test_approx_loan_length_quantiles_rank_error(spark, sf_dir):
    got = {r.year: r for r in activity.approx_loan_length_quantiles(spark, sf_dir).collect()}
    by_year = defaultdict(list)
    for r in loan_ops.loan_durations(common.loans(spark, sf_dir), common.AS_OF).collect():
        by_year[r.checked_out.year].append(r.seconds)
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year].loans == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[year], name)
            assert v in values
            target = math.ceil(p * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            # some rank of the returned value lies within 1% of n of the target
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_monthly_borrowers_error(spark, sf_dir):
    got = {r.month: r for r in activity.approx_monthly_borrowers(spark, sf_dir).collect()}
    exact = {r.month: r for r in common.loans(spark, sf_dir)
             .groupBy(F.trunc("checked_out", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("loans"), F.countDistinct("member_id").alias("b")).collect()}
    assert set(got) == set(exact)
    for m, r in got.items():
        assert r.loans == exact[m].loans
        assert abs(r.borrowers - exact[m].b) <= 0.05 * exact[m].b
        assert r.borrowers <= r.loans


def test_annual_report_agrees_with_reports(spark, sf_dir):
    rows = report.annual_report(spark, sf_dir, year=2024).collect()
    sections = {r.section for r in rows}
    assert sections == {"activity", "signups", "demographics", "retention", "losses", "revenue"}
    yearly = {r.year: r for r in activity.yearly_counts(spark, sf_dir).collect()}
    loans_2024 = [r.value for r in rows if r.metric == "loans_in_year"]
    assert loans_2024 == [float(yearly[2024].loans)]
    monthly = sum(r.value for r in rows if r.section == "activity" and r.metric == "loans")
    assert monthly == yearly[2024].loans
    folder = tempfile.mkdtemp(prefix="report-")
    charts = report.write_annual_report(report.annual_report(spark, sf_dir, year=2024), folder)
    assert charts and all(open(c).read().startswith("<svg") for c in charts)
