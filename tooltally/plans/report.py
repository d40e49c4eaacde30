"""The yearly board report, assembled from the other reports.

The report is one long table: ``section`` (activity, signups, demographics,
retention, losses, revenue), ``metric``, ``label`` (a month, band or category,
or null) and ``value``. Sections are small aggregates, so the union is cheap;
:func:`write_annual_report` saves one CSV per section plus a bar chart (SVG)
per charted series for the board pack.
"""

from __future__ import annotations

import datetime as dt
import html
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.operators import loans as loan_ops
from tooltally.operators import members as mem
from tooltally.operators import overdue as od
from tooltally.operators import renewals as ren
from tooltally.operators import revenue as rev
from tooltally.plans import common

COLUMNS = ["section", "metric", "label", "value"]


def _rows(df: DataFrame, section: str, metric: str, label, value) -> DataFrame:
    lab = label if label is not None else F.lit(None)
    return df.select(F.lit(section).alias("section"), F.lit(metric).alias("metric"),
                     lab.cast("string").alias("label"), value.cast("double").alias("value"))


def annual_report(spark: SparkSession, base: str, year: int = 2024, as_of: str = common.AS_OF) -> DataFrame:
    """Board report for ``year``: monthly activity and sign-ups, yearly
    totals, demographics of included members, retention, losses and fee
    revenue."""
    loans = common.loans(spark, base)
    checkouts = loan_ops.build_checkouts(loans)
    members = common.members(spark, base)
    typed = common.typed_ledger(spark, base)
    in_year = F.year("month") == year

    activity = loan_ops.monthly_activity(loans, checkouts).filter(in_year)
    yearly = loan_ops.yearly_counts(loans, checkouts).filter(F.col("year") == year)
    borrowers = (loans.filter(F.year("checked_out") == year)
                 .agg(F.countDistinct("member_id").alias("v")))
    funnel = mem.signup_funnel_monthly(members, f"{year}-01-01", f"{year}-12-01")
    sexes = mem.sex_distribution(members)
    ages = mem.age_distribution(members)
    races = mem.race_distribution(members)
    lifetime = mem.lifetime_renewal_rate(members, as_of)
    trailing = ren.trailing_renewal_rate(ren.renewal_log(typed), as_of).filter(in_year)
    classified = od.classify_unreturned(common.inventory(spark, base), loans, as_of)
    losses = od.loss_rates(classified, loans)
    fees = rev.fee_revenue_by_year(typed).filter(F.col("year") == year)

    parts = [
        _rows(activity, "activity", "loans", F.col("month"), F.col("loans")),
        _rows(activity, "activity", "checkouts", F.col("month"), F.col("checkouts")),
        _rows(yearly, "activity", "loans_in_year", None, F.col("loans")),
        _rows(yearly, "activity", "checkouts_in_year", None, F.col("checkouts")),
        _rows(borrowers, "activity", "borrowers_in_year", None, F.col("v")),
        _rows(funnel, "signups", "signups", F.col("month"), F.col("signups")),
        _rows(funnel, "signups", "activations", F.col("month"), F.col("activations")),
        _rows(sexes, "demographics", "sex_pct", F.col("sex"), F.col("pct")),
        _rows(ages, "demographics", "age_pct", F.col("band"), F.col("pct")),
        _rows(races.filter(F.col("answer")), "demographics", "race_pct", F.col("race"), F.col("pct")),
        _rows(lifetime, "retention", "lifetime_renewal_rate", None, F.col("rate")),
        _rows(trailing, "retention", "trailing_renewal_rate", F.col("month"), F.col("rate")),
        _rows(losses, "losses", "unreturned_share", None, F.col("rate_all")),
        _rows(losses, "losses", "unreturned_share_of_loaned", None, F.col("rate_loaned")),
        _rows(fees, "revenue", "fee_payments", F.col("kind"), F.col("payment")),
        _rows(fees, "revenue", "fee_discounts", F.col("kind"), F.col("discount")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*COLUMNS)


# Series drawn as bar charts: (section, metric).
CHARTS = [("activity", "loans"), ("activity", "checkouts"), ("signups", "signups"),
          ("signups", "activations"), ("demographics", "age_pct"), ("demographics", "sex_pct"),
          ("retention", "trailing_renewal_rate")]


def write_annual_report(report: DataFrame, folder: str) -> list[str]:
    """Save each section as a CSV folder and each charted series as an SVG
    bar chart in ``folder`` (a local or mounted path); returns the chart files.

    The report is a few hundred rows of aggregates, so the charts are drawn
    from its collected rows.
    """
    for section in [r["section"] for r in report.select("section").distinct().collect()]:
        (report.filter(F.col("section") == section).coalesce(1).write.mode("errorifexists")
         .option("header", True).csv(os.path.join(folder, f"{section}-{_stamp()}")))
    rows = report.collect()
    stamp = _stamp()
    charts = []
    for section, metric in CHARTS:
        points = sorted((str(r["label"]), r["value"]) for r in rows
                        if r["section"] == section and r["metric"] == metric and r["value"] is not None)
        if points:
            path = os.path.join(folder, f"{section}-{metric}-{stamp}.svg")
            with open(path, "x", encoding="utf-8") as fh:
                fh.write(bar_chart_svg(f"{section}: {metric}", points))
            charts.append(path)
    return charts


def bar_chart_svg(title: str, points: list[tuple[str, float]], width: int = 640, height: int = 320) -> str:
    """A plain SVG bar chart of labelled values."""
    top = max((v for _, v in points), default=0) or 1.0
    pad, base = 40, height - 60
    step = (width - 2 * pad) / max(len(points), 1)
    bars = []
    for i, (label, value) in enumerate(points):
        h = max(value, 0) / top * (base - pad)
        x = pad + i * step
        bars.append(f'<rect x="{x:.1f}" y="{base - h:.1f}" width="{step * 0.8:.1f}" height="{h:.1f}" '
                    f'fill="#4e79a7"><title>{html.escape(label)}: {value:g}</title></rect>')
        bars.append(f'<text x="{x + step * 0.4:.1f}" y="{base + 14}" font-size="9" text-anchor="end" '
                    f'transform="rotate(-45 {x + step * 0.4:.1f} {base + 14})">{html.escape(label)}</text>')
    return (f'<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="{height}">'
            f'<text x="{pad}" y="24" font-size="14">{html.escape(title)}</text>'
            f'<line x1="{pad}" y1="{base}" x2="{width - pad}" y2="{base}" stroke="#333"/>'
            + "".join(bars) + "</svg>")


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


__all__ = ["annual_report", "write_annual_report", "bar_chart_svg"]
