"""The scheduled run: store loans and checkouts once, then publish the activity
and return reports from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.operators import loans as loan_ops
from tooltally.operators import overdue
from tooltally.plans import common, warehouse
from tooltally.plans.report import bar_chart_svg
from tooltally.session import warehouse_root
from tooltally.sources import sinks


def stored_reports(spark: SparkSession, root: str, as_of: str = common.AS_OF) -> dict[str, DataFrame]:
    """The reports over the loans and checkouts stored under ``root``."""
    loans = sinks.read_current(spark, root, "loans").select(*loan_ops.LOAN_COLUMNS)
    checkouts = sinks.read_current(spark, root, "checkouts")
    return {
        "monthly_activity": loan_ops.monthly_activity(loans, checkouts),
        "yearly_counts": loan_ops.yearly_counts(loans, checkouts),
        "return_success_rate": loan_ops.return_success(loans, as_of),
        "trailing_overdue_rate": overdue.trailing_overdue_rate(loans, as_of),
    }


def publish_reports(spark: SparkSession, base: str, as_of: str = common.AS_OF,
                    target: str | None = None) -> DataFrame:
    """Build and store loans and checkouts, publish each report as a headed CSV
    and a chart, and return all figures: one row per report, period and measure.

    Each run publishes new versions of ``published/<report>`` (CSV) and
    ``published/<report>-chart`` (SVG text); readers take the newest committed.
    """
    root = target or warehouse_root(spark)
    warehouse.ingest_loans(spark, base, root)
    parts = []
    for name, report in stored_reports(spark, root, as_of).items():
        # A row per month or year: small enough for one file and a chart.
        report = spark.read.parquet(sinks.replace_table(report, root, f"reports/{name}"))
        csv = sinks.new_version(root, f"published/{name}")
        warehouse.write_csv_report(report, csv, order_by=report.columns[:1])
        sinks.commit(spark, root, f"published/{name}", csv)
        period, measure = report.columns[:2]
        points = [(str(r[0]), float(r[1])) for r in report.select(period, measure).orderBy(period).collect()
                  if r[1] is not None]
        chart = sinks.new_version(root, f"published/{name}-chart")
        svg = spark.createDataFrame([(bar_chart_svg(f"{name}: {measure}", points),)], "svg string")
        svg.coalesce(1).write.mode("errorifexists").text(chart)
        sinks.commit(spark, root, f"published/{name}-chart", chart)
        date = F.make_date(F.col(period), F.lit(1), F.lit(1)) if period == "year" else F.col(period)
        parts.append(report.select(F.lit(name).alias("report"), date.alias("period"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in report.columns[1:]]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
