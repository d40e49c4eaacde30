"""Plan checks: reports stay in the JVM (no Python evaluation nodes), loans
are chained after two shuffles, building a report runs no query, and filters reach scans."""

from __future__ import annotations

import contextlib
import inspect
import io
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tooltally.operators import cleaning, inventory, planning
from tooltally.operators import loans as loan_ops
from tooltally.plans import activity, ledger, overdue, people, stock
from tooltally.sources.tables import LEDGER_COLUMNS

MODULES = [activity, ledger, overdue, people, stock]
REPORTS = [(m.__name__.rsplit(".", 1)[-1] + "." + name, fn) for m in MODULES
           for name, fn in inspect.getmembers(m, inspect.isfunction)
           if fn.__module__ == m.__name__ and not name.startswith("_")
           and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name,fn", REPORTS, ids=[r[0] for r in REPORTS])
def test_no_python_evaluation(spark, small_dir, name, fn):
    text = plan_text(fn(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, f"{name} plans {node}"


def test_loans_shuffle_by_month_then_pair(spark, small_dir):
    text = plan_text(activity.loan_durations(spark, small_dir))
    assert text.count("Exchange hashpartitioning(member_id") == 2
    assert "ReadSchema: struct<member_id:string,item_id:bigint,checked_out:timestamp_ntz" in text


def test_loans_are_chained_without_aggregation_tables(spark, small_dir):
    assert "Aggregate" not in plan_text(activity.loan_durations(spark, small_dir))


def tasks_as_rows_grow(spark, build, keys: str) -> tuple[list[int], list[int]]:
    """Partitions of each shuffle by ``keys`` that ``build`` plans over a table, and over the same table with four times the rows."""
    folder = tempfile.mkdtemp(prefix="plans-")
    rows = spark.range(20_000).selectExpr(
        "cast(id AS string) AS member_id", "id AS item_id", "timestamp_ntz '2020-01-01' + make_dt_interval(0, 0, id) AS checked_out",
        "cast(NULL AS timestamp_ntz) AS checked_in", "cast(NULL AS timestamp_ntz) AS due_date", "'loans-2020.csv' AS source_file", "id AS line_no")
    settings = {"spark.sql.files.maxPartitionBytes": "50k", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    tasks = []
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for _ in range(2):
            for _ in range(1 + 3 * len(tasks)):
                rows.coalesce(1).write.mode("append").parquet(folder)
            text = plan_text(build(spark.read.parquet(folder)))
            tasks.append([int(n) for n in re.findall(rf"Exchange hashpartitioning\({keys}, (\d+)\)", text)])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    return tuple(tasks)


def test_tasks_that_chain_loans_grow_with_the_table(spark):
    small, large = tasks_as_rows_grow(spark, loan_ops.consolidate_loans, "member_id.*?")
    assert len(small) == 2 and all(b >= 4 * a for a, b in zip(small, large, strict=True))


def test_tasks_that_group_checkouts_grow_with_the_table(spark):
    small, large = tasks_as_rows_grow(spark, loan_ops.build_checkouts, r"member_id#\d+, checked_out#\d+")
    assert len(small) == 1 and large[0] >= 4 * small[0]


def test_tasks_that_score_items_grow_with_the_table(spark):
    items = spark.range(9).selectExpr("id AS item_id", "'saw' AS name", "'Saws' AS item_type", "1.5 AS estimated_cost",
                                      "'Cash' AS payment_method", "'Loan Fee' AS transaction_type", "2.5 AS payment_amount")
    small, large = tasks_as_rows_grow(spark, lambda loans: planning.item_scorecard(items, loans, items, items, "2025-01-01 00:00"),
                                      r"item_id#\d+L, (?:member_id|year)#\d+")
    # Borrowers, and the days out with their yearly totals.
    assert len(small) == 3 and all(b >= 4 * a for a, b in zip(small, large, strict=True))


STOCK = "id AS item_id", "string(id) AS item_type", "string(id) AS descendant", "1L AS items", "1L AS active"
DAYS_OF_TYPES = r"(?:descendant|item_type)#\d+, day#\d+"


def test_tasks_that_find_peaks_grow_with_the_table(spark):
    stock = spark.range(9).selectExpr(*STOCK)
    small, large = tasks_as_rows_grow(spark, lambda loans: inventory.peak_concurrency(loans, stock, stock), DAYS_OF_TYPES)
    assert len(small) == 2 and all(b >= 4 * a for a, b in zip(small, large, strict=True))


def test_tasks_behind_the_utilization_grow_with_the_table(spark):
    stock = spark.range(9).selectExpr(*STOCK)
    small, large = tasks_as_rows_grow(
        spark, lambda loans: inventory.item_type_utilization(stock, inventory.peak_concurrency(loans, stock, stock)), DAYS_OF_TYPES)
    assert len(small) == 2 and all(b >= 4 * a for a, b in zip(small, large, strict=True))


def test_tasks_that_carry_fee_categories_down_grow_with_the_ledger(spark):
    lines = [F.lit("1").alias(c) if c not in ("source_file", "line_no") else F.col(c) for c in LEDGER_COLUMNS]
    small, large = tasks_as_rows_grow(spark, lambda rows: cleaning.clean_ledger(rows.select(*lines)), r"_block0#\d+, _block1#\d+L")
    assert small and len(small) == len(large) and all(b >= 4 * a for a, b in zip(small, large, strict=True))


def test_overdue_trend_groups_loans_before_spreading_them_over_months(spark, small_dir):
    text = plan_text(overdue.trailing_overdue_rate(spark, small_dir))
    assert "explode" not in text[text.index("Exchange hashpartitioning(span"):]


@pytest.mark.parametrize("name,fn", REPORTS, ids=[r[0] for r in REPORTS])
def test_building_a_report_runs_no_query(spark, small_dir, name, fn, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError(f"{name} runs a query while it is built")

    for action in ("collect", "count", "head", "take", "first", "isEmpty", "toPandas"):
        monkeypatch.setattr(type(spark.range(1)), action, refuse)
    fn(spark, small_dir)
