"""Branches keep their own members and items, and agree with a library that is processed alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from tooltally.operators.cleaning import clean_ledger
from tooltally.plans import activity, branches
from tooltally.sources import landing, sinks
from tooltally.sources.tables import read_table


def test_each_branch_counts_as_if_alone(spark, small_dir, tmp_path):
    files = read_table(spark, small_dir, "export_files")
    first = files.agg(F.min(F.regexp_extract("path", "^(.*)/", 1))).first()[0]
    own = files.filter(F.col("path").startswith(first + "/"))
    twin = own.withColumn("path", F.regexp_replace("path", "^.*/", "twin/"))
    root, folder, landed = (str(tmp_path / n) for n in ("warehouse", "exports", "landed"))
    branches.store_branches(own.unionByName(twin), root)
    stored = {t: sinks.read_current(spark, root, f"branches/{t}") for t in ("members", "loans", "checkouts", "ledger", "inventory", "item_types")}
    rows = branches.compare_branches(*[stored[t] for t in ("members", "loans", "checkouts", "ledger")]).collect()
    by_branch = {b: {r.year: r[2:] for r in rows if r.branch == b} for b in (first, "twin")}
    assert by_branch[first] == by_branch["twin"] and len(rows) == 2 * len(by_branch["twin"]) > 2

    # The same library alone, from files on disk.
    (tmp_path / "exports").mkdir()
    for f in own.collect():
        (tmp_path / "exports" / f.path.rpartition("/")[2]).write_bytes(f.content.encode())
    landing.land_exports(spark, folder, landed)
    counts = {r.year: (r.loans, r.checkouts) for r in activity.yearly_counts(spark, landed).collect()}
    assert {y: r[:2] for y, r in by_branch[first].items() if r[0]} == counts
    activations = read_table(spark, landed, "members").filter("activated is not null").groupBy(F.year("activated").alias("y")).count()
    assert {y: r[3] for y, r in by_branch[first].items() if r[3]} == {r.y: r["count"] for r in activations.collect()}
    lines = clean_ledger(read_table(spark, landed, "ledger").filter("ts is not null"))
    assert stored["ledger"].filter("branch = 'twin'").drop("branch").exceptAll(lines).isEmpty()
    assert stored["ledger"].count() == 2 * lines.count() > 0
    assert stored["inventory"].filter("branch = 'twin'").count() == read_table(spark, landed, "inventory").count()
    assert stored["item_types"].count() == 2 * (read_table(spark, landed, "item_types").count() - 1)
