"""Writing tables: ingest jobs, the CSV report round trip, the one-run
rebuild and the member-table updates."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tooltally.operators import loans as loan_ops
from tooltally.operators import members as mem
from tooltally.plans import activity, common, overdue, warehouse
from tooltally.sources import sinks, tables


def _target():
    return tempfile.mkdtemp(prefix="warehouse-")


def test_ingest_inventory_flags_and_extra_columns(spark, sf_dir):
    out = warehouse.ingest_inventory(spark, sf_dir, target=_target())
    assert "statuses" not in out.columns and out.schema["brand"].dataType.simpleString() == "string"
    raw = tables.read_table(spark, sf_dir, "inventory")
    assert out.count() == raw.count()
    row = out.join(raw.select("item_id", "statuses", "keywords").withColumnRenamed("keywords", "kw"), "item_id")
    for r in row.collect():
        parts = [p.strip(" ") for p in (r.statuses or "").split(",")]
        assert r.disabled == ("Disabled" in parts) and r.wish_list == ("Wish List" in parts)
        tokens = sorted({t for chunk in (r.kw or "").split(",") for t in chunk.split(" ") if t})
        assert r.keywords == tokens


def test_inventory_csv_round_trip(spark, sf_dir):
    back = warehouse.export_inventory_csv(spark, sf_dir, target=_target())
    inv = common.inventory(spark, sf_dir)
    assert back.columns == inv.columns
    got = back.collect()
    ids = [int(r.item_id) for r in got]
    assert ids == sorted(ids) and len(ids) == inv.count()
    src = {r.item_id: r for r in inv.collect()}
    for r in got:
        s = src[int(r.item_id)]
        assert r.name == (s.name or None) and r.description == (s.description or None)
        assert r.keywords == (",".join(s.keywords) or None)
        assert r.disabled == str(s.disabled).lower()
        want = s.date_created.strftime("%Y-%m-%d %H:%M:%S")
        assert r.date_created == want


def test_csv_report_keeps_awkward_text(spark):
    # Made-up values with commas, quotes and line breaks.
    df = spark.createDataFrame([(1, 'a, "quoted"\nsecond line', None), (2, "", "x")],
                               "id bigint, text string, other string")
    path = _target() + "/report"
    warehouse.write_csv_report(df, path, order_by=["id"])
    back = warehouse.read_csv_report(spark, path, df.columns).collect()
    assert back[0].text == 'a, "quoted"\nsecond line' and back[0].other is None
    assert back[1].text is None and back[1].other == "x"


def test_build_warehouse_reports_rows_and_replaces_atomically(spark, small_dir):
    target = _target()
    first = {r.table: r.rows for r in warehouse.build_warehouse(spark, small_dir, target=target).collect()}
    assert set(first) == {"members", "admins", "inventory", "item_types", "loans", "checkouts", "ledger",
                          "ledger_parse_errors"}
    assert first["loans"] == common.loans(spark, small_dir).count()
    path_before = sinks.current_path(spark, target, "loans")
    second = {r.table: r.rows for r in warehouse.build_warehouse(spark, small_dir, target=target).collect()}
    assert second == first
    assert sinks.current_path(spark, target, "loans") != path_before
    loans = sinks.read_current(spark, target, "loans")
    assert set(loans.columns) >= {"checkin_year", "member_id"}
    assert loans.filter(F.col("checked_in").isNull()).select("checkin_year").distinct().collect()[0][0] == "open"


def test_patches_are_idempotent(spark, sf_dir):
    members = common.members(spark, sf_dir)
    patches = tables.read_table(spark, sf_dir, "member_patches")
    once, ignored = mem.apply_member_patches(members, patches)
    twice, _ = mem.apply_member_patches(once.drop("changed"), patches)
    assert twice.filter("changed").count() == 0
    assert once.filter("changed").count() > 0
    assert ignored.count() > 0


def test_reassign_twice_changes_nothing(spark, sf_dir):
    members = common.members(spark, sf_dir)
    listed = spark.createDataFrame([("1",), ("no-such-member",)], "member_id string")
    once = mem.reassign_members(members, listed)
    row = once.filter(F.col("member_id") == "1").first()
    assert row.membership_type == "ExtremelyOverdueItems" and row.expiration is None
    twice = mem.reassign_members(once.drop("changed"), listed)
    assert twice.filter("changed").count() == 0
    assert once.count() == members.count()


def test_csv_report_keeps_outer_spaces(spark, sf_dir):
    target = _target()
    back = warehouse.export_inventory_csv(spark, sf_dir, target=target)
    text = ["name", "item_type", "location_code", "image", "description", "admin_notes", "brand"]
    source = common.inventory(spark, sf_dir).select(F.col("item_id").cast("string"), *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in text])
    assert back.select("item_id", *text).exceptAll(source).count() == 0
    assert back.filter("location_code like '% ' or item_type like '% '").count() > 0


def test_money_with_a_line_break_is_bad(spark):
    from tooltally.functions.parsing import parse_money

    values = spark.createDataFrame([("12.50",), ("12.50\n",)], "money string").select(parse_money(F.col("money")).alias("v")).collect()
    assert [r.v is None for r in values] == [False, True]


def test_member_updates_add_up_in_the_members_table(spark, small_dir):
    target = _target()
    warehouse.build_warehouse(spark, small_dir, target=target)
    assert sinks.current_path(spark, target, "dropped_segments")
    patched = {r.member_id for r in warehouse.apply_member_patches(spark, small_dir, target=target, stored=True).filter("changed").collect()}
    moved = {r.member_id for r in warehouse.reassign_overdue_members(spark, small_dir, target=target, stored=True).filter("changed").collect()}
    landed = {r.member_id: r for r in common.members(spark, small_dir).collect()}
    differing = {r.member_id for r in sinks.read_current(spark, target, "members").collect() if r != landed[r.member_id]}
    assert patched and moved and differing <= patched | moved and moved <= differing
    assert warehouse.reassign_overdue_members(spark, small_dir, target=target, stored=True).filter("changed").count() == 0


def test_unreadable_commit_log_is_an_error(spark, tmp_path):
    from tooltally.sources import sinks

    assert sinks.current_path(spark, str(tmp_path), "members") is None
    log = tmp_path / sinks.LOG
    log.mkdir()
    (log / "part-0.parquet").write_text("deliberately not a Parquet file")
    with pytest.raises(Exception):
        sinks.current_path(spark, str(tmp_path), "members")


def test_a_long_commit_log_is_read_from_its_newest_part(spark, tmp_path, monkeypatch):
    from tooltally.sources import sinks

    monkeypatch.setattr(sinks, "COMMITS_PER_EPOCH", 5)
    root = str(tmp_path / "a 50% full store")
    sinks.commit(spark, root, "rare", f"{root}/rare/version=0001")
    for i in range(23):
        sinks.commit_all(spark, root, {t: f"{root}/{t}/version={i:04}" for t in ("often", "other")})
        assert sinks.current_path(spark, root, "often").endswith(f"{i:04}")
    assert sinks.current_tables(spark, root, "o") == {t: f"{root}/{t}/version=0022" for t in ("often", "other")}
    assert sinks.current_path(spark, root, "rare").endswith("0001")
    newest, files = sinks._newest_epoch(spark, root)
    assert newest >= 4 and len(sinks._log(spark, root).inputFiles()) <= 2 * 5
    # A commit that was under way while a new epoch began lands in the one before and still counts.
    late = spark.createDataFrame([("late", "0001", "late/version=0001")], sinks.LOG_COLUMNS)
    late.write.mode("append").parquet(sinks._epoch_folder(root, newest - 1))
    assert sinks.current_path(spark, root, "late") == "late/version=0001"
    # Older parts are not opened: made unreadable, they do no harm.
    for part in (tmp_path / "a 50% full store" / sinks.LOG).glob("part-*"):
        part.write_text("deliberately not a Parquet file")
    assert sinks.current_path(spark, root, "rare").endswith("0001")


def test_published_figures_equal_the_reports(spark, sf_dir):
    from tooltally.plans import activity, overdue, publish

    root = _target()
    got = {(r.report, r.period, r.measure): r.value for r in publish.publish_reports(spark, sf_dir, target=root).collect()}
    want = {}
    for report in (activity.monthly_activity, activity.return_success_rate, overdue.trailing_overdue_rate):
        for r in report(spark, sf_dir).collect():
            want |= {(report.__name__, r["month"], c): v for c, v in r.asDict().items() if c != "month"}
    assert {k: v for k, v in got.items() if k[0] != "yearly_counts"} == want
    assert sum(v for k, v in got.items() if k[0] == "yearly_counts" and k[2] == "loans") == common.loans(spark, sf_dir).count()
    chart = spark.read.text(sinks.current_path(spark, root, "published/yearly_counts-chart")).first()[0]
    assert chart.startswith("<svg")
    # Reports come from the stored tables alone: no chaining of segments.
    plan = publish.stored_reports(spark, root)["return_success_rate"]._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_refresh_replaces_only_the_files_it_brings(spark, tmp_path):
    store = f"{tmp_path}/store"
    kind = ("member_id string, item_id bigint, checked_out timestamp_ntz, checked_in timestamp_ntz, "
            "due_date timestamp_ntz, source_file string, line_no bigint")

    def refresh(rows, **options):
        segments = spark.createDataFrame(rows, kind)
        return sorted((r.item_id, r.checked_in) for r in warehouse.refresh_store(spark, store, segments=segments, **options).collect())

    day = dt.datetime(2023, 5, 1, 18)
    week = dt.timedelta(days=7)
    old = ("m", 1, day, day + week, day + week, "loans 100%/2022.csv", 1)
    new = ("m", 2, day, day + week, day + week, "loans-2023.csv", 1)
    open_loan = ("m", 3, day, None, day + week, "loans-checked-out.csv", 1)
    assert refresh([old, new, open_loan]) == [(1, day + week), (2, day + week), (3, None)]
    # The item came back: the year's file holds it now, and the snapshot of open loans is empty.
    back = ("m", 3, day, day + week, day + week, "loans-2023.csv", 2)
    for _ in range(2):
        got = refresh([new, back], replace_files=["loans-checked-out.csv"])
        assert got == [(1, day + week), (2, day + week), (3, day + week)]


def test_refresh_chains_only_changed_pairs(spark, small_dir, tmp_path, monkeypatch):
    store = f"{tmp_path}/store"
    segments = spark.read.parquet(f"{small_dir}/loan_segments.parquet")
    late = F.col("source_file") == "loans-2024.csv"
    changed = segments.filter(late & (F.pmod("line_no", F.lit(10)) == 0))
    fewer = segments.filter(late).exceptAll(changed)
    warehouse.refresh_store(spark, store, segments=segments.filter(~late).unionByName(fewer))

    seen = []
    chain = loan_ops.consolidate_loans
    monkeypatch.setattr(loan_ops, "consolidate_loans", lambda df: seen.append(df) or chain(df))
    refresh_loans = warehouse._refresh_loans
    with monkeypatch.context() as stop:
        # A run that stops between the files and the loans is made up for by the next one.
        stop.setattr(warehouse, "_refresh_loans", lambda *_: None)
        warehouse.refresh_store(spark, store, segments=segments.filter(late))
    loans = refresh_loans(spark, store)
    pairs = changed.select(*loan_ops.PAIR).dropna().distinct()
    assert seen[0].select(*loan_ops.PAIR).dropna().distinct().exceptAll(pairs).count() == 0 < pairs.count()

    def same(a, b):
        return a.exceptAll(b).count() == b.exceptAll(a).count() == 0

    full = chain(segments)
    assert same(loans, full)
    stored = sinks.read_current(spark, store, "checkouts")
    assert same(stored, loan_ops.build_checkouts(full).select(*stored.columns))
    counted = loan_ops.monthly_figures(full, stored)
    assert same(sinks.read_current(spark, store, "monthly_figures"), counted)
    again = warehouse.refresh_monthly_figures(spark, store, segments.filter(late))
    assert again.count() == counted.count() and again.filter("changed").count() == 0
    assert seen.pop().count() == 0
    # Nothing changed: nothing is chained, and the loans stay.
    assert same(warehouse.refresh_store(spark, store, segments=segments.filter(late)), full)
    assert seen[1].count() == 0
    # Loans that another job wrote are built anew.
    warehouse.write_loans(full.limit(1), store)
    assert same(warehouse.refresh_store(spark, store), full)


def test_refresh_updates_checkouts_from_the_loans_that_changed(spark, tmp_path, monkeypatch):
    store, kind = f"{tmp_path}/store", ("member_id string, item_id bigint, checked_out timestamp_ntz, checked_in timestamp_ntz, "
                                        "due_date timestamp_ntz, source_file string, line_no bigint")
    day, week = dt.datetime(2023, 5, 1, 18), dt.timedelta(days=7)

    def loan(member, item, out, line, back=True, file="loans-2023.csv"):
        return member, item, out, out + week if back else None, out + week, file, line

    kept = [loan("m", 1, day, 1, file="loans-2022.csv"), loan("k", 9, day, 2, file="loans-2022.csv")]
    old = [loan("m", 2, day, 1), loan("n", 3, day, 2), loan("p", 4, day, 3), loan(None, 5, day, 4), loan("q", None, day, 5)]
    # One item leaves m's checkout, n's only item leaves, p takes a second item (exported twice), and keys stay unknown.
    new = [loan("m", 2, day + week, 1), loan("p", 4, day, 3, back=False), loan("p", 6, day, 4), loan("p", 6, day, 5),
           loan(None, 5, day + week, 6), loan("q", None, day + week, 7)]
    warehouse.refresh_store(spark, store, segments=spark.createDataFrame(kept + old, kind).repartition(3))
    files, write = {}, sinks.write_version
    monkeypatch.setattr(sinks, "write_version", lambda df, root, name, *a: files.update({name: df.inputFiles()}) or write(df, root, name, *a))
    warehouse.refresh_store(spark, store, segments=spark.createDataFrame(new, kind))
    got = sorted((r.member_id, r.checked_out, r.item_count) for r in sinks.read_current(spark, store, "checkouts").collect())
    assert got == [("k", day, 1), ("m", day, 1), ("m", day + week, 1), ("p", day, 2)]
    # The table of all loans is not read again for them.
    assert files["checkouts"] and not any("/loans/" in f and "/gone=true/" not in f for f in files["checkouts"])


def test_refresh_reads_each_table_once_for_the_monthly_figures(spark, tmp_path, monkeypatch):
    store, kind = f"{tmp_path}/store", ("member_id string, item_id bigint, checked_out timestamp_ntz, checked_in timestamp_ntz, "
                                        "due_date timestamp_ntz, source_file string, line_no bigint")
    may, june, july = (dt.datetime(2023, month, 1, 18) for month in (5, 6, 7))
    week = dt.timedelta(days=7)
    kept = [("m", 1, may, may + week, may + week, "loans-2022.csv", 1), ("k", 9, june, june + week, june + week, "loans-2022.csv", 2)]
    old = [("m", 2, may, None, may + week, "loans-2023.csv", 1), ("n", 3, july, None, july + week, "loans-2023.csv", 2),
           (None, 4, june, None, june, "loans-2023.csv", 3)]
    # The loan of July has moved to May, and an unknown member's one has changed.
    new = [old[0], ("n", 3, may, may + week, may + week, "loans-2023.csv", 2), (None, 4, june, june + week, june, "loans-2023.csv", 3)]
    warehouse.refresh_store(spark, store, segments=spark.createDataFrame(kept + old, kind))
    plans, write = {}, sinks.write_version
    monkeypatch.setattr(sinks, "write_version", lambda df, root, name, *a: plans.update(
        {name: df._jdf.queryExecution().optimizedPlan().toString()}) or write(df, root, name, *a))
    rows = warehouse.refresh_monthly_figures(spark, store, spark.createDataFrame(new, kind)).collect()
    assert sorted((r.month.month, *r[1:]) for r in rows) == [
        (5, 3, 2, 2, 2, 1, 1, True), (6, 1, 1, 1, 1, 1, 1, False), (7, 0, 0, 0, 1, 1, 0, True)]
    # The stored figures, the loans and the checkouts.
    assert plans["monthly_figures"].count("Relation [") == 3
    # With the same files again, no month is touched.
    again = warehouse.refresh_monthly_figures(spark, store, spark.createDataFrame(new, kind)).collect()
    assert len(again) == 2 and not any(r.changed for r in again)


def test_reports_read_stored_loans_when_told_to(spark, small_dir, tmp_path):
    reports = (activity.monthly_activity, overdue.recent_overdue_rates)
    chained = [sorted(map(tuple, report(spark, small_dir).collect()), key=str) for report in reports]
    warehouse.ingest_loans(spark, small_dir, f"{tmp_path}/warehouse")
    spark.conf.set(common.STORED_LOANS, f"{tmp_path}/warehouse")
    try:
        for report, want in zip(reports, chained):
            df = report(spark, small_dir)
            assert not any("loan_segments" in f for f in df.inputFiles())
            assert sorted(map(tuple, df.collect()), key=str) == want
    finally:
        spark.conf.unset(common.STORED_LOANS)
