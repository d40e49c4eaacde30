"""Hand-worked cases: small rows built here, with the expected answers
worked out from the rules each operator documents."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tooltally.functions.parsing import keyword_tokens, parse_money, status_flag, status_parts
from tooltally.operators import inventory as inv_ops
from tooltally.operators import loans as loan_ops
from tooltally.operators import members as mem
from tooltally.operators import overdue as od
from tooltally.operators import renewals as ren
from tooltally.operators import slots
from tooltally.operators.ordered import forward_fill, ordered_rank, running_sum
from tooltally.operators.stats import box_stats

SEG_SCHEMA = ("member_id string, item_id bigint, checked_out timestamp_ntz, checked_in timestamp_ntz, "
              "due_date timestamp_ntz, renewal string, source_file string, line_no bigint")
LOAN_SCHEMA = ("member_id string, item_id bigint, checked_out timestamp_ntz, checked_in timestamp_ntz, "
               "due_date timestamp_ntz, renewals bigint")


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M") if text else None


def seg(member, item, out, back, due, source, line):
    return (member, item, ts(out), ts(back), ts(due + " 00:00") if due else None, None, source, line)


def test_loan_chains_and_checkouts(spark):
    rows = [
        seg("m1", 10, "2023-12-20 18:05", "2023-12-27 18:10", "2023-12-27", "loans-2023.csv", 1),
        seg("m1", 10, "2023-12-27 18:10", "2024-01-03 19:00", "2024-01-03", "loans-2024.csv", 1),
        seg("m1", 10, "2024-01-03 20:30", "2024-01-10 23:59", "2024-01-10", "loans-2024.csv", 2),
        seg("m1", 10, "2024-01-11 00:01", None, "2024-01-18", "loans-checked-out.csv", 1),
        seg("m1", 11, "2023-12-20 18:05", "2023-12-23 10:00", "2023-12-27", "loans-2023.csv", 2),
        seg("m1", 11, "2023-12-23 10:00", None, "2023-12-30", "loans-checked-out.csv", 2),
        seg(None, 12, "2023-12-20 18:05", None, "2023-12-27", "loans-checked-out.csv", 3),
        # a repeated row (same values, another line) counts once
        seg("m1", 11, "2023-12-20 18:05", "2023-12-23 10:00", "2023-12-27", "loans-2024.csv", 9),
    ]
    segments = spark.createDataFrame(rows, SEG_SCHEMA)
    loans = loan_ops.consolidate_loans(segments)
    got = sorted((tuple(r) for r in loans.collect()), key=str)
    assert got == sorted([
        ("m1", 10, ts("2023-12-20 18:05"), ts("2024-01-10 23:59"), ts("2024-01-10 00:00"), 2),
        ("m1", 10, ts("2024-01-11 00:01"), None, ts("2024-01-18 00:00"), 0),
        ("m1", 11, ts("2023-12-20 18:05"), None, ts("2023-12-30 00:00"), 1),
    ], key=str)
    checkouts = sorted(tuple(r) for r in loan_ops.build_checkouts(loans).collect())
    assert checkouts == [("m1", ts("2023-12-20 18:05"), 2), ("m1", ts("2024-01-11 00:01"), 1)]


def test_chain_order_does_not_depend_on_partitioning(spark, small_dir):
    from tooltally.sources import tables

    segments = tables.loan_segments(spark, small_dir)
    a = sorted((tuple(r) for r in loan_ops.consolidate_loans(segments).collect()), key=str)
    b = sorted((tuple(r) for r in loan_ops.consolidate_loans(segments.repartition(7)).collect()), key=str)
    assert a == b
    kept = segments.filter("member_id is not null and item_id is not null").dropDuplicates(
        ["member_id", "item_id", "checked_out", "checked_in", "due_date"]).count()
    assert sum(r[5] + 1 for r in a) == kept


LEDGER_SCHEMA = ("member_id string, ts timestamp_ntz, membership_type string, transaction_type string, "
                 "source_file string, line_no bigint")


def _membership_lines(spark):
    change, fee = "Membership Change", "Membership Fee"
    rows = [
        ("u", ts("2021-01-01 10:00"), "Prospective", change, "transactions-2021.csv", 1),
        ("u", ts("2021-01-02 10:00"), "regular", change, "transactions-2021.csv", 2),
        ("u", ts("2021-12-01 10:00"), "regular", change, "transactions-2021.csv", 3),
        ("u", ts("2021-12-01 10:02"), "regular", fee, "transactions-2021.csv", 4),
        ("u", ts("2022-11-01 10:00"), "regular", fee, "transactions-2022.csv", 1),
        ("u", ts("2023-01-01 10:00"), "Standard (Monthly)", change, "transactions-2023.csv", 1),
    ]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_renewal_log(spark):
    log = ren.renewal_log(_membership_lines(spark)).orderBy("ts")
    assert [(r["ts"], r["expires"]) for r in log.collect()] == [
        (ts("2021-01-02 10:00"), ts("2022-01-01 10:00")),
        (ts("2021-12-01 10:00"), ts("2022-12-31 10:00")),
        (ts("2022-11-01 10:00"), ts("2023-10-31 10:00")),
        (ts("2023-01-01 10:00"), ts("2023-02-01 10:00")),
    ]


def test_renewal_log_carry(spark):
    log = ren.renewal_log_carry(_membership_lines(spark)).orderBy("ts")
    expires = {r["ts"]: r["expires"] for r in log.collect()}
    assert expires[ts("2022-11-01 10:00")] == ts("2023-12-30 10:00")


def test_trailing_renewal_rate(spark):
    log = ren.renewal_log(_membership_lines(spark))
    rates = {r["month"]: (r["cohort"], r["renewed"], r["rate"])
             for r in ren.trailing_renewal_rate(log, "2025-01-01", start="2018-01-01").collect()}
    assert rates[dt.date(2022, 8, 1)] == (1, 1, 1.0)
    assert rates[dt.date(2024, 6, 1)] == (1, 0, 0.0)
    assert rates[dt.date(2021, 6, 1)] == (0, 0, 0.0)


def test_renewal_log_matches_sequential_walk(spark):
    # Made-up membership histories that exercise echoes, stacking and type switches.
    import random

    rnd = random.Random(7)
    types = ["regular", "Standard (Monthly)", "Prospective", "Flexible", "Discontinued", "Unknown Type"]
    rows = []
    for m in range(40):
        t = dt.datetime(2020, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 10_000))
        for i in range(rnd.randrange(1, 12)):
            t += dt.timedelta(minutes=rnd.choice([0, 1, 2, 4, 5, 6, 60 * 24 * 30, 60 * 24 * 300]))
            kind = rnd.choice(["Membership Change", "Membership Fee"])
            rows.append((f"m{m}", t, rnd.choice(types), kind, "transactions-2020.csv", m * 100 + i))
    df = spark.createDataFrame(rows, LEDGER_SCHEMA)
    got = {(r["member_id"], r["line_no"]): r["expires"] for r in ren.renewal_log(df).collect()}
    want = _sequential_walk(rows, carry=False)
    assert got == want
    got_carry = {(r["member_id"], r["line_no"]): r["expires"] for r in ren.renewal_log_carry(df).collect()}
    assert got_carry == _sequential_walk(rows, carry=True)


def _sequential_walk(rows, carry):
    terms = {k: dt.timedelta(days=v) for k, v in ren.TERM_DAYS.items()}
    out = {}
    by_member = {}
    for r in rows:
        by_member.setdefault(r[0], []).append(r)
    for member, lines in by_member.items():
        lines = [x for x in lines if x[2] in terms or (x[3] == ren.CHANGE and x[2] in ren.NON_PAYING)]
        lines.sort(key=lambda x: (x[1], x[5]))
        prev = None
        last_ok = None
        for x in lines:
            skip = (x[3] == ren.CHANGE and x[2] in ren.NON_PAYING) or (
                x[3] == ren.FEE and prev is not None and prev["ok"]
                and x[1] - prev["ts"] < dt.timedelta(minutes=5))
            ref = last_ok if carry else prev
            if skip:
                cur = {"ok": False, "ts": x[1], "type": x[2], "exp": None}
            else:
                if ref is not None and ref["ok"] and ref["type"] == x[2]:
                    exp = max(x[1], ref["exp"]) + terms[x[2]]
                else:
                    exp = x[1] + terms[x[2]]
                cur = {"ok": True, "ts": x[1], "type": x[2], "exp": exp}
                out[(member, x[5])] = exp
                last_ok = cur
            prev = cur
    return out


def test_status_flags_keywords_and_money(spark):
    df = spark.createDataFrame(
        [("Disabled, In Maintenance,", "saw, wood  saw,Saw", "$1.01"),
         ("", "", "($10.20)"),
         ("On Order", None, ""),
         (None, "  ", "$1,200.00"),
         ("disabled", "x", "abc")],
        "statuses string, keywords string, money string")
    parts = status_parts(F.col("statuses"))
    rows = df.select(status_flag(parts, "Disabled").alias("d"), status_flag(parts, "In Maintenance").alias("m"),
                     keyword_tokens(F.col("keywords")).alias("k"), parse_money(F.col("money")).alias("v")).collect()
    assert [(r.d, r.m) for r in rows] == [(True, True), (False, False), (False, False), (False, False),
                                          (False, False)]
    assert rows[0].k == ["Saw", "saw", "wood"] and rows[1].k == [] and rows[3].k == []
    assert [r.v for r in rows] == [Decimal("1.01"), Decimal("-10.20"), Decimal("0.00"), Decimal("1200.00"), None]


def _inventory(spark, rows):
    cols = ("item_id bigint, name string, item_type string, description string, admin_notes string, "
            "disabled boolean, in_maintenance boolean, shop_use_only boolean, wish_list boolean, "
            "lost_in_shop boolean, lost_by_member boolean, not_fixable boolean")
    return spark.createDataFrame(rows, cols)


def test_loss_flags(spark):
    f = False
    inv = _inventory(spark, [
        (1, "a", "T", "it was stolen", None, f, f, f, f, f, f, f),
        (2, "b", "T", None, "STOLEN from shed", f, f, f, f, f, f, f),
        (3, "c", "T", "item not returned", None, f, f, f, f, f, f, f),
        (4, "d", "T", "stolen", None, True, f, f, f, f, f, f),
    ])
    loans = spark.createDataFrame([], LOAN_SCHEMA)
    got = {r["item_id"]: (r["stolen"], r["never_returned"]) for r in
           od.classify_unreturned(inv, loans, "2025-01-01").collect()}
    assert got == {1: (False, False), 2: (True, False), 3: (False, True), 4: (True, False)}


def test_forward_fill_crosses_files(spark):
    df = spark.createDataFrame(
        [(1, 1, None), (1, 2, "A"), (1, 3, None), (2, 1, None), (2, 2, "B")], "f int, line bigint, v string")
    out = forward_fill(df, "v", order=[F.col("f"), F.col("line")], blocks=[F.col("f")],
                       sort_key=F.struct("f", "line"))
    assert [r.v for r in out.orderBy("f", "line").collect()] == [None, "A", "A", "A", "B"]


def test_running_sum_and_rank_blocks(spark):
    df = spark.range(1, 101).withColumn("k", (F.col("id") % 3).cast("string"))
    out = running_sum(df, "id", order=[F.col("id")], blocks=[F.floor(F.col("id") / 10)], partition=["k"])
    for r in out.collect():
        assert r.running == sum(i for i in range(1, r.id + 1) if str(i % 3) == r.k)
    ranked = ordered_rank(df, order=[F.col("id")], blocks=[F.floor(F.col("id") / 7)])
    assert all(r["rank"] == r["id"] for r in ranked.collect())


def test_peak_concurrency(spark):
    loans = spark.createDataFrame([
        ("a", 1, ts("2024-01-01 00:00"), ts("2024-01-05 00:00"), None, 0),
        ("b", 2, ts("2024-01-03 00:00"), ts("2024-01-08 00:00"), None, 0),
        ("c", 3, ts("2024-01-05 00:00"), ts("2024-01-06 00:00"), None, 0),
    ], LOAN_SCHEMA)
    inv = spark.createDataFrame([(1, "Saws"), (2, "Saws"), (3, "Jigsaws")], "item_id bigint, item_type string")
    types = spark.createDataFrame([("Tools", "Root"), ("Saws", "Tools"), ("Jigsaws", "Saws"), ("Empty", "Root")],
                                  "item_type string, parent_type string")
    got = {r.item_type: (r.peak, r.peak_at) for r in
           inv_ops.peak_concurrency(loans, inv, inv_ops.type_descendants(types)).collect()}
    assert got["Saws"] == (2, ts("2024-01-03 00:00"))
    assert got["Tools"] == (0, None) or got["Tools"][0] == 2
    assert got["Empty"] == (0, None)


def test_descendants_one_level_and_closure(spark):
    types = spark.createDataFrame([("Tools", "Root"), ("Saws", "Tools"), ("Jigsaws", "Saws")],
                                  "item_type string, parent_type string")
    one = {(r[0], r[1]) for r in inv_ops.type_descendants(types).collect()}
    assert {d for t, d in one if t == "Tools"} == {"Tools", "Saws"}
    full = {(r[0], r[1]): r[2] for r in inv_ops.type_closure(types).collect()}
    assert full[("Tools", "Jigsaws")] == 2 and full[("Tools", "Tools")] == 0
    assert not any(t == "Root" for t, _ in full)


def _closure(edges: list[tuple[str, str]]) -> set[tuple[str, str, int]]:
    """Breadth-first search from every type."""
    below = {}
    for child, parent in edges:
        below.setdefault(parent, []).append(child)
    out = set()
    for start in {child for child, _ in edges}:
        seen, edge, depth = {start: 0}, [start], 0
        while edge:
            depth += 1
            edge = [t for e in edge for t in below.get(e, []) if t not in seen and seen.setdefault(t, depth)]
        out |= {(start, t, d) for t, d in seen.items()}
    return out


@pytest.mark.parametrize("edges", [
    [(f"t{i}", f"t{i - 1}") for i in range(1, 500)],
    [(f"{layer}-{i}", f"{layer - 1}-{j}") for layer in range(1, 12) for i in range(4) for j in range(4)],
    [("a", "c"), ("b", "a"), ("c", "b"), ("d", "c"), ("d", "a"), ("e", "e"), ("f", "Root"), ("f", None)],
], ids=["500 levels", "shared parents", "cycles"])
def test_closure_of_any_taxonomy(spark, edges):
    types = spark.createDataFrame(edges, "item_type string, parent_type string")
    assert {tuple(r) for r in inv_ops.type_closure(types).collect()} == _closure(edges)


def test_trailing_overdue_window_edges(spark):
    loans = spark.createDataFrame([
        ("a", 1, ts("2022-10-03 00:00"), ts("2024-01-01 00:00"), None, 0),   # first day in, returned at t
        ("b", 2, ts("2023-10-01 23:59"), None, None, 0),                      # last minute in, open
        ("c", 3, ts("2022-10-02 23:59"), None, None, 0),                      # just before the window
        ("d", 4, ts("2023-10-02 00:00"), None, None, 0),                      # at the exclusive end
    ], LOAN_SCHEMA)
    rows = {r.month: r for r in od.trailing_overdue_rate(loans, "2024-01-15").collect()}
    jan = rows[dt.date(2024, 1, 1)]
    assert (jan.loans, jan.overdue_loans, jan.borrowers, jan.overdue_borrowers) == (2, 1, 2, 1)


def test_trailing_overdue_over_many_years(spark):
    """Made-up loans: months beyond the 62nd, one member with two overlapping loans, and a return at a month's very start."""
    loans = spark.createDataFrame([
        ("a", 1, ts("2023-01-10 10:00"), ts("2023-09-01 00:00"), None, 0),
        ("a", 2, ts("2023-02-10 10:00"), ts("2023-09-01 00:01"), None, 0),
        ("b", 3, ts("2017-01-01 10:00"), None, None, 0),
    ], LOAN_SCHEMA)
    rows = {r.month: (r.loans, r.overdue_loans, r.borrowers, r.overdue_borrowers)
            for r in od.trailing_overdue_rate(loans, "2024-06-01").collect()}
    assert len(rows) == 87 and rows[dt.date(2017, 5, 1)] == (1, 1, 1, 1) and rows[dt.date(2018, 5, 1)] == (0, 0, 0, 0)
    assert rows[dt.date(2023, 5, 1)] == (1, 1, 1, 1) and rows[dt.date(2023, 8, 1)] == (2, 2, 1, 1)
    assert rows[dt.date(2023, 9, 1)] == (2, 1, 1, 1) and rows[dt.date(2023, 10, 1)] == (2, 0, 1, 0)


def test_overdue_costs_and_high_value(spark):
    f = False
    inv = _inventory(spark, [(1, "saw", "T", None, None, f, f, f, f, f, f, f),
                             (2, "drill", "T", None, None, f, f, f, f, f, f, f),
                             (3, "lamp", "T", None, None, f, f, f, f, f, f, f)])
    costs = spark.createDataFrame([(1, Decimal("150.00")), (2, Decimal("50.00")), (3, None)],
                                  "item_id bigint, estimated_cost decimal(18,2)")
    loans = spark.createDataFrame([
        ("x", 1, ts("2024-01-01 10:00"), None, ts("2024-01-08 00:00"), 0),
        ("x", 2, ts("2024-01-01 10:00"), None, ts("2024-01-08 00:00"), 0),
        ("y", 3, ts("2024-01-01 10:00"), None, ts("2024-01-08 00:00"), 0),
    ], LOAN_SCHEMA)
    got = {r.member_id: (r.total_cost, r.high_value, r.item_ids) for r in
           od.overdue_by_member(loans, inv, costs, "2025-01-01").collect()}
    assert got == {"x": (Decimal("200.00"), True, "1, 2"), "y": (Decimal("0.00"), False, "3")}


def test_maintenance_ratios_round_half_even(spark):
    f, t = False, True
    rows = [(1, "s1", "Saws", None, None, t, f, f, f, f, f, f),   # disabled, not lendable
            (2, "s2", "Saws", None, None, f, f, f, f, f, f, f),
            (3, "s3", "Saws", None, None, f, f, f, f, f, f, f),
            (4, "s4", "Saws", None, None, f, t, f, f, f, f, f),   # waiting for repair
            (5, "d1", "Drills", None, None, f, t, f, f, f, f, f)]  # repair, no stock
    inv = _inventory(spark, rows)
    labels = spark.createDataFrame([], "item_type string, item_id bigint, label string")
    labelled = inv_ops.item_type_labels(inv, labels)
    loan_rows = [("m", 2, ts(f"2024-01-{d:02d} 10:00"), ts(f"2024-01-{d:02d} 12:00"), None, 0) for d in range(1, 6)]
    loan_rows += [("m", 5, ts("2024-07-01 10:00"), ts("2024-07-02 10:00"), None, 0)]
    loans = spark.createDataFrame(loan_rows, LOAN_SCHEMA)
    got = {r.item_id: r for r in inv_ops.maintenance_priority(inv, labelled, loans, "2025-01-01").collect()}
    assert got[4].type_loans == 5 and got[4].available == 2 and got[4].usage_ratio == 2.0
    assert got[5].no_stock and got[5].usage_ratio is None
    first = inv_ops.maintenance_priority(inv, labelled, loans, "2025-01-01").first()
    assert first.item_id == 5


def test_monthly_counts_fill_gaps(spark):
    df = spark.createDataFrame([(ts("2024-01-05 10:00"),), (ts("2024-03-01 00:00"),)], "checked_out timestamp_ntz")
    got = [(r.month, r.n) for r in loan_ops.monthly_counts(df, out="n").orderBy("month").collect()]
    assert got == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 2, 1), 0), (dt.date(2024, 3, 1), 1)]


def test_box_stats(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 100]], "v bigint")
    r = box_stats(df, [], F.col("v")).first()
    assert (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_age_bands(spark):
    df = spark.createDataFrame([(None,), (7,), (105,), (19,), (2001,), (20,), (70,), (1992,)], "age bigint")
    got = [r.b for r in df.select(mem.age_band(mem.age_value(F.col("age"))).alias("b")).collect()]
    assert got == ["unknown", "unknown", "unknown", "0-19", "0-19", "20-29", "70+", "70+"]
    births = [r.b for r in df.select(mem.age_band(mem.age_value(F.col("age"), True, 2025)).alias("b")).collect()]
    assert births[7] == "30-39" and births[4] == "20-29"


def test_return_within_31_days(spark):
    loans = spark.createDataFrame([
        ("a", 1, ts("2024-01-01 10:00"), ts("2024-02-01 10:00"), None, 0),
        ("b", 2, ts("2024-01-01 10:00"), ts("2024-02-01 10:01"), None, 0),
        ("c", 3, ts("2024-01-01 10:00"), None, None, 0),
    ], LOAN_SCHEMA)
    r = loan_ops.return_success(loans, "2025-01-01").first()
    assert (r.loans, r.returned, r.pct) == (3, 1, 33.33)


def test_opening_hour_slots(spark):
    sessions = spark.createDataFrame([("Saturday", 540, 180)], "dow string, open_minute int, length_minutes int")
    stamps = ["2024-01-06 08:59", "2024-01-06 12:00", "2024-01-06 09:00", "2024-01-06 09:29",
              "2024-01-06 09:30", "2024-01-06 11:59", "2024-01-07 09:30"]
    co = spark.createDataFrame([("m", ts(s)) for s in stamps], "member_id string, checked_out timestamp_ntz")
    got = {r.checked_out.strftime("%H:%M"): r.half_hour for r in slots.opening_hour_slots(co, sessions).collect()}
    assert got == {"09:00": 1, "09:29": 1, "09:30": 2, "11:59": 6}


def test_renewal_log_over_years_matches_sequential_walk(spark):
    # Made-up histories spanning several years, with echoes across New Year.
    import random

    rnd = random.Random(11)
    types = ["regular", "Standard (Monthly)", "Prospective", "Flexible", "Discontinued"]
    rows = []
    for m in range(25):
        t = dt.datetime(2018, 12, 31, 23, 50) + dt.timedelta(minutes=rnd.randrange(0, 30))
        for i in range(rnd.randrange(1, 30)):
            t += dt.timedelta(minutes=rnd.choice([0, 1, 3, 4, 6, 60 * 24 * 20, 60 * 24 * 200, 60 * 24 * 400]))
            kind = rnd.choice(["Membership Change", "Membership Fee", "Membership Fee"])
            rows.append((f"m{m}", t, rnd.choice(types), kind, f"transactions-{t.year}.csv", m * 100 + i))
    df = spark.createDataFrame(rows, LEDGER_SCHEMA)
    got = {(r["member_id"], r["line_no"]): r["expires"] for r in ren.renewal_log(df).collect()}
    assert got == _sequential_walk(rows, carry=False)
    got_carry = {(r["member_id"], r["line_no"]): r["expires"] for r in ren.renewal_log_carry(df).collect()}
    assert got_carry == _sequential_walk(rows, carry=True)


def test_percentiles_match_builtin(spark, sf_dir):
    from tooltally.operators import stats
    from tooltally.plans import common

    durations = loan_ops.loan_durations(common.loans(spark, sf_dir), common.AS_OF).withColumn(
        "year", F.year("checked_out"))
    ps = [0.25, 0.5, 0.75, 0.95, 0.99]
    builtin = durations.groupBy("year").agg(
        F.count("seconds").alias("n"), F.min("seconds").alias("min"),
        F.percentile("seconds", F.array(*[F.lit(p) for p in ps])).alias("p"))
    want = {r.year: r for r in builtin.collect()}
    got = {r.year: r for r in stats.describe(durations, ["year"], F.col("seconds"), ps).collect()}
    assert want.keys() == got.keys()
    for year, r in want.items():
        assert r.n == got[year].n and r.min == got[year].min
        assert all(abs(a - b) < 1e-6 for a, b in zip(r.p, got[year].p))


def test_box_stats_small_groups(spark):
    from tooltally.operators import stats

    df = spark.createDataFrame([(g, v) for g, vs in {"a": [1, 2, 3, 4, 100], "b": [7], "c": [5, 5, 5, 9]}.items()
                                for v in vs], "g string, v bigint")
    got = {r.g: tuple(r)[1:] for r in stats.box_stats(df, ["g"], F.col("v")).collect()}
    assert got == {"a": (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1), "b": (1, 7.0, 7.0, 7.0, 7.0, 7.0, 0),
                   "c": (4, 5.0, 5.0, 6.0, 5.0, 5.0, 1)}


def test_lookup_records(spark, sf_dir):
    from tooltally.operators.lookup import lookup_records
    from tooltally.sources import tables

    ledger = tables.ledger(spark, sf_dir)
    one = lookup_records(ledger, "transaction_id", [ledger.first().transaction_id], order_by=["line_no"])
    assert one.count() >= 1 and {r.transaction_id for r in one.collect()} == {ledger.first().transaction_id}
    fees = lookup_records(ledger, "transaction_type", ["Late Fee"], order_by=["source_file", "line_no"], limit=5)
    rows = fees.collect()
    assert len(rows) == 5 and all(r.transaction_type == "Late Fee" for r in rows)
    assert [(r.source_file, r.line_no) for r in rows] == sorted((r.source_file, r.line_no) for r in rows)
    import contextlib
    import io

    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        lookup_records(ledger, "member_id", ["1"]).explain()
    assert "PushedFilters: [IsNotNull(member_id), EqualTo(member_id,1)]" in text.getvalue()


def test_durations_ignore_session_time_zone(spark):
    # A made-up loan checked out inside a daylight-saving gap of some zones.
    loans = spark.createDataFrame([("m", 1, ts("2024-03-10 02:06"), ts("2024-03-11 02:06"), None, 0)], LOAN_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = loan_ops.loan_durations(loans, "2025-01-01").first()
            assert (r.seconds, r.days) == (86400, 1), zone
            log = ren.renewal_log(_membership_lines(spark)).orderBy("ts").collect()
            assert log[-1].expires == ts("2023-02-01 10:00"), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_chains_merge_across_months(spark):
    rows = [
        # Renewed on the last day of two months running, so one loan spans three months.
        ("m", 1, ts("2021-01-10 10:00"), ts("2021-02-01 09:00"), 1),
        ("m", 1, ts("2021-02-01 09:30"), ts("2021-03-01 12:00"), 2),
        ("m", 1, ts("2021-03-01 12:00"), None, 3),
        # Loans within one month, with whole loans between its first and last.
        ("m", 2, ts("2021-05-01 10:00"), ts("2021-05-02 10:00"), 4),
        ("m", 2, ts("2021-05-04 10:00"), ts("2021-05-05 10:00"), 5),
        ("m", 2, ts("2021-05-07 10:00"), ts("2021-06-02 10:00"), 6),
        ("m", 2, ts("2021-06-02 11:00"), ts("2021-06-03 10:00"), 7),
    ]
    df = spark.createDataFrame([(*r[:4], r[3], "loans-2021.csv", r[4]) for r in rows],
                               "member_id string, item_id bigint, checked_out timestamp_ntz, checked_in timestamp_ntz, "
                               "due_date timestamp_ntz, source_file string, line_no bigint")
    got = sorted((r.item_id, r.checked_out.month, r.checked_out.day, r.checked_in, r.renewals)
                 for r in loan_ops.consolidate_loans(df).collect())
    assert got == [(1, 1, 10, None, 2), (2, 5, 1, ts("2021-05-02 10:00"), 0), (2, 5, 4, ts("2021-05-05 10:00"), 0),
                   (2, 5, 7, ts("2021-06-03 10:00"), 1)]
