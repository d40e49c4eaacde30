"""Landing raw CSV exports: awkward CSV text survives and values are typed."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest

from tooltally.operators import cleaning
from tooltally.operators import loans as loan_ops
from tooltally.sources import exports, landing

# All names, notes and amounts below are made up for the test.
USERS = (
    'User Note,Member ID,Sex,Age,Confirmed?,Member Created (M/D/YYYY),'
    'Start of first full membership (M/D/YYYY),Current Membership Type,Asian,Extra Column\n'
    '"says ""hi"", then\nleaves",m1,F,1958,Y,10/12/2019,1/2/2020,regular,F,x\n'
    ',m2,,34,F,3/4/2021,,Prospective,,y\n'
)
ADMINS = 'Member ID,Confirmed?,Member Created (M/D/YYYY)\nm1,Y,10/12/2019\n'
INVENTORY = (
    'Item ID,Name,Item Type,Status(es),Keywords,Date Created,Brand\n'
    '10,"Saw, large",Saws,"Disabled, In Maintenance,","saw, wood  saw,Saw",8/24/2016 7:02 PM,Acme\n'
    '11,Drill,Drills,,,1/1/2017,\n'
)
ITEM_TYPES = 'Type,Parent Type\nAll Things,\nSaws,All Things\nDrills,All Things\n'
LOANS_2023 = (
    'Membership ID,Item ID,Checked Out,Checked In,Due Date,Renewal\n'
    'm1,10,12/20/2023 6:05 PM,12/27/2023 6:10 PM,12/27/2023,Initial\n'
    'm1,10,12/27/2023 6:10 PM,12/30/2023 9:00 AM,1/3/2024,Renewal\n'
    'm1,11,12/20/2023 6:05 PM,12/21/2023 12:00 PM,12/27/2023,\n'
)
SNAPSHOT = 'Membership ID,Item ID,Checked Out,Checked In,Due Date,Renewal\n'
LEDGER_2023 = (
    'Transaction ID,Member ID,Date,Payment method,Payment Amount,Discount,Item Type,Transaction Type\n'
    '1,m1,1/2/2020 10:00 AM,Cash,"$1,200.00",$0.00,Membership,Membership Fee\n'
    '2,m1,1/2/2020 10:01 AM,Cash,($10.20),,,Late Fee\n'
    '3,m2,1/3/2020 11:00 AM,,abc,$1.01,,Donation\n'
)


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_land_exports(spark):
    src = tempfile.mkdtemp(prefix="exports-")
    for name, text in [("users.csv", USERS), ("admin-users.csv", ADMINS), ("inventory.csv", INVENTORY),
                       ("item-types.csv", ITEM_TYPES), ("loans-2023.csv", LOANS_2023),
                       ("loans-checked-out.csv", SNAPSHOT), ("transactions-2023.csv", LEDGER_2023)]:
        _write(src, name, text)
    target = tempfile.mkdtemp(prefix="landed-")
    paths = landing.land_exports(spark, src, target)
    assert set(paths) == {"members", "admins", "inventory", "item_types", "loan_segments", "ledger"}

    members = {r.member_id: r for r in cleaning.clean_members(spark.read.parquet(paths["members"])).collect()}
    assert members["m1"].note == 'says "hi", then\nleaves'
    assert members["m1"].age == 1958 and members["m1"].confirmed is True and members["m1"].race_asian is False
    assert members["m1"].created == dt.date(2019, 10, 12) and members["m2"].activated is None
    assert members["m2"].sex == "unknown" and members["m2"].race_white is None

    inv = {r.item_id: r for r in cleaning.clean_inventory(spark.read.parquet(paths["inventory"])).collect()}
    assert inv[10].name == "Saw, large" and inv[10].disabled and inv[10].in_maintenance
    assert inv[10].keywords == ["Saw", "saw", "wood"] and inv[11].keywords == []
    assert inv[10].date_created == dt.datetime(2016, 8, 24, 19, 2) and inv[10].brand == "Acme"

    types = cleaning.clean_item_types(spark.read.parquet(paths["item_types"])).collect()
    assert sorted(r.item_type for r in types) == ["Drills", "Saws"]

    segments = spark.read.parquet(paths["loan_segments"])
    assert segments.count() == 3
    loans = sorted((tuple(r) for r in loan_ops.consolidate_loans(segments).collect()), key=str)
    assert loans[0][:2] == ("m1", 10) and loans[0][5] == 1
    assert loans[0][3] == dt.datetime(2023, 12, 30, 9, 0) and loans[0][4] == dt.datetime(2024, 1, 3)

    ledger = cleaning.clean_ledger(spark.read.parquet(paths["ledger"])).orderBy("line_no").collect()
    assert [r.payment_amount for r in ledger] == [Decimal("1200.00"), Decimal("-10.20"), None]
    assert [r.item_type for r in ledger] == ["Membership", "Membership", "Membership"]
    assert [r.parse_ok for r in ledger] == [True, True, False]
    assert ledger[0].ts == dt.datetime(2020, 1, 2, 10, 0)


def test_exports_to_warehouse_and_report(spark):
    from tooltally.plans import activity, warehouse

    src = tempfile.mkdtemp(prefix="exports-")
    for name, text in [("users.csv", USERS), ("admin-users.csv", ADMINS), ("inventory.csv", INVENTORY),
                       ("item-types.csv", ITEM_TYPES), ("loans-2023.csv", LOANS_2023),
                       ("loans-checked-out.csv", SNAPSHOT), ("transactions-2023.csv", LEDGER_2023)]:
        _write(src, name, text)
    landed = tempfile.mkdtemp(prefix="landed-")
    landing.land_exports(spark, src, landed)
    built = {r.table: r.rows for r in warehouse.build_warehouse(spark, landed, target=landed + "-warehouse").collect()}
    assert built["loans"] == 2 and built["checkouts"] == 1 and built["ledger_parse_errors"] == 1
    months = activity.monthly_activity(spark, landed).collect()
    assert [(r.month, r.loans, r.checkouts) for r in months] == [(dt.date(2023, 12, 1), 2, 1)]


# Made-up records with every awkward kind of quoting that a well-formed file can hold.
AWKWARD = ['plain', '', '""', '"a ""quoted"" word"', '"line\nbreak"', '"\n\n"', '"ends with a break\n"', '"crlf\r\ninside"', '"""\n"""',
           '"comma, and\n""\n"" quotes"', ' spaced ', 'é', '"' + "long " * 300 + '\n"']


def test_blocks_of_a_file_are_read_in_parallel(spark, tmp_path):
    draw = random.Random(5)
    rows = [(",".join([str(i), draw.choice(AWKWARD), draw.choice(AWKWARD)]), draw.choice([1, 1, 1, 2])) for i in range(3000)]
    headers = {"Id": "id", "Free\nText": "text", "Missing": "missing"}

    def read(end, **kw):
        path = tmp_path / f"export-{len(end)}.csv"
        path.write_bytes((f'Id,"Free\nText",Other{end}' + "".join(row + end * breaks for row, breaks in rows)).encode())
        assert kw or spark.read.text(str(path)).select("_metadata.file_block_start").distinct().count() > 50
        return exports.read_export(spark, str(path), headers, keep_unknown=True, **kw).orderBy("line_no").collect()

    whole = read("\n", whole_file=True)
    assert [(r.id, r.line_no) for r in whole] == [(str(i), i + 1) for i in range(3000)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert read("\n") == whole
        assert read("\r\n") == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_stray_quotes_are_refused_not_misread(spark, tmp_path):
    _write(tmp_path, "stray.csv", 'Id,Name\n1,2" chisel\n2,saw\n3,4" nail\n')
    read = lambda **kw: exports.read_export(spark, str(tmp_path / "stray.csv"), {"Name": "name"}, **kw).collect()
    assert [r.name for r in read(whole_file=True)] == ['2" chisel', "saw", '4" nail']
    with pytest.raises(Exception, match="whole_file=True"):
        read()
    _write(tmp_path, "empty.csv", "Id,Name\n")
    assert exports.read_export(spark, str(tmp_path / "empty.csv"), {"Name": "name"}).collect() == []
