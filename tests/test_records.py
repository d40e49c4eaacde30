"""Landing and anonymising export files held as text. Names and contact data
are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tooltally.sources import records, sinks
from tooltally.sources.tables import read_table

USERS = ('Email,Member ID,Age,User Note,Member Created (M/D/YYYY)\n'
         'a@example.org,m1,34," said ""hi"",\r\nleft \\n ",10/2/2019\n'
         '"b@example.org","m2","old","",""')
LOANS = ('Item ID,Checked Out,Last Name,Membership ID,Due Date,Item Name\n'
         '7,8/24/2016 12:05 AM,Doe,m1,9/1/2016,Saw\nDrill,8/24/2016 7:02 PM,Doe,m1,9/1/2016 7:02 PM,"Drill, big"\n')
FILES = [("b/users.csv", USERS), ("b/loans-2016.csv", LOANS), ("b/loans-2017.csv", "Item ID,Checked Out\n"), ("b/inventory.csv", "")]


def _files(spark):
    return spark.createDataFrame(FILES, "path string, content string")


def test_records_land_typed(spark, tmp_path):
    rows = {(r.path, r.row_no): r for r in records.land_files(_files(spark), str(tmp_path)).collect()}
    assert sorted(rows) == [("b/loans-2016.csv", 1), ("b/loans-2016.csv", 2), ("b/users.csv", 1), ("b/users.csv", 2)]
    first, second = rows["b/users.csv", 1], rows["b/users.csv", 2]
    assert (first.table, first.member_id, first.age, first.created) == ("members", "m1", 34, dt.date(2019, 10, 2))
    assert first.note == ' said "hi",\r\nleft \\n '
    assert (second.member_id, second.age, second.note, second.created) == ("m2", None, None, None)
    loan, typed_by_hand = rows["b/loans-2016.csv", 1], rows["b/loans-2016.csv", 2]
    assert (loan.item_id, loan.checked_out, loan.due_date) == (7, dt.datetime(2016, 8, 24, 0, 5), dt.datetime(2016, 9, 1))
    assert (typed_by_hand.item_id, typed_by_hand.due_date) == (None, dt.datetime(2016, 9, 1, 19, 2))
    errors = sinks.read_current(spark, str(tmp_path), "exports/value_errors").collect()
    assert sorted((r.column, r.value) for r in errors) == [("age", "old"), ("item_id", "Drill")]
    assert sinks.read_current(spark, str(tmp_path), "exports/loan_segments").schema["item_id"].dataType.typeName() == "long"


def test_copies_hold_no_personal_columns(spark, tmp_path):
    copies = records.anonymize_files(_files(spark), str(tmp_path))
    text = {r.path: r.content for r in copies.collect()}
    assert text["b/users.csv"] == ('Member ID,Age,User Note,Member Created (M/D/YYYY)\n'
                                   'm1,34," said ""hi"",\r\nleft \\n ",10/2/2019\nm2,old,,\n')
    assert text["b/loans-2017.csv"] == "Item ID,Checked Out\n" and text["b/inventory.csv"] == ""
    again = records.anonymize_files(copies, str(tmp_path))
    assert {r.path: r.content for r in again.collect()} == text
    written = next(p for p in tmp_path.rglob("part-*.txt") if "users.csv" in str(p))
    assert written.read_bytes().decode() == text["b/users.csv"]


def test_copies_land_like_the_originals(spark, sf_dir, tmp_path):
    files = read_table(spark, sf_dir, "export_files")
    landed = records.land_files(files, str(tmp_path))
    again = records.land_files(records.anonymize_files(files, str(tmp_path)), str(tmp_path))
    assert landed.count() > 0
    assert landed.exceptAll(again).isEmpty() and again.exceptAll(landed).isEmpty()
