"""Landing raw CSV exports as the Parquet tables the reports read.

The lending service exports headed CSV files: ``users.csv``,
``admin-users.csv``, ``inventory.csv``, ``item-types.csv``, one
``loans-YYYY.csv`` per check-in year plus ``loans-checked-out.csv`` for open
loans, and one ``transactions-YYYY.csv`` per year. Each file is read on its
own, columns are picked by header name, and values are typed the way the
landed tables hold them. Ledger money stays text; the ledger cleaning parses
it and quarantines what does not parse.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.sources.exports import (
    LEDGER_HEADERS, LOAN_HEADERS, MEMBER_HEADERS, parse_export_date, parse_export_timestamp,
    read_export, read_yearly_exports,
)

# Export header -> column name, for the inventory export.
INVENTORY_HEADERS = {
    "Item ID": "item_id",
    "Name": "name",
    "Item Type": "item_type",
    "Location Code": "location_code",
    "Date Created": "date_created",
    "Date Last Edited": "date_last_edited",
    "Date Last Updated": "date_last_updated",
    "Date Purchased": "date_purchased",
    "Status(es)": "statuses",
    "Keywords": "keywords",
    "Image": "image",
    "Description": "description",
    "Admin Notes": "admin_notes",
    "Brand": "brand",
}

# Export header -> column name, for the item taxonomy export.
ITEM_TYPE_HEADERS = {"Type": "item_type", "Parent Type": "parent_type", "Full Hierarchy": "full_hierarchy"}

MEMBER_DATES = ["created", "activated", "last_changed", "expiration"]
INVENTORY_TIMES = ["date_created", "date_last_edited", "date_last_updated", "date_purchased"]
LOAN_TIMES = ["checked_out", "checked_in", "due_date"]
SNAPSHOT = "loans-checked-out.csv"


def type_members(raw: DataFrame) -> DataFrame:
    """Member export text with ``age`` as a number and the four dates parsed."""
    out = raw.withColumn("age", F.col("age").try_cast("bigint"))
    for c in MEMBER_DATES:
        out = out.withColumn(c, parse_export_date(c))
    return out.drop("line_no")


def type_inventory(raw: DataFrame) -> DataFrame:
    """Inventory export text with the id as a number and the dates parsed;
    other export columns stay text."""
    out = raw.withColumn("item_id", F.col("item_id").try_cast("bigint"))
    for c in INVENTORY_TIMES:
        out = out.withColumn(c, parse_export_timestamp(c))
    return out.drop("line_no")


def type_item_types(raw: DataFrame) -> DataFrame:
    """Taxonomy rows in export order; ``line_no`` keeps the order, so the
    first row (the root) can be recognised."""
    return raw.select("item_type", "parent_type", "full_hierarchy", "line_no")


def type_segments(raw: DataFrame) -> DataFrame:
    """Loan export rows with the item id as a number and times parsed."""
    out = raw.withColumn("item_id", F.col("item_id").try_cast("bigint"))
    for c in LOAN_TIMES:
        out = out.withColumn(c, parse_export_timestamp(c))
    return out


def type_ledger(raw: DataFrame) -> DataFrame:
    """Ledger export rows with ids as numbers and the time parsed."""
    return (raw.withColumn("transaction_id", F.col("transaction_id").try_cast("bigint"))
            .withColumn("item_id", F.col("item_id").try_cast("bigint"))
            .withColumn("ts", parse_export_timestamp("ts")))


def _years(folder: str, prefix: str, years: Iterable[int] | None) -> list[int]:
    """The given years, or those of the ``prefix-YYYY.csv`` files in a local folder."""
    if years is not None:
        return sorted(years)
    found = []
    for name in os.listdir(folder):
        stem = name[len(prefix) + 1:-len(".csv")]
        if name.startswith(prefix + "-") and name.endswith(".csv") and stem.isdigit():
            found.append(int(stem))
    return sorted(found)


def land_exports(spark: SparkSession, folder: str, target: str,
                 years: Iterable[int] | None = None, whole_file: bool = False) -> dict[str, str]:
    """Read every export in ``folder`` and write the landed tables under
    ``target`` as ``<table>.parquet``; returns table name -> path. Existing
    tables are never overwritten: land each batch of exports into a new
    folder.

    Yearly files are found by name in a local folder, or taken from ``years``
    (needed for folders on shared storage); each row keeps its
    ``source_file`` and ``line_no`` so source order survives. ``whole_file``
    reads exports with stray quotes, one task a file.
    """
    folder, target = folder.rstrip("/"), target.rstrip("/")
    written = {}

    def write(df: DataFrame, name: str) -> None:
        path = f"{target}/{name}.parquet"
        df.write.mode("errorifexists").parquet(path)
        written[name] = path

    write(type_members(read_export(spark, f"{folder}/users.csv", MEMBER_HEADERS, whole_file=whole_file)), "members")
    write(type_members(read_export(spark, f"{folder}/admin-users.csv", MEMBER_HEADERS, whole_file=whole_file)), "admins")
    write(type_inventory(read_export(spark, f"{folder}/inventory.csv", INVENTORY_HEADERS, keep_unknown=True, whole_file=whole_file)),
          "inventory")
    write(type_item_types(read_export(spark, f"{folder}/item-types.csv", ITEM_TYPE_HEADERS, whole_file=whole_file)), "item_types")
    loans = read_yearly_exports(spark, folder, "loans", _years(folder, "loans", years), LOAN_HEADERS,
                                snapshot=SNAPSHOT, whole_file=whole_file)
    write(type_segments(loans), "loan_segments")
    ledger = read_yearly_exports(spark, folder, "transactions", _years(folder, "transactions", years),
                                 LEDGER_HEADERS, whole_file=whole_file)
    write(type_ledger(ledger), "ledger")
    return written
