"""Reading landed export tables from a folder.

A landed folder holds one Parquet dataset per export table, named
``<table>.parquet`` (a file or a folder of part files). Columns are selected by
name, never by position, so reordered or extra export columns do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each analysis reads from the landed exports.
MEMBER_COLUMNS = [
    "member_id", "sex", "age", "race_native", "race_asian", "race_black", "race_hispanic",
    "race_white", "race_pacific", "race_other", "confirmed", "created", "activated",
    "membership_type", "last_changed", "expiration", "note", "warning",
]
SEGMENT_COLUMNS = [
    "member_id", "item_id", "checked_out", "checked_in", "due_date", "renewal",
    "source_file", "line_no",
]
LEDGER_MONEY = [
    "payment_amount", "discount", "on_account", "transaction_amount", "amount_due",
    "amount_paid", "amount_due_for_line_item", "actual_paid",
]
LEDGER_COLUMNS = [
    "transaction_id", "member_id", "ts", "payment_method", "payment_amount", "discount",
    "on_account", "transaction_amount", "amount_due", "amount_paid", "item_type",
    "transaction_type", "amount_due_for_line_item", "actual_paid", "item_id",
    "membership_type", "handled_by", "notes", "renewal", "source_file", "line_no",
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one landed table; with ``columns``, select exactly those by name."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def loan_segments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "loan_segments", SEGMENT_COLUMNS)


def ledger(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ledger", LEDGER_COLUMNS)
