"""Typing and cleaning of the raw exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tooltally.functions.parsing import (
    ITEM_STATUSES, file_year, keyword_tokens, money_is_bad, parse_money, status_flag,
    status_parts, yes_no,
)
from tooltally.operators.ordered import forward_fill
from tooltally.sources.tables import LEDGER_COLUMNS, LEDGER_MONEY, MEMBER_COLUMNS

RACE_COLUMNS = ["race_native", "race_asian", "race_black", "race_hispanic", "race_white",
                "race_pacific", "race_other"]
INVENTORY_LEADING = ["item_id", "name", "item_type", "location_code", "date_created",
                     "date_last_edited", "date_last_updated", "date_purchased", "image",
                     "description", "admin_notes"]
# Lines per block when carrying values down the ledger in file order.
LEDGER_BLOCK_LINES = 100_000


def clean_members(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The analysis columns of a member (or staff account) export.

    Flags become booleans (``Y`` true, ``F`` false, else null), a missing sex
    becomes ``unknown``; ages, dates, types and free text pass through as
    exported. Names, e-mails, phones and addresses are not kept. Columns in
    ``keep`` come first, unchanged.
    """
    out = []
    for c in MEMBER_COLUMNS:
        if c == "sex":
            out.append(F.coalesce(F.col("sex"), F.lit("unknown")).alias("sex"))
        elif c in RACE_COLUMNS or c == "confirmed":
            out.append(yes_no(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    order = ["member_id", "sex", "age", *RACE_COLUMNS, "confirmed", "created", "activated",
             "membership_type", "last_changed", "expiration", "note", "warning"]
    return raw.select(*keep, *out).select(*keep, *order)


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Inventory with the status list turned into seven flags and keywords
    into a sorted token set; unknown extra export columns are kept as text."""
    parts = status_parts(F.col("statuses"))
    extras = [c for c in raw.columns if c not in INVENTORY_LEADING + ["statuses", "keywords"]]
    return raw.select(
        *INVENTORY_LEADING,
        *[F.col(c).cast("string").alias(c) for c in extras],
        *[status_flag(parts, status).alias(flag) for status, flag in ITEM_STATUSES.items()],
        keyword_tokens(F.col("keywords")).alias("keywords"))


def clean_item_types(raw: DataFrame) -> DataFrame:
    """Parent-child pairs of the taxonomy without its root row (the first
    exported row). Names are kept exactly as exported."""
    root = raw.select(F.min("line_no").alias("_root"))
    return (raw.join(root, F.col("line_no") == F.col("_root"), "left_anti")
            .select("item_type", "parent_type"))


def type_ledger(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Ledger lines with money text as ``decimal(18,2)`` (null when it does
    not parse) and ``parse_ok`` true when all eight money columns parse.
    Columns in ``keep`` come first, unchanged."""
    typed = raw.select(
        *keep, *[parse_money(F.col(c)).alias(c) if c in LEDGER_MONEY else F.col(c) for c in LEDGER_COLUMNS])
    ok = F.lit(True)
    for c in LEDGER_MONEY:
        ok = ok & F.col(c).isNotNull()
    return typed.withColumn("parse_ok", ok)


def clean_ledger(raw: DataFrame, partition: Sequence[str] = ()) -> DataFrame:
    """Typed ledger lines, repeated lines kept.

    Besides :func:`type_ledger`, the fee category in ``item_type`` (set only
    on a transaction's first line) is carried down to later lines in source
    order (files by year, then line number), across file boundaries. Ledgers
    of several libraries are kept apart by the ``partition`` columns.
    """
    typed = type_ledger(raw, partition)
    rank = file_year(F.col("source_file"))
    filled = forward_fill(
        typed.withColumn("_file_rank", rank), "item_type",
        order=[F.col("_file_rank"), F.col("line_no")],
        blocks=[F.col("_file_rank"), F.floor(F.col("line_no") / LEDGER_BLOCK_LINES)],
        sort_key=F.struct("_file_rank", "line_no"), partition=partition)
    return filled.select(*partition, *LEDGER_COLUMNS, "parse_ok")


def ledger_parse_errors(raw: DataFrame) -> DataFrame:
    """One row per ledger line and money column whose non-blank text does
    not parse, with the text exactly as exported."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw")) for c in LEDGER_MONEY])
    return (raw.select("source_file", "line_no", "transaction_id", F.explode(cells).alias("cell"))
            .select("source_file", "line_no", F.col("cell.column").alias("column"),
                    "transaction_id", F.col("cell.raw").alias("raw"))
            .filter(money_is_bad(F.col("raw"))))
