"""Parsers for export text: money, yes/no flags, status lists and keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses an inventory export may list, with the flag column each one sets.
ITEM_STATUSES = {
    "Disabled": "disabled",
    "In Maintenance": "in_maintenance",
    "Shop Use Only": "shop_use_only",
    "Wish List": "wish_list",
    "Lost In Shop": "lost_in_shop",
    "Lost By Member": "lost_by_member",
    "Not Fixable": "not_fixable",
}
STATUS_FLAGS = list(ITEM_STATUSES.values())

# Money text: optional sign marks are stripped, the rest must be a plain
# decimal with at most two places.
_MONEY_BODY = r"^(?=.*[0-9])[0-9]*(\.[0-9]{0,2})?\z"


def parse_money(raw: Column) -> Column:
    """Export money text as ``decimal(18,2)``.

    ``$1,250.00`` is 1250.00, ``($10.20)`` is -10.20, blank or null is 0 and
    anything else that does not reduce to a decimal (``abc``, ``$1.2.3``) is
    null so it can be quarantined.
    """
    text = F.trim(raw)
    body = F.regexp_replace(text, r"[$,()]", "")
    value = F.when(body.rlike(_MONEY_BODY), body.try_cast("decimal(18,2)"))
    signed = F.when(text.startswith("("), -value).otherwise(value)
    return (F.when(raw.isNull() | (text == ""), F.lit(0).cast("decimal(18,2)"))
            .otherwise(signed.cast("decimal(18,2)")))


def money_is_bad(raw: Column) -> Column:
    """True when non-blank money text does not parse."""
    return F.coalesce(F.trim(raw) != "", F.lit(False)) & parse_money(raw).isNull()


def yes_no(raw: Column) -> Column:
    """``Y`` is true, ``F`` is false, anything else (null included) is null."""
    return F.when(raw == "Y", True).when(raw == "F", False).otherwise(F.lit(None).cast("boolean"))


def status_parts(raw: Column) -> Column:
    """The comma list of statuses, each part trimmed of spaces."""
    return F.transform(F.split(F.coalesce(raw, F.lit("")), ","), lambda s: F.trim(s))


def status_flag(parts: Column, status: str) -> Column:
    """True when the exact, case-sensitive status is among ``parts``."""
    return F.array_contains(parts, status)


def keyword_tokens(raw: Column) -> Column:
    """Keywords split at every comma and space, blanks dropped, distinct,
    sorted by code point; case is kept."""
    tokens = F.filter(F.split(F.coalesce(raw, F.lit("")), "[, ]"), lambda t: t != "")
    return F.array_sort(F.array_distinct(tokens))


def contains_ci(text: Column, phrase: str) -> Column:
    """Case-insensitive containment where null never matches."""
    return F.coalesce(F.lower(text).contains(phrase.lower()), F.lit(False))


def file_year(source_file: Column, open_rank: int = 9999) -> Column:
    """Rank of an export file in source order: the year in its name
    (``loans-2019.csv``), or ``open_rank`` for the open-loan snapshot."""
    year = F.regexp_extract(source_file, r"([0-9]{4})", 1)
    return F.when(year != "", year.cast("int")).otherwise(F.lit(open_rank))
