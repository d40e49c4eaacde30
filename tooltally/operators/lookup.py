"""Drill-down lookups for desk staff: a member's rows, one transaction,
ledger lines of one kind, or one type's statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_records(df: DataFrame, column: str, values: Sequence, order_by: Sequence[str | Column] = (),
                   limit: int | None = None) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly, optionally
    ordered and cut to the first ``limit`` rows (a top-k, so only those rows
    are kept per task). The equality filter is pushed into the scan."""
    out = df.filter(F.col(column).isin(list(values)))
    if order_by:
        out = out.orderBy(*order_by)
    if limit is not None:
        out = out.limit(limit)
    return out
