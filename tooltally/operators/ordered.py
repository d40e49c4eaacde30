"""Ordered computations that stay parallel when one group is huge.

A window over a whole table, or over one very large key, runs in a single
task. These helpers split the order into *blocks* (for example a file and a
range of line numbers, or a year), compute the running value inside each block
in parallel, and add a carry-in from earlier blocks taken from a small summary
table with one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tooltally.operators.loans import spread


def _with_blocks(df: DataFrame, blocks: Sequence[Column]) -> tuple[DataFrame, list[str]]:
    names = [f"_block{i}" for i in range(len(blocks))]
    for name, expr in zip(names, blocks):
        df = df.withColumn(name, expr)
    return df, names


def running_sum(df: DataFrame, value: str, order: Sequence[Column], blocks: Sequence[Column],
                partition: Sequence[str] = (), out: str = "running") -> DataFrame:
    """Add ``out`` = running sum of ``value`` in ``order`` within ``partition``.

    ``blocks`` must be non-decreasing along ``order`` (e.g. the year of the
    ordering timestamp); partition keys must not be null.
    """
    part = list(partition)
    df, names = _with_blocks(df, blocks)
    inner = (Window.partitionBy(*part, *names).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.withColumn("_local", F.sum(value).over(inner))
    earlier = (Window.partitionBy(*part).orderBy(*names)
               .rowsBetween(Window.unboundedPreceding, -1))
    # Block totals come from the windowed rows, which are already clustered
    # by block, so the input is shuffled once and computed once.
    carry = (local.groupBy(*part, *names).agg(F.sum(value).alias("_total"))
             .select(*part, *names, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carry")))
    return (local.join(carry, [*part, *names])
            .withColumn(out, F.col("_local") + F.col("_carry"))
            .drop("_local", "_carry", *names))


def forward_fill(df: DataFrame, column: str, order: Sequence[Column], blocks: Sequence[Column],
                 sort_key: Column, out: str | None = None, partition: Sequence[str] = ()) -> DataFrame:
    """Replace nulls in ``column`` by the latest non-null value at or before
    each row in ``order`` within ``partition`` (the whole table by default).

    ``sort_key`` is one orderable value (e.g. a struct) equal to ``order``,
    used to pick each block's last non-null value. The number of tasks follows
    the size of the files behind the rows, so that each sorts a few blocks.
    """
    out = out or column
    part = list(partition)
    df, names = _with_blocks(df, blocks)
    df = spread(df, *part, *names)
    inner = (Window.partitionBy(*part, *names).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.withColumn("_local", F.last(column, ignorenulls=True).over(inner))
    # A block's last filled value is its tail; computed from the windowed
    # rows so the input is shuffled and computed once.
    tails = local.groupBy(*part, *names).agg(F.max_by("_local", sort_key).alias("_tail"))
    earlier = Window.partitionBy(*part).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*part, *names, F.last("_tail", ignorenulls=True).over(earlier).alias("_carry"))
    return (local.join(carry, [*part, *names])
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_local", "_carry", *names))


def ordered_rank(df: DataFrame, order: Sequence[Column], blocks: Sequence[Column],
                 out: str = "rank", partition: Sequence[str] = ()) -> DataFrame:
    """1-based position of each row in ``order`` within ``partition`` (the
    whole frame by default)."""
    return running_sum(df.withColumn("_one", F.lit(1).cast("bigint")), "_one", order, blocks,
                       partition=partition, out=out).drop("_one")
