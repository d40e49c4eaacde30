"""Uniform shuffle of a table into shards of exact size.

How many rows each input partition sends to each shard is drawn first, from the
distribution that a uniform permutation of all rows would give (a matrix whose
lines follow multivariate hypergeometric laws). Each partition permutes its rows
locally and cuts them by its line of the matrix; the rows are exchanged once and
permuted again inside their shard. Every order of all rows is equally likely, and
shard sizes differ by one row at most, without a global sort.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tooltally.llm.tables import other_columns, small_table, stored

#: Send the matrix to every executor up to this many bytes; beyond, join it by partition.
BROADCAST_BYTES = 64 << 20
#: Rows of a shard that one task numbers.
RANGE_ROWS = 20_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """Draw how many of ``n`` rows taken from ``good + bad`` are good ones, for counts of any size.

    Inverts the distribution function over 12 standard deviations around the
    mode, outside of which lies less than the resolution of a double."""
    low, high = max(0, n - bad), min(n, good)
    if low == high:
        return low
    total = good + bad
    mode = (n + 1) * (good + 1) // (total + 2)
    spread = int(12 * (n * (good / total) * (bad / total) * ((total - n) / max(total - 1, 1))) ** 0.5) + 16
    k = np.arange(max(low, mode - spread), min(high, mode + spread), dtype=np.float64)
    steps = np.log((good - k) * (n - k)) - np.log((k + 1) * (bad - n + k + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(weight - weight.max()))
    first = int(k[0]) if len(k) else min(high, mode + spread)
    return first + int(np.searchsorted(chance, rng.random() * chance[-1], "right"))


def communication_matrix(sent: list[int], received: list[int], seed: int) -> list[list[int]]:
    """Rows that each source sends to each target, given what each sends and receives in all."""
    rng, left, out = np.random.default_rng(seed), list(received), []
    for rest in sent:
        others, line = sum(left), []
        for j, room in enumerate(left):
            others -= room
            line.append(hypergeometric(rng, room, others, rest))
            rest -= line[-1]
            left[j] -= line[-1]
        out.append(line)
    return out


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, range_rows: int = RANGE_ROWS) -> DataFrame:
    """All rows of ``rows`` with their ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard).

    Shard sizes differ by one row at most. Rows are told apart by where they
    lie, so nulls, equal rows and empty texts are dealt out like any others; an
    empty table gives an empty result. Columns named shard or slot are replaced."""
    local = stored(
        rows.select(F.struct(*rows.columns).alias("row"), F.rand(seed).alias("order")).sortWithinPartitions("order")
        .select("row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")),
        "shuffle")
    sent = {r.part: r.n for r in local.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").collect()}
    total = sum(sent.values())
    received = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = communication_matrix(list(sent.values()), received, seed)
    ends = small_table(rows.sparkSession, [{"part": p, "ends": np.cumsum(line).tolist()} for p, line in zip(sent, matrix)],
                       "part int, ends array<bigint>")
    if 8 * shards * len(sent) <= BROADCAST_BYTES:
        ends = F.broadcast(ends)
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(max(shards - 1, 1).bit_length()))])
    shard = F.aggregate(halves, F.lit(0), lambda at, step: F.when(F.get("ends", at + step - 1) <= F.col("at"), at + step).otherwise(at))
    width = (1 << 62) // max(1, -(-received[0] // range_rows)) + 1
    placed = local.join(ends, "part").select(
        "row", "part", "at", shard.alias("shard"), F.shiftrightunsigned(F.xxhash64(F.lit(seed), "part", "at"), 2).alias("order")
    ).withColumn("range", F.expr(f"order div {width}L"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "range").agg(F.count("*").alias("n")).select(
        "shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "range").orderBy("order", "part", "at")
    return placed.join(starts, ["shard", "range"]).select(
        *other_columns(rows, "shard", "slot", of="row"), "shard", (F.col("first") + F.row_number().over(inside) - 1).alias("slot"))
