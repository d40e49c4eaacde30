"""Pack documents of many lengths into training sequences of one length.

Documents longer than a sequence are split. Pieces are packed longest first, each
into the open bin with the least room that still takes it. A bin never holds two
documents of one source or of one cluster of duplicates: it carries a bitmap of
both, and the search moves on to the next larger room until a bin agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tooltally.llm.tables import other_columns, whole_groups

#: Pieces packed together. More of them fill bins a little better and take longer.
GROUP = 20_000


class OpenBins:
    """Bins by the room they have left, in a tree whose nodes hold the marks that all bins below them share.

    A search skips every part of the tree in which all bins carry one of its marks."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.shared = [-1] * (2 * self.size)
        self.bins: list[dict[int, list[int]]] = [{} for _ in range(self.size)]

    def _update(self, room: int) -> None:
        shared = -1
        for marks in self.bins[room]:
            shared &= marks
        at = room + self.size
        self.shared[at] = shared
        while at > 1:
            at >>= 1
            both = self.shared[2 * at] & self.shared[2 * at + 1]
            if both == self.shared[at]:
                break
            self.shared[at] = both

    def put(self, room: int, marks: int, number: int) -> None:
        self.bins[room].setdefault(marks, []).append(number)
        self._update(room)

    def take(self, length: int, marks: int) -> tuple[int, int, int] | None:
        """Remove and return the tightest bin (room, marks, number) that takes ``length`` and shares no mark."""
        at = length + self.size
        while at:
            if not self.shared[at] & marks:
                if at < self.size:
                    at *= 2
                    continue
                room = at - self.size
                for held, numbers in self.bins[room].items():
                    if not held & marks:
                        number = numbers.pop()
                        if not numbers:
                            del self.bins[room][held]
                            self._update(room)
                        return room, held, number
            while at & 1:
                at >>= 1
            at += at > 0
        return None


def pack_group(lengths: list[int], labels: list[tuple], capacity: int) -> list[int]:
    """The bin of each piece. ``lengths`` fall; pieces that share a label (None apart) never share a bin."""
    bit: dict = {}
    bins, out, n = OpenBins(capacity), [], 0
    for length, own in zip(lengths, labels):
        # Every search carries mark 1, which no bin has but all empty places share.
        marks = 1
        for kind, label in enumerate(own):
            if label is not None:
                marks |= bit.setdefault((kind, label), 2 << len(bit))
        found = bins.take(length, marks) if length < capacity else None
        room, held, number = found or (capacity, 0, n)
        n += found is None
        if room > length:
            bins.put(room - length, held | marks & ~1, number)
        out.append(number)
    return out


def pack(docs: DataFrame, length: str | Column, capacity: int, source: str | Column, cluster: str | Column, group: int = GROUP) -> DataFrame:
    """``docs`` by piece: their columns, ``piece`` (0, 1, ...), ``start`` and ``length`` in the document, and its ``bin`` with ``bin_fill``.

    Documents are dealt at random into groups of about ``group`` pieces, each packed
    by one task. Pieces that fill a whole bin have it to themselves. Documents without
    length take no room and are left out; those without a source or cluster meet any
    others. Repeated rows are documents of their own."""
    own = ("piece", "start", "length", "bin", "bin_fill")
    length = F.col(length) if isinstance(length, str) else length
    source, cluster = (F.col(c) if isinstance(c, str) else c for c in (source, cluster))
    rows = docs.select(F.struct(F.lit(0).alias("_"), *other_columns(docs, *own)).alias("row"), length.cast("long").alias("all"),
                       source.cast("string").alias("source"), F.xxhash64(cluster).alias("hash"), cluster.isNotNull().alias("clustered"))
    n_pieces = rows.select(F.sum(F.ceil(F.col("all") / capacity))).first()[0] or 0
    groups = max(1, -(-int(n_pieces) // group))
    rows = rows.where(F.col("all") > 0).withColumn("cluster", F.when(F.col("clustered"), F.col("hash"))).drop("hash", "clustered")
    rows = rows.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("all") - 1) / capacity))))
    rows = rows.withColumn("length", F.least(F.lit(capacity), F.col("all") - F.col("piece") * capacity)).withColumn(
        "group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            number = table["group"].to_pylist()
            lo = 0
            while lo < len(number):
                hi = lo + number[lo:].count(number[lo])
                part = table.slice(lo, hi - lo).combine_chunks()
                lengths = part["length"].to_pylist()
                bins = pack_group(lengths, list(zip(part["source"].to_pylist(), part["cluster"].to_pylist())), capacity)
                fill = [0] * len(bins)
                for b, n in zip(bins, lengths):
                    fill[b] += n
                columns = {"row": part["row"], "piece": part["piece"], "length": part["length"],
                           "bin": pa.array([(number[lo] << 32) + b for b in bins], pa.int64()), "bin_fill": pa.array([fill[b] for b in bins], pa.int64())}
                yield from pa.table(columns).to_batches()
                lo = hi

    kind = rows.schema["row"].dataType.simpleString()
    ordered = rows.select("row", "source", "cluster", "piece", "length", "group").repartition("group").sortWithinPartitions("group", F.desc("length"))
    done = ordered.mapInArrow(packed, f"row {kind}, piece long, length long, bin long, bin_fill long")
    return done.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in own],
                       "piece", (F.col("piece") * capacity).alias("start"), "length", "bin", "bin_fill")
