"""Remove long strings of bytes that occur more than once in a corpus.

Every string of SPAN bytes has an anchor: the run of GRAM bytes in it with the
smallest hash. Equal strings have equal anchors, so only the surroundings of
anchors that occur twice are looked at. Surroundings that occur twice whole are
repeated throughout. The others are indexed, anchor by anchor, in run-compressed
Burrows-Wheeler transforms, whose matching statistics tell which strings in them
start elsewhere too. Matches never cross documents, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tooltally.llm.runindex import RunIndex
from tooltally.llm.tables import other_columns, short_batches, stored, text_keys, whole_groups
from tooltally.llm.textbytes import mixed, powers, spans_of_rows, text_bytes

SPAN, GRAM = 200, 64
#: Bits of the tables that keep most unrepeated anchors from being shuffled. A full table costs time, not results.
BITS = 1 << 24
#: Bytes of surroundings of one anchor that are indexed together. Strings round more crowded anchors are counted one by one.
CROWDED = 4 << 20
INDEX_BYTES = 1 << 18
#: Bytes of text that are hashed together.
PART = 1 << 18


def surroundings(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of strings that share their anchor: text row, first start, number of strings, hashes of the anchor and of
    all bytes, with the bytes themselves and the place of the first."""
    up, down = powers(PART + SPAN)
    for lo, hi in spans_of_rows(texts, PART):
        data, bounds = text_bytes(texts.slice(lo, hi - lo))
        # A longer text is cut into parts that overlap by all but one byte of a string.
        for base in range(0, max(len(data) - SPAN + 1, 1), PART):
            part = data[base:base + PART + SPAN - 1]
            edges = bounds if len(data) <= PART else np.array([0, len(part)])
            if len(part) < SPAN:
                continue
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
            grams = mixed((sums[GRAM:] - sums[:-GRAM]) * down[:len(part) - GRAM + 1])
            least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
            width, had = SPAN - GRAM + 1, 1
            while had < width:
                step = min(had, width - had)
                least, had = np.minimum(least[:-step], least[step:]), had + step
            anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
            # Where a new stretch begins: at each text, at each change of anchor, and where no string fits any more.
            new, fits = np.concatenate([[True], anchor[1:] != anchor[:-1], [True]]), np.ones(len(anchor) + 1, bool)
            for at in edges[1:]:
                fits[max(at - SPAN + 1, 0):at] = False
                new[max(at - SPAN + 1, 0):at + 1] = True
            fits[-1] = False
            new = np.flatnonzero(new)
            on = fits[new]
            if not on.any():
                continue
            first, count = new[on], np.diff(new, append=len(anchor))[on]
            whole = mixed((sums[first + count + SPAN - 1] - sums[first]) * down[first] + mixed(count.astype(np.uint64)))
            row = np.searchsorted(edges, first, "right") - 1
            yield row + lo, first - edges[row] + base, count, grams[anchor[first]], whole, part, first


def _listed(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    if bits is None:
        return np.ones(len(hashes), bool)
    at = hashes & np.uint64(BITS - 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _bits(hashes: DataFrame) -> np.ndarray:
    """A bit table of the longs in the only column of ``hashes``."""
    at = F.col(hashes.columns[0]).bitwiseAND(BITS - 1)
    found = hashes.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(F.expr(
        f"shiftleft(1L, cast({hashes.columns[0]} & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(BITS // 64, np.uint64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def _scan(docs: DataFrame, schema: str, emit: Callable[..., dict]) -> DataFrame:
    """Rows that ``emit`` makes of the surroundings in each batch of ``docs`` (``_k1``, ``_k2``, ``text``)."""
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in surroundings(batch["text"]):
                yield pa.RecordBatch.from_pydict(emit(batch, *found))

    return docs.select("_k1", "_k2", "text").mapInArrow(scanned, schema)


def _long(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _index(contexts: DataFrame) -> DataFrame:
    """Strings in unrepeated surroundings that start elsewhere too, as ranges of starts: ``anchor``, ``whole``, ``lo``, ``hi``."""
    def matched(table: pa.Table) -> pa.RecordBatch:
        texts, once = table["bytes"].to_pylist(), table["n"].to_numpy() == 1
        index = RunIndex(texts)
        long = np.concatenate([[False], index.longest_matches() >= SPAN, [False]])
        lo, hi = np.flatnonzero(long[1:] & ~long[:-1]), np.flatnonzero(long[:-1] & ~long[1:])
        row = np.searchsorted(index.starts, lo, "right") - 1
        keep = once[row]
        row, lo, hi = row[keep], lo[keep], hi[keep]
        return pa.RecordBatch.from_pydict({"anchor": table["anchor"].to_numpy()[row], "whole": table["whole"].to_numpy()[row],
                                           "lo": lo - index.starts[row], "hi": hi - index.starts[row]})

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            anchor = table["anchor"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            before = np.cumsum(pc.binary_length(table["bytes"]).to_numpy(), dtype=np.int64)[starts] // INDEX_BYTES
            cuts = [*starts[np.concatenate([[True], before[1:] != before[:-1]])].tolist(), len(anchor)]
            for lo, hi in zip(cuts, cuts[1:]):
                yield matched(table.slice(lo, hi - lo))

    return contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        indexed, "anchor long, whole long, lo long, hi long")


def _count(contexts: DataFrame) -> DataFrame:
    """The same for crowded anchors, by counting every string; no task holds an anchor's surroundings together."""
    starts = F.sequence(F.lit(1), F.octet_length("bytes") - SPAN + 1)
    strings = contexts.select("anchor", "whole", "n", F.posexplode(F.transform(
        starts, lambda i: F.sha2(F.substring("bytes", i, F.lit(SPAN)), 256))).alias("lo", "string"))
    twice = strings.groupBy("string").agg(F.sum("n").alias("all")).where("all > 1").select("string")
    return strings.where("n = 1").join(twice, "string").select("anchor", "whole", F.col("lo").cast("long"), (F.col("lo") + 1).cast("long").alias("hi"))


def repeated_ranges(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Per text (``_k1``, ``_k2``): ``ranges``, where its strings of SPAN bytes start that start anywhere else too (``lo`` up to ``hi``)."""
    short_batches(docs.sparkSession)
    def anchors(batch, row, start, count, anchor, whole, part, first):
        value, n = np.unique(anchor, return_counts=True)
        return {"anchor": _long(value), "n": pa.array(n)}

    twice = _bits(_scan(docs, "anchor long, n long", anchors).groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))

    def places(batch, row, start, count, anchor, whole, part, first):
        on = _listed(twice, anchor)
        at = pa.array(row[on])
        return {"_k1": batch["_k1"].take(at), "_k2": batch["_k2"].take(at), "start": pa.array(start[on]), "count": pa.array(count[on]),
                "anchor": _long(anchor[on]), "whole": _long(whole[on])}

    found = stored(_scan(docs, "_k1 long, _k2 long, start long, count long, anchor long, whole long", places), "anchors")
    wholes = found.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.first("count").alias("count"))
    mixed_anchors = wholes.groupBy("anchor").agg(
        F.count("*").alias("kinds"), F.min("n").alias("least"), F.sum(F.col("count") + SPAN - 1).alias("size")).where("kinds > 1 and least = 1")
    open_ = stored(wholes.join(mixed_anchors, "anchor").select("anchor", "whole", "n", "size"), "surroundings")
    wanted = _bits(open_.select("whole"))

    def contexts(batch, row, start, count, anchor, whole, part, first):
        on = np.flatnonzero(_listed(wanted, whole))
        on = on[np.unique(whole[on], return_index=True)[1]]
        return {"anchor": _long(anchor[on]), "whole": _long(whole[on]),
                "bytes": pa.array([part[a:a + c + SPAN - 1].tobytes() for a, c in zip(first[on], count[on])], pa.binary())}

    texts = _scan(docs, "anchor long, whole long, bytes binary", contexts)
    texts = stored(texts.join(open_, ["anchor", "whole"]).groupBy("anchor", "whole").agg(
        F.first("n").alias("n"), F.first("size").alias("size"), F.first("bytes").alias("bytes")), "contexts")
    partly = _index(texts.where(F.col("size") <= crowded)).union(_count(texts.where(F.col("size") > crowded)))
    throughout = wholes.where("n > 1").select("anchor", "whole", F.lit(0).cast("long").alias("lo"), F.lit(None).cast("long").alias("hi"))
    ranges = found.join(throughout.union(partly), ["anchor", "whole"]).select("_k1", "_k2", F.struct(
        (F.col("start") + F.col("lo")).alias("lo"), (F.col("start") + F.coalesce("hi", "count")).alias("hi")).alias("range"))
    return ranges.groupBy("_k1", "_k2").agg(F.collect_set("range").alias("ranges"))


def _cut(text: bytes, ranges: list[dict]) -> tuple[bytes, list[dict]]:
    spans: list[dict] = []
    for r in sorted(ranges, key=lambda r: r["lo"]):
        if spans and r["lo"] <= spans[-1]["to"]:
            spans[-1]["to"] = max(spans[-1]["to"], r["hi"] + SPAN - 1)
        else:
            spans.append({"from": r["lo"], "to": r["hi"] + SPAN - 1})
    edges = [0, *[x for s in spans for x in (s["from"], s["to"])], len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def remove_repeats(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``docs`` with ``text`` replaced by what is left of it, ``remaining`` (the same as exact bytes), ``n_bytes`` before and
    ``removed`` (byte spans cut out).

    A byte goes if a string of SPAN bytes over it also starts anywhere else, in the
    same document or another. A cut inside a character drops the rest of it from
    ``text``, not from ``remaining``. Null texts stay null and have no bytes; shorter
    texts stay as they are; repeated rows repeat each other."""
    keyed = docs.select(*text_keys(docs["text"]), docs["text"], F.struct(F.lit(0).alias("_"), *other_columns(
        docs, "text", "remaining", "n_bytes", "removed")).alias("row"))
    ranges = repeated_ranges(keyed, crowded)

    kind = f"row {keyed.schema['row'].dataType.simpleString()}, text string, remaining binary, n_bytes long, removed array<struct<from:long,to:long>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        for batch in batches:
            for lo, hi in spans_of_rows(batch["text"]):
                part = batch.slice(lo, hi - lo)
                texts = part["text"].to_pylist()
                left, removed = zip(*[_cut((t or "").encode(), marks or []) for t, marks in zip(texts, part["ranges"].to_pylist())])
                yield pa.RecordBatch.from_pydict({
                    "row": part["row"], "text": pa.array([None if t is None else x.decode("utf-8", "ignore") for t, x in zip(texts, left)], pa.string()),
                    "remaining": pa.array(left, pa.binary()), "n_bytes": pc.binary_length(part["text"]).cast(pa.int64()).fill_null(0),
                    "removed": pa.array(removed, spans_type)})

    rows = keyed.join(ranges, ["_k1", "_k2"], "left").select("row", "text", "ranges").mapInArrow(cut, kind)
    own = ("text", "remaining", "n_bytes", "removed")
    columns = [F.col("text").alias(c) if c.lower() == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in own[1:]]
    return rows.select(*columns, "remaining", "n_bytes", "removed")
