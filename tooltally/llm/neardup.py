"""Near-copies of documents, found by MinHash and confirmed on whole shingle sets.

Documents with equal shingle sets form one class. Classes that share a band of
their signature are candidates, and everything that candidates connect is a
family. Inside a family, signatures are compared batch by batch; a pair is
dropped as soon as its posterior chance of reaching the threshold falls below
``MISS``. Pairs that survive are confirmed on their full sets. Pairs that other
links connect already need no comparison, so a family of copies costs few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tooltally.llm.components import components
from tooltally.llm.tables import other_columns, short_batches, stored, text_keys, whole_groups
from tooltally.llm.textbytes import LOWER, mixed, shingles, spans_of_rows, text_bytes, words

#: A pair at the threshold of 0.8 shares none of the bands with a chance of 3 in a million.
BANDS, ROWS = 32, 5
#: Signature values compared before each look at the posterior.
BATCH = 16
#: A pair is dropped when its chance of reaching the threshold is below this.
MISS = 1e-6
#: Shingles that one task compares. Larger families are cut into blocks, and each pair of blocks is a task.
TILE_SHINGLES = 8_000_000
FACTORS = np.random.default_rng(20).integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``n`` words; of all its words if there are fewer."""
    for lo, hi in spans_of_rows(texts):
        found = words(*text_bytes(texts.slice(lo, hi - lo)), LOWER)
        value, first = shingles(found, n)
        cuts = np.searchsorted(found.row[first], np.arange(hi - lo + 1))
        ends = np.searchsorted(found.row, np.arange(hi - lo + 1))
        for i in range(hi - lo):
            if cuts[i] < cuts[i + 1] or ends[i] == ends[i + 1]:
                yield np.unique(value[cuts[i]:cuts[i + 1]])
            else:
                yield np.frombuffer(hashlib.blake2b(found.hash[ends[i]:ends[i + 1]].tobytes(), digest_size=8).digest(), np.uint64)


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of BANDS x ROWS hash functions."""
    low = (items >> np.uint64(32)).astype(np.uint32)[:, None]
    return np.minimum.reduce([(low[i:i + 512] * FACTORS).min(0) for i in range(0, len(low), 512)])


def bands(signatures: np.ndarray) -> np.ndarray:
    """One hash per band of each signature."""
    rows = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
    for i in range(ROWS):
        out = mixed(out + rows[:, :, i])
    return out


def sketch(text: str | Column, n: int) -> Column:
    """Per text: a digest of its shingle set, the set's size, and its bands (none for an empty set)."""
    kind = pa.struct([("digest", pa.binary()), ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64()))])

    @F.arrow_udf("digest binary, n_shingles long, bands array<long>")
    def sketched(texts: pa.Array) -> pa.Array:
        out = []
        for items in shingle_sets(texts, n):
            keys = bands(signature(items))[0].view(np.int64).tolist() if len(items) else []
            out.append({"digest": hashlib.blake2b(items.tobytes(), digest_size=16).digest(), "n_shingles": len(items), "bands": keys})
        return pa.array(out, kind)

    return sketched(text)


def fewest_matches(threshold: float) -> np.ndarray:
    """Matches needed after each batch for a posterior chance of MISS that the similarity reaches ``threshold``.

    With every similarity as likely before, the chance after m matches of n is
    that of at most m successes in n + 1 trials at the threshold."""
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, m = 0.0, -1
        while chance < MISS:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        out.append(m)
    return np.array(out)


def link_family(sets: list[np.ndarray], side: np.ndarray, threshold: float, needed: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets of Jaccard similarity ``threshold`` or more.

    ``side`` is 0 everywhere, or 0 and 1 where only pairs across are wanted."""
    if len(sets) < 2:
        return []
    percent = round(100 * threshold)
    order = np.argsort([len(s) for s in sets], kind="stable")
    size, side = np.array([len(sets[i]) for i in order]), side[order]
    signs = np.stack([signature(sets[i]) for i in order])
    keys = bands(signs)
    group = np.arange(len(sets))  # of each set, by the links found so far
    across, out = bool(side.any()), []
    for i in range(len(order) - 1):
        # Sizes rise, so partners end where the sizes alone rule a link out.
        to = int(np.searchsorted(percent * size, 100 * size[i], "right"))
        near = np.arange(i + 1, to)
        near = near[group[near] != group[i]]
        if across:
            near = near[side[near] != side[i]]
        near = near[(keys[near] == keys[i]).any(1)]
        matches = np.zeros(len(near), np.int64)
        for step, least in enumerate(needed):
            if not len(near):
                break
            part = slice(step * BATCH, (step + 1) * BATCH)
            matches += (signs[near, part] == signs[i, part]).sum(1)
            alive = matches >= least
            near, matches = near[alive], matches[alive]
        for j in near[np.argsort(-matches, kind="stable")]:
            if group[j] == group[i]:
                continue
            a, b = sets[order[i]], sets[order[j]]
            at = np.searchsorted(b, a)
            both = int((b[np.minimum(at, len(b) - 1)] == a).sum())
            if 100 * both >= percent * (len(a) + len(b) - both):
                out.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return out


def _tiles(members: DataFrame) -> DataFrame:
    """Members with the ``tile`` they are compared in: one for each family, or one for each pair of blocks of a large one."""
    blocks = F.ceil(F.sum("n_shingles") / F.lit(TILE_SHINGLES // 2))
    size = members.groupBy("root").agg(F.when(F.sum("n_shingles") <= TILE_SHINGLES, 1).otherwise(blocks).cast("int").alias("blocks"))
    rows = members.join(size, "root").withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other"))
    return rows.select(tile.alias("tile"), F.col("block") > F.col("other"), "digest", "_k1", "_k2").toDF("tile", "side", "digest", "_k1", "_k2")


def _confirmed(tiles: DataFrame, n: int, threshold: float) -> DataFrame:
    """Links between the digests of each tile's texts."""
    needed = fewest_matches(threshold)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            keys = table["tile"].to_numpy()
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]).tolist()
            sets = shingle_sets(table["text"].combine_chunks(), n)
            side, digest = table["side"].to_numpy().astype(np.int8), table["digest"].to_pylist()
            found = []
            for lo, hi in zip(starts, [*starts[1:], len(keys)]):
                for a, b in link_family([next(sets) for _ in range(lo, hi)], side[lo:hi], threshold, needed):
                    found.append({"a": digest[lo + a], "b": digest[lo + b]})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("a", pa.binary()), ("b", pa.binary())]))

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(link, "a binary, b binary")


def near_copies(docs: DataFrame, shingle: int = 5, threshold: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without ``text``, with ``n_shingles``, ``component_id`` (the smallest id reachable over links between
    near-copies), ``kept`` (the document with that id) and ``set_digest``.

    Words stand between white space, A-Z in lower case. A text of fewer words than
    ``shingle`` is one shingle; null and empty texts have none, link with nothing
    and are kept. Rows without an id never lend theirs to a group that has one."""
    short_batches(docs.sparkSession)
    own = ("text", "n_shingles", "component_id", "kept", "set_digest")
    rest = F.struct(F.lit(0).alias("_"), *other_columns(docs, *own)).alias("row")
    rows = stored(docs.select(rest, docs[id_column].alias("id"), *text_keys(docs["text"]), sketch(docs["text"], shingle).alias("s"))
                  .select("row", "id", "_k1", "_k2", "s.*"), "sketches")
    classes = rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct("_k1", "_k2")).alias("at"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    banded = classes.select("digest", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("digest").alias("hub"), F.count("*").alias("n")).where("n > 1").select("band", "hub")
    families = components(banded.join(hubs, "band").select(F.col("digest").alias("a"), F.col("hub").alias("b")))
    families = families.union(families.select("root", "root").distinct())
    members = families.join(classes.select("digest", "n_shingles", "at.*"), F.col("node") == F.col("digest")).drop("node")
    texts = docs.select(*text_keys(docs["text"]), docs["text"]).groupBy("_k1", "_k2").agg(F.first("text").alias("text"))
    tiles = _tiles(members).join(texts, ["_k1", "_k2"]).select("tile", "side", "digest", "text")
    linked = components(_confirmed(tiles, shingle, threshold)).select(F.col("node").alias("digest"), "root")
    rows = rows.drop("bands").join(linked, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    lowest = rows.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("lowest"))
    rows = rows.withColumn("root", F.when(F.col("n_shingles") > 0, F.col("root"))).join(lowest, "root", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("id"))
    return rows.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in own], "n_shingles",
                       component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"), F.col("root").alias("set_digest"))


def without_near_copies(docs: DataFrame, shingle: int = 5, threshold: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near-copies, the one with the smallest id; all columns stay.

    Of repeated rows one stays. Documents without words all stay."""
    keyed = docs.select("*", *text_keys(docs["text"]))
    found = near_copies(keyed.select(id_column, "text", *[F.col(k).alias(k[1:]) for k in ("_k1", "_k2")]), shingle, threshold, id_column)
    # Several rows of a group may carry its smallest id, with equal texts or not; one text stays.
    best = found.where("kept and n_shingles > 0").groupBy("set_digest").agg(F.min(F.struct(F.col(id_column).alias("id"), "k1", "k2")).alias("best"))
    best = best.select("best.*")
    same = keyed[id_column].eqNullSafe(best["id"]) & (keyed["_k1"] == best["k1"]) & (keyed["_k2"] == best["k2"])
    wordless = ~F.coalesce(docs["text"], F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    unique = keyed.join(best, same, "left_semi").dropDuplicates([id_column, "_k1", "_k2"])
    return unique.select(*docs.columns).unionByName(docs.where(wordless))
