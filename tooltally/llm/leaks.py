"""Find and remove passages of test sets in training text.

Test items are cut into windows of ten normalised words. A document can hold a
window only if one of its own aligned blocks of five words occurs in some item,
so documents look up one block in five in a bit table of all item blocks. Where
a block is found, the windows around it are compared word for word.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tooltally.llm.tables import other_columns, text_keys

#: Digits, letters and everything outside ASCII make words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word of text whose case is kept, with what stands before it; or what stands after the last word.
PIECE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The bit table holds at most this many bits (2 MB). When it fills up, more windows are compared; results stay the same.
MOST_BITS = 1 << 24
#: Send the item windows to every executor up to this many; beyond, join them by window.
BROADCAST_WINDOWS = 500_000


def words_of(text: str | Column) -> Column:
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


class Index(NamedTuple):
    windows: DataFrame
    n_windows: int
    widths: list[int]
    bits: Column
    n_bits: int


def _block(width: int) -> int:
    """The longest aligned block that every window of ``width`` words holds whole."""
    return (width + 1) // 2


def _bit(words: str, at: Column, block: int, n_bits: int) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(block)]).bitwiseAND(n_bits - 1)


def _all_bits(block: int, n_bits: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size("words") - block), lambda at: _bit("words", at, block, n_bits))


def index_items(items: DataFrame, window: int = 10) -> Index:
    """Windows of the test items (``item_id``, ``text``) and the bit table of their blocks.

    An item of fewer words than ``window``, but not none, is one window."""
    words = items.select("item_id", words_of("text").alias("words")).where(F.size("words") > 0)
    words = words.withColumn("width", F.least(F.size("words"), F.lit(window)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)
    windows = words.select(
        "item_id", "width", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, F.col("width")), " "))).alias("window")
    ).groupBy("window").agg(F.first("width").alias("width"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    found = {r.width: r.n for r in windows.groupBy("width").agg(F.count("*").alias("n")).collect()}
    n_windows = sum(found.values())
    n_bits = min(max(1 << 12, 1 << (16 * n_windows).bit_length()), MOST_BITS)
    parts = [words.where(F.col("width") == width).select(F.explode(_all_bits(_block(width), n_bits)).alias("bit")) for width in found]
    table = [0] * (n_bits // 64)
    for part in parts:
        for r in part.groupBy(F.shiftright("bit", 6).alias("at")).agg(
                F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).collect():
            table[r["at"]] |= r.bits
    return Index(windows, n_windows, sorted(found), F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>"), n_bits)


def _candidates(index: Index, width: int) -> Column:
    """Windows of a document's ``words`` that hold an aligned block found in the bit table."""
    block, n = _block(width), F.size("words")
    blocks = F.when(n >= width, F.transform(F.sequence(F.lit(0), F.floor((n - block) / block).cast("int")), lambda i: i * block))
    hit = F.filter(blocks, lambda at: F.getbit(
        F.get(index.bits, F.shiftright(_bit("words", at, block, index.n_bits), 6).cast("int")),
        _bit("words", at, block, index.n_bits).bitwiseAND(63).cast("int")) == 1)
    around = F.flatten(F.transform(hit, lambda at: F.filter(F.sequence(at - block + 1, at), lambda s: (s >= 0) & (s + width <= n))))
    return F.coalesce(F.transform(around, lambda s: F.struct(
        s.alias("start"), F.lit(width).alias("width"), F.array_join(F.slice("words", s + 1, width), " ").alias("window"))),
        F.array().cast("array<struct<start:int,width:int,window:string>>"))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs``: its columns without ``text``, ``n_words``, ``n_hit`` (words inside an item's window),
    ``spans`` (start and width, in words, of each window found) and ``items`` (ids found, as sorted strings).

    Null and empty texts have no words and no hits. Equal rows are judged each
    on its own. Items without words match nothing, and items without an id
    count as hits but are not listed. With no items, nothing is hit."""
    index = index_items(items, window)
    rest = other_columns(docs, "text", "n_words", "n_hit", "spans", "items")
    rows = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("row"), words_of(docs["text"]).alias("words"))
    none = F.array().cast("array<struct<start:int,width:int,window:string>>")
    rows = rows.select("row", F.size("words").alias("n_words"), F.monotonically_increasing_id().alias("id"),
                       F.concat(none, *[_candidates(index, w) for w in index.widths]).alias("found"))
    rows = rows.select("row", "n_words", "id", F.explode_outer("found").alias("found")).select(
        "row", "n_words", "id", "found.start", "found.width",
        # Rows with nothing to compare get keys of their own, so that they don't meet in one task.
        F.coalesce("found.window", F.concat(F.lit(" "), F.col("id").cast("string"))).alias("window"))
    windows = index.windows.select("window", "items")
    rows = rows.join(F.broadcast(windows) if index.n_windows <= BROADCAST_WINDOWS else windows, "window", "left")
    hit = F.col("items").isNotNull()
    spans = F.array_sort(F.collect_set(F.when(hit, F.struct("start", "width"))))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda had, x: F.struct(
        F.greatest(had["end"], x["start"] + x["width"]).alias("end"),
        (had["n"] + F.greatest(F.lit(0), x["start"] + x["width"] - F.greatest(had["end"], x["start"]))).alias("n")), lambda had: had["n"])
    return rows.groupBy("id").agg(
        F.first("row").alias("row"), F.first("n_words").alias("n_words"), spans.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    ).select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("text", "n_words", "n_hit", "spans", "items")],
             F.col("n_words").cast("long"), covered.cast("long").alias("n_hit"), "spans", "items")


def remove_leaking(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a window of a test item; all columns stay."""
    keyed = docs.select("*", *text_keys("text"))
    leaking = find_leaks(keyed.select("text", "_k1", "_k2"), items, window).where("n_hit > 0").select("_k1", "_k2").distinct()
    return keyed.join(leaking, ["_k1", "_k2"], "left_anti").select(*docs.columns)


def cut_leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with the words of test items cut out of ``text``, together with what separates them; all rows stay."""
    keyed = docs.select("*", *text_keys("text"))
    spans = find_leaks(keyed.select("text", "_k1", "_k2").dropDuplicates(["_k1", "_k2"]), items, window).where("n_hit > 0").select("_k1", "_k2", "spans")
    pieces = F.regexp_extract_all("text", F.lit(PIECE), F.lit(0))
    kept = F.filter(pieces, lambda piece, i: ~F.exists("spans", lambda x: (i >= x["start"]) & (i < x["start"] + x["width"])))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    return keyed.join(spans, ["_k1", "_k2"], "left").withColumn("text", text).select(*docs.columns)
