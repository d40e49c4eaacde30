"""How filters overlap: what each of them removes, whatever order they run in.

The ids of the documents that fail a filter are kept as sorted lists, by part of the
corpus and range of ids. Merging the lists of a range gives the size of every union of
filters there, and sums over the ranges answer all orders at once, without running
the filters again.
"""

from __future__ import annotations

import json
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tooltally.llm.tables import short_batches, stored, text_keys
from tooltally.llm.textbytes import mixed, row_sums, spans_of_rows, text_bytes, words

MIN_WORDS = 100
#: Percent of words that differ, percent of characters in A-Z, and characters that no text may hold.
DISTINCT_WORDS, CAPITALS, MARKS = 80, 10, b"#$%&*|"
#: Documents in a range of ids: 2 to this power.
RANGE_BITS = 16

IS_CAPITAL, IS_MARK = np.zeros(256, bool), np.zeros(256, bool)
IS_CAPITAL[65:91] = True
IS_MARK[list(MARKS)] = True
CONTINUES = (np.arange(256) & 0xC0) == 0x80


def _failures(texts: pa.Array) -> list[np.ndarray]:
    data, bounds = text_bytes(texts)
    found, n = words(data, bounds), len(texts)
    count = np.bincount(found.row, minlength=n)
    first = np.unique(mixed(found.hash + mixed(found.row.astype(np.uint64))), return_index=True)[1]
    distinct = np.bincount(found.row[first], minlength=n)
    return [count < MIN_WORDS, 100 * distinct < DISTINCT_WORDS * count,
            100 * row_sums(IS_CAPITAL[data], bounds) > CAPITALS * row_sums(~CONTINUES[data], bounds), row_sums(IS_MARK[data], bounds) > 0]


def text_failures(texts: pa.Array) -> pa.Array:
    """Which whole texts are ``short``, ``repetitive``, ``loud`` (capitals) or ``marked``; null texts are empty."""
    parts = [_failures(texts.slice(lo, hi - lo)) for lo, hi in spans_of_rows(texts)]
    columns = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, bool) for i in range(4)]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["short", "repetitive", "loud", "marked"])


def failing(docs: DataFrame, part: str, id_column: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its ``id``, ``part`` (null: empty), a row number ``at``, and what it fails: ``short``,
    ``repetitive``, ``loud``, ``marked``, and ``copied`` if a smaller id has the same text.

    Null texts are empty. Rows without an id copy nothing and are never copied from."""
    short_batches(docs.sparkSession)
    judge = F.arrow_udf(text_failures, "short boolean, repetitive boolean, loud boolean, marked boolean")
    rows = stored(docs.select(docs[id_column].alias("id"), F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"),
                              F.monotonically_increasing_id().alias("at"), *text_keys(F.coalesce(docs["text"], F.lit(""))),
                              judge(docs["text"]).alias("fails")).select("id", "part", "at", "_k1", "_k2", "fails.*"), "failures")
    copies = rows.groupBy("_k1", "_k2").agg(F.min("id").alias("lowest"), F.max("id").alias("highest")).where("lowest < highest")
    return rows.join(copies.drop("highest"), ["_k1", "_k2"], "left").withColumn(
        "copied", F.coalesce(F.col("lowest") < F.col("id"), F.lit(False))).drop("_k1", "_k2", "lowest")


def posting_lists(rows: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """Per ``part`` and range of row numbers: ``documents``, and in ``lists`` the sorted row numbers that fail each filter,
    for all rows and for those of each mark."""
    lists = [F.sort_array(F.collect_list(F.when(F.col(name) & mark, F.col("at")))) for mark in (F.lit(True), *map(F.col, marks)) for name in filters]
    return rows.groupBy("part", F.shiftright("at", RANGE_BITS).alias("range")).agg(F.count("*").alias("documents"), F.array(*lists).alias("lists"))


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The union of two sorted lists. Each number of the shorter one leaps to its place in the longer one."""
    if len(a) < len(b):
        a, b = b, a
    at = np.searchsorted(a, b)
    new = np.append(a, -1)[at] != b
    return np.insert(a, at[new], b[new])


def union_sizes(lists: list[np.ndarray]) -> list[int]:
    """How many numbers the lists of each set of filters hold together; set 5 is the first and the third filter."""
    unions = [np.zeros(0, np.int64)]
    for one in lists:
        unions += [merged(union, one) for union in unions]
    return [len(u) for u in unions]


def _unions(lists: pa.Array, filters: int) -> pa.Array:
    """``union_sizes`` of every row, mark after mark."""
    out = []
    for row in lists:
        own = [x.values.to_numpy() for x in row]
        out.append([size for i in range(0, len(own), filters) for size in union_sizes(own[i:i + filters])])
    return pa.array(out, pa.list_(pa.int64()))


def interactions(rows: DataFrame, filters: dict[str, str], marks: list[str]) -> DataFrame:
    """What each filter does at each step of every order of the filters, per ``part`` of ``rows``.

    ``filters`` names boolean columns of failures by a letter, ``marks`` boolean
    columns whose losses are counted too. ``rows`` has ``part`` and ``at`` besides,
    as ``failing`` gives them. Per part, ``filter_order`` and ``step``: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (fail it, but were gone before),
    ``unique_fails`` (fail no other), ``<mark>_lost`` for each mark, and ``shapley``:
    what its filter removes, summed over all orders. The number of orders is the
    factorial of the number of filters. An empty table gives no rows."""
    names, n = list(filters), len(filters)
    sized = F.arrow_udf(lambda lists: _unions(lists, n), "array<long>")(F.col("lists"))
    sums = posting_lists(rows, list(filters.values()), marks).select("part", "documents", F.posexplode(sized).alias("set", "size"))
    sums = sums.groupBy("part", "set").agg(F.sum("documents").alias("documents"), F.sum("size").alias("size"))
    parts = sums.groupBy("part").agg(F.max("documents").alias("documents"), F.map_from_entries(F.collect_list(F.struct("set", "size"))).alias("sizes"))
    steps = []
    for order in permutations(range(n)):
        gone = 0
        for step, i in enumerate(order):
            steps.append({"filter_order": "".join(names[j] for j in order), "step": step + 1, "filter": names[i], "own": 1 << i, "before": gone})
            gone |= 1 << i
    plan = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, filter string, own int, before int>>")
    size = lambda filters, mark=0: F.col("sizes")[filters + (mark << n)]
    after, others = F.col("before") + F.col("own"), F.lit((1 << n) - 1) - F.col("own")
    removed = size(after) - size(F.col("before"))
    lost = [(size(after, i) - size(F.col("before"), i)).alias(f"{mark}_lost") for i, mark in enumerate(marks, 1)]
    table = parts.select("part", "documents", "sizes", F.inline(plan)).select(
        "part", "filter_order", "step", "filter", (F.col("documents") - size(after)).alias("kept"), removed.alias("removed"),
        (size(F.col("own")) - removed).alias("redundant"), (size(F.lit((1 << n) - 1)) - size(others)).alias("unique_fails"), *lost)
    return table.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
