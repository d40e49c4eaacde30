"""Suggesting a taxonomy type for each item from its texts, to find missing
and wrong types.

Every word, and every pair of neighbouring words in a name, speaks for the
type that most other items with it carry. The word that agrees most among
them decides. An item must not learn from its own type, so it is taken out of
the counts before they are compared. That can only put a word's second most
frequent type in front of the first, so two types a word are all that is kept,
and each item meets one small row for each of its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXTS = ["name", "description", "admin_notes", "brand"]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _features(inventory: DataFrame) -> Column:
    """Distinct words of an item, marked with the column they are from."""
    name = _words(F.col("name"))
    pairs = F.filter(F.transform(name, lambda w, i: F.concat(F.lit("name "), w, F.lit(" "), F.get(name, i + 1))), lambda p: p.isNotNull())

    def marked(column: str, words: Column) -> Column:
        return F.transform(words, lambda w: F.concat(F.lit(column + " "), F.lower(w)))

    words = [pairs, marked("keywords", F.col("keywords")), *[marked(c, _words(F.col(c))) for c in TEXTS]]
    return F.array_sort(F.array_distinct(F.flatten(F.filter(F.array(*words), lambda a: a.isNotNull()))))


def _leaders(counts: DataFrame, *key: str) -> DataFrame:
    """The number of typed items for each key, and its two most frequent types (ties in order of name)."""
    types = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("less"), F.col("known").alias("type"))))
    return counts.groupBy(*key).agg(F.sum("n").alias("total"), F.slice(types, 1, 2).alias("top"))


def _vote(total: Column, top: Column, own: Column) -> Column:
    """The type that most other items carry, led by how strongly they agree;
    null if no other item has a type. ``own`` is the item's own type."""
    others = F.array_sort(F.transform(top, lambda t: F.struct(
        (t["less"] + F.coalesce(t["type"] == own, F.lit(False)).cast("int")).alias("less"), t["type"].alias("type"))))
    best, rest = F.get(others, F.lit(0)), total - own.isNotNull().cast("int")
    # Two imagined items that disagree keep a single other item from outweighing many.
    return F.when(best["less"] < 0, F.struct((best["less"] / (rest + 2)).alias("doubt"), best["type"].alias("type")))


def suggest_item_types(inventory: DataFrame, item_types: DataFrame) -> DataFrame:
    """Each inventory item with the taxonomy type that its texts suggest.

    Items without a word in common with other typed items get the most
    frequent type of the others. The suggestion is null only if no other item
    has a taxonomy type. Repeated rows are items of their own.
    """
    taxonomy = item_types.select(F.col("item_type").alias("known")).filter("known is not null").distinct()
    items = (inventory.select("item_id", "name", "item_type", _features(inventory).alias("words"))
             .join(taxonomy, F.col("item_type") == F.col("known"), "left"))
    typed = items.filter("known is not null")
    by_word = _leaders(typed.select("known", F.explode("words").alias("word")).groupBy("word", "known").agg(F.count(F.lit(1)).alias("n")), "word")
    overall = _leaders(typed.groupBy("known").agg(F.count(F.lit(1)).alias("n"))).select(F.struct("total", "top").alias("all"))  # one row

    # Equal rows get equal suggestions, so they go through the votes once.
    item = ["item_id", "name", "item_type", "known", "words"]
    votes = (items.groupBy(*item).agg(F.count(F.lit(1)).cast("int").alias("copies")).withColumn("word", F.explode_outer("words"))
             .join(by_word, "word", "left").withColumn("vote", _vote(F.col("total"), F.col("top"), F.col("known")))
             .groupBy(*item, "copies").agg(F.min("vote").alias("vote")))
    usual = _vote(F.col("all.total"), F.col("all.top"), F.col("known"))
    suggested = F.coalesce(F.col("vote"), usual)["type"]
    return (votes.join(F.broadcast(overall)).withColumn("suggested_type", suggested)
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
            .select("item_id", "name", "item_type", "suggested_type",
                    F.coalesce(F.col("item_type") == F.col("suggested_type"), F.lit(False)).alias("agrees")))
