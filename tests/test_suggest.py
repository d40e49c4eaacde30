"""Suggested item types against a plain count, on the test tables and made-up items."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tooltally.operators import suggest
from tooltally.plans import common, stock

ITEM = "item_id bigint, name string, item_type string, keywords array<string>, description string, admin_notes string, brand string"


def _plain(items, taxonomy):
    """Suggestions by counting all other items anew for every item."""
    out = {}
    for key, (own, words) in items.items():
        counts, everyone = defaultdict(Counter), Counter()
        for other, (kind, theirs) in items.items():
            if other != key and kind in taxonomy:
                everyone[kind] += 1
                for w in theirs & words:
                    counts[w][kind] += 1
        votes = [(-n / (sum(c.values()) + 2), kind) for c in counts.values() for kind, n in [min(c.items(), key=lambda x: (-x[1], x[0]))]]
        usual = min(everyone.items(), key=lambda x: (-x[1], x[0]))[0] if everyone else None
        out[key] = min(votes)[1] if votes else usual
    return out


def test_equals_counting_without_the_item(spark, sf_dir):
    inventory, types = common.inventory(spark, sf_dir), common.item_types(spark, sf_dir)
    rows = inventory.select("item_id", "item_type", suggest._features(inventory).alias("words")).collect()
    taxonomy = {r.item_type for r in types.collect()}
    got = stock.suggest_item_types(spark, sf_dir).collect()
    assert {r.item_id: r.suggested_type for r in got} == _plain({r.item_id: (r.item_type, set(r.words)) for r in rows}, taxonomy)
    frequent = {t for t, n in Counter(r.item_type for r in rows).items() if n >= 10 and t in taxonomy}
    judged = [r.agrees for r in got if r.item_type in frequent]
    assert judged and sum(judged) >= len(judged) / 2


def test_odd_items(spark):
    types = spark.createDataFrame([("Saws",), ("Drills",), ("Unused",)], "item_type string")
    rows = [(1, "Hand saw", "Saws", None, None, None, None), (2, "Big saw", "Saws", [], "", None, None),
            (3, "Saw", None, ["wood"], None, None, None), (4, None, None, None, None, None, None),
            (5, "Saw", "Not in taxonomy", None, None, None, None), (6, "Drill", "Drills", None, None, None, None),
            (6, "Drill", "Drills", None, None, None, None)]
    got = suggest.suggest_item_types(spark.createDataFrame(rows, ITEM), types).orderBy("item_id").collect()
    assert [r.suggested_type for r in got] == ["Saws", "Saws", "Saws", "Drills", "Saws", "Drills", "Drills"]
    assert [r.agrees for r in got] == [True, True, False, False, False, True, True]
    alone = suggest.suggest_item_types(spark.createDataFrame(rows[:1], ITEM), types).collect()
    assert [(r.suggested_type, r.agrees) for r in alone] == [(None, False)]
    untyped = suggest.suggest_item_types(spark.createDataFrame(rows, ITEM).withColumn("item_type", F.lit(None).cast("string")), types)
    assert {r.suggested_type for r in untyped.collect()} == {None}
    assert suggest.suggest_item_types(spark.createDataFrame([], ITEM), types).collect() == []
