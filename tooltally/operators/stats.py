"""Descriptive statistics per group: describe tables and box-plot figures.

Values are first counted per (group, value). That pre-aggregation runs
map-side, so a hot group is reduced before the shuffle, and every later step
works on distinct values only. Percentiles are exact and interpolate linearly
at rank (n - 1)·p.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tooltally.functions.stats import truncate6

BOX_COLUMNS = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]
# Value ranges for each time that values grow by the factor e.
RANGES_PER_E = 32


def _value_range(v: Column) -> Column:
    """A coarse range of values: whole numbers that rise with ``v``, a few hundred for everyday figures."""
    return F.coalesce((F.signum(v) * F.floor(F.log1p(F.abs(v)) * RANGES_PER_E)).cast("int"), F.lit(0))


def group_percentiles(hist: DataFrame, keys: list[str], ps: Sequence[float]) -> DataFrame:
    """Exact percentiles (linear interpolation at rank (n - 1)·p) per group
    from a histogram with value ``_v`` and count ``_c``.

    Returns the keys, ``n``, the array ``p``, and ``mean``, ``std`` (sample;
    null for one value), ``min`` and ``max`` from the same pass. Counts per
    coarse value range tell which ranges hold a wanted rank; only the values of
    these are put in order, so no task sorts a whole group.
    """
    v, c = F.col("_v"), F.col("_c")
    ranged = hist.withColumn("_range", _value_range(v))
    # Deviations from a range's own edge keep the sums of squares exact.
    edge = F.signum("_range") * F.expm1(F.abs("_range") / RANGES_PER_E)
    coarse = ranged.withColumn("_d", v - edge).groupBy(*keys, "_range").agg(
        F.sum(c).alias("_n"), F.sum(c * F.col("_d")).alias("_sum"), F.sum(c * F.col("_d") * F.col("_d")).alias("_squares"),
        F.min(v).alias("_low"), F.max(v).alias("_high"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    coarse = coarse.withColumns({"n": F.sum("_n").over(group), "_before": F.coalesce(F.sum("_n").over(before), F.lit(0)),
                                 "mean": F.sum(F.col("_sum") + F.col("_n") * edge).over(group) / F.sum("_n").over(group)})
    off = edge - F.col("mean")
    spread = F.sum(F.col("_squares") + 2 * off * F.col("_sum") + F.col("_n") * off * off).over(group)
    coarse = coarse.withColumns({"std": F.when(F.col("n") > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (F.col("n") - 1))),
                                 "min": F.min("_low").over(group), "max": F.max("_high").over(group)})
    ranks = [(F.col("n") - 1) * F.lit(float(p)) for p in ps]

    def holds(rank: Column, start: str, size: str) -> Column:
        return (F.col(start) <= rank) & (rank < F.col(start) + F.col(size))

    wanted = [holds(whole(rank), "_before", "_n") for rank in ranks for whole in (F.floor, F.ceil)]
    summary = ["n", "mean", "std", "min", "max"]
    chosen = coarse.filter(reduce(Column.__or__, wanted)).select(*keys, "_range", "_before", *summary)
    walk = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = ranged.join(chosen, [*keys, "_range"]).withColumn("_start", F.col("_before") + F.sum("_c").over(walk) - F.col("_c"))
    at = lambda rank: F.max(F.when(holds(rank, "_start", "_c"), v))
    picks = [at(F.floor(rank)) + (at(F.ceil(rank)) - at(F.floor(rank))) * F.first(rank - F.floor(rank)) for rank in ranks]
    return values.groupBy(*keys).agg(F.array(*picks).alias("p"), *[F.first(x).alias(x) for x in summary])


def _histogram(df: DataFrame, by: Sequence[str], value: Column) -> tuple[DataFrame, list[str]]:
    keys = list(by) or ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    hist = (base.select(*keys, value.cast("double").alias("_v"))
            # Without these filters here, joins would add them on one side only and compute the histogram twice.
            .filter(reduce(Column.__and__, [F.col(k).isNotNull() for k in [*keys, "_v"]]))
            .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    return hist, keys


def describe(df: DataFrame, by: Sequence[str], value: Column, ps: Sequence[float]) -> DataFrame:
    """Per group: ``n``, ``mean``, ``std`` (sample; null for one value),
    ``min``, ``max`` and ``p`` = array of exact percentiles."""
    hist, keys = _histogram(df, by, value)
    return group_percentiles(hist, keys, ps).select(*by, "n", "mean", "std", "min", "max", "p")


def box_stats(df: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    """Box-plot figures per group: quartiles, whiskers at the furthest values
    within 1.5 × IQR of the box, the count of values beyond them, and ``n``."""
    hist, keys = _histogram(df, by, value)
    v, c = F.col("_v"), F.col("_c")
    quart = group_percentiles(hist, keys, [0.25, 0.5, 0.75])
    quart = quart.select(*keys, "n", F.col("p")[0].alias("q1"), F.col("p")[1].alias("median"),
                         F.col("p")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    out = (hist.join(quart, keys).groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), c)), F.lit(0)).cast("bigint").alias("outliers")))
    out = out.withColumn("n", F.col("n").cast("bigint"))
    return out.select(*by, *BOX_COLUMNS)


def truncated_describe(df: DataFrame, by: Sequence[str], value: Column, ps: Sequence[float],
                       names: Sequence[str], count_name: str) -> DataFrame:
    """:func:`describe` with percentiles, min and max truncated to integers,
    the layout of the basket-size and monthly-volume reports."""
    d = describe(df, by, value, ps)
    return d.select(
        *by, F.col("n").cast("bigint").alias(count_name), "mean", "std",
        truncate6(F.col("min")).alias("min"),
        *[truncate6(F.col("p")[i]).alias(name) for i, name in enumerate(names)],
        truncate6(F.col("max")).alias("max"))
