"""Placing checkouts in opening sessions and half-hour slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tooltally.functions import timefns as tf


def opening_hour_slots(checkouts: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per checkout inside its weekday's opening session.

    ``sessions`` has one row per weekday (``dow`` English name,
    ``open_minute``, ``length_minutes``). Rows are ordered by weekday name, then
    minutes after opening.
    """
    timetable = sessions.select("dow", "open_minute", "length_minutes")
    placed = (checkouts.select("member_id", "checked_out", tf.weekday_name("checked_out").alias("dow"))
              .join(timetable, "dow")
              .withColumn("minutes_after_opening",
                          (tf.minute_of_day("checked_out") - F.col("open_minute")).cast("int")))
    kept = placed.filter((F.col("minutes_after_opening") >= 0)
                         & (F.col("minutes_after_opening") <= F.col("length_minutes") - 1))
    return (kept.select("member_id", "checked_out", "dow", "minutes_after_opening",
                        (F.floor(F.col("minutes_after_opening") / 30) + 1).cast("int").alias("half_hour"))
            .orderBy("dow", "minutes_after_opening", "member_id", "checked_out"))


def shift_histogram(checkouts: DataFrame, day: str, opening_minute: int,
                    length_minutes: int) -> DataFrame:
    """Checkouts per half-hour slot of one weekday's shift; empty slots absent."""
    m = tf.minute_of_day("checked_out") - F.lit(opening_minute)
    kept = checkouts.filter((tf.weekday_name("checked_out") == day) & (m >= 0) & (m <= length_minutes - 1))
    return (kept.groupBy((F.floor(m / 30) + 1).cast("int").alias("slot"))
            .agg(F.count(F.lit(1)).alias("checkouts")))
