"""Prepare a corpus for training: judge, deduplicate, decontaminate and pack documents.

Each stage takes (spark, docs, folder) and works on all that the stage before it
kept; ``run`` writes every stage's result to the shared folder before the next one
reads it, so a stage that fails can be run again on its own.

Null and empty texts fail the quality rules. Of repeated rows one is kept. Columns of
``docs`` that a stage doesn't need pass through it, whatever their names; the last
stage adds its own in their place. Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.llm import leaks, neardup, packing, quality, repeats
from tooltally.llm.jobs import SEQUENCE
from tooltally.llm.tables import stored


def _apart(docs: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns, and all others in one, so that no stage takes them for its own."""
    return docs.select(*needed, F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in needed]).alias("_rest"))


def _together(rows: DataFrame, docs: DataFrame, *needed: str) -> DataFrame:
    return rows.select(*[F.col(c) if c in needed else F.col("_rest").getField(c).alias(c) for c in docs.columns])


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, stricter ones if their source clearly fails more than others."""
    judged = quality.judge(_apart(docs, "text", "source"))
    return _together(judged.where("kept"), docs, "text", "source")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies (80 % of five-word shingles shared)."""
    return neardup.without_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that occur elsewhere too; ``n_chars`` follows."""
    cut = _together(repeats.remove_repeats(_apart(docs, "text")), docs, "text")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return leaks.remove_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document goes in training sequences that hold no source and no text twice."""
    docs = docs.select("doc_id", "source", F.octet_length("text").alias("bytes"), F.xxhash64("text").alias("text_hash"))
    return packing.pack(docs, "bytes", SEQUENCE, source="source", cluster="text_hash").drop("bytes", "text_hash")


STAGES = [
    ("quality rules", drop_poor),
    ("near-copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
