"""The operators applied to a folder of tables, with the settings for production.

Each job takes (spark, folder) and reads whole tables: ``documents`` (doc_id, text,
source), ``benchmark`` (item_id, text) or ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.llm import archive, audit, leaks, lengths, neardup, packing, quality, rendering, repeats, sharding
from tooltally.llm.tables import stored
from tooltally.session import checkpoint_root

SHARDS = 40
#: Bytes in a training sequence of a byte-level model.
SEQUENCE = 8192


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in a uniform shuffle into 40 shards of equal row counts, with its size and checksum."""
    placed = sharding.shuffle_into_shards(_table(spark, folder, "documents").select("doc_id", "text"), SHARDS)
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    return placed.select("doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie inside a passage of a benchmark item, and the items found."""
    found = leaks.find_leaks(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of document lengths in tokens, with the totals for every context limit."""
    return lengths.length_histogram(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it is kept, given its host's record."""
    judged = quality.judge(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "source", "host_failure_rate")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles, each named by its smallest id."""
    found = neardup.near_copies(_table(spark, folder, "documents").select("doc_id", "text"), shingle=4)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new archive that stores each payload once, and list the records read back from it."""
    path = f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    archive.write_archive(_table(spark, folder, "pages"), path)
    page_id = F.regexp_extract("refers_to_id", "^<urn:page:(.*)>$", 1).cast("long")
    return archive.read_records(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"),
        "record_type", page_id.alias("refers_to"), F.octet_length("record").cast("long").alias("record_bytes"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its bytes in 200-byte strings that occur elsewhere too."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("remaining")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("remaining", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return rendering.render_pages(_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 8,192 bytes that hold no source twice and no two near-copies."""
    docs = _table(spark, folder, "documents")
    docs = docs.select("doc_id", "source", "text", F.octet_length("text").alias("bytes"), F.xxhash64("text").alias("text_hash"))
    # Texts without words are in no group of near-copies; equal ones still stay apart.
    cluster = F.when(F.col("set_digest").isNull(), F.col("text_hash")).otherwise(F.xxhash64("set_digest"))
    grouped = stored(neardup.near_copies(docs).select("doc_id", "source", "bytes", cluster.alias("cluster")), "clusters")
    return packing.pack(grouped, "bytes", SEQUENCE, source="source", cluster="cluster").drop("bytes", "cluster")


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language in every order they could run in, and what good and toxic text is lost."""
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = audit.failing(_table(spark, folder, "documents").select("doc_id", "text", "lang"), part="lang")
    rows = rows.join(labels, F.col("id") == F.col("doc_id"), "left")
    filters = {"A": "short", "B": "repetitive", "C": "loud", "D": "marked", "E": "copied"}
    return audit.interactions(rows, filters, ["good", "toxic"])
