"""A web archive that stores every payload once.

The archive folder holds two tables. ``payloads`` has each distinct payload under
its SHA-256 digest; ``headers`` has the exact header block of every WARC record, in
the order of reading, with the digest of its payload. A join on the digest gives
back the original records byte for byte.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this many bytes are written out in every record.
REVISIT_BYTES = 100
#: What a revisit says it is: a payload equal to that of another record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Fields of a record's header that ``read_records`` gives back as columns.
FIELDS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "uri": "WARC-Target-URI", "refers_to_id": "WARC-Refers-To",
          "payload_digest": "WARC-Payload-Digest", "date": "WARC-Date", "profile": "WARC-Profile", "content_length": "Content-Length"}


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, payload: str = "html", captured: dt.datetime | None = None) -> None:
    """Write a WARC record for every row of ``pages`` (``page_id``, ``url`` and a text column) to a new ``folder``.

    Of records with equal payloads of REVISIT_BYTES or more, the one with the
    smallest ``page_id`` is the response (each of them, if its row is repeated) and
    the others revisit it; smaller payloads are always responses. Null payloads are
    empty; a null url gives an empty URI; pages without an id sort last. All records
    carry the time ``captured``, by default the present one. An empty table makes an
    archive without records."""
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.encode(F.coalesce(pages[payload], F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A").alias("url"), body.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long")})
    first = rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    headers = rows.drop("payload").join(first, "digest", "left").withColumn(
        "revisit", (F.col("size") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first")))
    block = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))), line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(F.col("revisit"), F.concat(line("WARC-Refers-To", _record_id(F.col("first"))), line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        line("Content-Length", F.when(F.col("revisit"), "0").otherwise(F.col("size").cast("string"))), F.lit("\r\n"))
    headers.select("page_id", "digest", F.col("revisit").alias("bare"), block.alias("header")).write.parquet(f"{folder}/headers")
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: ``page_id``, the header's fields, ``payload``, and the whole ``record`` in bytes.

    Each stored payload is checked against its digest; a damaged one fails the read.
    ``payload`` is the full one also for revisits, whose ``record`` has none."""
    stored = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
    headers = spark.read.parquet(f"{folder}/headers")
    rows = headers.join(stored.select("digest", intact.alias("payload")), "digest")
    field = lambda name: F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))
    end = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    block = F.when(F.col("bare"), F.lit(b"")).otherwise(F.col("payload"))
    return rows.select("page_id", *[field(name).alias(column) for column, name in FIELDS.items()], "payload",
                       F.concat(F.encode("header", "UTF-8"), block, end).alias("record"))
