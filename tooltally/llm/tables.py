"""Tables that a job writes between its steps, and small helpers on rows."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.session import checkpoint_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Later steps then survive the loss of any executor without redoing earlier
    ones, and all of them see the same rows. The folder may be deleted once the
    job's result has been written."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/steps/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session send at most ``rows`` rows at once to Python workers, since whole texts make long rows."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


def small_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A table of rows that the session already holds, such as drawn counts."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def other_columns(df: DataFrame, *new: str, of: str | None = None) -> list[Column]:
    """The columns of ``df`` but for those that a result names itself; ``of`` names the struct that holds them."""
    taken = {name.lower() for name in new}
    return [(F.col(of).getField(c) if of else df[c]).alias(c) for c in df.columns if c.lower() not in taken]


def text_keys(text: str | Column) -> list[Column]:
    """Two longs that identify a text (128 bits of hash), so that equal texts meet in joins."""
    text = F.col(text) if isinstance(text, str) else text
    return [F.xxhash64(text).alias("_k1"), F.xxhash64(F.lit(7), text).alias("_k2")]


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut a stream of batches sorted by ``key`` into tables that hold each of their groups whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key]
        last = keys[-1].as_py()
        start = batch.num_rows - 1
        while start and keys[start - 1].as_py() == last:
            start -= 1
        if held and (start or held[-1][key][-1].as_py() != last):
            yield pa.Table.from_batches([*held, *([batch.slice(0, start)] if start else [])])
            held = []
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)])
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
