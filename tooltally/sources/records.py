"""Landing export files that arrive as rows of text: one row per file, with its
path and whole content.

Quoted values may hold line breaks, so a file is read from its start by one
task; files are read in parallel. The parsed records are stored once, and each
table is typed from its own part of them.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.session import warehouse_root
from tooltally.sources import landing, sinks
from tooltally.sources.exports import LEDGER_HEADERS, LOAN_HEADERS, MEMBER_HEADERS
from tooltally.sources.tables import read_table

# Table -> pattern of its file names, headers, and the typing of its values.
EXPORTS = {
    "members": ("users", MEMBER_HEADERS, landing.type_members),
    "admins": ("admin-users", MEMBER_HEADERS, landing.type_members),
    "inventory": ("inventory", landing.INVENTORY_HEADERS, landing.type_inventory),
    "item_types": ("item-types", landing.ITEM_TYPE_HEADERS, None),
    "loan_segments": ("loans-.*", LOAN_HEADERS, landing.type_segments),
    "ledger": ("transactions-.*", LEDGER_HEADERS, landing.type_ledger),
}
PERSONAL_HEADERS = ["Username", "First Name", "Last Name", "Email", "Phone", "Address"]
RECORDS_PER_BATCH = 2_000


def _read(content: str) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return (r for r in csv.reader(io.StringIO(content, newline="")) if r)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            records = _read(content)
            header = next(records, [])
            rows = ((path, i, {h: v for h, v in zip(header, r) if v}) for i, r in enumerate(records, 1))
            while chunk := list(itertools.islice(rows, RECORDS_PER_BATCH)):
                yield pd.DataFrame(chunk, columns=["path", "row_no", "fields"])


def parse_files(files: DataFrame) -> DataFrame:
    """One row per data record of each file: ``path``, ``row_no`` from 1, and
    ``fields``, a map from header to text without the empty fields."""
    return files.select("path", "content").mapInPandas(_parse, "path string, row_no bigint, fields map<string,string>")


def land_files(files: DataFrame, root: str) -> DataFrame:
    """Write the records of all files as typed tables under ``root``, and the
    values that do not read as their type as ``exports/value_errors``; return
    all tables' rows in one frame, with ``table`` first."""
    spark = files.sparkSession
    name = F.regexp_extract("path", r"([^/]*)\.csv$", 1)
    table = F.coalesce(*[F.when(name.rlike(f"^(?:{pattern})$"), t) for t, (pattern, _, _) in EXPORTS.items()])
    parsed = parse_files(files).withColumn("table", table)
    records = spark.read.parquet(sinks.replace_table(parsed, root, "exports/records", ["table"]))
    rows, errors, columns = [], [], ["table", "path", "row_no"]
    for t, (_, headers, typing) in EXPORTS.items():
        text = records.filter(F.col("table") == t).select(
            "path", "row_no", *[F.col("fields")[h].alias(c) for h, c in headers.items()],
            F.struct(*[F.col("fields")[h].alias(c) for h, c in headers.items()]).alias("_text"))
        typed = typing(text) if typing else text
        changed = [f.name for f in typed.schema if f.name in headers.values() and f.dataType.typeName() != "string"]
        if changed:
            errors.append(typed.select(F.lit(t).alias("table"), "path", "row_no", F.explode(F.array(*[
                F.when(F.col(c).isNull() & F.col("_text")[c].isNotNull(),
                       F.struct(F.lit(c).alias("column"), F.col("_text")[c].alias("value"))) for c in changed])).alias("e"))
                .filter("e is not null").select("table", "path", "row_no", "e.column", "e.value"))
        stored = spark.read.parquet(sinks.replace_table(typed.drop("_text"), root, f"exports/{t}"))
        rows.append(stored.withColumn("table", F.lit(t)))
        columns += [c for c in headers.values() if c not in columns]
    sinks.replace_table(_union(errors), root, "exports/value_errors")
    return _union(rows).select(*columns)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _field(value: str) -> str:
    return '"' + value.replace('"', '""') + '"' if any(c in value for c in ',"\n\r') else value


def without_columns(content: str, headers: list[str]) -> str:
    """A CSV file's text without the columns under ``headers``; fields are
    quoted only where needed, and every record ends in a line feed."""
    records = _read(content)
    header = next(records, None)
    if header is None:
        return ""
    keep = [i for i, h in enumerate(header) if h not in headers]
    return "".join(",".join(_field(r[i]) for i in keep if i < len(r)) + "\n" for r in itertools.chain([header], records))


def _anonymize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield pd.DataFrame({"path": [path], "content": [without_columns(content, PERSONAL_HEADERS)]})


def anonymize_files(files: DataFrame, root: str) -> DataFrame:
    """Copies of the files without names, addresses and other contact data.

    They are stored as a table and as plain files, in one folder for each path
    (``path=<path>``) under the table's folder of ``exports/shared_files``."""
    copies = files.select("path", "content").mapInPandas(_anonymize, "path string, content string")
    stored = files.sparkSession.read.parquet(sinks.replace_table(copies, root, "exports/shared"))
    # The writer ends each value with a line feed, which the content has already.
    text = stored.select("path", F.regexp_replace("content", r"\n\z", "").alias("content"))
    text.write.mode("errorifexists").partitionBy("path").text(sinks.new_version(root, "exports/shared_files"))
    return stored


def ingest_csv_exports(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Land the CSV files of ``export_files`` as typed tables."""
    return land_files(read_table(spark, base, "export_files"), target or warehouse_root(spark))


def anonymize_exports(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Copy the CSV files of ``export_files`` without personal columns."""
    return anonymize_files(read_table(spark, base, "export_files"), target or warehouse_root(spark))
