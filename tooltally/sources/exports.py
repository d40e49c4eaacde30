"""Reading raw CSV exports as the lending service writes them.

Exports are headed CSV files whose quoted values may hold commas, doubled
quotes and line breaks. Each file is read with its own header and columns are
selected by header name, because a single multi-file read binds columns by
position and would silently mix files whose headers are ordered differently.
Values are read as text; the cleaning operators type them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Export header -> column name, for the member and staff-account exports.
MEMBER_HEADERS = {
    "Member ID": "member_id",
    "Sex": "sex",
    "Age": "age",
    "American Indian or Alaskan Native": "race_native",
    "Asian": "race_asian",
    "Black or African American": "race_black",
    "Hispanic": "race_hispanic",
    "White": "race_white",
    "Native Hawaiian or Pacific Islander": "race_pacific",
    "Other": "race_other",
    "Confirmed?": "confirmed",
    "Member Created (M/D/YYYY)": "created",
    "Start of first full membership (M/D/YYYY)": "activated",
    "Current Membership Type": "membership_type",
    "Latest Membership Change (request, upgrade, renewal, cancellation...) (M/D/YYYY)": "last_changed",
    "Current Membership Expiration (M/D/YYYY)": "expiration",
    "User Note": "note",
    "User Warning": "warning",
}

# Export header -> column name, for loan exports.
LOAN_HEADERS = {
    "Membership ID": "member_id",
    "Item ID": "item_id",
    "Checked Out": "checked_out",
    "Checked In": "checked_in",
    "Due Date": "due_date",
    "Renewal": "renewal",
}

# Export header -> column name, for ledger (transaction) exports.
LEDGER_HEADERS = {
    "Transaction ID": "transaction_id",
    "Member ID": "member_id",
    "Date": "ts",
    "Payment method": "payment_method",
    "Payment Amount": "payment_amount",
    "Discount": "discount",
    "On Account": "on_account",
    "Transaction Amount": "transaction_amount",
    "Amount Due": "amount_due",
    "Amount Paid": "amount_paid",
    "Item Type": "item_type",
    "Transaction Type": "transaction_type",
    "Amount Due For Line Item": "amount_due_for_line_item",
    "Actual Paid": "actual_paid",
    "Item ID": "item_id",
    "Membership Type": "membership_type",
    "Handled By": "handled_by",
    "Notes": "notes",
    "Renewal": "renewal",
}

# Timestamp and date layouts of the exports, e.g. 8/24/2016 7:02 PM and 10/12/2019.
EXPORT_TIMESTAMP = "M/d/yyyy h:mm a"
EXPORT_DATE = "M/d/yyyy"


def export_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of one CSV file as ``record`` text with their 1-based number ``record_no``, read by many tasks.

    A line break ends a record unless it stands inside quotes, that is, behind an odd number of them. The first pass
    counts quotes and possible record starts per block of the file, for both cases of how the block may begin. Adding
    these counts up tells each block how it does begin and which record it is in, so all blocks are numbered in parallel.
    Empty lines between records are skipped. Lines end with ``\\n`` or ``\\r\\n``.
    """
    lines = (spark.read.text(path, lineSep="\n")
             .select("value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("pos"),
                     F.length(F.regexp_replace("value", '[^"]', "")).alias("quotes"), F.col("value").isin("", "\r").alias("blank")))
    block = Window.partitionBy("block").orderBy("pos")
    earlier = block.rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("odd", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)

    # One row a block: its own quotes, and the records that start in it if it begins outside or inside quotes.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("block")
              .agg(F.sum("quotes").alias("quotes"), *[F.count_if((F.col("odd") == k) & ~F.col("blank")).alias(f"starts_{k}") for k in (0, 1)])
              .withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
              .withColumn("starts", F.when(F.col("inside") == 0, F.col("starts_0")).otherwise(F.col("starts_1")))
              .select("block", "inside", F.coalesce(F.sum("starts").over(before), F.lit(0)).alias("records_before")))

    outside = F.col("odd") == F.col("inside")
    numbered = (lines.join(blocks, "block").filter(~(outside & F.col("blank")))
                .withColumn("record_no", F.col("records_before") + F.count_if(outside).over(block)))
    parts = F.array_sort(F.collect_list(F.struct("block", "pos", "value")))
    return (numbered.groupBy("record_no").agg(parts.alias("parts"))
            .select("record_no", F.regexp_replace(F.array_join("parts.value", "\n"), "\r$", "").alias("record")))


def _well_quoted(record: str) -> F.Column:
    """The record, or an error if quotes stand beside other text of a value, where counting them may join records."""
    bare = F.regexp_replace(record, '"[^"]*"', '"')
    return F.when(bare.rlike('[^,"]"|"[^,"]'), F.raise_error(F.concat(
        F.lit("a quote stands inside an unquoted value; read this export with whole_file=True: "), F.substring(record, 1, 200)))
    ).otherwise(F.col(record))


def read_export(spark: SparkSession, path: str, headers: Mapping[str, str],
                keep_unknown: bool = False, whole_file: bool = False) -> DataFrame:
    """Read one headed CSV export as strings and rename known headers.

    Missing known headers become null columns. With ``keep_unknown`` other
    headers are kept as strings under a snake_case name. ``line_no`` is the
    1-based position of the record in the file.

    Blocks of the file are read in parallel, which needs every value with a
    quote to be quoted; others raise an error. ``whole_file`` reads such a
    file too, in a single task.
    """
    options = {"multiLine": True, "escape": '"'}
    raw = spark.read.options(header=True, inferSchema=False, **options).csv(path)
    names = raw.columns
    if whole_file:
        # One file is one partition, so the generated id counts rows from 0.
        rows = raw.toDF(*[f"c{i}" for i in range(len(names))]).withColumn("line_no", F.monotonically_increasing_id() + 1)
    else:
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        values = F.from_csv(_well_quoted("record"), schema, options)
        rows = (export_records(spark, path).filter("record_no > 1")
                .select(values.alias("v"), (F.col("record_no") - 1).alias("line_no")).select("v.*", "line_no"))
    at = {name: F.col(f"c{i}") for i, name in enumerate(names)}
    cols = [at.get(h, F.lit(None).cast("string")).alias(c) for h, c in headers.items()]
    if keep_unknown:
        cols += [c.alias(_snake(h)) for h, c in at.items() if h not in headers]
    return rows.select(*cols, "line_no")


def read_yearly_exports(spark: SparkSession, folder: str, prefix: str, years: Iterable[int],
                        headers: Mapping[str, str], snapshot: str | None = None,
                        whole_file: bool = False) -> DataFrame:
    """Bag union of one export per year, oldest first, plus an optional
    snapshot file last; each row keeps its ``source_file`` and ``line_no``."""
    names = [f"{prefix}-{y}.csv" for y in sorted(years)]
    if snapshot:
        names.append(snapshot)
    frames = [read_export(spark, f"{folder.rstrip('/')}/{n}", headers, whole_file=whole_file)
              .withColumn("source_file", F.lit(n)) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def parse_export_timestamp(raw: str) -> F.Column:
    """Export time text (``8/24/2016 7:02 PM``, or a bare date) as
    ``timestamp_ntz``; text that fits neither layout is null."""
    c = F.trim(F.col(raw))
    full = F.try_to_timestamp(c, F.lit(EXPORT_TIMESTAMP))
    bare = F.try_to_timestamp(c, F.lit(EXPORT_DATE))
    return (F.when(full.isNotNull(), F.to_timestamp_ntz(c, F.lit(EXPORT_TIMESTAMP)))
            .when(bare.isNotNull(), F.to_timestamp_ntz(c, F.lit(EXPORT_DATE))))


def parse_export_date(raw: str) -> F.Column:
    """Export date text (``10/12/2019``) as a ``date``; other text is null."""
    c = F.trim(F.col(raw))
    ok = F.try_to_timestamp(c, F.lit(EXPORT_DATE)).isNotNull()
    return F.when(ok, F.to_date(F.to_timestamp_ntz(c, F.lit(EXPORT_DATE))))


def _snake(header: str) -> str:
    out = "".join(ch.lower() if ch.isalnum() else "_" for ch in header).strip("_")
    while "__" in out:
        out = out.replace("__", "_")
    return out
