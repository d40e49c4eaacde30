"""Building and refreshing the typed tables, exports and member updates.

Tables go to the warehouse folder (``tooltally.warehouse.dir``, or a
``warehouse`` folder under ``spark.checkpoint.dir``). Each table is replaced
atomically (see :mod:`tooltally.sources.sinks`), so a stopped run leaves the
previous version readable and a rerun gives the same tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.functions import timefns as tf
from tooltally.operators import cleaning
from tooltally.operators import loans as loan_ops
from tooltally.operators import members as mem
from tooltally.plans import common
from tooltally.session import warehouse_root
from tooltally.sources import sinks, tables

LOANS_PARTITION = "checkin_year"
#: The segment files that a refreshed warehouse built its loans from.
SOURCES = "loan_sources"
FIGURES = "monthly_figures"


def _root(spark: SparkSession, target: str | None) -> str:
    return (target or warehouse_root(spark)).rstrip("/")


def _store(df: DataFrame, root: str, name: str, partition_by=None) -> DataFrame:
    path = sinks.replace_table(df, root, name, partition_by)
    return df.sparkSession.read.parquet(path)


def ingest_members(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Type the member export and write the ``members`` table."""
    return _store(common.members(spark, base), _root(spark, target), "members")


def ingest_admins(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Type the staff-account export with the member rules; write ``admins``."""
    return _store(common.admins(spark, base), _root(spark, target), "admins")


def ingest_inventory(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Flag statuses, tokenise keywords and write the ``inventory`` table."""
    return _store(common.inventory(spark, base), _root(spark, target), "inventory")


def ingest_item_types(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Drop the taxonomy root and write the parent-child ``item_types`` table."""
    return _store(common.item_types(spark, base), _root(spark, target), "item_types")


def _with_partition(loans: DataFrame) -> DataFrame:
    return loans.withColumn(LOANS_PARTITION, F.coalesce(F.year("checked_in").cast("string"), F.lit("open")))


def write_loans(loans: DataFrame, root: str) -> DataFrame:
    """Write loans partitioned by check-in year, open loans in their own
    ``open`` partition so the open set can be replaced on its own."""
    return _store(_with_partition(loans), root, "loans", [LOANS_PARTITION]).select(*loan_ops.LOAN_COLUMNS)


def ingest_loans(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Chain every loan segment (all yearly files and the open snapshot) into
    loans; write ``loans``, ``checkouts`` and the segments dropped for a
    null member or item (``dropped_segments``)."""
    root = _root(spark, target)
    segments = tables.loan_segments(spark, base)
    sinks.replace_table(loan_ops.null_key_segments(segments), root, "dropped_segments")
    loans = write_loans(loan_ops.consolidate_loans(segments), root)
    sinks.replace_table(loan_ops.build_checkouts(loans), root, "checkouts")
    return loans


def build_checkouts(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Group loans into checkouts and write the ``checkouts`` table."""
    return _store(loan_ops.build_checkouts(common.loans(spark, base)), _root(spark, target), "checkouts")


def ingest_ledger(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Parse the ledger and write it, with unparseable money quarantined in
    ``ledger_parse_errors``."""
    root = _root(spark, target)
    raw = tables.ledger(spark, base)
    sinks.replace_table(cleaning.ledger_parse_errors(raw), root, "ledger_parse_errors")
    return _store(cleaning.clean_ledger(raw), root, "ledger")


def build_warehouse(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Rebuild every typed table from a folder of landed exports in one run;
    one row per written table with its row count."""
    root = _root(spark, target)
    written = {
        "members": sinks.replace_table(common.members(spark, base), root, "members"),
        "admins": sinks.replace_table(common.admins(spark, base), root, "admins"),
        "inventory": sinks.replace_table(common.inventory(spark, base), root, "inventory"),
        "item_types": sinks.replace_table(common.item_types(spark, base), root, "item_types"),
    }
    ingest_loans(spark, base, root)
    ingest_ledger(spark, base, root)
    written |= {name: sinks.current_path(spark, root, name) for name in ("loans", "checkouts", "ledger", "ledger_parse_errors")}
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
              .select(F.lit(name).alias("table"), "rows")
              for name, p in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_inventory_csv(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the cleaned inventory as one headed CSV ordered by item id and
    return the file read back as text.

    Keywords are joined by ``,`` (an empty set is an empty field), booleans
    print as true/false, timestamps as ``yyyy-MM-dd HH:mm:ss`` and null as an
    empty field. Values are quoted where needed so commas, quotes and line
    breaks survive.
    """
    inv = common.inventory(spark, base)
    path = f"{_root(spark, target)}/exports/inventory-{_stamp()}"
    write_csv_report(inv, path, order_by=["item_id"])
    return read_csv_report(spark, path, inv.columns)


def write_csv_report(df: DataFrame, path: str, order_by: Iterable[str] = ()) -> None:
    """Write ``df`` as a single headed CSV file at ``path``.

    The sort is distributed; the sorted partitions are then concatenated in
    order by one writer task.
    """
    text = []
    for f in df.schema.fields:
        c = F.col(f.name)
        kind = f.dataType.typeName()
        if kind == "array":
            text.append(F.when(F.size(c) > 0, F.array_join(c, ",")).alias(f.name))
        elif kind in ("timestamp", "timestamp_ntz"):
            text.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            text.append(c.cast("string").alias(f.name))
    ordered = df.orderBy(*order_by) if order_by else df
    (ordered.select(*text).coalesce(1).write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_report(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV report back with every column as text; empty fields are null."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path))


def _update_members(updated: DataFrame, root: str) -> DataFrame:
    """Write ``updated`` as the new version of ``members``; return it with its ``changed`` marks."""
    sinks.replace_table(updated.drop("changed"), root, "members")
    return updated


def _members(spark: SparkSession, base: str, root: str, stored: bool) -> DataFrame:
    return sinks.read_current(spark, root, "members") if stored else common.members(spark, base)


def apply_member_patches(spark: SparkSession, base: str, target: str | None = None, stored: bool = False) -> DataFrame:
    """Merge requested member edits (latest request per member and field
    wins), write a new version of ``members`` and the ignored requests.

    Edits apply to the landed members, or with ``stored`` to the warehouse's
    current version, so that several updates add up."""
    root = _root(spark, target)
    merged, ignored = mem.apply_member_patches(_members(spark, base, root, stored),
                                               tables.read_table(spark, base, "member_patches"))
    sinks.replace_table(ignored, root, "ignored_member_patches")
    return _update_members(merged, root)


def reassign_overdue_members(spark: SparkSession, base: str, as_of: str = common.AS_OF,
                             target: str | None = None, stored: bool = False) -> DataFrame:
    """Move members holding a loan open for over 52 weeks to the
    ExtremelyOverdueItems type with no expiry; write a new version of
    ``members``. ``stored`` works as in ``apply_member_patches``."""
    root = _root(spark, target)
    loans = common.loans(spark, base)
    listed = (loans.filter(F.col("checked_in").isNull()
                           & (F.col("checked_out") < tf.ntz(as_of) - tf.weeks(52)))
              .select("member_id"))
    return _update_members(mem.reassign_members(_members(spark, base, root, stored), listed), root)


def _replace_files(batch: DataFrame, store: str, name: str, also: Iterable[str] = ()) -> None:
    """Write ``batch`` in one pass with a folder for each export file, then make
    all of them current together; files named in ``also`` without rows become empty."""
    path = sinks.new_version(store, name)
    # File names may hold characters that folders cannot, so folders are named by their hash.
    batch.withColumn("file_key", F.md5("source_file")).write.partitionBy("file_key").parquet(path)
    read = batch.sparkSession.read.schema(batch.schema)
    # All rows of a folder name the same export file, so one part of each folder is enough to read.
    parts = {part.rpartition("/")[0]: part for part in map(unquote, read.parquet(path).inputFiles())}
    # One name per export file: a handful per batch.
    written = read.parquet(*parts.values()).select("source_file").distinct().collect() if parts else []
    paths = {r["source_file"]: f"{path}/file_key={hashlib.md5(r['source_file'].encode()).hexdigest()}" for r in written}
    emptied = set(also) - set(paths)
    if emptied:
        batch.limit(0).write.parquet(f"{path}-empty")
        paths |= dict.fromkeys(emptied, f"{path}-empty")
    sinks.commit_all(batch.sparkSession, store, {f"{name}/{file}": p for file, p in paths.items()})


def refresh_store(spark: SparkSession, store: str, segments: DataFrame | None = None,
                  ledger: DataFrame | None = None, replace_files: Iterable[str] = ()) -> DataFrame:
    """Bring the stored exports up to date with newly landed files.

    The store keeps each export file (``source_file``) of loan segments and
    ledger lines as its own versioned table. Every file present in a batch
    gets a new version holding exactly the batch's rows of that file; other
    files keep theirs. ``replace_files`` names files that must be replaced
    even if the batch holds no rows for them (an emptied open-loan snapshot).
    Loans and checkouts are then brought up to date. The store remembers which
    file versions its loans were built from, so only members and items with a
    row that differs since then are chained again, over all files since chains
    cross years; all other loans are taken over. Monthly figures are counted
    again for the months of these loans only. A version becomes current only
    after it is fully written, so repeating a refresh, or resuming one after a
    stop, gives the same tables, and nothing already stored is deleted.
    """
    store = store.rstrip("/")
    if segments is not None:
        _replace_files(segments, store, "segments", replace_files)
    if ledger is not None:
        _replace_files(ledger, store, "ledger")
    return _refresh_loans(spark, store)


def _changed_pairs(spark: SparkSession, then: dict[str, str], now: dict[str, str]) -> DataFrame:
    """Members and items with a segment that only one of two sets of file versions holds."""
    changed = [file for file in then | now if then.get(file) != now.get(file)]
    sides = [spark.read.parquet(*paths).withColumn("_side", F.lit(side)) for files, side in ((then, -1), (now, 1))
             if (paths := [files[file] for file in changed if file in files])]
    if not sides:
        return spark.read.parquet(*now.values()).select(*loan_ops.PAIR).limit(0)
    rows = reduce(DataFrame.unionByName, sides)
    rows = rows.groupBy(*[c for c in rows.columns if c != "_side"]).agg(F.sum("_side").alias("_side"))
    return rows.filter("_side != 0").select(*loan_ops.PAIR).distinct()


def _refresh_loans(spark: SparkSession, store: str) -> DataFrame:
    """Write loans, checkouts and monthly figures that match the current segment files, together with the list of these files."""
    files = sinks.current_tables(spark, store, "segments/")
    sources = sinks.current_path(spark, store, SOURCES)
    built = {r["table"]: r["path"] for r in spark.read.parquet(sources).collect()} if sources else {}
    segments = spark.read.parquet(*files.values())
    before = built.pop("loans", None)
    if before and before == sinks.current_path(spark, store, "loans"):
        changed = spark.read.parquet(sinks.write_version(_changed_pairs(spark, built, files), store, "changed_pairs"))
        chained = loan_ops.consolidate_loans(segments.join(changed, loan_ops.PAIR, "left_semi"))
        come = spark.read.parquet(sinks.write_version(chained, store, "changed_loans"))
        stored = spark.read.parquet(before).select(*loan_ops.LOAN_COLUMNS).join(changed.withColumn("gone", F.lit(True)), loan_ops.PAIR, "left")
        both = stored.unionByName(come, allowMissingColumns=True).withColumn("gone", F.coalesce("gone", F.lit(False)))
        # One pass writes the new table and, in a folder beside it, the loans that are no longer in it.
        path = sinks.write_version(_with_partition(both), store, "loans", ["gone", LOANS_PARTITION])
        any_gone = any("/gone=true/" in file for file in spark.read.parquet(path).inputFiles())
        gone = spark.read.parquet(f"{path}/gone=true") if any_gone else come.limit(0)
        path = f"{path}/gone=false"
    else:
        # There are no loans yet, or another job has replaced them since.
        changed = None
        path = sinks.write_version(_with_partition(loan_ops.consolidate_loans(segments)), store, "loans", [LOANS_PARTITION])
    loans = spark.read.parquet(path).select(*loan_ops.LOAN_COLUMNS)
    figures = sinks.current_path(spark, store, FIGURES)
    if changed is None:
        grouped = loan_ops.build_checkouts(loans)
    else:
        # A checkout gains the loans that start it now and loses those that did before.
        fewer = loan_ops.build_checkouts(gone).withColumn("item_count", -F.col("item_count"))
        counts = sinks.read_current(spark, store, "checkouts").unionByName(loan_ops.build_checkouts(come)).unionByName(fewer)
        grouped = counts.groupBy("member_id", "checked_out").agg(F.sum("item_count").alias("item_count")).filter("item_count > 0")
    grouped = sinks.write_version(grouped, store, "checkouts")
    checkouts = spark.read.parquet(grouped)
    if changed is None or not figures:
        counted = loan_ops.monthly_figures(loans, checkouts)
    else:
        # Only months in which a changed member and item had a loan, or have one now, are counted again.
        starts = gone.select("checked_out").unionByName(come.select("checked_out")).dropna()
        # One value per calendar month.
        months = [r["month"] for r in starts.select(tf.month_start("checked_out").alias("month")).distinct().collect()]
        touched = [df.filter(tf.month_start("checked_out").isin(months)) for df in (loans, checkouts)]
        counted = spark.read.parquet(figures).filter(~F.col("month").isin(months)).unionByName(loan_ops.monthly_figures(*touched))
    made_from = spark.createDataFrame([("loans", path), *files.items()], "table string, path string")
    sinks.commit_all(spark, store, {"loans": path, "checkouts": grouped,
                                    FIGURES: sinks.write_version(counted.coalesce(1), store, FIGURES),
                                    SOURCES: sinks.write_version(made_from.coalesce(1), store, SOURCES)})
    return loans


def refresh_monthly_figures(spark: SparkSession, store: str, segments: DataFrame, replace_files: Iterable[str] = ()) -> DataFrame:
    """Refresh the store with newly landed segment files and show what that does to each month's figures.

    One row per month with a loan before or after: the new figures, those before
    (``old_...``), and whether any of them ``changed``. Figures become current
    together with the loans they count, so a refresh that stopped can be repeated."""
    names = ["loans", "checkouts", "returned"]
    path = sinks.current_path(spark, store, FIGURES)
    refresh_store(spark, store, segments=segments, replace_files=replace_files)
    now = sinks.read_current(spark, store, FIGURES)
    before = (spark.read.parquet(path) if path else now.limit(0)).select("month", *[F.col(n).alias(f"old_{n}") for n in names])
    both = [*names, *[f"old_{n}" for n in names]]
    rows = now.join(before, "month", "full_outer").select("month", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in both])
    return rows.withColumn("changed", reduce(lambda a, b: a | b, [F.col(n) != F.col(f"old_{n}") for n in names]))


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:6]


def segment_quality_report(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Count dirty loan export rows per check and write the report, so a bad
    export is caught before loans are built."""
    return _store(loan_ops.segment_quality(tables.loan_segments(spark, base)),
                  _root(spark, target), "segment_quality")


def ledger_parse_errors(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Quarantine ledger money values that do not parse, one row per bad value."""
    return _store(cleaning.ledger_parse_errors(tables.ledger(spark, base)),
                  _root(spark, target), "ledger_parse_errors")
