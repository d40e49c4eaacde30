"""All branch libraries in one run: their raw exports become typed tables with
a ``branch`` column, from which the branches are compared year by year.

Member and item ids belong to a branch, so equal ids in two branches are
different members and items. Nothing loops over branches: each step handles
all of them at once and keeps them apart by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.operators import cleaning
from tooltally.operators import loans as loan_ops
from tooltally.session import warehouse_root
from tooltally.sources import records, sinks
from tooltally.sources.tables import read_table


def _landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed table with the folder of each row's file as ``branch``, and the file's name."""
    return (sinks.read_current(spark, root, f"exports/{table}")
            .withColumn("branch", F.regexp_extract("path", r"^(.*)/[^/]*$", 1))
            .withColumn("source_file", F.regexp_extract("path", r"([^/]*)$", 1))
            .withColumnRenamed("row_no", "line_no").drop("path"))


def branch_loans(segments: DataFrame) -> DataFrame:
    """Loans of all branches. A member is known by branch and id together."""
    known = segments.filter("member_id is not null and item_id is not null and checked_out is not null")
    loans = loan_ops.consolidate_loans(known.withColumn("member_id", F.struct("branch", "member_id")))
    return loans.select("member_id.*", *[c for c in loans.columns if c != "member_id"])


def store_branches(files: DataFrame, root: str) -> None:
    """Write members, inventory, item types, loans, checkouts and ledger of all branches under ``branches/``.

    Values that don't read as their type are reported in ``exports/value_errors``, and money text in ``branches/ledger_errors``.
    """
    spark = files.sparkSession
    records.land_files(files, root)

    def store(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(sinks.replace_table(df, root, f"branches/{name}"))

    store(cleaning.clean_members(_landed(spark, root, "members"), keep=["branch"]), "members")
    store(cleaning.clean_inventory(_landed(spark, root, "inventory").drop("source_file", "line_no")), "inventory")
    # A taxonomy's first record is its root.
    store(_landed(spark, root, "item_types").filter("line_no > 1").select("branch", "item_type", "parent_type"), "item_types")
    loans = store(branch_loans(_landed(spark, root, "loan_segments")), "loans")
    store(loans.groupBy("branch", "member_id", "checked_out").agg(F.count(F.lit(1)).alias("item_count")), "checkouts")
    ledger = _landed(spark, root, "ledger").filter("ts is not null")
    store(cleaning.clean_ledger(ledger, partition=["branch"]), "ledger")
    whole_path = F.concat_ws("/", "branch", "source_file")
    store(cleaning.ledger_parse_errors(ledger.withColumn("source_file", whole_path)), "ledger_errors")


def compare_branches(members: DataFrame, loans: DataFrame, checkouts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Loans, checkouts, borrowers, activations and payments per branch and year; what a year lacks is 0."""
    one = F.count(F.lit(1))
    parts = [
        (loans, "checked_out", [one.alias("loans"), F.countDistinct("member_id").alias("borrowers")]),
        (checkouts, "checked_out", [one.alias("checkouts")]),
        (members.filter("activated is not null"), "activated", [one.alias("activations")]),
        (ledger.filter("payment_method is not null"), "ts", [F.sum("payment_amount").alias("payments")]),
    ]
    counts = [df.groupBy("branch", F.year(at).alias("year")).agg(*sums) for df, at, sums in parts]
    merged = counts[0]
    for c in counts[1:]:
        merged = merged.unionByName(c, allowMissingColumns=True)
    names = ["loans", "checkouts", "borrowers", "activations", "payments"]
    sums = merged.groupBy("branch", "year").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    return sums.select("branch", "year", *names[:-1], F.col("payments").cast("decimal(18,2)").alias("payments"))


def branch_reports(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Store the exports of all branches as typed tables and compare the branches year by year."""
    root = target or warehouse_root(spark)
    store_branches(read_table(spark, base, "export_files"), root)
    return compare_branches(*[sinks.read_current(spark, root, f"branches/{t}") for t in ("members", "loans", "checkouts", "ledger")])
