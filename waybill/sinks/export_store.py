"""A table that many exports feed, in any order and any number of times.

An export can arrive again, corrected, under a later ``version``; only its newest
version counts. Rows are only ever added, in a folder per due month and load. Once a
load's rows are written, its entries (export, version, month, rows) are added to the
record of loads, and readers take rows with a valid entry only. So a load that
failed halfway is never seen, a version that is loaded again is skipped, and rows
that a correction dropped disappear even from months that it no longer has, without
deleting a file. Storage rules may remove loads that no newest version refers to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.conform import MONTH_PARTITION
from waybill.operators.dims import checked_broadcast
from waybill.session import cut_lineage
from waybill.sinks.writers import read_back, read_if_present

_ENTRY = "source_file string, version long, due_month string, load string, rows long"
_SAME_UNIT = ["source_file", "version", MONTH_PARTITION]


def _matching(left: DataFrame, right: DataFrame, columns: list[str], how: str) -> DataFrame:
    """``left`` with or without a match in ``right``; null equals null."""
    renamed = right.select(*[F.col(c).alias(f"_{c}") for c in columns]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return left.join(checked_broadcast(renamed), same, how)


def distinct_by_month(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``due_date``) without exact copies, those of a month side by side.

    One shuffle does both: rows are dealt out by month and, within it, by a hash of all
    columns, so copies meet in one task and a large month is spread over many."""
    placed = rows.select("*", F.date_format("due_date", "yyyy-MM").alias("_month"),
                         F.xxhash64(*rows.columns).alias("_place"))
    return placed.repartitionByRange("_month", "_place").distinct().select(*rows.columns)


def loaded_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded version: an entry per export, version and due month, with its rows.
    A version without any row has an entry without month."""
    entries = spark.read.schema(_ENTRY).parquet(f"{root}/loads")
    return entries.groupBy(*_SAME_UNIT).agg(F.min(F.struct("load", "rows")).alias("first")).select(
        *_SAME_UNIT, "first.load", "first.rows")


def store_exports(rows: DataFrame, root: str, versions: DataFrame | None = None, by_month: bool = False) -> None:
    """Add ``rows`` (with ``source_file``, ``version`` and ``due_date``) to the table at ``root``.

    Months of a version that are stored already are skipped; other months of it are
    added. ``versions`` (``source_file``, ``version``) names what was loaded even where
    no row is left. Rows are gathered by month to be written in few files, unless they
    come so (``by_month``, see :func:`distinct_by_month`)."""
    spark, load = rows.sparkSession, f"load-{uuid.uuid4().hex[:12]}"
    rows = rows.withColumn(MONTH_PARTITION, F.date_format("due_date", "yyyy-MM"))
    if versions is not None:
        versions = versions.select("source_file", F.col("version").cast("long").alias("version")).distinct()
    if read_if_present(spark, f"{root}/loads") is not None:
        known = loaded_versions(spark, root)
        rows = _matching(rows, known, _SAME_UNIT, "left_anti")
        versions = versions and _matching(versions, known, ["source_file", "version"], "left_anti")
    new = rows.withColumn("load", F.lit(load))
    gathered = new if by_month else new.hint("rebalance", MONTH_PARTITION)
    (gathered.write.mode("append").partitionBy(MONTH_PARTITION, "load")
     .parquet(f"{root}/rows"))
    entries = read_back(new, f"{root}/rows").where(F.col("load") == load).groupBy(*_SAME_UNIT, "load").agg(
        F.count(F.lit(1)).alias("rows"))
    if versions is not None:
        entries = cut_lineage(entries)  # used twice; one row per export and month
        entries = entries.unionByName(_matching(versions, entries, ["source_file", "version"], "left_anti").selectExpr(
            "source_file", "version", "CAST(NULL AS string) AS due_month", f"'{load}' AS load", "0L AS rows"))
    entries.select("source_file", F.col("version").cast("long").alias("version"), MONTH_PARTITION, "load", "rows"
                   ).coalesce(1).write.mode("append").parquet(f"{root}/loads")


def stored_rows(written: DataFrame, root: str) -> DataFrame:
    """The rows of every export's newest version, with the columns of ``written`` (rows
    that were stored there) and ``due_month``."""
    spark = written.sparkSession
    entries = loaded_versions(spark, root)
    newest = entries.groupBy("source_file").agg(F.max("version").alias("version"))
    current = _matching(entries, newest, ["source_file", "version"], "left_semi")
    layout = written.withColumns({MONTH_PARTITION: F.lit(""), "load": F.lit("")})
    return _matching(read_back(layout, f"{root}/rows"), current, [*_SAME_UNIT, "load"], "left_semi").drop("load")


def version_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export: its ``versions``, and rows and due months of the first and of the newest."""
    totals = loaded_versions(spark, root).groupBy("source_file", "version").agg(
        F.sum("rows").alias("rows"), F.count(MONTH_PARTITION).alias("months"))
    first, newest = F.min(F.struct("version", "rows", "months")), F.max(F.struct("version", "rows", "months"))
    return totals.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("int").alias("versions"), first.alias("a"), newest.alias("b")).select(
        "source_file", "versions", F.col("a.rows").alias("rows_first"), F.col("b.rows").alias("rows"),
        F.col("a.months").alias("months_first"), F.col("b.months").alias("months"))
