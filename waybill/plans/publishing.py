"""Publishing and caching report tables, and landing the delivery exports.

* ``publish_report`` writes named report tables partitioned by run date.
  Re-publishing a run date replaces only that partition (dynamic partition
  overwrite). Runs older than the retention window are expired in the
  store's manifest and hidden from readers; the store never deletes folders
  itself (physical clean-up is left to the storage lifecycle policy).
* ``cached_month_sla`` stores a closed month's per-base SLA once and reuses
  it while the cache entry is complete and the files that hold the month's
  rows are unchanged; ``force`` builds a new entry.
* ``ingest_deliveries`` lands the exports as one typed table with keys and
  flags, quarantines rejected rows with a reason and drops exact copies.
  Later loads add to the table; an export landed again replaces itself.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.flags import excluded_shift, on_time
from waybill.functions.keys import base_key, driver_key, is_child_parcel
from waybill.plans import sqlparts as q
from waybill.operators.conform import in_range, month_bounds, prune_months
from waybill.plans.sla import month_base_sla, monthly_sla_report, sla_summary
from waybill.session import cut_lineage
from waybill.sinks.export_store import distinct_by_month, loaded_versions, store_exports, stored_rows
from waybill.sinks.writers import read_back, read_if_present, write_table
from waybill.sources.tables import read_table


# ---------------------------------------------------------------- versioned publish

def publish_report(tables: dict[str, DataFrame], store: str, run_date: str,
                   keep_days: int = 7) -> DataFrame:
    """Publish ``tables`` under ``run_date`` and return the live manifest
    (table_name, run_date, rows) of runs inside the retention window."""
    r = F.lit(run_date).cast("date")
    published = {}
    for name, df in tables.items():
        dated = df.withColumn("run_date", r)
        write_table(dated, f"{store}/{name}", partition_by=["run_date"])
        published[name] = read_back(dated, f"{store}/{name}")
    oldest = (dt.date.fromisoformat(run_date) - dt.timedelta(days=keep_days)).isoformat()
    counts = []
    for name in tables:
        counts.append(published[name].where(F.col("run_date") >= F.lit(oldest).cast("date"))
                      .groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "run_date", "rows"))
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    manifest = manifest.coalesce(1).withColumn("published_for", r)
    write_table(manifest, f"{store}/_manifest", partition_by=["published_for"])
    return (read_back(manifest, f"{store}/_manifest")
            .where(F.col("published_for") == r).select("table_name", "run_date", "rows"))


def read_published(spark: SparkSession, store: str, table: str, as_of: str,
                   keep_days: int = 7) -> DataFrame:
    """The live runs of a published table (runs past retention are hidden)."""
    oldest = (dt.date.fromisoformat(as_of) - dt.timedelta(days=keep_days)).isoformat()
    return spark.read.parquet(f"{store}/{table}").where(
        F.col("run_date") >= F.lit(oldest).cast("date"))


def run_versioned_report_publish(spark: SparkSession, data_dir: str,
                                 run_date: str = "2024-07-01", keep_days: int = 7,
                                 store: str | None = None) -> DataFrame:
    """Publish the monthly SLA report (``sla_month``) and the all-time SLA
    summary (``sla_all``) for a run date into a report store."""
    from waybill.session import run_dir
    store = store or run_dir(spark, "report_store")
    deliveries = read_table(spark, data_dir, "deliveries")
    tables = {"sla_month": monthly_sla_report(deliveries,
                                              read_table(spark, data_dir, "base_registry")),
              "sla_all": sla_summary(deliveries)}
    return publish_report(tables, store, run_date, keep_days)


VERSIONED_REPORT_PUBLISH_SQL = f"""
SELECT 'sla_month' AS table_name, DATE '2024-07-01' AS run_date, count(*) AS rows FROM (
  SELECT DISTINCT {q.bk('base')} FROM deliveries
  WHERE due_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31' AND {q.kept_shift()})
UNION ALL
SELECT 'sla_all', DATE '2024-07-01', count(*) FROM (SELECT DISTINCT {q.bk('base')} FROM deliveries)
"""


# ---------------------------------------------------------------- month cache

def input_fingerprint(rows: DataFrame) -> str:
    """One hash over the files that hold ``rows``: path, size and change time
    of each. ``rows`` is a table read from files, filtered or not.

    Only the columns of its filter are read. Each file's descriptor is hashed
    twice (two seeds) and the hashes are combined by XOR with the file count,
    an order-free aggregate, so neither a task nor the driver holds the list
    of files."""
    parts = [f"_metadata.file_{part}" for part in ("path", "size", "modification_time")]
    files = rows.select(F.concat_ws("|", *parts).alias("f")).distinct()
    combined = files.agg(F.count(F.lit(1)).alias("n"),
                         F.bit_xor(F.xxhash64(F.lit(1), "f")).alias("a"),
                         F.bit_xor(F.xxhash64(F.lit(2), "f")).alias("b"))
    return combined.select(F.concat_ws("-", F.col("n").cast("string"), F.hex("a"), F.hex("b"))
                           .alias("h")).first()["h"]


def cached_month_sla(deliveries: DataFrame, month: str, cache_root: str,
                     force: bool = False) -> tuple[DataFrame, bool]:
    """Per-base SLA of a closed month, read from the cache when a complete
    entry exists and the files with rows of the month are as they were then
    (files of other months may come and go); else computed, stored as a
    new entry and read back. Returns (result, reused).

    Each build writes its result to a new version folder, then appends one
    row (month, version, input fingerprint) to the cache's entry table; an
    entry is appended only after its data is written, so every entry points
    at complete data. An entry whose data cannot be read counts as missing.
    """
    spark = deliveries.sparkSession
    first, last = month_bounds(month)
    fingerprint = input_fingerprint(
        prune_months(deliveries, first, last).where(in_range("due_date", first, last)))
    entries_path = f"{cache_root}/entries"
    if not force:
        entries = read_if_present(spark, entries_path)
        if entries is not None:
            hits = (entries.where((F.col("month") == month)
                                  & (F.col("fingerprint") == fingerprint))
                    .orderBy(F.col("version").desc()).limit(1).collect())
            for hit in hits:
                cached = read_if_present(spark, hit["path"])
                if cached is not None:
                    return cached, True
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    target = f"{cache_root}/data/month={month}/{version}"
    result = month_base_sla(deliveries, month).coalesce(1)
    write_table(result, target)
    entry = spark.createDataFrame([(month, version, fingerprint, target)],
                                  "month string, version string, fingerprint string, path string")
    entry.write.mode("append").parquet(entries_path)
    return read_back(result, target), False


def run_closed_month_sla_cache(spark: SparkSession, data_dir: str, month: str = "2024-05",
                               cache_root: str | None = None) -> DataFrame:
    """Compute and store the month once, then serve it from the cache."""
    from waybill.session import run_dir
    root = cache_root or run_dir(spark, "month_cache")
    deliveries = read_table(spark, data_dir, "deliveries")
    cached_month_sla(deliveries, month, root)
    result, _ = cached_month_sla(deliveries, month, root)
    return result.select("base_key", "total", "on_time", "sla")


CLOSED_MONTH_SLA_CACHE_SQL = f"""
SELECT base_key, total, on_time, on_time / total AS sla FROM (
  SELECT {q.bk('base')} AS base_key, count(*) AS total, count(*) FILTER (WHERE {q.on_time()}) AS on_time
  FROM deliveries WHERE {q.kept_shift()} AND due_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
  GROUP BY 1)
"""


# ---------------------------------------------------------------- ingest

INGEST_COLUMNS = ["shipment_id", "base", "base_key", "driver_key", "city", "due_date",
                  "delivered_at", "on_time", "delivered", "excluded_shift", "is_child",
                  "source_file", "file_row"]
REQUIRED = ["shipment_id", "due_date"]


def conform_deliveries(raw: DataFrame) -> DataFrame:
    """Typed delivery rows with keys and flags (contract columns)."""
    return raw.select(
        F.trim("shipment_id").alias("shipment_id"), "base", base_key("base").alias("base_key"),
        driver_key("driver").alias("driver_key"), "city", "due_date", "delivered_at",
        on_time("on_time_flag").alias("on_time"),
        F.col("delivered_at").isNotNull().alias("delivered"),
        excluded_shift("shift").alias("excluded_shift"),
        is_child_parcel("shipment_id").alias("is_child"), "source_file", "file_row")


def ingest_deliveries(raw: DataFrame, out_dir: str, version: int | None = None) -> DataFrame:
    """Land raw delivery rows (with ``source_file``) in a typed table and
    return the table, earlier loads included.

    * Rows without a required value go to ``rejects``, with the reason
      ``missing_<name>``, or ``missing_column:<name>`` where the whole file
      lacks it.
    * Exact copies collapse to one row. ``ledger`` counts per file the rows
      read, copies dropped, rows rejected and rows loaded.
    * A later load adds its files. A file that arrives again replaces its earlier
      rows in every month, and its rejects, if its ``version`` is higher; by default
      that is the time of the load. Rejects stay on record under their version;
      the ledger has each file's last load.

    The accepted rows are shuffled once, to drop copies and to gather each month, and
    written once. Of what is stored, only this load's own rows are read again.
    """
    spark = raw.sparkSession
    number = F.lit(int(time.time() * 1000) if version is None else version).cast("long").alias("version")
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in REQUIRED]
    raw_reason = F.concat_ws(",", *missing)
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"), *[F.count(c).alias(f"_n_{c}") for c in REQUIRED]).select("*", number)
    per_file = cut_lineage(per_file)  # one row per export

    typed = conform_deliveries(distinct_by_month(raw.where(raw_reason == ""))).select("*", number)
    store_exports(typed, f"{out_dir}/deliveries", versions=per_file, by_month=True)

    lacking = per_file.select(F.col("source_file").alias("_file"), F.concat_ws(
        ",", *[F.when(F.col(f"_n_{c}") == 0, F.lit(c)) for c in REQUIRED]).alias("_lacks"))
    # Plain null tests reach the files, whose statistics rule out blocks without nulls.
    refused = (raw.where(" OR ".join(f"{c} IS NULL" for c in REQUIRED)).groupBy(*raw.columns)
               .agg(F.count(F.lit(1)).alias("copies")))
    reason = F.when(F.col("_lacks") != "", F.concat(F.lit("missing_column:"), "_lacks"))
    rejects = refused.join(lacking, F.col("source_file").eqNullSafe(F.col("_file")), "left").select(
        *raw.columns, F.coalesce(reason, raw_reason).alias("reason"), "copies", number)
    write_table(rejects, f"{out_dir}/rejects", partition_by=["version"])

    loaded = loaded_versions(spark, f"{out_dir}/deliveries").groupBy("source_file", "version").agg(
        F.sum("rows").alias("_n"))
    refusals = read_back(rejects, f"{out_dir}/rejects").groupBy("source_file", "version").agg(
        F.count(F.lit(1)).alias("_n"))

    def rows_of(counts: DataFrame, name: str) -> DataFrame:
        return counts.select(F.col("source_file").alias(f"_{name}_file"), F.col("version").alias(f"_{name}_version"),
                             F.col("_n").alias(name))

    def same(name: str) -> F.Column:
        return (F.col("source_file").eqNullSafe(F.col(f"_{name}_file"))
                & (F.col("version") == F.col(f"_{name}_version")))

    ledger = (per_file.join(rows_of(loaded, "loaded"), same("loaded"), "left")
              .join(rows_of(refusals, "refused"), same("refused"), "left")
              .withColumn("rows_rejected", F.coalesce("refused", F.lit(0)))
              .withColumn("rows_loaded", F.coalesce("loaded", F.lit(0)))
              .select("source_file", "version", "rows_read",
                      (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_loaded"))
                      .alias("copies_dropped"), "rows_rejected", "rows_loaded",
                      F.coalesce(F.nullif("source_file", F.lit("")), F.lit("unnamed")).alias("export")))
    write_table(ledger.coalesce(1), f"{out_dir}/ledger", partition_by=["export"])
    return stored_rows(typed, f"{out_dir}/deliveries").select(*INGEST_COLUMNS)


def run_delivery_export_ingest(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Land all delivery exports as one typed, conformed table with derived
    keys and flags, exact copies dropped and rejects kept aside (see
    ``ingest_deliveries``); return the typed rows."""
    from waybill.session import run_dir
    out = out_dir or run_dir(spark, "delivery_export_ingest")
    return ingest_deliveries(read_table(spark, data_dir, "deliveries"), out)


DELIVERY_EXPORT_INGEST_SQL = f"""
SELECT trim(shipment_id) AS shipment_id, base, {q.bk('base')} AS base_key, {q.dk('driver')} AS driver_key,
       city, due_date, delivered_at, {q.on_time()} AS on_time, delivered_at IS NOT NULL AS delivered,
       NOT {q.kept_shift()} AS excluded_shift, {q.is_child()} AS is_child, source_file, file_row
FROM (SELECT DISTINCT * FROM deliveries) WHERE shipment_id IS NOT NULL AND due_date IS NOT NULL
"""
