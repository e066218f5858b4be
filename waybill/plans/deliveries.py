"""Jobs over the delivery exports: slices, splits, deduplication, keys,
enrichment, export files and reporting periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import file_name_date
from waybill.functions.keys import base_key, is_child_parcel, safe_name, swap_style_name
from waybill.operators.conform import DELIVERY_COLUMNS, delivery_facts, month_bounds, prune_months
from waybill.operators.dims import checked_broadcast, registry_by_key
from waybill.plans import sqlparts as q
from waybill.plans.calendar import report_day_candidates
from waybill.session import cut_lineage
from waybill.sinks.writers import write_split
from waybill.sources.tables import read_table

COLS = ", ".join(DELIVERY_COLUMNS)


def _out(spark, job, out_dir):
    from waybill.session import run_dir
    return out_dir or run_dir(spark, job)


# ---------------------------------------------------------------- slices and splits

def slice_filter(d: DataFrame, bases=None, cities=None, products=None) -> DataFrame:
    """Multi-select filters on a conformed delivery frame; an empty or missing
    selection means all. Rows with null in a restricted column are dropped."""
    if bases:
        d = d.where(F.col("base_key").isin(list(bases)))
    if cities:
        d = d.where(F.lower(F.trim("city")).isin([c.strip().lower() for c in cities]))
    if products:
        d = d.where(F.col("product").isin(list(products)))
    return d


def delivery_slice(deliveries: DataFrame, start: str = "2024-03-01", end: str = "2024-04-01",
                   bases=None, cities=None, products=None) -> DataFrame:
    """Deliveries with due_date in [start, end) and optional selections."""
    last = (dt.date.fromisoformat(end[:10]) - dt.timedelta(days=1)).isoformat()
    d = delivery_facts(prune_months(deliveries, start, last)).where(
        (F.col("due_date") >= F.lit(start).cast("date")) & (F.col("due_date") < F.lit(end).cast("date")))
    return slice_filter(d, bases, cities, products).select(*deliveries.columns)


def run_delivery_slice(spark: SparkSession, data_dir: str, start: str = "2024-03-01",
                       end: str = "2024-04-01", bases=None, cities=None, products=None) -> DataFrame:
    return delivery_slice(read_table(spark, data_dir, "deliveries"), start, end, bases, cities,
                          products)


DELIVERY_SLICE_SQL = f"""
SELECT {COLS} FROM deliveries WHERE due_date >= DATE '2024-03-01' AND due_date < DATE '2024-04-01'
"""


def franchise_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries of franchised bases: base key starting with ``F `` ."""
    return deliveries.where(base_key("base").startswith("F "))


def run_franchise_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return franchise_deliveries(read_table(spark, data_dir, "deliveries"))


FRANCHISE_DELIVERIES_SQL = f"SELECT {COLS} FROM deliveries WHERE starts_with({q.bk('base')}, 'F ')"


def child_parcel_split(deliveries: DataFrame) -> DataFrame:
    """Every delivery row plus ``is_child`` (waybill ``NNNNNN-NNN``)."""
    return deliveries.withColumn("is_child", is_child_parcel("shipment_id"))


def run_child_parcel_split(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write parent parcels (``is_child=false``) and child sub-parcels
    (``is_child=true``) as separate outputs; return all rows flagged."""
    out = _out(spark, "child_parcel_split", out_dir)
    flagged = child_parcel_split(read_table(spark, data_dir, "deliveries"))
    return write_split(flagged, "is_child", f"{out}/split")


CHILD_PARCEL_SPLIT_SQL = f"SELECT {COLS}, {q.is_child()} AS is_child FROM deliveries"


def shift_exclusion_split(deliveries: DataFrame) -> DataFrame:
    """Every row plus ``removed`` (the excluded shift); null shifts are kept."""
    from waybill.functions.flags import excluded_shift
    return deliveries.withColumn("removed", excluded_shift("shift"))


def run_shift_exclusion_split(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write kept rows (``removed=false``) and removed rows (``removed=true``)."""
    out = _out(spark, "shift_exclusion_split", out_dir)
    flagged = shift_exclusion_split(read_table(spark, data_dir, "deliveries"))
    return write_split(flagged, "removed", f"{out}/split")


SHIFT_EXCLUSION_SPLIT_SQL = f"SELECT {COLS}, NOT {q.kept_shift()} AS removed FROM deliveries"


# ---------------------------------------------------------------- deduplication

def exact_duplicate_removal(deliveries: DataFrame) -> DataFrame:
    """One row per distinct row (nulls equal), with how many times it occurred.

    Rows are dealt out by all their columns before they are counted. Counting
    in the reading tasks first would keep each one's whole input split in memory
    and save next to nothing: a row names its file and line, so it only repeats
    when a file was loaded again."""
    cols = deliveries.columns
    return deliveries.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def run_exact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_duplicate_removal(read_table(spark, data_dir, "deliveries"))


EXACT_DUPLICATE_REMOVAL_SQL = f"SELECT {COLS}, count(*) AS copies FROM deliveries GROUP BY ALL"


def earliest_delivery_per_shipment(deliveries: DataFrame) -> DataFrame:
    """One row per (trimmed shipment, due date): the earliest delivery, any
    delivered row beating undelivered ones; ties by source file, file row.
    An aggregate of an ordered struct. Rows are dealt out by shipment and day
    first: few share both, and reducing them in the reading tasks would sort each
    one's whole input split in memory."""
    keys, leading = ["shipment_id", "due_date"], ["delivered_at", "source_file", "file_row"]
    # Remaining ties: a fixed order of the other columns, nulls last. Each column is carried once.
    rest = [x for c in deliveries.columns if c not in (*keys, *leading) for x in (F.col(c).isNull().alias("n_" + c), c)]
    order = F.struct(F.col("delivered_at").isNull().alias("undelivered"), *leading, *rest)
    best = (deliveries.select(F.trim("shipment_id").alias("shipment_id"), "due_date", order.alias("o"))
            .repartition(*keys).groupBy(*keys).agg(F.min("o").alias("o")))
    return best.select(*[c if c in keys else f"o.{c}" for c in deliveries.columns])


def run_earliest_delivery_per_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return earliest_delivery_per_shipment(read_table(spark, data_dir, "deliveries"))


EARLIEST_DELIVERY_PER_SHIPMENT_SQL = f"""
SELECT trim(shipment_id) AS shipment_id, base, regional, driver, city, due_date, delivered_at,
       on_time_flag, shift, product, source_file, file_row FROM (
  SELECT *, row_number() OVER (PARTITION BY trim(shipment_id), due_date
      ORDER BY delivered_at IS NULL, delivered_at, source_file, file_row, base, regional, driver,
               city, delivered_at, on_time_flag, shift, product, source_file, file_row) AS r
  FROM deliveries) WHERE r = 1
"""


# ---------------------------------------------------------------- registry

def base_enrichment(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Every delivery with coordinator, state, branch and franchise flag of its
    base key; the registry is reduced to one row per key first, then
    broadcast (its size is checked), so the row count never changes."""
    dim = registry_by_key(registry).select("base_key", "coordinator", "state", "branch",
                                           "is_franchise")
    facts = deliveries.withColumn("base_key", base_key("base"))
    return facts.join(checked_broadcast(dim), "base_key", "left").select(
        *deliveries.columns, "base_key", "coordinator", "state", "branch", "is_franchise")


def run_base_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_enrichment(read_table(spark, data_dir, "deliveries"),
                           read_table(spark, data_dir, "base_registry"))


BASE_ENRICHMENT_SQL = f"""
WITH r AS (SELECT * FROM (
  SELECT {q.bk('base_name')} AS base_key, coordinator, state, branch, is_franchise,
         row_number() OVER (PARTITION BY {q.bk('base_name')}
             ORDER BY base_code, coordinator NULLS LAST, state, base_name) AS rn
  FROM base_registry) WHERE rn = 1)
SELECT d.shipment_id, d.base, d.regional, d.driver, d.city, d.due_date, d.delivered_at,
       d.on_time_flag, d.shift, d.product, d.source_file, d.file_row, d.base_key,
       r.coordinator, r.state, r.branch, r.is_franchise
FROM (SELECT *, {q.bk('base')} AS base_key FROM deliveries) d LEFT JOIN r ON d.base_key = r.base_key
"""


def unmapped_bases(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Base keys of deliveries with no registry entry (null key as one row),
    with row counts and their raw spellings."""
    spellings = (deliveries.groupBy(base_key("base").alias("base_key"), "base")
                 .agg(F.count(F.lit(1)).alias("n")))
    known = registry.select(base_key("base_name").alias("base_key")).distinct()
    missing = spellings.join(checked_broadcast(known), "base_key", "left_anti")
    return missing.groupBy("base_key").agg(
        F.sum("n").alias("rows"), F.sort_array(F.collect_list("base")).alias("raw_spellings"))


def run_unmapped_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmapped_bases(read_table(spark, data_dir, "deliveries"),
                          read_table(spark, data_dir, "base_registry"))


UNMAPPED_BASES_SQL = f"""
SELECT base_key, count(*) AS rows, coalesce(list_sort(list_distinct(list(base))), []) AS raw_spellings
FROM (SELECT {q.bk('base')} AS base_key, base FROM deliveries)
WHERE base_key IS NULL OR base_key NOT IN (SELECT {q.bk('base_name')} FROM base_registry)
GROUP BY 1
"""


def driver_watchlist_matches(deliveries: DataFrame, watchlist=("ENT000001", "ENT001", "ent0050"),
                             mode: str = "contains") -> DataFrame:
    """Deliveries whose driver key equals or contains a watched name (case
    ignored), one row per (row, entry). The watchlist is a parameter list: each
    row tests its key against the literals and unfolds the entries that match,
    so nothing is joined or shuffled."""
    from waybill.functions.keys import driver_key
    key = F.col("_driver_key")

    def matched(entry: str) -> F.Column:
        name = F.upper(F.trim(F.lit(entry)))
        return F.when(key == name if mode == "equals" else key.contains(name), F.lit(entry))

    found = F.array_compact(F.array(*map(matched, watchlist)).cast("array<string>"))
    return (deliveries.withColumn("_driver_key", driver_key("driver"))
            .select(*deliveries.columns, F.explode(found).alias("entry")))


def run_driver_watchlist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_watchlist_matches(read_table(spark, data_dir, "deliveries"))


DRIVER_WATCHLIST_MATCHES_SQL = f"""
WITH w AS (SELECT * FROM (VALUES ('ENT000001'), ('ENT001'), ('ent0050')) t(entry))
SELECT {COLS}, w.entry FROM deliveries d JOIN w
  ON contains({q.dk('d.driver')}, upper(trim(w.entry)))
"""


# ---------------------------------------------------------------- keys and spellings

def normalized_base_names(deliveries: DataFrame) -> DataFrame:
    """Every raw base spelling (null included) with its base key and rows."""
    return (deliveries.groupBy("base").agg(F.count(F.lit(1)).alias("rows"))
            .select("base", base_key("base").alias("base_key"), "rows"))


def run_normalized_base_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_base_names(read_table(spark, data_dir, "deliveries"))


NORMALIZED_BASE_NAMES_SQL = f"SELECT base, {q.bk('base')} AS base_key, count(*) AS rows FROM deliveries GROUP BY base"


def swap_style_base_names(deliveries: DataFrame) -> DataFrame:
    """Every raw base spelling in the older style: ASCII, spaces, state first."""
    return (deliveries.groupBy("base").agg(F.count(F.lit(1)).alias("rows"))
            .select("base", swap_style_name("base").alias("swapped"), "rows"))


def run_swap_style_base_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return swap_style_base_names(read_table(spark, data_dir, "deliveries"))


SWAP_STYLE_BASE_NAMES_SQL = """
WITH s AS (SELECT base, upper(trim(regexp_replace(translate(regexp_replace(base, '[^\\x00-\\x7F]', '', 'g'), '-_', '  '), ' {2,}', ' ', 'g'))) AS x,
                  count(*) AS rows FROM deliveries GROUP BY base)
SELECT base, CASE WHEN regexp_matches(x, '^.* [A-Z]{2}$') THEN regexp_replace(x, '^(.*) ([A-Z]{2})$', '\\2 \\1') ELSE x END AS swapped, rows FROM s
"""


def driver_key_map(deliveries: DataFrame) -> DataFrame:
    """Per driver key (null included): raw spellings, rows and bases served.
    Reduced per (key, spelling, base) first, then counted."""
    d = delivery_facts(deliveries)
    triples = d.groupBy("driver_key", "driver", "base_key").agg(F.count(F.lit(1)).alias("n"))
    return triples.groupBy("driver_key").agg(
        F.count_distinct("driver").alias("spellings"), F.sum("n").alias("rows"),
        F.count_distinct("base_key").alias("bases"))


def run_driver_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_key_map(read_table(spark, data_dir, "deliveries"))


DRIVER_KEY_MAP_SQL = f"""
SELECT {q.dk('driver')} AS driver_key, count(DISTINCT driver) AS spellings, count(*) AS rows,
       count(DISTINCT {q.bk('base')}) AS bases FROM deliveries GROUP BY 1
"""


# ---------------------------------------------------------------- export files

def export_file_dates(deliveries: DataFrame) -> DataFrame:
    """Per export file: the date in its name, rows, due-date range, and rows
    due before the file date."""
    # Counted by file and due date first, so names are parsed for the few
    # groups and not for every row.
    by_day = (deliveries.groupBy("source_file", "due_date").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("file_date", file_name_date("source_file")))
    late = F.when(F.col("due_date") < F.col("file_date"), F.col("n")).otherwise(0)
    return by_day.groupBy("source_file").agg(
        F.first("file_date").alias("file_date"), F.sum("n").alias("rows"),
        F.min("due_date").alias("min_due"), F.max("due_date").alias("max_due"),
        F.sum(late).alias("late_rows"))


def run_export_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_file_dates(read_table(spark, data_dir, "deliveries"))


_FILE_DATE_SQL = ("coalesce(try_strptime(nullif(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d'), "
                  "try_strptime(nullif(regexp_extract(source_file, '([0-9]{8})', 1), ''), '%d%m%Y'))::DATE")

EXPORT_FILE_DATES_SQL = f"""
SELECT source_file, any_value({_FILE_DATE_SQL}) AS file_date, count(*) AS rows,
       min(due_date) AS min_due, max(due_date) AS max_due,
       count(*) FILTER (WHERE due_date < {_FILE_DATE_SQL}) AS late_rows
FROM deliveries GROUP BY source_file
"""


def export_load_ledger(deliveries: DataFrame, month: str = "2024-05") -> DataFrame:
    """Load status per export for a month: ``loaded`` when it has rows due in
    the month, else ``no_matching_rows``."""
    first, last = month_bounds(month)
    in_month = F.col("due_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    agg = deliveries.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(in_month).alias("month_rows"))
    status = F.when(F.col("month_rows") > 0, "loaded").otherwise("no_matching_rows")
    return agg.select("source_file", "rows", "month_rows", status.alias("status"))


def run_export_load_ledger(spark: SparkSession, data_dir: str, month: str = "2024-05") -> DataFrame:
    return export_load_ledger(read_table(spark, data_dir, "deliveries"), month)


EXPORT_LOAD_LEDGER_SQL = """
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE due_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31') AS month_rows,
       CASE WHEN count(*) FILTER (WHERE due_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31') > 0
            THEN 'loaded' ELSE 'no_matching_rows' END AS status
FROM deliveries GROUP BY source_file
"""


def latest_export_rows(deliveries: DataFrame) -> DataFrame:
    """All rows of the newest export, chosen by the date in its file name
    (ties: greatest file name). Files are reduced to one row each and the
    newest name is read back as a literal: the row filter then reaches the
    Parquet scan, whose row-group statistics skip the other exports, where a
    join back would read every row again."""
    files = deliveries.select("source_file").distinct().withColumn(
        "file_date", file_name_date("source_file"))
    newest = (files.orderBy(F.col("file_date").desc_nulls_last(), F.col("source_file").desc())
              .select("source_file").limit(1).collect())
    if not newest:  # no export at all: nothing is newest
        return deliveries.where(F.lit(False))
    return deliveries.where(F.col("source_file") == F.lit(newest[0]["source_file"]))


def run_latest_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_export_rows(read_table(spark, data_dir, "deliveries"))


LATEST_EXPORT_ROWS_SQL = f"""
SELECT {COLS} FROM deliveries WHERE source_file = (
  SELECT source_file FROM (SELECT DISTINCT source_file FROM deliveries)
  ORDER BY {_FILE_DATE_SQL} DESC NULLS LAST, source_file DESC LIMIT 1)
"""


# ---------------------------------------------------------------- periods

def daily_counts(deliveries: DataFrame) -> DataFrame:
    """Rows per due date: the small table period choices are made from."""
    return deliveries.groupBy("due_date").agg(F.count(F.lit(1)).alias("rows"))


def fallback_period(deliveries: DataFrame, start: str = "2024-07-01",
                    end: str = "2024-07-07") -> DataFrame:
    """Keep [start, end] when it has rows; else slide it to end at the latest
    due date not after ``end`` (or the overall latest), same length."""
    span = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    # Rows per day (one row per day) are used twice; checkpointed so the
    # facts are scanned once.
    days = cut_lineage(daily_counts(deliveries))
    pick = days.agg(
        F.sum(F.when(F.col("due_date").between(s, e), F.col("rows"))).alias("in_window"),
        F.max(F.when(F.col("due_date") <= e, F.col("due_date"))).alias("last_le"),
        F.max("due_date").alias("last_any"))
    new_end = F.when(F.col("in_window") > 0, e).otherwise(F.coalesce("last_le", "last_any"))
    window = pick.select(F.date_sub(new_end, span).alias("start_day"), new_end.alias("end_day"),
                         F.coalesce(F.col("in_window") > 0, F.lit(False)).alias("kept"))
    counted = window.join(days, days["due_date"].between(window["start_day"], window["end_day"]),
                          "left")
    return counted.groupBy("start_day", "end_day", "kept").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows")).select(
        "start_day", "end_day", "rows", (~F.col("kept")).alias("shifted"))


def run_fallback_period(spark: SparkSession, data_dir: str, start: str = "2024-07-01",
                        end: str = "2024-07-07") -> DataFrame:
    return fallback_period(read_table(spark, data_dir, "deliveries"), start, end)


FALLBACK_PERIOD_SQL = """
WITH p AS (SELECT count(*) FILTER (WHERE due_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-07') AS n,
                  max(due_date) FILTER (WHERE due_date <= DATE '2024-07-07') AS le, max(due_date) AS mx
           FROM deliveries),
w AS (SELECT CASE WHEN n > 0 THEN DATE '2024-07-07' ELSE coalesce(le, mx) END AS end_day, n > 0 AS kept FROM p)
SELECT CAST(end_day - INTERVAL 6 DAY AS DATE) AS start_day, end_day,
       (SELECT count(*) FROM deliveries WHERE due_date BETWEEN w.end_day - INTERVAL 6 DAY AND w.end_day) AS rows,
       NOT kept AS shifted FROM w
"""


def report_month(deliveries: DataFrame, mode: str = "previous", as_of: str = "2024-07-01",
                 month: str | None = None) -> DataFrame:
    """Choose the reporting month ('manual', 'current', 'previous' or
    'latest'); an empty month falls back to the latest month with data.
    Decided on the per-month counts (one row per month)."""
    a = dt.date.fromisoformat(as_of)
    requested = {
        "manual": f"{month}-01" if month else None,
        "current": a.replace(day=1).isoformat(),
        "previous": (a.replace(day=1) - dt.timedelta(days=1)).replace(day=1).isoformat(),
        "latest": None,
    }
    if mode not in requested:
        raise ValueError(f"unknown mode {mode!r}")
    # Rows per month (one row per month) are used twice; checkpointed so the
    # facts are scanned once.
    months = cut_lineage(deliveries.groupBy(F.trunc("due_date", "month").alias("m"))
                         .agg(F.count(F.lit(1)).alias("rows")))
    if requested[mode] is None:
        chosen = F.max("m")
    else:
        want = F.lit(requested[mode]).cast("date")
        chosen = F.when(F.max(F.when(F.col("m") == want, F.col("rows"))) > 0, want).otherwise(
            F.max("m"))
    pick = months.agg(chosen.alias("month_start"))
    out = pick.join(months, months["m"] == pick["month_start"], "left")
    return out.select(
        "month_start", F.last_day("month_start").alias("month_end"),
        F.add_months("month_start", -1).alias("prior_start"),
        F.date_sub("month_start", 1).alias("prior_end"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def run_report_month(spark: SparkSession, data_dir: str, mode: str = "previous",
                     as_of: str = "2024-07-01", month: str | None = None) -> DataFrame:
    return report_month(read_table(spark, data_dir, "deliveries"), mode, as_of, month)


REPORT_MONTH_SQL = """
WITH m AS (SELECT date_trunc('month', due_date)::DATE AS m, count(*) AS rows FROM deliveries GROUP BY 1),
c AS (SELECT CASE WHEN (SELECT count(*) FROM m WHERE m = DATE '2024-06-01') > 0 THEN DATE '2024-06-01'
                  ELSE (SELECT max(m) FROM m) END AS s)
SELECT s AS month_start, last_day(s) AS month_end, (s - INTERVAL 1 MONTH)::DATE AS prior_start,
       (s - INTERVAL 1 DAY)::DATE AS prior_end, coalesce((SELECT rows FROM m WHERE m = s), 0) AS rows FROM c
"""


def report_days(deliveries: DataFrame, as_of: str = "2024-05-02",
                profile: str = "full") -> DataFrame:
    """Days a daily report covers (see ``report_day_candidates``) with rows
    due on each; no rows on weekend runs."""
    spark = deliveries.sparkSession
    days = report_day_candidates(as_of, profile)
    chosen = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "day date")
    counts = (deliveries.where(F.col("due_date").isin([F.lit(d).cast("date") for d in days]))
              .groupBy("due_date").agg(F.count(F.lit(1)).alias("rows"))) if days else None
    if counts is None:
        return chosen.withColumn("rows", F.lit(0).cast("long"))
    return (chosen.join(counts, chosen["day"] == counts["due_date"], "left")
            .select("day", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def run_report_days(spark: SparkSession, data_dir: str, as_of: str = "2024-05-02") -> DataFrame:
    return report_days(read_table(spark, data_dir, "deliveries"), as_of)


# As of Thursday 2024-05-02 the candidate is 05-01, a holiday, so the report
# steps back to Tuesday 2024-04-30.
REPORT_DAYS_SQL = """
SELECT DATE '2024-04-30' AS day, count(*) FILTER (WHERE due_date = DATE '2024-04-30') AS rows FROM deliveries
"""


# ---------------------------------------------------------------- extracts

def run_per_base_extracts(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write one folder of rows per base (safe folder name; null key as
    ``SEM_BASE``) and return the manifest of rows per folder."""
    from waybill.sinks.writers import write_by_key
    out = _out(spark, "per_base_extracts", out_dir)
    d = read_table(spark, data_dir, "deliveries")
    tagged = d.withColumn("safe_name", safe_name(base_key("base")))
    written = write_by_key(tagged, "safe_name", f"{out}/extracts")
    return written.groupBy("safe_name").agg(F.count(F.lit(1)).alias("rows"))


PER_BASE_EXTRACTS_SQL = f"""
SELECT coalesce(regexp_replace({q.bk('base')}, '[^A-Z0-9-]', '_', 'g'), 'SEM_BASE') AS safe_name,
       count(*) AS rows FROM deliveries GROUP BY 1
"""


def run_chunked_export(spark: SparkSession, data_dir: str, max_rows: int = 1_000_000,
                       out_dir: str | None = None) -> DataFrame:
    """Write the delivery export in files of at most ``max_rows`` rows, one
    file per chunk, and write and return the chunk manifest."""
    from waybill.sinks.writers import write_chunked
    out = _out(spark, "chunked_export", out_dir)
    return write_chunked(read_table(spark, data_dir, "deliveries"), f"{out}/chunks", max_rows,
                         manifest_path=f"{out}/manifest")


CHUNKED_EXPORT_SQL = """
WITH n AS (SELECT count(*) AS n FROM deliveries)
SELECT CAST(c AS INTEGER) AS chunk, CAST(least(1000000, n - (c - 1) * 1000000) AS BIGINT) AS rows
FROM n, generate_series(1, CAST(ceil(n / 1000000.0) AS BIGINT)) t(c)
"""


# ---------------------------------------------------------------- windows used elsewhere
