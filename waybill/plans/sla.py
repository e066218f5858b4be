"""On-time delivery (SLA) jobs over the delivery exports.

Every job aggregates the fact table once, with partial (map-side)
aggregation, down to a per-base or per-base-day table whose size is bounded by
the number of bases and days; ranks, bands, periods and coordinator lookups
are then applied to that small table. The only fact-sized shuffle is the
aggregate itself, and a hot base key costs nothing extra because partial
aggregation collapses it on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.calendar import is_special_day
from waybill.functions.dates import iso_week_label
from waybill.functions.flags import late_flag
from waybill.functions.keys import base_key, driver_key, shipment_key
from waybill.operators.conform import (delivery_facts, in_range, month_bounds,
                                       normalized_counts, prior_month, prune_months,
                                       sla_columns)
from waybill.operators.dims import checked_broadcast, coordinator_by_key
from waybill.plans import sqlparts as q
from waybill.session import cut_lineage
from waybill.sources.tables import read_table


def _counts(total="total", on_time="on_time"):
    return [F.count(F.lit(1)).alias(total), F.count_if("is_on_time").alias(on_time)]


def _count_spec(total="total", on_time="on_time"):
    """Total and on-time row counts for ``normalized_counts``."""
    return {total: None, on_time: F.col("is_on_time")}


# Driver and base keys, each normalised once per raw spelling.
_DRIVER_AND_BASE = {"driver_key": ("driver", driver_key), "base_key": ("base", base_key)}


# ---------------------------------------------------------------- summaries

def sla_summary(deliveries: DataFrame) -> DataFrame:
    """Rows, on-time rows, late rows and on-time rate per base key, all rows."""
    agg = normalized_counts(delivery_facts(deliveries), _count_spec())
    return agg.select("base_key", "total", "on_time", *sla_columns())


def run_sla_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla_summary(read_table(spark, data_dir, "deliveries"))


SLA_SUMMARY_SQL = f"""
SELECT base_key, total, on_time, total - on_time AS late, on_time / total AS sla FROM (
  SELECT {q.bk('base')} AS base_key, count(*) AS total,
         count(*) FILTER (WHERE {q.on_time()}) AS on_time
  FROM deliveries GROUP BY 1)
"""


def sla_from_dates(deliveries: DataFrame) -> DataFrame:
    """On-time status from dates: delivered on or before the due date."""
    d = delivery_facts(deliveries)
    delivered = F.col("delivered_at").isNotNull()
    in_time = delivered & (F.to_date("delivered_at") <= F.col("due_date"))
    agg = normalized_counts(d, {"total": None, "delivered": delivered, "on_time": in_time})
    return agg.select(
        "base_key", "total", "delivered", "on_time",
        (F.col("delivered") - F.col("on_time")).alias("late"),
        (F.col("total") - F.col("delivered")).alias("pending"),
        (F.col("on_time") / F.col("total")).alias("sla"))


def run_sla_from_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla_from_dates(read_table(spark, data_dir, "deliveries"))


SLA_FROM_DATES_SQL = f"""
SELECT base_key, total, delivered, on_time, delivered - on_time AS late,
       total - delivered AS pending, on_time / total AS sla FROM (
  SELECT {q.bk('base')} AS base_key, count(*) AS total, count(delivered_at) AS delivered,
         count(*) FILTER (WHERE CAST(delivered_at AS DATE) <= due_date) AS on_time
  FROM deliveries GROUP BY 1)
"""


def sla_distinct(deliveries: DataFrame) -> DataFrame:
    """On-time rate over distinct shipments; a shipment is late at a base if
    any of its rows there is late. Two-stage aggregate: per (base, shipment),
    then per base, so no distinct-aggregate expansion of the facts."""
    d = delivery_facts(deliveries)
    per_ship = (d.groupBy("base_key", "ship")
                 .agg(F.max(late_flag("on_time_flag").cast("int")).alias("late")))
    agg = per_ship.groupBy("base_key").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("late").alias("late"))
    return agg.select(
        "base_key", "shipments", (F.col("shipments") - F.col("late")).alias("on_time"),
        "late", ((F.col("shipments") - F.col("late")) / F.col("shipments")).alias("sla"))


def run_sla_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla_distinct(read_table(spark, data_dir, "deliveries"))


SLA_DISTINCT_SQL = f"""
SELECT base_key, shipments, shipments - late AS on_time, late, (shipments - late) / shipments AS sla
FROM (
  SELECT {q.bk('base')} AS base_key, count(DISTINCT trim(shipment_id)) AS shipments,
         count(DISTINCT trim(shipment_id)) FILTER (
           WHERE coalesce(upper(trim(on_time_flag)) IN ('N', ''), true)) AS late
  FROM deliveries GROUP BY 1)
"""


def sla_sunday_split(deliveries: DataFrame) -> DataFrame:
    """Monday-to-Saturday and Sunday summaries per base key."""
    d = delivery_facts(deliveries).withColumn(
        "day_type", F.when(F.dayofweek("due_date") == 1, "sunday").otherwise("mon_sat"))
    agg = normalized_counts(d, _count_spec(), keys=["day_type"])
    return agg.select("base_key", "day_type", "total", "on_time", *sla_columns())


def run_sla_sunday_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla_sunday_split(read_table(spark, data_dir, "deliveries"))


SLA_SUNDAY_SPLIT_SQL = f"""
SELECT base_key, day_type, total, on_time, total - on_time AS late, on_time / total AS sla FROM (
  SELECT {q.bk('base')} AS base_key,
         CASE WHEN dayofweek(due_date) = 0 THEN 'sunday' ELSE 'mon_sat' END AS day_type,
         count(*) AS total, count(*) FILTER (WHERE {q.on_time()}) AS on_time
  FROM deliveries GROUP BY 1, 2)
"""


# ---------------------------------------------------------------- daily views

def base_day_counts(deliveries: DataFrame, exclude_shift: bool = True) -> DataFrame:
    """Total and on-time rows per (due_date, base_key): the small table that
    daily and period views are built from."""
    d = delivery_facts(deliveries)
    if exclude_shift:
        d = d.where(~F.col("is_excluded"))
    return normalized_counts(d, _count_spec(), keys=["due_date"])


def sla_vs_target(deliveries: DataFrame, target: int = 95, special_target: int = 70,
                  profile: str = "full") -> DataFrame:
    """Daily on-time percentage (half-up, 2 places) against the target, or the
    looser target on Sundays and holidays."""
    d = delivery_facts(deliveries).where(~F.col("is_excluded"))
    agg = d.groupBy("due_date").agg(*_counts())
    # Exact half-up rounding of 100 * on_time / total with integer arithmetic.
    pct = F.floor((F.col("on_time") * 20000 + F.col("total")) / (F.col("total") * 2)) / 100.0
    special = is_special_day("due_date", profile)
    return (agg.select("due_date", "total", "on_time", pct.cast("double").alias("sla_pct"),
                       special.alias("special"))
            .withColumn("target", F.when(F.col("special"), F.lit(special_target))
                        .otherwise(F.lit(target)).cast("int"))
            .withColumn("met", F.col("sla_pct") >= F.col("target")))


def run_sla_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla_vs_target(read_table(spark, data_dir, "deliveries"))


SLA_VS_TARGET_SQL = f"""
SELECT due_date, total, on_time, sla_pct, special,
       CAST(CASE WHEN special THEN 70 ELSE 95 END AS INTEGER) AS target,
       sla_pct >= CASE WHEN special THEN 70 ELSE 95 END AS met
FROM (
  SELECT due_date, count(*) AS total, count(*) FILTER (WHERE {q.on_time()}) AS on_time,
         CAST(floor((count(*) FILTER (WHERE {q.on_time()}) * 20000 + count(*)) / (count(*) * 2)) AS DOUBLE) / 100.0 AS sla_pct,
         dayofweek(due_date) = 0 OR due_date IN {q.holidays_2024()} AS special
  FROM deliveries WHERE {q.kept_shift()} GROUP BY due_date)
"""


def band(sla, special=None):
    """Colour band: green >= 0.97, amber >= 0.95, else red; on special days
    green >= 0.70, else red."""
    normal = (F.when(sla >= 0.97, "green").when(sla >= 0.95, "amber").otherwise("red"))
    if special is None:
        return normal
    return F.when(special, F.when(sla >= 0.70, "green").otherwise("red")).otherwise(normal)


def sla_bands(deliveries: DataFrame, profile: str = "full") -> DataFrame:
    """Band of each base's daily on-time rate, looser on Sundays and holidays."""
    daily = base_day_counts(deliveries)
    sla = F.col("on_time") / F.col("total")
    return daily.select("due_date", "base_key", "total", "on_time", sla.alias("sla"),
                        band(sla, is_special_day("due_date", profile)).alias("band"))


def run_sla_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla_bands(read_table(spark, data_dir, "deliveries"))


SLA_BANDS_SQL = f"""
SELECT due_date, base_key, total, on_time, on_time / total AS sla,
  CASE WHEN dayofweek(due_date) = 0 OR due_date IN {q.holidays_2024()}
       THEN CASE WHEN on_time / total >= 0.70 THEN 'green' ELSE 'red' END
       ELSE CASE WHEN on_time / total >= 0.97 THEN 'green'
                 WHEN on_time / total >= 0.95 THEN 'amber' ELSE 'red' END END AS band
FROM (
  SELECT due_date, {q.bk('base')} AS base_key, count(*) AS total,
         count(*) FILTER (WHERE {q.on_time()}) AS on_time
  FROM deliveries WHERE {q.kept_shift()} GROUP BY 1, 2)
"""


def coordinator_daily_sla(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Daily on-time rate per coordinator, weighted by rows. Facts are reduced
    to base-days before the (broadcast) coordinator lookup."""
    daily = base_day_counts(deliveries)
    dim = checked_broadcast(coordinator_by_key(registry))
    joined = daily.join(dim, "base_key", "left")
    agg = joined.groupBy("due_date", "coordinator").agg(
        F.sum("total").alias("total"), F.sum("on_time").alias("on_time"),
        F.count("base_key").alias("bases"))
    return agg.select("due_date", "coordinator", "total", "on_time",
                      (F.col("on_time") / F.col("total")).alias("sla"), "bases")


def run_coordinator_daily_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinator_daily_sla(read_table(spark, data_dir, "deliveries"),
                                 read_table(spark, data_dir, "base_registry"))


COORDINATOR_DAILY_SLA_SQL = f"""
SELECT due_date, c.coordinator, count(*) AS total,
       count(*) FILTER (WHERE {q.on_time()}) AS on_time,
       count(*) FILTER (WHERE {q.on_time()}) / count(*) AS sla,
       count(DISTINCT d.base_key) AS bases
FROM (SELECT *, {q.bk('base')} AS base_key FROM deliveries WHERE {q.kept_shift()}) d
LEFT JOIN {q.coordinators()} c ON d.base_key = c.base_key
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- months

def month_base_sla(deliveries: DataFrame, month: str, with_prior: bool = False,
                   exclude_shift: bool = True) -> DataFrame:
    """Per base key for month ``M`` (shift exclusion): total, on_time, sla and,
    optionally, ``prior_sla`` of the month before, from one scan."""
    first, last = month_bounds(month)
    p_first, p_last = month_bounds(prior_month(month))
    d = delivery_facts(prune_months(deliveries, p_first if with_prior else first, last))
    if exclude_shift:
        d = d.where(~F.col("is_excluded"))
    if not with_prior:
        agg = normalized_counts(d.where(in_range("due_date", first, last)), _count_spec())
        return agg.select("base_key", "total", "on_time",
                          (F.col("on_time") / F.col("total")).alias("sla"))
    cur = in_range("due_date", first, last)
    agg = normalized_counts(d.where(in_range("due_date", p_first, last)), {
        "total": cur, "on_time": cur & F.col("is_on_time"),
        "p_total": ~cur, "p_on_time": ~cur & F.col("is_on_time")})
    return (agg.where(F.col("total") > 0)
            .select("base_key", "total", "on_time",
                    (F.col("on_time") / F.col("total")).alias("sla"),
                    F.when(F.col("p_total") > 0, F.col("p_on_time") / F.col("p_total"))
                    .alias("prior_sla")))


def monthly_sla_report(deliveries: DataFrame, registry: DataFrame,
                       month: str = "2024-05") -> DataFrame:
    """Monthly on-time rate per base key with coordinator, band, prior month's
    rate and a worst-first rank (ties by base key, null key last)."""
    base = month_base_sla(deliveries, month, with_prior=True)
    base = base.join(checked_broadcast(coordinator_by_key(registry)), "base_key", "left")
    # Ranking runs on the per-base table (one row per base), not on facts.
    rank = F.row_number().over(Window.orderBy(F.col("sla").asc(),
                                              F.col("base_key").asc_nulls_last()))
    return base.select(
        "base_key", "coordinator", "total", "on_time",
        (F.col("total") - F.col("on_time")).alias("late"), "sla",
        band(F.col("sla")).alias("band"), "prior_sla", rank.alias("rank"))


def removed_shift_rows(deliveries: DataFrame, month: str) -> DataFrame:
    """Rows of month ``M`` dropped from SLA because of the excluded shift."""
    first, last = month_bounds(month)
    d = delivery_facts(prune_months(deliveries, first, last))
    return (d.where(in_range("due_date", first, last) & F.col("is_excluded"))
            .select(*deliveries.columns))


def run_monthly_sla_report(spark: SparkSession, data_dir: str, month: str = "2024-05",
                           run_date: str = "2024-07-01", out_dir: str | None = None) -> DataFrame:
    """Build the report, publish it versioned by run date, and write the
    removed excluded-shift rows as a separate extract."""
    from waybill.session import run_dir
    from waybill.sinks.writers import read_back, write_table
    out_dir = out_dir or run_dir(spark, "monthly_sla_report")
    deliveries = read_table(spark, data_dir, "deliveries")
    report = monthly_sla_report(deliveries, read_table(spark, data_dir, "base_registry"), month)
    report = report.withColumn("run_date", F.lit(run_date).cast("date"))
    write_table(report, f"{out_dir}/report", partition_by=["run_date"])
    write_table(removed_shift_rows(deliveries, month), f"{out_dir}/removed_shift")
    return (read_back(report, f"{out_dir}/report")
            .where(F.col("run_date") == F.lit(run_date).cast("date")).drop("run_date"))


def _month_sql(month: str) -> tuple[str, str, str, str]:
    first, last = month_bounds(month)
    p_first, p_last = month_bounds(prior_month(month))
    return first, last, p_first, p_last


def monthly_sla_report_sql(month: str = "2024-05") -> str:
    first, last, p_first, p_last = _month_sql(month)
    return f"""
WITH d AS (SELECT {q.bk('base')} AS base_key, due_date, {q.on_time()} AS ot FROM deliveries
           WHERE {q.kept_shift()}),
cur AS (SELECT base_key, count(*) AS total, count(*) FILTER (WHERE ot) AS on_time FROM d
        WHERE due_date BETWEEN DATE '{first}' AND DATE '{last}' GROUP BY 1),
pri AS (SELECT base_key, count(*) FILTER (WHERE ot) / count(*) AS prior_sla FROM d
        WHERE due_date BETWEEN DATE '{p_first}' AND DATE '{p_last}' GROUP BY 1)
SELECT cur.base_key, c.coordinator, total, on_time, total - on_time AS late, on_time / total AS sla,
  CASE WHEN on_time / total >= 0.97 THEN 'green' WHEN on_time / total >= 0.95 THEN 'amber' ELSE 'red' END AS band,
  pri.prior_sla,
  CAST(row_number() OVER (ORDER BY on_time / total, cur.base_key NULLS LAST) AS INTEGER) AS rank
FROM cur LEFT JOIN pri ON cur.base_key IS NOT DISTINCT FROM pri.base_key
LEFT JOIN {q.coordinators()} c ON cur.base_key = c.base_key
"""


MONTHLY_SLA_REPORT_SQL = monthly_sla_report_sql()


def sla_rollup(deliveries: DataFrame, registry: DataFrame, month: str = "2024-05") -> DataFrame:
    """Month SLA rolled up base -> coordinator -> total: weighted rate and plain
    mean of base rates. The rollup runs on the per-base table."""
    base = month_base_sla(deliveries, month)
    base = base.join(checked_broadcast(coordinator_by_key(registry)), "base_key", "left")
    rolled = base.rollup("coordinator", "base_key").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("bases"),
        F.sum("total").alias("total"), F.sum("on_time").alias("on_time"),
        F.avg("sla").alias("sla_mean"))
    level = (F.when(F.col("gid") == 0, "base").when(F.col("gid") == 1, "coordinator")
             .otherwise("total"))
    return rolled.select(
        level.alias("level"), "coordinator", "base_key", "bases", "total", "on_time",
        (F.col("on_time") / F.col("total")).alias("sla_weighted"), "sla_mean")


def run_sla_rollup(spark: SparkSession, data_dir: str, month: str = "2024-05") -> DataFrame:
    return sla_rollup(read_table(spark, data_dir, "deliveries"),
                      read_table(spark, data_dir, "base_registry"), month)


def sla_rollup_sql(month: str = "2024-05") -> str:
    first, last, _, _ = _month_sql(month)
    return f"""
WITH b AS (
  SELECT d.base_key, c.coordinator, total, on_time, on_time / total AS sla FROM (
    SELECT {q.bk('base')} AS base_key, count(*) AS total, count(*) FILTER (WHERE {q.on_time()}) AS on_time
    FROM deliveries WHERE {q.kept_shift()} AND due_date BETWEEN DATE '{first}' AND DATE '{last}'
    GROUP BY 1) d LEFT JOIN {q.coordinators()} c ON d.base_key = c.base_key)
SELECT 'base' AS level, coordinator, base_key, CAST(1 AS BIGINT) AS bases, total, on_time,
       on_time / total AS sla_weighted, sla AS sla_mean FROM b
UNION ALL
SELECT 'coordinator', coordinator, NULL, count(*), sum(total)::BIGINT, sum(on_time)::BIGINT,
       sum(on_time) / sum(total), avg(sla) FROM b GROUP BY coordinator
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(total)::BIGINT, sum(on_time)::BIGINT,
       sum(on_time) / sum(total), avg(sla) FROM b
"""


SLA_ROLLUP_SQL = sla_rollup_sql()


def top_bottom_bases(deliveries: DataFrame, month: str = "2024-05", n_worst: int = 10,
                     n_best: int = 10) -> DataFrame:
    """The worst and best bases by monthly on-time rate (ties: more rows first,
    then base key). A top-k report, so the limit is the feature."""
    base = month_base_sla(deliveries, month).where(F.col("base_key").isNotNull())
    worst = Window.orderBy(F.col("sla").asc(), F.col("total").desc(), F.col("base_key").asc())
    best = Window.orderBy(F.col("sla").desc(), F.col("total").desc(), F.col("base_key").asc())
    ranked = base.select("base_key", "total", "sla",
                         F.row_number().over(worst).alias("w"),
                         F.row_number().over(best).alias("b"))
    # One pass: a base lists the sides it is on, exploded to one row each.
    sides = F.filter(F.array(
        F.when(F.col("w") <= n_worst, F.struct(F.lit("worst").alias("side"),
                                               F.col("w").cast("int").alias("position"))),
        F.when(F.col("b") <= n_best, F.struct(F.lit("best").alias("side"),
                                              F.col("b").cast("int").alias("position")))),
        lambda x: x.isNotNull())
    return (ranked.select("base_key", "total", "sla", F.explode(sides).alias("x"))
            .select("x.side", "x.position", "base_key", "total", "sla"))


def run_top_bottom_bases(spark: SparkSession, data_dir: str, month: str = "2024-05") -> DataFrame:
    return top_bottom_bases(read_table(spark, data_dir, "deliveries"), month)


def top_bottom_bases_sql(month: str = "2024-05") -> str:
    first, last, _, _ = _month_sql(month)
    return f"""
WITH b AS (
  SELECT base_key, total, on_time / total AS sla FROM (
    SELECT {q.bk('base')} AS base_key, count(*) AS total, count(*) FILTER (WHERE {q.on_time()}) AS on_time
    FROM deliveries WHERE {q.kept_shift()} AND due_date BETWEEN DATE '{first}' AND DATE '{last}'
    GROUP BY 1) WHERE base_key IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY sla, total DESC, base_key) AS w,
             row_number() OVER (ORDER BY sla DESC, total DESC, base_key) AS bst FROM b)
SELECT 'worst' AS side, CAST(w AS INTEGER) AS position, base_key, total, sla FROM r WHERE w <= 10
UNION ALL
SELECT 'best', CAST(bst AS INTEGER), base_key, total, sla FROM r WHERE bst <= 10
"""


TOP_BOTTOM_BASES_SQL = top_bottom_bases_sql()


def below_target(deliveries: DataFrame, month: str = "2024-05", target: float = 0.95) -> DataFrame:
    """Bases under target in month ``M``, and drivers under target listed once
    under every base they served, with the driver's overall figures."""
    first, last = month_bounds(month)
    d = delivery_facts(prune_months(deliveries, first, last)).where(
        in_range("due_date", first, last))
    sla = F.col("on_time") / F.col("total")
    # One aggregate of the month's rows per (driver key, base key), null
    # drivers included; base figures and drivers' overall figures are sums
    # over it. The pair table (bounded by drivers x bases) is checkpointed:
    # Catalyst plans each use of it separately, which would scan the month
    # once per use.
    all_pairs = cut_lineage(normalized_counts(d, _count_spec("t", "o"),
                                              normalized=_DRIVER_AND_BASE))
    bases = (all_pairs.groupBy("base_key").agg(F.sum("t").alias("total"),
                                                F.sum("o").alias("on_time"))
             .where(sla < target)
             .select(F.lit("base").alias("level"), "base_key",
                     F.lit(None).cast("string").alias("driver_key"), "total", "on_time",
                     sla.alias("sla")))
    pairs = all_pairs.where(F.col("driver_key").isNotNull())
    drivers = (pairs.groupBy("driver_key")
               .agg(F.sum("t").alias("total"), F.sum("o").alias("on_time"))
               .where(sla < target))
    served = pairs.select("driver_key", "base_key")
    driver_rows = drivers.join(served, "driver_key").select(
        F.lit("driver").alias("level"), "base_key", "driver_key", "total", "on_time",
        sla.alias("sla"))
    return bases.unionByName(driver_rows)


def run_below_target(spark: SparkSession, data_dir: str, month: str = "2024-05") -> DataFrame:
    return below_target(read_table(spark, data_dir, "deliveries"), month)


def below_target_sql(month: str = "2024-05") -> str:
    first, last, _, _ = _month_sql(month)
    return f"""
WITH d AS (SELECT {q.bk('base')} AS base_key, {q.dk('driver')} AS driver_key, {q.on_time()} AS ot
           FROM deliveries WHERE due_date BETWEEN DATE '{first}' AND DATE '{last}'),
b AS (SELECT base_key, count(*) AS total, count(*) FILTER (WHERE ot) AS on_time FROM d GROUP BY 1),
dr AS (SELECT driver_key, count(*) AS total, count(*) FILTER (WHERE ot) AS on_time FROM d
       WHERE driver_key IS NOT NULL GROUP BY 1),
pairs AS (SELECT DISTINCT driver_key, base_key FROM d WHERE driver_key IS NOT NULL)
SELECT 'base' AS level, base_key, CAST(NULL AS VARCHAR) AS driver_key, total, on_time,
       on_time / total AS sla FROM b WHERE on_time / total < 0.95
UNION ALL
SELECT 'driver', p.base_key, dr.driver_key, total, on_time, on_time / total FROM dr
JOIN pairs p ON p.driver_key = dr.driver_key WHERE on_time / total < 0.95
"""


BELOW_TARGET_SQL = below_target_sql()


def worst_per_coordinator(deliveries: DataFrame, registry: DataFrame, month: str = "2024-05",
                          k_bases: int = 3, k_drivers: int = 3) -> DataFrame:
    """Per coordinator its k worst bases, and in each the k worst drivers."""
    first, last = month_bounds(month)
    d = (delivery_facts(prune_months(deliveries, first, last))
         .where(in_range("due_date", first, last) & ~F.col("is_excluded")))
    sla = F.col("on_time") / F.col("total")
    # One checkpointed aggregate per (driver key, base key), null drivers
    # included, feeds both rankings: the month is scanned once.
    pairs = cut_lineage(normalized_counts(d, _count_spec(), normalized=_DRIVER_AND_BASE))
    bases = (pairs.groupBy("base_key").agg(F.sum("total").alias("total"),
                                           F.sum("on_time").alias("on_time"))
             .join(checked_broadcast(coordinator_by_key(registry)), "base_key", "left")
             .where(F.col("coordinator").isNotNull())
             .select("coordinator", "base_key", sla.alias("base_sla")))
    bw = Window.partitionBy("coordinator").orderBy("base_sla", "base_key")
    top_bases = (bases.withColumn("base_rank", F.row_number().over(bw).cast("int"))
                 .where(F.col("base_rank") <= k_bases))
    drivers = (pairs.where(F.col("driver_key").isNotNull())
               .select("base_key", "driver_key", sla.alias("driver_sla")))
    dw = Window.partitionBy("base_key").orderBy("driver_sla", "driver_key")
    top_drivers = (drivers.withColumn("driver_rank", F.row_number().over(dw).cast("int"))
                   .where(F.col("driver_rank") <= k_drivers))
    return (top_bases.join(top_drivers, "base_key")
            .select("coordinator", "base_rank", "base_key", "base_sla", "driver_rank",
                    "driver_key", "driver_sla"))


def run_worst_per_coordinator(spark: SparkSession, data_dir: str,
                              month: str = "2024-05") -> DataFrame:
    return worst_per_coordinator(read_table(spark, data_dir, "deliveries"),
                                 read_table(spark, data_dir, "base_registry"), month)


def worst_per_coordinator_sql(month: str = "2024-05") -> str:
    first, last, _, _ = _month_sql(month)
    return f"""
WITH d AS (SELECT {q.bk('base')} AS base_key, {q.dk('driver')} AS driver_key, {q.on_time()} AS ot
           FROM deliveries WHERE {q.kept_shift()} AND due_date BETWEEN DATE '{first}' AND DATE '{last}'),
b AS (SELECT c.coordinator, x.base_key, x.sla AS base_sla,
             row_number() OVER (PARTITION BY c.coordinator ORDER BY x.sla, x.base_key) AS base_rank
      FROM (SELECT base_key, count(*) FILTER (WHERE ot) / count(*) AS sla FROM d GROUP BY 1) x
      JOIN {q.coordinators()} c ON x.base_key = c.base_key WHERE c.coordinator IS NOT NULL),
dr AS (SELECT base_key, driver_key, count(*) FILTER (WHERE ot) / count(*) AS driver_sla,
              row_number() OVER (PARTITION BY base_key ORDER BY count(*) FILTER (WHERE ot) / count(*), driver_key) AS driver_rank
       FROM d WHERE driver_key IS NOT NULL GROUP BY 1, 2)
SELECT coordinator, CAST(base_rank AS INTEGER) AS base_rank, b.base_key, base_sla,
       CAST(driver_rank AS INTEGER) AS driver_rank, driver_key, driver_sla
FROM b JOIN dr ON b.base_key = dr.base_key WHERE base_rank <= 3 AND driver_rank <= 3
"""


WORST_PER_COORDINATOR_SQL = worst_per_coordinator_sql()


# ---------------------------------------------------------------- grids


def sla_grid(deliveries: DataFrame, month: str = "2024-05", last_n: int = 7) -> DataFrame:
    """Long-form grid per base: prior month, month, each ISO week of the month
    (days of the month only), and the month's last ``last_n`` dates with data."""
    first, last = month_bounds(month)
    p_first, p_last = month_bounds(prior_month(month))
    daily = normalized_counts(
        delivery_facts(prune_months(deliveries, p_first, last))
        .where(~F.col("is_excluded") & in_range("due_date", p_first, last)),
        _count_spec(), keys=["due_date"])
    in_month = in_range("due_date", first, last)
    # The latest dates with data: a dense rank of the month's days over the
    # small per-(day, base) table (bounded by days x bases), so the facts are
    # not scanned again to find them.
    day_rank = F.dense_rank().over(Window.orderBy(F.when(in_month, F.col("due_date"))
                                                  .desc_nulls_last()))
    tagged = daily.withColumn("recent", in_month & (day_rank <= last_n))
    periods = F.filter(F.array(
        F.when(~in_month, F.lit("prior_month")),
        F.when(in_month, F.lit("month")),
        F.when(in_month, iso_week_label("due_date")),
        F.when(F.col("recent"), F.date_format("due_date", "yyyy-MM-dd"))), lambda p: p.isNotNull())
    exploded = tagged.select("base_key", "total", "on_time", F.explode(periods).alias("period"))
    agg = exploded.groupBy("base_key", "period").agg(
        F.sum("total").alias("total"), F.sum("on_time").alias("on_time"))
    return agg.select("base_key", "period", "total", "on_time",
                      (F.col("on_time") / F.col("total")).alias("sla"))


def run_sla_grid(spark: SparkSession, data_dir: str, month: str = "2024-05") -> DataFrame:
    return sla_grid(read_table(spark, data_dir, "deliveries"), month)


def sla_grid_sql(month: str = "2024-05") -> str:
    first, last, p_first, p_last = _month_sql(month)
    return f"""
WITH d AS (SELECT {q.bk('base')} AS base_key, due_date, {q.on_time()} AS ot FROM deliveries
           WHERE {q.kept_shift()} AND due_date BETWEEN DATE '{p_first}' AND DATE '{last}'),
recent AS (SELECT DISTINCT due_date FROM d WHERE due_date >= DATE '{first}'
           ORDER BY due_date DESC LIMIT 7),
p AS (
  SELECT base_key, 'prior_month' AS period, ot FROM d WHERE due_date <= DATE '{p_last}'
  UNION ALL SELECT base_key, 'month', ot FROM d WHERE due_date >= DATE '{first}'
  UNION ALL SELECT base_key, strftime(due_date, '%G-W%V'), ot FROM d WHERE due_date >= DATE '{first}'
  UNION ALL SELECT base_key, strftime(due_date, '%Y-%m-%d'), ot FROM d WHERE due_date IN (SELECT due_date FROM recent))
SELECT base_key, period, count(*) AS total, count(*) FILTER (WHERE ot) AS on_time,
       count(*) FILTER (WHERE ot) / count(*) AS sla FROM p GROUP BY 1, 2
"""


SLA_GRID_SQL = sla_grid_sql()


def volume_periods(as_of: str) -> list[tuple[str, str, str]]:
    """(label, first, last) periods for a volume matrix as of a date: prior
    month, month to date, each ISO week touching it, and each day."""
    a = dt.date.fromisoformat(as_of)
    first = a.replace(day=1)
    p_first, p_last = month_bounds(prior_month(a.strftime("%Y-%m")))
    periods = [("prior_month", p_first, p_last), ("month_to_date", first.isoformat(), as_of)]
    weeks: dict[str, list[dt.date]] = {}
    day = first
    while day <= a:
        y, w, _ = day.isocalendar()
        weeks.setdefault(f"{y}-W{w:02d}", []).append(day)
        day += dt.timedelta(days=1)
    for label, days in weeks.items():
        periods.append((label, days[0].isoformat(), days[-1].isoformat()))
    day = first
    while day <= a:
        periods.append((day.isoformat(), day.isoformat(), day.isoformat()))
        day += dt.timedelta(days=1)
    return periods


def volume_matrix(deliveries: DataFrame, as_of: str = "2024-06-20") -> DataFrame:
    """Zero-filled parcel counts per base key and period, as one conditional
    aggregate over the facts (no cross join), then unpivoted to long form."""
    periods = volume_periods(as_of)
    d = delivery_facts(deliveries)
    wide = normalized_counts(d, {
        f"p{i}": F.col("due_date").between(F.lit(f).cast("date"), F.lit(t).cast("date"))
        for i, (_, f, t) in enumerate(periods)})
    stacked = F.explode(F.array(*[
        F.struct(F.lit(label).alias("period"), F.col(f"p{i}").alias("parcels"))
        for i, (label, _, _) in enumerate(periods)]))
    return wide.select("base_key", stacked.alias("x")).select("base_key", "x.period", "x.parcels")


def run_volume_matrix(spark: SparkSession, data_dir: str, as_of: str = "2024-06-20") -> DataFrame:
    return volume_matrix(read_table(spark, data_dir, "deliveries"), as_of)


def volume_matrix_sql(as_of: str = "2024-06-20") -> str:
    periods = " UNION ALL ".join(
        f"SELECT '{label}' AS period, DATE '{f}' AS f, DATE '{t}' AS t"
        for label, f, t in volume_periods(as_of))
    return f"""
WITH p AS ({periods}),
b AS (SELECT DISTINCT {q.bk('base')} AS base_key FROM deliveries),
d AS (SELECT {q.bk('base')} AS base_key, due_date FROM deliveries)
SELECT b.base_key, p.period,
       (SELECT count(*) FROM d WHERE d.base_key IS NOT DISTINCT FROM b.base_key
          AND d.due_date BETWEEN p.f AND p.t) AS parcels
FROM b, p
"""


VOLUME_MATRIX_SQL = volume_matrix_sql()


# ---------------------------------------------------------------- drivers

def driver_scorecard(deliveries: DataFrame) -> DataFrame:
    """Rows, distinct shipments, on-time shipments and rate per driver key.
    A shipment counts once, so the rate never exceeds one."""
    d = delivery_facts(deliveries)
    per_ship = d.groupBy("driver_key", "ship").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("is_on_time").cast("int")).alias("ot"))
    agg = per_ship.groupBy("driver_key").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("shipments"),
        F.sum("ot").alias("on_time"))
    return agg.select("driver_key", "rows", "shipments", "on_time",
                      (F.col("shipments") - F.col("on_time")).alias("late"),
                      (F.col("on_time") / F.col("shipments")).alias("rate"))


def run_driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_scorecard(read_table(spark, data_dir, "deliveries"))


DRIVER_SCORECARD_SQL = f"""
SELECT driver_key, count(*) AS rows, count(DISTINCT ship) AS shipments,
       count(DISTINCT ship) FILTER (WHERE ot) AS on_time,
       count(DISTINCT ship) - count(DISTINCT ship) FILTER (WHERE ot) AS late,
       count(DISTINCT ship) FILTER (WHERE ot) / count(DISTINCT ship) AS rate
FROM (SELECT {q.dk('driver')} AS driver_key, trim(shipment_id) AS ship, {q.on_time()} AS ot
      FROM deliveries) GROUP BY 1
"""


# ---------------------------------------------------------------- windows

def period_over_period(deliveries: DataFrame, start: str = "2024-06-01",
                       end: str = "2024-07-01", bases=None, cities=None,
                       products=None) -> DataFrame:
    """Totals and rate per base key for [start, end) against the preceding
    window of equal length; filters apply to both windows. One scan."""
    from waybill.plans.deliveries import slice_filter
    f, t = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    prev_start = (f - (t - f)).isoformat()
    d = delivery_facts(prune_months(deliveries, prev_start, (t - dt.timedelta(days=1)).isoformat()))
    d = d.where((F.col("due_date") >= F.lit(prev_start).cast("date"))
                & (F.col("due_date") < F.lit(end).cast("date")))
    d = slice_filter(d, bases, cities, products)
    cur = F.col("due_date") >= F.lit(start).cast("date")
    agg = normalized_counts(d, {"total": cur, "on_time": cur & F.col("is_on_time"),
                                "prev_total": ~cur, "prev_on_time": ~cur & F.col("is_on_time")})
    sla = F.when(F.col("total") > 0, F.col("on_time") / F.col("total"))
    prev = F.when(F.col("prev_total") > 0, F.col("prev_on_time") / F.col("prev_total"))
    return agg.select("base_key", "total", "on_time", sla.alias("sla"), "prev_total",
                      "prev_on_time", prev.alias("prev_sla"), (sla - prev).alias("sla_change"))


def run_period_over_period(spark: SparkSession, data_dir: str, start: str = "2024-06-01",
                           end: str = "2024-07-01") -> DataFrame:
    return period_over_period(read_table(spark, data_dir, "deliveries"), start, end)


def period_over_period_sql(start: str = "2024-06-01", end: str = "2024-07-01") -> str:
    f, t = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    prev_start = (f - (t - f)).isoformat()
    return f"""
SELECT base_key, total, on_time, CASE WHEN total > 0 THEN on_time / total END AS sla,
       prev_total, prev_on_time, CASE WHEN prev_total > 0 THEN prev_on_time / prev_total END AS prev_sla,
       CASE WHEN total > 0 THEN on_time / total END - CASE WHEN prev_total > 0 THEN prev_on_time / prev_total END AS sla_change
FROM (SELECT {q.bk('base')} AS base_key,
        count(*) FILTER (WHERE due_date >= DATE '{start}') AS total,
        count(*) FILTER (WHERE due_date >= DATE '{start}' AND {q.on_time()}) AS on_time,
        count(*) FILTER (WHERE due_date < DATE '{start}') AS prev_total,
        count(*) FILTER (WHERE due_date < DATE '{start}' AND {q.on_time()}) AS prev_on_time
      FROM deliveries WHERE due_date >= DATE '{prev_start}' AND due_date < DATE '{end}' GROUP BY 1)
"""


PERIOD_OVER_PERIOD_SQL = period_over_period_sql()


def sla_alerts(deliveries: DataFrame, start: str = "2024-06-01", end: str = "2024-07-01",
               floor: float = 0.90) -> DataFrame:
    """Bases under the floor, and bases whose rate fell against the previous
    window. A missing previous rate never counts as zero."""
    pop = period_over_period(deliveries, start, end)
    # Both alerts come from one pass: each base carries the list of alerts
    # it raises, exploded to one row per alert.
    alerts = F.filter(F.array(
        F.when(F.col("sla") < floor, F.lit("below_floor")),
        F.when(F.col("prev_sla").isNotNull() & (F.col("sla") < F.col("prev_sla")),
               F.lit("falling"))), lambda a: a.isNotNull())
    return pop.select("base_key", F.explode(alerts).alias("alert"), "sla", "prev_sla")


def run_sla_alerts(spark: SparkSession, data_dir: str, start: str = "2024-06-01",
                   end: str = "2024-07-01") -> DataFrame:
    return sla_alerts(read_table(spark, data_dir, "deliveries"), start, end)


SLA_ALERTS_SQL = f"""
WITH p AS ({PERIOD_OVER_PERIOD_SQL})
SELECT base_key, 'below_floor' AS alert, sla, prev_sla FROM p WHERE sla < 0.90
UNION ALL
SELECT base_key, 'falling', sla, prev_sla FROM p WHERE prev_sla IS NOT NULL AND sla < prev_sla
"""


# ---------------------------------------------------------------- same day, sundays

def same_day_status(deliveries: DataFrame, registry: DataFrame,
                    day: str = "2024-06-28") -> DataFrame:
    """Same-day status per coordinator: each shipment due that day is on the
    floor (no driver on any row), delivered (delivered on or before the day)
    or en route."""
    d = delivery_facts(prune_months(deliveries, day, day)).where(
        F.col("due_date") == F.lit(day).cast("date"))
    has_driver = F.coalesce(F.trim("driver") != "", F.lit(False))
    delivered = F.coalesce(F.to_date("delivered_at") <= F.lit(day).cast("date"), F.lit(False))
    per_ship = d.groupBy("ship").agg(
        F.max(has_driver.cast("int")).alias("drv"), F.max(delivered.cast("int")).alias("dlv"),
        F.min("base_key").alias("base_key"))
    status = (F.when(F.col("drv") == 0, "on_floor").when(F.col("dlv") == 1, "delivered")
              .otherwise("en_route"))
    per_ship = (per_ship.select("base_key", status.alias("status"))
                .join(checked_broadcast(coordinator_by_key(registry)), "base_key", "left"))
    agg = per_ship.groupBy("coordinator").agg(
        F.count_if(F.col("status") == "delivered").alias("delivered"),
        F.count_if(F.col("status") == "en_route").alias("en_route"),
        F.count_if(F.col("status") == "on_floor").alias("on_floor"),
        F.count(F.lit(1)).alias("total"))
    return agg.select("coordinator", "delivered", "en_route", "on_floor", "total",
                      (F.col("delivered") / F.col("total")).alias("sla"))


def run_same_day_status(spark: SparkSession, data_dir: str, day: str = "2024-06-28") -> DataFrame:
    return same_day_status(read_table(spark, data_dir, "deliveries"),
                           read_table(spark, data_dir, "base_registry"), day)


def same_day_status_sql(day: str = "2024-06-28") -> str:
    return f"""
WITH s AS (
  SELECT trim(shipment_id) AS ship,
         bool_or(coalesce(trim(driver) <> '', false)) AS drv,
         bool_or(coalesce(CAST(delivered_at AS DATE) <= DATE '{day}', false)) AS dlv,
         min({q.bk('base')}) AS base_key
  FROM deliveries WHERE due_date = DATE '{day}' GROUP BY 1),
t AS (SELECT c.coordinator, CASE WHEN NOT drv THEN 'on_floor' WHEN dlv THEN 'delivered' ELSE 'en_route' END AS st
      FROM s LEFT JOIN {q.coordinators()} c ON s.base_key = c.base_key)
SELECT coordinator, count(*) FILTER (WHERE st = 'delivered') AS delivered,
       count(*) FILTER (WHERE st = 'en_route') AS en_route,
       count(*) FILTER (WHERE st = 'on_floor') AS on_floor, count(*) AS total,
       count(*) FILTER (WHERE st = 'delivered') / count(*) AS sla
FROM t GROUP BY 1
"""


SAME_DAY_STATUS_SQL = same_day_status_sql()


def sunday_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parcels delivered on a Sunday per base key: distinct shipments, drivers
    and Sunday dates.

    Rows are first reduced to one per parcel with its few drivers and days, then to
    one per such combination, so only the parcels are shuffled, each once."""
    day = F.to_date("delivered_at")
    d = delivery_facts(deliveries).where(F.dayofweek(day) == 1)
    parcels = d.groupBy("base_key", "ship").agg(
        F.array_sort(F.collect_set("driver_key")).alias("drivers"), F.array_sort(F.collect_set(day)).alias("days"))
    alike = parcels.groupBy("base_key", "drivers", "days").agg(F.count("ship").alias("n"))

    def distinct(c: str):
        return F.size(F.array_distinct(F.flatten(F.collect_set(c)))).cast("long").alias(c)

    return alike.groupBy("base_key").agg(F.sum("n").alias("orders"), distinct("drivers"), distinct("days"))


def run_sunday_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sunday_deliveries(read_table(spark, data_dir, "deliveries"))


SUNDAY_DELIVERIES_SQL = f"""
SELECT {q.bk('base')} AS base_key, count(DISTINCT trim(shipment_id)) AS orders,
       count(DISTINCT {q.dk('driver')}) AS drivers, count(DISTINCT CAST(delivered_at AS DATE)) AS days
FROM deliveries WHERE dayofweek(CAST(delivered_at AS DATE)) = 0 GROUP BY 1
"""


# ---------------------------------------------------------------- estimates and quantiles

def approx_distinct_shipments(deliveries: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact rows and an estimate of distinct shipments per base key.

    One HyperLogLog sketch is built per raw base spelling (constant memory
    per group, combined on the map side); the sketches of the spellings of a
    base key are then unioned, so the base key is normalised once per
    spelling rather than per row. ``lg_config_k`` 14 gives about 0.8%
    relative standard error; small counts are exact. The same sketches can
    be stored and unioned again for any roll-up a dashboard needs."""
    d = deliveries.select("base", shipment_key("shipment_id").alias("ship"))
    per_spelling = d.groupBy("base").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("ship", lg_config_k).alias("sketch"))
    return per_spelling.groupBy(base_key("base").alias("base_key")).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("shipments_est"))


def run_approx_distinct_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_shipments(read_table(spark, data_dir, "deliveries"))


def delivery_delay_quantiles(deliveries: DataFrame) -> DataFrame:
    """Median and 90th percentile of delivery delay (days, negative when
    early) per base key, computed exactly from a delay histogram.

    Delays are whole days, so delivered rows are counted per (raw base
    spelling, delay): a table bounded by spellings x distinct delays, never
    by rows, and combined on the map side. Per base key the quantile is the
    smallest delay whose running count reaches the quantile's share of the
    rows (the lower quantile), so the result is exact -- within any rank
    error an approximate sketch would allow -- and the running count only
    spans a base's distinct delays."""
    d = deliveries.where(F.col("delivered_at").isNotNull()).select(
        "base", F.datediff(F.to_date("delivered_at"), F.col("due_date")).alias("delay"))
    hist = normalized_counts(d, {"n": None}, keys=["delay"])
    running = Window.partitionBy("base_key").orderBy("delay").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("cum", F.sum("n").over(running))
            .withColumn("delivered", F.sum("n").over(Window.partitionBy("base_key"))))

    def lower_quantile(num: int, den: int):
        # Integer comparison: cum / delivered >= num / den.
        return F.min(F.when(F.col("cum") * den >= F.col("delivered") * num, F.col("delay")))

    return hist.groupBy("base_key").agg(
        F.first("delivered").cast("long").alias("delivered"),
        lower_quantile(1, 2).cast("int").alias("p50"),
        lower_quantile(9, 10).cast("int").alias("p90"))


def run_delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_delay_quantiles(read_table(spark, data_dir, "deliveries"))
