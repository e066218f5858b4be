"""Customer complaint jobs: rate per base, period comparison, daily series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.keys import base_key
from waybill.operators.conform import prune_months
from waybill.plans import sqlparts as q
from waybill.sources.tables import read_table

MONEY = "decimal(18,2)"


def _in(col, start, end):
    return (F.col(col) >= F.lit(start).cast("timestamp_ntz")) & (
        F.col(col) < F.lit(end).cast("timestamp_ntz"))


def complaint_rate(complaints: DataFrame, deliveries: DataFrame, start: str = "2024-04-01",
                   end: str = "2024-07-01", top_bases: int = 10,
                   top_drivers: int = 15) -> DataFrame:
    """Complaints per hundred deliveries for the top bases by complaints, and
    the top drivers by complaints. Both sides are reduced per base key before
    they meet; the ranks run on those small tables. Complaints are counted
    per base key and per driver in one grouping-sets aggregate, checkpointed
    once (one row per base and per driver), so the log is scanned once."""
    from waybill.session import cut_lineage
    c = complaints.where(_in("registered_at", start, end))
    counts = cut_lineage(
        c.select(base_key("base").alias("bk"), F.upper(F.trim("driver")).alias("drv"))
        .groupingSets([["bk"], ["drv"]], "bk", "drv")
        .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("complaints")))
    per_base = counts.where(F.col("gid") == 1).select(F.col("bk").alias("name"), "complaints")
    last = (dt.date.fromisoformat(end[:10]) - dt.timedelta(days=1)).isoformat()
    dlv = (prune_months(deliveries, start, last)
           .where((F.col("due_date") >= F.lit(start).cast("date"))
                  & (F.col("due_date") < F.lit(end).cast("date")))
           .groupBy(base_key("base").alias("name")).agg(F.count(F.lit(1)).alias("deliveries")))
    rank = F.row_number().over(Window.orderBy(F.col("complaints").desc(),
                                              F.col("name").asc_nulls_last()))
    bases = (per_base.join(dlv, "name", "left")
             .withColumn("deliveries", F.coalesce("deliveries", F.lit(0)).cast("long"))
             .withColumn("rank", rank.cast("int")).where(F.col("rank") <= top_bases)
             .select(F.lit("base").alias("part"), "name", "complaints", "deliveries",
                     F.when(F.col("deliveries") > 0,
                            F.col("complaints") * 100 / F.col("deliveries")).alias("rate"),
                     "rank"))
    drank = F.row_number().over(Window.orderBy(F.col("complaints").desc(), F.col("name").asc()))
    drivers = (counts.where((F.col("gid") == 2) & F.col("drv").isNotNull())
               .select(F.col("drv").alias("name"), "complaints")
               .withColumn("rank", drank.cast("int")).where(F.col("rank") <= top_drivers)
               .select(F.lit("driver").alias("part"), "name", "complaints",
                       F.lit(None).cast("long").alias("deliveries"),
                       F.lit(None).cast("double").alias("rate"), "rank"))
    return bases.unionByName(drivers)


def run_complaint_rate(spark: SparkSession, data_dir: str, start: str = "2024-04-01",
                       end: str = "2024-07-01") -> DataFrame:
    return complaint_rate(read_table(spark, data_dir, "complaints_log"),
                          read_table(spark, data_dir, "deliveries"), start, end)


COMPLAINT_RATE_SQL = f"""
WITH c AS (SELECT * FROM complaints_log WHERE registered_at >= TIMESTAMP '2024-04-01' AND registered_at < TIMESTAMP '2024-07-01'),
b AS (SELECT {q.bk('base')} AS name, count(*) AS complaints FROM c GROUP BY 1),
d AS (SELECT {q.bk('base')} AS name, count(*) AS deliveries FROM deliveries
      WHERE due_date >= DATE '2024-04-01' AND due_date < DATE '2024-07-01' GROUP BY 1),
r AS (SELECT b.name, complaints, coalesce(deliveries, 0) AS deliveries,
             row_number() OVER (ORDER BY complaints DESC, b.name NULLS LAST) AS rank
      FROM b LEFT JOIN d ON b.name = d.name),
dr AS (SELECT upper(trim(driver)) AS name, count(*) AS complaints FROM c WHERE driver IS NOT NULL GROUP BY 1)
SELECT 'base' AS part, name, complaints, deliveries,
       CASE WHEN deliveries > 0 THEN complaints * 100 / deliveries END AS rate, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 10
UNION ALL
SELECT 'driver', name, complaints, NULL::BIGINT, NULL::DOUBLE, CAST(rank AS INTEGER) FROM (
  SELECT *, row_number() OVER (ORDER BY complaints DESC, name) AS rank FROM dr) WHERE rank <= 15
"""


def complaint_period_compare(complaints: DataFrame, start: str = "2024-06-01",
                             end: str = "2024-07-01") -> DataFrame:
    """Complaints and amounts per base key for [start, end) against the
    preceding period of equal length, from one scan."""
    f, t = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    prev_start = (f - (t - f)).isoformat()
    c = complaints.where(_in("registered_at", prev_start, end))
    cur = F.col("registered_at") >= F.lit(start).cast("timestamp_ntz")
    zero = F.lit(0).cast(MONEY)
    agg = c.groupBy(base_key("base").alias("base_key")).agg(
        F.count_if(cur).alias("complaints"),
        F.coalesce(F.sum(F.when(cur, F.col("amount"))), zero).cast(MONEY).alias("amount"),
        F.count_if(~cur).alias("prev_complaints"),
        F.coalesce(F.sum(F.when(~cur, F.col("amount"))), zero).cast(MONEY).alias("prev_amount"))
    change = F.when(F.col("prev_complaints") > 0,
                    (F.col("complaints") - F.col("prev_complaints")) * 100
                    / F.col("prev_complaints"))
    return agg.select("base_key", "complaints", "amount", "prev_complaints", "prev_amount",
                      change.cast("double").alias("change_pct"))


def run_complaint_period_compare(spark: SparkSession, data_dir: str, start: str = "2024-06-01",
                                 end: str = "2024-07-01") -> DataFrame:
    return complaint_period_compare(read_table(spark, data_dir, "complaints_log"), start, end)


COMPLAINT_PERIOD_COMPARE_SQL = f"""
SELECT base_key, complaints, amount, prev_complaints, prev_amount,
       CASE WHEN prev_complaints > 0 THEN (complaints - prev_complaints) * 100 / prev_complaints END AS change_pct
FROM (SELECT {q.bk('base')} AS base_key,
        count(*) FILTER (WHERE registered_at >= TIMESTAMP '2024-06-01') AS complaints,
        CAST(coalesce(sum(amount) FILTER (WHERE registered_at >= TIMESTAMP '2024-06-01'), 0) AS DECIMAL(18,2)) AS amount,
        count(*) FILTER (WHERE registered_at < TIMESTAMP '2024-06-01') AS prev_complaints,
        CAST(coalesce(sum(amount) FILTER (WHERE registered_at < TIMESTAMP '2024-06-01'), 0) AS DECIMAL(18,2)) AS prev_amount
      FROM complaints_log WHERE registered_at >= TIMESTAMP '2024-05-02' AND registered_at < TIMESTAMP '2024-07-01'
      GROUP BY 1)
"""


def dense_daily_series(complaints: DataFrame) -> DataFrame:
    """Complaints and amounts per day from the first to the last day with a
    complaint; days without complaints are 0. Each day with complaints also
    emits the empty days up to the next one (``lead`` over the daily table:
    one row per day, bounded by the calendar), so the log is scanned once."""
    daily = (complaints.groupBy(F.to_date("registered_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("complaints"), F.sum("amount").alias("amount"))
             .where(F.col("day").isNotNull()))
    following = F.lead("day").over(Window.orderBy("day"))
    bounded = daily.withColumn("_until", F.coalesce(F.date_sub(following, 1), F.col("day")))
    filled = bounded.select("day", "complaints", "amount",
                            F.explode(F.sequence("day", "_until")).alias("d"))
    same = F.col("d") == F.col("day")
    return filled.select(
        F.col("d").alias("day"),
        F.when(same, F.col("complaints")).otherwise(F.lit(0)).cast("long").alias("complaints"),
        F.when(same, F.coalesce("amount", F.lit(0))).otherwise(F.lit(0)).cast(MONEY)
        .alias("amount"))


def run_dense_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense_daily_series(read_table(spark, data_dir, "complaints_log"))


DENSE_DAILY_SERIES_SQL = """
WITH d AS (SELECT CAST(registered_at AS DATE) AS day, count(*) AS n, sum(amount) AS a FROM complaints_log GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT s.day, coalesce(n, 0) AS complaints, CAST(coalesce(a, 0) AS DECIMAL(18,2)) AS amount
FROM s LEFT JOIN d ON s.day = d.day
"""
