"""On-time report for the running week: Monday up to yesterday, without public
holidays, and Sunday apart from the other days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.calendar import is_holiday, is_sunday
from waybill.functions.flags import on_time
from waybill.functions.keys import base_key
from waybill.operators.dims import checked_broadcast, coordinator_by_key
from waybill.session import run_dir
from waybill.sinks.writers import read_back, write_table
from waybill.sources.tables import read_table


def week_to_date_report(deliveries: DataFrame, registry: DataFrame, as_of: dt.date) -> DataFrame:
    """Per part (``mon_sat`` or ``sunday``) and base key: coordinator, rows,
    on-time and late rows, and on-time rate. Holidays from Monday to Friday are left out. No report is due on weekends, so it
    is empty then. Rows are counted per raw spelling before keys are normalised."""
    yesterday = as_of - dt.timedelta(days=1)
    monday = yesterday - dt.timedelta(days=yesterday.weekday())
    due = F.col("due_date")
    days = due.between(F.lit(monday), F.lit(yesterday)) & F.lit(as_of.weekday() < 5)
    counts = (deliveries.where(days & ~(is_holiday(due, "statutory") & (F.weekday(due) < 5)))
              .groupBy(F.when(is_sunday(due), "sunday").otherwise("mon_sat").alias("part"), "base")
              .agg(F.count(F.lit(1)).alias("total"), F.count_if(on_time("on_time_flag")).alias("on_time"))
              .groupBy("part", base_key("base").alias("base_key"))
              .agg(F.sum("total").alias("total"), F.sum("on_time").alias("on_time")))
    return counts.join(checked_broadcast(coordinator_by_key(registry)), "base_key", "left").select(
        "part", "base_key", "coordinator", "total", "on_time", (F.col("total") - F.col("on_time")).alias("late"),
        (F.col("on_time") / F.col("total")).alias("sla"))


def bases_without_coordinator(report: DataFrame) -> DataFrame:
    return report.where(F.col("coordinator").isNull()).select("base_key").distinct()


def run_week_to_date_report(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Write the two parts to folders of their own, and the bases that nobody
    coordinates beside them; return both parts."""
    report = week_to_date_report(read_table(spark, data_dir, "deliveries"),
                                 read_table(spark, data_dir, "base_registry"), as_of)
    out = run_dir(spark, "week-to-date")
    written = read_back(report, write_table(report, f"{out}/report", partition_by=["part"]))
    write_table(bases_without_coordinator(written), f"{out}/bases_without_coordinator")
    return written


def _week_to_date_report_sql() -> str:
    from waybill.plans import sqlparts as q
    return f"""
WITH d AS (
  SELECT CASE WHEN dayofweek(due_date) = 0 THEN 'sunday' ELSE 'mon_sat' END AS part, {q.bk('base')} AS base_key,
         count(*) AS total, count(*) FILTER (WHERE {q.on_time()}) AS on_time
  FROM deliveries
  WHERE due_date BETWEEN DATE '2024-03-25' AND DATE '2024-03-31' AND due_date <> DATE '2024-03-29' GROUP BY 1, 2)
SELECT part, base_key, coordinator, total, on_time, total - on_time AS late, on_time / total AS sla
FROM d LEFT JOIN {q.coordinators()} USING (base_key)
"""


#: What :func:`run_week_to_date_report` returns by default, as SQL.
WEEK_TO_DATE_REPORT_SQL = _week_to_date_report_sql()
