"""Exports that arrive after their month was closed: add them to the stored months,
and see how much each month's on-time rate has moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import file_name_date
from waybill.functions.flags import on_time
from waybill.session import run_dir
from waybill.sinks.export_store import distinct_by_month, store_exports, stored_rows
from waybill.sources.tables import read_table


def merge_late_exports(deliveries: DataFrame, root: str) -> DataFrame:
    """Store each due month as its exports stood at the month's end, then add the late ones.

    An export is late for a month if its name holds a later day than the month's last,
    or none. Rows equal in every column count once, rows without due date not at all.
    Loading the same exports again, or in another order, leaves table and result as
    they are. Returns per ``due_month`` the late exports, the rows of both loads and in
    all, and the on-time rate before and after."""
    late = ~F.coalesce(file_name_date("source_file") <= F.last_day("due_date"), F.lit(False))
    rows = deliveries.where("due_date is not null").withColumn("version", F.lit(0).cast("long"))
    store_exports(distinct_by_month(rows.where(~late)), root, by_month=True)
    # Late rows are usually few. Shuffling them twice, the second time by month, costs less than
    # the second read of all deliveries that dealing them out by month in one shuffle takes.
    store_exports(rows.where(late).distinct(), root)

    # A month's export is late or not as a whole, so months are summed up from exports.
    per_export = stored_rows(rows, root).groupBy(
        F.trunc("due_date", "month").alias("due_month"), "source_file", late.alias("late")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(on_time("on_time_flag")).alias("good"))

    def total(column: str, when) -> F.Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))

    first, every = ~F.col("late"), F.lit(True)
    return per_export.groupBy("due_month").agg(
        F.count_if("late").alias("late_exports"), total("n", first).alias("rows_first"),
        total("n", F.col("late")).alias("rows_late"), total("n", every).alias("rows"),
        F.try_divide(total("good", first), total("n", first)).alias("rate_first"),
        F.try_divide(total("good", every), total("n", every)).alias("rate"))


def run_late_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all deliveries by due month, late exports last, with the change in each rate."""
    return merge_late_exports(read_table(spark, data_dir, "deliveries"), run_dir(spark, "late-exports"))


#: What :func:`run_late_export_merge` returns, as SQL.
LATE_EXPORT_MERGE_SQL = """
WITH d AS (
  SELECT DISTINCT *, coalesce(try_strptime(nullif(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), ''), '%Y-%m-%d'),
                              try_strptime(nullif(regexp_extract(source_file, '[0-9]{8}'), ''), '%d%m%Y')) AS day
  FROM deliveries WHERE due_date IS NOT NULL),
m AS (SELECT *, date_trunc('month', due_date)::DATE AS due_month, NOT coalesce(day::DATE <= last_day(due_date), FALSE) AS late,
             coalesce(upper(on_time_flag) = 'Y', FALSE) AS good FROM d)
SELECT due_month, count(DISTINCT source_file) FILTER (WHERE late) AS late_exports,
       count(*) FILTER (WHERE NOT late) AS rows_first, count(*) FILTER (WHERE late) AS rows_late, count(*) AS rows,
       avg(good::INT) FILTER (WHERE NOT late) AS rate_first, avg(good::INT) AS rate
FROM m GROUP BY due_month
"""
