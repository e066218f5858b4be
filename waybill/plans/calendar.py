"""Reporting calendar: report-day choice and a business-calendar dimension.

Report days are a function of the run date only, so they are computed once
from the parameter (a handful of dates); the holiday rules are the same as
the column expressions in ``waybill.functions.calendar``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.calendar import EASTER_OFFSETS, FIXED_HOLIDAYS, day_type, is_holiday
from waybill.functions.dates import iso_week_label


def easter(year: int) -> dt.date:
    """Easter Sunday (anonymous Gregorian computus)."""
    a, b, c = year % 19, year // 100, year % 100
    d, e = divmod(b, 4)
    g = (8 * b + 13) // 25
    h = (19 * a + b - d - g + 15) % 30
    i, k = divmod(c, 4)
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = (a + 11 * h + 19 * l_) // 433
    month = (h + l_ - 7 * m + 90) // 25
    day = (h + l_ - 7 * m + 33 * month + 19) % 32
    return dt.date(year, month, day)


def holiday(day: dt.date, profile: str = "full") -> bool:
    if (day.month, day.day) in FIXED_HOLIDAYS:
        return True
    return (day - easter(day.year)).days in EASTER_OFFSETS[profile]


def report_day_candidates(as_of: str, profile: str = "full", max_tries: int = 15) -> list[str]:
    """Days a daily report run on ``as_of`` covers.

    Yesterday, or Friday to Sunday on Mondays. Holidays from Monday to
    Saturday are dropped; when nothing is left, the day before the earliest
    candidate is tried, up to ``max_tries`` times. Weekend runs cover nothing.
    """
    a = dt.date.fromisoformat(as_of)
    if a.weekday() >= 5:
        return []
    days = [a - dt.timedelta(days=n) for n in ((3, 2, 1) if a.weekday() == 0 else (1,))]
    for _ in range(max_tries):
        kept = [d for d in days if not (d.weekday() <= 5 and holiday(d, profile))]
        if kept:
            return [d.isoformat() for d in kept]
        days = [min(days) - dt.timedelta(days=1)]
    return []


def business_calendar(spark: SparkSession, start: str, end: str,
                      profile: str = "full") -> DataFrame:
    """One row per day in [start, end]: weekday, ISO week label, holiday flag
    and day type (holiday beats Sunday)."""
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    return days.select(
        "day", F.dayofweek("day").alias("day_of_week"), iso_week_label("day").alias("iso_week"),
        is_holiday("day", profile).alias("is_holiday"), day_type("day", profile).alias("day_type"))


def calendar_for(deliveries: DataFrame, profile: str = "full") -> DataFrame:
    """Business calendar spanning the due dates present in ``deliveries``."""
    span = deliveries.agg(F.min("due_date").alias("s"), F.max("due_date").alias("e"))
    days = span.select(F.explode(F.sequence("s", "e")).alias("day"))
    return days.select(
        "day", F.dayofweek("day").alias("day_of_week"), iso_week_label("day").alias("iso_week"),
        is_holiday("day", profile).alias("is_holiday"), day_type("day", profile).alias("day_type"))


def run_business_calendar(spark: SparkSession, data_dir: str, profile: str = "full") -> DataFrame:
    """The business calendar over the due dates of the delivery exports: the
    dimension daily reports join to for weekday, ISO week and special days."""
    from waybill.sources.tables import read_table
    return calendar_for(read_table(spark, data_dir, "deliveries"), profile)


def _business_calendar_sql() -> str:
    from waybill.plans import sqlparts as q
    return f"""
WITH s AS (SELECT min(due_date) AS s, max(due_date) AS e FROM deliveries),
d AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT day, CAST(dayofweek(day) + 1 AS INTEGER) AS day_of_week, strftime(day, '%G-W%V') AS iso_week,
       day IN {q.holidays_2024()} AS is_holiday,
       CASE WHEN day IN {q.holidays_2024()} THEN 'holiday' WHEN dayofweek(day) = 0 THEN 'sunday'
            ELSE 'weekday' END AS day_type
FROM d
"""


# Reference SQL for exports whose due dates lie in the first half of 2024
# (the holiday list is spelled out for that span).
BUSINESS_CALENDAR_SQL = _business_calendar_sql()
