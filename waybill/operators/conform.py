"""Derived columns shared by the delivery jobs.

Each helper only adds expressions; Catalyst prunes the ones a job does not
use, so the Parquet scan still reads only the columns the job needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.flags import excluded_shift, on_time
from waybill.functions.keys import base_key, driver_key, shipment_key

DELIVERY_COLUMNS = ["shipment_id", "base", "regional", "driver", "city", "due_date",
                    "delivered_at", "on_time_flag", "shift", "product", "source_file",
                    "file_row"]


def delivery_facts(deliveries: DataFrame) -> DataFrame:
    """Deliveries plus ``base_key``, ``driver_key``, ``ship`` (trimmed id),
    ``is_on_time`` and ``is_excluded`` (excluded shift)."""
    return deliveries.select(
        "*",
        base_key("base").alias("base_key"),
        driver_key("driver").alias("driver_key"),
        shipment_key("shipment_id").alias("ship"),
        on_time("on_time_flag").alias("is_on_time"),
        excluded_shift("shift").alias("is_excluded"),
    )


def month_bounds(month: str) -> tuple[str, str]:
    """First and last day of a ``YYYY-MM`` month, as ISO strings."""
    year, mon = (int(x) for x in month.split("-")[:2])
    first = dt.date(year, mon, 1)
    nxt = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return first.isoformat(), (nxt - dt.timedelta(days=1)).isoformat()


def prior_month(month: str) -> str:
    year, mon = (int(x) for x in month.split("-")[:2])
    return f"{year - (mon == 1):04d}-{(mon - 2) % 12 + 1:02d}"


def in_range(col: str, first: str, last: str):
    """Inclusive date range on a date column; a literal range the scan can use."""
    return F.col(col).between(F.lit(first).cast("date"), F.lit(last).cast("date"))


# Month partition column of a landed delivery table (``yyyy-MM`` text).
MONTH_PARTITION = "due_month"


def prune_months(df: DataFrame, first: str, last: str,
                 partition_col: str = MONTH_PARTITION) -> DataFrame:
    """``df`` limited to the months of the inclusive day range [first, last]
    on its month partition column when it has one, so that Spark skips whole
    month folders of a landed table instead of opening every file; a table
    without that column passes through unchanged. Spark does not derive this
    filter from a range on the day column, so the caller keeps its own day
    filter as well."""
    if partition_col not in df.columns:
        return df
    return df.where(F.col(partition_col).between(F.lit(first[:7]), F.lit(last[:7])))


def sla_columns(total: str = "total", on_time_col: str = "on_time"):
    """``late`` and ``sla`` from total and on-time counts."""
    return [(F.col(total) - F.col(on_time_col)).alias("late"),
            (F.col(on_time_col) / F.col(total)).alias("sla")]


def normalized_counts(d: DataFrame, counts: dict, keys=(), normalized=None) -> DataFrame:
    """Row counts per group, with normalised keys computed once per raw value
    instead of once per row.

    ``counts`` maps an output name to a boolean Column (rows where it is true
    are counted) or None (every row). ``keys`` are grouping columns kept as
    they are; ``normalized`` maps an output key name to ``(raw column,
    function)`` -- by default the base key of ``base``. Rows are first
    counted per raw value (a cheap hash key, combined on the map side); the
    regex normalisation then runs on those grouped rows, whose number is
    bounded by spellings x keys rather than by rows, and the counts are
    summed per normalised key."""
    normalized = normalized or {"base_key": ("base", base_key)}
    raw_cols = [raw for raw, _ in normalized.values()]
    raw = d.groupBy(*keys, *raw_cols).agg(*[
        (F.count(F.lit(1)) if c is None else F.count_if(c)).alias(n) for n, c in counts.items()])
    return raw.groupBy(*keys, *[fn(raw).alias(name) for name, (raw, fn) in normalized.items()]).agg(
        *[F.sum(n).cast("long").alias(n) for n in counts])
