"""Option lists for the filters of the stalled-parcel panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import calendar_days, ts_ntz
from waybill.functions.keys import base_key
from waybill.plans import sqlparts as q
from waybill.plans.parcels import AS_OF
from waybill.sources.tables import read_table


def _upper(c):
    return F.upper(F.trim(c))


#: The panel's filters, in the order in which they narrow each other, and their values.
FILTERS = {"unit": ("unit", _upper), "base": ("latest_base", base_key), "operation": ("last_operation", _upper),
           "problem": ("problem_name", _upper)}


def filter_options(parcels: DataFrame, start: str, end: str, min_age: int,
                   chosen: dict[str, list[str]], as_of: str = AS_OF) -> DataFrame:
    """Each filter's options with the parcels behind them (``filter``, ``option``, ``parcels``).

    Parcels last moved in [``start``, ``end``) and have stood still for at least
    ``min_age`` calendar days. A filter offers the values among the parcels that pass
    the filters before it; its own choice and later ones don't matter. A filter
    without chosen values lets everything pass. All lists come from one scan."""
    moved = F.col("last_operation_at")
    rows = parcels.where((moved >= ts_ntz(start)) & (moved < ts_ntz(end))
                         & (calendar_days(moved, ts_ntz(as_of)) >= min_age))
    rows = rows.select(F.trim("shipment_id").alias("parcel"), *[rule(F.col(c)).alias(f) for f, (c, rule) in FILTERS.items()])
    offered, passing = [], F.lit(True)
    for name, (_, rule) in FILTERS.items():
        offered.append(F.when(passing & (F.col(name) != ""), F.struct(F.lit(name).alias("filter"), F.col(name).alias("option"))))
        if chosen.get(name):
            wanted = F.transform(F.array(*[F.lit(v) for v in chosen[name]]), rule)
            passing = passing & F.coalesce(F.array_contains(wanted, F.col(name)), F.lit(False))
    return (rows.select("parcel", F.explode(F.array_compact(F.array(*offered))).alias("o"))
            .groupBy("o.filter", "o.option").agg(F.count_distinct("parcel").alias("parcels")))


def run_backlog_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Options for June's parcels at three units whose last scan was a problem."""
    return filter_options(read_table(spark, data_dir, "parcel_status"), "2024-06-01 00:00:00", "2024-07-01 00:00:00", 5,
                          {"unit": ["GP", "SUL", "NE"], "operation": ["Bipe de pacote problemático"]})


#: What :func:`run_backlog_filter_options` returns, as SQL.
BACKLOG_FILTER_OPTIONS_SQL = f"""
WITH p AS (SELECT trim(shipment_id) AS parcel, upper(trim(unit)) AS unit, {q.bk('latest_base')} AS base,
                  upper(trim(last_operation)) AS operation, upper(trim(problem_name)) AS problem
           FROM parcel_status
           WHERE last_operation_at >= TIMESTAMP '2024-06-01' AND last_operation_at < TIMESTAMP '2024-07-01'
             AND DATE '2024-07-01' - CAST(last_operation_at AS DATE) >= 5),
u AS (SELECT * FROM p WHERE unit IN ('GP', 'SUL', 'NE')),
o AS (SELECT 'unit' AS filter, unit AS option, parcel FROM p UNION ALL SELECT 'base', base, parcel FROM u
      UNION ALL SELECT 'operation', operation, parcel FROM u
      UNION ALL SELECT 'problem', problem, parcel FROM u WHERE operation = 'BIPE DE PACOTE PROBLEMÁTICO')
SELECT filter, option, count(DISTINCT parcel) AS parcels FROM o WHERE option <> '' GROUP BY 1, 2
"""
