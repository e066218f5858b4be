"""The monthly indicator sheet of each base, computed from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import date_lit, parse_date_text, ts_ntz
from waybill.functions.flags import on_time
from waybill.functions.keys import base_key
from waybill.functions.money import parse_amount
from waybill.operators.conform import in_range, month_bounds, prune_months
from waybill.plans import sqlparts as q
from waybill.plans.claims import claim_date_sql, parsed_amount_sql
from waybill.sources.tables import read_table

MONEY = "decimal(18,2)"
MEASURES = {"due": "long", "on_time": "long", "retained": "long", "stalled": "long", "cost": MONEY, "complaints": "long"}


def base_indicator_board(deliveries: DataFrame, retained: DataFrame, parcels: DataFrame, claims: DataFrame,
                         complaints: DataFrame, month: str, retained_days: int = 10, stalled_days: int = 5) -> DataFrame:
    """Per base key in ``month`` (``YYYY-MM``): parcels due and their on-time rate; parcels
    retained for over ``retained_days`` on the month's latest list; parcels that had stood
    still for over ``stalled_days`` when the month ended; claim cost and complaints;
    and each of these per 1000 parcels due.

    A base appears if any of the five tables counts something for it; rates without
    parcels due are null. Each table is first summed up by itself, parcels once each,
    and these few rows meet in one shuffle by base.
    """
    first, last = month_bounds(month)
    end = F.date_add(date_lit(last), 1).cast("timestamp_ntz")

    latest = retained.where(in_range("snapshot_day", first, last)).agg(F.max("snapshot_day")).first()[0]
    held = retained.where((F.col("snapshot_day") == F.lit(latest)) & (F.col("days_retained") > retained_days))
    still = parcels.where(F.col("last_operation_at") < end - F.make_dt_interval(F.lit(stalled_days)))
    due = prune_months(deliveries, first, last).where(in_range("due_date", first, last))
    claimed = claims.where(parse_date_text("registered_text").between(date_lit(first), date_lit(last)))
    reported = complaints.where((F.col("registered_at") >= ts_ntz(f"{first} 00:00:00")) & (F.col("registered_at") < end))

    def summed(rows: DataFrame, base: str, **measures) -> DataFrame:
        """Sums per raw spelling of the base; measures of other tables are 0."""
        return rows.groupBy(F.col(base).alias("base")).agg(
            *[F.coalesce(measures.get(m, F.lit(0)), F.lit(0)).cast(t).alias(m) for m, t in MEASURES.items()])

    def distinct_parcels(rows: DataFrame, base: str) -> DataFrame:
        return rows.select(base_key(base).alias("base"), "shipment_id").distinct()

    n = F.count("shipment_id")
    parts = [summed(due, "base", due=F.count(F.lit(1)), on_time=F.count_if(on_time("on_time_flag"))),
             summed(distinct_parcels(held, "base"), "base", retained=n),
             summed(distinct_parcels(still, "latest_base"), "base", stalled=n),
             summed(claimed, "base", cost=F.sum(parse_amount("amount_text"))),
             summed(reported, "base", complaints=F.count(F.lit(1)))]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    board = every.groupBy(base_key("base").alias("base_key")).agg(
        *[F.sum(m).cast(t).alias(m) for m, t in MEASURES.items()]).where("base_key is not null")

    def per_k(measure: str):
        return F.try_divide(F.col(measure).cast("double") * 1000, F.col("due")).alias(f"{measure}_per_k")

    return board.select("base_key", "due", F.try_divide("on_time", "due").alias("sla"), "retained", "stalled", "cost",
                        "complaints", *[per_k(m) for m in ("retained", "stalled", "cost", "complaints")])


def run_base_indicator_board(spark: SparkSession, data_dir: str, month: str = "2024-06") -> DataFrame:
    """The month's indicator sheet: on-time rate, and trouble per 1000 parcels, per base."""
    tables = ("deliveries", "retained_parcels", "parcel_status", "claim_lines", "complaints_log")
    return base_indicator_board(*[read_table(spark, data_dir, t) for t in tables], month)


#: What :func:`run_base_indicator_board` returns for its default month, as SQL.
BASE_INDICATOR_BOARD_SQL = f"""
WITH parts AS (
  SELECT {q.bk('base')} AS base_key, count(*) AS due, count(*) FILTER ({'WHERE ' + q.on_time()}) AS good,
         0 AS retained, 0 AS stalled, 0::DECIMAL(18,2) AS cost, 0 AS complaints
  FROM deliveries WHERE due_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY 1
  UNION ALL
  SELECT {q.bk('base')}, 0, 0, count(DISTINCT shipment_id), 0, 0, 0 FROM retained_parcels
  WHERE days_retained > 10 AND snapshot_day = (SELECT max(snapshot_day) FROM retained_parcels
                                               WHERE snapshot_day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30') GROUP BY 1
  UNION ALL
  SELECT {q.bk('latest_base')}, 0, 0, 0, count(DISTINCT shipment_id), 0, 0 FROM parcel_status
  WHERE last_operation_at < TIMESTAMP '2024-06-26 00:00:00' GROUP BY 1
  UNION ALL
  SELECT {q.bk('base')}, 0, 0, 0, 0, coalesce(sum(amount), 0), 0 FROM {parsed_amount_sql('claim_lines')}
  WHERE {claim_date_sql('registered_text')} BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY 1
  UNION ALL
  SELECT {q.bk('base')}, 0, 0, 0, 0, 0, count(*) FROM complaints_log
  WHERE registered_at >= TIMESTAMP '2024-06-01' AND registered_at < TIMESTAMP '2024-07-01' GROUP BY 1),
b AS (SELECT base_key, sum(due)::BIGINT AS due, sum(good) AS good, sum(retained)::BIGINT AS retained,
             sum(stalled)::BIGINT AS stalled, sum(cost)::DECIMAL(18,2) AS cost, sum(complaints)::BIGINT AS complaints
      FROM parts WHERE base_key IS NOT NULL GROUP BY 1)
SELECT base_key, due, good / nullif(due, 0) AS sla, retained, stalled, cost, complaints,
       1000 * retained / nullif(due, 0) AS retained_per_k, 1000 * stalled / nullif(due, 0) AS stalled_per_k,
       1000 * cost::DOUBLE / nullif(due, 0) AS cost_per_k, 1000 * complaints / nullif(due, 0) AS complaints_per_k
FROM b
"""
