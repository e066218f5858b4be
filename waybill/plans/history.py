"""Event history of parcels: every recorded event in time order, with the wait
since the one before, to find where parcels lose time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.keys import shipment_key
from waybill.sources.tables import read_table

_TRACKED = {"dispatched": "dispatched_at", "hub_arrived": "hub_arrived_at",
            "out_for_delivery": "out_for_delivery_at", "signed": "signed_at"}


def parcel_event_history(tracking: DataFrame, problems: DataFrame, returns: DataFrame,
                         custody: DataFrame) -> DataFrame:
    """Events of every parcel in ``tracking``: ``seq`` from 1, time, event,
    detail and hours since the event before. Events without a time are left
    out, and equal ones count once. The tracking table is read once for its four
    events; other tables are cut down to tracked parcels before the sort."""
    own = tracking.select(
        shipment_key("shipment_id").alias("shipment_id"),
        F.explode(F.array(*[F.struct(F.col(at).alias("event_at"), F.lit(event).alias("event"))
                            for event, at in _TRACKED.items()])).alias("e")).select(
        "shipment_id", "e.*", F.lit(None).cast("string").alias("detail"))

    def events(table, at, event, detail):
        return table.select(shipment_key("shipment_id").alias("shipment_id"), F.col(at).alias("event_at"),
                            F.lit(event).alias("event"), detail.cast("string").alias("detail"))

    others = (events(problems, "scanned_at", "problem", F.col("problem_type"))
              .unionByName(events(returns, "requested_at", "return_request", F.col("state")))
              .unionByName(events(custody, "registered_at", "custody", F.lit(None))))
    tracked = tracking.select(shipment_key("shipment_id").alias("shipment_id"))
    every = (own.unionByName(others.join(tracked, "shipment_id", "left_semi"))
             .where(F.col("event_at").isNotNull()).distinct())
    in_time = Window.partitionBy("shipment_id").orderBy("event_at", "event", "detail")
    micros = F.unix_micros(F.col("event_at").cast("timestamp"))
    return every.select("shipment_id", F.row_number().over(in_time).alias("seq"), "event_at", "event", "detail",
                        ((micros - F.lag(micros).over(in_time)) / 3.6e9).alias("wait_hours"))


def run_parcel_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcel_event_history(*[read_table(spark, data_dir, name) for name in
                                  ("parcel_tracking", "problem_scans", "return_requests", "custody_log")])


#: What :func:`run_parcel_event_history` returns, as SQL.
PARCEL_EVENT_HISTORY_SQL = """
WITH e AS (
  SELECT trim(shipment_id) AS shipment_id, dispatched_at AS event_at, 'dispatched' AS event, NULL AS detail
  FROM parcel_tracking
  UNION SELECT trim(shipment_id), hub_arrived_at, 'hub_arrived', NULL FROM parcel_tracking
  UNION SELECT trim(shipment_id), out_for_delivery_at, 'out_for_delivery', NULL FROM parcel_tracking
  UNION SELECT trim(shipment_id), signed_at, 'signed', NULL FROM parcel_tracking
  UNION SELECT trim(shipment_id), scanned_at, 'problem', problem_type FROM problem_scans
  UNION SELECT trim(shipment_id), requested_at, 'return_request', state FROM return_requests
  UNION SELECT trim(shipment_id), registered_at, 'custody', NULL FROM custody_log)
SELECT shipment_id, row_number() OVER w AS seq, event_at, event, detail,
       (epoch_us(event_at) - lag(epoch_us(event_at)) OVER w) / 3.6e9 AS wait_hours
FROM e WHERE event_at IS NOT NULL AND shipment_id IN (SELECT trim(shipment_id) FROM parcel_tracking)
WINDOW w AS (PARTITION BY shipment_id ORDER BY event_at, event, detail NULLS FIRST)
"""
