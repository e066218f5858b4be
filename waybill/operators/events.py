"""Per-shipment reductions of event tables (problems, returns, custody).

Event tables are reduced to one row per trimmed shipment id *before* they are
joined to parcels: the aggregate combines on the map side, so a shipment with
a huge number of events (or a hot placeholder id) never reaches a join as
many rows, and the join stays one-to-one on the parcel side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.keys import shipment_key
from waybill.operators.rules import return_state_code


def problem_summary(problems: DataFrame) -> DataFrame:
    """Per shipment: event count and the latest problem type (greatest
    scan time, then registration time, then type)."""
    latest = F.struct("scanned_at", "registered_at", "problem_type")
    return (problems.where(F.col("shipment_id").isNotNull())
            .groupBy(shipment_key("shipment_id").alias("ship"))
            .agg(F.count(F.lit(1)).alias("problems"), F.max(latest).alias("_l"))
            .select("ship", "problems", F.col("_l.problem_type").alias("latest_problem")))


def last_return_state(returns: DataFrame) -> DataFrame:
    """Per shipment: the state of the latest request that has a state (null
    request time sorts earliest; ties by greatest state), as a code."""
    latest = F.struct("requested_at", F.trim("state").alias("state"))
    return (returns.where(F.col("state").isNotNull())
            .groupBy(shipment_key("shipment_id").alias("ship"))
            .agg(F.max(latest).alias("_l"))
            .select("ship", return_state_code("_l.state").alias("return_state")))


def earliest(events: DataFrame, ts_col: str, name: str) -> DataFrame:
    """Per shipment: the earliest non-null ``ts_col``."""
    return (events.where(F.col(ts_col).isNotNull() & F.col("shipment_id").isNotNull())
            .groupBy(shipment_key("shipment_id").alias("ship"))
            .agg(F.min(ts_col).alias(name)))
