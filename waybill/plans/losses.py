"""What is known of each parcel in one row, fines to claim back, and claims by driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import elapsed_days, ts_ntz
from waybill.functions.keys import base_key, driver_key, is_child_parcel, shipment_key
from waybill.functions.money import parse_amount
from waybill.operators.events import last_return_state, problem_summary
from waybill.operators.rules import fine_expression
from waybill.plans import sqlparts as q
from waybill.plans.claims import parsed_amount_sql
from waybill.plans.parcels import AS_OF
from waybill.session import run_dir
from waybill.sinks.writers import read_back, write_table
from waybill.sources.tables import read_table

MONEY = "decimal(18,2)"
_AMOUNT = "coalesce(amount, 0)"


def parcel_master(deliveries: DataFrame, parcels: DataFrame, problems: DataFrame, returns: DataFrame,
                  claims: DataFrame) -> DataFrame:
    """One row per parcel that any of the five tables knows: first due day, first delivery
    and number of delivery times, last operation, problems, return state and claims.

    Each table is reduced to a row per parcel by itself, and these rows meet in one
    shuffle. Blank parcel numbers are left out; child parcels stay apart."""
    ship = shipment_key("shipment_id").alias("ship")
    parts = [
        deliveries.groupBy(ship).agg(F.min("due_date").alias("first_due"), F.min("delivered_at").alias("delivered_at"),
                                     F.count_distinct("delivered_at").alias("delivery_times")),
        parcels.groupBy(ship).agg(F.max("last_operation_at").alias("last_operation_at")),
        problem_summary(problems).withColumnRenamed("latest_problem", "last_problem"),
        returns.select(ship).distinct().join(last_return_state(returns), "ship", "left"),
        claims.groupBy(ship).agg(F.count(F.lit(1)).alias("claims"), F.sum(parse_amount("amount_text")).alias("claim_amount"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    # Every column comes from one table, so its only value is also its largest.
    known = rows.where("ship != ''").groupBy("ship").agg(*[F.max(c).alias(c) for c in rows.columns if c != "ship"])

    def count(c: str):
        return F.coalesce(c, F.lit(0)).cast("long").alias(c)

    return known.select(
        F.col("ship").alias("shipment_id"), "first_due", "delivered_at", count("delivery_times"), "last_operation_at",
        count("problems"), "last_problem", F.coalesce("return_state", F.lit("not_requested")).alias("return_state"),
        count("claims"), F.coalesce("claim_amount", F.lit(0)).cast(MONEY).alias("claim_amount"))


def run_parcel_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table with one row per parcel, and return it."""
    tables = ("deliveries", "parcel_status", "problem_scans", "return_requests", "claim_lines")
    master = parcel_master(*[read_table(spark, data_dir, t) for t in tables])
    return read_back(master, write_table(master, run_dir(spark, "parcel-master")))


#: What :func:`run_parcel_master` returns, as SQL.
PARCEL_MASTER_SQL = f"""
WITH d AS (SELECT trim(shipment_id) AS s, min(due_date) AS first_due, min(delivered_at) AS delivered_at,
                  count(DISTINCT delivered_at) AS delivery_times FROM deliveries GROUP BY 1),
p AS (SELECT trim(shipment_id) AS s, max(last_operation_at) AS last_operation_at FROM parcel_status GROUP BY 1),
b AS (SELECT trim(shipment_id) AS s, count(*) AS problems,
             arg_max(problem_type, (scanned_at, registered_at, problem_type)) AS last_problem FROM problem_scans GROUP BY 1),
r AS (SELECT trim(shipment_id) AS s, arg_max(trim(state), (coalesce(requested_at, TIMESTAMP '0001-01-01'),
             requested_at IS NOT NULL, trim(state))) AS st FROM return_requests WHERE state IS NOT NULL GROUP BY 1),
c AS (SELECT trim(shipment_id) AS s, count(*) AS claims, sum({_AMOUNT}) AS claim_amount
      FROM {parsed_amount_sql('claim_lines')} GROUP BY 1),
every AS (SELECT s FROM d UNION SELECT s FROM p UNION SELECT s FROM b UNION SELECT s FROM c
          UNION SELECT trim(shipment_id) FROM return_requests)
SELECT s AS shipment_id, first_due, delivered_at, coalesce(delivery_times, 0) AS delivery_times, last_operation_at,
       coalesce(problems, 0) AS problems, last_problem,
       coalesce(CASE st WHEN '待审核' THEN 'pending' WHEN '驳回' THEN 'refused' WHEN '已审核' THEN 'approved' END,
                'not_requested') AS return_state,
       coalesce(claims, 0) AS claims, coalesce(claim_amount, 0)::DECIMAL(18,2) AS claim_amount
FROM every LEFT JOIN d USING (s) LEFT JOIN p USING (s) LEFT JOIN b USING (s) LEFT JOIN r USING (s) LEFT JOIN c USING (s)
WHERE s <> ''
"""


def fine_refunds(parcels: DataFrame, deliveries: DataFrame, tracking: DataFrame, as_of: str = AS_OF,
                 min_age: int = 5) -> DataFrame:
    """Fined parcels that had been delivered before ``as_of``, and what was charged too much.

    A fine is due for the days until the earliest delivery at or after the parcel's last
    operation, recorded by either table. Repeated rows count once; parcels without
    such a delivery, or with nothing to refund, are left out."""
    end, moved = ts_ntz(as_of), F.col("last_operation_at")
    fined = parcels.distinct().select(
        shipment_key("shipment_id").alias("shipment_id"), "unit", base_key("latest_base").alias("base_key"),
        "last_operation_at", elapsed_days(moved, end).alias("age")).where(F.col("age") >= min_age)
    times = deliveries.select("shipment_id", "delivered_at").unionByName(
        tracking.select("shipment_id", F.col("signed_at").alias("delivered_at"))).where(F.col("delivered_at") < end)
    standstills = fined.select("shipment_id", "last_operation_at").distinct()
    ended = (standstills.join(times.select(shipment_key("shipment_id").alias("shipment_id"), "delivered_at"), "shipment_id")
             .where(F.col("delivered_at") >= moved).groupBy("shipment_id", "last_operation_at")
             .agg(F.min("delivered_at").alias("delivered_at")))
    until = elapsed_days(moved, F.col("delivered_at"))
    return (fined.join(ended, ["shipment_id", "last_operation_at"])
            .withColumns({"fine_charged": fine_expression("age"),
                          "fine_due": F.when(until >= min_age, fine_expression(until)).otherwise(0).cast("int")})
            .withColumn("refund", F.col("fine_charged") - F.col("fine_due")).where("refund > 0")
            .select("shipment_id", "unit", "base_key", "last_operation_at", "delivered_at", "fine_charged", "fine_due",
                    "refund"))


def run_fine_refund_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fines of delivered parcels, with the part to claim back."""
    return fine_refunds(*[read_table(spark, data_dir, t) for t in ("parcel_status", "deliveries", "parcel_tracking")])


def _fine_sql(age: str) -> str:
    return (f"CASE WHEN {age} >= 30 THEN 30 WHEN {age} >= 14 THEN 14 WHEN {age} >= 10 THEN 10 WHEN {age} >= 7 THEN 7 "
            f"WHEN {age} >= 5 THEN {age} ELSE 0 END")


#: What :func:`run_fine_refund_claims` returns, as SQL.
FINE_REFUND_CLAIMS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS i, *, {q.elapsed('last_operation_at')} AS age
           FROM (SELECT DISTINCT * FROM parcel_status)),
t AS (SELECT trim(shipment_id) AS s, delivered_at AS ended FROM deliveries
      UNION ALL SELECT trim(shipment_id), signed_at FROM parcel_tracking),
e AS (SELECT i, min(ended) AS ended FROM p JOIN t ON trim(shipment_id) = s AND ended >= last_operation_at
      WHERE ended < TIMESTAMP '2024-07-01' AND age >= 5 GROUP BY i),
f AS (SELECT trim(shipment_id) AS shipment_id, unit, {q.bk('latest_base')} AS base_key, last_operation_at, ended,
             {_fine_sql('age')} AS charged, {q.elapsed('last_operation_at', 'ended')} AS until FROM p JOIN e USING (i))
SELECT shipment_id, unit, base_key, last_operation_at, ended AS delivered_at, charged AS fine_charged,
       {_fine_sql('until')} AS fine_due, charged - {_fine_sql('until')} AS refund
FROM f WHERE charged > {_fine_sql('until')}
"""


def claims_with_driver(claims: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Claim lines of parent parcels with ``amount`` (unreadable ones 0) and the driver who
    delivered the parcel last, else any driver it was given to; the smallest key on ties."""
    own = claims.where(~is_child_parcel("shipment_id")).select(
        "*", shipment_key("shipment_id").alias("ship"),
        F.coalesce(parse_amount("amount_text"), F.lit(0)).cast(MONEY).alias("amount"))
    at = F.col("delivered_at")
    before_epoch = F.timestamp_diff("MICROSECOND", at, ts_ntz("1970-01-01 00:00:00"))  # latest first
    drivers = (deliveries.select(shipment_key("shipment_id").alias("ship"), driver_key("driver").alias("driver_key"),
                                 "delivered_at").where("driver_key is not null")
               .join(own.select("ship").distinct(), "ship", "left_semi").groupBy("ship")
               .agg(F.min(F.struct(at.isNull().alias("open"), before_epoch.alias("at"), "driver_key")).alias("best")))
    return own.join(drivers.select("ship", "best.driver_key"), "ship", "left").drop("ship")


def claims_by_driver(claimed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Claims, their amount, and the amount per 1000 parcels of each driver in ``claimed``
    (see :func:`claims_with_driver`); claims without a driver are one row without parcels."""
    costs = claimed.groupBy("driver_key").agg(F.count(F.lit(1)).alias("claims"), F.sum("amount").cast(MONEY).alias("amount"))
    parcels = (deliveries.groupBy(driver_key("driver").alias("driver_key"))
               .agg(F.count_distinct(shipment_key("shipment_id")).alias("parcels")))
    return costs.join(parcels, "driver_key", "left").select(
        "driver_key", "claims", "amount", "parcels",
        F.try_divide(F.col("amount").cast("double") * 1000, F.col("parcels")).alias("cost_per_k"))


def run_claims_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all claims with their driver, and return the cost per driver."""
    deliveries = read_table(spark, data_dir, "deliveries")
    claimed = claims_with_driver(read_table(spark, data_dir, "claim_lines"), deliveries)
    return claims_by_driver(read_back(claimed, write_table(claimed, run_dir(spark, "claims-with-driver"))), deliveries)


#: What :func:`run_claims_by_driver` returns, as SQL.
CLAIMS_BY_DRIVER_SQL = f"""
WITH d AS (SELECT trim(shipment_id) AS s, {q.dk('driver')} AS k, delivered_at FROM deliveries),
best AS (SELECT s, k FROM d WHERE k IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY s ORDER BY delivered_at DESC NULLS LAST, k) = 1),
c AS (SELECT k, count(*) AS claims, sum({_AMOUNT})::DECIMAL(18,2) AS amount
      FROM {parsed_amount_sql('claim_lines')} LEFT JOIN best ON trim(shipment_id) = best.s WHERE NOT {q.is_child()} GROUP BY k),
n AS (SELECT k, count(DISTINCT s) AS parcels FROM d WHERE k IS NOT NULL GROUP BY k)
SELECT c.k AS driver_key, claims, amount, parcels, 1000 * amount::DOUBLE / parcels AS cost_per_k FROM c LEFT JOIN n ON c.k = n.k
"""
