"""Stalled-parcel jobs: age, action status, transit, returns, fines and the
backlog profile.

Parcels are joined to per-shipment event summaries (one row per shipment),
so each join keeps the parcel row count. Age and every rule are single
expressions; the whole report is one projection after the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.dates import calendar_days, elapsed_days, ts_ntz
from waybill.functions.keys import base_key, shipment_key
from waybill.operators.dims import checked_broadcast, coordinator_by_key, registry_by_key
from waybill.operators.events import last_return_state, problem_summary
from waybill.operators.rules import (fine_expression, return_override_expression,
                                     status_expression, transit_expression)
from waybill.plans import sqlparts as q
from waybill.session import cut_lineage
from waybill.sources.tables import read_table

AS_OF = "2024-07-01 00:00:00"


def with_age(parcels: DataFrame, as_of: str = AS_OF) -> DataFrame:
    return parcels.withColumn("age", elapsed_days("last_operation_at", ts_ntz(as_of)))


# ---------------------------------------------------------------- aging

def parcel_aging(parcels: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Elapsed whole days (null as 0) and calendar days (null kept)."""
    t = ts_ntz(as_of)
    return parcels.select("shipment_id", "last_operation_at",
                          elapsed_days("last_operation_at", t).alias("elapsed_days"),
                          calendar_days("last_operation_at", t).cast("int").alias("calendar_days"))


def run_parcel_aging(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return parcel_aging(read_table(spark, data_dir, "parcel_status"), as_of)


PARCEL_AGING_SQL = f"""
SELECT shipment_id, last_operation_at, {q.elapsed('last_operation_at')} AS elapsed_days,
       CAST(DATE '2024-07-01' - CAST(last_operation_at AS DATE) AS INTEGER) AS calendar_days
FROM parcel_status
"""


# ---------------------------------------------------------------- enrichment

def parcel_problem_summary(parcels: DataFrame, problems: DataFrame) -> DataFrame:
    """Per parcel row: problem event count (0 when none) and latest problem
    type (``-`` when none)."""
    s = problem_summary(problems)
    p = parcels.withColumn("ship", shipment_key("shipment_id"))
    return p.join(s, "ship", "left").select(
        "shipment_id", "last_operation", "last_operation_at", "latest_base",
        F.coalesce("problems", F.lit(0)).cast("long").alias("problems"),
        F.coalesce("latest_problem", F.lit("-")).alias("latest_problem"))


def run_parcel_problem_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcel_problem_summary(read_table(spark, data_dir, "parcel_status"),
                                  read_table(spark, data_dir, "problem_scans"))


PARCEL_PROBLEM_SUMMARY_SQL = """
WITH s AS (SELECT trim(shipment_id) AS ship, count(*) AS problems,
                  arg_max(problem_type, (scanned_at, registered_at, problem_type)) AS latest_problem
           FROM problem_scans WHERE shipment_id IS NOT NULL GROUP BY 1)
SELECT p.shipment_id, p.last_operation, p.last_operation_at, p.latest_base,
       coalesce(s.problems, 0) AS problems, coalesce(s.latest_problem, '-') AS latest_problem
FROM parcel_status p LEFT JOIN s ON trim(p.shipment_id) = s.ship
"""


def parcel_return_state(parcels: DataFrame, returns: DataFrame) -> DataFrame:
    """Per parcel row: the last return request state as pending, refused,
    approved, or not_requested."""
    r = last_return_state(returns)
    p = parcels.withColumn("ship", shipment_key("shipment_id"))
    return p.join(r, "ship", "left").select(
        "shipment_id", "latest_base",
        F.coalesce("return_state", F.lit("not_requested")).alias("return_state"))


def run_parcel_return_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcel_return_state(read_table(spark, data_dir, "parcel_status"),
                               read_table(spark, data_dir, "return_requests"))


PARCEL_RETURN_STATE_SQL = """
WITH r AS (SELECT trim(shipment_id) AS ship,
                  arg_max(trim(state), (coalesce(requested_at, TIMESTAMP '0001-01-01'), requested_at IS NOT NULL, trim(state))) AS st
           FROM return_requests WHERE state IS NOT NULL GROUP BY 1)
SELECT p.shipment_id, p.latest_base,
       coalesce(CASE r.st WHEN '待审核' THEN 'pending' WHEN '驳回' THEN 'refused'
                           WHEN '已审核' THEN 'approved' END, 'not_requested') AS return_state
FROM parcel_status p LEFT JOIN r ON trim(p.shipment_id) = r.ship
"""


# ---------------------------------------------------------------- rules

def classify_transit(parcels: DataFrame, hubs=(), destinations=(), as_of: str = AS_OF) -> DataFrame:
    """Transit label of dispatched parcels: in transit or overdue for an
    arrival scan; reverse lanes between depots have their own labels."""
    p = with_age(parcels, as_of)
    return p.select("shipment_id", "latest_base", "next_stop", "age",
                    transit_expression("last_operation", "latest_base", "next_stop", "age",
                                       hubs, destinations).alias("transit"))


def run_classify_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_transit(read_table(spark, data_dir, "parcel_status"))


CLASSIFY_TRANSIT_SQL = f"""
SELECT shipment_id, latest_base, next_stop, {q.elapsed('last_operation_at')} AS age,
  CASE WHEN coalesce(lower(trim(last_operation)) = 'expedição', false) = false THEN ''
       WHEN coalesce(starts_with(latest_base, 'CD '), false) AND coalesce(starts_with(next_stop, 'CD '), false)
         THEN CASE WHEN {q.elapsed('last_operation_at')} >= 3 THEN 'reverse_overdue' ELSE 'reverse_in_transit' END
       WHEN {q.elapsed('last_operation_at')} >= 3 THEN 'missing_arrival_scan' ELSE 'in_transit' END AS transit
FROM parcel_status
"""


def classify_status(parcels: DataFrame, problems: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Action status per parcel from last scan, problem and age (ordered rule
    groups). The problem is the parcel's own problem name, else the latest
    problem type scanned for it."""
    p = with_age(parcel_problem_summary_full(parcels, problems), as_of)
    problem = F.coalesce("problem_name", F.when(F.col("latest_problem") != "-",
                                                F.col("latest_problem")))
    return p.select("shipment_id", "last_operation", "latest_base", "unit", "age",
                    problem.alias("problem"),
                    status_expression("last_operation", problem, "age", "latest_base",
                                      "unit").alias("status"))


def parcel_problem_summary_full(parcels: DataFrame, problems: DataFrame) -> DataFrame:
    """All parcel columns plus problem count and latest problem type."""
    s = problem_summary(problems)
    p = parcels.withColumn("ship", shipment_key("shipment_id"))
    return (p.join(s, "ship", "left")
            .withColumn("problems", F.coalesce("problems", F.lit(0)).cast("long"))
            .withColumn("latest_problem", F.coalesce("latest_problem", F.lit("-"))))


def run_classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_status(read_table(spark, data_dir, "parcel_status"),
                           read_table(spark, data_dir, "problem_scans"))


def return_override(parcels: DataFrame, problems: DataFrame, returns: DataFrame,
                    as_of: str = AS_OF) -> DataFrame:
    """Status after return requests: any return state replaces it, an
    approved return out for delivery gets its own label, and an approved
    return clears the transit label."""
    return stalled_report(parcels, problems, returns, None, as_of).select(
        "shipment_id", "last_operation", "status_before", "return_state", "status", "transit")


def run_return_override(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_override(read_table(spark, data_dir, "parcel_status"),
                           read_table(spark, data_dir, "problem_scans"),
                           read_table(spark, data_dir, "return_requests"))


# ---------------------------------------------------------------- fines

def assess_fines(parcels: DataFrame, as_of: str = AS_OF, min_age: int = 5) -> DataFrame:
    """Fine per parcel aged ``min_age`` days or more (repeats kept)."""
    p = with_age(parcels, as_of).where(F.col("age") >= min_age)
    return p.select("shipment_id", "latest_base", "unit", "age", fine_expression("age").alias("fine"))


def run_assess_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    return assess_fines(read_table(spark, data_dir, "parcel_status"))


_FINE_SQL = ("CAST(CASE WHEN a >= 30 THEN 30 WHEN a >= 14 THEN 14 WHEN a >= 10 THEN 10 "
             "WHEN a >= 7 THEN 7 WHEN a >= 2 THEN a ELSE 0 END AS INTEGER)")

ASSESS_FINES_SQL = f"""
SELECT shipment_id, latest_base, unit, a AS age, {_FINE_SQL} AS fine
FROM (SELECT *, {q.elapsed('last_operation_at')} AS a FROM parcel_status) WHERE a >= 5
"""


def fines_summary(parcels: DataFrame, registry: DataFrame, as_of: str = AS_OF,
                  overdue: int = 15, top: int = 3) -> DataFrame:
    """Fine totals per unit; per unit its ``top`` costliest bases; parcels
    over ``overdue`` days and their fines per coordinator."""
    f = assess_fines(parcels, as_of).withColumn("base_key", base_key("latest_base"))
    # One aggregate of the parcels at (unit, base key), overdue parcels as
    # extra columns; every part of the summary is derived from it. It is
    # checkpointed (bounded by units x bases) so the parcels are scanned
    # once, not once per part.
    overdue_rows = F.col("age") > overdue
    per_base = cut_lineage(f.groupBy("unit", "base_key").agg(
        F.count(F.lit(1)).alias("parcels"), F.sum("fine").cast("long").alias("fines"),
        F.count_if(overdue_rows).alias("late_parcels"),
        F.sum(F.when(overdue_rows, F.col("fine"))).cast("long").alias("late_fines")))
    unit = per_base.groupBy("unit").agg(F.sum("parcels").alias("parcels"),
                                        F.sum("fines").alias("fines")).select(
        F.lit("unit").alias("part"), "unit", F.lit(None).cast("string").alias("base_key"),
        F.lit(None).cast("string").alias("coordinator"), "parcels", "fines")
    w = Window.partitionBy("unit").orderBy(F.col("fines").desc(), F.col("base_key").asc())
    unit_base = (per_base.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top)
                 .select(F.lit("unit_base").alias("part"), "unit", "base_key",
                         F.lit(None).cast("string").alias("coordinator"), "parcels", "fines"))
    late = (per_base.where(F.col("late_parcels") > 0).groupBy("base_key")
            .agg(F.sum("late_parcels").alias("parcels"), F.sum("late_fines").alias("fines"))
            .join(checked_broadcast(coordinator_by_key(registry)), "base_key", "left")
            .groupBy("coordinator").agg(F.sum("parcels").alias("parcels"),
                                        F.sum("fines").alias("fines"))
            .select(F.lit("coordinator").alias("part"), F.lit(None).cast("string").alias("unit"),
                    F.lit(None).cast("string").alias("base_key"), "coordinator", "parcels",
                    "fines"))
    return unit.unionByName(unit_base).unionByName(late)


def run_fines_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fines_summary(read_table(spark, data_dir, "parcel_status"),
                         read_table(spark, data_dir, "base_registry"))


FINES_SUMMARY_SQL = f"""
WITH f AS (SELECT unit, {q.bk('latest_base')} AS base_key, a, {_FINE_SQL} AS fine
           FROM (SELECT *, {q.elapsed('last_operation_at')} AS a FROM parcel_status) WHERE a >= 5),
pb AS (SELECT unit, base_key, count(*) AS parcels, sum(fine)::BIGINT AS fines FROM f GROUP BY 1, 2)
SELECT 'unit' AS part, unit, NULL::VARCHAR AS base_key, NULL::VARCHAR AS coordinator,
       sum(parcels)::BIGINT AS parcels, sum(fines)::BIGINT AS fines FROM pb GROUP BY unit
UNION ALL
SELECT 'unit_base', unit, base_key, NULL, parcels, fines FROM (
  SELECT *, row_number() OVER (PARTITION BY unit ORDER BY fines DESC, base_key) AS r FROM pb) WHERE r <= 3
UNION ALL
SELECT 'coordinator', NULL, NULL, c.coordinator, count(*), sum(fine)::BIGINT
FROM f LEFT JOIN {q.coordinators()} c ON f.base_key = c.base_key WHERE a > 15 GROUP BY c.coordinator
"""


# ---------------------------------------------------------------- profile

AGE_BANDS = [("0-2", 0, 2), ("3-5", 3, 5), ("6-10", 6, 10), ("11-20", 11, 20), ("21+", 21, None)]


def age_band(age) -> F.Column:
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = (F.col(age) >= lo) if hi is None else F.col(age).between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def aging_profile(parcels: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Backlog profile per (unit, age band): rows, distinct orders, problem
    share, mean and median age.

    The median is exact without collecting a group: ages are counted per
    (unit, band, age) -- a small histogram -- and the lower middle value is
    the first age whose running count reaches half of the group."""
    p = with_age(parcels, as_of).withColumn("age_band", age_band("age"))
    per_ship = p.groupBy("unit", "age_band", shipment_key("shipment_id").alias("ship")).agg(
        F.count(F.lit(1)).alias("n"), F.count("problem_name").alias("with_problem"),
        F.sum("age").alias("age_sum"))
    stats = per_ship.groupBy("unit", "age_band").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("orders"),
        F.sum("with_problem").alias("with_problem"), F.sum("age_sum").alias("age_sum"))
    hist = p.groupBy("unit", "age_band", "age").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("unit", "age_band").orderBy("age").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("n").over(w)).withColumn(
        "total", F.sum("n").over(Window.partitionBy("unit", "age_band")))
    median = (hist.where(F.col("cum") * 2 >= F.col("total"))
              .groupBy("unit", "age_band").agg(F.min("age").alias("median_age")))
    return stats.join(median, ["unit", "age_band"]).select(
        "unit", "age_band", "rows", "orders",
        (F.col("with_problem") / F.col("rows")).alias("problem_share"),
        (F.col("age_sum") / F.col("rows")).alias("mean_age"),
        F.col("median_age").cast("int").alias("median_age"))


def run_aging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return aging_profile(read_table(spark, data_dir, "parcel_status"))


AGING_PROFILE_SQL = f"""
WITH p AS (SELECT *, {q.elapsed('last_operation_at')} AS age FROM parcel_status),
b AS (SELECT *, CASE WHEN age BETWEEN 0 AND 2 THEN '0-2' WHEN age BETWEEN 3 AND 5 THEN '3-5'
                     WHEN age BETWEEN 6 AND 10 THEN '6-10' WHEN age BETWEEN 11 AND 20 THEN '11-20'
                     WHEN age >= 21 THEN '21+' END AS age_band FROM p)
SELECT unit, age_band, count(*) AS rows, count(DISTINCT trim(shipment_id)) AS orders,
       count(problem_name) / count(*) AS problem_share, avg(age) AS mean_age,
       CAST(quantile_disc(age, 0.5) AS INTEGER) AS median_age
FROM b GROUP BY 1, 2
"""


# ---------------------------------------------------------------- whole report

SPLITS = ("0-4", "5+", "incomplete_goods")


def stalled_report(parcels: DataFrame, problems: DataFrame, returns: DataFrame,
                   registry: DataFrame | None, as_of: str = AS_OF, hubs=(),
                   destinations=()) -> DataFrame:
    """Stalled parcels with age, action status, transit label, return state,
    problem summary, coordinator and branch, fine and age split.

    Two left joins on the trimmed shipment id against one-row-per-shipment
    summaries, one broadcast lookup, then a single projection."""
    p = parcels.withColumn("ship", shipment_key("shipment_id"))
    p = (p.join(problem_summary(problems), "ship", "left")
         .join(last_return_state(returns), "ship", "left"))
    p = with_age(p, as_of).withColumn("problems", F.coalesce("problems", F.lit(0)).cast("long"))
    p = p.withColumn("latest_problem", F.coalesce("latest_problem", F.lit("-")))
    p = p.withColumn("return_state", F.coalesce("return_state", F.lit("not_requested")))
    problem = F.coalesce("problem_name", F.when(F.col("latest_problem") != "-",
                                                F.col("latest_problem")))
    p = p.withColumn("status_before", status_expression("last_operation", problem, "age",
                                                        "latest_base", "unit"))
    p = p.withColumn("status", return_override_expression("status_before", "return_state",
                                                          "last_operation"))
    transit = transit_expression("last_operation", "latest_base", "next_stop", "age", hubs,
                                 destinations)
    approved = F.col("status").isin("return_approved", "return_approved_en_route")
    p = p.withColumn("transit", F.when(approved, F.lit("")).otherwise(transit))
    p = p.withColumn("fine", F.when(F.col("age") >= 5, fine_expression("age")).otherwise(0))
    incomplete = F.coalesce(problem == "Mercadoria incompleta", F.lit(False))
    p = p.withColumn("split", F.when(incomplete, "incomplete_goods")
                     .when(F.col("age") >= 5, "5+").otherwise("0-4"))
    p = p.withColumn("base_key", base_key("latest_base"))
    if registry is not None:
        dim = registry_by_key(registry).select("base_key", "coordinator", "branch")
        p = p.join(checked_broadcast(dim), "base_key", "left")
    else:
        p = p.withColumn("coordinator", F.lit(None).cast("string")).withColumn(
            "branch", F.lit(None).cast("string"))
    return p.select("shipment_id", "unit", "latest_base", "base_key", "coordinator", "branch",
                    "last_operation", "last_operation_at", "age", "status_before", "status",
                    "transit", "return_state", "problems", "latest_problem", "fine", "split")


def run_stalled_parcel_report(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Build the report and write it split by age bucket (0-4 days, 5+ days,
    incomplete goods), one folder per split."""
    from waybill.session import run_dir
    from waybill.sinks.writers import read_back, write_table
    out = out_dir or run_dir(spark, "stalled_parcel_report")
    report = stalled_report(read_table(spark, data_dir, "parcel_status"),
                            read_table(spark, data_dir, "problem_scans"),
                            read_table(spark, data_dir, "return_requests"),
                            read_table(spark, data_dir, "base_registry"))
    write_table(report, f"{out}/report", partition_by=["split"])
    return read_back(report, f"{out}/report")


# ---------------------------------------------------------------- history

def stalled_snapshot(parcels: DataFrame, day: str = "2024-07-01") -> DataFrame:
    """The day's snapshot: exact repeats collapsed, shipment id trimmed."""
    return parcels.distinct().select(
        F.lit(day).cast("date").alias("snapshot_day"),
        shipment_key("shipment_id").alias("shipment_id"), "last_operation",
        "last_operation_at", "unit", "latest_base", "next_stop", "problem_name")


def append_snapshot(snapshot: DataFrame, history_path: str) -> DataFrame:
    """Write the snapshot's day partition into the history; writing the same
    day again replaces that partition only (dynamic partition overwrite)."""
    from waybill.sinks.writers import read_back, write_table
    write_table(snapshot, history_path, partition_by=["snapshot_day"])
    return read_back(snapshot, history_path)


def run_stalled_snapshot_history(spark: SparkSession, data_dir: str, day: str = "2024-07-01",
                                 history_path: str | None = None) -> DataFrame:
    """Append the stalled-parcel export as the ``day`` snapshot of a dated
    history (one row per parcel and day; loading the same day again replaces
    it) and return that day's rows."""
    from waybill.session import run_dir
    path = history_path or run_dir(spark, "stalled_snapshot_history") + "/history"
    snap = stalled_snapshot(read_table(spark, data_dir, "parcel_status"), day)
    hist = append_snapshot(snap, path)
    return (hist.where(F.col("snapshot_day") == F.lit(day).cast("date"))
            .select(*snap.columns))


STALLED_SNAPSHOT_HISTORY_SQL = """
SELECT DATE '2024-07-01' AS snapshot_day, trim(shipment_id) AS shipment_id, last_operation,
       last_operation_at, unit, latest_base, next_stop, problem_name
FROM (SELECT DISTINCT * FROM parcel_status)
"""
