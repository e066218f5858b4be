"""Stage lead times: mean time per delivery stage and their total, and two
periods side by side.

``tracked_stages`` measures the stages from the recorded events of each parcel. The
other jobs take parcels with one numeric column per stage, all in the same unit.
One job counts missing stage values as zero, the other ignores them; both
are available through ``null_as_zero``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.keys import base_key
from waybill.sources.tables import read_table

STAGES = ("transit", "processing", "last_leg")

# The events between which each stage lies.
EVENTS = ("dispatched_at", "hub_arrived_at", "out_for_delivery_at", "signed_at")


def tracked_stages(tracking: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Hours that each tracked parcel spent in each stage, with its base and month due.

    Transit lasts from dispatch to arrival at the hub, processing until the parcel
    leaves the delivery base, the last leg until it is signed for. A stage is unknown
    (null) when one of its two times is missing or they are out of order. Repeated
    rows count once: a parcel's event is its earliest recorded time. The base is that of
    the parcel's earliest delivery (of children too), else of any of its rows; tracked
    parcels without deliveries keep a null base."""
    parcel = F.substring_index(F.trim("shipment_id"), "-", 1).alias("shipment_id")
    events = tracking.groupBy(parcel, "due_date").agg(*[F.min(e).alias(e) for e in EVENTS])
    bases = deliveries.groupBy(parcel, "due_date").agg(F.coalesce(
        F.min_by("base", F.when(F.col("base").isNotNull(), F.col("delivered_at"))), F.min("base")).alias("base"))

    def hours(start: str, end: str):
        spent = F.timestamp_diff("SECOND", F.col(start), F.col(end)) / 3600
        return F.when(spent >= 0, spent)

    return events.join(bases, ["shipment_id", "due_date"], "left").select(
        "shipment_id", base_key("base").alias("base"), F.date_format("due_date", "yyyy-MM").alias("month"),
        *[hours(start, end).alias(stage) for stage, start, end in zip(STAGES, EVENTS, EVENTS[1:])])


def stage_lead_times(parcels: DataFrame, by=("base",), stages=STAGES,
                     null_as_zero: bool = False, id_col: str = "shipment_id") -> DataFrame:
    """Per group: parcels (distinct ids), mean of each stage and the total of
    the stage means."""
    vals = {s: (F.coalesce(F.col(s), F.lit(0.0)) if null_as_zero else F.col(s)) for s in stages}
    agg = parcels.groupBy(*by).agg(
        F.count_distinct(id_col).alias("parcels"),
        *[F.avg(v).alias(f"mean_{s}") for s, v in vals.items()])
    total = sum((F.coalesce(F.col(f"mean_{s}"), F.lit(0.0)) for s in stages), F.lit(0.0))
    return agg.withColumn("mean_total", total)


def lead_time_compare(parcels: DataFrame, period_col: str, a, b, by=("base",), stages=STAGES,
                      null_as_zero: bool = False, id_col: str = "shipment_id") -> DataFrame:
    """Two periods side by side per group with volume and stage deltas; a
    group missing from one side has nulls there and null deltas."""
    from waybill.session import cut_lineage
    # Both sides come from one aggregate (groups x 2 rows), checkpointed so
    # the parcels are scanned once.
    both = cut_lineage(stage_lead_times(parcels.where(F.col(period_col).isin(a, b)),
                                        (*by, period_col), stages, null_as_zero, id_col))
    cols = ["parcels"] + [f"mean_{s}" for s in stages] + ["mean_total"]
    left = both.where(F.col(period_col) == a).select(
        *[F.col(k).alias(f"_ka_{k}") for k in by], *[F.col(c).alias(f"{c}_a") for c in cols])
    right = both.where(F.col(period_col) == b).select(
        *[F.col(k).alias(f"_kb_{k}") for k in by], *[F.col(c).alias(f"{c}_b") for c in cols])
    cond = [F.col(f"_ka_{k}").eqNullSafe(F.col(f"_kb_{k}")) for k in by]
    joined = left.join(right, cond, "full")
    keys = [F.coalesce(f"_ka_{k}", f"_kb_{k}").alias(k) for k in by]
    return joined.select(
        *keys, *[F.col(f"{c}_a") for c in cols], *[F.col(f"{c}_b") for c in cols],
        *[(F.col(f"{c}_b") - F.col(f"{c}_a")).alias(f"delta_{c}") for c in cols])


def run_stage_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours per stage and in all, per base, over all tracked parcels."""
    return stage_lead_times(tracked_stages(read_table(spark, data_dir, "parcel_tracking"),
                                           read_table(spark, data_dir, "deliveries")))


def run_lead_time_compare(spark: SparkSession, data_dir: str, a: str = "2024-05", b: str = "2024-06") -> DataFrame:
    """Parcels and mean hours per stage and base in two months, and the change."""
    tracking, deliveries = (read_table(spark, data_dir, t).where(F.date_format("due_date", "yyyy-MM").isin(a, b))
                            for t in ("parcel_tracking", "deliveries"))
    return lead_time_compare(tracked_stages(tracking, deliveries), "month", a, b)
