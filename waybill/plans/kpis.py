"""Delivery KPIs from daily aggregates.

The delivery exports are first reduced to one row per parcel (shipment and
due date), then to daily counts per (day, base, product, shift): the
``delivery_daily`` table dashboards slice. KPI rates are ratios of sums over
any dimension of that table, 0 when nothing was due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.conform import delivery_facts, normalized_counts
from waybill.sources.tables import read_table

# Why a parcel was not delivered, as tracking records it.
CAUSES = {"undelivered_customer": "INSUCESSO - CLIENTE", "undelivered_problem": "PACOTE PROBLEMÁTICO"}

COUNTS = ["due", "first_attempt", "on_time", "late", *CAUSES, "undelivered_unrecorded", "signed_by_15h"]


def delivery_daily(deliveries: DataFrame, tracking: DataFrame | None = None, cutoff_hour: int = 15) -> DataFrame:
    """Daily parcel counts per (day, base_key, product, shift).

    Per parcel: attempts are its distinct export files; a first-attempt
    delivery is delivered in a single export file; on time when delivered and any
    row's flag is ``Y``; late when delivered and not on time; signed by the cut-off when
    its earliest delivery is on the due date before ``cutoff_hour``.
    Undelivered parcels are split by the cause in their ``tracking`` row (that of
    the parent for child parcels): the customer, a problem with the parcel, or
    none on record, which is also where parcels without tracking go.

    Only "one file" versus "several files" matters, so the attempt count is
    the comparison of the smallest and largest hash of a file name: a plain partial
    aggregate instead of a distinct count, which would expand every row."""
    d = delivery_facts(deliveries)
    first = F.struct(F.col("delivered_at").isNull().alias("u"), F.col("delivered_at").alias("at"),
                     F.col("source_file").alias("sf"), F.col("file_row").alias("fr"),
                     "base", "product", "shift")
    file = F.xxhash64("source_file")
    p = d.groupBy("ship", "due_date").agg(
        F.min(first).alias("p"), (F.min(file) == F.max(file)).alias("single_file"),
        F.max("is_on_time").alias("on_time_row")).select(
        "ship", F.col("due_date").alias("day"), "p.base", "p.product", "p.shift", F.col("p.at").alias("at"),
        "single_file", "on_time_row")
    if tracking is None:
        p = p.withColumn("cause", F.lit(None).cast("string"))
    else:
        parcel = F.substring_index(F.trim("shipment_id"), "-", 1)
        causes = (tracking.where("undelivered_cause is not null")
                  .groupBy(parcel.alias("tracked"), F.col("due_date").alias("tracked_day"))
                  .agg(F.min(F.upper(F.trim("undelivered_cause"))).alias("cause")))
        p = p.join(causes, (F.substring_index("ship", "-", 1) == F.col("tracked"))
                   & (F.col("day") == F.col("tracked_day")), "left")
    delivered = F.col("at").isNotNull()
    unrecorded = ~F.coalesce(F.col("cause").isin(*CAUSES.values()), F.lit(False))
    # The base key is normalised per (day, spelling, product, shift), not per row.
    return normalized_counts(p, {
        "due": None,
        "first_attempt": delivered & F.col("single_file"),
        "on_time": delivered & F.col("on_time_row"),
        "late": delivered & ~F.col("on_time_row"),
        **{name: ~delivered & (F.col("cause") == cause) for name, cause in CAUSES.items()},
        "undelivered_unrecorded": ~delivered & unrecorded,
        "signed_by_15h": delivered & (F.to_date("at") == F.col("day")) & (F.hour("at") < cutoff_hour),
    }, keys=["day", "product", "shift"]).select("day", "base_key", "product", "shift", *COUNTS)


def delivery_kpis(daily: DataFrame, dims=("base_key",)) -> DataFrame:
    """KPI counts and rates over ``dims`` of the daily table; rates are 0
    when nothing was due."""
    agg = daily.groupBy(*dims).agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])
    due = F.col("due")

    def rate(c):
        return F.coalesce(F.try_divide(F.col(c), due), F.lit(0.0)).cast("double")

    undelivered = sum((F.col(c) for c in CAUSES), F.col("undelivered_unrecorded"))
    return agg.select(
        *dims, *COUNTS,
        rate("on_time").alias("on_time_rate"), rate("first_attempt").alias("first_attempt_rate"),
        rate("late").alias("late_rate"),
        F.coalesce(F.try_divide(undelivered, due), F.lit(0.0)).cast("double")
        .alias("undelivered_rate"),
        rate("signed_by_15h").alias("signed_by_15h_rate"))


def run_delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per base over all deliveries."""
    return delivery_kpis(delivery_daily(read_table(spark, data_dir, "deliveries"),
                                        read_table(spark, data_dir, "parcel_tracking")))
