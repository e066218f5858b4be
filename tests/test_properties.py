"""Properties that hold for any input: splits lose no row, enrichment keeps the
row count, streak lengths add up to the flagged days, and results do not
depend on how the input is partitioned or ordered."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from waybill.functions.keys import base_key
from waybill.plans import complaints, deliveries, indicators, kpis, parcels, retained, sla
from waybill.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_splits_lose_no_row(spark, data_dir):
    d = read_table(spark, data_dir, "deliveries")
    n = d.count()
    for flagged, flag in ((deliveries.child_parcel_split(d), "is_child"),
                          (deliveries.shift_exclusion_split(d), "removed")):
        counts = {r[flag]: r["count"] for r in flagged.groupBy(flag).count().collect()}
        assert None not in counts and sum(counts.values()) == n
    kept = deliveries.franchise_deliveries(d).count()
    dropped = d.where(~F.coalesce(base_key("base").startswith("F "), F.lit(False))).count()
    assert kept + dropped == n


def test_enrichment_keeps_row_count(spark, data_dir):
    d = read_table(spark, data_dir, "deliveries")
    registry = read_table(spark, data_dir, "base_registry")
    assert deliveries.base_enrichment(d, registry).count() == d.count()
    p = read_table(spark, data_dir, "parcel_status")
    report = parcels.stalled_report(p, read_table(spark, data_dir, "problem_scans"),
                                    read_table(spark, data_dir, "return_requests"), registry)
    assert report.count() == p.count()


def test_copies_and_funnel_add_up(spark, data_dir):
    d = read_table(spark, data_dir, "deliveries")
    assert deliveries.exact_duplicate_removal(d).agg(F.sum("copies")).first()[0] == d.count()
    funnel = retained.retained_funnel(*[read_table(spark, data_dir, t) for t in (
        "retained_parcels", "return_requests", "problem_scans", "custody_log")])
    counts = {r.stage: (r.removed, r.remaining) for r in retained.funnel_counts(funnel).collect()}
    assert counts["selected"][1] == funnel.count()
    assert counts["custody"][1] == funnel.where(F.col("removed_by").isNull()).count()
    assert sum(r for r, _ in counts.values()) + counts["custody"][1] == funnel.count()


def test_streak_lengths_sum_to_flagged_days(spark, data_dir):
    m = read_table(spark, data_dir, "base_day_metrics")
    days = indicators.flagged_days(m)
    per_key = indicators.collapse_streaks(m).groupBy("base_key").agg(F.sum("length").alias("s"))
    flagged = days.groupBy("base_key").agg(F.count(F.lit(1)).alias("n"))
    joined = per_key.join(flagged, per_key["base_key"].eqNullSafe(flagged["base_key"]), "full")
    assert joined.where(~F.col("s").eqNullSafe(F.col("n"))).count() == 0


def _reshuffled(df, n):
    """The same rows in another order and another number of partitions."""
    return df.repartition(n, F.xxhash64(*df.columns)).sortWithinPartitions(F.rand(7))


@pytest.mark.parametrize("job", [
    lambda d, r: sla.sla_summary(d),
    lambda d, r: sla.monthly_sla_report(d, r),
    lambda d, r: sla.sla_grid(d),
    lambda d, r: sla.volume_matrix(d),
    lambda d, r: sla.below_target(d),
    lambda d, r: sla.delivery_delay_quantiles(d),
    lambda d, r: kpis.delivery_kpis(kpis.delivery_daily(d)),
    lambda d, r: deliveries.earliest_delivery_per_shipment(d),
    lambda d, r: deliveries.unmapped_bases(d, r),
], ids=["sla_summary", "monthly_sla_report", "sla_grid", "volume_matrix", "below_target",
        "delay_quantiles", "delivery_kpis", "earliest_delivery", "unmapped_bases"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, job):
    d = read_table(spark, data_dir, "deliveries")
    r = read_table(spark, data_dir, "base_registry")
    _same(job(d, r), job(_reshuffled(d, 7), _reshuffled(r, 3)))


def test_complaint_jobs_do_not_depend_on_partitioning(spark, data_dir):
    c = read_table(spark, data_dir, "complaints_log")
    d = read_table(spark, data_dir, "deliveries")
    _same(complaints.complaint_rate(c, d),
          complaints.complaint_rate(_reshuffled(c, 5), _reshuffled(d, 3)))
    _same(complaints.dense_daily_series(c), complaints.dense_daily_series(_reshuffled(c, 6)))


def test_latest_export_rows_of_no_exports_is_empty(spark, data_dir):
    d = read_table(spark, data_dir, "deliveries")
    none = spark.createDataFrame([], d.schema)
    out = deliveries.latest_export_rows(none)
    assert out.columns == d.columns and out.count() == 0
