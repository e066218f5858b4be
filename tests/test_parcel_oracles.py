"""Stalled and retained parcel jobs against their reference SQL (sf0.01)."""

import pytest

from table_compare import assert_same, duck
from waybill.plans import parcels as pc
from waybill.plans import retained as rt

CASES = {
    "parcel_aging": (pc.run_parcel_aging, pc.PARCEL_AGING_SQL,
                     ["shipment_id", "last_operation_at", "elapsed_days", "calendar_days"]),
    "parcel_problem_summary": (pc.run_parcel_problem_summary, pc.PARCEL_PROBLEM_SUMMARY_SQL,
                               ["shipment_id", "last_operation", "last_operation_at",
                                "latest_base", "problems", "latest_problem"]),
    "parcel_return_state": (pc.run_parcel_return_state, pc.PARCEL_RETURN_STATE_SQL,
                            ["shipment_id", "latest_base", "return_state"]),
    "classify_transit": (pc.run_classify_transit, pc.CLASSIFY_TRANSIT_SQL,
                         ["shipment_id", "latest_base", "next_stop", "age", "transit"]),
    "assess_fines": (pc.run_assess_fines, pc.ASSESS_FINES_SQL,
                     ["shipment_id", "latest_base", "unit", "age", "fine"]),
    "fines_summary": (pc.run_fines_summary, pc.FINES_SUMMARY_SQL,
                      ["part", "unit", "base_key", "coordinator", "parcels", "fines"]),
    "aging_profile": (pc.run_aging_profile, pc.AGING_PROFILE_SQL,
                      ["unit", "age_band", "rows", "orders", "problem_share", "mean_age",
                       "median_age"]),
    "stalled_snapshot_history": (pc.run_stalled_snapshot_history,
                                 pc.STALLED_SNAPSHOT_HISTORY_SQL, None),
    "retained_parcel_report": (rt.run_retained_parcel_report, rt.RETAINED_PARCEL_REPORT_SQL,
                               rt.RETAINED_COLUMNS),
    "retained_funnel_counts": (rt.run_retained_funnel_counts, rt.RETAINED_FUNNEL_COUNTS_SQL,
                               ["stage", "removed", "remaining"]),
    "retained_snapshot_read": (rt.run_retained_snapshot_read, rt.RETAINED_SNAPSHOT_READ_SQL,
                               rt.RETAINED_COLUMNS),
    "retained_snapshot_diff": (rt.run_retained_snapshot_diff, rt.RETAINED_SNAPSHOT_DIFF_SQL,
                               ["base_key", "previous", "today", "delta", "rising_rank",
                                "falling_rank"]),
    "retained_week_compare": (rt.run_retained_week_compare, rt.RETAINED_WEEK_COMPARE_SQL,
                              ["base_key", "total_a", "total_b", "critical_a", "critical_b",
                               "delta", "change_pct", "index_b", "rank"]),
    "retained_grid": (rt.run_retained_grid, rt.RETAINED_GRID_SQL,
                      ["base_key", "period", "parcels"]),
}


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, con, name):
    job, sql, columns = CASES[name]
    assert_same(job(spark, sf01), con, sql, columns)
