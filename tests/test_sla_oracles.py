"""Delivery and SLA jobs against their reference SQL on the sf0.01 tables."""

import pytest

from table_compare import assert_same, duck
from waybill.plans import calendar as business_calendar
from waybill.plans import deliveries as dl
from waybill.plans import sla

CASES = {
    "business_calendar": (business_calendar.run_business_calendar,
                          business_calendar.BUSINESS_CALENDAR_SQL,
                          ["day", "day_of_week", "iso_week", "is_holiday", "day_type"]),
    "sla_summary": (sla.run_sla_summary, sla.SLA_SUMMARY_SQL,
                    ["base_key", "total", "on_time", "late", "sla"]),
    "sla_from_dates": (sla.run_sla_from_dates, sla.SLA_FROM_DATES_SQL,
                       ["base_key", "total", "delivered", "on_time", "late", "pending", "sla"]),
    "sla_distinct": (sla.run_sla_distinct, sla.SLA_DISTINCT_SQL,
                     ["base_key", "shipments", "on_time", "late", "sla"]),
    "sla_sunday_split": (sla.run_sla_sunday_split, sla.SLA_SUNDAY_SPLIT_SQL,
                         ["base_key", "day_type", "total", "on_time", "late", "sla"]),
    "sla_vs_target": (sla.run_sla_vs_target, sla.SLA_VS_TARGET_SQL,
                      ["due_date", "total", "on_time", "sla_pct", "special", "target", "met"]),
    "sla_bands": (sla.run_sla_bands, sla.SLA_BANDS_SQL,
                  ["due_date", "base_key", "total", "on_time", "sla", "band"]),
    "coordinator_daily_sla": (sla.run_coordinator_daily_sla, sla.COORDINATOR_DAILY_SLA_SQL,
                              ["due_date", "coordinator", "total", "on_time", "sla", "bases"]),
    "sla_rollup": (sla.run_sla_rollup, sla.SLA_ROLLUP_SQL,
                   ["level", "coordinator", "base_key", "bases", "total", "on_time",
                    "sla_weighted", "sla_mean"]),
    "top_bottom_bases": (sla.run_top_bottom_bases, sla.TOP_BOTTOM_BASES_SQL,
                         ["side", "position", "base_key", "total", "sla"]),
    "below_target": (sla.run_below_target, sla.BELOW_TARGET_SQL,
                     ["level", "base_key", "driver_key", "total", "on_time", "sla"]),
    "worst_per_coordinator": (sla.run_worst_per_coordinator, sla.WORST_PER_COORDINATOR_SQL,
                              ["coordinator", "base_rank", "base_key", "base_sla", "driver_rank",
                               "driver_key", "driver_sla"]),
    "sla_grid": (sla.run_sla_grid, sla.SLA_GRID_SQL,
                 ["base_key", "period", "total", "on_time", "sla"]),
    "volume_matrix": (sla.run_volume_matrix, sla.VOLUME_MATRIX_SQL,
                      ["base_key", "period", "parcels"]),
    "driver_scorecard": (sla.run_driver_scorecard, sla.DRIVER_SCORECARD_SQL,
                         ["driver_key", "rows", "shipments", "on_time", "late", "rate"]),
    "period_over_period": (sla.run_period_over_period, sla.PERIOD_OVER_PERIOD_SQL,
                           ["base_key", "total", "on_time", "sla", "prev_total", "prev_on_time",
                            "prev_sla", "sla_change"]),
    "sla_alerts": (sla.run_sla_alerts, sla.SLA_ALERTS_SQL,
                   ["base_key", "alert", "sla", "prev_sla"]),
    "same_day_status": (sla.run_same_day_status, sla.SAME_DAY_STATUS_SQL,
                        ["coordinator", "delivered", "en_route", "on_floor", "total", "sla"]),
    "sunday_deliveries": (sla.run_sunday_deliveries, sla.SUNDAY_DELIVERIES_SQL,
                          ["base_key", "orders", "drivers", "days"]),
    "monthly_sla_report": (sla.run_monthly_sla_report, sla.MONTHLY_SLA_REPORT_SQL,
                           ["base_key", "coordinator", "total", "on_time", "late", "sla", "band",
                            "prior_sla", "rank"]),
    "delivery_slice": (dl.run_delivery_slice, dl.DELIVERY_SLICE_SQL, None),
    "franchise_deliveries": (dl.run_franchise_deliveries, dl.FRANCHISE_DELIVERIES_SQL, None),
    "child_parcel_split": (dl.run_child_parcel_split, dl.CHILD_PARCEL_SPLIT_SQL, None),
    "shift_exclusion_split": (dl.run_shift_exclusion_split, dl.SHIFT_EXCLUSION_SPLIT_SQL, None),
    "exact_duplicate_removal": (dl.run_exact_duplicate_removal, dl.EXACT_DUPLICATE_REMOVAL_SQL,
                                None),
    "earliest_delivery_per_shipment": (dl.run_earliest_delivery_per_shipment,
                                       dl.EARLIEST_DELIVERY_PER_SHIPMENT_SQL, None),
    "base_enrichment": (dl.run_base_enrichment, dl.BASE_ENRICHMENT_SQL, None),
    "unmapped_bases": (dl.run_unmapped_bases, dl.UNMAPPED_BASES_SQL,
                       ["base_key", "rows", "raw_spellings"]),
    "driver_watchlist_matches": (dl.run_driver_watchlist_matches,
                                 dl.DRIVER_WATCHLIST_MATCHES_SQL, None),
    "normalized_base_names": (dl.run_normalized_base_names, dl.NORMALIZED_BASE_NAMES_SQL,
                              ["base", "base_key", "rows"]),
    "swap_style_base_names": (dl.run_swap_style_base_names, dl.SWAP_STYLE_BASE_NAMES_SQL,
                              ["base", "swapped", "rows"]),
    "driver_key_map": (dl.run_driver_key_map, dl.DRIVER_KEY_MAP_SQL,
                       ["driver_key", "spellings", "rows", "bases"]),
    "export_file_dates": (dl.run_export_file_dates, dl.EXPORT_FILE_DATES_SQL,
                          ["source_file", "file_date", "rows", "min_due", "max_due", "late_rows"]),
    "export_load_ledger": (dl.run_export_load_ledger, dl.EXPORT_LOAD_LEDGER_SQL,
                           ["source_file", "rows", "month_rows", "status"]),
    "latest_export_rows": (dl.run_latest_export_rows, dl.LATEST_EXPORT_ROWS_SQL, None),
    "fallback_period": (dl.run_fallback_period, dl.FALLBACK_PERIOD_SQL,
                        ["start_day", "end_day", "rows", "shifted"]),
    "report_month": (dl.run_report_month, dl.REPORT_MONTH_SQL,
                     ["month_start", "month_end", "prior_start", "prior_end", "rows"]),
    "report_days": (dl.run_report_days, dl.REPORT_DAYS_SQL, ["day", "rows"]),
    "per_base_extracts": (dl.run_per_base_extracts, dl.PER_BASE_EXTRACTS_SQL,
                          ["safe_name", "rows"]),
    "chunked_export": (dl.run_chunked_export, dl.CHUNKED_EXPORT_SQL, ["chunk", "rows"]),
}


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, con, name):
    job, sql, columns = CASES[name]
    assert_same(job(spark, sf01), con, sql, columns)
