"""Claim, complaint and indicator jobs against their reference SQL (sf0.01)."""

import pytest

from table_compare import assert_same, duck
from waybill.plans import routes as rs


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


ROUTE_CASES = {
    "address_coverage": (rs.run_address_coverage, rs.ADDRESS_COVERAGE_SQL,
                         ["city", "stops", "addresses", "routes"]),
    "prepare_stops": (rs.run_prepare_stops, rs.PREPARE_STOPS_SQL,
                      ["route_id", "order_ref", "stop_no", "status", "full_address", "label"]),
    "route_progress": (rs.run_route_progress, rs.ROUTE_PROGRESS_SQL,
                       ["route_status", "stop_status", "routes", "stops"]),
    "drop_point_counts": (rs.run_drop_point_counts, rs.DROP_POINT_COUNTS_SQL,
                          ["state", "status", "points", "prospectors", "bases"]),
    "points_in_areas": (rs.run_points_in_areas, rs.POINTS_IN_AREAS_SQL,
                        ["area", "points", "bases"]),
}


@pytest.mark.parametrize("name", sorted(ROUTE_CASES))
def test_route_jobs_match_reference_sql(spark, sf01, con, name):
    job, sql, columns = ROUTE_CASES[name]
    assert_same(job(spark, sf01), con, sql, columns)
