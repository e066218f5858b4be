"""Probe, route edit, parcel history and member jobs against their reference SQL."""

import pytest
from table_compare import assert_same, duck

from waybill.plans import history, members, probes, routes, weekly

CASES = {
    "probe_health": (probes.run_probe_health, probes.PROBE_HEALTH_SQL),
    "probe_recent_alerts": (probes.run_probe_recent_alerts, probes.PROBE_RECENT_ALERTS_SQL),
    "port_timeline": (probes.run_port_timeline, probes.PORT_TIMELINE_SQL),
    "replace_route_stops": (routes.run_replace_route_stops, routes.REPLACE_ROUTE_STOPS_SQL),
    "parcel_event_history": (history.run_parcel_event_history, history.PARCEL_EVENT_HISTORY_SQL),
    "member_base_extract": (members.run_member_base_extract, members.MEMBER_BASE_EXTRACT_SQL),
    "week_to_date_report": (weekly.run_week_to_date_report, weekly.WEEK_TO_DATE_REPORT_SQL),
}


@pytest.mark.parametrize("tables", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql)
