"""Parcel table, fine refunds and claims by driver against their SQL, and their totals."""

import pytest
from pyspark.sql import functions as F

from table_compare import assert_same, duck
from waybill.plans import losses
from waybill.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_jobs_equal_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    con = duck(data)
    assert_same(losses.run_parcel_master(spark, data), con, losses.PARCEL_MASTER_SQL)
    assert_same(losses.run_fine_refund_claims(spark, data), con, losses.FINE_REFUND_CLAIMS_SQL)
    assert_same(losses.run_claims_by_driver(spark, data), con, losses.CLAIMS_BY_DRIVER_SQL)


def test_no_claim_or_problem_is_lost_and_repeats_change_no_refund(spark, odd):
    master = losses.run_parcel_master(spark, odd).agg(F.sum("problems"), F.sum("claims")).first()
    tables = [read_table(spark, odd, t).where("trim(shipment_id) != ''").count() for t in ("problem_scans", "claim_lines")]
    assert list(master) == tables
    parcels, deliveries, tracking = (read_table(spark, odd, t) for t in ("parcel_status", "deliveries", "parcel_tracking"))
    once = losses.fine_refunds(parcels, deliveries, tracking)
    twice = losses.fine_refunds(*[t.unionByName(t) for t in (parcels, deliveries, tracking)])
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty() and not once.isEmpty()
    assert once.where("refund > fine_charged").isEmpty()
