"""Jobs whose result is not stated in SQL: estimates are checked against the
exact values within their stated error, the KPI table against a brute-force
computation over built rows."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from table_compare import duck
from waybill.plans import kpis, sla
from waybill.plans.sqlparts import bk
from waybill.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_estimate_within_five_percent(spark, data_dir):
    got = {r.base_key: (r.rows, r.shipments_est)
           for r in sla.run_approx_distinct_shipments(spark, data_dir).collect()}
    exact = duck(data_dir).execute(f"""
        SELECT {bk('base')} AS k, count(*), count(DISTINCT trim(shipment_id)) FROM deliveries GROUP BY 1
    """).fetchall()
    assert len(got) == len(exact)
    for key, rows, distinct in exact:
        g_rows, est = got[key]
        assert g_rows == rows
        assert abs(est - distinct) <= 0.05 * distinct, (key, est, distinct)


def test_delay_quantiles_rank_within_one_percent(spark, data_dir):
    got = {r.base_key: r for r in sla.run_delivery_delay_quantiles(spark, data_dir).collect()}
    delays = defaultdict(list)
    for key, delay in duck(data_dir).execute(f"""
            SELECT {bk('base')}, CAST(delivered_at AS DATE) - due_date FROM deliveries
            WHERE delivered_at IS NOT NULL""").fetchall():
        delays[key].append(delay)
    assert set(got) == set(delays)
    for key, values in delays.items():
        n = len(values)
        row = got[key]
        assert row.delivered == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            below = sum(x < v for x in values)
            at_or_below = sum(x <= v for x in values)
            target = q * n
            # The value's rank range must come within 1% of n of the exact rank.
            assert below - 0.01 * n <= target <= at_or_below + 0.01 * n, (key, q, v)


# Made-up delivery rows for the test: repeated exports, second attempts,
# blank and missing drivers, odd flags, a padded waybill and a null base.
ROWS = [
    # shipment, base, driver, due, delivered_at, flag, shift, product, file, row
    ("100", "ba-sp", "D1 | 9", "2024-03-04", "2024-03-04 10:00", "Y", "1Rit", "std", "f1", 1),
    ("100", "ba-sp", "D1 | 9", "2024-03-04", "2024-03-04 10:00", "Y", "1Rit", "std", "f1", 1),
    ("101", "BA_SP", "D2", "2024-03-04", "2024-03-04 16:30", "y", "1Rit", "std", "f1", 2),
    ("102", "BA-SP", "D2", "2024-03-04", None, "N", "1Rit", "std", "f1", 3),
    ("102", "BA-SP", "D2", "2024-03-04", "2024-03-06 09:00", "N", "2Rit", "std", "f3", 1),
    ("103", "BA-SP", None, "2024-03-04", None, None, None, "std", "f1", 4),
    ("104", " BA-SP", "  ", "2024-03-05", None, "", "1Rit", "exp", "f2", 1),
    (" 105", "BA-SP", "d3  ", "2024-03-05", None, " Y ", "1Rit", "exp", "f2", 2),
    ("105", "BA-SP", "d3", "2024-03-05", None, "N", "1Rit", "exp", "f4", 1),
    ("106", "BA-SP", "d3", "2024-03-05", "2024-03-05 14:59", "S", "0Rit", "exp", "f2", 3),
    ("107", None, "D4", "2024-03-05", "2024-03-05 08:00", "Y", "1Rit", None, "f2", 4),
    ("108", "CC-RJ", "D5", "2024-03-06", None, "N", "1Rit", "std", "f3", 2),
    ("108", "CC-RJ", "D5", "2024-03-06", "2024-03-06 11:00", "N", "1Rit", "std", "f5", 1),
    ("110-002", "CC-RJ", "D5", "2024-03-06", None, "N", "1Rit", "std", "f3", 4),
    ("109", "CC-RJ", "D5", "2024-03-06", "2024-03-07 10:00", "Y", "1Rit", "std", "f3", 3),
]


# Made-up tracking: a repeated row, a child parcel's parent, one cause nobody knows,
# and a parcel that was delivered after all.
TRACKING = [("103", "2024-03-04", "Pacote problemático"), ("103", "2024-03-04", "Pacote problemático"),
            ("104", "2024-03-05", " insucesso - cliente"), ("105", "2024-03-05", "Extraviado"),
            ("110", "2024-03-06", "Insucesso - cliente"), ("108", "2024-03-06", "Sem registro"), ("104", "2024-03-09", None)]


def _tracking(spark):
    return spark.createDataFrame([(s, dt.date.fromisoformat(d), c) for s, d, c in TRACKING],
                                 "shipment_id string, due_date date, undelivered_cause string")


def _deliveries(spark):
    def ts(v):
        return dt.datetime.fromisoformat(v) if v else None
    data = [(s, b, d, dt.date.fromisoformat(due), ts(at), fl, sh, pr, f, r)
            for s, b, d, due, at, fl, sh, pr, f, r in ROWS]
    schema = ("shipment_id string, base string, driver string, due_date date, "
              "delivered_at timestamp_ntz, on_time_flag string, shift string, product string, "
              "source_file string, file_row int")
    return spark.createDataFrame(data, schema).selectExpr(
        "shipment_id", "base", "CAST(NULL AS STRING) AS regional", "driver",
        "CAST(NULL AS STRING) AS city", "due_date", "delivered_at", "on_time_flag", "shift",
        "product", "source_file", "file_row")


def _base_key(b):
    if b is None:
        return None
    b = b.replace("﻿", "").replace(" ", " ").replace("_", "-")
    b = re.sub(" *- *", "-", b)
    return re.sub(" {2,}", " ", b).strip(" ").upper()


def _brute_force_kpis():
    parcels = defaultdict(list)
    for r in ROWS:
        parcels[(r[0].strip(), r[3])].append(r)
    per_base = defaultdict(lambda: defaultdict(int))
    for (_, due), rows in parcels.items():
        delivered = [r for r in rows if r[4]]
        # The parcel belongs to its first delivered row, else its first row.
        rep = min(rows, key=lambda r: (r[4] is None, r[4] or "", r[8], r[9]))
        files = {r[8] for r in rows}
        on_time = bool(delivered) and any((r[5] or "").upper() == "Y" for r in rows)
        causes = {c.strip().lower() for s, d, c in TRACKING if c and (s, d) == (rows[0][0].strip().split("-")[0], due)}
        customer, problem = "insucesso - cliente" in causes, "pacote problemático" in causes
        first = min((r[4] for r in delivered), default=None)
        c = per_base[_base_key(rep[1])]
        c["due"] += 1
        c["first_attempt"] += bool(delivered) and len(files) == 1
        c["on_time"] += on_time
        c["late"] += bool(delivered) and not on_time
        c["undelivered_customer"] += not delivered and customer
        c["undelivered_problem"] += not delivered and problem
        c["undelivered_unrecorded"] += not delivered and not customer and not problem
        c["signed_by_15h"] += bool(first) and first[:10] == due and int(first[11:13]) < 15
    return per_base


def test_delivery_kpis_match_brute_force(spark):
    got = {r.base_key: r for r in kpis.delivery_kpis(kpis.delivery_daily(_deliveries(spark), _tracking(spark)))
           .collect()}
    want = _brute_force_kpis()
    assert set(got) == set(want)
    for key, counts in want.items():
        row = got[key]
        for name in kpis.COUNTS:
            assert getattr(row, name) == counts[name], (key, name)
        assert row.on_time_rate == pytest.approx(counts["on_time"] / counts["due"])
        undelivered = sum(n for name, n in counts.items() if name.startswith("undelivered"))
        assert row.undelivered_rate == pytest.approx(undelivered / counts["due"])


def test_delivery_kpis_rates_are_zero_when_nothing_due(spark):
    daily = kpis.delivery_daily(_deliveries(spark)).limit(0)
    assert kpis.delivery_kpis(daily).count() == 0
    empty = spark.createDataFrame(
        [("X", *([0] * len(kpis.COUNTS)))],
        "base_key string, " + ", ".join(f"{c} long" for c in kpis.COUNTS))
    row = kpis.delivery_kpis(empty).first()
    assert row.on_time_rate == 0.0 and row.undelivered_rate == 0.0


def test_delivery_kpis_keep_every_parcel(spark, sf01):
    deliveries = read_table(spark, sf01, "deliveries")
    out = kpis.run_delivery_kpis(spark, sf01)
    parcels = duck(sf01).execute(
        "SELECT count(*) FROM (SELECT DISTINCT trim(shipment_id), due_date FROM deliveries)"
    ).fetchone()[0]
    assert out.agg({"due": "sum"}).first()[0] == parcels
    assert deliveries.count() >= parcels
