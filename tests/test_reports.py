"""Composite reports whose output is not stated in SQL, checked on built rows
against hand-derived results: the stalled-parcel report, the recipient
digest and the retained quantity."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from waybill.plans import digest, parcels, retained

TS = dt.datetime
D = dt.date

PARCEL_SCHEMA = ("shipment_id string, last_operation string, last_operation_at timestamp_ntz, "
                 "unit string, latest_base string, next_stop string, problem_name string")
REGISTRY_SCHEMA = ("base_name string, base_code string, coordinator string, state string, "
                   "branch string, regional string, is_franchise boolean, aliases array<string>")


def _stalled_inputs(spark):
    # Made-up stalled parcels for the test: a padded id, a repeated row, a
    # missing scan time and every return state.
    rows = [
        ("P1 ", "Saída para entrega", TS(2024, 6, 28, 10), "GO", "F ABC_GO", None, None),
        ("P2", "Expedição", TS(2024, 6, 20), "SP", "X-SP", "Y-SP", None),
        ("P3", "EXPEDIÇÃO ", TS(2024, 6, 20), "SP", "X-SP", "Y-SP", None),
        ("P4", "Bipe de pacote problemático", TS(2024, 6, 29, 12), "SP", "X-SP", None, None),
        ("P5", "Recebimento", None, "CD LESTE", "CD LESTE", None, None),
        ("P6", "Descarregamento", TS(2024, 5, 1), "SP", "Z-SP", None, None),
        ("P6", "Descarregamento", TS(2024, 5, 1), "SP", "Z-SP", None, None),
    ]
    problems = [
        ("P4", TS(2024, 6, 28), None, "Retido"),
        (" P4", TS(2024, 6, 29), TS(2024, 6, 29), "Mercadoria incompleta"),
        (None, TS(2024, 6, 29), None, "Extravio interno"),
    ]
    returns = [
        ("P1", TS(2024, 6, 25), "待审核"), ("P1", TS(2024, 6, 27), "已审核"),
        (" P3", TS(2024, 6, 29), " 已审核"), ("P5", None, "待审核"), ("P2", TS(2024, 6, 30), None),
    ]
    registry = [
        ("F ABC-GO", "002", "Bia", "GO", "Centro", "GO", True, []),
        ("f abc_go", "001", "Ana", "GO", "Oeste", "GO", True, ["F ABC GO"]),
        ("X-SP", "010", None, "SP", "Sul", "SP", False, []),
    ]
    return (spark.createDataFrame(rows, PARCEL_SCHEMA),
            spark.createDataFrame(problems, "shipment_id string, scanned_at timestamp_ntz, "
                                            "registered_at timestamp_ntz, problem_type string"),
            spark.createDataFrame(returns, "shipment_id string, requested_at timestamp_ntz, "
                                           "state string"),
            spark.createDataFrame(registry, REGISTRY_SCHEMA))


def test_stalled_report_composition(spark):
    p, pr, rt, reg = _stalled_inputs(spark)
    out = parcels.stalled_report(p, pr, rt, reg).collect()
    assert len(out) == 7
    by_id = {}
    for r in out:
        by_id.setdefault(r.shipment_id.strip(), []).append(r)

    (p1,) = by_id["P1"]
    assert (p1.age, p1.status_before, p1.return_state, p1.status) == (
        2, "late_franchise", "approved", "return_approved_en_route")
    assert (p1.coordinator, p1.branch, p1.fine, p1.split, p1.transit) == ("Ana", "Oeste", 0, "0-4", "")

    (p2,) = by_id["P2"]
    assert (p2.age, p2.status, p2.transit, p2.return_state) == (
        11, "EXPEDIÇÃO", "missing_arrival_scan", "not_requested")
    assert (p2.fine, p2.split, p2.coordinator, p2.branch) == (10, "5+", None, "Sul")

    (p3,) = by_id["P3"]
    assert (p3.status_before, p3.status, p3.transit) == ("EXPEDIÇÃO", "return_approved", "")

    (p4,) = by_id["P4"]
    assert (p4.problems, p4.latest_problem, p4.age) == (2, "Mercadoria incompleta", 1)
    assert (p4.status, p4.split) == ("BIPE DE PACOTE PROBLEMÁTICO", "incomplete_goods")

    (p5,) = by_id["P5"]
    assert (p5.age, p5.status_before, p5.status) == (0, "wrong_dispatch", "return_pending")

    p6 = by_id["P6"]
    assert len(p6) == 2 and all(r.age == 61 and r.fine == 30 and r.split == "5+" for r in p6)


def test_return_override_and_classify_status_keep_rows(spark):
    p, pr, rt, _ = _stalled_inputs(spark)
    assert parcels.return_override(p, pr, rt).count() == 7
    status = {r.shipment_id.strip(): r.status for r in parcels.classify_status(p, pr).collect()}
    assert status["P1"] == "late_franchise" and status["P5"] == "wrong_dispatch"


def _per_base(spark):
    rows = [("C1", f"B{i:02d}", 2, i % 3, Decimal("1234.56") if i == 0 else None)
            for i in range(30)]
    rows.append((None, None, 4, 4, Decimal("-25.80")))
    return spark.createDataFrame(rows, "coordinator string, base_key string, total long, "
                                       "on_time long, amount decimal(18,2)")


def test_recipient_digest_pages_and_labels(spark):
    per_base = _per_base(spark).selectExpr("coordinator", "base_key", "total", "on_time",
                                           "on_time / total AS sla", "amount")
    out = {(r.coordinator, r.page): r for r in digest.recipient_digest(per_base, 28).collect()}
    assert set(out) == {("C1", 1), ("C1", 2), (None, 1)}
    first = out[("C1", 1)]
    assert (first.pages, first.bases, first.total, first.on_time) == (2, 30, 60, 30)
    lines = first.body.split("\n")
    assert lines[0] == "SLA C1: 50,00% (30 de 60) - pagina 1/2"
    assert len(lines) == 29
    # Worst first, ties by base key: rates 0, 0.5 and 1 cycle over the bases.
    assert lines[1] == "1. B00 - 0,00% (0 de 2) - custo R$ 1.234,56"
    assert lines[2] == "2. B03 - 0,00% (0 de 2)"
    assert len(out[("C1", 2)].body.split("\n")) == 3
    lone = out[(None, 1)]
    assert lone.body == ("SLA SEM COORDENADOR: 100,00% (4 de 4) - pagina 1/1\n"
                         "1. SEM BASE - 100,00% (4 de 4) - custo R$ -25,80")
    assert '"cost":"R$ -25,80"' in lone.payload


def _retained_rows(spark, extra_schema: str, extra_values):
    base = [("S1", D(2024, 6, 29)), ("S2", D(2024, 6, 30)), (None, D(2024, 6, 30)),
            ("S4", D(2024, 7, 1))]
    rows = [b + v for b, v in zip(base, extra_values)]
    schema = "shipment_id string, snapshot_day date" + (", " + extra_schema if extra_schema else "")
    return spark.createDataFrame(rows, schema)


def test_retained_quantity_from_buckets_orders_or_rows(spark):
    buckets = _retained_rows(spark, "retained_5d int, retained_over_10d int",
                             [(2, 1), (None, 3), (0, 0), (9, 9)])
    q = {r.shipment_id: r.quantity for r in retained.retained_quantity(buckets).collect()}
    assert q == {"S1": 3, "S2": 3, None: 0}  # S4, after the cut-off day, is dropped

    zero_orders = _retained_rows(spark, "orders double", [(0.0,), (None,), (0.0,), (0.0,)])
    q = {r.shipment_id: r.quantity for r in retained.retained_quantity(zero_orders).collect()}
    assert q == {"S1": 1, "S2": 1, None: 0}

    orders = _retained_rows(spark, "orders double", [(2.5,), (1.0,), (None,), (4.0,)])
    q = {r.shipment_id: r.quantity for r in retained.retained_quantity(orders).collect()}
    assert q == {"S1": 2, "S2": 1, None: 0}

    plain = _retained_rows(spark, "", [(), (), (), ()])
    assert [r.quantity for r in retained.retained_quantity(plain).collect()] == [1, 1, 1]


LEAD_ROWS = [
    # shipment, base, month, transit, processing, last_leg
    ("1", "A", "2024-05", 1.0, 10.0, 2.0),
    ("1", "A", "2024-05", 3.0, None, 0.0),
    ("2", "A", "2024-05", None, 14.0, 1.0),
    ("3", "A", "2024-06", 0.0, 9.0, None),
    ("4", "B", "2024-05", 2.0, 8.0, 1.0),
    ("5", None, "2024-06", 4.0, 12.0, 3.0),
]
LEAD_SCHEMA = ("shipment_id string, base string, month string, transit double, "
               "processing double, last_leg double")


def _brute_force_lead(rows, null_as_zero):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    out = {}
    for base, rs in groups.items():
        means = []
        for i in (3, 4, 5):
            vals = [(r[i] if r[i] is not None else 0.0) if null_as_zero else r[i] for r in rs]
            vals = [v for v in vals if v is not None]
            means.append(sum(vals) / len(vals) if vals else None)
        out[base] = (len({r[0] for r in rs}), *means, sum(m or 0.0 for m in means))
    return out


def test_stage_lead_times_match_brute_force(spark):
    from waybill.plans.leadtimes import stage_lead_times
    df = spark.createDataFrame(LEAD_ROWS, LEAD_SCHEMA)
    for null_as_zero in (False, True):
        got = {r.base: (r.parcels, r.mean_transit, r.mean_processing, r.mean_last_leg, r.mean_total)
               for r in stage_lead_times(df, null_as_zero=null_as_zero).collect()}
        want = _brute_force_lead(LEAD_ROWS, null_as_zero)
        assert set(got) == set(want)
        for base, w in want.items():
            assert got[base][0] == w[0]
            for g, x in zip(got[base][1:], w[1:]):
                assert (g is None and x is None) or g == pytest.approx(x), (base, null_as_zero)


def test_lead_time_compare_full_outer_with_deltas(spark):
    from waybill.plans.leadtimes import lead_time_compare
    df = spark.createDataFrame(LEAD_ROWS, LEAD_SCHEMA)
    got = {r.base: r for r in lead_time_compare(df, "month", "2024-05", "2024-06").collect()}
    assert set(got) == {"A", "B", None}
    a = got["A"]
    assert (a.parcels_a, a.parcels_b, a.delta_parcels) == (2, 1, -1)
    assert a.mean_transit_a == pytest.approx(2.0) and a.delta_mean_transit == pytest.approx(-2.0)
    assert got["B"].parcels_b is None and got["B"].delta_mean_total is None
    assert got[None].parcels_a is None and got[None].parcels_b == 1


def test_supplied_stop_order_applies_only_when_it_fits(spark):
    from waybill.plans.routes import apply_stop_order, prepare_stops
    # Made-up planned stops for the test: route 1 gets a full new order,
    # route 2 an order missing a stop, route 3 an order naming a stranger.
    stops = spark.createDataFrame(
        [(1, 1, "a1", "Rua A, 1", "Recife", None), (1, 2, "a2", "Rua B, 2", "Recife", "Entregue"),
         (1, 3, "a3", "Rua C, 3", None, ""), (2, 1, "b1", "Rua D, 4", "Natal", None),
         (2, 2, "b2", "Rua E, 5", "Natal", None), (3, 1, "c1", "Rua F, 6", "Natal", None),
         (3, 2, "c2", "  ", "Natal", None)],
        "route_id long, seq int, order_ref string, address string, city string, stop_status string")
    order = spark.createDataFrame(
        [(1, "a3", 1), (1, "a1", 2), (1, "a2", 3), (2, "b2", 1), (3, "zz", 1)],
        "route_id long, order_ref string, position int")
    got = {r.order_ref: (r.stop_no, r.label) for r in
           apply_stop_order(prepare_stops(stops), order).collect()}
    assert got == {"a3": (1, "1. Rua C, 3"), "a1": (2, "2. Rua A, 1, Recife"),
                   "a2": (3, "3. Rua B, 2, Recife"), "b1": (1, "1. Rua D, 4, Natal"),
                   "b2": (2, "2. Rua E, 5, Natal"), "c1": (1, "1. Rua F, 6, Natal")}
