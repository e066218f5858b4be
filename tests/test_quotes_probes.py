"""Freight-quote flattening and probe health, each against a plain-Python
brute force over built rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pytest

from waybill.plans import probes, quotes

# Made-up quote responses for the test: carriers, prices and postcodes are
# invented; they include an error object, broken text, an empty answer,
# numbers sent as numbers, custom values that are zero or blank, and a
# postcode longer than eight digits.
RESPONSES = [
    ("01310-100", json.dumps([
        {"id": "1", "name": "PAC", "price": "25.10", "custom_price": "22.90",
         "delivery_time": 7, "custom_delivery_time": 8, "company": {"name": "Correios"}},
        {"id": "2", "name": "SEDEX", "price": 41.5, "custom_price": "0",
         "delivery_time": "2", "custom_delivery_time": "", "company": {"name": "Correios"}},
        {"id": "3", "name": "Expresso", "error": "Transportadora não atende este trecho.",
         "company": {"name": "Jadlog"}}])),
    ("1310100", json.dumps([{"name": "Package", "price": "1234.5", "company": {"name": "Loggi"},
                             "delivery_time": 3, "custom_delivery_time": 0}])),
    ("20000-000", json.dumps({"error": "Token inválido"})),
    ("30100000", "<html>gateway timeout</html>"),
    ("40000000", "[]"),
    ("123456789", json.dumps([{"name": "Mini", "price": "9.90", "company": {"name": "Loggi"},
                               "delivery_time": "5"}])),
    (None, None),
]


def _brute_force_offers():
    out = []
    for postcode, body in RESPONSES:
        try:
            offers = json.loads(body) if body else None
        except ValueError:
            offers = None
        if not isinstance(offers, list):
            continue
        digits = re.sub(r"[^0-9]", "", postcode or "")
        pc = digits.zfill(8) if digits else None
        for i, o in enumerate(offers, start=1):
            def pick(custom, plain):
                c = o.get(custom)
                # The negotiated value wins when it is set and not zero.
                return c if c not in (None, "", 0, "0") else o.get(plain)
            price, days = pick("custom_price", "price"), pick("custom_delivery_time", "delivery_time")
            out.append((pc, i, o.get("company", {}).get("name"), o.get("name"),
                        None if price is None else Decimal(str(price)).quantize(Decimal("0.01")),
                        None if days is None else int(days), o.get("error")))
    return sorted(out, key=repr)


def test_quote_offers_match_brute_force(spark):
    df = spark.createDataFrame(RESPONSES, "postcode string, response string")
    got = sorted((tuple(r) for r in quotes.quote_offers(df).collect()), key=repr)
    assert got == _brute_force_offers()


def test_rejected_quotes_keep_failed_answers(spark):
    df = spark.createDataFrame(RESPONSES, "postcode string, response string")
    got = sorted(r.postcode or "" for r in quotes.rejected_quotes(df).collect())
    assert got == ["", "20000000", "30100000"]


# Made-up probe samples for the test: hosts and speeds are invented.
T0 = dt.datetime(2024, 5, 1, 8, 0)
SAMPLES = [
    ("gw-1", T0, True, 22, False, 95.0, 48.0),
    ("gw-1", T0 + dt.timedelta(minutes=10), False, 22, False, 0.0, 0.0),
    ("gw-1", T0 + dt.timedelta(minutes=20), True, 3389, True, 79.9, 40.0),
    ("gw-1", T0 + dt.timedelta(minutes=30), True, 22, None, None, 39.9),
    ("gw-2", T0, True, 22, False, 100.0, 50.0),
    ("gw-2", T0 + dt.timedelta(hours=1), None, 22, False, 81.0, 41.0),
]
LOG_SCHEMA = ("host string, sampled_at timestamp_ntz, ping boolean, port int, open boolean, "
              "down_mbps double, up_mbps double")


def _brute_force_health(down=100.0, up=50.0):
    per_host = {}
    for host, at, ping, port, is_open, d, u in SAMPLES:
        h = per_host.setdefault(host, {"samples": 0, "answered": 0, "down": [], "up": [],
                                       "alerts": 0, "ping_failures": 0, "low_download": 0,
                                       "low_upload": 0, "open_port": 0})
        flags = (not ping, d is not None and d < 0.8 * down, u is not None and u < 0.8 * up,
                 bool(is_open))
        h["samples"] += 1
        h["answered"] += bool(ping)
        h["down"] += [d] if d is not None else []
        h["up"] += [u] if u is not None else []
        h["alerts"] += any(flags)
        for name, flag in zip(("ping_failures", "low_download", "low_upload", "open_port"), flags):
            h[name] += flag
    return per_host


def test_probe_health_matches_brute_force(spark):
    log = spark.createDataFrame(SAMPLES, LOG_SCHEMA)
    got = {r.host: r for r in probes.probe_health(log, 100.0, 50.0).collect()}
    want = _brute_force_health()
    assert set(got) == set(want)
    for host, w in want.items():
        r = got[host]
        assert r.samples == w["samples"]
        assert r.uptime == pytest.approx(w["answered"] / w["samples"])
        assert r.mean_down_mbps == pytest.approx(sum(w["down"]) / len(w["down"]))
        assert r.mean_up_mbps == pytest.approx(sum(w["up"]) / len(w["up"]))
        for name in ("alerts", "ping_failures", "low_download", "low_upload", "open_port"):
            assert getattr(r, name) == w[name], (host, name)


def test_recent_alerts_and_port_timeline(spark):
    log = probes.with_alerts(spark.createDataFrame(SAMPLES, LOG_SCHEMA), 100.0, 50.0)
    recent = [(r.host, r.rank, r.alert) for r in
              probes.recent_alerts(log, n=2).orderBy("host", "rank").collect()]
    assert recent == [("gw-1", 1, "low upload (39.90 Mbps);"),
                      ("gw-1", 2, "low download (79.90 Mbps); port 3389 open;"),
                      ("gw-2", 1, "ping failed;")]
    timeline = {(r.hour.hour, r.port): (r.samples, r.open_samples, r.open_share)
                for r in probes.port_timeline(log).collect()}
    assert timeline == {(8, 22): (3, 0, 0.0), (8, 3389): (1, 1, 1.0), (9, 22): (1, 0, 0.0)}
