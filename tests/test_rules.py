"""Business rules on small made-up rows: bands, rollups, shifts, dates-based
on-time status, fines, stalled status rules, exemptions, streaks, trend
score and snapshot differences."""

import datetime as dt

from pyspark.sql import functions as F

from waybill.operators.rules import fine_expression, status_expression, transit_expression
from waybill.plans import indicators, retained, sla
from waybill.streaming.refresh import day_over_day

D = dt.date
TS = dt.datetime
DELIVERY_SCHEMA = ("shipment_id string, base string, regional string, driver string, "
                   "city string, due_date date, delivered_at timestamp_ntz, "
                   "on_time_flag string, shift string, product string, source_file string, "
                   "file_row int")


def deliveries(spark, rows):
    full = [(r.get("id", "1"), r.get("base", "AAA-SP"), None, r.get("driver"), None,
             r.get("due", D(2024, 5, 7)), r.get("at"), r.get("flag", "Y"), r.get("shift"),
             None, "f.csv", i) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, DELIVERY_SCHEMA)


def test_bands_with_special_days(spark):
    rows = ([{"base": "A", "flag": "Y" if i < 97 else "N"} for i in range(100)]
            + [{"base": "B", "flag": "Y" if i < 95 else "N"} for i in range(100)]
            + [{"base": "C", "flag": "Y" if i < 94 else "N"} for i in range(100)]
            + [{"base": "D", "due": D(2024, 5, 5), "flag": "Y" if i < 70 else "N"}
               for i in range(100)])
    out = {r["base_key"]: r["band"] for r in sla.sla_bands(deliveries(spark, rows)).collect()}
    assert out == {"A": "green", "B": "amber", "C": "red", "D": "green"}


def test_rollup_weighted_and_plain_mean(spark):
    rows = ([{"base": "X-SP"}] + [{"base": "Y-SP", "flag": "N"} for _ in range(9)])
    registry = spark.createDataFrame(
        [("X-SP", "1", "Coord", "SP", "b", "r", False, []),
         ("Y-SP", "2", "Coord", "SP", "b", "r", False, [])],
        "base_name string, base_code string, coordinator string, state string, branch string, "
        "regional string, is_franchise boolean, aliases array<string>")
    out = {r["level"]: r for r in sla.sla_rollup(deliveries(spark, rows), registry).collect()}
    assert abs(out["coordinator"]["sla_weighted"] - 0.10) < 1e-12
    assert abs(out["coordinator"]["sla_mean"] - 0.50) < 1e-12
    assert out["total"]["bases"] == 2


def test_shift_exclusion_keeps_null_shift(spark):
    rows = [{"shift": "0Rit"}, {"shift": "1Rit"}, {"shift": None}]
    out = sla.month_base_sla(deliveries(spark, rows), "2024-05").first()
    assert out["total"] == 2


def test_on_time_from_dates(spark):
    rows = [{"at": TS(2024, 5, 7, 23, 59)}, {"at": TS(2024, 5, 8, 0, 1)}, {"at": None}]
    r = sla.sla_from_dates(deliveries(spark, rows)).first()
    assert (r["delivered"], r["on_time"], r["late"], r["pending"]) == (2, 1, 1, 1)


def test_driver_rate_never_above_one(spark):
    rows = [{"id": "1", "driver": "E1"}, {"id": "1", "driver": "E1"}, {"id": "2", "driver": "E1",
                                                                      "flag": "N"}]
    r = sla.driver_scorecard(deliveries(spark, rows)).first()
    assert (r["rows"], r["shipments"], r["on_time"], r["rate"]) == (3, 2, 1, 0.5)


def test_fine_tiers(spark):
    ages = [1, 2, 5, 6, 9, 13, 29, 30, 45]
    out = [r[0] for r in spark.createDataFrame([(a,) for a in ages], "age int")
           .select(fine_expression("age")).collect()]
    assert out == [0, 2, 5, 6, 7, 10, 14, 30, 30]


def test_status_rule_groups(spark):
    rows = [("Bipe de pacote problemático", "Retido", 3, "X-SP", "SUL"),
            ("Bipe de pacote problemático", "Retido", 1, "X-SP", "SUL"),
            ("Bipe de pacote problemático", "Endereço incorreto", 8, "X-SP", "SUL"),
            ("Bipe de pacote problemático", "Mercadoria incompleta", 1, "X-SP", "SUL"),
            ("Saída para entrega", None, 2, "F ABC-GO", "SUL"),
            ("Saída para entrega ", None, 1, "ABC-GO", "SUL"),
            ("Recebimento", None, 9, "CD LESTE", "CD LESTE"),
            ("Descarregamento", None, 9, "ABC-GO", "SUL")]
    df = spark.createDataFrame(rows, "op string, problem string, age int, base string, unit string")
    out = [r[0] for r in df.select(status_expression("op", "problem", "age", "base", "unit"))
           .collect()]
    assert out == ["on_floor_overdue", "on_floor", "request_return", "BIPE DE PACOTE PROBLEMÁTICO",
                   "late_franchise", "en_route_own_base", "wrong_dispatch", "DESCARREGAMENTO"]


def test_transit_labels(spark):
    rows = [("Expedição", "CD LESTE", "CD SUL", 3), ("EXPEDIÇÃO ", "CD LESTE", "CD SUL", 2),
            ("Expedição", "HUB-SP", "X", 4), ("Expedição", "A", "B", 3), ("Recebimento", "A", "B", 9)]
    df = spark.createDataFrame(rows, "op string, base string, nxt string, age int")
    out = [r[0] for r in df.select(transit_expression("op", "base", "nxt", "age",
                                                      hubs=["HUB-SP"])).collect()]
    assert out == ["reverse_overdue", "reverse_in_transit", "in_transit", "missing_arrival_scan", ""]


def test_exemptions(spark):
    ret_schema = ("shipment_id string, updated_at timestamp_ntz, regional string, base string, "
                  "days_retained int, snapshot_day date")
    day, upd = D(2024, 6, 30), TS(2024, 6, 30, 8, 0)
    parcels = spark.createDataFrame(
        [(s, upd, "GP", "B", 10, day) for s in ["r_at", "p_at", "c_9d", "r_two", "keep"]],
        ret_schema)
    returns = spark.createDataFrame(
        [("r_at", upd, "x"), ("r_two", TS(2024, 6, 29), "x"), ("r_two", TS(2024, 7, 1), "x")],
        "shipment_id string, requested_at timestamp_ntz, state string")
    problems = spark.createDataFrame(
        [("p_at", upd, None, "t")],
        "shipment_id string, scanned_at timestamp_ntz, registered_at timestamp_ntz, problem_type string")
    custody = spark.createDataFrame([("c_9d", upd - dt.timedelta(days=9))],
                                    "shipment_id string, registered_at timestamp_ntz")
    out = {r["shipment_id"]: r["removed_by"] for r in
           retained.retained_funnel(parcels, returns, problems, custody).collect()}
    assert out == {"r_at": None, "p_at": "problem", "c_9d": "custody", "r_two": None, "keep": None}
    counts = retained.funnel_counts(retained.retained_funnel(parcels, returns, problems, custody))
    assert [(r[0], r[1], r[2]) for r in counts.collect()] == [
        ("selected", 0, 5), ("return", 0, 5), ("problem", 1, 4), ("custody", 1, 3)]


def metrics(spark, rows):
    schema = ("day date, base string, state string, due long, sla double, stalled_per_k double, "
              "retained_per_k double, cost_per_k double, pnr_per_k double, to_scan long, "
              "missed_in long, missed_out long, collapsed string, loaded_at timestamp_ntz")
    full = [(r["day"], r.get("base", "B-SP"), "SP", 1, r.get("sla"), r.get("stalled"), None, None,
             None, None, 0, 0, r.get("flag"), r.get("loaded", TS(2024, 7, 1))) for r in rows]
    return spark.createDataFrame(full, schema)


def test_streaks_cut_at_month_end(spark):
    days = [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 2), D(2024, 1, 4), D(2024, 1, 5),
            D(2024, 1, 31), D(2024, 2, 1)]
    rows = [{"day": d, "flag": "Sim"} for d in days] + [{"day": D(2024, 1, 3), "flag": "Não"}]
    runs = sorted((r["start_day"], r["length"]) for r in
                  indicators.collapse_streaks(metrics(spark, rows)).collect())
    assert runs == [(D(2024, 1, 1), 2), (D(2024, 1, 4), 2), (D(2024, 1, 31), 1), (D(2024, 2, 1), 1)]
    summary = {r["month"]: r for r in indicators.streak_summary(metrics(spark, rows)).collect()}
    jan = summary["2024-01"]
    assert (jan["flagged_rows"], jan["days"], jan["longest"], jan["longest_start"]) == (
        6, 5, 2, D(2024, 1, 1))
    assert jan["day_list"] == "01, 02, 04, 05, 31"


def test_trend_score(spark):
    rows = [{"day": D(2024, 5, 27), "sla": 0.90, "stalled": 20.0},
            {"day": D(2024, 5, 30), "sla": 0.95, "stalled": 5.0}]
    r = indicators.weekly_trend_score(metrics(spark, rows)).first()
    assert abs(r["score"] - 6.5) < 1e-9 and r["trend"] == "improving"


def test_newest_load_wins_and_upsert_is_idempotent(spark, tmp_path):
    rows = [{"day": D(2024, 5, 27), "sla": 0.5, "loaded": TS(2024, 5, 28)},
            {"day": D(2024, 5, 27), "sla": 0.9, "loaded": TS(2024, 5, 29)}]
    path = str(tmp_path / "history")
    first = indicators.upsert_history(metrics(spark, rows[1:]), path)
    assert first.first()["sla"] == 0.9
    again = indicators.upsert_history(metrics(spark, rows[:1]), path)
    assert [r["sla"] for r in again.collect()] == [0.9]
    replay = indicators.upsert_history(metrics(spark, rows), path)
    assert [r["sla"] for r in replay.collect()] == [0.9]


def test_snapshot_diff_counts_bases_that_fell_to_zero(spark):
    schema = ("shipment_id string, updated_at timestamp_ntz, regional string, base string, "
              "days_retained int, snapshot_day date")
    rows = [(str(i), TS(2024, 6, 29), "GP", "GONE-SP", 7, D(2024, 6, 29)) for i in range(3)]
    rows.append(("9", TS(2024, 6, 30), "GP", "NEW-SP", 7, D(2024, 6, 30)))
    df = spark.createDataFrame(rows, schema)
    out = {r["base_key"]: r for r in retained.retained_snapshot_diff(df).collect()}
    assert out["GONE-SP"]["delta"] == -3 and out["GONE-SP"]["falling_rank"] == 1
    assert out["NEW-SP"]["delta"] == 1 and out["NEW-SP"]["rising_rank"] == 1
    counts = df.groupBy("snapshot_day", F.col("base").alias("base_key")).agg(
        F.count(F.lit(1)).alias("parcels"))
    dod = {(r["snapshot_day"], r["base_key"]): r["delta"] for r in day_over_day(counts).collect()}
    assert dod[(D(2024, 6, 30), "GONE-SP")] == -3 and (D(2024, 6, 29), "NEW-SP") not in dod
