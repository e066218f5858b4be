"""Edge cases of the column functions and conforming transforms, on small
rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from waybill.functions import calendar as cal
from waybill.functions.dates import calendar_days, elapsed_days, iso_week_label, parse_date_text
from waybill.functions.flags import excluded_shift, on_time, truthy
from waybill.functions.formats import format_brl, format_pct
from waybill.functions.keys import base_key, driver_key, swap_style_name
from waybill.functions.money import amount_is_bad, parse_amount
from waybill.plans.calendar import easter, report_day_candidates


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_amounts(spark):
    texts = ["1.234,56", "1,234.56", "1234.56", "1234,56", "1.234", "R$ -5,00", "--", "", None,
             "1.234.567", "12.5"]
    rows = one_col(spark, texts).select(
        "v", parse_amount("v").alias("a"), amount_is_bad("v", parse_amount("v")).alias("bad")
    ).collect()
    got = {r["v"]: (None if r["a"] is None else str(r["a"]), r["bad"]) for r in rows}
    assert got["1.234,56"] == got["1,234.56"] == got["1234.56"] == got["1234,56"] == ("1234.56", False)
    assert got["1.234"] == ("1234.00", False)
    assert got["R$ -5,00"] == ("-5.00", False)
    assert got["--"] == (None, True) and got[""] == (None, True)
    assert got[None] == (None, False)
    assert got["1.234.567"] == ("1234567.00", False)
    assert got["12.5"] == ("12.50", False)


def test_dates_typed_per_row(spark):
    texts = ["01/04/2026", "1/4/2026 10:00", "2026-04-01", "20260401", "46113", " 46113 ",
             "31/02/2026", "sem data", "19999"]
    rows = one_col(spark, texts).select("v", parse_date_text("v").alias("d")).collect()
    got = {r["v"]: r["d"] for r in rows}
    for t in texts[:6]:
        assert got[t] == dt.date(2026, 4, 1), t
    assert got["31/02/2026"] is None and got["sem data"] is None and got["19999"] is None


def test_base_keys_and_styles(spark):
    # Made-up base spellings with byte-order mark and no-break space.
    texts = ["f abc - go", "F ABC_GO", "﻿F ABC-GO", "  f  abc-go ", None]
    rows = one_col(spark, texts).select("v", base_key("v").alias("k")).collect()
    assert {r["k"] for r in rows if r["v"] is not None} == {"F ABC-GO"}
    assert [r["k"] for r in rows if r["v"] is None] == [None]
    swapped = one_col(spark, ["ABC-DF", "F ABC-GO", "ÁBC_SP", "XYZ"]).select(
        swap_style_name("v").alias("s")).collect()
    assert [r["s"] for r in swapped] == ["DF ABC", "GO F ABC", "SP BC", "XYZ"]


def test_driver_keys(spark):
    rows = one_col(spark, ["ENT001 | 123", "ent001  ", " | 5", None]).select(
        driver_key("v").alias("k")).collect()
    assert [r["k"] for r in rows] == ["ENT001", "ENT001", None, None]


def test_flags(spark):
    rows = one_col(spark, ["Y", "y", " Y ", "S", "", None]).select(on_time("v").alias("o")).collect()
    assert [r["o"] for r in rows] == [True, True, False, False, False, False]
    rows = one_col(spark, ["0Rit", " 0rit", "1Rit", None]).select(
        excluded_shift("v").alias("x")).collect()
    assert [r["x"] for r in rows] == [True, True, False, False]
    rows = one_col(spark, ["Sim", "sim ", "SIM", "Não", "N", "", None, "1", "true"]).select(
        truthy("v").alias("t")).collect()
    assert [r["t"] for r in rows] == [True, True, True, False, False, False, False, True, True]


def test_calendar_2026(spark):
    assert easter(2026) == dt.date(2026, 4, 5)
    days = ["2026-02-16", "2026-02-17", "2026-04-03", "2026-06-04", "2026-04-05", "2026-04-06",
            "2026-01-01", "2026-11-20"]
    df = one_col(spark, days, "string").select(F.col("v").cast("date").alias("d"))
    rows = df.select("d", cal.easter_sunday(F.year("d")).alias("e"),
                     cal.is_holiday("d").alias("h"), cal.is_holiday("d", "statutory").alias("s"),
                     cal.day_type("d").alias("t")).collect()
    assert all(r["e"] == dt.date(2026, 4, 5) for r in rows)
    assert [r["h"] for r in rows] == [True, True, True, True, False, False, True, True]
    assert [r["s"] for r in rows] == [False, False, True, False, False, False, True, True]
    assert rows[4]["t"] == "sunday" and rows[0]["t"] == "holiday"


def test_easter_matches_python_over_centuries(spark):
    years = list(range(1900, 2101))
    rows = spark.createDataFrame([(y,) for y in years], "y int").select(
        "y", cal.easter_sunday("y").alias("e")).collect()
    assert {r["y"]: r["e"] for r in rows} == {y: easter(y) for y in years}


def test_iso_week_and_ages(spark):
    d = spark.createDataFrame([(dt.date(2027, 1, 1), dt.datetime(2024, 1, 1, 23, 0))],
                              "d date, ts timestamp_ntz")
    asof = F.to_timestamp_ntz(F.lit("2024-01-03 01:00:00"))
    r = d.select(iso_week_label("d").alias("w"), elapsed_days("ts", asof).alias("e"),
                 calendar_days("ts", asof).alias("c")).first()
    assert (r["w"], r["e"], r["c"]) == ("2026-W53", 1, 2)


def test_report_days():
    assert report_day_candidates("2024-05-02") == ["2024-04-30"]
    assert report_day_candidates("2024-05-06") == ["2024-05-03", "2024-05-04", "2024-05-05"]
    assert report_day_candidates("2024-05-04") == []


def test_formats(spark):
    r = spark.createDataFrame([(1234.56, 0.93456)], "m double, p double").select(
        format_brl("m").alias("m"), format_pct("p").alias("p")).first()
    assert (r["m"], r["p"]) == ("R$ 1.234,56", "93,46%")
