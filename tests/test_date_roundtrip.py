"""Dates typed in each accepted format parse back to the same day, and
impossible day-month combinations give null: an exact round trip over
generated dates, one Spark job per batch."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from waybill.functions.dates import parse_date_text

SERIAL_EPOCH = dt.date(1899, 12, 30)


def write_date(d: dt.date, style: str, hour: int, minute: int) -> str:
    if style == "dmy":
        return f"{d.day:02d}/{d.month:02d}/{d.year}"
    if style == "dmy_short":
        return f"{d.day}/{d.month}/{d.year}"
    if style == "dmy_time":
        return f"{d.day}/{d.month}/{d.year} {hour}:{minute:02d}"
    if style == "iso":
        return d.isoformat()
    if style == "compact":
        return d.strftime("%Y%m%d")
    if style == "serial":
        return str((d - SERIAL_EPOCH).days)
    raise ValueError(style)


STYLES = ["dmy", "dmy_short", "dmy_time", "iso", "compact", "serial"]
# Serial day numbers 20000-60000 cover 1954-10-03 to 2064-04-08.
DATES = st.dates(min_value=dt.date(1954, 10, 3), max_value=dt.date(2064, 4, 8))
CASES = st.lists(st.tuples(DATES, st.sampled_from(STYLES), st.integers(0, 23),
                           st.integers(0, 59), st.sampled_from(["", " ", "  "])),
                 min_size=1, max_size=80)


@settings(max_examples=15, deadline=None)
@given(cases=CASES)
def test_typed_dates_parse_back(spark, cases):
    texts = [(i, pad + write_date(d, s, h, m) + pad) for i, (d, s, h, m, pad) in enumerate(cases)]
    rows = (spark.createDataFrame(texts, "i int, t string")
            .select("i", "t", parse_date_text("t").alias("d")).orderBy("i").collect())
    for (d, style, *_), r in zip(cases, rows):
        assert r.d == d, (style, r.t, r.d)


@settings(max_examples=10, deadline=None)
@given(parts=st.lists(st.tuples(st.integers(1, 31), st.integers(1, 12), st.integers(1990, 2030),
                                st.sampled_from(["dmy", "iso", "compact"])),
                      min_size=1, max_size=80))
def test_impossible_dates_give_null(spark, parts):
    def text(day, month, year, style):
        if style == "dmy":
            return f"{day}/{month}/{year}"
        if style == "iso":
            return f"{year}-{month:02d}-{day:02d}"
        return f"{year}{month:02d}{day:02d}"

    def real(day, month, year):
        try:
            return dt.date(year, month, day)
        except ValueError:
            return None

    texts = [(i, text(*p)) for i, p in enumerate(parts)]
    rows = (spark.createDataFrame(texts, "i int, t string")
            .select("i", "t", parse_date_text("t").alias("d")).orderBy("i").collect())
    for (day, month, year, _), r in zip(parts, rows):
        assert r.d == real(day, month, year), (r.t, r.d)
