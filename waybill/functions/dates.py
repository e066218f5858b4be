"""Dates typed in several formats, dates in file names, week labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.keys import _col

# Spreadsheet serial days count from this day; values in this range are read
# as serial dates.
SERIAL_EPOCH = "1899-12-30"
SERIAL_MIN, SERIAL_MAX = 20000, 60000


def _ymd(y: Column, m: Column, d: Column) -> Column:
    """A valid date from text parts, else null (``31/02`` gives null)."""
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_date_text(c) -> Column:
    """Read typed date text, trying each format per row, first fit wins.

    Formats: ``d/m/yyyy`` with an optional `` hh:mm`` (day first),
    ``yyyy-mm-dd``, ``yyyymmdd`` and a whole number 20000-60000 meaning days
    after 1899-12-30. Impossible dates and other text give null.
    """
    s = F.trim(_col(c))
    dmy = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9]{1,2}:[0-9]{2})?$"
    iso = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
    compact = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"
    serial = r"^[0-9]{5}$"
    serial_n = s.try_cast("int")
    return (
        F.when(s.rlike(dmy), _ymd(F.regexp_extract(s, dmy, 3), F.regexp_extract(s, dmy, 2),
                                  F.regexp_extract(s, dmy, 1)))
        .when(s.rlike(iso), _ymd(F.regexp_extract(s, iso, 1), F.regexp_extract(s, iso, 2),
                                 F.regexp_extract(s, iso, 3)))
        .when(s.rlike(compact), _ymd(F.regexp_extract(s, compact, 1),
                                     F.regexp_extract(s, compact, 2),
                                     F.regexp_extract(s, compact, 3)))
        .when(s.rlike(serial) & serial_n.between(SERIAL_MIN, SERIAL_MAX),
              F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial_n)))


def file_name_date(c) -> Column:
    """Date in an export file name: ``YYYY-MM-DD`` where present, else eight
    digits ``DDMMYYYY``; null when neither is a valid date."""
    s = _col(c)
    iso = F.regexp_extract(s, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    dmy = F.regexp_extract(s, r"([0-9]{8})", 1)
    return F.coalesce(F.try_to_date(F.when(iso != "", iso), "yyyy-MM-dd"),
                      F.try_to_date(F.when(dmy != "", dmy), "ddMMyyyy"))


def iso_week_label(d) -> Column:
    """ISO week label ``YYYY-Www`` (``2027-01-01`` is ``2026-W53``)."""
    d = _col(d)
    return F.concat(F.extract(F.lit("YEAROFWEEK"), d).cast("string"), F.lit("-W"),
                    F.lpad(F.weekofyear(d).cast("string"), 2, "0"))


def iso_week_monday(label: str) -> str:
    """Monday of an ISO week label such as ``'2024-W22'`` (a driver-side constant)."""
    import datetime as _dt
    year, week = label.split("-W")
    return _dt.date.fromisocalendar(int(year), int(week), 1).isoformat()


def month_label(d) -> Column:
    """``YYYY-MM`` of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def elapsed_days(ts, as_of) -> Column:
    """Whole 24-hour periods from ``ts`` to ``as_of``; 0 when ``ts`` is null."""
    return F.coalesce(F.timestamp_diff("DAY", _col(ts), _col(as_of)).cast("int"), F.lit(0))


def calendar_days(ts, as_of) -> Column:
    """Calendar days between the dates of ``ts`` and ``as_of``; null when null."""
    return F.datediff(F.to_date(_col(as_of)), F.to_date(_col(ts)))


def ts_ntz(text: str) -> Column:
    """A timestamp-without-time-zone literal, independent of the session zone."""
    return F.to_timestamp_ntz(F.lit(text))


def date_lit(text: str) -> Column:
    return F.lit(text).cast("date")
