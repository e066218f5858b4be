"""Business calendar: national holidays, Sundays and special days.

Easter is computed with the anonymous Gregorian algorithm as integer column
arithmetic, so the calendar is a Spark expression usable on any date column,
with no driver-side date lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.keys import _col

# Fixed national holidays (month, day): New Year, Tiradentes, Labour Day,
# Independence, Our Lady Aparecida, All Souls, Republic Day, Black
# Consciousness Day, Christmas.
FIXED_HOLIDAYS = [(1, 1), (4, 21), (5, 1), (9, 7), (10, 12), (11, 2), (11, 15), (11, 20), (12, 25)]

# Movable holidays as day offsets from Easter Sunday.
# "full": Carnival Monday and Tuesday, Good Friday, Corpus Christi.
# "statutory": Good Friday only.
EASTER_OFFSETS = {"full": [-48, -47, -2, 60], "statutory": [-2]}


def easter_sunday(year) -> Column:
    """Easter Sunday of ``year`` (an integer column)."""
    y = _col(year)
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = (h + l_ - 7 * m + 114) % 31 + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


def is_holiday(d, profile: str = "full") -> Column:
    """True when the date is a national holiday of the given profile."""
    d = _col(d)
    fixed = F.lit(False)
    for month, day in FIXED_HOLIDAYS:
        fixed = fixed | ((F.month(d) == month) & (F.dayofmonth(d) == day))
    offset = F.datediff(d, easter_sunday(F.year(d)))
    movable = offset.isin(*EASTER_OFFSETS[profile])
    return F.coalesce(fixed | movable, F.lit(False))


def is_sunday(d) -> Column:
    return F.coalesce(F.dayofweek(_col(d)) == 1, F.lit(False))


def is_special_day(d, profile: str = "full") -> Column:
    """Sunday or holiday: days on which the looser on-time target applies."""
    return is_sunday(d) | is_holiday(d, profile)


def day_type(d, profile: str = "full") -> Column:
    """``holiday`` beats ``sunday``; other days are ``weekday``."""
    return (F.when(is_holiday(d, profile), "holiday")
            .when(is_sunday(d), "sunday").otherwise("weekday"))
