"""Boolean flags read from exported text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.keys import _col

# Shift code of lines that are excluded from on-time measurement.
EXCLUDED_SHIFT = "0RIT"

# Spellings read as "yes" in yes/no columns (Portuguese and English).
TRUTHY = ["Y", "YES", "SIM", "S", "1", "TRUE"]


def on_time(flag) -> Column:
    """On time when the exported flag, upper-cased, is exactly ``Y``.

    ``' Y '``, ``'S'``, empty and null count as late.
    """
    return F.coalesce(F.upper(_col(flag)) == "Y", F.lit(False))


def late_flag(flag) -> Column:
    """Late when the flag, trimmed and upper-cased, is ``N`` or empty, or null."""
    x = F.upper(F.trim(_col(flag)))
    return F.coalesce(x.isin("N", ""), F.lit(True))


def excluded_shift(shift) -> Column:
    """True for lines of the excluded shift; a null shift is kept (False)."""
    return F.coalesce(F.upper(F.trim(_col(shift))) == EXCLUDED_SHIFT, F.lit(False))


def truthy(c, values=None) -> Column:
    """True when the trimmed, upper-cased text is one of ``values``."""
    values = values or TRUTHY
    return F.coalesce(F.upper(F.trim(_col(c))).isin(*values), F.lit(False))
