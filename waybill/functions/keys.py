"""Normalised keys for bases, drivers and shipments.

Exports spell the same base many ways (case, spacing, byte-order marks,
no-break spaces, ``_`` for ``-``). Every join and group in the package uses
the normalised keys built here, as native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"
NBSP = " "

# A child sub-parcel: six or more digits, a dash, three digits.
CHILD_PARCEL_PATTERN = r"^[0-9]{6,}-[0-9]{3}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_key(c) -> Column:
    """Base key: drop U+FEFF, U+00A0 as space, ``_`` as ``-``, no spaces
    around ``-``, runs of spaces as one, trimmed, upper-cased. Null stays null.

    ``'f abc - go'`` and ``'F ABC_GO'`` both give ``'F ABC-GO'``.
    """
    x = F.regexp_replace(_col(c), BOM, "")
    x = F.translate(x, NBSP + "_", " -")
    x = F.regexp_replace(x, " *- *", "-")
    x = F.regexp_replace(x, " {2,}", " ")
    return F.upper(F.trim(x))


def driver_key(c) -> Column:
    """Driver key: text before the first ``|``, trimmed, upper-cased; empty is null."""
    x = F.upper(F.trim(F.substring_index(_col(c), "|", 1)))
    return F.when(x != "", x)


def shipment_key(c) -> Column:
    """Shipment key: the waybill number trimmed."""
    return F.trim(_col(c))


def is_child_parcel(c) -> Column:
    """True when the trimmed waybill is a child sub-parcel (``NNNNNN-NNN``)."""
    return F.coalesce(shipment_key(c).rlike(CHILD_PARCEL_PATTERN), F.lit(False))


def swap_style_name(c) -> Column:
    """Older base-name style: ASCII only, ``-``/``_`` as spaces, runs of spaces
    as one, trimmed, upper-cased, and a trailing two-letter state moved to the
    front: ``'ABC-DF'`` gives ``'DF ABC'``.
    """
    x = F.regexp_replace(_col(c), r"[^\x00-\x7F]", "")
    x = F.translate(x, "-_", "  ")
    x = F.upper(F.trim(F.regexp_replace(x, " {2,}", " ")))
    return F.when(x.rlike(r"^.* [A-Z]{2}$"),
                  F.regexp_replace(x, r"^(.*) ([A-Z]{2})$", "$2 $1")).otherwise(x)


def safe_name(c, null_name: str = "SEM_BASE") -> Column:
    """A folder-safe name: every character outside A-Z, 0-9 and ``-`` becomes ``_``."""
    return F.coalesce(F.regexp_replace(_col(c), "[^A-Z0-9-]", "_"), F.lit(null_name))
