"""Money typed by hand: ``1.234,56``, ``1,234.56``, ``R$ -5,00``, ``--``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.keys import _col


def _last_pos(s: Column, ch: str) -> Column:
    """1-based position of the last ``ch`` in ``s``; 0 when absent."""
    r = F.instr(F.reverse(s), ch)
    return F.when(r > 0, F.length(s) - r + 1).otherwise(F.lit(0))


def parse_amount(c, keep_sign: bool = True) -> Column:
    """Parse money text into ``decimal(18,2)``; null when it holds no digits.

    Everything but digits, ``,``, ``.`` and ``-`` is dropped. With both
    separators the later one is the decimal mark; a lone ``,`` is decimal; a
    lone ``.`` followed by exactly three digits is a thousands mark, else
    decimal. A leading ``-`` keeps the sign.
    """
    s = F.regexp_replace(_col(c), r"[^0-9,.\-]", "")
    negative = s.startswith("-") if keep_sign else F.lit(False)
    body = F.regexp_replace(s, "-", "")
    comma = _last_pos(body, ",")
    dot = _last_pos(body, ".")
    n_dots = F.length(body) - F.length(F.regexp_replace(body, r"\.", ""))
    normalised = (
        F.when((comma > 0) & (dot > 0) & (comma > dot),
               F.translate(F.regexp_replace(body, r"\.", ""), ",", "."))
        .when((comma > 0) & (dot > 0), F.regexp_replace(body, ",", ""))
        .when(comma > 0, _comma_only(body))
        .when((dot > 0) & ((n_dots > 1) | body.rlike(r"^[0-9]*\.[0-9]{3}$")),
              F.regexp_replace(body, r"\.", ""))
        .otherwise(body))
    amount = normalised.try_cast("decimal(18,2)")
    amount = F.when(body.rlike("[0-9]"), amount)
    return F.when(negative, -amount).otherwise(amount).cast("decimal(18,2)")


def _comma_only(body: Column) -> Column:
    """Only commas: the last one is the decimal mark, earlier ones are dropped."""
    last = _last_pos(body, ",")
    head = F.regexp_replace(body.substr(F.lit(1), last - 1), ",", "")
    tail = body.substr(last + 1, F.lit(1 << 20))
    return F.concat(head, F.lit("."), tail)


def amount_is_bad(text, amount) -> Column:
    """Text was given but could not be read as an amount."""
    return _col(text).isNotNull() & _col(amount).isNull()
