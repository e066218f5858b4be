"""Brazilian number formats for report text: ``R$ 1.234,56`` and ``93,45%``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.keys import _col


def _swap_separators(text: Column) -> Column:
    """``1,234.56`` (English grouping) to ``1.234,56``."""
    return F.translate(text, ",.", ".,")


def format_int(c) -> Column:
    """Whole number with ``.`` as thousands separator."""
    return _swap_separators(F.format_number(_col(c).cast("double"), 0))


def format_brl(c) -> Column:
    """Money as ``R$ 1.234,56`` (``R$ -5,00`` for negatives). Formatted from
    the exact decimal, so large amounts keep their cents."""
    return F.concat(F.lit("R$ "),
                    _swap_separators(F.format_number(_col(c).cast("decimal(38,2)"), 2)))


def format_pct(ratio, places: int = 2) -> Column:
    """A ratio as a percent with a decimal comma: 0.9345 gives ``93,45%``."""
    return F.concat(_swap_separators(F.format_number(_col(ratio) * 100, places)), F.lit("%"))
