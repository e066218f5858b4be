"""Column expressions: keys, flags, money and date parsing, calendar rules."""

from waybill.functions.calendar import day_type, easter_sunday, is_holiday, is_special_day, is_sunday
from waybill.functions.dates import (calendar_days, date_lit, elapsed_days, file_name_date,
                                     iso_week_label, month_label, parse_date_text, ts_ntz)
from waybill.functions.flags import excluded_shift, late_flag, on_time, truthy
from waybill.functions.keys import (base_key, driver_key, is_child_parcel, safe_name,
                                    shipment_key, swap_style_name)
from waybill.functions.money import amount_is_bad, parse_amount

__all__ = [
    "amount_is_bad", "base_key", "calendar_days", "date_lit", "day_type", "driver_key",
    "easter_sunday", "elapsed_days", "excluded_shift", "file_name_date", "is_child_parcel",
    "is_holiday", "is_special_day", "is_sunday", "iso_week_label", "late_flag", "month_label",
    "on_time", "parse_amount", "parse_date_text", "safe_name", "shipment_key",
    "swap_style_name", "truthy", "ts_ntz",
]
