"""Column functions: id reading, UTC dates and strict JSON event decoding."""

from sitepulse.functions.dates import (
    floor_instant, iso_instant, iso_text_to_utc_date, month_start, utc_date, week_start,
)
from sitepulse.functions.ids import is_valid_int_id, parse_int_id, strip_space

__all__ = [
    "floor_instant", "iso_instant", "iso_text_to_utc_date", "month_start", "utc_date",
    "week_start", "is_valid_int_id", "parse_int_id", "strip_space",
]
