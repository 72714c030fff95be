"""Column expressions shared by the operators (all JVM-side built-ins)."""

from trafficscope.functions.dates import numeric_day, text_timestamp, compact_date
from trafficscope.functions.numbers import (
    is_plain_number,
    nan_to_null,
    sum0,
    format_count,
    format_percent,
)
from trafficscope.functions.text import strip_ws, clean_device, normalize_name_expr

__all__ = [
    "numeric_day",
    "text_timestamp",
    "compact_date",
    "is_plain_number",
    "nan_to_null",
    "sum0",
    "format_count",
    "format_percent",
    "strip_ws",
    "clean_device",
    "normalize_name_expr",
]
