"""Date parsing expressions for the traffic-date column.

Exports write the traffic day in several shapes: numbers such as 20250121 or
20250121.0, compact text '20250121', ISO text, US month-first text, and junk.
Three readings are offered:

* numeric_day   - the value read as a number naming yyyyMMdd (the default day).
* compact_date  - exactly eight digits read as yyyyMMdd.
* text_timestamp - an ordered list of text formats, keeping any time of day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficscope.functions.numbers import PLAIN_NUMBER
from trafficscope.functions.text import strip_ws

# Text formats tried in order by text_timestamp (first success wins).
TEXT_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy", "yyyyMMdd")

_EIGHT_DIGITS = r"^[0-9]{8}\z"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_day(c: Column | str) -> Column:
    """Calendar date named by a numeric yyyyMMdd value, else null.

    The trimmed text is read as a plain decimal number; when it is integral
    and its eight digits form a real date ('20250121', '20250121.0') that date
    is returned.  '2025-01-21', '20250230', 'TBD' and null give null.
    Date and timestamp columns pass through as dates.
    """
    raw = _col(c).cast("string")
    text = strip_ws(raw)
    number = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    integral = (number == F.floor(number)) & (number >= 10000000) & (number <= 99999999)
    digits = F.when(integral, number.cast("bigint").cast("string"))
    # Fast path: most values are already exactly eight digits, untrimmed.
    return F.when(raw.rlike(_EIGHT_DIGITS), F.try_to_date(raw, "yyyyMMdd")) \
        .otherwise(F.try_to_date(digits, "yyyyMMdd"))


def compact_date(c: Column | str) -> Column:
    """Midnight timestamp of a trimmed value that is exactly eight digits yyyyMMdd."""
    text = strip_ws(_col(c).cast("string"))
    return F.when(text.rlike(_EIGHT_DIGITS),
                  F.try_to_date(text, "yyyyMMdd")).cast("timestamp_ntz")


def text_timestamp(c: Column | str, formats=TEXT_DATE_FORMATS) -> Column:
    """First format of `formats` that reads the trimmed text; time of day kept.

    'yyyyMMdd' is only tried on values of exactly eight digits, so that
    decimal numbers such as '20250121.0' do not parse.  No time zone
    applies: the first format is read as written, the others are dates.
    """
    text = strip_ws(_col(c).cast("string"))
    readings = []
    for fmt in formats:
        if fmt == TEXT_DATE_FORMATS[0]:
            parsed = F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))
        else:
            parsed = F.try_to_date(text, fmt).cast("timestamp_ntz")
        if fmt == "yyyyMMdd":
            parsed = F.when(text.rlike(_EIGHT_DIGITS), parsed)
        readings.append(parsed)
    return F.coalesce(*readings)


def is_compact_text(c: Column | str) -> Column:
    """1 when the trimmed value is exactly eight ASCII digits, else 0 (null counts 0)."""
    text = strip_ws(_col(c).cast("string"))
    return F.coalesce(text.rlike(_EIGHT_DIGITS), F.lit(False)).cast("int")
