"""Turning a bound date column into timestamps, whatever its stored type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from trafficscope.functions.dates import compact_date, is_compact_text, numeric_day, text_timestamp


def parse_date_column(df: DataFrame, column: str) -> DataFrame:
    """Replace `column` by a timestamp_ntz reading of its values.

    Date and timestamp columns pass through; numbers are read as yyyyMMdd
    (fractions and impossible dates give null); text is read as compact
    yyyyMMdd when more than half of all rows are eight digits, else by the
    ordered text formats.  The text decision is a scalar subquery.
    """
    dtype = df.schema[column].dataType
    c = F.col(f"`{column}`")
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        parsed = c.cast("timestamp_ntz")
    elif isinstance(dtype, NumericType):
        parsed = numeric_day(c).cast("timestamp_ntz")
    else:
        share = df.select(F.avg(is_compact_text(c))).scalar()
        parsed = F.when(F.coalesce(share > 0.5, F.lit(False)), compact_date(c)) \
            .otherwise(text_timestamp(c))
    return df.withColumn(column, parsed)
