"""Report filters: dates, device clean-up and allow-list, facets and title search.

A FilterSpec is the state of a report's sidebar.  `filter_predicate` turns it
into one boolean Column, so that several specs can be evaluated in one scan
(see the saved-view reports); `apply_filters` is the single-spec form.

Every filter is a plain predicate on the row, so Catalyst merges them into one
Filter next to the Parquet scan and prunes every column the report does not use.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficscope.constants import ALLOWED_DEVICES, DEFAULT_COHORT_PHRASE
from trafficscope.functions.dates import numeric_day
from trafficscope.functions.text import clean_device


@dataclass(frozen=True)
class FilterSpec:
    """Selections of a traffic report.

    date_filter: when True, keep rows whose day lies in [start, end].  With
      both ends None the full range applies, which drops rows with no day.
      With exactly one end given no date filter applies (an incomplete range).
    allowed_devices: allow-list applied to the cleaned device (None: off).
    devices, countries, channels: exact selections; empty means no filter.
    search: case-insensitive regular expression on the title; empty: none.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    date_filter: bool = True
    allowed_devices: tuple[str, ...] | None = ALLOWED_DEVICES
    devices: tuple[str, ...] = field(default_factory=tuple)
    countries: tuple[str, ...] = field(default_factory=tuple)
    channels: tuple[str, ...] = field(default_factory=tuple)
    search: str | None = None


DEFAULT_FILTERS = FilterSpec()


def with_day(df: DataFrame, date_col: str = "traffic_date", out: str = "day") -> DataFrame:
    """Add the calendar day parsed from a numeric yyyyMMdd date column."""
    return df.withColumn(out, numeric_day(date_col))


def with_clean_device(df: DataFrame, device_col: str = "device_category") -> DataFrame:
    """Replace the device label by its trimmed lower-case form, in place."""
    return df.withColumn(device_col, clean_device(device_col))


def prepare_traffic(df: DataFrame) -> DataFrame:
    """Canonical traffic rows with the cleaned device and the parsed day."""
    return with_day(with_clean_device(df))


def search_predicate(title: Column, pattern: str | None, literal: bool = False) -> Column | None:
    """Case-insensitive, unanchored match of `pattern` in the title; null never matches."""
    if not pattern:
        return None
    if literal:
        return F.coalesce(F.lower(title).contains(pattern.lower()), F.lit(False))
    return F.coalesce(title.rlike("(?iu)" + pattern), F.lit(False))


def cohort_predicate(title: Column, phrase: str = DEFAULT_COHORT_PHRASE) -> Column:
    """Lower-cased title contains the phrase as plain text; null titles never."""
    return F.coalesce(F.lower(title).contains(phrase.lower()), F.lit(False))


def filter_predicate(spec: FilterSpec, day: Column | None = None,
                     device: Column | None = None, country: Column | None = None,
                     channel: Column | None = None, title: Column | None = None) -> Column:
    """One boolean Column for all selections of `spec` (cleaned device expected)."""
    day = F.col("day") if day is None else day
    device = F.col("device_category") if device is None else device
    country = F.col("country") if country is None else country
    channel = F.col("channel") if channel is None else channel
    title = F.col("page_title") if title is None else title

    parts: list[Column] = []
    if spec.date_filter:
        if spec.start is not None and spec.end is not None:
            parts.append(day.between(F.lit(spec.start), F.lit(spec.end)))
        elif spec.start is None and spec.end is None:
            parts.append(day.isNotNull())
    if spec.allowed_devices is not None:
        parts.append(device.isin(list(spec.allowed_devices)))
    if spec.devices:
        parts.append(device.isin(list(spec.devices)))
    if spec.countries:
        parts.append(country.isin(list(spec.countries)))
    if spec.channels:
        parts.append(channel.isin(list(spec.channels)))
    searched = search_predicate(title, spec.search)
    if searched is not None:
        parts.append(searched)
    if not parts:
        return F.lit(True)
    pred = parts[0]
    for p in parts[1:]:
        pred = pred & p
    return F.coalesce(pred, F.lit(False))


def validate_pattern(spark, pattern: str | None) -> bool:
    """True when Spark's (Java) regular-expression engine accepts the pattern."""
    if not pattern:
        return True
    try:
        spark.range(1).select(F.lit("").rlike("(?iu)" + pattern)).collect()
        return True
    except Exception:
        return False


def filter_dates(df: DataFrame, start: dt.date, end: dt.date,
                 date_col: str = "traffic_date") -> DataFrame:
    """Rows whose parsed day lies in [start, end]; adds `day`. Null days drop."""
    out = with_day(df, date_col)
    return out.where(F.col("day").between(F.lit(start), F.lit(end)))


def filter_known_devices(df: DataFrame, allowed=ALLOWED_DEVICES,
                         device_col: str = "device_category") -> DataFrame:
    """Rows whose cleaned device is on the allow-list; the label is replaced."""
    return with_clean_device(df, device_col).where(F.col(device_col).isin(list(allowed)))


def filter_values(df: DataFrame, selections: dict[str, list[str]]) -> DataFrame:
    """Exact, case-sensitive membership per column; an empty list means no filter."""
    out = df
    for column, values in selections.items():
        if values:
            out = out.where(F.col(column).cast("string").isin(list(values)))
    return out


def search_pages(df: DataFrame, pattern: str | None, title_col: str = "page_title",
                 literal: bool = False) -> DataFrame:
    """Rows whose title matches the pattern anywhere, ignoring case.

    The pattern is compiled by Spark before any row is read, so an invalid
    pattern fails the query up front.
    """
    pred = search_predicate(F.col(title_col), pattern, literal)
    if pred is None:
        return df
    if not literal and not validate_pattern(df.sparkSession, pattern):
        raise ValueError(f"invalid search pattern: {pattern!r}")
    return df.where(pred)


def filter_cohort(df: DataFrame, phrase: str = DEFAULT_COHORT_PHRASE,
                  title_col: str = "page_title") -> DataFrame:
    """Rows whose lower-cased title contains the cohort phrase (plain text)."""
    return df.where(cohort_predicate(F.col(title_col), phrase))


def apply_filters(df: DataFrame, spec: FilterSpec = DEFAULT_FILTERS) -> DataFrame:
    """Full report filter over raw traffic rows.

    Returns every input column with device_category replaced by the cleaned
    device, plus `day`.  The conjunction is the one of the report sidebar:
    dates, device allow-list, devices, countries, channels, title search.
    """
    if spec.search and not validate_pattern(df.sparkSession, spec.search):
        raise ValueError(f"invalid search pattern: {spec.search!r}")
    return prepare_traffic(df).where(filter_predicate(spec))


def default_filtered(df: DataFrame) -> DataFrame:
    """Traffic rows kept by the default report: a parsed day and a known device."""
    return apply_filters(df, DEFAULT_FILTERS)


def facet_values(df: DataFrame, spec: FilterSpec = DEFAULT_FILTERS) -> DataFrame:
    """Selectable values per facet, each reflecting only the filters before it.

    device values come from rows passing the date filter and allow-list;
    country values additionally respect the device selection; channel values
    also respect the country selection.  Output (facet, value), sorted.
    """
    base = prepare_traffic(df)
    base_spec = FilterSpec(start=spec.start, end=spec.end, date_filter=spec.date_filter,
                           allowed_devices=spec.allowed_devices)
    base = base.where(filter_predicate(base_spec))

    # One pass: tag each row with the facets it feeds, then de-duplicate.
    dev_ok = F.lit(True)
    cty_ok = F.col("device_category").isin(list(spec.devices)) if spec.devices else F.lit(True)
    chn_ok = cty_ok & (F.col("country").isin(list(spec.countries)) if spec.countries else F.lit(True))
    tagged = base.select(
        F.explode(F.array(
            F.when(dev_ok, F.struct(F.lit("device").alias("facet"),
                                    F.col("device_category").cast("string").alias("value"))),
            F.when(cty_ok, F.struct(F.lit("country").alias("facet"),
                                    F.col("country").cast("string").alias("value"))),
            F.when(chn_ok, F.struct(F.lit("channel").alias("facet"),
                                    F.col("channel").cast("string").alias("value"))),
        )).alias("f"))
    return (tagged.where(F.col("f").isNotNull() & F.col("f.value").isNotNull())
            .select("f.facet", "f.value").distinct()
            .orderBy("facet", "value"))
