"""Report jobs over the page_traffic table.

Each function takes (spark, base_dir), applies the default report filters
(a parsed day and a device on the allow-list) unless it says otherwise, and
returns the report as a DataFrame with stable column names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficscope.constants import ALLOWED_DEVICES
from trafficscope.functions.dates import compact_date, is_compact_text, numeric_day, text_timestamp
from trafficscope.functions.text import clean_device
from trafficscope.operators import filters, metrics
from trafficscope.plans.tables import page_traffic

TRAFFIC_COLUMNS = (
    "source_file", "source_sheet", "exported_at", "traffic_date", "page_title", "page_path",
    "device_category", "country", "channel", "active_users", "sessions", "event_count",
    "views_per_session", "average_session_duration", "bounce_rate", "exits", "returning_users",
)


def filtered_traffic(spark: SparkSession, base_dir: str,
                     spec: filters.FilterSpec = filters.DEFAULT_FILTERS) -> DataFrame:
    """page_traffic after the report filters (cleaned device, plus day)."""
    return filters.apply_filters(page_traffic(spark, base_dir), spec)


def traffic_kpis(spark, base_dir):
    """Headline totals of users, sessions, events and distinct titles."""
    return metrics.traffic_kpis(filtered_traffic(spark, base_dir))


def cohort_share(spark, base_dir):
    """The default cohort's share of all filtered users, in percent."""
    return metrics.cohort_share(filtered_traffic(spark, base_dir))


def cohort_summary(spark, base_dir):
    """Rows, users, sessions and pages of the default cohort."""
    return metrics.cohort_summary(filtered_traffic(spark, base_dir))


def traffic_trend(spark, base_dir):
    """Summed users per day, ascending."""
    return metrics.traffic_trend(filtered_traffic(spark, base_dir))


def trend_revisions(spark, base_dir):
    """Users of each day as they stood after every day of exports."""
    return metrics.trend_revisions(filtered_traffic(spark, base_dir))


def missed_cohort_pages(spark, base_dir):
    """Pages that the default cohort misses because their titles space or punctuate its phrase differently."""
    return metrics.missed_cohort_pages(filtered_traffic(spark, base_dir))


def device_mix(spark, base_dir):
    """Users and share per cleaned device."""
    return metrics.device_mix(filtered_traffic(spark, base_dir))


def channel_mix(spark, base_dir):
    """Users and share per acquisition channel."""
    return metrics.channel_mix(filtered_traffic(spark, base_dir))


def top_pages(spark, base_dir):
    """Fifteen busiest page titles."""
    return metrics.top_pages(filtered_traffic(spark, base_dir))


def top_countries(spark, base_dir):
    """Fifteen busiest countries."""
    return metrics.top_countries(filtered_traffic(spark, base_dir))


def leading_page(spark, base_dir):
    """The busiest page and its share of users."""
    return metrics.leading_page(filtered_traffic(spark, base_dir))


def daily_trend_by_device(spark, base_dir):
    """Users and sessions per day and device."""
    return metrics.daily_trend_by_device(filtered_traffic(spark, base_dir))


def cohort_daily_trend(spark, base_dir):
    """Cohort users, all users and cohort share per day."""
    return metrics.cohort_daily_trend(filtered_traffic(spark, base_dir))


def weekly_users(spark, base_dir):
    """Users, sessions and distinct titles per Monday-based week."""
    return metrics.weekly_users(filtered_traffic(spark, base_dir))


def page_daily_users(spark, base_dir):
    """Users, sessions and rows per title and day."""
    return metrics.page_daily_users(filtered_traffic(spark, base_dir))


def top_pages_by_country(spark, base_dir):
    """Five busiest pages per country."""
    return metrics.top_pages_by_country(filtered_traffic(spark, base_dir))


#: The two quarters that period comparisons look at, days inclusive.
FIRST_PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 3, 31))
SECOND_PERIOD = (dt.date(2025, 4, 1), dt.date(2025, 6, 30))


def page_movers(spark, base_dir, first=FIRST_PERIOD, second=SECOND_PERIOD):
    """The fifteen pages whose users rose most between two periods, and the fifteen that fell most."""
    return metrics.page_movers(filtered_traffic(spark, base_dir), first, second)


def dashboard_cube(spark, base_dir):
    """Headline figures for every choice of month, device, country and channel."""
    return metrics.dashboard_cube(filtered_traffic(spark, base_dir))


def date_bounds(spark, base_dir):
    """First and last day of the whole unfiltered table."""
    return metrics.date_bounds(filters.with_day(page_traffic(spark, base_dir)))


def file_totals(spark, base_dir):
    """Rows, users, date span and undated rows per file and sheet, unfiltered."""
    return metrics.file_totals(filters.with_day(page_traffic(spark, base_dir)))


def preview_rows(spark, base_dir):
    """First 500 filtered rows in a stated order."""
    return metrics.preview_rows(filtered_traffic(spark, base_dir))


# Selections used by the facet and filter reports.
FACET_DEVICES = ("mobile",)
FACET_COUNTRIES = ("Canada", "Mexico")


def facet_values(spark, base_dir):
    """Selectable devices, countries and channels, cascading."""
    spec = filters.FilterSpec(devices=FACET_DEVICES, countries=FACET_COUNTRIES)
    return filters.facet_values(page_traffic(spark, base_dir), spec)


def filter_dates(spark, base_dir, start=dt.date(2025, 2, 1), end=dt.date(2025, 3, 31)):
    """Rows whose day lies in [start, end], plus the day."""
    return filters.filter_dates(page_traffic(spark, base_dir), start, end)


def filter_known_devices(spark, base_dir):
    """Rows on a known device, device label cleaned."""
    return filters.filter_known_devices(page_traffic(spark, base_dir))


def filter_values(spark, base_dir, countries=("United States", "Canada"),
                  channels=("Organic Search", "Referral")):
    """Rows of the chosen countries and channels (exact match)."""
    return filters.filter_values(page_traffic(spark, base_dir),
                                 {"country": list(countries), "channel": list(channels)})


def search_pages(spark, base_dir, pattern="loan|grant"):
    """Rows whose title matches a case-insensitive pattern."""
    return filters.search_pages(page_traffic(spark, base_dir), pattern)


def filter_cohort(spark, base_dir, phrase="rural development"):
    """Rows of the cohort (title contains the phrase)."""
    return filters.filter_cohort(page_traffic(spark, base_dir), phrase)


# The full specification exercised by apply_filters.
APPLY_FILTERS_SPEC = filters.FilterSpec(
    start=dt.date(2025, 1, 1), end=dt.date(2025, 3, 31),
    devices=("desktop", "mobile"),
    countries=("United States", "Canada", "Mexico"),
    channels=("Organic Search", "Direct"),
    search="loan",
)


def apply_filters(spark, base_dir, spec=APPLY_FILTERS_SPEC):
    """Rows passing a full filter specification, device cleaned, plus day."""
    return filters.apply_filters(page_traffic(spark, base_dir), spec)


def parse_numeric_dates(spark, base_dir):
    """Each distinct traffic_date value with its numeric yyyyMMdd day."""
    values = page_traffic(spark, base_dir).select("traffic_date").distinct()
    return values.select("traffic_date", numeric_day("traffic_date").alias("day"))


def parse_text_dates(spark, base_dir):
    """Each distinct traffic_date value read by the ordered text formats."""
    values = page_traffic(spark, base_dir).select("traffic_date").distinct()
    return values.select("traffic_date", text_timestamp("traffic_date").alias("parsed"))


def parse_compact_dates(spark, base_dir):
    """Each distinct traffic_date value under the column-wide compact decision.

    The decision (more than half of all rows are eight digits) is a scalar
    subquery over the whole column; the parse follows it.
    """
    traffic = page_traffic(spark, base_dir)
    share = traffic.select(F.avg(is_compact_text("traffic_date"))).scalar()
    compact = F.coalesce(share > 0.5, F.lit(False))
    values = traffic.select("traffic_date").distinct()
    return values.select(
        "traffic_date",
        F.when(compact, compact_date("traffic_date"))
         .otherwise(text_timestamp("traffic_date")).alias("parsed"),
        compact.alias("compact"))


def normalize_device(spark, base_dir):
    """Each distinct device label with its cleaned form and allow-list flag."""
    values = page_traffic(spark, base_dir).select("device_category").distinct()
    device = clean_device("device_category")
    return values.select(
        "device_category", device.alias("device"),
        F.coalesce(device.isin(list(ALLOWED_DEVICES)), F.lit(False)).alias("allowed"))
