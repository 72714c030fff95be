"""Traffic report jobs against the reference SQL, on several table folders."""

from __future__ import annotations

import os

import pytest

from trafficscope.plans import reference_sql as ref
from trafficscope.plans import traffic_reports as tr
from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "traffic_kpis": (tr.traffic_kpis, ref.TRAFFIC_KPIS_SQL, False),
    "cohort_share": (tr.cohort_share, ref.COHORT_SHARE_SQL, False),
    "cohort_summary": (tr.cohort_summary, ref.COHORT_SUMMARY_SQL, False),
    "traffic_trend": (tr.traffic_trend, ref.TRAFFIC_TREND_SQL, True),
    "trend_revisions": (tr.trend_revisions, ref.TREND_REVISIONS_SQL, False),
    "missed_cohort_pages": (tr.missed_cohort_pages, ref.MISSED_COHORT_PAGES_SQL, False),
    "device_mix": (tr.device_mix, ref.DEVICE_MIX_SQL, True),
    "channel_mix": (tr.channel_mix, ref.CHANNEL_MIX_SQL, True),
    "page_movers": (tr.page_movers, ref.PAGE_MOVERS_SQL, False),
    "dashboard_cube": (tr.dashboard_cube, ref.DASHBOARD_CUBE_SQL, False),
    "top_pages": (tr.top_pages, ref.TOP_PAGES_SQL, True),
    "top_countries": (tr.top_countries, ref.TOP_COUNTRIES_SQL, True),
    "leading_page": (tr.leading_page, ref.LEADING_PAGE_SQL, False),
    "daily_trend_by_device": (tr.daily_trend_by_device, ref.DAILY_TREND_BY_DEVICE_SQL, False),
    "cohort_daily_trend": (tr.cohort_daily_trend, ref.COHORT_DAILY_TREND_SQL, True),
    "weekly_users": (tr.weekly_users, ref.WEEKLY_USERS_SQL, True),
    "page_daily_users": (tr.page_daily_users, ref.PAGE_DAILY_USERS_SQL, False),
    "top_pages_by_country": (tr.top_pages_by_country, ref.TOP_PAGES_BY_COUNTRY_SQL, False),
    "date_bounds": (tr.date_bounds, ref.DATE_BOUNDS_SQL, False),
    "file_totals": (tr.file_totals, ref.FILE_TOTALS_SQL, False),
    "preview_rows": (tr.preview_rows, ref.PREVIEW_ROWS_SQL, True),
    "facet_values": (tr.facet_values, ref.FACET_VALUES_SQL, True),
    "filter_dates": (tr.filter_dates, ref.FILTER_DATES_SQL, False),
    "filter_known_devices": (tr.filter_known_devices, ref.FILTER_KNOWN_DEVICES_SQL, False),
    "filter_values": (tr.filter_values, ref.FILTER_VALUES_SQL, False),
    "search_pages": (tr.search_pages, ref.SEARCH_PAGES_SQL, False),
    "filter_cohort": (tr.filter_cohort, ref.FILTER_COHORT_SQL, False),
    "apply_filters": (tr.apply_filters, ref.APPLY_FILTERS_SQL, False),
    "parse_numeric_dates": (tr.parse_numeric_dates, ref.PARSE_NUMERIC_DATES_SQL, False),
    "parse_text_dates": (tr.parse_text_dates, ref.PARSE_TEXT_DATES_SQL, False),
    "parse_compact_dates": (tr.parse_compact_dates, ref.PARSE_COMPACT_DATES_SQL, False),
    "normalize_device": (tr.normalize_device, ref.NORMALIZE_DEVICE_SQL, False),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    job, sql, ordered = CASES[name]
    base = os.path.join(data_dir, folder)
    actual = spark_rows(job(spark, base))
    expected = duck_rows(duck_connection(base), sql)
    assert_same_rows(actual, expected, ordered=ordered)


def test_whitespace_set_is_python_isspace():
    from trafficscope.functions.text import WHITESPACE
    assert set(WHITESPACE) == {chr(i) for i in range(0x110000) if chr(i).isspace()}


def test_strip_and_day_parse_edge_values(spark):
    from trafficscope.functions.dates import numeric_day
    from trafficscope.functions.text import clean_device
    # Made-up labels and dates covering edge white space and number shapes.
    rows = [(" Desktop\t", "20250121"), ("　Smart  TV ", " 20250121.0 "),
            ("\x1cmobile\n", "2.0250121E7"), (None, "20250230"), ("tablet", "2025-01-21")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [(r[0], r[1]) for r in df.select(clean_device("d"), numeric_day("t")).collect()]
    import datetime as dt
    day = dt.date(2025, 1, 21)
    assert got == [("desktop", day), ("smart  tv", day), ("mobile", day), (None, None),
                   ("tablet", None)]
