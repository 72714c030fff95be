"""Hand-computed results on a small golden traffic table.

The rows are made up for the test: a numeric date column, an impossible
date, a missing title and country, messy and unknown devices, a missing
session count.
"""

from __future__ import annotations

import datetime as dt

import pytest

from trafficscope.operators import features as feat
from trafficscope.operators import filters, metrics, quality

GOLDEN = [
    (1, 20250101, "Home", "desktop", "US", "Direct", 100, 120, 400),
    (2, 20250101, "Rural Development Loans", " Mobile ", "US", "Search", 40, 60, 150),
    (3, 20250102, "RURAL DEVELOPMENT Grants", "tablet", "CA", "Search", 0, 5, 10),
    (4, 20250102, None, "Smart TV", None, "Direct", 50, 50, 70),
    (5, 20250103, "Home", "mobile", "MX", "Referral", 10, None, 20),
    (6, 20250230, "Home", "desktop", "US", "Direct", 999, 999, 999),
    (7, 20250103, "Home", "(other)", "US", "Direct", 888, 888, 888),
    (8, 20250103, "Home", None, "US", "Direct", 777, 777, 777),
]
SCHEMA = ("row_id long, traffic_date long, page_title string, device_category string, "
          "country string, channel string, active_users long, sessions long, event_count long")


@pytest.fixture(scope="module")
def kept(spark):
    return filters.apply_filters(spark.createDataFrame(GOLDEN, SCHEMA))


def test_default_filters_keep_rows_one_to_five(kept):
    assert sorted(r["row_id"] for r in kept.collect()) == [1, 2, 3, 4, 5]


def test_facets_cascade_from_device_selection(spark):
    spec = filters.FilterSpec(devices=("mobile",))
    got = {(r["facet"], r["value"]) for r in
           filters.facet_values(spark.createDataFrame(GOLDEN, SCHEMA), spec).collect()}
    assert {v for f, v in got if f == "device"} == {"desktop", "mobile", "tablet", "smart tv"}
    assert {v for f, v in got if f == "country"} == {"MX", "US"}
    assert {v for f, v in got if f == "channel"} == {"Referral", "Search"}


def test_headline_figures_and_cohort(kept):
    k = metrics.traffic_kpis(kept).first()
    assert (k["total_users"], k["total_sessions"], k["total_events"], k["distinct_titles"]) == \
        (200, 235, 650, 3)
    assert metrics.cohort_share(kept).first()["cohort_share"] == pytest.approx(20.0)
    c = metrics.cohort_summary(kept).first()
    assert (c["rows"], c["users"], c["sessions"], c["pages"]) == (2, 40, 65, 2)


def test_trend_devices_countries(kept):
    assert [(r["day"], r["users"]) for r in metrics.traffic_trend(kept).collect()] == [
        (dt.date(2025, 1, 1), 140), (dt.date(2025, 1, 2), 50), (dt.date(2025, 1, 3), 10)]
    assert [(r["device"], r["users"]) for r in metrics.device_mix(kept).collect()] == [
        ("desktop", 100), ("mobile", 50), ("smart tv", 50), ("tablet", 0)]
    assert [(r["country"], r["users"]) for r in metrics.top_countries(kept).collect()] == [
        ("US", 140), ("MX", 10), ("CA", 0)]


def test_top_and_leading_page(kept):
    assert [(r["page_title"], r["users"]) for r in metrics.top_pages(kept).collect()] == [
        ("Home", 110), (None, 50), ("Rural Development Loans", 40),
        ("RURAL DEVELOPMENT Grants", 0)]
    lead = metrics.leading_page(kept).first()
    assert (lead["page_title"], lead["users"], lead["share_pct"]) == ("Home", 110, 55.0)


def test_sessions_profile_and_cohort_ratios(kept):
    prof = {r["column"]: r for r in quality.profile_columns(kept).collect()}
    s = prof["sessions"]
    assert (s["missing_values"], s["missing_rate"], s["unique_values"]) == (1, 0.2, 4)
    cohort = filters.filter_cohort(kept)
    pages = {r["page_title"]: r for r in feat.add_ratios(
        feat.page_rollup(cohort, ("active_users", "sessions"))).collect()}
    loans, grants = pages["Rural Development Loans"], pages["RURAL DEVELOPMENT Grants"]
    assert (loans["sessions_per_user"], loans["share_of_cohort_users"]) == (1.5, 1.0)
    assert (grants["sessions_per_user"], grants["share_of_cohort_users"]) == (0.0, 0.0)


def test_search_is_a_case_insensitive_pattern(spark):
    # Made-up titles: a pattern with a dot, its literal text, and a null title.
    df = spark.createDataFrame([("ABC",), ("a.c",), (None,), ("xyz",)], "page_title string")
    assert sorted(r[0] for r in filters.search_pages(df, "a.c").collect()) == ["ABC", "a.c"]
    assert [r[0] for r in filters.search_pages(df, "a.c", literal=True).collect()] == ["a.c"]
    with pytest.raises(ValueError):
        filters.search_pages(df, "grants(")
