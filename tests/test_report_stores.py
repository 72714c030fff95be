"""Stores and precomputed figures against reference SQL and against plain sums over the loaded folder."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows
from trafficscope.plans import ingest_jobs as ij
from trafficscope.plans import reference_sql as ref
from trafficscope.plans import report_stores as rs

FOLDERS = ["sf0.001", "odd"]
DEVICES = ("desktop", "mobile", "tablet", "smart tv")


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_store(spark, data_dir, scratch_dir, folder):
    base, store = os.path.join(data_dir, folder), os.path.join(scratch_dir, "days")
    expected = duck_rows(duck_connection(base), ref.DAILY_REPORT_STORE_SQL)
    assert_same_rows(spark_rows(rs.daily_report_store(spark, base, store)), expected)
    stored = rs.stored_days(spark, store).count()
    # A second run replaces the days.
    assert_same_rows(spark_rows(rs.daily_report_store(spark, base, store)), expected)
    assert rs.stored_days(spark, store).count() == stored == sum(row[1] for row in expected)
    # A report on one day reads that day's files only.
    day = dt.date(2025, 2, 3)
    one = rs.stored_days(spark, store, day, day)
    assert one.inputFiles() and "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().toString()


def test_copies_are_removed_where_a_day_is_written(spark):
    rows = [("a", "s", "x", 1), ("b", "s", "x", 1), ("a", "s", None, 1), ("b", "t", None, 1), ("a", "s", "x", 2)]
    df = spark.createDataFrame(rows, "source_file string, source_sheet string, title string, day int")
    found = rs.distinct_rows(df.repartition("day"), ("day",))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r["title"] or "", r["day"], r["copies"]) for r in found.collect()) == [("", 1, 2), ("x", 1, 2), ("x", 2, 1)]


def test_busy_days_are_divided(spark, data_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(rs, "DAY_FILE_ROWS", 5)
    base = os.path.join(data_dir, "odd")
    expected = duck_rows(duck_connection(base), ref.DAILY_REPORT_STORE_SQL)
    assert_same_rows(spark_rows(rs.daily_report_store(spark, base, os.path.join(scratch_dir, "parts"))), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_date_ranges(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(rs.date_range_headlines(spark, base)),
                     duck_rows(duck_connection(base), ref.DATE_RANGE_HEADLINES_SQL))


@pytest.mark.parametrize("folder", FOLDERS)
def test_dashboard(spark, data_dir, scratch_dir, folder):
    base = os.path.join(data_dir, folder)
    rows = [r for r in ij.folder_traffic_rows(spark, base).collect()
            if r["day"] and r["device"] and r["device"].strip().lower() in DEVICES]
    users = lambda r: r["users"] or 0
    found = defaultdict(dict)
    for report, position, item, value in rs.dashboard_from_folder(spark, base, scratch_dir).collect():
        found[report][position] = (item, value)
    expected = {"trend": defaultdict(float), "devices": defaultdict(float), "pages": defaultdict(float), "countries": defaultdict(float)}
    for r in rows:
        expected["trend"][r["day"].isoformat()] += users(r)
        expected["devices"][r["device"].strip().lower()] += users(r)
        expected["pages"][r["page"]] += users(r)
        if r["country"] is not None:
            expected["countries"][r["country"]] += users(r)
    total = sum(map(users, rows))
    cohort = sum(users(r) for r in rows if "rural development" in (r["page"] or "").lower())
    lines = {"totals": [("users", total), ("sessions", sum(r["sessions"] or 0 for r in rows)),
                        ("events", sum(r["events"] or 0 for r in rows)), ("pages", len(expected["pages"].keys() - {None})),
                        ("cohort_share", 100 * cohort / total)]}
    for report, groups in expected.items():
        order = (lambda g: g[0]) if report == "trend" else (lambda g: (-g[1], g[0] is None, (g[0] or "").encode()))
        lines[report] = sorted(groups.items(), key=order)[:15 if report in ("pages", "countries") else None]
    assert found.keys() == lines.keys()
    for report, wanted in lines.items():
        assert_same_rows([found[report][k + 1] for k in range(len(wanted))], wanted, ordered=True)
        assert len(found[report]) == len(wanted)
    assert {"inventory", "traffic", "totals", "trend", "devices", "pages", "countries"} <= set(os.listdir(scratch_dir))
