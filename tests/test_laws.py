"""Laws that hold on any traffic table: totals add up, shares sum to one,
filters are idempotent, and results do not depend on the partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trafficscope.operators import filters, metrics
from trafficscope.operators import features as feat
from trafficscope.plans.tables import page_traffic


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def traffic(request, spark, data_dir):
    return page_traffic(spark, os.path.join(data_dir, request.param))


def test_device_and_day_totals_add_up(traffic):
    kept = filters.apply_filters(traffic)
    total = metrics.traffic_kpis(kept).first()["total_users"]
    mix = metrics.device_mix(kept).collect()
    assert sum(r["users"] for r in mix) == total
    assert sum(r["share_pct"] for r in mix) == pytest.approx(100.0)
    trend = {r["day"]: r["users"] for r in metrics.traffic_trend(kept).collect()}
    by_device = {}
    for r in metrics.daily_trend_by_device(kept).collect():
        by_device[r["day"]] = by_device.get(r["day"], 0) + r["users"]
    assert by_device == trend


def test_cohort_shares_sum_to_one(traffic):
    cohort = filters.filter_cohort(filters.apply_filters(traffic))
    shares = feat.add_ratios(feat.page_rollup(cohort, ("active_users",)))
    assert shares.agg(F.sum("share_of_cohort_users")).first()[0] == pytest.approx(1.0)


def test_filters_are_idempotent(traffic):
    once = filters.apply_filters(traffic)
    twice = filters.apply_filters(once.drop("day"))
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_results_do_not_depend_on_partitioning(traffic):
    kept = filters.apply_filters(traffic)
    spread = filters.apply_filters(traffic.repartition(7))
    assert metrics.top_pages(kept).collect() == metrics.top_pages(spread).collect()
    assert metrics.top_pages_by_country(kept).exceptAll(
        metrics.top_pages_by_country(spread)).count() == 0
