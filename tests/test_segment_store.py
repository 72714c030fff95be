"""Saved segments: one fit for all reports, reused until the traffic changes."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trafficscope.operators import segments as seg
from trafficscope.plans import segment_store as store
from trafficscope.plans import segmentation_jobs as sj
from trafficscope.plans.tables import read_table


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_reports_share_one_saved_fit(spark, data_dir, scratch_dir, monkeypatch, size):
    base = os.path.join(data_dir, size)
    rows = store.segment_report_store(spark, base, scratch_dir).collect()
    features = {r["page_title"]: r for r in sj.sanitize_features(spark, base).collect()}
    assert sorted(r["page_title"] for r in rows) == sorted(features)
    names = dict(read_table(spark, base, "segment_names").select("segment_rank", "segment_label").collect())
    rules = seg.rules_from_table(read_table(spark, base, "segment_actions"))
    pages, users = Counter(r["segment_rank"] for r in rows), defaultdict(int)
    for r in rows:
        page = features[r["page_title"]]
        users[r["segment_rank"]] += int(page["active_users"])
        assert (r["x"], r["y"], r["size"]) == pytest.approx((page["sessions"], page["views_per_session"], page["active_users"]))
        assert r["segment_label"] == names[r["segment_rank"]]
        assert r["action"] == next((a for text, a in rules if text is None or text in (r["segment_label"] or "")), None)
    assert all((r["segment_pages"], r["segment_users"]) == (pages[r["segment_rank"]], users[r["segment_rank"]]) for r in rows)
    assert [users[k] for k in sorted(users)] == sorted(users.values(), reverse=True)

    reports = os.path.join(scratch_dir, "reports")
    version = next(os.path.join(reports, state, os.listdir(os.path.join(reports, state))[0]) for state in os.listdir(reports))
    labels = {r["page_title"]: r["segment_label"] for r in rows}
    for report in ("opportunity_map", "segmented_pages"):
        written = spark.read.parquet(os.path.join(version, report))
        assert dict(written.select("page_title", "segment_label").collect()) == labels
    profile = spark.read.parquet(os.path.join(version, "segment_profile")).collect()
    assert {r["segment_label"]: r["pages"] for r in profile} == Counter(labels.values())

    def no_fit(*args, **settings):
        raise AssertionError("fitted again")

    monkeypatch.setattr(seg, "fit_segments", no_fit)
    assert sorted(store.segment_report_store(spark, base, scratch_dir).collect()) == sorted(rows)
    assert len(os.listdir(reports)) == 1


def test_only_changed_traffic_is_fitted_again(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows, names = sj.cohort_rows(spark, base), read_table(spark, base, "segment_names")
    fit = store.saved_fit(rows, names, scratch_dir)
    assert store.saved_fit(rows.repartition(5), names, scratch_dir) == fit
    saved = dict(spark.read.parquet(os.path.join(fit, "pages")).select("page_title", "segment_rank").collect())
    assert dict(store.assign_to_saved(rows, fit).collect()) == saved
    more = rows.withColumn("sessions", F.col("sessions") + 1)
    assert store.fingerprint(more, ["sessions"]) != store.fingerprint(rows, ["sessions"])
    assert store.fingerprint(rows.union(rows), ["sessions"]) != store.fingerprint(rows, ["sessions"])
    assert store.saved_fit(more, names, scratch_dir) != fit


def test_a_failed_run_leaves_nothing_to_read(spark, scratch_dir):
    def fail(folder):
        os.makedirs(folder)
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        store.saved_version(spark, scratch_dir, fail)
    version = store.saved_version(spark, scratch_dir, os.makedirs)
    assert store.saved_version(spark, scratch_dir, fail) == version
