"""k-means segmentation: laws of the result and a brute-force cost check."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficscope.operators import segments as seg
from trafficscope.plans import segmentation_jobs as sj
from trafficscope.plans.tables import read_table


@pytest.fixture(scope="module")
def segments(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    return sj.CohortSegments(sj.cohort_rows(spark, base),
                             read_table(spark, base, "segment_names"))


def _matrix(segments):
    rows = segments.fit.model.transform(segments.vectors).select(
        "page_title", "features", "segment").collect()
    x = np.array([r["features"].toArray() for r in rows])
    labels = np.array([r["segment"] for r in rows])
    return x, labels


def _kmeans_pp_cost(x, k, rng):
    centres = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d2 = np.min(((x[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), axis=1)
        p = d2 / d2.sum() if d2.sum() > 0 else np.full(len(x), 1 / len(x))
        centres.append(x[rng.choice(len(x), p=p)])
    c = np.array(centres)
    for _ in range(300):
        lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return ((x - c[lab]) ** 2).sum()


def test_every_page_is_nearest_its_own_group_mean(segments):
    x, labels = _matrix(segments)
    groups = sorted(set(labels))
    assert len(groups) == segments.k
    means = np.array([x[labels == g].mean(0) for g in groups])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    own = d[np.arange(len(x)), [groups.index(g) for g in labels]]
    assert np.all(own <= d.min(1) + 1e-9)


def test_cost_within_two_percent_of_best_kmeans_plus_plus(segments):
    x, labels = _matrix(segments)
    cost = sum(((x[labels == g] - x[labels == g].mean(0)) ** 2).sum() for g in set(labels))
    rng = np.random.default_rng(7)
    best = min(_kmeans_pp_cost(x, segments.k, rng) for _ in range(20))
    assert cost <= 1.02 * best + 1e-9


def test_ranks_follow_users_and_cover_the_cohort(segments):
    ranks = segments.rank_segments().collect()
    assert [r["segment_rank"] for r in ranks] == list(range(1, segments.k + 1))
    users = [r["users"] for r in ranks]
    assert users == sorted(users, reverse=True)
    features = segments.features.agg(F.count("*"), F.sum("active_users")).first()
    assert sum(r["pages"] for r in ranks) == features[0]
    assert sum(users) == int(features[1])


def test_labels_follow_rank(segments, spark, data_dir):
    names = dict(read_table(spark, os.path.join(data_dir, "sf0.001"), "segment_names")
                 .select("segment_rank", "segment_label").collect())
    for r in segments.label_segments().collect():
        assert r["segment_label"] == names[r["segment_rank"]]


def test_actions_take_the_first_matching_rule(segments):
    rules = [("Core", "first"), (None, "fallback"), ("Demand", "never")]
    for r in segments.recommend_actions(rules).collect():
        expected = "first" if "Core" in r["segment_label"] else "fallback"
        assert r["action"] == expected


def test_default_k_bounds():
    assert seg.default_k(3) == 3
    assert seg.default_k(2) == 2
    assert seg.default_k(100) == 4
    assert seg.default_k(100, 12) == 8
    with pytest.raises(ValueError):
        seg.default_k(1)


def _scaled_matrix(features_df):
    rows = features_df.orderBy("page_title").collect()
    return np.array([[r[c] for c in sj.FEATURES] for r in rows])


def test_segment_count_costs_near_brute_force(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    costs = {r["k"]: r["cost"] for r in sj.segment_count_costs(spark, base).collect()}
    x = _scaled_matrix(sj.standardize_features(spark, base))
    assert sorted(costs) == list(range(2, min(8, len(x)) + 1))
    rng = np.random.default_rng(11)
    for k, cost in costs.items():
        best = min(_kmeans_pp_cost(x, k, rng) for _ in range(20))
        assert cost <= 1.02 * best + 1e-9


def test_later_pages_go_to_the_nearest_fitted_segment(spark, data_dir):
    from trafficscope.operators import features as feat
    from trafficscope.operators.filters import filter_cohort
    base = os.path.join(data_dir, "sf0.01")
    rows = sj.cohort_rows(spark, base)
    split = sj.ASSIGN_SPLIT_DAY
    names = read_table(spark, base, "segment_names")
    fitted = sj.CohortSegments(rows.where(F.col("day") < F.lit(split)), names)
    assigned = {r["page_title"]: r for r in sj.assign_pages_to_segments(spark, base).collect()}
    later = feat.cohort_features(filter_cohort(rows.where(F.col("day") >= F.lit(split))))
    scaled = feat.apply_scaling(later, feat.fit_scaling(fitted.features, sj.FEATURES), sj.FEATURES)
    centres = fitted.fit.model.clusterCenters()
    rank_of = {r["segment"]: r["segment_rank"] for r in fitted.ranks.collect()}
    label_of = dict(names.select("segment_rank", "segment_label").collect())
    seen = {r["page_title"] for r in fitted.features.select("page_title").collect()}
    for r in scaled.collect():
        x = np.array([r[c] for c in sj.FEATURES])
        d = [float(((x - c) ** 2).sum()) for c in centres]
        got = assigned[r["page_title"]]
        nearest = [rank_of[i] for i, v in enumerate(d) if v <= min(d) + 1e-9]
        assert got["segment_rank"] in nearest
        assert got["segment_label"] == label_of[got["segment_rank"]]
        assert got["seen_in_fit"] == (r["page_title"] in seen)
    assert len(assigned) == scaled.count()


def test_pages_that_are_alike_still_fill_every_group(spark):
    # Made-up features: eight pages with two distinct vectors, then all alike.
    for values in ([1.0, 5.0], [3.0]):
        pages = spark.createDataFrame([(f"page {i}", values[i % len(values)], 0.0) for i in range(8)],
                                      "page_title string, a double, b double")
        vectors, count = seg.page_vectors(pages, ["a", "b"])
        fit = seg.fit_segments(vectors, seg.default_k(count), starts=2)
        rows = seg.fill_groups(seg.assign_segments(fit, vectors), fit.k).join(pages, "page_title").collect()
        assert len(rows) == 8 and len({r["segment"] for r in rows}) == 4
        assert all(len({r["a"] for r in rows if r["segment"] == s}) == 1 for s in {r["segment"] for r in rows})


def test_segments_on_chosen_metrics_rank_by_pages(spark, data_dir):
    rows = sj.chosen_metric_segments(spark, os.path.join(data_dir, "sf0.001")).collect()
    pages = [sum(r["segment_rank"] == rank for r in rows) for rank in range(1, 5)]
    assert pages == sorted(pages, reverse=True) and min(pages) > 0 and sum(pages) == len(rows)
    assert all((r["x"], r["y"], r["size"]) == (r["average_session_duration"], r["bounce_rate"],
                                              r["average_session_duration"]) for r in rows)


def test_stability_is_the_share_of_pages_that_keep_their_rank(spark, data_dir):
    rows = sj.segment_stability(spark, os.path.join(data_dir, "sf0.001")).collect()
    both = [r for r in rows if r["first_rank"] and r["second_rank"]]
    assert len({r["page_title"] for r in rows}) == len(rows) and both
    assert all(r["kept"] == (r["first_rank"] == r["second_rank"]) for r in both)
    assert {r["stability"] for r in rows} == {sum(r["kept"] for r in both) / len(both)}
    assert all(r["kept"] is None for r in rows if r not in both)
