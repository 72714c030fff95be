"""Many k-means starts of many cohorts share their passes over the pages."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import Vectors

from trafficscope.operators import kmeans


def test_cohorts_share_passes_and_keep_their_own_groups(spark, monkeypatch):
    # Made-up vectors: cohort 1 has two far groups, cohort 2 three; one vector occurs three times.
    groups = {1: [0.0, 100.0], 2: [-50.0, 0.0, 50.0]}
    rows = [(c, Vectors.dense(at + i % 4, i % 4)) for c, places in groups.items() for at in places for i in range(6)]
    vectors = spark.createDataFrame(rows, ["cohort", "features"])
    passes, sums = [], kmeans._group_sums
    monkeypatch.setattr(kmeans, "_group_sums", lambda *given: passes.append(1) or sums(*given))
    for size in (kmeans.VECTORS_PER_TASK, 3):
        monkeypatch.setattr(kmeans, "VECTORS_PER_TASK", size)
        passes.clear()
        best = kmeans.best_centres(vectors, {c: (c, len(p)) for c, p in groups.items()}, 10, 1, 300, "cohort")
        # A hundred fits: one after the other, each takes two passes at least.
        assert len(passes) < 20
        for cohort, places in groups.items():
            offsets = np.array([i % 4 for i in range(6)])
            assert np.allclose(np.sort(best[cohort].centres[:, 0]), np.array(places) + offsets.mean())
            assert np.isclose(best[cohort].cost, 2 * len(places) * ((offsets - offsets.mean()) ** 2).sum())
