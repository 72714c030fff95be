"""Cohort feature tables against the reference SQL."""

from __future__ import annotations

import os

import pytest

from trafficscope.plans import reference_sql as ref
from trafficscope.plans import segmentation_jobs as sj
from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows

CASES = {
    "usable_metrics": (sj.usable_metrics, ref.USABLE_METRICS_SQL, True),
    "page_rollup": (sj.page_rollup, ref.PAGE_ROLLUP_SQL, False),
    "sessions_per_user": (sj.sessions_per_user, ref.SESSIONS_PER_USER_SQL, False),
    "page_user_share": (sj.page_user_share, ref.PAGE_USER_SHARE_SQL, False),
    "sanitize_features": (sj.sanitize_features, ref.SANITIZE_FEATURES_SQL, False),
    "log_scale_features": (sj.log_scale_features, ref.LOG_SCALE_FEATURES_SQL, False),
    "standardize_features": (sj.standardize_features, ref.STANDARDIZE_FEATURES_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    job, sql, ordered = CASES[name]
    base = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(duck_connection(base), sql),
                     ordered=ordered, digits=8)


def test_standardized_columns_have_zero_mean_unit_deviation(spark, data_dir):
    import numpy as np
    pdf = sj.standardize_features(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    for c in pdf.columns[1:]:
        x = pdf[c].to_numpy()
        assert abs(x.mean()) < 1e-9
        assert abs(x.std()) < 1e-9 or abs(x.std() - 1) < 1e-9
