"""Segments that are fitted once and saved, so that all reports on them agree and start no new fit.

The store has two parts.  `fits/` holds, for each state of the cohort's
traffic, the k-means model, the scaling of its features, the ranks of its
groups and the page table.  `reports/` holds the tables written from such a
fit, for each state of the label and action settings.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficscope.constants import DEFAULT_SEGMENTS, KMEANS_SEED, KMEANS_STARTS
from trafficscope.operators import features as feat
from trafficscope.operators import segments as seg
from trafficscope.plans.segmentation_jobs import FEATURES, CohortSegments, SegmentReports, cohort_rows
from trafficscope.plans.tables import read_table
from trafficscope.sources.sinks import saved_version, store_folder, write_table

#: Goes up when the saved tables change, so that older ones are left alone.
LAYOUT = 1


def fingerprint(rows: DataFrame, columns, *settings) -> str:
    """A name for the values of `columns`, whatever the order of the rows, and for `settings`.

    Two hashes of each row are added up, so repeated rows count and the rows
    are neither sorted nor shuffled.
    """
    values = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    hashes = (F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(28,0)")) for seed in (1, 2))
    state = [str(value) for value in rows.agg(F.count("*"), *hashes).first()]
    return hashlib.sha256(repr((state, list(columns), settings)).encode()).hexdigest()[:32]


def save_fit(rows: DataFrame, names: DataFrame, folder: str, k: int = DEFAULT_SEGMENTS) -> None:
    """Fit the cohort's segments and write `model/`, `scaling/`, `ranks/` and `pages/`."""
    segments = CohortSegments(rows, names, k=k)
    segments.fit.model.save(os.path.join(folder, "model"))
    write_table(feat.fit_scaling(segments.features, FEATURES), folder, "scaling")
    write_table(segments.ranks, folder, "ranks")
    write_table(segments.pages.select("page_title", "segment_rank", *FEATURES), folder, "pages")


def assign_to_saved(rows: DataFrame, folder: str) -> DataFrame:
    """(page_title, segment_rank) of the pages in `rows`: the nearest centre of the fit saved in `folder`."""
    spark = rows.sparkSession
    table = lambda name: spark.read.parquet(os.path.join(folder, name))
    scaled = feat.apply_scaling(feat.cohort_features(rows), table("scaling"), FEATURES)
    fit = seg.SegmentFit(np.array(KMeansModel.load(os.path.join(folder, "model")).clusterCenters()), cost=float("nan"), k=0, seed=0)
    vectors, _ = seg.page_vectors(scaled, FEATURES)
    # At most eight ranks.
    return seg.assign_segments(fit, vectors).join(F.broadcast(table("ranks")), "segment").select("page_title", "segment_rank")


def write_reports(pages: DataFrame, names: DataFrame, actions: DataFrame, folder: str) -> None:
    """Write `opportunity_map/`, `segment_profile/` with actions, `segmented_pages/` and `overview/` from a saved page table."""
    labelled = seg.attach_labels(pages, names)
    reports, rules = SegmentReports(labelled), seg.rules_from_table(actions)
    write_table(reports.opportunity_map(), folder, "opportunity_map")
    write_table(reports.recommend_actions(rules), folder, "segment_profile")
    write_table(reports.segmented_pages(), folder, "segmented_pages")
    totals = pages.groupBy("segment_rank").agg(
        F.count("*").alias("segment_pages"), F.sum("active_users").cast("bigint").alias("segment_users"))
    write_table(labelled.join(F.broadcast(totals), "segment_rank").select(
        "page_title", "segment_rank", "segment_label", seg.action_expr(F.col("segment_label"), rules).alias("action"),
        "segment_pages", "segment_users", F.col("sessions").alias("x"), F.col("views_per_session").alias("y"),
        F.col("active_users").alias("size")), folder, "overview")


def saved_fit(rows: DataFrame, names: DataFrame, store: str, k: int = DEFAULT_SEGMENTS) -> str:
    """The folder of the fit for these cohort rows, made now if `store` has none."""
    state = fingerprint(rows, ("page_title", *feat.DEFAULT_FEATURE_METRICS), k, KMEANS_STARTS, KMEANS_SEED, LAYOUT)
    return saved_version(rows.sparkSession, os.path.join(store, "fits", state), lambda folder: save_fit(rows, names, folder, k))


def segment_report_store(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Each cohort page with its segment, the segment's action and totals, and its place in the scatter plot.

    Fits segments only if the cohort's traffic differs from all states that
    `store` holds, and writes the reports anew only if the traffic, labels or
    actions do.  The store is under spark.checkpoint.dir by default.
    """
    store = store or store_folder(spark, "segments")
    names, actions = (read_table(spark, base_dir, name) for name in ("segment_names", "segment_actions"))
    fit = saved_fit(cohort_rows(spark, base_dir), names, store)
    settings = [fingerprint(table, table.columns) for table in (names, actions)]
    state = hashlib.sha256(repr((fit, settings, LAYOUT)).encode()).hexdigest()[:32]
    reports = saved_version(spark, os.path.join(store, "reports", state), lambda folder: write_reports(
        spark.read.parquet(os.path.join(fit, "pages")), names, actions, folder))
    return spark.read.parquet(os.path.join(reports, "overview"))
