"""Page segmentation with MLlib k-means, ranking, labels and actions.

Pages (not rows) are clustered: the cohort is first reduced to one feature
vector per page.  The vectors are staged in the session's checkpoint folder
(reliable storage, so a lost executor does not force a recompute of the
roll-up), then k-means is fitted from several seeded starts, which all run in
the same jobs (see `trafficscope.operators.kmeans`).  The run with the lowest
cost among those that use all k groups wins; it can be saved as an MLlib model.

Group ids are arbitrary, so every output uses the segment rank instead:
groups ordered by summed users (or by page count), ties by their smallest
title.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficscope.constants import (
    DEFAULT_SEGMENTS, KMEANS_SEED, KMEANS_STARTS, MAX_SEGMENTS,
)
from trafficscope.operators.features import DEFAULT_FEATURES
from trafficscope.operators.kmeans import best_centres
from trafficscope.operators.staging import stage


@dataclass
class SegmentFit:
    """Best k-means run: its centres, its cost and the number of groups."""

    centres: np.ndarray
    cost: float
    k: int
    seed: int

    @cached_property
    def model(self) -> KMeansModel:
        """MLlib's model with these centres, in any order: fitted to the centres alone, each is its own group."""
        points = SparkSession.active().createDataFrame(
            [(Vectors.dense(c),) for c in self.centres], T.StructType([T.StructField("features", VectorUDT())]))
        # MLlib takes no k below two; a single point still gives one centre.
        return KMeans(k=max(len(self.centres), 2), seed=0, initMode="random", solver="row", featuresCol="features",
                      predictionCol="segment").fit(points.coalesce(1))


# Pages per partition of the k-means input; the layout grows with the cohort.
PAGES_PER_PARTITION = 100_000


def page_vectors(scaled: DataFrame, features=DEFAULT_FEATURES,
                 title_col: str = "page_title") -> tuple[DataFrame, int]:
    """(title, features vector) rows, staged for the fits, and their count.

    `scaled` should derive from a staged page table (see
    `features.cohort_features`), so counting it is cheap.  The vectors are
    laid out in title order with one partition per PAGES_PER_PARTITION
    pages, then written once to the checkpoint folder.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="features") \
        .transform(scaled.select(title_col, *features)).select(title_col, "features")
    pages = assembled.count()
    n_parts = max(1, -(-pages // PAGES_PER_PARTITION))
    laid_out = (assembled.repartitionByRange(n_parts, F.col(title_col).asc_nulls_last())
                .sortWithinPartitions(F.col(title_col).asc_nulls_last()))
    return stage(laid_out), pages


def default_k(pages: int, requested: int = DEFAULT_SEGMENTS) -> int:
    """k = min(requested, 8, pages); fewer than two pages cannot be segmented."""
    if pages < 2:
        raise ValueError("segmentation needs at least two cohort pages")
    return max(2, min(requested, MAX_SEGMENTS, pages))


def fit_segments(vectors: DataFrame, k: int, starts: int = KMEANS_STARTS,
                 seed: int = KMEANS_SEED, max_iter: int = 300) -> SegmentFit:
    """Best of the seeded k-means fits that use all k groups, several for each of `starts`.

    Each start runs Lloyd iterations to a fixed point, so every page ends
    nearest its own group's mean.  The lowest cost wins, ties by seed.  With
    fewer than k distinct vectors, because pages share their features, the
    model has one group for each; `fill_groups` then splits pages that are
    alike.
    """
    fit = fit_segments_many(vectors, {0: k}, None, starts, seed, max_iter)[0]
    # MLlib may number the groups in another order, which then holds for the fit too.
    fit.centres = np.array(fit.model.clusterCenters())
    return fit


def assign_segments(fit: SegmentFit, vectors: DataFrame,
                    title_col: str = "page_title") -> DataFrame:
    """(title, segment) for each vector: the nearest fitted group centre."""
    def distance(centre: np.ndarray) -> Column:
        gaps = F.zip_with(vector_to_array("features"), F.array(*map(F.lit, centre.tolist())), lambda a, b: (a - b) * (a - b))
        return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)

    nearest = F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("segment"))
                                    for i, c in enumerate(fit.centres))))
    return vectors.select(title_col, nearest.getField("segment").alias("segment"))


def fill_groups(assigned: DataFrame, k: int, title_col: str = "page_title") -> DataFrame:
    """(title, segment) with k groups, where k-means found fewer because pages are alike.

    Each missing group takes one page, in title order, from a group that
    keeps another.  Only pages with equal features share a group then, so no
    page gets further from its group's mean.
    """
    firsts = assigned.groupBy("segment").agg(F.min(title_col).alias("_first"))
    groups = firsts.count()
    if groups >= k:
        return assigned
    spare = (assigned.join(F.broadcast(firsts), "segment").where(~F.col(title_col).eqNullSafe(F.col("_first")))
             .orderBy(F.asc_nulls_last(title_col)).limit(k - groups).select(title_col))
    moved = spare.select(F.col(title_col).alias("_title"), (
        F.row_number().over(Window.orderBy(F.asc_nulls_last(title_col))) + MAX_SEGMENTS).alias("_segment"))
    return assigned.join(F.broadcast(moved), F.col(title_col).eqNullSafe(F.col("_title")), "left").select(
        *[c for c in assigned.columns if c != "segment"], F.coalesce("_segment", "segment").alias("segment"))


def rank_segments(assigned: DataFrame, users: DataFrame | None = None,
                  title_col: str = "page_title", group_cols=(),
                  by_users: bool = True) -> DataFrame:
    """Rank groups by summed users (or page count), ties by smallest title.

    `assigned` has (title, segment); `users` has (title, active_users), the
    unscaled page sums.  Returns one row per group: segment, segment_rank,
    pages, users, smallest_title.  The ranking window sees one row per
    group (at most eight per cohort).
    """
    keys = list(group_cols)
    rows = assigned if users is None else assigned.join(users, on=keys + [title_col], how="inner")
    has_users = "active_users" in rows.columns
    agg = rows.groupBy(*keys, "segment").agg(
        F.count(F.lit(1)).alias("pages"),
        (F.coalesce(F.sum(F.col("active_users")).cast("bigint"), F.lit(0).cast("bigint"))
         if has_users else F.lit(0).cast("bigint")).alias("users"),
        F.min(title_col).alias("smallest_title"))
    primary = F.desc("users") if (by_users and has_users) else F.desc("pages")
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    w = w.orderBy(primary, F.asc_nulls_last("smallest_title"))
    return agg.withColumn("segment_rank", F.row_number().over(w).cast("int"))


def attach_labels(df: DataFrame, segment_names: DataFrame) -> DataFrame:
    """Add segment_label by segment_rank from a (segment_rank, segment_label) table.

    The names table is a small settings table (one row per rank), broadcast.
    """
    names = segment_names.select(F.col("segment_rank").cast("int").alias("segment_rank"),
                                 "segment_label")
    return df.join(F.broadcast(names), on="segment_rank", how="left")


def action_expr(label: Column, rules: list[tuple[str | None, str]]) -> Column:
    """Action of the first rule whose text occurs in the label (None matches all)."""
    expr = None
    for contains, action in rules:
        cond = F.lit(True) if contains is None else label.contains(contains)
        expr = F.when(cond, F.lit(action)) if expr is None else expr.when(cond, F.lit(action))
    return expr if expr is not None else F.lit(None).cast("string")


def rules_from_table(segment_actions: DataFrame) -> list[tuple[str | None, str]]:
    """Ordered (label_contains, action) rules from the small actions settings table."""
    rows = segment_actions.orderBy("rule_order").select("label_contains", "action").collect()
    return [(r["label_contains"], r["action"]) for r in rows]


def segment_profile(labelled_pages: DataFrame, size_col: str = "active_users",
                    title_col: str = "page_title") -> DataFrame:
    """Per label: pages with a title and summed size, busiest first."""
    return (labelled_pages.groupBy("segment_label")
            .agg(F.count(title_col).alias("pages"),
                 F.coalesce(F.sum(F.col(size_col)), F.lit(0)).cast("bigint").alias("total_activity"))
            .orderBy(F.desc("total_activity"), "segment_label"))


def segment_costs(vectors: DataFrame, ks, starts: int = KMEANS_STARTS,
                  seed: int = KMEANS_SEED) -> list[tuple[int, float]]:
    """Lowest k-means cost for each k (all starts of all k run in the same jobs).

    Beyond the number of distinct vectors every page lies on its group's mean, so the cost is 0.
    """
    best = best_centres(vectors, {k: (0, k) for k in ks}, starts, seed, 300)
    return sorted((k, 0.0 if len(found.centres) < k else found.cost) for k, found in best.items())


def grouped_page_vectors(scaled: DataFrame, group_col: str, features=DEFAULT_FEATURES,
                         title_col: str = "page_title") -> tuple[DataFrame, dict]:
    """Vectors of several cohorts at once, and the page count of each cohort.

    Checkpointed once and laid out by (cohort, title); a cohort's fits read
    only its own slice.  The counts are one row per cohort.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="features") \
        .transform(scaled.select(group_col, title_col, *features)) \
        .select(group_col, title_col, "features")
    counts = {r[group_col]: r["n"] for r in
              assembled.groupBy(group_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_parts = max(1, -(-sum(counts.values()) // PAGES_PER_PARTITION))
    laid_out = (assembled.repartitionByRange(n_parts, F.col(group_col),
                                             F.col(title_col).asc_nulls_last())
                .sortWithinPartitions(group_col, F.col(title_col).asc_nulls_last()))
    return stage(laid_out), counts


def fit_segments_many(vectors: DataFrame, wanted: dict[int, int], group_col: str | None, starts: int = KMEANS_STARTS,
                      seed: int = KMEANS_SEED, max_iter: int = 300) -> dict[int, SegmentFit]:
    """Best fit per cohort for {cohort: k}, see `fit_segments`; all starts of all cohorts run in the same jobs."""
    best = best_centres(vectors, {key: (key, k) for key, k in wanted.items()}, starts, seed, max_iter, group_col)
    return {key: SegmentFit(found.centres, found.cost, wanted[key], found.seed)
            for key, found in best.items()}
