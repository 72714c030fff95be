"""Cohort segmentation jobs over page_traffic.

The cohort is the default-filtered rows whose lower-cased title contains
'rural development'.  Feature tables are pure DataFrame jobs; the jobs that
need segments fit k-means once (several seeded starts) and derive every
segment report from that single fit.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficscope.constants import DEFAULT_COHORT_PHRASE, DEFAULT_SEGMENTS, KMEANS_SEED, KMEANS_STARTS
from trafficscope.operators import features as feat
from trafficscope.operators import segments as seg
from trafficscope.operators.filters import filter_cohort
from trafficscope.operators.staging import stage
from trafficscope.plans import traffic_reports as tr
from trafficscope.plans.tables import read_table
from trafficscope.plans.traffic_reports import filtered_traffic
from trafficscope.sources.sinks import output_folder, write_csv

FEATURES = list(feat.DEFAULT_FEATURES)


def cohort_rows(spark: SparkSession, base_dir: str,
                phrase: str = DEFAULT_COHORT_PHRASE) -> DataFrame:
    """Default-filtered traffic rows of the cohort."""
    return filter_cohort(filtered_traffic(spark, base_dir), phrase)


def cohort_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unscaled, sanitised eight-feature table of the cohort's pages."""
    return feat.cohort_features(cohort_rows(spark, base_dir))


def usable_metrics(spark, base_dir):
    """Metrics with values in the cohort and the default selection."""
    return feat.usable_metrics(cohort_rows(spark, base_dir))


def page_rollup(spark, base_dir):
    """Sums of the six default metrics per cohort page."""
    return feat.page_rollup(cohort_rows(spark, base_dir))


def sessions_per_user(spark, base_dir):
    """Sessions per user of each cohort page."""
    pages = feat.add_ratios(feat.page_rollup(cohort_rows(spark, base_dir),
                                             ("active_users", "sessions")))
    return pages.select("page_title", F.col("active_users").alias("users"), "sessions",
                        "sessions_per_user")


def page_user_share(spark, base_dir):
    """Each cohort page's users as a fraction of all cohort users."""
    pages = feat.add_ratios(feat.page_rollup(cohort_rows(spark, base_dir), ("active_users",)))
    return pages.select("page_title", F.col("active_users").alias("users"),
                        "share_of_cohort_users")


def sanitize_features(spark, base_dir):
    """Eight features per cohort page with missing and infinite values as 0."""
    return feat.require_pages(cohort_feature_table(spark, base_dir))


def log_scale_features(spark, base_dir):
    """Cohort features with wide non-negative columns log-scaled."""
    return feat.log_scale_features(cohort_feature_table(spark, base_dir))


def standardize_features(spark, base_dir):
    """Log-adjusted cohort features scaled to mean 0 and unit population deviation."""
    return feat.scaled_features(cohort_feature_table(spark, base_dir))


class SegmentReports:
    """Reports on labelled pages: title, segment_rank, segment_label and features."""

    def __init__(self, pages: DataFrame):
        self.pages = pages

    def cluster_pages(self) -> DataFrame:
        return self.pages.select("page_title", "segment_rank")

    def label_segments(self) -> DataFrame:
        return self.pages.select("page_title", "segment_rank", "segment_label")

    def opportunity_map(self) -> DataFrame:
        return self.pages.select(
            "page_title", "segment_label",
            F.col("sessions").alias("x"), F.col("views_per_session").alias("y"),
            F.col("active_users").alias("size"), *FEATURES)

    def segment_profile(self) -> DataFrame:
        return seg.segment_profile(self.pages)

    def recommend_actions(self, rules) -> DataFrame:
        profile = self.segment_profile()
        return profile.withColumn("action", seg.action_expr(F.col("segment_label"), rules))

    def segmented_pages(self) -> DataFrame:
        return self.pages.select("page_title", "segment_label", *FEATURES) \
            .orderBy(F.desc("active_users"), F.asc_nulls_last("page_title"))


class CohortSegments(SegmentReports):
    """One k-means segmentation of a cohort and the tables derived from it.

    Pages are compared by the sums of `metrics` and by the ratios that these
    allow.  Segments rank by users, or by page count if users are not among them.
    """

    def __init__(self, rows: DataFrame, segment_names: DataFrame,
                 k: int = DEFAULT_SEGMENTS, starts: int = KMEANS_STARTS,
                 seed: int = KMEANS_SEED, metrics=feat.DEFAULT_FEATURE_METRICS):
        self.features = feat.cohort_features(rows, metrics)
        names = [c for c in self.features.columns if c != "page_title"]
        scaled = feat.scaled_features(self.features, names)
        self.vectors, pages = seg.page_vectors(scaled, names)
        self.k = seg.default_k(pages, k)
        self.fit = seg.fit_segments(self.vectors, self.k, starts=starts, seed=seed)
        assigned = seg.fill_groups(seg.assign_segments(self.fit, self.vectors), self.k)
        self.ranks = seg.rank_segments(
            assigned, self.features.select("page_title", "active_users") if "active_users" in names else None)
        ranked = assigned.join(F.broadcast(self.ranks.select("segment", "segment_rank")),
                               on="segment", how="inner")
        super().__init__(seg.attach_labels(
            self.features.join(ranked, on="page_title", how="inner"), segment_names))

    def rank_segments(self) -> DataFrame:
        return self.ranks.select("segment_rank", "pages", "users", "smallest_title") \
            .orderBy("segment_rank")


def _segments(spark, base_dir, **kw) -> CohortSegments:
    return CohortSegments(cohort_rows(spark, base_dir),
                          read_table(spark, base_dir, "segment_names"), **kw)


def cluster_pages(spark, base_dir):
    """Segment rank of each cohort page."""
    return _segments(spark, base_dir).cluster_pages()


def rank_segments(spark, base_dir):
    """Segments ordered by summed users with page counts."""
    return _segments(spark, base_dir).rank_segments()


def label_segments(spark, base_dir):
    """Each cohort page with the label of its segment's rank."""
    return _segments(spark, base_dir).label_segments()


def opportunity_map(spark, base_dir):
    """Scatter-plot table: sessions against views, sized by users, by segment."""
    return _segments(spark, base_dir).opportunity_map()


def segment_profile(spark, base_dir):
    """Page count and total users per segment label."""
    return _segments(spark, base_dir).segment_profile()


def recommend_actions(spark, base_dir):
    """Segment profile with the recommended action of each label."""
    rules = seg.rules_from_table(read_table(spark, base_dir, "segment_actions"))
    return _segments(spark, base_dir).recommend_actions(rules)


def segmented_pages(spark, base_dir):
    """Cohort pages with segment label and features, busiest first."""
    return _segments(spark, base_dir).segmented_pages()


def cohort_segmentation_job(spark, base_dir, output_dir: str | None = None):
    """Segment the cohort, label segments, attach actions and export CSV files.

    Writes `pages/` (title, label and every feature per page) and
    `profile/` (segment profile with actions) under `output_dir`, a fresh
    folder under the checkpoint folder by default.  Returns the profile.
    """
    output_dir = output_dir or output_folder(spark, "cohort-segmentation")
    rules = seg.rules_from_table(read_table(spark, base_dir, "segment_actions"))
    segments = _segments(spark, base_dir)
    write_csv(segments.pages.select("page_title", "segment_label", "segment_rank", *FEATURES),
              os.path.join(output_dir, "pages"))
    profile = segments.recommend_actions(rules)
    write_csv(profile, os.path.join(output_dir, "profile"))
    return profile


def segment_count_costs(spark, base_dir, starts: int = KMEANS_STARTS):
    """Lowest k-means cost for every k from 2 to min(8, pages)."""
    features = cohort_feature_table(spark, base_dir)
    vectors, pages = seg.page_vectors(feat.scaled_features(features, FEATURES), FEATURES)
    seg.default_k(pages)
    ks = list(range(2, min(8, pages) + 1))
    costs = seg.segment_costs(vectors, ks, starts=starts)
    return spark.createDataFrame([(int(k), float(c)) for k, c in costs], "k int, cost double")


#: Measures of engagement, which say nothing about a page's audience size.
ENGAGEMENT_METRICS = ("average_session_duration", "bounce_rate", "exits", "returning_users")


def chosen_metric_segments(spark, base_dir, metrics=ENGAGEMENT_METRICS, k: int = DEFAULT_SEGMENTS):
    """Cohort pages segmented on chosen metrics, with the axes and size of their scatter plot.

    A metric without any value in the cohort is left out and its column is
    null; fewer than two that remain fail the job.  The plot shows sessions
    against views per session, sized by users; where one of these was not
    chosen, the first or second metric takes its place.
    """
    rows = cohort_rows(spark, base_dir)
    usable = [r["metric"] for r in feat.usable_metrics(rows, metrics).where("usable").orderBy("position").collect()]
    segments = CohortSegments(rows, read_table(spark, base_dir, "segment_names"), k=k, metrics=usable)

    def chosen(name: str, instead: int):
        return F.col(name if name in usable else usable[instead])

    return segments.pages.select(
        "page_title", "segment_rank", "segment_label",
        *[(F.col(m) if m in usable else F.lit(None).cast("double")).alias(m) for m in metrics],
        chosen("sessions", 0).alias("x"), chosen("views_per_session", 1).alias("y"),
        chosen("active_users", 0).alias("size"))


def segment_stability(spark, base_dir, first=tr.FIRST_PERIOD, second=tr.SECOND_PERIOD, k: int = DEFAULT_SEGMENTS):
    """Each page's segment rank in two periods, and the share of pages that kept it.

    Each period is segmented on its own rows.  A page outside a period's
    cohort has no rank there and does not count towards the share.
    """
    rows, names = cohort_rows(spark, base_dir), read_table(spark, base_dir, "segment_names")
    before, after = (
        CohortSegments(rows.where(F.col("day").between(*period)), names, k=k).cluster_pages()
        .withColumnRenamed("segment_rank", column)
        for period, column in ((first, "first_rank"), (second, "second_rank")))
    pages = stage(before.join(after, "page_title", "full").withColumn("kept", F.col("first_rank") == F.col("second_rank")))
    return pages.withColumn("stability", pages.select(F.avg(F.col("kept").cast("int"))).scalar())


# Day that splits the fitted period from the assigned one.
ASSIGN_SPLIT_DAY = dt.date(2025, 4, 1)


def assign_pages_to_segments(spark, base_dir, split_day: dt.date = ASSIGN_SPLIT_DAY,
                             k: int = DEFAULT_SEGMENTS, starts: int = KMEANS_STARTS):
    """Fit segments on cohort pages before `split_day`, assign later pages.

    The later period's features are scaled with the fitted period's
    statistics (same log decisions, means and deviations) and each page goes
    to the nearest fitted centre; ranks and labels are the fitted period's.
    Output: page_title, segment_rank, segment_label, seen_in_fit (the page
    also occurs in the fitted period).
    """
    rows = cohort_rows(spark, base_dir)
    before = rows.where(F.col("day") < F.lit(split_day))
    after = rows.where(F.col("day") >= F.lit(split_day))
    names = read_table(spark, base_dir, "segment_names")
    fitted = CohortSegments(before, names, k=k, starts=starts)
    stats = feat.fit_scaling(fitted.features, FEATURES)
    later = feat.cohort_features(after)
    later_vectors, _ = seg.page_vectors(feat.apply_scaling(later, stats, FEATURES), FEATURES)
    assigned = seg.assign_segments(fitted.fit, later_vectors)
    ranked = assigned.join(F.broadcast(fitted.ranks.select("segment", "segment_rank")),
                           on="segment", how="inner")
    seen = fitted.features.select("page_title", F.lit(True).alias("seen_in_fit"))
    return (seg.attach_labels(ranked, names)
            .join(seen, on="page_title", how="left")
            .select("page_title", "segment_rank", "segment_label",
                    F.coalesce("seen_in_fit", F.lit(False)).alias("seen_in_fit")))
