"""Jobs over every saved report view (report_views), each in one shared scan."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficscope.constants import KMEANS_SEED, KMEANS_STARTS, MAX_SEGMENTS
from trafficscope.functions.numbers import sum0
from trafficscope.operators import features as feat
from trafficscope.operators import segments as seg
from trafficscope.operators.filters import prepare_traffic
from trafficscope.operators.views import read_views, tag_views, usable_views
from trafficscope.plans.tables import page_traffic, read_table

FEATURES = list(feat.DEFAULT_FEATURES)


def _tagged(spark, base_dir):
    views_df = read_table(spark, base_dir, "report_views")
    views = usable_views(spark, read_views(views_df))
    tagged = tag_views(prepare_traffic(page_traffic(spark, base_dir)), views)
    valid = views_df.where(F.col("view_id").isin([v.view_id for v in views]))
    return tagged, views, valid


def _in_cohort():
    return F.coalesce(F.lower(F.col("page_title")).contains(F.lower(F.col("cohort_phrase"))),
                      F.lit(False))


def saved_view_overview(spark, base_dir):
    """Per saved view: kept rows, users, sessions, events, titles, cohort share."""
    tagged, _, valid = _tagged(spark, base_dir)
    agg = tagged.groupBy("view_id").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        sum0(F.col("active_users")).alias("users"),
        sum0(F.col("sessions")).alias("sessions"),
        sum0(F.col("event_count")).alias("events"),
        F.count_distinct("page_title").alias("titles"),
        sum0(F.when(_in_cohort(), F.col("active_users"))).alias("cohort_users"))
    out = valid.select("view_id").join(agg, on="view_id", how="left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "view_id",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
          for c in ("kept_rows", "users", "sessions", "events", "titles")],
        F.when(F.col("users") > 0, F.lit(100.0) * F.col("cohort_users") / F.col("users"))
         .alias("cohort_share"))


def saved_view_top_pages(spark, base_dir):
    """Per saved view: its pages ranked by users, first top_n of them.

    The rank filter against the largest top_n is a constant, so Spark can
    cut each view's pages to that many per map partition before the shuffle.
    """
    tagged, views, _ = _tagged(spark, base_dir)
    if not views:
        return spark.createDataFrame([], "view_id bigint, rank int, page_title string, users bigint")
    largest = max(v.top_n for v in views)
    pages = tagged.groupBy("view_id", "top_n", "page_title").agg(sum0(F.col("active_users")).alias("users"))
    w = Window.partitionBy("view_id").orderBy(F.desc("users"), F.asc_nulls_last("page_title"))
    ranked = pages.withColumn("rank", F.row_number().over(w).cast("int")) \
        .where(F.col("rank") <= largest)
    return ranked.where(F.col("rank") <= F.col("top_n")).select("view_id", "rank", "page_title", "users")


def saved_view_segments(spark, base_dir, starts: int = KMEANS_STARTS, seed: int = KMEANS_SEED):
    """Per saved view: k-means segments of its own cohort, k = min(segments, 8, pages).

    Features and scaling are computed for all views in the same jobs
    (grouped by view), and so are the fits of all views.  Views with fewer
    than two cohort pages give no rows.
    """
    tagged, views, _ = _tagged(spark, base_dir)
    names = read_table(spark, base_dir, "segment_names")
    schema = "view_id bigint, segment_rank int, segment_label string, pages bigint, users bigint"
    cohort = tagged.where(_in_cohort())
    features = feat.cohort_features(cohort, group_cols=["view_id"])
    scaled = feat.scaled_features(features, FEATURES, group_cols=["view_id"])
    vectors, counts = seg.grouped_page_vectors(scaled, "view_id", FEATURES)
    wanted = {v.view_id: max(2, min(v.segments, MAX_SEGMENTS, counts[v.view_id]))
              for v in views if counts.get(v.view_id, 0) >= 2}
    if not wanted:
        return spark.createDataFrame([], schema)
    fits = seg.fit_segments_many(vectors, wanted, "view_id", starts=starts, seed=seed)
    assigned = reduce(DataFrame.unionByName, [
        seg.fill_groups(seg.assign_segments(fits[view_id], vectors.where(F.col("view_id") == view_id)), k)
        .withColumn("view_id", F.lit(view_id).cast("bigint"))
        for view_id, k in sorted(wanted.items())])
    users = features.select("view_id", "page_title", "active_users")
    ranks = seg.rank_segments(assigned, users, group_cols=["view_id"])
    return (seg.attach_labels(ranks, names)
            .select("view_id", "segment_rank", "segment_label", F.col("pages").cast("bigint"),
                    F.col("users").cast("bigint")))
