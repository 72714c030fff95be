"""Cohort page features for segmentation.

The cohort's rows are rolled up to one row per page title (one shuffle, with
map-side partial sums), two ratios are derived, missing and infinite values
become 0, wide non-negative columns are log-scaled and every column is
standardised.  Column statistics (min, max, mean, population deviation) are
one aggregate per cohort; they are attached with a broadcast join whose
build side has one row per cohort, so the page rows never move to one task.

All functions accept `group_cols`: with none, the whole input is one cohort;
with e.g. ["view_id"], every view's pages are scaled within their own view,
in the same jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficscope.constants import DEFAULT_SEGMENT_METRICS, METRIC_COLUMNS
from trafficscope.operators.staging import stage

# Metrics summed per page by default (the first six metric roles).
DEFAULT_FEATURE_METRICS = METRIC_COLUMNS[:DEFAULT_SEGMENT_METRICS]
# Ratios derived from the sums.
RATIO_FEATURES = ("sessions_per_user", "share_of_cohort_users")
DEFAULT_FEATURES = DEFAULT_FEATURE_METRICS + RATIO_FEATURES

_INTEGRAL = {"active_users", "sessions", "event_count", "exits", "returning_users"}
_KEY = "_cohort_key"


def _sum0(c: str) -> Column:
    col = F.col(c)
    if c in _INTEGRAL:
        return F.coalesce(F.sum(col.cast("bigint")), F.lit(0).cast("bigint"))
    col = col.cast("double")
    return F.coalesce(F.sum(F.when(~F.isnan(col), col)), F.lit(0.0))


def _keyed(df: DataFrame, group_cols) -> tuple[DataFrame, list[str]]:
    """Ensure at least one grouping column (a constant when none is given)."""
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_KEY, F.lit(0)), [_KEY]


def _unkeyed(df: DataFrame) -> DataFrame:
    return df.drop(_KEY) if _KEY in df.columns else df


def _attach_stats(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Join one statistics row per cohort onto its pages.

    The statistics side has exactly one row per cohort key, so broadcasting it
    is bounded by the number of cohorts, not by the data.
    """
    return df.join(F.broadcast(stats), on=keys, how="inner")


def usable_metrics(cohort_rows: DataFrame, metrics=METRIC_COLUMNS,
                   default_count: int = DEFAULT_SEGMENT_METRICS) -> DataFrame:
    """Which metrics have values in the cohort and which are selected by default.

    One row per metric: metric, position, non_null_values (neither null nor
    NaN), usable (> 0) and selected (usable and among the first
    `default_count` usable metrics).  Fewer than two usable metrics fail the
    job when the result is computed.
    """
    counts = cohort_rows.agg(*[
        F.count(F.when(F.col(m).isNotNull() & ~F.isnan(F.col(m).cast("double")), F.lit(1)))
        .alias(m) for m in metrics])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(i + 1).alias("position"),
                 F.col(m).alias("non_null_values")) for i, m in enumerate(metrics)])).alias("s")
    ).select("s.*")
    usable = F.col("non_null_values") > 0
    # A window over the metric list: at most len(metrics) rows.
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_usable = F.sum(usable.cast("int")).over(Window.partitionBy(F.lit(0)))
    out = stacked.select(
        "metric", F.col("position").cast("int").alias("position"),
        F.col("non_null_values").cast("bigint").alias("non_null_values"),
        usable.alias("usable"),
        (usable & (F.sum(usable.cast("int")).over(w) <= default_count)).alias("selected"),
        total_usable.alias("_usable_total"))
    return (out.where(F.when(F.col("_usable_total") < 2, F.raise_error(
        F.lit("segmentation needs at least two usable metrics"))).isNull())
        .drop("_usable_total").orderBy("position"))


def page_rollup(cohort_rows: DataFrame, metrics=DEFAULT_FEATURE_METRICS,
                group_cols=(), title_col: str = "page_title") -> DataFrame:
    """Sum each metric per cohort page (exact title, null one group).

    Rates and averages are summed as they are, so they grow with row count.
    """
    keys = list(group_cols) + [title_col]
    return cohort_rows.groupBy(*keys).agg(*[_sum0(m).alias(m) for m in metrics])


def add_ratios(pages: DataFrame, group_cols=(), users: str = "active_users",
               sessions: str = "sessions") -> DataFrame:
    """Add sessions_per_user and share_of_cohort_users.

    sessions_per_user is sessions / users, 0 when users is 0.  The share is a
    page's users over the cohort's users, 0 for every page when that total
    is not positive.
    """
    df, keys = _keyed(pages, group_cols)
    if users in df.columns and sessions in df.columns:
        df = df.withColumn("sessions_per_user", F.coalesce(
            F.try_divide(F.col(sessions).cast("double"),
                         F.when(F.col(users) != 0, F.col(users)).cast("double")),
            F.lit(0.0)))
    if users in df.columns:
        totals = df.groupBy(*keys).agg(F.sum(users).alias("_cohort_users"))
        df = _attach_stats(df, totals, keys).withColumn(
            "share_of_cohort_users",
            F.when(F.col("_cohort_users") > 0,
                   F.col(users).cast("double") / F.col("_cohort_users")).otherwise(F.lit(0.0))
        ).drop("_cohort_users")
    return _unkeyed(df)


def sanitize_features(pages: DataFrame, features=DEFAULT_FEATURES,
                      title_col: str = "page_title", group_cols=()) -> DataFrame:
    """Features as doubles with null, NaN and infinite values set to 0."""
    out = []
    for f in features:
        x = F.col(f).cast("double")
        bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
        out.append(F.when(bad, F.lit(0.0)).otherwise(x).alias(f))
    return pages.select(*group_cols, title_col, *out)


def log_scale_features(features_df: DataFrame, features=DEFAULT_FEATURES,
                       group_cols=(), title_col: str = "page_title") -> DataFrame:
    """ln(1 + x) on each column whose cohort minimum >= 0 and maximum > 10."""
    df, keys = _keyed(features_df, group_cols)
    stats = df.groupBy(*keys).agg(
        *[F.min(f).alias(f"_min_{i}") for i, f in enumerate(features)],
        *[F.max(f).alias(f"_max_{i}") for i, f in enumerate(features)])
    df = _attach_stats(df, stats, keys)
    cols = []
    for i, f in enumerate(features):
        wide = (F.col(f"_min_{i}") >= 0) & (F.col(f"_max_{i}") > 10)
        cols.append(F.when(wide, F.log1p(F.col(f))).otherwise(F.col(f)).alias(f))
    return _unkeyed(df.select(*keys, title_col, *cols)).select(*group_cols, title_col, *features)


def standardize_features(features_df: DataFrame, features=DEFAULT_FEATURES,
                         group_cols=(), title_col: str = "page_title") -> DataFrame:
    """(x - mean) / population deviation per column; a constant column becomes 0."""
    df, keys = _keyed(features_df, group_cols)
    stats = df.groupBy(*keys).agg(
        *[F.avg(f).alias(f"_avg_{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"_sd_{i}") for i, f in enumerate(features)],
        *[(F.min(f) == F.max(f)).alias(f"_const_{i}") for i, f in enumerate(features)])
    df = _attach_stats(df, stats, keys)
    cols = []
    for i, f in enumerate(features):
        scaled = (F.col(f) - F.col(f"_avg_{i}")) / F.col(f"_sd_{i}")
        cols.append(F.when(F.col(f"_const_{i}") | (F.col(f"_sd_{i}") == 0), F.lit(0.0))
                    .otherwise(scaled).alias(f))
    return _unkeyed(df.select(*keys, title_col, *cols)).select(*group_cols, title_col, *features)


def cohort_features(cohort_rows: DataFrame, metrics=DEFAULT_FEATURE_METRICS, group_cols=(),
                    title_col: str = "page_title", staged: bool = True) -> DataFrame:
    """Unscaled, sanitised feature table: sums of `metrics` plus the two ratios.

    The page table is staged (computed once into the checkpoint folder) by
    default: the scaling statistics, the fits and the reports all read it,
    and it is one row per page, far smaller than the rows it rolls up.
    """
    pages = add_ratios(page_rollup(cohort_rows, metrics, group_cols, title_col), group_cols)
    features = list(metrics) + [r for r in RATIO_FEATURES if r in pages.columns]
    table = sanitize_features(pages, features, title_col, group_cols)
    return stage(table) if staged else table


def scaled_features(features_df: DataFrame, features=DEFAULT_FEATURES, group_cols=(),
                    title_col: str = "page_title") -> DataFrame:
    """Log-adjusted and standardised features, the input of k-means."""
    logged = log_scale_features(features_df, features, group_cols, title_col)
    return standardize_features(logged, features, group_cols, title_col)


def require_pages(pages: DataFrame, minimum: int = 2, group_cols=()) -> DataFrame:
    """Fail the job, when computed, if a cohort has fewer than `minimum` pages."""
    keys = list(group_cols)
    if keys:
        count = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    else:
        count = pages.select(F.count(F.lit(1))).scalar()
    counted = pages.withColumn("_pages", count)
    return counted.where(F.when(F.col("_pages") < minimum, F.raise_error(
        F.lit(f"segmentation needs at least {minimum} cohort pages"))).isNull()).drop("_pages")


def fit_scaling(features_df: DataFrame, features=DEFAULT_FEATURES, group_cols=()) -> DataFrame:
    """Scaling statistics per cohort: the log decision, then mean and deviation.

    One row per cohort key; apply it to the same or to other pages with
    `apply_scaling`, so later periods are scaled like the fitted one.
    """
    df, keys = _keyed(features_df, group_cols)
    bounds = df.groupBy(*keys).agg(
        *[F.min(f).alias(f"_min_{i}") for i, f in enumerate(features)],
        *[F.max(f).alias(f"_max_{i}") for i, f in enumerate(features)])
    logged = _attach_stats(df, bounds, keys).select(*keys, *[
        F.when((F.col(f"_min_{i}") >= 0) & (F.col(f"_max_{i}") > 10), F.log1p(F.col(f)))
         .otherwise(F.col(f)).alias(f) for i, f in enumerate(features)])
    moments = logged.groupBy(*keys).agg(
        *[F.avg(f).alias(f"_avg_{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"_sd_{i}") for i, f in enumerate(features)],
        *[(F.min(f) == F.max(f)).alias(f"_const_{i}") for i, f in enumerate(features)])
    return bounds.join(moments, on=keys, how="inner")


def apply_scaling(features_df: DataFrame, stats: DataFrame, features=DEFAULT_FEATURES,
                  group_cols=(), title_col: str = "page_title") -> DataFrame:
    """Scale features with statistics from `fit_scaling` (one row per cohort)."""
    df, keys = _keyed(features_df, group_cols)
    df = _attach_stats(df, stats, keys)
    cols = []
    for i, f in enumerate(features):
        logged = F.when((F.col(f"_min_{i}") >= 0) & (F.col(f"_max_{i}") > 10),
                        F.log1p(F.col(f))).otherwise(F.col(f))
        scaled = (logged - F.col(f"_avg_{i}")) / F.col(f"_sd_{i}")
        cols.append(F.when(F.col(f"_const_{i}") | (F.col(f"_sd_{i}") == 0), F.lit(0.0))
                    .otherwise(scaled).alias(f))
    return _unkeyed(df.select(*keys, title_col, *cols)).select(*group_cols, title_col, *features)
