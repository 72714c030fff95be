"""Data-quality, sketch, card and export jobs over page_traffic."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficscope.operators import quality, reports, sketches
from trafficscope.plans.tables import page_traffic
from trafficscope.plans.traffic_reports import TRAFFIC_COLUMNS, filtered_traffic
from trafficscope.sources.sinks import output_folder, read_csv, write_csv


def profile_columns(spark, base_dir):
    """Exact profile of every page_traffic column, unfiltered."""
    return quality.profile_columns(page_traffic(spark, base_dir))


def approx_profile_columns(spark, base_dir):
    """Cheap profile: exact missing counts, estimated distinct counts."""
    prof = quality.profile_columns(page_traffic(spark, base_dir), exact=False)
    return prof.select("column", "missing_values", F.col("unique_values").alias("approx_unique"))


def profiled_view(spark, base_dir):
    """Default-filtered rows with the cleaned device and the parsed day in place."""
    kept = filtered_traffic(spark, base_dir)
    return kept.withColumn("traffic_date", F.col("day")).drop("day")


def role_report(spark, base_dir):
    """Which page_traffic column serves each role, from the schema alone."""
    rows = quality.role_report(page_traffic(spark, base_dir).columns)
    return spark.createDataFrame(rows, "role string, column_name string, report_order int, "
                                       "purpose string")


def data_quality_report(spark, base_dir, output_dir: str | None = None):
    """Profile of the default-filtered table; writes the role report and profile.

    Writes `roles/` and `profile/` as UTF-8 CSV under `output_dir` (a fresh
    folder under the checkpoint folder by default) and returns the profile.
    """
    output_dir = output_dir or output_folder(spark, "data-quality")
    profile = quality.profile_columns(profiled_view(spark, base_dir)).drop("position")
    write_csv(role_report(spark, base_dir), os.path.join(output_dir, "roles"))
    write_csv(profile, os.path.join(output_dir, "profile"))
    return profile


def repeated_row_report(spark, base_dir):
    """Rows, distinct rows and repeated rows per export file."""
    return quality.repeated_row_report(page_traffic(spark, base_dir))


def duplicate_exports(spark, base_dir):
    """Pairs of export files with the same content under different names."""
    return quality.duplicate_exports(page_traffic(spark, base_dir))


def title_variants(spark, base_dir):
    """Titles differing only by case or edge white space."""
    return quality.title_variants(page_traffic(spark, base_dir))


def approx_distinct_titles(spark, base_dir):
    """Estimated distinct titles of the filtered traffic."""
    return sketches.approx_distinct(filtered_traffic(spark, base_dir), "page_title")


def approx_top_pages(spark, base_dir):
    """Pages carrying at least 2% of filtered users, with estimated totals."""
    return sketches.heavy_hitters(filtered_traffic(spark, base_dir), "page_title", "active_users")


def approx_duration_quantiles(spark, base_dir):
    """Approximate median and 90th percentile of session duration per device."""
    return sketches.duration_quantiles(filtered_traffic(spark, base_dir), "device_category",
                                       "average_session_duration")


def kpi_cards(spark, base_dir):
    """Five formatted headline cards."""
    return reports.kpi_cards(filtered_traffic(spark, base_dir))


def traffic_insights(spark, base_dir):
    """Ordered insight sentences about the filtered traffic."""
    return reports.traffic_insights(filtered_traffic(spark, base_dir))


EXPORT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("source_sheet", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()), T.StructField("traffic_date", T.DateType()),
    T.StructField("page_title", T.StringType()), T.StructField("page_path", T.StringType()),
    T.StructField("device_category", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("active_users", T.LongType()),
    T.StructField("sessions", T.LongType()), T.StructField("event_count", T.LongType()),
    T.StructField("views_per_session", T.DoubleType()),
    T.StructField("average_session_duration", T.DoubleType()),
    T.StructField("bounce_rate", T.DoubleType()), T.StructField("exits", T.LongType()),
    T.StructField("returning_users", T.LongType()),
])


def export_filtered_rows(spark, base_dir, output_dir: str | None = None):
    """Write the default-filtered rows as UTF-8 CSV and return what was written.

    The file set is read back with the same schema, so the result shows
    exactly what a consumer of the export gets.
    """
    output_dir = output_dir or output_folder(spark, "filtered-rows")
    rows = profiled_view(spark, base_dir).select(*TRAFFIC_COLUMNS)
    path = write_csv(rows, os.path.join(output_dir, "rows"))
    return read_csv(spark, path, EXPORT_SCHEMA)


def bounce_rate_scale(spark, base_dir):
    """Per export file: bounce rate written as fraction or percentage."""
    return quality.bounce_rate_scale(page_traffic(spark, base_dir))


def export_lag_report(spark, base_dir):
    """Per export file: lag from traffic day to export, and late rows (> 14 days)."""
    from trafficscope.operators.filters import with_day
    return quality.export_lag_report(with_day(page_traffic(spark, base_dir)))
