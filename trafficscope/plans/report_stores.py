"""Jobs that store traffic, or figures of it, in a form that later reports read cheaply."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficscope.constants import DEFAULT_COHORT_PHRASE, DEFAULT_TOP_N
from trafficscope.functions.numbers import sum0
from trafficscope.functions.text import clean_device
from trafficscope.operators.filters import (FilterSpec, cohort_predicate, default_filtered, filter_predicate, with_day)
from trafficscope.plans.ingest_jobs import whole_folder
from trafficscope.plans.tables import page_traffic
from trafficscope.sources.conform import conformed_traffic, usable_filters
from trafficscope.sources.exports import load_inventory, stored_sources
from trafficscope.sources.sinks import output_folder, scratch_tables, write_table

# ---------------------------------------------------------------- days

# Rows of one day that a task writes at most, copies included.
DAY_FILE_ROWS = 1_000_000


def distinct_rows(traffic: DataFrame, together: tuple[str, ...] = ()) -> DataFrame:
    """Rows that differ in more than the file they came from, with `copies`, how often each was loaded.

    Null equals null and NaN equals NaN; of each set of copies one file and
    sheet is named.  `together` names columns that follow from the others and
    by which the rows are partitioned already; they then stay where they are.
    """
    places = ("source_file", "source_sheet")
    content = [c for c in traffic.columns if c not in (*places, *together)]
    found = traffic.groupBy(*together, *content).agg(F.min(F.struct(*places)).alias("place"), F.count("*").alias("copies"))
    return found.select("place.*", *together, *content, "copies")


def store_days(traffic: DataFrame, folder: str) -> None:
    """Write report-ready traffic rows, split by `day`; days in `folder` that occur in `traffic` are replaced.

    Each row is shuffled once, to the task that removes its copies and writes
    its day.  Busy days are divided among several tasks.
    """
    content = [F.col(c) for c in traffic.columns if c not in ("source_file", "source_sheet")]
    kept = with_day(traffic).where(filter_predicate(FilterSpec(), device=clean_device("device_category")))
    parts = kept.groupBy("day").agg(F.ceil(F.count("*") / DAY_FILE_ROWS).alias("_parts"))
    dealt = kept.join(F.broadcast(parts), "day").withColumn("_part", F.pmod(F.xxhash64(*content), "_parts")).drop("_parts")
    rows = distinct_rows(dealt.repartition("day", "_part"), ("day", "_part")).drop("_part")
    (rows.withColumn("device_category", clean_device("device_category"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder))


def stored_days(spark: SparkSession, folder: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Stored rows from `start` to `end`, both included; other days are not read."""
    rows = spark.read.parquet(folder).withColumn("day", F.col("day").cast("date"))
    if start is not None:
        rows = rows.where(F.col("day") >= F.lit(start))
    return rows if end is None else rows.where(F.col("day") <= F.lit(end))


def daily_report_store(spark, base_dir, folder: str | None = None):
    """Store the cleaned traffic by day and without copies; tell what each day holds and what copies it lost.

    `folder` is a fresh one under the checkpoint folder by default.
    """
    folder = folder or output_folder(spark, "days")
    store_days(page_traffic(spark, base_dir), folder)
    more = F.col("copies") - 1
    return stored_days(spark, folder).groupBy("day").agg(
        F.count("*").alias("rows"), F.sum(more).alias("copies_removed"), sum0("active_users").alias("users"),
        sum0(F.col("active_users") * more).alias("users_removed"))


# ---------------------------------------------------------------- date ranges

def range_figures(kept: DataFrame, phrase: str = DEFAULT_COHORT_PHRASE) -> DataFrame:
    """Headline figures of every range between two days that occur in `kept`.

    A title counts once in a range however many of its days lie there: at the
    first of them.  That is the day whose predecessor with the same title
    lies before the range, so counting titles by (day, predecessor) gives the
    distinct titles of every range exactly.  These counts, like the sums,
    have at most one row per pair of days, whatever the traffic.
    """
    in_cohort = cohort_predicate(F.col("page_title"), phrase)
    sums = {"users": "active_users", "sessions": "sessions", "events": "event_count"}
    daily = kept.groupBy("day").agg(*(sum0(column).alias(name) for name, column in sums.items()),
                                    sum0(F.when(in_cohort, F.col("active_users"))).alias("cohort_users"))
    # One row per title and day; a title has no more rows here than there are days.
    titles = kept.where("page_title IS NOT NULL").select("page_title", "day").distinct()
    before = F.lag("day").over(Window.partitionBy("page_title").orderBy("day"))
    first_seen = titles.withColumn("before", F.coalesce(before, F.lit("0001-01-01").cast("date"))).groupBy("day", "before").agg(
        F.count("*").alias("titles"), F.count_if(in_cohort).alias("cohort_titles"))

    # Every start with every day from it on; the window holds one row per day.
    days = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pairs = daily.select(F.col("day").alias("start_day"), F.collect_list("day").over(days).alias("ends"))
    pairs = pairs.select("start_day", F.explode("ends").alias("day"))
    # Titles first seen on `day` by a range from `start_day`: those whose day before is earlier than that.
    counts = ("titles", "cohort_titles")
    marks = pairs.select("day", F.col("start_day").alias("at"), F.lit(0).alias("order"), *(
        F.lit(0).cast("bigint").alias(c) for c in counts)).unionByName(
        first_seen.select("day", F.col("before").alias("at"), F.lit(1).alias("order"), *counts))
    earlier = Window.partitionBy("day").orderBy("at", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fresh = (marks.select("day", "at", "order", *(F.sum(c).over(earlier).alias(c) for c in counts)).where("order = 0")
             .select(F.col("at").alias("start_day"), "day", *counts))
    so_far = Window.partitionBy("start_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = (*sums, "titles", "cohort_users", "cohort_titles")
    return (fresh.join(daily, "day").select("start_day", F.col("day").alias("end_day"), *(
        F.sum(c).over(so_far).alias(c) for c in names))
        .withColumn("cohort_share", F.when(F.col("users") > 0, 100 * F.col("cohort_users") / F.col("users"))))


def date_range_headlines(spark, base_dir, output_dir: str | None = None):
    """Write the headline figures of every date range as the table `ranges/`, so that a date filter is a lookup.

    `output_dir` is a fresh folder under the checkpoint folder by default.
    """
    figures = range_figures(default_filtered(page_traffic(spark, base_dir)))
    return write_table(figures, output_dir or output_folder(spark, "ranges"), "ranges")


# ---------------------------------------------------------------- folder dashboard

def _ranked(groups: DataFrame, name: str, order: list[Column], most: int | None = None) -> DataFrame:
    """Report lines of (item, value) groups, of which only as many reach one task as the report shows or days occur."""
    groups = groups if most is None else groups.orderBy(*order).limit(most)
    return groups.select(F.lit(name).alias("report"), F.row_number().over(Window.orderBy(*order)).alias("position"),
                         "item", F.col("value").cast("double").alias("value"))


def dashboard_reports(traffic: DataFrame, spec: FilterSpec, most: int = DEFAULT_TOP_N) -> dict[str, DataFrame]:
    """The dashboard's reports on conformed traffic, each as (report, position, item, value)."""
    kept = traffic.withColumn("device", clean_device("device")).where(
        filter_predicate(spec, device=F.col("device"), title=F.col("page")))
    in_cohort = cohort_predicate(F.col("page"))
    totals = kept.agg(*(sum0(c).alias(c) for c in ("users", "sessions", "events")),
                      F.count_distinct("page").cast("double").alias("pages"),
                      sum0(F.when(in_cohort, F.col("users"))).alias("cohort"))
    totals = totals.withColumn("cohort_share", F.when(F.col("users") > 0, 100 * F.col("cohort") / F.col("users")))
    items = ("users", "sessions", "events", "pages", "cohort_share")
    lines = F.posexplode(F.array(*(F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in items)))
    busiest = [F.desc("value"), F.asc_nulls_last("item")]

    def users_by(column: str | Column) -> DataFrame:
        item = F.col(column) if isinstance(column, str) else column
        return kept.groupBy(item.alias("item")).agg(sum0("users").alias("value"))

    return {
        "totals": totals.select(lines.alias("place", "line")).select(
            F.lit("totals").alias("report"), (F.col("place") + 1).alias("position"), "line.*"),
        "trend": _ranked(users_by(F.date_format("day", "yyyy-MM-dd")).where("item IS NOT NULL"), "trend", [F.asc("item")]),
        "devices": _ranked(users_by("device"), "devices", busiest),
        "pages": _ranked(users_by("page"), "pages", busiest, most),
        "countries": _ranked(users_by("country").where("item IS NOT NULL"), "countries", busiest, most),
    }


def dashboard_from_folder(spark, base_dir, output_dir: str | None = None):
    """Load a folder of exports and write all dashboard reports.

    Writes Parquet tables under `output_dir` (a fresh folder under the
    checkpoint folder by default): `inventory/`, with a row per unreadable
    file too, `traffic/`, and one table per report.  The files are parsed
    once, and the reports read the written traffic.  Returns all report
    lines.  Fails only when nothing loads.
    """
    output_dir = output_dir or output_folder(spark, "dashboard")
    with scratch_tables(spark) as keep:
        parsed = stored_sources(whole_folder(spark, base_dir, keep), keep)
        write_table(load_inventory(parsed.sources), output_dir, "inventory")
        traffic = write_table(conformed_traffic(parsed), output_dir, "traffic")
        spec = usable_filters(parsed.sources)
    reports = [write_table(report, output_dir, name) for name, report in dashboard_reports(traffic, spec).items()]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
