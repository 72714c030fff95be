"""Saved report views evaluated together in one scan.

A saved view is a FilterSpec plus a cohort phrase, a top-n size and a
segment count.  Instead of re-reading the traffic once per view, every row is
tagged with the views whose filters it passes (an array of per-view
predicates, exploded), so all views share one scan and one shuffle.  A row is
repeated only for the views it belongs to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficscope.constants import ALLOWED_DEVICES
from trafficscope.operators.filters import FilterSpec, filter_predicate, validate_pattern


@dataclass(frozen=True)
class ReportView:
    """One saved report view."""

    view_id: int
    spec: FilterSpec
    cohort_phrase: str
    top_n: int
    segments: int


def read_views(views: DataFrame) -> list[ReportView]:
    """Saved views from the report_views settings table (a few rows)."""
    out = []
    for r in views.collect():
        out.append(ReportView(
            view_id=int(r["view_id"]),
            spec=FilterSpec(start=r["start_date"], end=r["end_date"], date_filter=True,
                            allowed_devices=ALLOWED_DEVICES,
                            devices=tuple(r["devices"] or ()),
                            countries=tuple(r["countries"] or ()),
                            channels=tuple(r["channels"] or ()),
                            search=r["search"] or None),
            cohort_phrase=r["cohort_phrase"], top_n=int(r["top_n"]),
            segments=int(r["segments"])))
    return out


def usable_views(spark: SparkSession, views: list[ReportView]) -> list[ReportView]:
    """Views whose search pattern compiles; a view with a bad pattern has no rows."""
    return [v for v in views if validate_pattern(spark, v.spec.search)]


def tag_views(prepared: DataFrame, views: list[ReportView]) -> DataFrame:
    """Rows of `prepared` (cleaned device, parsed day) once per matching view.

    Adds view_id, cohort_phrase and top_n.  Without views there are no rows.
    """
    if not views:
        return prepared.where(F.lit(False)).select(
            "*", F.lit(0).cast("bigint").alias("view_id"), F.lit("").alias("cohort_phrase"), F.lit(0).alias("top_n"))
    tags = F.array(*[
        F.when(filter_predicate(v.spec), F.struct(
            F.lit(v.view_id).cast("bigint").alias("view_id"),
            F.lit(v.cohort_phrase).alias("cohort_phrase"),
            F.lit(v.top_n).alias("top_n")))
        for v in views])
    return (prepared.withColumn("_view", F.explode(F.filter(tags, lambda t: t.isNotNull())))
            .select("*", "_view.*").drop("_view"))
