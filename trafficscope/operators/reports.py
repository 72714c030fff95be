"""Formatted report tables: headline cards and insight sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.constants import DEFAULT_COHORT_PHRASE
from trafficscope.functions.numbers import format_count, format_percent, sum0
from trafficscope.operators.filters import cohort_predicate
from trafficscope.operators.metrics import leading_page

NOT_AVAILABLE = "N/A"

# Card labels in display order.
CARD_LABELS = ("Total Users", "Total Sessions", "Total Events", "Unique Pages", "Rural Dev Share")


def kpi_cards(df: DataFrame, phrase: str = DEFAULT_COHORT_PHRASE) -> DataFrame:
    """Five (card_order, label, value) rows: counts with ',' separators and no
    decimals (halves to even), the cohort share with one decimal and '%',
    'N/A' when a figure is missing.  One pass over the rows."""
    in_cohort = cohort_predicate(F.col("page_title"), phrase)
    t = df.agg(sum0(F.col("active_users")).alias("users"),
               sum0(F.col("sessions")).alias("sessions"),
               sum0(F.col("event_count")).alias("events"),
               F.count_distinct("page_title").alias("titles"),
               sum0(F.when(in_cohort, F.col("active_users"))).alias("cohort_users"))
    share = F.when(F.col("users") > 0, F.lit(100.0) * F.col("cohort_users") / F.col("users"))
    values = [format_count("users"), format_count("sessions"), format_count("events"),
              format_count("titles"), format_percent(share)]
    cards = F.array(*[F.struct(F.lit(i + 1).alias("card_order"), F.lit(label).alias("label"),
                               F.coalesce(v, F.lit(NOT_AVAILABLE)).alias("value"))
                      for i, (label, v) in enumerate(zip(CARD_LABELS, values))])
    return t.select(F.explode(cards).alias("c")).select(
        F.col("c.card_order").cast("int").alias("card_order"), "c.label", "c.value")


def traffic_insights(df: DataFrame) -> DataFrame:
    """Up to three ordered sentences: leading page and share, total sessions,
    distinct titles; or one sentence saying no rows remain.

    The headline sums are one aggregate; the leading page is a top-1 over
    page totals, attached as scalar subqueries.
    """
    lead = leading_page(df)
    lead_title = lead.select(F.coalesce(F.col("page_title"), F.lit("(no title)"))).scalar()
    lead_share = lead.select("share_pct").scalar()
    t = df.agg(F.count(F.lit(1)).alias("rows"), sum0(F.col("sessions")).alias("sessions"),
               F.count_distinct("page_title").alias("titles"))
    # Subquery values become plain columns before any array function sees them.
    t = t.select("*", lead_title.alias("_lead_title"), lead_share.alias("_lead_share"))
    leading = F.when(F.col("_lead_share").isNotNull(), F.struct(
        F.lit("leading_page").alias("kind"),
        F.concat(F.col("_lead_title"), F.lit(" leads all pages with "),
                 format_percent(F.col("_lead_share")),
                 F.lit(" of the selected users.")).alias("sentence")))
    sessions = F.struct(F.lit("sessions").alias("kind"), F.concat(
        F.lit("Visitors started "), format_count("sessions"),
        F.lit(" sessions in this selection.")).alias("sentence"))
    titles = F.struct(F.lit("titles").alias("kind"), F.concat(
        F.lit("They saw pages under "), format_count("titles"),
        F.lit(" different titles.")).alias("sentence"))
    empty = F.struct(F.lit("empty").alias("kind"),
                     F.lit("The chosen filters leave no traffic.").alias("sentence"))
    items = F.when(F.col("rows") == 0, F.array(empty)).otherwise(
        F.filter(F.array(leading, sessions, titles), lambda x: x.isNotNull()))
    return t.select(F.posexplode(items).alias("pos", "s")).select(
        "s.kind", (F.col("pos") + 1).cast("int").alias("position"), "s.sentence")
