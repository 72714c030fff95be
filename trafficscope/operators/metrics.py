"""Headline figures, trends, mixes and rankings of filtered traffic.

Inputs are traffic rows after `apply_filters` (cleaned device in
device_category, parsed `day`).  Users, sessions and events are summed
pre-aggregated counts, not counts of people; null and NaN add nothing and an
empty sum is 0.

Every aggregation is a partial/final HashAggregate, so a hot key (a page or
file holding a third of all rows) is pre-combined on the map side before the
shuffle.  Totals that a share divides by are scalar subqueries over the
aggregated groups, never a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficscope.constants import DEFAULT_COHORT_PHRASE, DEFAULT_TOP_N, PREVIEW_ROWS
from trafficscope.functions.numbers import sum0
from trafficscope.operators.filters import cohort_predicate


def _users(col: str = "active_users") -> Column:
    return sum0(F.col(col))


def traffic_kpis(df: DataFrame) -> DataFrame:
    """One row: total users, sessions and events, and distinct non-null titles."""
    return df.agg(
        sum0(F.col("active_users")).alias("total_users"),
        sum0(F.col("sessions")).alias("total_sessions"),
        sum0(F.col("event_count")).alias("total_events"),
        F.count_distinct("page_title").alias("distinct_titles"),
    )


def cohort_share(df: DataFrame, phrase: str = DEFAULT_COHORT_PHRASE) -> DataFrame:
    """One row: cohort users, all users and the cohort's share in percent.

    The share is null unless the total is positive.  Both sums come from the
    same single pass.
    """
    in_cohort = cohort_predicate(F.col("page_title"), phrase)
    sums = df.agg(
        sum0(F.when(in_cohort, F.col("active_users"))).alias("cohort_users"),
        sum0(F.col("active_users")).alias("total_users"),
    )
    return sums.withColumn(
        "cohort_share",
        F.when(F.col("total_users") > 0,
               F.lit(100.0) * F.col("cohort_users") / F.col("total_users")))


def cohort_summary(df: DataFrame, phrase: str = DEFAULT_COHORT_PHRASE) -> DataFrame:
    """Cohort rows, users, sessions and distinct pages; no row for an empty cohort."""
    cohort = df.where(cohort_predicate(F.col("page_title"), phrase))
    return (cohort.agg(
        F.count(F.lit(1)).alias("rows"),
        sum0(F.col("active_users")).alias("users"),
        sum0(F.col("sessions")).alias("sessions"),
        F.count_distinct("page_title").alias("pages"),
    ).where(F.col("rows") > 0))


def traffic_trend(df: DataFrame, day_col: str = "day") -> DataFrame:
    """Summed users per day, ascending; days without rows are absent."""
    return (df.where(F.col(day_col).isNotNull())
            .groupBy(F.col(day_col).alias("day"))
            .agg(_users().alias("users"))
            .orderBy("day"))


def share_mix(df: DataFrame, key: str, out_key: str | None = None) -> DataFrame:
    """Summed users per value of `key` and each value's percentage of all users.

    Ordered by users descending, ties by value.  The percentage is null when
    the total is not positive.
    """
    out_key = out_key or key
    groups = df.groupBy(F.col(key).alias(out_key)).agg(_users().alias("users"))
    total = groups.select(F.sum("users")).scalar()
    return (groups.withColumn(
        "share_pct",
        F.when(total > 0, F.lit(100.0) * F.col("users") / total))
        .orderBy(F.desc("users"), F.asc_nulls_last(out_key)))


def device_mix(df: DataFrame) -> DataFrame:
    """Users per cleaned device with each device's share of all users."""
    return share_mix(df, "device_category", "device")


def channel_mix(df: DataFrame) -> DataFrame:
    """Users per acquisition channel (exact values, null one group) with shares."""
    return share_mix(df, "channel")


def top_groups(df: DataFrame, key: str, n: int = DEFAULT_TOP_N, drop_null: bool = False,
               measure: str = "active_users") -> DataFrame:
    """Top n values of `key` by summed users: columns rank, key, users.

    Ties break by value ascending with null last.  The sort is a
    TakeOrderedAndProject (per-partition top n, then a merge of n rows per
    partition), so no full sort of the groups happens.
    """
    rows = df.where(F.col(key).isNotNull()) if drop_null else df
    groups = rows.groupBy(key).agg(sum0(F.col(measure)).alias("users"))
    order = [F.desc("users"), F.asc_nulls_last(key)]
    top = groups.orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", key, "users").orderBy("rank"))


def top_pages(df: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top n page titles by users; null titles form one group."""
    return top_groups(df, "page_title", n)


def top_countries(df: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top n countries by users; rows with no country are dropped."""
    return top_groups(df, "country", n, drop_null=True)


def leading_page(df: DataFrame) -> DataFrame:
    """The page with most users and its percentage of all users.

    The null title competes as a group.  No row unless total users > 0.
    """
    groups = df.groupBy("page_title").agg(_users().alias("users"))
    total = groups.select(F.sum("users")).scalar()
    top = groups.orderBy(F.desc("users"), F.asc_nulls_last("page_title")).limit(1)
    return (top.where(total > 0)
            .select("page_title", "users",
                    (F.lit(100.0) * F.col("users") / total).alias("share_pct")))


def daily_trend_by_device(df: DataFrame) -> DataFrame:
    """Summed users and sessions per (day, cleaned device)."""
    return (df.groupBy("day", F.col("device_category").alias("device"))
            .agg(_users().alias("users"), sum0(F.col("sessions")).alias("sessions"))
            .orderBy("day", "device"))


def cohort_daily_trend(df: DataFrame, phrase: str = DEFAULT_COHORT_PHRASE) -> DataFrame:
    """Per day: the cohort's users, all users and the cohort's share in percent."""
    in_cohort = cohort_predicate(F.col("page_title"), phrase)
    daily = df.groupBy("day").agg(
        sum0(F.when(in_cohort, F.col("active_users"))).alias("cohort_users"),
        _users().alias("users"))
    return (daily.withColumn(
        "cohort_share",
        F.when(F.col("users") > 0, F.lit(100.0) * F.col("cohort_users") / F.col("users")))
        .orderBy("day"))


def weekly_users(df: DataFrame) -> DataFrame:
    """Traffic rolled up to weeks starting on Monday: users, sessions, titles."""
    return (df.groupBy(F.trunc("day", "week").alias("week_start"))
            .agg(_users().alias("users"), sum0(F.col("sessions")).alias("sessions"),
                 F.count_distinct("page_title").alias("titles"))
            .orderBy("week_start"))


def page_daily_users(df: DataFrame) -> DataFrame:
    """Summed users and sessions and row count per (title, day)."""
    return (df.groupBy("page_title", "day")
            .agg(_users().alias("users"), sum0(F.col("sessions")).alias("sessions"),
                 F.count(F.lit(1)).alias("rows")))


def top_pages_by_country(df: DataFrame, n: int = 5) -> DataFrame:
    """The n busiest pages within every country (rows with no country dropped).

    The rank filter on row_number lets Spark insert a partial WindowGroupLimit
    before the shuffle by country, so a country holding a third of all pages
    ships only n rows per map partition.
    """
    groups = (df.where(F.col("country").isNotNull())
              .groupBy("country", "page_title").agg(_users().alias("users")))
    w = Window.partitionBy("country").orderBy(F.desc("users"), F.asc_nulls_last("page_title"))
    return (groups.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("country", "rank", "page_title", "users"))


def date_bounds(df: DataFrame, day_col: str = "day") -> DataFrame:
    """First and last non-null day of the (unfiltered) table."""
    return df.agg(F.min(day_col).alias("first_day"), F.max(day_col).alias("last_day"))


def file_totals(df: DataFrame) -> DataFrame:
    """Per loaded file and sheet: rows, users, date span and undated rows."""
    return (df.groupBy("source_file", "source_sheet")
            .agg(F.count(F.lit(1)).alias("rows"), _users().alias("users"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count_if(F.col("day").isNull()).alias("undated_rows")))


PREVIEW_LEADING_KEYS = ("day", "page_title", "device_category", "country", "channel",
                        "source_file", "source_sheet")


def preview_rows(df: DataFrame, n: int = PREVIEW_ROWS,
                 leading_keys=PREVIEW_LEADING_KEYS) -> DataFrame:
    """First n rows in a stated order with 1-based row_no.

    The order is `leading_keys` then the remaining columns in table order, all
    ascending with nulls last (NaN sorts above every number).  Planned as a
    TakeOrderedAndProject: each partition keeps its own n best rows.
    """
    keys = [k for k in leading_keys if k in df.columns]
    keys += [c for c in df.columns if c not in keys]
    order = [F.asc_nulls_last(k) for k in keys]
    top = df.orderBy(*order).limit(n)
    return (top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("row_no", *df.columns).orderBy("row_no"))


def page_movers(df: DataFrame, first: tuple, second: tuple, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Pages with the largest rise and the largest fall in users from one period to another.

    Periods are (first day, last day).  At most n pages go each way, ties by
    title; a page that is absent from a period has no users there.
    """
    def users(period: tuple) -> Column:
        return sum0(F.when(F.col("day").between(*period), F.col("active_users")))

    pages = (df.where(F.col("day").between(*first) | F.col("day").between(*second)).groupBy("page_title")
             .agg(users(first).alias("first_users"), users(second).alias("second_users"))
             .withColumn("change", F.col("second_users") - F.col("first_users")))
    title = F.asc_nulls_last("page_title")
    up = pages.where("change > 0").orderBy(F.desc("change"), title).limit(n).withColumn("direction", F.lit("up"))
    down = pages.where("change < 0").orderBy("change", title).limit(n).withColumn("direction", F.lit("down"))
    # At most 2n rows reach the window.
    place = F.row_number().over(Window.partitionBy("direction").orderBy(F.desc(F.abs("change")), title))
    return up.unionByName(down).select("direction", place.cast("int").alias("position"), "page_title", "first_users",
                                       "second_users", "change")


CUBE_DIMENSIONS = ("month", "device", "country", "channel")


def dashboard_cube(df: DataFrame) -> DataFrame:
    """Headline figures for every combination of month, device, country and channel, and for all subtotals.

    A dimension that is summed over is null; `all_countries` and
    `all_channels` tell this from an unknown country or channel.  Sums are
    rolled up from one row per combination.  Distinct titles do not add up:
    each title names the combinations and subtotals it occurs in, so no task
    holds those of more than one title at a time.
    """
    sums = ("rows", "users", "sessions", "events")
    df = df.withColumn("month", F.trunc("day", "month")).withColumnRenamed("device_category", "device")
    cells = df.groupBy(*CUBE_DIMENSIONS).agg(
        F.count("*").alias("rows"), sum0(F.col("active_users")).alias("users"),
        sum0(F.col("sessions")).alias("sessions"), sum0(F.col("event_count")).alias("events"))
    subsets = [[d for i, d in enumerate(CUBE_DIMENSIONS) if chosen >> i & 1] for chosen in range(1 << len(CUBE_DIMENSIONS))]
    totals = cells.groupingSets([[F.col(d) for d in subset] for subset in subsets], *CUBE_DIMENSIONS).agg(
        *[(F.grouping(d) == 1).alias(f"_all_{d}") for d in CUBE_DIMENSIONS], *[F.sum(c).alias(c) for c in sums])

    # Text, since equal texts of an array are found by hashing, and equal structs by comparing all pairs.
    def names(subset: list[str]) -> Column:
        return F.array_distinct(F.transform("cells", lambda cell: F.to_json(F.struct(
            *[cell[d].alias(d) for d in subset], *[F.lit(True).alias(f"_all_{d}") for d in CUBE_DIMENSIONS if d not in subset]))))

    keys = [*CUBE_DIMENSIONS, *[f"_all_{d}" for d in CUBE_DIMENSIONS]]
    fields = ", ".join(["month date", *[f"{d} string" for d in CUBE_DIMENSIONS[1:]], *[f"_all_{d} boolean" for d in CUBE_DIMENSIONS]])
    titles = (df.where("page_title is not null").select(*CUBE_DIMENSIONS, "page_title").distinct()
              .groupBy("page_title").agg(F.collect_list(F.struct(*CUBE_DIMENSIONS)).alias("cells"))
              .select(F.explode(F.concat(*map(names, subsets))).alias("name")).groupBy("name").agg(F.count("*").alias("titles"))
              .select(F.from_json("name", fields).alias("key"), "titles")
              .select(*[F.coalesce(f"key.{k}", F.lit(False)).alias(k) if k[0] == "_" else f"key.{k}" for k in keys], "titles"))
    return (totals.withColumn("titles", F.lit(0)).unionByName(titles, allowMissingColumns=True).groupBy(*keys)
            .agg(*[F.sum(c).alias(c) for c in (*sums, "titles")])
            .select(*CUBE_DIMENSIONS, F.col("_all_country").alias("all_countries"),
                    F.col("_all_channel").alias("all_channels"), *sums, "titles"))


def trend_revisions(df: DataFrame, exported: str = "exported_at") -> DataFrame:
    """What each day's users stood at after every day of exports, to reproduce figures published earlier.

    One row per traffic day and export day that brought rows for it: those
    `rows` and `users`, the users known by then (`users_so_far`), all that
    ever came (`final_users`) and their ratio in percent, null without users.
    The windows run over these sums, not over rows.
    """
    brought = df.groupBy("day", F.to_date(exported).alias("export_day")).agg(
        F.count("*").alias("rows"), _users().alias("users"))
    of_day = Window.partitionBy("day")
    so_far = of_day.orderBy("export_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = brought.withColumns({"users_so_far": F.sum("users").over(so_far), "final_users": F.sum("users").over(of_day)})
    return out.withColumn("known_share", F.when(F.col("final_users") > 0,
                                                100 * F.col("users_so_far") / F.col("final_users")))


def missed_cohort_pages(df: DataFrame, phrase: str = DEFAULT_COHORT_PHRASE) -> DataFrame:
    """Titles that hold the cohort's phrase only if spacing and punctuation don't count, with the users they lose.

    `missed_share` is their percentage of all users, null without users.
    """
    letters = r"[^\p{L}\p{Nd}]"
    pages = df.groupBy("page_title").agg(F.count("*").alias("rows"), _users().alias("users"))
    title = F.col("page_title")
    bare = F.regexp_replace(F.lower(title), letters, "")
    missed = ~cohort_predicate(title, phrase) & bare.contains(F.regexp_replace(F.lit(phrase.lower()), letters, ""))
    total = df.select(_users()).scalar()
    return pages.where(missed).withColumn("missed_share", F.when(total > 0, 100 * F.col("users") / total))
