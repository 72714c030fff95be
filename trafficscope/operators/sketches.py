"""Approximate summaries that stay cheap at any scale.

* distinct titles: HyperLogLog++ (`approx_count_distinct`).
* heavy-hitter pages: sums per page, combined before the shuffle.
* duration quantiles: Greenwald-Khanna summaries (`percentile_approx`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """One row: estimated distinct non-null values of `column` (HLL++)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("approx_titles"))


def heavy_hitters(df: DataFrame, key: str, weight: str, share: float = 0.02) -> DataFrame:
    """Keys carrying at least `share` of the total weight, with their weight.

    The sums combine before the shuffle, so a hot key costs one row per task;
    every key at or above `share` is found.  A null key is a group of its own.
    """
    sums = df.groupBy(F.col(key).cast("string").alias(key)).agg(
        F.coalesce(F.sum(F.col(weight).cast("bigint")), F.lit(0)).alias("users_estimate"))
    total = sums.select(F.sum("users_estimate")).scalar()
    return sums.where((F.col("users_estimate") > 0) & (F.col("users_estimate") >= F.lit(share) * total))


def duration_quantiles(df: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Per group: count of values and approximate median and 90th percentile."""
    v = F.col(value).cast("double")
    valid = F.when(v.isNotNull() & ~F.isnan(v), v)
    q = F.percentile_approx(valid, [0.5, 0.9], accuracy)
    return (df.groupBy(F.col(group).alias("device"))
            .agg(F.count(valid).alias("value_count"), q.alias("_q"))
            .select("device", "value_count", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))
