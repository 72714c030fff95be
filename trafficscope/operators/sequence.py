"""Ordered numbering without funnelling rows into one task.

A window partitioned by file would put every line of a file in one task; a
single file may hold a third of all lines.  Per-file work is therefore done
in blocks of DEFAULT_BLOCK line numbers, and global positions are computed
from per-partition counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per block of the ordering column: bounds the rows one window task sorts.
DEFAULT_BLOCK = 1 << 20


def global_positions(df: DataFrame, order, out_col: str = "position") -> DataFrame:
    """Add a 1-based position in the total order `order` (a list of Columns).

    The rows are range-partitioned and sorted by Spark; each row's position
    is the number of rows in earlier partitions (one small count per
    partition) plus its index within its own partition.
    """
    ranged = (df.orderBy(*order)
              .withColumn("_gp_part", F.spark_partition_id())
              .withColumn("_gp_id", F.monotonically_increasing_id()))
    # Both branches below must see the same partitioning: materialise it once
    # in the checkpoint folder (reliable storage, survives lost executors).
    if df.sparkSession.sparkContext.getCheckpointDir():
        ranged = ranged.checkpoint(eager=True)
    else:
        ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    counts = ranged.groupBy("_gp_part").agg(F.count(F.lit(1)).alias("_gp_n"),
                                            F.min("_gp_id").alias("_gp_first"))
    w = Window.orderBy("_gp_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_gp_part", "_gp_first",
                            F.coalesce(F.sum("_gp_n").over(w), F.lit(0)).alias("_gp_offset"))
    # One row per partition: bounded by the partition count, not the data.
    return (ranged.join(F.broadcast(offsets), on="_gp_part", how="inner")
            .withColumn(out_col, (F.col("_gp_offset") + F.col("_gp_id") - F.col("_gp_first")
                                  + 1).cast("int"))
            .drop("_gp_part", "_gp_id", "_gp_first", "_gp_offset"))
