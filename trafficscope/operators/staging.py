"""Materialising intermediates that several branches of a job read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def stage(df: DataFrame) -> DataFrame:
    """Compute `df` once and read it back from the session's checkpoint folder.

    The checkpoint folder (spark.checkpoint.dir) is storage every executor
    shares, so a lost executor costs a re-read, not a recompute of the
    lineage, and the lineage is cut.  Without a checkpoint folder the rows
    are cached instead.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out
