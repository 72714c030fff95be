"""Intermediate tables on storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def written(df: DataFrame) -> DataFrame:
    """`df` computed once, as compressed Parquet in a new folder under spark.checkpoint.dir.

    Readers then load only the columns that they use, and a lost executor
    costs a read.  The folder lasts as long as the checkpoint folder does.
    """
    path = _new_folder(df)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_by_key(df: DataFrame, key: str) -> DataFrame:
    """Like `written`, but in buckets of `key`, so that joins and groups on it leave these rows where they are."""
    spark, name = df.sparkSession, f"by_key_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, key).write.option("compression", "zstd").option("path", _new_folder(df))
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    return spark.table(name)


def _new_folder(df: DataFrame) -> str:
    context = df.sparkSession.sparkContext
    folder = context.getCheckpointDir() or df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{folder.rstrip('/')}/table-{uuid.uuid4().hex}"
