"""Reading the traffic tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under `base_dir`."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table `name` of the folder, as Parquet."""
    return spark.read.parquet(table_path(base_dir, name))


def page_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded export rows: one row per row of an export file."""
    return read_table(spark, base_dir, "page_traffic")
