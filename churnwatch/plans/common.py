"""Shared plumbing of the jobs: reading inputs and writing outputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from churnwatch.sources.tables import scan_table
from churnwatch.sources.workspace import table_location, write_version

log = logging.getLogger("churnwatch")


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [scan_table(spark, data_dir, n) for n in names]


def write_and_read(
    spark: SparkSession, data_dir: str, name: str, df: DataFrame, partition_by: list[str] | None = None
) -> DataFrame:
    """Store ``df`` as the newest version of the workspace table ``name`` and return it as stored."""
    return spark.read.parquet(write_version(df, table_location(spark, data_dir, name), partition_by))
