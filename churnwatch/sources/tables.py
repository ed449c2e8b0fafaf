"""Reading the source tables.

Each table is one Parquet dataset named after the table inside a data folder.
Readers return lazy DataFrames so filters and projections reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnwatch.schema import TABLE_KEYS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table as it is stored, repeated rows included."""
    return spark.read.parquet(table_path(data_dir, name))


def dedupe(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated deliveries of a row.

    Rows that share a table's key are identical copies, so keeping one row per
    key equals a full-row DISTINCT.  Keying on the id alone hashes one column
    instead of all of them and lets Catalyst prune the columns nobody reads.
    """
    return df.dropDuplicates(TABLE_KEYS[name])


def distinct_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A source table with repeated rows removed."""
    return dedupe(scan_table(spark, data_dir, name), name)
