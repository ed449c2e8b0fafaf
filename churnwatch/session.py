"""A local Spark session for command-line runs and tests.

On a cluster, use the session the platform provides; churnwatch only needs
``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(checkpoint_dir: str, cores: int = 8, app: str = "churnwatch") -> SparkSession:
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", checkpoint_dir)
        .getOrCreate()
    )
