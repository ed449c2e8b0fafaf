"""Where jobs keep what they write: tables, models, quarantines and stream state.

Everything lives under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Each data folder gets its own sub-folder, so jobs
run against different inputs never overwrite each other's outputs.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    When the cluster names none, the session's warehouse folder (where Spark
    keeps managed tables, shared on a cluster) is used instead.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; churnwatch writes its tables and models "
            "under that shared folder"
        )
    if root.startswith("file:"):
        root = root[len("file:"):]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, data_dir: str) -> str:
    """The folder that holds everything derived from ``data_dir``."""
    norm = (data_dir if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", data_dir) else os.path.abspath(data_dir)).rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return os.path.join(checkpoint_root(spark), "churnwatch", f"{tag}-{digest}")


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    return os.path.join(workspace(spark, data_dir), "tables", name)


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the newest version of a table; returns the version's folder.

    Every version has its own folder, so results that still read an earlier
    one stay valid.  Spark writes ``_SUCCESS`` last, and only versions that
    have it count.
    """
    folder = os.path.join(path, f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def folders(spark: SparkSession, path: str) -> list[str]:
    """What lies in a folder, by name, on whatever file system the path names; nothing if there is no such folder."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return sorted(str(x.getPath()) for x in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """The folders of a table's complete versions, oldest first."""
    return [x for x in folders(spark, path) if any(f.endswith("/_SUCCESS") for f in folders(spark, x))]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of a table's newest complete version; None without one."""
    done = complete_versions(spark, path)
    return done[-1] if done else None


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table."""
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete version of the table in {path}")
    return spark.read.parquet(folder)


def assert_unique_key(df: DataFrame, keys: list[str], what: str = "table") -> None:
    """Fail when a key column is null or a key repeats.

    Only the key columns are read, so the check costs one narrow aggregate.
    """
    from pyspark.sql import functions as F

    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = (
        df.select(*keys)
        .groupBy(*keys)
        .count()
        .filter((F.col("count") > 1) | null_key)
        .limit(5)
        .collect()
    )
    if bad:
        sample = ", ".join(str(tuple(r[k] for k in keys)) for r in bad)
        raise ValueError(f"{what}: null or repeated key {keys}: {sample}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Cuts the lineage (a lost executor recomputes from the checkpoint, not from
    the sources) and lets a result that several later steps read be computed once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def settle(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but stored as Parquet, whose size Spark knows.

    Spark then broadcasts the table in a join by itself if it is small enough,
    and not otherwise.
    """
    path = os.path.join(checkpoint_root(df.sparkSession), f"settled-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
