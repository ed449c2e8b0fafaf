"""Loading source tables from CSV files.

All expected files are checked before anything is loaded, and a missing set
fails naming every missing file.  Each file is read with its header and
inferred types, 32-bit integer columns are widened to 64-bit so both load
routes agree with the Parquet tables, and each target table is replaced
whole, data and schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, ShortType, ByteType

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

#: Rows of a written CSV file at most. A file whose text may run over lines is read by one task.
ROWS_PER_FILE = 250_000


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path names a single file (not a folder), on any file system."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def widen_integers(df: DataFrame) -> DataFrame:
    """Cast every 8-, 16- and 32-bit integer column to 64-bit, in one projection."""
    narrow = (IntegerType, ShortType, ByteType)
    return df.select(
        *[
            F.col(f.name).cast("bigint").alias(f.name) if isinstance(f.dataType, narrow) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def ingest_csv(spark: SparkSession, folder: str, tables: list[str], target_root: str) -> DataFrame:
    """Load ``<folder>/<table>.csv`` for each table into ``<target_root>/<table>``.

    Returns one row per table: table_name and row_count (rows loaded, repeats included).
    """
    missing = [f"{t}.csv" for t in tables if not path_exists(spark, os.path.join(folder, f"{t}.csv"))]
    if missing:
        raise FileNotFoundError(f"missing source files in {folder}: {', '.join(missing)}")
    counts = []
    for t in tables:
        df = spark.read.options(**CSV_OPTIONS, inferSchema="true").csv(os.path.join(folder, f"{t}.csv"))
        target = os.path.join(target_root, t)
        widen_integers(df).write.mode("overwrite").parquet(target)
        counts.append(
            spark.read.parquet(target).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, quoting so that multi-line text survives a round trip."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
