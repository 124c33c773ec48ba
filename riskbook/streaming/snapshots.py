"""Batch-numbered table snapshots for idempotent ``foreachBatch`` merges.

Micro-batch ``n`` reads the newest committed snapshot older than ``n``, merges its rows into it and
writes snapshot ``n`` (overwriting a partial attempt). A replayed batch after a restart rebuilds
the same snapshot from the same inputs, so the table never double-applies a batch. Spark's
``_SUCCESS`` marker tells committed snapshots from interrupted ones. Older snapshots are kept;
pruning them is a retention decision for the operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "batch="


def _batch_dirs(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Committed snapshot folders under ``root`` (any Hadoop file system: local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append((int(name[len(_PREFIX) :]), status.getPath().toString()))
    return sorted(out)


def latest_snapshot(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """The newest committed snapshot (older than batch ``before`` when given), or None."""
    dirs = [(n, p) for n, p in _batch_dirs(spark, root) if before is None or n < before]
    if not dirs:
        return None
    return spark.read.schema(schema).parquet(dirs[-1][1])


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{_PREFIX}{batch_id:012d}")
