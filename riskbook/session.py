"""Session construction and the shared folder where jobs materialise tables.

Jobs that must leave a table behind (the loan book, the feature view, the scored export,
quarantine tables, saved models, streaming checkpoints) write under the folder the cluster
names in ``spark.checkpoint.dir``. On a cluster that folder must be shared storage; only a
local-mode session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "riskbook", **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for materialised tables: the session's checkpoint directory.

    A local-mode session without one is given a private temporary folder; a cluster session
    without one is an error, since executors could not see a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskbook-"))
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for materialised tables")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused location for one materialisation of ``name``."""
    return f"{work_dir(spark)}/tables/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as a parquet table and return a scan of it (cuts the lineage)."""
    spark = df.sparkSession
    path = new_table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def scratch_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``materialize``, for a table that is deleted again at the end of the ``with`` block."""
    spark = df.sparkSession
    path = new_table_path(spark, name)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.mode("errorifexists").parquet(path)
        yield spark.read.parquet(path)
    finally:
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def input_fingerprint(spark: SparkSession, path: str) -> tuple:
    """(bytes, files, modification time) of a file or folder on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(target)
    return (summary.getLength(), summary.getFileCount(), fs.getFileStatus(target).getModificationTime())


_RUN_TABLES: dict[tuple, DataFrame] = {}


def once_per_run(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """Materialise ``build()`` the first time a session asks for it and hand out the same table
    afterwards, as long as the ``inputs`` are unchanged (a changed input is derived again)."""
    key = (spark.sparkContext.applicationId, name, tuple((p, input_fingerprint(spark, p)) for p in inputs))
    if key not in _RUN_TABLES:
        _RUN_TABLES[key] = materialize(build(), name)
    return _RUN_TABLES[key]
