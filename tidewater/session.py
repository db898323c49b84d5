"""Spark session settings and the shared work folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. Only when that setting is absent
(a laptop or a test run) do we create a private folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "tidewater", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.setdefault("spark.driver.memory", "16g")
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset, a local run
    gets a private folder; on a cluster, where executors would not see it, this is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="tidewater-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "lineage"))
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work folder for one run of job ``name``."""
    return os.path.join(work_dir(spark), name, uuid.uuid4().hex[:12])


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder once and read it back.

    Later steps then read files instead of repeating the work, also after an
    executor is lost, and the written size guides the choice of joins.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (local, HDFS, object stores)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on the cluster file system ([] if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def files_state(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of a table's files, to tell whether it has changed; empty if it is absent."""
    fs, p = _fs(spark, path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(p))) if fs.exists(p) else ()
