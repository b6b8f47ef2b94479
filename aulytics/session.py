"""Session helpers: where jobs keep durable state.

Jobs that must survive lost executors cut lineage with ``checkpoint()`` or
write intermediate tables.  Both go under the shared folder the cluster names
in ``spark.checkpoint.dir``; this module only reads that setting.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises when none is configured: a job must never fall back to a
    machine-local folder on a cluster.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A stable per-dataset folder for a job's stored outputs.

    Keyed by a hash of the input folder so runs on different datasets never
    share snapshots or models.
    """
    key = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/aulytics/{tag}/{job}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
