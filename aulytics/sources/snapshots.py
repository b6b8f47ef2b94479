"""Stored snapshots: a Parquet table plus a one-row metadata table.

A snapshot lets later jobs (training, scoring, evaluation) read one stored
training table instead of recomputing joins and aggregates.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aulytics.session import path_exists

log = logging.getLogger(__name__)

# Fewer students than this makes a weak training table.
MIN_TRAINING_STUDENTS = 100


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def write_snapshot(df: DataFrame, path: str, feature_names: list[str],
                   extra: dict | None = None) -> dict:
    """Write ``df`` and its metadata (rows, features, columns, types, creation time)."""
    df.write.mode("overwrite").parquet(f"{path}/data")
    stored = df.sparkSession.read.parquet(f"{path}/data")
    rows = stored.count()
    meta = {
        "rows": rows,
        "feature_names": feature_names,
        "columns": stored.columns,
        "dtypes": {f.name: f.dataType.simpleString() for f in stored.schema.fields},
        "created_at": _now().isoformat(),
    }
    if extra:
        meta.update(extra)
    if rows < MIN_TRAINING_STUDENTS:
        log.warning("snapshot %s holds only %d rows (fewer than %d)", path, rows,
                    MIN_TRAINING_STUDENTS)
        meta["warning"] = f"fewer than {MIN_TRAINING_STUDENTS} rows"
    spark = df.sparkSession
    spark.createDataFrame([(json.dumps(meta),)], "metadata string") \
         .coalesce(1).write.mode("overwrite").text(f"{path}/metadata")
    return meta


def read_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/metadata").collect()[0][0])


def load_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/data")


def snapshot_size_mb(spark: SparkSession, path: str) -> float:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(f"{path}/data")
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(jpath).getLength() / (1024 * 1024)


def snapshot_age_hours(spark: SparkSession, path: str, now: _dt.datetime | None = None) -> float:
    created = _dt.datetime.fromisoformat(read_metadata(spark, path)["created_at"])
    return ((now or _now()) - created).total_seconds() / 3600.0


def is_fresh(spark: SparkSession, path: str, max_age_hours: float = 24.0,
             now: _dt.datetime | None = None) -> bool:
    """True when a snapshot exists and is younger than ``max_age_hours``."""
    if not path_exists(spark, f"{path}/metadata"):
        return False
    return snapshot_age_hours(spark, path, now) < max_age_hours


def snapshot_info(spark: SparkSession, path: str) -> DataFrame:
    """One row describing a stored snapshot: rows, columns, size and age."""
    meta = read_metadata(spark, path)
    row = (meta["rows"], len(meta["columns"]), ",".join(meta["feature_names"]),
           snapshot_size_mb(spark, path), snapshot_age_hours(spark, path), meta["created_at"])
    schema = T.StructType([T.StructField("rows", T.LongType()), T.StructField("columns", T.IntegerType()),
                           T.StructField("features", T.StringType()),
                           T.StructField("size_mb", T.DoubleType()),
                           T.StructField("age_hours", T.DoubleType()),
                           T.StructField("created_at", T.StringType())])
    return spark.createDataFrame([row], schema)
