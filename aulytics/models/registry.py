"""The list of saved models: what each was trained on, how well it did and where it lies.

A training job registers its model as its last step, so a failed training
changes no row.  The newest entry of a model counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.models import common
from aulytics.session import job_dir, path_exists

_SCHEMA = "model string, features array<string>, metrics map<string,double>, trained_at timestamp, path string"


def register(spark: SparkSession, data_dir: str, model: str, features: list[str], metrics: dict, path: str) -> None:
    """Add or replace the row of a model that is completely saved at ``path``; nested metrics get joined names."""
    flat = {f"{k}_{j}" if j else k: float(w) for k, v in metrics.items() for j, w in (v.items() if isinstance(v, dict) else [("", v)]) if w is not None}
    common.append_json(spark, f"{job_dir(spark, data_dir, 'models')}/registry",
                       {"model": model, "features": features, "metrics": flat, "trained_at": common.now_iso() + "Z", "path": path})


def registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per saved model."""
    log = f"{job_dir(spark, data_dir, 'models')}/registry"
    if not path_exists(spark, log):
        return spark.createDataFrame([], _SCHEMA)
    entries = spark.read.text(log).select(F.from_json("value", _SCHEMA).alias("e")).select("e.*")
    row = F.max_by(F.struct(*entries.columns), "trained_at")
    return entries.groupBy("model").agg(row.alias("e")).select("e.*")
