"""Shared pieces of the training jobs: data prep, metrics, persistence."""

from __future__ import annotations

import datetime as _dt
import json
import math
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulytics.session import path_exists

SEED = 42


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(df)


def positive_probability(df: DataFrame, prob_col: str = "probability") -> F.Column:
    """P(class 1) from a probability vector column."""
    return vector_to_array(F.col(prob_col))[1]


def weighted_metrics(df: DataFrame, label: str, pred: str) -> dict[str, float]:
    """Accuracy and support-weighted precision, recall and F1 (0 on 0/0).

    One aggregate of (label, prediction) counts; the confusion table has at
    most classes^2 rows, so it is read on the driver.
    """
    cells = df.groupBy(F.col(label).cast("double").alias("y"), F.col(pred).cast("double").alias("p")) \
              .agg(F.count(F.lit(1)).alias("c")).collect()
    n = sum(r["c"] for r in cells)
    if n == 0:
        return {"accuracy": 0.0, "precision": 0.0, "recall": 0.0, "f1": 0.0}
    support, predicted, hits = {}, {}, {}
    for r in cells:
        support[r["y"]] = support.get(r["y"], 0) + r["c"]
        predicted[r["p"]] = predicted.get(r["p"], 0) + r["c"]
        if r["y"] == r["p"]:
            hits[r["y"]] = hits.get(r["y"], 0) + r["c"]
    acc = sum(hits.values()) / n
    prec = rec = f1 = 0.0
    for c, sup in support.items():
        tp = hits.get(c, 0)
        p = tp / predicted[c] if predicted.get(c) else 0.0
        q = tp / sup if sup else 0.0
        f = 2 * p * q / (p + q) if p + q else 0.0
        w = sup / n
        prec, rec, f1 = prec + w * p, rec + w * q, f1 + w * f
    return {"accuracy": acc, "precision": prec, "recall": rec, "f1": f1}


# An iterative fit runs hundreds of short stages: fewer rows are not worth a task of their own, more would make long tasks.
MIN_TASK_ROWS, MAX_TASK_ROWS = 10_000, 100_000


def sized(df: DataFrame) -> DataFrame:
    """Cache ``df`` in as many even partitions as keep all cores busy in an iterative fit.

    Small training sets stop paying per-task scheduling for every tree level;
    large ones use every core, however few partitions the query left them in.
    """
    df = df.cache()
    n = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    target = max(1, min(cores, n // MIN_TASK_ROWS), math.ceil(n / MAX_TASK_ROWS))
    if target == df.rdd.getNumPartitions():
        return df
    spread = (df.coalesce(1) if target == 1 else df.repartition(target)).cache()
    spread.count()
    df.unpersist()
    return spread


def together(tasks: Iterable[Callable[[], Any]]) -> list:
    """Run independent fits at once and return their results in order.

    A fit is a long chain of short jobs that leaves most of the cluster idle.
    """
    tasks = list(tasks)
    with ThreadPoolExecutor(max(1, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def binary_counts(df: DataFrame, label: str, pred: str) -> dict[str, float]:
    """Positive-class-1 precision, recall, F1, accuracy and confusion counts."""
    a, p = F.col(label), F.col(pred)
    r = df.agg(F.count(F.when((a == 1) & (p == 1), 1)).alias("tp"),
               F.count(F.when((a == 0) & (p == 1), 1)).alias("fp"),
               F.count(F.when((a == 0) & (p == 0), 1)).alias("tn"),
               F.count(F.when((a == 1) & (p == 0), 1)).alias("fn")).collect()[0]
    tp, fp, tn, fn = (float(r[k]) for k in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    prec = tp / (tp + fp) if tp + fp else 0.0
    rec = tp / (tp + fn) if tp + fn else 0.0
    return {"accuracy": (tp + tn) / n if n else 0.0, "precision": prec, "recall": rec,
            "f1": 2 * prec * rec / (prec + rec) if prec + rec else 0.0,
            "tn": tn, "fp": fp, "fn": fn, "tp": tp}


def regression_metrics(df: DataFrame, label: str, pred: str) -> dict[str, float]:
    """R², RMSE, MAE and MSE in one aggregate (R² = 1 - SSE/SST)."""
    y, yh = F.col(label).cast("double"), F.col(pred).cast("double")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum((y - yh) * (y - yh)).alias("sse"),
               F.sum(F.abs(y - yh)).alias("sae"), F.avg(y).alias("ybar")).collect()[0]
    n = r["n"]
    if not n:
        return {"r2": 0.0, "rmse": 0.0, "mae": 0.0, "mse": 0.0}
    sst = df.agg(F.sum((y - F.lit(r["ybar"])) ** 2).alias("sst")).collect()[0]["sst"]
    mse = r["sse"] / n
    return {"r2": 1 - r["sse"] / sst if sst else 0.0, "rmse": mse ** 0.5, "mae": r["sae"] / n, "mse": mse}


def now_iso() -> str:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat()


def write_json(spark: SparkSession, path: str, obj) -> None:
    spark.createDataFrame([(json.dumps(obj, default=float),)], "json string") \
         .coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str):
    return json.loads(spark.read.text(path).collect()[0][0])


# Two writes into one folder at once would clear each other's unfinished files.
_appending = threading.Lock()


def append_json(spark: SparkSession, path: str, obj) -> None:
    with _appending:
        spark.createDataFrame([(json.dumps(obj, default=float),)], "json string") \
             .coalesce(1).write.mode("append").text(path)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def require(spark: SparkSession, path: str, what: str) -> None:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"saved {what} not found at {path}; run its training job first")


def metrics_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, T.StructType([
        T.StructField("model", T.StringType()), T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()), T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType())]))
