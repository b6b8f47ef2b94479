"""The four quick forests on the student snapshot, and their temporal validation.

grade_regressor      grade_mean from the six user metrics
high_performer       desempeno_promedio > 70 from performance, attendance, participation, perf_mean
performance_band     (0,40] / (40,60] / (60,100] bands of desempeno_promedio
performance_regressor desempeno_promedio from task counts and today's activity flag

Each model drops rows with a null in its columns, splits 80/20 and fits a
forest of 50 trees of depth 10.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.functions import rules
from aulytics.models import common, registry
from aulytics.plans.cleaning import hash_bucket, split_by_time
from aulytics.plans.features import student_snapshot, student_snapshot_dated
from aulytics.session import job_dir, path_exists

USER_METRICS = ["desempeno_promedio", "asistencia_porcentaje", "participacion_porcentaje",
                "tareas_completadas", "tareas_pendientes", "actividad_hoy"]


@dataclass(frozen=True)
class Spec:
    name: str
    kind: str  # "regressor" or "classifier"
    features: tuple[str, ...]
    label: F.Column
    used: tuple[str, ...]


def specs() -> list[Spec]:
    perf = F.col("desempeno_promedio")
    return [
        Spec("grade_regressor", "regressor", tuple(USER_METRICS), F.col("grade_mean"),
             tuple(USER_METRICS) + ("grade_mean",)),
        Spec("high_performer", "classifier",
             ("desempeno_promedio", "asistencia_porcentaje", "participacion_porcentaje", "perf_mean"),
             (perf > 70).cast("int"),
             ("desempeno_promedio", "asistencia_porcentaje", "participacion_porcentaje", "perf_mean")),
        Spec("performance_band", "classifier",
             ("asistencia_porcentaje", "participacion_porcentaje", "actividad_hoy"),
             rules.performance_bucket(perf),
             ("asistencia_porcentaje", "participacion_porcentaje", "actividad_hoy", "desempeno_promedio")),
        Spec("performance_regressor", "regressor", ("tareas_completadas", "tareas_pendientes", "actividad_hoy"),
             perf, ("tareas_completadas", "tareas_pendientes", "actividad_hoy", "desempeno_promedio")),
    ]


def _estimator(spec: Spec, trees: int, depth: int, seed: int):
    asm = VectorAssembler(inputCols=list(spec.features), outputCol="features")
    if spec.kind == "regressor":
        est = RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label",
                                    featureSubsetStrategy="all", cacheNodeIds=True)
    else:
        est = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label", cacheNodeIds=True)
    return Pipeline(stages=[asm, est])


def complete_rows(df: DataFrame, spec: Spec) -> DataFrame:
    rows = df.na.drop(subset=list(spec.used)).withColumn("label", spec.label.cast("double"))
    return rows.filter(F.col("label").isNotNull())


def evaluate(spec: Spec, scored: DataFrame) -> dict[str, float]:
    if spec.kind == "regressor":
        return common.regression_metrics(scored, "label", "prediction")
    return common.weighted_metrics(scored, "label", "prediction")


def fit_and_score(spec: Spec, train: DataFrame, test: DataFrame, trees: int = 50, depth: int = 10,
                  seed: int = common.SEED):
    model = _estimator(spec, trees, depth, seed).fit(train)
    return model, model.transform(test)


def train_simple_models(spark: SparkSession, data_dir: str, trees: int = 50, depth: int = 10) -> DataFrame:
    """Fit the four forests, save them, append to the training log, return test metrics."""
    out = job_dir(spark, data_dir, "models/simple")
    run_id = common.now_iso()
    snap = student_snapshot(spark, data_dir).cache()
    snap.count()

    def train_one(spec: Spec) -> list[tuple]:
        data = complete_rows(snap, spec)
        b = hash_bucket(F.concat_ws(":", F.col("student_id").cast("string"),
                                    F.coalesce(F.col("perf_mean").cast("string"), F.lit("null"))))
        data = common.sized(data.withColumn("_test", b >= 80))
        train, test = data.filter(~F.col("_test")), data.filter(F.col("_test"))
        n_train, n_test = train.count(), test.count()
        model, scored = fit_and_score(spec, train, test, trees, depth)
        metrics = evaluate(spec, scored)
        model.write().overwrite().save(f"{out}/runs/{run_id.replace(':', '-')}/{spec.name}")
        common.append_json(spark, f"{out}/training_log", {
            "run": run_id, "model": spec.name, "trained_at": common.now_iso(), "metrics": metrics,
            "n_train": n_train, "n_test": n_test,
            "path": f"{out}/runs/{run_id.replace(':', '-')}/{spec.name}"})
        registry.register(spark, data_dir, spec.name, list(spec.features), metrics, f"{out}/runs/{run_id.replace(':', '-')}/{spec.name}")
        data.unpersist()
        return [(spec.name, k, float(v), n_train, n_test) for k, v in metrics.items()]

    rows = common.together(partial(train_one, spec) for spec in specs())
    snap.unpersist()
    return common.metrics_frame(spark, [r for one in rows for r in one])


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the simple models anew and decide for each whether it replaces the one in use.

    A model replaces the one in use when its test metric (r2 for regressors,
    accuracy for classifiers) is better, or when there is none.  The one in use
    is the last that was accepted, however many were refused since.  The
    decisions are entries of the training log too.
    """
    out = job_dir(spark, data_dir, "models/simple")
    if not path_exists(spark, f"{out}/training_log"):
        train_simple_models(spark, data_dir)
    train_simple_models(spark, data_dir)
    entries = [json.loads(r[0]) for r in spark.read.text(f"{out}/training_log").collect()]
    log = [e for e in entries if "model" in e]
    in_use = {}
    for e in sorted((e for e in entries if "decisions" in e), key=lambda e: e["at"]):
        in_use |= {d["model"]: d["current"] for d in e["decisions"]}
    runs = sorted({r["run"] for r in log})
    new_run = runs[-1]
    old_run = runs[-2] if len(runs) > 1 else None
    kinds = {s.name: s.kind for s in specs()}
    rows, decisions = [], []
    for name, kind in kinds.items():
        metric = "r2" if kind == "regressor" else "accuracy"
        new = next((r for r in log if r["run"] == new_run and r["model"] == name), None)
        old = next((r for r in log if r["model"] == name and (r["path"] == in_use[name] if name in in_use else r["run"] == old_run)), None)
        new_v = new["metrics"][metric] if new else None
        old_v = old["metrics"][metric] if old else None
        replace = new_v is not None and (old_v is None or new_v > old_v)
        rows.append((name, metric, old_v, new_v, replace))
        decisions.append({"model": name, "metric": metric, "old": old_v, "new": new_v, "replace": replace,
                          "current": (new or {}).get("path") if replace else (old or {}).get("path")})
    common.append_json(spark, f"{out}/training_log", {"compared": new_run, "decisions": decisions, "at": common.now_iso()})
    return spark.createDataFrame(rows, "model string, metric string, old_value double, new_value double, "
                                       "replace boolean")


VERDICT_GOOD = {"r2": 0.7, "accuracy": 0.75}
VERDICT_OK = {"r2": 0.5, "accuracy": 0.60}


def temporal_validation(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Validate the grade regressor and high-performer classifier on the most recent week."""
    out = job_dir(spark, data_dir, "temporal_validation")
    dated = student_snapshot_dated(spark, data_dir).filter(F.col("last_update").isNotNull())
    split = split_by_time(dated, "last_update", days).cache()
    rows = []
    report = {"run": common.now_iso(), "models": {}}
    for spec in [s for s in specs() if s.name in ("grade_regressor", "high_performer")]:
        data = complete_rows(split, spec)
        train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
        n_train, n_test = train.count(), test.count()
        if n_train == 0 or n_test == 0:
            report["models"][spec.name] = {"status": "failed", "reason": "no rows after cleaning"}
            continue
        _, scored = fit_and_score(spec, train, test)
        if spec.kind == "regressor":
            m = common.regression_metrics(scored, "label", "prediction")
            order = ["r2", "rmse", "mae", "mse"]
        else:
            m = common.binary_counts(scored, "label", "prediction")
            order = ["accuracy", "precision", "recall", "f1", "tn", "fp", "fn", "tp"]
        for k in order:
            rows.append((spec.name, k, float(m[k]), _verdict(k, m[k]), n_train, n_test))
        report["models"][spec.name] = {"status": "ok", "metrics": m, "n_train": n_train, "n_test": n_test}
    split.unpersist()
    common.write_json(spark, f"{out}/report", report)
    return spark.createDataFrame(rows, "model string, metric string, value double, verdict string, "
                                       "n_train bigint, n_test bigint")


def _verdict(metric: str, value: float) -> str | None:
    if metric not in VERDICT_GOOD:
        return None
    if value >= VERDICT_GOOD[metric]:
        return "good"
    if value >= VERDICT_OK[metric]:
        return "acceptable"
    return "weak"
