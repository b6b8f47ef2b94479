"""Weekly retraining: fit the main models anew and keep each new one only if it beats the old.

Both models of a pair are judged on the same students, whom neither has seen.
Every run saves the winner in a folder of its own and then names it in the
training log, whose newest entry says which model is active.  A run that fails
leaves the log, and so the active models, as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.models import career, common, progress, risk, trend
from aulytics.operators import features as feat
from aulytics.plans.cleaning import MODEL_FEATURES, split_of
from aulytics.plans.rules import with_binary_target
from aulytics.session import cut_lineage, job_dir, path_exists
from aulytics.sources import loaders
from aulytics.sources.tables import read_table


@dataclass(frozen=True)
class Recipe:
    """How one model is labelled, fitted, asked and loaded.

    ``label`` turns a training snapshot into rows to learn from, ``ask`` scored
    rows into ``student_id``, ``actual`` and ``predicted``.
    """

    metric: str
    label: Callable[[DataFrame], DataFrame]
    fit: Callable[[DataFrame], Any]
    ask: Callable[[Any, DataFrame], DataFrame]
    load: Callable[[SparkSession, str], Any]

    def value(self, answers: DataFrame) -> float:
        measured = common.regression_metrics if self.metric == "r2" else common.weighted_metrics
        return float(measured(answers, "actual", "predicted")[self.metric])


def _ask_risk(model: risk.RiskEnsemble, rows: DataFrame) -> DataFrame:
    return model.p_pass(rows).select("student_id", F.col("label").alias("actual"), (F.col("p_pass") >= 0.5).cast("int").alias("predicted"))


def _ask_career(model: career.CareerModel, rows: DataFrame) -> DataFrame:
    best = career.top_careers(model.probabilities(rows.select("student_id", *MODEL_FEATURES)), 1)
    return best.join(rows.select("student_id", "label"), "student_id").select("student_id", F.col("label").alias("actual"), F.col("career_id").alias("predicted"))


def _ask_trend(model: trend.TrendModel, rows: DataFrame) -> DataFrame:
    return model.probabilities(rows).select("student_id", F.col("label").alias("actual"), F.col("trend_id").alias("predicted"))


def _ask_progress(model: progress.ProgressModel, rows: DataFrame) -> DataFrame:
    return model.predict(rows).select("student_id", F.col("grade_mean").alias("actual"), F.col("pred_poly").alias("predicted"))


RECIPES = {
    "risk": Recipe("accuracy", with_binary_target, lambda rows: risk.fit_risk(rows, MODEL_FEATURES)[0], _ask_risk, risk.RiskEnsemble.load),
    "career": Recipe("accuracy", career.with_label, career.fit_career, _ask_career, career.CareerModel.load),
    "trend": Recipe("accuracy", trend.with_label, trend.fit_trend, _ask_trend, trend.TrendModel.load),
    "progress": Recipe("r2", progress.with_target, progress.fit_progress, _ask_progress, progress.ProgressModel.load),
}


def _check_saved(recipe: Recipe, spark: SparkSession, path: str, rows: DataFrame, answers: DataFrame) -> None:
    """Load a saved model and fail unless it answers as it did before."""
    again = recipe.ask(recipe.load(spark, path), rows).select("student_id", F.col("predicted").alias("again"))
    other = answers.join(again, "student_id", "full").where(F.coalesce(F.abs(F.col("predicted") - F.col("again")) > 1e-9, F.lit(True)))
    if not other.isEmpty():
        raise RuntimeError(f"the model saved at {path} gives other predictions than before")


def _renew(spark: SparkSession, name: str, old: DataFrame, new: DataFrame, path: str) -> dict:
    """Fit one model on both snapshots, save the better one at ``path`` and return the decision."""
    recipe, for_test = RECIPES[name], split_of(F.col("student_id"), train=80, validation=0) == "test"
    rows = recipe.label(new)
    test = cut_lineage(rows.where(for_test))

    def learn(snapshot: DataFrame) -> tuple[Any, DataFrame]:
        model = recipe.fit(snapshot.where(~for_test))
        return model, cut_lineage(recipe.ask(model, test))

    learnt = dict(zip(("old", "new"), common.together([lambda: learn(recipe.label(old)), lambda: learn(rows)]), strict=True))
    models, answers = ({age: pair[k] for age, pair in learnt.items()} for k in (0, 1))
    values = {age: recipe.value(a) for age, a in answers.items()}
    replaced = values["new"] > values["old"]
    winner = "new" if replaced else "old"
    models[winner].save(spark, path, {"test_metrics": {recipe.metric: values[winner]}})
    _check_saved(recipe, spark, path, test, answers[winner])
    return {"n_test": test.count(), "old_value": values["old"], "new_value": values["new"], "replaced": replaced, "active": path}


def active_models(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Where the active model of each name is stored, by the newest entries of the training log."""
    log = f"{job_dir(spark, data_dir, 'retraining')}/log"
    if not path_exists(spark, log):
        return {}
    newest = (spark.read.schema("model string, at string, active string").json(log).where("active is not null")
              .groupBy("model").agg(F.max_by("active", "at").alias("active")))
    return {r["model"]: r["active"] for r in newest.collect()}


def load_active(spark: SparkSession, data_dir: str, name: str) -> Any:
    """The active model of that name."""
    path = active_models(spark, data_dir).get(name)
    if path is None:
        raise FileNotFoundError(f"no active {name} model yet; run weekly_retraining first")
    return RECIPES[name].load(spark, path)


def weekly_retraining(spark: SparkSession, data_dir: str, days: int = 7, min_new: int = 50) -> DataFrame:
    """Retrain the four main models when over ``min_new`` grades came in within ``days``; one row per model.

    The old models know the grades entered until ``days`` before the latest
    one, the new models all.  A new model becomes active only with a better
    metric.  Without enough new grades nothing is fitted and the active models stay.
    """
    stored = read_table(spark, data_dir, "grades")
    now = stored.agg(F.max(F.unix_micros("created_at"))).first()[0]
    before = F.timestamp_micros(F.lit(None if now is None else now - days * 86_400_000_000).cast("long"))
    new_records = stored.where(F.col("created_at") > before).count()
    folder, trained = job_dir(spark, data_dir, "retraining"), new_records > min_new
    decisions = {name: {} for name in RECIPES}
    if trained:
        grades, run = loaders.grade_facts(spark, data_dir), uuid.uuid4().hex
        new = cut_lineage(feat.training_table(spark, data_dir, grades))
        old = cut_lineage(feat.training_table(spark, data_dir, grades.where(F.col("created_at") <= before)))
        with ThreadPoolExecutor(len(RECIPES)) as pool:
            found = pool.map(lambda name: _renew(spark, name, old, new, f"{folder}/{name}/{run}"), RECIPES)
            decisions = dict(zip(RECIPES, found, strict=True))
    at, rows = common.now_iso(), []
    for name, d in decisions.items():
        row = {"model": name, "new_records": new_records, "trained": trained, "metric": RECIPES[name].metric, "n_test": d.get("n_test"),
               "old_value": d.get("old_value"), "new_value": d.get("new_value"), "replaced": d.get("replaced", False)}
        rows.append(tuple(row.values()))
        common.append_json(spark, f"{folder}/log", {**row, "at": at, "active": d.get("active")})
    return spark.createDataFrame(rows, "model string, new_records long, trained boolean, metric string, n_test long, "
                                       "old_value double, new_value double, replaced boolean")
