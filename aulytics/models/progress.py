"""Progress regression: grade_mean on the other aggregates, linear and degree-2 polynomial.

Features are standardized with statistics of the training rows.  Both fits
are least squares (Spark's normal-equation solver); the polynomial model
expands to every degree-2 product of the features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.models import common, registry
from aulytics.operators import cleaning
from aulytics.plans.cleaning import MODEL_FEATURES, split_of, stored_training_snapshot
from aulytics.session import job_dir, path_exists

MIN_ROWS = 5


def _pipelines(features: list[str]) -> tuple[Pipeline, Pipeline]:
    asm = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    linear = Pipeline(stages=[asm, LinearRegression(labelCol="grade_mean", predictionCol="pred_linear",
                                                    solver="normal", regParam=1e-9)])
    poly = Pipeline(stages=[asm, PolynomialExpansion(degree=2, inputCol="features", outputCol="poly"),
                            LinearRegression(featuresCol="poly", labelCol="grade_mean",
                                             predictionCol="pred_poly", solver="normal", regParam=1e-9)])
    return linear, poly


def standardize_with(df: DataFrame, params: dict[str, dict], features: list[str]) -> DataFrame:
    return df.select(*[cleaning.standardize_expr(c, params[c]).alias(c) if c in features else F.col(c)
                       for c in df.columns])


def trajectory(pred: F.Column, actual: F.Column) -> F.Column:
    d = pred - actual
    return F.when(d > 0.1, "improving").when(d < -0.1, "declining").otherwise("stable")


@dataclass
class ProgressModel:
    """Both fits and the statistics that standardize their features."""

    linear: PipelineModel
    polynomial: PipelineModel
    scaling: dict[str, dict]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``pred_linear`` and ``pred_poly``, the default prediction; the features come back standardized."""
        rows = standardize_with(rows, self.scaling, MODEL_FEATURES)
        return self.polynomial.transform(self.linear.transform(rows).drop("features")).drop("features", "poly")

    def save(self, spark: SparkSession, path: str, extra: dict | None = None) -> None:
        self.linear.write().overwrite().save(f"{path}/linear")
        self.polynomial.write().overwrite().save(f"{path}/polynomial")
        lin, poly = self.linear.stages[-1], self.polynomial.stages[-1]
        coef = {"linear": {"intercept": lin.intercept, "coefficients": dict(zip(MODEL_FEATURES, lin.coefficients.toArray().tolist()))},
                "polynomial": {"intercept": poly.intercept, "coefficients": poly.coefficients.toArray().tolist()}}
        common.write_json(spark, f"{path}/metadata", {"features": MODEL_FEATURES, "scaling": self.scaling, "coefficients": coef,
                                                      "default": "polynomial", "trained_at": common.now_iso(), **(extra or {})})

    @staticmethod
    def load(spark: SparkSession, path: str) -> ProgressModel:
        common.require(spark, f"{path}/metadata", "progress model")
        return ProgressModel(PipelineModel.load(f"{path}/linear"), PipelineModel.load(f"{path}/polynomial"),
                             common.read_json(spark, f"{path}/metadata")["scaling"])


def with_target(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("student_id", "grade_mean", *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES])


def fit_progress(train: DataFrame) -> ProgressModel:
    params = {r["column_name"]: r.asDict() for r in cleaning.scaling_params(train, MODEL_FEATURES).collect()}
    scaled = standardize_with(train, params, MODEL_FEATURES)
    linear, polynomial = (p.fit(scaled) for p in _pipelines(MODEL_FEATURES))
    return ProgressModel(linear, polynomial, params)


def train_progress_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate both regressions; return predictions for test students."""
    out = job_dir(spark, data_dir, "models/progress")
    rows = with_target(stored_training_snapshot(spark, data_dir))
    if rows.count() < MIN_ROWS:
        raise ValueError(f"progress model needs at least {MIN_ROWS} students")
    rows = rows.withColumn("split", split_of(F.col("student_id"), train=80, validation=0))
    model = fit_progress(rows.filter(F.col("split") == "train"))
    scored = model.predict(rows.filter(F.col("split") == "test")).select(
        "student_id", F.col("grade_mean").alias("actual"), "pred_linear", "pred_poly")
    scored = scored.withColumn("trajectory", trajectory(F.col("pred_poly"), F.col("actual")))
    scored.write.mode("overwrite").parquet(f"{out}/test_scores")
    stored = spark.read.parquet(f"{out}/test_scores")
    metrics = {"linear": common.regression_metrics(stored, "actual", "pred_linear"),
               "polynomial": common.regression_metrics(stored, "actual", "pred_poly")}
    model.save(spark, out, {"test_metrics": metrics})
    common.write_json(spark, f"{out}/test_metrics", metrics)
    registry.register(spark, data_dir, "progress", MODEL_FEATURES, metrics, out)
    return stored


def load_progress(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, dict]:
    path = job_dir(spark, data_dir, "models/progress")
    common.require(spark, f"{path}/metadata", "progress model")
    return PipelineModel.load(f"{path}/polynomial"), common.read_json(spark, f"{path}/metadata")


def progress_projection(spark: SparkSession, data_dir: str, periods: int = 1) -> DataFrame:
    """Project each student's grade ``periods`` ahead with the saved polynomial model.

    Every student's own standardized features are shifted by 0.1 * periods
    and scored on their own row.
    """
    if not _has_progress(spark, data_dir):
        train_progress_model(spark, data_dir)
    model, meta = load_progress(spark, data_dir)
    feats, params = meta["features"], meta["scaling"]
    snap = stored_training_snapshot(spark, data_dir)
    base = snap.select("student_id", F.col("grade_mean").alias("_gm"), F.col("grade_var").alias("_gv"),
                       F.col("grade_count").alias("_gc"),
                       *[F.col(c).cast("double").alias(f"_{c}") for c in feats])
    shifted = base.select("*", *[(cleaning.standardize_expr(f"_{c}", params[c]) + 0.1 * periods).alias(c)
                                 for c in feats])
    pred = model.transform(shifted)
    p10 = F.col("pred_poly") / 10.0
    current = F.col("_gm") / 10.0
    n = F.col("_gc")
    velocity = (p10 - current) / F.greatest(n, F.lit(1))
    projected = F.least(F.lit(10.0), F.greatest(F.lit(0.0), p10))
    return pred.select("student_id", current.alias("current"), projected.alias("projected"),
                       velocity.alias("velocity"), (velocity * (F.col("_gv") / 100.0) / 10).alias("acceleration"),
                       F.least(n / 20.0, F.lit(1.0)).alias("confidence"),
                       F.when(projected - current > 0.1, "improving").when(projected - current < -0.1, "declining")
                        .otherwise("stable").alias("trajectory"))


def _has_progress(spark: SparkSession, data_dir: str) -> bool:
    return path_exists(spark, job_dir(spark, data_dir, "models/progress") + "/metadata")
