"""Predictions in the platform's own tables, under its database column names."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aulytics.functions import rules
from aulytics.models import career, common, progress, risk, trend
from aulytics.plans import modeling
from aulytics.plans.cleaning import MODEL_FEATURES, stored_training_snapshot
from aulytics.session import job_dir
from aulytics.sources.versions import SnapshotVersions

# The platform's names of the trend classes.
TREND_NAMES = {"improving": "mejorando", "stable": "estable", "declining": "declinando", "fluctuating": "fluctuando"}
COLUMNS = {"ranking": "int", "score_riesgo": "double", "nivel_riesgo": "string", "carrera_nombre": "string", "compatibilidad": "double",
           "tendencia": "string", "velocidad_aprendizaje": "double", "nota_proyectada": "double", "confianza": "double"}
# What must hold for every row of a table before it is written; a null breaks its rule.
CHECKS = {
    "prediccion_riesgo": ["score_riesgo between 0 and 1", "nivel_riesgo in ('alto', 'medio', 'bajo')"],
    "prediccion_carrera": ["ranking between 1 and 3", "carrera_nombre is not null", "compatibilidad between 0 and 1"],
    "prediccion_tendencia": ["tendencia in ('mejorando', 'estable', 'declinando', 'fluctuando')"],
    "prediccion_progreso": ["nota_proyectada between 0 and 100", "velocidad_aprendizaje is not null"],
}


def check_predictions(table: str, rows: DataFrame) -> None:
    """Fail when a row breaks a rule of its table, naming the rules and how many rows break each."""
    checks = [*CHECKS[table], "confianza between 0 and 1", "estudiante_id is not null"]
    broken = rows.agg(*[F.count(F.when(~F.coalesce(F.expr(c), F.lit(False)), 1)).alias(c) for c in checks]).first().asDict()
    if any(broken.values()):
        raise ValueError(f"{table} not written: " + ", ".join(f"{n} rows break '{c}'" for c, n in broken.items() if n))


def replace_rows(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Store ``rows`` in the table at ``root`` in place of all earlier rows of the same students.

    The merged table is a new version, so readers see either the old or the new rows.
    """
    versions = SnapshotVersions(spark, root)
    if versions.path() is not None:
        rows = rows.unionByName(versions.load().join(rows.select("estudiante_id").distinct(), "estudiante_id", "left_anti"))
    versions.write(rows, [c for c in rows.columns if c != "estudiante_id"])
    return versions.load()


def predictions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The rows of the four prediction tables for every student of the training snapshot, by the saved models."""
    students = stored_training_snapshot(spark, data_dir)
    folder = {name: job_dir(spark, data_dir, f"models/{name}") for name in ("risk", "career", "trend")}
    student, score = F.col("student_id").alias("estudiante_id"), 1 - F.col("p_pass")
    careers = career.top_careers(career.CareerModel.load(spark, folder["career"]).probabilities(students.select("student_id", *MODEL_FEATURES)))
    best = F.max("compatibility").over(Window.partitionBy("student_id"))
    trends = trend.TrendModel.load(spark, folder["trend"]).probabilities(students)
    names = F.create_map(*[F.lit(x) for pair in TREND_NAMES.items() for x in pair])
    return {
        "prediccion_riesgo": risk.RiskEnsemble.load(spark, folder["risk"]).p_pass(students).select(
            student, score.alias("score_riesgo"), rules.risk_level(score).alias("nivel_riesgo"), rules.band_confidence(score).alias("confianza")),
        "prediccion_carrera": careers.select(
            student, F.col("rank").alias("ranking"), F.col("career_name").alias("carrera_nombre"), F.col("compatibility").alias("compatibilidad"), best.alias("confianza")),
        "prediccion_tendencia": trends.select(
            student, names[rules.name_of("trend_id", rules.TRENDS)].alias("tendencia"), F.array_max("_p").alias("confianza")),
        "prediccion_progreso": progress.progress_projection(spark, data_dir).select(
            student, (10 * F.col("velocity")).alias("velocidad_aprendizaje"), (10 * F.col("projected")).alias("nota_proyectada"),
            F.col("confidence").alias("confianza")),
    }


def publish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and write every student's predictions to the four tables; returns them stacked, ``tabla`` naming each.

    All tables are checked before the first is written.  Trains models that are not saved yet.
    """
    modeling.ensure_models(spark, data_dir, progress=progress.train_progress_model)
    root = job_dir(spark, data_dir, "predictions")

    def score(table: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{root}/scored/{table}")
        scored = spark.read.parquet(f"{root}/scored/{table}")
        check_predictions(table, scored)
        return scored

    tables = predictions(spark, data_dir)
    scored = common.together(partial(score, table, rows) for table, rows in tables.items())
    written = []
    for table, rows in zip(tables, scored, strict=True):
        stored = replace_rows(spark, f"{root}/{table}", rows)
        written.append(stored.select(F.lit(table).alias("tabla"), "estudiante_id",
                                     *[(F.col(c) if c in stored.columns else F.lit(None)).cast(t).alias(c) for c, t in COLUMNS.items()]))
    return reduce(DataFrame.unionByName, written)
