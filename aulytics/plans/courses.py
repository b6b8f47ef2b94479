"""Course overviews for teachers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.functions import rules
from aulytics.plans.rules import latest_scores
from aulytics.sources.tables import read_table


def course_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments of known students in known courses: ``trabajo_id``, ``student_id`` and ``curso_id``."""
    given = read_table(spark, data_dir, "assignments").where(F.col("estudiante_id").isNotNull())
    courses = read_table(spark, data_dir, "assignment_courses").where(F.col("curso_id").isNotNull()).select("trabajo_id", "curso_id")
    return given.select(F.col("id").alias("trabajo_id"), F.col("estudiante_id").alias("student_id")).join(courses, "trabajo_id")


def course_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students, assignments, grades and risk levels of each course.

    Grades are summed per assignment and then per student, so large courses are
    counted from partial sums; each student is banded by the latest stored score.
    """
    graded = read_table(spark, data_dir, "grades").where(F.col("puntaje").isNotNull()).groupBy("trabajo_id").agg(
        F.count(F.lit(1)).alias("grades"), F.sum("puntaje").alias("total"))
    students = course_work(spark, data_dir).join(graded, "trabajo_id", "left").groupBy("curso_id", "student_id").agg(
        F.count(F.lit(1)).alias("assignments"), F.coalesce(F.sum("grades"), F.lit(0)).alias("grades"), F.sum("total").alias("total"))
    levels = latest_scores(spark, data_dir).select("student_id", rules.risk_level("score_riesgo").alias("level"))
    high, medium, low = rules.RISK_LABELS
    banded = {"high_risk": F.col("level") == high, "medium_risk": F.col("level") == medium, "low_risk": F.col("level") == low, "unscored": F.col("level").isNull()}
    grades = F.sum("grades")
    return students.join(levels, "student_id", "left").groupBy("curso_id").agg(
        F.count(F.lit(1)).alias("students"), F.sum("assignments").alias("assignments"), grades.alias("grades"),
        (F.sum("total") / F.when(grades > 0, grades)).alias("grade_mean"), *[F.count(F.when(is_in, 1)).alias(name) for name, is_in in banded.items()])


COURSE_REPORT_SQL = """
WITH work AS (
  SELECT a.id, a.estudiante_id, c.curso_id FROM assignments a JOIN assignment_courses c ON c.trabajo_id = a.id
  WHERE a.estudiante_id IS NOT NULL AND c.curso_id IS NOT NULL),
graded AS (SELECT curso_id, count(puntaje) AS grades, avg(puntaje) AS grade_mean FROM work JOIN grades g ON g.trabajo_id = work.id GROUP BY curso_id),
latest AS (SELECT estudiante_id, arg_max(score_riesgo, (fecha_prediccion, id)) AS score FROM risk_predictions WHERE score_riesgo IS NOT NULL GROUP BY 1),
takers AS (SELECT DISTINCT curso_id, estudiante_id FROM work),
risk AS (SELECT curso_id, count(*) AS students, count(*) FILTER (score >= 0.7) AS high_risk, count(*) FILTER (score >= 0.4 AND score < 0.7) AS medium_risk,
                count(*) FILTER (score < 0.4) AS low_risk, count(*) FILTER (score IS NULL) AS unscored
         FROM takers LEFT JOIN latest USING (estudiante_id) GROUP BY curso_id)
SELECT curso_id, students, (SELECT count(*) FROM work w WHERE w.curso_id = risk.curso_id) AS assignments, coalesce(grades, 0) AS grades, grade_mean,
       high_risk, medium_risk, low_risk, unscored
FROM risk LEFT JOIN graded USING (curso_id)
"""


def course_gradebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades of each student in each course, next to the course average."""
    entries = read_table(spark, data_dir, "grades").where(F.col("puntaje").isNotNull()).join(course_work(spark, data_dir), "trabajo_id")
    dated = F.when(F.col("fecha_calificacion").isNotNull(), F.struct("fecha_calificacion", "id", "puntaje"))
    students = entries.groupBy("curso_id", "student_id").agg(
        F.count(F.lit(1)).alias("grades"), F.sum("puntaje").alias("total"), F.min(dated).alias("first"), F.max(dated).alias("last"))
    courses = students.groupBy("curso_id").agg((F.sum("total") / F.sum("grades")).alias("course_mean"))
    return students.join(courses, "curso_id").select(
        "curso_id", "student_id", "grades", (F.col("total") / F.col("grades")).alias("grade_mean"), F.col("first.puntaje").alias("first_grade"),
        F.col("last.puntaje").alias("last_grade"), "course_mean")


COURSE_GRADEBOOK_SQL = """
WITH entries AS (
  SELECT c.curso_id, a.estudiante_id AS student_id, g.* FROM grades g JOIN assignments a ON a.id = g.trabajo_id JOIN assignment_courses c ON c.trabajo_id = a.id
  WHERE puntaje IS NOT NULL AND a.estudiante_id IS NOT NULL AND c.curso_id IS NOT NULL)
SELECT curso_id, student_id, count(*) AS grades, avg(puntaje) AS grade_mean,
       arg_min(puntaje, (fecha_calificacion, id)) FILTER (fecha_calificacion IS NOT NULL) AS first_grade,
       arg_max(puntaje, (fecha_calificacion, id)) FILTER (fecha_calificacion IS NOT NULL) AS last_grade,
       (SELECT avg(puntaje) FROM entries e WHERE e.curso_id = entries.curso_id) AS course_mean
FROM entries GROUP BY curso_id, student_id
"""
