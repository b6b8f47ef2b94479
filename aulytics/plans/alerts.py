"""Why a student's risk level rose: what changed since the scoring before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulytics.functions import rules
from aulytics.sources import loaders
from aulytics.sources.tables import read_table

FORUM = "foro_participacion"
#: An attendance rate that fell by this many points or more, and a grade below this one, count as reasons.
ATTENDANCE_DROP, LOW_GRADE = 10.0, 50.0


def risk_alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert of rising risk with the changes in attendance, grades and participation behind it."""
    return alert_reasons(read_table(spark, data_dir, "risk_predictions"), loaders.attendance_facts(spark, data_dir),
                         loaders.grade_facts(spark, data_dir), loaders.activity_facts(spark, data_dir))


def alert_reasons(scorings: DataFrame, attendance: DataFrame, grades: DataFrame, activity: DataFrame) -> DataFrame:
    """Alerts of rising risk with what changed since the student's scoring before.

    Every fact is booked on the first scoring that could know it, so a
    student's history shrinks to one row per scoring before anything is sorted.
    Running sums over these rows then give the state at every scoring, and an
    alert compares the states of two of them.  A student's scoring times travel
    as one array, which grows with the number of scoring runs only.
    """
    scored = scorings.where(F.col("score_riesgo").isNotNull() & F.col("estudiante_id").isNotNull()).select(
        F.col("id").alias("prediction_id"), F.col("estudiante_id").alias("student_id"), F.col("fecha_prediccion").alias("at"), F.col("score_riesgo").alias("score"))
    times = scored.groupBy("student_id").agg(F.sort_array(F.collect_set("at")).alias("times"))

    shapes = {"present": "int", "post": "int", "latest": "struct<graded:timestamp,id:bigint,grade:double>"}

    def fact(rows: DataFrame, time: F.Column, **value: F.Column) -> DataFrame:
        return rows.select("student_id", time.alias("time"), *[value.get(c, F.lit(None)).cast(t).alias(c) for c, t in shapes.items()])

    graded = grades.where(F.col("grade").isNotNull() & F.col("fecha_calificacion").isNotNull() & F.col("created_at").isNotNull())
    posts = activity.where(F.col("tipo_actividad") == FORUM).dropDuplicates(["activity_id"])
    facts = (fact(attendance, F.col("fecha_asistencia"), present=F.col("present"))
             .union(fact(posts, F.col("fecha_hora"), post=F.lit(1)))
             .union(fact(graded, F.greatest("fecha_calificacion", "created_at"), latest=F.struct("fecha_calificacion", "grade_id", "grade"))))
    booked = (facts.join(times, "student_id").withColumn("at", F.get(F.filter("times", lambda t: t >= F.col("time")), F.lit(0)))
              .where(F.col("at").isNotNull()).groupBy("student_id", "at")
              .agg(F.count("present").alias("records"), F.sum("present").alias("present"), F.count("post").alias("posts"), F.max("latest").alias("latest")))

    so_far = Window.partitionBy("student_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    sums = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("records", "present", "posts")}
    states = (times.select("student_id", F.explode("times").alias("at")).join(booked, ["student_id", "at"], "left")
              .select("student_id", "at", F.struct(*[v.alias(c) for c, v in sums.items()], F.max("latest").over(so_far).alias("latest")).alias("now")))

    before = Window.partitionBy("student_id").orderBy("at", "prediction_id")
    pairs = scored.join(states, ["student_id", "at"]).withColumns({"was": F.lag("now").over(before), "prev_score": F.lag("score").over(before)})
    alerts = (pairs.withColumn("level", rules.risk_level("score"))
              .where(rules.risk_rank("level") > rules.risk_rank(rules.risk_level("prev_score"))))

    def rate(present: F.Column, records: F.Column) -> F.Column:
        return 100.0 * present / F.when(records > 0, records)

    since = rate(F.col("now.present") - F.col("was.present"), F.col("now.records") - F.col("was.records"))
    return alerts.select(
        "prediction_id", "student_id", "at", "score", "level", F.round(since - rate(F.col("was.present"), F.col("was.records")), 6).alias("attendance_change"),
        F.col("now.latest.grade").alias("last_grade"), (F.col("now.posts") - F.col("was.posts")).alias("participation"),
    ).withColumn("reasons", F.array_compact(F.array(
        F.when(F.col("attendance_change") <= -ATTENDANCE_DROP, "attendance_drop"), F.when(F.col("last_grade") < LOW_GRADE, "low_grade"),
        F.when(F.col("participation") == 0, "no_participation"))))


RISK_ALERT_REASONS_SQL = """
WITH scored AS (
  SELECT id, estudiante_id, fecha_prediccion AS "at", score_riesgo AS score,
         lag(score_riesgo) OVER w AS prev_score, lag(fecha_prediccion) OVER w AS prev
  FROM risk_predictions WHERE score_riesgo IS NOT NULL AND estudiante_id IS NOT NULL
  WINDOW w AS (PARTITION BY estudiante_id ORDER BY fecha_prediccion, id)),
alerts AS (
  SELECT *, CASE WHEN score >= 0.70 THEN 'alto' ELSE 'medio' END AS level
  FROM scored WHERE (prev_score < 0.40 AND score >= 0.40) OR (prev_score < 0.70 AND score >= 0.70)),
met AS (
  SELECT x.id, 100.0 * avg(CASE WHEN estado = 'presente' THEN 1 ELSE 0 END) FILTER (fecha_asistencia > prev)
             - 100.0 * avg(CASE WHEN estado = 'presente' THEN 1 ELSE 0 END) FILTER (fecha_asistencia <= prev) AS change
  FROM alerts x JOIN attendance t ON t.estudiante_id = x.estudiante_id AND fecha_asistencia <= "at" GROUP BY x.id),
graded AS (
  SELECT x.id, arg_max(puntaje, (fecha_calificacion, g.id)) AS last_grade
  FROM alerts x JOIN assignments a ON a.estudiante_id = x.estudiante_id JOIN grades g ON g.trabajo_id = a.id
  WHERE puntaje IS NOT NULL AND fecha_calificacion <= "at" AND g.created_at <= "at" GROUP BY x.id),
posted AS (
  SELECT x.id, count(DISTINCT v.id) AS posts
  FROM alerts x JOIN activity v ON v.estudiante_id = x.estudiante_id
  WHERE tipo_actividad = 'foro_participacion' AND fecha_hora > prev AND fecha_hora <= "at" GROUP BY x.id)
SELECT id AS prediction_id, estudiante_id AS student_id, "at", score, level, round(change, 6) AS attendance_change,
       last_grade, coalesce(posts, 0) AS participation,
       list_filter([CASE WHEN round(change, 6) <= -10 THEN 'attendance_drop' END, CASE WHEN last_grade < 50 THEN 'low_grade' END,
                    CASE WHEN coalesce(posts, 0) = 0 THEN 'no_participation' END], lambda r: r IS NOT NULL) AS reasons
FROM alerts LEFT JOIN met USING (id) LEFT JOIN graded USING (id) LEFT JOIN posted USING (id)
"""
