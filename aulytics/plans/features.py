"""Feature and snapshot queries: per-student blocks, submission stats, training tables.

Each ``*_SQL`` constant states the same result in plain SQL over the source
tables; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.operators import features as feat
from aulytics.sources import loaders
from aulytics.sources.snapshots import MIN_TRAINING_STUDENTS
from aulytics.sources.tables import read_table

log = logging.getLogger(__name__)


def student_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-student grade, attendance and learning-time features, zero-filled."""
    return feat.student_features(spark, data_dir)


STUDENT_FEATURES_SQL = """
WITH gf AS (
  SELECT a.estudiante_id AS student_id, g.puntaje AS grade
  FROM grades g JOIN assignments a ON g.trabajo_id = a.id
  WHERE a.estudiante_id IS NOT NULL),
gb AS (
  SELECT student_id, avg(grade) AS grade_mean,
         CASE WHEN count(grade) > 0 THEN coalesce(var_samp(grade), 0) END AS grade_var,
         max(grade) AS grade_max, min(grade) AS grade_min, count(grade) AS grade_count
  FROM gf GROUP BY student_id),
ab AS (
  SELECT estudiante_id AS student_id,
         100.0 * avg(CASE WHEN estado = 'presente' THEN 1.0 ELSE 0.0 END::DOUBLE) AS attendance_pct,
         sum(CASE WHEN estado = 'presente' THEN 1 ELSE 0 END) AS present_count,
         count(*) - sum(CASE WHEN estado = 'presente' THEN 1 ELSE 0 END) AS absent_count
  FROM attendance WHERE estudiante_id IS NOT NULL GROUP BY estudiante_id),
sb AS (
  SELECT estudiante_id AS student_id, sum(duracion_minutos) / 60.0 / 15 AS weekly_study_hours
  FROM activity
  WHERE estudiante_id IS NOT NULL
    AND tipo_actividad IN ('leccion_vista', 'tarea_completada', 'foro_participacion', 'prueba_realizada')
  GROUP BY estudiante_id)
SELECT coalesce(gb.student_id, ab.student_id, sb.student_id)::BIGINT AS student_id,
       coalesce(grade_mean, 0)::DOUBLE AS grade_mean, coalesce(grade_var, 0)::DOUBLE AS grade_var,
       coalesce(grade_max, 0)::DOUBLE AS grade_max, coalesce(grade_min, 0)::DOUBLE AS grade_min,
       coalesce(grade_count, 0)::BIGINT AS grade_count,
       coalesce(attendance_pct, 0)::DOUBLE AS attendance_pct,
       coalesce(present_count, 0)::BIGINT AS present_count,
       coalesce(absent_count, 0)::BIGINT AS absent_count,
       coalesce(weekly_study_hours, 0)::DOUBLE AS weekly_study_hours
FROM gb FULL JOIN ab ON gb.student_id = ab.student_id
FULL JOIN sb ON coalesce(gb.student_id, ab.student_id) = sb.student_id
"""


def submission_stats(spark: SparkSession, data_dir: str, student_ids=None) -> DataFrame:
    """Per-student counts, attempts, delivery days, lookups, delivered and graded counts."""
    return loaders.restrict_students(feat.submission_stats(spark, data_dir), "student_id", student_ids)


SUBMISSION_STATS_SQL = """
SELECT estudiante_id::BIGINT AS student_id, count(*)::BIGINT AS n_assignments,
       avg(intentos)::DOUBLE AS mean_attempts,
       avg(trunc((epoch_us(fecha_entrega) - epoch_us(fecha_inicio)) / 86400000000.0))::DOUBLE
         AS mean_delivery_days,
       avg(consultas_material)::DOUBLE AS mean_material_lookups,
       count(*) FILTER (WHERE estado = 'entregado')::BIGINT AS delivered_count,
       count(*) FILTER (WHERE estado = 'calificado')::BIGINT AS graded_count
FROM assignments
WHERE estudiante_id IS NOT NULL AND fecha_entrega IS NOT NULL
GROUP BY estudiante_id
"""

# The training table, shared by every query built on the snapshot.
TRAINING_TABLE_SQL = """
WITH students AS (
  SELECT id FROM users WHERE tipo_usuario = 'estudiante'
  UNION ALL
  SELECT id FROM (SELECT id FROM users ORDER BY id LIMIT 10) t
  WHERE NOT EXISTS (SELECT 1 FROM users WHERE tipo_usuario = 'estudiante')),
gf AS (
  SELECT a.estudiante_id AS student_id, g.puntaje AS grade
  FROM grades g JOIN assignments a ON g.trabajo_id = a.id
  WHERE a.estudiante_id IS NOT NULL),
gb AS (
  SELECT student_id, avg(grade) AS grade_mean,
         CASE WHEN count(grade) > 0 THEN coalesce(var_samp(grade), 0) END AS grade_var,
         max(grade) AS grade_max, min(grade) AS grade_min, count(grade) AS grade_count
  FROM gf GROUP BY student_id),
sb AS (
  SELECT estudiante_id AS student_id, count(*) AS n_assignments,
         avg(intentos) AS mean_attempts,
         avg(trunc((epoch_us(fecha_entrega) - epoch_us(fecha_inicio)) / 86400000000.0))
           AS mean_delivery_days,
         avg(consultas_material) AS mean_material_lookups,
         count(*) FILTER (WHERE estado = 'entregado') AS delivered_count,
         count(*) FILTER (WHERE estado = 'calificado') AS graded_count
  FROM assignments WHERE estudiante_id IS NOT NULL AND fecha_entrega IS NOT NULL
  GROUP BY estudiante_id),
m AS (
  SELECT coalesce(gb.student_id, sb.student_id) AS student_id, gb.*, sb.* EXCLUDE (student_id)
  FROM gb FULL JOIN sb ON gb.student_id = sb.student_id)
SELECT m.student_id::BIGINT AS student_id,
       coalesce(grade_mean, 0)::DOUBLE AS grade_mean, coalesce(grade_var, 0)::DOUBLE AS grade_var,
       coalesce(grade_max, 0)::DOUBLE AS grade_max, coalesce(grade_min, 0)::DOUBLE AS grade_min,
       coalesce(grade_count, 0)::BIGINT AS grade_count,
       coalesce(n_assignments, 0)::BIGINT AS n_assignments,
       coalesce(mean_attempts, 0)::DOUBLE AS mean_attempts,
       coalesce(mean_delivery_days, 0)::DOUBLE AS mean_delivery_days,
       coalesce(mean_material_lookups, 0)::DOUBLE AS mean_material_lookups,
       coalesce(delivered_count, 0)::BIGINT AS delivered_count,
       coalesce(graded_count, 0)::BIGINT AS graded_count
FROM m WHERE m.student_id IN (SELECT id FROM students)
"""


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student training table (no snapshot written)."""
    return feat.training_table(spark, data_dir)


def training_table_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded student with the merged feature block, zero when missing.

    Logs a warning when fewer than 100 students were loaded: too few to
    train on.
    """
    table = feat.training_table_left(spark, data_dir)
    n = table.count()
    if n < MIN_TRAINING_STUDENTS:
        log.warning("training table holds only %d students (fewer than %d)", n, MIN_TRAINING_STUDENTS)
    return table


TRAINING_TABLE_LEFT_SQL = """
WITH s1 AS (
  SELECT DISTINCT u.id FROM users u
  JOIN user_roles ur ON ur.model_id = u.id AND ur.model_type = 'App\\Models\\User'
  JOIN roles r ON r.id = ur.role_id AND r.name = 'student'),
s2 AS (SELECT id FROM users WHERE role = 'student'),
students AS (
  SELECT id FROM s1
  UNION ALL SELECT id FROM s2 WHERE NOT EXISTS (SELECT 1 FROM s1)
  UNION ALL SELECT id FROM users WHERE NOT EXISTS (SELECT 1 FROM s1)
                                   AND NOT EXISTS (SELECT 1 FROM s2)),
f AS (""" + STUDENT_FEATURES_SQL + """)
SELECT u.id::BIGINT AS id, u.name, u.email,
       coalesce(f.grade_mean, 0)::DOUBLE AS grade_mean, coalesce(f.grade_var, 0)::DOUBLE AS grade_var,
       coalesce(f.grade_max, 0)::DOUBLE AS grade_max, coalesce(f.grade_min, 0)::DOUBLE AS grade_min,
       coalesce(f.grade_count, 0)::BIGINT AS grade_count,
       coalesce(f.attendance_pct, 0)::DOUBLE AS attendance_pct,
       coalesce(f.present_count, 0)::BIGINT AS present_count,
       coalesce(f.absent_count, 0)::BIGINT AS absent_count,
       coalesce(f.weekly_study_hours, 0)::DOUBLE AS weekly_study_hours
FROM users u JOIN students s ON s.id = u.id
LEFT JOIN f ON f.student_id = u.id
"""


def _snapshot_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student users x their grades x their performance rows, grouped by performance value.

    The source query left-joins users to assignments, grades and performance
    and groups by (user, promedio), so grades fan out by the number of
    performance rows carrying each promedio.  Rather than materialising that
    fan-out, grades are pre-aggregated per student and performance rows are
    counted per (student, promedio); the group's sums are then products.
    """
    users = loaders.student_users(spark, data_dir)
    a = (read_table(spark, data_dir, "assignments").filter(F.col("estudiante_id").isNotNull())
           .select(F.col("id").alias("_aid"), "estudiante_id"))
    g = read_table(spark, data_dir, "grades")
    gs = (g.join(a, g["trabajo_id"] == F.col("_aid"), "inner")
            .groupBy(F.col("estudiante_id").alias("student_id"))
            .agg(F.sum("puntaje").alias("g_sum"), F.count("puntaje").alias("g_nonnull"),
                 F.count(F.lit(1)).alias("g_rows"), F.max("created_at").alias("g_last")))
    perf = (read_table(spark, data_dir, "performance")
            .groupBy(F.col("estudiante_id").alias("student_id"), F.col("promedio"))
            .agg(F.count(F.lit(1)).alias("p_rows")))
    u = users.select(F.col("id").alias("student_id"), "name", "apellido", "updated_at",
                     "desempeno_promedio", "asistencia_porcentaje", "participacion_porcentaje",
                     "tareas_completadas", "tareas_pendientes", "actividad_hoy")
    joined = u.join(gs, "student_id", "left").join(perf, "student_id", "left")
    k = F.coalesce(F.col("p_rows"), F.lit(1))
    return joined.select(
        "*",
        F.coalesce(F.col("g_sum") / F.col("g_nonnull"), F.lit(0.0)).alias("grade_mean"),
        (F.coalesce(F.col("g_rows"), F.lit(0)) * k).cast("long").alias("grade_count"),
        F.col("promedio").alias("perf_mean"))


USER_METRICS = ["desempeno_promedio", "asistencia_porcentaje", "participacion_porcentaje",
                "tareas_completadas", "tareas_pendientes", "actividad_hoy"]


def student_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per student and distinct performance value, with grade mean and count."""
    s = _snapshot_groups(spark, data_dir)
    return s.select("student_id", *USER_METRICS, "grade_mean", "grade_count", "perf_mean")


# Grades and performance values are counted apart; a performance value repeats the student's grades.
SNAPSHOT_PARTS_SQL = """
WITH per_student AS (
    SELECT a.estudiante_id AS sid, avg(g.puntaje) AS mean_score, count(*) AS n, max(g.created_at) AS newest
    FROM grades g JOIN assignments a ON a.id = g.trabajo_id
    GROUP BY a.estudiante_id
), per_value AS (
    SELECT estudiante_id AS sid, promedio, count(*) AS copies FROM performance GROUP BY estudiante_id, promedio
)"""

STUDENT_SNAPSHOT_SQL = SNAPSHOT_PARTS_SQL + """
SELECT s.id::BIGINT AS student_id, s.desempeno_promedio, s.asistencia_porcentaje, s.participacion_porcentaje,
       s.tareas_completadas, s.tareas_pendientes, s.actividad_hoy, coalesce(p.mean_score, 0)::DOUBLE AS grade_mean,
       (coalesce(p.n, 0) * coalesce(v.copies, 1))::BIGINT AS grade_count, v.promedio AS perf_mean
FROM (FROM users WHERE tipo_usuario = 'estudiante') s
LEFT JOIN per_student p ON p.sid = s.id LEFT JOIN per_value v ON v.sid = s.id
"""


def student_snapshot_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot with full name, performance value (0 when null) and last update time."""
    s = _snapshot_groups(spark, data_dir)
    full_name = F.concat(F.col("name"), F.lit(" "), F.coalesce(F.col("apellido"), F.lit("")))
    # A group that received no grade row keeps no grade time; fall back to the user's update.
    has_grades = F.coalesce(F.col("g_rows"), F.lit(0)) > 0
    last = F.when(has_grades & F.col("g_last").isNotNull(), F.col("g_last")).otherwise(F.col("updated_at"))
    return (s.select("student_id", full_name.alias("full_name"), *USER_METRICS, "grade_mean",
                     "grade_count", F.coalesce(F.col("perf_mean"), F.lit(0.0)).alias("perf_mean"),
                     last.alias("last_update"), "updated_at")
             .orderBy(F.col("updated_at").desc_nulls_last(), "student_id")
             .drop("updated_at"))


STUDENT_SNAPSHOT_DATED_SQL = SNAPSHOT_PARTS_SQL + """
SELECT s.id::BIGINT AS student_id, concat(s.name, ' ', s.apellido) AS full_name,
       s.desempeno_promedio, s.asistencia_porcentaje, s.participacion_porcentaje,
       s.tareas_completadas, s.tareas_pendientes, s.actividad_hoy, coalesce(p.mean_score, 0)::DOUBLE AS grade_mean,
       (coalesce(p.n, 0) * coalesce(v.copies, 1))::BIGINT AS grade_count, coalesce(v.promedio, 0)::DOUBLE AS perf_mean,
       coalesce(p.newest, s.updated_at) AS last_update
FROM (FROM users WHERE tipo_usuario = 'estudiante') s
LEFT JOIN per_student p ON p.sid = s.id LEFT JOIN per_value v ON v.sid = s.id
"""
