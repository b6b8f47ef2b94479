"""Fact loaders and student-list strategies.

Fact loaders keep rows as stored (no cleaning); an optional student-id set
restricts them through a semi join, so the set may be a large DataFrame.
As in the platform's loaders, an absent or empty id list means every student.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulytics.sources.tables import read_table

STUDENT_TYPE = "estudiante"
USER_MODEL = "App\\Models\\User"


def restrict_students(df: DataFrame, column: str,
                      student_ids: DataFrame | Iterable[int] | None) -> DataFrame:
    """Keep rows whose ``column`` is in ``student_ids``; ``None`` or empty keeps all.

    A DataFrame id set (first column) is applied as a left-semi join, which
    Spark broadcasts when small and shuffles otherwise.  Whether it is empty
    is looked up once, when the query is built.
    """
    if student_ids is None:
        return df
    if isinstance(student_ids, DataFrame):
        if student_ids.isEmpty():
            return df
        ids = student_ids.select(F.col(student_ids.columns[0]).cast("long").alias("_sid"))
        return df.join(ids, df[column] == ids["_sid"], "left_semi")
    ids = sorted({int(i) for i in student_ids})
    if not ids:
        return df
    # A literal list lives on the driver already, so its size is known.
    return df.filter(F.col(column).isin(ids))


def grade_facts(spark: SparkSession, data_dir: str, student_ids=None) -> DataFrame:
    """Grades joined to their assignment's student (inner join; null students drop)."""
    g = read_table(spark, data_dir, "grades")
    a = read_table(spark, data_dir, "assignments").filter(F.col("estudiante_id").isNotNull())
    a = restrict_students(a, "estudiante_id", student_ids)
    return (g.join(a.select(F.col("id").alias("_aid"), F.col("estudiante_id")),
                   g["trabajo_id"] == F.col("_aid"), "inner")
             .select(F.col("id").alias("grade_id"), F.col("estudiante_id").alias("student_id"),
                     F.col("puntaje").alias("grade"), "fecha_calificacion", "created_at"))


def attendance_facts(spark: SparkSession, data_dir: str, student_ids=None) -> DataFrame:
    """Attendance rows of known students with a present flag ('presente' exactly)."""
    a = read_table(spark, data_dir, "attendance").filter(F.col("estudiante_id").isNotNull())
    a = restrict_students(a, "estudiante_id", student_ids)
    return a.select(
        F.col("id").alias("attendance_id"), F.col("estudiante_id").alias("student_id"), "estado",
        F.when(F.col("estado") == "presente", 1).otherwise(0).cast("int").alias("present"),
        "fecha_asistencia")


def activity_facts(spark: SparkSession, data_dir: str, student_ids=None) -> DataFrame:
    """Activity log rows of known students, as stored (redeliveries included)."""
    a = read_table(spark, data_dir, "activity").filter(F.col("estudiante_id").isNotNull())
    a = restrict_students(a, "estudiante_id", student_ids)
    return a.select(F.col("id").alias("activity_id"), F.col("estudiante_id").alias("student_id"),
                    "tipo_actividad", "duracion_minutos", "fecha_hora")


def first_nonempty(*alternatives: DataFrame) -> DataFrame:
    """Rows of the first alternative that has any, tagged with ``strategy`` (1-based).

    Lazy and distributed: all alternatives are tagged and unioned, and only
    rows of the smallest non-empty strategy survive (a one-row aggregate
    joined back), so nothing is counted on the driver.
    """
    tagged = None
    for i, alt in enumerate(alternatives, start=1):
        t = alt.withColumn("strategy", F.lit(i).cast("int"))
        tagged = t if tagged is None else tagged.unionByName(t)
    best = tagged.agg(F.min("strategy").alias("_best"))
    return (tagged.join(F.broadcast(best), F.col("strategy") == F.col("_best"), "inner")
                  .drop("_best"))


def _student_role_links(spark: SparkSession, data_dir: str, role_name: str) -> DataFrame:
    links = read_table(spark, data_dir, "user_roles").filter(F.col("model_type") == USER_MODEL)
    roles = read_table(spark, data_dir, "roles").filter(F.col("name") == role_name)
    return (links.join(roles.select(F.col("id").alias("_rid")), F.col("role_id") == F.col("_rid"), "inner")
                 .select(F.col("model_id").alias("_uid")).distinct())


def students_first_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students by role link, else by the role column, else every user."""
    users = read_table(spark, data_dir, "users")
    cols = ["id", "name", "email", "created_at"]
    linked = users.join(_student_role_links(spark, data_dir, "student"),
                        users["id"] == F.col("_uid"), "left_semi")
    s1 = linked.select(*cols).withColumn("role", F.lit("student"))
    s2 = users.filter(F.col("role") == "student").select(*cols).withColumn("role", F.lit("student"))
    s3 = users.select(*cols).withColumn("role", F.lit("unknown"))
    out = first_nonempty(s1, s2, s3)
    return out.select("id", "name", "email", "role", "created_at", "strategy")


def student_ids_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student ids by role link, else 50 smallest assignment students, else 10 smallest users."""
    known = read_table(spark, data_dir, "users").select(F.col("id").alias("_uid"))
    s1 = _student_role_links(spark, data_dir, "student").join(known, "_uid", "left_semi").select(F.col("_uid").alias("student_id"))
    a = read_table(spark, data_dir, "assignments")
    s2 = (a.select(F.col("estudiante_id").alias("student_id"))
           .filter(F.col("student_id").isNotNull()).distinct()
           .orderBy("student_id").limit(50))
    s3 = read_table(spark, data_dir, "users").select(F.col("id").alias("student_id")) \
        .orderBy("student_id").limit(10)
    return first_nonempty(s1, s2, s3).select("student_id", "strategy")


def students_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose tipo_usuario is exactly 'estudiante', else the 10 smallest ids."""
    users = read_table(spark, data_dir, "users")
    cols = ["id", "name", "email", "tipo_usuario", "created_at"]
    s1 = users.filter(F.col("tipo_usuario") == STUDENT_TYPE).select(*cols)
    s2 = users.select(*cols).orderBy("id").limit(10)
    return first_nonempty(s1, s2).drop("strategy")


def student_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User rows whose tipo_usuario is exactly 'estudiante'."""
    return read_table(spark, data_dir, "users").filter(F.col("tipo_usuario") == STUDENT_TYPE)


def latest_performance(spark: SparkSession, data_dir: str, student_ids=None) -> DataFrame:
    """Latest performance row per student (latest created_at, ties to the larger id).

    A max over a struct is a plain aggregate: partial aggregation keeps a
    skewed student from landing whole in one task.
    """
    p = read_table(spark, data_dir, "performance").filter(F.col("estudiante_id").isNotNull())
    p = restrict_students(p, "estudiante_id", student_ids)
    best = p.groupBy("estudiante_id").agg(
        F.max(F.struct("created_at", "id", "promedio", "tendencia_temporal")).alias("m"))
    return best.select(
        F.col("estudiante_id").alias("student_id"), F.col("m.id").alias("performance_id"),
        F.col("m.promedio").alias("promedio"), F.col("m.tendencia_temporal").alias("tendencia_temporal"),
        F.col("m.created_at").alias("created_at"))


def id_frame(spark: SparkSession, ids: Iterable[int]) -> DataFrame:
    """A one-column frame of student ids (for passing an id set to loaders)."""
    return spark.createDataFrame([(int(i),) for i in ids],
                                 T.StructType([T.StructField("student_id", T.LongType())]))
