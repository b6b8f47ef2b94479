"""Per-student feature blocks and the training table.

Fact rows of every source are brought to one row shape, unioned, and
reduced by a single ``groupBy(student_id)`` with conditional built-in
aggregates.  Spark runs a partial (map-side) aggregation before the one
shuffle, so a student with a huge share of the rows (a shared kiosk
account, say) costs one partial row per task, never a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.functions.dates import whole_days_between
from aulytics.sources import loaders
from aulytics.sources.tables import read_table

# Activity types that count as learning time.
LEARNING_TYPES = ("leccion_vista", "tarea_completada", "foro_participacion", "prueba_realizada")
# Weeks the study time is spread over when turned into weekly hours.
STUDY_WEEKS = 15

GRADE_FEATURES = ["grade_mean", "grade_var", "grade_max", "grade_min", "grade_count"]
SUBMISSION_FEATURES = ["n_assignments", "mean_attempts", "mean_delivery_days",
                       "mean_material_lookups", "delivered_count", "graded_count"]
SNAPSHOT_FEATURES = GRADE_FEATURES + SUBMISSION_FEATURES
STUDENT_FEATURE_COLUMNS = GRADE_FEATURES + ["attendance_pct", "present_count", "absent_count",
                                            "weekly_study_hours"]


def zero_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c)
                       if c in columns else F.col(c) for c in df.columns])


def _grade_aggs(g: F.Column) -> list[F.Column]:
    return [F.avg(g).alias("grade_mean"),
            F.coalesce(F.var_samp(g), F.when(F.count(g) > 0, F.lit(0.0))).alias("grade_var"),
            F.max(g).alias("grade_max"), F.min(g).alias("grade_min"), F.count(g).alias("grade_count")]


def student_features(spark: SparkSession, data_dir: str, student_ids=None) -> DataFrame:
    """Grade, attendance and learning-activity blocks per student, zero-filled."""
    return feature_blocks(loaders.grade_facts(spark, data_dir, student_ids), loaders.attendance_facts(spark, data_dir, student_ids),
                          loaders.activity_facts(spark, data_dir, student_ids))


def feature_blocks(grades: DataFrame, attendance: DataFrame, activity: DataFrame) -> DataFrame:
    """The three feature blocks of the students in the given facts, zero-filled.

    The three fact sources are unioned into one row shape and reduced by a
    single ``groupBy(student_id)`` with per-source conditional aggregates:
    one shuffle of map-side partial aggregates, instead of three aggregates
    and two full outer joins.  A student is present when any source has a
    row for it, exactly as with the outer joins.
    """
    null_d, null_i = F.lit(None).cast("double"), F.lit(None).cast("int")
    g = grades.select("student_id", F.col("grade").cast("double").alias("grade"), null_i.alias("present"),
                      null_d.alias("minutes"), F.lit(0).alias("src"))
    t = attendance.select("student_id", null_d.alias("grade"), F.col("present"), null_d.alias("minutes"), F.lit(1).alias("src"))
    v = (activity.filter(F.col("tipo_actividad").isin(*LEARNING_TYPES))
         .select("student_id", null_d.alias("grade"), null_i.alias("present"),
                 F.col("duracion_minutos").alias("minutes"), F.lit(2).alias("src")))
    p = F.col("present")
    out = g.unionByName(t).unionByName(v).groupBy("student_id").agg(
        *_grade_aggs(F.col("grade")),
        (F.avg(p.cast("double")) * 100.0).alias("attendance_pct"),
        F.sum(p).cast("long").alias("present_count"),
        (F.count(p) - F.coalesce(F.sum(p), F.lit(0))).cast("long").alias("absent_count"),
        (F.sum("minutes") / 60.0 / STUDY_WEEKS).alias("weekly_study_hours"))
    return zero_fill(out.select("student_id", *STUDENT_FEATURE_COLUMNS), STUDENT_FEATURE_COLUMNS)


def submission_stats(spark: SparkSession, data_dir: str, student_ids=None) -> DataFrame:
    """Per-student assignment aggregates over delivered assignments of known students."""
    a = read_table(spark, data_dir, "assignments").filter(
        F.col("estudiante_id").isNotNull() & F.col("fecha_entrega").isNotNull())
    a = loaders.restrict_students(a, "estudiante_id", student_ids)
    return a.groupBy(F.col("estudiante_id").alias("student_id")).agg(
        F.count(F.lit(1)).alias("n_assignments"),
        F.avg(F.col("intentos").cast("double")).alias("mean_attempts"),
        F.avg(whole_days_between("fecha_entrega", "fecha_inicio").cast("double"))
         .alias("mean_delivery_days"),
        F.avg(F.col("consultas_material").cast("double")).alias("mean_material_lookups"),
        F.count(F.when(F.col("estado") == "entregado", 1)).alias("delivered_count"),
        F.count(F.when(F.col("estado") == "calificado", 1)).alias("graded_count"))


def snapshot_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students of the training table: 'estudiante' users, else the 10 smallest ids."""
    return loaders.students_by_type(spark, data_dir).select(F.col("id").alias("student_id"))


def training_table(spark: SparkSession, data_dir: str, grades: DataFrame | None = None) -> DataFrame:
    """Grade and submission aggregates per student, restricted to students, zero-filled.

    ``grades`` are the grade facts to use, by default all.

    Grade facts and delivered assignments are unioned into one row shape and
    reduced by a single ``groupBy(student_id)`` (one partially aggregated
    shuffle); a student is present when either source has a row for it.
    """
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    g = (loaders.grade_facts(spark, data_dir) if grades is None else grades).select(
        "student_id", F.col("grade").cast("double").alias("grade"), F.lit(False).alias("is_sub"),
        null_d.alias("attempts"), null_d.alias("days"), null_d.alias("lookups"), null_s.alias("estado"))
    a = read_table(spark, data_dir, "assignments").filter(
        F.col("estudiante_id").isNotNull() & F.col("fecha_entrega").isNotNull())
    sub = a.select(F.col("estudiante_id").alias("student_id"), null_d.alias("grade"), F.lit(True).alias("is_sub"),
                   F.col("intentos").cast("double").alias("attempts"),
                   whole_days_between("fecha_entrega", "fecha_inicio").cast("double").alias("days"),
                   F.col("consultas_material").cast("double").alias("lookups"), "estado")
    sub_rows = F.col("is_sub")
    blocks = g.unionByName(sub).groupBy("student_id").agg(
        *_grade_aggs(F.col("grade")),
        F.count(F.when(sub_rows, 1)).alias("n_assignments"),
        F.avg("attempts").alias("mean_attempts"),
        F.avg("days").alias("mean_delivery_days"),
        F.avg("lookups").alias("mean_material_lookups"),
        F.count(F.when(F.col("estado") == "entregado", 1)).alias("delivered_count"),
        F.count(F.when(F.col("estado") == "calificado", 1)).alias("graded_count"))
    students = snapshot_students(spark, data_dir)
    out = blocks.join(students, "student_id", "left_semi").select("student_id", *SNAPSHOT_FEATURES)
    return zero_fill(out, SNAPSHOT_FEATURES)


def training_table_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded student (first non-empty strategy) with the feature block, 0 when missing."""
    students = loaders.students_first_nonempty(spark, data_dir).select("id", "name", "email")
    feats = student_features(spark, data_dir)
    out = students.join(feats, students["id"] == feats["student_id"], "left").drop("student_id")
    return zero_fill(out.select("id", "name", "email", *STUDENT_FEATURE_COLUMNS),
                     STUDENT_FEATURE_COLUMNS)
