"""Data-quality and usage profiles of the platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from aulytics.functions.dates import utc_day
from aulytics.operators.quantiles import exact_quantiles
from aulytics.sources import loaders
from aulytics.sources.tables import read_table

STUDENT_METRICS = ["desempeno_promedio", "asistencia_porcentaje", "participacion_porcentaje",
                   "tareas_completadas", "tareas_pendientes", "actividad_hoy"]


def _unpivot_counts(df: DataFrame, population: str, columns: list[str]) -> DataFrame:
    """One aggregate pass, then one row per column (stack)."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [F.count(F.col(c)).alias(c) for c in columns]
    wide = df.agg(*aggs)
    stack = "stack({n}, {pairs}) as (column_name, non_null)".format(
        n=len(columns), pairs=", ".join(f"'{c}', `{c}`" for c in columns))
    return wide.selectExpr(f"'{population}' as population", "_total as total", stack)


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count and share of profile columns, for all users and for students."""
    users = read_table(spark, data_dir, "users")
    all_users = _unpivot_counts(users, "all", ["name", "email", "tipo_usuario"])
    students = _unpivot_counts(users.filter(F.col("tipo_usuario") == loaders.STUDENT_TYPE), "students",
                               ["desempeno_promedio", "asistencia_porcentaje",
                                "participacion_porcentaje", "tareas_completadas"])
    out = all_users.unionByName(students)
    return out.select(
        "population", "column_name", F.col("total").cast("long").alias("total"),
        F.col("non_null").cast("long").alias("non_null"),
        F.when(F.col("total") > 0, F.col("non_null") * 100.0 / F.col("total")).alias("share"))


COMPLETENESS_PROFILE_SQL = """
WITH a AS (SELECT count(*) AS total, count(name) AS name, count(email) AS email,
                  count(tipo_usuario) AS tipo_usuario FROM users),
s AS (SELECT count(*) AS total, count(desempeno_promedio) AS d, count(asistencia_porcentaje) AS a,
             count(participacion_porcentaje) AS p, count(tareas_completadas) AS t
      FROM users WHERE tipo_usuario = 'estudiante'),
u AS (
  SELECT 'all' AS population, 'name' AS column_name, total, name AS non_null FROM a
  UNION ALL SELECT 'all', 'email', total, email FROM a
  UNION ALL SELECT 'all', 'tipo_usuario', total, tipo_usuario FROM a
  UNION ALL SELECT 'students', 'desempeno_promedio', total, d FROM s
  UNION ALL SELECT 'students', 'asistencia_porcentaje', total, a FROM s
  UNION ALL SELECT 'students', 'participacion_porcentaje', total, p FROM s
  UNION ALL SELECT 'students', 'tareas_completadas', total, t FROM s)
SELECT population, column_name, total::BIGINT AS total, non_null::BIGINT AS non_null,
       CASE WHEN total > 0 THEN non_null * 100.0 / total END::DOUBLE AS share
FROM u
"""


def missing_value_profile(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Null count and share per users column over students; dropped when share > threshold."""
    students = loaders.student_users(spark, data_dir)
    cols = students.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.sum(F.col(c).isNull().cast("long")).alias(c) for c in cols]
    wide = students.agg(*aggs)
    stack = "stack({n}, {pairs}) as (column_name, null_count)".format(
        n=len(cols), pairs=", ".join(f"'{c}', `{c}`" for c in cols))
    long = wide.selectExpr("_rows", stack)
    share = F.col("null_count") / F.col("_rows")
    return long.select("column_name", F.coalesce(F.col("null_count"), F.lit(0)).cast("long").alias("null_count"),
                       share.alias("null_share"), (share > threshold).alias("dropped"))


def missing_value_profile_sql(columns: list[str], threshold: float = 0.5) -> str:
    rows = "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
        f"count(*) AS n FROM users WHERE tipo_usuario = 'estudiante'" for c in columns)
    return (f"SELECT column_name, null_count::BIGINT AS null_count, "
            f"(null_count / n)::DOUBLE AS null_share, (null_count / n) > {threshold} AS dropped "
            f"FROM ({rows}) t")


MISSING_VALUE_PROFILE_SQL = missing_value_profile_sql(
    ["id", "name", "apellido", "email", "role", "tipo_usuario", "created_at", "updated_at",
     "desempeno_promedio", "asistencia_porcentaje", "participacion_porcentaje",
     "tareas_completadas", "tareas_pendientes", "actividad_hoy"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample std, min, exact quartiles and max of each student metric."""
    students = loaders.student_users(spark, data_dir).select(*STUDENT_METRICS)
    aggs = []
    for c in STUDENT_METRICS:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    stats = students.agg(*aggs).collect()[0]
    q = exact_quantiles(students, STUDENT_METRICS, [0.25, 0.5, 0.75])
    rows = []
    for c in STUDENT_METRICS:
        n = int(stats[f"{c}__n"])
        rows.append((c, n, stats[f"{c}__mean"], stats[f"{c}__std"] if n >= 2 else None,
                     stats[f"{c}__min"], *q[c], stats[f"{c}__max"]))
    schema = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("n", T.LongType())]
                          + [T.StructField(k, T.DoubleType())
                             for k in ["mean", "std", "min", "q1", "median", "q3", "max"]])
    return spark.createDataFrame(rows, schema)


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c})::DOUBLE AS mean, "
    f"stddev_samp({c})::DOUBLE AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.5)::DOUBLE AS median, "
    f"quantile_cont({c}, 0.75)::DOUBLE AS q3, max({c})::DOUBLE AS max "
    f"FROM users WHERE tipo_usuario = 'estudiante'" for c in STUDENT_METRICS)


def role_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per stored user type with share and total, largest first."""
    users = read_table(spark, data_dir, "users")
    counts = users.groupBy("tipo_usuario").agg(F.count(F.lit(1)).alias("user_count"))
    # One row per distinct user type: the global window sees a handful of rows.
    out = counts.withColumn("total", F.sum("user_count").over(Window.partitionBy()))
    return (out.select("tipo_usuario", "user_count",
                       (F.col("user_count") * 100.0 / F.col("total")).alias("percent"), "total")
               .orderBy(F.col("user_count").desc(), F.col("tipo_usuario").asc_nulls_last()))


ROLE_DISTRIBUTION_SQL = """
SELECT tipo_usuario, count(*)::BIGINT AS user_count,
       (count(*) * 100.0 / sum(count(*)) OVER ())::DOUBLE AS percent,
       (sum(count(*)) OVER ())::BIGINT AS total
FROM users GROUP BY tipo_usuario
ORDER BY user_count DESC, tipo_usuario ASC NULLS LAST
"""


def sample_per_role(spark: SparkSession, data_dir: str, per_type: int = 2) -> DataFrame:
    """The smallest-id users of each non-null user type, with a null-safe full name.

    Each round is a ``min`` aggregate with map-side partial aggregation, so
    the dominant type (most users are students) never lands in one task; the
    per-type results are tiny and AQE broadcasts them at run time.
    """
    users = read_table(spark, data_dir, "users").filter(F.col("tipo_usuario").isNotNull())
    picked = None
    remaining = users
    for _ in range(per_type):
        first = remaining.groupBy("tipo_usuario").agg(F.min("id").alias("_pick"))
        ids = first.select("tipo_usuario", F.col("_pick").alias("id"))
        picked = ids if picked is None else picked.unionByName(ids)
        remaining = remaining.join(first, "tipo_usuario").filter(F.col("id") > F.col("_pick")) \
                             .drop("_pick")
    full = F.when(F.col("apellido").isNotNull() & (F.col("apellido") != ""),
                  F.concat(F.col("name"), F.lit(" "), F.col("apellido"))).otherwise(F.col("name"))
    return (users.join(picked, ["tipo_usuario", "id"], "left_semi")
                 .select("tipo_usuario", "id", full.alias("full_name"), "email"))


SAMPLE_PER_ROLE_SQL = """
SELECT tipo_usuario, id,
       CASE WHEN apellido IS NOT NULL AND apellido <> '' THEN name || ' ' || apellido ELSE name END
         AS full_name, email
FROM (SELECT *, row_number() OVER (PARTITION BY tipo_usuario ORDER BY id) AS rn
      FROM users WHERE tipo_usuario IS NOT NULL) t
WHERE rn <= 2
"""


def _active(spark: SparkSession, data_dir: str) -> DataFrame:
    a = read_table(spark, data_dir, "activity").filter(F.col("estudiante_id").isNotNull())
    return a.select("id", "estudiante_id", utc_day("fecha_hora").alias("day"))


def daily_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct students and distinct events per UTC day."""
    return _active(spark, data_dir).groupBy("day").agg(
        F.countDistinct("estudiante_id").alias("active_students"),
        F.countDistinct("id").alias("events"))


DAILY_ACTIVE_STUDENTS_SQL = """
SELECT (fecha_hora AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT estudiante_id)::BIGINT AS active_students,
       count(DISTINCT id)::BIGINT AS events
FROM activity WHERE estudiante_id IS NOT NULL GROUP BY 1
"""


def daily_active_students_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct students per UTC day (one pass, fixed memory)."""
    return _active(spark, data_dir).groupBy("day").agg(
        F.approx_count_distinct("estudiante_id", rsd).alias("approx_students"))


def grade_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of every stored grade (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    g = read_table(spark, data_dir, "grades").filter(F.col("puntaje").isNotNull())
    q = g.agg(F.percentile_approx("puntaje", probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.expr("round((i + 1) / 10.0, 1)").cast("double").alias("p"), "value")
