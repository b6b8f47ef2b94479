"""Dashboard queries for teachers: trends per course group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aulytics.functions import rules
from aulytics.operators import sequences as seq
from aulytics.plans.sequences import TREND_CLASSIFICATION_SQL
from aulytics.sources.tables import read_table


def dominant_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's course group: the course of most of their activity (ties to the smaller id).

    The course id is read from the activity's JSON details (the JSON object;
    a trace suffix after it is ignored).  Counting per
    (student, course) and picking the maximum are both partial aggregates,
    so a very active shared account costs no hot task.
    """
    a = read_table(spark, data_dir, "activity").filter(F.col("estudiante_id").isNotNull())
    course = F.get_json_object("detalles", "$.curso").cast("long")
    per = a.select(F.col("estudiante_id").alias("student_id"), course.alias("curso_id")) \
        .filter(F.col("curso_id").isNotNull()) \
        .groupBy("student_id", "curso_id").agg(F.count(F.lit(1)).alias("n"))
    best = per.groupBy("student_id").agg(F.max(F.struct("n", (-F.col("curso_id")).alias("neg"))).alias("m"))
    return best.select("student_id", (-F.col("m.neg")).alias("curso_id"))


def trend_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per course group and trend class, with the share within the group.

    Students with a grade sequence but no course activity form the group
    with a null course id.
    """
    trend = seq.trend_classification(spark, data_dir).select("student_id", "trend_id")
    groups = trend.join(dominant_course(spark, data_dir), "student_id", "left")
    counts = groups.groupBy("curso_id", "trend_id").agg(F.count(F.lit(1)).alias("students"))
    total = F.sum("students").over(Window.partitionBy("curso_id"))
    return counts.select("curso_id", "trend_id", rules.name_of("trend_id", rules.TRENDS).alias("trend_name"),
                         "students", (F.col("students") * 100.0 / total).alias("percent"))


TREND_BY_GROUP_SQL_TEMPLATE = """
WITH j AS (
  SELECT estudiante_id,
         CAST(json_extract_string(regexp_extract(detalles, '^(\\{[^}]*\\})', 1), '$.curso') AS BIGINT) AS curso_id
  FROM activity WHERE estudiante_id IS NOT NULL),
per AS (
  SELECT estudiante_id AS student_id, curso_id, count(*) AS n
  FROM j WHERE curso_id IS NOT NULL GROUP BY 1, 2),
dom AS (SELECT student_id, curso_id FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY n DESC, curso_id) AS rn FROM per) t WHERE rn = 1),
tc AS ({trend_sql}),
g AS (SELECT tc.trend_id, tc.trend_name, dom.curso_id FROM tc LEFT JOIN dom ON dom.student_id = tc.student_id)
SELECT curso_id, trend_id, trend_name, count(*)::BIGINT AS students,
       (count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY curso_id))::DOUBLE AS percent
FROM g GROUP BY curso_id, trend_id, trend_name
"""


def _trend_by_group_sql() -> str:
    return TREND_BY_GROUP_SQL_TEMPLATE.replace("{trend_sql}", TREND_CLASSIFICATION_SQL)


TREND_BY_GROUP_SQL = _trend_by_group_sql()
