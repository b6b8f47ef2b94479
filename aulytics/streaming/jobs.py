"""Structured Streaming jobs over the platform's tables.

Every job reads its table(s) as a file stream, keeps exactly-once progress
in a checkpoint folder, and writes through the idempotent change-log sink;
the query functions return the current result table.  Running a job again
resumes from its checkpoint, so a restart neither loses nor double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from aulytics.functions import rules
from aulytics.functions.dates import utc_day
from aulytics.operators.features import LEARNING_TYPES, STUDY_WEEKS
from aulytics.operators import sequences as seq
from aulytics.plans.rules import scoring_alerts
from aulytics.session import job_dir, path_exists
from aulytics.sources.tables import SCHEMAS, read_table, table_path
from aulytics.streaming.sinks import changelog_writer, latest_rows, run_to_end, table_stream


def _dirs(spark: SparkSession, data_dir: str, name: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or job_dir(spark, data_dir, f"streams/{name}")
    return f"{base}/changes", f"{base}/checkpoint"


# ---------------------------------------------------------------- learning minutes

LEARNING_SCHEMA = T.StructType([
    T.StructField("student_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("events", T.LongType()), T.StructField("learning_minutes", T.DoubleType())])


def activity_stream_learning_minutes(spark: SparkSession, data_dir: str, source: str | None = None,
                                     out_dir: str | None = None, max_files_per_trigger: int | None = None,
                                     max_lateness: str | None = None) -> DataFrame:
    """Per-student daily learning minutes; redeliveries count once, late events update their day.

    By default nothing is dropped whatever the arrival order, and nothing is
    kept in stream state: each micro-batch stores its events partitioned by
    month (overwritten per batch id, so a replay replaces itself) and
    recomputes only the (student, day) totals it touched from the stored
    events of those months, counting each activity id once.  When the source
    guarantees how late events can be, ``max_lateness`` (for example
    "11 days" for a 10-day promise) uses a watermarked streaming aggregate
    instead: ids are deduplicated within the watermark and finished days
    leave the state store.
    """
    base = out_dir or job_dir(spark, data_dir, "streams/learning_minutes_by_day")
    facts_dir, changes, ckpt = f"{base}/facts", f"{base}/changes", f"{base}/checkpoint"
    src = table_stream(spark, source or table_path(data_dir, "activity"), SCHEMAS["activity"],
                       max_files_per_trigger)
    known = src.filter(F.col("estudiante_id").isNotNull())
    learning = F.when(F.col("tipo_actividad").isin(*LEARNING_TYPES), F.col("duracion_minutos"))
    aggs = [F.count(F.lit(1)).alias("events"), F.coalesce(F.sum(learning), F.lit(0.0)).alias("learning_minutes")]
    if max_lateness:
        events = known.withWatermark("fecha_hora", max_lateness).dropDuplicatesWithinWatermark(["id"])
        agg = events.groupBy(F.col("estudiante_id").alias("student_id"), F.window("fecha_hora", "1 day")).agg(*aggs)
        out = agg.select("student_id", utc_day(F.col("window.start")).alias("day"), "events", "learning_minutes")
        run_to_end(out.writeStream.outputMode("update").foreachBatch(changelog_writer(changes)), f"{ckpt}-watermark")
        return latest_rows(spark, changes, ["student_id", "day"], LEARNING_SCHEMA)
    rows = known.select("id", F.col("estudiante_id").alias("student_id"), "tipo_actividad", "duracion_minutos",
                        utc_day("fecha_hora").alias("day")).withColumn("month", F.trunc("day", "month"))

    def process(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        batch.repartition("month").write.mode("overwrite").partitionBy("month") \
            .parquet(f"{facts_dir}/batch_id={batch_id}")
        stored = sp.read.parquet(facts_dir).filter(F.col("batch_id") <= batch_id)
        touched = sp.read.parquet(f"{facts_dir}/batch_id={batch_id}").select("student_id", "month", "day").distinct()
        # Joining on the partition column lets Spark prune stored months that were not touched.
        events = stored.join(touched, ["student_id", "month", "day"], "left_semi").dropDuplicates(["id"])
        events.groupBy("student_id", "day").agg(*aggs) \
            .write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    run_to_end(rows.writeStream.foreachBatch(process), ckpt)
    return latest_rows(spark, changes, ["student_id", "day"], LEARNING_SCHEMA)


# Reference SQL: the final table equals this aggregate over the whole log.
LEARNING_MINUTES_SQL = """
WITH a AS (SELECT DISTINCT * FROM activity WHERE estudiante_id IS NOT NULL)
SELECT estudiante_id AS student_id, (fecha_hora AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS events,
       coalesce(sum(CASE WHEN tipo_actividad IN ('leccion_vista', 'tarea_completada', 'foro_participacion',
                                                 'prueba_realizada') THEN duracion_minutos END), 0)::DOUBLE
         AS learning_minutes
FROM a GROUP BY 1, 2
"""


# ---------------------------------------------------------------- daily attendance

ATTENDANCE_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("records", T.LongType()),
    T.StructField("present", T.LongType()), T.StructField("rate", T.DoubleType()),
    T.StructField("students", T.LongType())])
_STUDENT_DAY = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("student_id", T.LongType()),
    T.StructField("records", T.LongType()), T.StructField("present", T.LongType())])


def attendance_stream_daily(spark: SparkSession, data_dir: str, source: str | None = None,
                            out_dir: str | None = None, max_files_per_trigger: int | None = None,
                            max_lateness: str | None = None) -> DataFrame:
    """Daily attendance rate across students, maintained from the attendance stream.

    State is per (day, student) so the daily distinct-student count stays
    exact; the daily rows are a small aggregate of the current state.  By
    default no record is ever too late; ``max_lateness`` (when the source
    guarantees it) adds an event-time watermark over daily windows so that
    finished days leave the state store.
    """
    changes, ckpt = _dirs(spark, data_dir, "attendance_daily", out_dir)
    src = table_stream(spark, source or table_path(data_dir, "attendance"), SCHEMAS["attendance"],
                       max_files_per_trigger)
    known = src.filter(F.col("estudiante_id").isNotNull())
    aggs = [F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("estado") == "presente", 1)).alias("present")]
    if max_lateness:
        per = (known.withWatermark("fecha_asistencia", max_lateness)
                    .groupBy(F.window("fecha_asistencia", "1 day"), F.col("estudiante_id").alias("student_id"))
                    .agg(*aggs)
                    .select(utc_day(F.col("window.start")).alias("day"), "student_id", "records", "present"))
    else:
        per = known.groupBy(utc_day("fecha_asistencia").alias("day"),
                            F.col("estudiante_id").alias("student_id")).agg(*aggs)
    run_to_end(per.writeStream.outputMode("update").foreachBatch(changelog_writer(changes)), ckpt)
    cur = latest_rows(spark, changes, ["day", "student_id"], _STUDENT_DAY)
    daily = cur.groupBy("day").agg(F.sum("records").alias("records"), F.sum("present").alias("present"),
                                   F.count(F.lit(1)).alias("students"))
    return daily.select("day", "records", "present",
                        (F.col("present") * 100.0 / F.col("records")).alias("rate"), "students")


ATTENDANCE_DAILY_SQL = """
SELECT (fecha_asistencia AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE estado = 'presente')::BIGINT AS present,
       (count(*) FILTER (WHERE estado = 'presente') * 100.0 / count(*))::DOUBLE AS rate,
       count(DISTINCT estudiante_id)::BIGINT AS students
FROM attendance WHERE estudiante_id IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- risk alerts

ALERT_SCHEMA = T.StructType([
    T.StructField("prediction_id", T.LongType()), T.StructField("student_id", T.LongType()),
    T.StructField("at", T.TimestampType()), T.StructField("prev_score", T.DoubleType()),
    T.StructField("score", T.DoubleType()), T.StructField("prev_level", T.StringType()),
    T.StructField("level", T.StringType()), T.StructField("direction", T.StringType())])
def risk_alert_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                      out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Risk-level change alerts maintained as scorings arrive, in any order.

    Each micro-batch stores its scorings (overwritten per batch id, so a
    replay replaces itself) and recomputes, with the batch alert rule, only
    the students it touched, from all their stored scorings.  Only alerts
    that are new or changed are written, plus a deleted record for an alert
    that no longer holds (a late scoring can land between two earlier ones),
    so each alert is emitted once and the current table equals the batch
    definition.
    """
    base = out_dir or job_dir(spark, data_dir, "streams/risk_alert_history")
    facts_dir, changes, ckpt = f"{base}/facts", f"{base}/changes", f"{base}/checkpoint"
    src = table_stream(spark, source or table_path(data_dir, "risk_predictions"),
                       SCHEMAS["risk_predictions"], max_files_per_trigger)
    rows = src.filter(F.col("score_riesgo").isNotNull() & F.col("estudiante_id").isNotNull()) \
        .select("id", "estudiante_id", "score_riesgo", "fecha_prediccion")
    cols = [f.name for f in ALERT_SCHEMA.fields]

    def process(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{facts_dir}/batch_id={batch_id}")
        stored = sp.read.parquet(facts_dir).filter(F.col("batch_id") <= batch_id)
        touched = sp.read.parquet(f"{facts_dir}/batch_id={batch_id}").select("estudiante_id").distinct()
        history = stored.join(touched, "estudiante_id", "left_semi").drop("batch_id").dropDuplicates(["id"])
        now = scoring_alerts(history).select(*cols)
        out = now.withColumn("deleted", F.lit(False))
        if path_exists(sp, changes):
            log = sp.read.parquet(changes).filter(F.col("batch_id") < batch_id)
            last = Window.partitionBy("prediction_id").orderBy(F.col("batch_id").desc())
            before = (log.withColumn("_rn", F.row_number().over(last)).filter("_rn = 1 AND NOT deleted")
                         .select(*cols)
                         .join(touched.withColumnRenamed("estudiante_id", "student_id"), "student_id", "left_semi"))
            changed = now.join(before, cols, "left_anti").withColumn("deleted", F.lit(False))
            gone = before.join(now.select("prediction_id"), "prediction_id", "left_anti") \
                .withColumn("deleted", F.lit(True))
            out = changed.unionByName(gone)
        out.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    run_to_end(rows.writeStream.foreachBatch(process), ckpt)
    return latest_rows(spark, changes, ["prediction_id"], ALERT_SCHEMA, deleted_col="deleted") \
        if _exists(spark, changes) else spark.createDataFrame([], ALERT_SCHEMA)


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


# ---------------------------------------------------------------- grade anomalies

ANOMALY_SCHEMA = T.StructType([
    T.StructField("student_id", T.LongType()), T.StructField("spike_down", T.DoubleType()),
    T.StructField("spike_up", T.DoubleType()), T.StructField("volatility", T.DoubleType()),
    T.StructField("drift", T.DoubleType()), T.StructField("top_type", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("anomaly_type", T.StringType()), T.StructField("action", T.StringType())])
_ANOMALY_OUT = T.StructType([T.StructField("kind", T.StringType())] + ANOMALY_SCHEMA.fields
                            + [T.StructField("previous_flag", T.BooleanType())])

def grade_anomaly_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                         out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each student's anomaly verdict kept current as grades arrive (late grades land in place).

    The grade stream is joined to the assignments table (a stream-static
    join) to find the student.  Each micro-batch stores its grade facts
    (overwritten per batch id, so a replay replaces itself) and recomputes,
    with the batch sequence engine, only the students it touched, from all
    their stored facts of this and earlier batches.  A student's sequence
    therefore lives in stored tables, never in one in-memory state row, and a
    very active student goes through the engine's skew-safe plan.  Verdict
    rows upsert the current table; a 'flip' record is written whenever a
    student's is_anomaly changes.
    """
    base = out_dir or job_dir(spark, data_dir, "streams/grade_anomaly_history")
    facts_dir, changes, ckpt = f"{base}/facts", f"{base}/changes", f"{base}/checkpoint"
    src = table_stream(spark, source or table_path(data_dir, "grades"), SCHEMAS["grades"], max_files_per_trigger)
    a = read_table(spark, data_dir, "assignments").filter(F.col("estudiante_id").isNotNull()) \
        .select(F.col("id").alias("_aid"), "estudiante_id")
    facts = (src.filter(F.col("puntaje").isNotNull() & F.col("fecha_calificacion").isNotNull())
                .join(a, F.col("trabajo_id") == F.col("_aid"), "inner")
                .select(F.col("estudiante_id").alias("student_id"), F.col("id").alias("grade_id"),
                        F.col("puntaje").alias("grade"), "fecha_calificacion"))
    skew_safe = seq.largest_student_load(spark, data_dir) > seq.MAX_ROWS_PER_KEY

    def process(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{facts_dir}/batch_id={batch_id}")
        stored = sp.read.parquet(facts_dir).filter(F.col("batch_id") <= batch_id)
        touched = sp.read.parquet(f"{facts_dir}/batch_id={batch_id}").select("student_id").distinct()
        history = stored.join(touched, "student_id", "left_semi").drop("batch_id").dropDuplicates(["grade_id"])
        points = seq.sequence_points(history, 1.0, skew_safe)
        verdicts = seq.anomaly_columns(seq.sequence_summary(points))
        rows = verdicts.select(F.lit("verdict").alias("kind"), *[f.name for f in ANOMALY_SCHEMA.fields],
                               F.lit(None).cast("boolean").alias("previous_flag"))
        if path_exists(sp, changes):
            before = sp.read.parquet(changes).filter((F.col("batch_id") < batch_id) & (F.col("kind") == "verdict"))
            last = before.groupBy("student_id").agg(
                F.max_by(F.col("is_anomaly"), F.col("batch_id")).alias("previous_flag"))
            flips = verdicts.join(last, "student_id").filter(F.col("is_anomaly") != F.col("previous_flag")) \
                .select(F.lit("flip").alias("kind"), *[f.name for f in ANOMALY_SCHEMA.fields], "previous_flag")
            rows = rows.unionByName(flips)
        rows.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    run_to_end(facts.writeStream.foreachBatch(process), ckpt)
    if not _exists(spark, changes):
        return spark.createDataFrame([], ANOMALY_SCHEMA)
    current = latest_rows(spark, changes, ["student_id", "kind"], _ANOMALY_OUT)
    return current.filter(F.col("kind") == "verdict").select(*[f.name for f in ANOMALY_SCHEMA.fields])


def anomaly_flips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every recorded change of a student's anomaly flag, in batch order."""
    changes, _ = _dirs(spark, data_dir, "grade_anomaly_history", out_dir)
    return spark.read.parquet(changes).filter(F.col("kind") == "flip")


# ---------------------------------------------------------------- incremental features

FEATURE_SCHEMA = T.StructType([
    T.StructField("student_id", T.LongType()), T.StructField("grade_mean", T.DoubleType()),
    T.StructField("grade_var", T.DoubleType()), T.StructField("grade_max", T.DoubleType()),
    T.StructField("grade_min", T.DoubleType()), T.StructField("grade_count", T.LongType()),
    T.StructField("attendance_pct", T.DoubleType()), T.StructField("present_count", T.LongType()),
    T.StructField("absent_count", T.LongType()), T.StructField("weekly_study_hours", T.DoubleType())])
_SUMS = T.StructType([
    T.StructField("student_id", T.LongType()), T.StructField("n", T.LongType()),
    T.StructField("s", T.DoubleType()), T.StructField("ss", T.DoubleType()),
    T.StructField("mx", T.DoubleType()), T.StructField("mn", T.DoubleType()),
    T.StructField("att", T.LongType()), T.StructField("pres", T.LongType()),
    T.StructField("minutes", T.DoubleType()), T.StructField("in_grades", T.BooleanType()),
    T.StructField("in_att", T.BooleanType()), T.StructField("in_study", T.BooleanType())])


def _feature_events(spark: SparkSession, data_dir: str, grades: DataFrame, attendance: DataFrame,
                    activity: DataFrame) -> DataFrame:
    """One event shape for the three sources, so a single stateful aggregate keeps every block."""
    a = read_table(spark, data_dir, "assignments").filter(F.col("estudiante_id").isNotNull()) \
        .select(F.col("id").alias("_aid"), "estudiante_id")
    null_d, null_l = F.lit(None).cast("double"), F.lit(None).cast("long")
    g = grades.join(a, F.col("trabajo_id") == F.col("_aid"), "inner").select(
        F.col("estudiante_id").alias("student_id"), F.lit(0).alias("src"), F.col("puntaje").alias("grade"),
        null_l.alias("present"), null_d.alias("minutes"))
    t = attendance.filter(F.col("estudiante_id").isNotNull()).select(
        F.col("estudiante_id").alias("student_id"), F.lit(1).alias("src"), null_d.alias("grade"),
        F.when(F.col("estado") == "presente", 1).otherwise(0).cast("long").alias("present"), null_d.alias("minutes"))
    v = activity.filter(F.col("estudiante_id").isNotNull() & F.col("tipo_actividad").isin(*LEARNING_TYPES)).select(
        F.col("estudiante_id").alias("student_id"), F.lit(2).alias("src"), null_d.alias("grade"),
        null_l.alias("present"), F.col("duracion_minutos").alias("minutes"))
    return g.unionByName(t).unionByName(v)


def _sums(events: DataFrame) -> DataFrame:
    gr = F.col("grade")
    return events.groupBy("student_id").agg(
        F.count(gr).alias("n"), F.sum(gr).alias("s"), F.sum(gr * gr).alias("ss"),
        F.max(gr).alias("mx"), F.min(gr).alias("mn"),
        F.count(F.when(F.col("src") == 1, 1)).alias("att"), F.sum("present").alias("pres"),
        F.sum("minutes").alias("minutes"),
        F.max(F.col("src") == 0).alias("in_grades"), F.max(F.col("src") == 1).alias("in_att"),
        F.max(F.col("src") == 2).alias("in_study"))


def features_from_sums(sums: DataFrame) -> DataFrame:
    """The student feature block from mergeable per-student sums (count, sum, sum of squares)."""
    n, s, ss = F.col("n"), F.col("s"), F.col("ss")
    var = F.when(n > 1, F.greatest(F.lit(0.0), (ss - s * s / n) / (n - 1))).otherwise(F.lit(0.0))
    att, pres = F.coalesce(F.col("att"), F.lit(0)), F.coalesce(F.col("pres"), F.lit(0))
    return sums.select(
        "student_id",
        F.when(n > 0, s / n).otherwise(0.0).alias("grade_mean"), var.alias("grade_var"),
        F.coalesce(F.col("mx"), F.lit(0.0)).alias("grade_max"), F.coalesce(F.col("mn"), F.lit(0.0)).alias("grade_min"),
        n.cast("long").alias("grade_count"),
        F.when(att > 0, pres * 100.0 / att).otherwise(0.0).alias("attendance_pct"),
        pres.cast("long").alias("present_count"), (att - pres).cast("long").alias("absent_count"),
        (F.coalesce(F.col("minutes"), F.lit(0.0)) / 60.0 / STUDY_WEEKS).alias("weekly_study_hours"))


def student_features_incremental(spark: SparkSession, data_dir: str, sources: dict[str, str] | None = None,
                                 out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-student feature block maintained from streams of grades, attendance and activity.

    A streaming aggregate keeps mergeable sums per student in Spark's state
    store; each micro-batch upserts the changed students into the change-log
    table (idempotent per batch id), and the checkpoint records committed
    batches so a restart resumes after the last one.
    """
    changes, ckpt = _dirs(spark, data_dir, "student_features", out_dir)
    sources = sources or {}

    def stream(name):
        return table_stream(spark, sources.get(name) or table_path(data_dir, name), SCHEMAS[name],
                            max_files_per_trigger)

    events = _feature_events(spark, data_dir, stream("grades"), stream("attendance"), stream("activity"))
    batches = changes.rsplit("/", 1)[0] + "/batches"
    run_to_end(_sums(events).writeStream.outputMode("update")
               .foreachBatch(changelog_writer(changes, batches)), ckpt)
    if not _exists(spark, changes):
        return spark.createDataFrame([], FEATURE_SCHEMA)
    return features_from_sums(latest_rows(spark, changes, ["student_id"], _SUMS))


# ---------------------------------------------------------------- current risk upsert

CURRENT_RISK_SCHEMA = T.StructType([
    T.StructField("student_id", T.LongType()), T.StructField("prediction_id", T.LongType()),
    T.StructField("score_riesgo", T.DoubleType()), T.StructField("risk_level", T.StringType()),
    T.StructField("fecha_prediccion", T.TimestampType()), T.StructField("modelo", T.StringType())])


def merge_latest_scores(batch: DataFrame) -> DataFrame:
    """Per student, the scoring with the latest (fecha_prediccion, id) in a batch."""
    best = batch.filter(F.col("estudiante_id").isNotNull()).groupBy(F.col("estudiante_id").alias("student_id")) \
        .agg(F.max(F.struct("fecha_prediccion", "id", "score_riesgo", "modelo")).alias("m"))
    return best.select("student_id", F.col("m.id").alias("prediction_id"),
                       F.col("m.score_riesgo").alias("score_riesgo"),
                       rules.risk_level(F.col("m.score_riesgo")).alias("risk_level"),
                       F.col("m.fecha_prediccion").alias("fecha_prediccion"), F.col("m.modelo").alias("modelo"))


def current_risk(spark: SparkSession, changes: str) -> DataFrame:
    """The merged table: per student the latest scoring over every merged batch."""
    if not _exists(spark, changes):
        return spark.createDataFrame([], CURRENT_RISK_SCHEMA)
    log = spark.read.parquet(changes)
    best = log.groupBy("student_id").agg(
        F.max(F.struct("fecha_prediccion", "prediction_id", "score_riesgo", "risk_level", "modelo")).alias("m"))
    return best.select("student_id", "m.prediction_id", "m.score_riesgo", "m.risk_level", "m.fecha_prediccion",
                       "m.modelo")


def risk_predictions_upsert(spark: SparkSession, data_dir: str, source: str | None = None,
                            out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving risk scorings into a table of each student's latest scoring.

    A row replaces the stored one only when its (fecha_prediccion, id) is
    later, so merging is a max and a batch merged twice changes nothing.
    """
    changes, ckpt = _dirs(spark, data_dir, "current_risk", out_dir)
    src = table_stream(spark, source or table_path(data_dir, "risk_predictions"), SCHEMAS["risk_predictions"],
                       max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest_scores(batch).write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    run_to_end(src.writeStream.foreachBatch(merge), ckpt)
    return current_risk(spark, changes)


CURRENT_RISK_SQL = """
SELECT estudiante_id AS student_id, id AS prediction_id, score_riesgo,
       CASE WHEN score_riesgo IS NULL THEN NULL WHEN score_riesgo >= 0.70 THEN 'alto'
            WHEN score_riesgo >= 0.40 THEN 'medio' ELSE 'bajo' END AS risk_level, fecha_prediccion, modelo
FROM (SELECT *, row_number() OVER (PARTITION BY estudiante_id ORDER BY fecha_prediccion DESC, id DESC) AS rn
      FROM risk_predictions WHERE estudiante_id IS NOT NULL) t WHERE rn = 1
"""
