"""Cleaning, splitting and snapshot queries over the training table and users."""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.operators import cleaning
from aulytics.operators import features as feat
from aulytics.operators.prep import fit_cleaning
from aulytics.operators.ranking import with_global_rank
from aulytics.operators.sequences import grade_sequences
from aulytics.plans.features import STUDENT_SNAPSHOT_DATED_SQL, TRAINING_TABLE_SQL, student_snapshot_dated
from aulytics.plans.rules import with_binary_target
from aulytics.session import job_dir
from aulytics.sources import loaders, snapshots
from aulytics.sources.tables import read_table
from aulytics.sources.versions import SnapshotVersions, source_fingerprint

log = logging.getLogger(__name__)

OUTLIER_COLUMNS = ["grade_mean", "grade_var", "n_assignments", "mean_attempts", "mean_delivery_days",
                   "mean_material_lookups"]
# The ten aggregates used as model features (grade_mean is the label source).
MODEL_FEATURES = [c for c in feat.SNAPSHOT_FEATURES if c != "grade_mean"]


SNAPSHOT_SOURCES = ["users", "assignments", "grades"]


def _write_training_snapshot(spark: SparkSession, data_dir: str) -> SnapshotVersions:
    versions = SnapshotVersions(spark, job_dir(spark, data_dir, "training_snapshots"))
    sources = source_fingerprint(spark, data_dir, SNAPSHOT_SOURCES)  # taken first: a change while writing leads to a new version
    versions.write(feat.training_table(spark, data_dir), feat.SNAPSHOT_FEATURES, {"sources": sources})
    return versions


def stored_training_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored training snapshot; a new version is written when its source tables have changed."""
    versions = SnapshotVersions(spark, job_dir(spark, data_dir, "training_snapshots"))
    path = versions.path()
    if path is None or snapshots.read_metadata(spark, path)["sources"] != source_fingerprint(spark, data_dir, SNAPSHOT_SOURCES):
        versions = _write_training_snapshot(spark, data_dir)
    return versions.load()


def training_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, store it as a new version with metadata, reload it and log its size and age."""
    versions = _write_training_snapshot(spark, data_dir)
    info = snapshots.snapshot_info(spark, versions.path()).collect()[0]
    log.info("training snapshot: %d rows, %.3f MB, %.4f h old (%s)", info["rows"], info["size_mb"], info["age_hours"], versions.path())
    return versions.load()


def drop_old_snapshots(spark: SparkSession, data_dir: str, keep: int = 1) -> DataFrame:
    """Store the training snapshot three times in an empty place, drop all but the newest ``keep`` and report every version."""
    versions = SnapshotVersions(spark, job_dir(spark, data_dir, f"snapshot_versions/{uuid.uuid4().hex}"))
    for _ in range(3):
        versions.write(feat.training_table(spark, data_dir), feat.SNAPSHOT_FEATURES)
    versions.drop_old(keep)
    return versions.report()


TRAINING_SNAPSHOT_SQL = TRAINING_TABLE_SQL


def iqr_filter(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Snapshot rows surviving sequential IQR filters on the given columns."""
    columns = columns or OUTLIER_COLUMNS
    snap = feat.training_table(spark, data_dir).select("student_id", *OUTLIER_COLUMNS)
    kept, _ = cleaning.iqr_filter(snap, columns)
    return kept.withColumn("pass", F.lit(len(columns)).cast("int"))


def _iqr_sql(columns: list[str]) -> str:
    ctes = ["snap AS (" + TRAINING_TABLE_SQL + ")", "s0 AS (SELECT * FROM snap)"]
    for i, c in enumerate(columns):
        prev = f"s{i}"
        ctes.append(
            f"q{i} AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM {prev})")
        ctes.append(
            f"s{i + 1} AS (SELECT {prev}.* FROM {prev}, q{i} "
            f"WHERE {c} >= q1 - 1.5 * (q3 - q1) AND {c} <= q3 + 1.5 * (q3 - q1))")
    cols = ", ".join(["student_id"] + OUTLIER_COLUMNS)
    return ("WITH " + ",\n".join(ctes) +
            f"\nSELECT {cols}, {len(columns)}::INTEGER AS pass FROM s{len(columns)}")


IQR_FILTER_SQL = _iqr_sql(OUTLIER_COLUMNS)


def zscore_filter(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                  threshold: float = 3.0) -> DataFrame:
    """Snapshot rows surviving sequential z-score filters (sample std, strict <)."""
    columns = columns or OUTLIER_COLUMNS
    snap = feat.training_table(spark, data_dir).select("student_id", *OUTLIER_COLUMNS)
    kept, _ = cleaning.zscore_filter(snap, columns, threshold)
    return kept


def _zscore_sql(columns: list[str], threshold: float = 3.0) -> str:
    ctes = ["snap AS (" + TRAINING_TABLE_SQL + ")", "s0 AS (SELECT * FROM snap)"]
    for i, c in enumerate(columns):
        prev = f"s{i}"
        ctes.append(f"z{i} AS (SELECT avg({c}) AS m, stddev_samp({c}) AS s FROM {prev})")
        ctes.append(
            f"s{i + 1} AS (SELECT {prev}.* FROM {prev}, z{i} "
            f"WHERE s IS NULL OR s = 0 OR abs(({c} - m) / s) < {threshold})")
    cols = ", ".join(["student_id"] + OUTLIER_COLUMNS)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT {cols} FROM s{len(columns)}"


ZSCORE_FILTER_SQL = _zscore_sql(OUTLIER_COLUMNS)

IMPUTE_NUMERIC = ["desempeno_promedio", "asistencia_porcentaje", "participacion_porcentaje",
                  "tareas_completadas", "tareas_pendientes", "actividad_hoy"]
IMPUTE_TEXT = ["apellido", "role"]


def impute_features(spark: SparkSession, data_dir: str, strategy: str = "mean") -> DataFrame:
    """Student metrics with nulls filled by the column mean (or median); text by 'unknown'."""
    u = loaders.student_users(spark, data_dir).select("id", *IMPUTE_NUMERIC, *IMPUTE_TEXT)
    out, _ = cleaning.impute(u, IMPUTE_NUMERIC, IMPUTE_TEXT, strategy)
    return out


IMPUTE_FEATURES_SQL = "WITH s AS (SELECT * FROM users WHERE tipo_usuario = 'estudiante')\nSELECT id, " + \
    ", ".join(f"coalesce({c}::DOUBLE, (SELECT avg({c}) FROM s))::DOUBLE AS {c}" for c in IMPUTE_NUMERIC) + \
    ", coalesce(apellido, 'unknown') AS apellido, coalesce(role, 'unknown') AS role FROM s"


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of z and min-max scaled snapshot features; parameters are stored."""
    snap = feat.training_table(spark, data_dir)
    cols = feat.SNAPSHOT_FEATURES
    params = cleaning.scaling_params(snap, cols)
    params.write.mode("overwrite").parquet(job_dir(spark, data_dir, "scale_features") + "/params")
    p = {r["column_name"]: r.asDict() for r in params.collect()}
    long = snap.select("student_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"),
                 cleaning.standardize_expr(c, p[c]).alias("z"), cleaning.minmax_expr(c, p[c]).alias("mm"))
        for c in cols])).alias("x"))
    return long.select("student_id", "x.*")


SCALE_FEATURES_SQL = "WITH snap AS (" + TRAINING_TABLE_SQL + "),\nlong AS (\n" + "\nUNION ALL\n".join(
    f"SELECT student_id, '{c}' AS column_name, {c}::DOUBLE AS value FROM snap"
    for c in feat.SNAPSHOT_FEATURES) + """),
p AS (SELECT column_name, avg(value) AS m, stddev_pop(value) AS s, min(value) AS lo, max(value) AS hi
      FROM long GROUP BY column_name)
SELECT student_id, long.column_name, value,
       CASE WHEN s = 0 OR s IS NULL THEN 0 ELSE (value - m) / s END AS z,
       CASE WHEN hi = lo THEN 0 ELSE (value - lo) / (hi - lo) END AS mm
FROM long JOIN p ON p.column_name = long.column_name
"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of role and tipo_usuario by code-point order; code tables are stored."""
    users = read_table(spark, data_dir, "users")
    out_dir = job_dir(spark, data_dir, "label_encode")
    result = users
    for col in ["role", "tipo_usuario"]:
        codes = cleaning.fit_codes(users, col)
        spark.createDataFrame(sorted(codes.items(), key=lambda kv: kv[1]), "value string, code int") \
             .write.mode("overwrite").parquet(f"{out_dir}/{col}")
        result = cleaning.apply_codes(result, col, codes, f"{col}_code")
    return result.select("id", "role_code", "tipo_usuario_code")


LABEL_ENCODE_SQL = """
WITH r AS (SELECT v, (row_number() OVER (ORDER BY v COLLATE "C") - 1)::INTEGER AS code
           FROM (SELECT DISTINCT coalesce(role, 'nan') AS v FROM users) t),
t AS (SELECT v, (row_number() OVER (ORDER BY v COLLATE "C") - 1)::INTEGER AS code
      FROM (SELECT DISTINCT coalesce(tipo_usuario, 'nan') AS v FROM users) t)
SELECT u.id, r.code AS role_code, t.code AS tipo_usuario_code
FROM users u JOIN r ON r.v = coalesce(u.role, 'nan') JOIN t ON t.v = coalesce(u.tipo_usuario, 'nan')
"""


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance averages with gaps filled by the student's previous known value."""
    p = read_table(spark, data_dir, "performance").filter(F.col("estudiante_id").isNotNull())
    out = cleaning.forward_fill(p, "estudiante_id", ["created_at", "id"], "promedio", "promedio_filled")
    return out.select("id", "estudiante_id", "created_at", "promedio", "promedio_filled")


FORWARD_FILL_SQL = """
SELECT id, estudiante_id, created_at, promedio,
       last_value(promedio IGNORE NULLS) OVER (PARTITION BY estudiante_id ORDER BY created_at, id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS promedio_filled
FROM performance WHERE estudiante_id IS NOT NULL
"""


def clean_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, drop sparse columns, impute, IQR-filter and standardize, keeping the label."""
    snap = with_binary_target(stored_training_snapshot(spark, data_dir))
    model, cleaned = fit_cleaning(snap, MODEL_FEATURES, "label")
    out_dir = job_dir(spark, data_dir, "clean_training_table")
    spark.createDataFrame(model.params_rows(), "column_name string, mean double, std double, "
                                               "min double, max double") \
         .write.mode("overwrite").parquet(f"{out_dir}/scaling_params")
    spark.createDataFrame([(json.dumps(r),) for r in model.report], "step string") \
         .coalesce(1).write.mode("overwrite").text(f"{out_dir}/report")
    log.info("cleaning report: %s", model.report)
    cols = ["student_id", "label"] + [F.col(c).cast("double").alias(c) for c in model.kept]
    return cleaned.select(*cols)


def hash_bucket(key: F.Column, seed: int = 42, buckets: int = 100) -> F.Column:
    """A stable bucket of a key: first 32 bits of md5(key:seed) modulo ``buckets``."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", key.cast("string"), F.lit(str(seed)))), 1, 8), 16, 10)
    return (h.cast("long") % buckets).cast("int")


def split_of(key: F.Column, seed: int = 42, train: int = 72, validation: int = 8) -> F.Column:
    b = hash_bucket(key, seed)
    return F.when(b < train, "train").when(b < train + validation, "validation").otherwise("test")


def hash_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """train / validation / test (about 72/8/20) from a hash of the student id and seed."""
    snap = feat.training_table(spark, data_dir).select("student_id")
    return snap.select("student_id", split_of(F.col("student_id"), seed).alias("split"))


def assign_folds(df: DataFrame, label: str, k: int = 5, seed: int = 42, key: str = "student_id") -> DataFrame:
    """Folds 0..k-1 balanced within each label value (sizes differ by at most one).

    Rows are ranked by (label, hash of key), a total order, with the
    distributed global rank; the rank within a label is the global rank
    minus the label's first rank.
    """
    h = F.md5(F.concat_ws(":", F.col(key).cast("string"), F.lit(str(seed))))
    ranked = with_global_rank(df.withColumn("_h", h), [F.col(label), F.col("_h"), F.col(key)], "_r")
    starts = ranked.groupBy(label).agg(F.min("_r").alias("_start"))
    out = ranked.join(starts, label).withColumn("fold", ((F.col("_r") - F.col("_start")) % k).cast("int"))
    return out.drop("_h", "_r", "_start")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five cross-validation folds balanced within each binary label."""
    snap = with_binary_target(feat.training_table(spark, data_dir)).select("student_id", "label")
    return assign_folds(snap, "label", k, seed).select("student_id", "label", "fold")


def temporal_split(spark: SparkSession, data_dir: str, days: int = 7, seed: int = 42) -> DataFrame:
    """History vs the last ``days`` days of the dated snapshot; 80/20 hash split when history is short."""
    snap = student_snapshot_dated(spark, data_dir).filter(F.col("last_update").isNotNull()) \
        .select("student_id", "perf_mean", "last_update")
    return split_by_time(snap, "last_update", days, seed)


def split_by_time(df: DataFrame, ts: str, days: int = 7, seed: int = 42, min_train: int = 5) -> DataFrame:
    cut_row = df.agg(F.max(ts).alias("m")).collect()[0]
    if cut_row["m"] is None:
        return df.withColumn("cut", F.lit(None).cast("timestamp")).withColumn("split", F.lit(None).cast("string"))
    cut = F.lit(cut_row["m"]).cast("timestamp") - F.expr(f"INTERVAL {int(days)} DAYS")
    out = df.withColumn("cut", cut)
    n_train = out.filter(F.col(ts) <= F.col("cut")).count()
    if n_train >= min_train:
        return out.withColumn("split", F.when(F.col(ts) <= F.col("cut"), "train").otherwise("test"))
    b = hash_bucket(F.col("student_id").cast("string"), seed)
    return out.withColumn("split", F.when(b < 80, "train").otherwise("test"))


TEMPORAL_SPLIT_SQL = "WITH dated AS (" + STUDENT_SNAPSHOT_DATED_SQL + """), limits AS (
    SELECT max(last_update) - INTERVAL 7 DAYS AS cut FROM dated
)
SELECT student_id, perf_mean, last_update, cut, if(last_update > cut, 'test', 'train') AS split
FROM dated CROSS JOIN limits WHERE last_update IS NOT NULL
"""

ACTIVITY_TYPES = ("login", "leccion_vista", "tarea_iniciada", "tarea_completada", "recurso_descargado",
                  "foro_participacion", "prueba_realizada")


def _reasons(*rules: tuple[str, F.Column]) -> F.Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def _split_and_store(spark: SparkSession, checked: DataFrame, out_dir: str, write_clean: bool) -> DataFrame:
    checked.write.mode("overwrite").parquet(f"{out_dir}/checked")
    stored = spark.read.parquet(f"{out_dir}/checked")
    if write_clean:
        stored.filter("valid").drop("valid", "reasons").write.mode("overwrite").parquet(f"{out_dir}/clean")
    stored.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return stored


def validate_grade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grade row with its failing rules; clean and quarantine tables are written."""
    g = read_table(spark, data_dir, "grades")
    a = read_table(spark, data_dir, "assignments").select(F.col("id").alias("_aid"),
                                                          F.col("estudiante_id").alias("_sid"))
    j = g.join(a, g["trabajo_id"] == F.col("_aid"), "left")
    p = F.col("puntaje")
    reasons = _reasons(
        ("missing_score", p.isNull()),
        ("score_range", (p < 0) | (p > 100)),
        ("missing_date", F.col("fecha_calificacion").isNull()),
        ("orphan", F.col("_aid").isNull()),
        ("no_student", F.col("_aid").isNotNull() & F.col("_sid").isNull()),
        ("recorded_before_graded", F.col("created_at") < F.col("fecha_calificacion")))
    checked = j.select(*[F.col(c) for c in g.columns], reasons.alias("reasons")) \
               .withColumn("valid", F.size("reasons") == 0)
    stored = _split_and_store(spark, checked, job_dir(spark, data_dir, "validate_grade_records"), True)
    return stored.select("id", "trabajo_id", "puntaje", "valid", "reasons")


VALIDATE_GRADE_RECORDS_SQL = """
WITH j AS (
  SELECT g.*, a.id AS aid, a.estudiante_id AS sid
  FROM grades g LEFT JOIN assignments a ON a.id = g.trabajo_id),
r AS (
  SELECT id, trabajo_id, puntaje, list_filter([
    CASE WHEN puntaje IS NULL THEN 'missing_score' END,
    CASE WHEN puntaje < 0 OR puntaje > 100 THEN 'score_range' END,
    CASE WHEN fecha_calificacion IS NULL THEN 'missing_date' END,
    CASE WHEN aid IS NULL THEN 'orphan' END,
    CASE WHEN aid IS NOT NULL AND sid IS NULL THEN 'no_student' END,
    CASE WHEN created_at < fecha_calificacion THEN 'recorded_before_graded' END], lambda x: x IS NOT NULL)
    AS reasons
  FROM j)
SELECT id, trabajo_id, puntaje, len(reasons) = 0 AS valid, reasons FROM r
"""


def validate_student_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student profile metrics checked against their ranges; failures are quarantined."""
    u = loaders.student_users(spark, data_dir)

    def out_of(c):
        return (F.col(c) < 0) | (F.col(c) > 100)

    reasons = _reasons(
        ("performance_range", out_of("desempeno_promedio")),
        ("attendance_range", out_of("asistencia_porcentaje")),
        ("participation_range", out_of("participacion_porcentaje")),
        ("negative_tasks", (F.col("tareas_completadas") < 0) | (F.col("tareas_pendientes") < 0)),
        ("activity_flag", ~F.col("actividad_hoy").isin(0, 1)),
        ("no_metrics", F.col("desempeno_promedio").isNull() & F.col("asistencia_porcentaje").isNull()
         & F.col("participacion_porcentaje").isNull()))
    checked = u.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
    stored = _split_and_store(spark, checked, job_dir(spark, data_dir, "validate_student_profiles"), False)
    return stored.select("id", "valid", "reasons")


VALIDATE_STUDENT_PROFILES_SQL = """
WITH r AS (
  SELECT id, list_filter([
    CASE WHEN desempeno_promedio < 0 OR desempeno_promedio > 100 THEN 'performance_range' END,
    CASE WHEN asistencia_porcentaje < 0 OR asistencia_porcentaje > 100 THEN 'attendance_range' END,
    CASE WHEN participacion_porcentaje < 0 OR participacion_porcentaje > 100 THEN 'participation_range' END,
    CASE WHEN tareas_completadas < 0 OR tareas_pendientes < 0 THEN 'negative_tasks' END,
    CASE WHEN actividad_hoy NOT IN (0, 1) THEN 'activity_flag' END,
    CASE WHEN desempeno_promedio IS NULL AND asistencia_porcentaje IS NULL
              AND participacion_porcentaje IS NULL THEN 'no_metrics' END], lambda x: x IS NOT NULL) AS reasons
  FROM users WHERE tipo_usuario = 'estudiante')
SELECT id, len(reasons) = 0 AS valid, reasons FROM r
"""


def validate_activity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct activity id with its failing rules; clean and quarantine written."""
    a = read_table(spark, data_dir, "activity").distinct()
    d = F.col("duracion_minutos")
    reasons = _reasons(
        ("no_student", F.col("estudiante_id").isNull()),
        ("unknown_type", ~F.col("tipo_actividad").isin(*ACTIVITY_TYPES)),
        ("missing_duration", d.isNull()),
        ("bad_duration", (d < 0) | (d > 1440)))
    checked = a.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
    stored = _split_and_store(spark, checked, job_dir(spark, data_dir, "validate_activity_records"), True)
    return stored.select("id", "valid", "reasons")


VALIDATE_ACTIVITY_RECORDS_SQL = """
WITH a AS (SELECT DISTINCT * FROM activity),
r AS (
  SELECT id, list_filter([
    CASE WHEN estudiante_id IS NULL THEN 'no_student' END,
    CASE WHEN tipo_actividad NOT IN ('login', 'leccion_vista', 'tarea_iniciada', 'tarea_completada',
         'recurso_descargado', 'foro_participacion', 'prueba_realizada') THEN 'unknown_type' END,
    CASE WHEN duracion_minutos IS NULL THEN 'missing_duration' END,
    CASE WHEN duracion_minutos < 0 OR duracion_minutos > 1440 THEN 'bad_duration' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM a)
SELECT id, len(reasons) = 0 AS valid, reasons FROM r
"""


# The split and fold assignments of this module written as SQL (seed 42).
HASH_SPLIT_SQL = "WITH snap AS (" + TRAINING_TABLE_SQL + """),
b AS (SELECT student_id, (('0x' || substr(md5(student_id::VARCHAR || ':42'), 1, 8))::UBIGINT % 100)::INTEGER AS k
      FROM snap)
SELECT student_id, CASE WHEN k < 72 THEN 'train' WHEN k < 80 THEN 'validation' ELSE 'test' END AS split FROM b
"""

STRATIFIED_FOLDS_SQL = "WITH snap AS (" + TRAINING_TABLE_SQL + """),
k AS (SELECT CASE WHEN min((grade_mean >= 50)::INT) = max((grade_mean >= 50)::INT)
                  THEN quantile_cont(grade_mean, 0.5) ELSE 50.0 END::DOUBLE AS thr FROM snap),
l AS (SELECT student_id, (grade_mean >= thr)::INTEGER AS label FROM snap, k)
SELECT student_id, label,
       ((row_number() OVER (PARTITION BY label ORDER BY md5(student_id::VARCHAR || ':42'), student_id) - 1) % 5)::INTEGER
         AS fold
FROM l
"""


def _clean_training_sql() -> str:
    feats = MODEL_FEATURES
    ctes = ["snap AS (" + TRAINING_TABLE_SQL + ")",
            """k AS (SELECT CASE WHEN min((grade_mean >= 50)::INT) = max((grade_mean >= 50)::INT)
                  THEN quantile_cont(grade_mean, 0.5) ELSE 50.0 END::DOUBLE AS thr FROM snap)""",
            "lab AS (SELECT student_id, (grade_mean >= thr)::INTEGER AS label, "
            + ", ".join(f"{c}::DOUBLE AS {c}" for c in feats) + " FROM snap, k)",
            "d AS (SELECT min(student_id) AS student_id, label, " + ", ".join(feats)
            + " FROM lab GROUP BY label, " + ", ".join(feats) + ")",
            "s0 AS (SELECT student_id, label, " + ", ".join(
                f"coalesce({c}, (SELECT avg({c}) FROM d)) AS {c}" for c in feats) + " FROM d)"]
    for i, c in enumerate(feats):
        ctes.append(f"q{i} AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM s{i})")
        ctes.append(f"s{i + 1} AS (SELECT s{i}.* FROM s{i}, q{i} "
                    f"WHERE {c} >= q1 - 1.5 * (q3 - q1) AND {c} <= q3 + 1.5 * (q3 - q1))")
    last = f"s{len(feats)}"
    ctes.append("p AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS sd_{c}" for c in feats)
                + f" FROM {last})")
    select = ", ".join(f"(CASE WHEN sd_{c} = 0 OR sd_{c} IS NULL THEN 0.0 ELSE ({c} - m_{c}) / sd_{c} END)::DOUBLE "
                       f"AS {c}" for c in feats)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT student_id, label, {select} FROM {last}, p"


# The full cleaning written as SQL, for tables whose training rows have no nulls (the stored
# training table is zero-filled, so no column is sparse).
CLEAN_TRAINING_TABLE_SQL = _clean_training_sql()


def validate_risk_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored risk prediction with its failing rules; clean and quarantine tables are written."""
    stored = read_table(spark, data_dir, "risk_predictions")
    known = read_table(spark, data_dir, "users").select(F.col("id").alias("_user")).distinct()

    def outside(c: str) -> F.Column:
        return ~F.col(c).between(0, 1)  # NaN is larger than any number

    reasons = _reasons(
        ("missing_score", F.col("score_riesgo").isNull()), ("score_range", outside("score_riesgo")),
        ("confidence_range", F.col("confianza").isNull() | outside("confianza")), ("unknown_student", F.col("_user").isNull()))
    checked = stored.join(known, stored["estudiante_id"] == known["_user"], "left").select(*[stored[c] for c in stored.columns], reasons.alias("reasons"))
    checked = checked.withColumn("valid", F.size("reasons") == 0)
    return _split_and_store(spark, checked, job_dir(spark, data_dir, "validate_risk_predictions"), True).select("id", "valid", "reasons")


VALIDATE_RISK_PREDICTIONS_SQL = """
WITH r AS (
  SELECT id, list_filter([
    CASE WHEN score_riesgo IS NULL THEN 'missing_score' END, CASE WHEN NOT score_riesgo BETWEEN 0 AND 1 THEN 'score_range' END,
    CASE WHEN confianza IS NULL OR NOT confianza BETWEEN 0 AND 1 THEN 'confidence_range' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = estudiante_id) THEN 'unknown_student' END], lambda x: x IS NOT NULL) AS reasons
  FROM risk_predictions)
SELECT id, len(reasons) = 0 AS valid, reasons FROM r
"""


def validate_grade_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's grade sequence with its failing rules; whole sequences go to the clean or the quarantine table."""
    sequences = grade_sequences(spark, data_dir)
    bad = F.size(F.filter("grades", lambda g: ~g.between(0, 100))).cast("long")
    checked = sequences.withColumn("out_of_range", bad)
    checked = checked.withColumn("reasons", _reasons(("too_short", F.col("n") < 2), ("grade_range", F.col("out_of_range") > 0)))
    checked = checked.withColumn("valid", F.size("reasons") == 0)
    return _split_and_store(spark, checked, job_dir(spark, data_dir, "validate_grade_sequences"), True).select(
        "student_id", "n", "out_of_range", "valid", "reasons")


VALIDATE_GRADE_SEQUENCES_SQL = """
WITH s AS (
  SELECT estudiante_id AS student_id, count(*) AS n, count(*) FILTER (NOT puntaje BETWEEN 0 AND 100) AS out_of_range
  FROM grades g JOIN assignments a ON a.id = g.trabajo_id
  WHERE estudiante_id IS NOT NULL AND puntaje IS NOT NULL AND fecha_calificacion IS NOT NULL GROUP BY 1)
SELECT student_id, n, out_of_range, n >= 2 AND out_of_range = 0 AS valid,
       list_filter([CASE WHEN n < 2 THEN 'too_short' END, CASE WHEN out_of_range > 0 THEN 'grade_range' END], lambda x: x IS NOT NULL) AS reasons
FROM s
"""
