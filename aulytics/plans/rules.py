"""Rule scoring over stored tables: questions, risk scores, labels, consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aulytics.functions import rules
from aulytics.operators import features as feat
from aulytics.operators import sequences as seq
from aulytics.operators.quantiles import exact_quantiles
from aulytics.plans.features import TRAINING_TABLE_SQL
from aulytics.plans.sequences import ANOMALY_SCORES_SQL, TREND_CLASSIFICATION_SQL
from aulytics.sources import loaders
from aulytics.sources.tables import read_table


def question_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difficulty score, class, confidence and reasons for every question."""
    q = read_table(spark, data_dir, "questions")
    d = rules.question_difficulty("enunciado", "tipo", "nivel_bloom")
    return q.select(F.col("id").alias("question_id"), d.alias("d")).select("question_id", "d.*")


QUESTION_DIFFICULTY_SQL = r"""
WITH b AS (
  SELECT id, tipo, nivel_bloom,
         length(regexp_replace(enunciado, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS len,
         regexp_replace(enunciado, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS txt,
         CASE lower(nivel_bloom) WHEN 'remember' THEN 0 WHEN 'understand' THEN 1 WHEN 'apply' THEN 2
              WHEN 'analyze' THEN 3 WHEN 'evaluate' THEN 4 WHEN 'create' THEN 5 ELSE 2 END AS bl,
         CASE lower(tipo) WHEN 'verdadero_falso' THEN 0 WHEN 'opcion_multiple' THEN 1
              WHEN 'respuesta_corta' THEN 2 WHEN 'respuesta_larga' THEN 3 ELSE 1 END AS tl
  FROM questions),
c AS (
  SELECT *, CASE WHEN len < 20 OR len > 300 THEN 0.8::DOUBLE WHEN len < 50 OR len > 200 THEN 0.6::DOUBLE
                 ELSE 0.4::DOUBLE END AS band
  FROM b),
d AS (
  SELECT *, least(1.0::DOUBLE, greatest(0.0::DOUBLE,
            0.4::DOUBLE * bl / 5 + 0.3::DOUBLE * band + 0.3::DOUBLE * tl / 3)) AS diff
  FROM c)
SELECT id AS question_id, len::INTEGER AS text_length,
       len(list_filter(regexp_split_to_array(txt, '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> ''))::INTEGER AS word_count,
       round_even(diff, 3) AS difficulty,
       CASE WHEN diff < 0.2 THEN 'muy_facil' WHEN diff < 0.4 THEN 'facil' WHEN diff < 0.6 THEN 'media'
            WHEN diff < 0.8 THEN 'dificil' ELSE 'muy_dificil' END AS difficulty_class,
       round_even(0.75::DOUBLE + 0.25::DOUBLE * abs(0.5::DOUBLE - diff), 3) AS confidence,
       coalesce(nullif(concat_ws('; ',
         CASE WHEN bl >= 4 THEN 'Nivel Bloom alto (' || nivel_bloom || ')' END,
         CASE WHEN len > 200 THEN 'Enunciado extenso' END,
         CASE WHEN tl > 1 THEN 'Tipo de pregunta requiere más análisis (' || tipo || ')' END), ''),
         'Dificultad promedio') AS reasons
FROM d
"""


def risk_bands(spark: SparkSession, data_dir: str, labels=rules.RISK_LABELS) -> DataFrame:
    """Risk level and band confidence of every stored non-null risk score."""
    r = read_table(spark, data_dir, "risk_predictions").filter(F.col("score_riesgo").isNotNull())
    return r.select(F.col("id").alias("prediction_id"), F.col("estudiante_id").alias("student_id"),
                    "score_riesgo", rules.risk_level("score_riesgo", labels).alias("risk_level"),
                    rules.band_confidence("score_riesgo").alias("band_confidence"))


RISK_BANDS_SQL = """
SELECT id AS prediction_id, estudiante_id AS student_id, score_riesgo,
       CASE WHEN score_riesgo >= 0.70 THEN 'alto' WHEN score_riesgo >= 0.40 THEN 'medio' ELSE 'bajo' END
         AS risk_level,
       least(1.0, greatest(0.0, abs(score_riesgo - 0.5) * 2))::DOUBLE AS band_confidence
FROM risk_predictions WHERE score_riesgo IS NOT NULL
"""


def career_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career class and name per snapshot student from the grade mean bands."""
    t = feat.training_table(spark, data_dir)
    return t.select("student_id", rules.career_id("grade_mean").alias("career_id")) \
            .withColumn("career_name", rules.name_of("career_id", rules.CAREERS))


def _snapshot_sql() -> str:
    return TRAINING_TABLE_SQL


_CAREER_CASE = """CASE WHEN grade_mean / 10 >= 9.0 THEN 0 WHEN grade_mean / 10 >= 8.5 THEN 4
  WHEN grade_mean / 10 >= 8.0 THEN 5 WHEN grade_mean / 10 >= 7.5 THEN 1 WHEN grade_mean / 10 >= 7.0 THEN 2
  WHEN grade_mean / 10 >= 6.5 THEN 3 WHEN grade_mean / 10 >= 6.0 THEN 6 ELSE 7 END"""
_CAREER_NAME = """CASE {c} WHEN 0 THEN 'Ingeniería en Sistemas' WHEN 1 THEN 'Administración de Empresas'
  WHEN 2 THEN 'Psicología' WHEN 3 THEN 'Educación' WHEN 4 THEN 'Medicina' WHEN 5 THEN 'Derecho'
  WHEN 6 THEN 'Contabilidad' ELSE 'Ingeniería Civil' END"""

CAREER_LABEL_SQL = "WITH snap AS (" + _snapshot_sql() + ")\n" + f"""
SELECT student_id, ({_CAREER_CASE})::INTEGER AS career_id,
       {_CAREER_NAME.format(c=_CAREER_CASE)} AS career_name
FROM snap
"""


def with_binary_target(snapshot: DataFrame, threshold: float = 50.0) -> DataFrame:
    """label = grade_mean >= threshold; median fallback when a class would be empty.

    The class check and the median are scalars computed before labelling.
    """
    stats = snapshot.agg(F.min(F.col("grade_mean") >= threshold).alias("lo"),
                         F.max(F.col("grade_mean") >= threshold).alias("hi")).collect()[0]
    used = float(threshold)
    if stats["lo"] is not None and stats["lo"] == stats["hi"]:
        used = float(exact_quantiles(snapshot, ["grade_mean"], [0.5])["grade_mean"][0])
    return snapshot.withColumn("label", (F.col("grade_mean") >= used).cast("int")) \
                   .withColumn("threshold_used", F.lit(used))


def binary_target(spark: SparkSession, data_dir: str, threshold: float = 50.0) -> DataFrame:
    """Pass/at-risk label per snapshot student with the threshold actually used."""
    t = with_binary_target(feat.training_table(spark, data_dir), threshold)
    return t.select("student_id", "label", "threshold_used")


BINARY_TARGET_SQL = "WITH snap AS (" + _snapshot_sql() + """),
k AS (SELECT CASE WHEN min((grade_mean >= 50)::INT) = max((grade_mean >= 50)::INT)
                  THEN quantile_cont(grade_mean, 0.5) ELSE 50.0 END::DOUBLE AS thr FROM snap)
SELECT student_id, (grade_mean >= thr)::INTEGER AS label, thr AS threshold_used FROM snap, k
"""


def performance_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-level class of the stored performance figure (right-closed bands)."""
    u = loaders.student_users(spark, data_dir)
    return u.select(F.col("id").alias("student_id"), "desempeno_promedio",
                    rules.performance_bucket("desempeno_promedio").alias("bucket"))


PERFORMANCE_BUCKET_SQL = """
SELECT id AS student_id, desempeno_promedio,
       (CASE WHEN desempeno_promedio > 0 AND desempeno_promedio <= 40 THEN 0
             WHEN desempeno_promedio > 40 AND desempeno_promedio <= 60 THEN 1
             WHEN desempeno_promedio > 60 AND desempeno_promedio <= 100 THEN 2 END)::INTEGER AS bucket
FROM users WHERE tipo_usuario = 'estudiante'
"""


def trend_label_from_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend label per snapshot student from grade mean, variance and count."""
    t = feat.training_table(spark, data_dir)
    return t.select("student_id", rules.trend_from_stats("grade_mean", "grade_var", "grade_count")
                    .alias("trend_id")).withColumn("trend_name", rules.name_of("trend_id", rules.TRENDS))


_TREND_STATS_CASE = """CASE WHEN grade_var / 100 > 3.5 THEN 3 WHEN grade_mean / 10 >= 8.0 THEN 0
  WHEN grade_mean / 10 < 6.0 AND grade_count >= 10 THEN 2 ELSE 1 END"""
_TREND_NAME = ("CASE {c} WHEN 0 THEN 'improving' WHEN 1 THEN 'stable' WHEN 2 THEN 'declining' "
               "ELSE 'fluctuating' END")

TREND_LABEL_FROM_STATS_SQL = "WITH snap AS (" + _snapshot_sql() + f""")
SELECT student_id, ({_TREND_STATS_CASE})::INTEGER AS trend_id,
       {_TREND_NAME.format(c=_TREND_STATS_CASE)} AS trend_name
FROM snap
"""


def trend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based trend of each snapshot student's sequence; stable when none."""
    snap = feat.training_table(spark, data_dir).select("student_id")
    trend = seq.trend_classification(spark, data_dir).select("student_id", "trend_id")
    out = snap.join(trend, "student_id", "left")
    tid = F.coalesce(F.col("trend_id"), F.lit(1)).cast("int")
    return out.select("student_id", tid.alias("trend_id")) \
              .withColumn("trend_name", rules.name_of("trend_id", rules.TRENDS))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each career and trend training class."""
    t = feat.training_table(spark, data_dir)
    labelled = t.select(rules.career_id("grade_mean").alias("career"),
                        rules.trend_from_stats("grade_mean", "grade_var", "grade_count").alias("trend"))
    long = labelled.select(F.explode(F.array(
        F.struct(F.lit("career").alias("label_set"), F.col("career").alias("class_id")),
        F.struct(F.lit("trend").alias("label_set"), F.col("trend").alias("class_id")))).alias("x")) \
        .select("x.*")
    counts = long.groupBy("label_set", "class_id").agg(F.count(F.lit(1)).alias("count"))
    # At most twelve (label set, class) rows.
    total = F.sum("count").over(Window.partitionBy("label_set"))
    names = F.when(F.col("label_set") == "career", rules.name_of("class_id", rules.CAREERS)) \
             .otherwise(rules.name_of("class_id", rules.TRENDS))
    return counts.select("label_set", "class_id", names.alias("class_name"), "count",
                         (F.col("count") * 100.0 / total).alias("percent"))


def standardize_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk predictions with database column names replaced by the unified names."""
    r = read_table(spark, data_dir, "risk_predictions")
    return r.withColumnsRenamed({k: v for k, v in DB_TO_UNIFIED.items() if k in r.columns})


# Database column -> unified analysis name (first match in the unified schema wins).
DB_TO_UNIFIED = {"id": "prediction_id", "score_riesgo": "risk_score", "confianza": "risk_confidence",
                 "created_at": "prediction_timestamp"}

STANDARDIZE_PREDICTIONS_SQL = """
SELECT id AS prediction_id, estudiante_id, score_riesgo AS risk_score, confianza AS risk_confidence,
       modelo, fecha_prediccion
FROM risk_predictions
"""


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null risk score per student (latest time, ties to the larger id)."""
    r = read_table(spark, data_dir, "risk_predictions").filter(
        F.col("score_riesgo").isNotNull() & F.col("estudiante_id").isNotNull())
    best = r.groupBy(F.col("estudiante_id").alias("student_id")).agg(
        F.max(F.struct("fecha_prediccion", "id", "score_riesgo")).alias("m"))
    return best.select("student_id", F.col("m.id").alias("prediction_id"),
                       F.col("m.score_riesgo").alias("score_riesgo"),
                       F.col("m.fecha_prediccion").alias("fecha_prediccion"))


def top_at_risk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k students with the highest latest risk score (a top-k report)."""
    latest = latest_scores(spark, data_dir)
    top = latest.orderBy(F.col("score_riesgo").desc(), F.col("student_id").asc()).limit(k)
    # At most k rows remain, so a global ranking window is trivial here.
    w = Window.orderBy(F.col("score_riesgo").desc(), F.col("student_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "student_id", "score_riesgo",
                      "fecha_prediccion", rules.risk_level("score_riesgo").alias("risk_level"))


_LATEST_SQL = """
latest AS (
  SELECT estudiante_id AS student_id, id AS prediction_id, score_riesgo, fecha_prediccion
  FROM (SELECT *, row_number() OVER (PARTITION BY estudiante_id
                                     ORDER BY fecha_prediccion DESC, id DESC) AS rn
        FROM risk_predictions WHERE score_riesgo IS NOT NULL AND estudiante_id IS NOT NULL) t
  WHERE rn = 1)"""

TOP_AT_RISK_SQL = "WITH " + _LATEST_SQL + """
SELECT (row_number() OVER (ORDER BY score_riesgo DESC, student_id))::INTEGER AS rank, student_id,
       score_riesgo, fecha_prediccion,
       CASE WHEN score_riesgo >= 0.70 THEN 'alto' WHEN score_riesgo >= 0.40 THEN 'medio' ELSE 'bajo' END
         AS risk_level
FROM latest ORDER BY rank LIMIT 10
"""


def risk_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for each consecutive pair of a student's scorings whose level differs."""
    return scoring_alerts(read_table(spark, data_dir, "risk_predictions"))


def scoring_alerts(scorings: DataFrame) -> DataFrame:
    """Level-change alerts of consecutive scorings per student (time, then id).

    A student's scorings are one per scoring run, so the per-student window
    is bounded by the number of runs, not by data volume.
    """
    r = scorings.filter(F.col("score_riesgo").isNotNull() & F.col("estudiante_id").isNotNull())
    w = Window.partitionBy("estudiante_id").orderBy("fecha_prediccion", "id")
    pairs = r.select(F.col("id").alias("prediction_id"), F.col("estudiante_id").alias("student_id"),
                     F.col("fecha_prediccion").alias("at"),
                     F.lag("score_riesgo").over(w).alias("prev_score"), F.col("score_riesgo").alias("score"))
    return alerts_from_pairs(pairs)


def alerts_from_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose risk level changed; direction by level order."""
    lv = pairs.select("*", rules.risk_level("prev_score").alias("prev_level"),
                      rules.risk_level("score").alias("level"))
    changed = lv.filter(F.col("prev_score").isNotNull() & (F.col("prev_level") != F.col("level")))
    up = rules.risk_rank("level") > rules.risk_rank("prev_level")
    return changed.select("prediction_id", "student_id", "at", "prev_score", "score", "prev_level",
                          "level", F.when(up, "up").otherwise("down").alias("direction"))


_LEVEL = "CASE WHEN {s} >= 0.70 THEN 'alto' WHEN {s} >= 0.40 THEN 'medio' ELSE 'bajo' END"
_RANK = "CASE WHEN {s} >= 0.70 THEN 2 WHEN {s} >= 0.40 THEN 1 ELSE 0 END"

RISK_CHANGE_ALERTS_SQL = f"""
WITH p AS (
  SELECT id AS prediction_id, estudiante_id AS student_id, fecha_prediccion AS "at",
         lag(score_riesgo) OVER (PARTITION BY estudiante_id ORDER BY fecha_prediccion, id) AS prev_score,
         score_riesgo AS score
  FROM risk_predictions WHERE score_riesgo IS NOT NULL AND estudiante_id IS NOT NULL)
SELECT prediction_id, student_id, "at", prev_score, score,
       {_LEVEL.format(s='prev_score')} AS prev_level, {_LEVEL.format(s='score')} AS level,
       CASE WHEN {_RANK.format(s='score')} > {_RANK.format(s='prev_score')} THEN 'up' ELSE 'down' END
         AS direction
FROM p
WHERE prev_score IS NOT NULL AND {_LEVEL.format(s='prev_score')} <> {_LEVEL.format(s='score')}
"""

# Consistency rules between stored risk and sequence analytics.
COHERENCE_RULES = [
    ("trend_risk_contradiction", "info", "monitor"),
    ("lstm_anomaly_not_flagged", "warning", "escalate_risk"),
]


def coherence_violations(spark: SparkSession, data_dir: str, anomaly_cut: float = 0.8) -> DataFrame:
    """Students whose latest risk level contradicts their trend or anomaly score."""
    latest = latest_scores(spark, data_dir).select(
        "student_id", rules.risk_level("score_riesgo").alias("risk_level"))
    points = seq.stored_points(spark, data_dir)
    trend = seq.trend_classification(spark, data_dir, points).select("student_id", "trend_name")
    anomaly = seq.anomaly_scores(spark, data_dir, points=points).select("student_id", "score")
    j = latest.join(trend, "student_id").join(anomaly, "student_id")
    fired = F.array_compact(F.array(
        F.when((F.col("trend_name") == "improving") & (F.col("risk_level") == "alto"),
               F.struct(*[F.lit(x).alias(k) for x, k in
                          zip(COHERENCE_RULES[0], ["rule", "severity", "action"])])),
        F.when((F.col("score") >= anomaly_cut) & (F.col("risk_level") != "alto"),
               F.struct(*[F.lit(x).alias(k) for x, k in
                          zip(COHERENCE_RULES[1], ["rule", "severity", "action"])]))))
    return j.select("student_id", "risk_level", F.explode(fired).alias("r")).select(
        "student_id", "r.rule", "r.severity", "r.action", "risk_level")


def risk_backtest(spark: SparkSession, data_dir: str, fail_below: float = 50.0,
                  risk_cut: float = 0.5) -> DataFrame:
    """Binary metrics of stored risk scores against the mean of each student's later grades.

    No student's grades are gathered or sorted in one task.  Per student,
    only the scoring times are collected (one per scoring run, so bounded by
    time, not by data volume).  Each grade is tagged with c = the number of
    that student's scorings strictly before it; a scoring at time t with
    m = scorings at or before t precedes exactly the grades with c >= m.
    Grades are summed per (student, c) -- partial aggregates -- and each
    scoring adds up the few tags at or above its m.
    """
    preds = read_table(spark, data_dir, "risk_predictions").filter(
        F.col("score_riesgo").isNotNull() & F.col("estudiante_id").isNotNull()) \
        .select(F.col("estudiante_id").alias("student_id"), "fecha_prediccion", "score_riesgo")
    times = preds.groupBy("student_id").agg(F.collect_list("fecha_prediccion").alias("times"))
    grades = seq.sequence_facts(spark, data_dir).select("student_id", "grade", "fecha_calificacion")
    tagged = grades.join(times, "student_id").select(
        "student_id", "grade",
        F.size(F.filter("times", lambda x: x < F.col("fecha_calificacion"))).alias("c"))
    per_tag = tagged.groupBy("student_id", "c").agg(F.sum("grade").alias("s"), F.count(F.lit(1)).alias("k"))
    tags = per_tag.groupBy("student_id").agg(F.collect_list(F.struct("c", "s", "k")).alias("tags"))
    scored = preds.join(times, "student_id").join(tags, "student_id").select(
        "score_riesgo", F.size(F.filter("times", lambda x: x <= F.col("fecha_prediccion"))).alias("m"), "tags")
    later = F.filter("tags", lambda t: t["c"] >= F.col("m"))
    total = F.aggregate(later, F.lit(0.0), lambda acc, t: acc + t["s"])
    count = F.aggregate(later, F.lit(0).cast("long"), lambda acc, t: acc + t["k"])
    with_later = scored.select("score_riesgo", total.alias("s"), count.alias("n")).filter(F.col("n") > 0)
    outcome = with_later.select(
        (seq.safe_div(F.col("s"), F.col("n")) < fail_below).cast("int").alias("actual"),
        (F.col("score_riesgo") >= risk_cut).cast("int").alias("predicted"))
    return binary_metrics(outcome, "actual", "predicted")


def binary_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """accuracy, precision, recall, f1 and confusion counts (positive class 1; 0 on 0/0)."""
    a, p = F.col(actual), F.col(predicted)
    c = df.agg(F.count(F.when((a == 1) & (p == 1), 1)).cast("double").alias("tp"),
               F.count(F.when((a == 0) & (p == 1), 1)).cast("double").alias("fp"),
               F.count(F.when((a == 0) & (p == 0), 1)).cast("double").alias("tn"),
               F.count(F.when((a == 1) & (p == 0), 1)).cast("double").alias("fn"))

    def ratio(num, den):
        return F.coalesce(seq.safe_div(num, den), F.lit(0.0))

    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    m = c.select(ratio(tp + tn, n).alias("accuracy"), precision.alias("precision"),
                 recall.alias("recall"),
                 ratio(2 * precision * recall, precision + recall).alias("f1"),
                 "tp", "fp", "tn", "fn", n.alias("n"))
    names = ["accuracy", "precision", "recall", "f1", "tp", "fp", "tn", "fn", "n"]
    stack = "stack({k}, {pairs}) as (metric, value)".format(
        k=len(names), pairs=", ".join(f"'{x}', `{x}`" for x in names))
    return m.selectExpr(stack)


RISK_BACKTEST_SQL = """
WITH g AS (
  SELECT a.estudiante_id AS student_id, gr.puntaje, gr.fecha_calificacion
  FROM grades gr JOIN assignments a ON gr.trabajo_id = a.id
  WHERE a.estudiante_id IS NOT NULL AND gr.puntaje IS NOT NULL AND gr.fecha_calificacion IS NOT NULL),
r AS (
  SELECT p.id, p.score_riesgo, avg(g.puntaje) AS later_mean
  FROM risk_predictions p JOIN g ON g.student_id = p.estudiante_id
                              AND g.fecha_calificacion > p.fecha_prediccion
  WHERE p.score_riesgo IS NOT NULL AND p.estudiante_id IS NOT NULL
  GROUP BY p.id, p.score_riesgo),
x AS (SELECT (later_mean < 50)::INT AS actual, (score_riesgo >= 0.5)::INT AS predicted FROM r),
c AS (SELECT count(*) FILTER (WHERE actual = 1 AND predicted = 1)::DOUBLE AS tp,
             count(*) FILTER (WHERE actual = 0 AND predicted = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE actual = 0 AND predicted = 0)::DOUBLE AS tn,
             count(*) FILTER (WHERE actual = 1 AND predicted = 0)::DOUBLE AS fn FROM x),
m AS (SELECT *, tp + fp + tn + fn AS n,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec FROM c)
SELECT 'accuracy' AS metric, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS value FROM m
UNION ALL SELECT 'precision', prec FROM m
UNION ALL SELECT 'recall', rec FROM m
UNION ALL SELECT 'f1', CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END FROM m
UNION ALL SELECT 'tp', tp FROM m UNION ALL SELECT 'fp', fp FROM m
UNION ALL SELECT 'tn', tn FROM m UNION ALL SELECT 'fn', fn FROM m
UNION ALL SELECT 'n', n FROM m
"""


CLASS_DISTRIBUTION_SQL = "WITH snap AS (" + _snapshot_sql() + f"""),
l AS (
  SELECT 'career' AS label_set, ({_CAREER_CASE})::INTEGER AS class_id FROM snap
  UNION ALL SELECT 'trend', ({_TREND_STATS_CASE})::INTEGER FROM snap)
SELECT label_set, class_id,
       CASE WHEN label_set = 'career' THEN {_CAREER_NAME.format(c='class_id')}
            ELSE {_TREND_NAME.format(c='class_id')} END AS class_name,
       count(*)::BIGINT AS count,
       (count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY label_set))::DOUBLE AS percent
FROM l GROUP BY label_set, class_id
"""


def _trend_labels_sql() -> str:
    return ("WITH snap AS (" + _snapshot_sql() + "),\ntc AS (" + TREND_CLASSIFICATION_SQL + ")\n"
            "SELECT snap.student_id, coalesce(tc.trend_id, 1)::INTEGER AS trend_id,\n"
            "       coalesce(tc.trend_name, 'stable') AS trend_name\n"
            "FROM snap LEFT JOIN tc ON tc.student_id = snap.student_id")


TREND_LABELS_SQL = _trend_labels_sql()


def _coherence_sql() -> str:
    return ("WITH " + _LATEST_SQL + ",\ntc AS (" + TREND_CLASSIFICATION_SQL + "),\nan AS (" + ANOMALY_SCORES_SQL
            + """),
j AS (
  SELECT latest.student_id, """ + _LEVEL.format(s="latest.score_riesgo") + """ AS risk_level,
         tc.trend_name, an.score
  FROM latest JOIN tc ON tc.student_id = latest.student_id JOIN an ON an.student_id = latest.student_id)
SELECT student_id, 'trend_risk_contradiction' AS rule, 'info' AS severity, 'monitor' AS action, risk_level
FROM j WHERE trend_name = 'improving' AND risk_level = 'alto'
UNION ALL
SELECT student_id, 'lstm_anomaly_not_flagged', 'warning', 'escalate_risk', risk_level
FROM j WHERE score >= 0.8 AND risk_level <> 'alto'
""")


COHERENCE_VIOLATIONS_SQL = _coherence_sql()
