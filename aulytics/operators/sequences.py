"""Grade-sequence analytics: trend, progress, inflections, anomalies.

A student's sequence is their grade facts with a score and a grading time,
ordered by (fecha_calificacion, grade id) -- a total order, so results never
depend on partitioning.  Everything is computed from one window pass
(``row_number``/``lag``/``lead`` over ``partitionBy(student_id)``, which only
needs a sort, no collected arrays) followed by one ``groupBy(student_id)``
that reuses the window's partitioning (no second exchange).  When one
student holds more grades than a task should sort, positions come from a
distributed global rank instead, which splits that student across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aulytics.functions import rules
from aulytics.operators.ranking import with_global_rank
from aulytics.sources import loaders
from aulytics.sources.tables import read_table

ANOMALY_TYPES = ("spike_down", "spike_up", "volatility", "drift")
# What the detector recommends for each anomaly type.
ANOMALY_ACTIONS = {"spike_down": "escalate_risk", "spike_up": "monitor",
                   "volatility": "investigate", "drift": "escalate_risk"}


def sequence_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade facts usable in a sequence: score and grading time present."""
    f = loaders.grade_facts(spark, data_dir)
    return f.filter(F.col("grade").isNotNull() & F.col("fecha_calificacion").isNotNull())


# Above this many assignments for one student, positions come from a distributed rank.
MAX_ROWS_PER_KEY = 500_000


def largest_student_load(spark: SparkSession, data_dir: str) -> int:
    """Most assignments held by one student: a cheap probe for a hot key in the grade facts.

    Every grade belongs to an assignment, so one narrow column of the
    assignments table (no join) reveals a student who would dominate a
    per-student sort; the count is partially aggregated.
    """
    a = read_table(spark, data_dir, "assignments").filter(F.col("estudiante_id").isNotNull())
    return a.groupBy("estudiante_id").count().agg(F.max("count")).collect()[0][0] or 0


def sequence_points(facts: DataFrame, divisor: float = 1.0, skew_safe: bool = False) -> DataFrame:
    """Per grade: position ``seq`` (0-based), length ``n``, and neighbours on the given scale.

    The window form sorts each student's grades in one task; ``skew_safe``
    switches to :func:`ranked_sequence_points`, which never does.
    """
    return on_scale(ranked_sequence_points(facts) if skew_safe else window_sequence_points(facts), divisor)


def on_scale(points: DataFrame, divisor: float) -> DataFrame:
    """Sequence points with every grade divided by ``divisor``.

    The order of the grades is the same on every scale, so a query that needs
    two scales divides after the points: Spark then shuffles the grades once.
    """
    if divisor == 1.0:
        return points
    return points.withColumns({c: F.col(c) / F.lit(divisor) for c in ("g", "prev", "prev2", "next")})


def ranked_sequence_points(facts: DataFrame) -> DataFrame:
    """Sequence points without gathering any student in one task.

    Grades are ranked by (student, time, id) with the distributed global
    rank (a range-partitioned sort splits a hot student across tasks);
    neighbours are equi-joins on the unique rank, and each student's first
    rank and length come from partially aggregated ``min``/``count`` joined
    back (AQE splits a skewed join partition).
    """
    pts = facts.select("student_id", "grade_id", "fecha_calificacion", F.col("grade").alias("g"))
    ranked = with_global_rank(pts, [F.col("student_id"), F.col("fecha_calificacion"), F.col("grade_id")], "r")
    heads = ranked.groupBy("student_id").agg(F.min("r").alias("r0"), F.count(F.lit(1)).alias("n"))

    def shifted(offset: int, name: str) -> DataFrame:
        return ranked.select((F.col("r") + offset).alias("r"), F.col("student_id").alias(f"_s_{name}"),
                             F.col("g").alias(name))

    out = ranked
    for offset, name in ((1, "prev"), (2, "prev2"), (-1, "next")):
        out = out.join(shifted(offset, name), "r", "left")
    out = out.join(heads, "student_id")

    def same(name: str) -> F.Column:
        return F.when(F.col(f"_s_{name}") == F.col("student_id"), F.col(name))

    return out.select("student_id", "g", "fecha_calificacion", (F.col("r") - F.col("r0")).alias("seq"), "n",
                      same("prev").alias("prev"), same("prev2").alias("prev2"), same("next").alias("next"))


def window_sequence_points(facts: DataFrame) -> DataFrame:
    """Sequence points from one window pass per student (row_number, lag, lead)."""
    order = Window.partitionBy("student_id").orderBy("fecha_calificacion", "grade_id")
    whole = Window.partitionBy("student_id")
    pts = facts.select("student_id", "grade_id", "fecha_calificacion", F.col("grade").alias("g"))
    return pts.select(
        "student_id", "g", "fecha_calificacion",
        (F.row_number().over(order) - 1).alias("seq"),
        F.count(F.lit(1)).over(whole).alias("n"),
        F.lag("g", 1).over(order).alias("prev"),
        F.lag("g", 2).over(order).alias("prev2"),
        F.lead("g", 1).over(order).alias("next"))


def sequence_summary(points: DataFrame, inflection_threshold: float = 0.5) -> DataFrame:
    """One row per student with every statistic the sequence rules use."""
    g, seq, n = F.col("g"), F.col("seq"), F.col("n")
    half = F.floor(n / 2)
    d_prev, d_next = g - F.col("prev"), F.col("next") - g
    inflect = (seq >= 1) & (seq <= n - 2) & (
        (d_prev * d_next < 0) | (F.abs(d_next - d_prev) > inflection_threshold))
    return points.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(g).alias("mean"),
        F.var_pop(g).alias("var_pop"),
        F.stddev_pop(g).alias("std_pop"),
        F.max(g).alias("max"),
        F.min(g).alias("min"),
        F.coalesce(F.regr_slope(g, seq.cast("double")), F.lit(0.0)).alias("slope_raw"),
        F.max_by(g, seq).alias("last"),
        F.max_by(F.col("prev"), seq).alias("prev_last"),
        F.max(F.when(seq == 1, d_prev)).alias("first_step"),
        F.max_by(d_prev, seq).alias("last_step"),
        F.max_by(g - F.col("prev2"), seq).alias("last_minus_third"),
        F.avg(F.when(seq < half, g)).alias("first_half_mean"),
        F.avg(F.when(seq >= half, g)).alias("second_half_mean"),
        F.avg(F.when(seq < n - 1, g)).alias("mean_before_last"),
        F.sort_array(F.collect_list(F.when(inflect, seq.cast("int")))).alias("inflections"),
        F.count(F.when(inflect, 1)).cast("int").alias("n_inflections"),
        F.sum(F.abs(d_prev)).alias("sum_abs_step"),
        F.sum(d_prev * d_prev).alias("sum_sq_step"),
        F.count(d_prev).alias("n_steps"),
        F.sum(g).alias("sum_g"),
        F.sum(g * g).alias("sum_sq_g"))


def needs_skew_safe(spark: SparkSession, data_dir: str, max_rows_per_key: int = MAX_ROWS_PER_KEY) -> bool:
    """True when one student is too large for the per-student window."""
    return largest_student_load(spark, data_dir) > max_rows_per_key


def summaries(spark: SparkSession, data_dir: str, divisor: float = 1.0,
              inflection_threshold: float = 0.5, max_rows_per_key: int = MAX_ROWS_PER_KEY,
              points: DataFrame | None = None) -> DataFrame:
    """Per-student sequence statistics; the skew-safe form when one student is too large.

    Callers that need statistics on two scales pass the same ``points``, as stored, to both.
    """
    if points is None:
        points = stored_points(spark, data_dir, max_rows_per_key)
    return sequence_summary(on_scale(points, divisor), inflection_threshold)


def stored_points(spark: SparkSession, data_dir: str, max_rows_per_key: int = MAX_ROWS_PER_KEY) -> DataFrame:
    """Sequence points of all grades on the stored scale, in the form that suits the largest student."""
    return sequence_points(sequence_facts(spark, data_dir), skew_safe=needs_skew_safe(spark, data_dir, max_rows_per_key))


def trend_columns(s: DataFrame) -> DataFrame:
    """slope, variance, direction, momentum and mean with the short-sequence rules."""
    n = F.col("n")
    slope = F.when(n >= 2, F.col("slope_raw")).otherwise(0.0)
    variance = F.when(n >= 2, F.col("var_pop")).otherwise(0.0)
    direction = (F.when(n >= 3, F.col("last_minus_third"))
                  .when(n == 2, F.col("last") - F.col("prev_last")).otherwise(0.0))
    momentum = F.when(n >= 3, F.col("last_step") - F.col("first_step")).otherwise(0.0)
    return s.select("*", slope.alias("slope"), variance.alias("variance"),
                    direction.alias("direction"), momentum.alias("momentum"))


def grade_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's grades as one array in grading order, with count and time span."""
    f = sequence_facts(spark, data_dir)
    agg = f.groupBy("student_id").agg(
        F.sort_array(F.collect_list(F.struct("fecha_calificacion", "grade_id", "grade"))).alias("_s"),
        F.count(F.lit(1)).alias("n"),
        F.min("fecha_calificacion").alias("first_at"),
        F.max("fecha_calificacion").alias("last_at"))
    return agg.select("student_id", F.transform("_s", lambda x: x["grade"]).alias("grades"),
                      "n", "first_at", "last_at")


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """slope, population variance, direction, momentum, mean on the stored scale."""
    t = trend_columns(summaries(spark, data_dir))
    return t.select("student_id", "n", "slope", "variance", "direction", "momentum",
                    F.col("mean").alias("mean_grade"))


def trend_classification(spark: SparkSession, data_dir: str, points: DataFrame | None = None) -> DataFrame:
    """Trend class from the features of the sequence on the 0-10 scale."""
    t = trend_columns(summaries(spark, data_dir, divisor=10.0, points=points))
    cls = rules.trend_class("slope", "variance", "direction")
    return t.select("student_id", "slope", "variance", "direction", cls.alias("trend_id")) \
            .withColumn("trend_name", rules.name_of("trend_id", rules.TRENDS))


def trend_class_alt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend class with the looser second rule set (n < 2 is stable)."""
    t = trend_columns(summaries(spark, data_dir, divisor=10.0))
    cls = F.when(F.col("n") < 2, F.lit(1)).otherwise(
        rules.trend_class("slope", "variance", "direction", var_limit=2.0, slope_limit=0.1,
                          dir_limit=0.5)).cast("int")
    return t.select("student_id", cls.alias("trend_id")) \
            .withColumn("trend_name", rules.name_of("trend_id", rules.TRENDS))


PROGRESS_STATUS = [(0.2, "rapid_improvement"), (0.05, "steady_improvement")]


def progress_profile(spark: SparkSession, data_dir: str, inflection_threshold: float = 0.5) -> DataFrame:
    """Grade summary, learning rate, acceleration, inflections and status on the 0-10 scale."""
    t = trend_columns(summaries(spark, data_dir, 10.0, inflection_threshold))
    lr = F.col("slope")
    status = (F.when(lr > 0.2, "rapid_improvement").when(lr > 0.05, "steady_improvement")
               .when(lr < -0.2, "significant_decline").when(lr < -0.05, "gradual_decline")
               .otherwise("stable"))
    return t.select("student_id", "n", F.col("mean").alias("mean_grade"),
                    F.col("max").alias("max_grade"), F.col("min").alias("min_grade"),
                    F.col("std_pop").alias("std_dev"), lr.alias("learning_rate"),
                    F.col("momentum").alias("acceleration"), "n_inflections", status.alias("status"))


def inflection_points(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Turning points of each sequence (0-10 scale); students without any are absent."""
    s = summaries(spark, data_dir, 10.0, threshold)
    return (s.filter((F.col("n") >= 3) & (F.col("n_inflections") > 0))
             .select("student_id", F.col("inflections").alias("positions"), "n_inflections"))


def safe_div(num: F.Column, den: F.Column) -> F.Column:
    """num / den, null when den is 0.

    Guards such as ``when(den != 0, num / den)`` are not enough: a ratio
    used several times is computed once, ahead of the guard, and a zero
    divisor then fails under ANSI arithmetic.
    """
    return num / F.when(den != 0, den)


def anomaly_columns(s: DataFrame, flag_at: float = 0.6) -> DataFrame:
    """The four closed-form sub-scores, the top type and the verdict (n >= 2)."""
    n, c, p = F.col("n"), F.col("last"), F.col("prev_last")
    r = F.abs(safe_div(c - p, p))
    nonzero = p != 0
    spike_down = F.when(nonzero & (c < p) & (r > 0.7), F.least(F.lit(1.0), r)).otherwise(0.0)
    spike_up = F.when(nonzero & (c > p) & (p < 50) & (r > 0.5), F.least(F.lit(1.0), 0.5 * r)) \
                .otherwise(0.0)
    mean = F.col("mean")
    cv = safe_div(F.col("std_pop"), mean)
    volatility = F.when((n >= 3) & (mean > 0) & (cv > 0.3), F.least(F.lit(1.0), cv)).otherwise(0.0)
    a, b = F.col("first_half_mean"), F.col("second_half_mean")
    loss = safe_div(a - b, a)
    drift = F.when((n >= 3) & (a > 0) & (loss > 0.15), F.least(F.lit(1.0), loss)).otherwise(0.0)
    scored = s.filter(n >= 2).select(
        "student_id", spike_down.alias("spike_down"), spike_up.alias("spike_up"),
        volatility.alias("volatility"), drift.alias("drift"))
    score = F.greatest(*[F.col(t) for t in ANOMALY_TYPES])
    top = None
    for t in ANOMALY_TYPES:
        top = F.when(F.col(t) == score, t) if top is None else top.when(F.col(t) == score, t)
    actions = F.create_map(*[x for k, v in ANOMALY_ACTIONS.items() for x in (F.lit(k), F.lit(v))])
    return (scored.withColumn("top_type", top).withColumn("score", score)
                  .withColumn("is_anomaly", F.col("score") >= flag_at)
                  .withColumn("anomaly_type", F.when(F.col("is_anomaly"), F.col("top_type")))
                  .withColumn("action", actions[F.col("top_type")]))


def anomaly_scores(spark: SparkSession, data_dir: str, flag_at: float = 0.6,
                   points: DataFrame | None = None) -> DataFrame:
    return anomaly_columns(summaries(spark, data_dir, points=points), flag_at)


def anomaly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population statistics of sequences with at least two grades (fails when there are none).

    Per-student partial sums are combined globally, so the only global step
    aggregates one row per student.
    """
    s = summaries(spark, data_dir).filter(F.col("n") >= 2)
    tot = s.agg(
        F.count(F.lit(1)).alias("n_sequences"),
        F.sum("n").alias("N"), F.sum("sum_g").alias("S"), F.sum("sum_sq_g").alias("Q"),
        F.avg("std_pop").alias("mean_volatility"),
        F.sum("n_steps").alias("M"), F.sum("sum_abs_step").alias("SA"),
        F.sum("sum_sq_step").alias("SQ"))
    mean_grade = F.col("S") / F.col("N")
    std_grade = F.sqrt(F.greatest(F.lit(0.0), F.col("Q") / F.col("N") - mean_grade * mean_grade))
    mean_change = F.col("SA") / F.col("M")
    std_change = F.sqrt(F.greatest(F.lit(0.0), F.col("SQ") / F.col("M") - mean_change * mean_change))
    out = tot.select(
        F.when(F.col("n_sequences") == 0,
               F.raise_error(F.lit("no grade sequence has at least two grades")))
         .otherwise(F.col("n_sequences")).cast("long").alias("n_sequences"),
        mean_grade.alias("mean_grade"), std_grade.alias("std_grade"), "mean_volatility",
        mean_change.alias("mean_change"), std_change.alias("std_change"))
    return out.withColumn("spike_threshold",
                          F.when(F.col("std_change") > 0, F.col("mean_change") + 2 * F.col("std_change")))


def recent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_columns(summaries(spark, data_dir))


def recent_columns(s: DataFrame) -> DataFrame:
    """Last grade against the mean of all earlier grades (5 % band)."""
    cur, m = F.col("last"), F.col("mean_before_last")
    label = (F.when(F.col("n") < 2, "unknown").when(cur > 1.05 * m, "improving")
              .when(cur < 0.95 * m, "declining").otherwise("stable"))
    return s.select("student_id", "n", cur.alias("current"),
                    F.when(F.col("n") >= 2, F.col("prev_last")).alias("previous"),
                    F.col("mean").alias("mean_grade"), F.col("std_pop").alias("std_grade"),
                    label.alias("recent_trend"))
