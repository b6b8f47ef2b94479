"""Rule scoring as column expressions (they stay inside whole-stage codegen).

Thresholds and label sets are parameters with the platform's defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulytics.functions.text import stripped_length, word_count


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Risk levels, highest first, with their inclusive lower bounds.
RISK_LABELS = ("alto", "medio", "bajo")
RISK_HIGH, RISK_MEDIUM = 0.70, 0.40


def risk_level(score: Column | str, labels=RISK_LABELS, high=RISK_HIGH, medium=RISK_MEDIUM) -> Column:
    """'alto' when score >= 0.70, 'medio' when >= 0.40, else 'bajo'; null stays null."""
    s = _c(score)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
             .when(s >= high, labels[0]).when(s >= medium, labels[1]).otherwise(labels[2]))


def risk_rank(level: Column | str) -> Column:
    """Order of risk levels: bajo 0 < medio 1 < alto 2."""
    lv = _c(level)
    return F.when(lv == RISK_LABELS[0], 2).when(lv == RISK_LABELS[1], 1).when(lv == RISK_LABELS[2], 0)


def band_confidence(score: Column | str) -> Column:
    """|score - 0.5| * 2 clipped to [0, 1]."""
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.abs(_c(score) - 0.5) * 2))


# Career names by class id, as the career model labels them.
CAREERS = {
    0: "Ingeniería en Sistemas",
    1: "Administración de Empresas",
    2: "Psicología",
    3: "Educación",
    4: "Medicina",
    5: "Derecho",
    6: "Contabilidad",
    7: "Ingeniería Civil",
}
# Career bands on the 0-10 grade scale: lower bound -> class id, highest first.
CAREER_BANDS = [(9.0, 0), (8.5, 4), (8.0, 5), (7.5, 1), (7.0, 2), (6.5, 3), (6.0, 6)]
CAREER_DEFAULT = 7


def career_id(grade_mean_100: Column | str) -> Column:
    """Career class from the grade mean (stored 0-100; bands on 0-10)."""
    g = _c(grade_mean_100) / 10.0
    expr = None
    for bound, cid in CAREER_BANDS:
        expr = F.when(g >= bound, cid) if expr is None else expr.when(g >= bound, cid)
    return expr.otherwise(CAREER_DEFAULT).cast("int")


def name_of(class_id: Column | str, names: dict[int, str]) -> Column:
    """Look a class id up in a small fixed name table."""
    m = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    return m[_c(class_id)]


# Trend classes.
TRENDS = {0: "improving", 1: "stable", 2: "declining", 3: "fluctuating"}


def trend_class(slope: Column | str, variance: Column | str, direction: Column | str,
                var_limit: float = 1.5, slope_limit: float = 0.15, dir_limit: float = 0.3) -> Column:
    """fluctuating when variance > limit; improving / declining by slope and direction; else stable."""
    s, v, d = _c(slope), _c(variance), _c(direction)
    return (F.when(v > var_limit, 3)
             .when((s > slope_limit) & (d > dir_limit), 0)
             .when((s < -slope_limit) & (d < -dir_limit), 2)
             .otherwise(1).cast("int"))


def trend_from_stats(grade_mean_100: Column | str, grade_var_100: Column | str,
                     grade_count: Column | str) -> Column:
    """Training label from aggregates on the 0-10 scale (m = mean/10, v = var/100)."""
    m, v, n = _c(grade_mean_100) / 10.0, _c(grade_var_100) / 100.0, _c(grade_count)
    return (F.when(v > 3.5, 3).when(m >= 8.0, 0).when((m < 6.0) & (n >= 10), 2)
             .otherwise(1).cast("int"))


def performance_bucket(value: Column | str) -> Column:
    """(0,40] -> 0, (40,60] -> 1, (60,100] -> 2, anything else null (right-closed bands)."""
    x = _c(value)
    return (F.when((x > 0) & (x <= 40), 0).when((x > 40) & (x <= 60), 1)
             .when((x > 60) & (x <= 100), 2).cast("int"))


# Question difficulty: Bloom level and question type weights.
BLOOM_LEVELS = {"remember": 0, "understand": 1, "apply": 2, "analyze": 3, "evaluate": 4, "create": 5}
BLOOM_DEFAULT = 2
QUESTION_TYPES = {"verdadero_falso": 0, "opcion_multiple": 1, "respuesta_corta": 2,
                  "respuesta_larga": 3}
TYPE_DEFAULT = 1
DIFFICULTY_CLASSES = [(0.2, "muy_facil"), (0.4, "facil"), (0.6, "media"), (0.8, "dificil")]


def _lookup(value: Column, table: dict[str, int], default: int) -> Column:
    m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[value], F.lit(default))


def question_difficulty(enunciado: Column | str, tipo: Column | str, nivel_bloom: Column | str) -> Column:
    """Struct of text_length, word_count, difficulty, difficulty_class, confidence, reasons."""
    text, t_raw, b_raw = _c(enunciado), _c(tipo), _c(nivel_bloom)
    length = stripped_length(text)
    b = _lookup(F.lower(b_raw), BLOOM_LEVELS, BLOOM_DEFAULT)
    t = _lookup(F.lower(t_raw), QUESTION_TYPES, TYPE_DEFAULT)
    band = (F.when((length < 20) | (length > 300), 0.8)
             .when((length < 50) | (length > 200), 0.6).otherwise(0.4))
    raw = F.lit(0.4) * b / 5 + F.lit(0.3) * band + F.lit(0.3) * t / 3
    d = F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw))
    cls = None
    for bound, name in DIFFICULTY_CLASSES:
        cls = F.when(d < bound, name) if cls is None else cls.when(d < bound, name)
    cls = cls.otherwise("muy_dificil")
    conf = F.lit(0.75) + F.lit(0.25) * F.abs(F.lit(0.5) - d)
    reasons = F.array_compact(F.array(
        F.when(b >= 4, F.concat(F.lit("Nivel Bloom alto ("), b_raw, F.lit(")"))),
        F.when(length > 200, F.lit("Enunciado extenso")),
        F.when(t > 1, F.concat(F.lit("Tipo de pregunta requiere más análisis ("), t_raw, F.lit(")")))))
    reason_text = F.when(F.size(reasons) == 0, F.lit("Dificultad promedio")) \
                   .otherwise(F.array_join(reasons, "; "))
    return F.struct(length.cast("int").alias("text_length"),
                    word_count(text).cast("int").alias("word_count"),
                    F.bround(d, 3).alias("difficulty"), cls.alias("difficulty_class"),
                    F.bround(conf, 3).alias("confidence"), reason_text.alias("reasons"))
