"""The mid-year model: nothing that happens later reaches its features."""

import duckdb
import pytest
from pyspark.sql import functions as F

from aulytics.models import early_warning
from aulytics.sources import loaders
from aulytics.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_students_labels_and_scores(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.student_id: r for r in early_warning.early_warning_model(spark, data_dir, trees=30).collect()}
    want = duckdb.execute(f"""
        WITH g AS (SELECT estudiante_id AS s, puntaje, fecha_calificacion AS t, g.created_at AS entered
                   FROM '{data_dir}/grades.parquet' g JOIN '{data_dir}/assignments.parquet' a ON g.trabajo_id = a.id WHERE estudiante_id IS NOT NULL),
        d AS (SELECT min(fecha_calificacion)::DATE AS first, max(fecha_calificacion)::DATE AS last FROM '{data_dir}/grades.parquet'),
        c AS (SELECT (first + ((last - first) // 2)::INTEGER)::TIMESTAMP AS cut FROM d)
        SELECT s, avg(puntaje) FILTER (t <= cut AND entered <= cut) AS known, avg(puntaje) FILTER (t > cut) AS later
        FROM g, c GROUP BY s HAVING known IS NOT NULL AND later IS NOT NULL""").fetchall()
    assert set(got) == {s for s, _, _ in want}
    for s, known, later in want:
        assert got[s].known_mean == pytest.approx(known) and got[s].label == int(later < 50) and 0 <= got[s].p_fail <= 1
    means = [[r.p_fail for r in got.values() if r.label == k] for k in (0, 1)]
    assert min(map(len, means)) < 20 or sum(means[1]) / len(means[1]) > sum(means[0]) / len(means[0])
    assert early_warning.FailureModel.load(spark, early_warning.job_dir(spark, data_dir, "models/early_warning")).forest is not None


def test_later_rows_change_no_feature(spark, sf0001):
    cut = F.timestamp_micros(F.lit(early_warning.mid_year(read_table(spark, sf0001, "grades"))))
    facts = [loaders.grade_facts(spark, sf0001), loaders.attendance_facts(spark, sf0001), loaders.activity_facts(spark, sf0001)]
    later = [F.greatest("fecha_calificacion", "created_at") > cut, F.col("fecha_asistencia") > cut, F.col("fecha_hora") > cut]
    changed = [facts[0].withColumn("grade", F.when(later[0], F.col("grade") * 0 + 1).otherwise(F.col("grade"))), facts[1].where(~later[1]),
               facts[2].withColumn("duracion_minutos", F.when(later[2], 1e6).otherwise(F.col("duracion_minutos")))]
    one, two = (early_warning.rows_at(cut, *f).drop("label") for f in (facts, changed))
    assert one.count() > 0 and {r.student_id: r for r in one.collect()} == {r.student_id: r for r in two.collect()}


def test_one_label_gives_a_constant(spark):
    rows = spark.createDataFrame([(k, 0, k % 5, *[float(k)] * len(early_warning.FEATURES)) for k in range(10)],
                                 ["student_id", "label", "part", *early_warning.FEATURES])
    assert {r.p_fail for r in early_warning.scored_by_others(rows).collect()} == {0.0}
