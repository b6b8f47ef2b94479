"""Reasons for risk alerts against a plain nested join."""

import datetime as dt

import pytest

from aulytics.plans import alerts
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reasons_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_matches_sql(alerts.risk_alert_reasons(spark, data_dir), data_dir, alerts.RISK_ALERT_REASONS_SQL, key=["prediction_id"]) > 0


def test_facts_on_the_edge_of_a_scoring(spark):
    """Made-up rows: facts at the very time of a scoring belong to it, and a grade entered later does not."""
    day = [dt.datetime(2025, 1, d) for d in range(1, 10)]
    scorings = spark.createDataFrame([(1, 5, 0.1, day[1]), (2, 5, 0.8, day[4]), (3, 5, 0.9, day[4]), (4, None, 0.9, day[1]), (5, 6, None, day[1])],
                                     "id long, estudiante_id long, score_riesgo double, fecha_prediccion timestamp")
    attendance = spark.createDataFrame([(5, 1, day[1]), (5, 0, day[4]), (5, 1, day[5]), (7, 1, day[1])], "student_id long, present int, fecha_asistencia timestamp")
    grades = spark.createDataFrame([(5, 1, 80.0, day[2], day[2]), (5, 2, 30.0, day[3], day[3]), (5, 3, 90.0, day[3], day[6]), (5, 4, None, day[4], day[4])],
                                   "student_id long, grade_id long, grade double, fecha_calificacion timestamp, created_at timestamp")
    activity = spark.createDataFrame([(5, 1, "foro_participacion", day[1]), (5, 2, "foro_participacion", day[4]), (5, 2, "foro_participacion", day[4]),
                                      (5, 3, "login", day[3])], "student_id long, activity_id long, tipo_actividad string, fecha_hora timestamp")
    (row,) = alerts.alert_reasons(scorings, attendance, grades, activity).collect()
    assert (row.prediction_id, row.level, row.attendance_change, row.last_grade, row.participation) == (2, "alto", -100.0, 30.0, 1)
    assert row.reasons == ["attendance_drop", "low_grade"]
