"""Rules that compare stored risk with the course of a student's grades."""

from __future__ import annotations

import datetime as dt

import pytest

from aulytics.operators import sequences as seq
from aulytics.plans import rules
from aulytics.sources.tables import SCHEMAS


@pytest.fixture
def stored(spark, tmp_path):
    """Students 1 (improving), 2 (last grade collapses), 3 (one grade) and 4 (never scored), with incomplete and repeated rows among theirs."""
    at = [dt.datetime(2024, 1, day) for day in range(1, 9)]
    courses = {1: [50.0, 54.0, 58.0, 62.0], 2: [80.0, 80.0, 80.0, 5.0], 3: [70.0], 4: [80.0, 80.0, 5.0], None: [10.0, 90.0]}
    taken = [(student, grade, at[i]) for student, grades in courses.items() for i, grade in enumerate(grades)]
    taken += [(1, None, at[6]), (1, 0.0, None), (2, 80.0, at[0])]
    tables = {
        "assignments": [(i, s, 1, at[0], at[1], 0, "calificado") for i, (s, _, _) in enumerate(taken)],
        "grades": [(i, i, grade, when, at[7]) for i, (_, grade, when) in enumerate(taken)] + [(99, None, 1.0, at[7], at[7])],
        "risk_predictions": [(1, 1, 0.1, 0.9, "m", at[0]), (2, 1, 0.9, 0.9, "m", at[1]), (3, 1, None, 0.9, "m", at[2]), (4, 2, 0.2, 0.9, "m", at[0]),
                             (4, 2, 0.2, 0.9, "m", at[0]), (5, 3, 0.9, 0.9, "m", at[0]), (6, None, 0.9, 0.9, "m", at[0])],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("max_rows", [seq.MAX_ROWS_PER_KEY, 0])
def test_incomplete_and_repeated_rows(spark, stored, monkeypatch, max_rows):
    monkeypatch.setattr(seq.stored_points, "__defaults__", (max_rows,))
    found = {tuple(r) for r in rules.coherence_violations(spark, stored).collect()}
    assert found == {(1, "trend_risk_contradiction", "info", "monitor", "alto"), (2, "lstm_anomaly_not_flagged", "warning", "escalate_risk", "bajo")}


def test_grades_are_shuffled_by_student_once(spark, stored):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = rules.coherence_violations(spark, stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("- Exchange hashpartitioning(student_id") == 1
