"""Streaming jobs: final results equal the batch definitions, across restarts and replays.

Each source table is cut into chunk files in a landing folder, the stream is
run on the first chunks, stopped, and resumed after the rest land.
"""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from aulytics.plans import features as PF
from aulytics.plans import rules as R
from aulytics.streaming import jobs
from tests.conftest import assert_matches_sql


def _chunks(table_file: str, n: int, order: list[int] | None = None) -> list:
    t = pq.read_table(table_file)
    size = -(-t.num_rows // n)
    parts = [t.slice(i * size, size) for i in range(n)]
    if order is not None:
        parts = [parts[i] for i in order]
    return parts


def _land(parts, folder: str, start: int = 0):
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(parts):
        pq.write_table(p, os.path.join(folder, f"part-{start + i:04d}.parquet"))


@pytest.fixture()
def scratch():
    d = tempfile.mkdtemp(prefix="aulytics-stream-")
    yield d
    shutil.rmtree(d, ignore_errors=True)


def _two_phase(run, table_file, scratch, n=6, order=None):
    landing = os.path.join(scratch, "landing")
    parts = _chunks(table_file, n, order)
    _land(parts[: n // 2], landing)
    run(landing, os.path.join(scratch, "out")).count()
    _land(parts[n // 2:], landing, start=n // 2)
    return run(landing, os.path.join(scratch, "out"))


def test_learning_minutes_stream_any_order(spark, odd, scratch):
    def run(src, out):
        return jobs.activity_stream_learning_minutes(spark, odd, source=src, out_dir=out, max_files_per_trigger=1)
    got = _two_phase(run, os.path.join(odd, "activity.parquet"), scratch)
    assert_matches_sql(got, odd, jobs.LEARNING_MINUTES_SQL, key=["student_id", "day"])


def test_learning_minutes_stream_with_watermark(spark, sf001, scratch):
    # The sf0.01 log is in arrival order with at most 10 days of lateness.
    def run(src, out):
        return jobs.activity_stream_learning_minutes(spark, sf001, source=src, out_dir=out,
                                                     max_files_per_trigger=1, max_lateness="11 days")
    got = _two_phase(run, os.path.join(sf001, "activity.parquet"), scratch)
    assert_matches_sql(got, sf001, jobs.LEARNING_MINUTES_SQL, key=["student_id", "day"])


def test_attendance_stream(spark, sf001, scratch):
    def run(src, out):
        return jobs.attendance_stream_daily(spark, sf001, source=src, out_dir=out, max_files_per_trigger=1)
    got = _two_phase(run, os.path.join(sf001, "attendance.parquet"), scratch)
    assert_matches_sql(got, sf001, jobs.ATTENDANCE_DAILY_SQL, key=["day"])


def test_attendance_stream_with_watermark(spark, sf001, scratch):
    # Records are stored in time order; a retaken record follows within two hours.
    def run(src, out):
        return jobs.attendance_stream_daily(spark, sf001, source=src, out_dir=out, max_files_per_trigger=1,
                                            max_lateness="1 day")
    got = _two_phase(run, os.path.join(sf001, "attendance.parquet"), scratch)
    assert_matches_sql(got, sf001, jobs.ATTENDANCE_DAILY_SQL, key=["day"])


def test_risk_alert_stream_out_of_order(spark, odd, scratch):
    def run(src, out):
        return jobs.risk_alert_stream(spark, odd, source=src, out_dir=out, max_files_per_trigger=1)
    # Later scorings land before earlier ones.
    got = _two_phase(run, os.path.join(odd, "risk_predictions.parquet"), scratch, order=[5, 3, 4, 0, 2, 1])
    assert_matches_sql(got, odd, R.RISK_CHANGE_ALERTS_SQL, key=["prediction_id"])


def test_incremental_features_restart_and_replay(spark, odd, scratch):
    landing = {t: os.path.join(scratch, t) for t in ("grades", "attendance", "activity")}
    parts = {t: _chunks(os.path.join(odd, f"{t}.parquet"), 4) for t in landing}
    out = os.path.join(scratch, "out")

    def run():
        return jobs.student_features_incremental(spark, odd, sources=landing, out_dir=out,
                                                 max_files_per_trigger=1)
    for t in landing:
        _land(parts[t][:2], landing[t])
    first = run().toPandas().sort_values("student_id").reset_index(drop=True)
    again = run().toPandas().sort_values("student_id").reset_index(drop=True)
    assert first.equals(again)
    for t in landing:
        _land(parts[t][2:], landing[t], start=2)
    got = run()
    assert_matches_sql(got, odd, PF.STUDENT_FEATURES_SQL, key=["student_id"], tol=1e-9)


def test_risk_upsert_idempotent(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    parts = _chunks(os.path.join(odd, "risk_predictions.parquet"), 5, order=[4, 2, 0, 3, 1])
    _land(parts, landing)
    # The same batch delivered a second time.
    _land(parts[:1], landing, start=10)
    got = jobs.risk_predictions_upsert(spark, odd, source=landing, out_dir=out, max_files_per_trigger=1)
    assert_matches_sql(got, odd, jobs.CURRENT_RISK_SQL, key=["student_id"])


# Made-up grade sequences with hand-computed verdicts.
SEQUENCES = {1: [80.0, 20.0], 2: [0.0, 50.0], 3: [20.0, 60.0], 4: [70.0, 70.0, 70.0], 5: [7.0]}


@pytest.mark.parametrize("skew_safe", [False, True])
def test_anomaly_edge_cases(spark, skew_safe):
    import datetime as dt
    from aulytics.operators import sequences as seq
    rows = [(sid, sid * 100 + i, g, dt.datetime(2025, 1, 1) + dt.timedelta(days=i))
            for sid, gs in SEQUENCES.items() for i, g in enumerate(gs)]
    facts = spark.createDataFrame(rows, "student_id long, grade_id long, grade double, fecha_calificacion timestamp")
    out = {r.student_id: r for r in
           seq.anomaly_columns(seq.sequence_summary(seq.sequence_points(facts, 1.0, skew_safe))).collect()}
    assert set(out) == {1, 2, 3, 4}
    assert out[1].spike_down == pytest.approx(0.75) and out[1].is_anomaly and out[1].top_type == "spike_down"
    assert out[2].score == 0.0 and not out[2].is_anomaly
    assert out[3].spike_up == pytest.approx(1.0) and out[3].anomaly_type == "spike_up"
    assert out[4].score == 0.0 and out[4].top_type == "spike_down" and out[4].action == "escalate_risk"
    assert out[4].anomaly_type is None
