"""Versioned snapshots, the model registry and published predictions."""

import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from aulytics.models import registry
from aulytics.plans import cleaning, modeling, publishing
from aulytics.session import checkpoint_root
from aulytics.sources.versions import SnapshotVersions
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("keep", [0, 1, 2, 5])
def test_dropped_versions_leave_nothing(spark, sf0001, keep):
    rows = cleaning.drop_old_snapshots(spark, sf0001, keep).orderBy("version").collect()
    assert [(r.version, r.present) for r in rows] == [(v, v > 3 - keep) for v in (1, 2, 3)]
    assert all((r.row_count > 0 and r.n_features == 11) if r.present else r.row_count == r.n_features == 0 for r in rows)


def test_readers_survive_new_versions(spark, sf0001):
    root = f"{checkpoint_root(spark)}/versions-{uuid.uuid4().hex}"
    versions = SnapshotVersions(spark, root)
    with pytest.raises(FileNotFoundError):
        versions.load()
    assert versions.write(spark.range(3).toDF("student_id"), []) == 1
    reader = versions.load()
    assert versions.write(spark.range(5).toDF("student_id"), []) == 2
    assert reader.count() == 3 and versions.load().count() == 5
    later = SnapshotVersions(spark, root)  # another job drops nothing that it didn't write
    later.drop_old(0)
    assert later.load(1).count() == 3
    versions.drop_old()
    versions.drop_old()
    with pytest.raises(FileNotFoundError):
        versions.load(1)
    assert versions.load().count() == 5


def test_new_grades_reach_the_stored_snapshot(spark, sf0001, tmp_path):
    data_dir = str(tmp_path)
    for table in cleaning.SNAPSHOT_SOURCES:
        shutil.copyfile(f"{sf0001}/{table}.parquet", f"{data_dir}/{table}.parquet")
    first = cleaning.stored_training_snapshot(spark, data_dir)
    assert cleaning.stored_training_snapshot(spark, data_dir).inputFiles() == first.inputFiles()
    grades = spark.read.parquet(f"{sf0001}/grades.parquet").withColumn("puntaje", F.lit(77.0))
    grades.coalesce(1).write.parquet(str(tmp_path / "new"))
    shutil.copyfile(next((tmp_path / "new").glob("*.parquet")), f"{data_dir}/grades.parquet")
    assert_matches_sql(cleaning.stored_training_snapshot(spark, data_dir), data_dir, cleaning.TRAINING_SNAPSHOT_SQL, key=["student_id"])
    assert first.count() > 0


def test_registry_keeps_the_latest_row(spark, sf0001):
    place = f"{sf0001}/{uuid.uuid4().hex}"
    assert registry.registered(spark, place).count() == 0
    registry.register(spark, place, "m", ["a"], {"linear": {"r2": 0.5}}, "one")
    registry.register(spark, place, "m", ["a", "b"], {"r2": 0.7, "mse": None}, "two")
    (row,) = registry.registered(spark, place).collect()
    assert (row.model, row.features, row.metrics, row.path) == ("m", ["a", "b"], {"r2": 0.7}, "two")


def test_every_saved_model_is_listed_and_loads(spark, sf0001, monkeypatch):
    rows = {r.model: r for r in modeling.model_registry(spark, sf0001).collect()}
    assert set(rows) == {"risk", "career", "trend", "progress", "clustering", "grade_regressor", "high_performer", "performance_band", "performance_regressor"}
    assert len({r.path for r in rows.values()}) == 9 and all(r.metrics and r.features for r in rows.values())
    monkeypatch.setattr(modeling.risk, "fit_risk", lambda *a, **k: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        modeling.train_risk_model(spark, sf0001)
    assert {r.model: r for r in modeling.model_registry(spark, sf0001).collect()} == rows


def test_publishing_twice_replaces_rows(spark, sf0001):
    first = publishing.publish_predictions(spark, sf0001).toPandas()
    again = publishing.publish_predictions(spark, sf0001).toPandas()
    key = ["tabla", "estudiante_id", "ranking"]
    assert len(first) == len(again) == len(again.drop_duplicates(key))
    students = {r.student_id for r in cleaning.stored_training_snapshot(spark, sf0001).collect()}
    assert all(set(g.estudiante_id) == students for _, g in again.groupby("tabla")) and again.tabla.nunique() == 4


def test_published_careers_are_scored_once(spark, sf0001):
    modeling.ensure_models(spark, sf0001)
    careers = publishing.predictions(spark, sf0001)["prediccion_carrera"]
    assert careers._jdf.queryExecution().executedPlan().toString().count("products(") == 1  # the kernel features
    rows = careers.toPandas()
    assert len(rows) and (rows.confianza == rows.groupby("estudiante_id").compatibilidad.transform("max")).all()


def test_impossible_predictions_are_not_written(spark):
    rows = spark.createDataFrame([(1, 0.5, "medio", 0.0), (2, 1.5, "alto", 1.0), (3, None, "alto", 1.0)],
                                 "estudiante_id long, score_riesgo double, nivel_riesgo string, confianza double")
    with pytest.raises(ValueError, match="2 rows break 'score_riesgo between 0 and 1'"):
        publishing.check_predictions("prediccion_riesgo", rows)
    publishing.check_predictions("prediccion_riesgo", rows.limit(1))
