"""Fallback paths the stored tables never reach, on small made-up tables."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import types as T
from aulytics.plans.rules import with_binary_target
from aulytics.sources import snapshots
from aulytics.sources.tables import SCHEMAS, check_schema, schema_problems

T0 = dt.datetime(2025, 1, 1)


def _user(i, role, tipo):
    # Made-up user rows.
    return (i, f"user{i}", None, f"u{i}@example.org", role, tipo, T0, T0, 50.0, 90.0, 10.0, 1, 0, 1)


@pytest.fixture()
def tables(spark):
    d = tempfile.mkdtemp(prefix="aulytics-made-up-")

    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(d, f"{name}.parquet"))
    yield d, write
    shutil.rmtree(d, ignore_errors=True)


def _roles():
    return [(1, "estudiante", "web", T0), (2, "student", "api", T0)]


def test_binary_target_median_fallback(spark):
    # Made-up snapshot where every student passes.
    snap = spark.createDataFrame([(1, 60.0), (2, 70.0), (3, 90.0), (4, 95.0)], "student_id long, grade_mean double")
    out = {r.student_id: (r.label, r.threshold_used) for r in with_binary_target(snap).collect()}
    assert {v[1] for v in out.values()} == {80.0}
    assert out == {1: (0, 80.0), 2: (0, 80.0), 3: (1, 80.0), 4: (1, 80.0)}


def test_schema_drift_is_named():
    users = SCHEMAS["users"]
    missing = T.StructType([f for f in users.fields if f.name != "email"])
    retyped = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "id" else f for f in users.fields])
    extra = T.StructType(users.fields + [T.StructField("nickname", T.StringType())])
    assert schema_problems("users", users) == []
    assert "missing column email" in schema_problems("users", missing)[0]
    assert "column id is string" in schema_problems("users", retyped)[0]
    assert "extra column nickname" in schema_problems("users", extra)[0]
    with pytest.raises(ValueError, match="users"):
        check_schema("users", extra)


def test_snapshot_roundtrip_and_freshness(spark):
    path = tempfile.mkdtemp(prefix="aulytics-snapshot-") + "/snap"
    df = spark.createDataFrame([(1, 2.0), (2, 3.0)], "student_id long, grade_mean double")
    meta = snapshots.write_snapshot(df, path, ["grade_mean"])
    assert meta["rows"] == 2 and meta["feature_names"] == ["grade_mean"]
    assert "warning" in meta
    back = snapshots.load_snapshot(spark, path)
    assert sorted(r.student_id for r in back.collect()) == [1, 2]
    created = dt.datetime.fromisoformat(meta["created_at"])
    assert snapshots.is_fresh(spark, path, 24.0, now=created + dt.timedelta(hours=23))
    assert not snapshots.is_fresh(spark, path, 24.0, now=created + dt.timedelta(hours=25))
    assert not snapshots.is_fresh(spark, path + "-missing")
    info = snapshots.snapshot_info(spark, path).collect()[0]
    assert info.rows == 2 and info.size_mb > 0
    shutil.rmtree(os.path.dirname(path), ignore_errors=True)
