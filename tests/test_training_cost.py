"""Trainings and scorings do each row's expensive work once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aulytics.models import clustering


@pytest.fixture
def students(spark):
    """Sixty students whose aggregates and grades differ."""
    n = F.col("student_id")
    return spark.range(60).select(F.col("id").alias("student_id")).select(
        n, *[(n * (i + 3) % 17 + n % 3 * 30).cast("double").alias(c) for i, c in enumerate(clustering.FEATURES)])


def test_kmeans_keeps_its_own_points_between_iterations(spark, students, monkeypatch, tmp_path):
    fit, cached = clustering.KMeans.fit, []

    def watched(self, data, *params):
        cached.append(data.storageLevel.useMemory)  # KMeans then converts all rows anew in every iteration
        return fit(self, data, *params)

    monkeypatch.setattr(clustering.KMeans, "fit", watched)
    monkeypatch.setattr(clustering, "STARTS", 2)
    monkeypatch.setattr(clustering, "stored_training_snapshot", lambda *_: students)
    meta = clustering.fit_clusters(spark, str(tmp_path))
    assert len(meta["centroids"]) == clustering.K
    assert cached == [False, False]
