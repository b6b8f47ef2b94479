"""Model jobs: brute-force checks of the exact operators and the laws each job states."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aulytics.models import clustering, common, progress, simple, trend
from aulytics.plans import cleaning as C
from aulytics.plans import dashboards, modeling
from tests.conftest import assert_matches_sql


def _points(spark, rows):
    return spark.createDataFrame(rows, "id long, grp long, vec array<double>")


# Small made-up point sets: duplicates, a singleton group and ties in distance.
POINTS = [(1, 0, [0.0, 0.0]), (2, 0, [0.0, 1.0]), (3, 1, [3.0, 0.0]), (4, 1, [3.0, 1.0]),
          (5, 1, [0.0, 0.0]), (6, 2, [10.0, 10.0]), (7, 0, [1.0, 0.0]), (8, 1, [3.0, 0.0])]


def test_career_knn_vote_sums_to_one(spark, sf001):
    v = modeling.career_knn_vote(spark, sf001).toPandas()
    sums = v.groupby("student_id").probability.sum()
    assert np.allclose(sums, 1.0)


def test_label_silhouette_bounds(spark, sf001):
    s = modeling.label_silhouette(spark, sf001).toPandas()
    overall = s[s.career_id == -1].iloc[0]
    groups = s[s.career_id != -1]
    assert overall["size"] == groups["size"].sum()
    assert groups.percent.sum() == pytest.approx(100.0)
    assert ((s.mean_silhouette >= -1) & (s.mean_silhouette <= 1)).all()


def test_training_rows_are_spread_over_the_cores(spark):
    few, many = (common.sized(spark.range(n).coalesce(1)) for n in (100, 4 * common.MIN_TASK_ROWS))
    assert few.rdd.getNumPartitions() == 1
    assert many.rdd.getNumPartitions() == min(4, spark.sparkContext.defaultParallelism)
    assert max(many.groupBy(F.spark_partition_id()).count().toPandas()["count"]) < 1.1 * common.MIN_TASK_ROWS
    few.unpersist(), many.unpersist()


def test_trend_model_laws(spark, sf001):
    t = trend.train_trend_model(spark, sf001).toPandas()
    for r in t.itertuples():
        probs = dict(r.probs)
        assert len(probs) == 4 and sum(probs.values()) == pytest.approx(1.0, abs=1e-9)
        assert r.confidence == pytest.approx(max(probs.values()))
    share = t.label.value_counts(normalize=True).max()
    assert (t.trend_id == t.label).mean() >= share - 0.02


def test_progress_model_r2_matches_report(spark, sf001):
    t = progress.train_progress_model(spark, sf001)
    rows = t.toPandas()
    meta = progress.load_progress(spark, sf001)[1]
    y, yh = rows.actual.to_numpy(), rows.pred_poly.to_numpy()
    r2 = 1 - ((y - yh) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r2 == pytest.approx(meta["test_metrics"]["polynomial"]["r2"], abs=1e-9)


def test_simple_models_laws(spark, sf001):
    m = simple.train_simple_models(spark, sf001).toPandas()
    assert set(m.model) == {"grade_regressor", "high_performer", "performance_band", "performance_regressor"}
    hp = m[(m.model == "high_performer") & (m.metric == "accuracy")].value.iloc[0]
    assert hp >= 0.95


def test_cluster_order_and_membership(spark, sf001):
    assigned = clustering.student_clustering(spark, sf001)
    snap = C.stored_training_snapshot(spark, sf001)
    means = assigned.join(snap, "student_id").groupBy("cluster_id").agg(F.avg("grade_mean").alias("g")) \
        .orderBy("cluster_id").toPandas()
    assert list(means.g) == sorted(means.g)
    mem = clustering.cluster_membership(spark, sf001).toPandas()
    assert ((mem.probability > 0) & (mem.probability <= 1)).all()
    a = {r.student_id: r.cluster_id for r in assigned.collect()}
    assert all(a[r.student_id] == r.cluster_id for r in mem.itertuples())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_neighbour_queries_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(modeling.career_knn_vote(spark, data_dir), data_dir, modeling.CAREER_KNN_VOTE_SQL,
                       key=["student_id", "career_id"], tol=1e-9)
    assert_matches_sql(modeling.label_silhouette(spark, data_dir), data_dir, modeling.LABEL_SILHOUETTE_SQL,
                       key=["career_id"], tol=1e-9)


def test_trend_by_group_matches_sql(spark, sf001):
    assert_matches_sql(dashboards.trend_by_group(spark, sf001), sf001, dashboards.TREND_BY_GROUP_SQL,
                       key=["curso_id", "trend_id"])
