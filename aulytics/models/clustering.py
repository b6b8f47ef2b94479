"""Student clustering: k-means (k = 3, best of 10 starts) on standardized aggregates.

Cluster ids are re-ordered by the mean grade_mean of their members, so id 0
is always the lowest-performing group and the names and expected risks mean
what they say.  Membership of new rows is computed from the saved centroids
with column expressions (three centroids: no join at all).
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.models import common, registry
from aulytics.operators import cleaning, neighbors
from aulytics.operators import features as feat
from aulytics.plans.cleaning import stored_training_snapshot
from aulytics.session import job_dir, path_exists

K = 3
STARTS = 10
# Cluster names and expected risk, from the lowest-performing group up.
CLUSTERS = {0: ("Bajo Desempeño", "alto"), 1: ("Desempeño Medio", "medio"), 2: ("Alto Desempeño", "bajo")}
FEATURES = feat.SNAPSHOT_FEATURES


def _scaled(df: DataFrame, params: dict) -> DataFrame:
    base = df.select("student_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                     for c in FEATURES])
    return base.select("student_id", *[cleaning.standardize_expr(c, params[c]).alias(c) for c in FEATURES])


def _names(cid: F.Column):
    m_name = F.create_map(*[x for k, v in CLUSTERS.items() for x in (F.lit(k), F.lit(v[0]))])
    m_risk = F.create_map(*[x for k, v in CLUSTERS.items() for x in (F.lit(k), F.lit(v[1]))])
    return m_name[cid], m_risk[cid]


def fit_clusters(spark: SparkSession, data_dir: str) -> dict:
    """Fit and save the clustering; returns its metadata (centroids in cluster-id order)."""
    out = job_dir(spark, data_dir, "models/clustering")
    snap = stored_training_snapshot(spark, data_dir)
    filled = snap.select("student_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                         for c in FEATURES])
    params = {r["column_name"]: r.asDict() for r in cleaning.scaling_params(filled, FEATURES).collect()}
    data = common.assemble(_scaled(filled, params), FEATURES).cache()
    data.count()
    starts = [KMeans(k=K, seed=seed, maxIter=100, initMode="k-means||") for seed in range(STARTS)]
    # KMeans keeps its converted points between iterations only when its input isn't itself a cached table.
    points = data.select("features")
    model = min(common.together(partial(s.fit, points) for s in starts), key=lambda m: m.summary.trainingCost)
    assigned = model.transform(data).select("student_id", "prediction")
    order = (assigned.join(snap.select("student_id", "grade_mean"), "student_id")
             .groupBy("prediction").agg(F.avg("grade_mean").alias("g")).orderBy("g").collect())
    remap = {r["prediction"]: i for i, r in enumerate(order)}
    centers = model.clusterCenters()
    centroids = [None] * len(remap)
    for old, new in remap.items():
        centroids[new] = [float(x) for x in centers[old]]
    data.unpersist()
    meta = {"features": FEATURES, "scaling": params, "centroids": centroids, "cost": model.summary.trainingCost,
            "trained_at": common.now_iso()}
    common.write_json(spark, f"{out}/metadata", meta)
    return meta


def load_clusters(spark: SparkSession, data_dir: str) -> dict:
    path = job_dir(spark, data_dir, "models/clustering")
    common.require(spark, f"{path}/metadata", "clustering")
    return common.read_json(spark, f"{path}/metadata")


def has_clusters(spark: SparkSession, data_dir: str) -> bool:
    return path_exists(spark, job_dir(spark, data_dir, "models/clustering") + "/metadata")


def membership(rows: DataFrame, meta: dict) -> DataFrame:
    """Distance to each saved centroid, nearest cluster and membership scores."""
    scaled = _scaled(rows, meta["scaling"])
    dists = []
    for cent in meta["centroids"]:
        sq = None
        for c, v in zip(FEATURES, cent):
            term = (F.col(c) - F.lit(v)) ** 2
            sq = term if sq is None else sq + term
        dists.append(F.sqrt(sq))
    d = F.array(*dists)
    dmin = F.array_min(d)
    out = scaled.select("student_id", d.alias("_d"), dmin.alias("_dmin"))
    out = out.withColumn("_q", F.transform("_d", lambda x: 1 / (1 + x / (F.col("_dmin") + 1e-10))))
    total = F.aggregate("_q", F.lit(0.0), lambda acc, x: acc + x)
    cid = F.array_position("_d", F.col("_dmin")) - 1
    p = F.element_at("_q", cid.cast("int") + 1) / total
    dist = F.col("_dmin")
    return out.select("student_id", cid.cast("int").alias("cluster_id"), p.alias("probability"),
                      dist.alias("distance"),
                      (0.7 * p + 0.3 * F.greatest(F.lit(0.0), 1 - F.least(F.lit(1.0), dist / 10))).alias("confidence"),
                      (2 * p - 1).alias("silhouette_estimate"))


def cluster_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every snapshot student to the saved centroids; logs total / assigned counts."""
    if not has_clusters(spark, data_dir):
        fit_clusters(spark, data_dir)
    meta = load_clusters(spark, data_dir)
    out = membership(stored_training_snapshot(spark, data_dir), meta)
    counts = out.agg(F.count(F.lit(1)).alias("total"), F.count("cluster_id").alias("ok")).collect()[0]
    common.write_json(spark, job_dir(spark, data_dir, "cluster_membership") + "/counts",
                      {"total": counts["total"], "successful": counts["ok"]})
    return out


def student_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the clustering, assign students, and report exact silhouettes per cluster."""
    meta = fit_clusters(spark, data_dir)
    snap = stored_training_snapshot(spark, data_dir)
    assigned = membership(snap, meta).select("student_id", "cluster_id")
    scaled = _scaled(snap, meta["scaling"]).join(assigned, "student_id")
    points = neighbors.prepare(scaled, "student_id", FEATURES, "cluster_id")
    sil = neighbors.silhouette(points).select(F.col("id").alias("student_id"), F.col("s").alias("silhouette"))
    name, risk = _names(F.col("cluster_id"))
    out = assigned.join(sil, "student_id").select("student_id", "cluster_id", name.alias("cluster_name"),
                                                  risk.alias("expected_risk"), "silhouette")
    path = job_dir(spark, data_dir, "models/clustering")
    out.write.mode("overwrite").parquet(f"{path}/assignments")
    stored = spark.read.parquet(f"{path}/assignments")
    stats = cluster_stats(stored)
    stats.write.mode("overwrite").parquet(f"{path}/cluster_stats")
    overall = stored.agg(F.avg("silhouette")).collect()[0][0]
    common.write_json(spark, f"{path}/summary", {"mean_silhouette": overall})
    registry.register(spark, data_dir, "clustering", FEATURES, {"mean_silhouette": overall}, path)
    return stored


def cluster_stats(assigned: DataFrame) -> DataFrame:
    """Size, percent, mean silhouette and expected risk per cluster."""
    total = assigned.count()
    name, risk = _names(F.col("cluster_id"))
    return assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"),
                                              F.avg("silhouette").alias("mean_silhouette")) \
        .select("cluster_id", name.alias("cluster_name"), "size",
                (F.col("size") * 100.0 / F.lit(total)).alias("percent"), "mean_silhouette",
                risk.alias("expected_risk"))
