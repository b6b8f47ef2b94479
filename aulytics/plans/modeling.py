"""Model training, scoring and evaluation queries."""

from __future__ import annotations

import statistics
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from aulytics.functions import rules
from aulytics.models import career, clustering, common, progress, registry, risk, simple, trend
from aulytics.operators import cleaning, neighbors
from aulytics.operators import sequences as seq
from aulytics.operators import features as feat
from aulytics.operators.prep import fit_cleaning
from aulytics.plans.cleaning import MODEL_FEATURES, assign_folds, stored_training_snapshot
from aulytics.plans.features import TRAINING_TABLE_SQL
from aulytics.plans.rules import with_binary_target
from aulytics.session import cut_lineage, job_dir, path_exists


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass probability, risk score and level of held-out students."""
    return risk.train_risk_model(spark, data_dir)


def train_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend class probabilities of held-out students."""
    return trend.train_trend_model(spark, data_dir)


def train_career_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most compatible careers of held-out students."""
    return career.train_career_model(spark, data_dir)


def train_progress_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and polynomial grade predictions of held-out students."""
    return progress.train_progress_model(spark, data_dir)


def progress_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's projected grade one period ahead."""
    return progress.progress_projection(spark, data_dir)


def train_simple_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the four quick forests."""
    return simple.train_simple_models(spark, data_dir)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace-or-keep decision per simple model against the previous run."""
    return simple.model_comparison(spark, data_dir)


def temporal_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade regressor and high-performer metrics on the most recent week."""
    return simple.temporal_validation(spark, data_dir)


def student_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three performance clusters with names, expected risk and exact silhouette."""
    return clustering.student_clustering(spark, data_dir)


def cluster_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership of every student in the saved clusters."""
    return clustering.cluster_membership(spark, data_dir)


def career_knn_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out career vote of each student's five nearest classmates (1/d weights)."""
    snap = stored_training_snapshot(spark, data_dir)
    lab = snap.withColumn("career_id", rules.career_id("grade_mean"))
    pts = neighbors.prepare(lab, "student_id", MODEL_FEATURES, "career_id")
    nn = neighbors.knn(pts, pts, career.K_NEIGHBOURS, exclude_self=True)
    return career.inverse_distance_vote(nn)


def label_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact silhouette of the career label groups in standardized feature space."""
    snap = stored_training_snapshot(spark, data_dir)
    cols = feat.SNAPSHOT_FEATURES
    params = {r["column_name"]: r.asDict() for r in cleaning.scaling_params(snap, cols).collect()}
    std = snap.select("student_id", rules.career_id("grade_mean").alias("career_id"),
                      *[cleaning.standardize_expr(c, params[c]).alias(c) for c in cols])
    sil = neighbors.silhouette(neighbors.prepare(std, "student_id", cols, "career_id"))
    total = sil.count()
    per = sil.groupBy(F.col("grp").cast("int").alias("career_id")).agg(
        F.count(F.lit(1)).alias("size"), F.avg("s").alias("mean_silhouette"))
    overall = sil.agg(F.lit(-1).alias("career_id"), F.count(F.lit(1)).alias("size"),
                      F.avg("s").alias("mean_silhouette"))
    both = per.unionByName(overall)
    return both.select("career_id", "size", (F.col("size") * 100.0 / F.lit(total)).alias("percent"),
                       "mean_silhouette")


def _model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return job_dir(spark, data_dir, f"models/{name}")


def ensure_models(spark: SparkSession, data_dir: str, **more: Callable[[SparkSession, str], Any]) -> None:
    """Train any of the four scoring models, and of ``more`` by name, that has not been saved yet."""
    _train_missing(spark, data_dir, {"risk": risk.train_risk_model, "trend": trend.train_trend_model,
                                     "career": career.train_career_model, "clustering": clustering.fit_clusters, **more})


def _train_missing(spark: SparkSession, data_dir: str, trainers: dict[str, Callable[[SparkSession, str], Any]]) -> None:
    """Run, all at once, the trainers whose model has not been saved yet."""
    missing = [t for name, t in trainers.items() if not path_exists(spark, _model_dir(spark, data_dir, name) + "/metadata")]
    _train_all(spark, data_dir, missing)


def _train_all(spark: SparkSession, data_dir: str, trainers: list[Callable[[SparkSession, str], Any]]) -> None:
    if trainers:
        stored_training_snapshot(spark, data_dir)  # written once, before the trainings read it
        common.together(partial(train, spark, data_dir) for train in trainers)


def score_students(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every snapshot student with the saved models (fails when one is missing).

    One plan: each model adds columns to the student rows and results are
    joined on student_id; no per-student loop.  Rows that cannot be scored
    keep success = false and null scores.
    """
    out_dir = out_dir or job_dir(spark, data_dir, "batch_scoring")
    risk_m = risk.RiskEnsemble.load(spark, _model_dir(spark, data_dir, "risk"))
    trend_m = trend.TrendModel.load(spark, _model_dir(spark, data_dir, "trend"))
    career_m = career.CareerModel.load(spark, _model_dir(spark, data_dir, "career"))
    clusters = clustering.load_clusters(spark, data_dir)
    snap = stored_training_snapshot(spark, data_dir)
    complete = snap.na.drop(subset=MODEL_FEATURES)
    p = risk_m.p_pass(complete).select("student_id", (1 - F.col("p_pass")).alias("risk_score"))
    t = trend_m.probabilities(complete).select("student_id", "trend_id")
    probs = career_m.probabilities(complete)
    top = career.top_careers(probs, 1).select("student_id", F.col("career_name").alias("top_career"),
                                              F.col("compatibility").alias("career_compat"))
    cl = clustering.membership(complete, clusters).select("student_id", "cluster_id")
    scored = p.join(t, "student_id").join(top, "student_id", "left").join(cl, "student_id")
    name, _ = clustering._names(F.col("cluster_id"))
    scored = scored.select("student_id", F.lit(True).alias("success"), "risk_score",
                           rules.risk_level("risk_score").alias("risk_level"),
                           rules.name_of("trend_id", rules.TRENDS).alias("trend_name"), "top_career",
                           "career_compat", "cluster_id", name.alias("cluster_name"))
    everyone = snap.select("student_id").join(scored, "student_id", "left") \
        .withColumn("success", F.coalesce(F.col("success"), F.lit(False)))
    everyone.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    stored = spark.read.parquet(f"{out_dir}/predictions")
    violations = consistency_violations(stored, seq.anomaly_scores(spark, data_dir))
    violations.write.mode("overwrite").parquet(f"{out_dir}/violations")
    counts = stored.agg(F.count(F.lit(1)).alias("total"),
                        F.count(F.when(F.col("success"), 1)).alias("successful")).collect()[0]
    common.write_json(spark, f"{out_dir}/counts", {"total": counts["total"],
                                                   "successful": counts["successful"]})
    return stored


def consistency_violations(pred: DataFrame, anomaly: DataFrame | None = None,
                           anomaly_cut: float = 0.8) -> DataFrame:
    """The four consistency rules on scored rows, one row per student and fired rule."""
    if anomaly is not None:
        pred = pred.join(anomaly.select("student_id", F.col("score").alias("_anomaly")), "student_id", "left")
    else:
        pred = pred.withColumn("_anomaly", F.lit(None).cast("double"))
    alto = F.col("risk_level") == "alto"
    expected = F.when(F.col("cluster_id") == 0, "alto").when(F.col("cluster_id") == 1, "medio") \
                .when(F.col("cluster_id") == 2, "bajo")
    checks = [
        ("risk_career_contradiction", "warning", "verify_data_quality",
         (F.col("risk_score") >= rules.RISK_HIGH) & (F.col("career_compat") > 0.75)),
        ("trend_risk_contradiction", "info", "monitor", (F.col("trend_name") == "improving") & alto),
        ("cluster_risk_mismatch", "warning", "investigate",
         expected.isNotNull() & (F.col("risk_level") != expected)),
        ("lstm_anomaly_not_flagged", "warning", "escalate_risk",
         (F.col("_anomaly") >= anomaly_cut) & ~alto),
    ]
    fired = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(n).alias("rule"), F.lit(s).alias("severity"), F.lit(a).alias("action")))
        for n, s, a, cond in checks]))
    return pred.filter("success").select("student_id", "risk_level", F.explode(fired).alias("r")) \
               .select("student_id", "r.rule", "r.severity", "r.action", "risk_level")


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train missing models, then score every student with the saved models."""
    ensure_models(spark, data_dir)
    return score_students(spark, data_dir)


def _load_clusters(spark: SparkSession, path: str) -> dict:
    return common.read_json(spark, f"{path}/metadata")


def _load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.load(path)


# How the models of each training job are loaded from their path.
SAVED_MODELS = {
    train_risk_model: {"risk": risk.RiskEnsemble.load}, train_career_model: {"career": career.CareerModel.load},
    train_trend_model: {"trend": trend.TrendModel.load}, train_progress_model: {"progress": progress.ProgressModel.load},
    student_clustering: {"clustering": _load_clusters},
    train_simple_models: dict.fromkeys(["grade_regressor", "high_performer", "performance_band", "performance_regressor"], _load_pipeline),
}


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved model with its features, latest metrics, training time and path; trains those that are not saved yet.

    Fails when a listed model can't be loaded from its path.
    """
    known = {r["model"] for r in registry.registered(spark, data_dir).select("model").collect()}
    _train_all(spark, data_dir, [train for train, models in SAVED_MODELS.items() if not known.issuperset(models)])
    loaders = {name: load for models in SAVED_MODELS.values() for name, load in models.items()}
    rows = cut_lineage(registry.registered(spark, data_dir).where(F.col("model").isin(*loaders)))
    for r in rows.select("model", "path").collect():
        loaders[r["model"]](spark, r["path"])
    return rows


def feature_importance_report(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top features per saved model, importances normalized to sum 1 per model."""
    _train_missing(spark, data_dir, {"risk": risk.train_risk_model, "trend": trend.train_trend_model,
                                     "progress": progress.train_progress_model})
    rows = []
    for name in ("risk", "trend"):
        meta = common.read_json(spark, _model_dir(spark, data_dir, name) + "/metadata")
        rows += [(name, f, float(v)) for f, v in meta["importances"].items()]
    meta = common.read_json(spark, _model_dir(spark, data_dir, "progress") + "/metadata")
    # A linear model reports the size of each standardized coefficient.
    rows += [("progress", f, abs(float(v))) for f, v in meta["coefficients"]["linear"]["coefficients"].items()]
    imp = spark.createDataFrame(rows, "model string, feature string, raw double")
    total = F.sum("raw").over(Window.partitionBy("model"))
    norm = imp.withColumn("importance", F.when(total > 0, F.col("raw") / total).otherwise(0.0))
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return norm.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top) \
               .select("model", "rank", "feature", "importance")


def cross_validation_report(spark: SparkSession, data_dir: str, k: int = 5,
                            cv_boost_rounds: int = 30, parallelism: int = 5) -> DataFrame:
    """Five-fold CV of the risk, trend and progress models with the full cleaning per fold.

    Folds are independent Spark jobs and run ``parallelism`` at a time from
    driver threads (as ``CrossValidator(parallelism=...)`` does).  Boosted
    models use ``cv_boost_rounds`` rounds here (the trained models use more)
    so that the k refits stay affordable.
    """
    out = job_dir(spark, data_dir, "cross_validation")
    snap = stored_training_snapshot(spark, data_dir)
    risk_rows = assign_folds(with_binary_target(snap), "label", k).cache()
    trend_rows = assign_folds(snap.withColumn("label", rules.trend_from_stats("grade_mean", "grade_var",
                                                                              "grade_count")), "label", k).cache()
    prog_rows = assign_folds(snap.withColumn("_one", F.lit(0)), "_one", k).cache()

    def one_fold(fold: int):
        rows = []
        tr, te = risk_rows.filter(F.col("fold") != fold), risk_rows.filter(F.col("fold") == fold)
        m, _ = risk.fit_risk(tr, MODEL_FEATURES, gbt_iter=cv_boost_rounds)
        scored = m.p_pass(te).withColumn("pred", (F.col("p_pass") >= 0.5).cast("int"))
        rows += [("risk", n, fold, v) for n, v in common.weighted_metrics(scored, "label", "pred").items()]
        tm = trend.fit_trend(trend_rows.filter(F.col("fold") != fold), iters=cv_boost_rounds)
        ts = tm.probabilities(trend_rows.filter(F.col("fold") == fold))
        rows += [("trend", n, fold, v) for n, v in common.weighted_metrics(ts, "label", "trend_id").items()]
        pr = _fit_progress_fold(prog_rows.filter(F.col("fold") != fold), prog_rows.filter(F.col("fold") == fold))
        rows += [("progress", n, fold, v) for n, v in pr.items() if n in ("r2", "rmse", "mae")]
        size = {"risk": te.count(), "trend": trend_rows.filter(F.col("fold") == fold).count(),
                "progress": prog_rows.filter(F.col("fold") == fold).count()}
        return rows, size

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one_fold, range(k)))
    rows = [r for fold_rows, _ in results for r in fold_rows]
    sizes = {fold: size for fold, (_, size) in enumerate(results)}
    for x in (risk_rows, trend_rows, prog_rows):
        x.unpersist()
    summary = []
    for model in ("risk", "trend", "progress"):
        for metric in sorted({r[1] for r in rows if r[0] == model}):
            vals = [r[3] for r in rows if r[0] == model and r[1] == metric]
            summary.append((model, metric, -1, statistics.fmean(vals), statistics.pstdev(vals)))
    result = [(m, n, f, float(v), None) for m, n, f, v in rows] + summary
    df = spark.createDataFrame(result, T.StructType([
        T.StructField("model", T.StringType()), T.StructField("metric", T.StringType()),
        T.StructField("fold", T.IntegerType()), T.StructField("value", T.DoubleType()),
        T.StructField("std", T.DoubleType())]))
    df.coalesce(1).write.mode("overwrite").json(f"{out}/report")
    common.write_json(spark, f"{out}/fold_sizes", sizes)
    return spark.read.schema(df.schema).json(f"{out}/report")


def _fit_progress_fold(train: DataFrame, test: DataFrame) -> dict:
    params = {r["column_name"]: r.asDict() for r in cleaning.scaling_params(train, MODEL_FEATURES).collect()}
    tr = progress.standardize_with(train.select("grade_mean", *MODEL_FEATURES), params, MODEL_FEATURES)
    te = progress.standardize_with(test.select("grade_mean", *MODEL_FEATURES), params, MODEL_FEATURES)
    asm = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="f")
    pe = PolynomialExpansion(degree=2, inputCol="f", outputCol="features")
    lr = LinearRegression(labelCol="grade_mean", solver="normal", regParam=1e-9)
    model = lr.fit(pe.transform(asm.transform(tr)))
    scored = model.transform(pe.transform(asm.transform(te)))
    return common.regression_metrics(scored, "grade_mean", "prediction")


GRID_TREES = (50, 100, 200)
GRID_DEPTH = (5, 10, 20)


def hyperparameter_search(spark: SparkSession, data_dir: str, k: int = 5, parallelism: int = 8) -> DataFrame:
    """Grid search of forest size and depth by stratified k-fold weighted F1; refit the best.

    Every (fold, setting) fit is an independent Spark job; ``parallelism``
    of them run at once from driver threads.  Each row's place in the trees is
    kept between levels, as finding it anew costs most in deep trees.
    """
    out = job_dir(spark, data_dir, "hyperparameter_search")
    snap = with_binary_target(stored_training_snapshot(spark, data_dir))
    model_c, clean = fit_cleaning(snap, MODEL_FEATURES, "label")
    data = common.sized(common.assemble(assign_folds(clean, "label", k), model_c.kept))
    splits = {f: (common.sized(data.filter(F.col("fold") != f)), common.sized(data.filter(F.col("fold") == f)))
              for f in range(k)}

    def score(task):
        fold, trees, depth = task
        tr, te = splits[fold]
        m = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=common.SEED, labelCol="label", cacheNodeIds=True).fit(tr)
        return (trees, depth), common.weighted_metrics(m.transform(te), "label", "prediction")["f1"]

    tasks = [(f, t, d) for f in range(k) for t in GRID_TREES for d in GRID_DEPTH]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(score, tasks))
    scores = {}
    for key, f1 in results:
        scores.setdefault(key, []).append(f1)
    rows = [(t, d, statistics.fmean(v), statistics.pstdev(v)) for (t, d), v in sorted(scores.items())]
    best = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))[0]
    final = RandomForestClassifier(numTrees=best[0], maxDepth=best[1], seed=common.SEED,
                                   labelCol="label", cacheNodeIds=True).fit(data)
    final.write().overwrite().save(f"{out}/best_model")
    for tr, te in splits.values():
        tr.unpersist()
        te.unpersist()
    common.write_json(spark, f"{out}/best", {"num_trees": best[0], "max_depth": best[1], "mean_f1": best[2],
                                             "features": model_c.kept, "cleaning": model_c.to_dict()})
    data.unpersist()
    result = [(t, d, m, s_, (t, d) == (best[0], best[1])) for t, d, m, s_ in rows]
    return spark.createDataFrame(result, "num_trees int, max_depth int, mean_score double, "
                                         "std_score double, best boolean")


def _squared_gap(cols: list[str], a: str = "a", b: str = "b") -> str:
    return " + ".join(f"({a}.{c} - {b}.{c}) * ({a}.{c} - {b}.{c})" for c in cols)


_CAREER_BANDS_SQL = """CASE WHEN grade_mean / 10 >= 9.0 THEN 0 WHEN grade_mean / 10 >= 8.5 THEN 4
  WHEN grade_mean / 10 >= 8.0 THEN 5 WHEN grade_mean / 10 >= 7.5 THEN 1 WHEN grade_mean / 10 >= 7.0 THEN 2
  WHEN grade_mean / 10 >= 6.5 THEN 3 WHEN grade_mean / 10 >= 6.0 THEN 6 ELSE 7 END"""

# All pairs of students, written plainly: a statement of the result for small tables.
CAREER_KNN_VOTE_SQL = "WITH snap AS (" + TRAINING_TABLE_SQL + "),\n" + f"""
lab AS (SELECT student_id, ({_CAREER_BANDS_SQL})::INTEGER AS career_id,
               {", ".join(f"{c}::DOUBLE AS {c}" for c in MODEL_FEATURES)} FROM snap),
pairs AS (SELECT a.student_id AS id, b.student_id AS nid, b.career_id AS ngrp,
                 sqrt({_squared_gap(MODEL_FEATURES)}) AS d
          FROM lab a JOIN lab b ON a.student_id <> b.student_id),
nn AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY d, nid) AS rk FROM pairs) t
       WHERE rk <= 5),
z AS (SELECT *, max((d = 0)::INTEGER) OVER (PARTITION BY id) AS anyzero FROM nn),
w AS (SELECT id, ngrp, CASE WHEN anyzero = 1 THEN (CASE WHEN d = 0 THEN 1.0 ELSE 0.0 END)
                            ELSE 1.0 / d END AS wt FROM z),
v AS (SELECT id, ngrp, sum(wt) AS wt FROM w GROUP BY id, ngrp HAVING sum(wt) > 0)
SELECT id AS student_id, ngrp::INTEGER AS career_id, (wt / sum(wt) OVER (PARTITION BY id))::DOUBLE AS probability
FROM v
"""

_SIL_COLS = feat.SNAPSHOT_FEATURES

LABEL_SILHOUETTE_SQL = "WITH snap AS (" + TRAINING_TABLE_SQL + "),\n" + f"""
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _SIL_COLS)} FROM snap),
z AS (SELECT student_id AS id, ({_CAREER_BANDS_SQL})::INTEGER AS g,
             {", ".join(f"CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
                        for c in _SIL_COLS)}
      FROM snap, st),
pairs AS (SELECT a.id, a.g AS ga, b.g AS gb, sqrt({_squared_gap(_SIL_COLS)}) AS d
          FROM z a JOIN z b ON a.id <> b.id),
m AS (SELECT id, ga, gb, avg(d) AS md FROM pairs GROUP BY id, ga, gb),
ab AS (SELECT id, max(CASE WHEN ga = gb THEN md END) AS a, min(CASE WHEN ga <> gb THEN md END) AS b
       FROM m GROUP BY id),
s AS (SELECT z.id, z.g, CASE WHEN ab.a IS NULL OR ab.b IS NULL THEN 0.0
                             WHEN ab.a = 0 AND ab.b = 0 THEN 0.0
                             ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS s
      FROM z LEFT JOIN ab ON ab.id = z.id)
SELECT g AS career_id, count(*)::BIGINT AS size,
       (count(*) * 100.0 / (SELECT count(*) FROM s))::DOUBLE AS percent, avg(s)::DOUBLE AS mean_silhouette
FROM s GROUP BY g
UNION ALL
SELECT -1, count(*)::BIGINT, 100.0::DOUBLE, avg(s)::DOUBLE FROM s
"""
