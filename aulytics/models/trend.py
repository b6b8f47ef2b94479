"""Four-class trend classifier: one boosted-tree model per class, probabilities normalized.

Labels come from the snapshot aggregates (0-10 scale): variance above 3.5
is fluctuating, a mean of 8 or more improving, a mean under 6 with at least
ten grades declining, else stable.  Each class gets a binary GBT; the
class margin m becomes sigmoid(2m) and the four values are normalized to
sum 1.  Absent classes get probability 0.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.functions import rules
from aulytics.models import common, registry
from aulytics.operators.prep import CleaningModel, fit_cleaning
from aulytics.plans.cleaning import MODEL_FEATURES, assign_folds, stored_training_snapshot
from aulytics.session import job_dir, path_exists

TREND_FEATURES = MODEL_FEATURES
N_CLASSES = 4


def with_label(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn("label", rules.trend_from_stats("grade_mean", "grade_var", "grade_count"))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows with the trend label and a stratified 80/20 split (test = fold 0 of 5)."""
    folds = assign_folds(with_label(stored_training_snapshot(spark, data_dir)), "label", 5)
    return folds.withColumn("split", F.when(F.col("fold") == 0, "test").otherwise("train")).drop("fold")


class TrendModel:
    def __init__(self, cleaning: CleaningModel, per_class: dict[int, GBTClassificationModel]):
        self.cleaning = cleaning
        self.per_class = per_class

    def probabilities(self, rows: DataFrame) -> DataFrame:
        clean = self.cleaning.transform(rows, filter_outliers=False)
        data = common.assemble(clean, self.cleaning.kept)
        scores = {}
        for k, m in self.per_class.items():
            data = (m.transform(data).withColumn(f"_q{k}", 1 / (1 + F.exp(-2 * vector_to_array("rawPrediction")[1])))
                     .drop("rawPrediction", "probability", "prediction"))
            scores[k] = F.col(f"_q{k}")
        total = None
        for k in scores:
            total = scores[k] if total is None else total + scores[k]
        probs = [(scores[k] / total) if k in scores else F.lit(0.0) for k in range(N_CLASSES)]
        arr = F.array(*probs)
        # array_position finds the first maximum, so ties go to the lower class id.
        best = F.array_position(F.col("_p"), F.array_max(F.col("_p"))) - 1
        out = data.select("*", arr.alias("_p")).drop(*[f"_q{k}" for k in scores], "features")
        return out.withColumn("trend_id", best.cast("int"))

    def importances(self) -> dict[str, float]:
        feats = self.cleaning.kept
        acc = [0.0] * len(feats)
        for m in self.per_class.values():
            for i, v in enumerate(m.featureImportances.toArray()):
                acc[i] += float(v) / len(self.per_class)
        return dict(zip(feats, acc))

    def save(self, spark: SparkSession, path: str, extra: dict | None = None) -> None:
        for k, m in self.per_class.items():
            m.write().overwrite().save(f"{path}/class_{k}")
        meta = {"cleaning": self.cleaning.to_dict(), "classes": sorted(self.per_class),
                "importances": self.importances(), "trained_at": common.now_iso()}
        meta.update(extra or {})
        common.write_json(spark, f"{path}/metadata", meta)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TrendModel":
        common.require(spark, f"{path}/metadata", "trend model")
        meta = common.read_json(spark, f"{path}/metadata")
        per = {k: GBTClassificationModel.load(f"{path}/class_{k}") for k in meta["classes"]
               if path_exists(spark, f"{path}/class_{k}")}
        return TrendModel(CleaningModel.from_dict(meta["cleaning"]), per)


def fit_trend(train: DataFrame, features: list[str] = TREND_FEATURES, iters: int = 100, depth: int = 5,
              seed: int = common.SEED) -> TrendModel:
    cleaning, clean = fit_cleaning(train, features, "label", drop_outliers=False)
    data = common.sized(common.assemble(clean, cleaning.kept))
    present = sorted(r[0] for r in data.select("label").distinct().collect())
    if len(present) < 2:
        raise ValueError("trend model needs at least two label classes")

    def fit(k: int) -> GBTClassificationModel:
        one_class = data.withColumn("_y", (F.col("label") == k).cast("double"))
        return GBTClassifier(maxIter=iters, maxDepth=depth, seed=seed, labelCol="_y").fit(one_class)

    with ThreadPoolExecutor(len(present)) as pool:  # each round of boosting is a small job, so the classes share the cluster
        per = dict(zip(present, pool.map(fit, present), strict=True))
    data.unpersist()
    return TrendModel(cleaning, per)


def trend_output(scored: DataFrame) -> DataFrame:
    names = [rules.TRENDS[k] for k in range(N_CLASSES)]
    probs = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.col("_p"))
    return scored.select("student_id", "label", "trend_id",
                         rules.name_of("trend_id", rules.TRENDS).alias("trend_name"),
                         probs.alias("probs"), F.array_max("_p").alias("confidence"))


def train_trend_model(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Train and save the trend classifier; return class probabilities of test students."""
    out = job_dir(spark, data_dir, "models/trend")
    rows = labelled_rows(spark, data_dir)
    model = fit_trend(rows.filter(F.col("split") == "train"), **params)
    scored = trend_output(model.probabilities(rows.filter(F.col("split") == "test")))
    scored.write.mode("overwrite").parquet(f"{out}/test_scores")
    stored = spark.read.parquet(f"{out}/test_scores")
    metrics = common.weighted_metrics(stored, "label", "trend_id")
    dist = {rules.TRENDS[r["label"]]: r["count"] for r in rows.groupBy("label").count().collect()}
    model.save(spark, out, {"test_metrics": metrics, "class_distribution": dist})
    common.write_json(spark, f"{out}/test_metrics", {"metrics": metrics, "class_distribution": dist})
    registry.register(spark, data_dir, "trend", TREND_FEATURES, metrics, out)
    return stored
