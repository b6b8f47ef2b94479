"""Mid-year warning: which students will fail the rest of the year, from what was known by then."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.functions import rules
from aulytics.functions.dates import utc_day
from aulytics.models import common
from aulytics.operators import features as feat
from aulytics.session import job_dir
from aulytics.sources import loaders
from aulytics.sources.tables import read_table

#: Each student is scored by a forest that was fitted on the other groups.
GROUPS = 5
PASS_MARK = 50.0
FEATURES = feat.STUDENT_FEATURE_COLUMNS


def mid_year(grades: DataFrame) -> int | None:
    """The start of the UTC day halfway between the first and the last grading, in microseconds; None without gradings."""
    day = F.datediff(utc_day("fecha_calificacion"), F.lit("1970-01-01").cast("date"))
    first, last = grades.agg(F.min(day), F.max(day)).first()
    return None if first is None else (first + (last - first) // 2) * 86_400_000_000


def rows_at(cut: F.Column, grades: DataFrame, attendance: DataFrame, activity: DataFrame) -> DataFrame:
    """Students with grades on both sides of ``cut``: features from what was known by then, and whether they failed afterwards.

    A grade was known when it had been both given and entered; one that was
    given before and entered later is on neither side.
    """
    known = grades.where((F.col("fecha_calificacion") <= cut) & (F.col("created_at") <= cut))
    later = grades.where(F.col("fecha_calificacion") > cut).groupBy("student_id").agg(F.avg("grade").alias("later_mean"))
    features = feat.feature_blocks(known, attendance.where(F.col("fecha_asistencia") <= cut), activity.where(F.col("fecha_hora") <= cut))
    return (features.where("grade_count > 0").join(later.where(F.col("later_mean").isNotNull()), "student_id")
            .select("student_id", *FEATURES, (F.col("later_mean") < PASS_MARK).cast("int").alias("label"))
            .withColumn("part", F.pmod(F.xxhash64("student_id"), F.lit(GROUPS)).cast("int")))


@dataclass
class FailureModel:
    """A forest, or a constant probability when all rows that it was fitted on had one label."""

    forest: RandomForestClassificationModel | None
    share: float

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``p_fail``."""
        if self.forest is None:
            return rows.withColumn("p_fail", F.lit(self.share))
        scored = self.forest.transform(common.assemble(rows, FEATURES))
        return scored.withColumn("p_fail", common.positive_probability(scored)).drop("features", "rawPrediction", "probability", "prediction")

    def save(self, spark: SparkSession, path: str, extra: dict) -> None:
        if self.forest is not None:
            self.forest.write().overwrite().save(f"{path}/forest")
        common.write_json(spark, f"{path}/metadata", {"features": FEATURES, "share": self.share, "has_forest": self.forest is not None,
                                                      "trained_at": common.now_iso(), **extra})

    @staticmethod
    def load(spark: SparkSession, path: str) -> FailureModel:
        common.require(spark, f"{path}/metadata", "early warning model")
        meta = common.read_json(spark, f"{path}/metadata")
        return FailureModel(RandomForestClassificationModel.load(f"{path}/forest") if meta["has_forest"] else None, meta["share"])


def fit_failure(rows: DataFrame, trees: int = 100, depth: int = 6, seed: int = common.SEED) -> FailureModel:
    found = rows.agg(F.min("label"), F.max("label"), F.avg(F.col("label").cast("double"))).first()
    if found[0] == found[1]:
        return FailureModel(None, float(found[2] or 0.0))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=seed, labelCol="label")
    return FailureModel(forest.fit(common.assemble(rows, FEATURES)), float(found[2]))


def scored_by_others(rows: DataFrame, **params) -> DataFrame:
    """Every row scored by a model that was fitted on the other groups of students."""
    def parts() -> Iterator[DataFrame]:
        with ThreadPoolExecutor(GROUPS) as pool:
            models = pool.map(lambda k: fit_failure(rows.where(F.col("part") != k), **params), range(GROUPS))
            for k, model in enumerate(models):
                yield model.score(rows.where(F.col("part") == k))

    first, *others = parts()
    for part in others:
        first = first.unionByName(part)
    return first


def early_warning_model(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Probability of failing the rest of the year per student, as of mid-year.

    Saves a model fitted on all students, for use in the next year, and writes
    precision and recall of the students' own scores (p_fail of 0.5 or more).
    """
    out = job_dir(spark, data_dir, "models/early_warning")
    cut = mid_year(read_table(spark, data_dir, "grades"))
    known = rows_at(F.timestamp_micros(F.lit(cut).cast("long")), loaders.grade_facts(spark, data_dir), loaders.attendance_facts(spark, data_dir),
                    loaders.activity_facts(spark, data_dir))
    known.write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    scored = scored_by_others(rows, **params).select("student_id", F.col("grade_mean").alias("known_mean"), "label", "p_fail", rules.risk_level("p_fail").alias("risk_level"))
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    stored = spark.read.parquet(f"{out}/scores")
    found = common.binary_counts(stored.withColumn("failing", (F.col("p_fail") >= 0.5).cast("int")), "label", "failing")
    metrics = {k: found[k] for k in ("precision", "recall")}
    fit_failure(rows, **params).save(spark, out, {"cut_micros": cut, "test_metrics": metrics})
    common.write_json(spark, f"{out}/test_metrics", metrics)
    return stored
