"""Cleaning, splitting and validation queries: reference SQL and stated laws."""

import pytest
from pyspark.sql import functions as F

from aulytics.plans import cleaning as C
from aulytics.plans import rules as R
from tests.conftest import assert_matches_sql

CASES = [
    (C.iqr_filter, C.IQR_FILTER_SQL, ["student_id"]),
    (C.zscore_filter, C.ZSCORE_FILTER_SQL, ["student_id"]),
    (C.impute_features, C.IMPUTE_FEATURES_SQL, ["id"]),
    (C.scale_features, C.SCALE_FEATURES_SQL, ["student_id", "column_name"]),
    (C.label_encode, C.LABEL_ENCODE_SQL, ["id"]),
    (C.forward_fill, C.FORWARD_FILL_SQL, ["id"]),
    (C.temporal_split, C.TEMPORAL_SPLIT_SQL, None),
    (C.validate_grade_records, C.VALIDATE_GRADE_RECORDS_SQL, ["id"]),
    (C.validate_student_profiles, C.VALIDATE_STUDENT_PROFILES_SQL, ["id"]),
    (C.validate_activity_records, C.VALIDATE_ACTIVITY_RECORDS_SQL, ["id"]),
    (C.training_snapshot, C.TRAINING_SNAPSHOT_SQL, ["student_id"]),
    (C.hash_split, C.HASH_SPLIT_SQL, ["student_id"]),
    (C.stratified_folds, C.STRATIFIED_FOLDS_SQL, ["student_id"]),
    (C.clean_training_table, C.CLEAN_TRAINING_TABLE_SQL, ["student_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), data_dir, sql, key=key)


def test_hash_split_is_stable_and_shared(spark, sf001):
    a = C.hash_split(spark, sf001)
    b = C.hash_split(spark, sf001)
    ra = {r.student_id: r.split for r in a.collect()}
    rb = {r.student_id: r.split for r in b.repartition(3).collect()}
    assert ra == rb
    n = len(ra)
    shares = {s: sum(1 for v in ra.values() if v == s) / n for s in ("train", "validation", "test")}
    assert abs(shares["train"] - 0.72) < 0.08 and abs(shares["test"] - 0.20) < 0.08


def test_stratified_folds_balanced(spark, sf001):
    f = C.stratified_folds(spark, sf001).toPandas()
    assert f.student_id.is_unique
    for _, grp in f.groupby("label"):
        sizes = grp.fold.value_counts()
        assert sizes.max() - sizes.min() <= 1
        assert set(sizes.index) <= set(range(5))


def test_clean_training_table_keeps_labels(spark, sf001):
    out = C.clean_training_table(spark, sf001)
    labels = {r.student_id: r.label for r in R.binary_target(spark, sf001).collect()}
    rows = out.collect()
    assert rows
    for r in rows:
        assert r.label == labels[r.student_id]
    stats = out.agg(*[F.avg(c).alias(c) for c in out.columns if c not in ("student_id", "label")]).collect()[0]
    for v in stats:
        assert abs(v) < 1e-9


def test_label_encode_rejects_unseen(spark):
    from aulytics.operators import cleaning
    # Made-up category values.
    df = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    codes = cleaning.fit_codes(df, "v")
    assert codes == {"a": 0, "b": 1, "nan": 2}
    bad = spark.createDataFrame([("c",)], "v string")
    with pytest.raises(Exception):
        cleaning.apply_codes(bad, "v", codes, "code").collect()


def test_quantiles_match_the_percentile_aggregate(spark, odd):
    from aulytics.operators.quantiles import exact_quantiles
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    users = spark.read.parquet(f"{odd}/users.parquet").repartition(5)
    # Made-up columns: all different, mostly ties, and one value followed by another right at the median.
    many = spark.range(300_000).select((F.col("id") * 7919 % 300_007 / 7).alias("apart"), F.greatest(F.lit(0), F.col("id") - 200_000).alias("ties"),
                                       (F.col("id") >= 150_000).cast("int").alias("halves"))
    for df, cols in ((users, ["desempeno_promedio", "tareas_completadas", "actividad_hoy"]), (many, many.columns),
                     *((many.limit(n), ["apart"]) for n in (1, 2, 3, 250))):
        df = df.cache()
        exact = df.agg(*[F.percentile(F.col(c).cast("double"), F.array(*map(F.lit, probs))).alias(c) for c in cols]).first()
        assert exact_quantiles(df, cols, probs) == {c: list(exact[c]) for c in cols}
    empty = users.filter(F.lit(False))
    assert exact_quantiles(empty, ["desempeno_promedio"], [0.5]) == {"desempeno_promedio": [None]}


def test_select_features_and_drop_strategy(spark):
    from aulytics.operators import cleaning
    # Made-up rows with gaps.
    df = spark.createDataFrame([(1, 2.0, "x"), (2, None, "y"), (3, 4.0, None)], "id long, a double, t string")
    kept, missing = cleaning.select_features(df, ["t", "a", "nope"])
    assert kept.columns == ["t", "a"] and missing == ["nope"]
    dropped, _ = cleaning.impute(df, ["a"], ["t"], "drop")
    assert [r.id for r in dropped.collect()] == [1]
    filled, values = cleaning.impute(df, ["a"], ["t"], "median")
    assert values == {"a": 3.0}
    assert sorted((r.id, r.a, r.t) for r in filled.collect()) == [(1, 2.0, "x"), (2, 3.0, "y"), (3, 4.0, "unknown")]
