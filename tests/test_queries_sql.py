"""Loading, profile, rule and sequence queries against their reference SQL."""

import pytest
from aulytics.plans import profiles as PR
from aulytics.plans import rules as R
from tests.conftest import assert_matches_sql


MORE = [
    (R.class_distribution, R.CLASS_DISTRIBUTION_SQL, ["label_set", "class_id"]),
    (R.trend_labels, R.TREND_LABELS_SQL, ["student_id"]),
    (R.coherence_violations, R.COHERENCE_VIOLATIONS_SQL, ["student_id", "rule"]),
]


@pytest.mark.parametrize("query,sql,key", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_more_matches_sql(spark, request, which, query, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), data_dir, sql, key=key)


def test_daily_active_students_approx_within_bound(spark, sf001):
    exact = {r.day: r.active_students for r in PR.daily_active_students(spark, sf001).collect()}
    approx = {r.day: r.approx_students for r in PR.daily_active_students_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for d, e in exact.items():
        assert abs(approx[d] - e) <= 0.05 * e + 2


def test_grade_quantiles_approx_rank_bound(spark, sf001):
    import numpy as np
    vals = np.sort(np.array([r.puntaje for r in spark.read.parquet(f"{sf001}/grades.parquet")
                             .where("puntaje is not null").select("puntaje").collect()]))
    n = len(vals)
    rows = PR.grade_quantiles_approx(spark, sf001).orderBy("p").collect()
    assert [round(r.p, 1) for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    prev = -float("inf")
    for r in rows:
        below = np.searchsorted(vals, r.value, side="left")
        at_or_below = np.searchsorted(vals, r.value, side="right")
        assert below <= r.p * n + 0.01 * n and at_or_below >= r.p * n - 0.01 * n
        assert r.value >= prev
        prev = r.value


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_skew_safe_sequence_points_agree(spark, request, which):
    from aulytics.operators import sequences as seq
    data_dir = request.getfixturevalue(which)
    cols = ["student_id", "n", "mean", "var_pop", "slope_raw", "last", "prev_last", "first_step", "last_step",
            "last_minus_third", "first_half_mean", "second_half_mean", "mean_before_last", "inflections",
            "n_inflections"]
    window = seq.summaries(spark, data_dir, 10.0).select(*cols).toPandas().sort_values("student_id")
    ranked = seq.summaries(spark, data_dir, 10.0, max_rows_per_key=0).select(*cols).toPandas() \
        .sort_values("student_id")
    assert len(window) == len(ranked)
    for c in cols:
        a, b = window[c].tolist(), ranked[c].tolist()
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert (x != x and y != y) or x == pytest.approx(y, rel=1e-9, abs=1e-9), c
            else:
                assert list(x) == list(y) if hasattr(x, "__len__") else x == y, c
