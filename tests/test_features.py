"""Feature blocks and snapshot queries against their reference SQL."""

import pytest

from aulytics.plans import features as P
from tests.conftest import assert_matches_sql

CASES = [
    (P.student_features, P.STUDENT_FEATURES_SQL, ["student_id"]),
    (P.submission_stats, P.SUBMISSION_STATS_SQL, ["student_id"]),
    (P.training_table, P.TRAINING_TABLE_SQL, ["student_id"]),
    (P.training_table_left, P.TRAINING_TABLE_LEFT_SQL, ["id"]),
    (P.student_snapshot, P.STUDENT_SNAPSHOT_SQL, ["student_id", "perf_mean"]),
    (P.student_snapshot_dated, P.STUDENT_SNAPSHOT_DATED_SQL, None),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql, key):
    data_dir = request.getfixturevalue(which)
    n = assert_matches_sql(query(spark, data_dir), data_dir, sql, key=key)
    assert n > 0
