"""Independent models are trained at once."""

from __future__ import annotations

import threading

from aulytics.models import common, trend


def test_entries_added_at_once_are_all_kept(spark, tmp_path):
    log = str(tmp_path / "log")
    common.together(lambda n=n: common.append_json(spark, log, {"n": n}) for n in range(12))
    assert sorted(r["n"] for r in spark.read.json(log).collect()) == list(range(12))
