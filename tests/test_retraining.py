"""Weekly retraining: a worse model never becomes active, and what is active can be loaded."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from aulytics.models import retraining
from aulytics.operators import features as feat
from aulytics.plans.cleaning import split_of


@pytest.fixture
def quick(monkeypatch):
    """Fewer and smaller trees, so that the test is quick."""
    risk, trend = retraining.RECIPES["risk"], retraining.RECIPES["trend"]
    fast = {"risk": dataclasses.replace(risk, fit=lambda rows: retraining.risk.fit_risk(rows, retraining.MODEL_FEATURES, n_trees=5, depth=4, gbt_iter=2)[0]),
            "trend": dataclasses.replace(trend, fit=lambda rows: retraining.trend.fit_trend(rows, iters=2, depth=3))}
    monkeypatch.setattr(retraining, "RECIPES", {**retraining.RECIPES, **fast})


def test_only_better_models_become_active(spark, sf001, quick, monkeypatch):
    rows = {r.model: r for r in retraining.weekly_retraining(spark, sf001, days=60, min_new=10).collect()}
    assert set(rows) == {"risk", "career", "trend", "progress"}
    held_out = feat.training_table(spark, sf001).where(split_of(F.col("student_id"), train=80, validation=0) == "test").count()
    for r in rows.values():
        assert r.trained and r.replaced == (r.new_value > r.old_value) and 0 < r.n_test <= held_out
    active = retraining.active_models(spark, sf001)
    test = feat.training_table(spark, sf001).where(split_of(F.col("student_id"), train=80, validation=0) == "test")
    for name, r in rows.items():
        recipe = retraining.RECIPES[name]
        value = recipe.value(recipe.ask(retraining.load_active(spark, sf001, name), recipe.label(test)))
        assert name == "career" or value == pytest.approx(max(r.old_value, r.new_value))

    # Too few new grades, or a failure on the way, change nothing.
    idle = retraining.weekly_retraining(spark, sf001, days=60, min_new=10**6).collect()
    assert all(not r.trained and not r.replaced and r.n_test is None for r in idle)

    def failing(rows):
        raise RuntimeError("no luck")

    monkeypatch.setitem(retraining.RECIPES, "progress", dataclasses.replace(retraining.RECIPES["progress"], fit=failing))
    with pytest.raises(RuntimeError, match="no luck"):
        retraining.weekly_retraining(spark, sf001, days=60, min_new=10)
    assert retraining.active_models(spark, sf001) == active
