"""A refused model never takes the place of the one in use."""

import uuid

from aulytics.models import common, simple
from aulytics.session import job_dir


def test_refused_models_are_never_compared_with(spark, sf0001, monkeypatch):
    data_dir, values = f"{sf0001}/{uuid.uuid4().hex}", iter([0.4, 0.5, 0.3, 0.4, 0.6])

    def trained(spark, data_dir):
        """Logs a made-up result in place of a training."""
        value, run = next(values), common.now_iso()
        for spec in simple.specs():
            common.append_json(spark, f"{job_dir(spark, data_dir, 'models/simple')}/training_log", {
                "run": run, "model": spec.name, "metrics": {"r2": value, "accuracy": value}, "path": f"{run}/{spec.name}"})

    monkeypatch.setattr(simple, "train_simple_models", trained)
    found = [{(r.old_value, r.new_value, r.replace) for r in simple.model_comparison(spark, data_dir).collect()} for _ in range(4)]
    assert found == [{(0.4, 0.5, True)}, {(0.5, 0.3, False)}, {(0.5, 0.4, False)}, {(0.5, 0.6, True)}]
